"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterfold.session import limit_python_batches, run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return a reader of that copy.

    What follows starts from the written files, so a lost executor costs a
    re-read and never a recomputation, and nothing upstream runs twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` among the Parquet tables in ``tables_dir``, to be handed to Python in batches of bounded size."""
    limit_python_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
