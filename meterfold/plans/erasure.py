"""Stored tables from which single customers can be erased.

Each table is kept in slices by a hash of the account, so an erasure rewrites
one slice of it, whatever days the account's rows are from. The hashes of
erased accounts stay on record, and rows added later leave those accounts out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterfold.functions.sql import with_clean
from meterfold.operators.quality import QUARANTINE_REJECTED_READINGS_SQL
from meterfold.schema import CLEAN_SCHEMA, REGISTRY_SCHEMA
from meterfold.session import checkpointed
from meterfold.sources.sinks import replacing

SLICES = 64

TABLES = {
    "clean_readings": CLEAN_SCHEMA,
    "rejected_readings": T.StructType([*CLEAN_SCHEMA.fields, T.StructField("reason", T.StringType())]),
    "registry": REGISTRY_SCHEMA,
}


def _slice(account: Column) -> Column:
    return F.pmod(F.xxhash64(account), F.lit(SLICES)).cast("int")


def _fingerprint(account: Column) -> Column:
    return F.sha2(account, 256)


def _erased(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the accounts erased so far; the record is set up if there is none."""
    path = f"{folder}/erased_accounts"
    spark.createDataFrame([], "fingerprint string").write.mode("ignore").parquet(path)
    return spark.read.schema("fingerprint string").parquet(path)


def store_rows(rows: DataFrame, folder: str, name: str, add: bool = False) -> None:
    """Store ``rows`` as the table ``name`` of ``TABLES``, or ``add`` them to it, without those of erased accounts."""
    erased = _erased(rows.sparkSession, folder)
    kept = rows.join(erased, _fingerprint(F.col("account_number")) == F.col("fingerprint"), "left_anti")
    sliced = kept.withColumn("account_slice", _slice(F.col("account_number"))).hint("rebalance", "account_slice")
    path = f"{folder}/{name}"
    writer = sliced.write.mode("append") if add else replacing(sliced, path)
    writer.partitionBy("account_slice").parquet(path)


def read_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name``, with the columns that it was given."""
    return _with_slice(spark, folder, name).drop("account_slice")


def _with_slice(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = T.StructType([*TABLES[name].fields, T.StructField("account_slice", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def _counts(spark: SparkSession, folder: str, account: str) -> DataFrame:
    """Rows of each stored table and day, and how many are the account's; the registry has one row without a day."""
    counts = [F.count_if(F.col("account_number") == account).alias("theirs"), F.count("*").alias("n")]

    def of_table(name: str) -> DataFrame:
        rows = read_rows(spark, folder, name)
        found = rows.groupBy("start_date").agg(*counts) if "start_date" in rows.columns else rows.agg(*counts)
        day = "start_date" if "start_date" in rows.columns else F.lit(None).cast("date").alias("start_date")
        return found.select(F.lit(name).alias("table_name"), day, "theirs", "n")

    return reduce(DataFrame.union, map(of_table, TABLES))


def erase_account(spark: SparkSession, folder: str, account: str) -> DataFrame:
    """Remove an account's rows from all stored tables; return what was removed and what is left, by table and day.

    The account is put on record first, so rows that arrive meanwhile already
    leave it out. Then the slice that holds it is replaced in each table by its other
    rows. They are kept in the session's checkpoint folder until the new files
    are complete. Tables without the account aren't touched.
    """
    before = checkpointed(_counts(spark, folder, account))
    erased = _erased(spark, folder)
    wanted = spark.range(1).select(_fingerprint(F.lit(account)).alias("fingerprint"), _slice(F.lit(account)).alias("slice"))
    wanted.select("fingerprint").join(erased, "fingerprint", "left_anti").write.mode("append").parquet(f"{folder}/erased_accounts")

    number = wanted.first()["slice"]
    for row in before.groupBy("table_name").agg(F.sum("theirs").alias("theirs")).where("theirs > 0").collect():
        rows = _with_slice(spark, folder, row["table_name"]).where(F.col("account_slice") == number).drop("account_slice")
        others = checkpointed(rows.where(~F.col("account_number").eqNullSafe(account)))
        path = f"{folder}/{row['table_name']}/account_slice={number}"
        replacing(others, path).parquet(path)

    after = _counts(spark, folder, account).select(F.col("table_name").alias("of"), F.col("start_date").alias("day"), F.col("n").alias("left"))
    same = (F.col("table_name") == F.col("of")) & F.col("start_date").eqNullSafe(F.col("day"))
    return before.join(after, same, "left").select(
        "table_name", "start_date", F.col("theirs").alias("rows_removed"), F.coalesce("left", F.lit(0)).alias("rows_left")
    )


def erase_account_sql(account: str) -> str:
    """What ``erase_account`` reports for tables stored from ``meter_days`` and ``meter_registry``."""
    counts = f"count(*) FILTER (account_number = '{account}') AS rows_removed, count(*) FILTER (account_number IS DISTINCT FROM '{account}') AS rows_left"
    return with_clean(
        f"""SELECT 'clean_readings' AS table_name, start_date, {counts} FROM clean GROUP BY start_date
UNION ALL SELECT 'rejected_readings', start_date, {counts} FROM ({QUARANTINE_REJECTED_READINGS_SQL}) GROUP BY start_date
UNION ALL SELECT 'registry', NULL, {counts} FROM meter_registry"""
    )
