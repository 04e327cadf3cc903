"""Readers for the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_meter_days(spark: SparkSession, folder: str) -> DataFrame:
    """Wide daily readings: one row per delivered meter-channel-day."""
    return read_table(spark, folder, "meter_days")


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-meter registry: account, meter, service class, tariff, install date."""
    return read_table(spark, folder, "meter_registry")


def read_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the pipe-delimited daily files with their delivery time."""
    return read_table(spark, folder, "daily_files")
