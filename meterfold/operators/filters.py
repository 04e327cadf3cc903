"""Row filters of the cleaning and lookup steps.

Every filter is a plain predicate, so Catalyst pushes the ones on stored
columns into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.columns import is_missing_value
from meterfold.schema import ACCEPTED_DATA_TYPES, GOOD_QC_CODES


def filter_data_types(df: DataFrame, types: Sequence[str] = ACCEPTED_DATA_TYPES) -> DataFrame:
    """Keep rows whose ``data_type`` is exactly one of ``types``; null is dropped."""
    return df.where(F.col("data_type").isin(*types))


def filter_good_qc(long: DataFrame, good: Sequence[str] = GOOD_QC_CODES) -> DataFrame:
    """Keep rows whose trimmed quality code is good; empty and null are bad."""
    return long.where(F.col("qc_code").isin(*good))


def filter_value_present(long: DataFrame) -> DataFrame:
    """Drop rows whose reading is null or NaN; zero and negative readings stay."""
    return long.where(~is_missing_value(F.col("interval_value")))


def filter_slot_label(labeled: DataFrame, label: str = "QC#3", label_col: str = "qc_code") -> DataFrame:
    """Keep the cells of one labelled slot, whatever their code or reading."""
    return labeled.where(F.col(label_col) == label)


def lookup_account(df: DataFrame, account: str) -> DataFrame:
    """Rows of one customer account, compared as an exact string."""
    return df.where(F.col("account_number") == F.lit(account))


def lookup_meter(df: DataFrame, meter: str) -> DataFrame:
    """Rows of one meter, compared as an exact string."""
    return df.where(F.col("meter_number") == F.lit(meter))


def filter_hour(clean: DataFrame, hour: int = 7) -> DataFrame:
    return clean.where(F.col("interval_hour") == F.lit(hour))


def filter_service_type(registry: DataFrame, service: str = "Residential") -> DataFrame:
    """Registry rows of one service class, matched exactly; null never matches."""
    return registry.where(F.col("service_type") == F.lit(service))
