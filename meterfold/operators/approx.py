"""Approximate aggregates: sketch-based distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so they
combine map-side and their state per group has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_meters_by_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct meters with clean readings per day (relative error ``rsd``)."""
    return clean.groupBy("start_date").agg(
        F.approx_count_distinct("meter_number", rsd).cast("double").alias("approx_meters")
    )


def approx_reading_quantiles_by_hour(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of clean readings per hour of day.

    The rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("interval_value", [0.5, 0.95], accuracy)
    return clean.groupBy("interval_hour").agg(q.alias("q")).select(
        "interval_hour", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )
