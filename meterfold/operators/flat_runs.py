"""Stretches of hours in which a series reports the same usage over and over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, usage
from meterfold.functions.sql import as_double_sql, usage_sql, with_clean
from meterfold.schema import SERIES_HOUR_KEY, SERIES_KEY


def longest_flat_run(clean: DataFrame) -> DataFrame:
    """For each series, its longest run of consecutive hours with equal usage, the earliest of several.

    Hour 1 follows hour 24 of the day before; an hour without a clean reading
    ends a run, and hours without a date have no neighbours. Readings are summed
    per hour first, so a series has at most 24 rows a day, and its hours are
    sorted once: a run starts where an hour differs from the one before it.
    """
    hourly = clean.groupBy(*SERIES_HOUR_KEY).agg(usage().alias("usage"))
    hour = F.unix_date("start_date").cast("long") * 24 + F.col("interval_hour")
    series = Window.partitionBy(*SERIES_KEY).orderBy("hour", "interval_hour")
    before = lambda c: F.lag(c).over(series)
    hourly = hourly.withColumn("hour", hour)
    goes_on = (before("hour") == F.col("hour") - 1) & (before("usage") == F.col("usage"))
    hourly = hourly.select("*", F.coalesce(goes_on, F.lit(False)).alias("goes_on"))
    runs = hourly.select("*", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(series).alias("run"))
    first = F.min_by(F.struct("start_date", "interval_hour", "usage"), F.struct("hour", "interval_hour"))
    runs = runs.groupBy(*SERIES_KEY, "run").agg(F.count("*").alias("run_hours"), first.alias("first"))
    longest = F.max(F.struct("run_hours", (-F.col("run")).alias("earliest"), "first")).alias("longest")
    return runs.groupBy(*SERIES_KEY).agg(longest).select(
        *SERIES_KEY,
        "longest.run_hours",
        "longest.first.start_date",
        F.col("longest.first.interval_hour").alias("start_hour"),
        as_double(F.col("longest.first.usage")).alias("hourly_usage"),
    )


LONGEST_FLAT_RUN_SQL = with_clean(
    f""", hourly AS (
  SELECT account_number, meter_number, data_type, start_date, interval_hour, {usage_sql()} AS u,
         date_diff('day', DATE '1970-01-01', start_date) * 24 + interval_hour AS t
  FROM clean GROUP BY ALL
), runs AS (
  SELECT account_number, meter_number, data_type, u, count(*) AS run_hours, min(t) AS first
  FROM (SELECT *, t - row_number() OVER (PARTITION BY account_number, meter_number, data_type, u ORDER BY t) AS island
        FROM hourly) AS islands
  GROUP BY account_number, meter_number, data_type, u, island
)
SELECT account_number, meter_number, data_type, run_hours,
       CAST(DATE '1970-01-01' + CAST((first - 1) // 24 AS INTEGER) AS DATE) AS start_date,
       CAST((first - 1) % 24 + 1 AS INTEGER) AS start_hour, {as_double_sql("u")} AS hourly_usage
FROM runs
QUALIFY row_number() OVER (PARTITION BY account_number, meter_number, data_type ORDER BY run_hours DESC, first) = 1"""
)
