"""Usage aggregates over clean readings.

Usage is the sum of ``interval_value`` taken as ``decimal(18,6)``, so totals
do not depend on summation order and rankings and ties are exact; results
are cast to double at the end. Every aggregate is a hash aggregate whose
partial half runs before the shuffle, so a hot meter or account adds one
partial row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, usage
from meterfold.functions.sql import as_double_sql, usage_sql, with_clean
from meterfold.operators.filters import filter_hour


def total_usage(clean: DataFrame) -> DataFrame:
    """One row: the usage of all clean readings; null when there are none."""
    return clean.agg(as_double(usage()).alias("usage"))


def hour_usage(clean: DataFrame, hour: int = 7) -> DataFrame:
    """One row: usage in one hour of the day across all days."""
    return filter_hour(clean, hour).agg(as_double(usage()).alias("usage"))


def meter_usage_exact(clean: DataFrame) -> DataFrame:
    """(meter_number, usage) with usage still an exact decimal."""
    return clean.groupBy("meter_number").agg(usage().alias("usage"))


def usage_by_meter(clean: DataFrame) -> DataFrame:
    """Usage per meter across its accounts and data types."""
    return meter_usage_exact(clean).select("meter_number", as_double(F.col("usage")).alias("usage"))


def hour_usage_exact(clean: DataFrame) -> DataFrame:
    return clean.groupBy("interval_hour").agg(usage().alias("usage"))


def usage_by_hour(clean: DataFrame) -> DataFrame:
    """Hourly load profile: usage per hour of the day."""
    return hour_usage_exact(clean).select("interval_hour", as_double(F.col("usage")).alias("usage"))


def usage_by_account(clean: DataFrame) -> DataFrame:
    """Usage per account with its number of reporting meters and readings."""
    return clean.groupBy("account_number").agg(
        as_double(usage()).alias("usage"),
        F.count_distinct("meter_number").alias("n_meters"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def ranked_top(exact: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` rows of (key, usage) by usage descending, key ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own
    top k and only those rows meet in one task.
    """
    order = [F.col("usage").desc(), F.col(key).asc()]
    top = exact.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        as_double(F.col("usage")).alias("usage"),
    )


def top_per_group(exact: DataFrame, group: list[str], key: str, k: int) -> DataFrame:
    """Top ``k`` keys by usage within each group, ties to the smaller key.

    The rank filter lets Spark insert a partial window group limit before
    the shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(F.col("usage").desc(), F.col(key).asc())
    return (
        exact.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group, "rank", key, as_double(F.col("usage")).alias("usage"))
    )


def top_meters(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with the highest usage, ties to the smaller meter number."""
    return ranked_top(meter_usage_exact(clean), "meter_number", k)


def peak_hour(clean: DataFrame) -> DataFrame:
    """The hour with the most usage, ties to the lower hour; no row without readings."""
    return (
        hour_usage_exact(clean)
        .orderBy(F.col("usage").desc(), F.col("interval_hour").asc())
        .limit(1)
        .select("interval_hour", as_double(F.col("usage")).alias("usage"))
    )


def top_meter_number(clean: DataFrame) -> str | None:
    """The first-ranked meter, fetched as one value for use as a parameter."""
    row = top_meters(clean, 1).first()
    return row["meter_number"] if row else None


def clean_row_count(clean: DataFrame) -> DataFrame:
    """One row: the number of clean readings."""
    return clean.agg(F.count(F.lit(1)).alias("n"))


def top_meters_per_day(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-usage meters of each reading day."""
    per_day = clean.groupBy("start_date", "meter_number").agg(usage().alias("usage"))
    return top_per_group(per_day, ["start_date"], "meter_number", k)


def negative_readings(clean: DataFrame) -> DataFrame:
    """Readings below zero per meter and data type: count, most negative, sum."""
    return (
        clean.where(F.col("interval_value") < 0)
        .groupBy("meter_number", "data_type")
        .agg(
            F.count(F.lit(1)).alias("n_negative"),
            F.min("interval_value").alias("min_value"),
            as_double(usage()).alias("negative_total"),
        )
    )


CLEAN_ROW_COUNT_SQL = with_clean("SELECT count(*) AS n FROM clean")

TOTAL_USAGE_SQL = with_clean(f"SELECT {as_double_sql(usage_sql())} AS usage FROM clean")

HOUR_USAGE_SQL = with_clean(f"SELECT {as_double_sql(usage_sql())} AS usage FROM clean WHERE interval_hour = 7")

USAGE_BY_METER_SQL = with_clean(
    f"SELECT meter_number, {as_double_sql(usage_sql())} AS usage FROM clean GROUP BY meter_number"
)

USAGE_BY_HOUR_SQL = with_clean(
    f"SELECT interval_hour, {as_double_sql(usage_sql())} AS usage FROM clean GROUP BY interval_hour"
)

USAGE_BY_ACCOUNT_SQL = with_clean(
    f"""SELECT account_number, {as_double_sql(usage_sql())} AS usage, count(DISTINCT meter_number) AS n_meters,
           count(*) AS n_readings
    FROM clean GROUP BY account_number"""
)

TOP_METERS_SQL = with_clean(
    f"""SELECT CAST(rank AS INTEGER) AS rank, meter_number, {as_double_sql('usage')} AS usage FROM (
        SELECT meter_number, usage, row_number() OVER (ORDER BY usage DESC, meter_number) AS rank
        FROM (SELECT meter_number, {usage_sql()} AS usage FROM clean GROUP BY meter_number) AS m
    ) AS r WHERE rank <= 10"""
)

PEAK_HOUR_SQL = with_clean(
    f"""SELECT interval_hour, {as_double_sql('usage')} AS usage
    FROM (SELECT interval_hour, {usage_sql()} AS usage FROM clean GROUP BY interval_hour) AS h
    ORDER BY usage DESC, interval_hour LIMIT 1"""
)

TOP_METERS_PER_DAY_SQL = with_clean(
    f"""SELECT start_date, CAST(rank AS INTEGER) AS rank, meter_number, {as_double_sql('usage')} AS usage FROM (
        SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY usage DESC, meter_number) AS rank
        FROM (SELECT start_date, meter_number, {usage_sql()} AS usage FROM clean GROUP BY ALL) AS d
    ) AS r WHERE rank <= 3"""
)

NEGATIVE_READINGS_SQL = with_clean(
    f"""SELECT meter_number, data_type, count(*) AS n_negative, min(interval_value) AS min_value,
           {as_double_sql(usage_sql())} AS negative_total
    FROM clean WHERE interval_value < 0 GROUP BY meter_number, data_type"""
)
