"""A complete hourly history for billing, with missing hours estimated and marked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double
from meterfold.functions.sql import as_double_sql, usage_sql
from meterfold.operators.timeseries import hours_as_columns
from meterfold.schema import HOURS, SERIES_HOUR_KEY, SERIES_KEY


def billing_load_history(clean: DataFrame) -> DataFrame:
    """Usage of each series in every hour from its first to its last reading day, and what it is based on.

    ``basis`` is ``measured`` where there are readings. Another hour gets the mean
    of the series' measured usage in the same hour on the same weekday
    (``weekday``), else in the same hour on any day (``hour``), else in all hours
    (``series``). Estimates never enter others. Readings without a date are left
    out. A day stays one row until its 24 hours are written. Days are shuffled
    once; those without readings are added by each day up to the next one. The means
    of a series are taken while its days are in order, and only they are carried on.
    """
    hours = [str(h) for h in HOURS]
    days = hours_as_columns(clean.where("start_date is not null")).repartition(*SERIES_KEY)
    next_day = F.lead("start_date").over(Window.partitionBy(*SERIES_KEY).orderBy("start_date"))
    days = days.select("*", F.coalesce(F.date_sub(next_day, 1), "start_date").alias("until"))

    def mean(total: Column, count: Column) -> Column:
        return F.try_divide(as_double(total), count)

    def hourly_means(like: WindowSpec) -> Column:
        return F.array(*[mean(F.sum(h).over(like), F.count(h).over(like)) for h in hours])

    series = Window.partitionBy(*SERIES_KEY)
    of_day = reduce(Column.__add__, [F.coalesce(F.col(h), F.lit(0)) for h in hours])
    n_hours = reduce(Column.__add__, [F.col(h).isNotNull().cast("int") for h in hours])
    days = days.select(
        "*",
        hourly_means(series).alias("of_hour"),
        mean(F.sum(of_day).over(series), F.sum(n_hours).over(series)).alias("of_series"),
    )
    means = ("of_hour", "of_series")
    days = days.select(*SERIES_KEY, *hours, *means, F.posexplode(F.sequence("start_date", "until")).alias("after", "day"))
    days = days.select(
        *SERIES_KEY,
        F.col("day").alias("start_date"),
        F.weekday("day").alias("weekday"),
        *[F.when(F.col("after") == 0, F.col(h)).alias(h) for h in hours],  # days in between repeat the one before
        *means,
    )
    days = days.select("*", hourly_means(Window.partitionBy(*SERIES_KEY, "weekday")).alias("of_weekday"))
    cells = [
        F.struct(
            F.lit(h).alias("interval_hour"),
            as_double(F.col(str(h))).alias("measured"),
            F.col("of_weekday")[h - 1].alias("of_weekday"),
            F.col("of_hour")[h - 1].alias("of_hour"),
        )
        for h in HOURS
    ]
    rows = days.select(*SERIES_KEY, "start_date", "of_series", F.inline(F.array(*cells)))
    basis = F.when(F.col("measured").isNotNull(), "measured").when(F.col("of_weekday").isNotNull(), "weekday")
    return rows.select(
        *SERIES_HOUR_KEY,
        F.coalesce("measured", "of_weekday", "of_hour", "of_series").alias("usage"),
        basis.when(F.col("of_hour").isNotNull(), "hour").otherwise("series").alias("basis"),
    )


def billing_load_history_sql(clean: str) -> str:
    """SQL text of the history over the clean readings that ``clean`` selects."""
    series = ", ".join(SERIES_KEY)
    like = lambda part: f"OVER (PARTITION BY {series}{part})"
    mean = lambda part: f"{as_double_sql(f'sum(u) {like(part)}')} / nullif(count(u) {like(part)}, 0)"
    return f"""
WITH hourly AS (SELECT {", ".join(SERIES_HOUR_KEY)}, {usage_sql()} AS u FROM ({clean}) AS clean GROUP BY ALL),
grid AS (
  SELECT {series}, CAST(unnest(range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS start_date
  FROM (SELECT {series}, min(start_date) AS first, max(start_date) AS last FROM hourly GROUP BY {series}) AS spans
), hours AS (
  SELECT g.*, CAST(h.h AS INTEGER) AS interval_hour, r.u, dayofweek(g.start_date) AS weekday
  FROM grid AS g CROSS JOIN range(1, 25) AS h(h)
  LEFT JOIN hourly AS r ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM g.{c}" for c in SERIES_KEY)}
    AND r.start_date = g.start_date AND r.interval_hour = h.h
), means AS (
  SELECT *, {mean(", interval_hour, weekday")} AS w, {mean(", interval_hour")} AS h, {mean("")} AS s FROM hours
)
SELECT {", ".join(SERIES_HOUR_KEY)}, coalesce({as_double_sql("u")}, w, h, s) AS usage,
       CASE WHEN u IS NOT NULL THEN 'measured' WHEN w IS NOT NULL THEN 'weekday' WHEN h IS NOT NULL THEN 'hour' ELSE 'series' END AS basis
FROM means"""
