"""Time-series views of clean readings: daily totals, trailing windows, peaks.

Windows are only ever partitioned by a meter or a series over daily rows,
so a partition holds at most one row per calendar day of the period; peaks
are taken with ``max(struct(...))`` aggregates rather than windows, so a hot
account is combined map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, usage
from meterfold.functions.sql import as_double_sql, usage_sql, with_clean
from meterfold.schema import HOURS, SERIES_DAY_KEY


def _daily(clean: DataFrame, keys: list[str]) -> DataFrame:
    return clean.groupBy(*keys, "start_date").agg(usage().alias("usage"))


def daily_usage_by_series(clean: DataFrame) -> DataFrame:
    """Usage and reading count per series and day."""
    return clean.groupBy(*SERIES_DAY_KEY).agg(
        as_double(usage()).alias("usage"), F.count(F.lit(1)).alias("n_readings")
    )


def daily_total_usage_cumulative(clean: DataFrame) -> DataFrame:
    """Usage per day and its running total; one window over one row per day."""
    w = Window.orderBy("start_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = clean.groupBy("start_date").agg(usage().alias("usage"))
    return daily.select(
        "start_date",
        as_double(F.col("usage")).alias("usage"),
        as_double(F.sum("usage").over(w)).alias("cumulative_usage"),
    )


def rolling_7day_meter_usage(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per meter and day: usage that day and over the trailing ``days`` calendar days."""
    day_no = F.unix_date("start_date")
    w = Window.partitionBy("meter_number").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return _daily(clean, ["meter_number"]).select(
        "meter_number",
        "start_date",
        as_double(F.col("usage")).alias("usage"),
        as_double(F.sum("usage").over(w)).alias("usage_7d"),
    )


def day_over_day_meter_change(clean: DataFrame) -> DataFrame:
    """Per meter and day: usage, usage on the previous calendar day, and the change."""
    w = Window.partitionBy("meter_number").orderBy("start_date")
    daily = _daily(clean, ["meter_number"])
    prev = F.lag(F.struct("start_date", "usage")).over(w)
    with_prev = daily.select("*", prev.alias("prev"))
    prev_usage = F.when(
        F.col("prev.start_date") == F.date_sub("start_date", 1), F.col("prev.usage")
    )
    return with_prev.select(
        "meter_number",
        "start_date",
        as_double(F.col("usage")).alias("usage"),
        as_double(prev_usage).alias("prev_usage"),
        as_double(F.col("usage") - prev_usage).alias("change"),
    )


def _peak(value: str, hour: str = "interval_hour"):
    """Aggregate: the largest ``value``, ties to the lowest hour, as a struct."""
    return F.max(F.struct(F.col(value).alias("v"), (-F.col(hour)).alias("neg_hour")))


def meter_hourly_exact(clean: DataFrame) -> DataFrame:
    """Usage per meter, day and hour across accounts and types, exact."""
    return clean.groupBy("meter_number", "start_date", "interval_hour").agg(usage().alias("usage"))


def meter_daily_peak_demand(clean: DataFrame) -> DataFrame:
    """Each meter's peak hour and peak hourly usage per day."""
    peaks = meter_hourly_exact(clean).groupBy("meter_number", "start_date").agg(_peak("usage").alias("p"))
    return peaks.select(
        "meter_number",
        "start_date",
        (-F.col("p.neg_hour")).cast("int").alias("peak_hour"),
        as_double(F.col("p.v")).alias("peak_usage"),
    )


def load_factor_by_meter(clean: DataFrame) -> DataFrame:
    """Average over peak hourly usage per meter; null when the peak is not positive."""
    stats = meter_hourly_exact(clean).groupBy("meter_number").agg(
        F.avg("usage").alias("avg_hourly"), F.max("usage").alias("max_hourly")
    )
    return stats.select(
        "meter_number",
        as_double(F.col("avg_hourly")).alias("avg_hourly"),
        as_double(F.col("max_hourly")).alias("max_hourly"),
        F.when(F.col("max_hourly") > 0, as_double(F.col("avg_hourly")) / as_double(F.col("max_hourly"))).alias(
            "load_factor"
        ),
    )


def account_peak_hour(clean: DataFrame) -> DataFrame:
    """Per account: the hour of day with most usage (ties to the lower hour), its usage, the total."""
    hourly = clean.groupBy("account_number", "interval_hour").agg(usage().alias("usage"))
    per_account = hourly.groupBy("account_number").agg(_peak("usage").alias("p"), F.sum("usage").alias("total"))
    return per_account.select(
        "account_number",
        (-F.col("p.neg_hour")).cast("int").alias("peak_hour"),
        as_double(F.col("p.v")).alias("peak_usage"),
        as_double(F.col("total")).alias("total_usage"),
    )


def usage_anomaly_scores(clean: DataFrame, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Daily usage of each meter scored against the meter's own days.

    z is null when the meter has fewer than ``min_days`` days or no spread;
    a day is an anomaly when |z| exceeds ``threshold``.
    """
    w = Window.partitionBy("meter_number")
    daily = _daily(clean, ["meter_number"]).select(
        "meter_number", "start_date", as_double(F.col("usage")).alias("usage")
    )
    scored = daily.select(
        "*",
        F.avg("usage").over(w).alias("mean_usage"),
        F.stddev_pop("usage").over(w).alias("std_usage"),
        F.count(F.lit(1)).over(w).alias("n_days"),
    )
    z = F.when(
        (F.col("n_days") >= min_days) & (F.col("std_usage") != 0),
        (F.col("usage") - F.col("mean_usage")) / F.col("std_usage"),
    )
    return scored.select(
        "meter_number", "start_date", "usage", "mean_usage", "std_usage", z.alias("z")
    ).select("*", (F.col("z").isNotNull() & (F.abs("z") > threshold)).alias("anomaly"))


def hours_as_columns(clean: DataFrame) -> DataFrame:
    """One row per series-day with its exact usage in columns ``1`` to ``24``, null without readings.

    A single aggregate, so there is never a row per hour to keep in memory.
    """
    of_hour = lambda h: usage(F.when(F.col("interval_hour") == h, F.col("interval_value")))
    return clean.groupBy(*SERIES_DAY_KEY).agg(*[of_hour(h).alias(str(h)) for h in HOURS])


def pivot_clean_to_wide(clean: DataFrame) -> DataFrame:
    """One row per series-day with 24 hourly usage columns and the number filled."""
    cols = [as_double(F.col(str(h))).alias(f"usage_h{h}") for h in HOURS]
    filled = sum((F.col(str(h)).isNotNull().cast("int") for h in HOURS), F.lit(0))
    return hours_as_columns(clean).select(*SERIES_DAY_KEY, *cols, filled.cast("int").alias("n_hours"))


def gap_fill_interpolation(clean: DataFrame) -> DataFrame:
    """24 rows per series-day; missing hours between observed ones are interpolated.

    A missing hour is filled from the nearest observed hour on each side while
    the day is still one row, so its 24 rows are neither shuffled nor sorted.
    """
    cells = F.array(*[F.struct(F.lit(h).alias("hour"), as_double(F.col(str(h))).alias("v")) for h in HOURS])
    days = hours_as_columns(clean).select(*SERIES_DAY_KEY, cells.alias("cells"))
    days = days.withColumn("observed", F.filter("cells", lambda cell: cell["v"].isNotNull()))

    def filled(cell: Column) -> Column:
        hour = cell["hour"]
        before = F.filter("observed", lambda other: other["hour"] < hour)
        a, b = F.get(before, F.size(before) - 1), F.get(F.filter("observed", lambda other: other["hour"] > hour), 0)
        between = a["v"] + (b["v"] - a["v"]) * (hour - a["hour"]) / (b["hour"] - a["hour"])
        value = F.when(cell["v"].isNotNull(), cell["v"]).otherwise(between)
        return F.struct(hour.alias("interval_hour"), value.alias("value"), cell["v"].isNull().alias("missing"))

    rows = days.select(*SERIES_DAY_KEY, F.inline(F.transform("cells", filled)))
    return rows.select(*SERIES_DAY_KEY, "interval_hour", "value", (F.col("missing") & F.col("value").isNotNull()).alias("filled"))


_SERIES_DAY_SQL = "account_number, meter_number, data_type, start_date"

DAILY_USAGE_BY_SERIES_SQL = with_clean(
    f"""SELECT {_SERIES_DAY_SQL}, {as_double_sql(usage_sql())} AS usage, count(*) AS n_readings
    FROM clean GROUP BY {_SERIES_DAY_SQL}"""
)

DAILY_TOTAL_USAGE_CUMULATIVE_SQL = with_clean(
    f"""SELECT start_date, {as_double_sql('usage')} AS usage,
           {as_double_sql('sum(usage) OVER (ORDER BY start_date)')} AS cumulative_usage
    FROM (SELECT start_date, {usage_sql()} AS usage FROM clean GROUP BY start_date) AS d"""
)

_METER_DAILY_SQL = f"(SELECT meter_number, start_date, {usage_sql()} AS usage FROM clean GROUP BY ALL)"

ROLLING_7DAY_METER_USAGE_SQL = with_clean(
    f"""SELECT d.meter_number, d.start_date, {as_double_sql('d.usage')} AS usage,
           {as_double_sql('sum(p.usage)')} AS usage_7d
    FROM {_METER_DAILY_SQL} AS d JOIN {_METER_DAILY_SQL} AS p
      ON p.meter_number = d.meter_number AND p.start_date BETWEEN d.start_date - 6 AND d.start_date
    GROUP BY d.meter_number, d.start_date, d.usage"""
)

DAY_OVER_DAY_METER_CHANGE_SQL = with_clean(
    f"""SELECT d.meter_number, d.start_date, {as_double_sql('d.usage')} AS usage,
           {as_double_sql('p.usage')} AS prev_usage, {as_double_sql('d.usage - p.usage')} AS change
    FROM {_METER_DAILY_SQL} AS d LEFT JOIN {_METER_DAILY_SQL} AS p
      ON p.meter_number = d.meter_number AND p.start_date = d.start_date - 1"""
)

_METER_HOURLY_SQL = (
    f"(SELECT meter_number, start_date, interval_hour, {usage_sql()} AS usage FROM clean GROUP BY ALL)"
)

METER_DAILY_PEAK_DEMAND_SQL = with_clean(
    f"""SELECT meter_number, start_date, interval_hour AS peak_hour, {as_double_sql('usage')} AS peak_usage FROM (
        SELECT *, row_number() OVER (PARTITION BY meter_number, start_date ORDER BY usage DESC, interval_hour) AS r
        FROM {_METER_HOURLY_SQL} AS h
    ) AS x WHERE r = 1"""
)

LOAD_FACTOR_BY_METER_SQL = with_clean(
    f"""SELECT meter_number, {as_double_sql('avg(usage)')} AS avg_hourly, {as_double_sql('max(usage)')} AS max_hourly,
           CASE WHEN max(usage) > 0 THEN {as_double_sql('avg(usage)')} / {as_double_sql('max(usage)')} END
             AS load_factor
    FROM {_METER_HOURLY_SQL} AS h GROUP BY meter_number"""
)

ACCOUNT_PEAK_HOUR_SQL = with_clean(
    f"""SELECT account_number, interval_hour AS peak_hour, {as_double_sql('usage')} AS peak_usage,
           {as_double_sql('total')} AS total_usage FROM (
        SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY usage DESC, interval_hour) AS r,
               sum(usage) OVER (PARTITION BY account_number) AS total
        FROM (SELECT account_number, interval_hour, {usage_sql()} AS usage FROM clean GROUP BY ALL) AS h
    ) AS x WHERE r = 1"""
)

USAGE_ANOMALY_SCORES_SQL = with_clean(
    f"""SELECT meter_number, start_date, usage, mean_usage, std_usage, z,
           coalesce(abs(z) > 3, false) AS anomaly FROM (
        SELECT *, CASE WHEN n_days >= 7 AND std_usage <> 0 THEN (usage - mean_usage) / std_usage END AS z FROM (
            SELECT meter_number, start_date, usage,
                   avg(usage) OVER m AS mean_usage, stddev_pop(usage) OVER m AS std_usage, count(*) OVER m AS n_days
            FROM (SELECT meter_number, start_date, {as_double_sql(usage_sql())} AS usage FROM clean GROUP BY ALL) AS d
            WINDOW m AS (PARTITION BY meter_number)
        ) AS s
    ) AS t"""
)

PIVOT_CLEAN_TO_WIDE_SQL = with_clean(
    f"""SELECT {_SERIES_DAY_SQL},
           {", ".join(f"{as_double_sql(usage_sql(f'CASE WHEN interval_hour = {h} THEN interval_value END'))} AS usage_h{h}" for h in HOURS)},
           CAST(count(DISTINCT interval_hour) AS INTEGER) AS n_hours
    FROM clean GROUP BY {_SERIES_DAY_SQL}"""
)

GAP_FILL_INTERPOLATION_SQL = with_clean(
    f""", hourly AS (
        SELECT {_SERIES_DAY_SQL}, interval_hour, {as_double_sql(usage_sql())} AS v FROM clean GROUP BY ALL
    ), grid AS (
        SELECT s.*, CAST(h.h AS INTEGER) AS interval_hour
        FROM (SELECT DISTINCT {_SERIES_DAY_SQL} FROM clean) AS s, (SELECT unnest(range(1, 25)) AS h) AS h
    ), framed AS (
        SELECT g.*, o.v,
               last_value(o.v IGNORE NULLS) OVER b AS va,
               last_value(CASE WHEN o.v IS NOT NULL THEN g.interval_hour END IGNORE NULLS) OVER b AS a,
               first_value(o.v IGNORE NULLS) OVER f AS vb,
               first_value(CASE WHEN o.v IS NOT NULL THEN g.interval_hour END IGNORE NULLS) OVER f AS b
        FROM grid AS g LEFT JOIN hourly AS o
          ON o.account_number IS NOT DISTINCT FROM g.account_number
         AND o.meter_number IS NOT DISTINCT FROM g.meter_number
         AND o.data_type IS NOT DISTINCT FROM g.data_type
         AND o.start_date IS NOT DISTINCT FROM g.start_date AND o.interval_hour = g.interval_hour
        WINDOW b AS (PARTITION BY g.account_number, g.meter_number, g.data_type, g.start_date ORDER BY g.interval_hour
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               f AS (PARTITION BY g.account_number, g.meter_number, g.data_type, g.start_date ORDER BY g.interval_hour
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
    SELECT {_SERIES_DAY_SQL}, interval_hour,
           CASE WHEN v IS NOT NULL THEN v
                WHEN a IS NOT NULL AND b IS NOT NULL THEN va + (vb - va) * (interval_hour - a) / (b - a) END AS value,
           v IS NULL AND a IS NOT NULL AND b IS NOT NULL AS filled
    FROM framed"""
)
