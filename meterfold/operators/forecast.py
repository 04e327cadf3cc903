"""Forecast of every meter's hourly usage from its earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double
from meterfold.operators.timeseries import meter_hourly_exact
from meterfold.schema import HOURS

FORECAST_DAYS = 7

# A weekday's effect counts in full only with many days: this many are added that show none.
CAUTIOUS_DAYS = 8


def meter_usage_forecast(clean: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Usage of each meter in every hour of the last ``days`` days, from readings of earlier days alone.

    Each meter has a model of its own: a level for each hour of the day plus an
    effect for each day of the week, which is drawn towards none while there are
    few such days. Both are means of the inverse hyperbolic sine of usage, a
    logarithm that takes zero and negative usage too, so single high days count
    little. An hour that the meter never reported gets its mean level. Meters
    without earlier readings are left out.
    """
    last = clean.agg(F.max("start_date")).scalar()
    earlier = meter_hourly_exact(clean.select("*", F.date_sub(last, days - 1).alias("first_day")).where("start_date < first_day"))
    size = F.asinh(as_double(F.col("usage")))
    cells = earlier.groupBy("meter_number", F.weekday("start_date").alias("weekday"), "interval_hour").agg(
        F.count("*").alias("n"), F.sum(size).alias("size")
    )
    of = lambda *part: Window.partitionBy("meter_number", *part)
    cells = cells.repartition("meter_number").select(
        "*", (F.sum("size").over(of("interval_hour")) / F.sum("n").over(of("interval_hour"))).alias("level")
    )
    above = F.sum(F.col("size") - F.col("n") * F.col("level")).over(of("weekday"))
    effect = above / (F.sum("n").over(of("weekday")) + CAUTIOUS_DAYS * len(HOURS))
    models = cells.select("*", effect.alias("effect")).groupBy("meter_number").agg(
        *[F.max(F.when(F.col("interval_hour") == h, F.col("level"))).alias(f"level_{h}") for h in HOURS],
        *[F.max(F.when(F.col("weekday") == d, F.col("effect"))).alias(f"effect_{d}") for d in range(7)],
        (F.sum("size") / F.sum("n")).alias("mean"),
    )
    models = models.select(
        "meter_number",
        F.array(*[F.coalesce(f"level_{h}", "mean") for h in HOURS]).alias("levels"),
        F.array(*[F.coalesce(f"effect_{d}", F.lit(0.0)) for d in range(7)]).alias("effects"),
        F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("start_date"),
    )
    hours = models.select("*", F.posexplode("levels").alias("place", "level"))
    return hours.select(
        "meter_number",
        "start_date",
        (F.col("place") + 1).alias("interval_hour"),
        F.sinh(F.col("level") + F.get("effects", F.weekday("start_date"))).alias("predicted_usage"),
    )
