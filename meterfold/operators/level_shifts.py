"""The day on which a meter's daily usage changed its level, as when a flat falls vacant or a meter is bypassed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, usage
from meterfold.functions.sql import as_double_sql, usage_sql, with_clean

MIN_PART_DAYS = 7
TIE = 1e-9  # of the total error


def usage_level_shifts(clean: DataFrame, min_days: int = MIN_PART_DAYS) -> DataFrame:
    """For each meter, the split of its days into an earlier and a later part that fits its daily usage best.

    Both parts have at least ``min_days`` days with readings. What a split explains
    is the share of the squared differences from the meter's mean that goes away
    when each part has a mean of its own; it follows from running sums, so every
    split is judged in one pass over the sorted days. The earliest of equal splits
    counts. Meters with fewer days, or with the same usage every day, are left out.
    """
    daily = clean.where("start_date is not null").groupBy("meter_number", "start_date").agg(usage().alias("usage"))
    meter = Window.partitionBy("meter_number")
    earlier = meter.orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.select(
        "*",
        F.count("*").over(earlier).alias("n_before"),
        F.sum("usage").over(earlier).alias("sum_before"),
        F.count("*").over(meter).alias("n"),
        F.sum("usage").over(meter).alias("sum"),
        F.var_pop(as_double(F.col("usage"))).over(meter).alias("variance"),
        (F.min("usage").over(meter) != F.max("usage").over(meter)).alias("varies"),
    ).where((F.col("n_before") >= min_days) & (F.col("n") - F.col("n_before") >= min_days) & F.col("varies"))
    n_after = F.col("n") - F.col("n_before")
    means = splits.select(
        "*",
        (as_double(F.col("sum_before")) / F.col("n_before")).alias("usage_before"),
        (as_double(F.col("sum") - F.col("sum_before")) / n_after).alias("usage_after"),
    ).withColumn("change", F.col("usage_after") - F.col("usage_before"))
    explained = F.col("n_before") * n_after * F.pow("change", F.lit(2)) / (F.pow("n", F.lit(2)) * F.col("variance"))
    judged = means.select("*", F.least(explained, F.lit(1.0)).alias("explained"))
    best = judged.select("*", F.max("explained").over(meter).alias("best")).where(F.col("explained") >= F.col("best") - TIE)
    columns = ["usage_before", "usage_after", "change", "explained"]
    first = best.groupBy("meter_number").agg(F.min_by(F.struct("start_date", *columns), "start_date").alias("s"))
    return first.select("meter_number", F.col("s.start_date").alias("shift_date"), *[f"s.{c}" for c in columns])


def _mean_sql(part: str) -> str:
    return f"{as_double_sql(f'sum(d.x) FILTER ({part})')} / count(*) FILTER ({part})"


# Every split's errors are summed day by day.
USAGE_LEVEL_SHIFTS_SQL = with_clean(
    f""", daily AS (SELECT meter_number, start_date, {usage_sql()} AS x, {as_double_sql("x")} AS u FROM clean GROUP BY meter_number, start_date),
splits AS (
  SELECT s.meter_number, s.start_date AS shift_date, {_mean_sql("d.start_date < s.start_date")} AS usage_before,
         {_mean_sql("d.start_date >= s.start_date")} AS usage_after, var_pop(d.u) * count(*) AS total,
         coalesce(var_pop(d.u) FILTER (d.start_date < s.start_date), 0) * count(*) FILTER (d.start_date < s.start_date)
         + var_pop(d.u) FILTER (d.start_date >= s.start_date) * count(*) FILTER (d.start_date >= s.start_date) AS error
  FROM daily AS s JOIN daily AS d ON d.meter_number = s.meter_number GROUP BY s.meter_number, s.start_date
  HAVING count(*) FILTER (d.start_date < s.start_date) >= 7 AND count(*) FILTER (d.start_date >= s.start_date) >= 7
     AND min(d.u) <> max(d.u)
)
SELECT meter_number, shift_date, usage_before, usage_after, usage_after - usage_before AS change, 1 - error / total AS explained
FROM (SELECT *, min(error) OVER (PARTITION BY meter_number) AS least FROM splits) AS judged
WHERE error <= least + 1e-9 * total
QUALIFY row_number() OVER (PARTITION BY meter_number ORDER BY shift_date) = 1"""
)
