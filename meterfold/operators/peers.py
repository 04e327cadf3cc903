"""How customers compare with each other: among their class, and in the hour of the system's peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, usage
from meterfold.functions.sql import as_double_sql, usage_sql, with_clean
from meterfold.operators.registry import with_service_class
from meterfold.schema import REGISTRY_KEY
from meterfold.session import checkpointed


def ranks_in_class(values: DataFrame) -> DataFrame:
    """``service_type, average, below, n_peers``: how many rows of a class lie below each of its averages.

    ``values`` has a row per class and distinct average, with their number ``n``.
    They are sorted over all tasks by ranges; each range then only needs to know
    how many rows the ranges before it hold, so no task sorts a whole class.
    """
    ranges = values.repartitionByRange("service_type", "average").withColumn("part", F.spark_partition_id())
    ranges = checkpointed(ranges)  # the ranges have to stay as they are while they are counted
    of_class = Window.partitionBy("service_type")
    sizes = ranges.groupBy("service_type", "part").agg(F.sum("n").alias("size"))
    sizes = sizes.select(
        F.col("service_type").alias("class"),
        F.col("part").alias("range"),
        (F.sum("size").over(of_class.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(of_class).alias("n_peers"),
    )
    same = (F.col("part") == F.col("range")) & F.col("service_type").eqNullSafe(F.col("class"))
    within = F.sum("n").over(Window.partitionBy("part", "service_type").orderBy("average")) - F.col("n")
    return ranges.select("*", within.alias("within")).join(sizes, same).select(
        "service_type", "average", "n", (F.col("before") + F.col("within")).alias("below"), "n_peers"
    )


def peer_usage_comparison(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Average daily usage of each account's meter beside that of its service class.

    ``peer_median`` is the exact median of the class, and ``share_below`` the
    share of its members with a smaller average; equal averages get equal shares.
    Averages are compared as decimals, so they don't differ by rounding. Unregistered
    meters and those without a class are a class of their own.
    """
    days = F.count_distinct("start_date")
    pairs = clean.groupBy(*REGISTRY_KEY).agg(usage().alias("usage"), days.cast("decimal(6,0)").alias("days"))
    pairs = with_service_class(pairs, registry).withColumn("average", F.try_divide("usage", "days"))
    ranks = checkpointed(ranks_in_class(pairs.groupBy("service_type", "average").agg(F.count("*").alias("n"))))

    # The middle member of a class, or the two in the middle, are where half of it is reached.
    low, high = F.floor((F.col("n_peers") + 1) / 2), F.floor(F.col("n_peers") / 2) + 1
    holds = lambda place: (F.col("below") < place) & (place <= F.col("below") + F.col("n"))
    middle = ranks.where(holds(low) | holds(high)).groupBy(F.col("service_type").alias("class"))
    middle = middle.agg(((as_double(F.min("average")) + as_double(F.max("average"))) / 2).alias("peer_median"))
    ranks = ranks.join(middle, F.col("service_type").eqNullSafe(F.col("class"))).drop("class", "n")

    theirs = ranks.select(*[F.col(c).alias(f"peer_{c}") if c in ("service_type", "average") else c for c in ranks.columns])
    same = [F.col(c).eqNullSafe(F.col(f"peer_{c}")) for c in ("service_type", "average")]
    return pairs.join(theirs, same).select(
        *REGISTRY_KEY,
        "service_type",
        as_double(F.col("average")).alias("avg_daily_usage"),
        "n_peers",
        "peer_median",
        (F.col("below") / F.col("n_peers")).alias("share_below"),
    )


def coincident_peak_shares(clean: DataFrame) -> DataFrame:
    """Each account's share in the hour of highest total usage, beside the account's own highest hour.

    Of equal totals the earliest hour is the peak. ``share`` is null if the peak's
    total isn't positive; else the shares add up to 1.
    """
    hour = ["start_date", "interval_hour"]
    accounts = clean.groupBy("account_number", *hour).agg(usage().alias("usage"))
    totals = accounts.groupBy(*hour).agg(F.sum("usage").alias("total"))
    earliest = [(-F.unix_date("start_date")).alias("day"), (-F.col("interval_hour")).alias("hour")]
    peak = totals.agg(F.max(F.struct("total", *earliest, *hour))).scalar()
    then = F.col("peak.start_date").eqNullSafe(F.col("start_date")) & (F.col("peak.interval_hour") == F.col("interval_hour"))
    shares = accounts.withColumn("peak", peak).groupBy("account_number", "peak").agg(
        F.coalesce(F.sum(F.when(then, F.col("usage"))), F.lit(0)).alias("at_peak"), F.max("usage").alias("own")
    )
    total = as_double(F.col("peak.total"))
    return shares.select(
        "account_number",
        F.col("peak.start_date").alias("peak_date"),
        F.col("peak.interval_hour").alias("peak_hour"),
        as_double(F.col("at_peak")).alias("usage_at_peak"),
        F.when(total > 0, as_double(F.col("at_peak")) / total).alias("share"),
        as_double(F.col("own")).alias("own_peak_usage"),
    )


PEER_USAGE_COMPARISON_SQL = with_clean(
    f""", pairs AS (
  SELECT p.*, r.service_type FROM (
    SELECT account_number, meter_number, {as_double_sql(usage_sql())} / count(DISTINCT start_date) AS average
    FROM clean GROUP BY account_number, meter_number) AS p
  LEFT JOIN (SELECT account_number, meter_number, min(service_type) AS service_type
             FROM meter_registry GROUP BY ALL) AS r
    ON p.account_number = r.account_number AND p.meter_number = r.meter_number
)
SELECT account_number, meter_number, service_type, average AS avg_daily_usage,
       count(*) OVER class AS n_peers, median(average) OVER class AS peer_median,
       (rank() OVER (PARTITION BY service_type ORDER BY round(average, 9)) - 1) / count(*) OVER class AS share_below
FROM pairs WINDOW class AS (PARTITION BY service_type)"""
)

COINCIDENT_PEAK_SHARES_SQL = with_clean(
    f""", hours AS (SELECT account_number, start_date, interval_hour, {usage_sql()} AS u FROM clean GROUP BY ALL),
peak AS (SELECT start_date AS peak_date, interval_hour AS peak_hour, sum(u) AS total FROM hours
         GROUP BY ALL ORDER BY total DESC, peak_date, peak_hour LIMIT 1),
shares AS (
  SELECT account_number, peak_date, peak_hour, total, max(u) AS own,
         coalesce(sum(CASE WHEN start_date = peak_date AND interval_hour = peak_hour THEN u END), 0) AS at_peak
  FROM hours, peak GROUP BY ALL)
SELECT account_number, peak_date, peak_hour, {as_double_sql("at_peak")} AS usage_at_peak,
       CASE WHEN total > 0 THEN {as_double_sql("at_peak")} / {as_double_sql("total")} END AS share,
       {as_double_sql("own")} AS own_peak_usage
FROM shares"""
)
