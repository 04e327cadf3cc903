"""What changes between deliveries of a meter-day and between a meter's hardware units, and how totals are restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, is_missing_value, usage, utc_date
from meterfold.functions.sql import CELLS_SQL, as_double_sql, usage_sql, with_clean
from meterfold.operators.filters import filter_data_types
from meterfold.plans.clean import clean_readings, passing_readings_sql
from meterfold.schema import DELIVERY_KEY, INTERVAL_COLUMNS


def resend_value_changes(wide: DataFrame) -> DataFrame:
    """Hours whose value a delivery changed against the one before it, and by how much.

    Deliveries of a meter-day are told apart by ``received_at``; of rows that
    share it the greatest value counts, and NaN is no value. Whole days are
    compared, so only changed hours become rows.
    """
    values = [F.max(F.when(~is_missing_value(F.col(c)), F.col(c))).alias(c) for c in INTERVAL_COLUMNS]
    deliveries = wide.repartition(*DELIVERY_KEY).groupBy(*DELIVERY_KEY, "received_at").agg(*values)
    deliveries = deliveries.select(*DELIVERY_KEY, "received_at", F.array(*INTERVAL_COLUMNS).alias("new"))
    in_turn = Window.partitionBy(*DELIVERY_KEY).orderBy("received_at")
    resent = deliveries.select(
        "*", F.lag("received_at").over(in_turn).alias("previous_received_at"), F.lag("new").over(in_turn).alias("old")
    ).where("old is not null")
    ids = [*DELIVERY_KEY, "received_at", "previous_received_at"]
    hours = resent.select(*ids, F.posexplode(F.arrays_zip("old", "new")).alias("place", "value"))
    return hours.where("not (value.old <=> value.new)").selectExpr(
        *DELIVERY_KEY,
        "received_at",
        "place + 1 as interval_hour",
        "previous_received_at",
        "value.old as old_value",
        "value.new as new_value",
        "value.new - value.old as change",
    )


def meter_exchange_usage(clean: DataFrame) -> DataFrame:
    """Usage under each serial number of meters that have several, beside that of the serial before.

    Serial numbers of a meter follow each other by their first day.
    """
    daily = clean.where(F.col("serial_number").isNotNull()).groupBy("meter_number", "serial_number", "start_date")
    units = daily.agg(usage().alias("usage")).groupBy("meter_number", "serial_number").agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.count("start_date").alias("n_days"),
        as_double(F.sum("usage")).alias("usage"),
    )
    units = units.withColumn("avg_daily_usage", F.try_divide("usage", "n_days"))
    meter = Window.partitionBy("meter_number")
    in_turn = meter.orderBy("first_date", "serial_number")
    return units.select(
        "*",
        F.lag("serial_number").over(in_turn).alias("previous_serial_number"),
        F.lag("avg_daily_usage").over(in_turn).alias("previous_avg_daily_usage"),
        F.count("*").over(meter).alias("n_serials"),
    ).where("n_serials > 1").drop("n_serials")


def usage_restatements(wide: DataFrame) -> DataFrame:
    """Total usage of each reading day as known at the end of each date on which rows for it arrived.

    A delivery holds from the date it arrives to the date the next one for the same
    meter, channel, data type and day arrives. Its usage is therefore added on the
    first date and taken away on the second, and a running sum of these changes
    gives every total. Deliveries without a clean reading still end earlier ones.
    """
    delivery = [*DELIVERY_KEY, "received_at"]
    read = clean_readings(wide, extra_cols=["received_at"]).groupBy(*delivery).agg(usage().alias("usage"), F.count("*").alias("n"))
    nothing = [F.lit(0).cast(read.schema["usage"].dataType).alias("usage"), F.lit(0).cast("long").alias("n")]
    arrived = filter_data_types(wide).select(*delivery, *nothing)
    deliveries = read.unionByName(arrived).groupBy(*delivery).agg(F.sum("usage").alias("usage"), F.sum("n").alias("n"))
    next_at = F.lead("received_at").over(Window.partitionBy(*DELIVERY_KEY).orderBy("received_at"))
    change = lambda at, sign: F.struct(
        utc_date(F.col(at)).alias("received_date"), (F.col("usage") * sign).alias("usage"), (F.col("n") * sign).alias("n")
    )
    changes = deliveries.withColumn("next_at", next_at).select(
        "start_date", F.inline(F.array(change("received_at", 1), change("next_at", -1)))
    )
    dates = wide.select("start_date", utc_date(F.col("received_at")).alias("received_date"), *nothing)
    daily = changes.where("received_date is not null").unionByName(dates).groupBy("start_date", "received_date")
    daily = daily.agg(F.sum("usage").alias("usage"), F.sum("n").alias("n"))
    in_turn = Window.partitionBy("start_date").orderBy("received_date")
    first = F.row_number().over(in_turn) == 1
    return daily.select(
        "start_date",
        "received_date",
        as_double(F.sum("usage").over(in_turn)).alias("usage"),
        F.sum("n").over(in_turn).alias("n_readings"),
        F.when(~first, as_double(F.col("usage"))).alias("change"),
    )


_KEY_SQL = ", ".join(DELIVERY_KEY)

RESEND_VALUE_CHANGES_SQL = f"""
WITH cells AS (
  SELECT {_KEY_SQL}, CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, unnest([{CELLS_SQL}]) AS c
  FROM meter_days
), deliveries AS (
  SELECT {_KEY_SQL}, received_at, c.h AS interval_hour, max(CASE WHEN NOT isnan(c.v) THEN c.v END) AS new_value
  FROM cells GROUP BY ALL
), pairs AS (
  SELECT *, lag(received_at) OVER turn AS previous_received_at, lag(new_value) OVER turn AS old_value,
         row_number() OVER turn AS n
  FROM deliveries WINDOW turn AS (PARTITION BY {_KEY_SQL}, interval_hour ORDER BY received_at)
)
SELECT {_KEY_SQL}, received_at, interval_hour, previous_received_at, old_value, new_value,
       new_value - old_value AS change
FROM pairs WHERE n > 1 AND new_value IS DISTINCT FROM old_value
"""

METER_EXCHANGE_USAGE_SQL = with_clean(
    f"""SELECT * EXCLUDE (n_serials) FROM (
      SELECT *, lag(serial_number) OVER turn AS previous_serial_number,
             lag(avg_daily_usage) OVER turn AS previous_avg_daily_usage,
             count(*) OVER (PARTITION BY meter_number) AS n_serials
      FROM (SELECT meter_number, serial_number, min(start_date) AS first_date, max(start_date) AS last_date,
                   count(DISTINCT start_date) AS n_days, {as_double_sql(usage_sql())} AS usage,
                   {as_double_sql(usage_sql())} / nullif(count(DISTINCT start_date), 0) AS avg_daily_usage
            FROM clean WHERE serial_number IS NOT NULL GROUP BY meter_number, serial_number) AS units
      WINDOW turn AS (PARTITION BY meter_number ORDER BY first_date NULLS FIRST, serial_number)
    ) AS s WHERE n_serials > 1"""
)

# Every day is cleaned anew from what had arrived by each date.
_KNOWN_SQL = ", w.received_at AS received_at, w.known_date AS received_date"
USAGE_RESTATEMENTS_SQL = f"""
WITH arrivals AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrived FROM meter_days),
days AS (SELECT DISTINCT start_date, arrived AS known_date FROM arrivals),
latest AS (
  SELECT m.*, d.known_date FROM days AS d
  JOIN arrivals AS m ON m.start_date = d.start_date AND m.arrived <= d.known_date
  QUALIFY received_at = max(received_at) OVER (PARTITION BY d.known_date, {", ".join(f"m.{c}" for c in DELIVERY_KEY)})
),
clean AS (SELECT DISTINCT * FROM ({passing_readings_sql("latest", _KNOWN_SQL)}) AS passing),
totals AS (
  SELECT d.start_date, d.known_date AS received_date, coalesce({usage_sql("c.interval_value")}, 0) AS u,
         count(c.interval_hour) AS n_readings
  FROM days AS d LEFT JOIN clean AS c ON c.start_date = d.start_date AND c.received_date = d.known_date GROUP BY ALL
)
SELECT start_date, received_date, {as_double_sql("u")} AS usage, n_readings,
       {as_double_sql("u - lag(u) OVER (PARTITION BY start_date ORDER BY received_date)")} AS change
FROM totals
"""
