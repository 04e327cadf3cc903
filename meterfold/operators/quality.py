"""Data-quality views of the wide and clean tables.

Hour coverage of a series-day is tracked as a 24-bit mask built with
``bit_or``: a fixed-size aggregate that combines map-side, unlike a
distinct count, and that yields both the number of hours and which are
missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import hours_since_midnight_utc, is_missing_value, trimmed_sql
from meterfold.functions.sql import ACCEPTED_SQL, with_clean
from meterfold.operators.filters import filter_data_types
from meterfold.operators.melt import MELT_HOURLY_SQL, melt_hourly
from meterfold.plans.clean import CLEAN_READINGS_SQL, clean_readings
from meterfold.schema import (
    ACCEPTED_DATA_TYPES,
    CLEAN_COLUMNS,
    DELIVERY_KEY,
    GOOD_QC_CODES,
    HOURS,
    SERIES_DAY_KEY,
    SERIES_HOUR_KEY,
    SERIES_KEY,
)

FULL_DAY_MASK = (1 << len(HOURS)) - 1

# Largest array built when one group of identical rows is expanded back into copies.
_EXPAND_CHUNK = 4096

_GOOD_CODES = ", ".join(f"'{code}'" for code in GOOD_QC_CODES)


def hour_mask(hour: str = "interval_hour"):
    """Aggregate: bit h-1 set for every hour h present in the group."""
    return F.bit_or(F.expr(f"shiftleft(1, `{hour}` - 1)"))


def profile_table(wide: DataFrame) -> DataFrame:
    """Each column's position, name and type with the table's column and row counts."""
    cols = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
        )
        for i, (name, dtype) in enumerate(wide.dtypes, start=1)
    ]
    return wide.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.inline(F.array(*cols)),
        F.lit(len(wide.columns)).alias("n_columns"),
        "n_rows",
    )


def distinct_data_types(wide: DataFrame) -> DataFrame:
    """Each distinct data_type (null included) with its number of wide rows."""
    return wide.groupBy("data_type").agg(F.count(F.lit(1)).alias("n_rows"))


def rows_per_data_type(wide: DataFrame, types=ACCEPTED_DATA_TYPES) -> DataFrame:
    """Melted row count (24 per wide row) of each requested type, 0 when absent.

    One scan with one conditional count per type, then turned into rows.
    """
    counts = wide.agg(
        *[F.count_if(F.col("data_type") == F.lit(t)).alias(f"t{i}") for i, t in enumerate(types)]
    )
    rows = F.array(
        *[F.struct(F.lit(t).alias("data_type"), (F.col(f"t{i}") * 24).alias("n_rows")) for i, t in enumerate(types)]
    )
    return counts.select(F.inline(rows))


def cleaning_funnel(wide: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage.

    All stages but the last are counted inside the wide rows, without a shuffle;
    only rows of accepted types are shuffled, still wide, to count distinct readings.
    """
    good = [f"coalesce({trimmed_sql(f'qc_{h}')} IN ({_GOOD_CODES}), false)" for h in HOURS]
    present = [f"({g} AND interval_{h} IS NOT NULL AND NOT isnan(interval_{h}))" for h, g in zip(HOURS, good)]
    in_row = lambda tests: "+".join(f"CAST({t} AS INT)" for t in tests)
    accepted = F.coalesce(F.col("data_type").isin(*ACCEPTED_DATA_TYPES), F.lit(False))
    rows = wide.select(accepted.alias("accepted"), F.expr(in_row(good)).alias("good"), F.expr(in_row(present)).alias("present"))
    counts = rows.agg(
        F.count(F.lit(1)).alias("wide_rows"),
        (F.count(F.lit(1)) * len(HOURS)).alias("long_rows"),
        (F.count_if("accepted") * len(HOURS)).alias("accepted_type"),
        F.sum(F.when(F.col("accepted"), F.col("good"))).alias("good_qc"),
        F.sum(F.when(F.col("accepted"), F.col("present"))).alias("value_present"),
    )
    stage = lambda i, name, n: F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.coalesce(n, F.lit(0)).cast("long").alias("n_rows"))
    before = counts.select(F.inline(F.array(*[stage(i, c, F.col(c)) for i, c in enumerate(counts.columns, start=1)])))
    left = clean_readings(wide).agg(F.count(F.lit(1)).alias("n"))
    return before.union(left.select(F.inline(F.array(stage(6, "distinct", F.col("n"))))))


def qc_code_distribution(wide: DataFrame) -> DataFrame:
    """Cells per trimmed quality code, whether it is good, and how many lack a reading."""
    long = melt_hourly(wide, id_cols=())
    counts = long.groupBy("qc_code").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(is_missing_value(F.col("interval_value"))).alias("n_value_missing"),
    )
    good = F.coalesce(F.col("qc_code").isin(*GOOD_QC_CODES), F.lit(False))
    return counts.select("qc_code", "n_cells", good.alias("good"), "n_value_missing")


def rejection_reason():
    accepted = F.coalesce(F.col("data_type").isin(*ACCEPTED_DATA_TYPES), F.lit(False))
    good = F.coalesce(F.col("qc_code").isin(*GOOD_QC_CODES), F.lit(False))
    return (
        F.when(~accepted, "data_type")
        .when(~good, "qc")
        .when(is_missing_value(F.col("interval_value")), "value")
    )


def quarantine_rejected_readings(wide: DataFrame) -> DataFrame:
    """Every melted reading that misses the clean table, with its first failing reason.

    All copies of a failing reading come back, so these are only filtered. Of a
    passing one all but the first come back, as ``duplicate``; only readings of days
    that were delivered more than once are counted for that. Copies are written
    out in bounded chunks, so even a huge group of identical rows never builds
    one large array.
    """
    # Adding zero turns a negative zero into the plain one, as grouping does.
    plain = {c: F.col(c) + F.lit(0.0) for c in ("conversion_factor", "interval_value")}
    failing = melt_hourly(wide).withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()).withColumns(plain)

    accepted = wide.transform(filter_data_types)
    again = accepted.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("deliveries")).where("deliveries > 1")
    same_day = [accepted[c].eqNullSafe(again[c]) for c in DELIVERY_KEY]
    # The few keys are hashed, so the wide rows aren't sorted for the join.
    repeated = melt_hourly(accepted.join(again.hint("shuffle_hash"), same_day, "left_semi"))
    groups = repeated.where(rejection_reason().isNull()).groupBy(*CLEAN_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("copies"))
    full = F.array_repeat(F.lit(_EXPAND_CHUNK), (F.col("copies") / _EXPAND_CHUNK).cast("int"))
    chunks = F.array_append(full, (F.col("copies") % _EXPAND_CHUNK).cast("int"))
    copy = F.explode(F.array_repeat(F.lit(0), F.col("chunk")))
    duplicates = groups.where("copies > 0").withColumn("chunk", F.explode(chunks)).withColumn("copy", copy)
    return failing.select(*CLEAN_COLUMNS, "reason").union(duplicates.select(*CLEAN_COLUMNS, F.lit("duplicate").alias("reason")))


def duplicate_wide_rows(wide: DataFrame) -> DataFrame:
    """Groups of wide rows equal in every column (nulls equal, NaN equals NaN)."""
    return (
        wide.groupBy(*wide.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("meter_number", "account_number", "channel", "data_type", "start_date", "received_at", "copies")
    )


def conflicting_readings(clean: DataFrame) -> DataFrame:
    """Series-hours whose clean readings hold two or more distinct values."""
    return (
        clean.groupBy(*SERIES_HOUR_KEY)
        .agg(
            F.count_distinct("interval_value").alias("n_values"),
            F.min("interval_value").alias("min_value"),
            F.max("interval_value").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def series_reading_counts(clean: DataFrame) -> DataFrame:
    """Clean readings per series (rows, not distinct hours)."""
    return clean.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("data_count"))


def series_day_masks(clean: DataFrame) -> DataFrame:
    """One row per series-day with the mask of hours holding a clean reading."""
    return clean.groupBy(*SERIES_DAY_KEY).agg(hour_mask().alias("mask"))


def incomplete_series(clean: DataFrame, expected: int = 24) -> DataFrame:
    """Series-days with between 1 and ``expected - 1`` distinct clean hours."""
    n_hours = F.bit_count(F.col("mask")).cast("int")
    return (
        series_day_masks(clean)
        .select(*SERIES_DAY_KEY, n_hours.alias("n_hours"))
        .where((F.col("n_hours") > 0) & (F.col("n_hours") < expected))
    )


def missing_hours(clean: DataFrame) -> DataFrame:
    """Each incomplete series-day with the ascending list of hours lacking a reading."""
    missing = F.expr(f"filter(sequence(1, {len(HOURS)}), h -> (mask & shiftleft(1, h - 1)) = 0)")
    return (
        series_day_masks(clean)
        .where(F.col("mask") != FULL_DAY_MASK)
        .select(*SERIES_DAY_KEY, missing.alias("missing"))
        .select("*", F.size("missing").cast("int").alias("n_missing"))
    )


def series_completeness_rate(clean: DataFrame) -> DataFrame:
    """Per series: days with readings, days with all 24 hours, and their ratio."""
    return (
        series_day_masks(clean)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(F.lit(1)).alias("days_present"),
            F.count_if(F.col("mask") == FULL_DAY_MASK).alias("days_complete"),
        )
        .select("*", (F.col("days_complete") / F.col("days_present")).alias("complete_share"))
    )


def longest_reporting_gap(clean: DataFrame) -> DataFrame:
    """Per series: first and last reporting day, reporting days, longest run without one.

    A series has at most one row per calendar day here, so each window
    partition is bounded by the length of the period.
    """
    days = clean.select(*SERIES_KEY, "start_date").distinct()
    w = Window.partitionBy(*SERIES_KEY).orderBy("start_date")
    gaps = days.select(
        "*", (F.datediff("start_date", F.lag("start_date").over(w)) - 1).alias("gap")
    )
    return gaps.groupBy(*SERIES_KEY).agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def meter_first_last_reading(clean: DataFrame) -> DataFrame:
    """First and last day with clean readings per meter, and its number of days."""
    return clean.groupBy("meter_number").agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.count_distinct("start_date").alias("n_days"),
    )


def late_arrivals(wide: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per reading day: rows, rows arriving on or after day + ``grace_days`` (UTC), longest delay."""
    delay = hours_since_midnight_utc(F.col("received_at"), F.col("start_date"))
    return wide.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay >= F.lit(24.0 * grace_days)).alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
    )


def meter_serial_changes(wide: DataFrame) -> DataFrame:
    """Meters seen with two or more serial numbers, with each serial's first and last day."""
    pairs = (
        wide.where(F.col("serial_number").isNotNull())
        .groupBy("meter_number", "serial_number")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    n_serials = F.count(F.lit(1)).over(Window.partitionBy("meter_number"))
    return pairs.withColumn("n_serials", n_serials).where(F.col("n_serials") >= 2).drop("n_serials")


def silent_meters_by_day(registry: DataFrame, clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per calendar day from ``first`` to ``last``: registered meters without a clean reading.

    The day range is a literal bounded by the calendar; every registry
    meter is paired with it and the reporting (day, meter) pairs are removed
    with an anti join.
    """
    meters = registry.where(F.col("meter_number").isNotNull()).select("meter_number").distinct()
    days = F.sequence(F.lit(first), F.lit(last))
    grid = meters.select(F.explode(days).alias("start_date"), "meter_number")
    reporting = clean.select("start_date", "meter_number")
    return grid.join(reporting, ["start_date", "meter_number"], "left_anti")


_SERIES_DAY_SQL = "account_number, meter_number, data_type, start_date"
_SERIES_SQL = "account_number, meter_number, data_type"

PROFILE_TABLE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'DATE' THEN 'date' ELSE 'timestamp' END AS column_type,
       CAST(count(*) OVER () AS INTEGER) AS n_columns,
       (SELECT count(*) FROM meter_days) AS n_rows
FROM information_schema.columns WHERE table_name = 'meter_days'
"""

DISTINCT_DATA_TYPES_SQL = "SELECT data_type, count(*) AS n_rows FROM meter_days GROUP BY data_type"

ROWS_PER_DATA_TYPE_SQL = f"""
SELECT t.data_type, 24 * count(m.data_type) AS n_rows
FROM (SELECT unnest([{ACCEPTED_SQL}]) AS data_type) AS t
LEFT JOIN meter_days AS m ON m.data_type = t.data_type
GROUP BY t.data_type
"""

CLEANING_FUNNEL_SQL = f"""
WITH long AS ({MELT_HOURLY_SQL}),
flags AS (
  SELECT *, coalesce(data_type IN ({ACCEPTED_SQL}), false) AS accepted,
         coalesce(data_type IN ({ACCEPTED_SQL}), false) AND coalesce(qc_code = '3', false) AS good
  FROM long
),
counts AS (
  SELECT (SELECT count(*) FROM meter_days) AS wide_rows, count(*) AS long_rows,
         count(*) FILTER (WHERE accepted) AS accepted_type, count(*) FILTER (WHERE good) AS good_qc,
         count(*) FILTER (WHERE good AND interval_value IS NOT NULL AND NOT isnan(interval_value)) AS value_present,
         (SELECT count(*) FROM ({CLEAN_READINGS_SQL}) AS c) AS "distinct"
  FROM flags
)
SELECT CAST(step AS INTEGER) AS step, stage, n_rows FROM (
  SELECT 1 AS step, 'wide_rows' AS stage, wide_rows AS n_rows FROM counts
  UNION ALL SELECT 2, 'long_rows', long_rows FROM counts
  UNION ALL SELECT 3, 'accepted_type', accepted_type FROM counts
  UNION ALL SELECT 4, 'good_qc', good_qc FROM counts
  UNION ALL SELECT 5, 'value_present', value_present FROM counts
  UNION ALL SELECT 6, 'distinct', "distinct" FROM counts
) AS s
"""

QC_CODE_DISTRIBUTION_SQL = f"""
SELECT qc_code, count(*) AS n_cells, coalesce(qc_code = '3', false) AS good,
       count(*) FILTER (WHERE interval_value IS NULL OR isnan(interval_value)) AS n_value_missing
FROM ({MELT_HOURLY_SQL}) AS long GROUP BY qc_code
"""

QUARANTINE_REJECTED_READINGS_SQL = f"""
WITH reasoned AS (
  SELECT *, CASE WHEN NOT coalesce(data_type IN ({ACCEPTED_SQL}), false) THEN 'data_type'
                 WHEN NOT coalesce(qc_code = '3', false) THEN 'qc'
                 WHEN interval_value IS NULL OR isnan(interval_value) THEN 'value' END AS reason
  FROM ({MELT_HOURLY_SQL}) AS long
)
SELECT * EXCLUDE (copy) FROM (
  SELECT * REPLACE (coalesce(reason, 'duplicate') AS reason),
         row_number() OVER (PARTITION BY {", ".join(CLEAN_COLUMNS)}, reason) AS copy
  FROM reasoned
) AS r WHERE reason <> 'duplicate' OR copy > 1
"""

DUPLICATE_WIDE_ROWS_SQL = """
SELECT meter_number, account_number, channel, data_type, start_date, CAST(received_at AS TIMESTAMP) AS received_at,
       copies
FROM (SELECT *, count(*) AS copies FROM meter_days GROUP BY ALL) AS g WHERE copies >= 2
"""

CONFLICTING_READINGS_SQL = with_clean(
    f"""SELECT {_SERIES_DAY_SQL}, interval_hour, count(DISTINCT interval_value) AS n_values,
           min(interval_value) AS min_value, max(interval_value) AS max_value
    FROM clean GROUP BY {_SERIES_DAY_SQL}, interval_hour HAVING count(DISTINCT interval_value) >= 2"""
)

SERIES_READING_COUNTS_SQL = with_clean(
    f"SELECT {_SERIES_SQL}, count(*) AS data_count FROM clean GROUP BY {_SERIES_SQL}"
)

INCOMPLETE_SERIES_SQL = with_clean(
    f"""SELECT {_SERIES_DAY_SQL}, CAST(count(DISTINCT interval_hour) AS INTEGER) AS n_hours
    FROM clean GROUP BY {_SERIES_DAY_SQL} HAVING count(DISTINCT interval_hour) BETWEEN 1 AND 23"""
)

MISSING_HOURS_SQL = with_clean(
    f"""SELECT {_SERIES_DAY_SQL}, missing, CAST(len(missing) AS INTEGER) AS n_missing FROM (
        SELECT {_SERIES_DAY_SQL},
               CAST(list_filter(range(1, 25), lambda h: NOT list_contains(list(interval_hour), h)) AS INTEGER[]) AS missing
        FROM clean GROUP BY {_SERIES_DAY_SQL} HAVING count(DISTINCT interval_hour) < 24
    ) AS m"""
)

SERIES_COMPLETENESS_RATE_SQL = with_clean(
    f"""SELECT {_SERIES_SQL}, count(*) AS days_present, count(*) FILTER (WHERE n = 24) AS days_complete,
           count(*) FILTER (WHERE n = 24) / count(*) AS complete_share
    FROM (SELECT {_SERIES_DAY_SQL}, count(DISTINCT interval_hour) AS n FROM clean GROUP BY {_SERIES_DAY_SQL}) AS d
    GROUP BY {_SERIES_SQL}"""
)

LONGEST_REPORTING_GAP_SQL = with_clean(
    f"""SELECT {_SERIES_SQL}, min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS n_days,
           CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
    FROM (SELECT *, start_date - lag(start_date) OVER (PARTITION BY {_SERIES_SQL} ORDER BY start_date) - 1 AS gap
          FROM (SELECT DISTINCT {_SERIES_DAY_SQL} FROM clean) AS d) AS g
    GROUP BY {_SERIES_SQL}"""
)

METER_FIRST_LAST_READING_SQL = with_clean(
    """SELECT meter_number, min(start_date) AS first_date, max(start_date) AS last_date,
           count(DISTINCT start_date) AS n_days
    FROM clean GROUP BY meter_number"""
)

LATE_ARRIVALS_SQL = """
SELECT start_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(received_at AS TIMESTAMP) >= CAST(start_date AS TIMESTAMP) + INTERVAL 2 DAY) AS n_late,
       max((epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(CAST(start_date AS TIMESTAMP))) / 3600000000.0)
         AS max_delay_hours
FROM meter_days GROUP BY start_date
"""

METER_SERIAL_CHANGES_SQL = """
SELECT meter_number, serial_number, first_date, last_date, n_rows FROM (
  SELECT meter_number, serial_number, min(start_date) AS first_date, max(start_date) AS last_date,
         count(*) AS n_rows, count(*) OVER (PARTITION BY meter_number) AS n_serials
  FROM meter_days WHERE serial_number IS NOT NULL GROUP BY meter_number, serial_number
) AS s WHERE n_serials >= 2
"""

SILENT_METERS_BY_DAY_SQL = with_clean(
    """SELECT CAST(d.day AS DATE) AS start_date, m.meter_number
    FROM (SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY)) AS day
          FROM meter_days) AS d,
         (SELECT DISTINCT meter_number FROM meter_registry WHERE meter_number IS NOT NULL) AS m
    WHERE NOT EXISTS (SELECT 1 FROM clean AS c
                      WHERE c.start_date = CAST(d.day AS DATE) AND c.meter_number = m.meter_number)"""
)
