"""The cleaning job: wide daily rows to the clean long table.

Plan shape: Parquet scan with the data-type predicate pushed down, one shuffle
of the wide rows by series and day, an aggregate that brings the deliveries of
one meter-channel-day together, and the melt (Generate) of their distinct
readings. Repeats are removed before the melt, so no task holds or spills 24 rows
for each row that was delivered. Later groupings by series and day need no other
shuffle, and an account's rows spread over its meters and days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.operators.filters import (
    filter_data_types,
    filter_good_qc,
    filter_slot_label,
    filter_value_present,
)
from meterfold.functions.columns import trimmed_sql
from meterfold.functions.sql import ACCEPTED_SQL
from meterfold.operators.melt import MELT_LABELED_SQL, melt_hourly, melt_hourly_sql, melt_labeled
from meterfold.schema import ACCEPTED_DATA_TYPES, CLEAN_COLUMNS, DESCRIPTIVE_COLUMNS, GOOD_QC_CODES, HOURS, SERIES_DAY_KEY, SORT_KEY


def dedup_readings(long: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal, NaN equals NaN)."""
    return long.dropDuplicates()


def passing_readings(
    wide: DataFrame,
    types: Sequence[str] = ACCEPTED_DATA_TYPES,
    good: Sequence[str] = GOOD_QC_CODES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Melted readings of an accepted type with a good code and a value, repeats kept.

    The type filter runs before the melt, so it reaches the Parquet scan; rows
    are partitioned by series and day while there is one for 24 hours.
    """
    return (
        wide.transform(filter_data_types, types)
        .repartition(*SERIES_DAY_KEY)
        .transform(melt_hourly, extra_cols=extra_cols)
        .transform(filter_good_qc, good)
        .transform(filter_value_present)
        .select(*CLEAN_COLUMNS, *extra_cols)
    )


def good_days(
    wide: DataFrame,
    types: Sequence[str] = ACCEPTED_DATA_TYPES,
    good: Sequence[str] = GOOD_QC_CODES,
    extra_cols: Sequence[str] = (),
    signed_zeros: bool = False,
) -> DataFrame:
    """A row per delivered day and good code: ``readings`` has 24 values, null where an hour has no good one."""
    ids = [f"`{c}`" for c in (*DESCRIPTIVE_COLUMNS, *extra_cols)]
    return wide.transform(filter_data_types, types).selectExpr(*ids, _readings_by_code(good, signed_zeros))


def clean_days(
    wide: DataFrame,
    types: Sequence[str] = ACCEPTED_DATA_TYPES,
    good: Sequence[str] = GOOD_QC_CODES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """The clean readings before the melt: one row per set of equal descriptive columns and code.

    ``delivered`` holds the distinct ``readings`` of that day's ``good_days``. Joins on
    descriptive columns are best made here, on a 24th of the rows; ``hourly_readings`` does the rest.
    """
    return (
        good_days(wide, types, good, extra_cols)
        .repartition(*SERIES_DAY_KEY)
        .groupBy(*DESCRIPTIVE_COLUMNS, *extra_cols, "qc_code")
        .agg(F.collect_set("readings").alias("delivered"))
    )


def hourly_readings(days: DataFrame, known: str | None = None) -> DataFrame:
    """The distinct hourly readings of ``clean_days``; columns added to the days follow those of the clean table.

    ``known`` may name a column like ``delivered``, whose readings are left out.
    """
    carried = [c for c in days.columns if c not in ("delivered", known)]
    return (
        days.select(*carried, F.inline(_distinct_hours("delivered", known)))
        .where(F.col("interval_value").isNotNull())
        .select(*CLEAN_COLUMNS, *[c for c in carried if c not in CLEAN_COLUMNS])
    )


def clean_readings(
    wide: DataFrame,
    types: Sequence[str] = ACCEPTED_DATA_TYPES,
    good: Sequence[str] = GOOD_QC_CODES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Accepted, good-quality, present, distinct hourly readings.

    ``extra_cols`` (for example ``received_at``) are carried and take part
    in duplicate removal.
    """
    return hourly_readings(clean_days(wide, types, good, extra_cols))


def _readings_by_code(good: Sequence[str], signed_zeros: bool) -> str:
    """SQL text: a row per good code with the day's readings of that code, null for the other hours."""
    # Adding zero turns a negative zero into the plain one, which it equals.
    reading = "CASE WHEN {qc} = '{code}' AND NOT isnan(interval_{h}) THEN interval_{h}" + ("" if signed_zeros else " + 0D") + " END"
    of_code = lambda code: ", ".join(reading.format(qc=trimmed_sql(f"qc_{h}"), code=code, h=h) for h in HOURS)
    return "inline(array(" + ", ".join(f"named_struct('qc_code', '{c}', 'readings', array({of_code(c)}))" for c in good) + "))"


def _distinct_hours(delivered: str, known: str | None = None) -> Column:
    """``interval_hour, interval_value`` of each distinct reading in a list of days; a single day has no repeats."""
    cell = lambda hour, value: F.struct(hour.cast("int").alias("interval_hour"), value.alias("interval_value"))
    single = F.array(*[cell(F.lit(h), F.col(delivered)[0][h - 1]) for h in HOURS])
    at = lambda days, hour: F.transform(days, lambda day: F.get(day, hour - 1))
    values = lambda hour: F.array_except(at(delivered, hour), at(known, hour)) if known else F.array_distinct(at(delivered, hour))
    several = F.transform(F.array(*map(F.lit, HOURS)), lambda hour: F.transform(values(hour), lambda value: cell(hour, value)))
    alone = F.size(delivered) == 1
    return F.when(alone & (F.size(known) == 0) if known else alone, single).otherwise(F.flatten(several))


def sort_readings(long: DataFrame) -> DataFrame:
    """Ascending by account, meter, data type, date and hour; nulls first."""
    return long.orderBy(*[F.col(c).asc_nulls_first() for c in SORT_KEY])


def preview_rows(df: DataFrame, n: int = 5, repeatable: bool = False) -> DataFrame:
    """Any ``n`` rows for inspection; in export order when they must be the same every run."""
    return (sort_readings(df) if repeatable else df).limit(n)


def clean_readings_as_coded(wide: DataFrame, label: str = "QC#3") -> DataFrame:
    """Slot-label cleaning: accepted types, one labelled slot, distinct rows.

    This rule filters on the slot label rather than the quality code, so it
    keeps hour 3 of every accepted row whatever its code or reading; it is
    kept so that results produced under that rule can be reproduced.
    """
    return (
        wide.transform(filter_data_types)
        .transform(melt_labeled)
        .transform(filter_slot_label, label)
        .transform(dedup_readings)
    )


def passing_readings_sql(source: str = "meter_days", extra: str = "") -> str:
    """SQL text of the melted readings of ``source`` that pass the filters, repeats kept."""
    return f"""
SELECT * FROM ({melt_hourly_sql(source, extra)}) AS long
WHERE data_type IN ({ACCEPTED_SQL}) AND qc_code = '3'
  AND interval_value IS NOT NULL AND NOT isnan(interval_value)
"""


def clean_readings_sql(source: str = "meter_days") -> str:
    """SQL text of the clean readings of ``source``."""
    return f"SELECT DISTINCT * FROM ({passing_readings_sql(source)}) AS passing"


CLEAN_READINGS_SQL = clean_readings_sql()

# The sorted export; engines agree on the rows, the order is checked separately.
CLEAN_METER_READINGS_SQL = CLEAN_READINGS_SQL

CLEAN_READINGS_AS_CODED_SQL = f"""
SELECT DISTINCT * FROM ({MELT_LABELED_SQL}) AS labeled
WHERE data_type IN ({ACCEPTED_SQL}) AND qc_code = 'QC#3'
"""
