"""Exports give back what was written, and rows at the edges of the input are neither lost nor repeated."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import functions as F

from fixtures import wide_row
from meterfold.operators.billing import billing_load_history
from meterfold.operators.registry import join_registry
from meterfold.operators.timeseries import gap_fill_interpolation, pivot_clean_to_wide
from meterfold.plans.clean import clean_days, clean_readings, hourly_readings
from meterfold.operators.quality import quarantine_rejected_readings
from meterfold.schema import CLEAN_SCHEMA, REGISTRY_SCHEMA, WIDE_SCHEMA
from meterfold.sources.daily_files import parse_daily_files


def _readings(spark, day, meter="1", hours=24):
    """Made-up clean readings of one meter and day."""
    given = {"meter_number": meter, "account_number": "7", "data_type": "KWH", "start_date": day, "interval_value": 1.5}
    rows = [[h if f.name == "interval_hour" else given.get(f.name) for f in CLEAN_SCHEMA.fields] for h in range(1, hours + 1)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_lines_without_a_header_are_set_aside(spark):
    lines = spark.createDataFrame(
        [("f.dat", 2, "D|1|2", dt.datetime(2024, 3, 2))], "file_name string, line_no bigint, line string, received_at timestamp"
    )
    parsed = parse_daily_files(lines)
    assert parsed.wide.count() == 0 and [r.reason for r in parsed.quarantine.collect()] == ["header"]


def test_cleaning_shuffles_wide_rows_once(spark):
    wide = spark.createDataFrame([(None,) * len(WIDE_SCHEMA)], WIDE_SCHEMA)
    assert clean_readings(wide)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def _delivery(meter, values, code="3", **others):
    """A made-up wide row: the given readings from hour 1 on, all with one quality code."""
    given = {"meter_number": meter, "account_number": "7", "data_type": "KWH", "start_date": dt.date(2024, 3, 1), **others}
    given |= {f"interval_{h}": v for h, v in enumerate(values, 1)} | {f"qc_{h}": code for h in range(1, 25)}
    return tuple(given.get(f.name) for f in WIDE_SCHEMA)


def test_repeats_are_removed_before_days_become_hours(spark):
    wide = spark.createDataFrame([_delivery("1", [1.0])], WIDE_SCHEMA)
    plan = clean_readings(wide)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # the last step comes first


def test_resends_add_only_changed_hours(spark):
    nan = float("nan")
    rows = [
        _delivery("1", [1.0, 0.0, None, nan]),
        _delivery("1", [1.0, -0.0, 5.0, 6.0], received_at=dt.datetime(2024, 3, 3)),
        _delivery("1", [2.0, 0.0, 5.0], " 3 "),
        _delivery("1", [1.0, 9.0], "4"),
        _delivery("1", [1.0], serial_number="s"),
    ]
    wide = spark.createDataFrame(rows + rows, WIDE_SCHEMA)
    key = lambda r: (r.serial_number or "", r.interval_hour, r.qc_code, r.interval_value)
    plain = [("", 1, "3", 1.0), ("", 1, "3", 2.0), ("", 2, "3", 0.0), ("", 3, "3", 5.0), ("", 4, "3", 6.0), ("s", 1, "3", 1.0)]
    assert sorted(map(key, clean_readings(wide).collect())) == plain
    both = sorted(map(key, clean_readings(wide, good=("3", "4")).collect()))
    assert both == sorted([*plain, ("", 1, "4", 1.0), ("", 2, "4", 9.0)])


def _plan(df):
    """The steps of a query, the last one first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_registry_is_joined_to_whole_days(spark):
    wide = spark.createDataFrame([_delivery("1", [1.0, 2.0])], WIDE_SCHEMA)
    home = {"account_number": "7", "meter_number": "1", "rate_code": "R1"}
    registry = spark.createDataFrame([tuple(home.get(f.name) for f in REGISTRY_SCHEMA)] * 2, REGISTRY_SCHEMA)
    joined = hourly_readings(join_registry(clean_days(wide), registry))
    assert _plan(joined).index("Generate") < _plan(joined).index("Join")
    assert joined.columns == join_registry(clean_readings(wide), registry).columns
    assert sorted((r.interval_hour, r.rate_code) for r in joined.collect()) == [(1, "R1"), (1, "R1"), (2, "R1"), (2, "R1")]


def test_days_are_pivoted_in_one_aggregate(spark):
    assert "pivotfirst" not in _plan(pivot_clean_to_wide(_readings(spark, dt.date(2024, 3, 1))))


def test_gaps_are_filled_within_a_day(spark):
    day = _readings(spark, dt.date(2024, 3, 1)).where("interval_hour in (2, 5)")
    filled = gap_fill_interpolation(day.withColumn("interval_value", F.col("interval_hour").cast("double")))
    assert "Window" not in _plan(filled)
    rows = {r.interval_hour: (r.value, r.filled) for r in filled.collect()}
    assert rows == {h: (None, False) for h in range(1, 25)} | {2: (2.0, False), 3: (3.0, True), 4: (4.0, True), 5: (5.0, False)}


def test_billing_hours_are_written_last(spark):
    days = [_readings(spark, dt.date(2024, 3, d), hours=2) for d in (1, 3)]
    history = billing_load_history(days[0].union(days[1]))
    assert _plan(history).index("Generate") < _plan(history).index("Window")
    found = {(r.start_date.day, r.interval_hour): (r.usage, r.basis) for r in history.collect()}
    assert len(found) == 72 and found[1, 1] == (1.5, "measured") and found[2, 2] == (1.5, "hour") and found[3, 3] == (1.5, "series")


def test_failing_readings_are_set_aside_without_grouping_them(spark):
    bad = wide_row(None, "M1", "KWH", qc={1: "9"}, values={1: -0.0, 2: float("nan"), 3: -0.0})
    rows = [bad, bad, wide_row(None, "M1", "KWH", values={3: 5.0}, channel=2), wide_row("A1", "M2", None)]
    rejected = quarantine_rejected_readings(spark.createDataFrame(rows, WIDE_SCHEMA))
    found = rejected.groupBy("meter_number", "reason").count().collect()
    # All copies of the failing readings, and one of each good one that came twice.
    assert {tuple(r) for r in found} == {("M1", "qc", 2), ("M1", "value", 2), ("M1", "duplicate", 22), ("M2", "data_type", 24)}
    assert {str(r.interval_value) for r in rejected.where("interval_hour IN (1, 3) AND meter_number = 'M1'").collect()} == {"0.0"}
    failing = rejected._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "Generate" in failing and "Aggregate" not in failing and "Repartition" not in failing


def test_billing_history_sorts_its_days_once_for_the_series_and_once_for_weekdays(spark):
    first, third = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    days = [wide_row(None, "M1", "KWH", values={1: value, 2: None}, day=day) for day, value in ((first, 2.0), (third, 4.0), (third, 4.0))]
    history = billing_load_history(clean_readings(spark.createDataFrame(days, WIDE_SCHEMA)))
    found = {(r.start_date.day, r.interval_hour): (round(r.usage, 6), r.basis) for r in history.where("interval_hour < 3").collect()}
    of_all = round((2.0 + 4.0 + 2 * 22) / 46, 6)
    assert found == {(1, 1): (2.0, "measured"), (2, 1): (3.0, "hour"), (3, 1): (4.0, "measured")} | {(d, 2): (of_all, "series") for d in (1, 2, 3)}
    assert history._jdf.queryExecution().executedPlan().toString().count("+- Sort [") == 2
