"""Cleaning rules and the twelve answers on a table small enough to check by hand."""

from __future__ import annotations

from fixtures import hand_registry, hand_wide
from meterfold.operators import quality, registry, usage
from meterfold.plans.clean import clean_readings, clean_readings_as_coded, sort_readings
from meterfold.plans.report import daily_answer_report, usage_answer_report
from meterfold.schema import CLEAN_COLUMNS, WIDE_SCHEMA


def test_clean_rows_per_series(spark):
    clean = clean_readings(hand_wide(spark))
    counts = {(r.meter_number): r.data_count for r in quality.series_reading_counts(clean).collect()}
    assert counts == {"M01": 24, "M02": 21, "M05": 24, "M06": 23}
    assert clean.columns == list(CLEAN_COLUMNS)


def test_usage_figures(spark):
    clean = clean_readings(hand_wide(spark))
    by_meter = {r.meter_number: r.usage for r in usage.usage_by_meter(clean).collect()}
    assert by_meter == {"M01": 28.0, "M02": 21.0, "M05": 21.0, "M06": 11.5}
    assert usage.total_usage(clean).first().usage == 81.5
    assert usage.hour_usage(clean, 7).first().usage == 7.5
    top = [(r.rank, r.meter_number) for r in usage.top_meters(clean, 3).collect()]
    assert top == [(1, "M01"), (2, "M02"), (3, "M05")]  # M02 beats M05 on the tie-break
    assert tuple(usage.peak_hour(clean).first()) == (7, 7.5)


def test_registry_figures(spark):
    clean, reg = clean_readings(hand_wide(spark)), hand_registry(spark)
    assert registry.service_type_usage(clean, reg).first().usage == 49.0
    joined = registry.join_registry(clean, reg).where("service_type = 'Residential'")
    assert joined.agg({"interval_value": "sum"}).first()[0] == 77.0  # the inner join counts M01 twice
    assert sorted(r.meter_number for r in registry.silent_meters(reg, clean).collect()) == ["M03", "M04", "M07"]
    unregistered = [(r.account_number, r.meter_number) for r in registry.unregistered_meters(clean, reg).collect()]
    assert unregistered == [("A4", "M06")]


def test_report_answers(spark):
    report = usage_answer_report(clean_readings(hand_wide(spark)), hand_registry(spark))
    answers = {r.number: r.answer for r in report.collect()}
    assert answers == {
        1: "92", 2: "81.500", 3: "49.000", 4: "7.500", 5: "M01", 6: "28.000",
        7: "M02", 8: "21.000", 9: "7", 10: "7.500", 11: "3", 12: "2",
    }
    assert [r.points for r in report.orderBy("number").collect()] == [2, 4, 4, 4, 1, 1, 1, 1, 2, 2, 4, 4]


def test_report_on_empty_input(spark):
    empty = spark.createDataFrame([], WIDE_SCHEMA)
    report = usage_answer_report(clean_readings(empty), hand_registry(spark))
    answers = {r.number: r.answer for r in report.collect()}
    assert answers[1] == "0" and answers[12] == "0" and answers[11] == "6"
    assert all(answers[n] is None for n in range(2, 11))


def test_daily_report_covers_every_day(spark):
    wide = hand_wide(spark)
    daily = daily_answer_report(clean_readings(wide), hand_registry(spark), wide)
    assert daily.count() == 12
    assert {r.number: r.answer for r in daily.collect()}[2] == "81.500"


def test_repeated_input_changes_nothing(spark):
    wide = hand_wide(spark)
    once = clean_readings(wide)
    twice = clean_readings(wide.unionByName(wide))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_export_order(spark):
    rows = sort_readings(clean_readings(hand_wide(spark))).collect()
    keys = [(r.account_number, r.meter_number, r.data_type, r.start_date, r.interval_hour) for r in rows]
    assert keys == sorted(keys)


def test_as_coded_keeps_hour_three_whatever_its_code(spark):
    coded = clean_readings_as_coded(hand_wide(spark)).collect()
    assert {r.interval_hour for r in coded} == {3}
    assert sorted(r.meter_number for r in coded) == ["M01", "M02", "M04", "M05", "M06"]
    m02 = [r for r in coded if r.meter_number == "M02"][0]
    assert m02.qcc_value == 9.0 and m02.qc_code == "QC#3"


def test_incomplete_and_missing_hours(spark):
    clean = clean_readings(hand_wide(spark))
    missing = {r.meter_number: r.missing for r in quality.missing_hours(clean).collect()}
    assert missing == {"M02": [3, 4, 5], "M06": [1]}
