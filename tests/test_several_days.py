"""Answers worked out by hand over several days with resends, gaps and late rows.

All meters and readings are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import wide_row
from meterfold import jobs
from meterfold.operators.billing import billing_load_history
from meterfold.operators.changes import usage_restatements
from meterfold.operators.flat_runs import longest_flat_run
from meterfold.operators.forecast import meter_usage_forecast
from meterfold.operators.level_shifts import usage_level_shifts
from meterfold.operators.peers import coincident_peak_shares, peer_usage_comparison
from meterfold.plans.clean import clean_readings
from meterfold.schema import HOURS, REGISTRY_SCHEMA, WIDE_SCHEMA
from table_checks import data_dir

DAYS = [dt.date(2024, 3, d) for d in range(1, 11)]


def _row(meter, day, value, arrived=None, account="A1", **more):
    """All hours of a day at one value; ``arrived`` is the day in March on which the row came, the next one by default."""
    at = dt.datetime(2024, 3, arrived or DAYS[day].day + 1, 2)
    return wide_row(account, meter, "KWH", values={h: value for h in HOURS} | more.pop("values", {}), day=DAYS[day], received=at, **more)


def _wide(spark, rows):
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def test_totals_follow_late_rows_and_resends(spark):
    bad = {"qc": {h: "9" for h in HOURS}}
    rows = [
        _row("M1", 0, 1.0, 2), _row("M1", 0, 1.0, 2), _row("M2", 0, 2.0, 5),  # M2 comes late
        _row("M1", 0, 3.0, 7),  # replaces the first delivery of M1
        _row("M2", 0, 5.0, 9, **bad),  # replaces M2 by nothing
        _row("M1", 1, 1.0, 3, **bad),
    ]
    found = {(r.start_date.day, r.received_date.day): tuple(r)[2:] for r in usage_restatements(_wide(spark, rows)).collect()}
    assert found == {
        (1, 2): (24.0, 24, None), (1, 5): (72.0, 48, 48.0), (1, 7): (120.0, 48, 48.0), (1, 9): (72.0, 24, -48.0),
        (2, 3): (0.0, 0, None),
    }


def test_flat_runs_go_on_over_midnight_and_end_at_gaps(spark):
    rows = [
        _row("M1", 0, 2.0, values={1: 7.0}), _row("M1", 1, 2.0, values={20: 8.0}),  # from hour 2 to hour 19 of the next day
        _row("M1", 3, 2.0),  # a day is missing before it
        _row("M2", 0, 0.0, qc={12: "9"}), _row("M2", 1, 1.0, values={h: float(h) for h in HOURS}),
        _row("M3", 0, 1.0, values={h: h % 2 + 1.0 for h in HOURS}), wide_row("A1", "M4", "KWH", day=None),
    ]
    found = {r.meter_number: (r.run_hours, r.start_date, r.start_hour, r.hourly_usage) for r in longest_flat_run(clean_readings(_wide(spark, rows))).collect()}
    assert found == {"M1": (42, DAYS[0], 2, 2.0), "M2": (12, DAYS[0], 13, 0.0), "M3": (1, DAYS[0], 1, 2.0), "M4": (1, None, 1, 1.0)}


def test_peers_of_a_class(spark):
    # Average days of 24, 24, 48 and 240 kWh at home; one meter of no class.
    rows = [_row("M1", 0, 1.0), _row("M1", 1, 1.0), _row("M2", 0, 1.0), _row("M3", 0, 2.0), _row("M4", 0, 10.0), _row("M5", 0, 3.0)]
    homes = [("A1", m, "Residential", r, None) for m in ("M1", "M2", "M3", "M4") for r in ("R1", "R2")]
    found = peer_usage_comparison(clean_readings(_wide(spark, rows)), spark.createDataFrame(homes, REGISTRY_SCHEMA))
    assert {r.meter_number: tuple(r)[2:] for r in found.collect()} == {
        "M1": ("Residential", 24.0, 4, 36.0, 0.0), "M2": ("Residential", 24.0, 4, 36.0, 0.0),
        "M3": ("Residential", 48.0, 4, 36.0, 0.5), "M4": ("Residential", 240.0, 4, 36.0, 0.75), "M5": (None, 72.0, 1, 72.0, 0.0),
    }


def test_shares_in_the_earliest_of_equal_peaks(spark):
    rows = [
        _row("M1", 1, 1.0, values={5: 6.0, 9: 6.0}), _row("M2", 1, 1.0, account="A2", values={5: 2.0, 9: 2.0}),
        _row("M2", 2, 1.0, account="A2", values={3: 8.0}), _row("M3", 2, -1.0, account=None, values={3: 0.0}),
    ]
    found = {r.account_number: tuple(r)[1:] for r in coincident_peak_shares(clean_readings(_wide(spark, rows))).collect()}
    assert found == {"A1": (DAYS[1], 5, 6.0, 0.75, 6.0), "A2": (DAYS[1], 5, 2.0, 0.25, 8.0), None: (DAYS[1], 5, 0.0, 0.0, 0.0)}
    without = clean_readings(_wide(spark, [_row("M1", 1, -1.0)]))
    assert [tuple(r)[3:5] for r in coincident_peak_shares(without).collect()] == [(-1.0, None)]


def test_level_shift_on_the_day_of_the_change(spark):
    days = [dt.date(2024, 3, d) for d in range(1, 20)]
    rows = [wide_row("A1", "M1", "KWH", values=dict.fromkeys(HOURS, 1.0 if i < 9 else 3.0), day=d) for i, d in enumerate(days)]
    rows += [wide_row("A1", "M2", "KWH", day=d) for d in days]  # never changes
    rows += [wide_row("A1", "M3", "KWH", values={1: float(i)}, day=d) for i, d in enumerate(days[:13])]  # too few days
    rows += [wide_row("A1", "M4", "KWH", values={1: i % 2 * 5.0}, day=d) for i, d in enumerate(days[:15])]
    found = {r.meter_number: tuple(r)[1:] for r in usage_level_shifts(clean_readings(_wide(spark, rows))).collect()}
    assert found.keys() == {"M1", "M4"} and found["M1"] == (days[9], 24.0, 72.0, 48.0, pytest.approx(1.0))
    assert found["M4"][0] == days[7]  # two splits explain the same


def test_forecast_uses_earlier_days_only(spark):
    rows = [_row("M1", d, 2.0, values={8: 10.0, 9: -1.0}) for d in range(10)] + [_row("M2", 1, 0.0, qc={3: "9"}), _row("M9", 8, 5.0)]
    changed = [r if r[8] < DAYS[3] else _row(r[1], r[8].day - 1, 99.0) for r in rows]
    found, again = ([tuple(r) for r in meter_usage_forecast(clean_readings(_wide(spark, x))).collect()] for x in (rows, changed))
    assert sorted(found) == sorted(again) and len(found) == 2 * 7 * 24
    expected = {("M1", 8): 10.0, ("M1", 9): -1.0} | {("M2", h): 0.0 for h in HOURS}
    for meter, day, hour, predicted in found:
        assert day in DAYS[3:] and predicted == pytest.approx(expected.get((meter, hour), 2.0))


def test_forecast_beats_the_week_before(spark):
    path = data_dir("sf0.01")
    read = jobs.read_meter_days(spark, path)
    hours = clean_readings(read).groupBy("meter_number", "start_date", "interval_hour").agg(F.sum("interval_value").alias("u"))
    actual = {(r.meter_number, r.start_date, r.interval_hour): r.u for r in hours.collect()}
    ours, naive = collections.Counter(), collections.Counter()
    for r in jobs.meter_usage_forecast(spark, path).collect():
        now, before = (actual.get((r.meter_number, d, r.interval_hour)) for d in (r.start_date, r.start_date - dt.timedelta(7)))
        if now is not None and before is not None:
            ours[r.meter_number] += abs(r.predicted_usage - now)
            naive[r.meter_number] += abs(before - now)
    meters = [m for m, n in naive.items() if n > 0]
    assert len(meters) > 100 and sum(ours[m] < naive[m] for m in meters) > 0.8 * len(meters)


def test_no_rows_in_no_rows_out(spark):
    none = _wide(spark, [])
    clean, registry = clean_readings(none), spark.createDataFrame([], REGISTRY_SCHEMA)
    results = [usage_restatements(none), longest_flat_run(clean), peer_usage_comparison(clean, registry), coincident_peak_shares(clean), meter_usage_forecast(clean)]
    assert [r.count() for r in results] == [0] * 5
