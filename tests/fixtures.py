"""Small hand-checkable tables built in the tests.

All meter numbers, accounts and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from meterfold.schema import HOURS, REGISTRY_SCHEMA, WIDE_SCHEMA

DAY = dt.date(2024, 3, 5)
ARRIVED = dt.datetime(2024, 3, 6, 2, 0, 0)


def wide_row(account, meter, data_type, qc=None, values=None, received=ARRIVED, day=DAY, channel=1, serial=None):
    """One wide row: every hour QC '3' and value 1.0 unless overridden per hour."""
    qc = {h: "3" for h in HOURS} | (qc or {})
    values = {h: 1.0 for h in HOURS} | (values or {})
    return (
        ("D", meter, account, serial or f"S{meter}", 1, channel, 1.0, data_type, day, 0)
        + tuple(qc[h] for h in HOURS)
        + tuple(values[h] for h in HOURS)
        + (received,)
    )


def hand_wide(spark):
    """Seven wide rows covering the cleaning rules, one day."""
    rows = [
        wide_row("A1", "M01", "KWH", values={7: 5.0}),
        wide_row("A1", "M01", "KWH", values={7: 5.0}),  # exact copy
        wide_row("A1", "M02", "UNITS", qc={3: "9", 4: None}, values={5: None}),
        wide_row("A2", "M03", "Reverse Energy in Wh"),
        wide_row("A2", "M04", "KWH", qc={h: "9" for h in HOURS}),
        wide_row("A3", "M05", "Signed Net in Watts", values={12: -2.0}),
        wide_row("A4", "M06", "Fwd Consumption in Watts", values={1: None} | {h: 0.5 for h in range(2, 25)}),
    ]
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def hand_registry(spark):
    rows = [
        ("A1", "M01", "Residential", "R1", dt.date(2020, 1, 1)),
        ("A1", "M01", "Residential", "R1", dt.date(2020, 1, 1)),
        ("A1", "M02", "Residential", "R1", dt.date(2020, 1, 1)),
        ("A5", "M07", "Residential", "R2", dt.date(2021, 1, 1)),
        ("A2", "M03", "Commercial", "C1", dt.date(2019, 1, 1)),
        ("A2", "M04", "Commercial", "C1", dt.date(2019, 1, 1)),
        ("A3", "M05", "Commercial", "C2", dt.date(2019, 1, 1)),
    ]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)
