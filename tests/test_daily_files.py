"""Parsing raw daily files: binding by header name and the dirty-value rules.

The file names, meters and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from meterfold.plans.clean import clean_readings
from meterfold.schema import HOURS
from meterfold.sources.daily_files import parse_daily_files, read_export_files, scan_raw_text

DESCRIPTIVE = ["DT", "Meter Number", "Customer Account Number", "Serial Number", "Port", "Channel",
               "Conversion Factor", "Data Type", "Start Date", "Start Time"]
BLOCKED = DESCRIPTIVE + [f"QC#{h}" for h in HOURS] + [f"Interval#{h}" for h in HOURS]
INTERLEAVED = DESCRIPTIVE + [x for h in HOURS for x in (f"QC#{h}", f"Interval#{h}")]
AT = dt.datetime(2024, 3, 6, 1, 0, 0)


def line(layout, ids, qcs, values):
    cells = dict(zip(DESCRIPTIVE, ids))
    cells |= {f"QC#{h}": q for h, q in zip(HOURS, qcs)}
    cells |= {f"Interval#{h}": v for h, v in zip(HOURS, values)}
    return "|".join(cells[name] for name in layout)


IDS = ["D", "0007", "1000000001", "SN1", "1", "1", "1", "KWH", "2024-03-05", "0"]
QCS = ["3"] * 21 + [" 3", "3 ", "9"]
VALUES = ["1.5"] * 20 + ["abc", "NaN", "Infinity", "1,2"]


def files_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")


def test_both_layouts_give_the_same_rows(spark):
    blocked = [("a.dat", 1, "|".join(BLOCKED), AT), ("a.dat", 2, line(BLOCKED, IDS, QCS, VALUES), AT)]
    inter = [("b.dat", 1, "|".join(INTERLEAVED), AT), ("b.dat", 2, line(INTERLEAVED, IDS, QCS, VALUES), AT)]
    a = parse_daily_files(files_df(spark, blocked)).wide
    b = parse_daily_files(files_df(spark, inter)).wide
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    row = a.first()
    assert row.meter_number == "0007" and row.start_date == dt.date(2024, 3, 5) and row.port == 1
    assert [row[f"interval_{h}"] for h in (20, 21, 22, 23, 24)] == [1.5, None, None, None, None]
    clean = clean_readings(a)
    assert clean.count() == 20  # hours 21-23 lack a finite value, hour 24 has code 9
    assert {r.qc_code for r in clean.collect()} == {"3"}


def test_short_long_lines_dates_and_quarantine(spark):
    ids_us = IDS[:8] + ["03/05/2024", "0"]
    full = line(BLOCKED, ids_us, ["3"] * 24, ["2.0"] * 24)
    short = "|".join(full.split("|")[:40])
    rows = [
        ("c.dat", 1, "|".join(BLOCKED), AT),
        ("c.dat", 2, full + "|extra|fields", AT),
        ("c.dat", 3, short, AT),
        ("d.dat", 1, "|".join(BLOCKED[:-1]), AT),  # header lacks Interval#24
        ("d.dat", 2, full, AT),
    ]
    parsed = parse_daily_files(files_df(spark, rows))
    wide = parsed.wide.orderBy("start_time").collect()
    assert len(wide) == 2 and all(r.start_date == dt.date(2024, 3, 5) for r in wide)
    short_row = [r for r in wide if r.interval_24 is None][0]
    assert short_row.interval_6 == 2.0 and short_row.interval_7 is None
    reasons = sorted((r.file_name, r.line_no, r.reason) for r in parsed.quarantine.collect())
    assert reasons == [("c.dat", 2, "field_count"), ("c.dat", 3, "field_count"), ("d.dat", 2, "header")]


def test_repeated_delivery_adds_nothing(spark):
    rows = [("e.dat", 1, "|".join(BLOCKED), AT), ("e.dat", 2, line(BLOCKED, IDS, QCS, VALUES), AT)]
    later = [(f, n, text, AT + dt.timedelta(days=2)) for f, n, text, _ in rows]
    once = clean_readings(parse_daily_files(files_df(spark, rows)).wide)
    twice = clean_readings(parse_daily_files(files_df(spark, rows + later)).wide)
    assert once.count() == twice.count() == 20


def test_scan_raw_text_keeps_empty_fields(spark):
    rows = [("f.dat", 1, "A|B|C", AT), ("f.dat", 2, "x||", AT)]
    got = scan_raw_text(files_df(spark, rows)).first()
    assert got.fields == ["x", "", ""] and got.n_fields == 3 and got.header_fields == 3


def test_files_are_read_from_a_path(spark, tmp_path):
    rows = {
        "a.dat": ["|".join(BLOCKED)] + [line(BLOCKED, [*IDS[:1], f"{i:04d}", *IDS[2:]], QCS, VALUES) for i in range(30)],
        "b.dat": ["|".join(INTERLEAVED), line(INTERLEAVED, IDS, QCS, VALUES)],
    }
    for name, lines in rows.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")  # several blocks a file
    try:
        files = read_export_files(spark, str(tmp_path))
        found = sorted((r.file_name, r.line_no, r.line) for r in files.collect())
        meters = [r.meter_number for r in parse_daily_files(files).wide.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(name, i, text) for name, lines in sorted(rows.items()) for i, text in enumerate(lines, 1)]
    assert sorted(meters) == sorted([f"{i:04d}" for i in range(30)] + ["0007"])
