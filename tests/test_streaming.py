"""Streaming jobs: stop and restart from the checkpoint without loss or repeats.

Input rows are the hand-made fixture, landed as files in two arrival runs.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _rows_in_state(query):
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_daily_files_ingest_takes_each_file_name_once(spark):
    from test_daily_files import AT, BLOCKED, IDS, QCS, VALUES, line

    from meterfold.streaming import daily_files

    work = tempfile.mkdtemp(prefix="ingest-test-")
    landing, out, ck = (os.path.join(work, p) for p in ("landing", "out", "ck"))
    schema = daily_files.LINES_SCHEMA
    first = [("g.dat", 1, "|".join(BLOCKED), AT), ("g.dat", 2, line(BLOCKED, IDS, QCS, VALUES), AT),
             ("g.dat", 3, "D|short", AT)]
    changed = line(BLOCKED, IDS, ["3"] * 24, ["4.0"] * 24)
    again = [("g.dat", 1, "|".join(BLOCKED), AT + dt.timedelta(days=1)),
             ("g.dat", 2, changed, AT + dt.timedelta(days=1))]  # same name again: skipped
    _land(spark.createDataFrame(first, schema), landing, "0001")
    source = os.path.join(landing, "*")
    daily_files.start_daily_files_ingest(daily_files.file_lines_stream(spark, source, 1), out, ck).awaitTermination()
    _land(spark.createDataFrame(again, schema), landing, "0002")
    daily_files.start_daily_files_ingest(daily_files.file_lines_stream(spark, source, 1), out, ck).awaitTermination()
    got = daily_files.read_ingested(spark, out)
    assert got.count() == 20 and {r.interval_value for r in got.collect()} == {1.5}
    quarantined = daily_files.read_quarantine(spark, out).collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(3, "field_count")]


def test_daily_files_ingest_takes_a_delivery_in_parts(spark):
    from test_daily_files import AT, BLOCKED, IDS, QCS, VALUES, line

    from meterfold.streaming import daily_files

    work = tempfile.mkdtemp(prefix="ingest-test-")
    landing, out, ck = (os.path.join(work, p) for p in ("landing", "out", "ck"))
    parts = [
        [("g.dat", 1, "|".join(BLOCKED), AT), ("g.dat", 2, line(BLOCKED, IDS, QCS, VALUES), AT)],
        [("g.dat", 3, line(BLOCKED, IDS, ["3"] * 24, ["4.0"] * 24), AT)],
    ]
    for i, part in enumerate(parts):
        _land(spark.createDataFrame(part, daily_files.LINES_SCHEMA), landing, f"{i:04d}")
        lines = daily_files.file_lines_stream(spark, os.path.join(landing, "*"), 1)
        daily_files.start_daily_files_ingest(lines, out, ck).awaitTermination()
    assert sorted({r.interval_value for r in daily_files.read_ingested(spark, out).collect()}) == [1.5, 4.0]
    assert daily_files.read_quarantine(spark, out).count() == 0
