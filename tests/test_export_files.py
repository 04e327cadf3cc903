"""From export files in folders to published readings and answers, run twice.

File names, meters and readings are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from fixtures import hand_registry, hand_wide
from meterfold.plans.export_files import export_files_to_answers
from meterfold.plans.clean import clean_readings
from meterfold.sources.daily_files import scan_wide_readings
from test_daily_files import BLOCKED, IDS, INTERLEAVED, QCS, VALUES, line


def _folder(tmp_path, files):
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return str(tmp_path)


def _meter(layout, number, values=VALUES):
    return line(layout, [IDS[0], number, *IDS[2:]], QCS, values)


def test_equal_names_in_two_folders_are_two_files(spark, tmp_path):
    row = lambda layout: ["|".join(layout), _meter(layout, "0007"), _meter(layout, "0007")]
    path = _folder(tmp_path, {
        "monday/a.dat": row(BLOCKED), "tuesday/a.dat": row(INTERLEAVED),
        "tuesday/b.dat": ["|".join(BLOCKED[:-1]), _meter(BLOCKED, "0008")], "c.dat": ["|".join(BLOCKED)], "empty.dat": [],
    })
    found = scan_wide_readings(spark, path)
    rows = found.wide.drop("received_at").collect()
    assert len(rows) == 4 and len(set(rows)) == 1 and rows[0].file_name == "a.dat" and rows[0].interval_20 == 1.5
    rejected = {r.file_name: r.missing for r in found.rejected.collect()}
    assert rejected.pop("b.dat") == ["Interval#24"] and set(rejected) <= {"empty.dat"}


PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from meterfold import jobs
spark = SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", 4).config("spark.ui.enabled", False).getOrCreate()
for job in (jobs.usage_answer_report, jobs.daily_answer_report, jobs.meter_load_profile_clusters, jobs.service_type_classifier):
    print(job.__name__, job(spark, sys.argv[1]).count())
"""


def test_jobs_start_in_a_session_without_settings(spark, tmp_path):
    hand_wide(spark).write.parquet(str(tmp_path / "meter_days.parquet"))
    hand_registry(spark).write.parquet(str(tmp_path / "meter_registry.parquet"))
    run = subprocess.run([sys.executable, "-c", PLAIN_SESSION, str(tmp_path)], capture_output=True, text=True, timeout=300,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    found = dict(l.split() for l in run.stdout.splitlines())
    n_meters = clean_readings(hand_wide(spark)).select("meter_number").distinct().count()
    assert found == {"usage_answer_report": "12", "daily_answer_report": "12", "meter_load_profile_clusters": str(n_meters),
                     "service_type_classifier": str(n_meters)}, run.stderr[-2000:]
