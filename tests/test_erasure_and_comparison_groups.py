"""Erasing an account from stored tables, and matching meters by their average day.

All accounts, meters and readings are made up for the tests.
"""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from fixtures import hand_registry, hand_wide, wide_row
from meterfold.operators.quality import quarantine_rejected_readings
from meterfold.plans import erasure
from meterfold.plans.clean import clean_readings
from meterfold.schema import WIDE_SCHEMA
from table_checks import assert_same_rows


def _report(spark, folder, account="A1"):
    return {r.table_name: (r.rows_removed, r.rows_left) for r in erasure.erase_account(spark, folder, account).collect()}


@pytest.fixture
def stored(spark, tmp_path):
    """A folder with the three tables, one row of a meter without an account among them, and the clean readings."""
    wide = hand_wide(spark).union(spark.createDataFrame([wide_row(None, "M01", "KWH")], WIDE_SCHEMA))
    clean, folder = clean_readings(wide), str(tmp_path / "tables")
    erasure.store_rows(clean, folder, "clean_readings")
    erasure.store_rows(quarantine_rejected_readings(wide), folder, "rejected_readings")
    erasure.store_rows(hand_registry(spark), folder, "registry")
    return folder, clean


def test_erased_account_is_gone_from_every_file(spark, stored, tmp_path):
    folder, clean = stored
    assert _report(spark, folder) == {"clean_readings": (45, 71), "rejected_readings": (27, 49), "registry": (3, 4)}
    others = clean.where("NOT account_number <=> 'A1'")
    assert_same_rows(erasure.read_rows(spark, folder, "clean_readings").collect(), others.collect())
    tables = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    assert not any("A1" in t["account_number"].to_pylist() for t in tables if "account_number" in t.column_names)


def test_erasing_again_removes_nothing(spark, stored):
    folder, _ = stored
    _report(spark, folder)
    assert _report(spark, folder) == {"clean_readings": (0, 71), "rejected_readings": (0, 49), "registry": (0, 4)}


def test_erased_account_stays_out_when_its_rows_come_again(spark, stored):
    folder, clean = stored
    _report(spark, folder)
    erasure.store_rows(clean.where("account_number = 'A1' OR meter_number = 'M05'"), folder, "clean_readings", add=True)
    added = erasure.read_rows(spark, folder, "clean_readings")
    assert (added.count(), added.where("account_number = 'A1'").count()) == (71 + 24, 0)
    erasure.store_rows(clean, folder, "clean_readings")
    assert erasure.read_rows(spark, folder, "clean_readings").count() == 71


def test_tables_without_rows_are_reported(spark, tmp_path):
    folder = str(tmp_path / "tables")
    for name, schema in erasure.TABLES.items():
        erasure.store_rows(spark.createDataFrame([], schema), folder, name)
    assert [tuple(r) for r in erasure.erase_account(spark, folder, "A1").collect()] == [("registry", None, 0, 0)]
