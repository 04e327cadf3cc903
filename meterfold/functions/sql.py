"""Fragments shared by the reference SQL kept beside each job.

The reference SQL states in DuckDB's dialect what a job returns, over views
named after the stored tables (``meter_days``, ``meter_registry``,
``daily_files``); the test suite compares each job with it.
"""

from __future__ import annotations

from meterfold.schema import ACCEPTED_DATA_TYPES, DESCRIPTIVE_COLUMNS, HOURS

# White space removed around quality codes: space, tab, LF, CR, FF, VT.
WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

NUMBER_REGEX_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

ACCEPTED_SQL = ", ".join(f"'{t}'" for t in ACCEPTED_DATA_TYPES)

IDS_SQL = ", ".join(DESCRIPTIVE_COLUMNS)

CELLS_SQL = ", ".join(f"{{'h': {h}, 'q': qc_{h}, 'v': interval_{h}}}" for h in HOURS)


def usage_sql(value: str = "interval_value") -> str:
    """Exact sum of readings as six-place decimals."""
    return f"sum(CAST({value} AS DECIMAL(18,6)))"


def as_double_sql(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE)"


def with_clean(body: str) -> str:
    """Prefix ``body`` with the clean readings as a CTE named ``clean``."""
    from meterfold.plans.clean import CLEAN_READINGS_SQL

    return f"WITH clean AS ({CLEAN_READINGS_SQL})\n{body}"
