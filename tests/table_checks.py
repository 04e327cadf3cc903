"""DuckDB views over the test tables, and comparison of results with SQL.

The folder holding the table folders (sf0.001, sf0.01, sf0.1, odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("meter_days", "meter_registry", "daily_files")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, rel: float = 1e-9):
    """Multiset equality with floats compared to a relative tolerance."""
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def _normalized_select(con: duckdb.DuckDBPyConnection, view: str) -> str:
    cols = con.execute(f"DESCRIBE {view}").fetchall()
    exprs = []
    for i, (name, dtype, *_rest) in enumerate(cols):
        ref = f'"{name}"'
        if dtype in ("DOUBLE", "FLOAT") or dtype.startswith("DECIMAL"):
            ref = f"round(CAST({ref} AS DOUBLE), 6)"
        elif dtype == "TIMESTAMP WITH TIME ZONE":
            ref = f"CAST({ref} AS TIMESTAMP)"
        exprs.append(f"{ref} AS c{i}")
    return f"SELECT {', '.join(exprs)} FROM {view}"


def assert_matches_sql(con: duckdb.DuckDBPyConnection, df, sql: str) -> None:
    """The DataFrame holds exactly the rows of ``sql`` as a multiset, with the same column names."""
    con.register("actual_rows", df.toArrow())
    con.execute(f"CREATE OR REPLACE TEMP VIEW expected_rows AS {sql}")
    expected_names = [c[0] for c in con.execute("DESCRIBE expected_rows").fetchall()]
    assert df.columns == expected_names
    a, e = _normalized_select(con, "actual_rows"), _normalized_select(con, "expected_rows")
    n_a, n_e = con.execute(f"SELECT (SELECT count(*) FROM actual_rows), (SELECT count(*) FROM expected_rows)").fetchone()
    assert n_a == n_e, f"{n_a} rows != {n_e} expected"
    missing = con.execute(f"SELECT * FROM ({e} EXCEPT ALL {a}) LIMIT 5").fetchall()
    extra = con.execute(f"SELECT * FROM ({a} EXCEPT ALL {e}) LIMIT 5").fetchall()
    assert not missing and not extra, f"missing {missing}, unexpected {extra}"
