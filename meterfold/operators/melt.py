"""Wide-to-long reshaping of daily meter rows.

A wide row holds one meter channel for one day: ten descriptive columns and
24 (quality code, reading) pairs. The melt turns it into exactly 24 rows with
``inline(array(struct, ...))``, a single Generate node that stays inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterfold.functions.columns import finite_double_sql, trimmed_sql
from meterfold.functions.sql import CELLS_SQL, IDS_SQL, NUMBER_REGEX_SQL, WHITESPACE_SQL
from meterfold.schema import DESCRIPTIVE_COLUMNS, HOURS


def _hour_cells(fields: dict[str, callable]) -> str:
    """SQL text of ``inline(array(named_struct(...) per hour))``; built as one expression
    so a 24-hour projection costs one call into the JVM."""
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{name}', {make(h)}" for name, make in fields.items()) + ")" for h in HOURS
    )
    return f"inline(array({structs}))"


def melt_hourly(
    wide: DataFrame,
    id_cols: Sequence[str] = DESCRIPTIVE_COLUMNS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """24 rows per wide row: ids, ``interval_hour``, trimmed ``qc_code``, ``interval_value``.

    Nothing is filtered: null codes, null or NaN readings and repeated input
    rows all produce rows. ``extra_cols`` are carried after the ids.
    """
    cells = _hour_cells(
        {
            "interval_hour": lambda h: str(h),
            "qc_code": lambda h: trimmed_sql(f"qc_{h}"),
            "interval_value": lambda h: f"interval_{h}",
        }
    )
    return wide.selectExpr(*[f"`{c}`" for c in (*id_cols, *extra_cols)], cells)


def melt_labeled(
    wide: DataFrame,
    id_cols: Sequence[str] = tuple(c for c in DESCRIPTIVE_COLUMNS if c != "start_time"),
    interval_hour_col: str = "interval_hour",
    interval_value_col: str = "interval_value",
    qc_code_col: str = "qc_code",
    qcc_value_col: str = "qcc_value",
) -> DataFrame:
    """24 rows per wide row, naming each cell's source slot.

    ``qc_code_col`` holds the slot label ``QC#<hour>`` and ``qcc_value_col``
    the quality code read as a number (null when empty or not numeric).
    """
    cells = _hour_cells(
        {
            interval_hour_col: lambda h: str(h),
            interval_value_col: lambda h: f"interval_{h}",
            qc_code_col: lambda h: f"'QC#{h}'",
            qcc_value_col: lambda h: finite_double_sql(f"qc_{h}"),
        }
    )
    return wide.selectExpr(*[f"`{c}`" for c in id_cols], cells)


def project_columns(long: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the chosen columns of a long table, in the given order."""
    return long.select(*cols)


def melt_hourly_sql(source: str = "meter_days", extra: str = "") -> str:
    """SQL text of the hourly melt of ``source`` (a table name or a parenthesised query)."""
    return f"""
SELECT {IDS_SQL}, CAST(c.h AS INTEGER) AS interval_hour, trim(c.q, {WHITESPACE_SQL}) AS qc_code,
       c.v AS interval_value{extra}
FROM {source} AS w, unnest([{CELLS_SQL}]) AS t(c)
"""


MELT_HOURLY_SQL = melt_hourly_sql()

MELT_LABELED_SQL = f"""
SELECT dt, meter_number, account_number, serial_number, port, channel, conversion_factor, data_type,
       start_date, CAST(c.h AS INTEGER) AS interval_hour, c.v AS interval_value, 'QC#' || c.h AS qc_code,
       CASE WHEN regexp_full_match(trim(c.q, {WHITESPACE_SQL}), {NUMBER_REGEX_SQL})
            THEN TRY_CAST(trim(c.q, {WHITESPACE_SQL}) AS DOUBLE) END AS qcc_value
FROM meter_days, unnest([{CELLS_SQL}]) AS t(c)
"""
