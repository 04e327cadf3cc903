"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterfold.schema import USAGE_DECIMAL

# Characters removed around quality codes.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# The same set as a Spark SQL expression, for projections written as SQL text.
WHITESPACE_SQL_EXPR = "concat(' ', char(9), char(10), char(13), char(12), char(11))"


def trimmed_sql(expr: str) -> str:
    """SQL text: ``expr`` without surrounding white space."""
    return f"trim(BOTH {WHITESPACE_SQL_EXPR} FROM {expr})"


def finite_double_sql(expr: str) -> str:
    """SQL text: ``expr`` parsed as a finite double, else null."""
    t = trimmed_sql(expr)
    pattern = NUMBER_PATTERN.replace("\\", "\\\\")  # SQL string literals unescape backslashes
    return (
        f"CASE WHEN {t} RLIKE '{pattern}' AND abs(try_cast({t} AS DOUBLE)) < double('inf') "
        f"THEN try_cast({t} AS DOUBLE) END"
    )


def trimmed(c: Column | str) -> Column:
    """Remove surrounding white space; null stays null, empty stays empty."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def finite_double(text: Column) -> Column:
    """Parse text as a finite double; anything else (abc, NaN, 1,2, empty) is null."""
    t = trimmed(text)
    d = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def is_missing_value(value: Column) -> Column:
    """True for a null or NaN reading."""
    return value.isNull() | F.isnan(value)


def exact(value: Column) -> Column:
    """A reading as an exact decimal rounded to six places."""
    return value.cast(USAGE_DECIMAL)


def usage(value: Column | str = "interval_value") -> Column:
    """Exact sum of readings; null over no rows."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(exact(v))


def as_double(c: Column) -> Column:
    return c.cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hours_since_midnight_utc(ts: Column, day: Column) -> Column:
    """Hours from midnight UTC at the start of ``day`` to the instant ``ts``."""
    return (F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(86_400_000_000)) / F.lit(3_600_000_000.0)


def usage_text(total: Column) -> Column:
    """Render an exact usage with exactly three decimals, e.g. 1234.500."""
    return F.round(total, 3).cast("decimal(38,3)").cast("string")
