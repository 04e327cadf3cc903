"""Parsing of the pipe-delimited daily export files.

The raw files arrive as lines (file_name, line_no, line, received_at); a
delivery is one (file_name, received_at). Line 1 of each delivery is a
header naming its fields, in one of two layouts, so fields are bound by
name: the header is turned once per delivery into the position of every
wanted field, and each data line picks its fields by those positions.
Header positions are one small row per delivery; the join that brings them
to the lines is left to adaptive execution, which broadcasts them after
measuring and splits a skewed file's lines otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterfold.functions.columns import finite_double_sql, trimmed, trimmed_sql
from meterfold.plans.clean import clean_readings_sql
from meterfold.schema import FILE_DATE_FORMATS, FILE_FIELD_NAMES, WIDE_SCHEMA
from meterfold.session import checkpointed

DELIVERY = ["file_name", "received_at"]

# What tells files in folders apart: two may have the same name.
FILE = ["file_path", *DELIVERY]

INT_PATTERN = r"^[+-]?[0-9]+$"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the pipe-delimited files in the folder ``path`` and the folders inside it.

    Columns: ``file_path, file_name, line_no, line, received_at``. A file's
    modification time stands for its delivery. Large files are read in
    several blocks, each numbered from where the blocks before it end, so no
    task needs a whole file. The places of the blocks are found once, by a first
    pass over the files that keeps a row per block.
    """
    block = ["file_path", "block"]
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("place"),
    )
    blocks = lines.groupBy(*block).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = checkpointed(blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    line_no = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(begun, block).select("file_path", "file_name", line_no.alias("line_no"), "line", "received_at")


def split_fields(line: Column) -> Column:
    """Split a line on '|', keeping empty and trailing fields."""
    return F.split(line, r"\|", -1)


def scan_raw_text(files: DataFrame) -> DataFrame:
    """One row per data line with its raw fields and its delivery's header field count."""
    lines = files.select(*DELIVERY, "line_no", split_fields(F.col("line")).alias("fields"))
    headers = lines.where(F.col("line_no") == 1).select(
        *DELIVERY, F.size("fields").cast("int").alias("header_fields")
    )
    data = lines.where(F.col("line_no") != 1)
    return data.join(headers, DELIVERY, "left").select(
        "file_name",
        "received_at",
        "line_no",
        "fields",
        F.size("fields").cast("int").alias("n_fields"),
        "header_fields",
    )


def header_positions(files: DataFrame, delivery: Sequence[str] = DELIVERY) -> DataFrame:
    """Per delivery: the header's field count, each wanted field's position, names it lacks, and validity.

    A position is 0 when the header lacks the name; such a header is invalid.
    """
    headers = files.where(F.col("line_no") == 1).select(
        *delivery, F.transform(split_fields(F.col("line")), lambda x: trimmed(x)).alias("header")
    )
    positions = "named_struct(" + ", ".join(
        f"'{col}', CAST(array_position(header, '{name}') AS INT)" for col, name in FILE_FIELD_NAMES.items()
    ) + ") AS pos"
    missing = "array_except(array(" + ", ".join(f"'{name}'" for name in FILE_FIELD_NAMES.values()) + "), header) AS missing"
    return headers.selectExpr(*delivery, "CAST(size(header) AS INT) AS header_fields", positions, missing).selectExpr(
        "*", "size(missing) = 0 AS valid_header"
    )


def _typed_sql(col: str, dtype: str) -> str:
    """SQL text of one wide column taken from a line's fields by header position."""
    v = f"nullif(try_element_at(fields, pos.`{col}`), '')"
    if col == "start_date":
        t = trimmed_sql(v)
        return "coalesce(" + ", ".join(f"try_to_date({t}, '{fmt}')" for fmt in FILE_DATE_FORMATS) + ")"
    if dtype == "int":
        t = trimmed_sql(v)
        return f"CASE WHEN {t} RLIKE '{INT_PATTERN}' THEN try_cast({t} AS INT) END"
    if dtype == "double":
        return finite_double_sql(v)
    return v


@dataclass
class ParsedFiles:
    """Wide rows parsed from valid deliveries, lines set aside, and deliveries rejected for their header."""

    wide: DataFrame
    quarantine: DataFrame
    rejected: DataFrame


def parse_daily_files(
    files: DataFrame, delivery: Sequence[str] = DELIVERY, headers: DataFrame | None = None, named: bool = False
) -> ParsedFiles:
    """Bind each data line's fields by its delivery's header names.

    Empty fields are null; numbers that are not finite are null; Start Date
    is read in either known format. Short lines get nulls for the missing
    trailing fields and extra trailing fields are ignored, but both are also
    recorded in the quarantine, as are all lines of a delivery that has no
    header or one that lacks a wanted name. ``rejected`` lists each header that
    lacks names, with these names.

    ``delivery`` names the columns that tell deliveries apart, ``headers`` holds
    their first lines if the caller has them at hand, and ``named`` keeps
    ``file_name`` in the wide rows.
    """
    positions = header_positions(files if headers is None else headers, delivery)
    lines = files.where(F.col("line_no") != 1).select(
        *delivery, "line_no", "line", split_fields(F.col("line")).alias("fields")
    )
    bound = lines.join(positions.drop("missing"), list(delivery), "left").withColumn("valid_header", F.coalesce("valid_header", F.lit(False)))
    types = {f.name: f.dataType.simpleString() for f in WIDE_SCHEMA.fields}
    wide = bound.where("valid_header").selectExpr(
        *["file_name"] * named,
        *[f"{_typed_sql(c, types[c])} AS `{c}`" for c in FILE_FIELD_NAMES],
        "received_at",
    )
    n_fields = F.size("fields").cast("int")
    reason = F.when(~F.col("valid_header"), "header").when(n_fields != F.col("header_fields"), "field_count")
    quarantine = (
        bound.select(*delivery, "line_no", "line", n_fields.alias("n_fields"), "header_fields", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    rejected = positions.where("not valid_header").select(*delivery, "header_fields", "missing")
    return ParsedFiles(wide=wide, quarantine=quarantine, rejected=rejected)


def scan_wide_readings(spark: SparkSession, path: str) -> ParsedFiles:
    """Typed wide readings of the pipe-delimited files in a folder, one row per data line.

    ``wide`` holds ``file_name``, the 58 fields of the line in either layout, and
    the file's modification time as ``received_at``. Files are told apart by their
    full path, so equal names in two folders are two files. Nothing is filtered;
    repeated lines and files stay. A file whose first line lacks a field name
    gives no rows and is listed in ``rejected``; an empty file gives nothing.
    """
    files = read_export_files(spark, path)
    headers = checkpointed(files.where("line_no = 1"))  # one line a file, needed by every result
    return parse_daily_files(files, FILE, headers, named=True)


def _field_sql(col: str, dtype: str) -> str:
    v = f"nullif(fields[list_position(header, '{FILE_FIELD_NAMES[col]}')], '')"
    t = f"trim({v})"
    if col == "start_date":
        return f"coalesce(CAST(try_strptime({t}, '%Y-%m-%d') AS DATE), CAST(try_strptime({t}, '%m/%d/%Y') AS DATE))"
    if dtype == "int":
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
    if dtype == "double":
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
        )
    return v


_TYPES = {f.name: f.dataType.simpleString() for f in WIDE_SCHEMA.fields}

# Wide rows of valid deliveries, fields bound by header name.
DAILY_FILES_WIDE_SQL = f"""
SELECT {", ".join(f"{_field_sql(c, _TYPES[c])} AS {c}" for c in FILE_FIELD_NAMES)}, received_at
FROM (
  SELECT l.file_name, l.received_at, string_split(l.line, '|') AS fields, h.header
  FROM daily_files AS l
  JOIN (SELECT file_name, received_at, list_transform(string_split(line, '|'), lambda x: trim(x)) AS header
        FROM daily_files WHERE line_no = 1) AS h
    ON l.file_name = h.file_name AND l.received_at = h.received_at
  WHERE l.line_no <> 1
) AS bound
WHERE {" AND ".join(f"list_position(header, '{n}') IS NOT NULL" for n in FILE_FIELD_NAMES.values())}
"""

SCAN_RAW_TEXT_SQL = """
SELECT l.file_name, CAST(l.received_at AS TIMESTAMP) AS received_at, l.line_no, string_split(l.line, '|') AS fields,
       CAST(len(string_split(l.line, '|')) AS INTEGER) AS n_fields,
       CAST(len(string_split(h.line, '|')) AS INTEGER) AS header_fields
FROM daily_files AS l
LEFT JOIN (SELECT * FROM daily_files WHERE line_no = 1) AS h
  ON l.file_name = h.file_name AND l.received_at = h.received_at
WHERE l.line_no <> 1
"""

CLEAN_DAILY_FILES_SQL = clean_readings_sql(f"({DAILY_FILES_WIDE_SQL})")

DAILY_FILES_QUARANTINE_SQL = f"""
SELECT file_name, CAST(received_at AS TIMESTAMP) AS received_at, line_no, line, n_fields, header_fields, reason FROM (
  SELECT l.file_name, l.received_at, l.line_no, l.line,
         CAST(len(string_split(l.line, '|')) AS INTEGER) AS n_fields,
         CAST(len(h.header) AS INTEGER) AS header_fields,
         CASE WHEN h.header IS NULL OR NOT ({" AND ".join(f"list_position(h.header, '{n}') IS NOT NULL" for n in FILE_FIELD_NAMES.values())})
              THEN 'header'
              WHEN len(string_split(l.line, '|')) <> len(h.header) THEN 'field_count' END AS reason
  FROM daily_files AS l
  LEFT JOIN (SELECT file_name, received_at, list_transform(string_split(line, '|'), lambda x: trim(x)) AS header
        FROM daily_files WHERE line_no = 1) AS h
    ON l.file_name = h.file_name AND l.received_at = h.received_at
  WHERE l.line_no <> 1
) AS q WHERE reason IS NOT NULL
"""
