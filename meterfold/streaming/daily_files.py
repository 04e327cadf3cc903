"""Streaming ingest of the raw daily files, each file name once.

Lines of new deliveries (file_name, line_no, line, received_at) land as
Parquet files in arrival order. A ledger holds the delivery time and header of
every file name taken so far. Each micro-batch keeps the lines of a name's first
delivery, which may be spread over batches if its header comes first, and skips
later deliveries of that name. It parses the lines by header name, records
malformed ones in a quarantine, and adds to the clean table only rows it does
not already hold. A replayed batch therefore adds nothing twice, and the ledger
is written last, so a batch interrupted before it is redone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterfold.plans.clean import passing_readings
from meterfold.plans.incremental import append_by_day, path_exists, stored_days, unstored_rows
from meterfold.schema import CLEAN_COLUMNS
from meterfold.session import checkpointed
from meterfold.sources.daily_files import CLEAN_DAILY_FILES_SQL, parse_daily_files

LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def file_lines_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Daily file lines from Parquet files landing in ``landing``, oldest first."""
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _wanted_lines(spark: SparkSession, lines: DataFrame, ledger: str) -> DataFrame:
    """Lines of the first delivery of each file name.

    If a delivery began in an earlier batch, its header line comes from the ledger.
    """
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    if not path_exists(spark, ledger):
        return lines.join(first, ["file_name", "received_at"], "left_semi")
    known = spark.read.parquet(ledger).groupBy("file_name").agg(F.min("received_at").alias("received_at"), F.max("header").alias("line"))
    begun = known.select("file_name", "received_at")
    unseen = first.join(known, ["file_name"], "left_anti")
    wanted = lines.join(unseen.unionByName(begun), ["file_name", "received_at"], "left_semi")
    headers = known.where("line is not null").join(wanted, ["file_name"], "left_semi")
    return wanted.unionByName(headers.withColumn("line_no", F.lit(1).cast("bigint"))).distinct()


def ingest_batch(spark: SparkSession, lines: DataFrame, work: str, batch_id: int) -> None:
    """Parse, quarantine and merge one batch of delivered lines."""
    store, quarantine, ledger = (os.path.join(work, p) for p in ("clean", "quarantine", "ingested_files"))
    new_lines = checkpointed(_wanted_lines(spark, lines, ledger))
    parsed = parse_daily_files(new_lines)
    parsed.quarantine.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(quarantine)

    candidates = checkpointed(passing_readings(parsed.wide))
    days = [r[0] for r in candidates.select("start_date").distinct().collect()]
    append_by_day(unstored_rows(candidates, stored_days(spark, store, days)), store)
    header = F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header")
    new_lines.groupBy("file_name", "received_at").agg(header).write.mode("append").parquet(ledger)


def start_daily_files_ingest(lines: DataFrame, work: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the ingest over a stream of delivered lines; outputs live under ``work``."""
    spark = lines.sparkSession

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: ingest_batch(spark, batch, work, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    """The clean table built by the ingest, in the 13-column order."""
    return spark.read.parquet(os.path.join(work, "clean")).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Quarantined lines, one row per delivered line even if a batch was replayed."""
    q = spark.read.parquet(os.path.join(work, "quarantine"))
    return q.drop("batch_id").dropDuplicates(["file_name", "received_at", "line_no"])


STREAM_DAILY_FILES_INGEST_SQL = CLEAN_DAILY_FILES_SQL
