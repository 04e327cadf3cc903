"""From a folder of export files to published clean readings and a usage report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterfold.plans.clean import clean_readings
from meterfold.plans.report import usage_answer_report
from meterfold.sources import sinks
from meterfold.sources.daily_files import scan_wide_readings


def export_files_to_answers(spark: SparkSession, files: str, registry: DataFrame, output: str) -> DataFrame:
    """Clean the export files in the folder ``files``, publish the result and answer the usage questions.

    In the folder ``output`` it writes ``readings`` (one sorted Parquet file),
    ``readings_csv``, ``registry`` and ``report`` (CSV with a header),
    ``quarantine`` (lines with a wrong number of fields or under a rejected header)
    and ``rejected_files``. The answers come from the published readings and
    registry. Each folder replaces that of an earlier run; a file delivered
    twice adds nothing.
    """
    at = {name: os.path.join(output, name) for name in ("readings", "readings_csv", "registry", "report", "quarantine", "rejected_files")}
    parsed = scan_wide_readings(spark, files)
    sinks.replacing(parsed.rejected, at["rejected_files"]).parquet(at["rejected_files"])
    sinks.replacing(parsed.quarantine, at["quarantine"]).parquet(at["quarantine"])
    sinks.export_clean(clean_readings(parsed.wide), at["readings"], at["readings_csv"])
    sinks.publish_registry(registry, at["registry"])

    published = sinks.read_clean_parquet(spark, at["readings"]), sinks.read_registry_csv(spark, at["registry"])
    report = usage_answer_report(*published)
    sinks.write_report_csv(report, at["report"])
    return sinks.read_csv(spark, at["report"], report.schema)
