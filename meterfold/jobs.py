"""Job entry points: each takes a session and the folder holding the tables.

Every job reads ``meter_days``, ``meter_registry`` or ``daily_files`` from
``tables_dir`` and returns its result as a DataFrame. Jobs that publish
files write them to ``folder``, by default a new one under the session's shared
checkpoint folder, and return what they wrote, read back. The incremental jobs go
on from what an earlier call left in the same ``folder``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.operators import approx, billing, changes, comparison_groups, flat_runs, forecast, level_shifts, peers, profiles, quality
from meterfold.operators import registry as reg, timeseries, usage
from meterfold.operators.filters import lookup_account
from meterfold.operators.melt import melt_hourly as _melt_hourly
from meterfold.operators.melt import melt_labeled as _melt_labeled
from meterfold.plans import erasure, incremental, report
from meterfold.plans.clean import clean_days, clean_readings, hourly_readings, sort_readings
from meterfold.plans.clean import preview_rows as clean_preview
from meterfold.plans.clean import clean_readings_as_coded as _as_coded
from meterfold.functions.sql import usage_sql, with_clean
from meterfold.schema import CLEAN_COLUMNS
from meterfold.session import run_folder
from meterfold.sources import sinks
from meterfold.sources.daily_files import parse_daily_files, scan_raw_text as _scan_raw_text
from meterfold.sources.tables import read_daily_files, read_meter_days, read_registry

# Account traced by the account lookup unless another is given.
DEFAULT_ACCOUNT = "7300000001"


def _output(spark: SparkSession, job: str, folder: str | None) -> str:
    return folder or run_folder(spark, job)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_readings(read_meter_days(spark, tables_dir))


# Cleaning and export


def clean_meter_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Clean the wide readings; write them sorted as one Parquet and one CSV file."""
    out = _output(spark, "clean_meter_readings", folder)
    parquet_path, csv_path = os.path.join(out, "parquet"), os.path.join(out, "csv")
    sinks.export_clean(_clean(spark, tables_dir), parquet_path, csv_path)
    return spark.read.parquet(parquet_path)


def clean_daily_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Parse the raw daily files by header name, clean them, write Parquet, CSV and a quarantine."""
    out = _output(spark, "clean_daily_files", folder)
    parsed = parse_daily_files(read_daily_files(spark, tables_dir))
    parsed.quarantine.write.parquet(os.path.join(out, "quarantine"))
    parquet_path = os.path.join(out, "parquet")
    sinks.export_clean(clean_readings(parsed.wide), parquet_path, os.path.join(out, "csv"))
    return spark.read.parquet(parquet_path)


def daily_files_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the raw daily files set aside while parsing, with the reason."""
    return parse_daily_files(read_daily_files(spark, tables_dir)).quarantine


def clean_readings_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot-label cleaning: keeps the slot labelled QC#3 of every accepted row."""
    return _as_coded(read_meter_days(spark, tables_dir))


def clean_csv_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export clean readings as one CSV file and read it back typed."""
    path = os.path.join(_output(spark, "clean_csv_round_trip", folder), "csv")
    sinks.write_clean_csv(_clean(spark, tables_dir), path)
    return sinks.read_clean_csv(spark, path)


def write_clean_by_date(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write clean readings as Parquet partitioned by start_date and read the table back."""
    path = os.path.join(_output(spark, "write_clean_by_date", folder), "clean")
    sinks.write_clean_by_date(_clean(spark, tables_dir), path)
    return sinks.read_clean_by_date(spark, path)


def publish_registry(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the registry as a CSV folder beside the clean output and read it back."""
    path = os.path.join(_output(spark, "publish_registry", folder), "registry")
    sinks.publish_registry(read_registry(spark, tables_dir), path)
    return sinks.read_registry_csv(spark, path)


def incremental_clean_merge(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge each arrival day into a stored clean table; return it with first arrival dates."""
    work = _output(spark, "incremental_clean_merge", folder)
    return incremental.incremental_clean_merge(spark, read_meter_days(spark, tables_dir), work)


def upsert_latest_resends(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert each arrival day into a clean table that keeps only the latest delivery per key."""
    work = _output(spark, "upsert_latest_resends", folder)
    return incremental.upsert_latest_resends(spark, read_meter_days(spark, tables_dir), work)


def quarantine_rejected_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every rejected melted reading with its reason to a quarantine table."""
    path = os.path.join(_output(spark, "quarantine_rejected_readings", folder), "quarantine")
    quality.quarantine_rejected_readings(read_meter_days(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def erase_account(spark: SparkSession, tables_dir: str, folder: str | None = None, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Store the clean and the rejected readings and the registry, then erase one account from all three."""
    work = _output(spark, "erase_account", folder)
    wide = read_meter_days(spark, tables_dir)
    erasure.store_rows(clean_readings(wide), work, "clean_readings")
    erasure.store_rows(quality.quarantine_rejected_readings(wide), work, "rejected_readings")
    erasure.store_rows(read_registry(spark, tables_dir), work, "registry")
    return erasure.erase_account(spark, work, account)


# Reshaping and scans


def melt_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _melt_hourly(read_meter_days(spark, tables_dir))


def melt_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _melt_labeled(read_meter_days(spark, tables_dir))


def scan_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_raw_text(read_daily_files(spark, tables_dir))


def pivot_clean_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.pivot_clean_to_wide(_clean(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few clean readings for inspection; a limit is the point of this job."""
    return clean_preview(_clean(spark, tables_dir), n)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_table(read_meter_days(spark, tables_dir))


# Lookups


def lookup_account_readings(spark: SparkSession, tables_dir: str, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Clean readings of one account in export order."""
    return sort_readings(lookup_account(_clean(spark, tables_dir), account))


def lookup_top_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings of the meter ranked first by usage."""
    clean = _clean(spark, tables_dir)
    top = usage.top_meters(clean, 1).select("meter_number")
    return clean.join(top, ["meter_number"], "left_semi").select(*CLEAN_COLUMNS)


def sql_meter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over a named view of clean readings: dt, meter and conversion factor of the top meter."""
    clean = _clean(spark, tables_dir)
    clean.createOrReplaceTempView("clean_readings")
    meter = usage.top_meter_number(clean)
    return spark.sql(
        "SELECT dt, meter_number, conversion_factor FROM clean_readings WHERE meter_number = :meter",
        args={"meter": meter},
    )


# Usage


def clean_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.clean_row_count(_clean(spark, tables_dir))


def total_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.total_usage(_clean(spark, tables_dir))


def hour_usage(spark: SparkSession, tables_dir: str, hour: int = 7) -> DataFrame:
    return usage.hour_usage(_clean(spark, tables_dir), hour)


def usage_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.usage_by_meter(_clean(spark, tables_dir))


def usage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.usage_by_hour(_clean(spark, tables_dir))


def usage_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.usage_by_account(_clean(spark, tables_dir))


def top_meters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return usage.top_meters(_clean(spark, tables_dir), k)


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.peak_hour(_clean(spark, tables_dir))


def top_meters_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return usage.top_meters_per_day(_clean(spark, tables_dir), k)


# Registry


def join_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = clean_days(read_meter_days(spark, tables_dir))
    return hourly_readings(reg.join_registry(days, read_registry(spark, tables_dir)))


def service_type_usage(spark: SparkSession, tables_dir: str, service: str = "Residential") -> DataFrame:
    return reg.service_type_usage(_clean(spark, tables_dir), read_registry(spark, tables_dir), service)


def usage_by_service_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.usage_by_service_type(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def hourly_profile_by_service_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.hourly_profile_by_service_type(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def usage_by_service_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.usage_by_service_type_rollup(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def usage_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per tariff code and day, to compare tariffs within a service class."""
    return reg.usage_by_rate_code(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def weekday_weekend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load profile per service class on weekdays and on weekends."""
    return reg.weekday_weekend_profile(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def top_meters_by_service_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.top_meters_by_service_type(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def silent_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.silent_meters(read_registry(spark, tables_dir), _clean(spark, tables_dir))


def unregistered_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.unregistered_meters(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def registry_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_duplicate_keys(read_registry(spark, tables_dir))


def distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = read_meter_days(spark, tables_dir)
    return reg.distinct_meters(wide, read_registry(spark, tables_dir), clean_readings(wide))


def silent_meters_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = read_meter_days(spark, tables_dir)
    first, last = wide.agg(F.min("start_date"), F.max("start_date")).first()
    if first is None:
        return spark.createDataFrame([], "start_date date, meter_number string")
    return quality.silent_meters_by_day(read_registry(spark, tables_dir), clean_readings(wide), first, last)


# Settlement, benchmarking and forecasts


def usage_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.usage_restatements(read_meter_days(spark, tables_dir))


def coincident_peak_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.coincident_peak_shares(_clean(spark, tables_dir))


def comparison_group_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison_groups.comparison_group_meters(_clean(spark, tables_dir))


def peer_usage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.peer_usage_comparison(_clean(spark, tables_dir), read_registry(spark, tables_dir))


def longest_flat_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_runs.longest_flat_run(_clean(spark, tables_dir))


def usage_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_shifts.usage_level_shifts(_clean(spark, tables_dir))


def billing_load_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Complete hourly usage from the latest deliveries, written as Parquet for the billing system."""
    history = billing.billing_load_history(incremental.clean_latest_deliveries(read_meter_days(spark, tables_dir)))
    path = os.path.join(_output(spark, "billing_load_history", folder), "history")
    sinks.replacing(history, path).parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def meter_usage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.meter_usage_forecast(_clean(spark, tables_dir))


BILLING_LOAD_HISTORY_SQL = billing.billing_load_history_sql(incremental.UPSERT_LATEST_RESENDS_SQL)


# Reports


def usage_answer_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The twelve-answer report, also written as one CSV file ordered by number."""
    result = report.usage_answer_report(_clean(spark, tables_dir), read_registry(spark, tables_dir))
    path = os.path.join(_output(spark, "usage_answer_report", folder), "report")
    sinks.write_report_csv(result, path)
    return sinks.read_csv(spark, path, result.schema)


def daily_answer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = read_meter_days(spark, tables_dir)
    return report.daily_answer_report(clean_readings(wide), read_registry(spark, tables_dir), wide)


# Quality


def distinct_data_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_data_types(read_meter_days(spark, tables_dir))


def rows_per_data_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rows_per_data_type(read_meter_days(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_funnel(read_meter_days(spark, tables_dir))


def qc_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.qc_code_distribution(read_meter_days(spark, tables_dir))


def duplicate_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_wide_rows(read_meter_days(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_readings(_clean(spark, tables_dir))


def series_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.series_reading_counts(_clean(spark, tables_dir))


def incomplete_series(spark: SparkSession, tables_dir: str, expected: int = 24) -> DataFrame:
    return quality.incomplete_series(_clean(spark, tables_dir), expected)


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_hours(_clean(spark, tables_dir))


def series_completeness_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.series_completeness_rate(_clean(spark, tables_dir))


def longest_reporting_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.longest_reporting_gap(_clean(spark, tables_dir))


def meter_first_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.meter_first_last_reading(_clean(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(read_meter_days(spark, tables_dir))


def meter_serial_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.meter_serial_changes(read_meter_days(spark, tables_dir))


def resend_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.resend_value_changes(read_meter_days(spark, tables_dir))


def meter_exchange_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.meter_exchange_usage(_clean(spark, tables_dir))


def negative_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.negative_readings(_clean(spark, tables_dir))


# Time series


def daily_usage_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.daily_usage_by_series(_clean(spark, tables_dir))


def daily_total_usage_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.daily_total_usage_cumulative(_clean(spark, tables_dir))


def rolling_7day_meter_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_7day_meter_usage(_clean(spark, tables_dir))


def day_over_day_meter_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.day_over_day_meter_change(_clean(spark, tables_dir))


def meter_daily_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.meter_daily_peak_demand(_clean(spark, tables_dir))


def load_factor_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.load_factor_by_meter(_clean(spark, tables_dir))


def account_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.account_peak_hour(_clean(spark, tables_dir))


def usage_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.usage_anomaly_scores(_clean(spark, tables_dir))


def gap_fill_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.gap_fill_interpolation(_clean(spark, tables_dir))


# Approximations


def approx_distinct_meters_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_meters_by_day(_clean(spark, tables_dir))


def approx_reading_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_reading_quantiles_by_hour(_clean(spark, tables_dir))


# Load shapes


def meter_load_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Eight clusters of meters with similar daily load shape."""
    return profiles.kmeans_profiles(_clean(spark, tables_dir), k)


def service_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service class predicted from load shape, learned from registered meters."""
    return profiles.service_type_classifier(_clean(spark, tables_dir), read_registry(spark, tables_dir))


# Reference SQL of the lookups (DuckDB).

LOOKUP_ACCOUNT_SQL = with_clean(f"SELECT * FROM clean WHERE account_number = '{DEFAULT_ACCOUNT}'")

_TOP_METER_SQL = (
    f"SELECT meter_number FROM clean GROUP BY meter_number ORDER BY {usage_sql()} DESC, meter_number LIMIT 1"
)

LOOKUP_METER_SQL = with_clean(f"SELECT * FROM clean WHERE meter_number = ({_TOP_METER_SQL})")

SQL_METER_LOOKUP_SQL = with_clean(
    f"SELECT dt, meter_number, conversion_factor FROM clean WHERE meter_number = ({_TOP_METER_SQL})"
)

ERASE_ACCOUNT_SQL = erasure.erase_account_sql(DEFAULT_ACCOUNT)
