"""Column names, types and value domains of the meter tables.

The names here are the data contract shared by every job: wide daily rows
(``meter_days``), the clean long table, and the customer-meter registry.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = tuple(range(1, 25))

# Columns that describe one meter-channel-day, in table order.
DESCRIPTIVE_COLUMNS = (
    "dt",
    "meter_number",
    "account_number",
    "serial_number",
    "port",
    "channel",
    "conversion_factor",
    "data_type",
    "start_date",
    "start_time",
)

QC_COLUMNS = tuple(f"qc_{h}" for h in HOURS)
INTERVAL_COLUMNS = tuple(f"interval_{h}" for h in HOURS)

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("meter_number", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("conversion_factor", T.DoubleType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("start_time", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in QC_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in INTERVAL_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)

# Measurement types that count as forward energy in kWh; matched exactly.
ACCEPTED_DATA_TYPES = ("KWH", "UNITS", "Signed Net in Watts", "Fwd Consumption in Watts")

# Quality codes that mark a good reading.
GOOD_QC_CODES = ("3",)

CLEAN_COLUMNS = DESCRIPTIVE_COLUMNS + ("interval_hour", "qc_code", "interval_value")

CLEAN_SCHEMA = T.StructType(
    [f for f in WIDE_SCHEMA.fields if f.name in DESCRIPTIVE_COLUMNS]
    + [
        T.StructField("interval_hour", T.IntegerType()),
        T.StructField("qc_code", T.StringType()),
        T.StructField("interval_value", T.DoubleType()),
    ]
)

# Columns of the melt that also carries the source slot label.
LABELED_COLUMNS = tuple(c for c in DESCRIPTIVE_COLUMNS if c != "start_time") + (
    "interval_hour",
    "interval_value",
    "qc_code",
    "qcc_value",
)

SERIES_KEY = ("account_number", "meter_number", "data_type")
SERIES_DAY_KEY = SERIES_KEY + ("start_date",)
SERIES_HOUR_KEY = SERIES_DAY_KEY + ("interval_hour",)

# Export order of the clean table: customer, meter, data type, date, hour.
SORT_KEY = ("account_number", "meter_number", "data_type", "start_date", "interval_hour")

# A delivery is one wide row of one meter channel for one day.
DELIVERY_KEY = ("account_number", "meter_number", "channel", "data_type", "start_date")

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("account_number", T.StringType()),
        T.StructField("meter_number", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("rate_code", T.StringType()),
        T.StructField("install_date", T.DateType()),
    ]
)

REGISTRY_KEY = ("account_number", "meter_number")

# Field names in the header of the pipe-delimited daily files, by wide column.
FILE_FIELD_NAMES = {
    "dt": "DT",
    "meter_number": "Meter Number",
    "account_number": "Customer Account Number",
    "serial_number": "Serial Number",
    "port": "Port",
    "channel": "Channel",
    "conversion_factor": "Conversion Factor",
    "data_type": "Data Type",
    "start_date": "Start Date",
    "start_time": "Start Time",
    **{f"qc_{h}": f"QC#{h}" for h in HOURS},
    **{f"interval_{h}": f"Interval#{h}" for h in HOURS},
}

# Date formats found in the Start Date field of daily files, tried in order.
FILE_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")

# Precision used to sum readings exactly; readings carry at most six decimals.
USAGE_DECIMAL = T.DecimalType(18, 6)
