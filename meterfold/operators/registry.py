"""Joins and set operations between clean readings and the customer-meter registry.

The registry can be as large as the meter population, so no side is forced
to broadcast: adaptive execution turns a join into a broadcast only after it
has measured the smaller side, and splits skewed partitions otherwise.
Readings are pre-aggregated to one row per (account, meter) before any join
whose answer only needs per-key totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.columns import as_double, usage
from meterfold.functions.sql import as_double_sql, usage_sql, with_clean
from meterfold.operators.usage import top_per_group
from meterfold.operators.filters import filter_service_type
from meterfold.schema import CLEAN_COLUMNS, REGISTRY_KEY


def join_registry(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join on account and meter: one row per matching registry row.

    Null keys never match and a key with several registry rows multiplies
    its readings, as an inner join does. ``clean`` may hold readings or, to
    shuffle fewer rows, whole days of them; its columns are kept.
    """
    reg = registry.select(*REGISTRY_KEY, "service_type", "rate_code", "install_date")
    return clean.join(reg, list(REGISTRY_KEY), "inner").select(
        *clean.columns, "service_type", "rate_code", "install_date"
    )


def key_usage_exact(clean: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (account, meter, *extra_keys): exact usage and reading count."""
    return clean.groupBy(*REGISTRY_KEY, *extra_keys).agg(
        usage().alias("usage"), F.count(F.lit(1)).alias("n_readings")
    )


def service_type_usage(clean: DataFrame, registry: DataFrame, service: str = "Residential") -> DataFrame:
    """Usage of readings whose (account, meter) has a registry row of ``service``.

    A semi join, so each reading counts once however many registry rows match.
    """
    keys = filter_service_type(registry, service).select(*REGISTRY_KEY)
    per_key = key_usage_exact(clean)
    return per_key.join(keys, list(REGISTRY_KEY), "left_semi").agg(
        as_double(F.sum("usage")).alias("usage")
    )


def service_class_by_key(registry: DataFrame) -> DataFrame:
    """One class per registry key: the smallest non-null service_type, else null."""
    return registry.groupBy(*REGISTRY_KEY).agg(F.min("service_type").alias("service_type"))


def with_service_class(per_key: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach a service class to per-key rows; unregistered keys get null."""
    return per_key.join(service_class_by_key(registry), list(REGISTRY_KEY), "left")


def usage_by_service_type(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Usage, readings and meters per service class; every reading counted once."""
    per_key = with_service_class(key_usage_exact(clean), registry)
    return per_key.groupBy("service_type").agg(
        as_double(F.sum("usage")).alias("usage"),
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.count_distinct("meter_number").alias("n_meters"),
    )


def hourly_profile_by_service_type(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Usage and reporting meters per service class and hour of day."""
    per_key = with_service_class(key_usage_exact(clean, ("interval_hour",)), registry)
    return per_key.groupBy("service_type", "interval_hour").agg(
        as_double(F.sum("usage")).alias("usage"),
        F.count_distinct("meter_number").alias("n_meters"),
    )


def usage_by_service_type_rollup(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Usage by class and day, with class subtotals and a grand total.

    ``level`` tells a subtotal row from a row whose class is null.
    """
    per_key = with_service_class(key_usage_exact(clean, ("start_date",)), registry)
    gid = F.grouping_id("service_type", "start_date")
    return per_key.rollup("service_type", "start_date").agg(
        as_double(F.sum("usage")).alias("usage"), gid.alias("gid")
    ).select(
        F.when(F.col("gid") == 0, "class_day").when(F.col("gid") == 1, "class").otherwise("total").alias("level"),
        "service_type",
        "start_date",
        "usage",
    )


def weekday_weekend_profile(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly load profile per service class, split into weekdays and weekends.

    usage is the total of that class, kind of day and hour; n_days counts the
    reading days of that kind on which the class has readings in that hour,
    and avg_daily_usage is their ratio.
    """
    per_key = with_service_class(key_usage_exact(clean, ("start_date", "interval_hour")), registry)
    kind = F.when(F.dayofweek("start_date").isin(1, 7), "weekend").otherwise("weekday")
    return (
        per_key.withColumn("day_kind", kind)
        .groupBy("service_type", "day_kind", "interval_hour")
        .agg(F.sum("usage").alias("usage"), F.count_distinct("start_date").alias("n_days"))
        .select(
            "service_type",
            "day_kind",
            "interval_hour",
            as_double(F.col("usage")).alias("usage"),
            "n_days",
            (as_double(F.col("usage")) / F.col("n_days")).alias("avg_daily_usage"),
        )
    )


def rate_code_by_key(registry: DataFrame) -> DataFrame:
    """One tariff per registry key: its service class and smallest non-null rate_code."""
    return registry.groupBy(*REGISTRY_KEY).agg(
        F.min("service_type").alias("service_type"), F.min("rate_code").alias("rate_code")
    )


def usage_by_rate_code(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Usage, readings and reporting meters per tariff and day; unregistered keys have null tariff.

    Readings are totalled per (account, meter, day) before the join, so the
    join moves one row per key and day, and each reading counts once.
    """
    per_key = key_usage_exact(clean, ("start_date",)).join(rate_code_by_key(registry), list(REGISTRY_KEY), "left")
    return per_key.groupBy("service_type", "rate_code", "start_date").agg(
        as_double(F.sum("usage")).alias("usage"),
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.count_distinct("meter_number").alias("n_meters"),
    )


def top_meters_by_service_type(clean: DataFrame, registry: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-usage meters within each service class."""
    per_key = with_service_class(key_usage_exact(clean), registry)
    per_meter = per_key.groupBy("service_type", "meter_number").agg(F.sum("usage").alias("usage"))
    return top_per_group(per_meter, ["service_type"], "meter_number", k)


def silent_meters(registry: DataFrame, clean: DataFrame) -> DataFrame:
    """Registered meters with no clean reading, matched on meter number alone.

    ``EXCEPT DISTINCT`` semantics: a null meter matches a null.
    """
    return registry.select("meter_number").subtract(clean.select("meter_number"))


def unregistered_meters(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """(account, meter) pairs with clean readings but no registry row."""
    per_key = key_usage_exact(clean)
    return per_key.join(registry.select(*REGISTRY_KEY), list(REGISTRY_KEY), "left_anti").select(
        *REGISTRY_KEY, as_double(F.col("usage")).alias("usage"), "n_readings"
    )


def registry_duplicate_keys(registry: DataFrame) -> DataFrame:
    """Registry keys with two or more rows, and how many distinct rows they hold."""
    whole = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        whole.groupBy(*REGISTRY_KEY)
        .agg(F.sum("copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


def distinct_meters(wide: DataFrame, registry: DataFrame, clean: DataFrame) -> DataFrame:
    """Every meter of the readings or the registry, flagged by where it appears."""
    t, f = F.lit(True), F.lit(False)
    flags = (
        wide.select("meter_number", t.alias("in_readings"), f.alias("in_registry"), f.alias("has_clean"))
        .unionByName(registry.select("meter_number", f.alias("in_readings"), t.alias("in_registry"), f.alias("has_clean")))
        .unionByName(clean.select("meter_number", t.alias("in_readings"), f.alias("in_registry"), t.alias("has_clean")))
    )
    return flags.groupBy("meter_number").agg(
        F.bool_or("in_readings").alias("in_readings"),
        F.bool_or("in_registry").alias("in_registry"),
        F.bool_or("has_clean").alias("has_clean"),
    )


_CLEAN_COLUMNS_SQL = ", ".join(f"c.{c}" for c in CLEAN_COLUMNS)

# One service class per registry key: the smallest non-null service_type.
_KEY_CLASS_SQL = """
SELECT account_number, meter_number, min(service_type) AS service_type
FROM meter_registry GROUP BY account_number, meter_number
"""

_CLASSED_SQL = f"""
SELECT c.*, k.service_type FROM clean AS c
LEFT JOIN ({_KEY_CLASS_SQL}) AS k
  ON c.account_number = k.account_number AND c.meter_number = k.meter_number
"""

JOIN_REGISTRY_SQL = with_clean(
    f"""SELECT {_CLEAN_COLUMNS_SQL}, r.service_type, r.rate_code, r.install_date
    FROM clean AS c JOIN meter_registry AS r
      ON c.account_number = r.account_number AND c.meter_number = r.meter_number"""
)

SERVICE_TYPE_USAGE_SQL = with_clean(
    f"""SELECT {as_double_sql(usage_sql())} AS usage FROM clean AS c
    WHERE EXISTS (SELECT 1 FROM meter_registry AS r
                  WHERE r.account_number = c.account_number AND r.meter_number = c.meter_number
                    AND r.service_type = 'Residential')"""
)

USAGE_BY_SERVICE_TYPE_SQL = with_clean(
    f"""SELECT service_type, {as_double_sql(usage_sql())} AS usage, count(*) AS n_readings,
           count(DISTINCT meter_number) AS n_meters
    FROM ({_CLASSED_SQL}) AS x GROUP BY service_type"""
)

HOURLY_PROFILE_BY_SERVICE_TYPE_SQL = with_clean(
    f"""SELECT service_type, interval_hour, {as_double_sql(usage_sql())} AS usage,
           count(DISTINCT meter_number) AS n_meters
    FROM ({_CLASSED_SQL}) AS x GROUP BY service_type, interval_hour"""
)

USAGE_BY_SERVICE_TYPE_ROLLUP_SQL = with_clean(
    f"""SELECT CASE grouping(service_type, start_date) WHEN 0 THEN 'class_day' WHEN 1 THEN 'class'
                ELSE 'total' END AS level,
           service_type, start_date, {as_double_sql(usage_sql())} AS usage
    FROM ({_CLASSED_SQL}) AS x GROUP BY ROLLUP (service_type, start_date)"""
)

TOP_METERS_BY_SERVICE_TYPE_SQL = with_clean(
    f"""SELECT service_type, CAST(rank AS INTEGER) AS rank, meter_number, {as_double_sql('usage')} AS usage FROM (
        SELECT *, row_number() OVER (PARTITION BY service_type ORDER BY usage DESC, meter_number) AS rank
        FROM (SELECT service_type, meter_number, {usage_sql()} AS usage FROM ({_CLASSED_SQL}) AS x
              GROUP BY service_type, meter_number) AS m
    ) AS r WHERE rank <= 3"""
)

SILENT_METERS_SQL = with_clean(
    "SELECT meter_number FROM meter_registry EXCEPT SELECT meter_number FROM clean"
)

UNREGISTERED_METERS_SQL = with_clean(
    f"""SELECT account_number, meter_number, {as_double_sql(usage_sql())} AS usage, count(*) AS n_readings
    FROM clean AS c
    WHERE NOT EXISTS (SELECT 1 FROM meter_registry AS r
                      WHERE r.account_number = c.account_number AND r.meter_number = c.meter_number)
    GROUP BY account_number, meter_number"""
)

REGISTRY_DUPLICATE_KEYS_SQL = """
SELECT account_number, meter_number, sum(copies) AS n_rows, count(*) AS n_distinct
FROM (SELECT account_number, meter_number, service_type, rate_code, install_date, count(*) AS copies
      FROM meter_registry GROUP BY ALL) AS w
GROUP BY account_number, meter_number HAVING sum(copies) >= 2
"""

DISTINCT_METERS_SQL = with_clean(
    """SELECT meter_number, bool_or(r) AS in_readings, bool_or(g) AS in_registry, bool_or(c) AS has_clean FROM (
        SELECT meter_number, true AS r, false AS g, false AS c FROM meter_days
        UNION ALL SELECT meter_number, false, true, false FROM meter_registry
        UNION ALL SELECT meter_number, true, false, true FROM clean
    ) AS u GROUP BY meter_number"""
)

USAGE_BY_RATE_CODE_SQL = with_clean(
    f"""SELECT k.service_type, k.rate_code, c.start_date, {as_double_sql(usage_sql("c.interval_value"))} AS usage,
           count(*) AS n_readings, count(DISTINCT c.meter_number) AS n_meters
    FROM clean AS c
    LEFT JOIN (SELECT account_number, meter_number, min(service_type) AS service_type, min(rate_code) AS rate_code
               FROM meter_registry GROUP BY account_number, meter_number) AS k
      ON c.account_number = k.account_number AND c.meter_number = k.meter_number
    GROUP BY k.service_type, k.rate_code, c.start_date"""
)

WEEKDAY_WEEKEND_PROFILE_SQL = with_clean(
    f"""SELECT service_type, day_kind, interval_hour, {as_double_sql(usage_sql())} AS usage,
           count(DISTINCT start_date) AS n_days,
           {as_double_sql(usage_sql())} / count(DISTINCT start_date) AS avg_daily_usage
    FROM (SELECT *, CASE WHEN isodow(start_date) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_kind
          FROM ({_CLASSED_SQL}) AS x) AS y
    GROUP BY service_type, day_kind, interval_hour"""
)
