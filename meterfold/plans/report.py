"""The twelve-question usage report, for the whole period or per reading day.

The clean table is reduced to one row of totals per series and day, which is
checkpointed once. A handful of aggregates over these totals, grouped by the
report period (a constant for the whole period, the reading day otherwise),
are turned into (period, number, answer) rows and joined to a grid of period x
question. The only value fetched to the driver is the registry's distinct
meter count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.functions.columns import usage, usage_text
from meterfold.functions.sql import usage_sql, with_clean
from meterfold.operators.filters import filter_service_type
from meterfold.operators.quality import FULL_DAY_MASK, hour_mask
from meterfold.operators.registry import top_per_group
from meterfold.schema import HOURS, REGISTRY_KEY, SERIES_DAY_KEY, SERIES_KEY
from meterfold.session import checkpointed

# The report's questions and their weights, by number.
QUESTIONS = (
    (1, "Rows in the clean dataset", 2),
    (2, "Total electrical usage", 4),
    (3, "Total electrical usage of Residential customers", 4),
    (4, "Total electrical usage in hour 7", 4),
    (5, "Top meter by usage", 1),
    (6, "Usage of the top meter", 1),
    (7, "Second meter by usage", 1),
    (8, "Usage of the second meter", 1),
    (9, "Hour of the day with the most usage", 2),
    (10, "Usage in that hour", 2),
    (11, "Registered meters with no valid reading after cleaning", 4),
    (12, "Account / meter / data type series with some but not all hours on a day", 4),
)

REPORT_HOUR = 7
REPORT_SERVICE = "Residential"

_PERIOD = "_period"


def question_catalog(spark: SparkSession) -> DataFrame:
    """The twelve questions: number, question, points."""
    return spark.createDataFrame(list(QUESTIONS), "number bigint, question string, points bigint")


def _catalog_rows() -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).cast("long").alias("number"),
                    F.lit(q).alias("question"),
                    F.lit(p).cast("long").alias("points"),
                )
                for n, q, p in QUESTIONS
            ]
        )
    )


def _rows(pairs: list[tuple[int | Column, Column]]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    (n if isinstance(n, Column) else F.lit(n)).cast("long").alias("number"),
                    a.cast("string").alias("answer"),
                )
                for n, a in pairs
            ]
        )
    )


def registered_meters(registry: DataFrame) -> int:
    """Number of distinct registry meter numbers, fetched as one value."""
    return registry.agg(F.count_distinct("meter_number")).first()[0]


def series_day_totals(clean: DataFrame) -> DataFrame:
    """One row per series and day: readings, usage, usage in each of the 24 hours and the mask of hours read.

    All twelve questions can be answered from these totals.
    """
    hour = F.col("interval_hour")
    return clean.groupBy(*SERIES_DAY_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        usage().alias("usage"),
        F.array(*[usage(F.when(hour == h, F.col("interval_value"))) for h in HOURS]).alias("hours"),
        hour_mask().alias("mask"),
    )


def _answer_rows(totals: DataFrame, registry: DataFrame, keys: list[str], n_registered: int) -> DataFrame:
    """``number, answer`` per group of ``keys``, from series-day totals."""
    basics = totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("usage").alias("total"), F.array(*[F.sum(F.col("hours")[h - 1]) for h in HOURS]).alias("hours")
    )
    by_hour = F.transform("hours", lambda u, i: F.struct(u.alias("u"), (-i - 1).alias("neg_hour")))
    peak = F.array_max(F.filter(by_hour, lambda h: h["u"].isNotNull()))
    basics = basics.select("*", peak.alias("peak")).select(
        *keys,
        _rows(
            [
                (1, F.col("n")),
                (2, usage_text(F.col("total"))),
                (4, usage_text(F.col("hours")[REPORT_HOUR - 1])),
                (9, -F.col("peak.neg_hour")),
                (10, usage_text(F.col("peak.u"))),
            ]
        ),
    )

    residential_keys = filter_service_type(registry, REPORT_SERVICE).select(*REGISTRY_KEY)
    residential = (
        totals.groupBy(*keys, *REGISTRY_KEY)
        .agg(F.sum("usage").alias("usage"))
        .join(residential_keys, list(REGISTRY_KEY), "left_semi")
        .groupBy(*keys)
        .agg(F.sum("usage").alias("u"))
        .select(*keys, _rows([(3, usage_text(F.col("u")))]))
    )

    per_meter = totals.groupBy(*keys, "meter_number").agg(F.sum("usage").alias("usage"))
    top2 = top_per_group(per_meter, keys, "meter_number", 2).select(*keys, "rank", "meter_number")
    top = top2.join(per_meter, [*keys, "meter_number"]).select(
        *keys,
        _rows(
            [
                (F.col("rank") * 2 + 3, F.col("meter_number")),
                (F.col("rank") * 2 + 4, usage_text(F.col("usage"))),
            ]
        ),
    )

    meters = registry.select("meter_number").distinct()
    silent = (
        totals.select(*keys, "meter_number")
        .distinct()
        .join(meters, ["meter_number"], "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_reporting"))
        .select(*keys, _rows([(11, F.lit(n_registered) - F.col("n_reporting"))]))
    )

    # Per day, each incomplete series-day counts; over the period, each series once.
    units = totals.where(F.col("mask") != FULL_DAY_MASK)
    if "start_date" not in keys:
        units = units.select(*SERIES_KEY).distinct().withColumn(_PERIOD, F.lit(0))
    incomplete = units.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, _rows([(12, F.col("n"))]))

    return basics.unionByName(residential).unionByName(top).unionByName(silent).unionByName(incomplete)


def _report(grid: DataFrame, answers: DataFrame, keys: list[str], n_registered: int) -> DataFrame:
    joined = grid.join(answers, [*keys, "number"], "left")
    answer = (
        F.when(F.col("number").isin(1, 12), F.coalesce(F.col("answer"), F.lit("0")))
        .when(F.col("number") == 11, F.coalesce(F.col("answer"), F.lit(str(n_registered))))
        .otherwise(F.col("answer"))
    )
    return joined.select(*keys, "number", "question", answer.alias("answer"), "points")


def usage_answer_report(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Twelve rows (number, question, answer, points) over all clean readings."""
    spark = clean.sparkSession
    n_registered = registered_meters(registry)
    totals = checkpointed(series_day_totals(clean)).withColumn(_PERIOD, F.lit(0))
    grid = spark.range(1).select(F.lit(0).alias(_PERIOD), _catalog_rows())
    answers = _answer_rows(totals, registry, [_PERIOD], n_registered)
    return _report(grid, answers, [_PERIOD], n_registered).drop(_PERIOD)


def daily_answer_report(clean: DataFrame, registry: DataFrame, days: DataFrame) -> DataFrame:
    """Twelve rows per reading day in ``days`` (a start_date column); the registry is not filtered."""
    n_registered = registered_meters(registry)
    totals = checkpointed(series_day_totals(clean))
    grid = days.select("start_date").distinct().select("start_date", _catalog_rows())
    answers = _answer_rows(totals, registry, ["start_date"], n_registered)
    return _report(grid, answers, ["start_date"], n_registered).select(
        "start_date", "number", "answer", "points"
    )


def _usage_text_sql(expr: str) -> str:
    return f"CAST(CAST(round({expr}, 3) AS DECIMAL(38,3)) AS VARCHAR)"


def _catalog_sql() -> str:
    rows = ", ".join(f"({n}, '{q}', {p})" for n, q, p in QUESTIONS)
    return f"(SELECT * FROM (VALUES {rows}) AS q(number, question, points))"


def _report_sql(keys: str, grid: str) -> str:
    """Answers per period; ``keys`` is '' for the whole period or 'start_date, ' per day."""
    u = usage_sql()
    k = keys.rstrip(", ")
    part = f"PARTITION BY {k}" if k else ""
    on = "".join(f"a.{c.strip()} = g.{c.strip()} AND " for c in k.split(",") if c.strip())
    series_unit = "DISTINCT account_number, meter_number, data_type" if not k else (
        "account_number, meter_number, data_type, start_date"
    )
    return with_clean(
        f""", meter_u AS (SELECT {keys}meter_number, {u} AS u FROM clean GROUP BY ALL),
top AS (SELECT *, row_number() OVER ({part} ORDER BY u DESC, meter_number) AS r FROM meter_u),
hour_u AS (SELECT {keys}interval_hour AS h, {u} AS u FROM clean GROUP BY ALL),
peak AS (SELECT *, row_number() OVER ({part} ORDER BY u DESC, h) AS r FROM hour_u),
residential AS (
  SELECT {keys}{u} AS u FROM clean AS c
  WHERE EXISTS (SELECT 1 FROM meter_registry AS m WHERE m.account_number = c.account_number
                AND m.meter_number = c.meter_number AND m.service_type = 'Residential')
  GROUP BY ALL),
basics AS (SELECT {keys}count(*) AS n, {u} AS total,
                  {usage_sql("CASE WHEN interval_hour = 7 THEN interval_value END")} AS h7
           FROM clean GROUP BY ALL),
reporting AS (SELECT {keys}count(DISTINCT meter_number) AS n FROM clean
              WHERE meter_number IN (SELECT meter_number FROM meter_registry) GROUP BY ALL),
incomplete AS (SELECT {keys}count(*) AS n FROM (
    SELECT {series_unit} FROM (
      SELECT account_number, meter_number, data_type, start_date, count(DISTINCT interval_hour) AS hours
      FROM clean GROUP BY ALL) AS d
    WHERE hours BETWEEN 1 AND 23) AS s GROUP BY ALL),
registered AS (SELECT count(DISTINCT meter_number) AS n FROM meter_registry),
answers AS (
  SELECT {keys}1 AS number, CAST(n AS VARCHAR) AS answer FROM basics
  UNION ALL SELECT {keys}2, {_usage_text_sql("total")} FROM basics
  UNION ALL SELECT {keys}3, {_usage_text_sql("u")} FROM residential
  UNION ALL SELECT {keys}4, {_usage_text_sql("h7")} FROM basics
  UNION ALL SELECT {keys}2 * r + 3, meter_number FROM top WHERE r <= 2
  UNION ALL SELECT {keys}2 * r + 4, {_usage_text_sql("u")} FROM top WHERE r <= 2
  UNION ALL SELECT {keys}9, CAST(h AS VARCHAR) FROM peak WHERE r = 1
  UNION ALL SELECT {keys}10, {_usage_text_sql("u")} FROM peak WHERE r = 1
  UNION ALL SELECT {keys}11, CAST((SELECT n FROM registered) - n AS VARCHAR) FROM reporting
  UNION ALL SELECT {keys}12, CAST(n AS VARCHAR) FROM incomplete
)
SELECT {"g.start_date, " if k else ""}CAST(g.number AS BIGINT) AS number,{"" if k else " g.question,"}
       CASE WHEN g.number IN (1, 12) THEN coalesce(a.answer, '0')
            WHEN g.number = 11 THEN coalesce(a.answer, CAST((SELECT n FROM registered) AS VARCHAR))
            ELSE a.answer END AS answer,
       CAST(g.points AS BIGINT) AS points
FROM {grid} AS g LEFT JOIN answers AS a ON {on}a.number = g.number"""
    )


USAGE_ANSWER_REPORT_SQL = _report_sql("", _catalog_sql())

DAILY_ANSWER_REPORT_SQL = _report_sql(
    "start_date, ", f"(SELECT d.start_date, q.* FROM (SELECT DISTINCT start_date FROM meter_days) AS d, {_catalog_sql()} AS q)"
)
