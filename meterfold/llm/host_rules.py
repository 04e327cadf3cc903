"""Quality rules per document, with a verdict on each source from all its documents.

Built-in functions only. The source of a document stands for its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table, stored
from meterfold.llm.words import WORD

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINES = 0.5
MAX_HOST_FAILURES = 0.5  # of a host's documents, after shrinking

_WINDOW = 3  # words whose repetition counts


def _words_in_repeated_windows(words: str) -> Column:
    """Number of words that lie in a window of words found twice or more.

    Windows are sorted by their hash, which puts equal ones side by side.
    """
    last = f"size({words}) - {_WINDOW}"
    windows = f"""transform(if({last} < 0, array(), sequence(0, {last})),
        i -> struct(xxhash64(get({words}, i), get({words}, i + 1), get({words}, i + 2)) as h, i as i))"""
    repeated = "filter(s, (x, j) -> x.h = get(s, j + 1).h or x.h = get(s, j - 1).h)"
    starts = f"transform(transform(array(array_sort({windows})), s -> {repeated}), r -> array_sort(transform(r, x -> x.i)))"
    covered = f"aggregate(transform(p, (x, j) -> least({_WINDOW}, coalesce(get(p, j + 1) - x, {_WINDOW}))), 0, (a, b) -> a + b)"
    return F.expr(f"get(transform({starts}, p -> {covered}), 0)").cast("bigint")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, one row per document with ``doc_id`` and ``source``."""
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(
        "doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return cut.select(
        "doc_id",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _words_in_repeated_windows("words").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``source, host_rate, host_kept`` from documents with a ``failed`` flag.

    A host's failure rate is drawn towards the rate of all hosts: a beta prior,
    fitted to the hosts' rates by their mean and variance, counts as some
    earlier documents. Few failures thus don't condemn a small host.
    """
    hosts = measured.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("f"))
    rate = F.col("f") / F.col("n")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean = mean or 0.0
    between = (spread or 0.0) - mean * (1 - mean) * (noise or 0.0)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if between > 0 else 1e4
    shrunk = (F.col("f") + mean * strength) / (F.col("n") + strength)
    return hosts.select("source", shrunk.alias("host_rate"), (shrunk <= MAX_HOST_FAILURES).alias("host_kept"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Apply the rules to every document and every host.

    Returns the measures, ``base_failed`` (too short, or mostly repeated
    windows), ``host_rate`` and ``kept``: neither failed itself nor from a host
    most of whose documents fail a rule. A null text counts as empty; null is a
    host of its own.
    """
    measured = stored(text_measures(docs), "host-rules")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    symbols = F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")
    lines = F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines")
    ruled = measured.withColumn("base_failed", base).withColumn("failed", base | symbols | lines)
    hosts = host_verdicts(ruled).withColumnRenamed("source", "host")
    joined = ruled.join(hosts, F.col("source").eqNullSafe(F.col("host")))
    kept = ~F.col("base_failed") & F.col("host_kept")
    return joined.select(*measured.columns, "base_failed", "host_rate", kept.alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
