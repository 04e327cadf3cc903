"""Secrets in texts: fixed patterns, and Markov models that tell random strings from identifiers.

Built-in functions only. Two character models, one of random strings and one
of ordinary identifiers, are fitted to labelled samples; a long string that
the first explains much better than the second is a secret.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table

# The spans' kinds, in the order in which they are listed where they start together.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    ASSIGN: r"(?i:password|passwd|secret|token|api_?key)" + _VALUE,
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    RANDOM: r"[A-Za-z0-9+/_-]{20,}",
}
MIN_VALUE = 6
PLAIN = "^([A-Z]?[a-z]{0,14}|[A-Z]{0,15})[0-9]{0,4}$"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
MIN_RATIO = 12.0  # natural logarithm by which the random model has to win
SAMPLE_DOCUMENTS = 2_000  # different ones, whose words train the models
SAMPLE_TASKS = 24
REDACTED = "<redacted>"

SPANS = "array<struct<start: int, kind: int, end: int>>"
_CHUNK = 256


def labelled_samples(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``sample, is_random``: identifiers, and as many random strings.

    Words of at most ``max_documents`` different texts, chosen by hash, are taken
    alone and joined as in snake case, kebab case, camel case, constants and
    paths; rulers of one repeated character are ordinary too. Each has its digest
    in Base64 or hexadecimal digits as a random counterpart.
    """
    texts = docs.select("text", F.xxhash64("text").alias("seed")).where("text is not null")
    seeds = texts.select("seed").distinct().orderBy("seed").limit(max_documents)  # only hashes are compared across the table
    some = texts.join(F.broadcast(seeds), "seed", "left_semi").dropDuplicates(["seed"])
    some = some.repartition(SAMPLE_TASKS, "seed")  # so small a table is left in few partitions
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{2,20}(?![A-Za-z0-9])"), F.lit(0)))
    symbol = f"substr('{ALPHABET}', 1 + pmod(xxhash64(x), {len(ALPHABET)}), 1)"
    near = "slice(w, greatest(i - 1, 1), 4)"  # the words before x, and x
    named = some.select("seed", words.alias("w")).selectExpr(
        "seed",
        f"posexplode(transform(w, (x, i) -> case i % 7 when 0 then x when 1 then lower(array_join({near}, '_'))"
        f" when 2 then array_join({near}, '-') when 3 then concat(lower(get(w, i - 1)), initcap(x))"
        f" when 4 then array_join({near}, '/') when 5 then upper(array_join({near}, '_'))"
        f" else repeat({symbol}, 20) end)) as (place, sample)",
    )
    digest = F.sha2(F.concat_ws(" ", "place", "seed"), 256)
    draw = F.col("place") % 4
    drawn = F.when(draw == 0, digest).when(draw == 1, F.upper(digest)).otherwise(F.base64(F.unhex(digest)))
    drawn = F.explode(F.array(*[F.struct(s.alias("sample"), F.lit(r).alias("is_random")) for s, r in ((F.col("sample"), False), (drawn, True))]))
    return named.select(drawn.alias("one")).select("one.*")


def _codes(text: Column) -> Column:
    """Places in the alphabet, from 1; any other character is 0."""
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random against ordinary for each pair of characters.

    Entry ``a * (len(ALPHABET) + 1) + b`` is for ``b`` after ``a``; 0 stands for
    the start and for characters outside the alphabet. Without samples all are 0.
    """
    size = len(ALPHABET) + 1
    steps = samples.select("is_random", F.concat(F.array(F.lit(0)), _codes(F.col("sample"))).alias("c"))
    steps = steps.selectExpr("is_random", f"explode(transform(slice(c, 2, size(c)), (b, i) -> get(c, i) * {size} + b)) as step")
    counts = {(r[0], r[1]): r[2] for r in steps.groupBy("is_random", "step").count().collect()}  # bounded by the alphabet

    def chances(is_random: bool) -> list[float]:
        table = [[counts.get((is_random, a * size + b), 0) + 0.5 for b in range(size)] for a in range(size)]
        return [log(n / sum(row)) for row in table for n in row]

    return [round(r - o, 4) for r, o in zip(chances(True), chances(False))]


def _is_secret(kind: str, found: Column, ratios: Column) -> Column:
    """Whether a match of the kind's pattern counts.

    The parts of a path are judged one by one, and plain words and short numbers
    between dashes are no evidence.
    """
    if kind == ASSIGN:
        return F.char_length(F.regexp_extract(found, PATTERNS[ASSIGN], 1)) >= MIN_VALUE
    if kind != RANDOM:
        return F.lit(True)
    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        return F.struct(code.alias("at"), (state["sum"] + F.get(ratios, state["at"] * (len(ALPHABET) + 1) + code)).alias("sum"))

    ratio = lambda word: F.when(word.rlike(PLAIN), 0.0).otherwise(F.aggregate(_codes(word), start, step, lambda state: state["sum"]))
    total = lambda part: F.aggregate(F.transform(F.split(part, "[_-]"), ratio), F.lit(0.0), lambda a, b: a + b)
    return F.exists(F.split(found, "/"), lambda part: total(part) > MIN_RATIO)


def _ratio_column(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")


def _spans(text: Column, kind: str, ratios: Column) -> Column:
    """Spans of a kind: matches and the gaps between them, laid end to end."""
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), lambda g: F.char_length(g))
    found = F.transform(
        F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)),
        lambda m: F.struct(F.char_length(m).alias("n"), _is_secret(kind, m, ratios).alias("hit")),
    )
    step = lambda g, m: F.struct((g + m["n"]).alias("step"), m["n"].alias("n"), m["hit"].alias("hit"))
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, step)  # the last gap has no match after it

    def laid(steps: Column) -> Column:
        ends = _running(F.transform(steps, lambda s: s["step"]), lambda a, b: a + b)
        placed = F.filter(F.arrays_zip(steps.alias("of"), ends.alias("end")), lambda s: s["of"]["hit"])
        kind_of = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(placed, lambda s: F.struct((s["end"] - s["of"]["n"]).alias("start"), kind_of, s["end"].alias("end")))

    return F.when(text.rlike(PATTERNS[kind]), _bound(steps, laid)).otherwise(F.expr(f"cast(array() as {SPANS})"))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, add) -> Column:
    """The first value of an array, then each further one added to the result before it.

    An array grows by being copied, so this is done in chunks, and the result at
    the end of each chunk is then added to all of the next ones.
    """

    def chain(values: Column) -> Column:
        longer = lambda out, x: F.array_append(out, add(F.element_at(out, -1), x))
        return F.aggregate(F.slice(values, F.lit(2), F.size(values)), F.slice(values, 1, 1), longer)

    def chunks(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(values), F.lit(_CHUNK)), lambda at: chain(F.slice(values, at + 1, F.lit(_CHUNK))))

    def joined(chunks: Column) -> Column:
        ends = chain(F.transform(F.filter(chunks, lambda c: F.size(c) > 0), lambda c: F.element_at(c, -1)))
        before = lambda ends, i: F.get(ends, i - 1)
        go_on = lambda ends: F.transform(chunks, lambda c, i: F.when(i == 0, c).otherwise(F.transform(c, lambda x: add(before(ends, i), x))))
        return F.flatten(_bound(ends, go_on))

    return _bound(_bound(values, chunks), joined)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id, secrets``: spans ``start, kind, end`` of every document, sorted.

    Positions count code points, the end is exclusive and ``kind`` indexes
    ``KINDS``. Matches of one kind don't overlap; those of different kinds may. A
    null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[_spans(F.col("text"), kind, _ratio_column(ratios)) for kind in KINDS])
    return docs.select("doc_id", text.alias("text")).select("doc_id", F.array_sort(found).alias("secrets"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def redact_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The documents with every secret in ``text`` replaced; other columns stay.

    Secrets that overlap are replaced as one, so nothing is left of either. Null
    texts stay null.
    """
    text = F.col("text")
    found = F.array_sort(F.concat(*[_spans(text, kind, _ratio_column(ratios)) for kind in KINDS]))
    return docs.withColumn("text", F.when(_any_match(text), _bound(found, lambda spans: _without(text, spans))).otherwise(text))


def _any_match(text: Column) -> Column:
    return reduce(Column.__or__, (text.rlike(pattern) for pattern in PATTERNS.values()))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with a mark in the place of sorted spans; those that overlap share one."""
    wide = F.encode(text, "UTF-32")  # four bytes a character, so that a place is found without counting
    piece = lambda wide, start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")

    def shown(wide: Column) -> Column:
        reached = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        return _bound(reached, lambda reached: F.concat(
            F.array_join(F.transform(spans, lambda s, i: _bound(
                F.when(i == 0, 0).otherwise(F.get(reached, i - 1)),
                lambda after: F.when(s["start"] >= after, F.concat(piece(wide, after, s["start"]), F.lit(REDACTED))).otherwise(""),
            )), ""),
            piece(wide, F.element_at(reached, -1), F.length(wide) / 4),
        ))

    return F.when(F.size(spans) > 0, _bound(wide, shown)).otherwise(text)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with counts and a digest of those that fixed patterns find."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, fit_ratios(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    fixed = F.filter("secrets", lambda s: s["kind"] != KINDS.index(RANDOM))
    return found.select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(_written(fixed), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"),
    )
