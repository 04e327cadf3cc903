"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's words are dealt into shards and cut into blocks of equal length.
Blocks are awarded by highest quotients, first among sources and then among the
shards of each, and every shard takes its quota from its blocks in seeded order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table, stored
from meterfold.llm.words import WORD, word_count

WEIGHTS = (3, 1, 2)  # dealt to the sources in order, again and again
SHARE = 1.5  # words of the mix for each word there is
REPEATS = 2  # times that a word may be taken
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
SEED = 20


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Targets share ``SHARE`` of all words by weight. None exceeds ``REPEATS``
    times its source; what is cut off goes to the others by weight. The capped
    sources are those with the least room for their weight, so sums along that
    order give the words per unit of weight that are left for the rest.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "place")
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(weights, (F.col("place") - 1) % len(WEIGHTS)))
        .withColumn("cap", REPEATS * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
    )
    before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    total = SHARE * F.sum("source_size").over(whole)
    level = ranked.withColumn("level", (total - before) / left).withColumn("level", F.max("level").over(whole))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level"))
    return level.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, within: list[str], share: str, seats: str, order: str) -> DataFrame:
    """Add ``quota``: whole seats for each party of a group, by highest quotients.

    A party's next seat has the quotient ``share / (2 * held + 1)``; the
    highest quotients win, ties by ``order``. Two divisors bound each quota from
    below and above, so only about two quotients per party are ranked.
    """
    group = Window.partitionBy(*within)
    total, half = F.sum(share).over(group), F.count("*").over(group) / 2
    at = lambda rest: F.coalesce(F.floor(F.try_divide(F.col(share) * rest, F.col("total")) + 0.5), F.lit(0))
    bounded = (
        parties.withColumn("total", total)
        .withColumn("half", half)
        .withColumn("low", at(F.greatest(F.col(seats) - F.col("half"), F.lit(0))))
        .withColumn("high", at(F.col(seats) + F.col("half")))
        .withColumn("open", F.col(seats) - F.sum("low").over(group))
    )
    asked = bounded.withColumn("held", F.explode(F.sequence("low", "high")))
    best = group.orderBy((F.col(share) / (2 * F.col("held") + 1)).desc(), order)
    won = asked.withColumn("won", (F.row_number().over(best) <= F.col("open")).cast("bigint"))
    key = [*within, order]
    return won.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in parties.columns if c not in key], (F.first("low") + F.sum("won")).alias("quota")
    )


def _shards(sized: DataFrame) -> DataFrame:
    """Quotas in blocks for every (source, shard); one row per source and per shard at most is sorted in a task."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("bigint")
    sources = source_targets(totals).withColumn("everyone", F.lit(0)).withColumn("blocks", blocks)
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = stored(apportion(sources, ["everyone"], "target", "blocks", "place"), "mix-sources").drop("blocks")
    shard = _shard("source_size").alias("shard")
    same = sized["source"].eqNullSafe(sources["source"])
    cells = sized.join(sources.drop("everyone"), same).select("place", sources["source"], "source_size", "target", "quota", "size", shard)
    cells = cells.groupBy("place", "source", "source_size", "target", F.col("quota").alias("blocks"), "shard").agg(F.sum("size").alias("shard_size"))
    return stored(apportion(cells, ["place"], "shard_size", "blocks", "shard"), "mix-shards")


def _shard(source_size: str) -> Column:
    return F.pmod(F.col("ticket"), F.ceil((F.col(source_size) + 1) / SHARD_WORDS))


def _ticket() -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(SEED), "doc_id", "text")


def _take(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``source_size, target, taken`` to rows with ``source, ticket, size``.

    A shard takes all its words as often as its quota covers them, and then
    its first blocks.
    """
    cells = shards.select(F.col("source").alias("of"), "source_size", "target", "shard", "shard_size", "quota")
    lines = cells.groupBy("of").agg(F.first("source_size").alias("n")).select(F.col("of").alias("named"), "n")
    dealt = rows.join(lines, F.col("source").eqNullSafe(F.col("named"))).withColumn("row_shard", _shard("n")).drop("n", "named")
    joined = dealt.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("row_shard") == F.col("shard")))
    along = Window.partitionBy("of", "shard").orderBy("ticket", "size").rowsBetween(Window.unboundedPreceding, 0)
    words = F.least(F.col("quota") * BLOCK_WORDS, REPEATS * F.col("shard_size"))
    rounds = F.coalesce(F.floor(F.try_divide(words, F.col("shard_size"))), F.lit(0))
    begin = F.sum("size").over(along) - F.col("size")
    part = F.least(F.greatest(words - rounds * F.col("shard_size") - begin, F.lit(0)), F.col("size"))
    return joined.withColumn("taken", (rounds * F.col("size") + part).cast("bigint"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken``; repeats count, and
    ``taken`` is at most ``REPEATS`` times ``size``. Reads ``doc_id, text,
    source``; a null text has no words, null is a source of its own and the
    last. The same documents give the same mix in every run.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _ticket().alias("ticket")), "mix-sizes")
    return _take(sized, _shards(sized)).select("doc_id", "size", "source_size", "target", "taken")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word; null for a null text."""
    word = re.compile(WORD)

    @F.pandas_udf("string")
    def of_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, counts in batches:
            cut = lambda t, n: t[: max((m.end() for m in islice(word.finditer(t), int(n))), default=0)]
            yield pd.Series([None if t is None else cut(t, n) for t, n in zip(texts, counts)], dtype=object)

    return of_batches(text, count)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document taken more than once has a row for each time; the last may hold
    only its first words. Documents of which nothing is taken are left out.
    """
    measured = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), _ticket().alias("ticket"))
    shards = _shards(stored(measured.drop("doc"), "mix-sizes"))
    times = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    taken = _take(measured, shards).where("taken > 0").select("doc", "size", "taken", times.alias("time"))
    left = F.least(F.col("size"), F.col("taken") - (F.col("time") - 1) * F.col("size"))
    cut = left < F.col("size")
    part = taken.withColumn("cut", first_words(F.when(cut, F.col("doc.text")), left))
    text = F.coalesce("cut", "doc.text")
    fresh = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return part.select(*[fresh.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources in ``documents`` takes of each document."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
