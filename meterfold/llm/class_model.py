"""Language-model scores from word classes found by exchange clustering.

A text's probability is the product of class transitions and of words given
their class. Classes are found among frequent words and groups of word
endings, by moving one at a time to the class that makes the training text
likeliest. Every other word of the training texts then gets the class that
makes its own neighbours likeliest; only unseen words are classed by ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table, stored

CLASSES = 32
FREQUENT = 600  # words clustered one by one
ENDINGS = 397  # groups of words by their last two bytes
ENDING_BITS = 9  # enough for their number
HEAD = 1 << 18  # most frequent words, whose counts and classes every task holds
SWEEPS = 6
END = b""  # stands after every text, and before it as context


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _names(words: list[bytes]) -> np.ndarray:
    """64-bit names of words: a hash, with the group of the word's ending as its last bits."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    endings = np.array([int.from_bytes(w[-2:], "big") % ENDINGS for w in words], np.uint64)
    return ((hashes >> np.uint64(ENDING_BITS) << np.uint64(ENDING_BITS)) | endings).view(np.int64)


def _ending_symbols(names: np.ndarray) -> np.ndarray:
    return FREQUENT + (names & ((1 << ENDING_BITS) - 1))


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as the names of their distinct words and each token's place among these."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            tokens = _tokens(text)
            place = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
            places = np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens))
            rows.append((len(tokens), _names(list(place)).tobytes(), places.astype(np.min_scalar_type(len(place))).tobytes()))
        rows = pd.DataFrame(rows, columns=["n_tokens", "words", "places"])
        yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), rows], axis=1)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _before(lengths: np.ndarray) -> np.ndarray:
    """Place of the token before each one in texts laid end to end; a text's end stands before its start."""
    before = np.arange(lengths.sum()) - 1
    before[_starts(lengths)] += lengths
    return before


def _laid_out(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text, end to end, the place among them of each token, and where each text's words start."""
    starts = _starts(batch["words"].map(len).to_numpy() // 8)
    places = [np.frombuffer(p, f"u{len(p) // n}") + s for p, n, s in zip(batch["places"], batch["n_tokens"], starts)]
    return np.frombuffer(b"".join(batch["words"]), np.int64), np.concatenate(places), starts


def word_counts(encoded: DataFrame) -> DataFrame:
    """``word, n`` for each distinct token."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, tokens, _ = _laid_out(batch)
            names, at = np.unique(words, return_inverse=True)
            yield pd.DataFrame({"word": names, "n": np.bincount(at[tokens], minlength=len(names))})

    each = encoded.select("n_tokens", "words", "places").mapInPandas(of_batches, "word bigint, n bigint")
    return each.groupBy("word").agg(F.sum("n").alias("n"))


def _look_up(words: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of names among sorted words, and whether they are there."""
    if not len(words):
        return np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    at = np.minimum(np.searchsorted(words, names), len(words) - 1)
    return at, words[at] == names


def _symbols(frequent: np.ndarray, names: np.ndarray) -> np.ndarray:
    """What words are clustered as at first: frequent ones as themselves, others as their ending."""
    at, found = _look_up(frequent, names)
    return np.where(found, at, _ending_symbols(names))


def _add_pairs(frame: DataFrame, size: int, pairs_of) -> np.ndarray:
    """Table of how often each of ``size`` symbols follows each other one."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            symbols = pairs_of(batch).astype(np.int64)
            pairs += np.bincount(symbols[_before(batch["n_tokens"].to_numpy())] * size + symbols, minlength=size * size)
        at = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": at, "n": pairs[at]})

    counted = frame.mapInPandas(of_batches, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return table.reshape(size, size)


def _symbol_pairs(encoded: DataFrame, frequent: np.ndarray) -> np.ndarray:
    def symbols(batch: pd.DataFrame) -> np.ndarray:
        words, tokens, _ = _laid_out(batch)
        return _symbols(frequent, words)[tokens]

    return _add_pairs(encoded.select("n_tokens", "words", "places"), FREQUENT + ENDINGS, symbols)


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each symbol, from how often symbols follow each other.

    Symbols are visited by frequency and moved to the class that gives the
    highest likelihood of a class bigram model, until a sweep moves none.
    """
    weigh = lambda x: x * np.log(np.maximum(x, 1))
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    group = np.empty(len(pairs), np.int64)
    group[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[group]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for s in order[pairs[order].sum(1) + pairs[:, order].sum(0) > 0]:
            after, before = np.bincount(group, pairs[s], classes), np.bincount(group, pairs[:, s], classes)
            old, own = group[s], pairs[s, s]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            gain = (weigh(table + after) - weigh(table)).sum(1) + (weigh(table + before[:, None]) - weigh(table)).sum(0)
            middle = np.diag(table)
            gain += weigh(middle + after + before + own) + weigh(middle) - weigh(middle + after) - weigh(middle + before)
            rows, columns = table.sum(1), table.sum(0)
            gain -= weigh(rows + after.sum() + own) - weigh(rows) + weigh(columns + before.sum() + own) - weigh(columns)
            new = int(np.argmax(gain))
            group[s] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved |= new != old
        if not moved:
            break
    return group


def _word_classes(encoded: DataFrame, frequent: np.ndarray, group: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``word, n, class`` for each distinct token, from the classes of all its neighbours.

    Frequent words keep their class, so their neighbours aren't shuffled. Another
    word gets the one with the highest likelihood of its occurrences, given the
    classes before and after them.
    """
    member = np.eye(CLASSES)[group]
    table = member.T @ pairs @ member + 0.5
    chance = np.log(table / table.sum(1, keepdims=True))
    fit = np.concatenate((chance - np.log(table.sum(0)), chance.T))  # by the class before, then by the one after

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, tokens, _ = _laid_out(batch)
            names, at = np.unique(words, return_inverse=True)
            word, before = at[tokens], _before(batch["n_tokens"].to_numpy())
            classes = group[_symbols(frequent, names)][word]
            sides = word * 2 * CLASSES + classes[before], word[before] * 2 * CLASSES + CLASSES + classes
            cells, n = np.unique(np.concatenate(sides), return_counts=True)
            counts = (n * 2 * CLASSES + cells % (2 * CLASSES)).tobytes()
            ends = 8 * np.searchsorted(cells, np.arange(len(names) + 1) * 2 * CLASSES)
            rows = pd.DataFrame({"word": names, "cells": [counts[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]})
            yield rows[~_look_up(frequent, names)[1]]

    def likeliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by word; the last word of a batch may go on in the next one."""

        def chosen(names: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"word": names, "n": counts[:, :CLASSES].sum(1).astype(np.int64), "class": np.argmax(counts @ fit, 1)})

        names, counts = np.zeros(0, np.int64), np.zeros((0, 2 * CLASSES))
        for batch in batches:
            words = np.concatenate((names, batch["word"].to_numpy()))
            new = np.concatenate(([True], words[1:] != words[:-1]))
            row = np.repeat((np.cumsum(new) - 1)[len(names) :], batch["cells"].map(len) // 8)
            cells = np.frombuffer(b"".join(batch["cells"]), np.int64)
            kept, names = counts, words[new]
            counts = np.bincount(row * 2 * CLASSES + cells % (2 * CLASSES), cells // (2 * CLASSES), len(names) * 2 * CLASSES)
            counts = counts.reshape(-1, 2 * CLASSES)
            counts[: len(kept)] += kept
            yield chosen(names[:-1], counts[:-1])
            names, counts = names[-1:], counts[-1:]
        yield chosen(names, counts)

    each = encoded.select("n_tokens", "words", "places").mapInPandas(neighbours, "word bigint, cells binary")
    fields = "word bigint, n bigint, class int"
    others = each.repartition("word").sortWithinPartitions("word").mapInPandas(likeliest, fields)
    kept = zip(frequent.tolist(), pairs.sum(0).astype(int).tolist(), group.tolist())
    return others.union(encoded.sparkSession.createDataFrame(list(kept), fields))


@dataclass
class Vocabulary:
    """Counts and classes of the most frequent words, sorted by name, and the class of each ending."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    endings: np.ndarray


def _class_known(vocabulary: Vocabulary):
    """Class the distinct words of texts; those that the vocabulary lacks are listed and classed by ending for now."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, tokens, starts = _laid_out(batch)
            times = np.bincount(tokens, minlength=len(words))
            at, found = _look_up(vocabulary.words, words)
            classes, seen = vocabulary.endings[_ending_symbols(words) - FREQUENT], np.zeros(len(words))
            classes[found] = vocabulary.classes[at[found]]
            seen[found] = times[found] * np.log10(vocabulary.counts[at[found]] + 0.5)
            split = lambda values: np.split(values, starts[1:])
            rare = [np.flatnonzero(~f) for f in split(found)]
            yield batch[["doc_id", "held_out", "n_tokens", "places"]].assign(
                known=np.add.reduceat(times * found, starts), seen=np.add.reduceat(seen, starts),
                classes=[c.tobytes() for c in split(classes.astype(np.uint8))], place=rare,
                rare=[w[r] for w, r in zip(split(words), rare)], times=[t[r] for t, r in zip(split(times), rare)],
            )

    return of_batches


def _class_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The class of every token, one byte each, with those found for rare words put in."""
    for batch in batches:
        rows = []
        for n, places, classes, found in zip(batch["n_tokens"], batch["places"], batch["classes"], batch["found"]):
            classes = np.frombuffer(classes, np.uint8).copy()
            if found is not None:
                classes[found // CLASSES] = found % CLASSES
            rows.append(classes[np.frombuffer(places, f"u{len(places) // n}")].tobytes())
        yield batch[["doc_id", "held_out", "n_tokens", "n_known", "seen"]].assign(classes=rows)


def _classed_texts(encoded: DataFrame, word_classes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, seen, classes`` of every text; rare words are joined with their class."""
    fields = (
        "doc_id bigint, held_out boolean, n_tokens bigint, places binary, known bigint, seen double, classes binary,"
        " place array<bigint>, rare array<bigint>, times array<bigint>"
    )
    known = encoded.mapInPandas(_class_known(vocabulary), fields).withColumn("row", F.monotonically_increasing_id())
    known = stored(known, "known-classes")
    rare = known.select("row", F.explode(F.arrays_zip("place", "rare", "times")).alias("one"))
    rare = rare.select("row", "one.place", F.col("one.rare").alias("word"), "one.times")
    found = rare.join(word_classes, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_seen"),
        F.collect_list(F.col("place") * CLASSES + F.col("class")).alias("found"),  # without the nulls of unseen words
    )
    whole = known.drop("place", "rare", "times").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "places", "classes", "found",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))).alias("seen"),
    )
    fields = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, seen double, classes binary"
    return stored(whole.mapInPandas(_class_tokens, fields), "text-classes")


def _token_classes(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["classes"]), np.uint8)


def _add_steps(steps: np.ndarray):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            classes, lengths = _token_classes(batch), batch["n_tokens"].to_numpy()
            each = steps[classes[_before(lengths)], classes]
            yield batch.drop(columns="classes").assign(steps=np.add.reduceat(each, _starts(lengths)))

    return of_batches


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that aren't held out and score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: the log10 probability of each text, end included, by smoothed word
    frequencies and by the class model. Words are ASCII lower-cased runs without
    white space; a null text has only its end. Counts and classes of the most
    frequent words travel with the tasks; rare words are joined with theirs.
    """
    ready = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary")
    )
    fields = "doc_id bigint, held_out boolean, n_tokens bigint, words binary, places binary"
    encoded = stored(ready.mapInPandas(_encode, fields), "encoded-texts")
    training = encoded.where("not held_out")
    frequent = word_counts(training).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()["word"]
    frequent = np.sort(frequent.to_numpy())
    pairs = _symbol_pairs(training, frequent)
    group = exchange_clusters(pairs, CLASSES)

    word_classes = stored(_word_classes(training, frequent, group, pairs), "word-classes")
    head = word_classes.orderBy(F.desc("n"), "word").limit(HEAD).toArrow().sort_by("word")
    vocabulary = Vocabulary(*(head[c].to_numpy() for c in ("word", "n", "class")), group[FREQUENT:])
    texts = _classed_texts(encoded, word_classes, vocabulary)

    sizes = word_classes.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    room = np.full(CLASSES, 0.5)  # for an unseen word
    room[sizes["class"]] += sizes["n"] + 0.5 * sizes["words"]
    tokens, distinct = int(sizes["n"].sum()), int(sizes["words"].sum())
    table = _add_pairs(texts.where("not held_out").select("n_tokens", "classes"), CLASSES, _token_classes) + 0.5
    steps = np.log10(table / table.sum(1, keepdims=True)) - np.log10(room)

    fields = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, seen double, steps double"
    return texts.mapInPandas(_add_steps(steps), fields).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("seen") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("seen") + F.col("steps")).alias("score"),
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the ids is held out from learning."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, tables_dir, "documents"), fifth)
