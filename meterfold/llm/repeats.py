"""Removal of passages that occur more than once, to the byte.

Strings of ``length`` bytes that occur twice contain the same sampled piece,
the one with the smallest hash, so texts are cut into overlapping segments named by
that piece and only equal names need comparing. Segments that all agree are
repeats as they are. The others go into a run-length index, a Burrows-Wheeler
transform of which only the ends of its runs are kept, from which the longest
match at every position follows. Names with too many segments for one index, as
of a passage that many texts hold, have their strings counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table, stored

LENGTH = 200
PIECE = 32  # bytes of a sampled piece, a power of two
INDEXED_BYTES = 1 << 18  # segments that are indexed together; a name with more isn't indexed
HASHED_BYTES = 1 << 20  # segments whose strings are handed over together
_SEPARATOR = b"\xff"  # never part of UTF-8
_FIRST = 7  # bytes that fit one number to sort by


def _windows(values: np.ndarray, width: int, join) -> np.ndarray:
    """Combine every ``width`` neighbouring values by doubling; ``join`` ignores repeats."""
    step = 1
    while 2 * step <= width:
        values = join(values[:-step], values[step:])
        step *= 2
    return join(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def segments(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments whose ``length``-byte strings share the smallest piece.

    Returns their names, starts and ends, and whether the piece recurs inside.
    """
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes, factor, step = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while step < PIECE:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width = length - PIECE + 1
    smallest = _windows(hashes, width, np.minimum)
    starts = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    ends = np.concatenate((starts[1:], [len(smallest)])) + length - 1
    names = smallest[starts]
    around = np.pad(smallest, width - 1)
    sampled = np.flatnonzero(_windows(around, width, np.maximum) == hashes)  # the smallest of some string
    values, rank = np.unique(hashes[sampled], return_inverse=True)
    places = np.sort(rank * len(text) + sampled)
    own = np.searchsorted(values, names) * len(text)
    times = np.searchsorted(places, own + ends - PIECE, "right") - np.searchsorted(places, own + starts)
    return names.view(np.int64), starts, ends, times > 1


class RunLengthIndex:
    """Longest matches inside a text, from the ends of the runs of its Burrows-Wheeler transform."""

    def __init__(self, text: bytes) -> None:
        codes, n = np.frombuffer(text, np.uint8).astype(np.int16), len(text)
        padded = np.concatenate((codes.astype(np.int64) + 1, np.zeros(_FIRST, np.int64)))
        key = sum(padded[i : n + i] << (9 * (_FIRST - 1 - i)) for i in range(_FIRST))
        self._ranks, depth = [], _FIRST
        while True:
            order = np.argsort(key)
            ranked = key[order]
            new = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
            rank = np.empty(n, np.int64)
            rank[order] = new
            self._ranks.append(rank.astype(np.int32))
            if new[-1] == n - 1:
                break
            key = (rank + 1) * (n + 1) + np.concatenate((rank[depth:] + 1, np.zeros(min(depth, n), np.int64)))[:n]
            depth *= 2
        before = np.where(order > 0, codes[order - 1], -1)  # the transform; nothing precedes the start
        last = np.flatnonzero(before[1:] != before[:-1])  # where runs end
        self._codes = padded
        self.ends, self.heads = order[last], order[last + 1]
        self.common = self._common_prefix(self.ends, self.heads)

    def _common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes, by halving steps."""
        n, length = len(self._ranks[0]), np.zeros(len(a), np.int64)
        for level in range(len(self._ranks) - 1, -1, -1):
            rank, x, y = self._ranks[level], a + length, b + length
            same = (x < n) & (y < n) & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)])
            length += same * (_FIRST << level)
        for _ in range(_FIRST - 1):
            x, y = np.minimum(a + length, n), np.minimum(b + length, n)
            length += (self._codes[x] == self._codes[y]) & (x < n) & (y < n) & (x != y)
        return length

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of the longest match that also starts elsewhere.

        Within a run, the match with the neighbour in sorted order is the one
        of the position before, less a byte; only run ends need looking up.
        """
        reach = np.zeros(len(self._ranks[0]), np.int64)
        np.maximum.at(reach, self.ends, self.ends + self.common)
        np.maximum.at(reach, self.heads, self.heads + self.common)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(len(reach)), 0)


def repeated_parts(texts: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """Parts of each text covered by ``length``-byte strings found twice in all of them."""
    matches = RunLengthIndex(_SEPARATOR.join(texts) + _SEPARATOR).matching_statistics()
    out, at = [], 0
    for text in texts:
        long = matches[at : at + max(len(text) - length + 1, 0)] >= length
        edges = np.flatnonzero(np.diff(np.concatenate(([False], long, [False]))))
        out.append([(int(a), int(b) + length - 1) for a, b in zip(edges[::2], edges[1::2])])
        at += len(text) + 1
    return out


def _find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [segments(text) for text in batch["text"]]
        names, starts, ends, recurs = map(np.concatenate, zip(*found))
        content = [
            xxhash.xxh64_intdigest(text[a:b]) for text, f in zip(batch["text"], found) for a, b in zip(f[1].tolist(), f[2].tolist())
        ]
        yield pd.DataFrame({
            "key": np.repeat(batch["key"].to_numpy(), [len(f[0]) for f in found]), "name": names,
            "content": np.array(content, np.uint64).view(np.int64), "start": starts, "end": ends, "recurs": recurs.astype(bool),
        })


def _cut_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (w["name"], w["content"], w["common"], key, w["start"], text[w["start"] : w["end"]])
            for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]) for w in wanted
        ]
        yield pd.DataFrame(rows, columns=["name", "content", "common", "key", "start", "segment"])


def string_hashes(text: bytes, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every ``length``-byte string, mixed anew whenever the width doubles."""

    def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))

    return _windows((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(seed), length, join).view(np.int64)


def _hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two hashes of every string of the segments, with the string's place."""
    for batch in batches:
        sizes = batch["segment"].map(len)
        for _, rows in batch.groupby(sizes.cumsum() // HASHED_BYTES):
            first, second = (np.concatenate([string_hashes(s, LENGTH, seed) for s in rows["segment"]]) for seed in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
            times = sizes[rows.index] - LENGTH + 1
            starts = np.repeat(rows["start"].to_numpy(), times)
            yield pd.DataFrame({
                "first": first, "second": second, "key": np.repeat(rows["key"].to_numpy(), times), "start": starts,
                "at": starts + np.concatenate([np.arange(n) for n in times]),
            })


def _counted_ranges(segments: DataFrame) -> DataFrame:
    """``key, from, to``: the ranges of segments whose strings occur twice in all of them.

    Only strings that occur once are led back to their segment, so no row is
    ever gathered with the others of a common string; the gaps between them repeat.
    """
    strings = segments.mapInPandas(_hash_strings, "first bigint, second bigint, key bigint, start int, at int")
    once = strings.groupBy("first", "second").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("key", "start", "at")])
    once = once.where("n = 1").groupBy("key", "start").agg(F.array_sort(F.collect_list("at")).alias("once"))
    after = (F.col("start") + F.length("segment") - LENGTH + 1).alias("after")
    edges = F.concat(F.array(F.col("start") - 1), F.coalesce("once", F.array().cast("array<int>")), F.array("after"))
    found = segments.select("key", "start", after).join(once, ["key", "start"], "left").select("key", edges.alias("edges"))
    gap = lambda edge, i: F.struct((edge + 1).alias("from"), (F.get("edges", i + 1) + LENGTH - 1).alias("to"))
    gaps = F.filter(F.transform("edges", gap), lambda g: g["to"] - g["from"] >= LENGTH)
    return found.select("key", F.explode(gaps).alias("gap")).select("key", "gap.from", "gap.to")


def _index_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index segments in portions; rows arrive sorted by name and no name is split."""

    def flush(rows: pd.DataFrame) -> pd.DataFrame:
        parts = repeated_parts(rows["segment"].tolist())
        found = [(n, c, a, b) for n, c, p in zip(rows["name"], rows["content"], parts) for a, b in p]
        return pd.DataFrame(found, columns=["name", "content", "from", "to"])

    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        while True:
            full = (rest["segment"].map(len).cumsum() > INDEXED_BYTES).to_numpy()
            new = np.concatenate(([False], rest["name"].to_numpy()[1:] != rest["name"].to_numpy()[:-1]))
            if not (full & new).any():
                break
            end = int(np.argmax(full & new))
            yield flush(rest.iloc[:end])
            rest = rest.iloc[end:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield flush(rest)


def _remove_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, parts in zip(batch["key"], batch["text"], batch["parts"]):
            kept, at, spans = [], 0, 0
            for start, end in sorted((p["from"], p["to"]) for p in (parts if parts is not None else ())):
                kept.append(text[at:start])
                spans += start > at or not spans
                at = max(at, end)
            rest = b"".join([*kept, text[at:]])
            rows.append((key, len(text), len(text) - len(rest), spans, rest))
        yield pd.DataFrame(rows, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"])


def _key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _repeated_ranges(texts: DataFrame) -> DataFrame:
    """``key, from, to``: the ranges of each distinct text that repeat elsewhere."""
    found = texts.mapInPandas(_find_segments, "key bigint, name bigint, content bigint, start int, end int, recurs boolean")
    found = stored(found, "repeat-segments")
    # A segment can repeat a string of its own only if the piece recurs in it.
    mixed = (F.min("content") != F.max("content")) | F.max("recurs")
    common = F.sum(F.col("end") - F.col("start")) > INDEXED_BYTES
    names = found.groupBy("name").agg(F.count("*").alias("n"), mixed.alias("mixed"), common.alias("common"))
    names = names.where("n > 1 or mixed").drop("n")
    shared = stored(found.drop("recurs").join(names, "name"), "repeat-shared")

    alike = shared.groupBy("name", "content", "mixed", "common")
    alike = stored(alike.agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "end")).alias("one")), "repeat-contents")
    whole = shared.join(alike.where("n > 1").select("name", "content"), ["name", "content"])

    wanted = alike.where("mixed").groupBy("one.key").agg(
        F.collect_list(F.struct("name", "content", "common", F.col("one.start").alias("start"), F.col("one.end").alias("end"))).alias("wanted")
    )
    cut = texts.dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "wanted")
    cut = cut.mapInPandas(_cut_segments, "name bigint, content bigint, common boolean, key bigint, start int, segment binary")
    cut = stored(cut, "repeat-cut")
    ordered = cut.where("not common").select("name", "content", "segment").repartition("name").sortWithinPartitions("name")
    parts = ordered.mapInPandas(_index_sorted, "name bigint, content bigint, from int, to int")
    partly = parts.join(alike.where("n = 1").select("name", "content", "one"), ["name", "content"])
    counted = _counted_ranges(cut.where("common").select("key", "start", "segment"))
    return (
        whole.select("key", F.col("start").alias("from"), F.col("end").alias("to"))
        .union(partly.select("one.key", F.col("one.start") + F.col("from"), F.col("one.start") + F.col("to")))
        .union(counted)
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts elsewhere.

    Strings are judged on the input, so no copy of a passage stays. Returns one
    row per distinct text: ``key`` (the text's 64-bit hash), ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the other bytes. Only
    ``text`` is read; a null one counts as empty.
    """
    texts = docs.select(_key().alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ranges = stored(_repeated_ranges(texts), "repeat-ranges")
    parts = ranges.groupBy("key").agg(F.collect_set(F.struct("from", "to")).alias("parts"))
    joined = texts.dropDuplicates(["key"]).join(parts, "key", "left")
    return joined.mapInPandas(_remove_parts, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat."""
    docs = read_table(spark, tables_dir, "documents")
    cleaned = remove_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return docs.select("doc_id", _key().alias("key")).join(cleaned, "key").drop("key")
