"""Exact ranked search for whole texts with ball trees over sparse term vectors.

A document's score for an item is an inner product: of the item's terms,
weighted by their rarity, with how strongly each term stands in the document.
Documents are gathered in groups, and each group in a tree whose nodes know the
mean of their documents and the distance of the farthest one. These two bound
every score below a node, so an item visits the most promising nodes first and
stops where none can reach its best results any more. At the leaves scores are
computed in whole numbers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table, stored

BEST = 10
GROUP = 1 << 14  # documents a tree
LEAF = 64  # documents a leaf
BLOCK_BYTES = 1 << 20  # text of the items that are searched for at once

# Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_LAST = np.iinfo(np.int64).max  # stands for a missing doc_id, which comes last among equals


def _terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Items:
    """Items to search for: the term of each place in the vocabulary, and each item's terms with their counts."""

    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def _read_items(texts: list[bytes | None]) -> Items:
    counted = [Counter(_terms(t)) for t in texts]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for c in counted for t in c))}
    terms = [np.array([vocabulary[t] for t in c], np.int64) for c in counted]
    return Items(vocabulary, terms, [np.array(list(c.values()), np.int64) for c in counted])


def document_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: number of terms of each text, and those in the vocabulary."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].to_pylist():
                found = _terms(text)
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                terms.append(np.fromiter(held.keys(), np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    fields = "doc_id bigint, n_terms bigint, terms binary, counts binary"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(of_batches, fields)


def _document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=size)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "n"])

    counted = vectors.select("terms").mapInArrow(of_batches, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size, np.int64)
    found[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return found


@dataclass
class Group:
    """Documents' values, laid end to end: the term of each value and where each document starts."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Group:
        lengths = np.diff(np.append(self.starts, len(self.terms)))[rows]
        starts = np.cumsum(lengths) - lengths
        at = np.repeat(self.starts[rows] - starts, lengths) + np.arange(lengths.sum())
        return Group(self.ids[rows], starts, self.terms[at], self.values[at])

    def sums(self, of_terms: np.ndarray) -> np.ndarray:
        """Each document's inner product with a vector over all terms."""
        return np.add.reduceat(of_terms[self.terms] * self.values, self.starts)


@dataclass
class Node:
    """A part of a group, with the mean of its documents and a distance from it that none exceeds."""

    terms: np.ndarray
    mean: np.ndarray
    radius: float
    parts: tuple[Node, Node] | None
    leaf: Group | None


def build_tree(group: Group, scale: np.ndarray) -> Node:
    """Split documents by the nearer of two far apart ones, down to leaves.

    ``scale`` stretches each term's axis. Distances are rounded up by more than
    their computation can be wrong.
    """
    scaled = Group(group.ids, group.starts, group.terms, group.values * scale[group.terms])
    squares = np.add.reduceat(scaled.values**2, scaled.starts)
    mean = np.bincount(scaled.terms, scaled.values, len(scale)) / len(group.ids)

    def distances(point: np.ndarray) -> np.ndarray:
        own = point @ point
        return np.sqrt(np.maximum(squares - 2 * scaled.sums(point) + own, 0) + 1e-9 * (squares + own))

    def point(row: int) -> np.ndarray:
        one = scaled.take(np.array([row]))
        return np.bincount(one.terms, one.values, len(scale))

    away = distances(mean)
    held = np.flatnonzero(mean)
    node = Node(held, mean[held], float(away.max()), None, group)
    if len(group.ids) > LEAF:
        first = distances(point(int(np.argmax(away))))
        second = distances(point(int(np.argmax(first))))
        nearer = first < second
        if not nearer.any() or nearer.all():  # equal documents
            nearer = np.arange(len(nearer)) < len(nearer) // 2
        node.leaf = None
        node.parts = tuple(build_tree(group.take(np.flatnonzero(side)), scale) for side in (nearer, ~nearer))
    return node


def search_tree(tree: Node, weights: np.ndarray, stretched: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
    """Bring ``best``, pairs ``score, -doc_id`` in a heap, up to date with a tree's documents.

    ``weights`` are the item's whole-number weights of all terms, ``stretched``
    the same item on the tree's scaled axes. A node is left out only if its bound
    lies below the score of the k-th result, so equal scores are all seen.
    """
    length = float(np.sqrt(stretched @ stretched))

    def bound(node: Node) -> float:
        return (stretched[node.terms] @ node.mean + length * node.radius) * (1 + 1e-9) + 1

    waiting, order = [(-bound(tree), 0, tree)], 0
    while waiting and (len(best) < k or -waiting[0][0] >= best[0][0]):
        node = heapq.heappop(waiting)[2]
        if node.leaf is None:
            for part in node.parts:
                order += 1
                heapq.heappush(waiting, (-bound(part), order, part))
            continue
        scores = node.leaf.sums(weights)
        for row in np.flatnonzero(scores >= max(best[0][0] if len(best) == k else 1, 1)):
            found = int(scores[row]), -int(node.leaf.ids[row])
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _search(items: Items, rarity: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Results of every item in the documents of a task, one tree after another."""
    scale = np.sqrt(rarity.astype(float))  # halves each term's weight between document and item

    def group_of(batches: list[pa.RecordBatch]) -> Group:
        table = pa.Table.from_batches(batches)
        lengths = np.array([len(t.as_buffer()) // 4 for t in table["terms"]], np.int64)
        terms, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int32).astype(np.int64) for c in ("terms", "counts"))
        size = 25 + 75 * table["n_terms"].to_numpy() * n_docs // n_terms
        values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(size, lengths))
        return Group(table["doc_id"].fill_null(_LAST).to_numpy(), np.cumsum(lengths) - lengths, terms, values)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items.terms]
        weights, stretched = np.zeros(len(rarity), np.int64), np.zeros(len(rarity))
        for group in map(group_of, _gathered(batches, GROUP)):
            tree = build_tree(group, scale)
            for terms, counts, found in zip(items.terms, items.counts, best):
                weights[terms] = counts * rarity[terms]
                stretched[terms] = counts * scale[terms]
                search_tree(tree, weights, stretched, found, k)
                weights[terms] = stretched[terms] = 0
        rows = [(i, -doc, score) for i, found in enumerate(best) for score, doc in found]
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return of_batches


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), rows):
            held.append(batch.slice(at, rows))
            if sum(map(len, held)) >= rows:
                yield held
                held = []
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    A score adds up over the item's terms, repeats included: the rarity of the
    term, times a share that grows with its occurrences in the document and falls
    with the document's length. Terms are stretches of letters, digits and
    non-ASCII characters; only A-Z are lower-cased. Of equal scores the smaller
    ``doc_id`` comes first, rows without one last. Repeated items count once, repeated
    documents each; null and empty texts have no terms. Items are searched for in
    blocks of about ``BLOCK_BYTES``, each in all documents, so their number is no limit.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES
    results = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()  # bounded by the block's size
        results.append(_rank_block(docs, chosen["item_id"].to_pylist(), _read_items(chosen["text"].to_pylist()), k))
    return reduce(DataFrame.unionByName, results)


def _rank_block(docs: DataFrame, ids: list, items: Items, k: int) -> DataFrame:
    vectors = stored(document_vectors(docs, items.vocabulary), "term-vectors")
    n_docs, n_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = _document_frequencies(vectors, len(items.vocabulary))
    rarity = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    search = _search(items, rarity, n_docs, max(n_terms, 1), k)
    found = vectors.where("length(terms) > 0").mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "item bigint, item_id bigint")
    doc_id = F.when(F.col("doc_id") != int(_LAST), F.col("doc_id"))
    return ranked.join(names, "item").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for each item of the ``benchmark`` table."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
