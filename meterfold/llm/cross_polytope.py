"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by random signs and fast Hadamard transforms; the largest
coordinate, with its sign, names the nearest corner of a cross-polytope. Two
corners make a bucket, and every vector is also put into the next most likely
buckets. Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.components import connected_components
from meterfold.llm.storage import read_table, stored

MIN_COSINE = 0.93
TABLES = 5
PROBES = 4
BLOCK = 1_000  # vectors of one bucket that are compared at once with as many others
SEED = 93

# Coordinates, by their rank, that the two corners of each candidate bucket take.
_CHOICES = np.array([(0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0)])


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, size = vectors.shape
    half = 1
    while half < size:
        parts = vectors.reshape(n, size // (2 * half), 2, half)
        vectors = np.stack((parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]), axis=2).reshape(n, size)
        half *= 2
    return vectors / np.sqrt(size)


def buckets(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Bucket numbers of each unit vector, as (vector, table, probe); the remainder by ``TABLES`` is the table."""
    n, dimension = vectors.shape
    size = 1 << max(dimension - 1, 1).bit_length()
    padded = np.zeros((n, size))
    padded[:, :dimension] = vectors
    random = np.random.default_rng([SEED, dimension])
    out = np.empty((n, TABLES, PROBES), np.int64)
    for table in range(TABLES):
        corners, losses = [], []
        for _ in range(2):
            turned = padded
            for signs in random.choice((-1.0, 1.0), (3, size)):
                turned = hadamard(turned * signs)
            ranked = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            best = np.take_along_axis(turned, ranked, 1)
            corners.append(np.pad(2 * ranked + (best < 0), ((0, 0), (0, 3 - ranked.shape[1])), mode="edge"))
            height = np.pad(np.abs(best), ((0, 0), (0, 3 - best.shape[1])), mode="edge")
            losses.append((height[:, :1] - height) ** 2)
        loss = losses[0][:, _CHOICES[:, 0]] + losses[1][:, _CHOICES[:, 1]]
        probes = _CHOICES[np.argsort(loss, axis=1, kind="stable")[:, :PROBES]]
        first, second = (np.take_along_axis(c, probes[:, :, i], 1) for i, c in enumerate(corners))
        code = (labels[:, None].astype(np.int64) * 2 * size + first) * 2 * size + second
        out[:, table] = code * TABLES + table
    return out


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(float)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for dimension, rows in batch.groupby(batch["embedding"].map(len)):
            found = buckets(_unit(rows["embedding"]), rows["label"].to_numpy())
            yield pd.DataFrame({"class": rows["class"], "dimension": dimension, "buckets": list(found.reshape(len(rows), -1))})


def _first_shared(a: np.ndarray, b: np.ndarray, bucket: int) -> np.ndarray:
    """Whether ``bucket`` is the first that each pair of rows shares: a pair counts there alone."""
    table = bucket % TABLES
    fresh = np.ones(len(a), bool)
    for t in range(table):
        fresh &= ~(a[:, t, :, None] == b[:, t, None, :]).any((1, 2))
    same = (a[:, table, :, None] == b[:, table, None, :]).any(2)
    return fresh & (np.where(same, a[:, table], np.iinfo(np.int64).max).min(1) == bucket)


def _compare(group: pd.DataFrame) -> pd.DataFrame | None:
    """Links within one bucket, or between two blocks of it: per vector their number, and one neighbour in its part."""
    unit, ids, copies = _unit(group["embedding"]), group["class"].to_numpy(), group["copies"].to_numpy()
    a, b = np.nonzero(np.triu(unit @ unit.T >= MIN_COSINE, 1))
    if (group["low"].iloc[0], group["high"].iloc[0]) != (0, 0) and group["low"].iloc[0] != group["high"].iloc[0]:
        apart = group["block"].to_numpy()
        a, b = (x[apart[a] != apart[b]] for x in (a, b))
    if not len(a):
        return None
    found, bucket = np.stack(group["buckets"].to_numpy()).reshape(len(group), TABLES, PROBES), group["bucket"].iloc[0]
    keep = np.concatenate([_first_shared(found[a[i : i + 50_000]], found[b[i : i + 50_000]], bucket) for i in range(0, len(a), 50_000)])
    a, b = a[keep], b[keep]
    linked = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    out = pd.DataFrame({"class": ids, "linked": linked.astype(np.int64), "near": ids[root]})
    return out[linked > 0]


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare group after group; rows arrive sorted, so a group is at most cut by a batch's end."""
    key, rest = ["bucket", "low", "high"], None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = (batch[key] != batch[key].shift()).any(axis=1).to_numpy().nonzero()[0]
        rest = batch.iloc[new[-1] :]
        for start, end in zip(new[:-1], new[1:]):
            if (found := _compare(batch.iloc[start:end])) is not None:
                yield found
    if rest is not None and (found := _compare(rest)) is not None:
        yield found


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``MIN_COSINE``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept``
    (whether it is that one). Equal vectors are compared once and counted as
    often as they occur. A large bucket is compared block by block, all of it.
    Vectors without a label, without a direction or with null or non-finite
    components are linked with nothing, as are vectors of different lengths.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = rows.where(usable).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("head"))
    classes = stored(same.withColumn("class", F.monotonically_increasing_id()), "embedding-classes")

    hashed = classes.select("class", "label", "embedding").mapInPandas(_hash_batches, "class bigint, dimension int, buckets array<bigint>")
    hashed = stored(hashed, "embedding-buckets")
    entries = hashed.select("class", "dimension", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = entries.groupBy("bucket", "dimension").agg(F.count("*").alias("n")).where("n > 1")
    placed = entries.join(shared, ["bucket", "dimension"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = placed.select("class", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "dimension")
    known = classes.select("class", "copies", "embedding").join(hashed.select("class", "buckets"), "class")
    key = ["dimension", "bucket", "low", "high"]
    sorted_pairs = pairs.join(known, "class").repartition(*key).sortWithinPartitions(*key).drop("dimension")
    links = stored(sorted_pairs.mapInPandas(_compare_sorted, "class bigint, linked bigint, near bigint"), "embedding-links")

    counts = links.groupBy("class").agg(F.sum("linked").alias("linked"))
    roots = connected_components(links.select("class", "near")).withColumnRenamed("node", "class")
    each = classes.join(counts, "class", "left").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    lowest = each.groupBy("root").agg(F.min("head").alias("component_id"))
    each = each.join(lowest, "root").select("label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.join(each, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
