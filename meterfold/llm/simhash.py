"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.components import connected_components
from meterfold.llm.storage import read_table, stored

BITS = 64
_BLOCK = 1 << 17  # shingles whose bits are counted at once


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text: the majority of its shingles' bits.

    A text of fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :] - 1
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _BLOCK):
        spans = zip(starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column, as bigint."""

    @F.pandas_udf("bigint")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(text.cast("binary"))


def _variants(max_bits: int, exact: int) -> tuple[list[int], list[int]]:
    """What the index keeps of a fingerprint: for each variant a mask of the bits kept, and the bit left out.

    Fingerprints within ``max_bits`` bits agree in ``exact`` segments and differ
    by at most one bit in another. So each choice of that many segments is kept
    with one bit left out, in turn for every bit. If the segments are
    equal, one of these variants is enough: that of the lowest bit stands for any difference.
    """
    n = max_bits + exact if exact else max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    kept, left = [], []
    for chosen in combinations(zip(cuts, cuts[1:]), exact + 1):
        bits = [bit for low, high in chosen for bit in range(low, high)]
        kept += [sum(1 << b for b in bits if b != bit) for bit in bits]
        left += [(1 << BITS) - 1, *(1 << bit for bit in bits[1:])]
    return kept, left


def exact_segments(n: int, max_bits: int) -> int:
    """How many equal segments to ask for among ``n`` fingerprints.

    More of them make longer keys, which chance meets less often, but more
    variants; this weighs the variants against the chance meetings.
    """

    def rows(exact: int) -> float:
        kept, _ = _variants(max_bits, exact)
        return n * len(kept) * (1 + n / 2 ** (1 + min(k.bit_count() for k in kept)))

    return min(range(4), key=rows)


def fingerprint_links(fingerprints: DataFrame, max_bits: int, exact: int = 0) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``fingerprints`` has the column ``fp`` without repeats. The bits are cut
    into so few segments that two fingerprints within reach differ by at most
    one bit in some segment. They agree there when that bit is left out, so an
    equality join of these variants finds every pair; the whole distance is checked
    inside the join. ``exact`` more segments have to be equal, which suits large tables.

    Both sides are shuffled whatever their estimated size: Spark judges them by
    the fingerprints before each is repeated for its variants, and would
    broadcast many times what it expects through the driver.
    """
    signed = lambda masks: F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    kept, left = map(signed, _variants(max_bits, exact))
    index = fingerprints.select("fp", F.posexplode(kept).alias("variant", "mask"))
    index = index.select("fp", "variant", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"), F.get(left, "variant").alias("left"))
    a, b = index.hint("merge").alias("a"), index.alias("b")
    near = F.expr(
        f"a.variant = b.variant and a.rest = b.rest and a.fp < b.fp and bit_count(a.fp ^ b.fp) <= {max_bits}"
        " and ((a.fp ^ b.fp) & a.left) != 0"
    )
    return a.join(b, near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fp, root, component_id``: a name for each group of linked fingerprints, and its smallest ``doc_id``.

    ``rows`` has ``doc_id, fp``. Copies are folded into one fingerprint first,
    so a group of equal texts costs one row however large it is.
    """
    heads = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("head")), "simhash-heads")
    links = fingerprint_links(heads.select("fp"), max_bits, exact_segments(heads.count(), max_bits))
    roots = stored(connected_components(links), "simhash-roots")
    joined = heads.join(roots, heads["fp"] == roots["node"], "left").select("fp", "head", F.coalesce("root", "fp").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("head").alias("component_id"))
    return joined.join(lowest, "root").select("fp", "root", "component_id")


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` reachable. Null and empty
    texts have fingerprint zero and are linked like any other. Only ``doc_id``
    and ``text`` are read; rows with a null id take part, but give no
    component its id while another member has one.
    """
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash")
    groups = fingerprint_groups(rows, max_bits)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(groups, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the smallest ``doc_id`` stays.

    All columns are kept. If several rows of a group have that id, one of them stays.
    """
    # Two hashes find a row again without another fingerprint of its text.
    names = [F.xxhash64("doc_id", "text").alias("name"), F.hash("text", "doc_id").alias("check")]
    rows = stored(docs.select("doc_id", *names, fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash")
    first = rows.join(fingerprint_groups(rows, max_bits), "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("root").agg(F.min(F.struct("name", "check")).alias("row")).select("row.*")
    whole = docs.select(F.struct("*").alias("doc"), *names)
    return whole.join(kept, ["name", "check"], "left_semi").dropDuplicates(["name", "check"]).select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, at most 4 bits apart."""
    return simhash_components(read_table(spark, tables_dir, "documents"))
