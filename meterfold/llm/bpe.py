"""Byte-level BPE encoding and decoding with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged over,
so a text may be cut there and the fragments encoded alone. Most cuts fall
before blanks, which makes fragments words: each distinct one is encoded once
per worker and the results are concatenated.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
_CACHE_BYTES = 96 << 20  # kept per worker before the cache starts anew
_ENTRY_BYTES = 250  # what an entry takes besides its texts
_LONG_FRAGMENT = 200  # bytes; longer ones hardly come again and aren't kept

# Last bytes of the white space outside ASCII.
_BLANK_ENDS = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ForcedBoundaryBpe:
    """Encodes UTF-8 bytes to packed token ids, and back, by a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        spec, byte_of = json.loads(definition), _byte_of_char()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        vocabulary = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.cuts = self._forced_boundaries(vocabulary.values())
        self._added = {t["content"].encode(): np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        vocabulary |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self._tokens = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        longest_first = sorted(filter(None, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")") if longest_first else None
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    @staticmethod
    def _forced_boundaries(tokens) -> np.ndarray:
        """Table over (byte, next byte): true where every text can be cut in between.

        The splitter that runs before the merges looks past blanks and takes
        an apostrophe with the letters after it, so no cut follows a blank or
        stands before an apostrophe; nor does one split a character. Beyond
        ASCII only the last byte of a character is looked at, so none follows
        a byte that may end a blank.
        """
        inside = np.zeros((256, 256), bool)
        for token in tokens:
            codes = np.frombuffer(token, np.uint8)
            inside[codes[:-1], codes[1:]] = True
        after, before = np.zeros(256, bool), np.ones(256, bool)
        after[[*range(0x21, 0x7F), *range(0x80, 0xC0)]] = True
        after[_BLANK_ENDS] = False
        before[[ord("'"), *range(0x80, 0xC0)]] = False
        return ~inside & after[:, None] & before[None, :]

    def fragments(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text, np.uint8)
        at = (np.flatnonzero(self.cuts[codes[:-1], codes[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *at], [*at, len(text)])]

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self._added_pattern is None:
            return self._encode_plain(text)
        parts = self._added_pattern.split(text)  # every second one is a special token
        return b"".join(self._added[p] if i % 2 else self._encode_plain(p) for i, p in enumerate(parts) if p)

    def _encode_plain(self, text: bytes) -> bytes:
        parts = self.fragments(text)
        if self._cached_bytes > _CACHE_BYTES:
            self._cache.clear()
            self._cached_bytes = 0
        new = [p for p in dict.fromkeys(parts) if p not in self._cache]
        if new:
            coded = self._tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
            self._cache.update((p, np.array(c.ids, "<u4").tobytes()) for p, c in zip(new, coded))
        ids = b"".join(map(self._cache.__getitem__, parts))
        for part in new:
            if len(part) > _LONG_FRAGMENT:
                del self._cache[part]
            else:
                self._cached_bytes += len(part) + len(self._cache[part]) + _ENTRY_BYTES
        return ids

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(definition: str) -> ForcedBoundaryBpe:
    """One coder, with its cache, per worker process."""
    return ForcedBoundaryBpe(definition)


def vocabulary_path() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode(text: Column, vocabulary_file: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Equals the tokenizer's own encoding without added special tokens. A null
    text counts as empty and gives no ids. The vocabulary is read here and
    travels with the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("binary")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(definition)
        for texts in batches:
            yield pd.Series([coder.encode(t or b"") for t in texts], dtype=object)

    return of_batches(text.cast("binary"))


def decode(ids: Column, vocabulary_file: str) -> Column:
    """The text of packed token ids, special tokens included; null gives null."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(definition)
        for packed in batches:
            yield pd.Series([None if p is None else coder.decode(p) for p in packed], dtype=object)

    return of_batches(ids)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every document, as ``encode`` packs them."""
    coded = docs.select("doc_id", encode(F.col("text"), vocabulary_file).alias("token_ids"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path()
    coded = encode_documents(read_table(spark, tables_dir, "documents"), path)
    decoded = coded.withColumn("decoded", decode(F.col("token_ids"), path))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
