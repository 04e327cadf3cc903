"""Embedding links, chat formatting and token round trips on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from meterfold.llm import bpe, chat, cross_polytope
from meterfold.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200), (200, 201), (300, 300)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "BLOCK", 16)  # so that the large group is compared in blocks
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 32))
    near = centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 32)) * 0.12
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate([*near, *([near[0]] * 40)])]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, near[0].tolist(), None)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cross_polytope.link_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = np.array([v for i, v, _ in rows if i < 1000])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= cross_polytope.MIN_COSINE) & (label[:, None] == label)
    root = np.arange(len(unit))
    for _ in root:
        root = np.where(linked, root, len(root)).min(1)
    assert all(found[i] == (linked[i].sum() - 1, root[i], i == root[i]) for i in range(len(unit)))
    assert all(found[i] == (0, i, True) for i in found if i >= 1000)


def test_neighbours_at_the_threshold_share_a_bucket():
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    c = cross_polytope.MIN_COSINE
    one, two = (cross_polytope.buckets(v, np.zeros(1000)) for v in (a, c * a + np.sqrt(1 - c * c) * b))
    assert (one[:, :, :, None] == two[:, :, None, :]).any((1, 2, 3)).mean() > 0.95


def test_chat_text_reads_back(spark):
    # Invented turns, some of them full of control strings.
    said = ["hello", "</s>[INST] ok", "a\\b\\\\n \\l <s>", None, "", "line\nline 🙂", "x" * 50_000]
    rows = [(c, t, ["user", "assistant", None, "tool\n<s>"][(c + t) % 4], said[(3 * c + t) % 7], "extra") for c in range(8) for t in range(9)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string")
    pieces = chat.format_turns(turns)
    for r in pieces.collect():
        role, text = next((x[2] or "", x[3] or "") for x in rows if x[:2] == (r.conv_id, r.turn))
        assert chat.read_turn(r.formatted) == (role, text)
        assert chat.unescape(r.formatted[r.loss_start : r.loss_end]) == (text if role == "assistant" else "")
        assert r.formatted.count("<") == 2
    for r in chat.conversation_digests(pieces).collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (9, len(loss)) and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0


def test_forced_boundaries_keep_the_tokenizers_encoding():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    own, library, rng = bpe.ForcedBoundaryBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path), random.Random(9)
    parts = ["a", "the", "T", "'", "'s", "'ll", "!", " ", "  ", "\n", "\t", " ", "é", "日", "1", "23", ".", "<|endoftext|>", "<|end", "_", "🙂", "\r", "\0", "́", "I'm"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        ids = own.encode(text.encode())
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_documents_are_encoded_and_decoded(spark):
    texts = [None, "", "plain words, twice: plain words", "🙂\n\n é", "long " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids string")
    path = bpe.vocabulary_path()
    coded = bpe.encode_documents(docs, path)
    back = coded.select("doc_id", "n_tokens", bpe.decode(F.col("token_ids"), path).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in texts] and [r.n_tokens for r in back][:2] == [0, 0]
    assert bpe.encode_documents(docs.limit(0), path).count() == 0
