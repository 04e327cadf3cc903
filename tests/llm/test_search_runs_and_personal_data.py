"""Search, periodic runs and personal data on small made-up documents, against plain versions of each rule."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from meterfold.llm import ball_tree, periodic_runs, personal_data

# All texts, numbers and addresses here are invented for the tests.
SCHEMA = "doc_id bigint, text string, score string, rank int, item_id string"


def _rows(texts):
    return [(i, t, "x", 1, "y") for i, t in enumerate(texts)]


def _order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


# Search


def _ranked(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in counts]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    held = collections.Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for (doc, c), size in zip(counts, sizes):
            m = 25 + 75 * size * n_docs // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            scores.append((-sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)), doc is None, doc))
        found += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return _order(found)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "LEAF", 4)
    monkeypatch.setattr(ball_tree, "GROUP", 150)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["été", "Ünder", "x_y", "A-b", "42"]
    line = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), 64)] for _ in range(n))
    texts = [line(rng.randint(1, 60)) for _ in range(400)]
    texts += [texts[0]] * 15 + [None, "", "...", "\x7f w1\x00w2", "w59 " * 3000, line(20_000)]
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    items = [(i, line(rng.randint(1, 40))) for i in range(25)] + [(50, texts[0]), (50, texts[0]), (51, None), (52, "unheard of"), (53, "w59 W59")]
    frames = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in docs], SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    expected = _ranked(docs, items, 10)
    assert _order(map(tuple, ball_tree.rank_documents(*frames).collect())) == expected
    monkeypatch.setattr(ball_tree, "BLOCK_BYTES", 900)  # several blocks of items
    assert _order(map(tuple, ball_tree.rank_documents(*frames).collect())) == expected
    assert ball_tree.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert ball_tree.rank_documents(frames[0], frames[1].limit(0)).count() == 0


def test_bounds_leave_out_most_documents(monkeypatch):
    # Documents on 40 topics, which use the same ten terms about as often.
    rng, n = np.random.default_rng(4), 4000
    terms = (np.arange(n) % 40 * 10)[:, None] + np.arange(10)
    group = ball_tree.Group(np.arange(n), np.arange(0, 10 * n, 10), terms.ravel(), rng.integers(900, 1100, 10 * n))
    tree, seen, sums = ball_tree.build_tree(group, np.ones(400)), [], ball_tree.Group.sums
    monkeypatch.setattr(ball_tree.Group, "sums", lambda self, weights: seen.append(len(self.ids)) or sums(self, weights))
    weights, best = np.zeros(400, np.int64), []
    weights[30:40] = 1
    ball_tree.search_tree(tree, weights, weights.astype(float), best, 10)
    assert sum(seen) < n / 10
    scores = sums(group, weights)
    assert sorted(best, reverse=True) == [(scores[i], -i) for i in np.lexsort((np.arange(n), -scores))[:10]]


# Periodic runs


def _runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [i >= q and words[i] == words[i - q] for i in range(len(words))]
        for m in re.finditer("1+", "".join("01"[s] for s in same)):
            start, end = m.start() - q, m.end()
            smaller = any(all(words[i] == words[i - d] for i in range(start + d, end)) for d in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_every_lag():
    rng = random.Random(5)
    for _ in range(3000):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 60))
        at, period = rng.randint(0, len(words)), rng.randint(1, 12)
        words = [w if i < at + period else words[at + (i - at) % period] for i, w in enumerate(words)] + rng.choices("abcd", k=rng.randint(0, 4))
        assert periodic_runs.find_runs(words) == _runs(words)


def test_collapsed_texts_and_digests(spark):
    texts = ["a b " * 9 + "end", "one two three", None, "", " \n", "é è\tx " * 5, "no " * 20_000, "x x x x x x y y y y y y"]
    docs = spark.createDataFrame([*_rows(texts), (None, texts[0], "x", 1, "y"), _rows(texts)[0]], SCHEMA)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    shown = {i: ([tuple(x) for x in r.runs], r.collapsed) for i, r in found.items()}
    assert shown == {
        0: ([(0, 18, 2)], "a b end"), 1: ([], "one two three"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([(0, 10, 2)], "é è x"),
        6: ([(0, 20_000, 1)], "no"), 7: ([(0, 6, 1), (6, 6, 1)], "x y"), None: ([(0, 18, 2)], "a b end"),
    }
    digests = periodic_runs.run_digests(docs)
    assert digests.count() == len(texts) + 2 and periodic_runs.run_digests(docs.limit(0)).count() == 0
    for r in digests.collect():
        runs = shown[r.doc_id][0]
        longest = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (longest[1] * 1000 // longest[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(shown[r.doc_id][1].encode()).hexdigest()


# Personal data


def _plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, right) in enumerate(rules) for m in re.finditer(pattern, text) if right(m[0])]


def test_fixed_patterns_equal_plain_search():
    rng = random.Random(6)
    pieces = ["a@b.c", "@", ".", "..", "+", "1.2.3.4", "256.1.1.1", "001.2.3.0004", "4111 1111 1111 1111", "4111-1111-1111-1112", "5",
              " ", "-", "+1 (555) 010-9999", "x_y%", "é", "\n", "00", "a-b.com", "+49", "(", ")"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert sorted(personal_data.pattern_spans(text)) == _plain_spans(text), text


@pytest.fixture(scope="module")
def model():
    return personal_data.fit_personal_data()


def test_candidates_are_judged_by_format_and_context(model):
    texts = {
        "call +1 (826) 555-4081 190.137.223.2": ["190.137.223.2", "+1 (826) 555-4081"],
        "my number is (555) 123-4567, ok": ["(555) 123-4567"],
        "write to joe.doe (at) mail (dot) com now": ["joe.doe (at) mail (dot) com"],
        "order 20240311-0042 for 12 500 000 on 2024-03-01": [], "we met at noon dot com": [],
    }
    for text, found in texts.items():
        assert [text[a:b] for _, a, b in personal_data.personal_spans([text], model)[0]] == found


def test_held_out_sentences(model):
    x, y = personal_data.labelled_candidates(2000, seed=99)
    redacted = model.trees.chances(x) >= model.thresholds[0]
    assert y[redacted].mean() > 0.95 and redacted[y == 1].mean() > 0.9


def test_documents_are_redacted_whole(spark, model):
    texts = ["mail a@b.co or +1 555 123 4567.", None, "", "1 " * 50_000, "x" * 100_000, "+" * 5000 + "a.b" * 9000, "🙂 10.0.0.1 🙂"]
    docs = spark.createDataFrame([*_rows(texts), (None, texts[0], "x", 1, "y"), _rows(texts)[0]], SCHEMA)
    found = personal_data.find_personal_data(docs, model)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert spans[0] == spans[None] == [(0, 5, 11), (3, 15, 30)] and spans[6] == [(1, 2, 10)]
    assert not any(spans[i] for i in (1, 2, 3, 4, 5)) and found.count() == len(texts) + 2
    clean = personal_data.redact_personal_data(docs, model)
    shown = {r.doc_id: r.text for r in clean.collect()}
    assert clean.schema == docs.schema and shown[0] == "mail <personal> or <personal>." and shown[6] == "🙂 <personal> 🙂"
    assert all(shown[i] == texts[i] for i in (1, 2, 3, 4, 5))
    assert personal_data.find_personal_data(docs.limit(0), model).count() == 0
