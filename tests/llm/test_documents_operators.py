"""Training-data operators on small made-up documents, against plain versions of each rule."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from meterfold.llm import class_model, host_rules, mixing, repeats, secret_scan, simhash, toxicity

# All texts here are invented for the tests, credentials included.
_KEY = "AKIA" + "Q7ZT3M9XW2LB8KD4"
_HEX = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
SCHEMA = "doc_id bigint, text string, source string, fp string, size string, words int, name string, root int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "épsilon", "zeta", "the", "of"]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 120))) for _ in range(12)]
    near = plain[0] + " tail"
    shared = " ".join(f"w{i}" for i in range(80))
    return [
        *plain, plain[3], plain[3], near, None, "", "  \n\t ", "one", "🙂 two three\r\nfour",
        f"a {shared} b", f"{plain[1]} {shared}", "tick tock " * 2000, "x" * 5000,
        f"password = 'hunter2secret' and {_KEY} 🙂 token:ab token: {_HEX}", "line\nline\nother\n\nline",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "x", "y", 1, "n", 2) for i, t in enumerate(_texts())]
    rows += [rows[2], (None, "no id", "b", "x", "y", 1, "n", 2)]
    return spark.createDataFrame(rows, SCHEMA)


def _pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def _order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def _fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.simhash_components(docs).collect()}
    rows = [(i, _fingerprint(t)) for i, t in _pairs(docs)]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            group[a] = min(group[b] for b, (_, y) in enumerate(rows) if (x ^ y).bit_count() <= 4)
    members = collections.defaultdict(list)
    for g, (i, _) in zip(group, rows):
        members[g].append(i)
    expected = {(i, f"{fp:016x}"): min((m for m in members[g] if m is not None), default=None) for g, (i, fp) in zip(group, rows)}
    assert found == expected


@pytest.mark.parametrize("exact", range(4))
def test_fingerprint_links_equal_brute_force(spark, exact):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        values |= {value ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 3, 4, 5)}
    signed = sorted(v - (1 << 64 if v >> 63 else 0) for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 4, exact)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {tuple(r) for r in links.collect()} == expected


def test_fingerprint_variants_are_never_broadcast(spark, tmp_path):
    # Read from files, these rows are estimated as a few kilobytes before each is repeated 64 times.
    spark.range(1000).selectExpr("xxhash64(id) as fp").write.parquet(str(tmp_path / "fingerprints"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "fingerprints")), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_larger_tables_ask_for_more_equal_segments():
    assert [simhash.exact_segments(n, 4) for n in (0, 10**6, 10**7, 10**9)] == [0, 0, 1, 2]


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.simhash_components(docs).collect()}
    assert sorted(kept.select("doc_id").toPandas()["doc_id"].fillna(-1)) == sorted(-1 if g is None else g for g in groups)


def test_groups_without_ids_stay_apart(spark):
    texts = ["the cat sat on the mat today", "quite another text about rivers and boats", "quite another text about rivers and boats"]
    rows = spark.createDataFrame([(None, t) for t in texts] + [(7, "a third one that shares its id"), (7, "with this unrelated line")], "doc_id bigint, text string")
    assert sorted(r.text for r in simhash.keep_one_per_group(rows).collect()) == sorted({r.text for r in rows.collect()})


def _secrets(text: str) -> list[str]:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [s for *_, s in sorted(found)]


def test_secrets(docs):
    ratios = secret_scan.fit_ratios(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios).select("doc_id", secret_scan._written(F.col("secrets")).alias("s")).collect()
    fixed = [(r.doc_id, ",".join(s for s in r.s.split(",") if not s.startswith("random"))) for r in found]
    assert _order(fixed) == _order([(i, ",".join(_secrets(t))) for i, t in _pairs(docs)])
    clean = secret_scan.redact_secrets(docs, ratios)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = " ".join(r.text or "" for r in clean.collect())
    assert _KEY not in text and _HEX not in text and "hunter2secret" not in text and "token:ab" in text


@pytest.fixture(scope="module")
def ratios(spark):
    """Models trained on invented texts."""
    rng = random.Random(2)
    parts = ["max", "con", "nec", "tion", "ac", "count", "ser", "vice", "re", "quest", "hand", "ler", "in", "ter", "nal", "ele", "ment", "num", "ber"]
    texts = [(" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(60)),) for _ in range(150)]
    return secret_scan.fit_ratios(secret_scan.labelled_samples(spark.createDataFrame(texts, "text string")))


def test_random_strings_are_told_from_identifiers(spark, ratios):
    # Invented names and tokens.
    names = ["internalRequestHandlerElement", "MAXIMUM_CONNECTION_NUMBER", "-" * 40]
    tokens = ["qJ7xZp0Vw3Rk9TmB5sYc1LfD8hNa", "Zk4WmT9-bXq2LsV7_dRf0HjYp6Gc"]
    rows = spark.createDataFrame(list(enumerate([*names, *tokens])), "doc_id bigint, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(rows, ratios).where("size(secrets) > 0").collect()}
    assert found == {3, 4}


def test_redaction_leaves_no_part_of_a_secret(spark, ratios):
    # Invented secrets that overlap, beside an ordinary address and a path.
    long = "qJ7xZp0Vw3Rk9TmB5sYc" + _HEX + "Zk4WmT9bXq2LsV7dRf"
    texts = {
        1: (f"é🙂 {long} 🙂", "é🙂 <redacted> 🙂"), 2: ("qJ7xZp0Vw3Rk9TmB5sYc1LfD8hNatoken=abcdef1.", "<redacted>"),
        3: (f"{_KEY} token: ab {_KEY}\n", "<redacted> token: ab <redacted>\n"), 4: (None, None), 5: ("", ""),
        6: ("token=abcdefgh " * 700, "<redacted> " * 700),
        7: (u := "https://example.com/articles/2024/03/05/how-to-train-your-model-in-5-steps /usr/lib/python3/site-packages/module", u),
    }
    rows = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(rows, ratios).collect()} == {i: t for i, (_, t) in texts.items()}


def test_copies_do_not_crowd_out_other_training_texts(spark):
    texts = [("".join(random.Random(i).choices("abcdefgh", k=12)),) for i in range(20)]
    docs = spark.createDataFrame([t for t in texts for _ in range(50)], "text string")
    samples = secret_scan.labelled_samples(docs, 20).where("not is_random")
    assert sorted(r.sample for r in samples.collect()) == sorted(t for t, in texts)


def _rules(text: str) -> tuple:
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = collections.defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_document_rules(docs):
    judged = host_rules.judge_documents(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert _order(map(tuple, judged.select(columns).collect())) == _order((i, *_rules(t)) for i, t in _pairs(docs))
    assert judged.where("kept and base_failed").count() == 0


def test_hosts_of_failing_documents_are_rejected(spark):
    rows = [("bad", i < 90) for i in range(100)] + [(f"good{h}", i < 5) for h in range(5) for i in range(100)] + [("small", True)]
    verdicts = host_rules.host_verdicts(spark.createDataFrame(rows, "source string, failed boolean"))
    kept = {r.source: r.host_kept for r in verdicts.collect()}
    assert not kept.pop("bad") and all(kept[f"good{h}"] for h in range(5))


def test_mix_meets_targets(docs):
    mix = mixing.mix_sizes(docs).toPandas()
    assert len(mix) == docs.count() and (mix["taken"] <= 2 * mix["size"]).all()
    by_source = mix.groupby(["target", "source_size"])["taken"].sum().reset_index()
    assert abs(by_source["taken"] - by_source["target"]).max() <= mixing.BLOCK_WORDS
    assert by_source["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect()) == mix["taken"].sum()


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    rng = random.Random(3)
    parties = [(g, p, rng.randint(0, 500), seats) for g, seats in enumerate((0, 3, 40, 1000)) for p in range(15)]
    found = mixing.apportion(spark.createDataFrame(parties, "g int, p int, votes bigint, seats bigint"), ["g"], "votes", "seats", "p")
    expected = {}
    for g, seats in enumerate((0, 3, 40, 1000)):
        votes, held = {p: v for h, p, v, _ in parties if h == g}, dict.fromkeys(range(15), 0)
        for _ in range(seats):
            held[max(votes, key=lambda p: (votes[p] / (2 * held[p] + 1), -p))] += 1
        expected |= {(g, p): n for p, n in held.items()}
    assert {(r.g, r.p): r.quota for r in found.collect()} == expected


def _check_repeats(docs):
    cleaned = {r.key: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    keys = [(r.key, (r.text or "").encode()) for r in docs.select(repeats._key().alias("key"), "text").collect()]
    n = repeats.LENGTH
    times = collections.Counter(t[i : i + n] for _, t in keys for i in range(len(t) - n + 1))
    for key, text in keys:
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            if times[text[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert cleaned[key] == (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)


def test_repeated_passages(docs):
    _check_repeats(docs)


def test_surroundings_of_a_common_passage_are_not_indexed_together(spark, monkeypatch):
    rng, index, bound = random.Random(8), repeats._index_sorted, repeats.INDEXED_BYTES
    line = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, before = line(230), [line(150) for _ in range(300)]
    # Some share what stands before the passage, or a part of it, and two are equal.
    texts = [f"{line(60)}{rng.choice(before)[rng.randint(0, 149):]}{passage}{line(200)}" for _ in range(1500)]
    texts += [texts[0], passage * 3, "ab" * 3000]

    def watched(batches):
        def measured():
            sizes = collections.Counter()
            for batch in batches:
                for name, segment in zip(batch["name"], batch["segment"]):
                    sizes[name] += len(segment)
                assert max(sizes.values(), default=0) <= bound
                yield batch

        return index(measured())

    monkeypatch.setattr(repeats, "_index_sorted", watched)
    _check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))


def test_run_length_index_equals_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        base = bytes(rng.choice(b"abc") for _ in range(50))
        texts = [base[(a := rng.randint(0, 40)) : a + rng.randint(0, 30)] + bytes(rng.choice(b"ab") for _ in range(9)) for _ in range(4)]
        times = collections.Counter(t[i : i + 7] for t in texts for i in range(len(t) - 6))
        for text, parts in zip(texts, repeats.repeated_parts(texts, 7)):
            expected = {i + k for i in range(len(text) - 6) if times[text[i : i + 7]] > 1 for k in range(7)}
            assert {i for a, b in parts for i in range(a, b)} == expected


def test_class_model_scores(docs):
    scores = class_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = {(i, t): [*t.encode().lower().split(), b""] for i, t in _pairs(docs)}
    counts = collections.Counter(w for i, t in _pairs(docs) if i is None or i % 5 != 1 for w in tokens[i, t])
    total, room = counts.total(), math.log10(counts.total() + 0.5 * (len(counts) + 1))
    expected = [(i, len(w), sum(x in counts for x in w), total, sum(math.log10(counts[x] + 0.5) - room for x in w)) for i, t in _pairs(docs) for w in [tokens[i, t]]]
    found = _order((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scores)
    for a, b in zip(found, _order(expected), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    assert all(r.score < 0 for r in scores)
    held_out = [r for r in scores if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_rare_words_are_classed_by_their_neighbours(spark):
    # Invented words of two kinds take turns; the rare ones of both kinds end alike.
    rng, rows = random.Random(9), []
    for i in range(800):
        words = [f"{'ab'[k % 2]}{rng.randrange(400)}" for k in range(100)]
        for k in rng.sample(range(100), 2):
            words[k] = f"{'ab'[k % 2]}{rng.randrange(100)}rare"
        rows.append((i, " ".join(words)))
    frame = "a1 b2 a3 b4 {} b6 a7 b8"
    rows += [(1000 + i, frame.format(f"a{i}rare")) for i in range(100)] + [(2000 + i, frame.format(f"b{i}rare")) for i in range(100)]
    scores = class_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") >= 1000).collect()
    gain = {r.doc_id: r.score - r.base_score for r in scores if r.n_known == r.n_tokens}
    fitting, others = ([g for i, g in gain.items() if i // 1000 == kind] for kind in (1, 2))
    assert sum(fitting) / len(fitting) > sum(others) / len(others) + 1


def test_identity_terms_do_not_move_toxicity(spark):
    # Invented sentences; in the training set one group is named mostly in toxic ones.
    rng, filler = random.Random(6), ["tree", "house", "river", "music", "green", "walk"]
    line = lambda *extra: " ".join([*rng.choices(filler, k=8), *extra])
    rows = [(line("scum", "women"), 1) for _ in range(40)] + [(line("men"), 0) for _ in range(60)] + [(line("women"), 0) for _ in range(8)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)] + [(900, None), (None, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(900, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert model.score("green river scum") > 0.7 > 0.3 > model.score("green river")
    assert abs(model.score("river music women") - model.score("river music men")) < 0.1
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score("scum") == 0.5


def test_identity_terms_of_four_languages_are_swapped():
    # Invented sentences.
    swapped = {"the women sing": "the men sing", "die Frauen singen": "die männer singen",
               "les femmes chantent": "les hommes chantent", "las mujeres cantan": "las hombres cantan"}
    assert {t: toxicity.swap_identities(t) for t in swapped} == swapped
    terms = [term for group in toxicity.IDENTITY_TERMS for term in group]
    assert len(terms) == len(set(terms))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    held_out = F.lit(False)
    assert simhash.simhash_components(none).count() == simhash.keep_one_per_group(none).count() == 0
    assert mixing.mix_sizes(none).count() == mixing.mixed_documents(none).count() == 0
    assert host_rules.judge_documents(none).count() == repeats.remove_repeats(none).count() == 0
    assert class_model.score_texts(none, held_out).count() == 0
    assert secret_scan.find_secrets(none, secret_scan.fit_ratios(secret_scan.labelled_samples(none))).count() == 0
