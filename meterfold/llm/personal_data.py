"""Personal data in texts: fixed patterns, and boosted trees that judge further candidates.

Patterns find plain e-mail and network addresses, payment cards and phone
numbers. Generators then propose every stretch of digit groups that could be a
number of a person, and addresses spelled out to hide them from machines; such
candidates overlap. Boosted trees score them by their format and the words
before them, and of overlapping ones above the threshold the best stays.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from meterfold.llm.storage import read_table

# Kinds of spans, in the order in which they are listed; the last two are those that the trees judge.
EMAIL, IP, CARD, PHONE, NUMBER, ADDRESS = KINDS = ("email", "ip", "card", "phone", "number", "address")
PATTERN_KINDS = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Digit groups with little between them, not inside a word.
_DIGITS = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20().-]{0,3}[0-9])+(?![0-9A-Za-z])")
_GROUP = re.compile(r"[0-9]+")
MAX_GROUPS = 6
_SPELLED = re.compile(r"(\x20at\x20|\x20?[(\[]at[)\]]\x20?)([a-z0-9-]{1,63})(\x20dot\x20|\x20?[(\[]dot[)\]]\x20?|\.)([a-z]{2,12})\b", re.I)
_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")

PERSONAL_CUES = re.compile(r"phone|tel|call|mobile|cell|fax|contact|reach|card|visa|ssn|social|text|whatsapp|mail|write", re.I)
OTHER_CUES = re.compile(r"order|invoice|isbn|version|build|serial|part|model|year|date|price|total|id|ref|page|score", re.I)
CUE_REACH = 25  # characters before a candidate in which such words count
ENDINGS = frozenset("com org net edu gov io de fr es uk info".split())

SAMPLES = 6_000  # made-up sentences that the trees learn from
PRECISION = 0.98  # of the redactions on sentences kept for setting the threshold


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of plain addresses and numbers, leftmost first and without overlap within a kind."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        after = at + 1
        if start < at and domain:
            after = domain.end()
            found.append((0, start, after))
        at = text.find("@", after)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if len(m[0]) > 15 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _cues(text: str, start: int) -> list[bool]:
    before = text[max(start - CUE_REACH, 0) : start]
    return [bool(PERSONAL_CUES.search(before)), bool(OTHER_CUES.search(before))]


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[list[float]]]:
    """Spans ``kind, start, end`` that might be personal, overlaps included, and the features of each."""
    spans, features = [], []
    for run in _DIGITS.finditer(text):
        if len(run[0]) < 7:
            continue
        groups = [g.span() for g in _GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            before = text[max(start - 2, run.start()) : start]
            opened = start - len(before) + len(before.rstrip("+("))
            lengths = []
            for _, end in groups[i : i + MAX_GROUPS]:
                lengths.append(end - groups[i + len(lengths)][0])
                if not 7 <= sum(lengths) <= 19:
                    continue
                shown = text[opened:end]
                digits = re.sub("[^0-9]", "", shown)
                spans.append((4, opened, end))
                features.append([
                    0, len(digits), len(lengths), max(lengths), min(lengths), lengths[0], lengths[-1], shown[0] == "+", "(" in shown,
                    shown.count("(") - shown.count(")"), shown.count("-"), shown.count("."), shown.count(" "), _luhn(digits),
                    digits[0] == "0", len(set(digits)), digits[:2] in ("19", "20"), i > 0, i + len(lengths) < len(groups),
                    text[max(opened - 1, 0) : opened] in ("+", "(", "-", "."), text[end : end + 1] in ("-", "."), *_cues(text, opened),
                ])
    for m in _SPELLED.finditer(text) if "dot" in text or "DOT" in text or "Dot" in text or "at)" in text or "at]" in text else ():
        if name := _NAME.search(text, max(m.start() - 64, 0), m.start()):
            spans.append((5, name.start(), m.end()))
            features.append([
                1, len(name[0]), len(m[2]), "(" in m[1] or "[" in m[1], "(" in m[3] or "[" in m[3], m[3] == ".", m[4].lower() in ENDINGS,
                any(c in "._0123456789" for c in name[0]), *[0] * 13, *_cues(text, name.start()),
            ])
    return spans, features


def _filled(form: str, draw: random.Random) -> str:
    """A form with a random digit for each ``#``; a last ``L`` makes the digits pass the cards' check."""
    digits = re.sub("#", lambda _: str(draw.randrange(10)), form)
    plain = re.sub("[^0-9]", "", digits)
    return digits[:-1] + next(d for d in "0123456789" if _luhn(plain + d)) if form.endswith("L") else digits


# How numbers and addresses of persons are written, and what else looks like them.
PERSONAL_FORMS = (
    "+1 (###) 555-####", "(###) ###-####", "###-###-####", "###.###.####", "+4# ## #### ####", "0## ########", "+3# # ## ## ## ##",
    "###-##-####", "###############L", "#### #### #### ###L", "####-####-####-###L",
)
OTHER_FORMS = (
    "################", "#### #### #### ####", "20##-0#-1#", "1#.0#.20##", "19##-20##", "# ### ###", "## ### ### ###", "17########",
    "978-#-##-######-#", "#.########", "#.##.####.#", "########", "20####-####", "3##.4##.5##.6##",
)


def labelled_candidates(n: int = SAMPLES, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Features of the candidates in ``n`` made-up sentences, and which of them are personal.

    A sentence holds one or two forms, with or without a word that hints at what
    follows. Only candidates that cover a personal form exactly count as such.
    """
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghilmnoprstuvw", k=draw.randint(2, 9)))
    hints = ("phone", "call me at", "tel.", "card", "contact:"), ("order", "invoice", "ISBN", "version", "on the date", "total")
    x, y = [], []
    for _ in range(n):
        text, personal = word(), set()
        for _ in range(draw.choice((1, 1, 2))):
            mine = draw.random() < 0.5
            text += draw.choice((f" {draw.choice(hints[not mine])}", f" {word()}", "")) + " "  # numbers may follow each other
            if draw.random() < 0.15:
                ending = draw.choice(sorted(ENDINGS))
                at, dot = draw.choice(((" (at) ", " (dot) "), (" at ", " dot "), ("[at]", "."), ("(at)", "(dot)")))
                form = f"{word()}{draw.choice(('.', '', '_'))}{word()}{at}{word()}{dot}{ending}" if mine else f"{word()} at {word()} dot {word()}"
            else:
                form = _filled(draw.choice(PERSONAL_FORMS if mine else OTHER_FORMS), draw)
            if mine:
                personal.add((len(text), len(text) + len(form)))
            text += form
        spans, features = candidates(text + draw.choice((" ", ".", ", ", "!! ")) + word())
        x += features
        y += [span[1:] in personal for span in spans]
    return np.array(x, float), np.array(y, float)


@dataclass
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: tuple[float, float]  # for numbers and for addresses


def fit_personal_data() -> PersonalDataModel:
    """Learn on two thirds of the made-up sentences' candidates and set the thresholds on the rest.

    A threshold is the lowest score from which on the wanted share of redactions is right.
    """
    x, y = labelled_candidates()
    held_out = np.arange(len(y)) > 2 * len(y) / 3
    trees = fit_boosted_trees(x[~held_out], y[~held_out])
    thresholds = []
    for kind in (0, 1):
        rows = held_out & (x[:, 0] == kind)
        scores = trees.chances(x[rows])
        order = np.argsort(-scores)
        right = np.cumsum(y[rows][order]) / np.arange(1, len(order) + 1)
        thresholds.append(max(float(scores[order][np.flatnonzero(right >= PRECISION)[-1]]), 0.5))
    return PersonalDataModel(trees, tuple(thresholds))


def _overlaps(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each span meets one of those from ``starts`` to ``ends``, which are sorted and apart."""
    at = np.searchsorted(ends, spans[:, 1], "right")
    return np.append(starts, np.iinfo(np.int64).max)[at] < spans[:, 2]


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(s[1:] for s in spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def personal_spans(texts: list[str], model: PersonalDataModel) -> list[list[tuple[int, int, int]]]:
    """All spans ``kind, start, end`` of each text, sorted; those of the trees don't meet others."""
    plain = [pattern_spans(t) for t in texts]
    proposed, features, owner = [], [], []
    for i, text in enumerate(texts):
        spans, rows = candidates(text)
        proposed += spans
        features += rows
        owner += [i] * len(spans)
    if proposed:
        scores = model.trees.chances(np.array(features, float))
        spans, owner = np.array(proposed), np.array(owner)
        likely = scores >= np.array(model.thresholds)[spans[:, 0] - 4]
        spans, owner, scores = spans[likely], owner[likely], scores[likely]
        for i in np.unique(owner):
            mine = np.flatnonzero(owner == i)
            taken = np.array(_merged(plain[i]), np.int64).reshape(-1, 2)
            mine = mine[~_overlaps(spans[mine], taken[:, 0], taken[:, 1])]
            plain[i] += _best_apart(spans[mine], scores[mine])
    return [sorted(spans) for spans in plain]


def _best_apart(spans: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans in order of their start, each replaced by a better or longer one that it meets."""
    kept: list[tuple[float, tuple[int, int, int]]] = []
    for at in np.lexsort((spans[:, 2], spans[:, 1])) if len(spans) else ():
        span, score = tuple(spans[at].tolist()), (round(float(scores[at]), 2), int(spans[at, 2] - spans[at, 1]))
        if kept and span[1] < kept[-1][1][2]:
            if score > kept[-1][0]:
                kept[-1] = score, span
        else:
            kept.append((score, span))
    return [span for _, span in kept]


SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``doc_id, spans``: each document's spans ``kind, start, end``, sorted.

    ``kind`` indexes ``KINDS``; positions count code points and the end is
    exclusive. A null text has none; repeated rows stay, a null ``doc_id`` too.
    Texts are read whole, and the work grows with their length.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = personal_spans([t or "" for t in batch["text"].to_pylist()], model)
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, SPANS)], ["doc_id", "spans"])

    fields = "doc_id bigint, spans array<struct<kind: int, start: int, end: int>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of_batches, fields)


def redact_personal_data(docs: DataFrame, model: PersonalDataModel, mark: str = "<personal>") -> DataFrame:
    """The documents with all personal data in ``text`` replaced by ``mark``; overlapping spans are replaced once."""

    def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, after = [], 0
        for start, end in _merged(spans):
            parts += [text[after:start], mark]
            after = end
        return "".join(parts) + text[after:]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = personal_spans([t or "" for t in texts], model)
            new = pa.array([t and redacted(t, s) for t, s in zip(texts, found)], batch["text"].type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", new)

    return docs.mapInArrow(of_batches, docs.schema)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, with counts and a digest of what fixed patterns find."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), fit_personal_data())
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < len(PATTERN_KINDS))), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
