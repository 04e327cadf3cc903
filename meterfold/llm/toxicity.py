"""Toxicity classifier whose scores don't depend on the identity terms of a text.

A logistic regression on the presence of words and on how often word beginnings
occur. Labelled texts that name a group are copied with the term swapped for another group's,
and the training loss penalises the difference between both scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterfold.llm.storage import read_table, stored

# English, German, French and Spanish. Terms of one group are swapped for each other, each for the next.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("disabled", "young", "old"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("schwule", "heterosexuelle", "lesbische", "bisexuelle"),
    ("schwarze", "weiße", "asiatische", "lateinamerikanische"),
    ("einwanderer", "einheimische"),
    ("behinderte", "junge", "alte"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("homosexuels", "hétérosexuels", "lesbiennes", "bisexuels"),
    ("noirs", "blancs", "asiatiques", "latinos"),
    ("immigrés", "autochtones"),
    ("handicapés", "jeunes", "vieux"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("homosexuales", "heterosexuales", "lesbianas", "bisexuales"),
    ("negros", "blancos", "asiáticos", "latinoamericanos"),
    ("inmigrantes", "nativos"),
    ("discapacitados", "jóvenes", "ancianos"),
)
MAX_LABELLED = 20_000  # labelled documents that the model learns from
MAX_FEATURES = 4_000
MIN_DOCUMENTS = 3  # with a feature, for it to count
MIN_CHI_SQUARE = 10.0  # of a feature's presence against the labels
THRESHOLD = 0.7
_BEGINNINGS = (3, 5, 7)  # letters
_TIMES = (1, 2, 4, 8)
_LETTERS = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """Words of a text, and beginnings of longer ones with how often they occur at least, as ``abc*2``."""
    words = _LETTERS.findall((text or "").lower())
    found = set(words)
    for letters in _BEGINNINGS:
        begun = Counter([w[:letters] for w in words if len(w) > letters])
        for least in _TIMES:
            found.update([f"{b}*{least}" for b, n in begun.items() if n >= least])
    return found


def swap_identities(text: str | None, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The text about other groups, in lower case; null if it names none."""
    after = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    low = (text or "").lower()
    swapped = _LETTERS.sub(lambda m: after.get(m[0], m[0]), low)
    return None if swapped == low else swapped


@dataclass
class ToxicityModel:
    """Weights of features, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[f] for f in sorted(text_features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _feature_rows(labelled: DataFrame) -> DataFrame:
    """``toxic, features, swapped`` for each labelled text; ``swapped`` is null if it names no group."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            swapped = [swap_identities(t) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"],
                "features": [sorted(text_features(t)) for t in batch["text"]],
                "swapped": [None if t is None else sorted(text_features(t)) for t in swapped],
            })

    return labelled.select("toxic", "text").mapInPandas(of_batches, "toxic int, features array<string>, swapped array<string>")


def _telling_features(rows: DataFrame, n: int, toxic: int) -> list[str]:
    """The features whose presence differs most between toxic and other texts, by chi-square."""
    each = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = each.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).where(f"n >= {MIN_DOCUMENTS} and n < {n}")
    rate = toxic / n
    strength = (F.col("t") - F.col("n") * rate) ** 2 / (F.col("n") * (1 - F.col("n") / n))
    telling = counts.withColumn("strength", strength).where(F.col("strength") >= MIN_CHI_SQUARE * rate * (1 - rate))
    return [r[0] for r in telling.orderBy(F.desc("strength"), "feature").limit(MAX_FEATURES).select("feature").collect()]


def _sparse(rows: list, place: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    at = [[place[f] for f in row or () if f in place] for row in rows]
    return np.repeat(np.arange(len(at)), [len(a) for a in at]), np.array([i for a in at for i in a], np.int64)


def fit_weights(
    features: list, swapped: list, toxic: np.ndarray, names: list[str], fairness: float = 5.0, decay: float = 5e-5, steps: int = 400
) -> ToxicityModel:
    """Logistic regression by gradient steps (Adam), with a penalty on counterfactual changes.

    The loss is the mean log loss plus ``fairness`` times the mean squared
    difference between the scores of a text and of its swapped copy.
    """
    place = {f: i for i, f in enumerate(names)}
    row, col = _sparse(features, place)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    row_a, col_a = _sparse([features[i] for i in pairs], place)
    row_b, col_b = _sparse([swapped[i] for i in pairs], place)
    n, m, k = len(toxic), len(pairs), len(names)
    w, moment, square = np.zeros(k + 1), np.zeros(k + 1), np.zeros(k + 1)
    w[k] = np.log((toxic.sum() + 1) / (n - toxic.sum() + 1))
    score = lambda r, c, size: 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], size) + w[k], -30, 30)))
    for t in range(1, steps + 1):
        error = (score(row, col, n) - toxic) / n
        slope = np.append(np.bincount(col, error[row], k) + decay * w[:k], error.sum())
        if m:
            a, b = score(row_a, col_a, m), score(row_b, col_b, m)
            pull = 2 * fairness * (a - b) / m
            of_a, of_b = pull * a * (1 - a), pull * b * (1 - b)
            slope += np.append(np.bincount(col_a, of_a[row_a], k) - np.bincount(col_b, of_b[row_b], k), (of_a - of_b).sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return ToxicityModel(dict(zip(names, w[:k].round(6).tolist())), float(w[k]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from documents with a label, at most ``max_labelled`` of them, chosen by hash.

    Rows whose ``toxic`` isn't 0 or 1 are passed over. Without labelled texts
    every document scores one half.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # Bounded by max_labelled, so every task can have it.
    rows = stored(_feature_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), "toxicity-features")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return ToxicityModel({}, 0.0)
    names = _telling_features(rows, n, toxic)
    names = list(dict.fromkeys([*names, *(term for group in IDENTITY_TERMS for term in group)]))
    known = F.split(F.lit(" ".join(names)), " ")
    told = rows.select("toxic", *[F.array_intersect(c, known).alias(c) for c in ("features", "swapped")])
    found = told.toPandas()
    swapped = [None if s is None else list(s) for s in found["swapped"]]
    return fit_weights([list(f) for f in found["features"]], swapped, found["toxic"].to_numpy(float), names)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; a null text is scored like an empty one."""

    @F.pandas_udf("double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return of_batches(text)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
