"""Stretches of words that repeat themselves, such as loops of generated text.

A run is a longest stretch in which each word equals the one a period before
it. Words are read from left to right while the lag to the earlier occurrence
of what begins there stays the same; once it changes, the stretch has ended and
is reported if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, sorted by start and period.

    A run has at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, its period
    is the smallest it has, and neither word beside it would go on with it.

    A word may have occurred very often, so following every earlier occurrence
    would take a time that grows with the square of the text. Only one can matter
    at a time: lags from ``scale`` to twice that are looked for by the last
    occurrence of the next ``3 * scale`` words. These fit into the run four times
    over, and if they occurred nearer by, the run would have a smaller period. Larger
    scales are needed only where as many words occurred before.
    """
    runs, scale = [], 1
    names: list = list(zip(words, words[1:], words[2:]))  # of the words that begin at each place
    while len(words) >= MIN_PERIODS * scale and names:
        last: dict = {}
        lag = begun = 0
        repeated = False
        names.append(None)  # ends a run at the end of the text
        for i, name in enumerate(names):
            now = i - last.get(name, i)
            last[name] = i
            if now != lag:
                length = i - begun - 1 + lag + 3 * scale
                if scale <= lag < 2 * scale and length >= max(MIN_WORDS, MIN_PERIODS * lag):
                    runs.append((begun - lag, length, lag))
                lag, begun, repeated = now, i, True
        names.pop()
        if not repeated:
            break
        place: dict = {}
        names = [place.setdefault(pair, len(place)) for pair in zip(names, names[3 * scale :])]
        scale *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, joined by spaces."""
    kept, after = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[after : max(start, after)]
        after = max(after, end)
    return b" ".join(kept + words[after:])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lists ``start, length, period`` in words, numbered from 0;
    ``collapsed`` is the text with one period left of each run and single spaces
    between words. Words are runs without ASCII white space. A null text has no
    words; repeated rows and null ids stay. Texts are read whole; time and memory
    grow with their length, times its logarithm where they repeat themselves.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch["text"].to_pylist():
                words = (text or b"").split()
                runs = find_runs(words)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(_without_repeats(words, runs))
            columns = [batch["doc_id"], pa.array(found, RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    fields = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(of_batches, fields)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one (the earliest of several), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = periodic_runs(docs).select("*", longest.alias("longest"))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat(written, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
