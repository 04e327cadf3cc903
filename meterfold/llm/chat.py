"""Chat turns as training text with a loss mask, assembled column by column.

A turn becomes ``<s>role\\ntext</s>``. Backslash, ``<`` and, in roles, line
ends are escaped, so no text can hold a control string. The pieces of a
conversation, in order, are its training text; they stay rows so that a
conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
_ESCAPES = (("\\", "\\\\"), ("<", "\\l"), ("\n", "\\n"))
_COPIED_AT_ONCE = 1 << 20

PIECES = "conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _escape(texts: pa.Array, line_ends: bool) -> pa.Array:
    for plain, escaped in _ESCAPES[: 2 + line_ends]:
        texts = pc.replace_substring(texts, plain, escaped)
    return texts


def unescape(text: str) -> str:
    """The text before escaping."""
    if "\\" not in text:
        return text
    parts = text.split("\\\\")
    for escaped, plain in (("\\l", "<"), ("\\n", "\n")):
        parts = [p.replace(escaped, plain) for p in parts]
    return "\\".join(parts)


def _scatter(out: np.ndarray, at: np.ndarray, segments: pa.Array) -> None:
    """Copy each segment's bytes to its own offset in ``out``."""
    _, offsets, data = segments.buffers()
    ends = np.frombuffer(offsets, np.int64, len(segments) + 1, segments.offset * 8)
    if data is None or ends[0] == ends[-1]:
        return
    source, shift = np.frombuffer(data, np.uint8), at - ends[:-1]
    for low in range(int(ends[0]), int(ends[-1]), _COPIED_AT_ONCE):
        high = min(low + _COPIED_AT_ONCE, int(ends[-1]))
        here = np.diff(np.clip(ends, low, high))
        out[np.repeat(shift, here) + np.arange(low, high)] = source[low:high]


def assemble(*columns: pa.Array) -> pa.Array:
    """Concatenate string columns row by row into one preallocated buffer."""
    columns = [c.cast(pa.large_string()) for c in columns]
    lengths = [pc.binary_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns]
    offsets = np.concatenate(([0], np.cumsum(sum(lengths)))).astype(np.int64)
    out, at = np.empty(offsets[-1], np.uint8), offsets[:-1]
    for column, length in zip(columns, lengths):
        _scatter(out, at, column)
        at = at + length
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def _format_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    roles, texts = (pc.fill_null(batch[c].cast(pa.large_string()), "") for c in ("role", "text"))
    n = len(roles)
    constant = lambda text: pa.repeat(pa.scalar(text, pa.large_string()), n)
    heads = assemble(constant(OPEN), _escape(roles, True), constant("\n"))
    bodies = _escape(texts, False)
    learned = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    start = np.where(learned, pc.utf8_length(heads).to_numpy(zero_copy_only=False), 0)
    end = np.where(learned, start + pc.utf8_length(bodies).to_numpy(zero_copy_only=False), 0)
    formatted = assemble(heads, bodies, constant(CLOSE)).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [batch["conv_id"], batch["turn"], formatted, pa.array(start, pa.int64()), pa.array(end, pa.int64())],
        ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """One piece of training text per turn: ``conv_id, turn, formatted, loss_start, loss_end``.

    The span, in code points of the piece, covers an assistant's text; of
    other turns it is empty. A null role or text counts as empty. Other
    columns are left out.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_format_batch, batches)

    columns = [F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role"), F.col("text")]
    return turns.select(*columns).mapInArrow(of_batches, PIECES)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = piece[len(OPEN) : -len(CLOSE)].partition("\n")
    return unescape(role), unescape(text)


class _Conversation:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: int, end: int) -> None:
        role, text = read_turn(piece)
        self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(piece[start:end])
        self.loss.update(learned.encode())
        self.turns, self.loss_chars, self.chars = self.turns + 1, self.loss_chars + len(learned), self.chars + len(piece)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations whose pieces arrive one after another; one is open at a time."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    current = None
    for batch in batches:
        done = []
        for conv_id, piece, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.add(piece, start, end)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns per conversation the number of turns, the SHA-256 of its roles and
    texts, length and SHA-256 of all text under the loss mask, and the length
    of the training text. Pieces are sorted within partitions and streamed, so
    a conversation is never held whole. Equal turn numbers follow the text.
    Rows with a null ``conv_id`` form one conversation.
    """
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digest_sorted, DIGESTS)
