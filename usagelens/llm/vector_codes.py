"""Vectors as short codes: sixteen parts, each replaced by its nearest entry of a codebook.

Codebooks are learned in rounds of whole numbers, so every run and every machine gives the
same codes. Most distances need not be computed again in a later round. A part keeps
the distance to its second nearest entry and the round in which that was measured.
Since then no entry can have come nearer than by its own net displacement, taken from the
stored history of codebooks as the norm of the sum of its moves, which is shorter than
the sum of their norms. If the part's own entry, measured anew, lies within the bound that
is left, it is still the nearest; only the other parts are compared with all entries again.

The vectors are never gathered. Each round writes them with their bounds to a shared
folder, and only a codebook's sums, of a fixed size, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import quoted
from usagelens.sources.sinks import materialized

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Scaled components are held within this range, so that squared distances stay whole numbers in 64 bits.
LIMIT = 2**27
_STATE = "vec_id long, label string, digits binary, code binary, second binary, stamp binary"
_CHUNK = 4096


def nearest(parts: np.ndarray, history: np.ndarray, code: np.ndarray | None, second: np.ndarray, stamp: np.ndarray) -> int:
    """Nearest entries of ``history[-1]`` for ``parts`` of one position, written into ``code``; returns how many were compared with all.

    ``history`` holds the codebooks of all rounds, ``second`` and ``stamp`` each part's
    distance to its second nearest entry and when it was measured. Ties go to the lower entry.
    """
    book, now = history[-1], len(history) - 1
    open_ = np.arange(len(parts))
    if now:
        moved = np.sqrt(((history - book) ** 2).sum(axis=2).max(axis=1).astype(np.float64))
        own = np.sqrt(((parts - book[code]) ** 2).sum(axis=1).astype(np.float64))
        # the margin covers the rounding of roots
        open_ = np.flatnonzero(own >= (second - moved[stamp]) * (1 - 1e-6) - 1e-6)
    for at in range(0, len(open_), _CHUNK):
        rows = open_[at:at + _CHUNK]
        distances = np.zeros((len(rows), len(book)), np.int64)
        for d in range(parts.shape[1]):
            distances += (parts[rows, d, None] - book[None, :, d]) ** 2
        found = distances.argmin(axis=1)
        code[rows] = found
        distances[np.arange(len(rows)), found] = np.iinfo(np.int64).max
        second[rows] = np.sqrt(distances.min(axis=1).astype(np.float64)) if len(book) > 1 else np.inf
        stamp[rows] = now
    return len(open_)


def _columns(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, ...]:
    def of(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(len(batch), -1)

    digits = of("digits", np.int32)
    return digits.reshape(len(batch), parts, -1).astype(np.int64), of("code", np.uint8).copy(), of("second", np.float64).copy(), of("stamp", np.uint8).copy()


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _round(history: np.ndarray):
    """A task function that assigns each part to its nearest entry of the newest codebooks."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                digits, code, second, stamp = _columns(batch, history.shape[1])
                for p in range(history.shape[1]):
                    columns = code[:, p].copy(), second[:, p].copy(), stamp[:, p].copy()
                    nearest(digits[:, p], history[:, p], *columns)
                    code[:, p], second[:, p], stamp[:, p] = columns
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["digits"], _binary(code), _binary(second), _binary(stamp)],
                                                 ["vec_id", "label", "digits", "code", "second", "stamp"])
    return assign


def _sums(entries: int, parts: int):
    """A task function that adds up the parts of each entry, over all of a task's rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                digits, code, _, _ = _columns(batch, parts)
                total = np.zeros((parts, entries, digits.shape[2] + 1), np.int64) if total is None else total
                for p in range(parts):
                    np.add.at(total[p], code[:, p], np.pad(digits[:, p], ((0, 0), (0, 1)), constant_values=1))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size // total.shape[2])), pa.array(total.reshape(-1, total.shape[2]).tolist(), pa.list_(pa.int64()))], ["entry", "sums"])
    return add


def _moved(book: np.ndarray, state: DataFrame) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = book.shape
    partial = state.mapInArrow(_sums(entries, parts), "entry long, sums array<long>")
    total = partial.groupBy("entry").agg(*[F.sum(F.col("sums")[d]).alias(f"d{d}") for d in range(width + 1)]).collect()
    new = book.reshape(-1, width).copy()
    for row in total:
        if row[-1]:
            new[row["entry"]] = [x // row[-1] for x in row[1:-1]]
    return new.reshape(book.shape)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The code of every usable vector, and the codebooks (part, entry, position).

    Rows whose vector is null, empty or holds null or non-finite components are left out.
    All others need one length, a multiple of ``parts``, else this fails. Components
    become ``floor(256 * x)``. Codebooks start as the parts of the vectors with the
    smallest ids; with fewer vectors than ``entries`` they are smaller. Returns ``id_col``,
    ``code`` (two hex digits a part), ``error`` (squared distance of the vector from its
    code) and ``label_error`` (summed over equal labels, nulls together). Repeated rows
    count each; an empty table gives an empty result.
    """
    vector = quoted(vector_col)
    usable = vectors.select(quoted(id_col).cast("long").alias("vec_id"), quoted(label_col).cast("string").alias("label"), vector.cast("array<double>").alias("v")).filter(
        (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    width = usable.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if width[0] is None:
        empty = usable.select(F.col("vec_id").alias(id_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    if width[0] != width[1] or width[0] % parts:
        raise ValueError(f"vectors need one length that {parts} divides, but theirs go from {width[0]} to {width[1]}")

    def whole(v: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(v * SCALE), -LIMIT, LIMIT).astype(np.int32)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := len(batch):
                digits = whole(pc.list_flatten(batch["v"]).to_numpy(zero_copy_only=False)).reshape(n, -1)
                empty = [_binary(np.zeros((n, parts), kind)) for kind in (np.uint8, np.float64, np.uint8)]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], _binary(digits), *empty], ["vec_id", "label", "digits", "code", "second", "stamp"])

    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    book = np.stack([whole(np.array(r["v"])) for r in first]).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    history, state = book[None], usable.mapInArrow(start, _STATE)
    for _ in range(rounds):
        state = materialized(state.mapInArrow(_round(history), _STATE), "vector-codes")
        history = np.concatenate([history, _moved(history[-1], state)[None]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _round(history)(batches):
            digits, code, _, _ = _columns(batch, parts)
            error = sum(((digits[:, p] - history[-1, p][code[:, p]]) ** 2).sum(axis=1) for p in range(parts))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in code]), pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = materialized(state.mapInArrow(finish, "vec_id long, label string, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    result = coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(F.col("vec_id").alias(id_col), "code", "error", "label_error")
    return result, history[-1]


def codebook_digest(book: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
