"""Text columns as flat numpy arrays, the common ground of the operators that run inside tasks.

Arrow hands a task many texts at once. ``text_blocks`` cuts such a batch into
pieces of a megabyte, so that working memory is bounded by the block size
or by the longest single text, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a longest run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of ``texts`` of at most ``max_bytes``, or one longer text; null becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the total as last entry)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and where each text's words start (with the total as last entry)."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    full = pc.greater(pc.binary_length(parts), 0)
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    offsets = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
    return parts.filter(full), offsets


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's stretch."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def mix64(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit integers evenly over 64 bits; one-to-one for a given seed."""
    x = x.astype(np.uint64) + np.uint64((seed * 0xA24BAED4963EE407 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def quoted(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``df`` followed by the fields ``names`` of ``struct``; a column of ``df`` of such a name gives way."""
    taken = {n.lower() for n in names}
    kept = [quoted(c) for c in df.columns if c.lower() not in taken]
    found = "_fields_of_result"
    return df.select(*kept, struct.alias(found)).select(
        *kept, *[F.col(found)[n].alias(n) for n in names]
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    coded = words.dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    return known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else np.zeros(0, np.uint64)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's start (with the total as last entry).

    A shorter text is one run of all its words; a text without words has none.
    """
    words, offsets = split_words(texts)
    hashes = word_hashes(words)
    count = np.where(np.diff(offsets) > 0, np.maximum(np.diff(offsets) - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], count)
    end = np.repeat(offsets[1:], count)
    mixed = np.zeros(len(at), np.uint64)
    for i in range(size):
        word = np.where(at + i < end, hashes[np.minimum(at + i, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else mixed
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word
    return mix64(mixed), starts
