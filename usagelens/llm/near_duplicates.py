"""Near-duplicate documents: weighted DartMinHash signatures, joined by bands.

A document is a weighted set of shingles (runs of five words); a shingle weighs as
much as it occurs. Every shingle throws darts, made from its hash, into a plane of
weight and rank; those within the shingle's weight hit. Each dart belongs to one
coordinate of the signature, which keeps its earliest dart. Two documents agree in a
coordinate with the probability of their weighted Jaccard similarity. Darts are
thrown rank level by rank level only until every coordinate has one, so the cost
doesn't multiply with the number of coordinates.

A band is a choice of coordinates, and documents that agree in all coordinates of a
band are linked; connected documents are one class. Each row is linked with the first
row of its band, never with all others, so the number of links grows with the rows,
however large a group of copies is. Bands are long, which makes agreement strict:
with similarity 0.8 two documents are linked with a probability of 0.98, with 0.7 of
0.5, with 0.6 of 0.08 and with 0.5 of 0.006. Exact copies are joined first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import mix64, quoted, shingles, text_blocks
from usagelens.operators.components import connected_components
from usagelens.operators.joins import salted_join
from usagelens.sources.sinks import materialized

#: Coordinates of a signature, number of bands, and coordinates in each.
COORDINATES, BANDS, LENGTH = 256, 100, 14
#: The first level of ranks ends here; each further one is as large as all before it.
FIRST_RANK = 2.0**-2
_EMPTY = np.uint64(2**64 - 1)


@lru_cache(maxsize=256)
def _poisson(rate: float) -> np.ndarray:
    """P(at most n darts) for n from 0, in 64-bit integers."""
    n = np.arange(int(rate + 12 * rate**0.5 + 20))
    logs = n * np.log(rate) - rate - np.concatenate([[0], np.cumsum(np.log(np.maximum(n[1:], 1)))])
    return (np.minimum(np.cumsum(np.exp(logs)), 1 - 2.0**-53) * 2.0**64).astype(np.uint64)


def dart_signatures(elements: np.ndarray, offsets: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """One row of ``size`` 64-bit values for each set; an empty set's row has only the largest value.

    ``elements`` are hashes, set after set from ``offsets`` on. Without ``weights``
    all weigh 1 and repeats don't matter; with them, each element occurs once in a set.
    """
    sets = len(offsets) - 1
    found = np.full(sets * size, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    level, height = 0, FIRST_RANK
    while len(owner):
        low, width = 0.0, 1.0
        inside = np.arange(len(owner))
        while len(inside):
            region = mix64(elements[inside], 1 + 2 * (level * 64 + int(np.log2(width)) + (low > 0)))
            darts = np.searchsorted(_poisson(height * width), region, side="right")
            thrower = np.repeat(np.arange(len(inside)), darts)
            nth = np.arange(len(thrower)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix64(region[thrower] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 2)
            if weights is not None:
                across = low + width * (mix64(dart, 3) >> np.uint64(11)).astype(np.float64) * 2.0**-53
                hit = across < weights[inside][thrower]
                thrower, dart = thrower[hit], dart[hit]
            place = owner[inside[thrower]] * size + (mix64(dart, 4) % np.uint64(size)).astype(np.int64)
            np.minimum.at(found, place, (np.uint64(level) << np.uint64(56)) | (dart >> np.uint64(8)))
            low, width = low + width, width if low == 0 else 2 * width
            inside = inside[weights[inside] > low] if weights is not None else inside[:0]
        height = FIRST_RANK * 2**level
        level += 1
        more = (found.reshape(sets, size) == _EMPTY).any(axis=1)[owner]
        elements, owner = elements[more], owner[more]
        weights = weights[more] if weights is not None else None
    return found.reshape(sets, size)


def _bands(size: int, bands: int, length: int) -> np.ndarray:
    """The coordinates of each band: ``length`` different ones of ``size``, the same in every task."""
    order = mix64(np.arange(bands * size, dtype=np.uint64), 6).reshape(bands, size)
    return np.argsort(order, axis=1)[:, :length]


def band_keys(signatures: np.ndarray, bands: int = BANDS, length: int = LENGTH) -> np.ndarray:
    """A key for each band of the signatures; equal keys mean equal coordinates there."""
    keys = np.arange(bands, dtype=np.uint64)[None, :].repeat(len(signatures), axis=0)
    for chosen in _bands(signatures.shape[1], bands, length).T:
        keys = mix64(keys ^ signatures[:, chosen], 5)
    return keys.view(np.int64)


def weighted_sets(elements: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each set's different elements, where each set's start, and how often each element occurs."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])])) if len(elements) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(elements))).astype(np.float64)
    return elements[first], np.searchsorted(owner[first], np.arange(len(offsets))), counts


def near_duplicates(docs: DataFrame, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``class_id``, ``class_size``, ``kept`` and ``text_md5`` for every row of ``docs``.

    A class holds documents that are connected by links: equal texts, or agreement in
    a band of signatures, which is all but sure at a similarity of 0.8 (see above).
    ``class_id`` is its smallest id, null if it has none, and one row of the class is
    kept: one with that id. A text shorter than a shingle is one shingle. Texts without
    words are only alike if they are equal; a null text equals other null texts. Ids are
    integers and may be null or repeated. An empty table gives an empty result.
    """
    @F.arrow_udf("array<long>")
    def bands(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            elements, offsets, weights = weighted_sets(*shingles(block, shingle))
            keys = band_keys(dart_signatures(elements, offsets, COORDINATES, weights))
            has = np.diff(offsets) > 0
            ends = np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(ends, pa.array(keys[has].ravel(), pa.int64())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    source = docs.select(quoted(id_col).cast("long").alias("id"), quoted(text_col).alias("text")).withColumn("same", F.md5("text"))
    # numbers tell rows of one id apart; they are only used as stored here
    signed = materialized(source.select("id", "same", bands("text").alias("bands"), F.monotonically_increasing_id().alias("row")), "near-duplicates")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    firsts = materialized(signed.groupBy("same").agg(first, F.count("*").alias("copies")).select("same", "copies", "first"), "near-duplicates")
    members = signed.join(firsts.select("first.row"), "row").select("row", F.explode("bands").alias("band"))
    shared = materialized(members.groupBy("band").agg(F.min("row").alias("first"), F.count("*").alias("_rows")).filter("_rows > 1"), "near-duplicates")
    links = salted_join(members, shared.select("band", "first"), "band", ["row"], counts=shared.select("band", "_rows"))
    classes = connected_components(links.filter("row != first").select("row", "first").distinct(), "row", "first")
    classed = firsts.join(classes, firsts["first.row"] == classes["node"], "left").select(
        "same", "copies", "first", F.coalesce("component", "first.row").alias("component"))
    whole = classed.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("class_size"))
    own = classed.select("same", "component").join(whole, "component").select(
        F.col("same").alias("text_of"), F.col("kept.id").alias("class_id"), "class_size", F.col("kept.row").alias("kept_row"))
    return signed.join(own, F.col("same").eqNullSafe(F.col("text_of"))).select(
        F.col("id").alias(id_col), "class_id", "class_size", (F.col("row") == F.col("kept_row")).alias("kept"), F.col("same").alias("text_md5"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of :func:`near_duplicates`, with the columns of ``docs``; rows are told apart by id and text."""
    keys = ["_id_or_zero", "_md5_or_empty"]

    def keyed(df: DataFrame, *found: Column) -> DataFrame:
        return df.select(*found, F.coalesce(quoted(id_col).cast("long"), F.lit(0)).alias(keys[0]))

    kept = keyed(near_duplicates(docs, id_col=id_col, text_col=text_col).filter("kept"), F.coalesce("text_md5", F.lit("")).alias(keys[1]))
    marked = keyed(docs, "*", F.coalesce(F.md5(quoted(text_col)), F.lit("")).alias(keys[1]))
    return marked.join(kept, keys, "left_semi").dropDuplicates(keys).select([quoted(c) for c in docs.columns])
