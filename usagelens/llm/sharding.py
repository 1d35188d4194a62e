"""Sharding by vector bin packing: bytes, words and rows are balanced together.

Equal texts form a group and stay in one shard. Groups that hold a noticeable
share of a shard are placed one by one; there can only be a bounded number of
them. The many small groups are bundled by hash, a fixed number of bundles per
shard, so that what is packed stays small however many groups there are. A group
larger than a share of a shard is first cut into pieces by the hash of the id.

Each item is a vector of its shares of all bytes, words and rows. Items are
placed from the largest to the smallest, each into the shard where the dot
product of the item with the shard's residual capacity is highest. Then items are
moved or swapped between the fullest and the emptiest shard while that brings their
bytes closer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.mixing import word_count
from usagelens.llm.text import quoted
from usagelens.sources.sinks import checkpointed

BUNDLES_PER_SHARD = 256
#: A group of more than one part in so many of a shard, in any dimension, is placed on its own.
HEAVY_PARTS = 64
DIMENSIONS = ["size", "words", "rows"]
#: Shards whose sizes differ by less than this part of their mean are even.
EVEN = 1e-3


def pack(items: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each item. ``items`` has a row per item; every dimension should be filled evenly.

    Equal items go in the order given; of equally good bins the first is taken. A
    bin without room for an item in some dimension is only taken if none has room.
    """
    totals = items.sum(axis=0)
    shares = items / np.where(totals > 0, totals, 1) * bins
    left = np.ones((bins, items.shape[1]))
    chosen = np.zeros(len(items), np.int64)
    for i in np.argsort(-shares.sum(axis=1), kind="stable"):
        item = shares[i]
        fits = (left >= item).all(axis=1)
        score = left @ item
        chosen[i] = k = int(np.argmax(np.where(fits, score, -np.inf) if fits.any() else score))
        left[k] -= item
    return chosen


def level(sizes: np.ndarray, chosen: np.ndarray, bins: int) -> np.ndarray:
    """``chosen`` with bins of more even size: each step moves an item from the fullest to the emptiest, or swaps two."""
    chosen = chosen.copy()
    loads = np.bincount(chosen, weights=sizes, minlength=bins)
    for _ in range(100 * bins):
        full, empty = int(np.argmax(loads)), int(np.argmin(loads))
        gap = loads[full] - loads[empty]
        if gap <= EVEN * loads.mean():
            break
        given, back = np.flatnonzero(chosen == full), np.flatnonzero(chosen == empty)
        # the last column stands for nothing in return
        change = sizes[given][:, None] - np.append(sizes[back], 0)[None, :]
        i, j = np.unravel_index(np.argmin(np.abs(change - gap / 2)), change.shape)
        if not 0 < change[i, j] < gap:
            break
        chosen[given[i]] = empty
        if j < len(back):
            chosen[back[j]] = full
        loads[full] -= change[i, j]
        loads[empty] += change[i, j]
    return chosen


def shard(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its shard (from 0) and its slot there (gapless from 0).

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``. Sizes of the shards come out nearly equal, as do their
    words and rows. Equal texts share a shard unless their group is larger than one;
    such a group is cut by id. A null text counts as empty. Rows of equal id keep
    separate slots. An empty table gives an empty result.
    """
    text = F.coalesce(quoted(text_col), F.lit(""))
    measured = checkpointed(docs.select(
        quoted(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), word_count(text).alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ))
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = measured.agg(*sums).first()
    if not total["rows"]:
        return measured.select(F.col("id").alias(id_col), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    part = {d: max(1.0, (total[d] or 0) / shards / HEAVY_PARTS) for d in DIMENSIONS}
    groups = measured.groupBy("text_hash").agg(*sums)
    # at most 3 * shards * HEAVY_PARTS rows, since each holds that part of some total
    heavy = groups.filter(" OR ".join(f"{d} > {part[d]}" for d in DIMENSIONS)).withColumn(
        "pieces", F.greatest(*[F.ceil(F.col(d) / F.lit(part[d])) for d in DIMENSIONS]).cast("int")).select("text_hash", "pieces")
    bundles = BUNDLES_PER_SHARD * shards
    cells = checkpointed(measured.join(F.broadcast(heavy), "text_hash", "left").select(
        "id", "size", "words", "text_crc32",
        F.when(F.col("pieces").isNotNull(), F.col("text_hash").cast("string")).otherwise("").alias("heavy"),
        F.when(F.col("pieces").isNull(), F.pmod("text_hash", F.lit(bundles)))
        .otherwise(F.pmod(F.xxhash64("id", "text_hash"), F.col("pieces"))).alias("cell"),
    ))
    table = cells.groupBy("heavy", "cell").agg(*sums).orderBy("heavy", "cell").toPandas()
    table["shard"] = _place(table, shards)
    table["start"] = table.groupby("shard")["rows"].cumsum() - table["rows"]
    places = docs.sparkSession.createDataFrame(table[["heavy", "cell", "shard", "start"]], "heavy string, cell long, shard int, start long")
    order = Window.partitionBy("heavy", "cell").orderBy("id", "size", "text_crc32")
    return cells.withColumn("n", F.row_number().over(order) - 1).join(
        F.broadcast(places), ["heavy", "cell"]).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("n")).alias("slot"))


def _place(table: pd.DataFrame, shards: int) -> np.ndarray:
    """Shards of the cells: those of one heavy group go together unless it is larger than a shard."""
    capacity = table[DIMENSIONS].sum() / shards
    whole = table.groupby("heavy")[DIMENSIONS].transform("sum")
    together = (table["heavy"] != "") & (whole <= capacity).all(axis=1)
    item = np.where(together, "group " + table["heavy"], "cell " + table.index.astype(str))
    code, _ = pd.factorize(item)
    vectors = table[DIMENSIONS].groupby(code).sum().to_numpy(float)
    return level(vectors[:, 0], pack(vectors, shards), shards)[code]
