"""Mixing sources to target weights by distributed prefix sums.

Every document gets a random key from the hash of its id. Within a source the
documents are ordered by that key, cut into ranges of keys. A running sum inside
each range, plus the sum of the ranges before it, tells how many words precede a
document in its source, without one task that holds a whole source. The source is
taken as often as it fits into its target, and the rest of the target ends in the
middle of the document where the running sum reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.text import WORD, quoted
from usagelens.sources.sinks import checkpointed

#: A source is taken at most this many times.
MAX_EPOCHS = 3
#: About so many documents lie in one range of keys.
RANGE_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (one row per source: ``source``, ``source_size``) with ``target``.

    Sources in code point order, null last, take the weights in turn. All targets
    together are all sizes together. No target passes ``max_epochs`` times its
    source's size; what it leaves is shared among the others by weight. That ends
    with some sources full and the others at a common level per unit of weight. In
    order of the room per weight, the level that follows from taking all earlier
    sources as full rises up to the first source that isn't full and falls from
    there on: its maximum is the level looked for.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    room = F.col("most") / F.col("weight")
    by_room = Window.orderBy(room, F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    unfilled = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", left / unfilled)
    common = F.max("level").over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least("most", F.col("common") * F.col("weight")).alias("target"),
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0, max_epochs: int = MAX_EPOCHS,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """For each row of ``docs`` how many of its words the mix takes.

    Returns ``id_col``, ``size`` (words of the text; null has none),
    ``source_size`` and ``target`` of its source, and ``taken``, from 0 to
    ``max_epochs`` times ``size``. Taken words add up to the target, rounded, in
    each source; a null source is a source of its own. The order depends on the
    id and ``seed`` alone, so a rerun takes the same; rows of one id follow each
    other by size. An empty table gives an empty result.
    """
    key = F.xxhash64(quoted(id_col), F.lit(seed))
    measured = checkpointed(docs.select(
        quoted(id_col).alias("id"), quoted(source_col).alias("source"), word_count(quoted(text_col)).alias("size"), key.alias("key"),
    ))
    bits = max(0, (measured.count() // RANGE_ROWS).bit_length())
    ranged = measured.withColumn("range", F.shiftright(F.shiftright("key", 1), 63 - bits))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    known = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "s.range", "range_start", "source_size", "target")
    placed = summed.alias("d").join(
        known.alias("k"), F.col("d.source").eqNullSafe(F.col("k.source")) & (F.col("d.range") == F.col("k.range")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", copy_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole number.

    Columns stay as they are; repeats are equal rows, unless ``copy_col`` names a column to
    add that counts them from 1. Rows are told apart by id, source
    and text, so ids may be null or repeated; rows that agree in all three are taken
    equally often.
    """
    row = F.struct(quoted(id_col), quoted(source_col), F.md5(quoted(text_col)))
    marked = docs.withColumn("_mixed_row", row)
    shares = mix(marked, weights, seed, id_col="_mixed_row", text_col=text_col, source_col=source_col)
    copies = shares.groupBy("_mixed_row").agg(F.round(F.avg(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("_copies"))
    return marked.join(copies.filter("_copies > 0"), "_mixed_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        *[quoted(c) for c in docs.columns], *([F.col("_copy").alias(copy_col)] if copy_col else []))
