"""Joins that stay balanced when one key holds a large share of the rows.

Conversation facts are heavily skewed on their owner: one integration user
can own a third of all rows. A plain sort-merge join on the owner would send
that third to a single task. ``salted_join`` finds the heaviest keys with one
partially aggregated count (there is at most one such key for every
``min_rows`` rows, which bounds the list that is broadcast), spreads each hot key's rows over several
salt values derived from row content (deterministic, so a retried task
rebuilds exactly the same partitions), and copies the other side's rows for
those keys once per salt. Keys that are not hot join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is split when it has at least this many rows on the large side.
HOT_KEY_MIN_ROWS = 1_000_000
# Upper bound on the number of pieces one hot key is split into; by default
# the session's shuffle partition count, so a key holding a third of a very
# large table is cut into as many pieces as the shuffle has partitions.
MAX_SALTS: int | None = None


def _salt_limit(df: DataFrame, max_salts: int | None) -> int:
    if max_salts is not None:
        return max_salts
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL ``key`` (column ``_rows``), partially aggregated before the shuffle."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS,
             max_salts: int | None = MAX_SALTS, counts: DataFrame | None = None) -> DataFrame:
    """All keys with ``min_rows`` rows or more, and how many salts each
    gets: one per ``min_rows`` rows, at most ``max_salts``. ``counts`` may hold
    precomputed ``(key, _rows)`` counts."""
    max_salts = _salt_limit(df, max_salts)
    counts = key_counts(df, key) if counts is None else counts
    return (
        counts.filter(F.col("_rows") >= F.lit(min_rows))
        .select(
            key,
            F.least(F.lit(max_salts), F.ceil(F.col("_rows") / F.lit(min_rows))).cast("int").alias("_salts"),
        )
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    min_rows: int = HOT_KEY_MIN_ROWS,
    max_salts: int | None = MAX_SALTS,
    hot_from: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``big`` and ``small`` on column ``key`` (present in both), splitting hot keys.

    ``salt_cols`` are columns of ``big`` whose hash spreads a hot key's rows.
    ``how`` is ``inner`` or ``left`` (``big`` is the left side). ``hot_from``
    (default ``big``) is a cheaper frame with the same ``key`` column to count
    rows per key on, such as the raw scan ``big`` was aggregated from: its
    counts bound ``big``'s from above, and a partial count over one column
    costs far less than recomputing ``big``. ``counts`` may instead hold
    precomputed ``(key, _rows)`` counts shared with other parts of a plan.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    source = big if hot_from is None else hot_from.select(key)
    hot = F.broadcast(hot_keys(source, key, min_rows, max_salts, counts))
    n = F.col("_salts")
    b = big.join(hot, key, "left").withColumn(
        "_salt", F.when(n.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*salt_cols), n).cast("int"))
    ).drop("_salts")
    s = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(n.isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), n - 1))),
    ).drop("_salts")
    return b.join(s, [key, "_salt"], how).drop("_salt")
