"""Data-quality checks on staged users and conversations.

The declared checks: conversation id unique and not NULL, conversation uuid
unique; user id unique and not NULL, e-mail unique and not NULL, user uuid
unique. A unique check fails once per distinct non-NULL value held by more
than one row; a not-NULL check fails once per NULL row. Values compare
exactly (case and blanks matter).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import us_timestamp_is_valid

# (model, column) pairs declared unique, then declared not NULL.
UNIQUE_CHECKS = [
    ("stg_conversation", "conversation_id"),
    ("stg_conversation", "conversation_uuid"),
    ("stg_users", "user_id"),
    ("stg_users", "email"),
    ("stg_users", "uuid"),
]
NOT_NULL_CHECKS = [
    ("stg_conversation", "conversation_id"),
    ("stg_users", "user_id"),
    ("stg_users", "email"),
]
# The order checks are reported in.
CHECK_ORDER = [
    ("stg_conversation", "conversation_id", "unique"),
    ("stg_conversation", "conversation_id", "not_null"),
    ("stg_conversation", "conversation_uuid", "unique"),
    ("stg_users", "user_id", "unique"),
    ("stg_users", "user_id", "not_null"),
    ("stg_users", "email", "unique"),
    ("stg_users", "email", "not_null"),
    ("stg_users", "uuid", "unique"),
]


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _value_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Rows per (column, value as text) for several columns in one pass, NULL included.

    The key columns are unpivoted into (column, value) pairs and counted with
    one shuffle, instead of one scan and one shuffle per column. Each column's
    NULL rows form one group, which map-side partial counting keeps small.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
        .select(F.lit(model).alias("model"), "column_name", "value", "occurrences")
    )


def _checked_columns(model: str) -> list[str]:
    cols = [c for m, c in UNIQUE_CHECKS if m == model]
    return cols + [c for m, c in NOT_NULL_CHECKS if m == model and c not in cols]


def _repeats(models: dict[str, DataFrame]) -> DataFrame:
    frames = [
        _value_counts(df, model, [c for m, c in UNIQUE_CHECKS if m == model])
        .filter(F.col("value").isNotNull() & (F.col("occurrences") > 1))
        for model, df in models.items()
    ]
    return _union(frames)


def data_quality_tests(users: DataFrame, conversations: DataFrame) -> DataFrame:
    """Failure count of every declared check; ``passed`` when it is 0. Every check is reported.

    Each table is read once: one count per (column, value) gives both the
    repeated values of the unique checks and the NULL rows of the not-NULL checks.
    """
    models = {"stg_users": users, "stg_conversation": conversations}
    frames = []
    for model, df in models.items():
        counts = _value_counts(df, model, _checked_columns(model))
        v, n, col = F.col("value"), F.col("occurrences"), F.col("column_name")
        checks = [(c, t) for m, c, t in CHECK_ORDER if m == model]
        totals = counts.agg(*[
            (F.count(F.when((col == c) & v.isNotNull() & (n > 1), 1)) if t == "unique"
             else F.coalesce(F.sum(F.when((col == c) & v.isNull(), n)), F.lit(0))).cast("long").alias(f"{c}__{t}")
            for c, t in checks
        ])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test"), F.col(f"{c}__{t}").alias("failures"))
            for c, t in checks
        ]))
        frames.append(totals.select(rows.alias("r")).select(
            F.lit(model).alias("model"), "r.column_name", "r.test", "r.failures",
            (F.col("r.failures") == 0).alias("passed"),
        ))
    return _union(frames)


def unique_violations(users: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per repeated non-NULL value of each column declared unique."""
    return _repeats({"stg_users": users, "stg_conversation": conversations}).select(
        "model", "column_name", "value", F.col("occurrences").cast("long")
    )


def null_violations(users: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per staged row whose column declared not NULL is NULL, with the row's id."""
    ids = {"stg_users": "user_id", "stg_conversation": "conversation_id"}
    models = {"stg_users": users, "stg_conversation": conversations}
    frames = [
        models[model].filter(F.col(column).isNull()).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(ids[model]).cast("long").alias("row_id"),
        )
        for model, column in NOT_NULL_CHECKS
    ]
    return _union(frames)


def _flag_repeats(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Mark rows whose non-NULL ``column`` value is repeated.

    Rows with a NULL value get a key made from a hash of the whole row, so
    they spread over all partitions instead of meeting in the one partition
    that every NULL key would hash to; the key never matches a value, and it
    is rebuilt identically if a task is retried.
    """
    reps = repeated_values(df, column).select(F.col(column).alias("_k"), F.lit(True).alias(flag))
    key = F.when(
        F.col(column).isNotNull(), F.concat(F.lit("v"), F.col(column).cast("string"))
    ).otherwise(F.concat(F.lit("n"), F.xxhash64(*df.columns).cast("string")))
    reps = reps.select(F.concat(F.lit("v"), F.col("_k").cast("string")).alias("_k"), flag)
    return df.withColumn("_k", key).join(reps, "_k", "left").drop("_k")


def with_quarantine_reason(conversations: DataFrame) -> DataFrame:
    """Staged conversations with ``quarantine_reason``: the first failed key check or NULL.

    Reasons in order: ``null_id``, ``repeated_id``, ``repeated_uuid`` (a NULL uuid passes).
    """
    flagged = _flag_repeats(_flag_repeats(conversations, "conversation_id", "_rid"), "conversation_uuid", "_ruuid")
    reason: Column = (
        F.when(F.col("conversation_id").isNull(), F.lit("null_id"))
        .when(F.col("_rid"), F.lit("repeated_id"))
        .when(F.col("_ruuid"), F.lit("repeated_uuid"))
    )
    return flagged.withColumn("quarantine_reason", reason).drop("_rid", "_ruuid")


def conversation_key_quarantine(conversations: DataFrame) -> DataFrame:
    """Every staged conversation row's ids and its quarantine reason (NULL when it passes)."""
    base = conversations.select("conversation_id", "conversation_uuid")
    return with_quarantine_reason(base).select("conversation_id", "conversation_uuid", "quarantine_reason")


def users_timestamp_validation(raw_users: DataFrame) -> DataFrame:
    """Raw user rows whose CREATED_AT or UPDATED_AT text is not a real month-first timestamp.

    An empty result means staging may proceed.
    """
    cells = raw_users.select(
        "ID",
        F.explode(
            F.array(
                F.struct(F.lit("CREATED_AT").alias("column_name"), F.col("CREATED_AT").alias("raw_text")),
                F.struct(F.lit("UPDATED_AT").alias("column_name"), F.col("UPDATED_AT").alias("raw_text")),
            )
        ).alias("c"),
    ).select("ID", "c.column_name", "c.raw_text")
    return cells.filter(~us_timestamp_is_valid(F.col("raw_text")))


def assert_valid_user_timestamps(raw_users: DataFrame) -> None:
    """Fail when any user timestamp text is invalid, naming one offending row."""
    bad = users_timestamp_validation(raw_users).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"user {r['ID']} has unparseable {r['column_name']} text {r['raw_text']!r}")
