"""Usage sessions: an owner's live conversations grouped by idle gaps.

A conversation opens a new session when it starts more than ``gap_minutes``
after the owner's previous conversation started (ties on start time are
ordered by conversation id and fall in one session).

Nothing is windowed per owner over raw rows, since one owner can hold a
third of all rows. Distinct (owner, start, id) keys are windowed per
(owner, hour of start) instead;
the previous start of an hour's first row, and the session numbers before
that hour, come from a per-owner window over one summary row per active
hour. Session membership is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_live, minutes_between

GAP_MINUTES = 30
BUCKET_SECONDS = 3600


def conversation_sessions(conversations: DataFrame, gap_minutes: int = GAP_MINUTES,
                          bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Live conversations of known owners with ``session_id`` (1, 2, ... per owner)."""
    live = conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull()).select(
        "owner_id", "conversation_id", "conversation_uuid", "created_at", "updated_at",
        "conversation_length_minutes",
    )
    # sessions are numbered over distinct (owner, start, id) keys: the order is
    # then total, so every window below sorts the same way and rows sharing a
    # key (versions, repeats) always share a session
    keys = live.select("owner_id", "created_at", "conversation_id").distinct()
    t = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))
    keys = keys.withColumn("_bucket", F.floor(t / bucket_seconds))
    order = ["created_at", "conversation_id"]
    in_bucket = Window.partitionBy("owner_id", "_bucket").orderBy(*order)
    keys = keys.withColumn("_prev", F.lag("created_at").over(in_bucket))
    per_bucket = keys.groupBy("owner_id", "_bucket").agg(F.max("created_at").alias("_last"))
    owner_buckets = Window.partitionBy("owner_id").orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_before", F.lag("_last").over(owner_buckets))
    keys = keys.join(per_bucket.select("owner_id", "_bucket", "_before"), ["owner_id", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("created_at"))
    keys = keys.withColumn("_new", F.when(prev.isNull() | (gap > gap_minutes * 60_000_000), 1).otherwise(0))
    local = keys.withColumn("_local", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    opened = local.groupBy("owner_id", "_bucket").agg(F.sum("_new").alias("_opened"))
    opened = opened.withColumn(
        "_offset",
        F.coalesce(F.sum("_opened").over(owner_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = local.join(opened.select("owner_id", "_bucket", "_offset"), ["owner_id", "_bucket"]).select(
        "owner_id", "created_at", "conversation_id",
        (F.col("_offset") + F.col("_local")).cast("long").alias("session_id"),
    )
    n = numbered.alias("n")
    on = [F.col("l.owner_id") == F.col("n.owner_id")] + [
        F.col(f"l.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("created_at", "conversation_id")
    ]
    return live.alias("l").join(n, on).select(
        *[F.col(f"l.{c}") for c in ("owner_id", "conversation_id", "conversation_uuid", "created_at",
                                    "updated_at", "conversation_length_minutes")],
        "n.session_id",
    )


def user_daily_sessions(conversations: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per (start date of the session, owner): sessions, conversation rows, the most
    rows in one session, and summed session spans in minute boundaries crossed
    from a session's first start to its latest end (start when no end is later)."""
    s = conversation_sessions(conversations, gap_minutes)
    end = F.greatest(F.col("created_at"), F.coalesce(F.col("updated_at"), F.col("created_at")))
    per_session = s.groupBy("owner_id", "session_id").agg(
        F.min("created_at").alias("start"), F.max(end).alias("end"), F.count("*").alias("n")
    )
    return per_session.groupBy(F.to_date("start").alias("activity_date"), "owner_id").agg(
        F.count("*").alias("sessions"),
        F.sum("n").alias("conversations"),
        F.max("n").alias("max_conversations_per_session"),
        F.sum(minutes_between("start", "end")).cast("long").alias("session_minutes"),
    )
