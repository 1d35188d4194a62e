"""Persona features: prompt sizes, ages, owners, layer configuration and usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import days_between, is_live, ratio, text_length, week_bucket
from usagelens.operators.calendar import _date
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join

MINUTES = "conversation_length_minutes"


def is_published():
    """Neither deleted nor a draft; NULL flags do not qualify."""
    return (F.col("is_deleted") == F.lit(False)) & (F.col("is_draft") == F.lit(False))


def persona_metrics(personas: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Prompt and context lengths (code points) and ages of published personas.

    ``days_since_last_update`` counts midnights from creation to the last
    update (negative when updated before created), ``days_since_creation``
    from creation to ``as_of``.
    """
    return personas.filter(is_published()).select(
        "persona_id",
        text_length("context").alias("context_length"),
        text_length("system_prompt").alias("system_prompt_length"),
        days_between("created_at", "updated_at").alias("days_since_last_update"),
        days_between(F.col("created_at"), _date(as_of)).alias("days_since_creation"),
    )


def layers_key_count(layers):
    """Number of top-level keys of the JSON object held in ``layers``.

    One leading and one trailing single quote (after trimming blanks) are
    removed first. NULL for NULL, invalid JSON, or JSON that is not an object.
    """
    text = F.regexp_replace(F.regexp_replace(F.trim(layers), r"^'", ""), r"'$", "")
    # read as the only entry of a list, text after the object makes it invalid
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(alone) == 1, F.array_size(F.json_object_keys(text))).cast("long")


def persona_layer_count(personas: DataFrame) -> DataFrame:
    return personas.filter(is_published()).select(
        "persona_id", layers_key_count(F.col("layers")).alias("layers_key_count")
    )


def persona_owner_summary(personas: DataFrame) -> DataFrame:
    """Per known owner: personas, published personas, mean published prompt length, last update."""
    pub = is_published()
    return (
        personas.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("persona_count"),
            F.count(F.when(pub, 1)).alias("published_count"),
            F.avg(F.when(pub, text_length("system_prompt"))).alias("avg_published_prompt_length"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def persona_conversation_usage(personas: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per persona row: live conversations (distinct uuids), minutes, distinct owners
    and latest start, matching ``persona_uuid`` exactly.

    Conversations are reduced per persona before the join, so the join sees at
    most one row per persona uuid on the conversation side.
    """
    live = conversations.filter(is_live("is_deleted") & F.col("persona_uuid").isNotNull())
    per_conv = live.groupBy("persona_uuid", "conversation_uuid").agg(
        F.sum(MINUTES).alias("m"), F.max("created_at").alias("last_at")
    )
    usage = per_conv.groupBy("persona_uuid").agg(
        F.count("conversation_uuid").alias("conversation_count"),
        F.sum("m").alias("total_minutes"),
        F.max("last_at").alias("last_conversation_at"),
    )
    owners = (
        live.filter(F.col("owner_id").isNotNull())
        .select("persona_uuid", "owner_id")
        .distinct()
        .groupBy("persona_uuid")
        .agg(F.count("*").alias("distinct_users"))
    )
    stats = usage.join(owners, "persona_uuid", "left")
    return personas.select("persona_id", "persona_uuid").join(stats, "persona_uuid", "left").select(
        "persona_id",
        F.coalesce("conversation_count", F.lit(0)).cast("long").alias("conversation_count"),
        F.coalesce("total_minutes", F.lit(0)).cast("long").alias("total_minutes"),
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
        "last_conversation_at",
    )


def power_users(conversations: DataFrame, min_weekly_minutes: int = 60) -> DataFrame:
    """``owner_id`` of everyone with at least so many live minutes in some Monday-based week."""
    weekly = conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull()).groupBy(
        "owner_id", week_bucket("created_at").alias("week")).agg(F.sum(MINUTES).alias("minutes"))
    return weekly.filter(F.col("minutes") >= min_weekly_minutes).select("owner_id").distinct()


def power_user_personas(personas: DataFrame, conversations: DataFrame, min_weekly_minutes: int = 60,
                        hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Per persona: users and conversations of power users and of all others, and each group's share.

    A share is the persona's part of all conversations that the group holds with any
    persona; it is NULL if there are none. Weekly minutes count with or without a persona.
    """
    held = conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull() & F.col("persona_uuid").isNotNull()).select(
        "persona_uuid", "owner_id", "conversation_uuid").distinct()
    power = power_users(conversations, min_weekly_minutes).withColumn("is_power", F.lit(True))
    marked = salted_join(held, power, "owner_id", ["persona_uuid", "conversation_uuid"], "left", min_rows=hot_key_min_rows)
    groups = {"power": F.col("is_power"), "other": F.col("is_power").isNull()}
    counts = [F.count_distinct(F.when(is_in, F.col(c))).alias(f"{group}_{name}")
              for name, c in (("users", "owner_id"), ("conversations", "conversation_uuid")) for group, is_in in groups.items()]
    names = ["power_users", "other_users", "power_conversations", "other_conversations"]
    rows = personas.select("persona_id", "persona_name", "persona_uuid").join(marked.groupBy("persona_uuid").agg(*counts), "persona_uuid", "left").select(
        "persona_id", "persona_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
    return rows.select("*", *[ratio(F.col(c), rows.agg(F.sum(c)).scalar()).alias(f"{c.split('_')[0]}_share") for c in names[2:]])
