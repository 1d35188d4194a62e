"""User activation and retention: time to first conversation and weekly cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import days_between, is_live, week_bucket
from usagelens.operators.calendar import _date


def user_signups(users: DataFrame) -> DataFrame:
    """Per distinct user id: the earliest parsed creation time over its rows."""
    return users.groupBy("user_id").agg(F.min("created_at").alias("signup_at"))


def signup_to_first_conversation(users: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per user id: signup time, first live conversation start and the midnights between."""
    first = (
        conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.min("created_at").alias("first_conversation_at"))
        .withColumnRenamed("owner_id", "user_id")
    )
    return user_signups(users).join(first, "user_id", "left").select(
        "user_id",
        "signup_at",
        "first_conversation_at",
        days_between("signup_at", "first_conversation_at").alias("days_to_first_conversation"),
    )


def weekly_signup_cohort_retention(users: DataFrame, conversations: DataFrame,
                                   as_of: dt.date | str | None = None) -> DataFrame:
    """Share of each weekly signup cohort active in each later week through ``as_of``.

    Activity is reduced to distinct (owner, week) pairs before it meets the
    users, so a heavy owner contributes one row per week, and the cohort grid
    is generated per cohort with ``sequence`` (no cross join).
    """
    asof = _date(as_of)
    last_week = F.trunc(asof, "week")
    cohorts = (
        user_signups(users)
        .filter(F.col("signup_at").isNotNull())
        .select("user_id", week_bucket("signup_at").alias("cohort_week"))
        .filter(F.col("cohort_week") <= asof)
    )
    weeks = (
        conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
        .filter(F.to_date("created_at") <= asof)
        .select(F.col("owner_id").alias("user_id"), week_bucket("created_at").alias("week"))
        .distinct()
    )
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (
        cohorts.join(weeks, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select(
        "cohort_week",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))).alias("week_offset"),
    )
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        "week_offset",
        F.col("cohort_size").cast("long"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )
