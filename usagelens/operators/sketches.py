"""Approximate distinct counts and quantiles from mergeable sketches.

HyperLogLog sketches (``hll_sketch_agg``) are built per day and can be
unioned into any coarser period without touching the rows again, which is
what makes them cheap for dashboards over very large conversation tables.
With ``lg_config_k = 14`` the relative standard error is about 0.8%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import day_bucket, week_bucket
from usagelens.operators.activity import (
    live_conversations,
    observed_weeks,
    user_period_activity,
)
from usagelens.operators.calendar import CALENDAR_END, CALENDAR_START, _date, spine_from

LG_CONFIG_K = 14


def daily_owner_sketches(conversations: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per start day: an HLL sketch of the known owners of live conversations."""
    return (
        live_conversations(conversations)
        .filter(F.col("owner_id").isNotNull())
        .groupBy(day_bucket("created_at").alias("date_key"))
        .agg(F.hll_sketch_agg("owner_id", lg_config_k).alias("owners"))
    )


def approx_daily_active_users(conversations: DataFrame, as_of: dt.date | str | None = None,
                              lg_config_k: int = LG_CONFIG_K,
                              calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> DataFrame:
    """Estimated active and engaged users per day, on the days of the exact daily series.

    Engagement needs each owner's day total, so engaged owners are sketched
    from the per-(day, owner) totals; active owners come straight from rows.
    """
    act = user_period_activity(conversations, day_bucket("created_at"), "date_key", with_counts=False)
    first = act.agg(F.min("date_key").alias("first"))
    spine = spine_from(first, "first", as_of, "date_key", "1 DAY", calendar_start, calendar_end)
    engaged = (
        act.filter(F.col("is_engaged") & F.col("owner_id").isNotNull())
        .groupBy("date_key")
        .agg(F.hll_sketch_agg("owner_id", lg_config_k).alias("engaged"))
    )
    est = daily_owner_sketches(conversations, lg_config_k).join(engaged, "date_key", "left")
    est = est.filter(F.col("date_key").between(_date(calendar_start), _date(calendar_end)))
    out = spine.join(F.broadcast(est), "date_key", "left")
    return out.select(
        "date_key",
        F.coalesce(F.hll_sketch_estimate("owners").cast("double"), F.lit(0.0)).alias("approx_daily_active_users"),
        F.coalesce(F.hll_sketch_estimate("engaged").cast("double"), F.lit(0.0)).alias("approx_daily_engaged_users"),
    )


def approx_weekly_active_users(conversations: DataFrame, as_of: dt.date | str | None = None,
                               lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated active users per observed week, merged from the daily sketches."""
    daily = daily_owner_sketches(conversations, lg_config_k)
    weekly = daily.groupBy(F.trunc("date_key", "week").alias("week_start_date")).agg(
        F.hll_union_agg("owners").alias("owners")
    )
    live_weeks = live_conversations(conversations).select(
        week_bucket("created_at").alias("week_start_date")
    ).distinct()
    weeks = observed_weeks(conversations, live_weeks, as_of)
    return weeks.join(weekly, "week_start_date", "left").select(
        "week_start_date",
        F.coalesce(F.hll_sketch_estimate("owners").cast("double"), F.lit(0.0)).alias("approx_weekly_active_users"),
    )
