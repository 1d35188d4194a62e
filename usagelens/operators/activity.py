"""Activity time series: who was active and engaged per day, week and month.

Shape of every series job:

1. ``user_period_activity`` aggregates live conversations per (period, owner).
   Partial (map-side) aggregation collapses a hot owner's rows before the
   shuffle, so one owner holding a third of the rows costs no straggler.
2. ``period_rollup`` aggregates that again per period; owners are already
   unique there, so plain counts replace distinct counts.
3. A spine grown from the first active period (see ``calendar.spine_from``)
   is left-joined to the rollup and zero-filled. Both sides are bounded by the
   number of periods, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import (
    day_bucket,
    guarded_ratio,
    is_engaged,
    is_live,
    month_bucket,
    week_bucket,
)
from usagelens.operators.calendar import CALENDAR_END, CALENDAR_START, _date, spine_from

MINUTES = "conversation_length_minutes"


def live_conversations(conversations: DataFrame) -> DataFrame:
    """Staged conversations whose delete flag is exactly false."""
    return conversations.filter(is_live("is_deleted"))


def user_period_activity(
    conversations: DataFrame, period: Column, key: str, with_counts: bool = True
) -> DataFrame:
    """Per (period, owner) over live rows: distinct conversation uuids and summed minutes.

    A NULL owner forms its own group. ``total_minutes`` is NULL when every
    minute value is NULL; ``is_engaged`` is a period total of at least one minute.
    """
    aggs = [F.sum(MINUTES).alias("total_minutes")]
    if with_counts:
        aggs.insert(0, F.count_distinct("conversation_uuid").alias("conversation_count"))
    act = live_conversations(conversations).groupBy(period.alias(key), "owner_id").agg(*aggs)
    return act.withColumn("is_engaged", F.coalesce(is_engaged("total_minutes"), F.lit(False)))


def period_rollup(activity: DataFrame, key: str, with_counts: bool = True) -> DataFrame:
    """Per period: active owners, engaged owners, minutes and summed conversation counts."""
    aggs = [
        F.count("owner_id").alias("active_users"),
        F.count(F.when(F.col("is_engaged"), F.col("owner_id"))).alias("engaged_users"),
        F.coalesce(F.sum("total_minutes"), F.lit(0)).cast("long").alias("total_minutes"),
    ]
    if with_counts:
        aggs.append(F.sum("conversation_count").alias("conversation_count"))
    return activity.groupBy(key).agg(*aggs)


def fill_series(periods: DataFrame, rollup: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left-join a period rollup onto the periods to report and zero-fill it.

    ``prefix`` is ``daily`` or ``weekly``; the weekly series also reports
    conversations per active user.
    """
    # the rollup has one row per period and the periods kept are bounded by the
    # spine, so the right side of this join is at most as large as the spine
    out = periods.join(F.broadcast(rollup), key, "left")
    cols = [
        key,
        F.coalesce("active_users", F.lit(0)).cast("long").alias(f"{prefix}_active_users"),
        F.coalesce("engaged_users", F.lit(0)).cast("long").alias(f"{prefix}_engaged_users"),
        F.coalesce("total_minutes", F.lit(0)).cast("long").alias(f"{prefix}_total_conversation_length_minutes"),
        guarded_ratio("total_minutes", "active_users").alias(f"{prefix}_average_conversation_length_minutes"),
    ]
    if prefix == "weekly":
        cols.append(guarded_ratio("conversation_count", "active_users").alias("weekly_conversation_count_per_user"))
    return out.select(*cols)


def daily_active_users(
    conversations: DataFrame,
    as_of: dt.date | str,
    calendar_start: dt.date | str = CALENDAR_START,
    calendar_end: dt.date | str = CALENDAR_END,
) -> DataFrame:
    """Active users, engaged users and minutes per day, gaps filled with zeros.

    Days run from the first live conversation's start day through ``as_of``,
    clipped to the calendar range. A conversation belongs wholly to its start
    day. The average divides minutes by active users (0 when there are none).
    """
    act = user_period_activity(conversations, day_bucket("created_at"), "date_key", with_counts=False)
    roll = period_rollup(act, "date_key", with_counts=False)
    first = roll.agg(F.min("date_key").alias("first"))
    spine = spine_from(first, "first", as_of, "date_key", "1 DAY", calendar_start, calendar_end)
    roll = roll.filter(F.col("date_key").between(_date(calendar_start), _date(calendar_end)))
    return fill_series(spine, roll, "date_key", "daily")


def weekly_active_users(conversations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per Monday-based week seen in the data: active and engaged users, minutes,
    average minutes per active user and conversations per active user.

    Weeks are those holding any conversation row, deleted or not, from the
    first week with a live row through the week starting on or before
    ``as_of``. A week with only deleted rows is a zero row; a week with no rows
    at all is absent. Conversations per user sums each owner's distinct
    uuids (the NULL-owner group included) and divides by active users.
    """
    act = user_period_activity(conversations, week_bucket("created_at"), "week_start_date")
    roll = period_rollup(act, "week_start_date")
    return fill_series(observed_weeks(conversations, roll, as_of), roll, "week_start_date", "weekly")


def observed_weeks(conversations: DataFrame, live_weeks: DataFrame, as_of) -> DataFrame:
    """Weeks holding any conversation row, from the first week in ``live_weeks``
    (one row per week with live rows) through the week starting on or before ``as_of``."""
    first = live_weeks.agg(F.min("week_start_date").alias("first"))
    spine = spine_from(first, "first", as_of, "week_start_date", "7 DAY", None, None)
    seen = conversations.select(week_bucket("created_at").alias("week_start_date")).distinct()
    return spine.join(seen, "week_start_date", "left_semi")


def monthly_active_users(conversations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Active and engaged users and minutes per calendar month through ``as_of``'s month.

    Only conversations started on or before ``as_of`` count; months without
    live rows are zeros.
    """
    started = conversations.filter(F.to_date("created_at") <= _date(as_of))
    act = user_period_activity(started, month_bucket("created_at"), "month_start", with_counts=False)
    roll = period_rollup(act, "month_start", with_counts=False)
    first = roll.agg(F.min("month_start").alias("first"))
    spine = spine_from(first, "first", F.trunc(_date(as_of), "month"), "month_start", "1 MONTH", None, None)
    out = spine.join(roll, "month_start", "left")
    return out.select(
        "month_start",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("monthly_active_users"),
        F.coalesce("engaged_users", F.lit(0)).cast("long").alias("monthly_engaged_users"),
        F.coalesce("total_minutes", F.lit(0)).cast("long").alias("monthly_total_minutes"),
        guarded_ratio("total_minutes", "active_users").alias("monthly_average_minutes"),
    )


def user_daily_activity(conversations: DataFrame) -> DataFrame:
    """Per (start date, owner) over live rows: distinct uuids, minutes and engagement."""
    act = user_period_activity(conversations, day_bucket("created_at"), "activity_date")
    return act.select(
        "activity_date",
        "owner_id",
        F.col("conversation_count").cast("long").alias("conversation_count"),
        F.col("total_minutes").cast("long").alias("total_minutes"),
        "is_engaged",
    )


def user_weekly_activity(conversations: DataFrame) -> DataFrame:
    """Per (Monday week, owner) over live rows: distinct uuids, minutes and engagement."""
    act = user_period_activity(conversations, week_bucket("created_at"), "week_start_date")
    return act.select(
        "week_start_date",
        "owner_id",
        F.col("conversation_count").cast("long").alias("conversation_count"),
        F.col("total_minutes").cast("long").alias("total_minutes"),
        "is_engaged",
    )


def owner_active_days(conversations: DataFrame) -> DataFrame:
    """Distinct (owner, start date) pairs of live conversations with a known owner."""
    return (
        live_conversations(conversations)
        .filter(F.col("owner_id").isNotNull())
        .select("owner_id", day_bucket("created_at").alias("date_key"))
        .distinct()
    )


def rolling_active_users(conversations: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Per day: distinct owners active that day and in the ``days`` days ending that day.

    Each owner's active days are merged into covered intervals (a day covers
    itself and the next ``days - 1`` days), so an owner contributes +1 where an
    interval opens and -1 after it closes; a running sum of those deltas over
    the calendar gives the distinct count without expanding rows ``days`` times.
    The per-owner window sees at most one row per active day of that owner.
    """
    od = owner_active_days(conversations)
    w = Window.partitionBy("owner_id").orderBy("date_key")
    prev = F.lag("date_key").over(w)
    runs = od.withColumn(
        "new_run", F.when(prev.isNull() | (F.datediff("date_key", prev) > days), 1).otherwise(0)
    ).withColumn("run_id", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = runs.groupBy("owner_id", "run_id").agg(
        F.min("date_key").alias("lo"), F.max("date_key").alias("hi")
    )
    deltas = intervals.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("date_key"), F.lit(1).alias("delta")),
                F.struct(F.date_add("hi", days).alias("date_key"), F.lit(-1).alias("delta")),
            )
        ).alias("e")
    ).select("e.*").groupBy("date_key").agg(F.sum("delta").alias("delta"))
    daily = od.groupBy("date_key").agg(F.count("*").alias("daily_active_users"))
    # the series starts at the first live conversation, whoever (or no one) owns it
    first = live_conversations(conversations).agg(F.min(day_bucket("created_at")).alias("first"))
    spine = spine_from(first, "first", as_of, "date_key", "1 DAY", None, None)
    # one row per calendar day: a running sum over the spine
    cal = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        spine.join(F.broadcast(deltas.filter(F.col("date_key") <= _date(as_of))), "date_key", "left")
        .join(daily, "date_key", "left")
        .withColumn(f"active_users_{days}d", F.sum(F.coalesce("delta", F.lit(0))).over(cal))
    )
    return out.select(
        "date_key",
        F.coalesce("daily_active_users", F.lit(0)).cast("long").alias("daily_active_users"),
        F.col(f"active_users_{days}d").cast("long"),
    )


def replica_usage_daily(conversations: DataFrame) -> DataFrame:
    """Per (start date, replica) over live rows: distinct uuids, distinct owners, minutes."""
    return (
        live_conversations(conversations)
        .groupBy(day_bucket("created_at").alias("activity_date"), "replica_uuid")
        .agg(
            F.count_distinct("conversation_uuid").alias("conversation_count"),
            F.count_distinct("owner_id").alias("active_users"),
            F.coalesce(F.sum(MINUTES), F.lit(0)).cast("long").alias("total_minutes"),
        )
    )


def user_lifetime_summary(conversations: DataFrame) -> DataFrame:
    """All-time usage per known owner: conversations, minutes, engaged conversations,
    active days, first and last start.

    Two exact aggregates are joined on the owner: one at conversation grain
    (owner, uuid), one at day grain (owner, date). This avoids Spark's
    expand-per-distinct plan, which would copy every row once per distinct count.
    """
    live = live_conversations(conversations).filter(F.col("owner_id").isNotNull())
    per_conv = live.groupBy("owner_id", "conversation_uuid").agg(
        F.sum(MINUTES).alias("m"),
        F.max(is_engaged(MINUTES)).alias("eng"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    per_owner = per_conv.groupBy("owner_id").agg(
        F.count("conversation_uuid").alias("conversation_count"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("total_minutes"),
        F.count(F.when(F.col("eng"), F.col("conversation_uuid"))).alias("engaged_conversation_count"),
        F.min("first_at").alias("first_conversation_at"),
        F.max("last_at").alias("last_conversation_at"),
    )
    days = owner_active_days(conversations).groupBy("owner_id").agg(F.count("*").alias("active_days"))
    return per_owner.join(days, "owner_id", "left").select(
        "owner_id",
        "conversation_count",
        "total_minutes",
        "engaged_conversation_count",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        "first_conversation_at",
        "last_conversation_at",
    )


def owner_minutes(conversations: DataFrame) -> DataFrame:
    """Total live minutes per known owner (0 when all values are NULL)."""
    return (
        live_conversations(conversations)
        .filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.coalesce(F.sum(MINUTES), F.lit(0)).cast("long").alias("total_minutes"))
    )


def top_users_by_minutes(conversations: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` owners with the most live minutes, ties by owner id, ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so no task sees more than that.
    """
    top = owner_minutes(conversations).orderBy(F.desc("total_minutes"), F.asc("owner_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_minutes"), F.asc("owner_id")))
    return top.select(rank.alias("rank"), "owner_id", "total_minutes")


def longest_daily_streak(conversations: DataFrame) -> DataFrame:
    """Per known owner: the longest run of consecutive active days and its first day.

    Gaps and islands: within an owner, ``date - row_number`` is constant along
    a run. The earliest run wins ties.
    """
    od = owner_active_days(conversations)
    rn = F.row_number().over(Window.partitionBy("owner_id").orderBy("date_key"))
    runs = (
        od.withColumn("grp", F.date_sub("date_key", rn))
        .groupBy("owner_id", "grp")
        .agg(F.count("*").alias("len"), F.min("date_key").alias("start"))
    )
    return runs.groupBy("owner_id").agg(
        F.max("len").cast("int").alias("longest_streak_days"),
        F.min_by("start", F.struct(-F.col("len"), F.col("start"))).alias("streak_start"),
    )


def deleted_conversation_share_weekly(conversations: DataFrame) -> DataFrame:
    """Per Monday week of start: all rows, deleted rows, unknown-flag rows and the dropped share."""
    d = F.col("is_deleted")
    return (
        conversations.groupBy(week_bucket("created_at").alias("week_start_date"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count(F.when(d, 1)).alias("deleted_rows"),
            F.count(F.when(d.isNull(), 1)).alias("unknown_flag_rows"),
        )
        .withColumn(
            "dropped_share",
            (F.col("deleted_rows") + F.col("unknown_flag_rows")) / F.col("total_rows"),
        )
    )


def late_arrival_profile(raw_conversations: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per loader arrival day: rows received, rows later than ``late_hours``, worst lateness."""
    lateness = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("_sdc_received_at")) / F.lit(3.6e9)
    return (
        raw_conversations.select(F.to_date("_sdc_received_at").alias("received_date"), lateness.alias("h"))
        .groupBy("received_date")
        .agg(
            F.count("*").alias("rows_received"),
            F.count(F.when(F.col("h") > late_hours, 1)).alias("late_rows"),
            F.max("h").alias("max_lateness_hours"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows_received"))
    )


def weekly_top_owner_share(conversations: DataFrame) -> DataFrame:
    """Per Monday week with live rows: the known owner with the most live minutes
    (smallest id on ties), their minutes, all live minutes, and their share.

    Shows how far one heavy owner, such as an integration account, drives a
    week's usage. The share is NULL when the week's total is not positive.
    """
    act = user_period_activity(conversations, week_bucket("created_at"), "week_start_date", with_counts=False)
    mins = F.coalesce(F.col("total_minutes"), F.lit(0))
    known = F.col("owner_id").isNotNull()
    best = F.max_by(F.struct(F.col("owner_id"), mins.alias("m")),
                    F.when(known, F.struct(mins, -F.col("owner_id"))))
    out = act.groupBy("week_start_date").agg(
        best.alias("top"),
        F.coalesce(F.sum("total_minutes"), F.lit(0)).cast("long").alias("total_minutes"),
    )
    return out.select(
        "week_start_date",
        F.col("top.owner_id").alias("top_owner_id"),
        F.col("top.m").cast("long").alias("top_owner_minutes"),
        "total_minutes",
        F.when(F.col("total_minutes") > 0, F.col("top.m") / F.col("total_minutes")).alias("top_owner_share"),
    )
