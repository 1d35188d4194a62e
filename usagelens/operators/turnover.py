"""New, continuing, returning and lost users per week, from one stored sketch of users per day.

Theta sketches keep the smallest hashes of a set, and can be united, intersected and
subtracted. With ``2**LG_ENTRIES`` hashes a result of true size x, taken from sets of u
users in all, is off by about the square root of x * u / 2**LG_ENTRIES (one standard
deviation); an empty result is exactly 0. A day's sketch has a bounded size however many
users it stands for, so later runs read sketches only, never past conversations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import day_bucket, is_live
from usagelens.operators.calendar import _date

LG_ENTRIES = 14


def daily_user_sketches(conversations: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """``date_key`` and ``users``: a sketch of the owners of the live conversations started on that day."""
    return conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull()).groupBy(
        day_bucket("created_at").alias("date_key")).agg(F.theta_sketch_agg("owner_id", lg_entries).alias("users"))


def weekly_user_turnover(sketches: DataFrame, as_of: dt.date | str | None = None, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Estimates for every Monday-based week from the first with a user through that of ``as_of``.

    Compared with the week before, users are new (in no earlier week), continuing,
    returning (from some earlier week) or lost. ``sketches`` may be the union of several
    tables of :func:`daily_user_sketches`, a day occurring in more than one of them.
    """
    asof = _date(as_of)
    weekly = sketches.filter(F.col("date_key") <= asof).groupBy(F.trunc("date_key", "week").alias("week_start_date")).agg(
        F.theta_union_agg("users", lg_entries).alias("now"))
    ends = weekly.agg(F.min("week_start_date").alias("first")).filter(F.col("first").isNotNull())
    spine = ends.select(F.explode(F.sequence("first", F.trunc(asof, "week"), F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"))
    # one row per week of the calendar: small enough for one task
    order = Window.orderBy("week_start_date")
    seen = F.theta_union_agg("now", lg_entries).over(order.rowsBetween(Window.unboundedPreceding, -1))
    weeks = spine.join(weekly, "week_start_date", "left").select("week_start_date", "now", F.lag("now").over(order).alias("before"), seen.alias("seen"))

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))

    def without(left: Column, right: Column) -> Column:
        return F.when(right.isNull(), left).otherwise(F.theta_difference(left, right))

    now, before, earlier = F.col("now"), F.col("before"), F.col("seen")
    return weeks.select(
        "week_start_date", size(without(now, earlier)).alias("new_users"),
        size(F.theta_intersection(now, before)).alias("continuing_users"),
        size(F.theta_intersection(without(now, before), earlier)).alias("returning_users"),
        size(without(before, now)).alias("lost_users"))
