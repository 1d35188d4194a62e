"""Signup series from the staged user export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.calendar import CALENDAR_END, CALENDAR_START, _date, spine_from

SEGMENTS = {
    "daily_demo_booked_signups": "is_demo_booked",
    "daily_invite_flow_signups": "is_invite_flow",
    "daily_mic_available_signups": "is_mic_available",
    "daily_invited_signups": "invited",
}
SIGNUP_COLUMNS = ["date_key", "daily_total_signups", *SEGMENTS]


def ready_signups_by_user(users: DataFrame) -> DataFrame:
    """Per (creation date, user) over rows whose status is exactly ``ready``:
    whether any of those rows carries each segment flag."""
    created = F.to_date("created_at")
    return (
        users.filter((F.col("status") == F.lit("ready")) & created.isNotNull())
        .groupBy(created.alias("date_key"), "user_id")
        .agg(
            F.max("is_demo_booked").alias("is_demo_booked"),
            F.max("is_invite_flow").alias("is_invite_flow"),
            F.max("is_mic_available").alias("is_mic_available"),
            F.max(F.col("invited_by").isNotNull()).alias("invited"),
        )
    )


def signups_rollup(per_user: DataFrame) -> DataFrame:
    """Per day: distinct ready users in total and per segment (users are unique per day here)."""
    return per_user.groupBy("date_key").agg(
        F.count("user_id").alias("daily_total_signups"),
        *[F.count(F.when(F.col(flag), 1)).alias(name) for name, flag in SEGMENTS.items()],
    )


def fill_signups(rollup: DataFrame, first: DataFrame, as_of, calendar_start=CALENDAR_START,
                 calendar_end=CALENDAR_END) -> DataFrame:
    spine = spine_from(first, "first", as_of, "date_key", "1 DAY", calendar_start, calendar_end)
    rollup = rollup.filter(F.col("date_key").between(_date(calendar_start), _date(calendar_end)))
    out = spine.join(F.broadcast(rollup), "date_key", "left")
    return out.select(
        "date_key", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SIGNUP_COLUMNS[1:]]
    )


def daily_signups(
    users: DataFrame,
    as_of: dt.date | str | None = None,
    calendar_start: dt.date | str = CALENDAR_START,
    calendar_end: dt.date | str = CALENDAR_END,
) -> DataFrame:
    """Ready signups per creation day, total and four overlapping segments.

    Distinct user ids are counted across all versions and repeats. The series
    starts at the first creation date of a user of any status, so it can open
    with zero rows, and ends at ``as_of`` within the calendar range.
    Segment flags are folded per (day, user) first, so the five distinct
    counts need one shuffle instead of one expanded copy per count.
    """
    first = users.agg(F.min(F.to_date("created_at")).alias("first"))
    return fill_signups(signups_rollup(ready_signups_by_user(users)), first, as_of,
                        calendar_start, calendar_end)
