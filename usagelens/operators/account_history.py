"""The account mart as it stood at the end of each month.

A snapshot sees what had arrived by its day. Building the mart once for every month
would read all conversations as often; here they are read and joined to accounts
once. All-time figures are sums of what each month added. A look-back of 90 days
touches at most four ends of months, so each row is repeated up to four times for
the trailing figures, however long the history is.

Months are counted from year 0, so that they can be compared and listed as integers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import days_between, is_engaged, is_live, minutes_between
from usagelens.operators.accounts import HORIZONS, active_external_accounts, mart_columns
from usagelens.operators.calendar import _date
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join
from usagelens.sources.sinks import materialized

_ACCOUNT = "billing_account_id"
_ALL_TIME = ["total_user_count", "total_conversation_count", "total_conversation_length_minutes",
             "engaged_conversation_count", "engaged_conversation_length_minutes"]


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)))


def _each_month(since: Column, until: Column) -> Column:
    """One row per month from ``since`` to ``until``; none if that is earlier."""
    return F.explode(F.when(since <= until, F.sequence(since, until)).otherwise(F.array().cast("array<int>")))


def _in_view(since: str, started: str, last: int) -> Column:
    """One row per snapshot, from month ``since`` on, whose longest look-back reaches the day ``started``."""
    return _each_month(F.col(since), F.least(F.lit(last), _month(F.date_add(started, max(HORIZONS) + 1)) - 1))


def account_mart_history(accounts: DataFrame, users: DataFrame, raw_conversations: DataFrame, as_of: dt.date | str | None = None,
                         hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The mart of every account on the last day of each month, up to ``as_of``.

    Snapshots begin with the month in which the first conversation row arrived. A
    snapshot counts conversation rows that had arrived, and users and accounts that
    had been created, by its day; those without a creation time are left out. All
    else is taken as it is now. ``accounts`` and ``users`` are staged, the latter with
    their real account; ``raw_conversations`` are not, as the arrival time is needed.
    """
    first, last = raw_conversations.agg(_month(F.min("_sdc_received_at")), _month(F.date_add(_date(as_of), 1)) - 1).first()
    first = last + 1 if first is None else first
    known = active_external_accounts(accounts).filter("created_at IS NOT NULL")
    links = users.join(known.select(_ACCOUNT), _ACCOUNT, "left_semi").filter("created_at IS NOT NULL").groupBy(
        _ACCOUNT, F.col("user_id").alias("owner_id"), F.to_date("created_at").alias("joined")
    ).agg(F.count("*").alias("user_rows")).withColumn("since", F.greatest(_month(F.col("joined")), F.lit(first)))

    minutes = minutes_between("created_at", "updated_at")
    live = raw_conversations.filter(is_live() & F.col("owner_id").isNotNull())
    facts = live.withColumn("m", minutes).groupBy(
        "owner_id", "uuid", F.to_date("created_at").alias("started"), _month(F.col("_sdc_received_at")).alias("received")
    ).agg(F.sum("m").alias("m"), F.sum(F.when(is_engaged("m"), F.col("m"))).alias("em"), F.max(is_engaged("m")).alias("eng"))
    usage = materialized(salted_join(facts, links, "owner_id", ["uuid", "started"], min_rows=hot_key_min_rows, hot_from=live).select(
        _ACCOUNT, "owner_id", "uuid", "started", F.greatest("received", "since").alias("since"),
        (F.col("m") * F.col("user_rows")).alias("m"), (F.col("em") * F.col("user_rows")).alias("em"), "eng",
    ).filter(F.col("since") <= last), "account_usage")

    trailing = [_usage_in_view(usage, last), _owners_in_view(usage, last), _signups_in_view(links, last)]
    snapshots = known.select(
        _ACCOUNT, "created_at", "seat_quantity",
        _each_month(F.greatest(_month(F.col("created_at")), F.lit(first)), F.lit(last)).alias("month"))
    so_far = Window.partitionBy(_ACCOUNT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # an account's users can be older than the account itself, so what came before its first snapshot is added there
    opened = known.select(_ACCOUNT, F.greatest(_month(F.col("created_at")), F.lit(first)).alias("opened"))
    gains = _gains(usage, links).join(opened, _ACCOUNT).groupBy(_ACCOUNT, F.greatest("month", "opened").alias("month")).agg(
        *[F.sum(c).alias(c) for c in _ALL_TIME])
    all_time = snapshots.join(gains, [_ACCOUNT, "month"], "left").select(
        *snapshots.columns, *[F.sum(c).over(so_far).alias(c) for c in _ALL_TIME])
    joined = reduce(lambda a, b: a.join(b, [_ACCOUNT, "month"], "left"), trailing, all_time)
    day = _month_end(F.col("month"))
    return joined.withColumns({"snapshot_date": day, "account_age": days_between("created_at", day)}).select(
        "snapshot_date", *mart_columns(HORIZONS))


def _gains(usage: DataFrame, links: DataFrame) -> DataFrame:
    """What each month adds to an account's all-time figures; a conversation or user counts in its first month."""
    firsts = usage.filter("uuid IS NOT NULL").groupBy(_ACCOUNT, "uuid").agg(
        F.min("since").alias("month"), F.min(F.when(F.col("eng"), F.col("since"))).alias("engaged"))
    users = links.groupBy(_ACCOUNT, "owner_id").agg(F.min("since").alias("month"))
    parts = [
        firsts.groupBy(_ACCOUNT, "month").agg(F.count("*").alias("total_conversation_count")),
        firsts.filter("engaged IS NOT NULL").groupBy(_ACCOUNT, F.col("engaged").alias("month")).agg(F.count("*").alias("engaged_conversation_count")),
        usage.groupBy(_ACCOUNT, F.col("since").alias("month")).agg(
            F.sum("m").alias("total_conversation_length_minutes"), F.sum("em").alias("engaged_conversation_length_minutes")),
        users.groupBy(_ACCOUNT, "month").agg(F.count("*").alias("total_user_count")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _usage_in_view(usage: DataFrame, last: int) -> DataFrame:
    """Conversations and minutes of each look-back, per account and month."""
    seen = usage.withColumn("month", _in_view("since", "started", last)).withColumn("age", days_between("started", _month_end(F.col("month"))))
    per_uuid = seen.groupBy(_ACCOUNT, "month", "uuid").agg(
        F.min("age").alias("age"), F.min(F.when(F.col("eng"), F.col("age"))).alias("eng_age"),
        *[F.sum(F.when(F.col("age") <= n, F.col(c))).alias(f"{c}_{n}") for n in HORIZONS for c in ("m", "em")])
    return per_uuid.groupBy(_ACCOUNT, "month").agg(*[figure for n in HORIZONS for figure in (
        F.count(F.when(F.col("age") <= n, F.col("uuid"))).alias(f"conversation_count_{n}d"),
        F.sum(f"m_{n}").alias(f"conversation_length_minutes_{n}d"),
        F.count(F.when(F.col("eng_age") <= n, F.col("uuid"))).alias(f"engaged_conversation_count_{n}d"),
        F.sum(f"em_{n}").alias(f"engaged_conversation_length_minutes_{n}d"))])


def _people_in_view(rows: DataFrame, started: str, last: int, prefix: str, suffix: str = "") -> DataFrame:
    """Distinct ``owner_id`` with a row in each look-back, per account and month."""
    seen = rows.withColumn("month", _in_view("since", started, last))
    youngest = seen.groupBy(_ACCOUNT, "month", "owner_id").agg(F.min(days_between(started, _month_end(F.col("month")))).alias("age"))
    return youngest.groupBy(_ACCOUNT, "month").agg(*[F.count(F.when(F.col("age") <= n, 1)).alias(f"{prefix}{n}{suffix}") for n in HORIZONS])


def _owners_in_view(usage: DataFrame, last: int) -> DataFrame:
    return _people_in_view(usage, "started", last, "owners_")


def _signups_in_view(links: DataFrame, last: int) -> DataFrame:
    return _people_in_view(links, "joined", last, "user_signups_", "d")
