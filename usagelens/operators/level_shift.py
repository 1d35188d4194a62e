"""When the weekly activity of an account changed level most clearly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_live, week_bucket
from usagelens.operators.accounts import active_external_accounts
from usagelens.operators.calendar import _date
from usagelens.operators.reconciliation import current_accounts_of_users

#: Weeks on either side of a change, at least.
MIN_WEEKS = 4


def weekly_users_by_account(conversations: DataFrame, raw_users: DataFrame, accounts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``billing_account_id``, ``week`` and ``users`` from an account's first active week to the last full one up to ``as_of``.

    An owner's rows are reduced to one a week before they meet the account.
    """
    last = F.date_sub(week_bucket(F.date_add(_date(as_of), 1)), 7)
    weekly = conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull()).select("owner_id", week_bucket("created_at").alias("week")).distinct()
    owners = current_accounts_of_users(raw_users).withColumnRenamed("account_id", "billing_account_id")
    owners = owners.join(active_external_accounts(accounts).select("billing_account_id"), "billing_account_id")
    active = weekly.filter(F.col("week") <= last).join(owners, "owner_id").groupBy("billing_account_id", "week").agg(F.count("*").alias("users"))
    weeks = active.groupBy("billing_account_id").agg(F.min("week").alias("first")).select(
        "billing_account_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return weeks.join(active, ["billing_account_id", "week"], "left").fillna(0, ["users"])


def account_usage_shift(weekly: DataFrame) -> DataFrame:
    """The cut of each account's series that leaves the least squared distance from the means of its two parts.

    That is the cut with the greatest ``(n * before - weeks_before * total)^2 / (weeks_before * weeks_after)``,
    which is compared in whole numbers, so that ties go to the earliest cut. Accounts with too
    few weeks, or equally many users in all of them, have no row.
    """
    account = Window.partitionBy("billing_account_id")
    earlier = account.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    users = F.col("users")
    sums = weekly.select(
        "billing_account_id", "week", F.count("*").over(account).alias("n"), F.sum(users).over(account).alias("total"),
        F.sum(users * users).over(account).alias("squares"), F.count("*").over(earlier).alias("k"), F.sum(users).over(earlier).alias("before"))
    n, k, total, before = (F.col(c) for c in ("n", "k", "total", "before"))
    cuts = sums.filter((k >= MIN_WEEKS) & (n - k >= MIN_WEEKS) & (n * F.col("squares") > total * total))
    apart = (n * before - k * total).cast("decimal(18,0)")
    gain = (apart * apart).cast("decimal(38,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    ranked = cuts.withColumn("gain", F.floor(gain / (k * (n - k)).cast("decimal(10,0)")))
    best = ranked.groupBy("billing_account_id").agg(F.max_by(F.struct("week", "n", "k", "total", "before", "squares"), F.struct("gain", -F.unix_date("week"))).alias("cut"))
    best = best.select("billing_account_id", "cut.*")
    return best.select(
        "billing_account_id", F.col("week").alias("shift_week"), (before / k).alias("mean_before"), ((total - before) / (n - k)).alias("mean_after"),
        (F.pow((n * before - k * total).cast("double"), F.lit(2)) / (k * (n - k)) / (n * F.col("squares") - total * total)).alias("explained_share"))
