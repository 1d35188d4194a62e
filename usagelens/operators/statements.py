"""Monthly usage statements that later arrivals correct instead of rewriting.

What is known of a conversation changes only in months in which a version of it arrives.
So each state of a conversation gives at most three entries: it is new in the month it
started, it adds to a correction when it is first known later than that, and it is taken
back when a newer state replaces it. Statements are sums of these entries, and an
entry's month never lies before the arrival that caused it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_live, minutes_between, month_bucket
from usagelens.operators.reconciliation import current_accounts_of_users

FIGURES = ["new_conversations", "new_minutes", "corrected_conversations", "corrected_minutes"]


def _entry(counts: Column, month: Column, new: int, corrected: int) -> Column:
    """An entry of ``month``, NULL unless ``counts``; signs say what it does to each pair of figures."""
    minutes = F.col("state.minutes")
    values = [F.lit(new), new * minutes, F.lit(corrected), corrected * minutes]
    return F.when(counts, F.struct(month.alias("statement_month"), *[v.cast("long").alias(f) for v, f in zip(values, FIGURES)]))


def account_usage_statements(raw_conversations: DataFrame, raw_users: DataFrame, accounts: DataFrame) -> DataFrame:
    """New and corrected conversations and minutes per account and month of arrival.

    Known at the end of a month is the greatest sequence of each conversation id received by
    then, if it is live. Usage belongs to the account on the newest version of
    its owner; without a known account it is left out. A missing end counts as no minutes.
    """
    state = F.struct(F.col("_sdc_sequence").alias("sequence"), is_live("is_deleted").alias("live"), month_bucket("created_at").alias("started"),
                     "owner_id", F.coalesce(minutes_between("created_at", "updated_at"), F.lit(0)).alias("minutes"))
    arrived = raw_conversations.groupBy("id", month_bucket("_sdc_received_at").alias("month")).agg(F.max(state).alias("state"))
    last = raw_conversations.agg(F.max(month_bucket("_sdc_received_at")).alias("last")).scalar()
    order = Window.partitionBy("id").orderBy("month")
    states = arrived.select("month", F.lead("month").over(order).alias("replaced"), F.max("state").over(order).alias("state")).filter("state.live")
    month, replaced, started = F.col("month"), F.col("replaced"), F.col("state.started")
    entries = F.array_compact(F.array(
        _entry((started >= month) & (started < F.coalesce(replaced, F.add_months(last, 1))), started, 1, 0),
        _entry(started < month, month, 0, 1),
        _entry(started < replaced, replaced, 0, -1)))
    per_owner = states.select(F.col("state.owner_id").alias("owner_id"), F.explode(entries).alias("e")).groupBy("owner_id", "e.statement_month").agg(
        *[F.sum(f"e.{f}").alias(f) for f in FIGURES])
    known = accounts.select("billing_account_id", F.col("billing_account_id").alias("account_id"))
    owners = current_accounts_of_users(raw_users).join(known, "account_id").select("owner_id", "billing_account_id")
    totals = per_owner.join(owners, "owner_id").groupBy("billing_account_id", "statement_month").agg(*[F.sum(f).alias(f) for f in FIGURES])
    return totals.filter(" OR ".join(f"{f} != 0" for f in FIGURES))
