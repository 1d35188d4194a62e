"""Account metrics: lifetime and trailing usage per billing account, and the mart.

Attribution: a user row belongs to account ``billing_account_id_dummy`` (the
stand-in bucket key by default, or the real key when users are staged with
``account_buckets=None``). Live conversations join *every* user row whose id
equals the owner, so a user's repeated rows repeat its conversations' minutes
(distinct counts are unaffected).

Plan shape, chosen for very large conversation tables:

* conversations are first aggregated per (owner, uuid): minutes, engaged
  minutes, the minimum age and per-horizon sums. A uuid is inside a
  look-back exactly when its minimum age is, so every distinct count later
  becomes a plain conditional count, with no per-distinct row expansion.
* users collapse to (user, account, row count) links, and the join
  multiplies sums by that row count instead of duplicating rows.
* the fact-to-links join is salted on hot owners (``joins.salted_join``).
* only accounts passing the active-external filter are kept; their number
  is small next to the facts, so the last joins are cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import days_between, guarded_ratio, is_engaged, is_live, ratio, zero_fill
from usagelens.operators.calendar import _date
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join

HORIZONS = (30, 60, 90)
MINUTES = "conversation_length_minutes"

LIFETIME_COLUMNS = [
    "billing_account_id",
    "account_age",
    "seat_quantity",
    "total_user_count",
    "total_conversation_count",
    "total_conversation_length_minutes",
    "engaged_conversation_count",
    "engaged_conversation_length_minutes",
    "average_conversation_length_minutes",
]


def trailing_metric_columns(horizons: Sequence[int] = HORIZONS) -> list[str]:
    cols = [f"user_signups_{n}d" for n in horizons]
    for n in horizons:
        cols += [
            f"conversation_count_{n}d",
            f"conversation_length_minutes_{n}d",
            f"engaged_conversation_count_{n}d",
            f"engaged_conversation_length_minutes_{n}d",
            f"average_conversation_length_minutes_{n}d",
        ]
    return cols


def active_external_accounts(accounts: DataFrame) -> DataFrame:
    """Staged accounts that are not internal and whose status is exactly ``active``."""
    return accounts.filter((F.col("is_internal") == F.lit(False)) & (F.col("status") == F.lit("active")))


def account_base(accounts: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Active external accounts with their age in days at ``as_of`` and seats."""
    return active_external_accounts(accounts).select(
        "billing_account_id",
        days_between(F.col("created_at"), _date(as_of)).alias("account_age"),
        "seat_quantity",
    )


def _age(ts: str, as_of) -> Column:
    return days_between(F.col(ts), _date(as_of))


def user_account_facts(users: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per (account, user): row count, youngest signup age and segment flags.

    A user id with rows under two accounts appears under both.
    """
    age = _age("created_at", as_of)
    return (
        users.filter(F.col("billing_account_id_dummy").isNotNull())
        .groupBy(F.col("billing_account_id_dummy").alias("billing_account_id"), "user_id")
        .agg(
            F.count("*").alias("user_rows"),
            F.min(age).alias("signup_age"),
            F.min(F.when(F.col("is_demo_booked"), age)).alias("demo_signup_age"),
            F.min(F.when(F.col("invited_by").isNotNull(), age)).alias("invited_signup_age"),
            F.max(F.col("status") == F.lit("ready")).alias("any_ready"),
            F.max(F.col("is_demo_booked")).alias("any_demo_booked"),
            F.max(F.col("invited_by").isNotNull()).alias("any_invited"),
        )
    )


def conversation_facts(conversations: DataFrame, as_of: dt.date | str | None,
                       horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Live conversations with a known owner, aggregated per (owner, uuid)."""
    m = F.col(MINUTES)
    age = _age("created_at", as_of)
    eng = is_engaged(m)
    aggs = [
        F.sum(m).alias("m"),
        F.sum(F.when(eng, m)).alias("em"),
        F.max(eng).alias("eng"),
        F.min(age).alias("age"),
        F.min(F.when(eng, age)).alias("eng_age"),
    ]
    for n in horizons:
        aggs += [
            F.sum(F.when(age <= n, m)).alias(f"m_{n}"),
            F.sum(F.when((age <= n) & eng, m)).alias(f"em_{n}"),
        ]
    return (
        conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
        .groupBy("owner_id", "conversation_uuid")
        .agg(*aggs)
    )


def owner_ages(conversations: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per known owner of live conversations: row count (``_rows``) and the youngest
    conversation age in days. The counts also pick the owners to salt."""
    return (
        conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.count("*").alias("_rows"), F.min(_age("created_at", as_of)).alias("age"))
    )


def _links(user_facts: DataFrame) -> DataFrame:
    return user_facts.select(F.col("user_id").alias("owner_id"), "billing_account_id", "user_rows")


def active_owners_by_account(owner_age: DataFrame, user_facts: DataFrame,
                             horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per account: owners with a live conversation inside each look-back.

    Both sides hold at most one row per (owner, account), so this join cannot skew.
    """
    return (
        owner_age.join(_links(user_facts), "owner_id")
        .groupBy("billing_account_id")
        .agg(*[F.count(F.when(F.col("age") <= n, F.col("owner_id"))).alias(f"owners_{n}") for n in horizons])
    )


def attribute_to_accounts(conv_facts: DataFrame, user_facts: DataFrame,
                          hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
                          hot_from: DataFrame | None = None,
                          counts: DataFrame | None = None) -> DataFrame:
    """Join per-(owner, uuid) facts to (user, account) links; sums are scaled by the
    number of user rows, as if every user row had been joined."""
    joined = salted_join(conv_facts, _links(user_facts), "owner_id", ["conversation_uuid"], "inner",
                         min_rows=hot_key_min_rows, hot_from=hot_from, counts=counts)
    k = F.col("user_rows")
    scaled = [c for c in conv_facts.columns if c == "m" or c == "em" or c.startswith(("m_", "em_"))]
    return joined.select(
        "billing_account_id",
        "owner_id",
        "conversation_uuid",
        *[(F.col(c) * k).alias(c) for c in scaled],
        "eng",
        "age",
        "eng_age",
    )


def _usage_by_account(attributed: DataFrame, horizons: Sequence[int],
                      owners: DataFrame | None = None) -> DataFrame:
    uuid = F.col("conversation_uuid")
    per_uuid = attributed.groupBy("billing_account_id", "conversation_uuid").agg(
        F.sum("m").alias("m"),
        F.sum("em").alias("em"),
        F.max("eng").alias("eng"),
        F.min("age").alias("age"),
        F.min("eng_age").alias("eng_age"),
        *[F.sum(f"m_{n}").alias(f"m_{n}") for n in horizons],
        *[F.sum(f"em_{n}").alias(f"em_{n}") for n in horizons],
    )
    aggs = [
        F.count(uuid).alias("total_conversation_count"),
        F.sum("m").alias("total_conversation_length_minutes"),
        F.count(F.when(F.col("eng"), uuid)).alias("engaged_conversation_count"),
        F.sum("em").alias("engaged_conversation_length_minutes"),
    ]
    for n in horizons:
        aggs += [
            F.count(F.when(F.col("age") <= n, uuid)).alias(f"conversation_count_{n}d"),
            F.sum(f"m_{n}").alias(f"conversation_length_minutes_{n}d"),
            F.count(F.when(F.col("eng_age") <= n, uuid)).alias(f"engaged_conversation_count_{n}d"),
            F.sum(f"em_{n}").alias(f"engaged_conversation_length_minutes_{n}d"),
        ]
    usage = per_uuid.groupBy("billing_account_id").agg(*aggs)
    if owners is None:
        owners = (
            attributed.groupBy("billing_account_id", "owner_id")
            .agg(F.min("age").alias("age"))
            .groupBy("billing_account_id")
            .agg(*[F.count(F.when(F.col("age") <= n, F.col("owner_id"))).alias(f"owners_{n}") for n in horizons])
        )
    return usage.join(owners, "billing_account_id", "full")


def _z(c: str) -> Column:
    return zero_fill(c).cast("long").alias(c)


def _users_by_account(user_facts: DataFrame, horizons: Sequence[int]) -> DataFrame:
    return user_facts.groupBy("billing_account_id").agg(
        F.count("user_id").alias("total_user_count"),
        *[F.count(F.when(F.col("signup_age") <= n, F.col("user_id"))).alias(f"user_signups_{n}d") for n in horizons],
        F.count(F.when(F.col("any_ready"), 1)).alias("ready_user_count"),
        F.count(F.when(F.col("any_demo_booked"), 1)).alias("demo_booked_user_count"),
        F.count(F.when(F.col("any_invited"), 1)).alias("invited_user_count"),
        F.count(F.when(F.col("demo_signup_age") <= 30, 1)).alias("demo_booked_user_signups_30d"),
        F.count(F.when(F.col("invited_signup_age") <= 30, 1)).alias("invited_user_signups_30d"),
    )


def _lifetime_columns() -> list[Column]:
    return [
        F.col("billing_account_id"),
        F.col("account_age"),
        F.col("seat_quantity"),
        _z("total_user_count"),
        _z("total_conversation_count"),
        _z("total_conversation_length_minutes"),
        _z("engaged_conversation_count"),
        _z("engaged_conversation_length_minutes"),
    ]


def _trailing_columns(horizons: Sequence[int]) -> list[Column]:
    cols = [_z(f"user_signups_{n}d") for n in horizons]
    for n in horizons:
        cols += [
            _z(f"conversation_count_{n}d"),
            _z(f"conversation_length_minutes_{n}d"),
            _z(f"engaged_conversation_count_{n}d"),
            _z(f"engaged_conversation_length_minutes_{n}d"),
            guarded_ratio(f"conversation_length_minutes_{n}d", f"owners_{n}").alias(
                f"average_conversation_length_minutes_{n}d"
            ),
        ]
    return cols


def mart_columns(horizons: Sequence[int]) -> list[Column]:
    """The mart's columns over accounts joined with their counts and sums."""
    return [
        *_lifetime_columns(),
        ratio(zero_fill("total_user_count"), "seat_quantity").alias("seat_utilization_percentage"),
        guarded_ratio("total_conversation_length_minutes", "total_user_count").alias("average_conversation_length_minutes"),
        *_trailing_columns(horizons),
    ]


class AccountMetrics:
    """Shared building blocks for the lifetime, trailing and mart outputs.

    The (owner, uuid) facts, the user links and their join are built once and
    reused by every output, so a full mart reads and joins the facts once.
    """

    def __init__(self, accounts: DataFrame, users: DataFrame | None, conversations: DataFrame | None,
                 as_of: dt.date | str | None = None, horizons: Sequence[int] = HORIZONS,
                 hot_key_min_rows: int = HOT_KEY_MIN_ROWS, user_facts: DataFrame | None = None,
                 usage_by_account: DataFrame | None = None):
        """Either raw staged inputs, or precomputed ``user_facts`` and/or
        ``usage_by_account`` (as kept by an incremental store) may be given."""
        self.as_of = as_of
        self.horizons = tuple(horizons)
        self.base = account_base(accounts, as_of)
        self.user_facts = user_facts if user_facts is not None else user_account_facts(users, as_of)
        self.users_by_account = _users_by_account(self.user_facts, self.horizons)
        self.attributed = None
        owners = None
        if conversations is not None:
            per_owner = owner_ages(conversations, as_of)
            self.attributed = attribute_to_accounts(
                conversation_facts(conversations, as_of, self.horizons), self.user_facts, hot_key_min_rows,
                counts=per_owner.select("owner_id", "_rows"),
            )
            owners = active_owners_by_account(per_owner.drop("_rows"), self.user_facts, self.horizons)
        if usage_by_account is not None:
            self.usage_by_account = usage_by_account
        elif self.attributed is not None:
            self.usage_by_account = _usage_by_account(self.attributed, self.horizons, owners)
        else:
            spark = accounts.sparkSession
            self.usage_by_account = spark.createDataFrame([], "billing_account_id bigint").select(
                "billing_account_id",
                *[F.lit(None).cast("long").alias(c) for c in
                  ("total_conversation_count", "total_conversation_length_minutes",
                   "engaged_conversation_count", "engaged_conversation_length_minutes")],
            )

    def materialize(self) -> "AccountMetrics":
        """Checkpoint the per-account aggregates (one row per account) so several
        outputs built from them read and join the conversation facts only once."""
        from usagelens.sources.sinks import checkpointed

        self.users_by_account = checkpointed(self.users_by_account)
        self.usage_by_account = checkpointed(self.usage_by_account)
        return self

    def _joined(self) -> DataFrame:
        # both right sides hold one row per account, so these joins never fan out
        return self.base.join(self.users_by_account, "billing_account_id", "left").join(
            self.usage_by_account, "billing_account_id", "left"
        )

    def lifetime(self) -> DataFrame:
        """One row per active external account: all-time users and usage."""
        return self._joined().select(
            *_lifetime_columns(),
            guarded_ratio("total_conversation_length_minutes", "total_user_count").alias(
                "average_conversation_length_minutes"
            ),
        )

    def trailing(self) -> DataFrame:
        """One row per active external account: signups and usage per look-back."""
        return self._joined().select("billing_account_id", "account_age", "seat_quantity", *_trailing_columns(self.horizons))

    def mart(self) -> DataFrame:
        """Lifetime columns, seat utilization, then the trailing metric columns."""
        return self._joined().select(*mart_columns(self.horizons))

    def user_segments(self) -> DataFrame:
        """Ready, demo-booked and invited users per active external account."""
        return self.base.join(self.users_by_account, "billing_account_id", "left").select(
            "billing_account_id",
            *[zero_fill(c).cast("long").alias(c) for c in
              ("ready_user_count", "demo_booked_user_count", "invited_user_count")],
        )

    def trailing_signup_segments(self) -> DataFrame:
        """Demo-booked and invited signups in the last 30 days per active external account."""
        return self.base.join(self.users_by_account, "billing_account_id", "left").select(
            "billing_account_id",
            *[zero_fill(c).cast("long").alias(c) for c in
              ("demo_booked_user_signups_30d", "invited_user_signups_30d")],
        )

    def approx_distinct(self, rsd: float = 0.005) -> DataFrame:
        """HyperLogLog++ estimates of all-time distinct conversations and owners per account."""
        est = self.attributed.groupBy("billing_account_id").agg(
            F.approx_count_distinct("conversation_uuid", rsd).cast("double").alias("approx_conversation_count"),
            F.approx_count_distinct("owner_id", rsd).cast("double").alias("approx_active_owners"),
        )
        return self.base.join(est, "billing_account_id", "left").select(
            "billing_account_id",
            F.coalesce("approx_conversation_count", F.lit(0.0)).alias("approx_conversation_count"),
            F.coalesce("approx_active_owners", F.lit(0.0)).alias("approx_active_owners"),
        )

    def weekly_activity(self, conversations: DataFrame) -> DataFrame:
        """Per (account, Monday week) with attributed live rows: owners, uuids and minutes."""
        return account_weekly_activity(conversations, self.user_facts, self.base, self.as_of)


def account_weekly_activity(conversations: DataFrame, user_facts: DataFrame, base: DataFrame,
                            as_of: dt.date | str | None,
                            hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    week = F.trunc(F.to_date("created_at"), "week")
    facts = (
        conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
        .filter(week <= _date(as_of))
        .groupBy("owner_id", week.alias("week_start_date"), "conversation_uuid")
        .agg(F.sum(MINUTES).alias("m"))
    )
    links = user_facts.select(F.col("user_id").alias("owner_id"), "billing_account_id", "user_rows")
    live_owners = conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
    joined = salted_join(facts, links, "owner_id", ["conversation_uuid", "week_start_date"],
                         min_rows=hot_key_min_rows, hot_from=live_owners)
    joined = joined.join(base.select("billing_account_id"), "billing_account_id", "left_semi")
    key = ["billing_account_id", "week_start_date"]
    by_uuid = (
        joined.groupBy(*key, "conversation_uuid")
        .agg(F.sum(F.col("m") * F.col("user_rows")).alias("m"))
        .groupBy(*key)
        .agg(F.count("conversation_uuid").alias("weekly_conversation_count"),
             zero_fill(F.sum("m")).cast("long").alias("weekly_total_minutes"))
    )
    by_owner = joined.select(*key, "owner_id").distinct().groupBy(*key).agg(
        F.count("owner_id").alias("weekly_active_users")
    )
    return by_owner.join(by_uuid, key, "inner").select(
        *key, "weekly_active_users", "weekly_conversation_count", "weekly_total_minutes"
    )


def mart_from_tables(lifetime: DataFrame, trailing: DataFrame) -> DataFrame:
    """The mart as a join of the stored lifetime and trailing tables (one row per account)."""
    metric_cols = [c for c in trailing.columns if c not in ("billing_account_id", "account_age", "seat_quantity")]
    t = trailing.select("billing_account_id", *metric_cols)
    return lifetime.join(t, "billing_account_id", "left").select(
        *LIFETIME_COLUMNS[:-1],
        ratio("total_user_count", "seat_quantity").alias("seat_utilization_percentage"),
        "average_conversation_length_minutes",
        *metric_cols,
    )


def account_active_owner_trend(accounts: DataFrame, users: DataFrame, conversations: DataFrame,
                               as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Per active external account: owners active in the last ``days`` days against
    the ``days`` days before, and whether the account lost half or more of them.

    An owner is active in the recent window with a live conversation at most
    ``days`` midnights before ``as_of`` (future rows included, as in the
    look-back metrics), and in the previous window with one between ``days + 1``
    and ``2 * days`` midnights before. Owners are reduced to one row each
    before meeting the user links, so the join cannot skew.
    """
    age = _age("created_at", as_of)
    per_owner = (
        conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.max(age <= days).alias("recent"),
            F.max((age > days) & (age <= 2 * days)).alias("previous"),
        )
    )
    links = _links(user_account_facts(users, as_of))
    counts = per_owner.join(links, "owner_id").groupBy("billing_account_id").agg(
        F.count(F.when(F.col("recent"), 1)).alias("active_owners_recent"),
        F.count(F.when(F.col("previous"), 1)).alias("active_owners_previous"),
    )
    out = account_base(accounts, as_of).join(counts, "billing_account_id", "left")
    recent = zero_fill("active_owners_recent").cast("long")
    previous = zero_fill("active_owners_previous").cast("long")
    return out.select(
        "billing_account_id",
        recent.alias("active_owners_recent"),
        previous.alias("active_owners_previous"),
        ratio(recent, previous).alias("recent_to_previous"),
        ((previous > 0) & (recent * 2 <= previous)).alias("at_risk"),
    )
