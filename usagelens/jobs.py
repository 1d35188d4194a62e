"""Jobs over a folder of raw tables.

Each function takes ``(spark, folder)`` and optional parameters, reads the raw
Parquet inputs it needs from ``folder`` and returns the job's lazy result.
``as_of`` is the reporting date that stands for today; it defaults to the
session's current date, and one value is used throughout a run. These are the
entry points a scheduler or notebook calls; the composable DataFrame-in,
DataFrame-out functions live in ``usagelens.operators``.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import (
    account_history,
    accounts,
    activity,
    cohorts,
    concurrency,
    graph,
    invitations,
    level_shift,
    modeling,
    persona_versions,
    personas,
    pseudonyms,
    quality,
    reconciliation,
    reports,
    sessions,
    signups,
    sketches,
    staging,
    statements,
    turnover,
    usage_cube as cube,
    use_cases,
    versions,
)
from usagelens.operators.calendar import _date
from usagelens.plans import build, incremental, stores
from usagelens.sources import RawTables, publish_table, publish_view, workspace_dir

AsOf = dt.date | str | None


def _tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def staged_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw conversations staged (keys renamed, minute lengths derived)."""
    return staging.stage_conversations(_tables(spark, folder).conversation())


def staged_users(spark: SparkSession, folder: str, account_buckets: int | None = staging.ACCOUNT_BUCKETS) -> DataFrame:
    """Raw users staged with the given account bucketing (``None`` keeps the real key)."""
    return staging.stage_users(_tables(spark, folder).users(), account_buckets)


def staged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw billing accounts staged."""
    return staging.stage_billing_accounts(_tables(spark, folder).billing_accounts())


def staged_personas(spark: SparkSession, folder: str) -> DataFrame:
    """Raw personas staged."""
    return staging.stage_personas(_tables(spark, folder).persona())


def account_metrics(spark: SparkSession, folder: str, as_of: AsOf = None,
                    account_buckets: int | None = staging.ACCOUNT_BUCKETS) -> accounts.AccountMetrics:
    """Shared account building blocks for one reporting date."""
    return accounts.AccountMetrics(
        staged_accounts(spark, folder),
        staged_users(spark, folder, account_buckets),
        staged_conversations(spark, folder),
        as_of,
    )


# --- staging ---------------------------------------------------------------

def stage_users(spark: SparkSession, folder: str) -> DataFrame:
    """Staged users, published as view ``stg_users``; fails on unparseable timestamp text."""
    return publish_view(staged_users(spark, folder), "stg_users")


def stage_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged conversations with minute lengths, published as view ``stg_conversation``."""
    return publish_view(staged_conversations(spark, folder), "stg_conversation")


def stage_billing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged billing accounts, published as view ``stg_billing_accounts``."""
    return publish_view(staged_accounts(spark, folder), "stg_billing_accounts")


def stage_personas(spark: SparkSession, folder: str) -> DataFrame:
    """Staged personas, published as view ``stg_persona``."""
    return publish_view(staged_personas(spark, folder), "stg_persona")


def calendar_dimension(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """The 2020-2030 date dimension, published as view ``stg_date_spine``.

    It is generated, not read; ``folder`` is accepted so every job shares one signature.
    """
    from usagelens.operators.calendar import calendar_dimension as build_calendar

    return publish_view(build_calendar(spark), "stg_date_spine")


def _stored(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``out_dir/name`` (replaced in full), or to a fresh workspace
    folder, and return the stored table registered as view ``name``."""
    path = workspace_dir(df.sparkSession, name) if out_dir is None else f"{out_dir.rstrip('/')}/{name}"
    return publish_table(df, path, name)


# --- activity series -------------------------------------------------------

def daily_active_users(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Active, engaged users and minutes per day, gap-filled through ``as_of``."""
    return _stored(activity.daily_active_users(staged_conversations(spark, folder), as_of), out_dir, "int_daily_active_users")


def weekly_active_users(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Active, engaged users, minutes and conversations per user per observed week."""
    return _stored(activity.weekly_active_users(staged_conversations(spark, folder), as_of), out_dir, "int_weekly_active_users")


# --- account metrics -------------------------------------------------------

def account_lifetime_metrics(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """All-time users and usage per active external account (ten-bucket key)."""
    return _stored(account_metrics(spark, folder, as_of).lifetime(), out_dir, "int_billing_accounts_metrics_lifetime")


def account_trailing_metrics(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Signups and usage per active external account over 30, 60 and 90 days."""
    return _stored(account_metrics(spark, folder, as_of).trailing(), out_dir, "int_billing_accounts_metrics_L30_60_90D")


def account_metrics_mart(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Lifetime and trailing metrics side by side, with seat utilization.

    The two metric tables are stored, and the mart is published as view
    ``mart_account_metrics`` over the stored tables.
    """
    m = account_metrics(spark, folder, as_of)
    m.materialize()
    life = _stored(m.lifetime(), out_dir, "int_billing_accounts_metrics_lifetime")
    trail = _stored(m.trailing(), out_dir, "int_billing_accounts_metrics_L30_60_90D")
    return publish_view(accounts.mart_from_tables(life, trail), "mart_account_metrics")


def account_mart_real_keys(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The account mart with users attached to their real billing account id."""
    return account_metrics(spark, folder, as_of, account_buckets=None).mart()


def account_mart_history(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """The account mart, with real account keys, as it stood at the end of each month."""
    found = account_history.account_mart_history(
        staged_accounts(spark, folder), staged_users(spark, folder, None), _tables(spark, folder).conversation(), as_of)
    return _stored(found, out_dir, "account_mart_history")


def account_user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Ready, demo-booked and invited users per active external account."""
    return account_metrics(spark, folder, None).user_segments()


def trailing_signup_segments(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Demo-booked and invited signups in the last 30 days per active external account."""
    return account_metrics(spark, folder, as_of).trailing_signup_segments()


def approx_account_distinct_conversations(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """HyperLogLog estimates of distinct conversations and owners per account."""
    return account_metrics(spark, folder, as_of).approx_distinct()


def account_weekly_activity(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Weekly active users, conversations and minutes per active external account."""
    return account_metrics(spark, folder, as_of).weekly_activity(staged_conversations(spark, folder))


def account_active_owner_trend(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Owners active in the last 30 days against the 30 before, per account, with a risk flag."""
    return accounts.account_active_owner_trend(staged_accounts(spark, folder), staged_users(spark, folder),
                                               staged_conversations(spark, folder), as_of)


def account_vs_average(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Seven lifetime metrics per account beside their mean over the mart."""
    return reports.account_vs_average(account_metrics(spark, folder, as_of).mart())


def account_horizon_profile(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The trailing metrics in long form: account, metric, look-back, value."""
    return reports.account_horizon_profile(account_metrics(spark, folder, as_of).mart())


def account_seat_overage(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Accounts with more users than paid seats, and by how many."""
    return reports.seat_overage(account_metrics(spark, folder, as_of).mart())


def seat_utilization_ranking(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The ten accounts with the highest seat utilization."""
    return reports.seat_utilization_ranking(account_metrics(spark, folder, as_of).mart())


def account_activity_by_plan(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The mart rolled up per subscription type."""
    return reports.activity_by_plan(account_metrics(spark, folder, as_of).mart(), staged_accounts(spark, folder))


# --- more activity ---------------------------------------------------------

def monthly_active_users(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Active and engaged users and minutes per calendar month, gap-filled."""
    return activity.monthly_active_users(staged_conversations(spark, folder), as_of)


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per (day, owner): distinct live conversations, minutes, engagement."""
    return activity.user_daily_activity(staged_conversations(spark, folder))


def user_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per (Monday week, owner): distinct live conversations, minutes, engagement."""
    return activity.user_weekly_activity(staged_conversations(spark, folder))


def rolling_30day_active_users(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Per day: owners active that day and in the 30 days ending that day."""
    return activity.rolling_active_users(staged_conversations(spark, folder), as_of, 30)


def replica_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Live conversations, owners and minutes per (day, replica)."""
    return activity.replica_usage_daily(staged_conversations(spark, folder))


def user_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All-time live usage per known owner."""
    return activity.user_lifetime_summary(staged_conversations(spark, folder))


def top_users_by_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 owners with the most live minutes."""
    return activity.top_users_by_minutes(staged_conversations(spark, folder), 100)


def longest_daily_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Each owner's longest run of consecutive active days."""
    return activity.longest_daily_streak(staged_conversations(spark, folder))


def deleted_conversation_share_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of rows every activity metric drops (deleted or unknown flag)."""
    return activity.deleted_conversation_share_weekly(staged_conversations(spark, folder))


def weekly_top_owner_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: the busiest owner's share of live conversation minutes."""
    return activity.weekly_top_owner_share(staged_conversations(spark, folder))


def user_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per (day, owner): usage sessions split by 30 idle minutes between starts."""
    return sessions.user_daily_sessions(staged_conversations(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader arrival day: rows received, late rows and worst lateness."""
    return activity.late_arrival_profile(_tables(spark, folder).conversation())


def daily_signups(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Ready signups per creation day, total and per segment, gap-filled through ``as_of``."""
    return _stored(signups.daily_signups(staged_users(spark, folder), as_of), out_dir, "int_daily_signups")


# --- reports over the series -----------------------------------------------

def daily_engagement_rate(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The daily series with engaged / active users."""
    return reports.daily_engagement_rate(activity.daily_active_users(staged_conversations(spark, folder), as_of))


def weekly_engagement_rate(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The weekly series with engaged / active users."""
    return reports.weekly_engagement_rate(activity.weekly_active_users(staged_conversations(spark, folder), as_of))


def daily_activity_summary_stats(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Distribution summary of daily active and engaged users."""
    return reports.describe_metrics(activity.daily_active_users(staged_conversations(spark, folder), as_of),
                                    ["daily_active_users", "daily_engaged_users"])


def weekly_duration_summary(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Total and mean weekly minutes, and mean minutes per active user-week."""
    return reports.weekly_duration_summary(activity.weekly_active_users(staged_conversations(spark, folder), as_of))


def weekly_frequency_summary(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Sum and mean over weeks of conversations per user."""
    return reports.weekly_frequency_summary(activity.weekly_active_users(staged_conversations(spark, folder), as_of))


def weekly_conversation_volume(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Weekly conversation volume: conversations per user times active users."""
    return reports.weekly_conversation_volume(activity.weekly_active_users(staged_conversations(spark, folder), as_of))


def first_five_daily_rows(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The first five days of the daily series."""
    return reports.first_rows(activity.daily_active_users(staged_conversations(spark, folder), as_of), "date_key", 5)


def week_over_week_active_change(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Weekly active users against the week seven days earlier."""
    return reports.week_over_week_change(activity.weekly_active_users(staged_conversations(spark, folder), as_of))


def weekly_active_trend_fit(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Least-squares growth of weekly active users per week."""
    return reports.trend_fit(activity.weekly_active_users(staged_conversations(spark, folder), as_of))


def _live_minutes(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_conversations(spark, folder)
    return activity.live_conversations(c).filter(c.updated_at.isNotNull()).select(
        c.conversation_length_minutes.alias("minutes")
    )


def conversation_length_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distribution of live conversation lengths."""
    return reports.length_distribution(_live_minutes(spark, folder))


def approx_conversation_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of live conversation lengths."""
    return reports.approx_length_quantiles(_live_minutes(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Daily active and engaged users from HyperLogLog sketches."""
    return sketches.approx_daily_active_users(staged_conversations(spark, folder), as_of)


def approx_weekly_active_users(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Weekly active users merged from daily HyperLogLog sketches."""
    return sketches.approx_weekly_active_users(staged_conversations(spark, folder), as_of)


# --- personas --------------------------------------------------------------

def persona_metrics(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Prompt and context sizes and ages of published personas."""
    return _stored(personas.persona_metrics(staged_personas(spark, folder), as_of), out_dir, "int_persona_metrics")


def persona_layer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of each published persona's layers object."""
    return personas.persona_layer_count(staged_personas(spark, folder))


def persona_owner_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per persona owner: personas, published personas, prompt size, last update."""
    return personas.persona_owner_summary(staged_personas(spark, folder))


def persona_conversation_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Live conversations, minutes and owners per persona."""
    return personas.persona_conversation_usage(staged_personas(spark, folder), staged_conversations(spark, folder))


# --- quality ---------------------------------------------------------------

def data_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts of the declared uniqueness and not-NULL checks."""
    return quality.data_quality_tests(staged_users(spark, folder), staged_conversations(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated value of the columns declared unique."""
    return quality.unique_violations(staged_users(spark, folder), staged_conversations(spark, folder))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows breaking the declared not-NULL checks."""
    return quality.null_violations(staged_users(spark, folder), staged_conversations(spark, folder))


def conversation_key_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store passing rows in ``clean`` and failing rows with their reason in
    ``quarantine`` under ``out_dir``; returns every row's ids and reason."""
    out = out_dir or workspace_dir(spark, "conversation_key_quarantine")
    return stores.quarantine_conversations(staged_conversations(spark, folder), f"{out}/clean", f"{out}/quarantine")


def users_timestamp_validation(spark: SparkSession, folder: str) -> DataFrame:
    """User rows whose timestamp text would stop staging."""
    return quality.users_timestamp_validation(_tables(spark, folder).users())


# --- versions, cohorts, graph, models --------------------------------------

def latest_user_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the user export into the current-state users table under ``out_dir``
    (newest sequence per ID wins) and return that table."""
    store = incremental.latest_user_store(spark, out_dir or workspace_dir(spark, "current_users"))
    store.apply_batch(_tables(spark, folder).users(), "full-load")
    return store.read()


def latest_conversation_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every conversation version into the current-state table under ``out_dir``
    (newest sequence per id wins) and return that table."""
    store = incremental.latest_conversation_store(spark, out_dir or workspace_dir(spark, "current_conversations"))
    store.apply_batch(_tables(spark, folder).conversation(), "full-load")
    return store.read()


def build_all_models(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Build staging views, calendar, the six metric tables and the mart view."""
    return build.build_all_models(spark, folder, out_dir or workspace_dir(spark, "models"), as_of)


def partitioned_conversation_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store staged conversations partitioned by start date and read them back."""
    path = out_dir or workspace_dir(spark, "conversations_by_date")
    stores.write_conversations_by_date(staged_conversations(spark, folder), path)
    return stores.read_conversations_by_date(spark, path)


def user_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status pairs between consecutive versions of each user."""
    return versions.user_status_transitions(_tables(spark, folder).users())


def signup_to_first_conversation(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: signup, first live conversation and days between."""
    return cohorts.signup_to_first_conversation(staged_users(spark, folder), staged_conversations(spark, folder))


def weekly_signup_cohort_retention(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Share of each weekly signup cohort active in each later week."""
    return cohorts.weekly_signup_cohort_retention(staged_users(spark, folder), staged_conversations(spark, folder),
                                                  as_of)


def invite_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first inviter up the chain and the steps to it."""
    return graph.invite_chain_roots(_tables(spark, folder).users())


def invite_tree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's invitation network (smallest member id) and its size."""
    return graph.invite_tree_sizes(_tables(spark, folder).users())


def invited_users_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Users that each user brought in, directly or not, and their usage."""
    return invitations.invited_users_usage(_tables(spark, folder).users(), staged_conversations(spark, folder))


def user_engagement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Owners segmented by k-means on usage features."""
    return modeling.user_engagement_clusters(staged_conversations(spark, folder), staged_users(spark, folder))


def daily_active_forecast(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Daily active users forecast for the four weeks after the last active day up to ``as_of``."""
    return modeling.daily_active_forecast(activity.daily_active_users(staged_conversations(spark, folder), as_of), as_of)


# --- capacity, personas over time, turnover --------------------------------

def peak_concurrent_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the most conversations running at one moment, and when."""
    return concurrency.peak_concurrent_conversations(_tables(spark, folder).conversation())


def persona_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Personas whose prompt or context length changed between versions."""
    return persona_versions.persona_version_drift(_tables(spark, folder).persona_version())


def persona_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations, minutes and users under each version of each persona."""
    return persona_versions.persona_version_usage(_tables(spark, folder).persona_version(), staged_conversations(spark, folder))


def power_user_personas(spark: SparkSession, folder: str, min_weekly_minutes: int = 60) -> DataFrame:
    """Use of each persona by power users and by all others."""
    return personas.power_user_personas(staged_personas(spark, folder), staged_conversations(spark, folder), min_weekly_minutes)


def activity_account_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Live conversation minutes by whether, or why not, they reach an active external account."""
    return reconciliation.activity_account_reconciliation(
        staged_conversations(spark, folder), _tables(spark, folder).users(), staged_accounts(spark, folder))


def weekly_user_turnover(spark: SparkSession, folder: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """New, continuing, returning and lost users per week, estimated from the daily user sketches stored in ``out_dir``."""
    sketches = _stored(turnover.daily_user_sketches(staged_conversations(spark, folder)), out_dir, "daily_user_sketches")
    return turnover.weekly_user_turnover(sketches, as_of)


def user_inactivity_risk(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Risk of each recently active owner of going quiet in the 30 days after ``as_of``."""
    day = spark.range(1).select(_date(as_of)).first()[0]
    return modeling.user_inactivity_risk(staged_conversations(spark, folder), day)


# --- drill-down, changes of level, use cases -------------------------------

def usage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Usage by month, plan, signup channel and persona mode, with all subtotals."""
    t = _tables(spark, folder)
    return cube.usage_cube(staged_conversations(spark, folder), t.users(), staged_accounts(spark, folder), t.persona())


def account_usage_shift(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """When each account's weekly active users changed level most clearly."""
    return level_shift.account_usage_shift(level_shift.weekly_users_by_account(
        staged_conversations(spark, folder), _tables(spark, folder).users(), staged_accounts(spark, folder), as_of))


def conversation_use_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per billing account and use case, learned from prompts and context overrides."""
    t = _tables(spark, folder)
    return use_cases.conversation_use_cases(staged_conversations(spark, folder), t.persona(), t.users(), staged_accounts(spark, folder))


# --- statements, exports ---------------------------------------------------

def account_usage_statements(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Monthly statements per billing account, with late conversations as corrections."""
    t = _tables(spark, folder)
    found = statements.account_usage_statements(t.conversation(), t.users(), staged_accounts(spark, folder))
    return _stored(found, out_dir, "account_usage_statements")


def pseudonymized_export(spark: SparkSession, folder: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write ``conversations``, ``users`` and ``personas`` without personal data below ``out_dir``; returns the first.

    Without a ``secret`` a random one is used and forgotten, so that no other export matches this one.
    """
    secret, place, t = secret or secrets.token_hex(32), out_dir or workspace_dir(spark, "export"), _tables(spark, folder)
    publish_table(pseudonyms.pseudonymized_users(t.users(), secret), f"{place}/users")
    publish_table(pseudonyms.pseudonymized_personas(t.persona(), secret), f"{place}/personas")
    return publish_table(pseudonyms.pseudonymized_conversations(t.conversation(), secret), f"{place}/conversations")
