"""Properties every result keeps, whatever the data or the session settings."""

import datetime as dt

from tests.helpers import assert_frames_equal, spark_pdf
from usagelens import jobs

AS_OF = dt.date(2025, 6, 30)


def test_results_do_not_depend_on_zone_or_partitioning(spark, odd_dir):
    base = {n: spark_pdf(getattr(jobs, n)(spark, odd_dir, AS_OF))
            for n in ("daily_active_users", "weekly_active_users", "account_metrics_mart", "daily_signups")}
    keys = {"daily_active_users": ["date_key"], "weekly_active_users": ["week_start_date"],
            "account_metrics_mart": ["billing_account_id"], "daily_signups": ["date_key"]}
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for n, want in base.items():
            assert_frames_equal(spark_pdf(getattr(jobs, n)(spark, odd_dir, AS_OF)), want, keys[n])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_series_have_no_gaps_and_engaged_within_active(spark, odd_dir):
    daily = jobs.daily_active_users(spark, odd_dir, AS_OF).orderBy("date_key").collect()
    dates = [r["date_key"] for r in daily]
    assert dates == [dates[0] + dt.timedelta(days=i) for i in range(len(dates))]
    assert all(r["daily_engaged_users"] <= r["daily_active_users"] for r in daily)
    weekly = jobs.weekly_active_users(spark, odd_dir, AS_OF).collect()
    assert all(r["week_start_date"].weekday() == 0 for r in weekly)
    assert all(r["weekly_engaged_users"] <= r["weekly_active_users"] for r in weekly)


def test_lookback_counts_are_nested(spark, odd_dir):
    for as_of in (AS_OF, dt.date(2024, 9, 15)):
        for r in jobs.account_metrics_mart(spark, odd_dir, as_of).collect():
            for m in ("user_signups", "conversation_count", "engaged_conversation_count"):
                assert r[f"{m}_30d"] <= r[f"{m}_60d"] <= r[f"{m}_90d"]
            assert r["conversation_count_90d"] <= r["total_conversation_count"]
            assert r["engaged_conversation_count"] <= r["total_conversation_count"]
            assert r["user_signups_90d"] <= r["total_user_count"]


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    names = {"daily_active_users": ["date_key"], "account_metrics_mart": ["billing_account_id"],
             "stage_users": None, "weekly_active_trend_fit": None, "account_activity_by_plan": ["subscription_type"]}
    base = {}
    for n in names:
        fn = getattr(jobs, n)
        base[n] = spark_pdf(fn(spark, odd_dir, AS_OF) if n != "stage_users" else fn(spark, odd_dir))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if ansi == "true" else "true")
        for n, key in names.items():
            fn = getattr(jobs, n)
            got = spark_pdf(fn(spark, odd_dir, AS_OF) if n != "stage_users" else fn(spark, odd_dir))
            assert_frames_equal(got, base[n], key)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
