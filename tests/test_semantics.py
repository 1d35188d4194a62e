"""Hand-worked cases for the rules that a plausible-looking version gets wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import account_rows, conversation_rows, user_rows
from usagelens.functions import bucket_key, minutes_between, parse_us_timestamp, weekend_flags
from usagelens.operators.joins import hot_keys
from usagelens.operators import accounts, activity, reports, signups, staging

AS_OF = dt.date(2024, 3, 19)
D = dt.date


@pytest.fixture(scope="module")
def worked(spark):
    """The three-account, three-user, six-conversation example (made-up rows)."""
    acc = account_rows(spark, [
        (1, 2, False, "active", "2024-01-01 00:00:00"),
        (2, 0, False, "active", "2024-01-01 00:00:00"),
        (3, 5, True, "active", "2024-01-01 00:00:00"),
    ])
    users = user_rows(spark, [
        (1, "ready", "02/18/2024 10:00:00", 11, True, None),
        (2, "ready", "2/17/2024 9:00:00", 21, False, 3),
        (3, "pending", "02/15/2024 08:00:00", 1, False, None),
    ])
    conv = conversation_rows(spark, [
        (1, "a", 1, "2024-02-18 10:00:59", "2024-02-18 10:01:01", False),
        (2, "b", 2, "2024-02-18 10:00:00", "2024-02-18 10:00:59", False),
        (3, "c", 2, "2024-02-17 23:58:00", "2024-02-18 00:03:00", False),
        (4, "d", 1, "2024-02-27 12:00:00", "2024-02-27 12:10:00", True),
        (5, "e", 99, "2024-03-18 09:00:00", "2024-03-18 09:04:00", False),
        (6, "f", 1, "2024-03-20 09:00:00", "2024-03-20 09:03:00", False),
    ])
    return (staging.stage_billing_accounts(acc), staging.stage_users(users), staging.stage_conversations(conv))


def rows_by(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_daily_series(worked):
    _, _, conv = worked
    out = rows_by(activity.daily_active_users(conv, AS_OF), "date_key")
    assert len(out) == 32 and min(out) == D(2024, 2, 17) and max(out) == AS_OF
    assert out[D(2024, 2, 17)][1:] == (1, 1, 5, 5.0)
    assert out[D(2024, 2, 18)][1:] == (2, 1, 1, 0.5)
    assert out[D(2024, 3, 18)][1:] == (1, 1, 4, 4.0)
    assert out[D(2024, 2, 27)][1:] == (0, 0, 0, 0.0)


def test_weekly_series(worked):
    _, _, conv = worked
    out = rows_by(activity.weekly_active_users(conv, AS_OF), "week_start_date")
    assert sorted(out) == [D(2024, 2, 12), D(2024, 2, 26), D(2024, 3, 18)]
    assert out[D(2024, 2, 12)][1:] == (2, 2, 6, 3.0, 1.5)
    assert out[D(2024, 2, 26)][1:] == (0, 0, 0, 0.0, 0.0)
    assert out[D(2024, 3, 18)][1:] == (2, 2, 7, 3.5, 1.0)


def test_signup_series(worked):
    _, users, _ = worked
    out = rows_by(signups.daily_signups(users, AS_OF), "date_key")
    assert len(out) == 34 and min(out) == D(2024, 2, 15)
    assert out[D(2024, 2, 17)][1:] == (1, 0, 0, 0, 1)
    assert out[D(2024, 2, 18)][1:] == (1, 1, 0, 0, 0)
    assert out[D(2024, 2, 15)][1:] == (0, 0, 0, 0, 0)


def test_account_models(worked):
    acc, users, conv = worked
    m = accounts.AccountMetrics(acc, users, conv, AS_OF)
    life = rows_by(m.lifetime(), "billing_account_id")
    assert set(life) == {1, 2}
    assert life[1] == (1, 78, 2, 3, 4, 9, 3, 9, 3.0)
    assert life[2] == (2, 78, 0, 0, 0, 0, 0, 0, 0.0)
    trail = rows_by(m.trailing(), "billing_account_id")[1]
    assert trail[3:6] == (1, 3, 3)
    assert trail[6:11] == (3, 4, 2, 4, 2.0)
    assert trail[11:16] == (4, 9, 3, 9, 4.5)
    assert trail[16:21] == (4, 9, 3, 9, 4.5)
    mart = rows_by(m.mart().select("billing_account_id", "seat_utilization_percentage"), "billing_account_id")
    assert mart[1][1] == 1.5 and mart[2][1] is None


def test_salted_attribution_matches_plain(worked):
    acc, users, conv = worked
    plain = accounts.AccountMetrics(acc, users, conv, AS_OF).mart().collect()
    salted = accounts.AccountMetrics(acc, users, conv, AS_OF, hot_key_min_rows=1).mart().collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))


def test_weekly_summaries(worked):
    _, _, conv = worked
    weekly = activity.weekly_active_users(conv, AS_OF)
    d = reports.weekly_duration_summary(weekly).first()
    assert d["total_minutes"] == 13
    assert d["mean_minutes_per_week"] == pytest.approx(13 / 3)
    assert d["mean_minutes_per_user_week"] == pytest.approx(3.25)
    f = reports.weekly_frequency_summary(weekly).first()
    assert f["sum_conversations_per_user"] == pytest.approx(2.5)
    assert f["mean_conversations_per_user"] == pytest.approx(2.5 / 3)


def test_empty_inputs_give_empty_series(spark):
    conv = staging.stage_conversations(conversation_rows(spark, [
        (1, "x", 1, "2024-02-18 10:00:00", "2024-02-18 10:05:00", True),
    ]))
    assert activity.daily_active_users(conv, AS_OF).count() == 0
    assert activity.weekly_active_users(conv, AS_OF).count() == 0
    live = staging.stage_conversations(conversation_rows(spark, [
        (1, "x", 1, "2024-05-18 10:00:00", "2024-05-18 10:05:00", False),
    ]))
    assert activity.daily_active_users(live, AS_OF).count() == 0
    assert activity.weekly_active_users(live, AS_OF).count() == 0


def test_repeats_null_uuids_and_null_owner_days(spark):
    conv = staging.stage_conversations(conversation_rows(spark, [
        (1, "x", 1, "2024-03-01 10:00:00", "2024-03-01 10:05:00", False),
        (1, "x", 1, "2024-03-01 10:00:00", "2024-03-01 10:05:00", False),
        (2, None, 1, "2024-03-01 11:00:00", "2024-03-01 11:02:00", False),
        (3, None, 1, "2024-03-01 12:00:00", "2024-03-01 12:02:00", False),
        (4, "y", None, "2024-03-02 12:00:00", "2024-03-02 12:07:00", False),
    ]))
    daily = rows_by(activity.daily_active_users(conv, D(2024, 3, 2)), "date_key")
    assert daily[D(2024, 3, 1)][1:] == (1, 1, 14, 14.0)
    assert daily[D(2024, 3, 2)][1:] == (0, 0, 7, 0.0)
    weekly = activity.weekly_active_users(conv, D(2024, 3, 2)).first()
    # owner 1 has one distinct uuid; the NULL-owner group adds one more
    assert weekly["weekly_conversation_count_per_user"] == 2.0


def test_minute_boundaries_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 2, 30, 10)),
             (dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1)),
             (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 0, 59)),
             (dt.datetime(2024, 1, 1, 10, 5, 0), dt.datetime(2024, 1, 1, 10, 0, 0))],
            "s timestamp_ntz, e timestamp_ntz",
        )
        got = [r[0] for r in df.select(minutes_between("s", "e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [31, 1, 0, -5]


def test_weekday_numbers_and_flags(spark):
    df = spark.createDataFrame([(D(2024, 3, 16),), (D(2024, 3, 17),), (D(2024, 3, 18),)], "d date")
    flags = weekend_flags("d")
    legacy = weekend_flags("d", legacy_flags=True)
    got = df.select((F.dayofweek("d") - 1).alias("n"), flags["is_weekend"], flags["is_weekday"],
                    legacy["is_weekend"].alias("lw"), legacy["is_weekday"].alias("ld")).collect()
    assert [tuple(r) for r in got] == [(6, True, False, False, True), (0, True, False, False, False),
                                       (1, False, True, True, False)]


def test_bucket_key_keeps_sign_and_us_text_parses_unpadded(spark):
    df = spark.createDataFrame([(-13, "3/4/2024 5:06:07"), (27, "03/04/2024 17:06:07"), (None, None)],
                               "k bigint, t string")
    got = df.select(bucket_key("k"), parse_us_timestamp("t")).collect()
    assert [tuple(r) for r in got] == [(-3, dt.datetime(2024, 3, 4, 5, 6, 7)),
                                       (7, dt.datetime(2024, 3, 4, 17, 6, 7)), (None, None)]


# deliberately malformed timestamp text, made up for the test
@pytest.mark.parametrize("bad", ["02/30/2024 10:00:00", "13/01/2024 10:00:00", " 3/4/2024 5:06:07", "2024-03-04 05:06:07"])
def test_unparseable_user_text_fails_staging(spark, bad):
    users = staging.stage_users(user_rows(spark, [(1, "ready", bad, 1, False, None)]))
    with pytest.raises(Exception, match="unparseable"):
        users.select("created_at").collect()


def test_rolling_series_starts_at_first_live_row_even_without_owner(spark):
    conv = staging.stage_conversations(conversation_rows(spark, [
        (1, "x", None, "2024-03-01 10:00:00", "2024-03-01 10:05:00", False),
        (2, "y", 7, "2024-03-03 10:00:00", "2024-03-03 10:05:00", False),
        (3, "z", 8, "2024-04-10 10:00:00", "2024-04-10 10:05:00", False),
    ]))
    out = rows_by(activity.rolling_active_users(conv, D(2024, 4, 10), 30), "date_key")
    assert min(out) == D(2024, 3, 1) and len(out) == 41
    assert out[D(2024, 3, 1)][1:] == (0, 0)
    assert out[D(2024, 4, 1)][1:] == (0, 1)
    assert out[D(2024, 4, 2)][1:] == (0, 0)
    assert out[D(2024, 4, 10)][1:] == (1, 1)


def test_sessions_stitch_across_hours_and_midnight(spark):
    from usagelens.operators import sessions

    conv = staging.stage_conversations(conversation_rows(spark, [
        (1, "a", 5, "2024-03-01 10:50:00", "2024-03-01 10:55:00", False),
        (2, "b", 5, "2024-03-01 11:10:00", "2024-03-01 11:20:00", False),
        (3, "c", 5, "2024-03-01 11:45:00", "2024-03-01 11:46:00", False),
        (4, "d", 5, "2024-03-01 23:50:00", "2024-03-02 00:01:00", False),
        (5, "e", 5, "2024-03-02 00:10:00", "2024-03-02 00:12:00", False),
        (6, "f", 5, "2024-03-02 09:00:00", None, False),
        (6, "f", 5, "2024-03-02 09:00:00", "2024-03-02 09:04:00", False),
        (7, "g", 6, "2024-03-01 11:00:00", "2024-03-01 11:01:00", False),
    ]))
    ids = {r["conversation_id"]: r["session_id"] for r in sessions.conversation_sessions(conv, 30, 3600).collect()
           if r["owner_id"] == 5}
    # 10:50 and 11:10 share a session; 11:45 is 35 minutes after 11:10; the
    # 23:50 session runs past midnight into 00:10
    assert ids == {1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 4}
    daily = {(r["activity_date"], r["owner_id"]): tuple(r)[2:] for r in sessions.user_daily_sessions(conv).collect()}
    assert daily[(D(2024, 3, 1), 5)] == (3, 5, 2, 30 + 1 + 22)
    assert daily[(D(2024, 3, 2), 5)] == (1, 2, 2, 4)
    assert daily[(D(2024, 3, 1), 6)] == (1, 1, 1, 1)


@pytest.mark.parametrize("text", ["3/4/2024 5:6:60", "3/4/2024 5:6:7\n"])
def test_timestamp_text_with_a_61st_second_or_a_line_break_is_rejected(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_us_timestamp("t", strict=False).alias("t"))
    assert row.first()["t"] is None


def test_more_than_64_hot_keys_are_all_split(spark):
    rows = spark.range(300).selectExpr("id % 100 AS k", "id")
    assert hot_keys(rows, "k", min_rows=3).count() == 100
