"""Learned jobs on made-up inputs with a known answer."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import conversation_rows, user_rows
from usagelens import jobs
from usagelens.operators import modeling, staging
from usagelens.operators.personas import layers_key_count


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    # made-up daily series: 100 + 0.5 per day, plus 10 on Saturdays and Sundays
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(120):
        d = start + dt.timedelta(days=i)
        rows.append((d, 100.0 + i / 2 + (10 if d.weekday() >= 5 else 0)))
    daily = spark.createDataFrame(rows, "date_key date, daily_active_users double")
    as_of = start + dt.timedelta(days=119)
    out = modeling.daily_active_forecast(daily, as_of, horizon_days=14, history_days=120)
    ahead = out.filter("is_forecast").orderBy("date_key").collect()
    assert len(ahead) == 14 and ahead[0]["date_key"] == as_of + dt.timedelta(days=1)
    fitted = out.filter(~F.col("is_forecast")).collect()
    err = sum(abs(r["daily_active_users"] - r["predicted_daily_active_users"]) for r in fitted) / len(fitted)
    assert err < 1.0
    for r in ahead:
        i = (r["date_key"] - start).days
        expect = 100 + i / 2 + (10 if r["date_key"].weekday() >= 5 else 0)
        assert abs(r["predicted_daily_active_users"] - expect) < 2.0


def test_clusters_separate_heavy_and_light_owners(spark):
    # made-up owners: ten heavy users with long daily calls, ten with one short call
    rows, cid = [], 0
    for owner in range(1, 11):
        for day in range(20):
            cid += 1
            s = dt.datetime(2024, 1, 1, 10) + dt.timedelta(days=day)
            rows.append((cid, f"c{cid}", owner, str(s), str(s + dt.timedelta(minutes=45)), False))
    for owner in range(11, 21):
        cid += 1
        rows.append((cid, f"c{cid}", owner, "2024-01-05 10:00:00", "2024-01-05 10:00:30", False))
    conv = staging.stage_conversations(conversation_rows(spark, rows))
    users = staging.stage_users(user_rows(spark, [(o, "ready", "12/01/2023 00:00:00", 1, False, None)
                                                  for o in range(1, 21)]))
    out = {r["owner_id"]: r["segment"] for r in modeling.user_engagement_clusters(conv, users, k=2).collect()}
    assert len(out) == 20
    assert {out[o] for o in range(1, 11)} == {1} and {out[o] for o in range(11, 21)} == {0}


def test_layer_count_needs_one_valid_object(spark):
    """Made-up layer texts, most of them deliberately invalid."""
    texts = {"'{\"a\":1,\"b\":{\"c\":[2]}}'": 2, "{}": 0, '{"a":1} x': None, '{"a":1}}': None, "{'a':1}": None, "[1]": None, '{"a"': None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "layers string")
    assert {r[0]: r[1] for r in rows.select("layers", layers_key_count(rows["layers"])).collect()} == texts


def test_model_jobs_store_their_tables(spark, sf_small):
    found = jobs.persona_metrics(spark, sf_small, "2025-06-30")
    assert sorted(map(str, spark.table("int_persona_metrics").collect())) == sorted(map(str, found.collect()))
    ahead = jobs.daily_active_forecast(spark, sf_small, "2027-01-01").filter("is_forecast")
    assert ahead.count() == 28 and ahead.filter("predicted_daily_active_users > 0").count() == 28
