"""Stored layouts, incremental merges and stream restarts give the batch answers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from tests.helpers import assert_frames_equal, spark_pdf
from usagelens import jobs
from usagelens.plans import seeds, stores
from usagelens.sources import RawTables, csv_load_typed

AS_OF = dt.date(2025, 6, 30)


def fresh_dir():
    return tempfile.mkdtemp(prefix="usagelens-test-")


def arrival_batches(conv, n=4):
    d = F.to_date("_sdc_received_at")
    lo, hi = conv.agg(F.min(d), F.max(d)).first()
    idx = F.floor(F.datediff(d, F.lit(lo)) * n / ((hi - lo).days + 1))
    return [conv.filter(idx == i) for i in range(n)]


def test_partitioned_store_rewrites_only_rebuilt_dates(spark, sf_small):
    path = f"{fresh_dir()}/by_date"
    conv = jobs.staged_conversations(spark, sf_small)
    stores.write_conversations_by_date(conv, path)
    back = stores.read_conversations_by_date(spark, path)
    assert_frames_equal(spark_pdf(back.drop("conversation_date")), spark_pdf(conv), None)
    assert back.filter(F.col("conversation_date") != F.to_date("created_at")).count() == 0
    day = back.select("conversation_date").first()[0]
    before = back.filter(F.col("conversation_date") != F.lit(day)).count()
    one_day = conv.filter(F.to_date("created_at") == F.lit(day)).limit(1)
    stores.write_conversations_by_date(one_day, path)
    again = stores.read_conversations_by_date(spark, path)
    assert again.filter(F.col("conversation_date") == F.lit(day)).count() == 1
    assert again.filter(F.col("conversation_date") != F.lit(day)).count() == before


def test_csv_tells_empty_text_from_a_missing_value(spark):
    path = os.path.join(fresh_dir(), "empty.csv")
    rows = [(1, "", None), (2, None, 5), (3, " ", None), (4, '""', 7)]
    spark.createDataFrame(rows, "id long, note string, n long").write.option("header", "true").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    found = csv_load_typed(spark, path)
    assert sorted(tuple(r) for r in found.collect()) == rows and found.dtypes == [("id", "bigint"), ("note", "string"), ("n", "bigint")]


def test_csv_seed_round_trip_keeps_text_and_types(spark):
    path = os.path.join(fresh_dir(), "seed.csv")
    # made-up seed rows: a leading-zero phone, quoted commas and quotes, a line
    # break, blanks at both ends, an always-empty column and a long counter
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,name,mobile,note,when_at,empty_day,counter,flag\n')
        f.write('1,"Doe, Jane",0012345678,"said ""hi""\nthen left",2024-01-02 03:04:05.123456,,1719000000000011892,true\n')
        f.write('2,  padded  ,,"  ",2024-01-02 03:04:05,,1719000000000011893,false\n')
    df = csv_load_typed(spark, path, {"mobile": "string", "empty_day": "date", "counter": "string"})
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "mobile": "string", "note": "string",
                               "when_at": "timestamp_ntz", "empty_day": "date", "counter": "string",
                               "flag": "boolean"}
    rows = df.orderBy("id").collect()
    assert rows[0]["name"] == "Doe, Jane" and rows[0]["mobile"] == "0012345678"
    assert rows[0]["note"] == 'said "hi"\nthen left'
    assert rows[0]["when_at"] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert rows[0]["counter"] == "1719000000000011892"
    assert rows[1]["name"] == "  padded  " and rows[1]["mobile"] is None and rows[1]["empty_day"] is None


def test_persona_seed_round_trip(spark, odd_dir):
    raw = RawTables(spark, odd_dir).persona()
    root = fresh_dir()
    (raw.coalesce(1).write.option("header", "true").option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(f"{root}/csv"))
    back = seeds.seed_load_personas(spark, f"{root}/csv", f"{root}/table")
    assert back.dtypes == raw.dtypes
    assert_frames_equal(spark_pdf(back), spark_pdf(raw), ["id"])


def test_build_all_models_counts_match_single_queries(spark, sf_small):
    out = fresh_dir()
    counts = {r["model"]: (r["materialization"], r["row_count"])
              for r in jobs.build_all_models(spark, sf_small, AS_OF, out).collect()}
    assert counts["stg_date_spine"] == ("view", 4018)
    assert counts["int_daily_active_users"] == ("table", jobs.daily_active_users(spark, sf_small, AS_OF).count())
    assert counts["int_daily_signups"] == ("table", jobs.daily_signups(spark, sf_small, AS_OF).count())
    assert counts["mart_account_metrics"] == ("view", jobs.account_metrics_mart(spark, sf_small, AS_OF).count())
    mart = spark.table("mart_account_metrics")
    assert_frames_equal(spark_pdf(mart), spark_pdf(jobs.account_metrics_mart(spark, sf_small, AS_OF)),
                        ["billing_account_id"])
    again = {r["model"]: r["row_count"] for r in jobs.build_all_models(spark, sf_small, AS_OF, out).collect()}
    assert again == {k: v[1] for k, v in counts.items()}


def test_stored_mart_equals_lazy_mart(spark, sf_small):
    out = fresh_dir()
    stored = jobs.account_metrics_mart(spark, sf_small, AS_OF, out)
    assert os.path.isdir(f"{out}/int_billing_accounts_metrics_lifetime")
    assert_frames_equal(spark_pdf(stored), spark_pdf(jobs.account_metrics_mart(spark, sf_small, AS_OF)),
                        ["billing_account_id"])
