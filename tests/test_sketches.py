"""Sketch-based estimates stay within their stated error of the exact answers."""

import datetime as dt

from usagelens import jobs

AS_OF = dt.date(2025, 6, 30)


def test_approx_daily_and_weekly_users(spark, odd_dir):
    exact = {r["date_key"]: r for r in jobs.daily_active_users(spark, odd_dir, AS_OF).collect()}
    approx = {r["date_key"]: r for r in jobs.approx_daily_active_users(spark, odd_dir, AS_OF).collect()}
    assert set(exact) == set(approx)
    for d, e in exact.items():
        a = approx[d]
        for ex, ap in ((e["daily_active_users"], a["approx_daily_active_users"]),
                       (e["daily_engaged_users"], a["approx_daily_engaged_users"])):
            assert (ap == 0) if ex == 0 else abs(ap - ex) <= 0.05 * ex
    wexact = {r["week_start_date"]: r["weekly_active_users"] for r in jobs.weekly_active_users(spark, odd_dir, AS_OF).collect()}
    wapprox = {r["week_start_date"]: r["approx_weekly_active_users"]
               for r in jobs.approx_weekly_active_users(spark, odd_dir, AS_OF).collect()}
    assert set(wexact) == set(wapprox)
    for w, ex in wexact.items():
        assert (wapprox[w] == 0) if ex == 0 else abs(wapprox[w] - ex) <= 0.05 * ex


def test_approx_account_counts(spark, odd_dir):
    exact = {r["billing_account_id"]: r["total_conversation_count"]
             for r in jobs.account_lifetime_metrics(spark, odd_dir, AS_OF).collect()}
    approx = {r["billing_account_id"]: r["approx_conversation_count"]
              for r in jobs.approx_account_distinct_conversations(spark, odd_dir, AS_OF).collect()}
    assert set(exact) == set(approx)
    for k, ex in exact.items():
        assert (approx[k] == 0) if ex == 0 else abs(approx[k] - ex) <= 0.02 * ex


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    c = jobs.staged_conversations(spark, odd_dir)
    values = sorted(r[0] for r in c.filter("is_deleted = false AND updated_at IS NOT NULL")
                    .select("conversation_length_minutes").collect())
    n = len(values)
    got = jobs.approx_conversation_length_quantiles(spark, odd_dir).first()
    assert got["row_count"] == n
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
        v = got[col]
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n
