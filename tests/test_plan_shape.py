"""Physical plans keep the shapes the jobs are designed around."""

import contextlib
import datetime as dt
import io

import pytest

from usagelens import jobs
from usagelens.operators import activity

AS_OF = dt.date(2025, 6, 30)


def plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", ["daily_active_users", "weekly_active_users", "account_metrics_mart",
                                  "daily_signups", "data_quality_tests", "user_lifetime_summary",
                                  "rolling_30day_active_users", "persona_conversation_usage"])
def test_no_python_and_no_nested_loops(spark, sf_small, name):
    fn = getattr(jobs, name)
    try:
        df = fn(spark, sf_small, AS_OF)
    except TypeError:
        df = fn(spark, sf_small)
    text = plan(df)
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, bad


def test_live_filter_and_pruning_reach_the_scan(spark, sf_small):
    text = plan(activity.daily_active_users(jobs.staged_conversations(spark, sf_small), AS_OF), "formatted")
    scans = [block for block in text.split("\n\n") if block.lstrip().startswith("(") and "Scan parquet" in block
             and "conversation.parquet" in block]
    assert scans
    for block in scans:
        pushed = next(line for line in block.splitlines() if line.startswith("PushedFilters"))
        # "is_deleted exactly false" reaches Parquet as a pushed predicate
        assert "IsNotNull(is_deleted)" in pushed and "Not(EqualTo(is_deleted,true))" in pushed
        read = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "context_override" not in read and "webhook_url" not in read


def test_account_models_avoid_per_distinct_expansion(spark, sf_small):
    for name in ("account_lifetime_metrics", "account_trailing_metrics", "account_metrics_mart", "daily_signups",
                 "user_lifetime_summary"):
        assert "Expand" not in plan(getattr(jobs, name)(spark, sf_small)), name
