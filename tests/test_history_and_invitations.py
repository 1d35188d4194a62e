"""The mart's history against the mart over each snapshot's rows, and invitations against a walk up every chain."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import conversation_rows, user_rows
from tests.helpers import assert_frames_equal
from usagelens import jobs
from usagelens.operators import accounts, invitations, staging
from usagelens.sources import RawTables

AS_OF = dt.date(2025, 7, 15)


def _as_it_stood(spark, folder, day):
    """The mart built from only those rows that a snapshot may see."""
    t = RawTables(spark, folder)
    seen = staging.stage_conversations(t.conversation().filter(F.to_date("_sdc_received_at") <= F.lit(day)))
    users = staging.stage_users(t.users(), None).filter(F.to_date("created_at") <= F.lit(day))
    known = staging.stage_billing_accounts(t.billing_accounts()).filter(F.to_date("created_at") <= F.lit(day))
    return accounts.AccountMetrics(known, users, seen, day).mart().toPandas()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_snapshot_is_the_mart_of_its_day(spark, sf_small, name):
    folder = sf_small.replace("sf0.001", name)
    history = jobs.account_mart_history(spark, folder, AS_OF).toPandas()
    days = sorted(set(history.snapshot_date))
    assert days[-1] == dt.date(2025, 6, 30) and all((d + dt.timedelta(days=1)).day == 1 for d in days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        found = history[history.snapshot_date == day].drop(columns="snapshot_date")
        assert_frames_equal(found, _as_it_stood(spark, folder, day), ["billing_account_id"])


def _walked(users, conversations):
    newest = {}
    for r in users:
        if r["ID"] not in newest or int(r["_SDC_SEQUENCE"]) > int(newest[r["ID"]]["_SDC_SEQUENCE"]):
            newest[r["ID"]] = r
    inviter = {i: r["INVITED_BY"] for i, r in newest.items() if r["INVITED_BY"] in newest and r["INVITED_BY"] != i}
    minutes = collections.defaultdict(int)
    for r in conversations:
        if r["is_deleted"] is False:
            minutes[r["owner_id"]] += r["conversation_length_minutes"] or 0
    brought = collections.defaultdict(set)
    for user in inviter:
        above = inviter[user]
        while above is not None and above != user and user not in brought[above]:
            brought[above].add(user)
            above = inviter.get(above)
    direct = collections.Counter(inviter.values())
    return {i: (direct[i], len(b), sum(u in minutes for u in b), sum(minutes[u] for u in b if u in minutes)) for i, b in brought.items() if b}


def _compared(users, conversations, **settings):
    staged = staging.stage_conversations(conversations)
    found = {r[0]: tuple(r[1:]) for r in invitations.invited_users_usage(users, staged, **settings).collect()}
    assert found == _walked([r.asDict() for r in users.collect()], [r.asDict() for r in staged.collect()])
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_invited_users_usage(spark, sf_small, name):
    t = RawTables(spark, sf_small.replace("sf0.001", name))
    assert _compared(t.users(), t.conversation())


def test_invitations_in_chains_and_circles(spark):
    # made-up users: a chain 1 to 20, a circle of 30 to 34 with a chain 40 to 42 below 31, a circle of two, a self-invitation
    # and an unknown inviter
    pairs = [(1, None), *((i, i - 1) for i in range(2, 21)), *((i, i + 1) for i in range(30, 34)), (34, 30),
             (40, 31), (41, 40), (42, 41), (50, 51), (51, 50), (60, 60), (61, 999)]
    users = user_rows(spark, [(i, "ready", "01/01/2024 00:00:00", 1, False, by) for i, by in pairs])
    start, end = "2024-02-01T10:00:00", "2024-02-01T10:05:00"
    talks = conversation_rows(spark, [(n, f"c{n}", owner, start, end if n % 3 else None, n % 5 == 0) for n, (owner, _) in enumerate(pairs * 2)])
    found = _compared(users, talks, hot_key_min_rows=2)
    assert found[1][:2] == (1, 19) and found[33][:2] == (1, 7) and found[50][:2] == (1, 1) and 60 not in found


def test_no_users(spark):
    assert not _compared(user_rows(spark, []), conversation_rows(spark, []))
