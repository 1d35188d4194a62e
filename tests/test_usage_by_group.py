"""The usage cube, changes of level and use cases against plain Python."""

import collections
import datetime as dt
from fractions import Fraction
from itertools import product

import pytest
from tests.test_brute_force import AS_OF, live, minutes, newest, tables, week
from usagelens import jobs
from usagelens.operators import level_shift, usage_cube

__all__ = ["tables"]


def test_usage_cube(spark, tables):
    folder, t = tables
    users, plans = newest(t["users"], "ID", "_SDC_SEQUENCE"), {a["id"]: a["subscription_type"] for a in t["billing_accounts"]}
    modes = {p["uuid"]: p["pipeline_mode"] for p in sorted(t["persona"], key=lambda p: -p["id"])}
    names = list(usage_cube.DIMENSIONS)
    expected = collections.defaultdict(lambda: (set(), set(), []))
    for r in live(t["conversation"]):
        user = users.get(r["owner_id"], {})
        values = (r["created_at"].date().replace(day=1), plans.get(user.get("BILLING_ACCOUNT_ID")), user.get("SIGNUP_TYPE"), modes.get(r["persona_uuid"]))
        for kept in product((True, False), repeat=4):
            uuids, owners, length = expected[",".join(n for n, k in zip(names, kept) if k), *[v if k else None for v, k in zip(values, kept)]]
            uuids.add(r["uuid"])
            owners.add(r["owner_id"])
            length.append(minutes(r) or 0)
    found = jobs.usage_cube(spark, folder).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == {k: (len(u - {None}), len(o - {None}), sum(m)) for k, (u, o, m) in expected.items()}


def best_cut(series):
    def spread(part):
        return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

    if len(series) < 8 or not spread(series):
        return None
    left, k = min((spread(series[:k]) + spread(series[k:]), k) for k in range(4, len(series) - 3))
    return k, sum(series[:k]) / k, sum(series[k:]) / (len(series) - k), float(1 - left / spread(series))


def test_account_usage_shift(spark, tables):
    folder, t = tables
    users = newest(t["users"], "ID", "_SDC_SEQUENCE")
    accounts = {a["id"] for a in t["billing_accounts"] if a["is_internal"] is False and a["status"] == "active"}
    active = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in live(t["conversation"]):
        account = users.get(r["owner_id"], {}).get("BILLING_ACCOUNT_ID")
        if account in accounts:
            active[account][week(r["created_at"])].add(r["owner_id"])
    last, expected = AS_OF - dt.timedelta(days=AS_OF.weekday() + 7), {}
    for account, weeks in active.items():
        first = min(weeks)
        cut = best_cut([len(weeks.get(first + dt.timedelta(weeks=i), ())) for i in range((last - first).days // 7 + 1)])
        if cut:
            expected[account] = (first + dt.timedelta(weeks=cut[0]), *cut[1:])
    found = {r[0]: tuple(r)[1:] for r in jobs.account_usage_shift(spark, folder, AS_OF).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[a][0] == e[0] and found[a][1:] == pytest.approx(e[1:]) for a, e in expected.items())


def test_tied_cuts_go_to_the_earliest(spark):
    series = {1: [0, 0, 0, 0, 5, 5, 0, 0, 0, 0], 2: [3] * 9, 3: [1, 2, 3, 4, 5, 6, 7], 4: [1] * 4 + [7] * 4}
    rows = [(a, dt.date(2024, 1, 1) + dt.timedelta(weeks=i), x) for a, s in series.items() for i, x in enumerate(s)]
    found = {r[0]: tuple(r)[1:] for r in level_shift.account_usage_shift(
        spark.createDataFrame(rows, "billing_account_id long, week date, users long")).collect()}
    assert found.keys() == {1, 4} and found[1][0] == dt.date(2024, 1, 29) and found[4] == (dt.date(2024, 1, 29), 1.0, 7.0, 1.0)
