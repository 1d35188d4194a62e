"""Jobs about moments, versions and groups of users against plain Python over whole small tables."""

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tests.fixtures import conversation_rows, ts
from usagelens import jobs
from usagelens.operators import concurrency, modeling, persona_versions

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf_small):
    folder = sf_small.replace("sf0.001", request.param)
    return folder, {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in (
        "conversation", "users", "billing_accounts", "persona", "persona_version")}


def minutes(row):
    if row["updated_at"] is None:
        return None
    start, end = (row[c].replace(second=0, microsecond=0) for c in ("created_at", "updated_at"))
    return (end - start) // dt.timedelta(minutes=1)


def live(rows):
    return [r for r in rows if r["is_deleted"] is False]


def newest(rows, key="id", sequence="_sdc_sequence"):
    found = {}
    for r in rows:
        if r[key] not in found or int(r[sequence]) > int(found[r[key]][sequence]):
            found[r[key]] = r
    return found


def week(t):
    return t.date() - dt.timedelta(days=t.weekday())


def peaks(intervals):
    """Counts the running conversations at every start and every midnight."""
    moments = {s for s, _ in intervals}
    for s, e in intervals:
        day = s.date() + dt.timedelta(days=1)
        while dt.datetime.combine(day, dt.time()) < e:
            moments.add(dt.datetime.combine(day, dt.time()))
            day += dt.timedelta(days=1)
    found = {}
    for m in sorted(moments):
        n = sum(s <= m < e for s, e in intervals)
        if n > found.get(m.date(), (0, None))[0]:
            found[m.date()] = (n, m)
    return found


def test_peak_concurrent_conversations(spark, tables):
    folder, t = tables
    running = [(r["created_at"], r["updated_at"]) for r in newest(t["conversation"]).values()
               if r["is_deleted"] is False and r["updated_at"] and r["updated_at"] > r["created_at"]]
    found = {r[0]: (r[1], r[2]) for r in jobs.peak_concurrent_conversations(spark, folder).collect()}
    assert found == peaks(running) and found


def test_conversations_over_midnight_and_empty_days(spark):
    """Made-up conversations: one over three midnights, one that ends at midnight, one that starts as another ends."""
    rows = [(1, "a", 1, "2024-03-01 23:00:00", "2024-03-04 10:00:00", False), (2, "b", 1, "2024-03-01 23:30:00", "2024-03-02 00:00:00", False),
            (3, "c", 1, "2024-03-04 09:00:00", "2024-03-04 09:30:00", False), (4, "d", 1, "2024-03-04 09:30:00", "2024-03-04 09:40:00", False),
            (5, "e", 1, "2024-03-06 09:00:00", "2024-03-07 00:00:00", False)]
    table = conversation_rows(spark, rows)
    found = {r[0].day: (r[1], r[2]) for r in concurrency.peak_concurrent_conversations(table).collect()}
    assert found == {1: (2, ts("2024-03-01 23:30:00")), 2: (1, ts("2024-03-02 00:00:00")), 3: (1, ts("2024-03-03 00:00:00")),
                     4: (2, ts("2024-03-04 09:00:00")), 6: (1, ts("2024-03-06 09:00:00"))}
    assert concurrency.peak_concurrent_conversations(table.limit(0)).count() == 0


def usage_by_version(versions, conversations):
    distinct = {(v["id"], v["_sdc_sequence"]): v for v in versions}
    by_persona = collections.defaultdict(list)
    for v in distinct.values():
        by_persona[v["id"]].append(v)
    named = collections.defaultdict(set)
    for v in distinct.values():
        named[v["uuid"]].add(v["id"])
    used = collections.defaultdict(list)
    for c in live(conversations):
        for persona in named.get(c["persona_uuid"], ()):
            begun = [v for v in by_persona[persona] if v["updated_at"] <= c["created_at"]]
            current = max(begun, key=lambda v: v["_sdc_sequence"], default=None)
            if current and current["uuid"] == c["persona_uuid"]:
                used[persona, current["_sdc_sequence"]].append(c)
    return {k: (v["updated_at"], len({c["uuid"] for c in used[k]} - {None}), sum(minutes(c) or 0 for c in used[k]),
                len({c["owner_id"] for c in used[k]} - {None})) for k, v in distinct.items()}


def test_persona_version_usage(spark, tables):
    folder, t = tables
    expected = usage_by_version(t["persona_version"], t["conversation"])
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.persona_version_usage(spark, folder).collect()} == expected
    assert sum(u[1] for u in expected.values()) > 0
    split = persona_versions.persona_version_usage(jobs.RawTables(spark, folder).persona_version(), jobs.staged_conversations(spark, folder), hot_key_min_rows=5)
    assert {tuple(r[:2]): tuple(r[2:]) for r in split.collect()} == expected


def test_a_newer_version_with_an_earlier_time_stays_in_force(spark):
    """Made-up versions: sequence 3 takes effect before sequence 2, which then never comes into force."""
    days = {1: 1, 3: 5, 2: 9, 4: 9, 5: 20}
    rows = [(7, s, "u" if s != 5 else "other", ts(f"2024-01-{d:02d}")) for s, d in days.items()]
    versions = spark.createDataFrame(rows, "id long, _sdc_sequence long, uuid string, updated_at timestamp_ntz")
    found = {r["_sdc_sequence"]: (r["since"].day, r["until"] and r["until"].day) for r in persona_versions.versions_in_force(versions).collect()}
    assert found == {1: (1, 5), 3: (5, 9), 4: (9, 20), 5: (20, None)}


def test_persona_version_drift(spark, tables):
    folder, t = tables
    by_persona, expected = collections.defaultdict(dict), {}
    for v in t["persona_version"]:
        by_persona[v["id"]][v["_sdc_sequence"]] = v
    for persona, versions in by_persona.items():
        ordered = [versions[s] for s in sorted(versions)]
        sizes = [tuple(None if v[c] is None else len(v[c]) for c in ("system_prompt", "context")) for v in ordered]
        changes = [i for i in range(1, len(sizes)) if sizes[i] != sizes[i - 1]]
        if changes:
            expected[persona] = (len(sizes), len(changes), sizes[0][0], sizes[-1][0], sizes[0][1], sizes[-1][1], ordered[changes[-1]]["updated_at"])
    assert {r[0]: tuple(r[1:]) for r in jobs.persona_version_drift(spark, folder).collect()} == expected and expected


def test_power_user_personas(spark, tables):
    folder, t = tables
    used = [r for r in live(t["conversation"]) if r["owner_id"] is not None]
    weekly = collections.Counter()
    for r in used:
        weekly[r["owner_id"], week(r["created_at"])] += minutes(r) or 0
    for least in (60, 600):
        power = {owner for (owner, _), m in weekly.items() if m >= least}
        expected = {}
        for p in t["persona"]:
            own = [r for r in used if r["persona_uuid"] == p["uuid"]]
            groups = [[r for r in own if (r["owner_id"] in power) == is_power] for is_power in (True, False)]
            expected[p["id"]] = [p["name"], *[len({r["owner_id"] for r in g}) for g in groups], *[len({r["uuid"] for r in g} - {None}) for g in groups]]
        sums = [sum(r[i] for r in expected.values()) for i in (3, 4)]
        for r in jobs.power_user_personas(spark, folder, least).collect():
            assert list(r[1:6]) == expected[r[0]]
            assert list(r[6:]) == [pytest.approx(r[4 + i] / s) if s else None for i, s in enumerate(sums)]


def test_activity_account_reconciliation(spark, tables):
    folder, t = tables
    users, accounts = newest(t["users"], "ID", "_SDC_SEQUENCE"), {a["id"]: a for a in t["billing_accounts"]}
    found = {name: [0, set(), 0] for name in ("no_owner", "unknown_owner", "no_account", "unknown_account", "excluded_account", "attributed")}
    for r in live(t["conversation"]):
        user = users.get(r["owner_id"])
        account = accounts.get(user["BILLING_ACCOUNT_ID"]) if user else None
        name = ("no_owner" if r["owner_id"] is None else "unknown_owner" if not user else "no_account" if user["BILLING_ACCOUNT_ID"] is None
                else "unknown_account" if not account else "attributed" if account["is_internal"] is False and account["status"] == "active" else "excluded_account")
        found[name][0] += 1
        found[name][1] |= {r["owner_id"]} - {None}
        found[name][2] += minutes(r) or 0
    expected = {name: (n, len(owners), m) for name, (n, owners, m) in found.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.activity_account_reconciliation(spark, folder).collect()} == expected


def test_weekly_user_turnover(spark, tables):
    folder, t = tables
    active = collections.defaultdict(set)
    for r in live(t["conversation"]):
        if r["owner_id"] is not None and r["created_at"].date() <= AS_OF:
            active[week(r["created_at"])].add(r["owner_id"])
    rows = sorted(jobs.weekly_user_turnover(spark, folder, AS_OF).collect())
    first = min(active)
    assert [r[0] for r in rows] == [first + dt.timedelta(weeks=i) for i in range((AS_OF - first).days // 7 + 1)]
    seen, before = set(), set()
    for r in rows:
        now = active[r[0]]
        exact = [len(now - seen), len(now & before), len((now - before) & seen), len(before - now)]
        seen |= now
        assert all(abs(got - x) <= 0.05 * math.sqrt(x * len(seen)) for got, x in zip(r[1:], exact))
        before = now


def test_user_inactivity_risk(spark, sf_small):
    """Scores rank owners who went quiet about as well as their number of active days does, or better."""
    folder, day = sf_small.replace("sf0.001", "sf0.01"), dt.date(2025, 4, 1)
    dates = collections.defaultdict(set)
    for r in live(pq.read_table(f"{folder}/conversation.parquet").to_pylist()):
        if r["owner_id"] is not None:
            dates[r["owner_id"]].add(r["created_at"].date())
    conversations = jobs.staged_conversations(spark, folder)
    risks = dict(modeling.user_inactivity_risk(conversations, day).collect())
    assert set(risks) == {o for o, d in dates.items() if any(0 <= (day - x).days <= 90 for x in d)}
    quiet = {o: not any(1 <= (x - day).days <= 30 for x in dates[o]) for o in risks}

    def share_of_pairs(score):
        pairs = [(score[a] > score[b]) + (score[a] == score[b]) / 2 for a in risks if quiet[a] for b in risks if not quiet[b]]
        return sum(pairs) / len(pairs)

    fewest = share_of_pairs({o: -sum(x <= day for x in dates[o]) for o in risks})
    assert share_of_pairs(risks) >= fewest - 0.01 and all(0 <= r <= 1 for r in risks.values())
    until = modeling.user_inactivity_risk(conversations.filter(f"created_at < '{day + dt.timedelta(days=1)}'"), day)
    assert dict(until.collect()) == pytest.approx(risks, abs=1e-6)
    assert modeling.user_inactivity_risk(conversations, dt.date(2020, 1, 1)).count() == 0
