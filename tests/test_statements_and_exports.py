"""Usage statements and pseudonymized exports against plain Python over whole small tables."""

import collections
import datetime as dt
import hashlib
import hmac

from tests.test_brute_force import minutes, newest, tables
from usagelens import jobs
from usagelens.sources import workspace_dir

__all__ = ["tables"]


def test_account_usage_statements(spark, tables):
    folder, t = tables
    users, accounts = newest(t["users"], "ID", "_SDC_SEQUENCE"), {a["id"] for a in t["billing_accounts"]}
    arrived = collections.defaultdict(list)
    for r in t["conversation"]:
        arrived[r["_sdc_received_at"].date().replace(day=1)].append(r)
    month, expected, known, before = min(arrived), {}, {}, {}
    while month <= max(arrived):
        for r in arrived[month]:
            if r["id"] not in known or r["_sdc_sequence"] > known[r["id"]]["_sdc_sequence"]:
                known[r["id"]] = r
        figures = collections.defaultdict(lambda: [0] * 4)
        for rows, sign in ((known, 1), (before, -1)):
            for r in rows.values():
                account, started = users.get(r["owner_id"], {}).get("BILLING_ACCOUNT_ID"), r["created_at"].date().replace(day=1)
                if r["is_deleted"] is False and account in accounts and (started < month or started == month and sign > 0):
                    at = 0 if started == month else 2
                    figures[account][at] += sign
                    figures[account][at + 1] += sign * (minutes(r) or 0)
        expected |= {(a, month): tuple(f) for a, f in figures.items() if any(f)}
        before = dict(known)
        month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.account_usage_statements(spark, folder).collect()}
    assert found == expected and any(f[2] for f in expected.values())


def test_pseudonymized_export(spark, tables):
    """The secret is made up for the test."""
    folder, t = tables
    place = workspace_dir(spark, "test-export")
    rows = jobs.pseudonymized_export(spark, folder, "made-up secret", place).collect()

    def key(kind, value):
        secret = hashlib.sha256(b"made-up secret").digest()
        return None if value is None else hmac.new(secret, f"{kind}:{value}".encode(), "sha256").hexdigest()

    expected = collections.Counter((
        key("conversation", r["id"]), key("conversation uuid", r["uuid"]), key("user", r["owner_id"]), key("persona", r["persona_uuid"]),
        *[r[c] for c in ("replica_uuid", "status", "is_deleted", "created_at", "updated_at", "_sdc_sequence", "_sdc_received_at")]) for r in t["conversation"])
    assert collections.Counter(map(tuple, rows)) == expected
    users, personas = (spark.read.parquet(f"{place}/{name}") for name in ("users", "personas"))
    assert {r[0] for r in users.select("owner_key").collect()} == {key("user", r["ID"]) for r in t["users"]}
    assert {r[0] for r in personas.select("persona_key").collect()} == {key("persona", r["uuid"]) for r in t["persona"]}
    assert not {"EMAIL", "MOBILE", "UID", "UUID", "ID", "FIRST_NAME"} & set(users.columns) and not {"id", "name", "system_prompt"} & set(personas.columns)
    other = jobs.pseudonymized_export(spark, folder).select("owner_key").dropna().distinct()
    assert not {r[0] for r in other.collect()} & {r["owner_key"] for r in rows}
