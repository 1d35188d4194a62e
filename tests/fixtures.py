"""Small raw tables built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from usagelens.sources.schemas import BILLING_ACCOUNTS, CONVERSATION, PERSONA, USERS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def conversation_rows(spark, rows):
    """rows: (id, uuid, owner_id, created_at, updated_at, is_deleted[, persona_uuid, replica_uuid, seq, received])."""
    full = []
    for r in rows:
        cid, uuid, owner, start, end, deleted = r[:6]
        persona = r[6] if len(r) > 6 else None
        replica = r[7] if len(r) > 7 else None
        seq = r[8] if len(r) > 8 else cid
        received = r[9] if len(r) > 9 else (ts(end) if end else ts(start))
        full.append((cid, uuid, "ended", replica, persona, None, owner, None, deleted,
                     ts(start), ts(end) if end else None, seq, received))
    return spark.createDataFrame(full, CONVERSATION)


def user_rows(spark, rows):
    """rows: (ID, STATUS, CREATED_AT text, BILLING_ACCOUNT_ID, IS_DEMO_BOOKED, INVITED_BY[, EMAIL, UUID, SEQ])."""
    full = []
    for r in rows:
        uid, status, created, acct, demo, invited = r[:6]
        email = r[6] if len(r) > 6 else f"user{uid}@example.test"
        uuid = r[7] if len(r) > 7 else f"u{uid}"
        seq = r[8] if len(r) > 8 else str(1000 + uid)
        full.append((uid, f"uid{uid}", "First", "Last", email, "0012345678", status, created, created, "member",
                     invited, acct, False, demo, "email", False, "{}", uuid, "granted", True, False, "1", seq))
    return spark.createDataFrame(full, USERS)


def account_rows(spark, rows):
    """rows: (id, seat_quantity, is_internal, status, created_at)."""
    full = [(i, f"Company {i}", f"ext{i}", seats, "starter", f"A{i:09d}", True, f"sub{i}", f"plan{i}",
             ts(created), status, ts(created), ts(created), internal, None, False)
            for i, seats, internal, status, created in rows]
    return spark.createDataFrame(full, BILLING_ACCOUNTS)


def persona_rows(spark, rows):
    """rows: (id, uuid, owner_id, system_prompt, context, layers, is_deleted, is_draft, created, updated)."""
    full = [(i, u, f"Persona {i}", o, sp, ctx, lay, d, ts(c), ts(up), "r1", "standard", None, None, "hi", dr,
             "00000000-0000-0000-0000-000000000000", f"p{i}")
            for i, u, o, sp, ctx, lay, d, dr, c, up in rows]
    return spark.createDataFrame(full, PERSONA)
