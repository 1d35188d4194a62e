"""Users, personas and conversations without personal data, with stand-ins in place of ids.

A stand-in is the HMAC-SHA256 of an id and its kind under a secret, computed by built-in
functions. Equal ids of a kind have equal stand-ins in all tables, so joins and distinct
counts come out the same. Query plans hold keys derived from the secret: keep plans and
event logs of an export as safe as the secret itself.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_PERSONAL = ["ID", "UID", "FIRST_NAME", "LAST_NAME", "EMAIL", "MOBILE", "INVITED_BY", "STEPS", "UUID"]
PERSONA_PERSONAL = ["id", "uuid", "name", "owner_id", "system_prompt", "context", "layers", "greeting", "session_id", "public_id"]


def stand_ins(secret: str) -> Callable[[str, str], Column]:
    """A function of an id column and the kind of its ids that gives their stand-ins; NULL stays NULL."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))

    def stand_in(column: str, kind: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    return stand_in


def pseudonymized_conversations(raw_conversations: DataFrame, secret: str) -> DataFrame:
    """Every conversation row, without its override text and webhook address."""
    key = stand_ins(secret)
    return raw_conversations.select(
        key("id", "conversation").alias("conversation_key"), key("uuid", "conversation uuid").alias("uuid_key"),
        key("owner_id", "user").alias("owner_key"), key("persona_uuid", "persona").alias("persona_key"),
        "replica_uuid", "status", "is_deleted", "created_at", "updated_at", "_sdc_sequence", "_sdc_received_at")


def pseudonymized_users(raw_users: DataFrame, secret: str) -> DataFrame:
    """Every user row, without names, addresses, phone numbers and free text."""
    key = stand_ins(secret)
    return raw_users.select(key("ID", "user").alias("owner_key"), key("INVITED_BY", "user").alias("invited_by_key"),
                            *[c for c in raw_users.columns if c not in USER_PERSONAL])


def pseudonymized_personas(personas: DataFrame, secret: str) -> DataFrame:
    """Every persona row, without its name and texts."""
    key = stand_ins(secret)
    return personas.select(key("uuid", "persona").alias("persona_key"), key("owner_id", "user").alias("owner_key"),
                           *[c for c in personas.columns if c not in PERSONA_PERSONAL])
