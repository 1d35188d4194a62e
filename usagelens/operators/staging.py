"""Staging: rename raw columns to the model names and derive a few fields.

Staging never filters or deduplicates; every raw row, repeat or version
becomes one staged row. Each function is a single projection, so Catalyst
prunes unused columns straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import bucket_key, minutes_between, parse_us_timestamp

# Number of stand-in billing accounts the user bucket key folds ids onto.
ACCOUNT_BUCKETS = 10


def stage_users(raw: DataFrame, account_buckets: int | None = ACCOUNT_BUCKETS, strict: bool = True) -> DataFrame:
    """Lower-case names, ``ID`` as ``user_id``, parsed timestamps and the bucket key.

    ``raw_created_at``/``raw_updated_at`` keep the text; ``created_at`` and
    ``updated_at`` parse it as month-first wall-clock time (padding optional).
    With ``strict`` non-NULL text that does not parse fails the job.
    ``billing_account_id_dummy`` is ``BILLING_ACCOUNT_ID % account_buckets``
    keeping the sign; ``account_buckets=None`` keeps the real key.
    """
    c = F.col
    return raw.select(
        c("ID").alias("user_id"),
        c("UID").alias("uid"),
        c("FIRST_NAME").alias("first_name"),
        c("LAST_NAME").alias("last_name"),
        c("EMAIL").alias("email"),
        c("MOBILE").alias("mobile"),
        c("STATUS").alias("status"),
        c("CREATED_AT").alias("raw_created_at"),
        parse_us_timestamp("CREATED_AT", strict).alias("created_at"),
        c("UPDATED_AT").alias("raw_updated_at"),
        parse_us_timestamp("UPDATED_AT", strict).alias("updated_at"),
        c("ROLE").alias("role"),
        c("INVITED_BY").alias("invited_by"),
        c("BILLING_ACCOUNT_ID").alias("billing_account_id"),
        c("MARKETING_COMMUNICATION").alias("marketing_communication"),
        c("IS_DEMO_BOOKED").alias("is_demo_booked"),
        c("SIGNUP_TYPE").alias("signup_type"),
        c("IS_MIC_AVAILABLE").alias("is_mic_available"),
        c("STEPS").alias("steps"),
        c("UUID").alias("uuid"),
        c("TRAINING_PERMISSION_VIDEO").alias("training_permission_video"),
        c("TERMS_AND_CONDITION").alias("terms_and_condition"),
        c("IS_INVITE_FLOW").alias("is_invite_flow"),
        bucket_key("BILLING_ACCOUNT_ID", account_buckets).alias("billing_account_id_dummy"),
    )


def stage_conversations(raw: DataFrame) -> DataFrame:
    """Rename the keys and derive ``conversation_length_minutes`` (minute boundaries crossed)."""
    c = F.col
    return raw.select(
        c("id").alias("conversation_id"),
        c("uuid").alias("conversation_uuid"),
        "status",
        "replica_uuid",
        "persona_uuid",
        "context_override",
        "owner_id",
        "webhook_url",
        "is_deleted",
        "created_at",
        "updated_at",
        minutes_between("created_at", "updated_at").alias("conversation_length_minutes"),
    )


def stage_billing_accounts(raw: DataFrame) -> DataFrame:
    """``id``/``uuid`` become ``billing_account_id``/``billing_account_uuid``; the rest pass through."""
    return raw.withColumnsRenamed({"id": "billing_account_id", "uuid": "billing_account_uuid"})


def stage_personas(raw: DataFrame) -> DataFrame:
    """Prefix ``id``, ``uuid`` and ``name`` with ``persona_``; text passes through untouched."""
    return raw.withColumnsRenamed(
        {"id": "persona_id", "uuid": "persona_uuid", "name": "persona_name"}
    )
