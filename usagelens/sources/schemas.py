"""Declared schemas of the raw inputs, as the replication loader exports them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema_of(ddl: str) -> StructType:
    """Build a nullable flat schema from ``"name type, name type, ..."`` text."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)

USERS = schema_of(
    "ID bigint, UID string, FIRST_NAME string, LAST_NAME string, EMAIL string, MOBILE string, "
    "STATUS string, CREATED_AT string, UPDATED_AT string, ROLE string, INVITED_BY bigint, "
    "BILLING_ACCOUNT_ID bigint, MARKETING_COMMUNICATION boolean, IS_DEMO_BOOKED boolean, "
    "SIGNUP_TYPE string, IS_MIC_AVAILABLE boolean, STEPS string, UUID string, "
    "TRAINING_PERMISSION_VIDEO string, TERMS_AND_CONDITION boolean, IS_INVITE_FLOW boolean, "
    "_SDC_TABLE_VERSION string, _SDC_SEQUENCE string"
)

CONVERSATION = schema_of(
    "id bigint, uuid string, status string, replica_uuid string, persona_uuid string, "
    "context_override string, owner_id bigint, webhook_url string, is_deleted boolean, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, _sdc_sequence bigint, "
    "_sdc_received_at timestamp_ntz"
)

BILLING_ACCOUNTS = schema_of(
    "id bigint, company_name string, external_billing_account_id string, seat_quantity bigint, "
    "subscription_type string, uuid string, requires_consent boolean, subscription_id string, "
    "plan_id string, status_updated_at timestamp_ntz, status string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, is_internal boolean, scheduled_cancellation_date date, "
    "raw_recording_allowed boolean"
)

PERSONA = schema_of(
    "id bigint, uuid string, name string, owner_id bigint, system_prompt string, context string, "
    "layers string, is_deleted boolean, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "default_replica_id string, pipeline_mode string, objectives_id string, guardrails_id string, "
    "greeting string, is_draft boolean, session_id string, public_id string"
)

PERSONA_VERSION = StructType([*PERSONA.fields, *schema_of("_sdc_sequence bigint, _sdc_received_at timestamp_ntz").fields])

RAW_SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "conversation": CONVERSATION,
    "billing_accounts": BILLING_ACCOUNTS,
    "persona": PERSONA,
    "persona_version": PERSONA_VERSION,
}
