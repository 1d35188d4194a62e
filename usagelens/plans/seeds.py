"""Loading CSV seeds and exports into stored tables.

Seeds are read with inferred types, except for columns whose values must
survive as text or whose type cannot be inferred (a column that is always
empty). The loaded rows are stored as a Parquet table and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources import csv_load_typed, publish_table

# Columns read with a fixed type instead of an inferred one.
BILLING_ACCOUNT_TYPES = {"scheduled_cancellation_date": "date"}
PERSONA_TYPES: dict[str, str] = {}
USER_EXPORT_TYPES = {"MOBILE": "string", "EMAIL": "string", "_SDC_TABLE_VERSION": "string", "_SDC_SEQUENCE": "string"}


def load_seed(spark: SparkSession, csv_path: str, table_path: str, name: str,
              column_types: dict[str, str]) -> DataFrame:
    return publish_table(csv_load_typed(spark, csv_path, column_types), table_path, name)


def seed_load_billing_accounts(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    return load_seed(spark, csv_path, table_path, "billing_accounts", BILLING_ACCOUNT_TYPES)


def seed_load_personas(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    return load_seed(spark, csv_path, table_path, "persona", PERSONA_TYPES)


def raw_users_load_typed(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    return load_seed(spark, csv_path, table_path, "users", USER_EXPORT_TYPES)
