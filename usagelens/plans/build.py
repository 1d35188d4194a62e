"""The whole model build as one run.

Order: validate the user timestamp text (a bad value stops the run before
anything is written), publish the four staging views and the calendar,
write the six metric tables, then publish the mart as a view over the two
stored account tables. Every table is replaced in full, so a rerun, or a run
restarted after a stop, rebuilds the same rows and leaves no partial table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from usagelens.operators import accounts, activity, calendar, personas, quality, signups, staging
from usagelens.sources import RawTables, publish_table, publish_view

BUILD_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("materialization", StringType(), False),
    StructField("row_count", LongType(), False),
])


def build_all_models(spark: SparkSession, folder: str, out_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Build every model from the raw tables in ``folder`` into ``out_dir``.

    One ``as_of`` (default: today, fixed once for the run) is used by every
    model. Returns one row per model with its materialization and row count.
    """
    if as_of is None:
        as_of = spark.sql("SELECT current_date() AS d").first()["d"]
    raw = RawTables(spark, folder)
    quality.assert_valid_user_timestamps(raw.users())

    views: dict[str, DataFrame] = {
        "stg_users": staging.stage_users(raw.users()),
        "stg_conversation": staging.stage_conversations(raw.conversation()),
        "stg_billing_accounts": staging.stage_billing_accounts(raw.billing_accounts()),
        "stg_persona": staging.stage_personas(raw.persona()),
        "stg_date_spine": calendar.calendar_dimension(spark),
    }
    for name, df in views.items():
        publish_view(df, name)
    users, conv = views["stg_users"], views["stg_conversation"]

    metrics = accounts.AccountMetrics(views["stg_billing_accounts"], users, conv, as_of).materialize()
    tables = {
        "int_daily_active_users": activity.daily_active_users(conv, as_of),
        "int_weekly_active_users": activity.weekly_active_users(conv, as_of),
        "int_daily_signups": signups.daily_signups(users, as_of),
        "int_persona_metrics": personas.persona_metrics(views["stg_persona"], as_of),
        "int_billing_accounts_metrics_lifetime": metrics.lifetime(),
        "int_billing_accounts_metrics_L30_60_90D": metrics.trailing(),
    }
    stored = {name: publish_table(df, f"{out_dir.rstrip('/')}/{name}", name) for name, df in tables.items()}
    mart = publish_view(
        accounts.mart_from_tables(
            stored["int_billing_accounts_metrics_lifetime"], stored["int_billing_accounts_metrics_L30_60_90D"]
        ),
        "mart_account_metrics",
    )

    rows = [(name, "view", df.count()) for name, df in views.items()]
    rows += [(name, "table", df.count()) for name, df in stored.items()]
    rows.append(("mart_account_metrics", "view", mart.count()))
    return spark.createDataFrame(rows, BUILD_SCHEMA)
