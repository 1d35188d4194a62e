"""Usage by month, plan, signup channel and persona mode, with every subtotal.

Distinct conversations and users can't be added up over groups, and counting them anew
for sixteen subtotals would copy every row sixteen times. Instead each conversation or
user is reduced to the set of combinations it occurs in. Few different sets exist, so
they are counted first, and all subtotals follow from these counts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import is_live, month_bucket
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join
from usagelens.operators.versions import latest_user_versions
from usagelens.sources.sinks import materialized

DIMENSIONS = {"month": "date", "subscription_type": "string", "signup_type": "string", "pipeline_mode": "string"}
MEASURES = ["conversation_count", "active_users", "total_minutes"]
MINUTES = "conversation_length_minutes"


def _cells(combinations: Column) -> Column:
    """Every cell of the cube that a set of combinations touches, each once."""
    def cut(kept: tuple[bool, ...]) -> Column:
        name = ",".join(d for d, on in zip(DIMENSIONS, kept) if on)
        return F.array_distinct(F.transform(combinations, lambda c: F.struct(
            F.lit(name).alias("grouped_by"), *[(c[d] if on else F.lit(None).cast(kind)).alias(d) for (d, kind), on in zip(DIMENSIONS.items(), kept)])))

    return F.flatten(F.array(*[cut(kept) for kept in product((True, False), repeat=len(DIMENSIONS))]))


def usage_cube(conversations: DataFrame, raw_users: DataFrame, accounts: DataFrame, personas: DataFrame,
               hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Live conversations, users and minutes per subset of the dimensions and combination of values.

    ``conversations`` and ``accounts`` are staged, ``raw_users`` and ``personas`` as exported.
    ``grouped_by`` names the dimensions of a row; the others are NULL in it. A missing value
    is NULL too and a group of its own. Without live conversations there are no rows.
    """
    plans = accounts.select(F.col("billing_account_id").alias("account"), "subscription_type")
    users = latest_user_versions(raw_users).select(F.col("ID").alias("owner_id"), F.col("SIGNUP_TYPE").alias("signup_type"),
                                                   F.col("BILLING_ACCOUNT_ID").alias("account"))
    users = salted_join(users, plans, "account", ["owner_id"], "left", min_rows=hot_key_min_rows).drop("account")
    modes = personas.groupBy(F.col("uuid").alias("persona_uuid")).agg(F.min_by("pipeline_mode", "id").alias("pipeline_mode"))
    live = conversations.filter(is_live("is_deleted")).groupBy(
        "owner_id", "persona_uuid", "conversation_uuid", month_bucket("created_at").alias("month")).agg(F.sum(MINUTES).alias("minutes"))
    spread = ["conversation_uuid", "month"]
    known = salted_join(live, users, "owner_id", [*spread, "persona_uuid"], "left", min_rows=hot_key_min_rows)
    known = salted_join(known, modes, "persona_uuid", [*spread, "owner_id"], "left", min_rows=hot_key_min_rows)
    found = materialized(known.select("owner_id", "conversation_uuid", "minutes", F.struct(*DIMENSIONS).alias("combination")), "usage")

    def counted(key: str, measure: str) -> DataFrame:
        sets = found.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set("combination")).alias("combinations"))
        return sets.groupBy("combinations").agg(F.count("*").alias(measure))

    minutes = found.groupBy("combination").agg(F.sum("minutes").alias("total_minutes")).select(F.array("combination").alias("combinations"), "total_minutes")
    parts = counted("conversation_uuid", "conversation_count").unionByName(counted("owner_id", "active_users"), True).unionByName(minutes, True)
    cells = parts.select(F.explode(_cells(F.col("combinations"))).alias("cell"), *MEASURES)
    return cells.groupBy("cell").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]).select("cell.*", *MEASURES)
