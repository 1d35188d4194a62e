"""What happens to a persona over its replicated versions: how its texts change, and how each version is used.

A larger sequence is a newer version; rows of equal id and sequence are copies. A
persona has few versions, so they are ordered in one window per persona, while its
conversations, of which there may be very many, are never gathered by persona.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_live, month_bucket, text_length
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join

MINUTES = "conversation_length_minutes"


def persona_version_drift(versions: DataFrame) -> DataFrame:
    """Personas whose prompt or context length differs between consecutive versions.

    Lengths count code points; a NULL text has no length, which differs from any
    number. Gives the number of versions and of changes, the lengths in the oldest and
    newest version, and when the last change was made.
    """
    lengths = ["system_prompt_length", "context_length"]
    seen = versions.select("id", "_sdc_sequence", "updated_at", text_length("system_prompt").alias(lengths[0]),
                           text_length("context").alias(lengths[1])).dropDuplicates(["id", "_sdc_sequence"])
    order = Window.partitionBy("id").orderBy("_sdc_sequence")
    same = F.lit(True)
    for c in lengths:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    changed = seen.withColumn("changed", ~same & (F.row_number().over(order) > 1))
    ends = [f(c, "_sdc_sequence").alias(f"{name}_{c}") for c in lengths for name, f in (("first", F.min_by), ("last", F.max_by))]
    return changed.groupBy(F.col("id").alias("persona_id")).agg(
        F.count("*").alias("version_count"), F.count_if("changed").alias("change_count"), *ends,
        F.max_by("updated_at", F.when(F.col("changed"), F.col("_sdc_sequence"))).alias("last_changed_at"),
    ).filter("change_count > 0")


def versions_in_force(versions: DataFrame) -> DataFrame:
    """``id``, ``_sdc_sequence``, ``uuid`` and the time ``since`` and ``until`` when each version is in force.

    At any moment that is the greatest sequence among the versions that took effect by
    then, so a version which took effect after a newer one never comes into force.
    ``until`` is NULL for the version in force now.
    """
    distinct = versions.select("id", "_sdc_sequence", "uuid", "updated_at").dropDuplicates(["id", "_sdc_sequence"])
    order = Window.partitionBy("id").orderBy("updated_at", "_sdc_sequence")
    highest = F.max("_sdc_sequence").over(order.rowsBetween(Window.unboundedPreceding, -1))
    leading = distinct.withColumn("_highest", highest).filter(F.col("_highest").isNull() | (F.col("_sdc_sequence") > F.col("_highest")))
    return leading.select("id", "_sdc_sequence", "uuid", F.col("updated_at").alias("since"), F.lead("updated_at").over(order).alias("until"))


def persona_version_usage(versions: DataFrame, conversations: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Live conversations, minutes and users under each version of each persona.

    A conversation counts for the version in force when it starts, if it names that
    version's uuid. Both sides meet by uuid and month, so that a conversation is only
    held against versions of its month, and uuids with very many conversations in
    a month are split further.
    """
    live = conversations.filter(is_live("is_deleted") & F.col("persona_uuid").isNotNull()).select(
        F.struct(F.col("persona_uuid").alias("uuid"), month_bucket("created_at").alias("month")).alias("met"),
        "created_at", "conversation_uuid", "owner_id", MINUTES)
    # the latest start bounds the months of versions that are still in force
    latest = live.agg(F.max("created_at").alias("latest")).scalar()
    until = F.least(F.coalesce("until", latest), latest)
    force = versions_in_force(versions).filter(F.col("since") <= latest).select(
        "id", "_sdc_sequence", "uuid", "since", "until",
        F.explode(F.sequence(month_bucket("since"), month_bucket(F.greatest(until, F.col("since"))), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    force = force.select(F.struct("uuid", "month").alias("met"), "id", "_sdc_sequence", "since", "until")
    used = salted_join(live, force, "met", ["conversation_uuid", "created_at", "owner_id"], min_rows=hot_key_min_rows).filter(
        (F.col("created_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("created_at") < F.col("until"))))
    usage = used.groupBy("id", "_sdc_sequence").agg(
        F.count_distinct("conversation_uuid").alias("conversation_count"), F.sum(MINUTES).alias("total_minutes"),
        F.count_distinct("owner_id").alias("distinct_users"))
    every = versions.groupBy("id", "_sdc_sequence").agg(F.min("updated_at").alias("effective_at"))
    return every.join(usage, ["id", "_sdc_sequence"], "left").select(
        F.col("id").alias("persona_id"), F.col("_sdc_sequence").alias("version_sequence"), "effective_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("conversation_count", "total_minutes", "distinct_users")])
