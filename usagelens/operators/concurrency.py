"""How many conversations run at the same moment, and each day's peak.

A sweep line: the count rises by one at every start and falls by one at every
end. The highest count within a stretch of time lies a fixed distance above the
count at the stretch's beginning. So each minute is summed up on its own, in
parallel, as its net change and its highest rise; minutes are summed up to days in
the same way, and only the days, which the calendar bounds, are added up in one
row of numbers. No window runs over more than the events of one minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_live


def running_intervals(raw_conversations: DataFrame) -> DataFrame:
    """``start`` and ``end`` of each conversation's newest version, if that is live and ends after it starts."""
    newest = raw_conversations.groupBy("id").agg(*[
        F.max_by(c, "_sdc_sequence").alias(c) for c in ("is_deleted", "created_at", "updated_at")])
    return newest.filter(is_live("is_deleted") & (F.col("updated_at") > F.col("created_at"))).select(
        F.col("created_at").alias("start"), F.col("updated_at").alias("end"))


def _climbs(steps: DataFrame, stretch: str, order: str) -> DataFrame:
    """Per ``stretch``: its ``net`` change, its highest rise ``top`` and the earliest ``at`` of that.

    ``steps`` holds what follows each other within a stretch, in the same form.
    """
    before = F.sum("net").over(Window.partitionBy(stretch).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    risen = steps.withColumn("top", F.coalesce(before, F.lit(0)) + F.col("top"))
    best = F.max(F.struct("top", (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))).alias("early"), "at"))
    return risen.groupBy(stretch).agg(F.sum("net").alias("net"), best.alias("best"), F.sum("first").alias("first")).select(
        stretch, "net", "best.top", "best.at", "first")


def peak_concurrent_conversations(raw_conversations: DataFrame) -> DataFrame:
    """Per date with a running conversation: the most that run at one moment, and the earliest such moment.

    A conversation runs from its start up to, but not including, its end. If as many
    as the peak still run from the day before, the moment is midnight.
    """
    running = running_intervals(raw_conversations)
    events = running.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("net")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("net")))).alias("e"))
    midnight = F.to_date("at").cast("timestamp_ntz")
    moments = events.groupBy("e.at").agg(F.sum("e.net").alias("net")).select(
        "at", "net", F.col("net").alias("top"), F.date_trunc("minute", "at").cast("timestamp_ntz").alias("minute"),
        F.when(F.col("at") == midnight, F.col("net")).otherwise(0).alias("first"))
    minutes = _climbs(moments, "minute", "at").withColumn("date_key", F.to_date("minute"))
    days = _climbs(minutes, "date_key", "minute")
    through = Window.orderBy("date_key")
    carried = days.select(
        "*", (F.sum("net").over(through) - F.col("net")).alias("before"), F.lead("date_key").over(through).alias("next"))
    at_midnight, climbed = F.col("before") + F.col("first"), F.col("before") + F.col("top")
    active = carried.select(
        "date_key", F.greatest(at_midnight, climbed).alias("peak_concurrent"),
        F.when(at_midnight >= climbed, F.col("date_key").cast("timestamp_ntz")).otherwise(F.col("at")).alias("peak_at"))
    # days without any start or end, on which conversations run on
    gaps = carried.filter(F.datediff("next", "date_key") > 1).select(
        F.explode(F.sequence(F.date_add("date_key", 1), F.date_sub("next", 1))).alias("date_key"),
        (F.col("before") + F.col("net")).alias("peak_concurrent"))
    quiet = gaps.select("date_key", "peak_concurrent", F.col("date_key").cast("timestamp_ntz").alias("peak_at"))
    return active.unionByName(quiet).filter("peak_concurrent > 0")
