"""What each user brought in by invitations, direct and indirect.

Invitations point from a user to its inviter, so below every user hangs a tree.
Sums over all trees at once take about log2(depth) rounds: each round, users pass
what they hold to the user they point at and then point twice as far. Rounds are
grouped sums and joins over all users; nothing lists the pairs of users and those
above them, whose number grows with the depth.

Invitations can also form circles. Pointers that never run out lead to users on a
circle; these are cut off from their inviters, summed as the others, and then each
gets what its whole circle holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import is_live
from usagelens.operators.components import connected_components
from usagelens.operators.graph import inviters
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join
from usagelens.sources.sinks import materialized

_HELD = ("users", "active", "minutes")


def _gathered(held: DataFrame, min_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """``held`` with the sums over each ``id`` and all below it, and the ids on circles, if any.

    With circles the sums mean nothing.
    """
    before = None
    while True:
        open_ends = held.filter("ptr IS NOT NULL")
        targets = open_ends.select("ptr").distinct()
        # the ends of longer and longer paths; once no end is lost, all of them lie on circles
        now = targets.count()
        if now == 0:
            return held, None
        if now == before:
            return held, targets.withColumnRenamed("ptr", "id")
        before = now
        passed = open_ends.groupBy(F.col("ptr").alias("id")).agg(*[F.sum(c).alias(f"more_{c}") for c in _HELD])
        onward = open_ends.select(F.col("ptr").alias("onward"), F.col("id").alias("ptr"))
        moved = salted_join(open_ends, onward, "ptr", ["id"], "left", min_rows=min_rows).select(
            "id", F.col("onward").alias("ptr"), *_HELD)
        held = materialized(held.filter("ptr IS NULL").unionByName(moved).join(passed, "id", "left").select(
            "id", "ptr", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in _HELD]), "invitations")


def _with_circles(start: DataFrame, on_circle: DataFrame, min_rows: int) -> DataFrame:
    """The sums over each ``id`` and all below it, where the ids ``on_circle`` lie on circles."""
    marked = start.join(on_circle.withColumn("circle", F.lit(True)), "id", "left")
    cut, _ = _gathered(marked.withColumn("ptr", F.when(F.col("circle").isNull(), F.col("ptr"))).drop("circle"), min_rows)
    circles = materialized(connected_components(marked.filter("circle"), "id", "ptr").select(F.col("node").alias("id"), "component"), "invitations")
    members = circles.join(cut, "id")
    totals = members.groupBy("component").agg(*[F.sum(c).alias(c) for c in _HELD])
    whole = salted_join(circles, totals, "component", ["id"], min_rows=min_rows)
    return cut.join(circles, "id", "left_anti").select("id", *_HELD).unionByName(whole.select("id", *_HELD))


def invited_users_usage(raw_users: DataFrame, conversations: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """One row per user who brought in another: direct and all users, and the usage of all of them.

    The newest version of a user names its inviter; an unknown inviter or the user
    itself counts as none. ``active_users`` have a live conversation, and
    ``total_minutes`` sums the minutes of these. Nobody brings in themselves, also on
    a circle of invitations.
    """
    usage = conversations.filter(is_live() & F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("id")).agg(
        F.sum("conversation_length_minutes").alias("minutes"))
    start = materialized(inviters(raw_users, hot_key_min_rows).join(usage.withColumn("active", F.lit(1)), "id", "left").select(
        "id", F.when(F.col("parent") != F.col("id"), F.col("parent")).alias("ptr"), F.lit(1).cast("long").alias("users"),
        F.coalesce("active", F.lit(0)).cast("long").alias("active"), F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes")), "invitations")
    sums, on_circle = _gathered(start, hot_key_min_rows)
    if on_circle is not None:
        sums = _with_circles(start, on_circle, hot_key_min_rows)
    direct = start.filter("ptr IS NOT NULL").groupBy(F.col("ptr").alias("id")).agg(F.count("*").alias("direct_users"))
    own = start.select("id", *[F.col(c).alias(f"own_{c}") for c in _HELD])
    brought = [(F.col(c) - F.col(f"own_{c}")).alias(name) for c, name in zip(_HELD, ("all_users", "active_users", "total_minutes"))]
    return direct.join(sums, "id").join(own, "id").select(F.col("id").alias("user_id"), "direct_users", *brought)
