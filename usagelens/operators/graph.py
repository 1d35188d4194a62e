"""Invitation graph: chain roots and invitation networks.

Both jobs are iterative joins over the user table, with the lineage cut
after every round (``checkpointed``) so a long run neither grows its plan
nor recomputes earlier rounds after a lost executor. Joins on a pointer or a
label are salted (``salted_join``): many users can point at one popular
inviter or one large network's label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.components import connected_components
from usagelens.operators.joins import HOT_KEY_MIN_ROWS, salted_join
from usagelens.operators.versions import latest_user_versions
from usagelens.sources.sinks import checkpointed, materialized


def _known(df: DataFrame, key: str, ids: DataFrame, salt_cols: list[str],
           hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """``df`` with ``_known``: whether ``key`` is a user id. Salted, since one
    popular inviter can hold a large share of the rows."""
    marks = ids.select(F.col("id").alias(key), F.lit(True).alias("_known"))
    return salted_join(df, marks, key, salt_cols, "left", min_rows=hot_key_min_rows).withColumn(
        "_known", F.coalesce("_known", F.lit(False))
    )


def inviters(raw_users: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Per distinct user id: the inviter on its newest version, kept only when that
    inviter is itself a user id (``parent`` is NULL otherwise)."""
    latest = latest_user_versions(raw_users).select(F.col("ID").alias("id"), F.col("INVITED_BY").alias("inv"))
    flagged = _known(latest, "inv", latest.select("id"), ["id"], hot_key_min_rows)
    return flagged.select("id", F.when(F.col("_known"), F.col("inv")).alias("parent"))


def invite_chain_roots(raw_users: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Per user: the first user of its invitation chain and the number of steps to it.

    Pointer jumping: every round replaces each pointer by its target's
    pointer and adds the target's distance, so a chain of length L resolves
    in about log2(L) rounds. Users on or leading into a cycle never reach a
    root; they get NULL root and depth.
    """
    par = inviters(raw_users, hot_key_min_rows)
    # ``done`` implies that ``ptr`` is a root. While some user outside a cycle is
    # unresolved, the shallowest one points at a root or a resolved ancestor,
    # so every round resolves at least one user; a round that resolves none
    # leaves only users on or leading into a cycle.
    state = checkpointed(par.select(
        "id",
        F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ))
    resolved = state.filter("done").count()
    while True:
        targets = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                               F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        todo = state.filter(~F.col("done"))
        stepped = salted_join(todo, targets, "ptr", ["id"], "inner", min_rows=hot_key_min_rows).select(
            "id", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("dist2")).alias("dist"),
            F.col("done2").alias("done"),
        )
        state = checkpointed(state.filter("done").unionByName(stepped))
        now = state.filter("done").count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        F.col("id").alias("user_id"),
        F.when(F.col("done"), F.col("ptr")).alias("root_user_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def invite_edges(raw_users: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Undirected edges (both directions) between a user id and an inviter that is a
    user id too, from any row, without self loops."""
    ids = raw_users.select(F.col("ID").alias("id")).distinct()
    e = raw_users.select(F.col("ID").alias("u"), F.col("INVITED_BY").alias("v")).filter(
        F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    e = _known(e, "v", ids, ["u"], hot_key_min_rows).filter("_known").select("u", "v")
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def invite_tree_sizes(raw_users: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Connected invitation networks: each user's smallest member id and network size.

    A user without an inviter or invited users is a network of its own.
    """
    nodes = raw_users.select(F.col("ID").alias("u")).distinct()
    found = connected_components(invite_edges(raw_users, hot_key_min_rows), "u", "v")
    labels = materialized(nodes.join(found, F.col("u") == F.col("node"), "left").select(
        "u", F.coalesce("component", "u").alias("label")), "networks")
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return salted_join(labels, sizes, "label", ["u"], min_rows=hot_key_min_rows).select(
        F.col("u").alias("user_id"), F.col("label").alias("component_id"), F.col("component_size").cast("long")
    )
