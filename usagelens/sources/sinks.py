"""Publishing models: lazy views, stored tables and date-partitioned folders.

Stored outputs go under a folder the caller names. Jobs that need scratch
space of their own use :func:`workspace_dir`, which sits below the session's
``spark.checkpoint.dir`` (a folder every executor can reach on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` below the session's checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running this job"
        )
    return f"{root.rstrip('/')}/usagelens/{name}-{uuid.uuid4().hex}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` lazily under ``name``; nothing is computed."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Store ``df`` at ``path``, replacing any earlier content in full.

    Returns the stored table read back, optionally registered as view ``name``.
    A write replaces the folder atomically per job commit, so a stopped run
    leaves no partial table behind once it is rerun.
    """
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions present."""
    (
        df.repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint directory and cut its lineage.

    Iterative jobs call this once per round so plans stay short and a lost
    executor only costs the current round. Uses ``spark.checkpoint.dir`` when
    the context has no checkpoint directory yet.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh workspace folder and read back.

    Unlike a checkpoint, the result has size estimates of its own, so that loops
    of joins don't multiply the estimates of earlier rounds.
    """
    path = workspace_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
