"""Stored layouts of staged conversations: a date-partitioned folder and a key quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators.quality import with_quarantine_reason
from usagelens.sources.sinks import checkpointed

# Target rows per written file; a busy day is split over several writers.
ROWS_PER_FILE = 2_000_000


def write_conversations_by_date(conversations: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write staged conversations partitioned by ``conversation_date`` (start date).

    Only the partitions present in ``conversations`` are replaced, so a rerun
    for some dates rewrites exactly those dates. Each date is split over
    ``ceil(rows / rows_per_file)`` writers by a hash of the row, using a
    per-date row count (one row per date, broadcast), so no single task
    writes a whole busy day.
    """
    day = F.to_date("created_at")
    out = conversations.withColumn("conversation_date", day)
    files = F.broadcast(
        out.groupBy("conversation_date").agg(
            F.ceil(F.count("*") / F.lit(rows_per_file)).cast("int").alias("_files")
        )
    )
    # the salt hashes row content only, so a retried task rebuilds the same
    # partitions (exact repeats share a file)
    salt = F.pmod(F.xxhash64("conversation_id", "conversation_uuid", "owner_id", "created_at", "updated_at"),
                  F.col("_files"))
    (
        out.join(files, "conversation_date")
        .repartition("conversation_date", salt)
        .drop("_files")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("conversation_date")
        .parquet(path)
    )


def read_conversations_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the date-partitioned folder back; filters on ``conversation_date`` prune folders."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "conversation_date"] + ["conversation_date"]
    return df.select(*cols)


def quarantine_conversations(conversations: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split staged conversations by the key checks and store both sides.

    Passing rows (all staged columns) go to ``clean_path``; failing rows go to
    ``quarantine_path`` with their reason. The flagged rows are checkpointed
    once so both writes read the same result. Returns the ids and reason of
    every row, read back from the two stored tables.
    """
    flagged = checkpointed(with_quarantine_reason(conversations))
    reason = F.col("quarantine_reason")
    flagged.filter(reason.isNull()).drop("quarantine_reason").write.mode("overwrite").parquet(clean_path)
    flagged.filter(reason.isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = conversations.sparkSession
    clean = spark.read.parquet(clean_path).select(
        "conversation_id", "conversation_uuid", F.lit(None).cast("string").alias("quarantine_reason")
    )
    held = spark.read.parquet(quarantine_path).select("conversation_id", "conversation_uuid", "quarantine_reason")
    return clean.unionByName(held)
