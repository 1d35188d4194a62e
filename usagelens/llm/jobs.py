"""The corpus jobs: each applies one operator to a folder's tables, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    fingerprints,
    language,
    merge_dropout,
    mixing,
    near_duplicates,
    ngram_model,
    repetition,
    sharding,
    source_audit,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from usagelens.sources.sinks import workspace_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.judge(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, equal texts together."""
    placed = sharding.shard(_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 5, 2, 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents"), (5, 2, 1))


def _held_out(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_held_out(3), F.lit(False)))
    model = language.train(docs.filter(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


URL_RULES = [url_filter.Rule("net/", False), url_filter.Rule("example.net/en/", True),
             url_filter.Rule("example.com/de/", False), url_filter.Rule("org/fr/", True)]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules, and by trees that learned from the URLs with a rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    rule = url_filter.matching_rule(host, path, URL_RULES)
    blocked = rule.isin([r.pattern for r in URL_RULES if not r.allow])
    model = url_filter.train(pages.select("url", blocked.alias("blocked")))
    return url_filter.judge(pages, URL_RULES, model).drop("url")


def sampled_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in subword pieces, with a tenth of the merges skipped.

    ``tokenizer_dir`` (by default ``TOKENIZER_DIR`` of the environment) holds ``piece_bpe_32k.model``.
    """
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return merge_dropout.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited version and to the next document.

    The edited version has the second half of the text replaced by the start of the next document.
    """
    docs = fingerprints.with_next(_table(spark, folder, "documents"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    digests = docs.select(
        F.col("id").alias("doc_id"), n.cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        *[fingerprints.paragraph_digests(t).alias(name) for name, t in
          (("own", F.col("text")), ("edited", edited), ("next", F.col("next_text")))])
    return digests.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(F.col("own")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is found in WARC archives written from the pages table."""
    place = workspace_dir(spark, "warc")
    index = warc.write(_table(spark, folder, "pages"), place)
    return warc.read(index, place, payloads=False).drop("payload")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to, and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    return ngram_model.score(docs, ~_held_out(5)).withColumn("held_out", F.coalesce(_held_out(5), F.lit(False)))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and a digest of the codebooks."""
    coded, book = vector_codes.compress(_table(spark, folder, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(book)))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each overuses."""
    return source_audit.audit(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = toxicity.train(docs.filter(~F.col("held_out")), _table(spark, folder, "labels"))
    return toxicity.judge(docs, model).drop("text")
