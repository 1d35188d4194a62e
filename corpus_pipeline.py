"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of the input tables, and returns documents; the last returns token ids.
Between stages the documents are stored as Parquet, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import language, merge_dropout, mixing, near_duplicates, repetition
from usagelens.sources.sinks import materialized

#: A document goes if no language is at least this probable.
MIN_LANGUAGE_SCORE = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in."""
    found = language.identify(docs, language.train(docs))
    known = found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return repetition.judge(docs).filter("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of exact and near copies."""
    return near_duplicates.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeats are repeated rows, counted in ``copy``."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, copy_col="copy")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a tenth of the merges skipped, others in each ``copy``."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    copy = ["copy"] if "copy" in docs.columns else []
    return merge_dropout.encode_documents(docs.select("doc_id", "source", "text", *copy), model, copy_col=next(iter(copy), None)).drop("text", *copy)


STAGES = [
    ("language", identify_language),
    ("quality", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
