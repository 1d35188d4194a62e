"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts n-grams per language and bucket over the labelled texts. The
log-probability matrix has one row per language and a fixed number of buckets,
so its size doesn't depend on the corpus, and it is broadcast. Scoring looks up
the n-grams of a block of texts and sums them per text in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import quoted, text_blocks, with_fields

UNDETERMINED = "und"
#: Lengths of the n-grams, in characters.
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
BLOCK_BYTES = 1 << 20
#: Labelled texts to learn from. Beyond this many, a sample of about this size is taken.
MAX_TRAINING_TEXTS = 50_000
#: Texts of each language that a sample has at least, or all if there are fewer.
MIN_LANGUAGE_TEXTS = 1_000
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: log P(bucket | language); the last column belongs to no n-gram and is 0
    log_probability: np.ndarray
    log_prior: np.ndarray


def _buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length the bucket at every character, and where each text starts (with the total as last entry).

    Texts are put in lower case and end in two blanks, at which no n-gram starts.
    """
    padded = [t + "  " for t in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in padded])])
    none = 1 << BUCKET_BITS
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        shifted = np.zeros(len(codes), np.uint32)
        shifted[:len(codes) - n + 1] = codes[n - 1:]
        mixed = (mixed ^ (mixed >> np.uint32(15))) * _FACTORS[1] + (shifted + np.uint32(n)) * _FACTORS[(n - 1) % 3]
        if n in ORDERS:
            bucket = (((mixed ^ (mixed >> np.uint32(16))) * _FACTORS[2]) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
            bucket[starts[1:] - 1] = none
            bucket[starts[1:] - 2] = none
            found.append(bucket)
    return found, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per language and bucket of one task's texts."""
    width = (1 << BUCKET_BITS) + 1
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        at = 0
        for texts in text_blocks(batch["text"], BLOCK_BYTES):
            labels = batch["lang"].slice(at, len(texts)).dictionary_encode()
            at += len(texts)
            buckets, starts = _buckets(texts)
            code = np.repeat(labels.indices.to_numpy(zero_copy_only=False), np.diff(starts))
            total = sum(np.bincount(code * width + b, minlength=width * len(labels.dictionary)) for b in buckets)
            for name, row in zip(labels.dictionary.to_pylist(), total.reshape(-1, width)):
                counts[name] = counts[name] + row if name in counts else row
    for name, row in counts.items():
        used = np.flatnonzero(row[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(row[used].astype(np.int64))],
            ["lang", "bucket", "n"],
        )


def sampled(rows: DataFrame, sizes: dict[str, int], max_texts: int, min_texts: int = MIN_LANGUAGE_TEXTS) -> DataFrame:
    """About ``max_texts`` of ``rows``, by their hash in ``key``: of each language its share, but ``min_texts`` at least.

    ``sizes`` has the number of rows of each language; one with fewer than ``min_texts`` is taken whole.
    """
    parts, total = 1 << 40, sum(sizes.values())
    limits = [(name, int(parts * min(1.0, max(max_texts / total, min_texts / n)))) for name, n in sizes.items()]
    shares = rows.sparkSession.createDataFrame(limits, "lang string, below long")
    return rows.join(F.broadcast(shares), "lang").filter(F.pmod("key", F.lit(parts)) < F.col("below")).select(rows.columns)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_texts: int = MAX_TRAINING_TEXTS, id_col: str = "doc_id") -> LanguageModel:
    """Learn from the rows of ``labelled`` whose text and language are not null.

    Of more than ``max_texts`` such rows, a sample of about that many is used, chosen
    in each language by the hash of id and text (see :func:`sampled`); how frequent a
    language is counts over all rows. Without any row the model knows no language.
    """
    key = F.xxhash64(quoted(id_col), quoted(text_col)).alias("key")
    rows = labelled.select(quoted(text_col).alias("text"), quoted(lang_col).cast("string").alias("lang"), key).dropna()
    languages = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()}
    total = sum(languages.values())
    if total > max_texts:
        rows = sampled(rows, languages, max_texts)
    table = rows.select("text", "lang").mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(languages)
    counts = np.zeros((len(names), 1 << BUCKET_BITS))
    row = {name: i for i, name in enumerate(names)}
    counts[[row[x] for x in table["lang"].to_pylist()], table["bucket"].to_numpy()] = table["n"].to_numpy()
    smoothed = counts + 0.5
    log_p = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) if names else smoothed
    return LanguageModel(names, np.pad(log_p, ((0, 0), (0, 1))).astype(np.float32),
                         np.log(np.array([languages[n] for n in names]) / max(total, 1)))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
    if not model.languages:
        lettered[:] = False
    buckets, starts = _buckets(texts)
    scores = np.empty((len(model.languages) or 1, len(texts)))
    for k, prior in enumerate(model.log_prior):
        row = model.log_probability[k]
        scores[k] = prior + sum(np.add.reduceat(row[b], starts[:-1], dtype=np.float64) for b in buckets)
    best = scores.argmax(axis=0)
    # the share of the best language in the posterior
    score = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0) if model.languages else np.zeros(len(texts))
    names = np.array([*model.languages, UNDETERMINED], object)
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(lettered, best, len(model.languages))], pa.string()), pa.array(np.where(lettered, score, 0.0))],
        ["lang_pred", "score"],
    )


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, the probability of that language (0 to 1).

    The prediction depends on the text alone, read whole; ties go to the first
    language in alphabetical order. A text that is null or has no letter gets
    ``und`` and 0, as does every text if the model knows no language. Input
    columns of these names are replaced; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_predict(block, shared.value) for block in text_blocks(texts, BLOCK_BYTES)])

    # Spark would move a later filter on the result below this step and predict once for the filter and once more
    # for its rows, in two Python processes per task; it leaves a step in place that is not declared repeatable
    return with_fields(docs, predict.asNondeterministic()(quoted(text_col)), ["lang_pred", "score"])
