"""Toxicity of texts from their nearest labelled examples.

A text is a vector of telling terms: words, and the first four letters of longer words,
that toxic examples have several times as often as others, and more so than chance
allows. They are weighted by TF-IDF. The nearest examples by cosine vote, nearer ones with more
weight, and a monotone curve turns the vote into the share of toxic texts that examples
with such a vote have themselves. The voters are returned as evidence.

The search is exact. Postings of a term are cut into blocks of examples, and each block
knows its largest weight. These give a bound for the cosines in a block; blocks are
opened from the highest bound on, until none can hold a nearer example.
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
from usagelens.sources.sinks import materialized

#: Examples are taken at random up to about so many toxic and as many other ones.
MAX_EXAMPLES = 10_000
#: How many times as often toxic examples must have a telling term, and how many of the most telling are kept.
LEAST_LIFT, MAX_TERMS = 3.0, 20_000
NEIGHBOURS, BLOCK, STEM = 15, 64, 4


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All different terms of ``texts``, and of each occurrence the term's number and its text's."""
    lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}]+")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    coded = lists.flatten().dictionary_encode()
    word, words = coded.indices.to_numpy(), coded.dictionary
    lengths = pc.utf8_length(words).to_numpy()
    both = pa.concat_arrays([words, pc.utf8_slice_codeunits(words, 0, STEM)]).dictionary_encode()
    number = both.indices.to_numpy().astype(np.int64)
    full, longer = lengths[word] > 0, lengths[word] > STEM
    return both.dictionary, np.concatenate([number[word[full]], number[len(words) + word[longer]]]), np.concatenate([owner[full], owner[longer]])


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, one range after the other."""
    size = stop - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


@dataclass(frozen=True)
class Vectors:
    """Rows of weights of length 1 (or without any): row ``i`` has entries ``ends[i]`` to ``ends[i + 1]``."""

    ends: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.ends[i], self.ends[i + 1])
        return self.term[at], self.weight[at]


def counted(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count for each term of ``vocabulary`` in each text, in order."""
    terms, number, owner = _terms(texts)
    place = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy().astype(np.int64)[number]
    pairs, counts = np.unique((owner * (len(vocabulary) + 1) + place)[place >= 0], return_counts=True)
    return *np.divmod(pairs, len(vocabulary) + 1), counts


def weighted(rows: int, owner: np.ndarray, term: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> Vectors:
    weight = (1 + np.log(counts)) * rarity[term]
    norm = np.sqrt(np.bincount(owner, weight**2, minlength=rows))
    return Vectors(np.searchsorted(owner, np.arange(rows + 1)), term, weight / norm[owner])


@dataclass(frozen=True)
class BlockIndex:
    """Postings by term and block of examples: a run's block, largest weight, and where its postings start (with the total as last entry)."""

    examples: int
    runs_of: np.ndarray
    block: np.ndarray
    top: np.ndarray
    start: np.ndarray
    example: np.ndarray
    weight: np.ndarray

    @staticmethod
    def build(vectors: Vectors, terms: int) -> BlockIndex:
        example = np.repeat(np.arange(len(vectors.ends) - 1), np.diff(vectors.ends))
        order = np.lexsort((example, vectors.term))
        example, term, weight = example[order], vectors.term[order], vectors.weight[order]
        key = term * (len(vectors.ends) // BLOCK + 1) + example // BLOCK
        start = np.flatnonzero(np.diff(key, prepend=-1))
        return BlockIndex(len(vectors.ends) - 1, np.searchsorted(term[start], np.arange(terms + 1)), example[start] // BLOCK,
                          np.maximum.reduceat(weight, start) if len(start) else weight, np.append(start, len(example)), example, weight)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosines above 0, and these, highest first."""
        runs = _ranges(self.runs_of[terms], self.runs_of[terms + 1])
        asked = np.repeat(weights, self.runs_of[terms + 1] - self.runs_of[terms])
        bounds = np.bincount(self.block[runs], asked * self.top[runs], minlength=self.examples // BLOCK + 1)
        order, at, take = np.argsort(-bounds, kind="stable"), 0, 4
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        while at < len(order) and bounds[order[at]] > 0 and (len(found) < k or bounds[order[at]] > cosines[-1] + 1e-12):
            opened = np.zeros(len(bounds), bool)
            opened[order[at:at + take]] = True
            on = opened[self.block[runs]]
            start, stop = self.start[runs[on]], self.start[runs[on] + 1]
            postings = _ranges(start, stop)
            scores = np.bincount(self.example[postings], np.repeat(asked[on], stop - start) * self.weight[postings])
            new = np.flatnonzero(scores)
            found, cosines = np.concatenate([found, new]), np.concatenate([cosines, scores[new]])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines, at, take = found[best], cosines[best], at + take, take * 2
        return found, cosines


def monotone(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes and, rising with them, the share of toxic examples that have such a vote."""
    known, place = np.unique(votes, return_inverse=True)
    steps: list[list[float]] = []
    for i, (n, hits) in enumerate(zip(np.bincount(place, weights), np.bincount(place, weights * toxic))):
        steps.append([i, i, n, hits])
        while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
            _, last, n, hits = steps.pop()
            steps[-1] = [steps[-1][0], last, steps[-1][2] + n, steps[-1][3] + hits]
    shares = np.concatenate([np.full(last - first + 1, hits / n) for first, last, n, hits in steps]) if steps else np.zeros(0)
    return known, shares


@dataclass(frozen=True)
class Model:
    vocabulary: pa.Array
    rarity: np.ndarray
    index: BlockIndex
    ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]
    without_terms: float

    def vote(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[float, np.ndarray]:
        """Share of toxic votes, and the voters; example ``but`` doesn't vote.

        A voter's own label counts by its cosine, the rest of the vote is the share of
        toxic texts without telling terms; so are the votes of neighbours that are missing.
        """
        found, cosines = self.index.nearest(terms, weights, NEIGHBOURS + (but >= 0))
        found, cosines = found[found != but][:NEIGHBOURS], cosines[found != but][:NEIGHBOURS]
        near, base = np.minimum(cosines, 1), self.without_terms
        votes = self.weights[found] @ (near * self.toxic[found] + (1 - near) * base) + (NEIGHBOURS - len(found)) * base
        return float(votes / (self.weights[found].sum() + NEIGHBOURS - len(found))), found

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """A score from 0 to 1 for each text, and the ids of the examples that voted."""
        vectors = weighted(len(texts), *counted(texts, self.vocabulary), self.rarity)
        scores, evidence = np.full(len(texts), self.without_terms), [self.ids[:0]] * len(texts)
        for i in np.flatnonzero(np.diff(vectors.ends)):
            vote, found = self.vote(*vectors.row(i))
            scores[i], evidence[i] = np.interp(vote, *self.curve) if len(found) and len(self.curve[0]) else vote, self.ids[found]
        return scores, evidence


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> Model:
    """A model of the texts in ``docs`` whose id has the label 1 (toxic) or 0 in ``labels``.

    Above ``max_examples`` toxic or other ones, about that many of them are taken, by a hash
    of the id, and each then counts for as many as it stands for. The labels are sampled
    before they meet the texts. Equal texts are one example. Ids should be unique; rows without
    an id or with another or no label are left out. Without examples every text scores 0.
    """
    own = quoted(id_col).cast("long").alias("id")
    known = docs.select(own).join(labels.select(own, quoted(label_col).cast("int").alias("toxic")).filter("toxic IN (0, 1)"), "id")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = [min(1.0, max_examples / totals.get(y, 1)) for y in (0, 1)]
    chance = F.shiftrightunsigned(F.xxhash64("id"), 11) * 2.0**-53
    taken = known.filter(chance < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])).distinct()
    texts = docs.select(own, F.coalesce(quoted(text_col), F.lit("")).alias("text")).join(F.broadcast(taken), "id")
    examples = materialized(texts.groupBy("text", "toxic").agg(F.min("id").alias("id")), "toxicity")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, at = batch["toxic"].to_numpy(), 0
            for block in text_blocks(batch["text"]):
                terms, number, owner = _terms(block)
                pairs = np.unique(owner * len(terms) + number)
                hits = toxic[at + pairs // len(terms)] if len(terms) else pairs
                counts = [np.bincount(pairs % len(terms), hits == y, minlength=len(terms)).astype(np.int64) for y in (1, 0)] if len(terms) else [pairs, pairs]
                at += len(block)
                yield pa.RecordBatch.from_arrays([terms, *map(pa.array, counts)], ["term", "toxic", "other"])

    counts = examples.mapInArrow(found, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n = [max(1, sizes.get(y, 0)) for y in (0, 1)]

    def surprise(seen: str, of: int) -> F.Column:
        expected = (F.col("toxic") + F.col("other")) * (of / sum(n))
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    ratio = 2 * (surprise("toxic", n[1]) + surprise("other", n[0]))
    often = F.col("toxic") * n[0] >= LEAST_LIFT * F.col("other") * n[1]
    counts = materialized(counts, "toxicity")
    # of all terms, about one passes this log-likelihood ratio by chance
    least = 2 * np.log(max(2, counts.count()))
    telling = counts.withColumn("ratio", ratio).filter(often & (F.col("ratio") >= float(least))).orderBy(F.desc("ratio"), "term").limit(MAX_TERMS).collect()
    vocabulary = pa.array([r["term"] for r in telling], pa.string())
    rarity = np.log(1 + sum(n) / np.array([r["toxic"] + r["other"] for r in telling], np.float64))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"]):
                owner, term, count = counted(block, vocabulary)
                ends = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(block)), batch["toxic"].slice(at, len(block)), *[
                    pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (term, count)]], ["id", "toxic", "terms", "counts"])
                at += len(block)

    vectors = examples.mapInArrow(described, "id long, toxic int, terms array<int>, counts array<int>")
    weight = np.array([1 / share[0], 1 / share[1]])
    bare = {r["toxic"]: r["count"] * weight[r["toxic"]] for r in vectors.filter(F.size("terms") == 0).groupBy("toxic").count().collect()}
    # examples with like terms stand together, which keeps the bounds of blocks low
    kept = vectors.filter(F.size("terms") > 0).orderBy("terms", "counts", "id", "toxic").toArrow().combine_chunks()
    lengths = pc.list_value_length(kept["terms"]).to_numpy()
    term, count = (pc.list_flatten(kept[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
    rows_ = weighted(len(kept), np.repeat(np.arange(len(kept)), lengths), term, count, rarity)
    toxic = kept["toxic"].to_numpy().astype(np.int64)
    ids = pc.fill_null(kept["id"], -1).to_numpy()
    model = Model(vocabulary, rarity, BlockIndex.build(rows_, len(vocabulary)), ids, toxic.astype(np.float64), weight[toxic],
                  (np.zeros(0), np.zeros(0)), bare.get(1, 0) / max(1, sum(bare.values())))
    votes = np.array([model.vote(*rows_.row(i), but=i)[0] for i in range(len(kept))])
    return Model(**(vars(model) | {"curve": monotone(votes, model.toxic, model.weights)}))


def judge(docs: DataFrame, model: Model, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from ``threshold`` on) and ``evidence``, the ids of the examples that voted.

    A null or empty text, like any without telling terms, has the share of toxic ones
    among such examples and no evidence. An unknown id is -1 in the evidence. Columns
    of ``docs`` with these names give way.
    """
    @F.arrow_udf("struct<score: double, evidence: array<long>>")
    def rated(texts: pa.Array) -> pa.Array:
        scores, evidence = [np.zeros(0)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts):
            found = model.score(block)
            scores.append(found[0])
            evidence += found[1]
        ends = np.cumsum([len(e) for e in evidence]).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(evidence)))], ["score", "evidence"])

    found = rated(quoted(text_col))
    judged = with_fields(docs, found, ["score", "evidence"])
    return judged.select(*[quoted(c) for c in judged.columns if c.lower() not in ("evidence", "predicted")],
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
