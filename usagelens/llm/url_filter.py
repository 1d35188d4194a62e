"""URL filtering: allow and block rules first, then boosted trees on lexical features.

A rule names a host and the start of a path, and fits that host with all its
subdomains. Of the rules that fit a URL the longest decides. URLs without a rule
are judged by gradient-boosted trees on how the URL is written: lengths, depth,
digits, entropy, parameters, and how often URLs with the same host suffix or the
same host words were blocked among the labelled ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from usagelens.llm.text import quoted, with_fields

#: Labelled URLs to learn from; of more, a sample by hash of about this size is taken.
MAX_TRAINING_URLS = 50_000
#: Host suffixes and host words with statistics: the most frequent ones of the labelled URLs.
MAX_STATISTICS = 10_000


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path, such as ``example.net/en/``."""

    pattern: str
    allow: bool

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0].lower()

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Pattern of the longest rule that fits, else null; of equally long ones the first given."""
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.pattern)):
        inside = (host == rule.host) | host.endswith("." + rule.host)
        found = F.when(inside & path.startswith(rule.path), rule.pattern).otherwise(found)
    return found


@F.arrow_udf(DoubleType())
def _entropy(urls: pa.Array) -> pa.Array:
    """Bits per character of each URL."""
    def bits(url: str) -> float:
        counts = Counter(url).values()
        return math.log2(len(url)) - sum(n * math.log2(n) for n in counts) / len(url) if url else 0.0
    return pa.array([bits(u or "") for u in urls.to_pylist()], pa.float64())


def _suffixes(host: Column) -> Column:
    """The last one and the last two labels of a host, and every word of its other labels."""
    labels = F.split(host, r"\.")
    words = F.filter(F.split(F.regexp_replace(host, r"\.?[^.]*\.[^.]*$", ""), r"[.\-_]"), lambda w: F.length(w) > 0)
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit("."), F.element_at(labels, -1)), F.concat(F.lit(".."), F.substring_index(host, ".", -2))), words))


def _features(urls: DataFrame) -> tuple[DataFrame, list[str]]:
    """``urls`` (``url``, ``host``, ``path``, ``suffix_risks``) with numeric columns, and their names."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1))
    columns = {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_labels": F.size(F.split(host, r"\.")), "host_hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"))),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "other_ratio": F.regexp_count(url, F.lit("[^A-Za-z0-9]")) / length, "entropy": _entropy(url),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
        "secure": url.startswith("https://").cast("int"),
        "highest_risk": F.array_max("suffix_risks"), "lowest_risk": F.array_min("suffix_risks"),
        "mean_risk": F.aggregate("suffix_risks", F.lit(0.0), lambda a, x: a + x) / F.size("suffix_risks"),
    }
    return urls.withColumns({k: v.cast("double") for k, v in columns.items()}), list(columns)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees (none if the labels are all alike) with the block rates of host suffixes and words."""

    trees: PipelineModel | None
    rates: dict[str, tuple[int, int]]
    base_rate: float


def _risks(urls: DataFrame, rates: dict[str, tuple[int, int]], base_rate: float) -> DataFrame:
    """``urls`` with the smoothed block rate of each suffix and word."""
    table = urls.sparkSession.createDataFrame(
        [(rates,)] if rates else [({"": (0, 0)},)], "rates map<string, struct<blocked:long,n:long>>")
    known = urls.crossJoin(F.broadcast(table))  # one row

    def risk(part: Column) -> Column:
        found = F.col("rates")[part]
        return (F.coalesce(found["blocked"], F.lit(0)) + 2 * base_rate) / (F.coalesce(found["n"], F.lit(0)) + 2)

    return known.withColumn("suffix_risks", F.transform(_suffixes(F.col("host")), risk)).drop("rates")


def train(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked", max_urls: int = MAX_TRAINING_URLS) -> UrlModel:
    """Learn from URLs labelled as blocked or not; rows with a null in either column are left out.

    Of more than ``max_urls`` rows a sample of about that many is used, chosen by
    the hash of the URL. One half of them gives the block rates and the other half
    trains the trees, which so can't read a label back from its own statistics.
    """
    rows = labelled.select(quoted(url_col).alias("url"), quoted(blocked_col).cast("int").alias("blocked")).dropna()
    total, blocked = rows.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    base_rate = blocked / total if total else 0.0
    if total > max_urls:
        parts = 1 << 20
        rows = rows.filter(F.pmod(F.xxhash64("url"), F.lit(parts)) < int(parts * max_urls / total))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    half = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2))
    top = rows.filter(half == 0).select("blocked", F.explode(_suffixes(F.col("host"))).alias("part")).groupBy("part").agg(
        F.sum("blocked").alias("blocked"), F.count("*").alias("n")).orderBy(F.desc("n"), "part").limit(MAX_STATISTICS).collect()
    rates = {r["part"]: (r["blocked"], r["n"]) for r in top}
    rows = rows.filter(half == 1)
    if rows.agg(F.count_distinct("blocked")).first()[0] < 2:
        return UrlModel(None, rates, base_rate)
    table, names = _features(_risks(rows, rates, base_rate))
    trees = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=15, maxDepth=4, stepSize=0.3, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(
        table.select("blocked", *names))
    return UrlModel(model, rates, base_rate)


def judge(urls: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Every row of ``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``risk``.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, else
    ``block`` when the trees' probability ``risk`` reaches ``threshold``. A null
    URL, or one without ``://``, has an empty host and path, fits no rule and is
    judged by its features like any other. Input columns of these names are
    replaced; an empty table gives an empty result.
    """
    kept = with_fields(urls, F.struct(host_of(quoted(url_col)).alias("host"), path_of(quoted(url_col)).alias("path")), ["host", "path"])
    columns = [quoted(c) for c in kept.columns if c.lower() not in ("rule", "verdict", "risk")]
    row = kept.select(F.struct(*columns).alias("row"), quoted(url_col).alias("url"), "host", "path")
    row = row.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model.trees is None:
        scored = row.withColumn("risk", F.lit(float(model.base_rate)))
    else:
        table, _ = _features(_risks(row, model.rates, model.base_rate))
        scored = model.trees.transform(table).withColumn("risk", vector_to_array("probability")[1])
    allowed = [r.pattern for r in rules if r.allow]
    by_rule = F.when(F.col("rule").isin(allowed), "allow").otherwise("block")
    by_trees = F.when(F.col("risk") >= threshold, "block").otherwise("allow")
    return scored.select("row.*", "rule", F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_trees).alias("verdict"), "risk")
