"""Toxicity scores on held-out texts, and the search against all cosines."""

import numpy as np
import pyarrow as pa

from usagelens.llm import toxicity
from tests.llm.test_operators import prose


def test_nearest_examples_equal_a_comparison_with_all():
    rng = np.random.default_rng(0)
    dense = rng.random((700, 40)) * (rng.random((700, 40)) < rng.random(40) ** 2 / 2)
    dense[5] = 0
    owner, term = np.nonzero(dense)
    norm = np.maximum(np.sqrt((dense**2).sum(axis=1)), 1e-300)
    vectors = toxicity.Vectors(np.searchsorted(owner, np.arange(701)), term, (dense / norm[:, None])[owner, term])
    index = toxicity.BlockIndex.build(vectors, 40)
    cosines = (dense / norm[:, None]) @ (dense / norm[:, None]).T
    for i in range(700):
        found, near = index.nearest(*vectors.row(i), 9)
        expected = np.sort(cosines[i][cosines[i] > 0])[::-1][:9]
        assert np.allclose(near, expected) and np.allclose(cosines[i][found], near)


def test_the_curve_rises_and_keeps_the_shares():
    votes, toxic = np.array([0.1, 0.2, 0.2, 0.5, 0.9, 1.0]), np.array([0, 1, 0, 0, 1, 1.0])
    known, shares = toxicity.monotone(votes, toxic, np.ones(6))
    assert known.tolist() == [0.1, 0.2, 0.5, 0.9, 1.0] and np.allclose(shares, [0, 1 / 3, 1 / 3, 1, 1])


def test_toxicity_of_held_out_texts(spark):
    """Made-up prose; toxic texts hold two of four made-up insults, one of them with changing endings."""
    rng = np.random.default_rng(1)
    insults, rows = ["blarg", "snurk", "fozzle"], []
    for i in range(600):
        words = prose(1000 + i, int(rng.integers(20, 120))).split()
        if i % 8 == 0:
            for word in rng.choice([*insults, "grumb" + prose(i, 1)[:3]], 2, replace=False):
                words.insert(int(rng.integers(0, len(words))), word.title() if i % 3 else word + "!")
        rows.append((i, " ".join(words), int(i % 8 == 0), "own"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, evidence string")
    model = toxicity.train(table.filter("doc_id < 400"), table)
    found = toxicity.judge(table.filter("doc_id >= 400"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in found) >= 196
    toxic = [r for r in found if r["predicted"]]
    assert np.mean([e % 8 == 0 for r in toxic for e in r["evidence"]]) > 0.9 and all(0 <= r["score"] <= 1 for r in found)
    small = toxicity.train(table.filter("doc_id < 400"), table, max_examples=40)
    assert 20 <= sum(small.toxic) <= 60 and set(small.weights[small.toxic == 1]) == {50 / 40}


def test_odd_texts_and_labels(spark):
    schema = "doc_id long, text string, toxic int"
    odd = spark.createDataFrame([(1, None, 0), (2, "", 1), (None, "x" * 100_000, None), (3, "12 !? \n", 7), (3, "word " * 50_000, 1)], schema)
    for training in (odd, odd.limit(0)):
        found = toxicity.judge(odd, toxicity.train(training, odd)).collect()
        assert len(found) == 5 and all(0 <= r["score"] <= 1 and r["evidence"] == [] for r in found)
    assert toxicity.judge(odd.limit(0), toxicity.train(odd, odd)).count() == 0
    assert toxicity._terms(pa.array(["Ab abcdef", ""]))[0].to_pylist() == ["ab", "abcdef", "", "abcd"]
