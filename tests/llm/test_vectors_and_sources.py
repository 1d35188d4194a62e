"""Vector codes and the source audit against direct computations."""

import collections
import hashlib
import re

import numpy as np
import pytest

from usagelens.llm import source_audit, vector_codes


def direct_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry in each round."""
    rows = {i: [[int(np.floor(256 * x)) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for i, v in sorted(vectors.items())}
    books = [[r[p] for r in list(rows.values())[:entries]] for p in range(parts)]

    def assigned():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return {i: [min((far(r[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, r in rows.items()}

    for _ in range(rounds):
        found = assigned()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [rows[i][p] for i in rows if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = assigned()
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("rounds", [2, 6])
def test_vector_codes_equal_a_comparison_with_every_entry(spark, rounds):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1, (12, 16))
    vectors = {i: (centres[i % 12] + rng.normal(0, 0.1 + i % 3 / 5, 16)).tolist() for i in range(400)}
    vectors |= {400: vectors[7], 401: vectors[7], 402: [1e5] * 16}
    bad = [(500, None, 1), (501, [float("nan")] * 16, 1), (502, [None] + [0.0] * 15, 1), (503, [float("-inf")] * 16, None), (504, [], 1)]
    rows = [(i, v, None if i % 5 == 0 else i % 3) for i, v in vectors.items()]
    table = spark.createDataFrame([(*r, "own") for r in rows + bad], "vec_id long, embedding array<double>, label int, code string")
    coded, book = vector_codes.compress(table, parts=4, entries=20, rounds=rounds)
    books, expected = direct_codes(vectors, 4, 20, rounds)
    found = {r["vec_id"]: r for r in coded.collect()}
    assert book.tolist() == books and {i: (r["code"], r["error"]) for i, r in found.items()} == expected
    by_label = collections.Counter()
    for i, _, label in rows:
        by_label[label] += expected[i][1]
    assert all(found[i]["label_error"] == by_label[label] for i, _, label in rows)
    assert vector_codes.codebook_digest(book) == hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()


def test_vector_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 16, None), (2, [2.0] * 16, None)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in vector_codes.compress(table)[0].orderBy("vec_id").collect()] == [(1, "00" * 16, 0, 0), (2, "01" * 16, 0, 0)]
    assert vector_codes.compress(table.limit(0))[0].count() == 0


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(1)
    parts, book = rng.integers(-300, 300, (5000, 4)), rng.integers(-300, 300, (64, 4))
    code, second, stamp = np.zeros(5000, np.uint8), np.zeros(5000), np.zeros(5000, np.uint8)
    assert vector_codes.nearest(parts, book[None], code, second, stamp) == 5000
    history = np.stack([book, book + rng.integers(-3, 4, book.shape)])
    assert vector_codes.nearest(parts, history, code, second, stamp) < 1500
    direct = ((parts[:, None].astype(np.int64) - history[-1]) ** 2).sum(axis=2)
    assert (code == direct.argmin(axis=1)).all()


def test_pair_distances_equal_a_dense_computation():
    rng = np.random.default_rng(2)
    for n, width in ((1, 5), (2, 1), (5, 40), (21, 300), (33, 7)):
        counts = rng.integers(1, 50, (n, width)) * (rng.random((n, width)) < rng.random(width) ** 3)
        counts[rng.integers(0, n, width), np.arange(width)] += 1
        totals = counts.sum(axis=1) + 5 * width
        rows, columns = np.nonzero(counts)
        tree = source_audit.CountTree.build(rows, columns, n, width)
        found = source_audit.pair_distances(tree, source_audit.shares(counts[rows, columns], totals[rows]), source_audit.shares(np.zeros(n, np.int64), totals))
        share = np.array([[1 + 10**9 * (int(c) + 5) // int(t) for c in row] for row, t in zip(counts, totals)])
        assert (found == np.triu(np.abs(share[:, None] - share[None]).sum(axis=2), 1)).all()


def direct_audit(rows, min_docs, top):
    terms = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    seen = collections.defaultdict(collections.Counter)
    for lang, source, text in [[x or "" for x in r] for r in rows]:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        terms[lang][source].update(words)
        seen[lang].update(set(words))
    out = set()
    for lang, sources in terms.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), collections.Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, c in sources.items():
            pair = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(whole[t] - own[s][t], t) for t in kept if c[t] and own[s][t] > whole[t]]
            for part, found in (("pair", pair), ("term", sorted(term, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())))}
    return out


def test_source_audit_equals_a_direct_computation(spark):
    """Made-up texts in a few languages and sources, with null columns, empty texts and a language without kept terms."""
    rng = np.random.default_rng(3)
    words = ["The", "the", "Ärger", "é", "日本", "🙂x", "a1b", "don't", "ÉTÉ", "x" * 3000, *[f"w{chr(97 + i)}" for i in range(26)]]
    rows = [(["en", "de", None, "en"][i % 4], f"s{rng.integers(0, 6)}" if i % 9 else None, " ".join(rng.choice(words, rng.integers(0, 40)))) for i in range(300)]
    rows += [("fr", "s1", "un"), ("fr", "s2", None), ("de", "quiet", ""), ("en", "s1", rows[0][2] * 50)] + rows[:3]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int")
    for top in (5, 50):
        assert {tuple(r) for r in source_audit.audit(table, min_docs=20, top=top).collect()} == direct_audit(rows, 20, top)
    assert source_audit.audit(table.limit(0)).count() == 0
