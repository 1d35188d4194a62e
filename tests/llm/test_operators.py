"""Corpus operators against direct computations over small made-up rows."""

import collections
import os
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import fingerprints, language, merge_dropout, mixing, near_duplicates, ngram_model, repetition, sharding, url_filter, warc
from usagelens.llm.elias_fano import EliasFano
from usagelens.sources.sinks import workspace_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) + "." * (i % 9 == 8) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: prose, exact and near copies, empty, null, blank and very long texts, null columns."""
    base = prose(1, 200)
    texts = [base, base, base.replace(base.split()[70], "changed"), "", None, " \n ", "hello", "hello", prose(2, 30_000), "x" * 50_000,
             "again and again it goes on. " * 40, *[prose(s, 120) for s in range(10, 40)]]
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_longest_repeats_equal_direct_comparison():
    rng = np.random.default_rng(0)
    for _ in range(60):
        s = np.append(rng.integers(0, 3, rng.integers(0, 25)), 9).tolist()
        for i, found in enumerate(repetition.longest_repeats(np.array(s))):
            assert found == max([k for j in range(len(s)) if j != i for k in range(len(s)) if s[i:i + k] == s[j:j + k] and max(i, j) + k <= len(s)], default=0)


def test_repetition_rules(spark, docs):
    found = {r["doc_id"]: r for r in repetition.judge(docs).collect()}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        row = found[i]
        assert (row["n_words"], row["n_repeat_words"], row["word_chars"]) == (len(words), len(inside), sum(map(len, words)))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
    assert found[0]["kept"] and found[8]["kept"] and not found[10]["kept"] and not found[4]["kept"]
    assert repetition.judge(docs.limit(0)).count() == 0


def test_a_passage_pasted_twice_fails(spark):
    """Made-up texts: number of words, and length of the passage in them that is found twice."""
    cases = {(1000, 150): False, (20_000, 3900): False, (20_000, 700): False, (20_000, 0): True, (20_000, 300): True, (100, 13): True}
    rows = []
    for i, (n, passage) in enumerate(cases):
        words = prose(60 + i, n - passage).split()
        rows.append((i, " ".join(words + words[:passage])))
    found = repetition.judge(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == list(cases.values())


def test_shards_are_gapless_and_keep_equal_texts_together(spark, docs):
    rows = sharding.shard(docs, 3).collect()
    assert len(rows) == docs.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    place = {r["doc_id"]: r["shard"] for r in rows}
    assert place[0] == place[1] and place[6] == place[7]
    hot = spark.range(3000).selectExpr("id AS doc_id", "IF(id < 2000, 'same', concat('t', id)) AS text")
    sizes = collections.Counter()
    for r in sharding.shard(hot, 4).collect():
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert sharding.shard(docs.limit(0)).count() == 0


def test_shards_of_few_uneven_items_come_out_even():
    sizes = np.random.default_rng(5).lognormal(8, 1.5, 400).round()
    packed = sharding.pack(np.column_stack([sizes, sizes // 6, np.ones(400)]), 7)
    loads = np.bincount(sharding.level(sizes, packed, 7), weights=sizes, minlength=7)
    assert loads.max() - loads.min() <= 2 * sharding.EVEN * loads.mean()
    assert sharding.level(np.array([5.0]), np.array([1]), 3).tolist() == [1]


def test_mix_reaches_every_target(spark, docs):
    rows = mixing.mix(docs).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, total = collections.Counter(), {}, {}
    for r in rows:
        source = sources[r["doc_id"]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        target[source], total[source] = r["target"], r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert abs(sum(target.values()) - sum(total.values())) < 1e-6
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_near_duplicate_classes(spark, docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i] for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 6, 8]
    assert all(found[i] == i for i in range(8, 41))


def linked_at(sets, least):
    """Smallest member of each set's class when all pairs with at least this weighted similarity are linked."""
    found = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if (sets[i] & sets[j]).total() >= least * (sets[i] | sets[j]).total():
                old, new = max(found[i], found[j]), min(found[i], found[j])
                found = [new if c == old else c for c in found]
    return found


def test_chained_near_duplicates_lie_between_two_comparisons_of_all_pairs(spark):
    """Made-up versions of a text, each an edit of an earlier one, with repeated rows and null ids among them."""
    rng = np.random.default_rng(5)
    texts = [prose(s, 150).split() for s in (50, 51)]
    for i in range(70):
        words = list(texts[rng.integers(0, len(texts))])
        at = int(rng.integers(0, 120))
        words[at:at + int(rng.integers(1, 14))] = [f"new{i}"]
        texts.append(words)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = [collections.Counter(tuple(t[j:j + 5]) for j in range(len(t) - 4)) for t in texts]
    odd = [(None, "no id"), (None, "no id"), (3, rows[3][1]), (None, rows[3][1])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows + odd, "doc_id long, text string")).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found if r["doc_id"] is not None}
    assert all(classes[i] == classes[c] for i, c in enumerate(linked_at(sets, 0.85)))
    loose = linked_at(sets, 0.5)
    assert all(loose[i] == loose[classes[i]] for i in classes)
    assert len(found) == len(rows) + 4 and sum(r["kept"] for r in found) == len(set(classes.values())) + 1


def test_one_row_of_each_class_stays_and_is_mixed(spark):
    """Made-up rows with null and repeated ids, equal texts and a column named like an added one."""
    rows = [(None, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)), (7, prose(3, 60)), (7, prose(4, 60)), (7, prose(4, 60)), (8, None), (8, None)]
    table = spark.createDataFrame([(i, t, "s", "own") for i, t in rows], "doc_id long, text string, source string, kept string")
    left = near_duplicates.without_copies(table)

    def key(row):
        return row[0] or 0, row[1] or ""

    assert sorted((tuple(r)[:2] for r in left.collect()), key=key) == sorted(set(rows), key=key) and left.columns == table.columns
    mixed = mixing.mixed_documents(left).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in mixed), key=key) == sorted({r for r in rows if r[1]}, key=key)


def test_dart_signatures_agree_as_often_as_weighted_sets_overlap():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = np.repeat([1.0, 3.0, 2.0], 100), np.repeat([1.0, 1.5, 4.0], 100)
    signatures = near_duplicates.dart_signatures(np.tile(elements, 2), np.array([0, 300, 600]), 4096, np.concatenate([left, right]))
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.04


def test_elias_fano_access_and_successors():
    rng = np.random.default_rng(0)
    for top in (3, 1000, 10**9):
        values = np.sort(rng.integers(0, top, 500))
        level = EliasFano.build(values)
        assert (level[np.arange(500)] == values).all()
        asked = np.concatenate([values, rng.integers(0, top, 500)])
        assert (level.successor(asked) == np.searchsorted(values, asked)).all()


def test_scores_equal_direct_counts(spark, docs):
    folder = workspace_dir(spark, "test-docs")
    docs.write.parquet(folder)
    stored = spark.read.parquet(folder)
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") + [0] for i, t in texts_of(docs).items()}
    single, double = collections.Counter(), collections.Counter()
    for i, t in tokens.items():
        if i % 5:
            single.update(t)
            double.update(zip([0, *t], t))
    n, v = sum(single.values()), len(single)

    def p(w):
        return (single[w] + 0.5) / (n + 0.5 * (v + 1))

    for r in ngram_model.score(stored, stored["doc_id"] % 5 != 0).collect():
        t = tokens[r["doc_id"]]
        expected = sum(np.log10((double[h, w] + ngram_model.PRIOR * p(w)) / (single[h] + ngram_model.PRIOR)) for h, w in zip([0, *t], t))
        assert r["n_tokens"] == len(t) and r["n_known"] == sum(single[w] > 0 for w in t) and r["train_tokens"] == n
        assert r["base_score"] == pytest.approx(sum(np.log10(p(w)) for w in t)) and abs(r["score"] - expected) < 1e-3 * len(t)


def test_scores_survive_other_file_splits(spark, docs):
    """The cluster may have more or fewer cores, and so other splits, when the scores are read."""
    folder = workspace_dir(spark, "test-docs")
    docs.repartition(6).write.parquet(folder)
    stored = spark.read.parquet(folder)
    expected = {tuple(r) for r in ngram_model.score(stored, stored["doc_id"] % 5 != 0).collect()}
    scored = ngram_model.score(stored, stored["doc_id"] % 5 != 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert {tuple(r) for r in scored.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ngram_model.score(stored.limit(0), stored["doc_id"] > 0).count() == 0


def test_sketches_recover_the_differing_paragraphs(spark):
    sets = [([1, 2, 3], [2, 3, 4]), ([], []), (list(range(400)), list(range(200, 700))), ([5], [])]
    rows = spark.createDataFrame([([f"p{x}" for x in a], [f"p{x}" for x in b]) for a, b in sets], "a array<string>, b array<string>")
    hashed = rows.selectExpr("transform(a, x -> xxhash64(x)) a", "transform(b, x -> xxhash64(x)) b")
    out = hashed.select("a", "b", fingerprints.differing_paragraphs(hashed["a"], hashed["b"]).alias("d")).collect()
    assert all(sorted(r["d"]) == sorted(set(r["a"]) ^ set(r["b"])) for r in out)


def test_pieces_decode_to_the_text():
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    texts = ["", " ", " a  b\n\nc", "▁", "日本 🙂 <s>", prose(3, 300), "x" * 3000]
    plain = merge_dropout.MergeDropoutEncoder(model, 0.0)
    library = merge_dropout.SentencePieceProcessor(model_proto=model)
    assert [i.tolist() for i, t in zip(plain.encode(texts), texts) if "▁" not in t] == [library.encode(t) for t in texts if "▁" not in t]
    one, other = merge_dropout.MergeDropoutEncoder(model, 0.2, 1), merge_dropout.MergeDropoutEncoder(model, 0.2, 2)
    assert [one.decode(i) for i in one.encode(texts)] == texts
    assert one.encode(texts)[5].tolist() != other.encode(texts)[5].tolist()
    words = prose(3, 300).split() + ["x" * 48]
    for share in (0.2, 0.9, 1.0):
        tool, keys = merge_dropout.MergeDropoutEncoder(model, share), np.arange(len(words), dtype=np.uint64)
        assert [np.frombuffer(b, np.int32).tolist() for b in tool.merge_many(words, keys)[0]] == [tool.merge_one(w, int(k)) for w, k in zip(words, keys)]


def test_dropout_splits_a_word_anew_wherever_it_stands(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    tool = merge_dropout.MergeDropoutEncoder(model)
    alone = [tool.encode(["water"], np.array([row]))[0].tobytes() for row in range(2000)]
    assert len(set(alone)) > 8
    ways, said = [], tool.vocabulary.said
    for piece in tool.encode(["water " * 2000], np.array([7]))[0].tolist():
        if said[piece].startswith(b" "):
            ways.append([])
        ways[-1].append(piece)
    assert len(set(map(tuple, ways))) > 8
    together = tool.encode(["some water"] * 50 + ["water"] * 2000, np.append(np.arange(50), np.arange(2000)))
    assert [ids.tobytes() for ids in together[50:]] == alone
    rows = spark.createDataFrame([(1, prose(3, 100), copy) for copy in (1, 2, 3)], "doc_id long, text string, copy int")
    found = merge_dropout.encode_documents(rows, model, copy_col="copy").collect()
    assert len({tuple(r["pieces"]) for r in found}) == 3 and all(r["lossless"] for r in found)


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "é" * 9000)]
    folder = workspace_dir(spark, "test-warc")
    index = warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in warc.read(index, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    assert all(found[i]["payload_digest"] == warc.digest_of((h or "").encode()) and found[i]["payload_bytes"] == len((h or "").encode()) for i, _, h in pages)
    assert warc.read(index.filter("page_id = 5"), folder).first()["payload"] == ("é" * 9000).encode()


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "LEAST_TASK", 2_000)
    folder = workspace_dir(spark, "test-warc")
    index = warc.write(spark.createDataFrame([(i, "http://a/", prose(i, 100)) for i in range(60)], "page_id long, url string, html string"), folder)
    found = warc.read(index, folder).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["page_id"] for r in found) == list(range(60)) and len({r["task"] for r in found}) > 3
    assert warc.read(index.limit(0), folder).count() == 0


def test_the_next_document_follows_in_order_of_ids(spark):
    for ids in ([], [7], [3, -5], [*range(0, 900, 7), 10**15, -(10**12)]):
        rows = spark.createDataFrame([(i, f"t{i}" if i % 5 else None) for i in ids], "doc_id long, text string")
        texts = {i: f"t{i}" if i % 5 else "" for i in ids}
        order = sorted(ids)
        expected = {i: (texts[i], texts[n]) for i, n in zip(order, order[1:] + order[:1])}
        assert {r["id"]: (r["text"], r["next_text"]) for r in fingerprints.with_next(rows).collect()} == expected


def test_every_mark_counts_in_a_fingerprint(spark):
    texts = ["", "?!", "...", "a", "a.", "!a", "a?b", "a. b"]
    digests = fingerprints.paragraph_digests(F.col("text"))
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.fingerprint(digests).alias("f")).collect()
    assert len({r["f"] for r in found}) == len(texts)


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("net/", False), url_filter.Rule("example.net/en/", True)]
    urls = [(1, "http://www.Example.net/en/x"), (2, "http://a.net/en"), (3, "http://anet/en"), (4, None), (5, "no url"), (6, "http://x.org?a://b")]
    known = spark.createDataFrame([(f"http://{'casino' if i % 2 else 'news'}.org/{i}", bool(i % 2)) for i in range(80)], "url string, blocked boolean")
    model = url_filter.train(known)
    found = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(urls, "page_id long, url string"), rules, model).collect()}
    assert [found[i]["rule"] for i in range(1, 7)] == ["example.net/en/", "net/", None, None, None, None]
    assert found[1]["verdict"] == "allow" and found[6]["host"] == "x.org" and found[4]["host"] == found[5]["path"] == ""
    new = spark.createDataFrame([(1, "http://casino.org/90"), (2, "http://news.org/91")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judge(new, rules, model).orderBy("page_id").collect()] == ["block", "allow"]


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and house water bread".split(), "de": "der und das haus wasser brot".split()}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[lang], 20)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.filter("doc_id < 40"))
    found = language.identify(table.filter("doc_id >= 40"), model)
    assert found.filter("lang != lang_pred").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.identify(table, language.train(table.limit(0))).select("lang_pred").distinct().count() == 1


def test_a_training_sample_has_every_language(spark):
    """Made-up labelled texts: one text repeated very often, and a rare language."""
    rows = spark.range(20_020).selectExpr("id AS doc_id", "IF(id < 20000, 'the same text', concat('ein haus ', id)) AS text", "IF(id < 20000, 'en', 'de') AS lang")
    keyed = rows.selectExpr("text", "lang", "xxhash64(doc_id, text) AS key")
    found = collections.Counter(r["lang"] for r in language.sampled(keyed, {"en": 20_000, "de": 20}, 2000, 100).collect())
    assert found["de"] == 20 and 1800 < found["en"] < 2200
    model = language.train(rows, max_texts=20)
    assert model.languages == ["de", "en"] and np.ptp(model.log_probability[0][:-1]) > 0
    assert np.exp(model.log_prior[0]) == pytest.approx(20 / 20_020)


def test_a_filter_on_the_language_does_not_predict_it_twice(spark):
    docs = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")])],
                                 "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs)).filter("lang_pred != 'und' and score >= 0.5")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r.doc_id, r.lang_pred) for r in found.collect()} == {(0, "en"), (1, "de")}
