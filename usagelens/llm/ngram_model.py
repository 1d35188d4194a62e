"""Language model scores from word pairs counted over the whole corpus.

The model grows with the corpus and is never in one place. Documents are taken
in blocks of a few megabytes. Each block sends the hashes of its distinct words
and word pairs, with their counts in training documents, to the shards that these
hashes fall into. A shard adds up the counts of all blocks and answers each block
with the totals of what it sent. However frequent a pair is, a block sends it once.
Blocks are stored as numbered words when they are first cut, so that the answers
find the same blocks again, whatever the cluster looks like by then.

From the answers a block makes a trie of the pairs that it needs: a level of words
with their probabilities, and a level of followers. Pointers from words to
followers rise, and so do the followers within a context, so both are Elias-Fano
sequences; a pair is looked up by successor search among the followers of its
context. Probabilities are smoothed and quantised. Levels lie in a shared folder
and are mapped into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.elias_fano import EliasFano
from usagelens.llm.text import mix64, quoted, split_words, text_blocks, word_hashes
from usagelens.llm.warc import open_store
from usagelens.sources.sinks import workspace_dir

BLOCK_BYTES = 8 << 20
#: Words of evidence that the word's own frequency counts for, against its counts after a context.
PRIOR = 500.0
#: Steps of a quantised probability in one power of ten.
STEPS = 2048
_END = np.uint64(0x2545F4914F6CDD1D)


def _save(store: fs.FileSystem, path: str, parts: dict[str, np.ndarray], compression: str | None = None) -> None:
    batch = pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.large_binary()) for v in parts.values()], list(parts))
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with store.open_output_stream(path) as out, pa.ipc.new_file(out, batch.schema, options=options) as writer:
        writer.write_batch(batch)


def _open(store: fs.FileSystem, path: str) -> pa.RecordBatch:
    """Mapped from a local or mounted folder; from another store it is read."""
    file = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    return pa.ipc.open_file(file).get_batch(0)


def _part(batch: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(batch[name][0].as_buffer(), kind)


@dataclass(frozen=True)
class Trie:
    """Words by number, each with its followers."""

    word_costs: np.ndarray
    backoff_costs: np.ndarray
    pointers: EliasFano
    followers: EliasFano
    pair_costs: np.ndarray

    @staticmethod
    def build(word_costs: np.ndarray, backoff_costs: np.ndarray, contexts: np.ndarray, words: np.ndarray, pair_costs: np.ndarray) -> Trie:
        """Costs are -log10 of probabilities; pairs must be sorted by context and word."""
        def quantised(costs: np.ndarray) -> np.ndarray:
            return np.minimum(np.round(costs * STEPS), 65535).astype(np.uint16)

        n = len(word_costs)
        pointers = np.searchsorted(contexts, np.arange(n + 1))
        return Trie(quantised(word_costs), quantised(backoff_costs), EliasFano.build(pointers),
                    EliasFano.build(contexts * n + words), quantised(pair_costs))

    def save(self, store: fs.FileSystem, path: str) -> None:
        parts = {"word_costs": self.word_costs, "backoff_costs": self.backoff_costs, "pair_costs": self.pair_costs}
        for name in ("pointers", "followers"):
            level = getattr(self, name)
            parts |= {f"{name}.size": np.array([level.size, level.low_bits]), f"{name}.low": level.low, f"{name}.high": level.high, f"{name}.ones": level.ones_before}
        _save(store, path, parts)

    @staticmethod
    def open(store: fs.FileSystem, path: str) -> Trie:
        batch = _open(store, path)

        def level(name: str) -> EliasFano:
            return EliasFano(*_part(batch, f"{name}.size", np.int64).tolist(), _part(batch, f"{name}.low", np.uint8),
                             _part(batch, f"{name}.high", np.uint64), _part(batch, f"{name}.ones", np.uint32))

        return Trie(_part(batch, "word_costs", np.uint16), _part(batch, "backoff_costs", np.uint16), level("pointers"), level("followers"),
                    _part(batch, "pair_costs", np.uint16))

    def costs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """-log10 of the probability of each word after its context."""
        n = len(self.word_costs)
        at = self.followers.successor(contexts * n + words)
        inside = (at >= self.pointers[contexts]) & (at < self.pointers[contexts + 1])
        slot = np.where(inside, at, 0)
        if len(self.pair_costs):
            inside &= self.followers[slot] == contexts * n + words
            known = self.pair_costs[slot].astype(np.int64)
        else:
            known = slot
        backed_off = self.backoff_costs[contexts].astype(np.int64) + self.word_costs[words]
        return np.where(inside, known, backed_off) / STEPS


@dataclass(frozen=True)
class _Block:
    """Documents of one block as numbered words, each document closed by an end, which also opens the next."""

    ids: pa.Array
    trains: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(rows: pa.RecordBatch, texts: pa.Array) -> _Block:
        words, starts = split_words(pc.ascii_lower(texts))
        offsets = starts + np.arange(len(texts) + 1)
        hashes = np.full(offsets[-1], _END)
        is_word = np.ones(len(hashes), bool)
        is_word[offsets[1:] - 1] = False
        hashes[is_word] = word_hashes(words)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        return _Block(rows["id"], rows["trains"].to_numpy(zero_copy_only=False), offsets, vocabulary, numbers)

    def save(self, store: fs.FileSystem, path: str) -> None:
        _save(store, path, {
            "ids": pc.fill_null(self.ids, 0).to_numpy(), "no_id": self.ids.is_null().to_numpy(zero_copy_only=False), "trains": self.trains,
            "offsets": self.offsets, "vocabulary": self.vocabulary, "words": self.words.astype(np.uint32)}, "zstd")

    @staticmethod
    def open(store: fs.FileSystem, path: str) -> _Block:
        batch = _open(store, path)
        ids = pa.array(_part(batch, "ids", np.int64), mask=_part(batch, "no_id", bool))
        return _Block(ids, _part(batch, "trains", bool), _part(batch, "offsets", np.int64), _part(batch, "vocabulary", np.uint64),
                      _part(batch, "words", np.uint32).astype(np.int64))

    def contexts(self) -> np.ndarray:
        """The word before each word."""
        return np.concatenate([[np.searchsorted(self.vocabulary, _END)], self.words[:-1]])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs as one number each, and how often training documents have them."""
        all_pairs = self.contexts() * len(self.vocabulary) + self.words
        found, place = np.unique(all_pairs, return_inverse=True)
        return found, np.bincount(place, weights=self.training_tokens(), minlength=len(found))

    def training_tokens(self) -> np.ndarray:
        return np.repeat(self.trains, np.diff(self.offsets))

    def hashes(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the vocabulary and of the pairs."""
        n = len(self.vocabulary)
        return self.vocabulary, mix64(self.vocabulary[pairs // n] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[pairs % n], 7)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """A task's rows in blocks of up to ``BLOCK_BYTES``, or one longer text."""
    for batch in batches:
        start = 0
        for texts in text_blocks(batch["text"], BLOCK_BYTES):
            yield _Block.of(batch.slice(start, len(texts)), texts)
            start += len(texts)


def _packed(values: np.ndarray) -> bytes:
    """Rising 64-bit integers as differences, byte by byte, which compresses well."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


_SENT = pa.schema([("shard", pa.int32()), ("block", pa.string()), ("pairs", pa.bool_()), ("hashes", pa.binary()), ("counts", pa.binary())])
_TOTALS = "block string, shard int, pairs boolean, counts binary, tokens long, vocabulary long"


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers of a task's shards, whose rows follow each other."""
    number, parts = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(batch) else np.zeros(0, np.int64)
        for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(batch)]):
            if parts and shards[start] != number:
                yield from _answer(pa.Table.from_batches(parts)).to_batches()
                parts = []
            number = shards[start]
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield from _answer(pa.Table.from_batches(parts)).to_batches()


def _answer(shard: pa.Table) -> pa.Table:
    """Totals over all blocks for everything that the blocks sent to one shard."""
    out = []
    for kind in (False, True):
        rows = shard.filter(pc.equal(shard["pairs"], kind))
        hashes = [_unpacked(x) for x in rows["hashes"].to_pylist()]
        if not hashes:
            continue
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["counts"].to_pylist()])
        known, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(place, weights=counts, minlength=len(known)).astype(np.int64)
        ends = np.cumsum([len(h) for h in hashes])
        number = shard["shard"][0].as_py()
        for block, part in zip(rows["block"].to_pylist(), np.split(place, ends[:-1])):
            out.append((block, number, kind, totals[part].tobytes(), 0, 0))
        if not kind:
            out.append(("all", number, kind, b"", int(totals.sum()), int((totals > 0).sum())))
    types = [pa.string(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.int64()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["block", "shard", "pairs", "counts", "tokens", "vocabulary"])


def score(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` under a model of the rows for which ``trains`` is true.

    Tokens are words with A-Z in lower case, and an end. Returns ``id_col``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` and ``score``: log10 probabilities of the text from single
    words, and from each word after the one before it. A null text counts as empty and has
    an end only. Without training rows all tokens are unknown; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = workspace_dir(spark, "ngrams")
    rows = docs.select(quoted(id_col).cast("long").alias("id"), quoted(text_col).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    size = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(size, docs.count() // 5_000)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(f"{root}/blocks")
        task = TaskContext.get().partitionId()
        for number, block in enumerate(_blocks(batches)):
            name = f"{task}-{number}"
            block.save(store, f"{root}/blocks/{name}")
            pairs, pair_counts = block.pairs()
            counts = np.bincount(block.words, weights=block.training_tokens(), minlength=len(block.vocabulary)), pair_counts
            found = []
            for kind, hashes, count in zip((False, True), block.hashes(pairs), counts):
                order = np.argsort(hashes)
                hashes, count = hashes[order], count[order].astype(np.uint32)
                shard = _shard(hashes, shards)
                cuts = np.flatnonzero(np.diff(shard, prepend=-1)).tolist()
                found += [(int(shard[a]), name, kind, _packed(hashes[a:b]), count[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(hashes)])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _SENT)], schema=_SENT)

    sent = rows.mapInArrow(send, "shard int, block string, pairs boolean, hashes binary, counts binary")
    totals = sent.repartition(size, "shard").sortWithinPartitions("shard").mapInArrow(_answers, _TOTALS)
    totals.repartition(size, "block").write.partitionBy("block").parquet(f"{folder}/totals")
    stored = spark.read.schema(_TOTALS).parquet(f"{folder}/totals")
    tokens, vocabulary = stored.filter("block = 'all'").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(f"{root}/levels")
        for name in (name for batch in batches for name in batch["block"].to_pylist()):
            block = _Block.open(store, f"{root}/blocks/{name}")
            pairs, _ = block.pairs()
            table = pq.read_table(f"{root}/totals/block={name}", filesystem=store, columns=["shard", "pairs", "counts"], partitioning=None).sort_by("shard")
            found = []
            for kind, hashes in zip((False, True), block.hashes(pairs)):
                total = np.frombuffer(b"".join(table.filter(pc.equal(table["pairs"], kind))["counts"].to_pylist()), np.int64)
                count = np.empty(len(hashes))
                count[np.argsort(hashes)] = total
                found.append(count)
            words, together = found
            p = (words + 0.5) / (tokens + 0.5 * (vocabulary + 1))
            seen = np.flatnonzero(together > 0)
            context, word = np.divmod(pairs[seen], len(words))
            trie = Trie.build(-np.log10(p), -np.log10(PRIOR / (words + PRIOR)), context, word,
                              -np.log10((together[seen] + PRIOR * p[word]) / (words[context] + PRIOR)))
            path = f"{root}/levels/{name}-{xxhash.xxh3_64_hexdigest(str(id(trie)))}.trie"
            trie.save(store, path)
            cost = Trie.open(store, path).costs(block.contexts(), block.words)
            starts = block.offsets[:-1]
            yield pa.RecordBatch.from_arrays([
                block.ids, pa.array(np.diff(block.offsets)),
                pa.array(np.add.reduceat((words[block.words] > 0).astype(np.int64), starts)), pa.array(np.full(len(starts), tokens, np.int64)),
                pa.array(np.add.reduceat(np.log10(p)[block.words], starts)), pa.array(-np.add.reduceat(cost, starts)),
            ], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    names = stored.filter("block != 'all'").select("block").distinct()
    scored = names.repartition(shards).mapInArrow(rate, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards in the order of the hashes, equally wide."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
