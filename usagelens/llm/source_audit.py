"""How far the sources of a language differ in the words that they use.

Counts of terms form one matrix per language, a row for each source and a column for
each term, most of it zeros. Tasks take blocks of columns and hold them as quadtrees: a
node has a bit for each quadrant, set if it has a count, and children are found by
counting the bits before. To add up the distances of all pairs of sources, the two rows
of blocks of a pair go down the tree together. Where both quadrants are empty, all their
terms have the same share in a source, so the distance is the number of columns times
the difference of the two shares. Only where a count is, the walk goes on to single cells.

Shares are whole numbers of billionths, so results are exact and always the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.text import quoted, split_words, text_blocks, utf8
from usagelens.sources.sinks import materialized

#: Added to each count, so that no share is zero.
PRIOR = 5
BLOCK_TERMS = 1024
#: Node pairs that are followed at once, and results that a task holds before it passes them on.
_WALKED, _HELD = 1 << 19, 1 << 22
_BLOCK_BYTES = 8 << 20
#: What each byte of a text becomes: ASCII letters in lower case and all of other characters stay, the rest is blank.
_IN_TERMS = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / total), by long division so that nothing overflows."""
    rest, share = counts.astype(np.int64) + PRIOR, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        digits = rest * 1000 // totals
        rest, share = rest * 1000 - digits * totals, share * 1000 + digits
    return share + 1


@dataclass(frozen=True)
class CountTree:
    """Square tiles of a matrix side by side, each a quadtree of ``height`` levels over its cells with a count."""

    height: int
    columns: int
    bits: list[np.ndarray]
    before: list[np.ndarray]
    order: np.ndarray

    @staticmethod
    def build(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> CountTree:
        """``rows`` and ``columns`` of the cells with a count, each once; every column needs one."""
        height = max(1, int(n_rows - 1).bit_length())
        codes = columns >> height
        for level in reversed(range(height)):
            codes = codes * 4 + (rows >> level & 1) * 2 + (columns >> level & 1)
        order = np.argsort(codes)
        codes, bits = codes[order], []
        for _ in range(height):
            parents, place = np.unique(codes >> 2, return_inverse=True)
            level = np.zeros(4 * len(parents), bool)
            level[place * 4 + (codes & 3)] = True
            bits.append(level)
            codes = parents
        bits.reverse()
        return CountTree(height, n_columns, bits, [np.cumsum(b) - b for b in bits], order)

    def child(self, level: int, node: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """Number of the child in the next level, -1 for an empty quadrant or below one."""
        at = np.maximum(node, 0) * 4 + quadrant
        return np.where((node >= 0) & self.bits[level][at], self.before[level][at], -1)


def pair_distances(tree: CountTree, cell_shares: np.ndarray, empty_shares: np.ndarray) -> np.ndarray:
    """For each pair of rows (upper triangle) the sum over all columns of the difference of their shares.

    ``cell_shares`` follow the cells given to the tree, ``empty_shares`` are a row's where it has no count.
    """
    n, height = len(empty_shares), tree.height
    leaves = cell_shares[tree.order]
    distance = np.zeros(n * n, np.int64)
    empty = [np.zeros((1 << level, 1 << level), np.int64) for level in range(height + 1)]
    tiles = np.arange(-(-tree.columns >> height))
    waiting = [(0, tiles, tiles, np.zeros_like(tiles), np.zeros_like(tiles), tiles)] if tree.columns else []
    half = [x.ravel() for x in np.meshgrid([0, 1], [0, 1], [0, 1], indexing="ij")]
    while waiting:
        level, a, b, row_a, row_b, column = waiting.pop()
        if len(a) > _WALKED:
            waiting += [(level, *[x[i:i + _WALKED] for x in (a, b, row_a, row_b, column)]) for i in range(0, len(a), _WALKED)]
            continue
        if level == height:
            share_a = np.where(a >= 0, leaves[a], empty_shares[row_a])
            share_b = np.where(b >= 0, leaves[b], empty_shares[row_b])
            np.add.at(distance, row_a * n + row_b, np.abs(share_a - share_b))
            continue
        i, j, k = [np.tile(h, len(a)) for h in half]
        a, b, row_a, row_b, column = [np.repeat(x, 8) for x in (a, b, row_a, row_b, column)]
        a, b = tree.child(level, a, i * 2 + k), tree.child(level, b, j * 2 + k)
        row_a, row_b, column = row_a * 2 + i, row_b * 2 + j, column * 2 + k
        level += 1
        size = 1 << height - level
        width = np.clip(tree.columns - column * size, 0, size)
        inside = (row_a <= row_b) & (row_b * size < n) & (width > 0) & ((row_a < row_b) | (size > 1))
        uniform = inside & (a < 0) & (b < 0)
        np.add.at(empty[level], (row_a[uniform], row_b[uniform]), width[uniform])
        on = inside & ~uniform
        waiting.append((level, a[on], b[on], row_a[on], row_b[on], column[on]))
    rows = np.arange(n)
    columns = sum(e[rows[:, None] >> height - level, rows[None, :] >> height - level] for level, e in enumerate(empty))
    return np.triu(distance.reshape(n, n) + columns * np.abs(empty_shares[:, None] - empty_shares[None, :]), 1)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's blocks of columns, for each language and ordered pair of its sources."""
    held: dict[str, tuple[pa.Array, np.ndarray]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, (names, total) in held.items():
            for one, row in enumerate(total + total.T):
                others = np.flatnonzero(np.arange(len(row)) != one)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(others), pa.string()), pa.array([names[one].as_py()] * len(others), pa.string()),
                                                  names.take(pa.array(others)), pa.array(row[others])], ["lang", "source", "item", "value"])
        held.clear()

    for batch in batches:
        for i, lang in enumerate(batch["lang"].to_pylist()):
            sources = batch["sources"][i].values
            names, totals = sources.field("source"), sources.field("total").to_numpy() + PRIOR * batch["terms"][i].as_py()
            columns = batch["columns"][i].values
            n_columns = len(columns) if columns is not None else 0
            if lang not in held:
                held[lang] = names, np.zeros((len(names), len(names)), np.int64)
            if n_columns:
                cells = columns.flatten()
                rows = pc.index_in(cells.field("source"), value_set=names).to_numpy().astype(np.int64)
                widths = pc.list_value_length(columns).to_numpy()
                # columns with few and with like sources side by side leave larger quadrants empty
                first = rows[np.cumsum(widths) - widths]
                place = np.empty(n_columns, np.int64)
                place[np.lexsort((first, widths))] = np.arange(n_columns)
                tree = CountTree.build(rows, np.repeat(place, widths), len(names), n_columns)
                held[lang][1][:] += pair_distances(tree, shares(cells.field("n").to_numpy(), totals[rows]), shares(np.zeros(len(names), np.int64), totals))
            if sum(t.size for _, t in held.values()) > _HELD:
                yield from passed_on()
    yield from passed_on()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in a row, and where each text's start: every byte of a character between terms becomes a blank."""
    data, offsets = utf8(texts)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_IN_TERMS[data])))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each term in each source, block by block."""
    for batch in batches:
        groups = pa.table([batch["lang"], batch["source"]], ["lang", "source"])
        known = groups.group_by(["lang", "source"]).aggregate([])
        number = groups.append_column("row", pa.array(np.arange(len(groups)))).join(
            known.append_column("group", pa.array(np.arange(len(known)))), ["lang", "source"]).sort_by("row")["group"].to_numpy()
        at = 0
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            words, offsets = _words(block)
            coded = words.dictionary_encode()
            size = max(1, len(coded.dictionary))
            in_text, times = np.unique(np.repeat(np.arange(len(block)), np.diff(offsets)) * size + coded.indices.to_numpy(), return_counts=True)
            pairs, place = np.unique(number[at + in_text // size] * size + in_text % size, return_inverse=True)
            n, docs = np.bincount(place, times, len(pairs)).astype(np.int64), np.bincount(place, minlength=len(pairs))
            group = pa.array(pairs // size)
            yield pa.RecordBatch.from_arrays([
                known["lang"].combine_chunks().take(group), known["source"].combine_chunks().take(group), coded.dictionary.take(pa.array(pairs % size)),
                pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])
            at += len(block)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``n``, ``docs`` and ``cells`` (count per source) of every term; ``docs`` has ``lang``, ``source`` and ``text``."""
    found = docs.select("lang", "source", "text").mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
    cells = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return cells.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The same as :func:`shares`, as a column."""
    wide = "decimal(20,0)"
    return F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + PRIOR).cast(wide), (total + PRIOR * terms).cast(wide)) + 1


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses.

    Terms are runs of letters and of characters beyond ASCII, A-Z in lower case; a
    language keeps those in at least ``min_docs`` of its rows. A source's share of a term
    is ``1 + floor(10**9 * (count + 5) / (all counts + 5 * terms))``. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then
    by item). Part ``pair`` has every other source of the language and the summed
    difference of shares, 0 if no term is kept; part ``term`` the ``top`` terms whose share is
    above the language's, and by how much. Null columns count as empty text; a
    source without terms still takes part. An empty table gives an empty result.
    """
    given = docs.select(*[F.coalesce(quoted(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = materialized(term_counts(given).filter(F.col("docs") >= min_docs), "source-audit")
    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("cells").alias("c")).select("lang", "term", "lang_n", "c.source", "c.n")
    groups = given.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n")).unionByName(cells.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = materialized(langs.join(kept, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0))), "source-audit")

    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int")
    placed = terms.join(langs.select("lang", "terms"), "lang").select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "cells")
    columns = placed.groupBy("lang", "block").agg(F.collect_list("cells").alias("columns"))
    every = langs.select("lang", "sources", "terms", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    work = every.join(columns, ["lang", "block"], "left").select("lang", "sources", "terms", "columns")
    pairs = work.mapInArrow(_distances, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    known = langs.select("lang", "terms", "lang_total", F.explode("sources").alias("s")).select("lang", "terms", "lang_total", "s.source", "s.total")
    rated = cells.join(known, ["lang", "source"])
    above = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    overused = rated.select("lang", "source", F.col("term").alias("item"), above.alias("value")).filter("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select("*", rank).select(columns).unionByName(
        overused.withColumn("part", F.lit("term")).select("*", rank).filter(F.col("rank") <= top).select(columns))
