"""Quality rules on repeated text, found with a suffix array over the words of each document.

Suffixes of a document's word sequence are sorted by prefix doubling. Two
neighbours in that order share their longest common prefix (LCP); a suffix's
deepest LCP interval therefore has the larger of its two LCPs as its value, and
that is the longest substring starting there that occurs again. Those spans are
united, and a document fails when they cover too much of it or when one of them
is too long. Documents of one block are sorted together, in numpy; every word
carries its document, so that no repeat reaches over a document's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import per_text, quoted, split_words, text_blocks, utf8, with_fields

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

_FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "repeated_fraction": "double", "longest_repeat": "long",
    "repeated_spans": "array<struct<first_word:long,n_words:long>>",
}


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the rules; lengths are in words."""

    min_words: int = 50
    #: most words, in percent, that may lie in three-word windows found more than once
    max_window_percent: int = 50
    #: a repeated substring counts from this length on
    min_repeat: int = 8
    #: largest share of the words that repeated substrings may cover
    max_repeated_fraction: float = 0.4
    #: longest repeated substring allowed, as a share of the words; two copies cover twice as
    #: much, so this decides on pasted passages only well below half of the share above
    max_repeat_share: float = 0.1
    #: a repeat up to the first length is never too long (a phrase in a short text), one above the second always is
    repeat_bounds: tuple[int, int] = (16, 500)


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position of ``symbols``: length of the longest substring starting there that starts elsewhere too.

    The last symbol must be unlike all others.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(symbols, kind="stable")
    new = np.ones(n, bool)
    new[1:] = np.diff(symbols[order]) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank.astype(np.int32)], 1
    while True:
        # slots of the order whose first ``step`` symbols occur more than once
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            break
        at = order[open_]
        group = rank[at]
        key = group * (n + 1) + rank[np.minimum(at + step, n - 1)]
        by = np.argsort(key, kind="stable")
        order[open_] = at = at[by]
        new[open_[1:]] |= np.diff(key[by]) != 0
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new[open_], open_, 0))
        levels.append(rank.astype(np.int32))
        step *= 2
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        common += (level[np.minimum(a + common, n - 1)] == level[np.minimum(b + common, n - 1)]).astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    longest[order] = np.maximum(np.append(common, 0), np.append(0, common))
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in the union of the spans that start at each position with these lengths."""
    here = np.arange(len(lengths))
    return np.maximum.accumulate(here + lengths) > here


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters)] = 1
    return table


_IS_SYMBOL = _flags(SYMBOLS)
#: bytes that start a character of a word
_IS_WORD_CHARACTER = 1 - _flags(BLANKS + bytes(range(0x80, 0xC0)))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    data, starts = utf8(texts)
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    docs = len(texts)
    ids = words.dictionary_encode()
    # each document's words, then an end that is found nowhere else
    ends = offsets[1:] + np.arange(docs)
    symbols = np.zeros(len(words) + docs, np.int64)
    is_word = np.ones(len(symbols), bool)
    is_word[ends] = False
    doc_of = np.repeat(np.arange(docs), n_words)
    width = len(ids.dictionary) + 1
    symbols[is_word] = doc_of * width + ids.indices.to_numpy(zero_copy_only=False)
    symbols[ends] = np.arange(1, docs + 1) * width - 1
    longest = longest_repeats(symbols)[is_word]
    windows = covered(np.where(longest >= 3, 3, 0))
    long_enough = np.where(longest >= rules.min_repeat, longest, 0)
    inside = covered(long_enough)
    n_window, n_inside = per_text(windows, offsets), per_text(inside, offsets)
    most = np.zeros(docs, np.int64)
    if len(longest):
        some = n_words > 0
        most[some] = np.maximum.reduceat(long_enough, offsets[:-1][some])
    base_failed = (n_words < rules.min_words) | (100 * n_window > rules.max_window_percent * n_words)
    share = n_inside / np.maximum(n_words, 1)
    kept = ~base_failed & (share <= rules.max_repeated_fraction) & (most <= np.clip(rules.max_repeat_share * n_words, *rules.repeat_bounds))
    first = inside & ~np.append(False, inside[:-1])
    first[offsets[:-1][n_words > 0]] = inside[offsets[:-1][n_words > 0]]
    begin = np.flatnonzero(first)
    run = per_text(inside, np.append(begin, len(inside)))
    spans = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(per_text(first, offsets))).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(begin - offsets[doc_of[begin]]), pa.array(run)], ["first_word", "n_words"]),
    )
    columns = [n_words.astype(np.int64), per_text(_IS_WORD_CHARACTER[data], starts), per_text(_IS_SYMBOL[data], starts),
               np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64), n_window, base_failed, kept, share, most]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns] + [spans], list(_FIELDS))


def judge(docs: DataFrame, text_col: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Every row of ``docs`` with the measures and verdict of the repetition rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows found more
    than once), ``base_failed`` (too few words, or too many in such windows),
    ``kept``, ``repeated_fraction``, ``longest_repeat`` and ``repeated_spans``
    (word positions of the united repeats). Texts are read whole. A null or empty
    text has no words and fails. Repeated rows are judged alike; input columns of
    these names are replaced; an empty table gives an empty result.
    """
    fields = ",".join(f"{n}:{t}" for n, t in _FIELDS.items())

    @F.arrow_udf(f"struct<{fields}>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_measure(block, rules) for block in text_blocks(texts)])

    return with_fields(docs, measure(quoted(text_col)), list(_FIELDS))
