"""Subword encoding with seeded merge dropout, on the vocabulary of a SentencePiece BPE model.

Encoding starts from characters and always merges the best-scored adjacent pair,
the leftmost among equals, from an agenda. With dropout, each candidate merge is
skipped when a hash of the seed, the row, the word's place in its text and the step
of the agenda says so. A word is thus split anew wherever it stands, in finer pieces
than without dropout, and in the same way in every rerun. All ways decode to the text itself.

No piece goes on past the start of a word or holds a line break, so line breaks and
stretches (blanks and what follows up to the next blank) are encoded by themselves. The agendas of many short
stretches advance together, in numpy; a long stretch has a heap of its own. Each task
keeps what doesn't depend on dropout: the ids of a stretch without a skipped merge, and
in how many steps they are found. Only where one of these steps is skipped is it merged anew.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from usagelens.llm.text import mix64, quoted, text_blocks, with_fields

SPACE = "▁"
_STRETCH = re.compile(r" *[^ \n]+| +|\n")
#: Stretches up to this length are merged together with others, and kept; at most 64.
SHORT = 48
#: Stretches that a task keeps.
CACHE_ENTRIES = 300_000
#: The share of skipped merges is rounded to so many binary places.
DROPOUT_BITS = 16
_NEVER = np.int64(2**62)
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: By number of steps: the bits of these steps.
_FIRST = np.array([2**k - 1 for k in range(65)], np.uint64)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Vocabulary:
    """Pieces of a model as numbers: the ids of the model, then characters that only occur within pieces.

    Any other character is ``alone`` plus its code point and never merges.
    """

    def __init__(self, model_bytes: bytes):
        model = SentencePieceProcessor(model_proto=model_bytes)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = [-1] * 256
        self.said = [b""] * size
        self.number: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.said[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.number[piece] = i
                self.said[i] = piece.replace(SPACE, " ").encode()
        if -1 in self.bytes or any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.number):
            raise ValueError("the model needs all bytes as pieces, and no piece may go on past the start of a word or hold a line break")
        whole = list(self.number)
        self.pieces = size
        for character in sorted(set("".join(whole)) - set(whole)):
            self.number[character] = size + len(self.number)
        self.alone = max(self.number.values()) + 1
        self.within = {n: c for c, n in self.number.items() if n >= size}
        scores = np.array([model.get_score(i) for i in range(size)])
        #: place in the order of scores, best first; equal scores share it
        self.place = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        pairs = {(self.number[p[:k]], self.number[p[k:]]): self.number[p] for p in whole for k in range(1, len(p))
                 if p[:k] in self.number and p[k:] in self.number}
        self.merged = pairs
        keys = np.array([a * self.alone + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_results = np.append(keys[order], _NEVER), np.append(np.array(list(pairs.values()))[order], -1)

        #: number of every character; one that looks like the mark of a blank stays alone, or it would decode to a blank
        self.of_character = np.arange(0x110000) + self.alone
        for piece, n in self.number.items():
            if len(piece) == 1 and piece != SPACE:
                self.of_character[ord(piece)] = n
        self.of_character[ord(" ")] = self.number.get(SPACE, self.alone + ord(" "))

    def ids(self, numbers: Sequence[int]) -> list[int]:
        """Ids of the model; what is no piece is spelled in bytes."""
        found: list[int] = []
        for n in numbers:
            character = self.within.get(n) or (chr(n - self.alone) if n >= self.alone else None)
            found.extend([n] if character is None else [self.bytes[b] for b in character.encode("utf-8", "surrogatepass")])
        return found


class MergeDropoutEncoder:
    """Encodes and decodes with the model in ``model_bytes``; ``dropout`` is the share of merges to skip."""

    def __init__(self, model_bytes: bytes, dropout: float = 0.1, seed: int = 0):
        self.model_bytes, self.dropout, self.seed = model_bytes, dropout, seed
        self._share = round(dropout * 2**DROPOUT_BITS)
        #: ids of a stretch without a skipped step, and its number of steps
        self._kept: dict[str, tuple[bytes, int]] = {}

    def __reduce__(self):
        return MergeDropoutEncoder, (self.model_bytes, self.dropout, self.seed)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.model_bytes)

    def skips(self, keys: np.ndarray, part: np.ndarray | int = 0) -> np.ndarray:
        """Which of 64 steps to skip, as bits, for each key; ``part`` 0 has the first 64 steps, and so on."""
        if self._share >> DROPOUT_BITS:
            return np.full(len(keys), _FIRST[64])
        found = np.zeros(len(keys), np.uint64)
        keys = mix64(keys + np.asarray(part).astype(np.uint64) * SPREAD, self.seed)
        # from the last binary place of the share to its first, each bit stays set, or becomes so, by one toss
        for place in range(DROPOUT_BITS):
            if self._share >> place & 1:
                found |= mix64(keys, place)
            elif self._share & ((1 << place) - 1):
                found &= mix64(keys, place)
        return found

    def merge_one(self, stretch: str, key: int = 0) -> list[int]:
        """Ids of one stretch, from an agenda in a heap; ``key`` draws the steps to skip."""
        words, codes = self.vocabulary, _codes(stretch)
        # a merge makes two new candidates at most
        tosses = np.arange(3 * len(codes) // 64 + 1)
        skips, step = self.skips(np.full(len(tosses), key, np.uint64), tosses).tolist(), -1
        parts: list[int | None] = words.of_character[codes].tolist()
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda: list[tuple[int, int, int, int]] = []

        def suggest(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                both = words.merged.get((parts[left], parts[right]))
                if both is not None:
                    heapq.heappush(agenda, (int(words.place[both]), left, parts[left], parts[right]))

        for i in range(len(parts) - 1):
            suggest(i, i + 1)
        while agenda:
            _, left, a, b = heapq.heappop(agenda)
            right = after[left]
            if parts[left] != a or right >= len(parts) or parts[right] != b:
                continue  # one of the two has been merged since
            step += 1
            if skips[step >> 6] >> (step & 63) & 1:
                continue
            parts[left], parts[right] = words.merged[a, b], None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            suggest(before[left], left)
            suggest(left, after[left])
        return words.ids([p for p in parts if p is not None])

    def merge_many(self, stretches: list[str], keys: np.ndarray | None = None) -> tuple[list[bytes], np.ndarray]:
        """Ids of many short stretches, each as the bytes of 32-bit numbers, and their numbers of steps.

        Every step takes the next merge from the agenda of each stretch. Without ``keys`` none is skipped.
        """
        steps, step = np.zeros(len(stretches), np.int64), 0
        if not stretches:
            return [], steps
        words, codes = self.vocabulary, _codes("".join(stretches))
        part = words.of_character[codes]
        lengths = np.array([len(s) for s in stretches])
        first = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(stretches)), lengths)
        place = np.arange(len(part)) - first[owner]

        def suggest(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """For the pairs that start at ``at``: what they merge to, and their place in the agenda."""
            right = np.minimum(at + 1, len(part) - 1)
            pair = np.where((right > at) & (owner[right] == owner[at]), part[at] * words.alone + part[right], -1)
            pair[(part[at] >= words.alone) | (part[right] >= words.alone)] = -1
            slot = np.searchsorted(words.pair_keys, pair)
            both = np.where(words.pair_keys[slot] == pair, words.pair_results[slot], -1)
            return both, np.where(both >= 0, words.place[both] * (SHORT + 2) + place[at], _NEVER)

        done: list[tuple[np.ndarray, np.ndarray]] = []
        both, turn = suggest(np.arange(len(part)))
        while len(part):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(part)))
            best = np.minimum.reduceat(turn, starts)
            open_ = np.repeat(best < _NEVER, sizes)
            steps[owner[starts[best == _NEVER]]] = step
            merge = chosen = np.flatnonzero((turn == np.repeat(best, sizes)) & open_)
            if keys is not None:
                if step % 64 == 0:
                    skips = self.skips(keys, step // 64)
                skipped = (skips[owner[chosen]] >> np.uint64(step % 64) & np.uint64(1)).astype(bool)
                turn[chosen[skipped]] = _NEVER
                merge = chosen[~skipped]
            step += 1
            part[merge] = both[merge]
            stay = open_.copy()
            stay[merge + 1] = False
            if not open_.all():
                done.append((owner[~open_], part[~open_]))
            now = np.cumsum(stay) - 1
            part, owner, place, both, turn = part[stay], owner[stay], place[stay], both[stay], turn[stay]
            if len(merge):
                # what was merged makes new pairs with its neighbours in the same stretch
                merged = np.zeros(len(part), bool)
                merged[now[merge]] = True
                new = np.flatnonzero(merged | np.append(merged[1:] & (owner[1:] == owner[:-1]), False))
                both[new], turn[new] = suggest(new)
        owners, parts = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owners, kind="stable")
        owners, parts = owners[order], parts[order]
        ends = 4 * np.cumsum(np.bincount(owners, minlength=len(stretches)))
        data = parts.astype(np.int32).tobytes()
        found = [data[a:b] for a, b in zip(chain([0], ends.tolist()), ends.tolist())]
        for i in np.unique(owners[parts >= words.pieces]).tolist():
            found[i] = np.array(words.ids(np.frombuffer(found[i], np.int32).tolist()), np.int32).tobytes()
        return found, steps

    def encode(self, texts: list[str], rows: np.ndarray | None = None) -> list[np.ndarray]:
        """Ids of each text; ``rows`` has a 64-bit number for each, by which equal texts are split differently."""
        split = [_STRETCH.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(s) for s in split], np.int64)
        ends = np.cumsum(counts)
        stretches = list(dict.fromkeys(chain.from_iterable(split)))
        number = dict(zip(stretches, range(len(stretches))))
        which = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        if len(self._kept) > CACHE_ENTRIES:
            self._kept.clear()
        new = [s for s in stretches if len(s) <= SHORT and s not in self._kept]
        ids, steps = self.merge_many(new)
        self._kept.update(zip(new, zip(ids, steps.tolist())))
        whole = [self._kept.get(s, (b"", 0)) for s in stretches]
        found = [whole[i][0] for i in which.tolist()]

        rows = np.zeros(len(texts), np.uint64) if rows is None else rows.astype(np.uint64)
        places = np.arange(len(which)) - np.repeat(ends - counts, counts)
        keys = mix64(np.repeat(mix64(rows), counts) + places.astype(np.uint64) * SPREAD)
        lengths = np.array([len(s) for s in stretches], np.int64)
        if self._share:
            skips = self.skips(keys)
            again = np.flatnonzero(skips & _FIRST[np.array([n for _, n in whole], np.int64)[which]])
            # equal stretches that skip the same steps are merged once; n characters have n - 1 pairs, and
            # every merge makes two more, but the one before the last makes one and the last none
            most = np.maximum(3 * lengths[which[again]] - 6, 1)
            drawn = np.where(most <= 64, skips[again] & _FIRST[np.minimum(most, 64)], keys[again])
            order = np.lexsort((drawn, which[again]))
            again, drawn = again[order], drawn[order]
            first = np.append(True, (np.diff(which[again]) != 0) | (drawn[1:] != drawn[:-1]))[:len(again)]
            ids, _ = self.merge_many([stretches[i] for i in which[again[first]].tolist()], keys[again[first]])
            for i, k in zip(again.tolist(), (np.cumsum(first) - 1).tolist()):
                found[i] = ids[k]
        for i in np.flatnonzero(lengths[which] > SHORT).tolist():
            found[i] = np.array(self.merge_one(stretches[which[i]], int(keys[i])), np.int32).tobytes()
        return [np.frombuffer(b"".join(found[end - n:end]), np.int32) for n, end in zip(counts.tolist(), ends.tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.vocabulary.said.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def encode_documents(docs: DataFrame, model_bytes: bytes, dropout: float = 0.1, seed: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", copy_col: str | None = None) -> DataFrame:
    """Every row of ``docs`` with ``pieces`` (ids), ``n_pieces`` and ``lossless``.

    ``lossless`` says that the ids were decoded again and gave the whole text. The
    merges to skip are drawn for each row by its id, its text and, where rows are
    repeated, the number in ``copy_col``; rows that agree in all of them get equal
    pieces. A null text has null pieces, no count and is not lossless; an empty one
    has none and is. Input columns of these names are replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(MergeDropoutEncoder(model_bytes, dropout, seed))

    @F.arrow_udf("struct<pieces:array<int>,n_pieces:int,lossless:boolean>")
    def encode(texts: pa.Array, row: pa.Array) -> pa.Array:
        tool, rows = encoder.value, row.to_numpy(zero_copy_only=False)
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        same, lengths, values, at = np.zeros(len(texts), bool), np.zeros(len(texts), np.int32), [], 0
        for block in text_blocks(texts):
            said = block.to_pylist()
            for i, (text, ids) in enumerate(zip(said, tool.encode(said, rows[at:at + len(block)])), at):
                same[i], lengths[i] = tool.decode(ids) == text, len(ids)
                values.append(ids)
            at += len(block)
        offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
        pieces = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *values])), mask=pa.array(missing))
        return pa.StructArray.from_arrays(
            [pieces, pa.array(lengths, mask=missing), pa.array(same & ~missing)], ["pieces", "n_pieces", "lossless"])

    row = F.xxhash64(*[quoted(c) for c in (id_col, text_col, copy_col) if c is not None])
    return with_fields(docs, encode(quoted(text_col), row), ["pieces", "n_pieces", "lossless"])
