"""Document fingerprints: invertible Bloom lookup sketches of paragraphs.

A paragraph is a line, cut at ends of sentences and after 200 characters. Its
64-bit digest is added to three cells of a sketch; a cell holds a count, the XOR of
its digests and the XOR of their check sums. Cells of two sketches are subtracted,
and what both have vanishes. A cell left with one digest gives that digest away;
taking it out of its other cells frees more, until all differing paragraphs are
recovered. If that gets stuck, both documents are sketched anew, larger.

A sketch consists of strata of ``CELLS`` cells, as many as the documents need, and
the digest decides on the stratum. Only a stratum that gets stuck is made larger.
Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.text import quoted

#: Cells of a stratum: three regions of eight cells, of each of which a digest takes one.
CELLS = 24
#: Digests of both documents in a stratum, on average.
LOAD = 10
#: A stratum that can't be peeled is cut into so many, and these again.
LARGER = (4, 8)
_ROUNDS = 12
_PARAGRAPH = r"[^\n.!?]{1,200}[.!?]*|[.!?]+"
#: Ranges of ids for each shuffle partition, so that partitions with more or fewer ranges even out.
_RANGES = 4
_NO_DIGESTS = "array<bigint>"


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def _placed(digest: Column, n: Column, bit: int) -> Column:
    """A digest with its count and its three cells, as a bit mask; nine bits of the digest from ``bit`` on decide."""
    cells = [F.call_function("shiftleft", F.lit(1 << 8 * r), F.shiftrightunsigned(digest, bit + 3 * r).bitwiseAND(F.lit(7)).cast("int")) for r in range(3)]
    return F.struct(digest.alias("digest"), n.alias("n"), cells[0].bitwiseOR(cells[1]).bitwiseOR(cells[2]).alias("cells"))


def _add(sketch: Column, placed: Column) -> Column:
    """``sketch`` with every placed digest added ``n`` times."""
    def step(a: Column, d: Column) -> Column:
        return F.struct((a["n"] + d["n"]).alias("n"), a["digest"].bitwiseXOR(d["digest"]).alias("digest"),
                        a["check"].bitwiseXOR(_check(d["digest"])).alias("check"))
    return F.transform(sketch, lambda cell, i: F.aggregate(
        F.filter(placed, lambda d: F.call_function("getbit", d["cells"], i) == 1), cell, step))


def sketch(digests: Column, bit: int = 0) -> Column:
    """``CELLS`` cells of count, digests and check sums."""
    zero = F.lit(0).cast("long")
    empty = F.array_repeat(F.struct(F.lit(0).alias("n"), zero.alias("digest"), zero.alias("check")), CELLS)
    return _bound(F.transform(digests, lambda d: _placed(d, F.lit(1), bit)), lambda placed: _add(empty, placed))


def subtract(left: Column, right: Column) -> Column:
    """What the sketches ``left`` and ``right`` don't share, cell by cell."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"), a["check"].bitwiseXOR(b["check"]).alias("check")))


def peel(cells: Column, bit: int = 0) -> Column:
    """Digests in a subtracted sketch, or null if some can't be recovered."""
    state = F.struct(cells.alias("cells"), F.array().cast(_NO_DIGESTS).alias("found"), F.lit(True).alias("open"))

    def take_out(s: Column) -> Column:
        single = F.filter(s["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"])))
        freed = F.array_distinct(F.transform(single, lambda c: _placed(c["digest"], -c["n"], bit)))
        return _bound(freed, lambda f: F.struct(
            _add(s["cells"], f).alias("cells"), F.concat(s["found"], F.transform(f, lambda d: d["digest"])).alias("found"), (F.size(f) > 0).alias("open")))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)), state, lambda s, _: F.when(s["open"], take_out(s)).otherwise(s),
        lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0)), s["found"]))


def _cut(pair: Column, parts: Column, bit: int, over: Column | None = None) -> Column:
    """A pair of digest arrays in ``parts`` strata, by the digest's value from ``bit`` on, divided by ``over``."""
    def own(digests: Column, i: Column) -> Column:
        def value(d: Column) -> Column:
            high = F.shiftrightunsigned(d, bit)
            return high if over is None else F.floor(high / over)
        return F.filter(digests, lambda d: F.pmod(value(d), parts) == i)
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(own(pair["a"], i).alias("a"), own(pair["b"], i).alias("b")))


def _difference(pair: Column, bit: int = 0, larger: tuple[int, ...] = LARGER) -> Column:
    """Digests in which a pair of arrays differs; what can't be peeled is tried again in more cells.

    After the largest sketches the arrays themselves are compared.
    """
    peeled = peel(subtract(sketch(pair["a"], bit), sketch(pair["b"], bit)), bit)
    if not larger:
        return F.coalesce(peeled, F.concat(F.array_except(pair["a"], pair["b"]), F.array_except(pair["b"], pair["a"])))
    again = F.flatten(F.transform(_cut(pair, F.lit(larger[0]), bit + 9), lambda p: _difference(p, bit + 12, larger[1:])))
    return F.coalesce(peeled, again)


def differing_paragraphs(left: Column, right: Column) -> Column:
    """Digests that only one of two digest arrays has, recovered from sketches."""
    strata = F.ceil((F.size(left) + F.size(right) + 1) / F.lit(LOAD)).cast("int")
    # in two steps, so that not every stratum goes through all digests
    coarse = F.ceil(F.sqrt(strata)).cast("int")
    pair = F.struct(left.alias("a"), right.alias("b"))
    pairs = F.flatten(F.transform(_cut(pair, coarse, 36), lambda p: _cut(p, F.ceil(strata / coarse).cast("int"), 36, coarse)))
    return F.flatten(F.transform(pairs, _difference_of_stratum))


def _difference_of_stratum(pair: Column) -> Column:
    return _difference(pair)


def likeness(left: Column, right: Column) -> Column:
    """Share of the paragraphs of either document that both have, 0 to 1; 1 if neither has any."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, F.lit(1.0)).otherwise(
        _bound(F.size(differing_paragraphs(left, right)), lambda apart: (both - apart) / (both + apart)))


def fingerprint(digests: Column) -> Column:
    """The smallest sketch as text: for each cell the count, the digests and the check sums in hexadecimal."""
    return F.array_join(F.transform(sketch(digests), lambda c: F.concat(
        F.hex(c["n"]), F.lit("."), F.hex(c["digest"]), F.lit("."), F.hex(c["check"].bitwiseAND(F.lit(0xFFFF))))), " ")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next higher id; the last is followed by the first.

    Ids are cut into ranges at quantiles. The first row of each range is also sent
    to the range before it, so each range finds all its successors by itself. There
    are as many ranges as the session's shuffle partitions call for, not as the rows.
    A null text counts as empty; the successor of a single row is the row itself, and
    an empty table gives an empty result.
    """
    source = docs.select(quoted(id_col).alias("id"), F.coalesce(quoted(text_col), F.lit("")).alias("text"))
    parts = _RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = source.agg(F.min("id"), F.percentile_approx("id", [i / parts for i in range(1, parts)], 10 * parts)).first()
    cuts = sorted({found[0], *(found[1] or [])} - {None})
    if not cuts:
        return source.withColumn("next_text", F.col("text"))
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    bounds = F.array(*[F.lit(c) for c in cuts])
    # binary search: the number of cuts up to the id
    below = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda a, s: F.when(
        (a + s <= len(cuts)) & (F.get(bounds, a + s - 1) <= F.col("id")), a + s).otherwise(a))
    ranged = source.withColumn("part", below)
    first = F.get(bounds, F.col("part") - 1) == F.col("id")
    before = F.when(F.col("part") == 1, len(cuts)).otherwise(F.col("part") - 1)
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    sent = ranged.withColumn("to", F.explode(F.when(first, F.array(own, F.struct(before.alias("part"), F.lit(True).alias("guest")))).otherwise(F.array(own))))
    order = Window.partitionBy("to.part").orderBy("to.guest", "id")
    return sent.withColumn("next_text", F.lead("text").over(order)).filter("NOT to.guest").select("id", "text", "next_text")
