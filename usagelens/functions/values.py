"""Predicates, ratios and small scalar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum minutes for a conversation, or a user's period total, to be "engaged".
ENGAGED_MINUTES = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(is_deleted: Column | str = "is_deleted") -> Column:
    """Rows whose delete flag is exactly false; a NULL flag is not live."""
    return _col(is_deleted) == F.lit(False)


def is_engaged(minutes: Column | str, threshold: int = ENGAGED_MINUTES) -> Column:
    return _col(minutes) >= F.lit(threshold)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Floating division; NULL when the divisor is 0 or NULL (never an error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """Floating division that gives 0.0 when the divisor is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def zero_fill(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def bucket_key(c: Column | str, n: int | None = 10) -> Column:
    """Remainder that keeps the dividend's sign (-13 -> -3); ``None`` keeps the key."""
    c = _col(c)
    return c if n is None else c % F.lit(n).cast("long")


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points as bigint; NULL stays NULL."""
    return F.length(_col(c)).cast("long")
