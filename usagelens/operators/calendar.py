"""Calendar dimension and date spines.

Spines are generated from a one-row aggregate with ``sequence`` and
``explode``, so gap filling never needs a scalar on the driver or a cross
join: the first period is computed where the data lives and the spine grows
from it. Every spine is clipped to the configured calendar range, which
bounds it (4,018 days for 2020-2030) and makes it safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import calendar_parts, weekend_flags

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def _date(d: dt.date | str | Column | None) -> Column:
    """A date column from a literal; ``None`` means today (``current_date()``)."""
    if d is None:
        return F.current_date()
    return d if isinstance(d, Column) else F.lit(str(d)).cast("date")


def date_series(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end``, both included; empty when ``start > end``."""
    s, e = _date(start), _date(end)
    return spark.range(1).select(
        F.explode(
            F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date_key")
    )


def calendar_dimension(
    spark: SparkSession,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    legacy_flags: bool = False,
) -> DataFrame:
    """Date dimension: key, calendar year, month, day, weekday (Sunday = 0),
    day of year, ISO week, quarter and weekend/weekday flags."""
    days = date_series(spark, start, end)
    d = F.col("date_key")
    cols = {**calendar_parts(d), **weekend_flags(d, legacy_flags)}
    return days.select(d, *[v.alias(k) for k, v in cols.items()])


def spine_from(
    first: DataFrame,
    first_col: str,
    as_of: dt.date | str,
    key: str,
    step: str = "1 DAY",
    start: dt.date | str | None = CALENDAR_START,
    end: dt.date | str | None = CALENDAR_END,
) -> DataFrame:
    """Periods from the value in the one-row frame ``first`` through ``as_of``.

    Periods are ``step`` apart (``"1 DAY"``, ``"7 DAY"``, ``"1 MONTH"``) and,
    for daily steps, clipped to ``[start, end]`` (``None`` leaves that side
    open). No rows when ``first`` is NULL or later than the last period.
    """
    first_value = F.col(first_col)
    lo = first_value
    last = _date(as_of)
    if end is not None:
        last = F.least(last, _date(end))
    if start is not None:
        if step != "1 DAY":
            raise ValueError("calendar clipping applies to daily spines only")
        lo = F.greatest(lo, _date(start))
    seq = F.sequence(lo, last, F.expr(f"INTERVAL {step}"))
    return first.select(
        F.explode(
            # greatest() skips NULLs, so test the first value itself for NULL
            F.when(first_value.isNotNull() & (lo <= last), seq).otherwise(F.array().cast("array<date>"))
        ).alias(key)
    )
