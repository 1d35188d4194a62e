"""Date and time expressions.

All timestamps are wall-clock ``timestamp_ntz`` values, so none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first text as exported by the user table: month/day/year then a 24-hour
# clock, each field with or without zero padding, the year with four digits.
US_TIMESTAMP_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 of ``ts`` truncated to its minute."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(1440)
        + F.hour(t).cast("long") * F.lit(60)
        + F.minute(t).cast("long")
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    10:00:59 -> 10:01:01 is 1 and 10:00:00 -> 10:00:59 is 0; NULL stays NULL.
    """
    return minute_index(end) - minute_index(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end`` (bigint)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def _us_parts(text: Column) -> list[Column]:
    return [F.regexp_extract(text, US_TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]


def _us_parse_or_null(text: Column) -> Column:
    month, day, year, hour, minute, second = _us_parts(text)
    return F.when(
        text.rlike(US_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def us_timestamp_is_valid(text: Column | str) -> Column:
    """True when the text is NULL or a real month-first date and time."""
    t = _col(text)
    return t.isNull() | _us_parse_or_null(t).isNotNull()


def parse_us_timestamp(text: Column | str, strict: bool = True) -> Column:
    """Parse month-first ``M/d/yyyy H:m:s`` text into ``timestamp_ntz``.

    The fields are assembled with ``make_timestamp_ntz`` so no time zone is
    involved. With ``strict`` a non-NULL text that does not name a real date
    and time fails the job; otherwise it becomes NULL.
    """
    t = _col(text)
    parsed = _us_parse_or_null(t)
    if not strict:
        return parsed
    return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable month-first timestamp text: "), t))
        .cast("timestamp_ntz")
    )


def day_bucket(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def week_bucket(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_bucket(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Date-dimension parts; weekday numbers run from Sunday = 0 to Saturday = 6."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d) - 1,
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "quarter": F.quarter(d),
    }


def weekend_flags(d: Column | str, legacy_flags: bool = False) -> dict[str, Column]:
    """Weekend and weekday flags.

    By default Saturday and Sunday are the weekend. ``legacy_flags`` applies
    tests written for a 1..7 numbering to the Sunday = 0 numbering, which
    flags Monday as the weekend, Tuesday to Saturday as weekdays and Sunday
    as neither; some older reports used those flags.
    """
    d = _col(d)
    if legacy_flags:
        n = F.dayofweek(d) - 1
        return {"is_weekend": n.isin(1, 7), "is_weekday": n.between(2, 6)}
    n = F.dayofweek(d)
    return {"is_weekend": n.isin(1, 7), "is_weekday": n.between(2, 6)}
