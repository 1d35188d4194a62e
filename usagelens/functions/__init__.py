"""Column expressions shared by every job (all JVM-side, codegen friendly)."""

from usagelens.functions.time import (
    calendar_parts,
    day_bucket,
    days_between,
    minute_index,
    minutes_between,
    month_bucket,
    parse_us_timestamp,
    us_timestamp_is_valid,
    week_bucket,
    weekend_flags,
)
from usagelens.functions.values import (
    bucket_key,
    guarded_ratio,
    is_engaged,
    is_live,
    ratio,
    text_length,
    zero_fill,
)

__all__ = [
    "bucket_key",
    "calendar_parts",
    "day_bucket",
    "days_between",
    "guarded_ratio",
    "is_engaged",
    "is_live",
    "minute_index",
    "minutes_between",
    "month_bucket",
    "parse_us_timestamp",
    "ratio",
    "text_length",
    "us_timestamp_is_valid",
    "week_bucket",
    "weekend_flags",
    "zero_fill",
]
