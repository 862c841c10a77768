"""Column-level helpers shared by the operators."""
from eventlens.functions.keys import SURROGATE_NULL, surrogate_key
from eventlens.functions.time import (
    DAY_MICROS,
    DAY_SECONDS,
    HOUR_MICROS,
    MICROS_PER_SECOND,
    MINUTE_MICROS,
    bucket_of,
    days,
    epoch_micros,
    month_start,
    utc_date,
    utc_day_number,
    utc_instant,
    week_start,
)

__all__ = [
    "DAY_MICROS",
    "DAY_SECONDS",
    "HOUR_MICROS",
    "MICROS_PER_SECOND",
    "MINUTE_MICROS",
    "SURROGATE_NULL",
    "bucket_of",
    "days",
    "epoch_micros",
    "month_start",
    "surrogate_key",
    "utc_date",
    "utc_day_number",
    "utc_instant",
    "week_start",
]
