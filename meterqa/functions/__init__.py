"""Column expressions shared by the validation plans."""

from meterqa.functions.dates import (
    date_spine,
    day_bounds,
    day_key,
    day_keys,
    day_table_name,
    days_between,
    format_day_key,
    ntz_micros,
    ntz_seconds_between,
    parse_day_key,
    reading_date,
)
from meterqa.functions.keys import has_non_ascii, is_clean_key, normal_key

__all__ = [
    "date_spine",
    "day_bounds",
    "day_key",
    "day_keys",
    "day_table_name",
    "days_between",
    "format_day_key",
    "has_non_ascii",
    "is_clean_key",
    "normal_key",
    "ntz_micros",
    "ntz_seconds_between",
    "parse_day_key",
    "reading_date",
]
