"""Column expressions shared by the plans."""

from jobmediator.functions.dates import cutoff, instant, month_start, parse_iso_date, utc_day
from jobmediator.functions.numbers import is_whole_number, parse_whole_number
from jobmediator.functions.text import (
    contains_pattern,
    escape_backslash,
    fold,
    label_key,
    place_key,
    strip_accents,
    trim_space,
)

__all__ = [
    "contains_pattern",
    "cutoff",
    "escape_backslash",
    "fold",
    "instant",
    "is_whole_number",
    "label_key",
    "month_start",
    "parse_iso_date",
    "parse_whole_number",
    "place_key",
    "strip_accents",
    "trim_space",
    "utc_day",
]
