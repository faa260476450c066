"""Numeric parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmediator.functions.text import trim_space

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def is_whole_number(c) -> Column:
    """True when the text, trimmed, is an optional sign and decimal digits."""
    return F.coalesce(trim_space(c).rlike(_WHOLE_NUMBER), F.lit(False))


def parse_whole_number(c) -> Column:
    """The 64-bit integer written by the text, NULL for any other text.

    ``1 234 567`` and ``n.d.`` give NULL, as do values beyond the 64-bit range.
    """
    t = trim_space(c)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("bigint"))
