"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmediator.functions.text import col_of, trim_space

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; anything else gives NULL.

    Surrounding white space is ignored.  The shape check rejects other layouts
    (``15/03/2025``, ``TBA``) and ``try_to_date`` rejects impossible calendar
    days (``2025-02-30``) without failing the query under ANSI mode.
    """
    t = trim_space(c)
    return F.when(t.rlike(_ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def cutoff(as_of=None, days: int = 30) -> Column:
    """``as_of`` minus ``days`` days, ``as_of`` defaulting to the current date."""
    base = F.current_date() if as_of is None else F.lit(as_date(as_of))
    return F.date_sub(base, days)


def instant(value) -> Column:
    """A timestamp literal for an absolute instant.

    Naive datetimes and ISO strings without offset are read as UTC, so the
    result does not depend on the session time zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d) -> Column:
    return F.trunc(col_of(d), "month")
