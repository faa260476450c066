"""Text expressions: case folding, LIKE patterns and normalisation keys.

All of them are built-in Spark column expressions, so they stay inside
whole-stage code generation; none calls back into Python per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Unicode white space at both ends of a value, in Java regular-expression
# syntax with Unicode character classes switched on.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c, mode: str = "unicode") -> Column:
    """Case-fold a text column.

    ``unicode`` lower-cases every letter (Spark's ``lower``); ``ascii`` only maps
    the 26 capitals A-Z to a-z and keeps every other character, which is how an
    ASCII-only ``LOWER`` behaves.
    """
    c = col_of(c)
    if mode == "unicode":
        return F.lower(c)
    if mode == "ascii":
        return F.translate(c, ASCII_UPPER, ASCII_LOWER)
    raise ValueError(f"unknown fold mode {mode!r}")


def trim_space(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def escape_backslash(c) -> Column:
    """Double each backslash so that it is literal in a LIKE pattern."""
    return F.replace(col_of(c), F.lit("\\"), F.lit("\\\\"))


def contains_pattern(needle) -> Column:
    """``'%' || needle || '%'`` with backslashes made literal.

    ``%`` and ``_`` inside the needle stay wildcards.  A NULL needle gives a
    NULL pattern (``concat`` propagates NULL), so it never matches.
    """
    return F.concat(F.lit("%"), escape_backslash(needle), F.lit("%"))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str, str]:
    """Characters that decompose to one base letter plus combining marks.

    Built by rule from the Unicode database: every Latin letter whose canonical
    decomposition is a single base character followed by combining marks maps
    to that base character; free-standing combining marks are dropped.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            dec = unicodedata.normalize("NFD", ch)
            base = "".join(x for x in dec if not unicodedata.combining(x))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    marks = "".join(chr(cp) for cp in range(0x0300, 0x0370))
    return "".join(src), "".join(dst), marks


def strip_accents(c) -> Column:
    """Drop accents: canonical decomposition with combining marks removed."""
    src, dst, marks = _accent_table()
    # translate() deletes characters of ``matching`` that have no counterpart
    # in ``replace``: the combining marks come last and are removed.
    return F.translate(col_of(c), src + marks, dst)


def place_key(c) -> Column:
    """Spelling-insensitive key of a place name.

    Lower-case, accents removed, hyphens and apostrophes turned into spaces,
    runs of white space collapsed to one space and the ends trimmed.
    """
    k = strip_accents(F.lower(col_of(c)))
    k = F.regexp_replace(k, "[-'’]", " ")
    k = F.regexp_replace(k, r"(?U)\s+", " ")
    return trim_space(k)


def label_key(c) -> Column:
    """Key of a sector or category label: lower-cased, outer space removed."""
    return trim_space(F.lower(col_of(c)))


def word_key(c) -> Column:
    """Place key with every non-letter turned into a space, padded with spaces."""
    k = F.regexp_replace(place_key(c), r"[^\p{L}]+", " ")
    return F.concat(F.lit(" "), F.trim(k), F.lit(" "))


def named_town(label) -> Column:
    """Word key of the town that a workplace label consists of, once the
    department number before or after it, the number of an arrondissement and
    the country are taken off."""
    around = r"(?i)^\s*(\d{2,3}|2[AB])\s*-|\(.*\)|,\s*france\s*$|\s\d+\s*(er|e|[eè]me)?(\s+arrondissement)?\s*$"
    return word_key(F.regexp_replace(label, around, " "))
