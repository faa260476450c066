"""Substring containment join: which texts contain which needles.

The mediated views relate tables through free text: a workplace label that
contains a city, a company name that contains an event name.  The condition
``lower(text) LIKE '%' || lower(needle) || '%'`` has no equality in it, so
Spark could only run it as a nested loop over every pair of rows.  That does
not survive scale, so the join is rewritten as an equi-join on short
substrings ("grams") followed by an exact check:

1. Work on distinct folded texts and distinct folded needles only; the
   callers join the matched pairs back to their rows with plain equi-joins.
2. A needle can only occur in a text that contains each of its literal runs
   (the characters between ``%`` and ``_`` wildcards).  Each needle probes
   with one gram taken from its literal runs: a G-gram of a long run or a
   whole short run, choosing the gram that the fewest needles have.  A needle
   without any literal character (``''``, ``'%'``, ``'_'``) probes with the
   empty gram, which every text carries.
3. The substrings of a text, of length 0 to G (G=3), are looked up among those
   grams.  Needles are few next to texts, so Spark sends them to every task and
   no substring of a text is shuffled; beyond its broadcast threshold both
   sides are shuffled by gram, and the result is the same.
4. Candidates are verified with the exact predicate (``LIKE`` or a literal
   ``contains``), so the result is exact: the gram only prunes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmediator.functions.text import contains_pattern

GRAM = 3


def _substrings_of_length(text: Column, n: Column, length: int) -> Column:
    """Array of every substring of ``text`` with exactly ``length`` characters."""
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    last_start = n - F.lit(length - 1)
    return F.transform(
        F.filter(positions, lambda p: p <= last_start),
        lambda p: F.substring(text, p, length),
    )


def _grams_of(text: Column, max_len: int) -> Column:
    """Array of all substrings of length 1..max_len of ``text``, plus ''."""
    n = F.length(text)
    per_len = [_substrings_of_length(text, n, L) for L in range(1, max_len + 1)]
    return F.array_union(F.array(F.lit("")), F.array_distinct(F.flatten(F.array(*per_len))))


def _literal_runs(needle: Column, literal: bool) -> Column:
    """Non-empty runs of characters that must appear verbatim."""
    if literal:
        runs = F.array(needle)
    else:
        runs = F.split(needle, "[%_]")
    return F.filter(runs, lambda r: F.length(r) > 0)


def _probe_grams(needle: Column, literal: bool) -> Column:
    """Candidate probe grams of a needle: G-grams of long runs, short runs whole."""
    runs = _literal_runs(needle, literal)

    def grams_of_run(r):
        n = F.length(r)
        long_grams = F.transform(
            F.sequence(F.lit(1), F.greatest(n - F.lit(GRAM - 1), F.lit(1))),
            lambda p: F.substring(r, p, GRAM),
        )
        return F.when(n >= GRAM, long_grams).otherwise(F.array(r))

    grams = F.array_distinct(F.flatten(F.transform(runs, grams_of_run)))
    return F.when(F.size(grams) > 0, grams).otherwise(F.array(F.lit("")))


def containment_pairs(
    texts: DataFrame,
    needles: DataFrame,
    text_col: str = "t",
    needle_col: str = "n",
    literal: bool = False,
) -> DataFrame:
    """Pairs ``(t, n)`` of non-NULL values where ``t`` contains ``n``.

    ``texts`` and ``needles`` hold already folded values (duplicates allowed).
    With ``literal=False`` the needle's ``%`` and ``_`` are wildcards and every
    other character, backslash included, is literal; with ``literal=True`` the
    needle is a plain substring.  An empty needle matches every text.
    """
    t = texts.select(F.col(text_col).alias("t")).where(F.col("t").isNotNull()).distinct()
    n = needles.select(F.col(needle_col).alias("n")).where(F.col("n").isNotNull()).distinct()

    text_grams = t.select("t", F.explode(_grams_of(F.col("t"), GRAM)).alias("gram"))
    probes = n.select("n", F.explode(_probe_grams(F.col("n"), literal)).alias("gram"))
    rated = probes.withColumn("freq", F.count("*").over(Window.partitionBy("gram")))
    # Ties go to the smallest gram so the choice is deterministic.
    chosen = rated.groupBy("n").agg(F.min_by("gram", F.struct("freq", "gram")).alias("gram"))

    cand = text_grams.join(chosen, "gram")
    if literal:
        ok = F.col("t").contains(F.col("n"))
    else:
        ok = F.like(F.col("t"), contains_pattern(F.col("n")))
    return cand.where(ok).select("t", "n")
