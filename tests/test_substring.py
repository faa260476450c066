"""The gram-indexed containment join equals testing every pair."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from jobmediator.functions.text import contains_pattern
from jobmediator.operators.substring import containment_pairs

# Small alphabet so that matches are frequent; includes wildcards, a
# backslash, accents and a space.
ALPHABET = "abcAB%_\\é É"
texts = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=12)
needles = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=4)), min_size=1, max_size=8)


def naive_containment_pairs(texts, needles, literal):
    """Tests every pair."""
    t, n = (df.dropna().distinct() for df in (texts, needles))
    return t.crossJoin(n).where(F.col("t").contains(F.col("n")) if literal else F.like("t", contains_pattern("n")))


def _pairs(df):
    return sorted((r["t"], r["n"]) for r in df.collect())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts, needles, st.booleans())
def test_matches_naive(spark, ts, ns, literal):
    t = spark.createDataFrame([(x,) for x in ts], "t string")
    n = spark.createDataFrame([(x,) for x in ns], "n string")
    assert _pairs(containment_pairs(t, n, literal=literal)) == _pairs(naive_containment_pairs(t, n, literal=literal))


def test_edge_cases(spark):
    t = spark.createDataFrame([("abc",), ("",), ("c:\\jobs x",), (None,), ("a%c",)], "t string")
    n = spark.createDataFrame([("",), ("%",), ("_",), ("c:\\jobs",), ("a_c",), ("%c",), (None,)], "n string")
    got = set(_pairs(containment_pairs(t, n)))
    assert ("", "") in got and ("abc", "") in got  # empty needle matches every text
    assert ("", "%") in got and ("", "_") not in got
    assert ("c:\\jobs x", "c:\\jobs") in got  # backslash is literal
    assert ("abc", "a_c") in got and ("a%c", "a_c") in got
    lit = set(_pairs(containment_pairs(t, n, literal=True)))
    assert ("abc", "a_c") not in lit and ("a%c", "%c") in lit
