"""The joins for uneven keys give the plain join's rows and spread hot keys.
All rows are made up."""

from pyspark.sql import functions as F

from compare import as_bag
from jobmediator.operators.skew import lookup_join, pair_join


def _data(spark):
    # One key holds 60% of the rows and a quarter have no key.
    keys = ["hot"] * 60 + [None] * 25 + [f"k{i}" for i in range(15)]
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    right = spark.createDataFrame(
        [("hot", "H"), ("k1", "one"), ("k2", "two"), ("zz", "unused"), (None, "null key")], "rk string, v string"
    )
    return left, right


def test_same_rows_as_plain_join(spark):
    left, right = _data(spark)
    for how in ("left", "inner"):
        want = left.join(right, left["k"] == right["rk"], how).collect()
        for options in ({}, {"rows_per_task": 10}, {"repeated": False}):
            got = lookup_join(left, right, "k", "rk", how, **options)
            assert got.columns == ["i", "k", "rk", "v"]
            assert as_bag(map(tuple, got.collect())) == as_bag(map(tuple, want))


def test_hot_rows_spread_over_tasks(spark):
    left, right = _data(spark)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        joined = lookup_join(left, right.hint("merge"), "k", "rk", "left", rows_per_task=10)
        tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("k").agg(F.count_distinct("task").alias("n"))
        n = {r["k"]: r["n"] for r in tasks.collect()}
    finally:
        spark.conf.unset(merging)
    assert n["hot"] > 1 and n[None] > 1 and n["k1"] == 1


def test_pairs_equal_those_of_the_plain_join(spark):
    left, right = _data(spark)
    right = right.unionByName(spark.createDataFrame([("hot", f"H{i % 7}") for i in range(20)], right.schema))
    want = left.join(right, left["k"] == right["rk"]).collect()
    for blocks in ((2_000, 500), (7, 500), (2_000, 3), (7, 3)):
        got = pair_join(left, right, "k", "rk", *blocks)
        assert got.columns == ["i", "k", "rk", "v"]
        assert as_bag(map(tuple, got.collect())) == as_bag(map(tuple, want))
