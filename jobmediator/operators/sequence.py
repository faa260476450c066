"""Order-dependent computations over a global sequence, without one task.

A window ordered over the whole table (no ``PARTITION BY``) runs in a single
task.  :func:`max_before` computes the same "largest value among rows with a
lower sequence number" in three distributed steps: split the sequence into
ranges at approximate quantiles, take each range's maximum (one row per
range), then combine a running maximum inside each range with the maximum of
all earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmediator.sources.store import materialize, new_run_dir


def range_buckets(df: DataFrame, order_col: str, buckets: int = 64) -> DataFrame:
    """Add ``_bucket``: the index of the quantile range ``order_col`` falls in.

    The boundaries are ``buckets - 1`` approximate quantiles: a bounded list of
    numbers, whatever the table size.  Equal values always share a bucket.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    return df.withColumn(
        "_bucket", F.size(F.filter(arr, lambda b: b <= F.col(order_col))).cast("int")
    )


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int = 64) -> DataFrame:
    """Add ``out_col``: the maximum ``value_col`` over rows with a smaller
    ``order_col`` (NULL for the first row).  ``order_col`` must be unique."""
    b = range_buckets(df, order_col, buckets)
    per_bucket = b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    # One row per bucket: the running maximum of the earlier buckets.
    earlier = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inner = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_within", F.max(value_col).over(inner))
    return (
        within.join(F.broadcast(earlier), "_bucket")
        .withColumn(out_col, F.greatest("_within", "_before"))
        .drop("_bucket", "_within", "_before")
    )


def row_numbers(df: DataFrame, order: list, out_col: str) -> DataFrame:
    """``df`` with its rows numbered 1, 2, ... in ``order``, by no single task.

    Rows are dealt into ranges of the whole order, so equal leading columns
    are split too, and sorted within each.  The rows of a range are counted on
    from those of the ranges before, one small row each.  The ranges are stored,
    since both steps must see the same ones.
    """
    spark = df.sparkSession
    place = [F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")]
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", *place)
    ranges = materialize(spark, ranges, new_run_dir(spark, "numbered_rows"))
    sizes = ranges.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    shifts = sizes.select("_range", (before - F.col("_first") + 1).alias("_shift"))
    numbered = ranges.join(F.broadcast(shifts), "_range")  # one row per range
    return numbered.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out_col))
