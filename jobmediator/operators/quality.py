"""Key checks and quarantine of conflicting records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """Non-NULL key values carried by two or more rows, with their row count.

    Identical copies count.  An empty result means the key holds.  The count
    is a partial aggregate, so a hot key is combined map-side before the
    shuffle.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key or key))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def row_hash(rows: DataFrame) -> Column:
    """32 bytes that stand for all columns of a row; NULL differs from empty."""
    texts = [F.col(c).cast("string") for c in rows.columns]
    marked = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def conflicting_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys with two or more distinct rows: ``key, versions, lignes``.

    ``rows`` may hold repeats; rows equal in every column (NULLs equal) are one
    version.  Only the key and a hash of the row are shuffled.
    """
    hashed = rows.where(F.col(key).isNotNull()).select(key, row_hash(rows).alias("_row"))
    versions = hashed.groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("lignes"))
        .where(F.col("versions") > 1)
    )


def quarantine_by_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantined) on key conflicts.

    ``clean`` holds each distinct row once, minus every row whose non-NULL key
    has two or more distinct rows; NULL keys are kept.  ``quarantined`` holds
    the distinct rows of the conflicting keys.

    One aggregate per key finds both copies and conflicts: a key is clean if
    the smallest and the largest row hash are equal, and then any value of a
    column is that of all its rows.  Columns that the caller does not use are
    hashed where they are read and never shuffled.
    """
    hashed = rows.withColumn("_row", row_hash(rows))
    ends = [F.min("_row").alias("_least"), F.max("_row").alias("_most")]
    without_key = F.when(F.col(key).isNull(), F.col("_row")).alias("_alone")
    values = [F.max(c).alias(c) for c in rows.columns if c != key]
    clean = hashed.groupBy(key, without_key).agg(*ends, *values).where("_least = _most").select(*rows.columns)
    conflicts = hashed.where(F.col(key).isNotNull()).groupBy(key).agg(*ends).where("_least != _most").select(key)
    return clean, rows.join(conflicts, key, "left_semi").distinct().select(*rows.columns)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, lignes, non_nuls, valeurs_distinctes``.

    Values are compared by 32-byte hashes, so long texts are not shuffled; all
    columns are counted in one pass."""
    hashed = [F.struct(F.lit(c).alias("column_name"), F.unhex(F.sha2(F.col(c).cast("string"), 256)).alias("value")) for c in df.columns]
    values = df.select(F.inline(F.array(*hashed))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    found = values.groupBy("column_name").agg(
        F.sum("rows").alias("lignes"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("non_nuls"),
        F.count("value").alias("valeurs_distinctes"),
    )
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lignes", "non_nuls", "valeurs_distinctes")]
    return columns.join(found, "column_name", "left").select("column_name", *counts)
