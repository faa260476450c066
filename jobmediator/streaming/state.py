"""Versioned state folders for streaming jobs.

Every micro-batch writes its outputs into folders named after its batch id
(``<root>/<table>/batch=<id>``), overwriting them if the batch runs again
after a failure, and writes a commit marker last.  Readers use the latest
committed batch only.  Append-style tables (the change history, event
records) are further partitioned by a hash bucket of their key, so a batch
reads back only the buckets of the keys it touches instead of the whole
history.  Replaying a batch therefore rewrites the same folders
with the same content, which makes the foreachBatch sinks exactly-once
together with the stream checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from jobmediator.sources import fs
from jobmediator.sources.store import materialize, write_table


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, batch: int | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if batch is None else os.path.join(base, f"batch={batch}")

    def last_committed(self, before: int | None = None) -> int | None:
        """The highest committed batch id (below ``before`` if given)."""
        commits = self.path("commits")
        if not fs.exists(self.spark, commits):
            return None
        df = self.spark.read.parquet(commits)
        if before is not None:
            df = df.where(F.col("batch") < before)
        row = df.agg(F.max("batch").alias("b")).first()
        return None if row is None else row["b"]

    def write(self, df: DataFrame, table: str, batch: int, partition_by: list | None = None) -> DataFrame:
        """Write ``df`` as this batch's version of ``table`` and read it back."""
        path = self.path(table, batch)
        if not partition_by:
            return materialize(self.spark, df, path)
        # Cluster rows by partition first: one file per partition value
        # instead of one per task and value.
        df.repartition(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, table: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(self.path(table, batch))

    def read_upto(
        self,
        table: str,
        batch: int,
        inclusive: bool = True,
        buckets: list | None = None,
        schema: StructType | None = None,
        numbered: bool = False,
    ) -> DataFrame | None:
        """All per-batch slices of an append-style table up to ``batch``.

        With ``buckets``, only those ``bucket`` partitions are read: the
        filter on partition columns prunes folders before any file is opened.
        ``schema`` is that of one batch; a table in buckets needs it, since it
        has no files until a batch brings rows.  ``numbered`` keeps the column
        ``batch``.
        """
        base = self.path(table)
        if not fs.exists(self.spark, base):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, StructField("batch", IntegerType())]))
        df = reader.parquet(base)
        cond = F.col("batch") <= batch if inclusive else F.col("batch") < batch
        if buckets is not None:
            cond = cond & F.col("bucket").isin(*buckets) if buckets else F.lit(False)
        return df.where(cond) if numbered else df.where(cond).drop("batch")

    def commit(self, batch: int, new_records: int) -> None:
        marker = self.spark.createDataFrame([(new_records,)], "new_records long")
        write_table(marker.coalesce(1), self.path("commits", batch))


HISTORY_BUCKETS = 64


def bucket_of(key: str, buckets: int = HISTORY_BUCKETS):
    """Hash bucket of a key column, the partition column of history tables."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def touched_buckets(df: DataFrame) -> list:
    """The distinct buckets of a batch: at most ``HISTORY_BUCKETS`` numbers."""
    return sorted(r[0] for r in df.select("bucket").distinct().collect())
