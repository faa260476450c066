"""Tables that outlast the jobs that maintain them.

Each table is kept in buckets, folders that hold the rows of some keys.  A run
adds folders to the buckets it changes, or replaces theirs, and leaves all
others alone.  Its last step is a commit: a small table that names the current
folders of every bucket.  Readers follow the latest commit, so they never see half a run, and a
run that failed leaves nothing but unused folders.

Nothing is deleted.  :meth:`BucketStore.unused` lists the folders that no
longer belong to the latest commit, for whoever cleans the storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.sources import fs
from jobmediator.sources.store import TEXT_CODEC, write_table


class BucketStore:
    """``tables`` maps each table's name to its columns, ``bucket`` not included."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, str]):
        self.spark, self.root, self.tables = spark, root, tables
        done = [n for n in fs.names(spark, self._path("commits")) if fs.committed(spark, self._path("commits", n))]
        self.run = max(map(int, done), default=0)
        self.buckets, self.folders = 0, {}
        if self.run:
            # A row per bucket and addition to it, whatever the size of the tables.
            for table, bucket, folder in spark.read.parquet(self._path("commits", str(self.run))).collect():
                if table is None:
                    self.buckets = bucket
                else:
                    self.folders[table, bucket] = (*self.folders.get((table, bucket), ()), folder)
        self._new_folder()

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _new_folder(self) -> None:
        self.folder = f"{self.run + 1}-{uuid.uuid4().hex}"

    def bucket_of(self, *keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets."""
        wanted = None if buckets is None else set(buckets)
        current = [(b, names) for (t, b), names in sorted(self.folders.items()) if t == table]
        held = [(b, f) for b, names in current if wanted is None or b in wanted for f in names]
        schema = f"{self.tables[table]}, bucket int"
        if not held:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._path(table, f, f"part={b}") for b, f in held])

    def replace(self, table: str, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Write ``rows`` (with their ``bucket``) in place of all rows of the
        given buckets, or of the table.  Takes effect with the next commit."""
        for b in range(self.buckets) if buckets is None else buckets:
            self.folders.pop((table, b), None)
        self.add(table, rows.repartition("bucket"))

    def add(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` (with their ``bucket``) beside those the table has,
        once a run at most.  They are written where they are, so long rows need
        no shuffle.  Takes effect with the next commit."""
        path = self._path(table, self.folder)
        rows.withColumn("part", F.col("bucket")).write.partitionBy("part").parquet(path, compression=TEXT_CODEC)
        for name in fs.names(self.spark, path):
            if name.startswith("part="):
                key = table, int(name.removeprefix("part="))
                self.folders[key] = (*self.folders.get(key, ()), self.folder)

    def commit(self) -> None:
        """Make this run's tables the current ones.  Fails if another run with
        the same starting point was faster; then nothing changes."""
        rows = [(t, b, f) for (t, b), names in self.folders.items() for f in names] + [(None, self.buckets, None)]
        table = self.spark.createDataFrame(rows, "table string, bucket int, folder string").coalesce(1)
        write_table(table, self._path("commits", str(self.run + 1)), mode="errorifexists")
        self.run += 1
        self._new_folder()

    def unused(self) -> list[str]:
        """Folders of earlier versions and failed runs."""
        current = {self._path(t, f, f"part={b}") for (t, b), names in self.folders.items() for f in names}
        found = []
        for table in self.tables:
            for folder in fs.names(self.spark, self._path(table)):
                parts = fs.names(self.spark, self._path(table, folder))
                found += [self._path(table, folder, p) for p in parts if p.startswith("part=")]
        return sorted(set(found) - current)
