"""Helpers shared by the corpus operators: reading tables, staging
intermediate results, and array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.sources.store import materialize, new_run_dir

#: A staged table of at most this many rows is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000

#: Separators of plain words: ASCII space, tab and the line breaks.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and read
    it back, so that a lost executor repeats only the steps after it."""
    spark = df.sparkSession
    return materialize(spark, df, new_run_dir(spark, job))


def small_or_shuffled(staged: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A narrow staged table, marked for broadcast if its counted rows allow it."""
    return F.broadcast(staged) if staged.limit(max_rows + 1).count() <= max_rows else staged


def text_key(text: Column | str) -> Column:
    """Identifies a text by its content (16 bytes); the NULL text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))))


def split_words(text: Column | str, separators: str = SPACES) -> Column:
    """The words between runs of separators; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often and
    wherever (inside lambdas too) ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def windows(items: Column, width: int, f: Callable[[list[Column]], Column], step: int = 1) -> Column:
    """``f`` over every window of an array variable: the elements at i,
    i + step, ..., ``width`` of them; none if the array is too short."""
    reach = (width - 1) * step
    return F.when(
        F.size(items) > reach,
        F.transform(
            F.sequence(F.lit(0), F.size(items) - reach - 1),
            lambda i: f([F.get(items, i + j * step) for j in range(width)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def covered(spans: Column) -> Column:
    """Number of positions inside at least one of the spans, an array of
    ``struct<start, length>`` in any order."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], (span["start"] + span["length"]).cast("bigint"))
        return F.struct(
            end.alias("end"), (acc["total"] + end - F.greatest(acc["end"], span["start"].cast("bigint"))).alias("total")
        )

    return F.aggregate(F.sort_array(spans), start, add, lambda acc: acc["total"])
