"""Keeping the ``networking`` table current as export records arrive.

Each batch appends the distinct mapped records that no earlier batch
delivered, quarantines banners, and re-decides only the ids it touched: an id
with exactly one distinct record across all batches is published, an id with
two or more is withdrawn and its records are written to the quarantine.  A batch
writes its own decisions to ``networking`` and leaves earlier ones alone; the
latest one on an id counts.  Outputs are versioned by batch id, so restarts
replay safely.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator import schemas
from jobmediator.plans import ingest
from jobmediator.streaming.state import bucket_of, touched_buckets


def _noop(step: str, batch: int) -> None:
    return None


def process_event_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state,
    after_step: Callable[[str, int], None] = _noop,
) -> None:
    b = batch_id
    state.write(ingest.event_banners(batch), "banners", b)
    mapped = ingest.wrap_events(batch).where(F.col("id").isNotNull()).distinct().withColumn("bucket", bucket_of("id"))
    buckets = touched_buckets(mapped)
    earlier = state.read_upto("records", b, inclusive=False, buckets=buckets, schema=mapped.schema)
    if earlier is not None:
        e = earlier.select(*[F.col(c).alias(f"_e_{c}") for c in schemas.NETWORKING_COLUMNS])
        cond = reduce(lambda a, c: a & mapped[c].eqNullSafe(e[f"_e_{c}"]), schemas.NETWORKING_COLUMNS[1:],
                      mapped["id"] == e["_e_id"])
        mapped = mapped.join(e, cond, "left_anti")
    new = state.write(mapped, "records", b, partition_by=["bucket"])
    after_step("records", b)

    touched = new.select("id").distinct()
    records = state.read_upto("records", b, inclusive=True, buckets=buckets, schema=mapped.schema).join(touched, "id", "left_semi")
    versions = records.groupBy("id").agg(
        F.count(F.lit(1)).alias("_versions"), F.first(F.struct(*schemas.NETWORKING_COLUMNS[1:])).alias("_r")
    )
    conflicting = versions.where(F.col("_versions") > 1).select("id")
    state.write(records.join(conflicting, "id", "left_semi"), "quarantine", b)
    decided = versions.select(
        "id", *[F.col(f"_r.{c}").alias(c) for c in schemas.NETWORKING_COLUMNS[1:]], (F.col("_versions") == 1).alias("published")
    )
    state.write(decided, "networking", b)
    after_step("networking", b)
    state.commit(b, new.count())


def published_events(state, batch: int) -> DataFrame:
    """The ``networking`` table after ``batch``."""
    decisions = state.read_upto("networking", batch, numbered=True)
    latest = decisions.groupBy("id").agg(F.max_by(F.struct("published", *schemas.NETWORKING_COLUMNS[1:]), "batch").alias("_r"))
    return latest.where("_r.published").select("id", *[F.col(f"_r.{c}").alias(c) for c in schemas.NETWORKING_COLUMNS[1:]])
