"""Publishing tables and views, refreshing them, and full reloads.

* :func:`publish` registers the four integrated tables and the eight views
  by name for ad hoc SQL, replacing earlier registrations.  A temporary view
  made from a DataFrame stays bound to the plan it was made from, so the views
  are rebuilt every time the tables are republished.
* :func:`refresh_if_changed` republishes the views only when the change log
  holds entries for ``offres``, then purges those entries.
* :func:`full_reload` rebuilds the four tables from the raw sources into a
  new version folder, checks their keys before publishing anything, and then
  switches readers to the new version in one step.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmediator.operators.quality import key_violations
from jobmediator.plans.views import VIEW_NAMES, build_views
from jobmediator.sources.store import TEXT_CODEC, materialize, read_table

TABLE_NAMES = ["offres", "entreprise", "networking", "transports"]
TABLE_KEYS = {"offres": "id", "networking": "id", "transports": "station"}


def publish(spark: SparkSession, tables: dict, as_of=None) -> DataFrame:
    """Register tables and views by name; returns ``name, kind`` rows."""
    for name in TABLE_NAMES:
        tables[name].createOrReplaceTempView(name)
    bound = {name: spark.table(name) for name in TABLE_NAMES}
    for name, view in build_views(bound, as_of).items():
        view.createOrReplaceTempView(name)
    published = {t.name: t for t in spark.catalog.listTables() if t.isTemporary}
    rows = [(n, "table") for n in TABLE_NAMES if n in published]
    rows += [(n, "view") for n in VIEW_NAMES if n in published]
    return spark.createDataFrame(rows, "name string, kind string")


REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("refreshed", T.BooleanType()),
        T.StructField("pending_entries", T.LongType()),
        T.StructField("views_rebuilt", T.IntegerType()),
        T.StructField("remaining_entries", T.LongType()),
    ]
)


def pending_entries(log: DataFrame, acknowledged_seq=None, table: str = "offres") -> DataFrame:
    cond = F.col("table_name") == table
    if acknowledged_seq is not None:
        cond = cond & (F.col("id") > F.lit(acknowledged_seq))
    return log.where(cond)


def refresh_if_changed(
    spark: SparkSession,
    tables: dict | Callable[[], dict],
    log: DataFrame,
    acknowledged_seq=None,
    log_out: str | None = None,
    as_of=None,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the views when ``offres`` has pending log entries, then purge them.

    Returns the one-row status and the remaining log (written to ``log_out``
    when given).  Entries of other tables are always kept.  ``tables`` may be a
    function that prepares the tables; it is called only if there is something
    to refresh.
    """
    pending = pending_entries(log, acknowledged_seq)
    n_pending = pending.count()
    refreshed = n_pending > 0
    if refreshed:
        publish(spark, tables() if callable(tables) else tables, as_of)
        cond = F.col("table_name") == "offres"
        if acknowledged_seq is not None:
            cond = cond & (F.col("id") > F.lit(acknowledged_seq))
        remaining = log.where(~F.coalesce(cond, F.lit(False)))
    else:
        remaining = log
    if log_out:
        remaining = materialize(spark, remaining, log_out)
    n_remaining = remaining.count()
    status = spark.createDataFrame(
        [(refreshed, n_pending, len(VIEW_NAMES) if refreshed else 0, n_remaining)], REFRESH_SCHEMA
    )
    return status, remaining


PUBLISHED_SCHEMA = "version string, published_ns bigint"


class KeyViolation(RuntimeError):
    pass


def check_keys(tables: dict) -> None:
    """Raise :class:`KeyViolation` if a table key repeats (one small job per key)."""
    for name, key in TABLE_KEYS.items():
        if key_violations(tables[name], key).limit(1).count():
            raise KeyViolation(f"{name}.{key} repeats; nothing was written")


def full_reload(spark: SparkSession, tables: dict, root: str) -> DataFrame:
    """Write the four tables as a new version under ``root`` and publish it.

    Keys are checked before anything is written.  The tables are then written
    into a new version folder, and only afterwards is the version added to the
    list of published ones, of which readers take the latest.  Nothing earlier
    is changed, so a run that fails at any point leaves the old tables current.
    Returns
    ``table_name, row_count`` counted on the tables read back.
    """
    check_keys(tables)
    version = uuid.uuid4().hex
    vdir = os.path.join(root, "versions", version)
    for name in TABLE_NAMES:
        materialize(spark, tables[name], os.path.join(vdir, name), TEXT_CODEC)
    entry = spark.createDataFrame([(version, time.time_ns())], PUBLISHED_SCHEMA)
    entry.coalesce(1).write.mode("append").json(os.path.join(root, "published"))
    counts = None
    for name in TABLE_NAMES:
        c = read_table(spark, os.path.join(vdir, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def load_tables(spark: SparkSession, root: str) -> dict:
    """The four tables of the version published last under ``root``."""
    published = spark.read.schema(PUBLISHED_SCHEMA).json(os.path.join(root, "published"))
    version = published.agg(F.max_by("version", "published_ns").alias("version")).first()["version"]
    vdir = os.path.join(root, "versions", version)
    return {name: read_table(spark, os.path.join(vdir, name)) for name in TABLE_NAMES}
