"""Where integrated tables are written and read back.

Tables live under a warehouse root on shared storage.  By default the root is
a folder inside the cluster's checkpoint directory (``spark.checkpoint.dir``),
which every executor can reach; callers may pass their own root instead.
Parquet has no multi-table commit, so each run writes into its own folder and
readers are pointed at a finished folder only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return root


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    base = root or os.path.join(checkpoint_root(spark), "jobmediator")
    return os.path.join(base, job, uuid.uuid4().hex)


#: Compression for tables that hold the offers' long texts.
TEXT_CODEC = "zstd"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", codec: str | None = None) -> None:
    """``codec`` compresses the files; by default the session's setting does."""
    df.write.mode(mode).parquet(path, compression=codec)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` and return the written table, cutting its lineage."""
    write_table(df, path, codec=codec)
    return read_table(spark, path)
