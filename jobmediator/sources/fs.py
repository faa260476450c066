"""Small file-system queries through Hadoop's FileSystem API.

They go through the JVM so that any Hadoop-compatible storage works (HDFS,
object stores), not only a local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or the files of that folder or pattern; names that
    start with ``_`` or ``.`` are not data."""
    fs, p = _fs_and_path(spark, path)
    found = []
    for status in fs.globStatus(p) or []:
        inside = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        found += [f.getPath() for f in inside if f.isFile()]
    return sorted(f.toString() for f in found if f.getName()[0] not in "_.")


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file in UTF-8, compressed or not."""
    fs, p = _fs_and_path(spark, path)
    jvm, stream = spark.sparkContext._jvm, fs.open(p)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
        text = stream if codec is None else codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
