"""Clustering vectors around centroids, exactly, with a progressive search.

Vectors are turned into integers, so that every distance and every mean is
exact and reruns agree whatever the partitioning.  The Walsh-Hadamard transform
is exact on integers too and keeps squared distances up to a factor, the number
of components.  Its first coefficients describe a vector coarsely and the last
ones finely.

To find the nearest centroid, differences of coefficients are squared and added
from coarse to fine.  What is added so far never exceeds the distance, so a
centroid that has already more than the full distance of another is strictly
worse and is dropped.  The rest go on to the last coefficient; of equally near
ones the first wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import stage, table

#: Coefficients that are added between two eliminations.
STEP = 8

#: Steps per unit that components are rounded down to, and the largest result
#: whose distances are sure to fit 64 bits.
SCALE, LARGEST = 256, 1 << 22


def transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for ``size`` components, a power of two, with
    rows from coarse (no change of sign) to fine."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance to it, both
    in coefficients."""
    size = vectors.shape[1]
    add = lambda row, c, cols: ((vectors[row, cols] - centroids[c, cols]) ** 2).sum(axis=-1)
    every = np.arange(len(vectors))
    so_far = add(every[:, None], np.arange(len(centroids)), slice(0, STEP))
    # The coarsely nearest one is measured in full, as a bound for the others.
    bound = add(every, so_far.argmin(axis=1), slice(0, size))
    row, c = np.nonzero(so_far <= bound[:, None])
    distance = so_far[row, c]
    for at in range(STEP, size, STEP):
        distance += add(row, c, slice(at, at + STEP))
        kept = distance <= bound[row]
        row, c, distance = row[kept], c[kept], distance[kept]
    order = np.lexsort((c, distance, row))
    first = order[np.searchsorted(row, every)]
    return c[first], distance[first]


def _matrix(coefficients: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(coefficients.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def quantized(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``coefficients`` (32-bit integers) of the whole vectors."""
    matrix = transform(size)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(SCALE * batch.column("v").flatten().to_numpy().reshape(-1, size)).astype(np.int64)
            rows = [row.tobytes() for row in (values @ matrix.T).astype("<i4")]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], names=["vec_id", "coefficients"])

    v = F.col("embedding").cast("array<double>")
    fits = lambda x: F.coalesce(F.abs(x) <= LARGEST / SCALE, F.lit(False))  # false for NaN and infinity too
    whole = vectors.where((F.size(v) == size) & F.forall(v, fits)).select("vec_id", v.alias("v"))
    return whole.mapInArrow(of, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, coefficients binary")


def _sums(rows: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Members and summed coefficients of each centroid, added up per task and
    then per centroid and coefficient."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), size)
            chosen = nearest(vectors, centroids)[0]
            count += np.bincount(chosen, minlength=len(centroids))
            for number in np.unique(chosen):
                total[number] += vectors[chosen == number].sum(axis=0)
        number, place = np.indices(total.shape).reshape(2, -1)
        columns = [number, place, np.repeat(count, size), total.ravel()]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["cluster", "place", "members", "total"])

    parts = rows.select("coefficients").mapInArrow(add, "cluster bigint, place bigint, members bigint, total bigint")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).cast("string").alias(c)
    found = {}
    for r in parts.groupBy("cluster", "place").agg(exact("members"), exact("total")).collect():
        found.setdefault(r["cluster"], (int(r["members"]), [0] * size))[1][r["place"]] = int(r["total"])
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and
    the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors with another number
    of components than ``size``, or with one that is NULL, not finite or beyond
    16384 in size, are left out.  Components count as whole 256ths, rounded
    down.  The vectors whose hashed ``seed`` and id come first are the starting
    centroids, all of them if there are fewer than ``clusters``.  Each round
    moves every centroid to the mean of its vectors, rounded down; one without
    vectors stays.  Repeated rows count as often as they occur.
    """
    matrix, rows = transform(size), stage(quantized(vectors, size), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "coefficients").limit(clusters).collect()
    back = lambda total: [int(x) // size for x in np.array(total, object) @ matrix.astype(object)]
    centroids = [back(np.frombuffer(r["coefficients"], "<i4")) for r in first]
    if not centroids:
        return rows.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), []
    for _ in range(rounds):
        for number, (members, total) in _sums(rows, np.array(centroids) @ matrix.T).items():
            if members:
                centroids[number] = [x // members for x in back(total)]
    final = np.array(centroids) @ matrix.T

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distance = nearest(_matrix(batch.column("coefficients"), size), final)
            columns = [batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance // size)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint"
    return rows.mapInArrow(assign, schema), centroids


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Clusters of all embeddings, with their inertia and a digest of their centroid."""
    found, centroids = cluster_vectors(table(spark, corpus_dir, "embeddings"))
    found = stage(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    # One row per centroid, so small enough to send to every task.
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").crossJoin(total)
    found = found.join(F.broadcast(clusters), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
