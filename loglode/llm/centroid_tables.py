"""Clusters of embedding vectors by exact integer centroids, with distances read from tables.

Components become small integers, so a dimension has few different values.
Each round tabulates, for every dimension, occurring value and centroid, the
squared difference; a vector's distances are then sums of table rows.  All
arithmetic is in integers: the result does not depend on the order of rows
or on how they are spread over machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import stored

#: Integer components stay within plus and minus this, so that squared distances fit a long.
MOST = 1 << 26
#: Bytes of one round's tables; values that they do not cover are compared directly.
TABLE_BYTES = 32 << 20
#: Vectors looked up at once.
_ROWS = 2048


class DistanceTables:
    """Squared differences between the integers ``low`` ... of each dimension and every centroid."""

    def __init__(self, centroids: np.ndarray, low: np.ndarray, high: np.ndarray, most_bytes: int = TABLE_BYTES):
        k, dim = centroids.shape
        covered = max(1, most_bytes // (8 * k * dim))
        self.centroids, self.low = centroids, low
        self.width = int(min(covered, (high - low).max() + 1))
        values = low[:, None] + np.arange(self.width)
        self.tables = (values[:, :, None] - centroids.T[:, None, :]) ** 2

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared Euclidean distance of each vector to each centroid."""
        at = vectors - self.low
        inside = ((at >= 0) & (at < self.width)).all(axis=1)
        total = np.zeros((len(vectors), len(self.centroids)), np.int64)
        known = at[inside]
        near = np.zeros((len(known), len(self.centroids)), np.int64)
        for d, table in enumerate(self.tables):
            near += table[known[:, d]]
        total[inside] = near
        for k, centroid in enumerate(self.centroids) if not inside.all() else ():
            total[~inside, k] = ((vectors[~inside] - centroid) ** 2).sum(axis=1)
        return total

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one in a tie, and its squared distance."""
        parts = [self.distances(vectors[a:a + _ROWS]) for a in range(0, len(vectors), _ROWS)]
        distance = np.concatenate(parts) if parts else np.empty((0, len(self.centroids)), np.int64)
        cluster = distance.argmin(axis=1)
        return cluster, distance[np.arange(len(cluster)), cluster]


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dim: int, scale: float) -> DataFrame:
    """``id, v``: floor(scale times x) of every vector with ``dim`` finite components; others are left out."""
    x = F.col("x")
    usable = (F.size("x") == dim) & ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    bounded = F.transform("x", lambda c: F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), c * F.lit(float(scale)))))
    step = F.transform(bounded, lambda c: F.floor(c).cast("int"))
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x")) \
        .where(x.isNotNull() & usable).select("id", step.alias("v"))


def _matrix(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(-1, dim).astype(np.int64)


def first_centroids(points: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 after ``seed``, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = points.select(order.alias("order"), "v").orderBy("order", "v").limit(k).collect()
    return np.array([r["v"] for r in rows], np.int64)


def _ranges(points: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest integer of each dimension."""
    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch, dim)
            if len(v):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim)), pa.array(v.min(0)), pa.array(v.max(0))],
                                                 names=["d", "low", "high"])

    rows = points.select("v").mapInArrow(extremes, "d long, low long, high long").groupBy("d") \
        .agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("d").toArrow()
    return rows["low"].to_numpy(), rows["high"].to_numpy()


def _moved(points: DataFrame, tables: DistanceTables) -> np.ndarray:
    """Each centroid's vectors averaged component by component, rounded down; without vectors it stays."""
    k, dim = tables.centroids.shape
    shared = points.sparkSession.sparkContext.broadcast(tables)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dim), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            v = _matrix(batch, dim)
            cluster, _ = shared.value.nearest(v)
            order = np.argsort(cluster, kind="stable")
            used, first = np.unique(cluster[order], return_index=True)
            if len(used):
                total[used] += np.add.reduceat(v[order], first, axis=0)
                count += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dim)), pa.array(np.tile(np.arange(dim), len(used))),
             pa.array(total[used].reshape(-1)), pa.array(np.repeat(count[used], dim))], names=["cluster", "d", "total", "n"])

    moved = tables.centroids.copy()
    wide = "decimal(38,0)"          # sums over all rows may exceed a long
    for r in points.select("v").mapInArrow(sums, "cluster long, d long, total long, n long").groupBy("cluster", "d") \
            .agg(F.sum(F.col("total").cast(wide)).alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["d"]] = int(r["total"]) // r["n"]
    shared.destroy()
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, id_col: str, vector_col: str, dim: int,
                    scale: float = 64.0, seed: str = "1") -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    Components are scaled and rounded down to integers.  The first centroids
    are ``k`` vectors drawn by a hash of their ids, or all if there are fewer.  Every round gives each vector to its
    nearest centroid, the smaller number in a tie, and moves the centroids to
    the mean of their vectors, rounded down; a centroid without vectors stays.  Inertia is the squared
    distance summed over a cluster or over all; it is null if it exceeds a long.

    Vectors that are null, have another length than ``dim`` or hold a null,
    NaN or infinite component have no row.  Integer components beyond 2^26 count as
    2^26, so that distances fit a long.  Rows that repeat an id are vectors of their own; other columns are ignored;
    an empty table gives an empty result.  Only the centroids and one range
    for each dimension pass through the driver.
    """
    spark = vectors.sparkSession
    points = stored(integer_vectors(vectors, id_col, vector_col, dim, scale), "integer-vectors")
    centroids = first_centroids(points, k, seed)
    columns = f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long"
    names = [F.col("id").alias(id_col), "cluster", "distance"]
    if not len(centroids):
        return spark.createDataFrame([], columns + ", cluster_inertia long, inertia long, centroid_sha256 string") \
            .select(*names, "cluster_inertia", "inertia", "centroid_sha256")
    low, high = _ranges(points, dim)
    for _ in range(rounds):
        centroids = _moved(points, DistanceTables(centroids, low, high))
    shared = spark.sparkContext.broadcast(DistanceTables(centroids, low, high))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = shared.value.nearest(_matrix(batch, dim))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pc.cast(pa.array(cluster), pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    assigned = stored(points.mapInArrow(assign, columns), "assigned-vectors")
    wide = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(wide.alias("total")).collect()}

    def fitting(x: int) -> int | None:
        return x if x < 1 << 63 else None

    reports = spark.createDataFrame(
        [(c, fitting(s), fitting(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, s in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each of the k clusters.
    return assigned.join(F.broadcast(reports), "cluster").select(*names, "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64-dimensional embeddings in 16 clusters after three rounds."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), k=16, rounds=3, id_col="vec_id",
                           vector_col="embedding", dim=64)
