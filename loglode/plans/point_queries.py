"""Named queries over point tables: neighbour joins, DBSCAN, histograms and matrices.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``point_rows.parquet`` (headerless CSV text per point), and where used
``probe_points.parquet`` and ``matrix_rows.parquet``.  Points are the rows
whose CSV text is exactly two finite decimals; equal coordinates under
different ids stay separate points.  Jobs that write files do so in the given
folder, or else in a new one under the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.operators import balls, boxes, dbscan, histogram, linalg, neighbors, sketches
from loglode.session import scratch_path
from loglode.sources import points as point_sources
from loglode.sources import sinks

DIM = 2
EPS = 0.1
MIN_PTS = 10
# Radius per measure for neighbour counts under several measures.
MEASURE_RADII = {"euclidean": 0.1, "manhattan": 0.12, "chebyshev": 0.08, "canberra": 0.001}
EMBEDDING_EPS = (1.0, 1.05, 1.1, 1.15, 1.2)
SWEEP_EPS = (0.05, 0.1, 0.2, 0.4)
HISTOGRAM_BUCKETS = 16


def _path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def parsed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_sources.parse_point_csv(point_sources.read_point_rows(spark, _path(data_dir, "point_rows")), DIM)


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_sources.valid_points(parsed_points(spark, data_dir))


def _xy() -> list:
    return [F.col("features")[0].alias("x"), F.col("features")[1].alias("y")]


def parse_points_csv(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every distinct point row with its coordinates, or the reason it is not a point."""
    parsed = parsed_points(spark, data_dir)
    parsed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        quarantine_dir or scratch_path(spark, "point-quarantine"))
    return parsed


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each coordinate."""
    return boxes.bounding_box(valid_points(spark, data_dir), DIM)


def eps_neighbors(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Unordered pairs of different points within Euclidean distance eps."""
    return _self_pairs(valid_points(spark, data_dir), eps)


def _self_pairs(pts: DataFrame, eps: float) -> DataFrame:
    a = pts.select(F.col("point_id").alias("point_id_a"), "features")
    b = pts.select(F.col("point_id").alias("point_id_b"), "features")
    return neighbors.distance_pairs(a, b, eps, "euclidean", DIM, "point_id_a", "point_id_b", same_table=True)


def approx_eps_neighbors(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Pairs within eps found in the cells of two offset grids, without copying points to neighbour cells."""
    return neighbors.approx_self_pairs(valid_points(spark, data_dir), eps, DIM, "point_id", "point_id_a", "point_id_b")


def probe_neighbors(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Data points within eps of each valid probe."""
    probes = spark.read.parquet(_path(data_dir, "probe_points")).select("probe_id", "features")
    good = probes.where(point_sources.probe_reason("features", DIM).isNull())
    return neighbors.distance_pairs(good, valid_points(spark, data_dir), eps, "euclidean", DIM,
                                    "probe_id", "point_id")


def nearest_neighbor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distance to the nearest other point, and that point's id."""
    return neighbors.nearest_neighbors(valid_points(spark, data_dir), DIM)


def neighbor_counts(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Points within eps of each point, itself included."""
    return neighbors.neighbor_counts(valid_points(spark, data_dir), eps, "euclidean", DIM)


def neighbor_counts_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour counts under Euclidean, Manhattan, Chebyshev and Canberra distance."""
    pts = valid_points(spark, data_dir).persist()
    out = None
    for name, radius in MEASURE_RADII.items():
        counts = neighbors.neighbor_counts(pts, radius, name, DIM).select(
            F.lit(name).alias("measure"), "point_id", "n_neighbors")
        out = counts if out is None else out.unionByName(counts)
    return out


def _fitted(spark: SparkSession, data_dir: str, borders_as_noise: bool = False) -> DataFrame:
    return dbscan.fit(valid_points(spark, data_dir), EPS, MIN_PTS, "euclidean", DIM,
                      borders_as_noise=borders_as_noise)


def cluster_points_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """DBSCAN of the valid points (eps 0.1, minPts 10); also writes ``x,y,cluster_id`` CSV."""
    parsed = parsed_points(spark, data_dir).persist()
    clustered = dbscan.fit(point_sources.valid_points(parsed), EPS, MIN_PTS, "euclidean", DIM).persist()
    output_dir = output_dir or scratch_path(spark, "point-clusters")
    sinks.write_points_csv(clustered, os.path.join(output_dir, "clusters"))
    parsed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    return clustered.select("point_id", *_xy(), "n_neighbors", "is_core", "cluster_id")


def dbscan_core_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN with border points treated as noise."""
    return _fitted(spark, data_dir, borders_as_noise=True).select("point_id", "is_core", "cluster_id")


def noise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points DBSCAN leaves as noise."""
    return dbscan.noise_points(_fitted(spark, data_dir)).select("point_id", *_xy(), "n_neighbors")


def clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points DBSCAN puts in a cluster, core or border."""
    return dbscan.clustered_points(_fitted(spark, data_dir)).select("point_id", *_xy(), "is_core", "cluster_id")


def dbscan_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: sizes by role, mean position and extent."""
    return dbscan.summary(_fitted(spark, data_dir), DIM)


def dbscan_eps_sweep(spark: SparkSession, data_dir: str, eps_values=SWEEP_EPS) -> DataFrame:
    """Cluster, core, border and noise counts of DBSCAN at several eps values."""
    pts = valid_points(spark, data_dir).persist()
    out = None
    for eps in eps_values:
        fitted = dbscan.fit(pts, eps, MIN_PTS, "euclidean", DIM)
        row = dbscan.role_counts(fitted).select(
            F.lit(float(eps)).alias("eps"), "n_clusters", "n_core", "n_border", "n_noise")
        out = row if out is None else out.unionByName(row)
    return out


def dbscan_on_embeddings_sweep(spark: SparkSession, data_dir: str, eps_values=EMBEDDING_EPS, dim: int = 64) -> DataFrame:
    """Cluster, core, border and noise counts of DBSCAN (minPts 3) on the usable embeddings at several eps."""
    x = F.col("features")
    points = spark.read.parquet(_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("features"), F.lit(1).cast("long").alias("weight")) \
        .where((F.size(x) == dim) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    roles = balls.dbscan_roles(points, eps_values, 3)
    counts = roles.groupBy("eps").agg(
        F.countDistinct("component").alias("n_clusters"),
        *[F.count(F.when(F.col("role") == role, 1)).alias(f"n_{role}") for role in ("core", "border", "noise")])
    every = spark.createDataFrame([(float(e),) for e in eps_values], "eps double")
    return every.join(counts, "eps", "left").fillna(0)


def dbscan_predict(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Classify valid probes against the DBSCAN model of the points."""
    probes = spark.read.parquet(_path(data_dir, "probe_points")).select("probe_id", "features")
    reason = point_sources.probe_reason("features", DIM)
    probes.select("probe_id", "features", reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "probe-quarantine"))
    good = probes.where(reason.isNull())
    return dbscan.predict(_fitted(spark, data_dir), good, EPS, MIN_PTS, "euclidean", DIM)


def nn_distance_histogram_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Histogram (16 buckets) of nearest-neighbour distances, to choose eps."""
    nn = neighbors.nearest_neighbors(valid_points(spark, data_dir), DIM)
    hist = histogram.equal_width(nn.where(F.col("nn_distance").isNotNull()), "nn_distance", HISTOGRAM_BUCKETS).persist()
    sinks.write_histogram_csv(hist, output_dir or scratch_path(spark, "nn-distance-histogram"))
    return hist


def neighbor_count_histogram_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Histogram (16 buckets) of neighbour counts within eps, to choose minPts."""
    counts = neighbors.neighbor_counts(valid_points(spark, data_dir), EPS, "euclidean", DIM)
    hist = histogram.equal_width(counts, "n_neighbors", HISTOGRAM_BUCKETS).persist()
    sinks.write_histogram_csv(hist, output_dir or scratch_path(spark, "neighbor-count-histogram"))
    return hist


def approx_nn_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of the exact nearest-neighbour distance, by approximate quantiles."""
    nn = neighbors.nearest_neighbors(valid_points(spark, data_dir), DIM)
    return sketches.approx_quantiles(nn.where(F.col("nn_distance").isNotNull()), "nn_distance",
                                     [round(0.1 * i, 1) for i in range(1, 10)], accuracy=10_000)


def density_boxes(spark: SparkSession, data_dir: str, eps: float = EPS, max_points: int = boxes.POINTS_PER_BOX) -> DataFrame:
    """Leaf boxes of the adaptive split with their point counts, and each point with its box.

    A box is split while some half would hold at least ``max_points`` points.
    One row per point and one, with a null ``point_id``, per empty box.
    """
    pts = valid_points(spark, data_dir).persist()
    leaves, assignment = boxes.density_boxes(pts, eps, max_points, boxes.MAX_LEVELS, DIM)
    return leaves.join(assignment, "box_id", "left")


def pseudo_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the transposed pseudo-inverse of the 4-column matrix."""
    rows = spark.read.parquet(_path(data_dir, "matrix_rows")).select("row_id", "features").dropDuplicates(["row_id"])
    return linalg.pseudo_inverse_transpose(rows, 4)
