"""Centroid clustering of embeddings in whole numbers, so that every run and layout agrees to the last bit.

The boundary between two centroids is a plane. Its normal and threshold are whole numbers worked out
once per round, and the sign of one dot product tells which of the two is nearer. A vector finds its
centroid in a tournament: the winner so far meets the next centroid, so ``k`` centroids take ``k - 1``
tests, and a zero keeps the smaller number. Only centroids and their sums pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import storage

COMPONENTS = 64
CENTROIDS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
# Components of at most this size keep every dot product within 64 bits.
LARGEST = 1 << 27
STEP_ROWS = 4096


def whole_points(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, point``: the vectors of that many finite components, as whole numbers ``floor(256 * x)``."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    whole = lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    return rows.where((F.size("vector") == components)
                      & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      ).select("vec_id", F.transform("vector", whole).alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points whose ids come first in the order of a seeded hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = points.where("vec_id IS NOT NULL").orderBy(order, "point").limit(count).collect()
    return np.array([r["point"] for r in found], np.int64)


class Tournament:
    """Planes between all pairs of centroids, and the tests against them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[:, None, :] - centroids[None, :, :])
        self.thresholds = squares[:, None] - squares[None, :]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each point; the smaller number wins a tie."""
        winner = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side < 0] = rival
        return winner

    def assigned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Rows in small steps with their points and centroid numbers."""
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                rows = batch.slice(at, STEP_ROWS)
                points = rows.column("point").flatten().to_numpy().reshape(rows.num_rows, -1).astype(np.int64)
                yield rows, points, self.nearest(points)


def next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Replace every centroid that has points by the floor of their mean."""
    tournament = Tournament(centroids)
    shape = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
        for _, own, winner in tournament.assigned(batches):
            order = np.argsort(winner, kind="stable")
            present, starts = np.unique(winner[order], return_index=True)
            total[present] += np.add.reduceat(own[order], starts)
            count += np.bincount(winner, minlength=shape[0])
        cells = np.flatnonzero(np.repeat(count > 0, shape[1]))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cells, total.ravel()[cells], np.repeat(count, shape[1])[cells])],
                                         ["cell", "total", "count"])

    found = (points.select("point").mapInArrow(sums, "cell long, total long, count long")
             .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect())
    moved = centroids.copy()
    for row in found:
        moved[divmod(row["cell"], shape[1])] = row["total"] // row["count"]
    return moved


def clustered(embeddings: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector of ``components`` finite numbers.

    Other vectors, null ones among them, are left out. A zero vector is a point like any other, and
    repeated rows are separate points. With fewer than ``count`` vectors there are as many centroids
    as vectors. Rows without a vec_id are assigned, but start no centroid. Components beyond 2^19 in
    size count as 2^19; an inertia above 64 bits is null. An empty table has no rows.
    """
    spark = embeddings.sparkSession
    points = storage.written(whole_points(embeddings, components), "points")
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>")
    for _ in range(rounds):
        centroids = next_centroids(points, centroids)
    tournament = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own, winner in tournament.assigned(batches):
            distance = ((own - centroids[winner]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(winner.astype("i4")), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = storage.written(points.select(F.col("vec_id").cast("long"), "point").mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    parts = [r["cluster_inertia"] for r in inertia]
    total = None if None in parts or sum(parts) >= 1 << 63 else sum(parts)
    # One row per centroid.
    clusters = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], total, centroids[r["cluster"]].tolist()) for r in inertia],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def run_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings, with a digest of each one's centroid."""
    found = clustered(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
