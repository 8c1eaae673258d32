"""Cluster vectors around centroids, skipping the comparisons that geometry decides.

Every vector keeps an upper bound on the distance to its own centroid and a lower bound on the distance
to all others.  While the upper one is smaller, the vector stays where it is and no distance is computed.

When centroids move, the lower bound has to be loosened.  By how much follows from one plane for each
pair of clusters: the vectors of a cluster lie in a sphere around its centroid, and a centroid that moves
from c to c' comes closer to x by at most |c - c'| * cos(angle), the angle at the midpoint of c and c'
between c' and x.  The smallest angle that the sphere leaves open bounds all its vectors at once; it is
near a right angle for most pairs, where the full drift |c - c'| would be wasteful.

Vectors whose bounds meet are ambiguous.  Their distances to all centroids are computed in whole numbers,
so ties and sums come out the same however the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.vectors import collected, matrix, whole_components
from crease.plans.store import run_folder, save

CLUSTERS, ROUNDS = 16, 3
#: Bounds are floating-point numbers; a vector is only left alone where they differ by more than this share.
SLACK = 1e-9
STATE = "vec_id long, vector array<long>, cluster int, upper double, lower double"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` to each centroid."""
    return (x * x).sum(1)[:, None] + (centroids * centroids).sum(1) - 2 * (x @ centroids.T)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the distance from any vector of each cluster to any other centroid can have shrunk.

    ``radius`` bounds the distance of a cluster's vectors to its centroid in ``old``.
    """
    step, middle = (new - old).astype(float), (new + old) / 2
    drift = np.sqrt((step * step).sum(1))
    towards = old[:, None, :] - middle  # from the midpoint of centroid j's way to the centre of sphere i
    away = np.sqrt((towards * towards).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((towards * step).sum(2) / (away * drift), -1, 1)) - np.arcsin(np.minimum(1, radius[:, None] / away))
    bound = np.where(away > radius[:, None], drift * np.cos(np.clip(angle, 0, np.pi / 2)), drift)
    bound[:, drift == 0] = 0
    np.fill_diagonal(bound, 0)
    return bound.max(1, initial=0)


def half_gaps(centroids: np.ndarray) -> np.ndarray:
    """Half the distance from each centroid to the nearest other: a vector closer than that is nearest to it."""
    gaps = np.sqrt(squared_distances(centroids, centroids).astype(float))
    np.fill_diagonal(gaps, np.inf)
    return gaps.min(1, initial=np.inf) / 2


class Assignment:
    """Moves vectors to their nearest centroid, given how the centroids have moved since the last time."""

    def __init__(self, centroids: np.ndarray, drift: np.ndarray, loosen: np.ndarray):
        self.centroids, self.drift, self.loosen, self.gaps = centroids, drift, loosen, half_gaps(centroids)

    def __call__(self, x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """New cluster and bounds of each row of ``x``, and which rows were compared with all centroids."""
        cluster, upper = cluster.copy(), upper + self.drift[cluster]
        lower = lower - self.loosen[cluster]
        unsure = lambda rows: rows[upper[rows] * (1 + SLACK) + SLACK >= np.maximum(lower, self.gaps[cluster])[rows]]
        rows = unsure(np.arange(len(x)))
        upper[rows] = np.sqrt(((x[rows] - self.centroids[cluster[rows]]) ** 2).sum(1))
        rows = unsure(rows)
        far = squared_distances(x[rows], self.centroids)
        cluster[rows] = far.argmin(1)
        far = np.sqrt(np.partition(np.column_stack([far, np.full(len(far), np.iinfo(np.int64).max)]), 1, axis=1)[:, :2])
        upper[rows], lower[rows] = far.T
        return cluster, upper, lower, rows


def _assigned(state: DataFrame, assignment: Assignment) -> DataFrame:
    width = assignment.centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, *bounds = batch.columns
            cluster, upper, lower, _ = assignment(matrix(vectors, width), *(b.to_numpy() for b in bounds))
            yield pa.RecordBatch.from_arrays([ids, vectors, pa.array(cluster, pa.int32()), pa.array(upper), pa.array(lower)], names=batch.schema.names)

    return state.mapInArrow(assign, STATE)


def cluster_sums(state: DataFrame, clusters: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, sum of the vectors and largest upper bound of each cluster, added up in each task first."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, radius = np.zeros((clusters, width + 1), np.int64), np.zeros(clusters)
        for batch in batches:
            vectors, cluster, upper = batch.columns
            cluster = cluster.to_numpy()
            np.add.at(total, cluster, np.column_stack([matrix(vectors, width), np.ones(len(cluster), np.int64)]))
            np.maximum.at(radius, cluster, upper.to_numpy())
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(clusters), pa.int32()), "radius": radius, "total": pa.array(list(total))})

    parts = state.select("vector", "cluster", "upper").mapInArrow(add_up, "cluster int, radius double, total array<long>")
    rows = (parts.select("cluster", "radius", F.posexplode("total")).groupBy("cluster", "pos")
            .agg(F.sum("col").alias("sum"), F.max("radius").alias("radius")).collect())
    total, radius = np.zeros((clusters, width + 1), np.int64), np.zeros(clusters)
    for r in rows:
        total[r["cluster"], r["pos"]] = r["sum"]
        radius[r["cluster"]] = r["radius"]
    return total[:, -1], total[:, :-1], radius


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, integers of at most 2^27 either way, as many as the
    centroids have.  Each round assigns every vector to its nearest centroid (on a tie, the first) and
    moves each centroid that has vectors to their mean, rounded down.  The last assignment follows
    the last move.  Rows with equal or null ids are vectors of their own.
    """
    folder = run_folder(vectors.sparkSession, "clusters")
    state = vectors.selectExpr("vec_id", "vector", "0 AS cluster", "double('infinity') AS upper", "0D AS lower")
    drift = loosen = np.zeros(len(centroids))
    for step in range(rounds):
        state = save(_assigned(state, Assignment(centroids, drift, loosen)), f"{folder}/round-{step}")
        count, total, radius = cluster_sums(state, *centroids.shape)
        moved = np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], centroids)
        drift, loosen = np.sqrt(((moved - centroids) ** 2).sum(1)), loosening(centroids, moved, radius * (1 + SLACK))
        centroids = moved
    last = _assigned(state, Assignment(centroids, drift, loosen))
    own = F.element_at(F.lit(centroids.tolist()) if len(centroids) else F.array(F.array(F.lit(0))), F.col("cluster") + 1)
    distance = F.aggregate(F.zip_with("vector", own, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda a, b: a + b)
    return save(last.select("vec_id", "cluster", distance.alias("distance")), f"{folder}/assigned"), centroids


def first_vectors(vectors: DataFrame, number: int, width: int) -> np.ndarray:
    """``number`` starting centroids: the vectors whose ids have the smallest hashes."""
    place = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return collected(vectors.orderBy(place.asc_nulls_last(), "vector").limit(number).select("vector").toArrow()["vector"], width)


def embedding_clusters(spark: SparkSession, table_dir: str, width: int = 64, scale: int = 64) -> DataFrame:
    """Cluster of every vector of the ``embeddings`` table, with inertias and a hash of the centroid.

    Vectors without exactly ``width`` finite components have no row.
    """
    embeddings = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    vectors = embeddings.where(F.size("embedding") == width).select(
        "vec_id", whole_components("embedding", scale).alias("vector")).where("vector IS NOT NULL")
    assigned, centroids = cluster_vectors(vectors, first_vectors(vectors, CLUSTERS, width))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for k, c in enumerate(centroids.tolist())]
    of_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
