"""Clusters of integer vectors around centroids, with bounds that spare most comparisons.

Each vector keeps a lower bound of its distance to every centroid but its own.  When
centroids move, the bound is loosened by what the move can cost.  That is at most the
length of the move, but mostly less, by plane geometry.  Take a centroid that moves from c
to d, and let m be the middle.  For any vector x,

    |x - c| - |x - d| <= |d - c| * cos(angle between x - m and d - c).

All vectors of a cluster lie in a sphere around their own centroid.  Seen from m the sphere
fills a cone, and the angle of the cone's nearest edge to the move bounds the cosine.  A
vector that is nearer to its centroid than its bound stays; the others are ambiguous and
compared with all centroids.  Distances are exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, saved
from ledgerline.sources.parquet import read_table

#: What bounds are off by at most, as a part of the figures they come from.
ROUNDING = 1e-9
#: Rows that are compared at a time.
ROWS = 8192


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each centroid.

    Sums below 2**53 are exact as doubles, which are much faster; larger ones stay whole
    numbers, and those beyond 2**63 are an error.
    """
    largest = max((int(np.abs(x).max()) for x in (vectors, centroids) if x.size), default=0)
    limit = 4 * largest * largest * vectors.shape[1]
    if limit >= 2**63:
        raise ValueError(f"components of {largest} are too large for exact distances")
    kind = np.float64 if limit < 2**53 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much its vectors may have come nearer to another centroid.

    ``radius`` holds the clusters' greatest distances to their ``old`` centroids.
    """
    move = (new - old).astype(float)
    length = np.sqrt((move * move).sum(1))
    found = np.zeros(len(old))
    for j in np.flatnonzero(length):
        axis = old - (old[j] + new[j]) / 2  # from the middle of the move to each cluster
        away = np.sqrt((axis * axis).sum(1))
        apart = np.maximum(away, 1e-300)
        to_axis = np.arccos(np.clip(axis @ move[j] / (apart * length[j]), -1, 1))
        half_cone = np.where(radius < away, np.arcsin(np.clip(radius / apart, 0, 1)), np.pi)
        cost = length[j] * np.maximum(0, np.cos(np.maximum(0, to_axis - half_cone)))
        cost[j] = 0  # a vector's own centroid is measured anew
        found = np.maximum(found, cost)
    return found * (1 + ROUNDING) + length.max(initial=0) * 1e-7


def assign(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, squared distance to it, and distance to the next nearest; all compared."""
    far = squared(vectors, centroids)
    rows = np.arange(len(vectors))
    cluster = far.argmin(1)
    least = far[rows, cluster]
    far[rows, cluster] = np.iinfo(np.int64).max
    return cluster, least, np.sqrt(far.min(1).astype(float))


def reassign(
    vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``assign``, comparing only vectors that their ``bound`` doesn't settle; the last array tells which."""
    least = np.zeros(len(vectors), np.int64)
    for j in np.unique(cluster):
        own = cluster == j
        least[own] = squared(vectors[own], centroids[j : j + 1])[:, 0]
    open_ = np.sqrt(least.astype(float)) * (1 + ROUNDING) >= bound * (1 - ROUNDING)
    cluster, bound = cluster.copy(), bound.copy()
    if open_.any():
        cluster[open_], least[open_], bound[open_] = assign(vectors[open_], centroids)
    return cluster, least, bound, open_


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The column's integer lists, all of one width, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def in_parts(df: DataFrame, run: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """``df`` mapped by ``run``, at most ``ROWS`` rows at a time."""
    names = [x.split()[0] for x in schema.split(", ")]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in run(batch.slice(at, ROWS))], names)

    return map_batches(df, mapped, schema)


def moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids after one round, and the radius of each cluster around its old one.

    A centroid becomes the mean of its vectors, rounded down; an empty cluster's stays.
    Tasks add up their vectors, and a few figures for each cluster reach the driver.
    """
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, far = np.zeros((k, width + 1), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors, cluster = matrix(batch.column(0), width), batch.column(1).to_numpy()
            for j in np.unique(cluster):
                own = cluster == j
                sums[j] += np.append(vectors[own].sum(0), own.sum())
            np.maximum.at(far, cluster, batch.column(2).to_numpy())
        at = np.indices(sums.shape)
        arrays = [at[0].ravel(), at[1].ravel(), sums.ravel(), np.repeat(far, width + 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in arrays], ["cluster", "place", "total", "far"])

    parts = map_batches(state.select("vector", "cluster", "distance"), add, "cluster long, place long, total long, far long")
    sums, far = np.zeros((k, width + 1), np.int64), np.zeros(k)
    for j, i, total, most in parts.groupBy("cluster", "place").agg(F.sum("total"), F.max("far")).collect():
        sums[j, i], far[j] = total, most
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids), np.sqrt(far)


def cluster_vectors(df: DataFrame, width: int, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of moving ``k`` centroids.

    ``df`` has ``vec_id`` (long) and ``vector`` (array of long).  Vectors without exactly
    ``width`` components, or with a null one, take no part.  Centroids start as the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``; with fewer than ``k`` vectors there
    are fewer, and null ids come last.  Ties go to the smaller cluster number.  Repeated
    rows each count.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its sums ``cluster_inertia``
    and ``inertia`` over the cluster and over all, and ``centroid_sha256``, a digest of the
    centroid's components.  Each round's vectors are saved with their bounds, so a lost
    executor costs one round.
    """
    vectors = df.select("vec_id", "vector").filter((F.size("vector") == width) & F.expr("forall(vector, x -> x IS NOT NULL)"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    schema = "vec_id long, vector array<long>, cluster int, distance long, bound double"

    def begin(batch: pa.RecordBatch) -> list:
        cluster, least, bound = assign(matrix(batch.column(1), width), centroids)
        return [batch.column(0), batch.column(1), cluster.astype(np.int32), least, bound]

    def follow(centroids: np.ndarray, cost: np.ndarray) -> Callable[[pa.RecordBatch], list]:
        def run(batch: pa.RecordBatch) -> list:
            cluster = batch.column(2).to_numpy()
            bound = batch.column(4).to_numpy() - cost[cluster]
            cluster, least, bound, _ = reassign(matrix(batch.column(1), width), centroids, cluster, bound)
            return [batch.column(0), batch.column(1), cluster.astype(np.int32), least, bound]

        return run

    state = saved(in_parts(vectors, begin, schema), "clusters")
    for _ in range(rounds if first else 0):
        new, radius = moved(state, centroids)
        cost, centroids = loosening(centroids, new, radius), new
        state = saved(in_parts(state, follow(centroids, cost), schema), "clusters")

    sums = {r[0]: r[1] for r in state.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    told = [(j, n, sum(sums.values()), digests[j]) for j, n in sums.items()]
    about = df.sparkSession.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 finite components, in steps of 1/64."""
    real = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long"))
    vectors = read_table(spark, root, "embeddings").filter(real).select("vec_id", scaled.alias("vector"))
    return cluster_vectors(vectors, width=64)
