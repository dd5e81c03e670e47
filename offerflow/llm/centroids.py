"""Exact k-means on integer vectors from stored dot products.

Every vector is stored with its dot product with each centroid. When the centroids move, only the
components that really changed are multiplied again and added to the stored products; the squared
distance and the nearest centroid follow from them. All of it is integer arithmetic, so the result
does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.llm.tables import written
from offerflow.session import ship_package

#: Integer components stay below this, so that every squared distance of up to 256 of them fits 64 bits.
LARGEST = 1 << 26


def integer_vectors(vectors: DataFrame, column: str, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors of another length or with unusable components."""
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(column) == dims) & usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def arrays(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def advance(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Bring dot products, nearest centroid and distance up to date after the centroids moved."""
    k, dims = after.shape
    moves = [(np.flatnonzero(move), move[np.flatnonzero(move)]) for move in after - before]
    norms = (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = matrix(batch, "vector", dims), matrix(batch, "dots", k).copy()
            if np.abs(vectors).max(initial=0) >= LARGEST:
                raise ValueError(f"a component reaches {LARGEST} after scaling; use a smaller scale")
            for centroid, (changed, by) in enumerate(moves):
                if len(changed):
                    dots[:, centroid] += vectors[:, changed] @ by
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), arrays(dots), pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(nearest)), nearest])], ["vec_id", "vector", "dots", "cluster", "distance"])

    return state.select("vec_id", "vector", "dots").mapInArrow(
        update, "vec_id long, vector array<long>, dots array<long>, cluster int, distance long")


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid's vectors' exact mean, rounded down; an empty one stays. Each task sends one sum a cluster."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            own = batch.column("cluster").to_numpy()
            np.add.at(sums, own, matrix(batch, "vector", dims))
            counts += np.bincount(own, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), arrays(sums)], ["cluster", "n", "sums"])

    parts = state.select("vector", "cluster").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = parts.where("n > 0").select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum("col"))
    after = centroids.copy()
    for cluster, at, n, total in totals.collect():
        after[cluster, at] = total // n
    return after


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
                    column: str = "embedding") -> DataFrame:
    """vec_id, its ``cluster`` and squared ``distance``, the sums of distances over the cluster and over all, and the centroid's digest.

    Components become ``floor(scale * x)``. Vectors that are null, have another length than ``dims``, or
    hold a null or non-finite component take no part. The first centroids are the ``k`` vectors with
    the smallest SHA-256 of ``seed:vec_id`` (vectors without an id last, equal ids by vector), or all, if fewer;
    then ``rounds`` times every vector joins the nearest centroid and the centroids move.
    Ties go to the smaller number. Repeated rows each count; an empty table gives no rows; other columns are not
    read. A component of ``LARGEST`` or more after scaling is an error.
    """
    ship_package(vectors.sparkSession)
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), integer_vectors(vectors, column, dims, scale).alias("vector")).where(
        "vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([row.vector for row in kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()], np.int64).reshape(-1, dims)
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)
    state = advance(kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids))), np.zeros_like(centroids), centroids)
    for _ in range(rounds):
        state = written(state, "centroids")
        before, centroids = centroids, moved_centroids(state, centroids)
        state = advance(state, before, centroids)
    found = written(state.select("vec_id", "cluster", "distance"), "clusters")
    digests = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in centroids.tolist()]
    sums = {cluster: total for cluster, total in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    table = vectors.sparkSession.createDataFrame([(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
                                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
