"""K-means over integer vectors, with nearest centroids found by progressive search on Walsh-Hadamard coefficients.

The transform keeps distances (times 64) and moves what sets vectors apart into few coefficients. Differences are added
up from coarse coefficients to fine ones, and a centroid is dropped as soon as it is certainly worse than another.
All arithmetic is on integers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.columns import stored

SIZE = 64
#: Components are scaled by this before they are rounded down.
SCALE = 64
#: Vectors with a component of this size or more would have distances beyond 64 bits.
LIMIT = 1 << 17
#: After so many coefficients, centroids are dropped.
STEPS = (0, 1, 2, 4, 8, 16, 32, SIZE)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The unnormalised Walsh-Hadamard transform of each row, in natural order."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        half *= 2
    return x


#: Coefficients from coarse to fine: by how often their pattern changes its sign.
COARSE_FIRST = np.argsort((np.diff(hadamard(np.eye(SIZE, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; ties go to the smaller number."""
    x, c = (hadamard(v)[:, COARSE_FIRST] for v in (vectors, centroids))
    left_x, left_c = (np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1] for v in (x, c))
    row, at = (a.ravel() for a in np.indices((len(x), len(c))))
    part = np.zeros(len(row), np.int64)
    for start, stop in zip(STEPS[:-1], STEPS[1:]):
        apart = x[row, start:stop] - c[at, start:stop]
        part += np.einsum("ij,ij->i", apart, apart)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        # What is left can add nothing, or at most twice the energy that both sides still have.
        most = part + 2 * (left_x[row, stop] + left_c[at, stop]) if stop < SIZE else part
        kept = part <= np.minimum.reduceat(most, first)[row] if len(row) else np.zeros(0, bool)
        row, at, part = row[kept], at[kept], part[kept]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    return at[first], part[first] // SIZE


def _usable(vector: str) -> Column:
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LIMIT), F.lit(False)))
    return F.coalesce((F.size(vector) == SIZE) & fits, F.lit(False))


def _integers(column: pa.Array) -> np.ndarray:
    """Rows of scaled components, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, SIZE)


def _sums(rows: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Per centroid, its number of vectors (place -1) and the sum of each of their components."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), SIZE + 1), np.int64)
        for batch in batches:
            x = _integers(batch.column(1))
            at, _ = nearest_centroids(x, centroids)
            for i in range(len(centroids)):
                own = x[at == i]
                total[i] += np.append(own.sum(0), len(own))
        cluster, place = np.indices(total.shape)
        place[:, -1] = -1
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, total)], ["cluster", "place", "total"])
    sums = rows.mapInArrow(summed, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total"))
    return {(c, p): n for c, p, n in sums.collect()}


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``cluster`` and squared ``distance`` of every vector, with the ``centroid`` (integers) and the distances summed
    over its cluster (``cluster_inertia``) and over all clusters (``inertia``).

    The first centroids are the vectors whose seeded hashes of the key are smallest. Each round assigns every vector to
    its nearest centroid and moves each centroid that has vectors to their mean, rounded down. Vectors that are null or of
    another length than 64, or that hold a null, non-finite or huge component (``LIMIT``), take no part. Rows that repeat a key
    count one by one; a row without a key is never a first centroid. With fewer vectors than clusters, each is a
    centroid; without any, the result is empty. The driver only sees the centroids and their sums.
    """
    rows = vectors.where(_usable(vector)).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(digest, "v").limit(clusters).select("v").toArrow()["v"].combine_chunks()
    centroids = _integers(first)
    kind = vectors.schema[key].dataType.simpleString()
    for _ in range(rounds if len(centroids) else 0):
        sums = _sums(rows, centroids)
        centroids = np.array([[sums[i, p] // sums[i, -1] for p in range(SIZE)] if sums.get((i, -1)) else old.tolist()
                              for i, old in enumerate(centroids)], np.int64)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, distance = nearest_centroids(_integers(batch.column(1)), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])
    found = rows if len(centroids) else rows.limit(0)
    found = stored(spark, found.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame([(i, c.tolist(), inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids)],
                                  "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
