"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on a few random lines, and each projection is kept sorted. A query opens a window around
its own place on every line and widens all windows together, as if the lines were hashed again with larger buckets.
Vectors found in enough windows are verified with the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 96
#: A vector is verified once it lies in this share of a query's windows.
THRESHOLD = 0.76
#: Windows first reach 1.1 times the middle half of a line each way, where near and far vectors differ most, and
#: grow by GROWTH until this share of all vectors, and FLOOR vectors, are verified.
GROWTH = 1.05
VERIFIED = 0.25
FLOOR = 200
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    rows = [np.asarray(v, dtype=np.float64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 0):
        self.vectors, self.longest = vectors, longest
        rng = np.random.default_rng(seed)
        # One more dimension gives all vectors the same length; then the largest inner product is the least distance.
        self.lines = rng.standard_normal((LINES, vectors.shape[1] + 1))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        places = np.column_stack([vectors, rest]) @ self.lines.T
        order = np.argsort(places, axis=0, kind="stable")
        self.places = np.take_along_axis(places, order, axis=0).T.copy()
        # Where each vector stands on each line; with it, being in a window is one comparison.
        self.ranks = np.empty((LINES, len(vectors)), dtype=np.uint16)
        np.put_along_axis(self.ranks.T, order, np.arange(len(vectors), dtype=np.uint16)[:, None], axis=0)
        self.half = (np.quantile(places, 0.75, axis=0) - np.quantile(places, 0.25, axis=0)).mean() * 1.1

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that collide often enough, in the first round of windows that yields ``wanted`` of them."""
        # The order of inner products doesn't depend on the query's length; the full length tells near from far best.
        n, centre = len(self.vectors), self.lines[:, :-1] @ (query * (self.longest / np.linalg.norm(query)))
        half = max(self.half, 1e-12)
        while wanted < n:
            low = np.array([np.searchsorted(p, c - half) for p, c in zip(self.places, centre)])
            high = np.array([np.searchsorted(p, c + half, "right") for p, c in zip(self.places, centre)])
            inside = self.ranks - low.astype(np.uint16)[:, None] < (high - low).astype(np.uint16)[:, None]
            found = np.flatnonzero(inside.view(np.uint8).sum(0, dtype=np.uint8) >= THRESHOLD * LINES)
            if len(found) >= wanted:
                return found
            half *= GROWTH
        return np.arange(n)


def _valid(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            seed: int = 0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's key and ``score``, the inner product in double precision;
    ties go to the smaller key, and a query is not its own neighbour. Vectors that are null, zero or hold a null or
    non-finite component take no part, shorter ones count as filled up with zeros. Blocks of vectors meet blocks
    of queries, so that no task holds more than one of each.
    """
    base = vectors.where(_valid(vector)).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    asked = queries.where(_valid(vector)).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, longest = base.agg(F.count(F.lit(1)), F.max(norm)).first()
    rows, parts = -(-n // BLOCK_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def block(count: int, other: int, own: str, theirs: str) -> list[Column]:
        return [F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(theirs)]

    left = base.select("id", "v", *block(rows, parts, "block", "part"))
    right = asked.select("id", "v", *block(parts, rows, "part", "block"))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(found) and len(wanted):
            both = _matrix(pd.concat([found["v"], wanted["v"]]))
            ids, own = found["id"].to_numpy(), both[: len(found)]
            index = CollisionIndex(own, longest, seed)
            for query_id, query in zip(wanted["id"], both[len(found):]):
                at = index.candidates(query, k + 1 + max(FLOOR, int(VERIFIED * len(own))))
                at = at[ids[at] != query_id]
                score = own[at] @ query
                best = np.lexsort((ids[at], -score))[:k]
                out.append((np.full(len(best), query_id), ids[at][best], score[best]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))

    kind = vectors.schema[key].dataType.simpleString()
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
