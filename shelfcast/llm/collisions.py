"""Nearest neighbours by counting collisions of single projections.

Each shard of the vectors keeps one sorted array per random direction. A query
looks at the window around its own projection in every array; a vector that
lies in enough windows is probably near, and only such vectors are measured.
Windows start narrow and double in width until they cover the distance of the
last neighbour wanted, so no table is built anew for another radius.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

DIRECTIONS = 48
# A vector at the radius searched lies in 68 % of the windows on average, and in 24 of 48 with a chance of 99.6 %.
COLLISIONS = 24
DOUBLINGS = 2  # of a window, from first to last
SHARD = 65536  # vectors searched at once, at most
LEAST_SHARD = 1024
SHARDS = 64  # as many at least, if none becomes smaller than LEAST_SHARD
QUERIES = 16384  # searched at once, at most
SAMPLE = 4096  # vectors that give each query a first bound


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(1))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Up to ``k`` nearest vectors of each query within its bound: (query, vector, distance)."""
    if len(vectors) > k:
        # The largest distance to any k + 1 vectors is a bound too; one of them can be the query itself.
        bounds = np.minimum(bounds, [_distances(vectors[: k + 1], q).max() for q in queries])
    elif len(vectors):
        bounds = np.array([_distances(vectors, q).max() for q in queries])
    directions = np.random.default_rng(0).normal(size=(vectors.shape[1], DIRECTIONS))
    projected = (vectors @ directions).T
    order = np.argsort(projected, axis=1)
    projected = np.take_along_axis(projected, order, 1)
    centres = (queries @ directions).T
    rounding = 1e-9 * np.sqrt((queries**2).sum(1))
    radii = [bounds / 2.0**step for step in range(DOUBLINGS, -1, -1)]
    # Where each query's window starts and stops in every sorted array.
    edges = [
        [np.stack([np.searchsorted(p, c + way * (r + rounding), side) for p, c in zip(projected, centres)], 1) for way, side in ((-1, "left"), (1, "right"))]
        for r in radii
    ]
    found = []
    for q in range(len(queries)):
        met = np.zeros(len(ids), np.int64)
        seen = ids == query_ids[q]
        near, away = np.zeros(0, np.int64), np.zeros(0)
        low = high = edges[0][0][q]
        for radius, (starts, stops) in zip(radii, edges):
            # Only what the windows gained is counted.
            gained = [o[a:b] for o, a, b in zip(order, starts[q], low)] + [o[a:b] for o, a, b in zip(order, high, stops[q])]
            met += np.bincount(np.concatenate(gained), minlength=len(ids))
            low, high = starts[q], stops[q]
            new = np.flatnonzero((met >= COLLISIONS) & ~seen)
            seen[new] = True
            near, away = np.concatenate([near, new]), np.concatenate([away, _distances(vectors[new], queries[q])])
            if len(near) >= k and np.partition(away, k - 1)[k - 1] <= radius[q]:
                break
        best = np.lexsort((ids[near], away))[:k]
        found += [(int(query_ids[q]), int(ids[near[i]]), float(away[i])) for i in best]
    return found


def _searched(points: DataFrame, queries: DataFrame, shards: int, blocks: int, k: int) -> DataFrame:
    """The ``k`` nearest of all points for each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = points.select("*", F.lit(None).cast("double").alias("bound"), dealt(shards).alias("shard"), every(blocks).alias("block")).union(
        queries.select("vec_id", "embedding", "bound", every(shards).alias("shard"), dealt(blocks).alias("block"))
    )
    cells = both.withColumn("size", F.size("embedding"))

    def cell(rows: pa.Table) -> pa.Table:
        vectors = rows.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
        ids, bounds = rows.column("vec_id").to_numpy(), rows.column("bound").to_numpy()
        asks = ~np.isnan(bounds)
        found = search(ids[~asks], vectors[~asks], ids[asks], vectors[asks], bounds[asks], k) if asks.any() and not asks.all() else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = cells.groupBy("size", "shard", "block").applyInArrow(cell, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``is_query`` holds, among all other rows.

    Takes ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance; of equal distances the
    smaller id comes first. A query with fewer candidates gets all that there
    are. A neighbour is missed with a chance below 1 %. Rows without an id take
    no part, nor do vectors that are null, empty, zero or have null or non-finite
    components. Of rows with one id, the smallest vector counts. Vectors of
    different lengths are never neighbours.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull())
    points = stored(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "points")
    n, asked = points.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(math.ceil(n / SHARD), min(SHARDS, math.ceil(n / LEAST_SHARD)), 1)
    blocks = max(math.ceil(asked / QUERIES), 1)
    queries = points.filter(is_query).withColumn("bound", F.lit(float("inf")))
    # A small sample tells how far a neighbour can be, so that windows in all shards stay narrow.
    part = 1 << 30
    sample = points.filter(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(part)) < int(part * min(1.0, SAMPLE / max(n, 1))))
    first = _searched(sample, queries, max(1, min(shards, SAMPLE // LEAST_SHARD)), blocks, k).filter(F.col("rank") == k)
    first = first.select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    queries = queries.join(first, "vec_id", "left").select("vec_id", "embedding", F.coalesce("least", "bound").alias("bound"))
    return _searched(points, stored(queries, "bounded-queries"), shards, blocks, k)
