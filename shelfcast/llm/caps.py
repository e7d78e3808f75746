"""Near-duplicate vectors by spherical-cap filters.

Filters are the directions of a random product code: the vector space is
rotated and halved, and every pair of code words of the halves is a direction.
A vector belongs to the filters nearest to it, found by decoding the list of the
best words of each half. Close vectors share such a filter almost surely; those
that do are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.storage import stored

FILTERS_EACH = 24  # filters of a vector
MEMBERS = 64  # expected vectors of a filter, were directions uniform
BLOCK = 1024  # vectors compared at once
RECALL = 0.98  # least share of pairs at the least cosine that share a filter


class Code:
    """A random product code for ``n`` vectors of ``size`` dimensions.

    It has as many words as keep filters small, but no more than let vectors at
    ``least_cosine`` meet: in few dimensions, or for a low cosine, a filter has to
    cover more.
    """

    def __init__(self, size: int, n: int, seed: int = 0, least_cosine: float = 0.95):
        rng = np.random.default_rng(seed)
        chance = min(0.05, MEMBERS / max(n, 1))
        self.half = max(1, size // 2)
        self.turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        words = max(4, round((FILTERS_EACH / chance) ** 0.5))
        books = [rng.normal(size=(words, k)) for k in (self.half, size - self.half)]
        books = [b / np.linalg.norm(b, axis=1, keepdims=True) for b in books]
        one, other = _pairs_at(least_cosine, size, rng)
        while True:
            # A half of one dimension has two words only.
            self.books = [np.unique(b[:words], axis=0) for b in books]
            met = [np.isin(a, b).any() for a, b in zip(self.filters(one), self.filters(other))]
            if words <= 4 or np.mean(met) >= RECALL:
                break
            words = max(4, words * 3 // 4)

    def filters(self, unit: np.ndarray) -> np.ndarray:
        """Numbers of the filters nearest to each unit vector, in ascending order."""
        turned = unit @ self.turn
        best, products = [], []
        for part, book in zip((turned[:, : self.half], turned[:, self.half :]), self.books):
            product = part @ book.T
            # The best sums lie among as many best words of each half.
            best.append(_largest(product, FILTERS_EACH))
            products.append(np.take_along_axis(product, best[-1], 1))
        total = (products[0][:, :, None] + products[1][:, None, :]).reshape(len(unit), -1)
        number = (best[0][:, :, None] * len(self.books[1]) + best[1][:, None, :]).reshape(len(unit), -1)
        return np.sort(np.take_along_axis(number, _largest(total, FILTERS_EACH), 1), axis=1)


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest values of each row, or of all if there are fewer."""
    if values.shape[1] <= k:
        return np.broadcast_to(np.arange(values.shape[1]), values.shape)
    return np.argpartition(-values, k - 1, axis=1)[:, :k]


def _pairs_at(cosine: float, size: int, rng: np.random.Generator, n: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at the given cosine."""
    one, across = rng.normal(size=(2, n, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if size == 1:
        return one, one
    across -= (across * one).sum(1, keepdims=True) * one
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    return one, cosine * one + max(0.0, 1 - cosine**2) ** 0.5 * across


def _compared(left: dict, right: dict, own: int, least: float, same: bool) -> list[tuple[int, int, int]]:
    """Links between two blocks of one filter: (vector, vectors it links with here, smallest member of its group).

    A pair is counted in the first filter that both vectors share, and nowhere else.
    """
    close = left["unit"] @ right["unit"].T >= least
    if same:
        np.fill_diagonal(close, False)
    if not close.any():
        return []
    # Vectors without any link here need no further look.
    x, y = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    close = close[np.ix_(x, y)]
    earlier = np.unique(np.concatenate([f[f < own] for side, use in ((left, x), (right, y)) for f in (side["filters"][i] for i in use)]))
    seen = [np.zeros((len(use), len(earlier)), np.float32) for use in (x, y)]
    for table, side, use in zip(seen, (left, right), (x, y)):
        for row, i in enumerate(use):
            f = side["filters"][i]
            table[row, np.searchsorted(earlier, f[f < own])] = 1
    counted = close & (seen[0] @ seen[1].T == 0)
    a, b = left["id"][x], right["id"][y]
    # Smallest id of each group that the links form, passed on until nothing changes.
    group_a, group_b, last = a.copy(), b.copy(), None
    top = np.iinfo(np.int64).max
    while last is None or not np.array_equal(last, group_a):
        last = group_a
        group_b = np.minimum(group_b, np.where(close, group_a[:, None], top).min(0))
        group_a = np.minimum(group_a, np.where(close, group_b[None, :], top).min(1))
    out = list(zip(a.tolist(), (counted @ right["copies"][y]).tolist(), group_a.tolist()))
    if not same:
        out += zip(b.tolist(), (counted.T @ left["copies"][x]).tolist(), group_b.tolist())
    return out


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``.

    Takes ``vec_id`` and ``embedding`` and returns, for every row, ``vec_id``,
    ``n_links`` (other rows linked with it), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is its own). A vector that is null,
    empty, zero or has a null or non-finite component is linked with nothing, as
    are vectors of different lengths. Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()
    classes = stored(
        rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes"
    )
    counts: DataFrame | None = None
    for size, n in classes.groupBy(F.size("embedding")).count().collect():
        found = _links(classes.filter(F.size("embedding") == size), Code(size, n, seed, least_cosine), least_cosine)
        counts = found if counts is None else counts.union(found)
    if counts is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counts = stored(counts, "vector-links")
    groups = components(counts.select("id", "least").distinct())
    total = counts.groupBy("id").agg(F.sum("links").alias("links"))
    facts = classes.join(total, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(facts, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def _links(classes: DataFrame, code: Code, least: float) -> DataFrame:
    """``id``, ``links`` and ``least``: partial counts of links, and an id of the same component."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                raw = part.column("embedding").flatten().to_numpy().reshape(len(part), -1)
                raw = raw / np.abs(raw).max(1, keepdims=True)  # squares then stay within range
                unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                found = code.filters(unit)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"),
                    "copies": part.column("copies"),
                    "unit": pa.array([u.tobytes() for u in unit], pa.binary()),
                    "filters": pa.array([f.tolist() for f in found], pa.list_(pa.int64())),
                })

    held = stored(classes.mapInArrow(filtered, "id long, copies long, unit binary, filters array<long>"), "vector-filters")
    sizes = held.select(F.explode("filters").alias("filter")).groupBy("filter").count().filter("count > 1")
    blocks = sizes.select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = held.select(F.explode("filters").alias("filter"), "*").join(blocks, "filter")
    # A filter with many members is cut into blocks, and each pair of blocks is a task's work of its own.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = members.select(
        "filter", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "unit", "filters"
    )

    def compared(cell: pa.Table) -> pa.Table:
        own, low, high = (cell.column(c)[0].as_py() for c in ("filter", "low", "high"))
        blocks = cell.column("block").to_numpy()

        def side(which: int) -> dict:
            part = cell.filter(pa.array(blocks == which))
            unit = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64)
            return {
                "id": part.column("id").to_numpy(),
                "copies": part.column("copies").to_numpy(),
                "unit": unit.reshape(len(part), -1),
                "filters": [np.array(f, np.int64) for f in part.column("filters").to_pylist()],
            }

        left = side(low)
        right = left if low == high else side(high)
        found = _compared(left, right, own, least, low == high) if len(left["id"]) and len(right["id"]) else []
        return pa.table({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(("id", "links", "least"))})

    return cells.groupBy("filter", "low", "high").applyInArrow(compared, "id long, links long, least long")
