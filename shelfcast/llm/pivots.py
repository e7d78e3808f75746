"""Compression of vectors to one codebook index per part, with distances to fixed pivots.

Every vector is cut into parts, and each part is replaced by the nearest of up
to 256 codebook entries, which a few rounds of averaging improve. Comparing all
parts with all entries in every round would be the main cost. So each part's
distances to a few pivots, which never change, are computed once and stored. In
each round the distances from pivots to entries then give a lower bound for
every entry: entries are compared in the order of their bounds, until a bound
exceeds the best distance found. All distances compared are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.sketches import summed
from shelfcast.llm.storage import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 8
BLOCK = 2048  # vectors compared at once
ROUNDING = 1e-6  # relative error of a stored distance, at most


class Compressed(NamedTuple):
    rows: DataFrame  # vec_id, the columns to keep, code (array of entry numbers, one per part) and error
    codebooks: list[np.ndarray]  # entries of each part


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all pairs of integer vectors."""
    return np.stack([((a - y) ** 2).sum(1) for y in b], 1) if len(b) else np.zeros((len(a), 0), np.int64)


def spread_pivots(entries: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the entries that lie far from each other; the first entry comes first."""
    chosen = entries[:1]
    while 0 < len(chosen) < min(n, len(entries)):
        apart = _squares(entries, chosen).min(1)
        if not apart.any():
            break
        chosen = np.vstack([chosen, entries[apart.argmax()]])
    return chosen


def nearest(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, the lower one of equals, and its squared distance."""
    between = np.sqrt(_squares(pivots, entries).astype(np.float64)).astype(np.float32)
    bound = np.zeros((len(parts), len(entries)), np.float32)
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - between[k]), out=bound)
    bound -= ROUNDING * (to_pivots.max(initial=0) + between.max(initial=0))
    order = np.argsort(bound, axis=1, kind="stable")
    bound = np.take_along_axis(bound, order, 1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    left = np.arange(len(parts))
    for step in range(len(entries)):
        # The root is rounded up, so that an equal distance is still compared.
        left = left[bound[left, step] <= np.sqrt(best[left].astype(np.float64)) * (1 + ROUNDING)]
        if not len(left):
            break
        entry = order[left, step]
        away = ((parts[left] - entries[entry]) ** 2).sum(1)
        better = (away < best[left]) | ((away == best[left]) & (entry < found[left]))
        best[left[better]], found[left[better]] = away[better], entry[better]
    return found, best


def compress(vectors: DataFrame, keep: tuple[str, ...] = ()) -> Compressed:
    """Codes of all vectors in ``embedding``, and the codebooks.

    Components count as ``floor(1024 * x)``. Codebooks start as the parts of the
    256 vectors with the smallest ``vec_id``, and each of four rounds replaces an
    entry by the rounded-down mean of the parts nearest to it. Every row is
    coded, also repeated ones. Left out are rows whose vector is null or empty, has null or
    non-finite components, or isn't as long as that with the smallest id. A
    table without vectors gives no rows and empty codebooks. If components are
    so large that squared distances exceed 64 bits, it raises a ValueError.
    """
    rows = vectors.select("vec_id", *keep, F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    largest = F.max(F.array_max(F.transform("embedding", F.abs)))
    length, largest = rows.agg(F.min_by(F.size("embedding"), F.struct("vec_id", "embedding")), largest).first()
    length = length or 0
    if length * (2 * SCALE * ((largest or 0) + 1)) ** 2 >= 2**63:
        raise ValueError("components are too large for exact distances")
    rows = rows.filter(F.size("embedding") == length)
    cuts = [length * k // PARTS for k in range(PARTS + 1)]

    def whole(column: pa.Array) -> np.ndarray:
        return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) * SCALE).astype(np.int64)

    first = [r.embedding for r in rows.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").collect()]
    first = np.floor(np.array(first).reshape(len(first), length) * SCALE).astype(np.int64)
    codebooks = [first[:, a:b] for a, b in zip(cuts, cuts[1:])]
    pivots = [spread_pivots(book) for book in codebooks]
    ends = np.cumsum([0] + [len(p) for p in pivots])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole(batch.column("embedding"))
            away = np.hstack([np.sqrt(_squares(values[:, a:b], p).astype(np.float64)) for a, b, p in zip(cuts, cuts[1:], pivots)])
            lists = lambda x, kind: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel(), kind))
            columns = [batch.column(c) for c in ("vec_id", *keep)]
            yield pa.RecordBatch.from_arrays([*columns, lists(values, pa.int64()), lists(away, pa.float32())], ["vec_id", *keep, "parts", "away"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "embedding")
    held = stored(rows.mapInArrow(measured, f"{kept}, parts array<long>, away array<float>"), "pivot-distances")

    def coded(batch: pa.RecordBatch, books: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of whole vectors with their codes and squared distances."""
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            values = part.column("parts").flatten().to_numpy().reshape(len(part), -1)
            away = part.column("away").flatten().to_numpy().reshape(len(part), -1)
            found = [nearest(values[:, cuts[k] : cuts[k + 1]], away[:, ends[k] : ends[k + 1]], pivots[k], books[k]) for k in range(PARTS)]
            yield values, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    for _ in range(ROUNDS if len(first) else 0):

        def add(total: np.ndarray, batch: pa.RecordBatch, books: list[np.ndarray] = codebooks) -> None:
            for values, codes, _ in coded(batch, books):
                for k in range(PARTS):
                    total[k, :, 0] += np.bincount(codes[:, k], minlength=len(first))
                    for place in range(cuts[k], cuts[k + 1]):
                        # Sums over a block stay far below 2 ** 53, so they are exact.
                        sums = np.bincount(codes[:, k], values[:, place], len(first))
                        total[k, :, 1 + place - cuts[k]] += sums.astype(np.int64)

        widest = max(b - a for a, b in zip(cuts, cuts[1:]))
        total = summed(held.select("parts", "away"), add, (PARTS, len(first), 1 + widest), np.int64)
        codebooks = [
            np.where(total[k, :, :1] > 0, total[k, :, 1 : 1 + book.shape[1]] // np.maximum(total[k, :, :1], 1), book)
            for k, book in enumerate(codebooks)
        ]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(coded(batch, codebooks))
            if found:
                codes, errors = np.vstack([f[1] for f in found]), np.vstack([f[2] for f in found]).sum(1)
                columns = [batch.column(c) for c in ("vec_id", *keep)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(errors)], ["vec_id", *keep, "code", "error"])

    return Compressed(held.mapInArrow(final, f"{kept}, code array<int>, error long"), codebooks)
