"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import pivots, queries

SCHEMA = "vec_id long, embedding array<float>, label int"


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def brute_force(rows: list, parts: int = 4, rounds: int = 4) -> tuple[dict, str]:
    rows = sorted((r for r in rows if usable(r.embedding)), key=lambda r: (r.vec_id, r.embedding))
    values = np.array([[math.floor(1024 * x) for x in r.embedding] for r in rows])
    codes, errors, books = [], 0, []
    for part in np.split(values, parts, axis=1):
        book = part[:256].copy()
        for step in range(rounds + 1):
            away = ((part[:, None, :] - book[None, :, :]) ** 2).sum(2)
            code = away.argmin(1)
            if step < rounds:
                for k in set(code.tolist()):
                    book[k] = part[code == k].sum(0) // (code == k).sum()
        codes.append(code)
        errors = errors + away.min(1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    out = {}
    for i, r in enumerate(rows):
        same = sum(int(e) for e, other in zip(errors, rows) if other.label == r.label)
        out.setdefault(r.vec_id, []).append(("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), same))
    return out, digest


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_codes_of_all_embeddings(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    got = queries.vector_codes(spark, folder).collect()
    want, digest = brute_force(spark.read.parquet(f"{folder}/embeddings.parquet").collect())
    assert {r.codebooks_sha256 for r in got} == {digest}
    found = {}
    for r in got:
        found.setdefault(r.vec_id, []).append((r.code, r.error, r.label_error))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (3, 50, 4000):  # few distinct values give many ties
        parts, entries = (rng.integers(-spread, spread, (n, 5)) for n in (300, 40))
        chosen = pivots.spread_pivots(entries)
        away = np.sqrt(((parts[:, None] - chosen[None]) ** 2).sum(2)).astype(np.float32)
        found, best = pivots.nearest(parts, away, chosen, entries)
        every = ((parts[:, None] - entries[None]) ** 2).sum(2)
        assert (found == every.argmin(1)).all() and (best == every.min(1)).all()


def test_odd_vectors(spark):
    rows = [
        (5, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (5, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (6, [0.0] * 5, None), (7, None, 1), (8, [float("nan")] * 5, 1),
        (9, [1.0, None, 1.0, 1.0, 1.0], 1), (10, [1.0, 2.0], 1), (11, [], 1), (None, [1.0, 2.0, 3.0, 4.0, 5.0], 2),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("own"))
    coded, books = pivots.compress(table, keep=("label",))
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (5, 0), (5, 0), (6, 0)]
    assert [b.shape for b in books] == [(4, 1), (4, 1), (4, 1), (4, 2)]
    coded, books = pivots.compress(table.limit(0))
    assert coded.collect() == [] and sum(b.size for b in books) == 0


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError):
        pivots.compress(spark.createDataFrame([(1, [1e30, 0.0], 1)], SCHEMA))
