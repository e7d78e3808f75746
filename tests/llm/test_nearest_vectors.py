"""Nearest neighbours against measuring every vector."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import collisions, queries

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors: dict[int, list[float]], asked: list[int], k: int = 10) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    values = np.array([vectors[i] for i in ids.tolist()], float)
    out = {}
    for q in asked:
        away = np.sqrt(((values - np.array(vectors[q], float)) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, away)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(away[i])) for i in best]
    return out


def by_query(rows: list) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_embeddings(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    got = by_query(queries.nearest_vectors(spark, folder).collect())
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want = brute_force({r.vec_id: r.embedding for r in rows if r.embedding is not None}, [q for q in got])
    assert set(got) == {r.vec_id for r in rows if r.vec_id % 100 == 0 and r.embedding is not None}
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.97 * sum(map(len, want.values()))


def test_many_shards_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(collisions, "LEAST_SHARD", 64)
    monkeypatch.setattr(collisions, "SAMPLE", 128)
    monkeypatch.setattr(collisions, "QUERIES", 10)
    rng = np.random.default_rng(1)
    values = rng.normal(size=(1500, 12)).astype(np.float32)
    values[::3] = values[0]  # a third of all vectors are equal
    vectors = {i: v.tolist() for i, v in enumerate(values)}
    got = by_query(collisions.nearest_neighbours(spark.createDataFrame(list(vectors.items()), SCHEMA), F.col("vec_id") % 25 == 0).collect())
    want = brute_force(vectors, list(range(0, 1500, 25)))
    assert set(got) == set(want)
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.97 * 10 * len(want)
    assert all(got[q] == want[q] for q in range(0, 1500, 75))


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [float("inf"), 1.0]),
        (6, [1.0, None]), (7, []), (8, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (9, [4.0, 4.0]),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own")).withColumn("rank", F.lit(7))
    got = by_query(collisions.nearest_neighbours(table, F.col("vec_id").isin(0, 3, 8)).collect())
    assert got == {0: [(1, 1.0), (2, 1.0), (9, 5.0)]}
    assert collisions.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
