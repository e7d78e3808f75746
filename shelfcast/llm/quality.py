"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector; a word's meaning is the sum of the
random vectors of its neighbours over the whole corpus. Words share a table of
fixed size by their hash. A document is the mean and the spread of its words'
vectors, and a network with one hidden layer turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.sketches import summed

SLOTS, SIZE = 1 << 14, 64
LABELLED_ROWS = 20_000


def _slots(w: words.Words) -> np.ndarray:
    return (w.hashes >> np.uint64(50)).astype(np.int64)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors of all words of the column ``text``, one row per slot, of unit length."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        flat = total.reshape(-1)
        for _, texts in words.pieces(batch.column("text"), 2 * words.SHORT):
            w = words.split(texts, words.SYMBOLS_APART)
            row = _slots(w) * SIZE
            inner = np.ones(len(row), bool)
            inner[w.first[:-1][w.first[:-1] < len(row)]] = False  # a text's first word has none before it
            inner = np.flatnonzero(inner)
            # The random vector of a word has two entries, placed and signed by its hash.
            for k in (0, 8):
                place = (w.hashes >> np.uint64(k)).astype(np.int64) & (SIZE - 1)
                sign = np.where(w.hashes >> np.uint64(k + 7) & np.uint64(1), 1.0, -1.0)
                for here, there in ((inner, inner - 1), (inner - 1, inner)):
                    flat += np.bincount(row[here] + place[there], sign[there], len(flat)).astype(np.float32)

    vectors = summed(documents.select("text"), add, (SLOTS, SIZE))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of every text; zeros without words."""
    w = words.split(texts, words.SYMBOLS_APART)
    n = np.diff(w.first)
    out = np.zeros((len(n), 2 * SIZE), np.float32)
    full = np.flatnonzero(n)
    if len(full):
        rows = vectors[_slots(w)]
        starts, count = w.first[full], n[full, None]
        mean = np.add.reduceat(rows, starts) / count
        spread = np.add.reduceat(rows * rows, starts) / count - mean * mean
        out[full] = np.hstack([mean, np.sqrt(np.maximum(spread, 0))])
    return out


def described(texts: pa.Array, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``pooled`` for short stretches of the texts, each with the place of its first text."""
    for at, part in words.pieces(texts, words.SHORT):
        yield at, pooled(part, vectors)


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: float
    temperature: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        raw = np.maximum((x - self.mean) / self.scale @ self.hidden + self.bias, 0) @ self.out + self.offset
        return 1 / (1 + np.exp(-np.clip(raw / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 60, seed: int = 1) -> Network:
    """Fit the network by Adam on four fifths of the rows; the rest sets the temperature.

    With no rows, or one label only, the result is that label's share everywhere.
    """
    rng = np.random.default_rng(seed)
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    share = (y.sum() + 0.5) / (len(y) + 1)
    offset = np.array(np.log(share / (1 - share)))
    p = [rng.normal(0, (2 / len(mean)) ** 0.5, (len(mean), units)), np.zeros(units), np.zeros(units), offset]
    if 0 < y.sum() < len(y):
        p[2] = rng.normal(0, units**-0.5, units)
        order = rng.permutation(len(x))
        z, y = ((x - mean) / scale)[order], y[order]
        kept = len(x) // 5
        fit, target = z[kept:], y[kept:]
        m, v, step = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(fit)), max(1, len(fit) // 128)):
                a, step = fit[rows], step + 1
                h = np.maximum(a @ p[0] + p[1], 0)
                error = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -30, 30))) - target[rows]) / len(rows)
                back = np.outer(error, p[2]) * (h > 0)
                for k, g in enumerate([a.T @ back + 1e-4 * p[0], back.sum(0), h.T @ error, error.sum()]):
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                    p[k] = p[k] - 0.003 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    net = Network(mean, scale, p[0], p[1], p[2], float(p[3]), 1.0)
    if 0 < y.sum() < len(y) and kept:

        def loss(t: float) -> float:
            q = np.clip(net._replace(temperature=t).probabilities(z[:kept] * scale + mean), 1e-9, 1 - 1e-9)
            return -float(np.mean(np.where(y[:kept] > 0, np.log(q), np.log(1 - q))))

        net = net._replace(temperature=min(np.geomspace(0.5, 8, 40), key=loss))
    return net


def score_quality(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Add ``score`` (0 to 1; higher: quality 1 is likelier) to every document.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either teach
    nothing. Word vectors come from all texts, the network from at most
    ``labelled_rows`` labelled ones, chosen by a hash of their ids. Only the text
    counts for a score; null, empty and blank texts share one. A column named
    ``score`` is replaced.
    """
    spark = documents.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(documents))
    schema = "x binary, quality int"

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in described(batch.column("text"), vectors.value):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column("quality").slice(at, len(x))], ["x", "quality"])

    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    # At most ``labelled_rows`` labels are small enough to send everywhere, so the texts stay where they are.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(features, schema).collect()
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows]).reshape(-1, 2 * SIZE)
    net = train(x, np.array([float(r.quality > 0) for r in rows]))

    fields = [f for f in documents.schema.fields if f.name != "score"]
    names = [f.name for f in fields]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in described(batch.column("text"), vectors.value):
                part = batch.slice(at, len(x))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(net.probabilities(x), pa.float64())], [*names, "score"])

    out = documents.select(*names)
    return out.mapInArrow(scored, type(out.schema)(fields).add("score", "double"))
