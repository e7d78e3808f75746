"""Benchmark items that occur in a corpus, word for word or rephrased.

Passages of all documents become TF-IDF vectors over the benchmark's words. A
randomised singular value decomposition of them, computed on the executors,
gives a latent space in which passages are compared with the benchmark by
cosine. For close pairs, the longest common subsequence of words decides; a
rephrased item must also keep its answer, the last words of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.sketches import summed

STRIDE = 16  # a passage is two blocks of so many words
SIGN_BITS = 512
ITEMS_AT_ONCE = 20_000


class Vocabulary:
    """Columns of the benchmark's words, looked up by hash."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.bits = max(16, (8 * self.size).bit_length())
        order = np.sort(hashes)
        self.key, self.table = order, np.full(1 << self.bits, -1, np.int32)
        slot = order >> np.uint64(64 - self.bits)
        self.table[slot[::-1]] = np.arange(self.size)[::-1]  # first of each slot
        self.most = int(np.bincount(np.unique(slot, return_inverse=True)[1]).max()) if self.size else 0

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Column of each word, -1 for words the benchmark lacks."""
        at = self.table[hashes >> np.uint64(64 - self.bits)]
        found = np.full(len(hashes), -1, np.int32)
        near = np.flatnonzero(at >= 0)
        for step in range(self.most):
            place = np.minimum(at[near] + step, self.size - 1)
            same = self.key[place] == hashes[near]
            found[near[same]] = place[same]
        return found


def _blocks(w: words.Words, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known words by block of ``STRIDE`` words: column, block, and the first block of each text."""
    known = np.flatnonzero(columns >= 0)
    n = -(-np.diff(w.first) // STRIDE)
    first = np.concatenate([[0], np.cumsum(n)])
    text = np.searchsorted(w.first, known, side="right") - 1
    return columns[known], first[text] + (known - w.first[text]) // STRIDE, first


def _sums(table: np.ndarray, column: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sum of the table's rows for the columns of each block, of which there are few."""
    size = np.diff(np.append(start, len(column)))
    total = table[column[start]]
    for step in range(1, int(size.max(initial=0))):
        more = np.flatnonzero(size > step)
        total[more] += table[column[start[more] + step]]
    return total


def _signs(column: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """One bit for each word of a row; words may share bits."""
    bits = np.zeros((rows, SIGN_BITS), bool)
    bits[row, column % SIGN_BITS] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _joined(signs: np.ndarray, before: int, after: int) -> np.ndarray:
    """Bits of each row and of so many rows before and after it."""
    out, have = np.pad(signs, ((before, after), (0, 0))), 1
    while have <= before + after:
        step = min(have, before + after + 1 - have)
        out, have = out[:-step] | out[step:], have + step
    return out


def _common(mask: dict[int, int], n: int, other: list[int]) -> int:
    """Places of an item that a longest common subsequence with ``other`` covers, as bits."""
    free = full = (1 << n) - 1
    for word in other:
        hit = free & mask.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return full & ~free


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rank: int = 64,
    least_match: float = 0.3,
    exact: float = 0.9,
    rephrased: float = 0.6,
    answer_words: int = 5,
) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` of which the document contains the item.

    ``common`` is the share of the item's words that appear in the document in
    their order, close together. A pair counts from a share of ``exact``, or from
    ``rephrased`` if most of the item's last ``answer_words`` are among them.

    Only passages near an item in the latent space of ``rank`` dimensions are
    compared word by word. A passage that holds a short item holds other words
    too, so the least cosine depends on both lengths: the passage's vector must
    reach ``least_match`` of the item's along the item's direction. That finds
    items word for word, and all but about one in a hundred with three tenths of the words replaced.

    Words are compared without the case of A to Z. Null, empty and blank texts
    match nothing; a document has a row per item, and equal rows one for all.
    Benchmarks are compared ``ITEMS_AT_ONCE`` items at a time, so what each
    executor holds is bounded.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.count()
    parts = max(1, -(-total // ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        leaks = _search(documents, own, rank, least_match, exact, rephrased, answer_words)
        found = leaks if found is None else found.union(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def _latent(documents: DataFrame, vocabulary: Broadcast, usual: np.ndarray, rank: int) -> np.ndarray:
    """Latent vector of each word, from a randomised decomposition of the TF-IDF vectors of all blocks.

    One pass gives both the words' frequencies and the product of the blocks'
    counts with a random matrix: with C for the counts, D for the inverse
    frequencies and A = CD, the pass sums C'C T, and D C'C T is A'A times the test matrix T / D.
    ``usual`` weights T by what is known before the pass, the words' rarity in the benchmark.
    """
    size = len(usual)
    rank = min(rank, size)
    test = np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (size, rank)) * usual[:, None].astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast(test)

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, texts in words.pieces(batch.column("text")):
            own = words.split(texts, fold=True)
            column, block, first = _blocks(own, vocabulary.value.columns(own.hashes))
            sums[size, rank] += first[-1]
            if len(column):
                start = np.flatnonzero(np.diff(block, prepend=-1))
                rows = _sums(shared.value, column, start)
                which = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(block))))
                order = np.argsort(column, kind="stable")
                column, which = column[order], which[order]
                cut = np.flatnonzero(np.diff(column, prepend=-1))
                sums[column[cut], :rank] += np.add.reduceat(rows[which], cut)
                again = (np.diff(column, prepend=-1) == 0) & (np.diff(which, prepend=-1) == 0)
                sums[column[cut], rank] += np.add.reduceat((~again).astype(np.float32), cut)

    sums = summed(documents.select("text"), add, (size + 1, rank + 1)).astype(np.float64)
    weight = np.maximum(np.log((1 + sums[size, rank]) / (1 + sums[:size, rank])), 0.01)[:, None]
    # With Y = A'A test, the matrix A'A is close to Y (test' Y)^-1 Y'.
    y = weight * sums[:size, :rank]
    core = (test / weight).T @ y
    value, vector = np.linalg.eigh((core + core.T) / 2)
    good = value > max(value.max(), 0) * 1e-9
    basis, singular, _ = np.linalg.svd(y @ vector[:, good] / np.sqrt(value[good]), full_matrices=False)
    # Latent directions count alike, whatever share of the corpus each explains.
    return (weight * basis * (singular.max(initial=0) / np.maximum(singular, 1e-9))).astype(np.float32)


def _search(documents: DataFrame, items: list, rank: int, least_match: float, exact: float, rephrased: float, answer_words: int) -> DataFrame:
    spark = documents.sparkSession
    w = words.split(pa.array([i.text for i in items], pa.string()), fold=True)
    vocabulary = Vocabulary(np.unique(w.hashes))
    columns = vocabulary.columns(w.hashes)
    length = np.diff(w.first)
    holder = np.repeat(np.arange(len(items)), length)
    holders = np.bincount(np.unique(holder * max(1, vocabulary.size) + columns) % max(1, vocabulary.size), minlength=max(1, vocabulary.size))
    known = spark.sparkContext.broadcast(vocabulary)
    latent = _latent(documents, known, np.log((1 + len(items)) / (holders + 0.5)), rank)

    signs = _signs(columns, holder, len(items))
    least = np.maximum(1, np.ceil(min(exact, rephrased) * length - 1e-9)).astype(np.int64)
    # Each word that is missing takes away one bit at most.
    least_bits = np.bitwise_count(signs).sum(1, dtype=np.int64) - (length - least)
    queries, queried, sought = [], [], []
    for i, item in enumerate(items):
        own = slice(w.first[i], w.first[i + 1])
        ids = w.hashes[own].tolist()
        mask: dict[int, int] = {}
        for k, word in enumerate(ids):
            mask[word] = mask.get(word, 0) | 1 << k
        sought.append((item.item_id, mask, len(ids)))
        for at in range(0, len(ids), 2 * STRIDE):  # stretches as long as a passage, the last one up to the end
            at = max(0, min(at, len(ids) - 2 * STRIDE))
            queries.append(latent[columns[own][at : at + 2 * STRIDE]].sum(0))
            queried.append(i)
    queries = np.array(queries, np.float32).reshape(len(queries), latent.shape[1])
    square = (queries**2).sum(1)
    use = square > 0
    queries, queried = (queries[use] / square[use, None]).T, np.array(queried, np.int64)[use]
    model = spark.sparkContext.broadcast((latent, queries, queried, signs, least_bits, sought))
    reach = -(-int(length.max(initial=0)) // STRIDE)

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, queries, queried, signs, least_bits, sought = model.value
        for batch in batches:
            for at, texts in words.pieces(batch.column("text")):
                own = words.split(texts, fold=True)
                column, block, first = _blocks(own, known.value.columns(own.hashes))
                if not len(column):
                    continue
                start = np.flatnonzero(np.diff(block, prepend=-1))
                sums = np.zeros((first[-1] + 1, latent.shape[1]), np.float32)
                sums[block[start]] = _sums(latent, column, start)
                last = np.zeros(len(sums) - 1, bool)
                last[first[1:][np.diff(first) > 0] - 1] = True
                passage = sums[:-1] + np.where(last[:, None], 0, sums[1:])
                around = _joined(_signs(column, block, len(passage)), reach, reach + 1)
                best: dict[tuple[int, int], float] = {}
                for begin in range(0, len(passage), 4096):
                    place, item = np.nonzero(passage[begin : begin + 4096] @ queries >= least_match)
                    place, item = place + begin, queried[item]
                    both = np.bitwise_count(around[place] & signs[item]).sum(1, dtype=np.int64)
                    close = both >= least_bits[item]
                    for p, i in zip(place[close].tolist(), item[close].tolist()):
                        text = int(np.searchsorted(first, p, side="right")) - 1
                        item_id, mask, n = sought[i]
                        if best.get((text, i), 0) == 1:
                            continue
                        low, high = int(own.first[text]), int(own.first[text + 1])
                        middle = low + (p - int(first[text])) * STRIDE
                        bits = _common(mask, n, own.hashes[max(low, middle - n) : min(high, middle + 2 * STRIDE + n)].tolist())
                        share = bits.bit_count() / n
                        tail = min(answer_words, n)
                        if share >= exact or share >= rephrased and 2 * (bits >> (n - tail)).bit_count() > tail:
                            best[text, i] = max(share, best.get((text, i), 0))
                if best:
                    ids = batch.column("doc_id")
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([ids[at + t].as_py() for t, _ in best], pa.int64()),
                        "item_id": pa.array([sought[i][0] for _, i in best], pa.int64()),
                        "common": pa.array(list(best.values()), pa.float64()),
                    })

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(leaks, "doc_id long, item_id long, common double")
