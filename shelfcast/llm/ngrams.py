"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough share a token early in any common order, so
each document is indexed by a prefix of its shingles only. Rare shingles come
first and are indexed one by one. Frequent ones fall into classes, of which
only combinations of two are indexed, and the prefix is extended until sharing
fewer than that in every class would leave too few common shingles. Candidates
are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.components import components
from shelfcast.llm.sketches import summed
from shelfcast.llm.storage import stored, temporary

COUNTERS = 1 << 22  # of shingles, to tell frequent ones
FREQUENT_FROM = 40  # documents
SKETCH_WORDS = 8  # 64-bit words of a set's parity sketch
LARGE = 1024  # shingles from which a set has bin counts too, since most of its parities differ by chance
BINS = 128
HUBS = 3  # sets that each set is compared with before all others
MORE_HUBS = 16  # sets of each signature that the sets not joined by then are compared with
# Steps with large shuffles run in turn over slices of their rows, up to SLICES of them.
SLICES = 4
SLICE_SETS = 50_000  # sets whose signatures make a slice
SLICE_SHINGLES = 1 << 24  # shingles of compared sets that make a slice
_TOP = np.uint64(1 << 63)


class Sets(NamedTuple):
    values: np.ndarray  # distinct shingles of each text, ascending
    first: np.ndarray  # those of text i are first[i] to first[i + 1]


def shingles(texts: pa.Array, size: int) -> Sets:
    """Hashes of the distinct runs of ``size`` words of every text, or of the whole text if it is shorter."""
    w = words.split(texts, fold=True)
    n = np.diff(w.first)
    runs = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), runs)
    start = w.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    total = np.zeros(len(text), np.uint64)
    padded = np.concatenate([w.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = words.mixed(total * np.uint64(0x2545F4914F6CDD1D) + np.where(k < n[text], padded[start + k], np.uint64(k)))
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return Sets(total[new], np.searchsorted(text[new], np.arange(len(n) + 1)))


def _allowed(n: int, similarity: Fraction) -> int:
    """How many of a set's ``n`` shingles a similar set may lack."""
    return n - -(-n * similarity.numerator // similarity.denominator)


def signatures(values: np.ndarray, frequent: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Hashes of which any similar set has at least one too.

    ``frequent`` marks the frequent shingles; every set must use the same marks.
    Their classes depend on the scale of the set, the power of two below its
    size, so a set close to the next power is indexed for both.
    """
    n = len(values)
    need = _allowed(n, similarity) + 1
    rare = values[~frequent]
    if len(rare) >= need:
        return rare[:need]
    common, found = values[frequent], [rare]
    scales = {int(m).bit_length() - 1 for m in (-(-n * similarity.numerator // similarity.denominator), n, n * similarity.denominator // similarity.numerator)}
    for scale in scales:
        classes = (1 << scale) // 2 if scale > 3 and similarity >= Fraction(4, 5) else 0
        if not classes:
            found.append(common[: need - len(rare)])
            continue
        kind = (words.mixed(common) >> np.uint64(20)) % np.uint64(classes)
        order = np.argsort(kind, kind="stable")
        kind, tokens = kind[order], common[order]
        again = np.zeros(len(kind), bool)
        again[1:] = kind[1:] == kind[:-1]
        stop = int(np.searchsorted(np.cumsum(again), need - len(rare))) + 1
        kind, tokens = kind[:stop], tokens[:stop]
        for step in range(1, len(kind)):
            same = np.flatnonzero(kind[step:] == kind[:-step])
            if not len(same):
                break
            found.append(words.mixed(tokens[same] * np.uint64(3) + words.mixed(tokens[same + step] + np.uint64(scale))))
    return np.unique(np.concatenate(found))


def _sketch(values: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit. Sketches differ in no more bits than the sets in shingles."""
    bits = np.bincount((values >> np.uint64(7)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _counts(values: np.ndarray) -> np.ndarray | None:
    """Shingles of a large set in each bin, modulo 128. These differ by no more in sum than the sets in shingles."""
    if len(values) < LARGE:
        return None
    return (np.bincount((values >> np.uint64(23)).astype(np.int64) % BINS, minlength=BINS) & 127).astype(np.int8)


def _frequent(texts: DataFrame, size: int) -> np.ndarray:
    """For every remainder of a shingle's hash by ``COUNTERS``, whether it counts as frequent.

    Each counter sums the documents of all shingles that fall on it. A shingle is
    frequent if its counter reaches ``FREQUENT_FROM`` documents, or four times the
    mean where a large corpus fills all counters. A rare shingle that shares the
    counter of a frequent one costs time and no results.
    """

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, part in words.pieces(batch.column("text"), words.SHORT):
            np.add.at(total, (shingles(part, size).values % np.uint64(COUNTERS)).astype(np.int64), 1)

    total = summed(texts.select("text"), add, (COUNTERS,), np.int64)
    return total >= max(FREQUENT_FROM, 4 * total.mean())


def link_near_copies(documents: DataFrame, size: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have at least this Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over similar documents, for every row. Words are compared without
    the case of A to Z. Shorter texts count as one shingle; texts without words,
    and rows without an id, are linked with nothing. Equal sets are compared
    once, whatever their number.
    """
    ratio = Fraction(similarity)
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with temporary(spark) as kept:
        return kept(_linked(texts, size, ratio), "near-copies")


class _Index(NamedTuple):
    rows: DataFrame  # doc_id, n and key of every document
    facts: DataFrame  # one row for each different set, named by its key
    entries: DataFrame  # signatures that several sets share, with the key of each
    slices: int  # in which steps over signatures run


def _indexed(texts: DataFrame, size: int, ratio: Fraction) -> _Index:
    marks = texts.sparkSession.sparkContext.broadcast(_frequent(texts, size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in words.pieces(batch.column("text"), words.SHORT):
                sets = shingles(part, size)
                often = marks.value[(sets.values % np.uint64(COUNTERS)).astype(np.int64)]
                found, keys, sketches, counts = [], [], [], []
                for a, b in zip(sets.first[:-1].tolist(), sets.first[1:].tolist()):
                    values = sets.values[a:b]
                    found.append(signatures(values, often[a:b], ratio).view(np.int64) if b > a else np.zeros(0, np.int64))
                    keys.append(_set_key(values))
                    sketches.append(_sketch(values))
                    counts.append(_counts(values))
                ends = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(at, len(part)),
                    "n": pa.array(np.diff(sets.first), pa.int64()),
                    "key": pa.array(keys, pa.int64()),
                    "signatures": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))),
                    "sketch": pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(np.concatenate(sketches))),
                    "counts": pa.array(counts, pa.list_(pa.int8())),
                })

    schema = "doc_id long, n long, key long, signatures array<long>, sketch array<long>, counts array<tinyint>"
    with temporary(texts.sparkSession) as kept:
        found = stored(texts.mapInArrow(index, schema), "shingle-index")
        usable = found.filter("n > 0 and doc_id is not null")
        slices = min(SLICES, 1 + usable.count() // SLICE_SETS)
        # One row stands for all equal sets; its id and key name it from here on.
        first = F.min(F.struct("doc_id", "signatures", "sketch", "counts")).alias("first")
        sets = stored(_sliced(usable, "key", slices, lambda part: part.groupBy("key", "n").agg(first).select("key", "n", "first.*")), "sets")

        def shared(entries: DataFrame) -> DataFrame:
            # Each signature has a hub, drawn anew so that the sets of a large group meet in many hubs.
            draw = F.xxhash64("key", "signature")
            several = entries.groupBy("signature").agg(F.min(draw).alias("drawn"), F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
            return entries.join(several.select("signature", "drawn"), "signature").withColumn("is_hub", draw == F.col("drawn")).drop("drawn")

        with_keys = sets.select(F.explode("signatures").alias("signature"), "key")
        entries = kept(_sliced(with_keys, "signature", slices, shared), "shared-signatures")
        facts = sets.select("key", "n", "doc_id", "counts", *(F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_WORDS)))
        return _Index(kept(found.select("doc_id", "n", "key"), "set-names"), kept(facts, "set-facts"), entries, slices)


def _sliced(rows: DataFrame, by: str, slices: int, step: Callable[[DataFrame], DataFrame]) -> Iterator[DataFrame]:
    """The results of a step for each slice of the rows; it must not bring rows of different ``by`` together."""
    return (step(rows.filter(F.pmod(by, F.lit(slices)) == k)) for k in range(slices))


def _linked(texts: DataFrame, size: int, ratio: Fraction) -> DataFrame:
    rows, facts, entries, slices = _indexed(texts, size, ratio)
    hubs = entries.filter("is_hub").select("signature", F.col("key").alias("hub"))
    met = entries.join(hubs, "signature").filter("key != hub").groupBy("key", "hub").agg(F.count("*").alias("shared"))
    # A set has no more hubs than signatures, so its list is short. Those it meets most often come first.
    best = met.groupBy("key").agg(F.slice(F.sort_array(F.collect_list(F.struct("shared", "hub")), asc=False), 1, HUBS).alias("best"))
    first = best.select("key", F.explode("best.hub").alias("hub")).select(F.greatest("key", "hub").alias("a"), F.least("key", "hub").alias("b")).distinct()
    links = _verified(texts, facts, first, size, ratio)
    # What the hubs have joined needs no more comparisons; all other pairs that share a signature do.
    unjoined = _unjoined(entries, facts, links)
    links = stored(links.union(_verified(texts, facts, _pairs(unjoined, slices, ratio, _more_hubs), size, ratio)), "similar-sets")
    unjoined = _unjoined(unjoined, facts, links)
    links = stored(links.union(_verified(texts, facts, _pairs(unjoined, slices, ratio), size, ratio)), "similar-sets")

    names = facts.select("key", "doc_id")
    linked = links.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b").select("x", "y")
    # Sets of documents with one id belong together through that id.
    joined = components(linked)
    named = facts.join(joined, F.col("doc_id") == F.col("node"), "left").select("key", "n", F.coalesce("component", "doc_id").alias("component_id"))
    return rows.join(named, ["key", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def one_of_each_group(documents: DataFrame, linked: DataFrame) -> DataFrame:
    """The documents without those that ``link_near_copies`` found similar to one with a smaller id.

    Rows that share an id stay once for each different text; rows without an id all stay.
    """
    first = linked.filter("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(documents.filter("doc_id is null"))


def _set_key(values: np.ndarray) -> int:
    """Hash of a whole set; with the set's size it names the set."""
    return int((words.mixed(values).sum(dtype=np.uint64) ^ words.mixed(values + _TOP).sum(dtype=np.uint64)).view(np.int64)) if len(values) else 0


def _possible(ratio: Fraction) -> Column:
    """Whether the sets of the rows ``a`` and ``b`` can be similar, by what their sizes and sketches differ in at least."""
    n, m = F.col("a.n"), F.col("b.n")
    parities = sum((F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}"))) for k in range(SKETCH_WORDS)), F.lit(0))

    def around(x: Column, y: Column) -> Column:
        straight = F.abs(x.cast("int") - y.cast("int"))
        return F.least(straight, 128 - straight)

    counts = F.aggregate(F.zip_with("a.counts", "b.counts", around), F.lit(0), lambda total, x: total + x)
    few = lambda differing: (ratio.denominator + ratio.numerator) * differing <= (ratio.denominator - ratio.numerator) * (n + m)
    return few(F.abs(n - m)) & few(parities) & few(F.coalesce(counts, F.lit(0)))


def _unjoined(entries: DataFrame, facts: DataFrame, links: DataFrame) -> DataFrame:
    """The entries of signatures whose sets ``links`` has not all joined, with the ``component`` and facts of each set."""
    member = entries.select("signature", "key").join(components(links), F.col("key") == F.col("node"), "left").drop("node")
    member = member.withColumn("component", F.coalesce("component", "key"))
    apart = member.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    # Facts come last: in the order of their keys, equal ones take little space.
    return stored(member.join(apart.select("signature"), "signature").join(facts.drop("doc_id"), "key"), "open-signatures")


def _more_hubs(entries: DataFrame) -> DataFrame:
    """Up to ``MORE_HUBS`` entries of each signature.

    In a large group most sets resemble only some of the others, so one hub joins few of them. More hubs leave few pairs.
    """
    draw = F.xxhash64("signature", "key")
    drawn = entries.groupBy("signature", F.pmod(draw, F.lit(MORE_HUBS)).alias("part")).agg(F.min_by("key", draw).alias("key"))
    return entries.join(drawn.select("signature", "key"), ["signature", "key"], "left_semi")


def _pairs(entries: DataFrame, slices: int, ratio: Fraction, hubs: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pairs of sets that share a signature, are not joined yet and can be similar; with ``hubs``, one of each pair is a hub."""

    def met(some: DataFrame) -> DataFrame:
        # Without hubs, both sides are the same rows and hold each pair in both orders.
        once = F.col("a.key") != F.col("b.key") if hubs else F.col("a.key") > F.col("b.key")
        others = hubs(some) if hubs else some
        both = some.alias("a").join(others.alias("b"), (F.col("a.signature") == F.col("b.signature")) & once & (F.col("a.component") != F.col("b.component")) & _possible(ratio))
        return both.select(F.greatest("a.key", "b.key").alias("a"), F.least("a.key", "b.key").alias("b")).distinct()

    return stored(_sliced(entries, "signature", slices, met), "pairs").distinct()


def _verified(texts: DataFrame, facts: DataFrame, pairs: DataFrame, size: int, ratio: Fraction) -> DataFrame:
    """Those of the pairs of sets (``a``, ``b``) whose similarity is high enough, computed on the whole texts.

    Half of each hash decides nearly all pairs. Those so close to the limit that
    a few equal halves of different hashes could matter are compared once more, in full.
    """
    with temporary(texts.sparkSession) as kept:
        near = pairs.toDF("x", "y").join(facts.alias("a"), F.col("x") == F.col("a.key")).join(facts.alias("b"), F.col("y") == F.col("b.key"))
        near = stored(near.filter(_possible(ratio)).select(F.col("x").alias("a"), F.col("y").alias("b"), F.col("a.n").alias("n")), "candidates")
        found = _similar(texts, facts, near, size, ratio, np.uint32)
        close = _similar(texts, facts, stored(found.filter("not sure").select("a", "b", "n"), "close-pairs"), size, ratio, np.uint64)
        return kept(found.filter("sure").union(close).select("a", "b"), "similar-sets")


def _similar(texts: DataFrame, facts: DataFrame, near: DataFrame, size: int, ratio: Fraction, kind: type) -> DataFrame:
    """Pairs whose sets are similar by the upper bits of their hashes, and whether that is ``sure``."""
    wanted = near.select(F.col("a").alias("key")).union(near.select("b")).distinct().join(facts.select("key", "doc_id"), "key")
    wanted = stored(wanted, "wanted-sets")
    spot = lambda ids: (ids.to_numpy().view(np.uint64) % np.uint64(COUNTERS)).astype(np.int64)

    def mark(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total[spot(batch.column("doc_id"))] = 1

    # Marks of fixed size pick the texts, so that only sets that are needed get shuffled.
    marks = texts.sparkSession.sparkContext.broadcast(summed(wanted.select("doc_id"), mark, (COUNTERS,), np.int32) > 0)
    shift = np.uint64(64 - 8 * np.dtype(kind).itemsize)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks.value[spot(batch.column("doc_id"))]))
            for at, part in words.pieces(batch.column("text"), words.SHORT):
                found = shingles(part, size)
                each = [found.values[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(at, len(part)),
                    "key": pa.array([_set_key(v) for v in each], pa.int64()),
                    "values": pa.array([(v >> shift).astype(kind).tobytes() for v in each], pa.binary()),
                })

    # Rows may share an id; only the text with the right set counts.
    whole = texts.filter("doc_id is not null").mapInArrow(sets, "doc_id long, key long, values binary")
    whole = stored(whole.join(wanted, ["doc_id", "key"], "left_semi").dropDuplicates(["key"]).select("key", "values"), "whole-sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough, sure = [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), kind) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                # Far more than the equal halves that chance would give.
                by_chance = 0 if kind is np.uint64 else 3 + 10 * len(both) ** 2 // 2**32
                similar_with = lambda n: ratio.denominator * n >= ratio.numerator * (len(both) - n)
                enough.append(similar_with(common))
                sure.append(similar_with(common - by_chance))
            found = pa.RecordBatch.from_arrays([*(batch.column(c) for c in "abn"), pa.array(sure, pa.bool_())], ["a", "b", "n", "sure"])
            yield found.filter(pa.array(enough, pa.bool_()))

    def compared(some: DataFrame) -> DataFrame:
        both = some.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b").select("a", "b", "n", "x", "y")
        return both.mapInArrow(similar, "a long, b long, n long, sure boolean")

    # A set travels once for each of its pairs, so the pairs may take far more room than the sets.
    slices = min(SLICES, 1 + (near.agg(F.sum("n")).first()[0] or 0) // SLICE_SHINGLES)
    return stored(_sliced(near, "a", slices, compared), "nearly-sure")
