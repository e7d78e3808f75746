"""Boosted regression trees for many training sets and settings at once.

Every fold (say, the rows known at one forecast origin) and every setting is a
fit of its own. All fits grow together: one pass over the rows sums the
gradients of every fit by tree node, feature and bin, and the next splits are
chosen from these sums. The number of passes is that of the largest fit,
whatever their number, and a row never leaves its block. Folds of up to ``BLOCK``
rows need no passes: each of their fits grows in a task of its own, which holds the
fold's bins and reads only the rows of the nodes that it looks at.

Rows of a fold are cut into blocks of bounded size, binned by quantiles of that
fold's own training rows. A pass is a small job over the blocks; it is written with
RDDs because planning a query would take longer than the pass. The sums stay on
the executors, which find the best splits; only these reach the driver.
"""

from __future__ import annotations

import heapq
import operator
import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import delete_own_folder, ensure_checkpoint_dir, own_folder

BLOCK = 1 << 22  # rows of a fold from which one task can grow trees, at about 130 bytes each
PACKED = 65536  # rows that travel together
BINS = 32
LEAST_ROWS = 20  # of a leaf
KEPT_TREES = 10  # grown before the blocks' scores are brought up to date

# Residuals are counted in bins that widen with their size, to find quantiles of a leaf.
RESIDUAL_BINS = 1024
RESIDUAL_RANGE = 20.0  # as the inverse hyperbolic sine; covers residuals up to 240 million

POISSON, SQUARED, QUANTILE = "poisson", "squared", "quantile"


class Setting(NamedTuple):
    """``level`` is the share of targets that a quantile fit should leave below it; 0.5 means absolute loss."""

    loss: str
    rate: float
    leaves: int
    trees: int
    level: float = 0.5

    @property
    def depth(self) -> int:
        # One level more than a full tree with so many leaves.
        return (self.leaves - 1).bit_length() + 1


class Tree(NamedTuple):
    feature: np.ndarray
    split: np.ndarray  # bins up to this one go left
    left: np.ndarray  # number of the left child, followed by the right one; 0 for a leaf
    value: np.ndarray

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Number of the leaf that each row falls into."""
        node = np.zeros(len(bins), np.int32)
        going = np.arange(len(bins)) if self.left[0] else np.zeros(0, np.int64)
        while len(going):
            at = node[going]
            node[going] = at = self.left[at] + (bins[going, self.feature[at]] > self.split[at])
            going = going[self.left[at] > 0]
        return node


@dataclass
class Ensemble:
    """A fitted model: the bins' upper edges for each feature, a first score and the trees added to it."""

    setting: Setting
    edges: list[np.ndarray]
    base: float
    trees: list[Tree] = field(default_factory=list)

    def predict(self, features: np.ndarray) -> np.ndarray:
        bins = binned(features, self.edges)
        score = np.full(len(bins), self.base)
        for tree in self.trees:
            score += tree.value[tree.leaves_of(bins)]
        return np.exp(score) if self.setting.loss == POISSON else score


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of every value; a missing value counts as the smallest."""
    known = np.where(np.isnan(features), -np.inf, features)
    return np.stack([np.searchsorted(e, known[:, k]) for k, e in enumerate(edges)], 1).astype(np.uint8)


@dataclass
class _Block:
    fold: str
    bins: np.ndarray
    y: np.ndarray
    train: np.ndarray
    scores: np.ndarray  # of every setting


class _Ask(NamedTuple):
    """What a pass should sum for one fit."""

    setting: Setting
    base: float | None  # none yet: first statistics are wanted
    pending: list[Tree]  # trees that the blocks' scores lack
    tree: Tree | None  # the one that grows
    nodes: list[int]  # whose sums of gradients are wanted
    finished: bool  # whether quantiles of the tree's leaves are wanted
    score: bool  # whether errors on rows kept from training are wanted


def _residual_bin(residual: np.ndarray) -> np.ndarray:
    scaled = (np.arcsinh(residual) / RESIDUAL_RANGE + 1) / 2 * RESIDUAL_BINS
    return np.clip(scaled, 0, RESIDUAL_BINS - 1).astype(np.int64)


def _quantile(counts: np.ndarray, level: float) -> np.ndarray:
    """Residual below which the share ``level`` of each row of counts lies, evened out within its bin."""
    below = np.cumsum(counts, 1)
    rank = np.maximum(level * below[:, -1:], 0.5)
    at = np.minimum((below < rank).sum(1), RESIDUAL_BINS - 1)
    own = np.take_along_axis(counts, at[:, None], 1)[:, 0]
    before = np.take_along_axis(below, at[:, None], 1)[:, 0] - own
    low, high = (np.sinh(((at + k) / RESIDUAL_BINS * 2 - 1) * RESIDUAL_RANGE) for k in (0, 1))
    # Residuals in the middle bins are mostly exact zeros.
    middle = np.abs(at - RESIDUAL_BINS / 2 + 0.5) < 1
    return np.where(middle, 0.0, low + (high - low) * (rank[:, 0] - before) / np.maximum(own, 1))


def _first(y: np.ndarray) -> np.ndarray:
    """Counts of the targets by bin, their sum and their number."""
    return np.append(np.bincount(_residual_bin(y), minlength=RESIDUAL_BINS), [y.sum(), len(y)])


def _error(setting: Setting, score: np.ndarray, y: np.ndarray) -> np.ndarray:
    predicted = np.exp(score) if setting.loss == POISSON else np.maximum(score, 0)
    return np.array([np.abs(y - predicted).sum(), y.sum(), len(y)])


def _gradients(setting: Setting, score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """First and second derivative of the loss by the score; no second one where it counts as 1."""
    if setting.loss == POISSON:
        weight = np.exp(score)
        return weight - y, weight
    return score - y if setting.loss == SQUARED else np.where(y > score, -setting.level, 1 - setting.level) * (y != score), None


def _sums(blocks: Iterable[_Block], asked: bytes) -> Iterator[dict]:
    """All that the fits ask for (by fold, with the number of the setting), summed over the blocks of a partition."""
    asks: dict[str, list[tuple[int, _Ask]]] = pickle.loads(asked)
    total: dict = {}

    def add(key: tuple, values: np.ndarray) -> None:
        total[key] = total[key] + values if key in total else values

    for block in blocks:
        for k, ask in asks.get(block.fold, ()):
            s = ask.setting
            name = (block.fold, k)
            score = block.scores[k] + (ask.base or 0)
            for tree in ask.pending:
                score = score + tree.value[tree.leaves_of(block.bins)]
            if ask.score:
                add((*name, "error"), _error(s, score[~block.train], block.y[~block.train]))
            if ask.base is None:
                add((*name, "first"), _first(block.y[block.train]))
                continue
            if ask.tree is None:
                continue
            leaf = ask.tree.leaves_of(block.bins)
            if ask.finished:
                number = np.cumsum(ask.tree.left == 0) - 1
                place = number[leaf[block.train]] * RESIDUAL_BINS + _residual_bin((block.y - score)[block.train])
                add((*name, "leaves"), np.bincount(place, minlength=(number[-1] + 1) * RESIDUAL_BINS))
                continue
            number = np.full(len(ask.tree.left), -1)
            number[ask.nodes] = np.arange(len(ask.nodes))
            node = number[leaf]
            use = np.flatnonzero((node >= 0) & block.train)
            gradient, weight = _gradients(s, score[use], block.y[use])
            width = block.bins.shape[1]
            sums = np.empty((3, len(ask.nodes), width, BINS), np.float32)
            first = node[use] * BINS
            for column, bins in enumerate(np.ascontiguousarray(block.bins[use].T)):
                place = first + bins
                for part, values in enumerate((gradient, weight, None)):
                    if part != 1 or weight is not None:
                        sums[part, :, column] = np.bincount(place, values, len(ask.nodes) * BINS).reshape(-1, BINS)
            if weight is None:
                sums[1] = sums[2]
            add((*name, "nodes"), sums)
    yield total


def _summed(blocks: RDD, asked: bytes) -> RDD:
    """All that the fits ask for, each sum complete."""
    wanted = sum(map(len, pickle.loads(asked).values()))
    parts = min(wanted, blocks.getNumPartitions())
    found = blocks.mapPartitions(partial(_sums, asked=asked)).flatMap(dict.items)
    return found.reduceByKey(operator.add, parts, lambda key: zlib.crc32(repr(key).encode()))


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gain, feature, bin and left-hand sums of the best split of each node, from its (3, node, feature, bin) sums."""
    left = np.cumsum(sums, 3)[..., :-1]
    whole = sums.sum(3, keepdims=True)
    right = whole - left
    gain = lambda part: part[0] ** 2 / np.maximum(part[1], 1e-9)
    value = gain(left) + gain(right) - gain(whole)
    allowed = (left[2] >= LEAST_ROWS) & (right[2] >= LEAST_ROWS) & (np.minimum(left[1], right[1]) > 1e-3)
    value = np.where(allowed, value, 0).reshape(value.shape[0], -1)
    best = value.argmax(1)
    feature, split = np.divmod(best, BINS - 1)
    nodes = np.arange(len(best))
    return value[nodes, best], feature, split, left[:, nodes, feature, split]


def _concluded(sums: RDD, asked: bytes) -> RDD:
    """What the driver needs of complete sums: the best split and the total of each node, and the quantile of each leaf."""
    levels = {(fold, k): ask.setting.level for fold, own in pickle.loads(asked).items() for k, ask in own}

    def conclude(item: tuple) -> tuple:
        (fold, k, what), found = item
        if what == "nodes":
            found = found.astype(np.float64)
            return (fold, k, "splits"), (*best_splits(found), found[:, :, 0].sum(2))
        if what == "leaves":
            return (fold, k, "quantiles"), _quantile(found.reshape(-1, RESIDUAL_BINS), levels[fold, k])
        return item

    return sums.map(conclude)


class _Fit:
    """Growth of one ensemble, step by step as sums arrive.

    Leaves with the largest gain are split first, up to the number of leaves
    allowed. To need few passes, all leaves that would be split by what is known
    so far get children at once; those that turn out not to be worth it are cut again.
    Where all sums are at hand (``keeps_sums``), only the smaller of two children is summed.
    """

    def __init__(self, setting: Setting, edges: list[np.ndarray], score_at: tuple[int, ...], keeps_sums: bool = True):
        self.keeps_sums = keeps_sums
        self.model = Ensemble(setting, edges, 0.0)
        self.started = False
        self.kept = 0  # trees that the blocks' scores include
        self.score_at = score_at
        self.errors: dict[int, np.ndarray] = {}
        self.order: list[int] = []  # for each node of the last finished tree, its number while the tree grew
        self._plant()

    def _plant(self) -> None:
        self.finished: Tree | None = None  # all but its values, which quantiles will give
        self.left, self.depth = [0], [0]
        self.sums: list = [None]
        self.split: list = [None]  # gain, feature, bin and sums on the left
        self.total: list = [None]
        self.wanted, self.pairs = [0], []  # nodes to sum, and (summed child, other child, parent)

    @property
    def trees(self) -> int:
        return len(self.model.trees)

    @property
    def done(self) -> bool:
        return self.started and self.trees >= self.model.setting.trees and not self._scores

    @property
    def _scores(self) -> bool:
        return self.trees in self.score_at and self.trees not in self.errors

    def ask(self) -> _Ask:
        tree = self.finished or self._tree([k for k, left in enumerate(self.left) if left], list(range(len(self.left))))
        if self.trees >= self.model.setting.trees:
            tree = None
        base = self.model.base if self.started else None
        return _Ask(self.model.setting, base, self.model.trees[self.kept :], tree, self.wanted, self.finished is not None, self.started and self._scores)

    def _tree(self, inner: list[int], order: list[int]) -> Tree:
        """The tree with the nodes of ``order`` in which ``inner`` are split."""
        place = {node: k for k, node in enumerate(order)}
        feature, split, left = (np.zeros(len(order), np.int32) for _ in range(3))
        for node in inner:
            k = place[node]
            _, feature[k], split[k], _ = self.split[node]
            left[k] = place[self.left[node]]
        return Tree(feature, split, left, np.zeros(len(order), np.float32))

    def start(self, first: np.ndarray) -> None:
        """Set the first score from the counts, sum and number of the training targets."""
        mean = first[-2] / max(first[-1], 1)
        setting = self.model.setting
        if setting.loss == POISSON:
            mean = np.log(max(mean, 1e-9))
        elif setting.loss == QUANTILE:
            mean = _quantile(first[None, :-2], setting.level)[0]
        self.model.base, self.started = float(mean), True

    def complete(self, summed: np.ndarray) -> np.ndarray:
        """Sums of all new nodes: those asked for, and their siblings by difference from the parent."""
        summed = summed.astype(np.float64)
        if not self.pairs:
            self.new, self.total[0] = [0], summed[:, 0, 0].sum(1)
            return summed
        self.new = self.wanted + [other for _, other, _ in self.pairs]
        rest = [self.sums[parent] - summed[:, k] for k, (_, _, parent) in enumerate(self.pairs)]
        return np.concatenate([summed, np.stack(rest, 1)], 1)

    def choose(self, gain: np.ndarray, feature: np.ndarray, split: np.ndarray, left: np.ndarray, total: np.ndarray) -> None:
        """Take best splits that were found where the sums are."""
        self.new = self.wanted
        if self.new == [0]:
            self.total[0] = total[:, 0]
        self.grow(None, gain, feature, split, left)

    def grow(self, sums: np.ndarray | None, gain: np.ndarray, feature: np.ndarray, split: np.ndarray, left: np.ndarray) -> None:
        """Take the best splits of the new nodes, and find out which nodes to look at next."""
        for k, node in enumerate(self.new):
            if sums is not None:
                self.sums[node] = sums[:, k]
            self.split[node] = (gain[k], feature[k], split[k], left[:, k])
        heap, chosen, fresh = [(-self.split[0][0], 0)], [], []
        while heap and heap[0][0] < 0 and len(chosen) < self.model.setting.leaves - 1:
            node = heapq.heappop(heap)[1]
            chosen.append(node)
            if not self.left[node]:
                fresh.append(node)
                continue
            for child in (self.left[node], self.left[node] + 1):
                if self.split[child]:
                    heapq.heappush(heap, (-self.split[child][0], child))
        self.wanted, self.pairs = [], []
        for node in fresh:
            child = self.left[node] = len(self.left)
            on_left = self.split[node][3]
            for total in (on_left, self.total[node] - on_left):
                self.left.append(0)
                self.depth.append(self.depth[node] + 1)
                self.split.append(None)
                self.sums.append(None)
                self.total.append(total)
            if self.depth[child] < self.model.setting.depth and not self.keeps_sums:
                self.wanted += [child, child + 1]
            elif self.depth[child] < self.model.setting.depth:
                smaller = child + int(self.total[child][2] > self.total[child + 1][2])
                self.wanted.append(smaller)
                self.pairs.append((smaller, 2 * child + 1 - smaller, node))
        if not self.wanted:
            self._finish(chosen)

    def _finish(self, inner: list[int]) -> None:
        order = [0]
        for node in order:
            if node in inner:
                order += [self.left[node], self.left[node] + 1]
        self.order = order
        tree = self._tree(inner, order)
        if self.model.setting.loss == QUANTILE:
            self.finished = tree
            return
        self._add(tree, np.array([-self.total[k][0] / max(self.total[k][1], 1e-9) for k in order]))

    def settle(self, quantiles: np.ndarray) -> None:
        """Give the leaves of the finished tree the quantiles of their residuals."""
        values = np.zeros(len(self.finished.left))
        values[self.finished.left == 0] = quantiles
        self._add(self.finished, values)

    def _add(self, tree: Tree, values: np.ndarray) -> None:
        self.model.trees.append(tree._replace(value=(self.model.setting.rate * values).astype(np.float32)))
        self._plant()


class Boosted(NamedTuple):
    models: dict[str, list[Ensemble]]  # of every fold, in the order of the settings
    errors: dict[tuple[str, int, int], tuple[float, float, int]]  # by fold, setting and number of trees: absolute error, actual sum, rows


def _edges(rows: DataFrame, columns: tuple[str, ...], label: str, negative: bool) -> dict[str, tuple[int, list[np.ndarray]]]:
    """Number of rows of each fold, and the quantiles of its training rows that part the bins."""
    shares = F.array(*(F.lit(k / BINS) for k in range(1, BINS)))
    cuts = [F.percentile_approx(F.when(F.col("is_train"), F.col(c).cast("double")), shares, 10000).alias(c) for c in columns]
    found = rows.groupBy("fold").agg(F.count("*").alias("_n"), F.min(label).alias("_least"), *cuts).collect()
    if not negative and any((r["_least"] or 0) < 0 for r in found):
        raise ValueError("Poisson loss needs labels of at least 0")
    return {r["fold"]: (r["_n"], [np.unique(np.array(r[c] or [], float)) for c in columns]) for r in found}


def _blocks(rows: DataFrame, columns: tuple[str, ...], label: str, edges: dict, settings: int) -> RDD:
    sizes = {fold: -(-n // min(PACKED, BLOCK)) for fold, (n, _) in edges.items()}
    first = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("fold")]
    values = F.array(*(F.col(c).cast("double") for c in columns))
    dealt = rows.select("fold", "is_train", F.col(label).cast("double").alias("y"), values.alias("x"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("x", "y", F.rand(0)), size).cast("int"))

    def packed(part: pa.Table) -> pa.Table:
        fold, block = part.column("fold")[0].as_py(), part.column("block")[0].as_py()
        x = part.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
        arrays = (binned(x, edges[fold][1]), part.column("y").to_numpy(), part.column("is_train").to_numpy())
        return pa.table({"place": [first[fold] + block], "fold": [fold]} | {n: pa.array([a.tobytes()], pa.binary()) for n, a in zip(("bins", "y", "train"), arrays)})

    def unpacked(row) -> tuple[int, _Block]:
        y = np.frombuffer(row.y, np.float64)
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(y), -1)
        return row.place, _Block(row.fold, bins, y, np.frombuffer(row.train, bool), np.zeros((settings, len(y)), np.float32))

    held = dealt.groupBy("fold", "block").applyInArrow(packed, "place long, fold string, bins binary, y binary, train binary")
    parts = min(sum(sizes.values()), rows.sparkSession.sparkContext.defaultParallelism)
    return held.rdd.map(unpacked).partitionBy(parts, int).values()


def _updated(blocks: Iterable[_Block], news: dict[str, list[list[Tree]]]) -> Iterator[_Block]:
    for block in blocks:
        scores = block.scores.copy()
        for k, trees in enumerate(news[block.fold]):
            for tree in trees:
                scores[k] += tree.value[tree.leaves_of(block.bins)]
        yield replace(block, scores=scores)


def _asks(fits: dict[str, list[_Fit]]) -> bytes | None:
    asks = {fold: [(k, fit.ask()) for k, fit in enumerate(own) if not fit.done] for fold, own in fits.items()}
    return pickle.dumps(asks) if any(asks.values()) else None


def _told(fits: dict[str, list[_Fit]], found: dict) -> None:
    """Pass the sums on to the fits that asked for them."""
    growing = []
    for (fold, k, what), sums in sorted(found.items()):  # errors come first, as they belong to the trees so far
        fit = fits[fold][k]
        if what == "error":
            fit.errors[fit.trees] = sums
        elif what == "first":
            fit.start(sums)
        elif what == "leaves":
            fit.settle(_quantile(sums.reshape(-1, RESIDUAL_BINS), fit.model.setting.level))
        elif what == "quantiles":
            fit.settle(sums)
        elif what == "splits":
            fit.choose(*sums)
        else:
            growing.append((fit, fit.complete(sums)))
    if growing:
        splits = best_splits(np.concatenate([s for _, s in growing], 1))
        at = 0
        for fit, sums in growing:
            own = slice(at, at := at + sums.shape[1])
            fit.grow(sums, *(x[..., own] for x in splits))


def _news(fits: dict[str, list[_Fit]]) -> dict[str, list[list[Tree]]]:
    """Trees that the blocks' scores lack; from now on they count as included."""
    news = {fold: [fit.model.trees[fit.kept :] for fit in own] for fold, own in fits.items()}
    for own in fits.values():
        for fit in own:
            fit.kept = fit.trees
    return news


def _lag(fits: dict[str, list[_Fit]]) -> int:
    return max(fit.trees - fit.kept for own in fits.values() for fit in own)


class _Rows:
    """All rows of one fold, those to train on by the node of the growing tree that they fall into.

    Features are counted in pairs, and counts and gradients in one sum, since time goes into reading rows.
    """

    def __init__(self, blocks: list[_Block]):
        bins, y, train = (np.concatenate([getattr(b, part) for b in blocks]) for part in ("bins", "y", "train"))
        self.kept, self.kept_y, self.kept_score = bins[~train], y[~train], np.zeros(len(y) - train.sum(), np.float32)
        self.columns, self.y = np.ascontiguousarray(bins[train].T), y[train]
        self.score = np.zeros(len(self.y), np.float32)
        self.pairs = self.columns[::2].astype(np.uint16) * BINS
        self.pairs[: len(self.columns) // 2] += self.columns[1::2]
        self._plant()

    def _plant(self) -> None:
        self.rows = {0: np.arange(len(self.y), dtype=np.int32)}
        self.gradient = None

    def _spread(self, tree: Tree, order: Sequence[int]) -> None:
        """Deal the rows of split nodes to their children; ``order`` has the number of each node while the tree grows."""
        for k, node in enumerate(order):
            if tree.left[k] and (child := order[tree.left[k]]) not in self.rows:
                rows = self.rows[node]
                right = self.columns[tree.feature[k]][rows] > tree.split[k]
                self.rows[child], self.rows[child + 1] = rows[~right], rows[right]

    def sums(self, ask: _Ask, order: list[int]) -> dict[str, np.ndarray]:
        """What a fit asks for; ``order`` is that of its finished tree."""
        found = {}
        if ask.score:
            found["error"] = _error(ask.setting, self.kept_score + ask.base, self.kept_y)
        if ask.base is None:
            found["first"] = _first(self.y)
        elif ask.finished:
            self._spread(ask.tree, order)
            leaves = [self.rows[node] for node, left in zip(order, ask.tree.left) if not left]
            residual = _residual_bin(self.y - (self.score + ask.base))
            found["leaves"] = np.stack([np.bincount(residual[rows], minlength=RESIDUAL_BINS) for rows in leaves])
        elif ask.tree:
            self._spread(ask.tree, range(len(ask.tree.left)))
            found["nodes"] = self._histograms(ask)
        return found

    def _histograms(self, ask: _Ask) -> np.ndarray:
        if self.gradient is None:
            gradient, self.weight = _gradients(ask.setting, self.score + ask.base, self.y)
            # Each row adds one unit, which is larger than all gradients together, and its gradient.
            self.unit = 2.0 ** np.ceil(np.log2(4 * np.abs(gradient).sum() + 1))
            self.gradient = gradient + self.unit
        each = [self.rows[node] for node in ask.nodes]
        rows = np.concatenate(each).astype(np.intp)
        first = np.repeat(np.arange(len(each)) * BINS**2, [len(r) for r in each])
        values = [self.gradient[rows]] + ([] if self.weight is None else [self.weight[rows].astype(np.float64)])
        sums = np.empty((3, len(each), 2 * len(self.pairs), BINS), np.float32)
        for k, pair in enumerate(self.pairs):
            place = first + pair[rows]
            both, *weight = (np.bincount(place, v, len(each) * BINS**2).reshape(-1, BINS, BINS) for v in values)
            count = np.rint(both / self.unit)
            for part, found in enumerate((both - count * self.unit, weight[0] if weight else count, count)):
                sums[part, :, 2 * k], sums[part, :, 2 * k + 1] = found.sum(2), found.sum(1)
        return sums[:, :, : len(self.columns)]

    def add(self, tree: Tree, order: list[int]) -> None:
        """Bring the scores up to date with a new tree."""
        self._spread(tree, order)
        for k, node in enumerate(order):
            if not tree.left[k]:
                self.score[self.rows[node]] += tree.value[k]
        self.kept_score += tree.value[tree.leaves_of(self.kept)]
        self._plant()


def _grown_at_once(units: Iterable[tuple[_Block, int, _Fit]]) -> Iterator[tuple[str, int, _Fit]]:
    """The fit of a partition, which has all blocks of its fold: the sums are complete there, so no pass is needed."""
    blocks, k, fit = [], 0, None
    for block, k, fit in units:
        blocks.append(block)
    if not blocks:
        return
    fold, rows = blocks[0].fold, _Rows(blocks)
    del block, blocks
    while not fit.done:
        found = rows.sums(fit.ask(), fit.order)
        _told({fold: [fit]}, {(fold, 0, what): sums for what, sums in found.items()})
        if fit.trees > fit.kept:
            rows.add(fit.model.trees[-1], fit.order)
            fit.kept = fit.trees
    yield fold, k, fit


def _grown_in_passes(blocks: RDD, fits: dict[str, list[_Fit]], spark: SparkSession) -> None:
    blocks = _reliable(blocks)
    while asked := _asks(fits):
        _told(fits, dict(_concluded(_summed(blocks, asked), asked).collect()))
        if _lag(fits) >= KEPT_TREES:
            old, blocks = blocks, _reliable(blocks.mapPartitions(partial(_updated, news=_news(fits))))
            _dropped(spark, old)
    _dropped(spark, blocks)


def fit_boosted(rows: DataFrame, settings: list[Setting], columns: tuple[str, ...], label: str = "y", score_at: tuple[int, ...] = ()) -> Boosted:
    """Fit every setting on the training rows of every ``fold``.

    ``rows`` has a ``fold`` name, ``is_train``, the features and the label. With
    ``score_at``, rows that aren't for training measure the ensembles with so many trees.
    Poisson fits refuse negative labels. A missing feature counts as its smallest value.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _edges(rows, columns, label, all(s.loss != POISSON for s in settings))
    fits = {fold: [_Fit(s, cuts, score_at, n <= BLOCK) for s in settings] for fold, (n, cuts) in edges.items()}
    small = {fold: own for fold, own in fits.items() if edges[fold][0] <= BLOCK}
    large = {fold: own for fold, own in fits.items() if fold not in small}
    if small:
        blocks = _blocks(rows.filter(F.col("fold").isin(list(small))), columns, label, {f: edges[f] for f in small}, 1)
        # Tasks start in the order of their numbers, so the longest come first.
        longest = sorted(((fold, k) for fold in small for k in range(len(settings))), key=lambda unit: -edges[unit[0]][0] * settings[unit[1]].trees)
        number = {unit: n for n, unit in enumerate(longest)}
        units = blocks.flatMap(lambda b: [(number[b.fold, k], (b, k, fit)) for k, fit in enumerate(small[b.fold])])
        for fold, k, fit in units.partitionBy(len(small) * len(settings), int).values().mapPartitions(_grown_at_once).collect():
            fits[fold][k] = fit
    if large:
        _grown_in_passes(_blocks(rows.filter(F.col("fold").isin(list(large))), columns, label, {f: edges[f] for f in large}, len(settings)), large, spark)
    errors = {(fold, k, n): tuple(e.tolist()) for fold, own in fits.items() for k, fit in enumerate(own) for n, e in fit.errors.items()}
    return Boosted({fold: [fit.model for fit in own] for fold, own in fits.items()}, errors)


def _reliable(blocks: RDD) -> RDD:
    """The blocks kept in memory, and in the checkpoint folder for when an executor is lost."""
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    blocks.count()
    return blocks


def _dropped(spark: SparkSession, blocks: RDD) -> None:
    """Free blocks that newer ones have replaced."""
    blocks.unpersist()
    delete_own_folder(spark, own_folder(blocks.getCheckpointFile()))
