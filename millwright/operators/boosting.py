"""Gradient-boosted regression trees over all rows of a DataFrame.

Rows are held as blocks of small bin numbers in the executors' memory. A tree
grows level by level: each level is one job in which tasks sum rows and errors
per node, feature and bin, and only these sums reach the driver, which picks the
splits. They cover the smaller child of each split; the other child is the rest
of its parent. So the cost of a tree is a few short passes over compact rows.
Several models grow in the same passes, as each pass has a cost of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.session import ship_package

BINS = 64
BLOCK_ROWS = 1 << 16
# Trees that are applied anew in each pass before the errors are stored again.
STORE_EVERY = 4


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings: 400 trees of depth 4, rate 0.08, 0.85 row and feature sampling (per tree),
    at least 3 rows per leaf, leaf penalties L1 0.3 and L2 1.5, seed 42."""

    trees: int = 400
    depth: int = 4
    step: float = 0.08
    row_sampling: float = 0.85
    feature_sampling: float = 0.85
    min_rows_per_leaf: int = 3
    l1: float = 0.3
    l2: float = 1.5
    seed: int = 42


@dataclass
class Tree:
    """A full binary tree, nodes numbered level by level; rows whose bin exceeds ``cut`` go right."""

    depth: int
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    leaf: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.feature = np.zeros(2**self.depth - 1, np.int64)
        self.cut = np.full(2**self.depth - 1, BINS, np.uint8)  # no split: all rows go left
        self.leaf = np.zeros(2**self.depth)

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Each row's node within ``level``, by whole-array comparisons instead of a walk per row."""
        turns: list[np.ndarray] = []
        node = np.zeros(bins.shape[1], np.uint8)
        for depth in range(level):
            first = 2**depth - 1
            right = [(bins[self.feature[i]] > self.cut[i]).view(np.uint8) for i in range(first, 2 * first + 1)]
            for turn in reversed(turns):
                right = [a ^ (turn & (a ^ b)) for a, b in zip(right[::2], right[1::2])]
            turns.append(right[0])
            node = 2 * node + right[0]
        return node

    def values(self, bins: np.ndarray) -> np.ndarray:
        return self.leaf.take(self.nodes(bins, self.depth), mode="clip")  # faster than checking each node number


@dataclass
class BoostedTrees:
    """A fitted model: bin limits per feature, the mean label, the trees and each feature's total gain."""

    features: tuple[str, ...]
    limits: list[np.ndarray]
    mean: float
    trees: list[Tree]
    gains: np.ndarray

    def prediction(self) -> Column:
        """The predicted label of a row that holds the feature columns."""

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            bins = binned(columns, self.limits)
            total = np.full(bins.shape[1], self.mean)
            for tree in self.trees:
                total += tree.values(bins)
            return pd.Series(total)

        return predicted(*[F.col(c).cast("double") for c in self.features])


def binned(columns: Iterable, limits: list[np.ndarray]) -> np.ndarray:
    """Bin numbers, one array row per feature: how many of the feature's limits lie below the value."""
    return np.stack([np.searchsorted(limit, np.asarray(c, float)).astype(np.uint8) for c, limit in zip(columns, limits)])


def row_blocks(batches: Iterator[pa.RecordBatch], limits: list[np.ndarray], mean: float) -> Iterator[pa.RecordBatch]:
    """Blocks of (sampling seed, bins, errors of predicting the mean); the label is the last column."""
    part, number = TaskContext.get().partitionId(), 0

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        *columns, label = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        return pa.RecordBatch.from_pydict({"block": [pickle.dumps(((part, number), binned(columns, limits), label - mean))]})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield block(held)
            held, number = [], number + 1
    if sum(b.num_rows for b in held):
        yield block(held)


def without(block: tuple, trees: list[Tree]) -> tuple:
    """The block with the trees' values taken off its errors."""
    key, bins, errors = block
    for tree in trees:
        errors = errors - tree.values(bins)
    return key, bins, errors


def pair_sums(block: tuple, trees: list[Tree], tree: Tree, level: int, wanted: list[int], chosen: np.ndarray, number: int, params: ModelParams) -> np.ndarray:
    """Rows and summed errors of the sampled rows by pair of chosen features, wanted node of the level and both bins.

    Counting two features together halves the passes over the rows; an odd last feature is paired with itself.
    """
    key, bins, errors = without(block, trees)
    start = np.full(2**level, -1)
    start[wanted] = np.arange(len(wanted)) * BINS**2
    sampled = np.random.default_rng((params.seed, number, *key)).random(len(errors), np.float32) < params.row_sampling
    at = start.take(tree.nodes(bins, level), mode="clip")
    rows = np.flatnonzero(sampled & (at >= 0))
    at, errors = at[rows], errors[rows]
    pairs = list(zip(chosen[::2], [*chosen[1::2], chosen[-1]]))
    sums = np.empty((2, len(pairs), len(wanted) * BINS**2))
    for i, (first, second) in enumerate(pairs):
        cell = at + (bins[first].astype(np.uint16) * BINS + bins[second]).take(rows)
        sums[0, i] = np.bincount(cell, minlength=sums.shape[2])
        sums[1, i] = np.bincount(cell, errors, minlength=sums.shape[2])
    return sums.reshape(2, len(pairs), len(wanted), BINS, BINS)


def node_sums(blocks: Iterable[tuple], growing: dict[int, tuple], level: int, chosen: np.ndarray, number: int, params: ModelParams) -> Iterator[tuple[int, np.ndarray]]:
    """For each model: rows and summed errors by chosen feature, wanted node of the level and bin."""
    found: dict[int, np.ndarray] = {}
    for model, block in blocks:
        if model in growing:
            sums = pair_sums(block, *growing[model][:2], level, growing[model][2], chosen, number, params)
            found[model] = found[model] + sums if model in found else sums
    for model, sums in found.items():
        by_feature = np.stack([sums.sum(axis=4), sums.sum(axis=3)], axis=2)
        yield model, by_feature.reshape(2, -1, *by_feature.shape[3:])[:, : len(chosen)]


def shrunk(errors: np.ndarray, params: ModelParams) -> np.ndarray:
    return np.sign(errors) * np.maximum(np.abs(errors) - params.l1, 0)


def best_split(sums: np.ndarray, params: ModelParams) -> tuple[float, int, int, np.ndarray] | None:
    """Gain, feature position, cut and (rows, errors) left of it for the node's best split, if any gains."""

    def worth(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
        return shrunk(errors, params) ** 2 / (rows + params.l2)

    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    gain = worth(*left) + worth(*right) - worth(*total)
    gain[np.minimum(left[0], right[0]) < max(params.min_rows_per_leaf, 1)] = 0
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    return (gain[feature, cut], feature, cut, left[:, feature, cut]) if gain[feature, cut] > 0 else None


def fit_trees(rows: DataFrame, features: tuple[str, ...], label: str, params: ModelParams) -> BoostedTrees:
    """Fit boosted trees to ``label`` with squared error. Null features count as larger than all values; labels must not be null."""
    return fit_together([rows], features, label, params)[0]


def fit_together(frames: list[DataFrame], features: tuple[str, ...], label: str, params: ModelParams) -> list[BoostedTrees]:
    """One model for each frame, as ``fit_trees`` would fit it, all grown in the same passes."""
    spark = frames[0].sparkSession
    ship_package(spark)
    with ThreadPoolExecutor(len(frames)) as pool:
        prepared = list(pool.map(lambda rows: packed_rows(rows, features, label), frames))
    models = [model for model, _ in prepared]
    packed = [blocks.select(F.lit(i).alias("model"), "block") for i, (_, blocks) in enumerate(prepared) if blocks is not None]
    if not packed:
        return models
    # blocks of all models are dealt out evenly, so that each task has a like share of every pass
    dealt = reduce(DataFrame.union, packed).repartition(spark.sparkContext.defaultParallelism) if len(packed) > 1 else packed[0]
    blocks = dealt.rdd.map(lambda row: (row["model"], pickle.loads(row["block"]))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    random = np.random.default_rng(params.seed)
    recent: dict[int, list[Tree]] = {i: [] for i, (_, held) in enumerate(prepared) if held is not None}
    stored = [blocks]
    try:
        for number in range(params.trees):
            chosen = np.sort(random.choice(len(features), max(1, round(params.feature_sampling * len(features))), replace=False))
            if number and number % STORE_EVERY == 0:
                stored.append(stored[-1].map(lambda held, trees=recent: (held[0], without(held[1], trees[held[0]]))).persist(StorageLevel.MEMORY_AND_DISK_DESER))
                recent = {i: [] for i in recent}
            trees = grow_together(stored[-1], recent, chosen, number, params, {i: models[i].gains for i in recent})
            if len(stored) > 1:
                stored.pop(0).unpersist()
            recent = {i: [*recent[i], tree] for i, tree in trees.items()}
            for i, tree in trees.items():
                models[i].trees.append(tree)
    finally:
        for held in stored:
            held.unpersist()
    return models


def packed_rows(rows: DataFrame, features: tuple[str, ...], label: str) -> tuple[BoostedTrees, DataFrame | None]:
    """A model without trees, and the rows as blocks of its bins (None without rows)."""
    data = rows.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_label"))
    count, mean = data.agg(F.count("_label"), F.coalesce(F.avg("_label"), F.lit(0.0))).first()
    quantiles = data.approxQuantile(list(features), [i / BINS for i in range(1, BINS)], 1 / (8 * BINS))
    limits = [np.unique(np.array(q, float)) for q in quantiles]
    model = BoostedTrees(features, limits, mean, [], np.zeros(len(features)))
    if not count:
        return model, None
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS))
    return model, data.repartition(tasks).mapInArrow(lambda batches: row_blocks(batches, limits, mean), "block binary")


def grow(blocks: RDD, recent: list[Tree], chosen: np.ndarray, number: int, params: ModelParams, gains: np.ndarray) -> Tree:
    """One tree on the errors that the trees before it left; adds its gains to ``gains``."""
    return grow_together(blocks.map(lambda block: (0, block)), {0: recent}, chosen, number, params, {0: gains})[0]


def grow_together(blocks: RDD, recent: dict[int, list[Tree]], chosen: np.ndarray, number: int, params: ModelParams, gains: dict[int, np.ndarray]) -> dict[int, Tree]:
    """The next tree of each model, over pairs of a model's number and one of its blocks: one job for each level."""
    trees = {model: Tree(params.depth) for model in recent}
    wanted, parents = {model: [0] for model in recent}, {}
    for level in range(params.depth):
        growing = {model: (recent[model], trees[model], nodes) for model, nodes in wanted.items() if nodes}
        if not growing:
            break
        found: dict[int, np.ndarray] = {}
        for model, part in blocks.mapPartitions(lambda held, level=level, growing=growing: node_sums(held, growing, level, chosen, number, params)).collect():
            found[model] = found[model] + part if model in found else part
        for model, sums in found.items():
            of_node = {node: sums[:, :, i] for i, node in enumerate(wanted[model])}
            of_node |= {node ^ 1: parents[model][node // 2] - of_node[node] for node in wanted[model] if level}
            parents[model] = of_node
            wanted[model] = split_nodes(trees[model], level, of_node, chosen, params, gains[model])
    return trees


def split_nodes(tree: Tree, level: int, sums: dict[int, np.ndarray], chosen: np.ndarray, params: ModelParams, gains: np.ndarray) -> list[int]:
    """Split the level's nodes where that gains; returns the smaller child of each split."""
    smaller = []
    for node, of_node in sums.items():
        total = of_node[:, 0].sum(axis=1)
        below = 2 ** (params.depth - level)
        tree.leaf[node * below] = leaf_value(total, params)
        split = best_split(of_node, params)
        if split is None:
            continue
        gain, feature, cut, left = split
        at = 2**level - 1 + node
        tree.feature[at], tree.cut[at] = chosen[feature], cut
        gains[chosen[feature]] += gain
        tree.leaf[node * below] = leaf_value(left, params)
        tree.leaf[node * below + below // 2] = leaf_value(total - left, params)
        smaller.append(2 * node + int(2 * left[0] > total[0]))
    return smaller


def leaf_value(total: np.ndarray, params: ModelParams) -> float:
    rows, errors = total
    return float(params.step * shrunk(errors, params) / (rows + params.l2))
