"""Gradient-boosted trees for several training sides of one table, grown together.

MLlib starts a Spark job for every level of every tree: about 750 for 150 trees, and ten times
that for ten folds. Here one job per level serves all models. Listings that no threshold tells
apart are one row with a weight, so a job's work follows the different titles and price bins,
not the table. The trees are grown by MLlib's rules (binned price, variance of the logistic
loss's gradient, first tree at full weight) and come back as ``GBTClassificationModel`` objects.
"""

from __future__ import annotations

import json
import pickle
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import ensure_checkpoint_dir, new_run_dir

# Whole prices below this are told apart when thresholds are chosen, larger ones to this relative precision.
_PRICE_STEPS = 1 << 17
# A partition holds at least the first and at most the second number of rows.
_LEAST_ROWS, _MOST_ROWS = 2_000, 500_000
# After so many trees the rows' state is written out, so that a lost executor replays no more than these.
_TREES_PER_CHECKPOINT = 30


def price_thresholds(prices: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 thresholds between ascending prices, with about equal weight between them."""
    prices, weights = prices[weights > 0], weights[weights > 0]
    between = (prices[:-1] + prices[1:]) / 2
    if len(between) < bins:
        return between
    stride = weights.sum() / bins
    reached = np.cumsum(weights)
    chosen, target = [], stride
    for i in range(len(between)):
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            chosen.append(i)
            target += stride
    return between[chosen]


def _thresholds(rows: DataFrame, n_models: int, bins: int) -> list[np.ndarray]:
    """The price thresholds of every model, from the rows it learns from."""
    price = F.col("features")[0]
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.abs(price) + 1)) + 1) / _PRICE_STEPS)
    known = F.when(F.abs(price) < _PRICE_STEPS, price).otherwise(F.floor(price / step) * step)
    sums = [F.sum(F.col("weights")[i]).cast("double").alias(f"w{i}") for i in range(n_models)]
    table = rows.groupBy(known.alias("price")).agg(*sums).orderBy("price").toArrow()
    prices = table["price"].to_numpy()
    return [price_thresholds(prices, table[f"w{i}"].to_numpy(), bins) for i in range(n_models)]


class _Side:
    """One model's view of a partition's rows. Every job reads and passes on all views, so they are kept small."""

    def __init__(self, codes: np.ndarray, flags: np.ndarray, sign: np.ndarray, weight: np.ndarray, n_bins: int):
        rows = np.flatnonzero(weight)
        self.codes = codes[rows].astype(np.min_scalar_type(n_bins))
        self.flags, self.sign = flags[:, rows], sign[rows]
        self.weight = weight[rows].astype(np.min_scalar_type(weight.max(initial=0)))
        self.n_bins = n_bins
        # None before the first tree, which learns the labels themselves.
        self.margin: np.ndarray | None = None

    def nodes(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The node of each row after the splits of some levels: per node its feature and last price bin on the left."""
        node = np.zeros(len(self.sign), np.min_scalar_type(1 << len(levels)))
        for splits in levels:
            right = np.zeros(len(node), bool)
            for place, (feature, cut) in enumerate(zip(*splits)):
                if feature > 0:
                    right |= (node == place) & (self.flags[feature - 1 >> 3] & (128 >> (feature - 1 & 7)) > 0)
                elif feature == 0:
                    right |= (node == place) & (self.codes > cut)
            node = 2 * node + right
        return node

    def target(self, rows: np.ndarray | slice) -> np.ndarray:
        """What the next tree learns."""
        sign = self.sign[rows].astype(float)
        return sign if self.margin is None else 4 * sign / (1 + np.exp(2 * sign * self.margin[rows]))

    def sums(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Target and weight by price bin and by flag, and squared target, of the root or of all left children."""
        node, rows = self.nodes(levels).astype(np.int64), slice(None)
        if levels:
            rows = np.flatnonzero(node & 1 == 0)
            node = node[rows] >> 1
        size = max(1, 1 << len(levels) >> 1)
        weight, target = self.weight[rows].astype(float), self.target(rows)
        pull = weight * target
        count = lambda key, width, of: np.bincount(key, of, size * width).reshape(size, width)
        key = node * self.n_bins + self.codes[rows]
        blocks = [(count(key, self.n_bins, pull), count(key, self.n_bins, weight))]
        for eight in self.flags:
            # Eight flags at a time: sums by their 256 combinations, then by flag.
            key = node * 256 + eight[rows]
            blocks.append((count(key, 256, pull) @ _FLAGS_OF_BYTE, count(key, 256, weight) @ _FLAGS_OF_BYTE))
        return np.hstack([b[0] for b in blocks] + [b[1] for b in blocks] + [count(node, 1, pull * target)])

    def add_tree(self, levels: list[tuple[np.ndarray, np.ndarray]], steps: np.ndarray) -> None:
        self.margin = (0.0 if self.margin is None else self.margin) + steps[self.nodes(levels)]


_FLAGS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)


def _best_splits(sums: np.ndarray, n_bins: int, usable: np.ndarray, least: float):
    """Per node: feature (-1: none), last price bin on the left, gain, the node's weight, total and squares, and the left side's total and weight."""
    width = (sums.shape[1] - 1) // 2
    pull, weight, squares = sums[:, :width], sums[:, width:-1], sums[:, -1]
    total, all_weight = pull[:, :n_bins].sum(1), weight[:, :n_bins].sum(1)
    flags = slice(n_bins, n_bins + len(usable))
    left = np.hstack([np.cumsum(pull[:, : n_bins - 1], 1), total[:, None] - pull[:, flags]])
    left_weight = np.hstack([np.cumsum(weight[:, : n_bins - 1], 1), all_weight[:, None] - weight[:, flags]])
    right, right_weight = total[:, None] - left, all_weight[:, None] - left_weight
    allowed = (left_weight >= least) & (right_weight >= least)
    allowed[:, n_bins - 1 :] &= usable
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left**2 / left_weight + right**2 / right_weight - (total**2 / all_weight)[:, None]) / all_weight[:, None]
        # A gain within rounding is none.
        allowed &= gain > 1e-12 * (squares / all_weight)[:, None]
    gain = np.where(allowed, gain, 0.0)
    if not gain.shape[1]:
        gain, left, left_weight = np.zeros((3, len(sums), 1))
    best = gain.argmax(1)
    gain, left, left_weight = (of[np.arange(len(sums)), best] for of in (gain, left, left_weight))
    feature = np.where(gain > 0, np.maximum(best - (n_bins - 1) + 1, 0), -1)
    return feature, np.where(feature == 0, best, n_bins), gain, all_weight, total, squares, left, left_weight


def _as_model(spark: SparkSession, learner: GBTClassifier, trees: list[dict], flags: list[int], path: str) -> GBTClassificationModel:
    """Write the trees in the layout of a saved ``GBTClassificationModel`` and load that."""
    rows = []
    slots = {0: 0} | {flag + 1: i for i, flag in enumerate(flags, 1)}

    def add(tree: int, place: int, number: int) -> int:
        """Number the nodes below ``place`` in depth-first order; returns the next free number."""
        feature, threshold, gain, weight, total, squares = trees[tree][place]
        mean = total / weight if weight else 0.0
        node = (mean, squares / weight - mean**2 if weight else 0.0, [weight, total, squares], int(weight))
        if feature < 0:
            rows.append((tree, (number, *node, -1.0, -1, -1, (-1, [], -1))))
            return number + 1
        right = add(tree, 2 * place + 1, number + 1)
        after = add(tree, 2 * place + 2, right)
        rows.append((tree, (number, *node, gain, number + 1, right, (slots[int(feature)], [threshold], -1))))
        return after

    for tree in range(len(trees)):
        add(tree, 0, 0)
    params = {p.name: v for p, v in learner.extractParamMap().items() if learner.isSet(p)}

    def about(kind: str, uid: str, **more) -> str:
        known = {"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
        return json.dumps(known | {"uid": uid, "defaultParamMap": {"impurity": "variance"}} | more)

    shared = {k: v for k, v in params.items() if k not in ("maxIter", "stepSize")}
    tree_rows = [
        (t, about("regression.DecisionTreeRegressionModel", f"{learner.uid}_{t}", paramMap=shared), learner.getStepSize() if t else 1.0)
        for t in range(len(trees))
    ]
    whole = about(
        "classification.GBTClassificationModel", learner.uid, paramMap=params, numFeatures=len(flags) + 1, numTrees=len(trees)
    )
    split_type = "struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"
    node_type = (
        "struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,"
        f"leftChild:int,rightChild:int,split:{split_type}>"
    )
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(tree_rows, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(rows, f"treeID int, nodeData {node_type}").coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def _packer(thresholds: list[np.ndarray], n_flags: int):
    """The task function that turns a partition into the views of all models, as one binary value."""
    edges = np.unique(np.concatenate(thresholds))
    cuts = [np.searchsorted(edges, own) for own in thresholds]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_models = len(thresholds)
        parts = [(np.empty(0, np.int32), np.empty((0, -(-n_flags // 8)), np.uint8), np.empty(0, np.int8), np.empty((0, n_models), np.int64))]
        for batch in batches:
            flags = batch.column("flags").flatten().to_numpy().reshape(batch.num_rows, n_flags)
            parts.append((
                batch.column("bin").to_numpy(),
                np.packbits(flags > 0.5, axis=1),
                (2 * batch.column("label").to_numpy() - 1).astype(np.int8),
                batch.column("weights").flatten().to_numpy().reshape(batch.num_rows, n_models),
            ))
        bins, flags, sign, weight = map(np.concatenate, zip(*parts))
        sides = [
            _Side(np.searchsorted(own, bins).astype(np.int16), flags.T, sign, weight[:, m], len(own) + 1)
            for m, own in enumerate(cuts)
        ]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(sides, protocol=5)], pa.binary())], ["sides"])

    return pack


def _alike(rows: DataFrame, thresholds: list[np.ndarray]) -> DataFrame:
    """Rows that no threshold tells apart as one. Its ``bin`` counts the thresholds of all models below the price."""
    edges = np.unique(np.concatenate(thresholds))
    # A price equal to a threshold belongs below it.
    bounds = [-np.inf, *np.nextafter(edges, np.inf).tolist(), np.inf]
    parts = rows.select(F.col("features")[0].alias("price"), F.expr("slice(features, 2, size(features))").alias("flags"), "label", "weights")
    binned = Bucketizer(splits=bounds, inputCol="price", outputCol="bin").transform(parts) if len(edges) else parts.withColumn("bin", F.lit(0))
    sums = F.array(*[F.sum(F.col("weights")[i]) for i in range(len(thresholds))])
    return binned.groupBy(F.col("bin").cast("int").alias("bin"), "flags", "label").agg(sums.alias("weights"))


def _grow_tree(state, thresholds: list[np.ndarray], usable: list[np.ndarray], depth: int, least: int):
    """One tree for every model: its splits by level, its leaves' values and its nodes as (place, ...) rows.

    Node 0 is the root, the children of i are 2i + 1 and 2i + 2. A node that does not split
    passes its rows and its value on to the left.
    """
    models = range(len(thresholds))
    levels: list[list] = [[] for _ in models]
    nodes: list[dict] = [{} for _ in models]
    is_open, values, parents = [np.ones(1, bool) for _ in models], [np.zeros(1) for _ in models], [None for _ in models]
    for level in range(depth):
        if not any(o.any() for o in is_open):
            break
        parts = state.map(lambda sides: [side.sums(done) for side, done in zip(sides, levels)]).collect()
        for m in models:
            n_bins = len(thresholds[m]) + 1
            sums = np.sum([part[m] for part in parts], axis=0)
            if level:
                sums = np.stack([sums, parents[m] - sums], 1).reshape(2 * len(sums), -1)
                width = (sums.shape[1] - 1) // 2
                sums[:, :width][sums[:, width:-1] == 0] = 0
            parents[m] = sums
            feature, cut, gain, weight, total, squares, left, left_weight = _best_splits(sums, n_bins, usable[m], least)
            splits = is_open[m] & (feature >= 0)
            feature, cut = np.where(splits, feature, -1), np.where(splits, cut, n_bins)
            if level == 0:
                values[m] = total / np.maximum(weight, 1)
            for i in np.flatnonzero(is_open[m]):
                at = thresholds[m][cut[i]] if feature[i] == 0 else 0.5
                nodes[m][(1 << level) - 1 + i] = tuple(map(float, (feature[i], at, gain[i], weight[i], total[i], squares[i])))
            levels[m].append((feature, cut))
            below = np.stack([left, total - left], 1).ravel(), np.stack([left_weight, weight - left_weight], 1).ravel()
            is_open[m] = np.repeat(splits, 2)
            values[m] = np.where(is_open[m], below[0] / np.maximum(below[1], 1), np.repeat(values[m], 2))
            if level == depth - 1:
                for i in np.flatnonzero(is_open[m]):
                    # The sum of squares of the deepest leaves is not needed, so it is not counted.
                    nodes[m][(2 << level) - 1 + i] = (-1.0, 0.5, 0.0, float(below[1][i]), float(below[0][i]), float("nan"))
    return levels, values, nodes


def fit_boosted_trees(
    rows: DataFrame, learner: GBTClassifier, n_models: int = 1, flags: list[list[int]] | None = None
) -> list[GBTClassificationModel]:
    """Fit ``n_models`` classifiers with the settings of ``learner``.

    ``rows``: features (array<double>: a price, then flags of 0 or 1), label (0 or 1) and
    weights (array<long>: how many listings like this each model learns from). Only sums by
    price bin and flag reach the driver. ``flags`` names the flags that each model knows, from
    0 and in the order of its own features; without it all models know all.
    """
    spark = rows.sparkSession
    first = rows.select(F.size("features")).first()
    if first is None:
        raise ValueError("no listings to learn from")
    n_flags = first[0] - 1
    flags = flags or [list(range(n_flags))] * n_models
    usable = [np.isin(np.arange(n_flags), known) for known in flags]
    thresholds = _thresholds(rows, n_models, learner.getMaxBins())
    alike = _alike(rows, thresholds).persist(StorageLevel.MEMORY_AND_DISK)
    n = alike.count()
    tasks = max(1, -(-n // _MOST_ROWS), min(spark.sparkContext.defaultParallelism, n // _LEAST_ROWS))
    packed = alike.repartition(tasks).mapInArrow(_packer(thresholds, n_flags), "sides binary")
    state = packed.rdd.map(lambda row: pickle.loads(row[0])).persist(StorageLevel.MEMORY_AND_DISK)
    ensure_checkpoint_dir(spark)
    trees: list[list[dict]] = [[] for _ in range(n_models)]
    before = alike
    for tree in range(learner.getMaxIter()):
        levels, values, nodes = _grow_tree(state, thresholds, usable, learner.getMaxDepth(), learner.getMinInstancesPerNode())
        # Growing the tree has stored the present state.
        before.unpersist()
        for found, grown in zip(trees, nodes):
            found.append(grown)
        rate = learner.getStepSize() if tree else 1.0
        before, state = state, state.map(_adder(levels, [rate * v for v in values])).persist(StorageLevel.MEMORY_AND_DISK)
        if tree % _TREES_PER_CHECKPOINT == _TREES_PER_CHECKPOINT - 1:
            state.checkpoint()
    before.unpersist()
    folder = new_run_dir(spark, "boosted_trees")
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(lambda m: _as_model(spark, learner, trees[m], flags[m], f"{folder}/{m}"), range(n_models)))


def _adder(levels: list, steps: list[np.ndarray]):
    def add(sides: list[_Side]) -> list[_Side]:
        for side, splits, step in zip(sides, levels, steps):
            side.add_tree(splits, step)
        return sides

    return add
