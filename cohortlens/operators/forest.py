"""Random forests grown level by level from counts of binned rows.

Values are put into at most 32 bins once, so a row takes a byte for each feature. In a pass each task
follows its rows down every tree and counts them by open node, feature, bin and class; the counts are
summed for each tree, where the best splits are found. Only splits reach the driver. A tree's counts
stay in the processor's cache as tasks take one tree after another.

How often a tree draws a row follows from a hash of the row, and counts are whole numbers. So a forest
does not depend on how rows are spread over tasks, and refits are equal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task function so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
#: Open nodes of a tree that are counted in one pass; their counts take up to 2 MB for four features.
NODES_AT_ONCE = 1024
ROWS_IN_TASK = 500_000
LEAST_ROWS_IN_TASK = 20_000
ROWS_FOR_CUTS = 20_000
#: How often a row is drawn (Poisson, mean 1), by 16 random bits.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def marked(rows: DataFrame, features: list[str]) -> DataFrame:
    """Feature values, label and a hash of each row."""
    return rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col("label").cast("int"), F.xxhash64(*rows.columns).alias("mark"))


def cut_points(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Values between which each feature is split: between all of them if there are few, else between quantiles.

    Taken from the rows of lowest hash, which are all rows of a small table; every row is counted between them.
    """
    found = rows.orderBy("mark").limit(ROWS_FOR_CUTS).select(*features).toPandas().to_numpy("float64")
    cuts = []
    for sampled in np.sort(found, axis=0).T:
        values = np.unique(sampled)
        below = values[:-1] if len(values) <= BINS else np.unique(sampled[np.arange(1, BINS) * len(sampled) // BINS])
        below = below[below < values[-1]]
        cuts.append((below + values[np.searchsorted(values, below, "right")]) / 2)
    return cuts


def binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Marked rows as bytes, many to a record: x (bins by feature), y (classes) and mark (hashes of the rows)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, y, mark = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            x = np.array([np.searchsorted(c, v) for c, v in zip(cuts, values)], np.uint8)
            parts = [x.tobytes(), y.astype(np.uint8).tobytes(), mark.astype(np.int64).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], ["x", "y", "mark"])

    return rows.mapInArrow(pack, "x binary, y binary, mark binary")


class Tree:
    """Nodes of a growing tree. A split's second child follows its first; a leaf is its own child."""

    def __init__(self, number: int, seed: int):
        self.random = np.random.default_rng([seed, number])
        self.factor = np.uint64(int(self.random.integers(1 << 63)) * 2 + 1)
        self.feature, self.cut, self.child, self.gain, self.depth = [0], [BINS], [0], [0.0], [0]
        self.counts, self.open = [(0, 0)], [0]

    def ask(self, n_features: int, tried: int) -> dict:
        """What tasks need for counting the next open nodes, each with its own features to try."""
        nodes, self.open = self.open[:NODES_AT_ONCE], self.open[NODES_AT_ONCE:]
        slot = np.full(len(self.child), -1)
        slot[nodes] = np.arange(len(nodes))
        subset = np.sort(self.random.random((len(nodes), n_features)).argsort(axis=1)[:, :tried], axis=1)
        steps = max(self.depth[n] for n in nodes)
        arrays = {"feature": np.array(self.feature), "cut": np.array(self.cut), "child": np.array(self.child)}
        return {**arrays, "slot": slot, "subset": subset, "steps": steps, "factor": self.factor, "nodes": nodes}

    def learn(self, nodes: list[int], splits: np.ndarray, max_depth: int) -> None:
        """Take splits (feature, cut, gain, first and second child's counts by class) of the nodes asked for."""
        for node, (feature, cut, gain, *counts) in zip(nodes, splits.tolist()):
            a0, a1, b0, b1 = map(int, counts)
            self.counts[node] = (a0 + b0, a1 + b1)
            if gain <= 0 or self.depth[node] >= max_depth:
                continue
            at = len(self.child)
            self.feature[node], self.cut[node], self.child[node], self.gain[node] = int(feature), int(cut), at, gain
            for i, (zeros, ones) in enumerate(((a0, a1), (b0, b1))):
                for values, new in ((self.feature, 0), (self.cut, BINS), (self.child, at + i), (self.gain, 0.0), (self.depth, self.depth[node] + 1), (self.counts, (zeros, ones))):
                    values.append(new)
                if zeros and ones and self.depth[-1] < max_depth:
                    self.open.append(at + i)


def count_rows(x: np.ndarray, y: np.ndarray, mark: np.ndarray, ask: dict) -> np.ndarray:
    """Drawn rows by open node, tried feature, bin and class."""
    drawn = DRAWS[mark * ask["factor"] >> np.uint64(48)]
    rows = np.flatnonzero(drawn)
    node, flat, n = np.zeros(len(rows), np.int64), x.ravel(), x.shape[1]
    for _ in range(ask["steps"]):
        node = ask["child"][node] + (flat[ask["feature"][node] * n + rows] > ask["cut"][node])
    slot = ask["slot"][node]
    here = slot >= 0
    slot, rows = slot[here], rows[here]
    times, label, tried = drawn[rows].astype(float), y[rows], ask["subset"].shape[1]
    counts = np.zeros((tried, len(ask["subset"]) * BINS * 2), np.int64)
    for i in range(tried):
        value = flat[ask["subset"][slot, i] * n + rows]
        counts[i] = np.bincount((slot * BINS + value) * 2 + label, times, counts.shape[1])
    return counts.reshape(tried, -1, BINS, 2)


def best_splits(counts: np.ndarray, subset: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """For each node the split that lowers the weighted Gini impurity most, as ``Tree.learn`` takes it."""
    first = counts.cumsum(axis=2)
    whole = first[:, :, -1:]
    second = whole - first

    def purity(side: np.ndarray) -> np.ndarray:
        weighted = side * class_weights
        total = weighted.sum(axis=-1)
        return np.divide((weighted**2).sum(axis=-1), total, out=np.zeros(total.shape), where=total > 0)

    gain = purity(first) + purity(second) - purity(whole)
    gain[(first.sum(axis=-1) == 0) | (second.sum(axis=-1) == 0)] = 0
    gain = gain.transpose(1, 0, 2).reshape(len(subset), -1)
    best, node = gain.argmax(axis=1), np.arange(len(subset))
    tried, cut = best // BINS, best % BINS
    most = gain[node, best]
    most[most <= 1e-9 * (whole[0, :, 0] * class_weights).sum(axis=-1)] = 0  # rounding
    return np.column_stack([subset[node, tried], cut, most, first[tried, node, cut], second[tried, node, cut]])


def grow(rows: DataFrame, features: list[str], class_weights: list[float], n_trees: int, max_depth: int, seed: int) -> list[dict]:
    """Trees of a forest on ``rows`` (features and 'label', 0 or 1), which try the square root of the features at each split."""
    spark, tried = rows.sparkSession, int(np.ceil(np.sqrt(len(features))))
    rows = marked(rows, features)
    cuts, n = cut_points(rows, features), rows.count()
    tasks = max(-(-n // ROWS_IN_TASK), min(spark.sparkContext.defaultParallelism, n // LEAST_ROWS_IN_TASK), 1)
    packed = binned(rows.repartition(tasks), cuts).persist()
    trees, weights = [Tree(i, seed) for i in range(n_trees)], np.array(class_weights)
    while growing := {i: tree.ask(len(features), tried) for i, tree in enumerate(trees) if tree.open}:
        sent = spark.sparkContext.broadcast(growing)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = [r for batch in batches for r in batch.to_pylist()]
            if not records:
                return
            x = np.hstack([np.frombuffer(r["x"], np.uint8).reshape(len(features), -1) for r in records])
            y, mark = (np.concatenate([np.frombuffer(r[c], kind) for r in records]) for c, kind in (("y", np.uint8), ("mark", np.uint64)))
            for number, ask in sent.value.items():
                counts = count_rows(x, y, mark, ask).astype(np.int32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([counts], pa.binary())], ["tree", "counts"])

        def split(parts: pd.DataFrame) -> pd.DataFrame:
            number = int(parts["tree"].iloc[0])
            subset = sent.value[number]["subset"]
            total = np.zeros((tried, len(subset), BINS, 2), np.int64)
            for part in parts["counts"]:
                total += np.frombuffer(part, np.int32).reshape(total.shape)
            return pd.DataFrame({"tree": [number], "splits": [best_splits(total, subset, weights).tobytes()]})

        found = packed.mapInArrow(count, "tree long, counts binary").groupBy("tree").applyInPandas(split, "tree long, splits binary")
        for row in found.collect():
            trees[row.tree].learn(growing[row.tree]["nodes"], np.frombuffer(row.splits).reshape(-1, 7), max_depth)
        sent.unpersist()
    packed.unpersist()
    return [_finished(tree, cuts, weights) for tree in trees]


def _finished(tree: Tree, cuts: list[np.ndarray], class_weights: np.ndarray) -> dict:
    """A tree as lists: feature, threshold (null in leaves), child, weighted rows by class, and gain."""
    threshold = [None if c == i else float(cuts[f][cut]) for i, (c, f, cut) in enumerate(zip(tree.child, tree.feature, tree.cut))]
    cover = (np.array(tree.counts) * class_weights).tolist()
    return {"feature": tree.feature, "threshold": threshold, "child": tree.child, "cover": cover, "gain": tree.gain}


def tree_arrays(tree: dict) -> dict:
    """A tree's lists as arrays, with the class-1 share of each node as its value."""
    cover = np.array(tree["cover"], float)
    total = cover.sum(axis=1)
    value = np.divide(cover[:, 1], total, out=np.zeros(len(total)), where=total > 0)
    threshold = np.array([np.inf if t is None else t for t in tree["threshold"]])
    return {"feature": np.array(tree["feature"]), "threshold": threshold, "child": np.array(tree["child"]), "value": value, "cover": total}


def class_one_share(trees: list[dict], x: np.ndarray) -> np.ndarray:
    """Mean over trees (as arrays) of the class-1 share in each row's leaf."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for tree in trees:
        node, before = np.zeros(len(x), np.int64), None
        while before is None or (node != before).any():
            before = node
            node = tree["child"][node] + (x[rows, tree["feature"][node]] > tree["threshold"][node])
        total += tree["value"][node]
    return total / max(1, len(trees))


class ForestModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest; adds ``probability``, the shares of both classes. Saves and loads within pipelines."""

    features = Param(Params._dummy(), "features", "feature columns")
    trees = Param(Params._dummy(), "trees", "nodes of each tree")

    def __init__(self, features: list[str] | None = None, trees: list[dict] | None = None):
        super().__init__()
        if trees is not None:
            self._set(features=features, trees=trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what splits gain, every tree counting alike."""
        names = self.getOrDefault(self.features)
        total = np.zeros(len(names))
        for tree in self.getOrDefault(self.trees):
            gains = np.bincount(tree["feature"], tree["gain"], len(names))
            total += gains / (gains.sum() or 1)
        return DenseVector(total / (total.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [tree_arrays(t) for t in self.getOrDefault(self.trees)]

        @F.pandas_udf("double")
        def share(x: pd.DataFrame) -> pd.Series:
            return pd.Series(class_one_share(trees, x.to_numpy("float64")))

        one = share(F.struct(*[F.col(f).cast("double").alias(f) for f in self.getOrDefault(self.features)]))
        return dataset.withColumn("probability", one).withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))
