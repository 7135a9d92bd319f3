"""Exact Shapley values of tree ensembles, weighting branches by training cover.

The value of a feature set S for one tree is the tree's expected output when the
features in S follow the row and every other split is averaged over its two
branches in proportion to the training cover (weighted row count) of each.
Shapley values of that game are what path-dependent tree explainers compute.

A leaf's part in this is a product over the features on its path: 1 or 0 for a
feature that follows the row, and the share of training cover that goes the leaf's
way for one that doesn't. The Shapley weights of such a product are the integral of
a polynomial, which Gauss-Legendre quadrature gives exactly with half as many points
as the path has features. So the work grows with the leaves and the square of their
depth, not with the number of feature sets, and it is vectorised over rows.

The trees come from the model's saved node table (Spark ML persistence), which
holds every node's split, children and weighted class counts. They are
model-sized and ship to the tasks with the function; the rows to explain are
spread over tasks by ``mapInPandas``.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.forest import tree_arrays

# Ship this module's code with the task function so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_CHUNK = 1024


def _ensemble_stage(spark: SparkSession, model_path: str) -> tuple[str, str]:
    """Kind and folder pattern of the tree ensemble in a saved pipeline, on any file system Spark reads."""
    for row in spark.read.text(f"{model_path}/stages/*/metadata").collect():
        stage = json.loads(row.value)
        kind = stage["class"].rsplit(".", 1)[-1].replace("ClassificationModel", "Classifier")
        if kind in ("RandomForestClassifier", "GBTClassifier"):
            return kind, f"{model_path}/stages/*_{stage['uid']}"
    raise ValueError(f"no tree ensemble stage under {model_path}")


def forest_ensemble(saved: list[dict]) -> dict:
    """Trees of a ``ForestModel`` in the form of ``read_tree_ensemble``."""
    trees = []
    for tree in map(tree_arrays, saved):
        leaf = tree["child"] == np.arange(len(tree["child"]))
        left, right = np.where(leaf, -1, tree["child"]), np.where(leaf, -1, tree["child"] + 1)
        trees.append({**tree, "left": left, "right": right, "value": tree["value"] / len(saved)})
    return {"kind": "ForestModel", "trees": trees, "scale": 1.0, "units": "probability"}


def read_tree_ensemble(spark: SparkSession, model_path: str) -> dict:
    """Trees of a saved forest or boosted-tree pipeline as flat arrays per tree.

    Leaf values are the class-1 share (forest, averaged over trees) or the
    regression output times the tree weight (boosting, whose margin is half the
    log-odds). Covers are weighted training counts.
    """
    for row in spark.read.text(f"{model_path}/stages/*/metadata").collect():
        stage = json.loads(row.value)
        if stage["class"].endswith(".ForestModel"):
            return forest_ensemble(stage["paramMap"]["trees"])
    kind, stage = _ensemble_stage(spark, model_path)
    nodes = spark.read.parquet(f"{stage}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
    ).collect()
    # Saved as (tree id, tree metadata, tree weight) tuples.
    weights = {r[0]: r[-1] for r in spark.read.parquet(f"{stage}/treesMetadata").collect()}
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    n_trees = len(by_tree)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        size = max(r["id"] for r in rows) + 1
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        value = np.zeros(size)
        cover = np.zeros(size)
        for r in rows:
            i = r["id"]
            stats = list(r["stats"])
            left[i], right[i] = r["left"], r["right"]
            if r["left"] >= 0:
                feature[i] = r["feature"]
                threshold[i] = r["threshold"][0]
            if kind == "RandomForestClassifier":
                total = sum(stats)
                cover[i] = total
                value[i] = (stats[1] / total if total > 0 else 0.0) / n_trees
            else:
                cover[i] = stats[0]
                value[i] = r["prediction"] * weights.get(tid, 1.0)
        trees.append({"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value, "cover": cover})
    # Boosting margins are half the log-odds; report both ensembles in the units of their output.
    scale = 2.0 if kind == "GBTClassifier" else 1.0
    units = "log_odds" if kind == "GBTClassifier" else "probability"
    return {"kind": kind, "trees": trees, "scale": scale, "units": units}


def leaf_paths(tree: dict) -> list[tuple]:
    """(value, features, low, high, share) of every leaf.

    A row goes the leaf's way at all splits on a feature if low < x <= high; ``share`` of the
    training cover did. The last four are arrays over the distinct features on the path.
    """
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        left, right = int(tree["left"][node]), int(tree["right"][node])
        if left < 0:
            low, high, share = np.array(list(path.values())).reshape(-1, 3).T
            found.append((tree["value"][node], np.array(list(path), dtype=int), low, high, share))
            continue
        feature, threshold, cover = int(tree["feature"][node]), tree["threshold"][node], tree["cover"]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        part = cover[left] / cover[node] if cover[node] > 0 else 0.5
        open_nodes.append((left, {**path, feature: (low, min(high, threshold), share * part)}))
        open_nodes.append((right, {**path, feature: (max(low, threshold), high, share * (1 - part))}))
    return found


def leaf_attributions(x: np.ndarray, low: np.ndarray, high: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Shapley values [feature, row] of a leaf of value 1, for rows of the path's features."""
    follows = ((x > low) & (x <= high)).T.astype(float)
    points, weights = np.polynomial.legendre.leggauss(len(low) // 2 + 1)
    t = ((points + 1) / 2)[None, :, None]
    factors = share[:, None, None] * (1 - t) + follows[:, None, :] * t
    one = np.ones_like(factors[:1])
    before = np.cumprod(np.concatenate([one, factors[:-1]]), axis=0)
    after = np.cumprod(np.concatenate([one, factors[:0:-1]]), axis=0)[::-1]
    return (follows - share[:, None]) * np.einsum("q,fqr->fr", weights / 2, before * after)


def explain_rows(ensemble: dict, x: np.ndarray) -> tuple[np.ndarray, float]:
    """(phi[row, feature], base value) for the ensemble's output on rows ``x``."""
    phi, base = np.zeros(x.shape), 0.0
    for tree in ensemble["trees"]:
        for value, features, low, high, share in leaf_paths(tree):
            base += float(value * share.prod())
            for start in range(0, len(x) if len(features) else 0, ROW_CHUNK):
                rows = slice(start, start + ROW_CHUNK)
                phi[rows, features] += value * leaf_attributions(x[rows][:, features], low, high, share).T
    return phi * ensemble["scale"], base * ensemble["scale"]


def tree_shap(df: DataFrame, features: list[str], keys: list[str], ensemble: dict) -> DataFrame:
    """Long table (keys..., feature, shap, base_value, units) for every row of ``df``."""
    names = list(features)
    units = ensemble["units"]
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, feature string, shap double, base_value double, units string"

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype="float64")
            phi, base = explain_rows(ensemble, x)
            out = pd.DataFrame(
                {
                    **{k: np.repeat(pdf[k].to_numpy(), len(names)) for k in keys},
                    "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                    "shap": phi.reshape(-1),
                    "base_value": base,
                    "units": units,
                }
            )
            yield out

    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in names]).mapInPandas(explain, schema)
