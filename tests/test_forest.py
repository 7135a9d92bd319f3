"""Forests: splits against a plain search, and the same trees however rows are spread; boosting without copies."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import models as MD
from cohortlens.operators.forest import BINS, best_splits, grow
from cohortlens.plans import training as TR


def gini(side, weights):
    side = side * weights
    return side.sum() - (side**2).sum() / side.sum() if side.sum() else 0.0


def test_best_splits_match_plain_search():
    rng = np.random.default_rng(3)
    counts, weights = np.zeros((2, 4, BINS, 2), np.int64), np.array([0.6, 2.5])
    counts[:, :, :5] = rng.integers(0, 9, (1, 4, 5, 2))
    counts[1] = counts[1][:, rng.permutation(BINS)]  # the same rows by another feature
    subset = np.array([[0, 3], [1, 2], [0, 1], [2, 3]])
    for node, found in enumerate(best_splits(counts, subset, weights)):
        gains = {}
        for i, feature in enumerate(subset[node]):
            for cut in range(BINS - 1):
                a, b = counts[i, node, : cut + 1].sum(axis=0), counts[i, node, cut + 1 :].sum(axis=0)
                gains[feature, cut] = gini(a + b, weights) - gini(a, weights) - gini(b, weights), *a, *b
        best = gains[int(found[0]), int(found[1])]
        assert np.isclose(best[0], max(g[0] for g in gains.values())) and np.allclose(found[2:], best)


def labelled_rows(spark, n):
    """Rows made up for the tests: the label follows from a sum of two of three features."""
    made = spark.range(n).select("id", *[(F.pmod(F.hash("id", F.lit(i)), F.lit(1000)) / 10).alias(f"f{i}") for i in range(3)])
    return made.withColumn("label", (F.col("f0") + F.col("f1") > 100).cast("double"))


def test_forest_does_not_depend_on_partitions(spark):
    rows, features = labelled_rows(spark, 3000), ["f0", "f1", "f2"]
    one, five = (grow(rows.repartition(n), features, [1.0, 1.0], 5, 4, 7) for n in (1, 5))
    assert one == five and all(len(tree["child"]) > 7 for tree in one)
    assert max(abs(sum(tree["cover"][0]) - 3000) for tree in one) < 300


def test_boosting_takes_weights_for_copies(spark):
    once = labelled_rows(spark, 400).withColumnRenamed("id", "record_id")
    copies = once.withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("label").cast("int") * 3)))
    merged = TR.without_copies(copies)
    assert merged.count() == 400 and merged.agg(F.sum("weight")).first()[0] == copies.count()
    params = {"n_estimators": 5, "max_depth": 3, "learning_rate": 0.1}
    a, b = (
        {r.record_id: r.prob for r in MD.predict_proba(MD.fit_model("xgb", rows, ["f0", "f1", "f2"], params), once).collect()}
        for rows in (copies, merged)
    )
    assert all(np.isclose(a[k], b[k]) for k in a)
