"""Exact tree attributions: additivity against the model output, and a brute-force check."""

import itertools

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortlens.operators.kernel_shap import coalition_values, draw_coalitions, shapley_values
from cohortlens.operators.models import kernel_svm_numpy
from cohortlens.operators.trees import explain_rows, read_tree_ensemble
from cohortlens.plans import training as TR
from cohortlens.plans.views import INTAKE_FEATURES


def made_up_tree(rng, features, depth):
    """A full tree of random splits, leaf values and covers."""
    inner, size = 2**depth - 1, 2 ** (depth + 1) - 1
    at = np.arange(size)
    cover = np.zeros(size)
    cover[inner:] = rng.integers(1, 9, size - inner)
    for i in reversed(range(inner)):
        cover[i] = cover[2 * i + 1] + cover[2 * i + 2]
    return {
        "feature": np.where(at < inner, rng.integers(0, features, size), -1), "threshold": rng.normal(size=size), "cover": cover,
        "left": np.where(at < inner, 2 * at + 1, -1), "right": np.where(at < inner, 2 * at + 2, -1), "value": rng.normal(size=size),
    }


def expected_output(tree, row, known, node=0):
    """Output of a tree if only the ``known`` features follow the row."""
    left, right = tree["left"][node], tree["right"][node]
    if left < 0:
        return tree["value"][node]
    f = tree["feature"][node]
    if f in known:
        return expected_output(tree, row, known, left if row[f] <= tree["threshold"][node] else right)
    return sum(tree["cover"][c] * expected_output(tree, row, known, c) for c in (left, right)) / tree["cover"][node]


@pytest.mark.parametrize("depth", [0, 1, 3, 5])
def test_tree_attributions_match_definition(depth):
    rng = np.random.default_rng(depth)
    trees = [made_up_tree(rng, 4, depth) for _ in range(3)]
    x = rng.normal(size=(5, 4))
    phi, base = explain_rows({"trees": trees, "scale": 1.0}, x)
    assert np.isclose(base, sum(expected_output(t, x[0], set()) for t in trees))
    for r, row in enumerate(x):
        brute = np.zeros(4)
        for order in itertools.permutations(range(4)):
            for i, f in enumerate(order):
                brute[f] += sum(expected_output(t, row, set(order[: i + 1])) - expected_output(t, row, set(order[:i])) for t in trees)
        assert np.allclose(phi[r], brute / 24)


def test_trees_over_many_features_are_explained():
    rng = np.random.default_rng(9)
    trees = [made_up_tree(rng, 21, 9) for _ in range(5)]
    x = rng.normal(size=(40, 21))
    phi, base = explain_rows({"trees": trees, "scale": 1.0}, x)
    assert np.allclose(phi.sum(axis=1) + base, [sum(expected_output(t, row, set(range(21))) for t in trees) for row in x])


@pytest.mark.parametrize("family,params", [
    ("rf", {"n_estimators": 20, "max_depth": 6}),
    ("xgb", {"n_estimators": 20, "max_depth": 3, "learning_rate": 0.1}),
])
def test_attributions_add_up_to_model_output(spark, sf_small, tmp_path, family, params):
    prep = TR.prepare(spark, sf_small)
    model = TR.fit(prep, family, params)
    path = str(tmp_path / family)
    model.write().overwrite().save(path)
    ensemble = read_tree_ensemble(spark, path)
    scored = PipelineModel.load(path).transform(prep.test).select(*INTAKE_FEATURES, vector_to_array("probability")[1].alias("p"))
    rows = scored.limit(60).collect()
    x = np.array([[r[f] for f in INTAKE_FEATURES] for r in rows], dtype=float)
    phi, base = explain_rows(ensemble, x)
    p = np.array([r.p for r in rows])
    target = p if family == "rf" else np.log(p / (1 - p))
    assert np.allclose(phi.sum(axis=1) + base, target, atol=1e-9)
    prep.release()


def made_up_svm(rng, features):
    """A random-feature SVM that was fitted to nothing."""
    return {"w": rng.normal(size=(7, features)) / 3, "phase": rng.uniform(0, 6.28, 7), "coef": rng.normal(size=7), "intercept": 0.2, "a": -1.5, "b": 0.1}


def kernel_values(svm, x, background, most):
    member, weight = draw_coalitions(x.shape[1], most)
    empty, full = coalition_values(svm, x, background, np.array([np.zeros(x.shape[1]), np.ones(x.shape[1])]))
    return shapley_values(coalition_values(svm, x, background, member), member, weight, empty, full), empty, full


def test_kernel_shapley_adds_up_and_matches_brute_force():
    rng = np.random.default_rng(1)
    svm, background, x = made_up_svm(rng, 3), rng.normal(size=(5, 3)), rng.normal(size=(4, 3))
    phi, empty, full = kernel_values(svm, x, background, 100)
    assert np.allclose(full, kernel_svm_numpy(svm, x)) and np.allclose(empty, kernel_svm_numpy(svm, background).mean())
    assert np.allclose(phi.sum(axis=1) + empty, full)

    def value(row, known):
        return kernel_svm_numpy(svm, np.where([f in known for f in range(3)], row, background)).mean()

    for r, row in enumerate(x):
        brute = np.zeros(3)
        for order in itertools.permutations(range(3)):
            for i, f in enumerate(order):
                brute[f] += value(row, order[: i + 1]) - value(row, order[:i])
        assert np.allclose(phi[r], brute / 6)


def test_sampled_coalitions_come_close_to_all():
    rng = np.random.default_rng(2)
    svm, background, x = made_up_svm(rng, 10), rng.normal(size=(20, 10)), rng.normal(size=(6, 10))
    exact, _, _ = kernel_values(svm, x, background, 2**10)
    sampled, empty, full = kernel_values(svm, x, background, 500)
    assert np.allclose(sampled.sum(axis=1) + empty, full)
    assert np.abs(sampled - exact).max() < 0.1 * np.abs(exact).max()
