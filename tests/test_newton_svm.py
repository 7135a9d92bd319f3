"""Kernel support vector machines: the solver against first-order conditions, left-out folds, and a saved fit."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators.newton_svm import FourierMap, fit_machines, fold_factors, held_out_margins
from cohortlens.plans import training

FEATURES = ["a", "b"]


def made_up_rows(spark, n=400):
    """Two rings around the origin, which no straight line parts."""
    rng = np.random.default_rng(3)
    label = (np.arange(n) % 4 == 0).astype(float)
    angle, radius = rng.uniform(0, 2 * np.pi, n), 1 + 2 * label + rng.normal(0, 0.4, n)
    frame = pd.DataFrame({"a": radius * np.cos(angle), "b": radius * np.sin(angle), "label": label, "weight": np.where(label == 1, 2.0, 2 / 3), "fold": np.arange(n) % 3})
    return frame, spark.createDataFrame(frame).repartition(5)


@pytest.mark.parametrize("c", [0.1, 100.0])
def test_gradient_vanishes_for_every_machine(spark, c):
    frame, rows = made_up_rows(spark)
    rng = np.random.default_rng(0)
    fourier = FourierMap(rng.normal(size=(20, 2)), rng.uniform(0, 6.28, 20))
    factors = fold_factors(rows, 3)
    fitted = fit_machines(rows, FEATURES, fourier, c, factors)
    assert fitted.shape == (4, 21)
    z, y = fourier(frame[FEATURES].to_numpy()), 2 * frame["label"].to_numpy() - 1
    for theta, factor in zip(fitted, factors):
        weight = frame["weight"].to_numpy() * factor[frame["fold"], frame["label"].astype(int)]
        pull = c * 2 * (weight * y * np.maximum(0, 1 - y * (z @ theta))) @ z
        assert np.allclose(theta, pull, atol=1e-3 * np.abs(theta).max())
    for k in range(3):
        kept = frame[frame["fold"] != k]
        weight = kept["weight"] * factors[k + 1][kept["fold"], kept["label"].astype(int)]
        assert np.allclose(weight.groupby(kept["label"]).sum(), len(kept) / 2) and not factors[k + 1, k].any()
    held = held_out_margins(rows, FEATURES, fourier, fitted[1:]).toPandas()
    own = np.einsum("ij,ij->i", z, fitted[1:][frame["fold"]])
    assert np.allclose(np.sort(held["margin"]), np.sort(own))


def test_no_rows_and_one_class(spark):
    frame, rows = made_up_rows(spark, 40)
    fourier = FourierMap(np.ones((4, 2)), np.zeros(4))
    assert not fit_machines(rows.limit(0), FEATURES, fourier, 1.0, np.ones((1, 3, 2))).any()
    alone = rows.where("label = 0")
    assert np.isfinite(fit_machines(alone, FEATURES, fourier, 1.0, fold_factors(alone, 3))).all()


def test_scores_separate_the_classes(spark, sf_small):
    scored = training.fit_kernel_svm(spark, sf_small).toPandas()
    ranks, positive = scored["prob"].rank(), scored["diagnosed_pa"] == 1
    auc = (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()
    assert auc >= 0.8 and scored["prob"].between(0, 1).all() and scored["record_id"].is_unique
