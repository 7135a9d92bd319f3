"""Training jobs: objective optimality, repeatable scores, saved models, grid order."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cohortlens.operators import models as MD
from cohortlens.plans import training as TR
from cohortlens.plans.views import INTAKE_FEATURES


def test_param_grid_order_and_unknown_family():
    rf = MD.param_grid("rf")
    assert len(rf) == 16 and rf[0] == {"max_depth": 5, "n_estimators": 50} and rf[1] == {"max_depth": 5, "n_estimators": 100}
    assert len(MD.param_grid("xgb")) == 64 and len(MD.param_grid("svm")) == 16 and len(MD.param_grid("logistic")) == 4
    assert MD.params_json({"n_estimators": 50, "max_depth": None}) == '{"max_depth": null, "n_estimators": 50}'
    with pytest.raises(ValueError):
        MD.param_grid("lgbm")


def _objective(w, b, x, y, s, c):
    z = x @ w + b
    loss = np.where(y == 1, np.logaddexp(0, -z), np.logaddexp(0, z))
    return 0.5 * w @ w + c * np.sum(s * loss)


def test_logistic_fit_minimises_weighted_objective(spark, sf_small):
    prep = TR.prepare(spark, sf_small)
    rows = TR.weighted(prep.train, "logistic").select(*INTAKE_FEATURES, "label", "weight").collect()
    x = np.array([[r[f] for f in INTAKE_FEATURES] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows])
    s = np.array([r["weight"] for r in rows])
    coef = {r.term: r.coefficient for r in TR.fit_logistic(spark, sf_small).collect()}
    w = np.array([coef[f] for f in INTAKE_FEATURES])
    b = coef["(intercept)"]
    # Independent Newton solve of the same objective, started from the Spark solution.
    theta = np.append(w, b)
    xa = np.hstack([x, np.ones((len(x), 1))])
    reg = np.diag(np.append(np.ones(len(w)), 0.0))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(xa @ theta)))
        g = reg @ theta + xa.T @ (s * (p - y))
        h = reg + xa.T @ (xa * (s * p * (1 - p))[:, None])
        theta = theta - np.linalg.solve(h, g)
    best = _objective(theta[:-1], theta[-1], x, y, s, 1.0)
    got = _objective(w, b, x, y, s, 1.0)
    assert got <= best * (1 + 1e-6)


def test_forest_scores_repeatable_and_reload(spark, sf_small):
    a = {r.record_id: r.prob for r in TR.fit_random_forest(spark, sf_small).collect()}
    b = {r.record_id: r.prob for r in TR.fit_random_forest(spark, sf_small).collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())
    scored = TR.fit_random_forest(spark, sf_small).toPandas()
    pos = scored[scored.diagnosed_pa == 1].prob.to_numpy()
    neg = scored[scored.diagnosed_pa == 0].prob.to_numpy()
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert pairs / (len(pos) * len(neg)) >= 0.8


def test_predict_scores_loads_saved_model(spark, sf_small, tmp_path):
    model_dir = str(tmp_path / "logistic")
    first = TR.predict_scores(spark, sf_small, model_dir).collect()
    assert PipelineModel.load(model_dir) is not None
    again = TR.predict_scores(spark, sf_small, model_dir).collect()
    assert {r.record_id: r.prob for r in first} == {r.record_id: r.prob for r in again}
    assert all((r.pred == 1) == (r.prob > 0.5) for r in first)
    assert len(first) == spark.read.parquet(f"{sf_small}/intake_records.parquet").count()


def test_train_one_family_laws(spark, sf_small):
    grid = {"C": [0.1, 1]}
    cv = TR.train_one_family(spark, sf_small, "logistic", grid).orderBy("param_set_index").collect()
    assert [r.param_set_index for r in cv] == [0, 1]
    assert [r.params for r in cv] == ['{"C": 0.1}', '{"C": 1}']
    assert all(math.isclose(r.mean_loss, -r.mean_test_score) for r in cv)
    best = min(cv, key=lambda r: (r.mean_loss, r.param_set_index))
    assert best.rank_test_score == 1
    with pytest.raises(ValueError):
        TR.train_one_family(spark, sf_small, "lgbm")
