"""Score-table jobs against reference SQL, hand-worked examples and properties."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import calibration as C
from cohortlens.operators import metrics as M
from cohortlens.plans import scores as SC

JOBS = {
    "confusion_matrix": SC.confusion_matrix,
    "classification_metrics": SC.classification_metrics,
    "classification_report": SC.classification_report,
    "log_loss": SC.log_loss,
    "brier_score": SC.brier_score,
    "roc_auc": SC.roc_auc,
    "roc_curve": SC.roc_curve,
    "pr_curve": SC.pr_curve,
    "pr_auc": SC.pr_auc,
    "reliability_bins": SC.reliability_bins,
    "calibration_error": SC.calibration_error,
    "probability_histogram": SC.probability_histogram,
    "lowess_calibration": SC.lowess_calibration,
    "moving_average_calibration": SC.moving_average_calibration,
    "model_scorecard": SC.model_scorecard,
}


WORKED = [(0, 0.0), (0, 0.1), (0, 0.22), (1, 0.22), (0, 0.42), (1, 0.5), (0, 0.62), (1, 0.81), (1, 0.92), (1, 1.0)]


@pytest.fixture()
def worked(spark):
    return spark.createDataFrame([("m", y, p) for y, p in WORKED], "model string, label int, prob double")


def test_worked_example(worked):
    cm = M.confusion_matrix(worked, ["model"]).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (4, 1, 2, 3)
    met = M.classification_metrics(M.confusion_matrix(worked, ["model"]), ["model"]).first()
    assert math.isclose(met.accuracy, 0.7) and math.isclose(met.precision, 0.75) and math.isclose(met.recall, 0.6)
    assert math.isclose(M.roc_auc(worked, ["model"]).first().auc, 0.86)
    assert math.isclose(M.log_loss(worked, ["model"]).first().log_loss, 0.436751, rel_tol=1e-5)
    assert math.isclose(M.brier_score(worked, ["model"]).first().brier, 0.15201, rel_tol=1e-9)
    assert math.isclose(C.calibration_error(worked, ["model"]).first().ece, 0.247, rel_tol=1e-9)


def test_ece_zero_rows(spark):
    df = spark.createDataFrame([("m", 1, 0.0), ("m", 1, 1.0)], "model string, label int, prob double")
    r = C.calibration_error(df, ["model"]).first()
    assert math.isclose(r.ece, 0.0, abs_tol=1e-15) and math.isclose(r.ece_include_zero, 0.5)


def test_auc_invariant_under_monotone_transform(worked):
    a = M.roc_auc(worked, ["model"]).first().auc
    b = M.roc_auc(worked.withColumn("prob", F.pow("prob", 3) * 7 - 2), ["model"]).first().auc
    assert math.isclose(a, b)


def test_approx_auc_within_bound(spark, sf_small):
    exact = {(r.run_id, r.family): r.auc for r in SC.roc_auc(spark, sf_small).collect()}
    approx = SC.approx_roc_auc(spark, sf_small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.run_id, r.family)]
        assert (e is None and r.auc is None) or abs(r.auc - e) <= 0.001


def test_approx_auc_falls_back_to_exact(spark):
    # Distinct scores packed into one grid cell: the tie bound is too loose, so the exact path runs.
    rows = [("m", i % 2, 0.5 + i * 1e-9) for i in range(40)]
    df = spark.createDataFrame(rows, "model string, label int, prob double")
    approx = M.approx_roc_auc(df, ["model"], buckets=16).first().auc
    assert math.isclose(approx, M.roc_auc(df, ["model"]).first().auc)


def test_platt_matches_newton(spark, sf_small):
    import numpy as np

    got = {r.run_id: (r.a, r.b) for r in SC.platt_calibration(spark, sf_small).collect()}
    rows = SC._scores(spark, sf_small).where("family = 'svm'").select("run_id", "label", "prob").collect()
    for run in got:
        f = np.array([r.prob for r in rows if r.run_id == run])
        y = np.array([r.label for r in rows if r.run_id == run])
        npos, nneg = y.sum(), len(y) - y.sum()
        t = np.where(y == 1, (npos + 1) / (npos + 2), 1 / (nneg + 2))
        a, b = 0.0, math.log((nneg + 1) / (npos + 1))
        for _ in range(200):
            z = a * f + b
            q = 1 / (1 + np.exp(z))
            g = np.array([np.sum((t - q) * f), np.sum(t - q)])
            h = q * (1 - q)
            H = np.array([[np.sum(h * f * f), np.sum(h * f)], [np.sum(h * f), np.sum(h)]])
            step = np.linalg.solve(H, g)
            a, b = a - step[0], b - step[1]
        assert math.isclose(got[run][0], a, rel_tol=1e-5, abs_tol=1e-7)
        assert math.isclose(got[run][1], b, rel_tol=1e-5, abs_tol=1e-7)
