"""Classifier families, parameter grids, fitting, scoring and grid search.

Each fit is a series of distributed jobs over the training rows.
The four families:

* ``logistic``  L2 logistic regression on unscaled features with balanced class
  weights; C maps to regParam = 1 / (C * sum of weights).
* ``rf``        random forest of Gini trees, square-root feature sampling,
  bootstrap rows, balanced class weights (unlimited depth becomes 30), grown by ``operators.forest``.
* ``xgb``       gradient-boosted trees with logistic loss, unweighted (Spark's
  first-order boosting in place of a second-order one).
* ``svm``       RBF kernel approximated by random Fourier features (Rahimi and
  Recht) of the standardised features, a class-weighted linear SVM on them with
  squared hinge loss, and a Platt sigmoid fitted on out-of-fold margins. The whole
  scorer is one SQL expression stage.

Every fitted model is a ``PipelineModel`` and saves / loads with Spark ML
persistence. Grid searches submit fits from a small thread pool: each fit is a
series of small Spark jobs, so running several at once keeps the cluster busy.
"""

from __future__ import annotations

import itertools
import json
import math
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_hash
from cohortlens.functions.numeric import log_loss_term
from cohortlens.operators.calibration import platt_scaling
from cohortlens.operators.forest import ForestModel, grow
from cohortlens.operators.newton_svm import FourierMap, fit_machines, fold_factors, held_out_margins
from cohortlens.operators.prepare import moments_map
from cohortlens.operators.sampling import balanced_weights

# Hyperparameter grids of the four families, as searched by the benchmark.
FAMILY_GRIDS: dict[str, dict[str, list]] = {
    "logistic": {"C": [0.1, 1, 10, 100]},
    "rf": {"n_estimators": [50, 100, 200, 400], "max_depth": [5, 10, 20, None]},
    "xgb": {"n_estimators": [50, 100, 200, 400], "max_depth": [3, 5, 7, 9], "learning_rate": [0.03, 0.1, 0.2, 0.3]},
    "svm": {"C": [0.1, 1, 10, 100], "gamma": ["scale", 0.01, 0.1, 1.0]},
}

# One configuration per family, for comparing families without a search.
STATED_PARAMS: dict[str, dict] = {
    "logistic": {"C": 1},
    "rf": {"n_estimators": 100, "max_depth": 10},
    "xgb": {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1},
    "svm": {"C": 1, "gamma": "scale"},
}

FAMILY_NAMES = {"logistic": "LOGISTIC", "rf": "RF", "xgb": "XGB", "svm": "SVM"}
MAX_DEPTH = 30
RFF_COMPONENTS = 100
PLATT_FOLDS = 3
SEED = 42


def param_grid(family: str, grid: dict[str, list] | None = None) -> list[dict]:
    """Configurations in grid order: parameter names sorted, the last varying fastest."""
    if grid is None:
        if family not in FAMILY_GRIDS:
            raise ValueError(f"unknown model family {family!r}; expected one of {sorted(FAMILY_GRIDS)}")
        grid = FAMILY_GRIDS[family]
    names = sorted(grid)
    return [dict(zip(names, combo)) for combo in itertools.product(*(grid[n] for n in names))]


def params_json(params: dict) -> str:
    """JSON text of a configuration with sorted keys."""
    return json.dumps(params, sort_keys=True)


# ------------------------------------------------------------------------ estimators


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def _reg_param(c: float, weight_sum: float) -> float:
    return 1.0 / (float(c) * weight_sum)


def rff_weights(n_features: int, gamma: float, components: int = RFF_COMPONENTS, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Random Fourier weights w ~ N(0, 2 gamma) and phases b ~ U(0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, n_features))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return w, b


def scaled_rff_weights(train: DataFrame, features: list[str], gamma, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Fourier weights and phases for standardised features, restated for features as they are.

    gamma = 'scale' is one over the number of features. Constant features are only centred.
    """
    moments = moments_map(train, features)
    mean = np.array([moments[f][0] or 0.0 for f in features])
    sd = np.array([moments[f][1] or 1.0 for f in features])
    w, phase = rff_weights(len(features), 1.0 / len(features) if gamma == "scale" else float(gamma), seed=seed)
    return w / sd, phase - (w / sd) @ mean


def _margin_sql(features: list[str], svm: dict) -> str:
    """The margin of fitted parameters as a SQL expression over the features."""
    scale = math.sqrt(2.0 / len(svm["phase"]))
    terms = []
    for weights, phase, coef in zip(svm["w"], svm["phase"], svm["coef"]):
        dot = " + ".join(f"({float(w)!r}) * `{f}`" for w, f in zip(weights, features))
        terms.append(f"({float(coef) * scale!r}) * cos({dot} + ({float(phase)!r}))")
    return f"({' + '.join(terms)} + ({svm['intercept']!r}))"


def kernel_svm_parameters(
    train: DataFrame,
    features: list[str],
    params: dict,
    platt_folds: int = PLATT_FOLDS,
    seed: int = SEED,
    key_cols: list[str] | None = None,
) -> dict:
    """Fit a class-weighted RBF SVM on random Fourier features of the standardised
    features, with a Platt sigmoid on the margins of ``platt_folds`` (two or more)
    held-out folds. Returns the model-sized parameters: Fourier weights and phases,
    linear coefficients and intercept, sigmoid a, b. ``train`` has the features, label
    and weight, and the ``key_cols`` that name a record; copies of a record share a fold."""
    w, phase = scaled_rff_weights(train, features, params.get("gamma", "scale"), seed)
    fourier = FourierMap(w, phase)
    fold = F.pmod(seeded_hash(f"{seed}:platt", *(key_cols or features)), F.lit(platt_folds)).cast("int")
    rows = train.select(*[F.col(f).cast("double").alias(f) for f in features], "label", "weight", fold.alias("fold")).persist()
    fitted = fit_machines(rows, features, fourier, float(params.get("C", 1.0)), fold_factors(rows, platt_folds))
    margins = held_out_margins(rows, features, fourier, fitted[1:])
    platt = platt_scaling(margins.withColumn("_g", F.lit(0)), ["_g"], score="margin", label="label").first()
    rows.unpersist()
    a, b = (platt["a"], platt["b"]) if platt is not None else (-1.0, 0.0)
    return {"w": w, "phase": phase, "coef": fitted[0, :-1], "intercept": float(fitted[0, -1]), "a": a, "b": b}


def kernel_svm_model(svm: dict, features: list[str]) -> PipelineModel:
    """The scorer of fitted SVM parameters as one persistable SQL stage adding ``prob``."""
    a, b, margin = svm["a"], svm["b"], _margin_sql(features, svm)
    scorer = SQLTransformer(
        statement=f"SELECT *, 1.0D / (1.0D + exp(({a!r}) * {margin} + ({b!r}))) AS prob FROM __THIS__"
    )
    return PipelineModel(stages=[scorer])


def kernel_svm_numpy(svm: dict, x: np.ndarray) -> np.ndarray:
    """The same probability as the SQL scorer, for rows of a numpy matrix."""
    d = svm["w"].shape[0]
    z = math.sqrt(2.0 / d) * np.cos(x @ svm["w"].T + svm["phase"])
    margin = z @ svm["coef"] + svm["intercept"]
    return 1.0 / (1.0 + np.exp(svm["a"] * margin + svm["b"]))


def fit_kernel_svm(
    train: DataFrame,
    features: list[str],
    params: dict,
    platt_folds: int = PLATT_FOLDS,
    seed: int = SEED,
    key_cols: list[str] | None = None,
) -> PipelineModel:
    """Class-weighted RBF SVM with Platt probabilities, as a one-stage pipeline.
    The fitted parameters stay available as ``model.svm_parameters`` for explainers."""
    svm = kernel_svm_parameters(train, features, params, platt_folds, seed, key_cols)
    model = kernel_svm_model(svm, features)
    model.svm_parameters = svm
    return model


def fit_forest(train: DataFrame, features: list[str], params: dict, seed: int = SEED) -> PipelineModel:
    """Random forest as a one-stage pipeline; 'weight' is the same for all rows of a class."""
    weights = {int(r.label): r.weight for r in train.groupBy("label").agg(F.max("weight").alias("weight")).collect()}
    trees = grow(train, features, [weights.get(c, 1.0) for c in (0, 1)], int(params["n_estimators"]), int(params.get("max_depth") or MAX_DEPTH), seed)
    return PipelineModel(stages=[ForestModel(features, trees)])


def fit_model(
    family: str,
    train: DataFrame,
    features: list[str],
    params: dict,
    seed: int = SEED,
    key_cols: list[str] | None = None,
    platt_folds: int = PLATT_FOLDS,
) -> PipelineModel:
    """Fit one configuration on ``train`` (features, 'label', and 'weight' where used)."""
    if family == "svm":
        return fit_kernel_svm(train, features, params, platt_folds, seed, key_cols)
    if family == "rf":
        return fit_forest(train, features, params, seed)
    if family == "logistic":
        weight_sum = train.agg(F.sum("weight")).first()[0]
        est = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight",
            regParam=_reg_param(params["C"], weight_sum), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10,
        )
    elif family == "xgb":
        est = GBTClassifier(
            featuresCol="features", labelCol="label", maxIter=int(params["n_estimators"]),
            maxDepth=int(params["max_depth"]), stepSize=float(params["learning_rate"]), lossType="logistic", seed=seed,
            **({"weightCol": "weight"} if "weight" in train.columns else {}),
        )
    else:
        raise ValueError(f"unknown model family {family!r}")
    return Pipeline(stages=[_assembler(features), est]).fit(train)


def predict_proba(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prob`` (class-1 probability) and ``pred`` (prob > 0.5)."""
    out = model.transform(df)
    if "probability" in out.columns:
        out = out.withColumn("prob", vector_to_array("probability")[1])
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction") if c in out.columns and c not in df.columns]
    return out.drop(*drop).withColumn("pred", F.when(F.col("prob") > 0.5, 1).otherwise(0))


def neg_log_loss(scored: DataFrame) -> float:
    """Negative mean cross-entropy of scored rows (probabilities clipped by epsilon)."""
    return -scored.agg(F.avg(log_loss_term(F.col("label"), F.col("prob")))).first()[0]


# ----------------------------------------------------------------------- grid search


def grid_search(
    folds: DataFrame,
    family: str,
    features: list[str],
    grid: dict[str, list] | None = None,
    n_folds: int = 5,
    parallelism: int = 4,
    seed: int = SEED,
    key_cols: list[str] | None = None,
    partitions: int | None = None,
) -> list[dict]:
    """Fit every configuration on every fold; log train and held-out negative log-loss and times.

    ``folds`` holds the training rows with features, 'label' and 'fold'. Class
    weights are recomputed on each fold's fitted rows. Returns one record per
    (configuration, fold); fits run ``parallelism`` at a time.
    """
    configs = param_grid(family, grid)
    uses_weight = family in ("logistic", "rf", "svm")
    # Each fold's fitted and held-out rows are built once and reused by every
    # configuration; they keep the (sized-to-the-data) partitioning of ``folds``.
    parts = partitions or max(1, folds.rdd.getNumPartitions())
    fold_rows = {}
    for k in range(n_folds):
        fit_k = folds.where(F.col("fold") != k)
        if uses_weight:
            fit_k = balanced_weights(fit_k, "label")
        fold_rows[k] = (fit_k.coalesce(parts).persist(), folds.where(F.col("fold") == k).coalesce(parts).persist())

    def one(task):
        idx, fold = task
        params = configs[idx]
        fit_rows, held = fold_rows[fold]
        t0 = time.perf_counter()
        model = fit_model(family, fit_rows, features, params, seed, key_cols)
        fit_time = time.perf_counter() - t0
        t1 = time.perf_counter()
        test_score = neg_log_loss(predict_proba(model, held))
        score_time = time.perf_counter() - t1
        train_score = neg_log_loss(predict_proba(model, fit_rows))
        return {
            "param_set_index": idx,
            "fold": fold,
            "params": params_json(params),
            "test_score": float(test_score),
            "train_score": float(train_score),
            "fit_time": fit_time,
            "score_time": score_time,
        }

    tasks = [(i, k) for i in range(len(configs)) for k in range(n_folds)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(one, tasks))
    finally:
        for fit_k, held_k in fold_rows.values():
            fit_k.unpersist()
            held_k.unpersist()
