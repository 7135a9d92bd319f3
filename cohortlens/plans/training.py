"""Training jobs on the intake table: single fits, grid searches, the four-family
benchmark and the single-family trainer.

Data preparation is shared: the seeded 80/20 split, whole-table rebalancing
(oversampled copies when the classes are unbalanced), and nulls filled with the
exact medians of the original training rows. Folds number the rebalanced
training rows within each class by seeded hash. The prepared frames are
persisted for the many fits that reuse them; a lost cached block is rebuilt from
lineage, and the hash-based split makes that rebuild identical.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.hashing import hash_bucket, seeded_hash
from cohortlens.operators import metrics as M
from cohortlens.operators import models as MD
from cohortlens.operators import tuning as TU
from cohortlens.operators.prepare import feature_medians_map, fill_with
from cohortlens.operators.ranking import rank_within
from cohortlens.operators.sampling import balanced_weights, bucket_bits
from cohortlens.plans.intake import SEED, rebalance, split_intake
from cohortlens.plans.views import INTAKE_FEATURES, INTAKE_KEY, INTAKE_LABEL, load_intake
from cohortlens.sources.storage import output_dir, stable_dir

FAMILIES = ["logistic", "rf", "xgb", "svm"]
KEY_COLS = [INTAKE_KEY, "copy_no"]


@dataclass
class Prepared:
    """Training and test rows ready for Spark ML, plus the rebalancing record."""

    train: DataFrame
    test: DataFrame
    folds: DataFrame
    medians: dict
    decision: dict
    parts: int = 1

    def release(self) -> None:
        for df in (self.train, self.test, self.folds):
            df.unpersist()


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(INTAKE_LABEL).cast("double"))


# Rows per partition of the prepared training frames. Every optimizer step is a
# Spark job over them, so partitions are sized to the data rather than to the
# shuffle setting.
ROWS_PER_PARTITION = 200_000


def partitions_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_PARTITION))


def fixed_layout(df: DataFrame, rows: int) -> DataFrame:
    """Rows placed by key and sorted within partitions. Forests and boosting draw rows by
    position, so a layout that follows from the data alone makes every refit equal."""
    return df.repartition(partitions_for(rows), *KEY_COLS).sortWithinPartitions(*KEY_COLS)


def prepare(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED) -> Prepared:
    intake = load_intake(spark, data_dir)
    # The split feeds the balance check, the medians and both row sets: compute it once.
    split = split_intake(intake, seed).persist()
    train_rows, decision = rebalance(intake, split, seed)
    original = split.where(F.col("split") == "train")
    medians = feature_medians_map(original, INTAKE_FEATURES, exact=True)
    cols = [INTAKE_KEY, "copy_no", INTAKE_LABEL, *INTAKE_FEATURES]
    train = _with_label(fill_with(train_rows.select(*cols), medians))
    test = _with_label(fill_with(split.where(F.col("split") == "test").withColumn("copy_no", F.lit(0)).select(*cols), medians))
    hashed = train.withColumn("_h", seeded_hash(seed, INTAKE_KEY))
    ranked = rank_within(
        hashed, [INTAKE_LABEL], [F.col("_h"), F.col(INTAKE_KEY), F.col("copy_no")],
        hash_bucket(F.col("_h"), bucket_bits(_train_rows(decision, split))), "_fold_rank",
    )
    folds = ranked.withColumn("fold", F.pmod(F.col("_fold_rank"), F.lit(n_folds)).cast("int")).drop("_h", "_fold_rank")
    n_train = train.count()
    n_test = test.count()
    prepared = Prepared(
        fixed_layout(train, n_train).persist(),
        fixed_layout(test, n_test).persist(),
        fixed_layout(folds, n_train).persist(),
        medians,
        decision,
        partitions_for(n_train),
    )
    split.unpersist()
    return prepared


def _train_rows(decision: dict, split: DataFrame) -> int:
    """Upper bound on rebalanced training rows: twice the training rows."""
    return 2 * split.where(F.col("split") == "train").count()


def weighted(train: DataFrame, family: str) -> DataFrame:
    """Balanced class weights on the rows being fitted, for the weighted families."""
    return balanced_weights(train, "label") if family in ("logistic", "rf", "svm") else train


def without_copies(train: DataFrame) -> DataFrame:
    """Each record once, weighted by how often it occurs. Boosting takes every row into every tree,
    so a record of weight 5 counts as five copies do."""
    once = train.groupBy([c for c in train.columns if c != "copy_no"]).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return once.repartition(train.rdd.getNumPartitions(), INTAKE_KEY).sortWithinPartitions(*once.columns)


def fit(prep: Prepared, family: str, params: dict, seed: int = SEED) -> PipelineModel:
    if family == "xgb":
        once = without_copies(prep.train).persist()
        model = MD.fit_model(family, once, INTAKE_FEATURES, params, seed, [INTAKE_KEY])
        once.unpersist()
        return model
    rows = weighted(prep.train, family).coalesce(prep.parts)
    return MD.fit_model(family, rows, INTAKE_FEATURES, params, seed, [INTAKE_KEY])


def score_test(model: PipelineModel, prep: Prepared) -> DataFrame:
    return MD.predict_proba(model, prep.test).select(INTAKE_KEY, INTAKE_LABEL, "label", "prob", "pred")


def test_metrics(scored: DataFrame) -> dict:
    """AUC, accuracy, precision, recall (threshold 0.5) and log-loss of test scores."""
    s = scored.withColumn("_g", F.lit(1))
    auc = M.roc_auc(s, ["_g"]).first()["auc"]
    cm = M.classification_metrics(M.confusion_matrix(s, ["_g"]), ["_g"]).first()
    ll = M.log_loss(s, ["_g"]).first()["log_loss"]
    return {"auc_roc": auc, "accuracy": cm["accuracy"], "precision": cm["precision"], "recall": cm["recall"], "log_loss": ll}


SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("param_set_index", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("test_score", T.DoubleType()),
        T.StructField("train_score", T.DoubleType()),
        T.StructField("fit_time", T.DoubleType()),
        T.StructField("score_time", T.DoubleType()),
    ]
)


def search(spark: SparkSession, prep: Prepared, family: str, grid: dict | None = None, n_folds: int = 5, parallelism: int = 4) -> DataFrame:
    """Grid search of one family over the prepared folds, as a (configuration, fold) log."""
    records = MD.grid_search(prep.folds, family, INTAKE_FEATURES, grid, n_folds, parallelism, SEED, [INTAKE_KEY], prep.parts)
    rows = [tuple(r[f.name] for f in SEARCH_SCHEMA.fields) for r in records]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def summarize_search(log: DataFrame, family: str) -> DataFrame:
    """cv_results of one search (run_id null)."""
    tagged = log.withColumn("run_id", F.lit(None).cast("bigint")).withColumn("family", F.lit(family))
    return TU.cv_results(tagged)


# ------------------------------------------------------------------------ single fits


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Coefficients (ten features in order) and intercept of the C = 1 logistic fit."""
    prep = prepare(spark, data_dir)
    model = fit(prep, "logistic", {"C": c})
    lr = model.stages[-1]
    rows = [(f, float(v)) for f, v in zip(INTAKE_FEATURES, lr.coefficients.toArray())]
    rows.append(("(intercept)", float(lr.intercept)))
    prep.release()
    return spark.createDataFrame(rows, "term string, coefficient double")


def _fit_and_score(spark: SparkSession, data_dir: str, family: str, params: dict, job: str) -> DataFrame:
    prep = prepare(spark, data_dir)
    model = fit(prep, family, params)
    path = os.path.join(output_dir(spark, job), "model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = score_test(reloaded, prep).select(INTAKE_KEY, INTAKE_LABEL, "prob", F.col("pred").cast("int"))
    return scored


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of a 100-tree, depth-10 forest (model saved and reloaded)."""
    return _fit_and_score(spark, data_dir, "rf", {"n_estimators": 100, "max_depth": 10}, "fit_random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of 100 boosting rounds of depth-3 trees at rate 0.1."""
    return _fit_and_score(
        spark, data_dir, "xgb", {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1}, "fit_boosted_trees"
    )


def fit_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of the C = 1, gamma = 'scale' kernel SVM with Platt probabilities."""
    return _fit_and_score(spark, data_dir, "svm", {"C": 1, "gamma": "scale"}, "fit_kernel_svm")


def predict_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every intake record with the saved C = 1 logistic model.

    The model is loaded from ``model_dir``; when no model is saved there yet it is
    fitted once and saved, and every later call only loads it.
    """
    path = model_dir or stable_dir(spark, "logistic_c1", _data_tag(data_dir))
    if not os.path.exists(os.path.join(path, "metadata")):
        prep = prepare(spark, data_dir)
        fit(prep, "logistic", {"C": 1.0}).write().overwrite().save(path)
        medians = prep.medians
        prep.release()
        with open(os.path.join(path, "medians.json"), "w", encoding="utf-8") as f:
            json.dump(medians, f)
    model = PipelineModel.load(path)
    with open(os.path.join(path, "medians.json"), encoding="utf-8") as f:
        medians = json.load(f)
    rows = fill_with(load_intake(spark, data_dir), medians)
    return MD.predict_proba(model, rows).select(INTAKE_KEY, INTAKE_LABEL, "prob", F.col("pred").cast("int"))


def _data_tag(data_dir: str) -> str:
    import hashlib

    return hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def grid_search(spark: SparkSession, data_dir: str, family: str = "logistic", grid: dict | None = None) -> DataFrame:
    """Fold log of one family's grid search on the rebalanced training rows."""
    prep = prepare(spark, data_dir)
    log = search(spark, prep, family, grid).orderBy("param_set_index", "fold")
    prep.release()
    return log


# ----------------------------------------------------------------- benchmark, trainer


def score_and_save(spark: SparkSession, prep: Prepared, family: str, model: PipelineModel, out: str | None) -> dict:
    """Test metrics of a fitted model; the model and its test scores are written under ``out`` when given."""
    scored = score_test(model, prep)
    if out:
        model.write().save(os.path.join(out, "models", family))
        scored.write.parquet(os.path.join(out, "test_scores", family))
        scored = spark.read.parquet(os.path.join(out, "test_scores", family))
    return {"model": MD.FAMILY_NAMES[family], **test_metrics(scored)}


def run_family(spark: SparkSession, prep: Prepared, family: str, grid: dict | None, out: str | None, parallelism: int = 4) -> dict:
    """Search, pick, refit, score and (optionally) write one family's outputs."""
    cv = summarize_search(search(spark, prep, family, grid, parallelism=parallelism), family)
    best = TU.best_configurations(cv, ["family"]).first()
    found = score_and_save(spark, prep, family, fit(prep, family, json.loads(best["params"])), out)
    if out:
        cv.write.option("header", True).option("escape", '"').csv(os.path.join(out, "cv_results", family))
    return {**found, "best_cv_logloss": best["best_cv_loss"], "best_params": best["params"]}


COMPARISON_SCHEMA = (
    "model string, auc_roc double, accuracy double, precision double, recall double, "
    "log_loss double, best_cv_logloss double, best_params string"
)


def benchmark(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    grids: dict[str, dict] | None = None,
    families: list[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Tune the four families on one split, refit the best of each and rank them
    by held-out log-loss. Writes test scores, models, CV tables and the
    rebalancing decision under ``out`` when given."""
    prep = prepare(spark, data_dir)
    fams = families or FAMILIES
    # Families are independent: search them concurrently so small jobs overlap.
    with ThreadPoolExecutor(max_workers=min(2, len(fams))) as pool:
        results = list(pool.map(lambda f: run_family(spark, prep, f, (grids or {}).get(f), out, parallelism), fams))
    keys = ("model", "auc_roc", "accuracy", "precision", "recall", "log_loss", "best_cv_logloss", "best_params")
    rows = [tuple(r[k] for k in keys) for r in results]
    if out:
        os.makedirs(out, exist_ok=True)
        with open(os.path.join(out, "rebalance.json"), "w", encoding="utf-8") as f:
            json.dump({k: (bool(v) if k == "resampled" else float(v)) for k, v in prep.decision.items()}, f)
    prep.release()
    table = spark.createDataFrame(rows, COMPARISON_SCHEMA)
    return table.orderBy(F.col("log_loss").asc_nulls_last(), "model")


def benchmark_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-family benchmark over the full grids, every side output written
    under the shared folder."""
    return benchmark(spark, data_dir, out=output_dir(spark, "benchmark_classifiers"))


def compare_families(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The four families fitted once each with ``STATED_PARAMS`` and ranked by held-out
    log-loss. No search is made, so best_cv_logloss is null and best_params holds the
    stated configuration. Models and test scores are written under ``out``, by default
    a new folder under the shared folder."""
    out = out or output_dir(spark, "compare_families")
    prep = prepare(spark, data_dir)
    rows = []
    for family, params in MD.STATED_PARAMS.items():
        found = score_and_save(spark, prep, family, fit(prep, family, params), out)
        rows.append((*found.values(), None, MD.params_json(params)))
    prep.release()
    return spark.createDataFrame(rows, COMPARISON_SCHEMA).orderBy(F.col("log_loss").asc_nulls_last(), "model")


def model_terms(model: PipelineModel, family: str) -> list[tuple[str, str, float]]:
    """(term, kind, value) of a fitted model: coefficients and intercept of a
    logistic model, importances of tree ensembles, nothing for the kernel SVM."""
    last = model.stages[-1]
    if family == "logistic":
        rows = [(f, "coefficient", float(v)) for f, v in zip(INTAKE_FEATURES, last.coefficients.toArray())]
        return rows + [("(intercept)", "intercept", float(last.intercept))]
    if family in ("rf", "xgb"):
        return [(f, "importance", float(v)) for f, v in zip(INTAKE_FEATURES, last.featureImportances.toArray())]
    return []


def explain_test_rows(
    spark: SparkSession, prep: Prepared, family: str, model: PipelineModel, terms: DataFrame, out: str
) -> DataFrame | None:
    """Attributions of every test row with the explainer that
    fits the family: linear for logistic, exact tree values for forests and
    boosting, kernel values for the SVM. Columns: family, record
    key, feature, attribution."""
    from cohortlens.operators import explain as X
    from cohortlens.operators.sampling import sample_rows

    rows = prep.test.withColumn("family", F.lit(family))
    if family == "logistic":
        weights = terms.where(F.col("kind") == "coefficient").select("family", F.col("term").alias("feature"), F.col("value").alias("w"))
        intercepts = terms.where(F.col("kind") == "intercept").select("family", F.col("value").alias("b"))
        means = X.background_means(prep.train, INTAKE_FEATURES)
        att = X.linear_attributions(rows, weights, intercepts, means, [INTAKE_KEY], ["family"], INTAKE_FEATURES)
        return att.select("family", INTAKE_KEY, "feature", "attribution")
    if family in ("rf", "xgb"):
        from cohortlens.operators.trees import read_tree_ensemble, tree_shap

        ensemble = read_tree_ensemble(spark, os.path.join(out, "model"))
        shap = tree_shap(rows.repartition(spark.sparkContext.defaultParallelism, INTAKE_KEY), INTAKE_FEATURES, [INTAKE_KEY], ensemble)
        return shap.select(F.lit(family).alias("family"), INTAKE_KEY, "feature", F.col("shap").alias("attribution"))
    svm = getattr(model, "svm_parameters", None)
    if family == "svm" and svm is not None:
        import numpy as np

        from cohortlens.operators.kernel_shap import kernel_shap

        originals = prep.train.where(F.col("copy_no") == 0)
        sample = sample_rows(originals, INTAKE_KEY, 200, SEED).collect()
        background = np.array([[r[f] for f in INTAKE_FEATURES] for r in sample], dtype=float)
        shap = kernel_shap(rows.repartition(spark.sparkContext.defaultParallelism, INTAKE_KEY), INTAKE_FEATURES, [INTAKE_KEY], svm, background)
        return shap.select(F.lit(family).alias("family"), INTAKE_KEY, "feature", F.col("shap").alias("attribution"))
    return None


def write_evaluation(spark: SparkSession, prep: Prepared, family: str, model: PipelineModel, out: str) -> None:
    """Test-set evaluation and explanation tables of one refitted model."""
    from cohortlens.operators import calibration as C
    from cohortlens.operators import embed as EM
    from cohortlens.operators import explain as X
    from cohortlens.sources import documents as D

    # Score once and build every table from the written scores: the model's
    # expressions are not repeated inside the curve plans' self-joins.
    scores_path = os.path.join(out, "test_scores")
    score_test(model, prep).withColumn("family", F.lit(family)).write.mode("overwrite").parquet(scores_path)
    scored = spark.read.parquet(scores_path)
    by = ["family"]
    cm = M.confusion_matrix(scored, by)
    D.write_csv(cm, os.path.join(out, "confusion_matrix"))
    D.write_csv(M.classification_report(cm, by), os.path.join(out, "classification_report"))
    D.write_parquet(M.roc_curve(scored, by), os.path.join(out, "roc_curve"))
    D.write_parquet(M.pr_curve(scored, by), os.path.join(out, "pr_curve"))
    D.write_parquet(C.reliability_bins(scored, by), os.path.join(out, "reliability_bins"))
    terms = spark.createDataFrame(
        [(family, *t) for t in model_terms(model, family)] or [], "family string, term string, kind string, value double"
    )
    D.write_csv(X.feature_importance(terms, by), os.path.join(out, "feature_importance"))
    att = explain_test_rows(spark, prep, family, model, terms, out)
    if att is not None:
        D.write_parquet(att, os.path.join(out, "attributions"))
        D.write_csv(X.attribution_summary(att, by, 25), os.path.join(out, "attribution_summary"))
    both = prep.train.withColumn("split", F.lit("train")).unionByName(prep.test.withColumn("split", F.lit("test")))
    projection, _ = EM.pca(both, INTAKE_FEATURES, [INTAKE_KEY, "copy_no", "split", INTAKE_LABEL], k=2)
    D.write_parquet(projection, os.path.join(out, "projection"))


def train_one_family(spark: SparkSession, data_dir: str, family: str = "logistic", grid: dict | None = None) -> DataFrame:
    """Cross-validation table of one family's search. The refitted model, test
    evaluation tables, term importance, attributions and a 2-D projection of the
    training and test rows are written under the shared folder."""
    if family not in MD.FAMILY_GRIDS:
        raise ValueError(f"unknown model family {family!r}")
    out = output_dir(spark, "train_one_family")
    prep = prepare(spark, data_dir)
    log = search(spark, prep, family, grid)
    cv = summarize_search(log, family)
    best = TU.best_configurations(cv, ["family"]).first()
    model = fit(prep, family, json.loads(best["params"]))
    model.write().overwrite().save(os.path.join(out, "model"))
    write_evaluation(spark, prep, family, model, out)
    rows = cv.select(
        "param_set_index", "params", "mean_test_score", "std_test_score", "mean_loss", "rank_test_score"
    ).orderBy("param_set_index").collect()
    prep.release()
    return spark.createDataFrame(
        rows,
        "param_set_index int, params string, mean_test_score double, std_test_score double, mean_loss double, rank_test_score int",
    )


def tree_attributions(spark: SparkSession, data_dir: str, max_rows: int = 800) -> DataFrame:
    """Exact cover-weighted Shapley values of the forest (class-1 probability) and
    the boosted trees (log-odds) on up to ``max_rows`` sampled test records."""
    from cohortlens.operators.sampling import sample_rows
    from cohortlens.operators.trees import read_tree_ensemble, tree_shap

    out = output_dir(spark, "tree_attributions")
    prep = prepare(spark, data_dir)
    rows = sample_rows(prep.test, INTAKE_KEY, max_rows, SEED)
    rows = rows.repartition(spark.sparkContext.defaultParallelism, INTAKE_KEY)
    parts = []
    for family, params in (("rf", {"n_estimators": 100, "max_depth": 10}), ("xgb", {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1})):
        path = os.path.join(out, "models", family)
        fit(prep, family, params).write().overwrite().save(path)
        ensemble = read_tree_ensemble(spark, path)
        parts.append(tree_shap(rows, INTAKE_FEATURES, [INTAKE_KEY], ensemble).withColumn("family", F.lit(family)))
    result = parts[0].unionByName(parts[1]).select("family", INTAKE_KEY, "feature", "shap", "base_value", "units")
    path = os.path.join(out, "attributions")
    result.write.mode("overwrite").parquet(path)
    prep.release()
    return spark.read.parquet(path)


def kernel_attributions(spark: SparkSession, data_dir: str, max_rows: int = 800, background_rows: int = 200) -> DataFrame:
    """Shapley values of the kernel SVM's probability (C = 1, gamma = 'scale') on up
    to ``max_rows`` sampled test records against ``background_rows`` sampled
    training records."""
    import numpy as np

    from cohortlens.operators.kernel_shap import kernel_shap
    from cohortlens.operators.sampling import sample_rows

    out = output_dir(spark, "kernel_attributions")
    prep = prepare(spark, data_dir)
    svm = MD.kernel_svm_parameters(
        weighted(prep.train, "svm").coalesce(prep.parts), INTAKE_FEATURES, {"C": 1, "gamma": "scale"}, key_cols=[INTAKE_KEY]
    )
    originals = prep.train.where(F.col("copy_no") == 0)
    background = np.array(
        [[r[f] for f in INTAKE_FEATURES] for r in sample_rows(originals, INTAKE_KEY, background_rows, SEED).collect()],
        dtype=float,
    )
    rows = sample_rows(prep.test, INTAKE_KEY, max_rows, SEED)
    rows = rows.repartition(spark.sparkContext.defaultParallelism, INTAKE_KEY)
    result = kernel_shap(rows, INTAKE_FEATURES, [INTAKE_KEY], svm, background)
    path = os.path.join(out, "attributions")
    result.write.mode("overwrite").parquet(path)
    prep.release()
    return spark.read.parquet(path)
