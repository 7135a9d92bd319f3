"""Jobs over the logged test-set predictions: every metric is computed for every
(run_id, family) in one grouped job.

Scores are the predictions with repeated (run, family, subject) rows counted
once and rows without a usable probability dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import clip_probability, safe_divide
from cohortlens.operators import calibration as C
from cohortlens.operators import metrics as M
from cohortlens.operators.paired import paired_loss_tests
from cohortlens.plans.views import load_scores
from cohortlens.sources.tables import read_table

BY = ["run_id", "family"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scores(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_scores(spark, data_dir), BY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_metrics(M.confusion_matrix(_scores(spark, data_dir), BY), BY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(M.confusion_matrix(_scores(spark, data_dir), BY), BY)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss(_scores(spark, data_dir), BY)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.brier_score(_scores(spark, data_dir), BY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(_scores(spark, data_dir), BY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_scores(spark, data_dir), BY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(_scores(spark, data_dir), BY)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_auc(_scores(spark, data_dir), BY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_roc_auc(_scores(spark, data_dir), BY, max_error=0.001)


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reliability_bins(_scores(spark, data_dir), BY)


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.calibration_error(_scores(spark, data_dir), BY)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.probability_histogram(_scores(spark, data_dir), BY)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = C.reliability_bins(_scores(spark, data_dir), BY)
    return bins.select(*BY, "bin", F.col("mean_prob").alias("x"), F.col("frac_pos").alias("y"))


def lowess_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.lowess(_points(spark, data_dir), BY).select(*BY, "bin", "x", "fitted").orderBy(*BY, "x")


def moving_average_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.moving_average(_points(spark, data_dir), BY).select(*BY, "bin", "x", "smoothed")


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    svm = _scores(spark, data_dir).where(F.col("family") == "svm")
    return C.platt_scaling(svm, ["run_id"], score="prob", label="label")


def scorecard(scores: DataFrame, by: list[str]) -> DataFrame:
    """Counts, AUC, log-loss, Brier, accuracy, precision, recall and 20-bin ECE per group.

    Scores are first collapsed to one row per (group, distinct score) with
    positive and negative counts; every measure is a sum over that table, so the
    raw rows are read and de-duplicated once and the branches share one exchange.
    """
    counts = M.score_counts(scores, by)
    s, pos, neg = F.col("score"), F.col("pos"), F.col("neg")
    rows = pos + neg
    q = clip_probability(s)
    above = s > 0.5
    base = counts.groupBy(*by).agg(
        F.sum(rows).alias("n"),
        F.sum(pos).alias("positives"),
        F.sum(pos * -F.log(q) + neg * -F.log(F.lit(1.0) - q)).alias("_ll"),
        F.sum(pos * (F.lit(1.0) - s) * (F.lit(1.0) - s) + neg * s * s).alias("_sq"),
        F.sum(F.when(above, pos).otherwise(neg)).alias("_correct"),
        F.sum(F.when(above, pos).otherwise(0)).alias("_tp"),
        F.sum(F.when(above, rows).otherwise(0)).alias("_pp"),
    )
    auc = M.roc_auc_from_counts(counts, by)
    binned = counts.withColumn("_bin", C.edges_below(s)).groupBy(*by, "_bin").agg(
        F.sum(F.when(s > 0, rows).otherwise(0)).alias("nb"),
        F.sum(F.when(s > 0, pos).otherwise(0)).alias("yb"),
        F.sum(F.when(s > 0, rows * s).otherwise(0.0)).alias("pb"),
    )
    gap = F.when(F.col("nb") > 0, F.abs(F.col("yb") / F.col("nb") - F.col("pb") / F.col("nb")) * F.col("nb")).otherwise(0.0)
    ece = binned.groupBy(*by).agg(F.sum(gap).alias("_gap"))
    n = F.col("n")
    return base.join(auc, by).join(ece, by).select(
        *by,
        n.cast("bigint").alias("n"),
        F.col("positives").cast("bigint").alias("positives"),
        "auc",
        (F.col("_ll") / n).alias("log_loss"),
        (F.col("_sq") / n).alias("brier"),
        safe_divide(F.col("_correct"), n, 0.0).alias("accuracy"),
        safe_divide(F.col("_tp"), F.col("_pp"), 0.0).alias("precision"),
        safe_divide(F.col("_tp"), F.col("positives"), 0.0).alias("recall"),
        (F.col("_gap") / n).alias("ece"),
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard(_scores(spark, data_dir), BY)


#: DuckDB SQL for the paired comparison but its tail probabilities, which SQL can't state.
PAIRED_LOSSES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id,
         -ln(CASE WHEN label = 1 THEN greatest(prob, 2.220446049250313e-16) ELSE 1 - least(prob, 1 - 2.220446049250313e-16) END) AS loss
  FROM predictions WHERE prob IS NOT NULL AND NOT isnan(prob)
),
d AS (
  SELECT a.run_id, a.family AS family_a, b.family AS family_b, a.loss - b.loss AS d
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.subject_id = b.subject_id AND a.family < b.family
)
SELECT run_id, family_a, family_b, count(*) AS n, avg(d) AS mean_diff,
       CASE WHEN min(d) < max(d) THEN avg(d) / (stddev_samp(d) / sqrt(count(*))) END AS t
FROM d GROUP BY ALL
"""


def family_loss_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model family really beats another: paired tests of their losses, for every run."""
    found = paired_loss_tests(read_table(spark, data_dir, "predictions"), "run_id", "family", "subject_id")
    return found.withColumnsRenamed({"model_a": "family_a", "model_b": "family_b"})
