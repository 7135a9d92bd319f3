"""Classifier metrics over score tables, grouped by any columns (run, model, ...).

A score table has grouping columns, a 0/1 label and a probability. Counting
metrics are one grouped aggregate. Rank metrics (ROC, PR, AUC) first collapse
rows to one row per distinct score with positive and negative counts, then take
running totals in score order with ``operators.ranking.running_totals``, which
stays parallel when one group holds most scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import log_loss_term, safe_divide
from cohortlens.operators.ranking import running_totals, score_bucket

SCORE_BUCKETS = 4096


def predicted(prob: Column, threshold: float = 0.5) -> Column:
    """Hard label: 1 when the probability is strictly above the threshold."""
    return F.when(prob > F.lit(threshold), 1).otherwise(0)


def confusion_matrix(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob", threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group; an empty cell is 0."""
    y, yhat = F.col(label), predicted(F.col(prob), threshold)
    return scores.groupBy(*by).agg(
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return safe_divide(a, b, 0.0)


def classification_metrics(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy and class-1 precision and recall; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return confusion.select(
        *by,
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n), _ratio(f0 * s0 + f1 * s1, n), n),
    )
    return confusion.select(*by, F.inline(rows))


def log_loss(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped by machine epsilon."""
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_loss_term(F.col(label), F.col(prob))).alias("log_loss")
    )


def brier_score(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """Mean squared difference between label and probability."""
    d = F.col(label).cast("double") - F.col(prob)
    return scores.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(d * d).alias("brier"))


# ------------------------------------------------------------------ rank metrics


def score_counts(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """One row per (group, distinct score): pos and neg counts."""
    return scores.groupBy(*by, F.col(prob).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def class_totals(scores: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    return scores.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N")
    )


def cumulative_from_top(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add tp, fp (rows with score >= s) and idx (0 for the highest score)."""
    cum = running_totals(counts, by, "score", ["pos", "neg"], score_bucket(F.col("score"), SCORE_BUCKETS), descending=True)
    return cum.withColumnRenamed("pos_cum", "tp").withColumnRenamed("neg_cum", "fp").withColumnRenamed("idx_cum", "idx")


def roc_auc(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """Exact AUC: (pairs ranked correctly + half the tied pairs) / (P * N); null without both classes."""
    return roc_auc_from_counts(score_counts(scores, by, label, prob), by)


def roc_auc_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Exact AUC from one row per (group, distinct score) with pos and neg counts."""
    cum = cumulative_from_top(counts, by)
    above = F.col("tp") - F.col("pos")
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("neg") * (above + F.col("pos") * 0.5)).alias("_num"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_num") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def roc_curve(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """ROC points, one per distinct score from the top, collinear points dropped,
    with (0, 0) first. Neighbours are found by equi-joins on the point index."""
    counts = score_counts(scores, by, label, prob)
    cum = cumulative_from_top(counts, by)
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("m"))
    prev = cum.select(*by, (F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = cum.select(*by, (F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    pts = cum.join(prev, [*by, "idx"], "left").join(nxt, [*by, "idx"], "left").join(totals, by)
    d2_tp = F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev")
    d2_fp = F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev")
    keep = (F.col("idx") == 0) | (F.col("idx") == F.col("m") - 1) | (d2_tp != 0) | (d2_fp != 0)
    kept = pts.where(keep).select(*by, "idx", "score", "tp", "fp", "P", "N", F.lit(1).alias("one"))
    numbered = running_totals(kept, by, "idx", ["one"], (F.col("idx") / F.lit(1024)).cast("long"))
    pts_out = numbered.select(
        *by,
        F.col("one_cum").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )
    origin = totals.select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(pts_out)


def pr_curve(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """Precision and recall at each distinct score (ascending, numbered from 0),
    then the end point with recall 0 and precision 1."""
    cum = cumulative_from_top(score_counts(scores, by, label, prob), by)
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("P"), F.count(F.lit(1)).alias("m"))
    pts = cum.join(totals, by).select(
        *by,
        (F.col("m") - 1 - F.col("idx")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )
    end = totals.select(
        *by,
        F.col("m").cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return pts.unionByName(end)


def pr_auc(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob") -> DataFrame:
    """Step-wise area under the PR curve: sum over distinct scores of the recall
    gained there (pos / P) times the precision there; null when P = 0."""
    cum = cumulative_from_top(score_counts(scores, by, label, prob), by)
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_num"), F.sum("pos").alias("P")
    )
    return agg.select(*by, F.when(F.col("P") > 0, F.col("_num") / F.col("P")).alias("pr_auc"))


def approx_roc_auc(
    scores: DataFrame,
    by: list[str],
    label: str = "label",
    prob: str = "prob",
    max_error: float = 0.001,
    buckets: int = 1 << 16,
) -> DataFrame:
    """AUC within ``max_error`` of the exact value, from a fixed-grid histogram.

    Pairs in different grid cells are ranked exactly; pairs inside a cell are
    counted as ties, an error of at most half of pos_b * neg_b / (P * N) for
    each cell holding more than one distinct score. Groups whose bound exceeds
    ``max_error`` are recomputed exactly, so the promise always holds.
    """
    cells = scores.groupBy(*by, score_bucket(F.col(prob), buckets).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
        (F.min(prob) < F.max(prob)).alias("mixed"),
    )
    cum = cumulative_from_top(cells, by)
    above = F.col("tp") - F.col("pos")
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("neg") * (above + F.col("pos") * 0.5)).alias("_num"),
        F.sum(F.when(F.col("mixed"), F.col("pos") * 0.5 * F.col("neg")).otherwise(0.0)).alias("_err"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    pn = F.col("P").cast("double") * F.col("N")
    binned = agg.select(
        *by,
        (F.col("P") + F.col("N")).alias("n"),
        F.when(pn > 0, F.col("_num") / pn).alias("auc"),
        F.when(pn > 0, F.col("_err") / pn).otherwise(0.0).alias("_bound"),
    )
    ok = binned.where(F.col("_bound") <= max_error).drop("_bound")
    redo = binned.where(F.col("_bound") > max_error).select(*by, "n")
    exact = roc_auc(scores.join(redo.select(*by), by, "left_semi"), by, label, prob).join(redo, by)
    return ok.unionByName(exact.select(*by, "n", "auc"))
