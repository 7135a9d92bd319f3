"""Paired comparison of models by their losses on the same subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distributions import student_t_p
from cohortlens.functions.numeric import log_loss_term


def paired_loss_tests(scores: DataFrame, by: str, model: str, subject: str, label: str = "label", prob: str = "prob") -> DataFrame:
    """Paired t-test of the log-losses of every two models, within each value of ``by``.

    ``scores`` may repeat rows. Each subject's losses are brought together once, and only counts,
    means and deviations of their differences go on, so a large group stays spread over tasks.
    mean_diff is negative if model a is better. t, p and log10_p are null with fewer than two
    subjects or if all differences are equal.
    """
    loss = F.struct(F.col(model).alias("model"), log_loss_term(F.col(label), F.col(prob)).alias("loss"))
    usable = scores.where(F.col(prob).isNotNull() & ~F.isnan(prob))
    held = usable.groupBy(by, subject).agg(F.sort_array(F.collect_set(loss)).alias("losses"))
    first = held.select(by, "losses", F.explode("losses").alias("a"))
    pairs = first.select(by, "a", F.explode(F.filter("losses", lambda b: b["model"] > F.col("a.model"))).alias("b"))
    d = F.col("a.loss") - F.col("b.loss")
    moments = pairs.groupBy(by, F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count(d).alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("sd"), (F.min(d) < F.max(d)).alias("varies")
    )
    t = F.when(F.col("varies"), F.try_divide(F.col("mean_diff"), F.col("sd") / F.sqrt("n")))
    staged = moments.select(by, "model_a", "model_b", "n", "mean_diff", t.alias("t"))
    p, log10_p = student_t_p(F.col("t"), (F.col("n") - 1).cast("double"))
    return staged.select("*", p.alias("p"), log10_p.alias("log10_p"))
