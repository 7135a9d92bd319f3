"""Jobs that join tables along time, so that nothing known only later leaks in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import log_loss_term
from cohortlens.operators import metrics
from cohortlens.operators.asof import as_of_join
from cohortlens.plans.views import INTAKE_LABEL, load_panels
from cohortlens.sources.documents import write_parquet
from cohortlens.sources.storage import output_dir
from cohortlens.sources.tables import INTAKE_SCHEMA, PANEL_ANALYTES, read_table

#: The newest panel is the one drawn last; corrections of a panel arrive later under its id.
NEWEST = ["collected_at", "ingested_at", "panel_id"]
SECONDS_PER_DAY = 86400


def intake_with_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake form beside the subject's newest blood panel that had arrived when the form was entered.

    The table is written under the shared folder and read from there.
    """
    forms = read_table(spark, data_dir, "intake_records")
    joined = as_of_join(forms, load_panels(spark, data_dir), "subject_id", "recorded_at", "ingested_at", NEWEST, PANEL_ANALYTES)
    age = (F.unix_micros("recorded_at") - F.unix_micros("match.collected_at")) / (SECONDS_PER_DAY * 1e6)
    table = joined.select(
        *[f.name for f in INTAKE_SCHEMA.fields if f.name != INTAKE_LABEL],
        F.col("match.panel_id").alias("panel_id"),
        F.col("match.ingested_at").alias("panel_ingested_at"),
        age.alias("panel_age_days"),
        *[F.col(f"match.{a}").alias(f"panel_{a}") for a in PANEL_ANALYTES],
        INTAKE_LABEL,
    )
    return spark.read.schema(table.schema).parquet(write_parquet(table, output_dir(spark, "intake_with_panels")))


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every run and family for each laboratory site.

    A scored subject belongs to the site of the panel drawn last before the scoring; those
    without such a panel form a group of their own, with a null site.
    """
    scores = read_table(spark, data_dir, "predictions").where(F.col("prob").isNotNull() & ~F.isnan("prob"))
    scores = scores.dropDuplicates(["run_id", "family", "subject_id"])
    panels = read_table(spark, data_dir, "panels").select("subject_id", "site_code", *NEWEST)
    placed = as_of_join(scores, panels, "subject_id", "scored_at", "collected_at", NEWEST, ["site_code"])
    # joins drop null keys, so a missing site is the empty text here and others begin with a sign
    site = F.coalesce(F.concat(F.lit("="), "match.site_code"), F.lit(""))
    by = ["run_id", "family", "site"]
    counts = metrics.score_counts(placed.select("run_id", "family", site.alias("site"), "label", "prob"), by)
    rows, loss = F.col("pos") + F.col("neg"), log_loss_term
    sums = counts.groupBy(*by).agg(
        F.sum(rows).alias("n"),
        F.sum("pos").alias("positives"),
        (F.sum(rows * F.col("score")) / F.sum(rows)).alias("mean_prob"),
        (F.sum(F.col("pos") * loss(F.lit(1), F.col("score")) + F.col("neg") * loss(F.lit(0), F.col("score"))) / F.sum(rows)).alias("log_loss"),
    )
    named = F.when(F.col("site") != "", F.expr("substring(site, 2)")).alias("site_code")
    return sums.join(metrics.roc_auc_from_counts(counts, by), by).select("run_id", "family", named, "n", "positives", "mean_prob", "auc", "log_loss")
