"""Labelled views over the raw tables.

The panel view keeps every row (repeats and corrections included), turns NaN
into null, and fixes the feature lists: age and the 21 analytes are numeric;
sex, ppi_flag, tube_type and fasting are the other features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.roles import Labelled, checked_label, require_label, select_target
from cohortlens.sources.tables import PANEL_ANALYTES, read_table, table_path

PANEL_LABEL = "diagnosed_pa"
PANEL_NUMERIC = ["age"] + PANEL_ANALYTES
PANEL_OTHER = ["sex", "ppi_flag", "tube_type", "fasting"]
PANEL_KEY = ["panel_id", "ingested_at"]

INTAKE_LABEL = "diagnosed_pa"
INTAKE_KEY = "record_id"
INTAKE_FEATURES = [
    "age", "sex", "mcv", "hemoglobin", "b12_level", "folate_level",
    "intrinsic_factor_ab", "fatigue_symptom", "autoimmune_history", "on_ppi",
]


def load_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panels with the declared schema, NaN as null and a checked 0/1/null label."""
    # the declared schema would add a missing label as nulls, so the file's own is asked first
    require_label(spark.read.parquet(table_path(data_dir, "panels")), PANEL_LABEL)
    return select_target(read_table(spark, data_dir, "panels"), PANEL_LABEL)


def panel_view(panels: DataFrame) -> Labelled:
    """Labelled view of a cleaned panels frame."""
    return Labelled(panels, PANEL_LABEL, list(PANEL_NUMERIC), list(PANEL_OTHER))


def panel_points(panels: DataFrame) -> DataFrame:
    """One row per distinct (panel_id, ingested_at): exact repeats collapse."""
    return panels.dropDuplicates(PANEL_KEY)


def load_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "intake_records")
    return df.withColumn(INTAKE_LABEL, checked_label(INTAKE_LABEL))


def intake_view(intake: DataFrame) -> Labelled:
    """Every column but the label is a feature; recorded_at is the only non-numeric one."""
    feats = [c for c in intake.columns if c != INTAKE_LABEL]
    numeric = [c for c in feats if c != "recorded_at"]
    return Labelled(intake, INTAKE_LABEL, numeric, ["recorded_at"])


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set scores: repeated (run, family, subject) rows once, null/NaN probabilities dropped."""
    preds = read_table(spark, data_dir, "predictions")
    return scores_view(preds)


def scores_view(preds: DataFrame) -> DataFrame:
    return (
        preds.where(F.col("prob").isNotNull() & ~F.isnan("prob"))
        .dropDuplicates(["run_id", "family", "subject_id"])
        .select("run_id", "family", "subject_id", F.col("label").cast("int").alias("label"), "prob")
    )
