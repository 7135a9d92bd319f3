"""Declared schemas and readers for the raw tables.

Reading with a declared schema means no inference pass over the files and a
stable column order; Parquet readers then prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 analyte results of a blood panel, in table order.
PANEL_ANALYTES = [
    "haemoglobin", "haematocrit", "mcv", "mch", "mchc", "rdw", "wbc", "platelets",
    "serum_b12", "folate", "methylmalonic_acid", "homocysteine", "serum_iron",
    "ferritin", "tibc", "transferrin_saturation", "ldh", "bilirubin", "creatinine",
    "alt", "ast",
]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("panel_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("ppi_flag", T.StringType()),
        T.StructField("tube_type", T.StringType()),
        T.StructField("fasting", T.BooleanType()),
    ]
    + [T.StructField(a, T.DoubleType()) for a in PANEL_ANALYTES]
    + [
        T.StructField("comment", T.StringType()),
        T.StructField("diagnosed_pa", T.IntegerType()),
    ]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("mcv", T.DoubleType()),
        T.StructField("hemoglobin", T.DoubleType()),
        T.StructField("b12_level", T.DoubleType()),
        T.StructField("folate_level", T.DoubleType()),
        T.StructField("intrinsic_factor_ab", T.IntegerType()),
        T.StructField("fatigue_symptom", T.IntegerType()),
        T.StructField("autoimmune_history", T.IntegerType()),
        T.StructField("on_ppi", T.IntegerType()),
        T.StructField("diagnosed_pa", T.IntegerType()),
    ]
)

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("param_set_index", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("test_score", T.DoubleType()),
        T.StructField("train_score", T.DoubleType()),
        T.StructField("fit_time", T.DoubleType()),
        T.StructField("score_time", T.DoubleType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in ("auc_roc", "accuracy", "precision", "recall", "log_loss", "best_cv_logloss")
    ]
    + [T.StructField("best_params", T.StringType())]
)

TERM_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "panels": PANEL_SCHEMA,
    "intake_records": INTAKE_SCHEMA,
    "search_results": SEARCH_SCHEMA,
    "predictions": PREDICTION_SCHEMA,
    "comparison_uploads": UPLOAD_SCHEMA,
    "fitted_terms": TERM_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``, file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Text that pandas' CSV reader treats as missing by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file with missing-value tokens turned into null and column
    types inferred from the values: integer, then double, then boolean, else text.

    Every cell is read as text first (Spark's ``nullValue`` takes one token only);
    one aggregate then checks, for all columns at once, which casts succeed on
    every non-null value.
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", True).csv(path)
    cleaned = raw.select(
        *[F.when(F.col(f"`{c}`").isin(MISSING_TOKENS), None).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    checks = []
    for i, c in enumerate(raw.columns):
        v = F.col(f"`{c}`")
        present = v.isNotNull()
        checks += [
            F.count_if(present & v.try_cast("bigint").isNull()).alias(f"i{i}"),
            F.count_if(present & v.try_cast("double").isNull()).alias(f"d{i}"),
            F.count_if(present & ~F.lower(v).isin("true", "false")).alias(f"b{i}"),
            F.count_if(present).alias(f"n{i}"),
        ]
    bad = cleaned.agg(*checks).first()
    cols = []
    for i, c in enumerate(raw.columns):
        v = F.col(f"`{c}`")
        if bad[f"n{i}"] == 0:
            cols.append(v.cast("double").alias(c))
        elif bad[f"i{i}"] == 0:
            cols.append(v.cast("bigint").alias(c))
        elif bad[f"d{i}"] == 0:
            cols.append(v.cast("double").alias(c))
        elif bad[f"b{i}"] == 0:
            cols.append((F.lower(v) == "true").alias(c))
        else:
            cols.append(v.alias(c))
    return cleaned.select(*cols)
