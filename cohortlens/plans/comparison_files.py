"""Intake of comparison files, whatever the case and order of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import trimmed
from cohortlens.operators.prepare import METRIC_COLUMNS, parse_decimal
from cohortlens.sources.csv_text import csv_records
from cohortlens.sources.documents import write_parquet

REQUIRED = ["model", "auc_roc", "accuracy", "precision", "recall", "log_loss"]
OPTIONAL = ["best_cv_logloss", "best_params"]


def ingest_comparisons(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """file, accepted, missing_columns, n_lines, best_model and best_log_loss of every CSV file below ``path``.

    Columns are found by name in each file's own header, upper or lower case. Files that lack
    one of REQUIRED are listed in ``out_dir/quarantine`` with the names they lack; the others'
    lines go to ``out_dir/lines``, with clean model names and metrics as numbers or null. The
    best line has the least log-loss, then the greatest AUC, then the first name.
    """
    records = spark.read.parquet(write_parquet(csv_records(spark, path), f"{out_dir}/records"))
    names = F.transform("fields", lambda c: F.lower(trimmed(c)))
    required = F.array(*[F.lit(c) for c in REQUIRED])
    headers = records.where("header").select("file", names.alias("names"))
    headers = headers.withColumn("missing_columns", F.filter(required, lambda c: ~F.array_contains("names", c)))
    lines = records.where("not header").join(headers, "file")

    def field(name: str):
        at = F.array_position("names", F.lit(name))
        return F.when(at > 0, F.get("fields", (at - 1).cast("int")))

    metrics = [parse_decimal(field(c)).alias(c) for c in METRIC_COLUMNS]
    accepted = lines.where(F.size("missing_columns") == 0).select("file", F.upper(trimmed(field("model"))).alias("model"), *metrics, field("best_params").alias("best_params"))
    accepted = spark.read.parquet(write_parquet(accepted, f"{out_dir}/lines"))
    write_parquet(headers.where(F.size("missing_columns") > 0).select("file", "missing_columns"), f"{out_dir}/quarantine")

    last = float("inf")
    order = F.struct(F.coalesce("log_loss", F.lit(last)), F.coalesce(-F.col("auc_roc"), F.lit(last)), F.coalesce("model", F.lit("")))
    best = accepted.groupBy("file").agg(F.min_by(F.struct("model", "log_loss"), order).alias("best"))
    counts = records.groupBy("file").agg(F.count_if(~F.col("header")).alias("n_lines"))
    return headers.join(counts, "file").join(best, "file", "left").select(
        "file", (F.size("missing_columns") == 0).alias("accepted"), "missing_columns", "n_lines",
        F.col("best.model").alias("best_model"), F.col("best.log_loss").alias("best_log_loss"),
    )
