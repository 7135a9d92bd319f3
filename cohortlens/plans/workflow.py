"""The whole diagnosis workflow and the report tables.

Order: profile the labelled panel table, benchmark the four classifier families
on the intake table, then build the report tables (ranked comparison, winner,
previews of the profiling tables). Each step writes its tables under one run
folder; the returned frame lists what was written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import compare as R
from cohortlens.operators.prepare import METRIC_COLUMNS, normalize_metrics
from cohortlens.plans import panels, training
from cohortlens.sources import documents as D
from cohortlens.sources.storage import is_folder, output_dir
from cohortlens.sources.tables import read_table

PREVIEW_ROWS = 12


def write_report(spark: SparkSession, uploads: DataFrame, out_dir: str, profile_dir: str | None = None) -> DataFrame:
    """Ranked leaderboards per upload, the winner of each, and 12-row previews of
    the profiling tables found in ``profile_dir``. Returns the leaderboard."""
    ranked = R.leaderboard(normalize_metrics(uploads))
    board = ranked.select("run_id", "uploaded_at", "rank", "model", *METRIC_COLUMNS)
    D.write_csv(board, os.path.join(out_dir, "leaderboard"))
    winners = R.best_model(ranked).select("run_id", "uploaded_at", "model", *METRIC_COLUMNS, "n_models")
    D.write_csv(winners, os.path.join(out_dir, "winners"))
    if profile_dir:
        for table, order in (("table_one", "ordinal"), ("group_tests", "position")):
            src = os.path.join(profile_dir, table)
            if is_folder(spark, src):
                preview = spark.read.option("header", True).option("inferSchema", True).csv(src)
                preview = preview.orderBy(F.col(order).cast("int")).limit(PREVIEW_ROWS)
                D.write_csv(preview, os.path.join(out_dir, f"preview_{table}"))
    return board


def report_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboards of the uploaded comparisons; the leaderboard and winners are
    also written, as CSV, to a fresh folder under the shared folder."""
    out = output_dir(spark, "report_leaderboard")
    return write_report(spark, read_table(spark, data_dir, "comparison_uploads"), out)


def comparison_as_upload(spark: SparkSession, comparison: DataFrame) -> DataFrame:
    """A benchmark comparison in the layout of an uploaded comparison file."""
    cols = [F.col(c).cast("string").alias(c) for c in METRIC_COLUMNS]
    return comparison.select(
        F.monotonically_increasing_id().alias("upload_id"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.current_timestamp().alias("uploaded_at"),
        "model",
        *cols,
        "best_params",
    )


def run_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    compare: Callable[[SparkSession, str, str], DataFrame] = training.benchmark,
) -> DataFrame:
    """Profile, compare the classifier families and report, in that order, under ``out_dir``."""
    written = []
    profile_dir = os.path.join(out_dir, "profile")
    record = panels.profile_dataset(spark, data_dir, profile_dir)
    written.append(("profile", profile_dir, record.count()))
    bench_dir = os.path.join(out_dir, "benchmark")
    comparison = compare(spark, data_dir, bench_dir)
    comparison_path = D.write_csv(comparison, os.path.join(bench_dir, "model_comparison"))
    written.append(("benchmark", comparison_path, comparison.count()))
    report_dir = os.path.join(out_dir, "report")
    uploads = D.read_csv(spark, comparison_path, training.COMPARISON_SCHEMA)
    board = write_report(spark, comparison_as_upload(spark, uploads), report_dir, profile_dir)
    written.append(("report", report_dir, board.count()))
    return spark.createDataFrame(written, "step string, path string, rows bigint")


def full_diagnosis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole workflow under the shared folder, each family at its stated configuration."""
    return run_all(spark, data_dir, output_dir(spark, "full_diagnosis_run"), training.compare_families)

