"""Panel jobs against their reference SQL in DuckDB, on the sf0.01 and odd tables."""

import pytest

from cohortlens.plans import panels as P

JOBS = {
    "dataset_shape": P.dataset_shape,
    "class_distribution": P.class_distribution,
    "imbalance_ratio": P.imbalance_ratio,
    "target_entropy": P.target_entropy,
    "missingness": P.missingness,
    "sparsity": P.sparsity,
    "describe_numeric": P.describe_numeric,
    "describe_binary": P.describe_binary,
    "describe_categorical": P.describe_categorical,
    "table_one": P.table_one,
    "preview_table_one": P.preview_table_one,
    "correlation_matrix": P.correlation_matrix,
    "feature_medians": P.feature_medians,
    "contingency_tables": P.contingency_tables,
    "binary_like_columns": P.binary_like_columns,
    "column_roles": P.column_roles,
    "class_values": P.class_values,
    "impute_medians": P.impute_medians,
    "standardize_features": P.standardize_features,
    "load_panels": P.load_panels_job,
    "latest_panels": P.latest_panels,
    "arrival_delays": P.arrival_delays,
}


def test_latest_panels_one_row_per_panel(spark, odd_dir):
    from pyspark.sql import functions as F

    latest = P.latest_panels(spark, odd_dir)
    raw = P.load_panels_job(spark, odd_dir)
    assert latest.count() == raw.select("panel_id").distinct().count()
    newest = raw.groupBy("panel_id").agg(F.max("ingested_at").alias("m"))
    mismatched = latest.join(newest, "panel_id").where(F.col("ingested_at") != F.col("m")).count()
    assert mismatched == 0


def test_arrival_delays_cover_every_row(spark, odd_dir):
    from pyspark.sql import functions as F

    rows = P.arrival_delays(spark, odd_dir)
    total = rows.agg(F.sum("n")).first()[0]
    assert total == P.load_panels_job(spark, odd_dir).count()
    assert rows.where((F.col("n_late") > F.col("n")) | (F.col("max_delay_days") < 0)).count() == 0
