"""Jobs over the blood-panel table: loading, profiling, tests, quantiles, projections.

Every job takes the Spark session and the folder holding ``panels.parquet`` and
returns a DataFrame; nothing is collected beyond per-feature summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import pct
from cohortlens.operators import profile, stats
from cohortlens.operators.prepare import class_values as class_values_op
from cohortlens.operators.prepare import impute_medians as impute_op
from cohortlens.operators.prepare import standardize as standardize_op
from cohortlens.operators.roles import binary_like_columns as binary_like_op
from cohortlens.operators.roles import column_roles as column_roles_op
from cohortlens.operators.roles import split_other_roles
from cohortlens.plans.views import (
    PANEL_KEY,
    PANEL_LABEL,
    PANEL_NUMERIC,
    load_panels,
    panel_view,
)
from cohortlens.sources import documents as D
from cohortlens.sources.storage import output_dir
from cohortlens.sources.tables import PANEL_SCHEMA


def _view(spark: SparkSession, data_dir: str):
    return panel_view(load_panels(spark, data_dir))


def load_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panels with the declared schema, NaN turned into null and the label checked,
    written as Parquet to a new folder under the shared folder and read from there."""
    cleaned = load_panels(spark, data_dir)
    return spark.read.schema(cleaned.schema).parquet(D.write_parquet(cleaned, output_dir(spark, "load_panels")))


def _with_csv(spark: SparkSession, summary: DataFrame, job: str) -> DataFrame:
    """A table of one row per feature, also written as CSV with a header under the shared folder."""
    rows = spark.createDataFrame(summary.collect(), summary.schema)
    D.write_csv(rows, output_dir(spark, job))
    return rows


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_shape(_view(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(load_panels(spark, data_dir).select(PANEL_LABEL), PANEL_LABEL)


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.imbalance_ratio(load_panels(spark, data_dir).select(PANEL_LABEL), PANEL_LABEL)


def target_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_entropy(load_panels(spark, data_dir).select(PANEL_LABEL), PANEL_LABEL)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missingness(load_panels(spark, data_dir), [f.name for f in PANEL_SCHEMA.fields])


def sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sparsity(_view(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_view(spark, data_dir)).drop("ordinal")


def describe_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    view = _view(spark, data_dir)
    binary, _ = split_other_roles(view)
    return profile.describe_binary(view, binary).drop("ordinal")


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    view = _view(spark, data_dir)
    _, categorical = split_other_roles(view)
    return profile.describe_categorical(view, categorical).drop("ordinal")


def panel_table_one(view, moments: DataFrame | None = None) -> DataFrame:
    binary, categorical = split_other_roles(view)
    return profile.table_one(
        profile.describe_numeric(view, moments),
        profile.describe_binary(view, binary),
        profile.describe_categorical(view, categorical),
    )


def table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_csv(spark, panel_table_one(_view(spark, data_dir)), "table_one")


def preview_table_one(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """First ``n`` rows of table one, as the report shows them."""
    t = panel_table_one(_view(spark, data_dir))
    return t.where(F.col("ordinal") <= n).select(
        "ordinal", "feature", "type", "missing_pct", "overall_mean", "overall_sd",
        "class0_mean", "class0_sd", "class1_mean", "class1_sd",
    ).orderBy("ordinal")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_view(spark, data_dir))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_medians(_view(spark, data_dir), exact=True)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_medians(_view(spark, data_dir), exact=False, accuracy=10_000)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_histograms(_view(spark, data_dir))


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histograms_by_class(_view(spark, data_dir), PANEL_NUMERIC[:6])


def welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.welch_tests(_view(spark, data_dir))


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.contingency_tables(_view(spark, data_dir)).drop("ordinal")


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chi_square_tests(_view(spark, data_dir))


def group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_csv(spark, stats.group_tests(_view(spark, data_dir)), "group_tests")


def site_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.site_welch_tests(_view(spark, data_dir), "site_code")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_roles_op(load_panels(spark, data_dir), PANEL_LABEL)


def binary_like_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load_panels(spark, data_dir)
    return binary_like_op(df, [c for c in df.columns if c != PANEL_LABEL])


def class_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_values_op(_view(spark, data_dir))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    view = _view(spark, data_dir)
    filled = impute_op(view.df, view.numeric, exact=True)
    return filled.select(*PANEL_KEY, PANEL_LABEL, *view.numeric)


def approx_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    view = _view(spark, data_dir)
    filled = impute_op(view.df, view.numeric, exact=False, accuracy=10_000)
    return filled.select(*PANEL_KEY, PANEL_LABEL, *view.numeric)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    view = _view(spark, data_dir)
    scaled = standardize_op(view.df, view.numeric)
    return scaled.select(*PANEL_KEY, PANEL_LABEL, *view.numeric)


def profile_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row profile: shape, roles, balance, entropy, missingness, sparsity."""
    return profile.profile_summary(_view(spark, data_dir))


def _pca(spark: SparkSession, data_dir: str):
    from cohortlens.operators.embed import pca
    from cohortlens.plans.views import panel_points

    points = panel_points(load_panels(spark, data_dir).select(*PANEL_KEY, PANEL_LABEL, *PANEL_NUMERIC))
    return pca(points, PANEL_NUMERIC, [*PANEL_KEY, PANEL_LABEL], k=2)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct panel on the first two principal components of the
    median-imputed, standardised numeric features."""
    projection, _ = _pca(spark, data_dir)
    return projection


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance on each of the first two principal components."""
    _, ratios = _pca(spark, data_dir)
    rows = [] if ratios is None else [(i + 1, r) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component int, ratio double")


def profile_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Profile the labelled panel table end to end.

    Returns the one-row profile record and writes, under ``out_dir``: the profile
    as JSON, table one and the group tests as CSV with headers, and the
    histogram, correlation and 2-D projection tables as Parquet.
    """
    view = _view(spark, data_dir)
    record = profile.profile_summary(view)
    D.write_profile(record, out_dir)
    moments = profile.class_moments(view.df, view.label, view.numeric).persist()  # a few rows for each feature
    D.write_csv(panel_table_one(view, moments), f"{out_dir}/table_one")
    D.write_csv(stats.group_tests(view, moments), f"{out_dir}/group_tests")
    moments.unpersist()
    D.write_parquet(profile.feature_histograms(view), f"{out_dir}/histograms")
    D.write_parquet(profile.histograms_by_class(view, PANEL_NUMERIC[:6]), f"{out_dir}/histograms_by_class")
    D.write_parquet(profile.correlation_matrix(view), f"{out_dir}/correlation")
    D.write_parquet(pca_projection(spark, data_dir), f"{out_dir}/projection")
    return D.read_profile(spark, f"{out_dir}/profile")


def profile_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """profile_dataset with its outputs in a fresh folder under the shared folder."""
    return profile_dataset(spark, data_dir, output_dir(spark, "profile_panels"))


def latest_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per panel_id: its latest version by ingested_at.

    Corrections arrive as later rows of the same panel and supersede earlier
    ones; exact resubmissions collapse. A grouped max_by keeps the work in
    partial aggregation, so a panel with many versions is never gathered into
    one window.
    """
    df = load_panels(spark, data_dir)
    cols = [c for c in df.columns if c != "panel_id"]
    latest = df.groupBy("panel_id").agg(F.max_by(F.struct(*cols), "ingested_at").alias("_v"))
    return latest.select("panel_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def arrival_delays(spark: SparkSession, data_dir: str, late_after_days: float = 1.0) -> DataFrame:
    """Per laboratory site: rows, rows that arrived more than ``late_after_days``
    after the blood was drawn, their percent (2 places), and the mean and largest
    delay in days. One grouped aggregate; a site with many rows is combined map-side."""
    df = load_panels(spark, data_dir)
    delay = (F.unix_micros("ingested_at") - F.unix_micros("collected_at")) / F.lit(86_400_000_000.0)
    late = delay > F.lit(float(late_after_days))
    return (
        df.groupBy("site_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(late).alias("n_late"),
            F.avg(delay).alias("mean_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
        .select("site_code", "n", "n_late", pct(F.col("n_late"), F.col("n")).alias("late_pct"), "mean_delay_days", "max_delay_days")
    )
