"""Explanations of fitted models: ranked terms and linear attributions.

Linear attributions are exact for a logistic model in log-odds units:
w_j * (x_j - m_j) against background means m_j, with base value b + sum w_j m_j.
They are built from joins and an unpivot, without any Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_importance(terms: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Coefficients and importances (intercepts left out) ranked within each
    model by magnitude, then term."""
    group = group or ["run_id", "family"]
    rows = terms.where(F.col("kind").isin("coefficient", "importance"))
    w = Window.partitionBy(*group).orderBy(F.abs("value").desc(), F.col("term"))
    return rows.select(*group, "term", "value").withColumn("position", F.row_number().over(w).cast("int"))


def background_means(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, mean) over all rows; one aggregate pass."""
    agg = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in features]))
    )


def linear_attributions(
    rows: DataFrame,
    weights: DataFrame,
    intercepts: DataFrame,
    means: DataFrame,
    row_keys: list[str],
    model_keys: list[str],
    features: list[str],
) -> DataFrame:
    """Per (model, row, feature): attribution w * (x - m) and the model's base value.

    ``rows`` holds model_keys, row_keys and the feature columns; ``weights`` is
    (model_keys, feature, w); ``intercepts`` (model_keys, b); ``means`` (feature, mean).
    Weights and means are one row per model and feature, so they are broadcast.
    """
    base = (
        weights.join(F.broadcast(means), "feature")
        .groupBy(*model_keys)
        .agg(F.sum(F.col("w") * F.col("mean")).alias("_wm"))
        .join(intercepts, model_keys, "left")
        .select(*model_keys, (F.coalesce(F.col("b"), F.lit(0.0)) + F.col("_wm")).alias("base_value"))
    )
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features]
    long = rows.select(*model_keys, *row_keys, F.inline(F.array(*structs)))
    return (
        long.join(weights, [*model_keys, "feature"])
        .join(F.broadcast(means), "feature")
        .join(base, model_keys)
        .select(
            *model_keys,
            *row_keys,
            "feature",
            (F.col("w") * (F.col("x") - F.col("mean"))).alias("attribution"),
            "base_value",
        )
    )


def attribution_summary(attributions: DataFrame, group: list[str], top: int = 25) -> DataFrame:
    """Mean absolute attribution per (group, feature); the ``top`` features per group."""
    agg = attributions.groupBy(*group, "feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs"), F.count("attribution").alias("n")
    )
    w = Window.partitionBy(*group).orderBy(F.col("mean_abs").desc_nulls_last(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
