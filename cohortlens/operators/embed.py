"""Two-dimensional projections of labelled rows.

PCA: impute exact medians, standardise with the population sd, build the
covariance from per-partition Gram matrices (one pass, p x p numbers per
partition), decompose the p x p matrix on the driver, and project rows with a
plain column expression. The driver only ever holds p x p numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.prepare import feature_medians_map, fill_with, moments_map, scale_with
from cohortlens.operators.profile import _gram_partials


def standardized_points(points: DataFrame, features: list[str]) -> DataFrame:
    """Nulls filled with each feature's exact median, then (x - mean) / population sd
    (a constant feature becomes 0)."""
    filled = fill_with(points, feature_medians_map(points, features, exact=True))
    return scale_with(filled, moments_map(filled, features))


def covariance(df: DataFrame, features: list[str]) -> tuple[np.ndarray, int]:
    """Population covariance matrix of complete numeric columns, and the row count."""
    p = len(features)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features])
    parts = data.mapInArrow(
        _gram_partials(p, [0.0] * p), "n array<double>, s array<double>, q array<double>, pr array<double>"
    )
    sums = parts.select(F.posexplode(F.arrays_zip("n", "s", "pr")).alias("pos", "c")).groupBy("pos").agg(
        F.sum("c.n").alias("n"), F.sum("c.s").alias("s"), F.sum("c.pr").alias("pr")
    ).collect()
    n_mat, s_mat, pr_mat = np.zeros(p * p), np.zeros(p * p), np.zeros(p * p)
    for r in sums:
        n_mat[r["pos"]], s_mat[r["pos"]], pr_mat[r["pos"]] = r["n"], r["s"], r["pr"]
    n = int(n_mat[0]) if p else 0
    if n == 0:
        return np.zeros((p, p)), 0
    s_mat = s_mat.reshape(p, p)
    mean = np.diag(s_mat) / n
    cov = pr_mat.reshape(p, p) / n - np.outer(mean, mean)
    return (cov + cov.T) / 2.0, n


def principal_components(cov: np.ndarray, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors (columns), each signed so its largest-magnitude
    loading is positive, and all eigenvalues in descending order."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    top = vectors[:, :k].copy()
    for j in range(top.shape[1]):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    return top, values


def pca(points: DataFrame, features: list[str], keep: list[str], k: int = 2, min_rows: int = 5):
    """(projection, explained variance ratios). The projection has ``keep`` columns
    and pc1..pck; it is empty, and the ratios None, below ``min_rows`` points."""
    points = points.persist()  # read by every pass below, and by the caller
    z = standardized_points(points, features)
    cov, n = covariance(z, features)
    if n < min_rows:
        points.unpersist()
        empty = points.sparkSession.createDataFrame([], points.select(*keep).schema.add("pc1", "double").add("pc2", "double"))
        return empty, None
    top, values = principal_components(cov, k)
    total = float(np.clip(values, 0, None).sum())
    ratios = [float(max(v, 0.0)) / total if total > 0 else 0.0 for v in values[:k]]
    cols = []
    for j in range(k):
        expr = F.lit(0.0)
        for i, c in enumerate(features):
            expr = expr + F.lit(float(top[i, j])) * F.col(c)
        cols.append(expr.alias(f"pc{j + 1}"))
    return z.select(*keep, *cols), ratios
