"""Model comparison tables: ranked leaderboards, winners and filtered views.

Leaderboards are ranked within each upload (a handful of lines), so the windows
are small however many uploads there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.prepare import METRIC_COLUMNS

UPLOAD = ["run_id", "uploaded_at"]


def leaderboard(lines: DataFrame, upload: list[str] | None = None) -> DataFrame:
    """Rank normalised lines within each upload by log-loss ascending, then AUC
    descending (nulls last in both), then model and line id."""
    upload = upload or UPLOAD
    w = Window.partitionBy(*upload).orderBy(
        F.col("log_loss").asc_nulls_last(), F.col("auc_roc").desc_nulls_last(), F.col("model"), F.col("upload_id")
    )
    return lines.withColumn("rank", F.row_number().over(w).cast("int"))


def best_model(ranked: DataFrame, upload: list[str] | None = None) -> DataFrame:
    """The rank-1 line of each upload with its own metrics, and the line count."""
    upload = upload or UPLOAD
    counts = ranked.groupBy(*upload).agg(F.count(F.lit(1)).alias("n_models"))
    top = ranked.where(F.col("rank") == 1).select(*upload, "model", *METRIC_COLUMNS)
    return top.join(counts, upload)


def query_leaderboard(
    ranked: DataFrame,
    query: str = "",
    sort_column: str = "auc_roc",
    descending: bool = True,
    upload: list[str] | None = None,
) -> DataFrame:
    """Lines whose model name contains the trimmed query (case-insensitive; empty
    matches all), flagged when they top their upload (judged before filtering),
    numbered within the upload by the chosen metric (nulls last), model, line id."""
    upload = upload or UPLOAD
    q = query.strip().upper()
    flagged = ranked.withColumn("is_top", F.col("rank") == 1)
    matched = flagged.where(F.upper(F.col("model")).contains(q)) if q else flagged
    key = F.col(sort_column).desc_nulls_last() if descending else F.col(sort_column).asc_nulls_last()
    w = Window.partitionBy(*upload).orderBy(key, F.col("model"), F.col("upload_id"))
    return matched.withColumn("position", F.row_number().over(w).cast("int"))
