"""Row-preserving preparation: long class values, imputation, scaling, rule
labels and cleaning of uploaded metric text.

Fitted statistics (medians, means, sds) are one number per feature; they are
computed by a distributed aggregate, then inlined as literals so the row-level
pass is a plain projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import DECIMAL_PATTERN, trimmed
from cohortlens.operators.quantiles import approx_quantiles, column_quantiles
from cohortlens.operators.roles import Labelled

# A decimal number as typed in an uploaded comparison: optional sign, digits with
# an optional point (or a leading point), optional exponent.

METRIC_COLUMNS = ["auc_roc", "accuracy", "precision", "recall", "log_loss", "best_cv_logloss"]


def class_values(view: Labelled) -> DataFrame:
    """(feature, label, value) for every non-null value of a numeric feature in a labelled row."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in view.numeric]
    long = view.df.where(F.col(view.label).isNotNull()).select(view.label, F.inline(F.array(*structs)))
    return long.where(F.col("value").isNotNull()).select("feature", view.label, "value")


def feature_medians_map(
    df: DataFrame, features: list[str], exact: bool = True, accuracy: int | None = None
) -> dict[str, float | None]:
    """Median of each feature over its non-null values (None when it has none)."""
    if exact:
        medians = {c: found[3] for (c, _), found in column_quantiles(df, features, [0.5]).items()}
        return {c: medians.get(c) for c in features}
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]
    long = df.select(F.inline(F.array(*structs)))
    q = approx_quantiles(long, ["feature"], "value", [0.5], **({"accuracy": accuracy} if accuracy else {}))
    found = {r["feature"]: r["q0"] for r in q.collect()}
    return {c: found.get(c) for c in features}


def fill_with(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each column with its fill value, casting the column to double."""
    cols = []
    for c in df.columns:
        if c in fills:
            v = fills[c]
            x = F.col(c).cast("double")
            cols.append((x if v is None else F.coalesce(x, F.lit(float(v)))).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def impute_medians(
    df: DataFrame, features: list[str], exact: bool = True, accuracy: int | None = None
) -> DataFrame:
    """Fill missing values of each feature with its median over the whole table."""
    return fill_with(df, feature_medians_map(df, features, exact, accuracy))


def moments_map(df: DataFrame, features: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population sd of each feature over its non-null values."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(features)}


def scale_with(df: DataFrame, moments: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / sd per column; a column with sd 0 becomes 0; null stays null."""
    cols = []
    for c in df.columns:
        if c in moments:
            mean, sd = moments[c]
            x = F.col(c).cast("double")
            if mean is None:
                cols.append(x.alias(c))
            elif not sd:
                cols.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
            else:
                cols.append(((x - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """Standardise features to zero mean and unit population standard deviation."""
    return scale_with(df, moments_map(df, features))


def rule_score(predicates: list[Column]) -> Column:
    """Number of predicates a row meets; a predicate on null counts as not met."""
    total = F.lit(0)
    for p in predicates:
        total = total + F.when(p, 1).otherwise(0)
    return total.cast("int")


def rule_label(df: DataFrame, predicates: list[Column], threshold: int = 3) -> DataFrame:
    """Add ``rule_score`` (predicates met) and ``rule_label`` (score >= threshold)."""
    score = rule_score(predicates)
    return df.withColumn("rule_score", score).withColumn(
        "rule_label", F.when(F.col("rule_score") >= threshold, 1).otherwise(0).cast("int")
    )


def parse_decimal(text: Column) -> Column:
    """Trimmed text read as a finite decimal number, else null."""
    t = trimmed(text)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v)


def normalize_metrics(uploads: DataFrame) -> DataFrame:
    """Clean uploaded comparison lines: model names trimmed and upper-cased, metric
    text parsed into finite doubles or null; best_params kept as written."""
    cols = [F.col(c) for c in ("upload_id", "run_id", "uploaded_at")]
    cols.append(F.upper(trimmed(F.col("model"))).alias("model"))
    for c in METRIC_COLUMNS:
        cols.append(parse_decimal(F.col(c)).alias(c))
    cols.append(F.col("best_params"))
    return uploads.select(*cols)
