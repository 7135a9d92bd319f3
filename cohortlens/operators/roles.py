"""Labelled views, label checks and column roles.

A labelled table is one DataFrame plus the names of its label, its numeric
features and its other features. Roles come from the schema (numeric types) and,
for the other columns, from one aggregate that checks whether every value reads
as the number 0 or 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numeric import DECIMAL_PATTERN, nan_to_null, trimmed


@dataclass(frozen=True)
class Labelled:
    """A table with a binary label and ordered feature lists."""

    df: DataFrame
    label: str
    numeric: list[str]
    other: list[str] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.numeric + self.other


def require_label(df: DataFrame, label: str) -> None:
    """Fail before any job runs when the label column is absent."""
    if label not in df.columns:
        raise ValueError(f"label column {label!r} not found; columns are {df.columns}")


def checked_label(c: str, label_name: str | None = None) -> Column:
    """The label as int; a value other than 0, 1 or null fails the job when evaluated."""
    lab = F.col(c).cast("int")
    msg = f"label {label_name or c} must be 0, 1 or null"
    return F.when(lab.isNull() | lab.isin(0, 1), lab).otherwise(F.raise_error(F.lit(msg)).cast("int"))


def select_target(df: DataFrame, label: str) -> DataFrame:
    """Check the label exists, cast it to int (0/1/null enforced) and turn NaN into null."""
    require_label(df, label)
    cols = []
    for f in df.schema.fields:
        if f.name == label:
            cols.append(checked_label(label).alias(label))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def numeric_reading(c: str, dt: T.DataType) -> Column:
    """How a non-numeric value reads as a number: booleans as 0/1, text trimmed and
    parsed, anything else (timestamps, binary) through its text form."""
    if isinstance(dt, T.BooleanType):
        return F.col(c).cast("int").cast("double")
    text = trimmed(F.col(f"`{c}`").cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def binary_like_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-numeric column: ``is_binary`` and ``n_distinct_numeric``.

    A column is binary when every non-null value, trimmed, reads as 0 or 1; an
    all-null column qualifies. All columns are judged in one aggregate pass.
    """
    fields = [f for f in df.schema.fields if (columns is None or f.name in columns)]
    fields = [f for f in fields if not is_numeric_type(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, is_binary boolean, n_distinct_numeric int"
        )
    aggs = []
    for i, f in enumerate(fields):
        v = numeric_reading(f.name, f.dataType)
        bad = F.col(f.name).isNotNull() & ~F.coalesce(v.isin(0.0, 1.0), F.lit(False))
        aggs.append(F.count_if(bad).alias(f"b{i}"))
        aggs.append(F.count_distinct(F.when(v.isin(0.0, 1.0), v)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col(f"b{i}") == 0).alias("is_binary"),
            F.when(F.col(f"b{i}") == 0, F.col(f"d{i}").cast("int")).alias("n_distinct_numeric"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


def column_roles(df: DataFrame, label: str) -> DataFrame:
    """Role of every non-label column: 'numeric', 'binary' or 'categorical'."""
    require_label(df, label)
    others = [f.name for f in df.schema.fields if f.name != label and not is_numeric_type(f.dataType)]
    flags = {r["column_name"]: r["is_binary"] for r in binary_like_columns(df, others).collect()}
    rows = []
    position = 0
    for f in df.schema.fields:
        if f.name == label:
            continue
        position += 1
        if is_numeric_type(f.dataType):
            role = "numeric"
        else:
            role = "binary" if flags.get(f.name) else "categorical"
        rows.append((f.name, position, role))
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, role string")


def split_other_roles(view: Labelled) -> tuple[list[str], list[str]]:
    """Split the non-numeric features into (binary, categorical), keeping order."""
    if not view.other:
        return [], []
    flags = {r["column_name"]: r["is_binary"] for r in binary_like_columns(view.df, view.other).collect()}
    binary = [c for c in view.other if flags.get(c)]
    categorical = [c for c in view.other if not flags.get(c)]
    return binary, categorical
