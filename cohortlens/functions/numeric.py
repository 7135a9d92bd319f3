"""Numeric column helpers.

Spark runs with ANSI semantics: casts and divisions by zero raise, and NaN is not
null. These helpers keep expressions total so one bad cell never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Smallest double step above 1.0; probabilities are clipped to [EPS, 1 - EPS]
# before taking logs, as binary cross-entropy is usually defined.
EPS = 2.220446049250313e-16


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, including infinities, is kept."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(c: str | Column, data_type=None) -> Column:
    """Null, or NaN for floating columns."""
    c = col_of(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * numerator / denominator, rounded half-even; null on a zero denominator."""
    return F.bround(F.try_divide(numerator * F.lit(100.0), denominator), places)


def safe_divide(numerator: Column, denominator: Column, default: float | None = None) -> Column:
    """numerator / denominator, or ``default`` when the denominator is 0 or null."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def ci95(sd: Column, n: Column) -> Column:
    """95% half-width 1.96 * sd / sqrt(max(1, n)); a null sd counts as 0."""
    return F.lit(1.96) * F.coalesce(sd, F.lit(0.0)) / F.sqrt(F.greatest(F.lit(1), n).cast("double"))


def clip_probability(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))


def log_loss_term(label: Column, prob: Column) -> Column:
    """Per-row binary cross-entropy with the probability clipped away from 0 and 1."""
    q = clip_probability(prob)
    y = label.cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


#: Decimal notation; Spark's own cast also takes forms such as ``1d``.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """Text without white space at its ends, tabs and line ends included."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
