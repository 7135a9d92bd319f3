"""Tail probabilities of the Student t and chi-square distributions.

Spark has no ``lgamma`` or incomplete beta / gamma functions, and p-values of
well-separated classes fall far below the smallest double. The regularized
incomplete beta and upper incomplete gamma functions are therefore evaluated by
continued fractions and series in log space, never as ``1 - cdf``.
Both return natural logarithms so callers can report ``log10_p`` even when
``p`` underflows.

These run as Arrow-batched pandas UDFs on tables with one row per tested
feature, never on data-sized input.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Ship this module's code with the UDFs so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LN10 = math.log(10.0)


def _settled(value: Callable[[int], float]) -> float:
    """``value(terms)`` with the number of terms doubled until the result stays the same."""
    terms, last = 32, value(32)
    while terms < 1 << 27:
        terms *= 2
        now = value(terms)
        if abs(now - last) <= 4e-16 * abs(now):
            return now
        last = now
    raise ArithmeticError("a tail probability did not settle")


def _beta_ratio(a: float, b: float, x: float) -> float:
    """a B(a, b) I_x(a, b) / (x^a (1 - x)^b), for x below the mean of the distribution.

    The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) is evaluated from its far end.
    """

    def from_end(pairs: int) -> float:
        rest = 1.0
        for m in range(pairs, -1, -1):
            if m < pairs:
                k = m + 1
                rest = 1.0 + k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k)) / rest
            rest = 1.0 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / rest
        return 1.0 / rest

    return _settled(from_end)


def log_betainc(a: float, b: float, x: float, one_minus_x: float | None = None) -> float:
    """ln I_x(a, b), the regularized incomplete beta function.

    ``one_minus_x`` may be passed when it is known more precisely than ``1 - x``.
    """
    y = 1.0 - x if one_minus_x is None else one_minus_x
    if x <= 0.0:
        return -math.inf
    if y <= 0.0:
        return 0.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(y)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return log_front + math.log(_beta_ratio(a, b, x)) - math.log(a)
    # Reflection: I_x(a, b) = 1 - I_{1-x}(b, a); here the result is not small.
    tail = math.exp(log_front + math.log(_beta_ratio(b, a, y)) - math.log(b))
    return math.log1p(-tail) if tail < 1.0 else -math.inf


def log_student_t_two_sided(t: float, dof: float) -> float:
    """ln P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if math.isnan(t) or math.isnan(dof) or dof <= 0.0:
        return math.nan
    if math.isinf(t):
        return -math.inf
    t2 = t * t
    x = dof / (dof + t2)
    y = t2 / (dof + t2)
    return log_betainc(dof / 2.0, 0.5, x, y)


def _gamma_front(s: float, z: float) -> float:
    return s * math.log(z) - z - math.lgamma(s)


def _log_lower_gamma(s: float, z: float) -> float:
    """ln P(s, z) for z below s + 1: the sum of z^k / (s (s+1) ... (s+k)), all terms at once."""
    total = _settled(lambda terms: 1.0 + float(np.cumprod(z / (s + np.arange(1.0, terms))).sum()))
    return _gamma_front(s, z) + math.log(total / s)


def _log_upper_gamma(s: float, z: float) -> float:
    """ln Q(s, z) for z from s + 1 on, by a continued fraction evaluated from its far end."""

    def from_end(terms: int) -> float:
        rest = z - s + 2 * terms + 1
        for k in range(terms, 0, -1):
            rest = z - s + 2 * k - 1 + k * (s - k) / rest
        return rest

    return _gamma_front(s, z) - math.log(_settled(from_end))


def log_chi2_upper(statistic: float, dof: float) -> float:
    """ln P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if math.isnan(statistic) or math.isnan(dof) or dof <= 0.0:
        return math.nan
    if statistic <= 0.0:
        return 0.0
    if math.isinf(statistic):
        return -math.inf
    s, z = dof / 2.0, statistic / 2.0
    if z < s + 1.0:
        lower = math.exp(_log_lower_gamma(s, z))
        return math.log1p(-lower) if lower < 1.0 else -math.inf
    return _log_upper_gamma(s, z)


_P_SCHEMA = StructType([StructField("p", DoubleType()), StructField("log10_p", DoubleType())])


def _to_p_frame(log_p: list[float]) -> pd.DataFrame:
    p = [math.exp(v) if v == v else math.nan for v in log_p]
    log10 = [v / _LN10 if v == v else math.nan for v in log_p]
    frame = pd.DataFrame({"p": p, "log10_p": log10})
    return frame.astype("float64")


@F.pandas_udf(_P_SCHEMA)
def _student_t_p(t: pd.Series, dof: pd.Series) -> pd.DataFrame:
    out = []
    for tv, dv in zip(t.tolist(), dof.tolist()):
        if tv is None or dv is None or tv != tv or dv != dv:
            out.append(math.nan)
        else:
            out.append(log_student_t_two_sided(float(tv), float(dv)))
    return _to_p_frame(out)


@F.pandas_udf(_P_SCHEMA)
def _chi2_p(statistic: pd.Series, dof: pd.Series) -> pd.DataFrame:
    out = []
    for sv, dv in zip(statistic.tolist(), dof.tolist()):
        if sv is None or dv is None or sv != sv or dv != dv:
            out.append(math.nan)
        else:
            out.append(log_chi2_upper(float(sv), float(dv)))
    return _to_p_frame(out)


def _nulls_for_nan(struct_col: Column) -> tuple[Column, Column]:
    p = struct_col.getField("p")
    lp = struct_col.getField("log10_p")
    return (F.when(F.isnan(p), None).otherwise(p), F.when(F.isnan(lp), None).otherwise(lp))


def student_t_p(t: Column, dof: Column) -> tuple[Column, Column]:
    """(p, log10_p) columns of the two-sided Student t test; null where t or dof is null."""
    s = _student_t_p(t.cast("double"), dof.cast("double"))
    p, lp = _nulls_for_nan(s)
    valid = t.isNotNull() & dof.isNotNull()
    return F.when(valid, p), F.when(valid, lp)


def chi2_p(statistic: Column, dof: Column) -> tuple[Column, Column]:
    """(p, log10_p) columns of the chi-square upper tail; null where an input is null."""
    s = _chi2_p(statistic.cast("double"), dof.cast("double"))
    p, lp = _nulls_for_nan(s)
    valid = statistic.isNotNull() & dof.isNotNull()
    return F.when(valid, p), F.when(valid, lp)
