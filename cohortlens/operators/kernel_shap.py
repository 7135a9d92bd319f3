"""Shapley values of the kernel SVM's probability against a background sample.

The value of a feature set S for a row x is the model's mean output over the
background rows with the features in S taken from x and the rest from the
background row (interventional expectation). Shapley values are the weighted least
squares fit of an additive model to these values, held to add up to the output. With
few features every coalition enters the fit, which makes it exact; with more, coalitions
are drawn by their weight, each with its complement.

The random-feature SVM makes this cheap: its margin depends on w . h for the
hybrid row h, and w . h splits into a part from x and a part from the background
row. The background part of every coalition is computed once per task; each row
then costs one cosine per (coalition, background row, component). Rows to
explain are spread over tasks by ``mapInPandas``; the model parameters and the
background sample (a few hundred rows) ship with the function.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task function so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUBSET_CHUNK = 64
#: Coalitions in a fit; up to ten features this covers all of them.
COALITIONS = 2048


def draw_coalitions(m: int, most: int = COALITIONS, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """(member[coalition, feature], weight) for a fit over ``m`` features.

    All coalitions but the empty and the full one if there are at most ``most`` of them. Else
    half as many are drawn with their complements, sizes by their total weight.
    """
    if 2**m - 2 <= most:
        member = (np.arange(1, 2**m - 1)[:, None] >> np.arange(m)) & 1
        size = member.sum(axis=1)
        return member.astype(float), np.array([1.0 / (math.comb(m, s) * s * (m - s)) for s in size])
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, m)
    chance = 1.0 / (sizes * (m - sizes))
    size = rng.choice(sizes, most // 2, p=chance / chance.sum())
    places = rng.random((most // 2, m)).argsort(axis=1).argsort(axis=1)
    drawn = (places < size[:, None]).astype(float)
    member, times = np.unique(np.concatenate([drawn, 1.0 - drawn]), axis=0, return_counts=True)
    return member, times.astype(float)


def coalition_values(svm: dict, x: np.ndarray, background: np.ndarray, member: np.ndarray) -> np.ndarray:
    """v[coalition, row]: mean probability over the background with the coalition's features from the row."""
    w, phase, coef = svm["w"], svm["phase"], svm["coef"]
    scale = math.sqrt(2.0 / w.shape[0])
    v = np.zeros((len(member), len(x)))
    for start in range(0, len(member), SUBSET_CHUNK):
        mem = member[start : start + SUBSET_CHUNK]
        # Background part of w . h for every (coalition, background row): (s, b, d).
        back = np.einsum("sm,bm,dm->sbd", 1.0 - mem, background, w, optimize=True) + phase
        for r in range(len(x)):
            front = (mem * x[r]) @ w.T
            z = scale * np.cos(back + front[:, None, :])
            margin = z @ coef + svm["intercept"]
            prob = 1.0 / (1.0 + np.exp(svm["a"] * margin + svm["b"]))
            v[start : start + SUBSET_CHUNK, r] = prob.mean(axis=1)
    return v


def shapley_values(v: np.ndarray, member: np.ndarray, weight: np.ndarray, empty: np.ndarray, full: np.ndarray) -> np.ndarray:
    """phi[row, feature] from v[coalition, row] and the values of the empty and the full coalition."""
    weighted = member * weight[:, None]
    inverse = np.linalg.pinv(weighted.T @ member)
    free = inverse @ weighted.T @ (v - empty)
    spread = inverse.sum(axis=1) / inverse.sum()
    return (free + np.outer(spread, full - empty - free.sum(axis=0))).T


def kernel_shap(
    df: DataFrame, features: list[str], keys: list[str], svm: dict, background: np.ndarray, coalitions: int = COALITIONS
) -> DataFrame:
    """Long table (keys..., feature, shap, base_value, units) of the SVM's probability."""
    names = list(features)
    params = {k: svm[k] for k in ("w", "phase", "coef", "intercept", "a", "b")}
    bg = np.asarray(background, dtype="float64")
    member, weight = draw_coalitions(len(names), coalitions)
    ends = np.array([np.zeros(len(names)), np.ones(len(names))])
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, feature string, shap double, base_value double, units string"

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype="float64")
            empty, full = coalition_values(params, x, bg, ends)
            phi = shapley_values(coalition_values(params, x, bg, member), member, weight, empty, full)
            yield pd.DataFrame(
                {
                    **{k: np.repeat(pdf[k].to_numpy(), len(names)) for k in keys},
                    "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                    "shap": phi.reshape(-1),
                    "base_value": float(empty[0]),
                    "units": "probability",
                }
            )

    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in names]).mapInPandas(explain, schema)
