"""Kernel support vector machines by Newton steps, several fitted in the same passes.

Rows are mapped to random Fourier features z, on which a linear machine minimises

    |theta|^2 / 2 + C * sum(weight * max(0, 1 - y * theta.z)^2),    y = -1 or 1.

That objective is smooth and strictly convex, so Newton steps with a line search reach its minimum
from anywhere, usually within ten passes over the rows. In a pass each task adds up the gradient and
the curvature matrix of its rows for every machine; only these sums, which don't grow with the rows,
reach the driver. Machines that differ in the rows they leave out (for out-of-fold margins) share a pass.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task function so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A machine is done when a full Newton step would lower its objective by less than this share.
TOLERANCE = 1e-9
#: Steps are halved until the objective falls; below this size rounding hides any further fall.
SMALLEST_STEP = 2.0**-30
ROWS_AT_ONCE = 4096


@dataclass
class FourierMap:
    """z = sqrt(2 / D) * cos(w.x + phase) for D components, and a constant 1 for the intercept."""

    w: np.ndarray
    phase: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.sqrt(2.0 / len(self.phase)) * np.cos(x @ self.w.T + self.phase)
        return np.hstack([z, np.ones((len(x), 1))])


def hinge_sums(z: np.ndarray, y: np.ndarray, weight: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Loss, gradient and upper triangle of the curvature of the weighted squared hinge, in one vector."""
    slack = 1.0 - y * (z @ theta)
    near = (slack > 0) & (weight > 0)
    z, y, weight, slack = z[near], y[near], weight[near], slack[near]
    curvature = 2.0 * (z * weight[:, None]).T @ z
    gradient = -2.0 * (weight * y * slack) @ z
    return np.concatenate([[weight @ slack**2], gradient, curvature[np.triu_indices(len(theta))]])


def _summed(rows: DataFrame, features: list[str], fourier: FourierMap, factors: np.ndarray, thetas: np.ndarray) -> np.ndarray:
    """``hinge_sums`` of all rows for each theta; one line per machine."""
    width = 1 + thetas.shape[1] + thetas.shape[1] * (thetas.shape[1] + 1) // 2

    def add_up(batches):
        total = np.zeros((len(thetas), width))
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                z, label, fold = fourier(part[features].to_numpy("float64")), part["label"].to_numpy("int64"), part["fold"].to_numpy("int64")
                for i, theta in enumerate(thetas):
                    total[i] += hinge_sums(z, 2.0 * label - 1.0, part["weight"].to_numpy() * factors[i, fold, label], theta)
        yield pd.DataFrame({"at": np.arange(total.size), "part": total.ravel()})

    sums = rows.mapInPandas(add_up, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).toArrow()
    out = np.zeros(len(thetas) * width)
    out[sums["at"].to_numpy()] = sums["total"].to_numpy()
    return out.reshape(len(thetas), width)


class _Machine:
    """Where one machine stands: its best theta, the next direction and the size of the step to try."""

    def __init__(self, size: int, c: float):
        self.theta, self.c, self.loss = np.zeros(size), c, np.inf
        self.move, self.fall, self.step, self.done = np.zeros(size), 0.0, 1.0, False

    def trial(self) -> np.ndarray:
        return self.theta + self.step * self.move

    def learn(self, sums: np.ndarray) -> None:
        """Take the tried step if the objective fell enough, else halve it."""
        at, size = self.trial(), len(self.theta)
        loss = at @ at / 2 + self.c * sums[0]
        if loss > self.loss - 1e-4 * self.step * self.fall:
            self.step /= 2
            self.done = self.step < SMALLEST_STEP
            return
        gradient = at + self.c * sums[1 : 1 + size]
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = self.c * sums[1 + size :]
        curvature = upper + np.triu(upper, 1).T + np.eye(size)
        self.theta, self.loss, self.step = at, loss, 1.0
        self.move = -np.linalg.solve(curvature, gradient)
        self.fall = -(gradient @ self.move)
        self.done = not self.fall > TOLERANCE * loss  # also ends on NaN


def fit_machines(rows: DataFrame, features: list[str], fourier: FourierMap, c: float, factors: np.ndarray) -> np.ndarray:
    """Coefficients of one machine per line, the intercept last.

    ``rows`` has the features, 'label' (0 or 1), 'weight' and 'fold'. ``factors[machine, fold, label]``
    multiplies the weights of a machine's rows; 0 leaves a fold out. Without rows all coefficients are 0.
    """
    machines = [_Machine(len(fourier.phase) + 1, c) for _ in factors]
    while open_ones := [i for i, m in enumerate(machines) if not m.done]:
        sums = _summed(rows, features, fourier, factors[open_ones], np.array([machines[i].trial() for i in open_ones]))
        for i, found in zip(open_ones, sums):
            machines[i].learn(found)
    return np.array([m.theta for m in machines])


def fold_factors(rows: DataFrame, folds: int) -> np.ndarray:
    """Factors for ``fit_machines``: one machine on all rows, then one without each fold.

    Where a fold is left out, both classes are brought to half the weight of the remaining rows.
    """
    count, weight = np.zeros((folds, 2)), np.zeros((folds, 2))
    for r in rows.groupBy("fold", F.col("label").cast("int").alias("label")).agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect():
        count[r.fold, r.label], weight[r.fold, r.label] = r.n, r.w
    factors = np.ones((folds + 1, folds, 2))
    for k in range(folds):
        left = np.delete(weight, k, axis=0).sum(axis=0)
        factors[k + 1] = np.divide(np.delete(count, k, axis=0).sum() / 2, left, out=np.zeros(2), where=left > 0)
        factors[k + 1, k] = 0
    return factors


def held_out_margins(rows: DataFrame, features: list[str], fourier: FourierMap, thetas: np.ndarray) -> DataFrame:
    """(label, margin) of every row, by the machine that was fitted without the row's fold."""

    def score(batches):
        for batch in batches:
            own = thetas[batch["fold"].to_numpy("int64")]
            yield pd.DataFrame({"label": batch["label"], "margin": np.einsum("ij,ij->i", fourier(batch[features].to_numpy("float64")), own)})

    return rows.mapInPandas(score, "label double, margin double")
