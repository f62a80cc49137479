"""Weighted, L2-penalised logistic regression by Newton's method.

The objective is strictly convex, so Newton steps reach the unique optimum in
a handful of passes over rows that are stored as blocks of numbers.  Each pass
computes, inside every partition with NumPy,
the partial objective, gradient and Hessian (features x features numbers per
partition), and Spark sums the partials by position.  Only the summed
statistics reach the driver, never rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.session import stored

# Executors may not have this package installed: ship this module's code with
# the Python functions that Spark runs in tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LogisticFit:
    intercept: float
    coef: np.ndarray
    objective: float
    converged: bool
    iterations: int

    def margin(self, cols: list[Column]) -> Column:
        m = F.lit(float(self.intercept))
        for b, c in zip(self.coef, cols):
            m = m + F.lit(float(b)) * c
        return m


# Rows in one stored block: small enough that a task's buffers hold many blocks.
BLOCK_ROWS = 1000


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows as blocks of at most ``BLOCK_ROWS``, each the bytes of its columns one after another."""
    for pdf in batches:
        values = pdf.to_numpy(dtype=float)
        parts = [values[i : i + BLOCK_ROWS].tobytes(order="F") for i in range(0, len(values), BLOCK_ROWS)]
        yield pd.DataFrame({"block": parts})


def _partials(batches: Iterator[pd.DataFrame], beta: np.ndarray, n_feat: int) -> Iterator[pd.DataFrame]:
    k = n_feat + 1
    obj = 0.0
    grad = np.zeros(k)
    hess = np.zeros((k, k))
    for pdf in batches:
        for block in pdf["block"]:
            columns = np.frombuffer(block).reshape(n_feat + 2, -1)
            t, w = columns[n_feat], columns[n_feat + 1]
            x = np.vstack([np.ones(len(t)), columns[:n_feat]])
            m = beta @ x
            p = 1.0 / (1.0 + np.exp(-m))
            obj += float(np.sum(w * (np.logaddexp(0.0, m) - t * m)))
            grad += x @ (w * (p - t))
            hess += (x * (w * p * (1.0 - p))) @ x.T
    vals = np.concatenate([[obj], grad, hess.ravel()])
    yield pd.DataFrame({"k": np.arange(len(vals), dtype=np.int32), "v": vals})


def fit_weighted_logistic(
    df: DataFrame,
    features: list[Column],
    target: Column,
    weight: Column,
    l2: float,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> LogisticFit:
    """Minimise sum w (softplus(m) - t m) + (l2 / 2) |coef|^2 with m = b0 + coef . x.

    ``target`` may be fractional (soft labels); the intercept is not penalised.
    """
    n_feat = len(features)
    rows = df.select(*[c.cast("double").alias(f"x{i}") for i, c in enumerate(features)], target.cast("double").alias("_t"), weight.cast("double").alias("_w"))
    # Every step reads all rows: they are turned into arrays once, not in each step.
    data = stored(rows.mapInPandas(_blocks, "block binary"))
    k = n_feat + 1
    pen = np.full(k, float(l2))
    pen[0] = 0.0

    def evaluate(beta: np.ndarray):
        part = data.mapInPandas(lambda it: _partials(it, beta, n_feat), "k int, v double")
        sums = part.groupBy("k").agg(F.sum("v").alias("v")).collect()
        vals = np.zeros(1 + k + k * k)
        for r in sums:
            vals[r["k"]] = r["v"]
        obj = vals[0] + 0.5 * float(np.sum(pen * beta * beta))
        grad = vals[1 : 1 + k] + pen * beta
        hess = vals[1 + k :].reshape(k, k) + np.diag(pen)
        return obj, grad, hess

    beta = np.zeros(k)
    obj, grad, hess = evaluate(beta)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        step = np.linalg.solve(hess, -grad)
        t = 1.0
        while True:
            nb = beta + t * step
            nobj, ngrad, nhess = evaluate(nb)
            if nobj <= obj + 1e-12 * max(1.0, abs(obj)) or t < 1e-8:
                break
            t *= 0.5
        small = np.max(np.abs(nb - beta)) < tol or abs(obj - nobj) <= 1e-15 * max(1.0, abs(obj))
        beta, obj, grad, hess = nb, nobj, ngrad, nhess
        if small or np.max(np.abs(grad)) < 1e-9 * max(1.0, abs(obj)):
            converged = True
            break
    return LogisticFit(float(beta[0]), beta[1:].copy(), float(obj), converged, it)
