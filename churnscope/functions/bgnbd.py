"""BG/NBD and Gamma-Gamma formulas as Spark expressions.

``P(alive)`` and the expected spend are closed forms and stay native.  The
expected number of purchases needs the Gauss hypergeometric series; it is
evaluated by a vectorised pandas UDF over distinct ``(x, T)`` inputs for a
whole grid of horizons at once, then multiplied by ``P(alive)`` in Spark.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

# Executors may not have this package installed: ship this module's code with
# the Python functions that Spark runs in tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float

    @classmethod
    def from_dict(cls, d: dict[str, float]) -> BgNbdParams:
        return cls(r=d["r"], alpha=d["alpha"], a=d["a"], b=d["b"])


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float

    @classmethod
    def from_dict(cls, d: dict[str, float]) -> GammaGammaParams:
        return cls(p=d["p"], q=d["q"], v=d["v"])


def p_alive(params: BgNbdParams, x: Column, t_x: Column, T: Column) -> Column:
    """P(alive) = 1 / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+t_x))^(r+x)), in log form."""
    r, alpha, a, b = (F.lit(float(v)) for v in (params.r, params.alpha, params.a, params.b))
    log_odds = F.log(a) - F.log(b + x - 1) + (r + x) * (F.log(alpha + T) - F.log(alpha + t_x))
    return F.when(x <= 0, F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(log_odds)))


def expected_avg_spend(params: GammaGammaParams, x: Column, m: Column, fallback: Column | None = None) -> Column:
    """E[M] = p (v + x m) / (p x + q - 1); ``fallback`` (default m) when x = 0 or p x + q <= 1."""
    p, q, v = (F.lit(float(val)) for val in (params.p, params.q, params.v))
    den = p * x + q - 1
    fb = m if fallback is None else fallback
    return F.when((x <= 0) | (den <= 0), fb).otherwise(p * (v + x * m) / den)


def _hyp2f1(A: float, B: float, C: np.ndarray, z: np.ndarray, max_terms: int = 1_000_000) -> np.ndarray:
    """Gauss series 2F1(A, B; C; z) summed to full double precision, vectorised.

    Undefined inputs give NaN; a series that needs more than ``max_terms`` is an error.
    """
    total = np.ones_like(z)
    term = np.ones_like(z)
    active = np.ones(z.shape, dtype=bool)
    k = 0
    while active.any() and k < max_terms:
        idx = np.nonzero(active)[0]
        t = term[idx] * z[idx] * (A + k) * (B + k) / ((C[idx] + k) * (k + 1))
        term[idx] = t
        total[idx] += t
        k += 1
        done = np.isnan(t) | (np.abs(t) <= 1e-17 * np.maximum(np.abs(total[idx]), 1e-300))
        active[idx[done]] = False
    if active.any():
        raise ArithmeticError(f"hypergeometric series has not converged after {max_terms} terms")
    return total


def expected_purchases_grid_np(
    params: BgNbdParams, x: np.ndarray, T: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """G(x, T, t) = E[Y(t)] / P(alive) for each row and each horizon in ``times``.

    Euler form: c/(a-1) (1 - (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)), with
    c = a+b+x-1 and z = t/(alpha+T+t).  Returns an array (rows, len(times)).
    """
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    x = np.asarray(x, dtype=float)
    T = np.asarray(T, dtype=float)
    n, m = len(x), len(times)
    xx = np.repeat(x, m)
    TT = np.repeat(T, m)
    tt = np.tile(np.asarray(times, dtype=float), n)
    c = a + b + xx - 1.0
    z = tt / (alpha + TT + tt)
    am1 = a - 1.0
    if abs(am1) < 1e-12:
        am1 = 1e-12
    f = _hyp2f1(a + b - 1.0 - r, a - 1.0, c, z)
    g = c / am1 * (1.0 - np.power(1.0 - z, a - 1.0) * f)
    g = np.where(tt <= 0, 0.0, g)
    return g.reshape(n, m)


def expected_purchases_grid_udf(params: BgNbdParams, times: list[float]):
    """Pandas UDF ``(x, T) -> array`` of G at each horizon in ``times``; null if either is null.

    The series is summed once per distinct pair of a batch.
    """
    times_arr = np.asarray(times, dtype=float)

    @pandas_udf(ArrayType(DoubleType()))
    def grid(x: pd.Series, T: pd.Series) -> pd.Series:
        pairs = np.column_stack([x.to_numpy(dtype=float), T.to_numpy(dtype=float)])
        known = ~np.isnan(pairs).any(axis=1)
        distinct, place = np.unique(pairs[known], axis=0, return_inverse=True)
        g = expected_purchases_grid_np(params, distinct[:, 0], distinct[:, 1], times_arr)
        row = np.full(len(pairs), -1)
        row[known] = place.ravel()
        return pd.Series([g[i] if i >= 0 else None for i in row], dtype=object)

    return grid
