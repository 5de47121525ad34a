"""Pooled linear models fitted from sufficient statistics.

One distributed pass aggregates, per fold, the count, the sums of the
features and the target, and their cross products (the Gram matrix). Every
least-squares, ridge, lasso and elastic-net fit of a cross-validation grid is
then solved from those p x p matrices: a 20-penalty by 5-fold grid costs one
scan of the data instead of a hundred. What reaches the driver is
(folds x p^2) numbers, independent of the number of rows. Predictions are a
dot product written as a column expression, so scoring stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of (z, y) over a set of rows."""

    n: float
    sz: np.ndarray
    sy: float
    szz: np.ndarray
    szy: np.ndarray
    syy: float

    def __add__(self, o: Moments) -> Moments:
        return Moments(self.n + o.n, self.sz + o.sz, self.sy + o.sy, self.szz + o.szz,
                       self.szy + o.szy, self.syy + o.syy)

    def __sub__(self, o: Moments) -> Moments:
        return Moments(self.n - o.n, self.sz - o.sz, self.sy - o.sy, self.szz - o.szz,
                       self.szy - o.szy, self.syy - o.syy)

    def centred(self):
        """Centred cross products (C, c) and the means (zbar, ybar)."""
        zbar = self.sz / self.n
        ybar = self.sy / self.n
        c_zz = self.szz - self.n * np.outer(zbar, zbar)
        c_zy = self.szy - self.n * zbar * ybar
        return c_zz, c_zy, zbar, ybar

    def sse(self, b0: float, b: np.ndarray) -> float:
        """Sum of squared errors of y - b0 - z.b over these rows."""
        return float(self.syy - 2 * b0 * self.sy - 2 * b @ self.szy + self.n * b0 * b0
                     + 2 * b0 * (b @ self.sz) + b @ self.szz @ b)

    def sst(self) -> float:
        return float(self.syy - self.sy * self.sy / self.n)


def moments_by(df: DataFrame, features: list[str], label: str = "y", group: str | None = None) -> dict:
    """Moments per value of ``group`` (or one entry, key None), in one aggregation."""
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy"), F.sum(F.col(label) * F.col(label)).alias("syy")]
    aggs += [F.sum(c).alias(f"s{i}") for i, c in enumerate(features)]
    aggs += [F.sum(F.col(c) * F.col(label)).alias(f"sy{i}") for i, c in enumerate(features)]
    aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"s{i}_{j}")
             for i in range(p) for j in range(i, p)]
    rows = (df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        szz = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                szz[i, j] = szz[j, i] = r[f"s{i}_{j}"] or 0.0
        out[r[group] if group else None] = Moments(
            float(r["n"]), np.array([r[f"s{i}"] or 0.0 for i in range(p)]), float(r["sy"] or 0.0), szz,
            np.array([r[f"sy{i}"] or 0.0 for i in range(p)]), float(r["syy"] or 0.0))
    return out


def total(moments: dict) -> Moments:
    vals = list(moments.values())
    acc = vals[0]
    for v in vals[1:]:
        acc = acc + v
    return acc


def solve_ols(mo: Moments) -> tuple[float, np.ndarray]:
    """Least squares with intercept; the minimum-norm solution when features are collinear."""
    c_zz, c_zy, zbar, ybar = mo.centred()
    b = np.linalg.lstsq(c_zz, c_zy, rcond=None)[0]
    return float(ybar - zbar @ b), b


def solve_ridge(mo: Moments, alpha: float) -> tuple[float, np.ndarray]:
    """Minimises sum (y - b0 - z.b)^2 + alpha*|b|^2 with an unpenalised intercept."""
    c_zz, c_zy, zbar, ybar = mo.centred()
    b = np.linalg.solve(c_zz + alpha * np.eye(len(c_zy)), c_zy)
    return float(ybar - zbar @ b), b


def solve_elastic_net(mo: Moments, alpha: float, rho: float, tol: float = 1e-13,
                      max_iter: int = 100_000, start: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Minimises (1/2N) sum (y - b0 - z.b)^2 + alpha*rho*|b|_1 + alpha*(1-rho)/2*|b|^2.

    Cyclic coordinate descent in covariance form (Friedman, Hastie and Tibshirani
    2010): each update needs only the centred Gram matrix.
    """
    c_zz, c_zy, zbar, ybar = mo.centred()
    n = mo.n
    p = len(c_zy)
    b = np.zeros(p) if start is None else start.copy()
    l1, l2 = n * alpha * rho, n * alpha * (1 - rho)
    diag = np.diag(c_zz)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            r = c_zy[j] - c_zz[j] @ b + diag[j] * b[j]
            new = np.sign(r) * max(abs(r) - l1, 0.0) / (diag[j] + l2)
            delta = max(delta, abs(new - b[j]) * np.sqrt(diag[j]))
            b[j] = new
        if delta < tol * max(1.0, np.sqrt(abs(mo.sst()))):
            break
    return float(ybar - zbar @ b), b


def prediction(b0: float, b: np.ndarray, features: list[str]) -> Column:
    expr = F.lit(float(b0))
    for coef, c in zip(b, features):
        expr = expr + F.lit(float(coef)) * F.col(c)
    return expr


def log_grid(lo: float, hi: float, n: int) -> list[float]:
    return [float(v) for v in np.logspace(np.log10(lo), np.log10(hi), n)]


def cv_pick(folds: dict, fit, candidates, score, higher_is_better: bool, prefer):
    """Mean validation score of each candidate over the folds with rows; best by ``prefer``.

    Rows without a fold (key None) are outside every fold: they are fitted, never scored.
    """
    all_rows = total(folds)
    scored = []
    for cand in candidates:
        vals = []
        for f, held in folds.items():
            if f is None or held.n <= 0:
                continue
            b0, b = fit(all_rows - held, cand)
            vals.append(score(held, b0, b))
        vals = [v for v in vals if v is not None and np.isfinite(v)]
        if vals:
            scored.append((float(np.mean(vals)), cand))
    sign = -1.0 if higher_is_better else 1.0
    return min(scored, key=lambda t: (sign * t[0], prefer(t[1])))[1]


def r2_score(held: Moments, b0, b):
    sst = held.sst()
    if held.n < 2 or sst <= 0:
        return None
    return 1.0 - held.sse(b0, b) / sst


def mse_score(held: Moments, b0, b):
    return held.sse(b0, b) / held.n
