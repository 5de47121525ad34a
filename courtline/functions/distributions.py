"""Distribution functions Spark SQL lacks, as Arrow-batched pandas UDFs.

They are applied to aggregated rows (one per pair, per quantile position), not
to raw box-score rows, so the Python work stays small.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Python workers need not have this package installed: its UDFs travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STD_NORMAL = NormalDist()


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc_reg(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 10_000):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        f *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        f *= step
        if abs(step - 1.0) < 1e-16:
            break
    return math.exp(ln_front) * f / a


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not np.isfinite(dof) or dof <= 0 or t != t:
        return None
    if math.isinf(t):
        return 0.0
    return betainc_reg(dof / 2.0, 0.5, dof / (dof + t * t))


def betainc_reg_array(a: np.ndarray, b: np.ndarray, x: np.ndarray, max_terms: int = 10_000) -> np.ndarray:
    """``betainc_reg`` over whole arrays: the same continued fraction, every element at once.

    Elements past the mean of the distribution use the symmetry
    I_x(a, b) = 1 - I_{1-x}(b, a); each element stops updating once its last
    step is within 1e-16 of one, and the loop ends when all have.
    """
    a, b, x = (np.asarray(v, dtype="float64") for v in (a, b, x))
    out = np.where(x <= 0.0, 0.0, 1.0)
    inside = (x > 0.0) & (x < 1.0)
    if not inside.any():
        return out
    a_, b_, x_ = a[inside], b[inside], x[inside]
    flip = x_ > (a_ + 1.0) / (a_ + b_ + 2.0)
    a_, b_, x_ = np.where(flip, b_, a_), np.where(flip, a_, b_), np.where(flip, 1.0 - x_, x_)
    ln_front = (np.vectorize(math.lgamma)(a_ + b_) - np.vectorize(math.lgamma)(a_) - np.vectorize(math.lgamma)(b_)
                + a_ * np.log(x_) + b_ * np.log1p(-x_))
    tiny = 1e-300

    def guard(v):
        return np.where(np.abs(v) > tiny, v, tiny)

    c = np.ones_like(x_)
    d = 1.0 / guard(1.0 - (a_ + b_) * x_ / (a_ + 1.0))
    f = d.copy()
    live = np.ones(x_.shape, dtype=bool)
    for m in range(1, max_terms):
        m2 = 2 * m
        num = m * (b_ - m) * x_ / ((a_ + m2 - 1.0) * (a_ + m2))
        d1 = 1.0 / guard(1.0 + num * d)
        c1 = guard(1.0 + num / c)
        f1 = f * d1 * c1
        num = -(a_ + m) * (a_ + b_ + m) * x_ / ((a_ + m2) * (a_ + m2 + 1.0))
        d2 = 1.0 / guard(1.0 + num * d1)
        c2 = guard(1.0 + num / c1)
        step = d2 * c2
        d, c, f = np.where(live, d2, d), np.where(live, c2, c), np.where(live, f1 * step, f)
        live &= ~(np.abs(step - 1.0) < 1e-16)
        if not live.any():
            break
    val = np.exp(ln_front) * f / a_
    out[inside] = np.where(flip, 1.0 - val, val)
    return out


def t_two_sided_p_array(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """``t_two_sided_p`` over arrays; NaN where t or dof is missing or dof is not positive and finite."""
    t, dof = np.asarray(t, dtype="float64"), np.asarray(dof, dtype="float64")
    out = np.full(t.shape, np.nan)
    ok = ~np.isnan(t) & np.isfinite(dof) & (dof > 0)
    inf = ok & np.isinf(t)
    out[inf] = 0.0
    fin = ok & ~inf
    if fin.any():
        tf, df = t[fin], dof[fin]
        out[fin] = betainc_reg_array(df / 2.0, np.full(df.shape, 0.5), df / (df + tf * tf))
    return out


@F.pandas_udf(DoubleType())
def t_pvalue(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p_array(t.to_numpy(dtype="float64", na_value=np.nan),
                                         dof.to_numpy(dtype="float64", na_value=np.nan)), dtype="float64")


@F.pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    """Standard normal quantile (Wichura's AS241 via the standard library)."""
    return p.map(lambda v: None if pd.isna(v) or not 0.0 < v < 1.0 else _STD_NORMAL.inv_cdf(float(v))).astype("float64")
