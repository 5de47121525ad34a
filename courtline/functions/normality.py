"""Shapiro-Wilk W and its p-value (Royston 1995, algorithm AS R94).

Applied once per player-season column to the array of that column's values,
a group bounded by the length of a season.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Python workers need not have this package installed: its UDFs travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Polynomial coefficients of AS R94 (Royston 1995), constant term first.
C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]

_N = NormalDist()


def _poly(c, x):
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """(W, p) for 3 or more values with nonzero range, else (None, None).

    The p-value's formula was fitted on up to 5000 values and is extended beyond.
    """
    x = np.sort(np.asarray([v for v in values if v is not None and not math.isnan(v)], dtype=float))
    n = len(x)
    if n < 3 or x[-1] - x[0] <= 0:
        return None, None
    half = n // 2
    if n == 3:
        a = np.array([math.sqrt(0.5)])
    else:
        m = np.array([_N.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)])
        summ2 = 2.0 * float((m ** 2).sum())
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(C1, rsn) - m[0] / ssumm2
        a = np.empty(half)
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(C2, rsn)
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a[1] = a2
            start = 2
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            start = 1
        a[0] = a1
        a[start:] = -m[start:] / fac
    full = np.zeros(n)
    full[:half] = -a
    full[n - half:] = a[::-1]
    xc = x - x.mean()
    ac = full - full.mean()
    w = float((ac @ xc) ** 2 / ((ac @ ac) * (xc @ xc)))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3.0))
        return w, min(p, 1.0)
    w1 = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(G, n)
        if w1 >= gamma:
            return w, 1e-99
        y = -math.log(gamma - w1)
        mu = _poly(C3, n)
        sigma = math.exp(_poly(C4, n))
    else:
        xx = math.log(n)
        y = w1
        mu = _poly(C5, xx)
        sigma = math.exp(_poly(C6, xx))
    if math.isinf(y):
        return w, 1.0
    p = 0.5 * math.erfc((y - mu) / (sigma * math.sqrt(2.0)))
    return w, p


SW_TYPE = StructType([StructField("w", DoubleType()), StructField("p", DoubleType())])


@F.pandas_udf(SW_TYPE)
def shapiro_wilk_udf(arrays: pd.Series) -> pd.DataFrame:
    out = [shapiro_wilk(list(a)) for a in arrays]
    return pd.DataFrame({"w": [o[0] for o in out], "p": [o[1] for o in out]}, dtype="float64")
