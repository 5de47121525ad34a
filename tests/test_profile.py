"""Correlation profile and t-distribution tails against direct computation."""

import math
import random

import numpy as np
import pandas as pd

from courtline.functions.distributions import (
    betainc_reg, betainc_reg_array, t_two_sided_p, t_two_sided_p_array,
)

COLUMNS = ["a", "b", "c"]


def _built_series(seed=11):
    """Two made-up series with nulls, a constant column in one and a two-row series."""
    rng = random.Random(seed)
    rows = []
    for g in range(12):
        a = rng.gauss(0, 1)
        b = None if g % 5 == 0 else 2 * a + rng.gauss(0, 0.5)
        c = None if g % 4 == 1 else rng.gauss(0, 1)
        rows.append((2024, "P1", float(a), b, c))
    for g in range(9):
        rows.append((2024, "P2", float(g), 3.0, float(rng.randint(0, 5))))
    rows += [(2023, "P3", 1.0, 2.0, 3.0), (2023, "P3", 2.0, 1.0, None)]
    return rows


def test_array_tails_equal_the_scalar_ones():
    rng = np.random.default_rng(3)
    t = np.concatenate([rng.normal(0, 3, 500), [0.0, np.inf, -np.inf, np.nan, 40.0]])
    dof = np.concatenate([rng.integers(1, 60, 500).astype(float), [1.0, 2.0, 3.0, 4.0, 0.0]])
    got = t_two_sided_p_array(t, dof)
    for g, a, b in zip(got, t, dof):
        want = t_two_sided_p(float(a), float(b))
        if want is None:
            assert math.isnan(g)
        else:
            assert math.isclose(g, want, rel_tol=1e-12, abs_tol=1e-15)
    a, b, x = rng.uniform(0.1, 40, 300), rng.uniform(0.1, 40, 300), rng.uniform(0, 1, 300)
    x[:3] = [0.0, 1.0, 0.5]
    for g, *args in zip(betainc_reg_array(a, b, x), a, b, x):
        assert math.isclose(g, betainc_reg(*args), rel_tol=1e-12, abs_tol=1e-15)
