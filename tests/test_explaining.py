"""Shapley values, resampled fits, refined forecasts and the number of boosted trees."""

from itertools import permutations

import numpy as np
import pytest

from courtline.models import forecast
from courtline.models.bootstrap import draw_counts, resampled_moments
from courtline.models.linear import solve_ols


def test_resamples_cover_the_true_line(spark):
    """The share of made-up samples whose interval holds the true slope is near 95%."""
    counts = draw_counts(np.arange(20_000), 50, 7)
    assert counts.mean() == pytest.approx(1, abs=0.01) and counts.var() == pytest.approx(1, abs=0.02)
    rng, covered = np.random.default_rng(3), 0
    for sample in range(12):
        x = rng.normal(size=300)
        rows = [(sample, i, float(v), float(1 + 2 * v + e)) for i, (v, e) in enumerate(zip(x, rng.normal(size=300) * (1 + np.abs(x)), strict=True))]
        moments = resampled_moments(spark.createDataFrame(rows, "s int, i int, x double, y double").repartition(3), ["x"], ["s", "i"], 200)
        low, high = np.percentile([solve_ols(m)[1][0] for m in moments], [2.5, 97.5])
        covered += low <= 2 <= high
    assert covered >= 9


def test_refined_forecasts_never_fit_worse():
    rng = np.random.default_rng(4)
    for _ in range(40):
        y = 10 + np.cumsum(rng.normal(size=30)) * 0.3 + rng.normal(size=30) * 4
        for order in ((2, 1, 2), (1, 0, 1), (0, 1, 1), (3, 0, 0)):
            plain, fit = forecast.fit_arima(y, *order, refine=False), forecast.fit_arima(y, *order)
            assert fit["status"] == "ok"
            if plain["status"] == "ok":
                assert fit["sigma2"] <= plain["sigma2"] * (1 + 1e-9)
