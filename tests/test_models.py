"""Model solvers and explainers: optimality conditions, exact round trips and brute force."""

import itertools
import math
import random
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from courtline.models import forecast as fc
from courtline.models import linear as lin


def _regression_rows(n=400, p=4, seed=1):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, p))
    z[:, 3] = 0.8 * z[:, 0] + 0.2 * rng.normal(size=n)   # a correlated pair
    y = 1.5 + z @ np.array([2.0, -1.0, 0.0, 0.5]) + 0.3 * rng.normal(size=n)
    return z, y


def _moments(spark, z, y):
    names = [f"f{i}" for i in range(z.shape[1])]
    rows = [tuple(map(float, r)) + (float(t), i % 3) for i, (r, t) in enumerate(zip(z, y))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names) + ", y double, fold int")
    return lin.moments_by(df, names, "y", "fold"), names


def test_pooled_least_squares_matches_numpy(spark):
    z, y = _regression_rows()
    folds, _ = _moments(spark, z, y)
    b0, b = lin.solve_ols(lin.total(folds))
    want = np.linalg.lstsq(np.column_stack([np.ones(len(y)), z]), y, rcond=None)[0]
    assert np.allclose([b0, *b], want, atol=1e-9)
    # Leaving one fold out of the sums is the fit on the other folds.
    held = folds[0]
    b0h, bh = lin.solve_ols(lin.total(folds) - held)
    keep = np.arange(len(y)) % 3 != 0
    want_h = np.linalg.lstsq(np.column_stack([np.ones(keep.sum()), z[keep]]), y[keep], rcond=None)[0]
    assert np.allclose([b0h, *bh], want_h, atol=1e-9)


def test_ridge_and_elastic_net_optimality(spark):
    z, y = _regression_rows(seed=2)
    folds, _ = _moments(spark, z, y)
    mo = lin.total(folds)
    n = len(y)
    alpha = 5.0
    b0, b = lin.solve_ridge(mo, alpha)
    grad = -(z.T @ (y - b0 - z @ b)) + alpha * b
    assert np.allclose(grad, 0, atol=1e-8)
    assert abs(np.sum(y - b0 - z @ b)) < 1e-8

    a, rho = 0.05, 0.7
    b0, b = lin.solve_elastic_net(mo, a, rho)
    r = y - b0 - z @ b
    g = z.T @ r / n - a * (1 - rho) * b      # must equal a*rho*sign(b), or lie within it where b = 0
    for j in range(len(b)):
        if b[j] != 0:
            assert math.isclose(g[j], a * rho * np.sign(b[j]), abs_tol=1e-7)
        else:
            assert abs(g[j]) <= a * rho + 1e-7
    assert abs(r.mean()) < 1e-9


def _fitted_ensemble(spark, kind, tmp):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    y = np.where(x[:, 0] > 0, 3.0, -1.0) + x[:, 1] * x[:, 2] + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, label double")
    est = (GBTRegressor(maxDepth=3, maxIter=8, seed=1) if kind == "gbt"
           else RandomForestRegressor(maxDepth=4, numTrees=5, seed=1))
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"), est]).fit(df)
    path = os.path.join(tmp, kind)
    model.stages[-1].write().overwrite().save(path)
    preds = np.array([r["prediction"] for r in model.transform(df).select("prediction").collect()])
    return x[:40], preds[:40], path


def _brute_shapley(tree, w, x):
    """Shapley values from their definition, with the cover-weighted conditional expectation."""
    p = len(x)

    def value(subset, node_id=0):
        nd = tree[node_id]
        if nd["left"] < 0:
            return nd["value"]
        if nd["feature"] in subset:
            nxt = nd["left"] if x[nd["feature"]] <= nd["threshold"] else nd["right"]
            return value(subset, nxt)
        lc, rc = tree[nd["left"]]["cover"], tree[nd["right"]]["cover"]
        return (lc * value(subset, nd["left"]) + rc * value(subset, nd["right"])) / (lc + rc)

    phi = np.zeros(p)
    for j in range(p):
        others = [k for k in range(p) if k != j]
        for size in range(p):
            for s in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
                phi[j] += weight * (value(set(s) | {j}) - value(set(s)))
    return w * phi


def test_arima_recovers_known_coefficients():
    rng = np.random.default_rng(8)
    n = 3000
    e = rng.normal(size=n + 1)
    ar = np.zeros(n)
    for t in range(1, n):
        ar[t] = 0.6 * ar[t - 1] + e[t]
    fit = fc.fit_arima(ar + 10.0, 1, 0, 0)
    assert abs(fit["phi"][0] - 0.6) < 0.05
    assert abs(fit["c"] / (1 - fit["phi"][0]) - 10.0) < 0.3

    ma = e[1:] + 0.5 * e[:-1]
    fit = fc.fit_arima(np.cumsum(ma), 0, 1, 1)
    assert abs(fit["theta"][0] - 0.5) < 0.08
    assert fit["status"] == "ok"


def test_forecast_interval_widens_with_horizon():
    rng = np.random.default_rng(9)
    y = np.cumsum(rng.normal(size=60)) + 20
    fit = fc.fit_arima(y, 1, 1, 0)
    out = fc.forecast(fit, 5, 0.9)
    point, (low, high) = out[0], (out[1], out[2])
    widths = np.asarray(high) - np.asarray(low)
    assert np.all(np.diff(widths) > 0)
    assert np.all(np.asarray(low) < np.asarray(point)) and np.all(np.asarray(point) < np.asarray(high))


def _knn_brute(rows, k_max=5):
    """Per-row nearest training rows by the plain definition, one series at a time."""
    out = {}
    series = {}
    for r in rows:
        series.setdefault((r[0], r[1]), []).append(r)
    for key, rs in series.items():
        rs = sorted(rs, key=lambda r: r[3])
        train = [r for r in rs if r[4] == "train"]
        k = min(k_max, len(train) - 1)
        for r in rs:
            if k < 1:
                out[(key, r[2])] = None
                continue
            dist = sorted(((math.dist(r[6:], t[6:]), t[3], t[5]) for t in train), key=lambda z: (z[0], z[1]))[:k]
            zeros = [y for d, _, y in dist if d == 0]
            out[(key, r[2])] = (sum(zeros) / len(zeros) if zeros
                                else sum(y / d for d, _, y in dist) / sum(1 / d for d, _, _ in dist))
    return out


def test_backtest_scores_each_origin_on_earlier_games_only(spark):
    rng = np.random.default_rng(9)
    long_y = np.round(10 + np.cumsum(rng.normal(0, 2, 18)))
    rows = [(2024, "P1", r + 1, 1000 + r, int(v)) for r, v in enumerate(long_y)]
    rows += [(2024, "P2", r + 1, 2000 + r, 5) for r in range(8)]  # too short to backtest
    df = spark.createDataFrame(rows, "season long, player_id string, round_no long, game_id long, pts long")
    got = {r["model"]: r for r in fc.backtest_series(df, "pts", (2, 1, 2), holdout=5, level=0.9,
                                                     min_train=10).collect()}
    assert set(got) == {"fixed", "auto"}
    for model, r in got.items():
        errs, inside, unusable = [], [], 0
        for t in range(13, 18):
            fit = fc.search_order(long_y[:t]) if model == "auto" else fc.fit_stable(long_y[:t], (2, 1, 2))
            if fit is None or fit["status"] != "ok":
                unusable += 1
                continue
            mean, lo, hi = fc.forecast(fit, 1, 0.9)
            errs.append(long_y[t] - mean[0])
            inside.append(lo[0] <= long_y[t] <= hi[0])
        assert r["origins"] == 5 and r["unusable"] == unusable
        if errs:
            assert math.isclose(r["mae"], float(np.mean(np.abs(errs))), rel_tol=1e-9)
            assert math.isclose(r["rmse"], float(np.sqrt(np.mean(np.square(errs)))), rel_tol=1e-9)
            assert math.isclose(r["coverage"], float(np.mean(inside)), rel_tol=1e-9)


def test_rows_without_a_fold_are_fitted_but_not_scored():
    """A series too short for folds still counts in every fit."""
    from courtline.models.linear import Moments, cv_pick

    def moments(n):
        return Moments(n, np.zeros(1), 0.0, np.eye(1), np.zeros(1), float(n))

    fitted, scored = [], []
    cv_pick({0: moments(5), 1: moments(7), None: moments(2)}, lambda mo, a: (fitted.append(mo.n), np.zeros(1)), [1.0],
            lambda held, b0, b: scored.append(held.n) or 1.0, False, prefer=lambda a: a)
    assert fitted == [9, 7] and scored == [5, 7]


def test_every_series_gets_a_stable_forecast():
    from courtline.models.forecast import fit_stable, search_order

    rng = np.random.default_rng(0)
    for y in [np.full(10, 4.0), np.arange(10.0), *(rng.poisson(9, n).astype(float) for n in (10, 12, 25, 60) for _ in range(10))]:
        for fit in (fit_stable(y, (2, 1, 2)), search_order(y)):
            mean, low, high = fc.forecast(fit, 5, 0.9)
            assert fit["status"] == "ok" and np.all(np.isfinite(mean)) and np.all(low <= high) and np.abs(mean).max() < 1000


def test_player_careers(spark):
    from courtline.operators.aggregates import player_careers

    played = spark.createDataFrame([("p", 2023, "B", 10, 8.0), ("p", 2023, "A", None, None), ("p", 2025, "A", 4, 2.0), ("q", 2025, "A", 1, None)],
                                   "player_id string, season long, team string, pts long, game_score double")
    profiles = spark.createDataFrame([("p", "F", "2000-05-01", 2), ("p", "C", None, 2), ("p", "A", "1990-01-01", 1)],
                                     "player_id string, position string, birth_date string, updated_at int")
    profiles = profiles.withColumn("birth_date", profiles["birth_date"].cast("date"))
    rows = {(r.player_id, r.season): r for r in player_careers(played, profiles).collect()}
    last = rows["p", 2025]
    assert (last.season_no, last.position, last.age, last.gs_change, last.career_games, last.career_pts, last.career_gs_mean) == (
        2, "C", 25, -6.0, 3, 14, 5.0)
    assert rows["p", 2023].clubs == ["A", "B"] and rows["p", 2023].gs_change is None and rows["q", 2025].age is None
