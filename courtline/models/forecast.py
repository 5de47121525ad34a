"""Per-series ARIMA forecasts for every player-season at once.

A series is a player-season's points in game order. A season is a few dozen games, so
the number of series, not their length, grows with the data. Series of equal length are
stacked and fitted together: every array below has a series on its first axis.

Estimation starts from the Hannan-Rissanen two-stage regression (Hannan and Rissanen
1982): a long autoregression estimates the innovations, then least squares of
the (differenced) series on its own lags and the lagged innovations gives the
AR and MA coefficients. Gauss-Newton steps then lower the conditional sum of squares
among stationary and invertible models. AIC uses the Gaussian likelihood of the
residuals, all orders scored on the same observations. Interval half-widths
come from the psi-weights of the integrated model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from courtline.operators.grouped import map_frames

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    n = x.shape[1]
    return np.stack([x[:, start - k:n - k] for k in range(1, lags + 1)], axis=2) if lags else np.empty((len(x), n - start, 0))


def _least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of least squares for each series, the smallest ones where columns depend on each other."""
    if not x.shape[2]:
        return np.empty((len(x), 0))
    q, r = np.linalg.qr(x)
    size = np.abs(np.diagonal(r, axis1=1, axis2=2))
    dependent = ~(size.min(axis=1) > 1e-9 * size.max(axis=1))
    r[dependent] = np.eye(r.shape[1])
    out = np.linalg.solve(r, np.einsum("snk,sn->sk", q, y)[..., None])[..., 0]
    for i in np.flatnonzero(dependent):
        out[i] = np.linalg.lstsq(x[i], y[i], rcond=None)[0]
    return out


def _filtered(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """What is left of ``x`` (series, games, columns) without the part that lagged innovations explain."""
    out = np.ascontiguousarray(np.moveaxis(x, 1, 0))
    shares = [theta[:, j, None] for j in range(theta.shape[1])]
    for t in range(1, len(out)):
        for j, share in enumerate(shares[:t], 1):
            out[t] -= share * out[t - j]
    return np.moveaxis(out, 0, 1)


def _residuals(w: np.ndarray, x: np.ndarray, beta: np.ndarray, q: int) -> np.ndarray:
    """Innovations from the first row of ``x`` on; those before it count as zero.

    ``x`` holds the constant and the lagged series, ``beta`` their coefficients and q more for
    the lagged innovations.
    """
    k = beta.shape[1] - q
    unexplained = w[:, w.shape[1] - x.shape[1]:] - np.einsum("snk,sk->sn", x, beta[:, :k])
    return _filtered(beta[:, k:], unexplained[..., None])[..., 0]


def _squares(e: np.ndarray, first: int) -> np.ndarray:
    return np.einsum("sn,sn->s", e[:, first:], e[:, first:])


def _refine(w: np.ndarray, x: np.ndarray, beta: np.ndarray, const: int, q: int, first: int, steps: int = 12) -> np.ndarray:
    """Gauss-Newton steps that lower the sum of squares of the residuals from ``first`` on.

    A step is halved until the sum falls and the model stays stationary and invertible;
    without such a step the coefficients are final.
    """
    beta, k = beta.copy(), beta.shape[1] - q
    e = _residuals(w, x, beta, q)
    live = np.arange(len(beta))
    for _ in range(steps):
        if not len(live):
            break
        now = e[live]
        lagged = [np.pad(now, ((0, 0), (j, 0)))[:, :now.shape[1], None] for j in range(1, q + 1)]
        slopes = _filtered(beta[live, k:], np.concatenate([x[live], *lagged], axis=2))
        step, least = _least_squares(slopes[:, first:], now[:, first:]), _squares(now, first)
        left, moving = np.arange(len(live)), []
        for size in 0.5 ** np.arange(8):
            rows = live[left]
            moved = beta[rows] + size * step[left]
            tried = _residuals(w[rows], x[rows], moved, q)
            total = _squares(tried, first)
            better = (total < least[left]) & _stable(moved[:, const:k]) & _stable(-moved[:, k:])
            beta[rows[better]], e[rows[better]] = moved[better], tried[better]
            moving.append(rows[better & (total <= least[left] * (1 - 1e-6))])
            left = left[~better]
            if not len(left):
                break
        live = np.concatenate(moving)
    return beta


def _stabilized(coefs: np.ndarray) -> np.ndarray:
    """The coefficients with their roots drawn outwards until all are outside the unit circle."""
    powers = np.arange(1, coefs.shape[1] + 1)
    for _ in range(40):
        stable = _stable(coefs)
        if stable.all():
            return coefs
        coefs = np.where(stable[:, None], coefs, coefs * 0.9**powers)
    return np.where(_stable(coefs)[:, None], coefs, 0.0)


def _stable(coefs: np.ndarray) -> np.ndarray:
    """Whether all roots of 1 - sum c_i z^i are outside the unit circle: all partial autocorrelations are below one."""
    left = coefs * (1.0 + 1e-6) ** np.arange(1, coefs.shape[1] + 1)
    stable = np.ones(len(coefs), bool)
    while left.shape[1]:
        last = left[:, -1:]
        stable &= np.abs(last[:, 0]) < 1
        left = (left[:, :-1] + last * left[:, -2::-1]) / np.where(np.abs(last) < 1, 1 - last**2, 1.0)
    return stable


#: Fewer residuals than this for each parameter make a fit too uncertain to use.
RESIDUALS_PER_PARAMETER = 3
#: Orders to fall back to; the last one, a mean with noise, fits every series.
SIMPLER_ORDERS = [(1, 1, 1), (0, 1, 1), (0, 0, 0)]

#: Numbers of series and their fit, which has an order of its own.
Fits = list[tuple[np.ndarray, dict]]


def _rows_of(fit: dict, rows) -> dict:
    return {name: v[rows] if isinstance(v, np.ndarray) else v for name, v in fit.items()}


def fit_stable_many(y: np.ndarray, order: tuple[int, int, int]) -> Fits:
    """The first stationary and invertible fit of each series among ``order`` and simpler ones."""
    left, found = np.arange(len(y)), []
    for p, d, q in [order, *SIMPLER_ORDERS]:
        fit = fit_many(y[left], p, d, q) if len(left) else None
        if fit is not None:
            found.append((left[fit["stable"]], _rows_of(fit, fit["stable"])))
            left = left[~fit["stable"]]
    return found


def fit_many(y: np.ndarray, p: int, d: int, q: int, score_from: int | None = None, refine: bool = True) -> dict | None:
    """Conditional least-squares ARIMA(p, d, q) fits of series of equal length; a constant only when d = 0.

    Without ``refine``, the estimates of the two regressions are final. Returns a dict with
    coefficients, sigma2, aic and whether each fit is finite and stable, or None when the series
    are too short for the order.
    """
    w = np.diff(y, n=d, axis=1) if d else y
    n = w.shape[1]
    i = int(d == 0)
    k_params = p + q + i
    if n < max(p, q) + k_params + 2:
        return None
    m = 0
    if q > 0:
        m = min(max(p + q, int(round(math.log(n) ** 2))), max(p + q, n // 3))
        if n - m < m + 2:
            m = max(1, (n - 2) // 2)
    start = m + q if q else p
    first = max(p, q) if score_from is None else max(score_from - d, max(p, q))
    nobs, k = n - first, k_params + 1
    if n - start < k_params + 1 or nobs < max(2, RESIDUALS_PER_PARAMETER * k_params) or nobs <= k + 1:
        return None
    ehat = np.zeros(w.shape)
    if q > 0:
        xl = np.concatenate([np.ones((len(w), n - m, 1)), _lagmat(w, m, m)], axis=2)
        ehat[:, m:] = w[:, m:] - np.einsum("snk,sk->sn", xl, _least_squares(xl, w[:, m:]))
    beta = _least_squares(np.concatenate([np.ones((len(w), n - start, i)), _lagmat(w, p, start), _lagmat(ehat, q, start)], axis=2), w[:, start:])
    x = np.concatenate([np.ones((len(w), n - p, i)), _lagmat(w, p, p)], axis=2)
    if refine and k_params:
        beta = np.concatenate([beta[:, :i], _stabilized(beta[:, i:i + p]), -_stabilized(-beta[:, i + p:])], axis=1)
        beta = _refine(w, x, beta, i, q, first - p)
    # Innovations of a model that is not invertible may grow beyond all bounds.
    with np.errstate(over="ignore", invalid="ignore"):
        e = np.concatenate([np.zeros((len(w), p)), _residuals(w, x, beta, q)], axis=1)
        likely = np.maximum(np.mean(e[:, first:] ** 2, axis=1), 1e-12)
        finite = np.isfinite(likely)
    phi, theta = beta[:, i:i + p], beta[:, i + p:]
    # Parameters take up degrees of freedom.
    return {"p": p, "d": d, "q": q, "c": beta[:, 0] if i else np.zeros(len(w)), "phi": phi, "theta": theta, "e": e, "w": w, "y": y,
            "sigma2": likely * nobs / (nobs - k_params), "dof": nobs - k_params,
            "aic": nobs * (np.log(2 * math.pi * likely) + 1.0) + 2 * k, "finite": finite,
            "stable": finite & _stable(phi) & _stable(-theta)}


def _single(fit: dict | None) -> dict | None:
    if fit is None or not fit["finite"][0]:
        return None
    return _rows_of(fit, 0) | {"status": "ok" if fit["stable"][0] else "unstable"}


def fit_arima(y: np.ndarray, p: int, d: int, q: int, score_from: int | None = None, refine: bool = True) -> dict | None:
    """``fit_many`` for one series, with its ``status``."""
    return _single(fit_many(np.asarray(y, float)[None], p, d, q, score_from, refine))


def fit_stable(y: np.ndarray, order: tuple[int, int, int]) -> dict | None:
    """``fit_stable_many`` for one series."""
    return next((_single(fit) for rows, fit in fit_stable_many(np.asarray(y, float)[None], order) if len(rows)), None)


def t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t distribution, by its expansion around the normal one."""
    z = NormalDist().inv_cdf(p)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def forecast(fit: dict, steps: int, level: float):
    """Point forecasts and (lower, upper) bounds for 1..steps ahead, of one series or of many."""
    c, phi, theta, w, e, d, y = fit["c"], fit["phi"], fit["theta"], fit["w"], fit["e"], fit["d"], fit["y"]
    p, q = phi.shape[-1], theta.shape[-1]
    known = [w[..., -1 - i] for i in range(p)][::-1]
    for h in range(steps):
        val = c + sum(phi[..., i] * known[-1 - i] for i in range(p))
        known.append(val + sum(theta[..., j] * e[..., -1 - (j - h)] for j in range(h, q)))
    ahead = np.stack(known[p:], axis=-1)
    if d:
        ahead = y[..., -1:] + np.cumsum(ahead, axis=-1)
    # psi-weights of the integrated model: AR polynomial times (1 - B)^d.
    ar = np.concatenate([np.ones((*phi.shape[:-1], 1)), -phi], axis=-1)
    for _ in range(d):
        none = np.zeros((*ar.shape[:-1], 1))
        ar = np.concatenate([ar, none], axis=-1) - np.concatenate([none, ar], axis=-1)
    psi = [np.ones(phi.shape[:-1])]
    for j in range(1, steps):
        psi.append(np.zeros_like(psi[0]) + (theta[..., j - 1] if j <= q else 0.0) - sum(ar[..., i] * psi[j - i] for i in range(1, min(j, ar.shape[-1] - 1) + 1)))
    spread = np.cumsum(np.stack(psi, axis=-1) ** 2, axis=-1)
    half = t_quantile(1 - (1 - level) / 2, fit["dof"]) * np.sqrt(np.asarray(fit["sigma2"])[..., None] * spread)
    return ahead, ahead - half, ahead + half


def search_many(y: np.ndarray) -> Fits:
    """The stable model of lowest AIC of each series over p 0-3, d 0-1, q 0-3, all scored on the same observations.

    Orders are compared by their regression estimates, and only the chosen one is refined,
    on all observations; refining each of them lets long orders fit the noise of short series.
    Falls back to simpler orders when none of these is stable.
    """
    lowest, chosen = np.full(len(y), np.inf), np.full(len(y), -1)
    score_from = 3 + 1 + 3
    orders = [(p, d, q) for p in range(4) for d in range(2) for q in range(4)]
    for i, order in enumerate(orders):
        fit = fit_many(y, *order, score_from, refine=False)
        if fit is not None:
            better = fit["stable"] & (fit["aic"] < lowest)
            lowest[better], chosen[better] = fit["aic"][better], i
    found = []
    for i in np.unique(chosen[chosen >= 0]):
        rows = np.flatnonzero(chosen == i)
        found.append((rows, fit_many(y[rows], *orders[i]) | {"aic": lowest[rows]}))
    left = np.flatnonzero(chosen < 0)
    return found + [(left[rows], fit) for rows, fit in fit_stable_many(y[left], (1, 0, 1))]


def search_order(y: np.ndarray) -> dict | None:
    """``search_many`` for one series."""
    return next((_single(fit) for rows, fit in search_many(np.asarray(y, float)[None]) if len(rows)), None)


def _by_length(sizes: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each length from ``least`` on with the numbers of its series, about ``STACKED`` values at a time."""
    for n in np.unique(sizes[sizes >= max(least, 1)]):
        rows = np.flatnonzero(sizes == n)
        most = max(1, STACKED // int(n))
        for i in range(0, len(rows), most):
            yield int(n), rows[i:i + most]


#: Values of the series that are fitted together.
STACKED = 50_000

FORECAST_SCHEMA = ("season bigint, player_id string, p int, d int, q int, aic double, status string, "
                   "step int, forecast double, lower double, upper double")


def _present(pdf: pd.DataFrame, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values without gaps, and where each series starts and how long it is."""
    value = pdf["value"].to_numpy(float)
    kept = ~np.isnan(value)
    edges = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return value[kept], edges[:-1], np.diff(edges)


def _series_job(order, search, steps, level, min_games) -> Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]:
    def run(pdf: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        value, starts, sizes = _present(pdf, bounds)
        keys = pdf[["season", "player_id"]].iloc[bounds[:-1]].reset_index(drop=True)
        parts, fitted = [], sizes < min_games
        for n, series in _by_length(sizes, min_games):
            y = value[starts[series, None] + np.arange(n)]
            for rows, fit in search_many(y) if search else fit_stable_many(y, order):
                mean, low, high = forecast(fit, steps, level)
                out = keys.iloc[np.repeat(series[rows], steps)].reset_index(drop=True)
                parts.append(out.assign(
                    p=fit["p"], d=fit["d"], q=fit["q"], aic=np.repeat(fit["aic"], steps),
                    status=np.repeat(np.where(fit["stable"], "ok", "unstable").astype(object), steps),
                    step=np.tile(np.arange(1, steps + 1), len(rows)), forecast=mean.ravel(), lower=low.ravel(), upper=high.ravel()))
                fitted[series[rows]] = True
        if not fitted.all():
            parts.append(keys[~fitted].assign(p=order[0], d=order[1], q=order[2], aic=np.nan, status="failed", step=None,
                                              forecast=np.nan, lower=np.nan, upper=np.nan))
        parts = [part for part in parts if len(part)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()

    return run


def forecast_series(series: DataFrame, value: str = "pts", order=(2, 1, 2), steps: int = 15, level: float = 0.90,
                    min_games: int = 10, search: bool = False) -> DataFrame:
    """ARIMA forecasts of every player-season; ``search`` picks the order by lowest AIC."""
    x = series.select("season", "player_id", "round_no", "game_id", series[value].cast("double").alias("value"))
    return map_frames(x, ["season", "player_id"], ["round_no", "game_id"],
                      _series_job(order, search, steps, level, min_games), FORECAST_SCHEMA)


BACKTEST_SCHEMA = ("season bigint, player_id string, model string, origins int, unusable int, mae double, "
                   "rmse double, coverage double")


def _backtest_job(order, holdout, level, min_train) -> Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]:
    def run(pdf: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        value, starts, sizes = _present(pdf, bounds)
        keys = pdf[["season", "player_id"]].iloc[bounds[:-1]].reset_index(drop=True)
        # Every origin is a series of its own: the games before it.
        origins = np.maximum(sizes - np.maximum(min_train, sizes - holdout), 0)
        owner = np.repeat(np.arange(len(keys)), origins)
        known = sizes[owner] - 1 - (np.arange(len(owner)) - np.repeat(np.cumsum(origins) - origins, origins))
        parts = []
        for model in ("fixed", "auto"):
            error, inside = np.full(len(owner), np.nan), np.full(len(owner), np.nan)
            for n, series in _by_length(known, min_train):
                y = value[starts[owner[series], None] + np.arange(n + 1)]
                for rows, fit in search_many(y[:, :n]) if model == "auto" else fit_stable_many(y[:, :n], order):
                    rows, fit = rows[fit["stable"]], _rows_of(fit, fit["stable"])
                    mean, low, high = forecast(fit, 1, level)
                    actual = y[rows, n]
                    error[series[rows]] = actual - mean[:, 0]
                    inside[series[rows]] = (low[:, 0] <= actual) & (actual <= high[:, 0])
            each = pd.DataFrame({"mae": np.abs(error), "rmse": error**2, "coverage": inside}).groupby(owner)
            out = each.mean()
            out["rmse"] = np.sqrt(out["rmse"])
            out.insert(0, "unusable", origins[out.index] - each["mae"].count())
            out.insert(0, "origins", origins[out.index])
            out.insert(0, "model", model)
            parts.append(keys.join(out, how="inner"))
        return pd.concat(parts, ignore_index=True)

    return run


def backtest_series(series: DataFrame, value: str = "pts", order=(2, 1, 2), holdout: int = 5,
                    level: float = 0.90, min_train: int = 10) -> DataFrame:
    """Rolling-origin one-step-ahead errors of the fixed-order and the searched ARIMA per series.

    For each of a series' last ``holdout`` games (keeping at least ``min_train``
    earlier games), both models are fitted on the games before it and forecast
    it; the result holds MAE, RMSE and the share of games inside the ``level``
    interval per (series, model). Origins whose fit fails or is not stationary
    and invertible are counted as ``unusable`` and left out of the errors.
    """
    x = series.select("season", "player_id", "round_no", "game_id", series[value].cast("double").alias("value"))
    return map_frames(x, ["season", "player_id"], ["round_no", "game_id"],
                      _backtest_job(order, holdout, level, min_train), BACKTEST_SCHEMA)
