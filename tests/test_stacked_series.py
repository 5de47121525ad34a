"""Many short series are worked on together, with the results of each alone."""

import numpy as np
import pandas as pd

from courtline.models import forecast as fc


def _calls(monkeypatch, module, name):
    seen, plain = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args, **kw: seen.append(1) or plain(*args, **kw))
    return seen


def _frame(series, games, columns):
    rng = np.random.default_rng(3)
    rows = {"season": np.repeat(np.arange(series), games), "player_id": "p"}
    return pd.DataFrame(rows | {c: rng.poisson(9, series * games).astype(float) for c in columns}), np.arange(series + 1) * games


def test_forecasts_fit_all_series_of_a_length_at_once(monkeypatch):
    seen = _calls(monkeypatch, fc, "fit_many")
    fc._series_job((1, 0, 1), True, 5, 0.95, 10)(*_frame(300, 20, ["value"]))
    assert len(seen) < 100


def test_stacked_forecasts_equal_those_of_single_series():
    pdf, bounds = _frame(30, 16, ["value"])
    pdf.loc[:15, "value"] = 4.0
    found = fc._series_job((2, 1, 2), True, 5, 0.95, 10)(pdf, bounds).groupby("season")
    assert len(found) == 30
    for season, rows in found:
        fit = fc.search_order(pdf["value"][pdf["season"] == season].to_numpy())
        assert (fit["p"], fit["d"], fit["q"]) == tuple(rows[["p", "d", "q"]].iloc[0])
        assert np.allclose(rows[["forecast", "lower", "upper"]].to_numpy(float).T, fc.forecast(fit, 5, 0.95))


def test_backtest_fits_all_origins_of_a_length_at_once(monkeypatch):
    seen = _calls(monkeypatch, fc, "fit_many")
    out = fc._backtest_job((2, 1, 2), 5, 0.9, 10)(*_frame(200, 20, ["value"]))
    assert len(out) == 400 and set(out["origins"]) == {5} and len(seen) < 500


def test_forecasts_of_a_fixed_order_fit_all_series_at_once(monkeypatch):
    seen = _calls(monkeypatch, fc, "fit_many")
    out = fc._series_job((2, 1, 2), False, 15, 0.9, 10)(*_frame(300, 20, ["value"]))
    assert len(out) == 300 * 15 and len(seen) <= 4
