"""Forecasting jobs over every player-season's points series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.models.forecast import backtest_series, forecast_series
from courtline.plans import loading as ld


def forecast_player_series(spark: SparkSession, data_dir: str, steps: int = 15, level: float = 0.90) -> DataFrame:
    """ARIMA(2,1,2), or simpler where that is not stable: forecast with interval of each player-season's points, 1..steps games ahead."""
    return forecast_series(ld.played_box(spark, data_dir), "pts", (2, 1, 2), steps, level, min_games=10)


def auto_forecast(spark: SparkSession, data_dir: str, steps: int = 5, level: float = 0.95) -> DataFrame:
    """Order chosen per series over p 0-3, d 0-1, q 0-3 by lowest AICc, then an interval forecast."""
    return forecast_series(ld.played_box(spark, data_dir), "pts", (1, 0, 1), steps, level, min_games=10,
                           search=True)


def forecast_backtest(spark: SparkSession, data_dir: str, holdout: int = 5, level: float = 0.90) -> DataFrame:
    """One-step-ahead error of ARIMA(2,1,2) and of the AIC-searched order over each series' last games."""
    return backtest_series(ld.played_box(spark, data_dir), "pts", (2, 1, 2), holdout, level, min_train=10)
