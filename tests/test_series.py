"""Ordered-series operators against pandas computed on the same small series."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courtline.operators import series as s

# Two short player-seasons; None marks a missing count. Rows are shuffled before
# they reach Spark, so the operators must order by (round_no, game_id) themselves.
VALUES = {
    ("2024", "P1"): [10, None, 14, 3, 3, 22, None, 8, 17, 0, 12],
    ("2024", "P2"): [5, 7],
    ("2025", "P1"): [None, 9, 11],
}


def _rows():
    rows = []
    for (season, player), vals in VALUES.items():
        for i, v in enumerate(vals):
            rows.append((int(season), player, i + 1, 1000 + i, None if v is None else float(v)))
    random.Random(7).shuffle(rows)
    return rows


def _frame(spark):
    df = spark.createDataFrame(_rows(), "season long, player_id string, round_no long, game_id long, x double")
    return s.game_number(df.repartition(3))


def _expected(fn):
    out = {}
    for (season, player), vals in VALUES.items():
        ser = pd.Series([np.nan if v is None else float(v) for v in vals])
        res = fn(ser)
        for i, r in enumerate(res):
            out[(int(season), player, i + 1)] = None if pd.isna(r) else float(r)
    return out


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _check(df, column, expected, tol=1e-9):
    got = {(r["season"], r["player_id"], r["round_no"]): r[column] for r in df.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert _close(got[k], v, tol), (column, k, got[k], v)


def test_game_number_and_progress(spark):
    df = _frame(spark)
    rows = {(r["season"], r["player_id"], r["round_no"]): (r["game_num"], r["season_progress"]) for r in df.collect()}
    for (season, player), vals in VALUES.items():
        n = len(vals)
        for i in range(n):
            assert rows[(int(season), player, i + 1)] == (i + 1, (i + 1) / n)


def test_rolling_mean_std_extrema(spark):
    df = _frame(spark).select("season", "player_id", "round_no",
                              s.rolling_mean("x", 3).alias("mean3"), s.rolling_std("x", 3).alias("std3"),
                              s.rolling_min("x", 4).alias("min4"), s.rolling_max("x", 4).alias("max4"))
    _check(df, "mean3", _expected(lambda x: x.rolling(3, min_periods=1).mean()))
    _check(df, "std3", _expected(lambda x: x.rolling(3, min_periods=1).std().fillna(0.0)))
    _check(df, "min4", _expected(lambda x: x.rolling(4, min_periods=1).min()))
    _check(df, "max4", _expected(lambda x: x.rolling(4, min_periods=1).max()))


def test_lag_momentum_expanding(spark):
    df = _frame(spark).select("season", "player_id", "round_no", s.lag("x", 2).alias("lag2"),
                              s.momentum("x", 5).alias("mom"), s.expanding_mean("x").alias("exp"),
                              s.prior_mean("x").alias("prior"))
    _check(df, "lag2", _expected(lambda x: x.shift(2)))
    _check(df, "mom", _expected(lambda x: x - x.rolling(5, min_periods=1).mean()))
    _check(df, "exp", _expected(lambda x: x.expanding(min_periods=1).mean()))
    _check(df, "prior", _expected(lambda x: x.shift(1).expanding(min_periods=1).mean()))


def test_ewma_matches_adjusted_pandas(spark):
    df = _frame(spark).select("season", "player_id", "round_no", s.ewma("x", 3).alias("e3"),
                              s.ewma("x", 10).alias("e10"))
    _check(df, "e3", _expected(lambda x: x.ewm(span=3, adjust=True, ignore_na=False).mean()), tol=1e-12)
    _check(df, "e10", _expected(lambda x: x.ewm(span=10, adjust=True, ignore_na=False).mean()), tol=1e-12)


def test_ewma_of_a_long_series_with_a_long_gap(spark):
    n = 400
    vals = [None if 100 <= i < 250 else float((i * 37) % 23) for i in range(n)]
    df = spark.createDataFrame([(2024, "L", i + 1, i, v) for i, v in enumerate(vals)],
                               "season long, player_id string, round_no long, game_id long, x double")
    got = [r["e"] for r in s.game_number(df).select("round_no", s.ewma("x", 5).alias("e")).orderBy("round_no").collect()]
    want = pd.Series(vals, dtype=float).ewm(span=5, adjust=True).mean().tolist()
    assert None not in got and np.allclose(got, want, rtol=1e-9)


def test_ewma_gathers_no_games_of_a_season(spark):
    """Running sums serve a season; games are gathered only in far longer series, with the same results."""
    n = 900
    vals = [None if 380 <= i < 440 or i % 7 == 3 else float((i * 37) % 23) for i in range(n)]
    df = s.game_number(spark.createDataFrame([(2024, "L", i + 1, i, v) for i, v in enumerate(vals)],
                                             "season long, player_id string, round_no long, game_id long, x double"))
    for span in (1.2, 3, 5, 50):
        got = [r["e"] for r in df.select("round_no", s.ewma("x", span).alias("e")).orderBy("round_no").collect()]
        assert np.allclose(got, pd.Series(vals, dtype=float).ewm(span=span, adjust=True).mean(), rtol=1e-9)
    plan = df.select(s.ewma("x", 3))._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list(CASE WHEN" in plan and "collect_list(struct" not in plan


def test_trend_slope_and_zscore(spark):
    df = _frame(spark).select("season", "player_id", "round_no", s.trend_slope("x", 5).alias("slope"),
                              s.zscore("x").alias("z"))

    def slope(x):
        out = []
        for i in range(len(x)):
            w = x.iloc[max(0, i - 4):i + 1]
            if i < 4 or w.isna().any():
                out.append(np.nan)
            else:
                t = np.arange(i - 3, i + 2, dtype=float)
                out.append(np.polyfit(t, w.to_numpy(), 1)[0])
        return out

    def z(x):
        sd = x.std()
        return (x - x.mean()) / sd if sd and not np.isnan(sd) else x * np.nan

    _check(df, "slope", _expected(slope), tol=1e-9)
    _check(df, "z", _expected(z))


def test_features_do_not_depend_on_partitioning(spark):
    base = _frame(spark)
    cols = ["season", "player_id", "round_no", "game_num"]
    a = base.select(*cols, s.rolling_mean("x", 3).alias("m"), s.ewma("x", 4).alias("e"))
    b = s.game_number(base.drop("game_num", "season_progress").repartition(1)).select(
        *cols, s.rolling_mean("x", 3).alias("m"), s.ewma("x", 4).alias("e"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_one_series_change_leaves_others_alone(spark):
    base = _frame(spark)
    changed = base.withColumn("x", F.when((F.col("player_id") == "P2"), F.col("x") * 100).otherwise(F.col("x")))
    pick = ["season", "player_id", "round_no"]
    a = base.select(*pick, s.rolling_mean("x", 3).alias("m")).where("player_id != 'P2'")
    b = changed.select(*pick, s.rolling_mean("x", 3).alias("m")).where("player_id != 'P2'")
    assert sorted(a.collect()) == sorted(b.collect())
