"""Ordered-series operators: game numbering, trailing windows, EWMA, lags.

A series is one entity's rows in game order, by default a player-season
ordered by ``(round_no, game_id)``. Frames count rows and include the current
game, so a missed game leaves no gap. All operators take the key and order
columns as arguments and share one window specification, so Catalyst plans a
single exchange and sort for any combination of them; none of them shuffles
when its input is already partitioned by the key (see ``player_rows``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import metrics as m

SERIES_KEY = ["season", "player_id"]
SERIES_ORDER = ["round_no", "game_id"]
#: Games of a series whose exponential weights are kept as running sums.
MOST_SUMMED = 400


def ordered(keys=None, order=None):
    return Window.partitionBy(*(keys or SERIES_KEY)).orderBy(*(order or SERIES_ORDER))


def whole(keys=None):
    return Window.partitionBy(*(keys or SERIES_KEY))


def trailing(n: int, keys=None, order=None):
    """The current row and the n-1 rows before it."""
    return ordered(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def to_date(keys=None, order=None):
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_game_metrics(df: DataFrame) -> DataFrame:
    """Adds decimal minutes, shooting rates and both Game Score forms."""
    return (
        df.withColumn("minutes_dec", m.minutes_decimal("minutes"))
        .withColumn("fg_pct", m.fg_pct())
        .withColumn("efg_pct", m.efg_pct())
        .withColumn("ts_pct", m.ts_pct())
        .withColumn("pts_per_min", m.per_minute("pts"))
        .withColumn("ast_per_min", m.per_minute("ast"))
        .withColumn("game_score", m.game_score())
        .withColumn("game_score_simple", m.game_score_simple())
    )


def game_number(df: DataFrame, keys=None, order=None) -> DataFrame:
    """game_num 1..n in series order and season_progress = game_num / n."""
    return df.withColumn("game_num", F.row_number().over(ordered(keys, order)).cast("long")).withColumn(
        "season_progress", F.col("game_num") / F.count(F.lit(1)).over(whole(keys))
    )


def rolling_mean(c: str, n: int, keys=None, order=None) -> Column:
    """Mean of the non-null values among the last n rows; null when none."""
    return F.avg(c).over(trailing(n, keys, order))


def rolling_std(c: str, n: int, keys=None, order=None) -> Column:
    """Sample standard deviation over the last n rows; 0 with fewer than two values."""
    return F.coalesce(F.stddev_samp(c).over(trailing(n, keys, order)), F.lit(0.0))


def rolling_min(c: str, n: int, keys=None, order=None) -> Column:
    return F.min(c).over(trailing(n, keys, order))


def rolling_max(c: str, n: int, keys=None, order=None) -> Column:
    return F.max(c).over(trailing(n, keys, order))


def expanding_mean(c: str, keys=None, order=None) -> Column:
    return F.avg(c).over(to_date(keys, order))


def prior_mean(c: str, keys=None, order=None) -> Column:
    """Mean of all earlier rows' non-null values (the current row excluded)."""
    w = ordered(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    return F.avg(c).over(w)


def lag(c: str, k: int, keys=None, order=None) -> Column:
    return F.lag(c, k).over(ordered(keys, order))


def momentum(c: str, n: int = 5, keys=None, order=None) -> Column:
    return F.col(c) - rolling_mean(c, n, keys, order)


def ewma(c: str, span: float, pos: str = "game_num", keys=None, order=None,
         horizon: int | None = None) -> Column:
    """Adjusted exponentially weighted mean with decay d = 1 - 2/(span+1).

    Value at game t: sum(d^i * x[t-i]) / sum(d^i) over earlier-or-current games
    with non-null x. Null games leave both sums but still age older values,
    because the weights use the distance in rows. All earlier games count, however
    long a run of nulls is; for very long series ``horizon`` limits the rows looked at.
    ``pos`` is the row's position in the series (see ``game_number``).

    Both sums may be scaled alike, so rows are weighted by their distance from one fixed
    position and added up as the series goes on. Weights beyond that position would
    overflow; only the rows there are gathered and weighted from each game anew.
    """
    d = 1.0 - 2.0 / (span + 1.0)
    x, at = F.col(c).cast("double"), F.col(pos)
    if d == 0:
        return x
    last = min(MOST_SUMMED, int(600 / -math.log(d)))
    frame = trailing(horizon, keys, order) if horizon else to_date(keys, order)
    weight = F.when((at <= last) & x.isNotNull(), F.pow(F.lit(d), (last - at).cast("double")))
    num, den = F.sum(weight * x).over(frame), F.sum(weight).over(frame)
    items = F.collect_list(F.when((at > last) & x.isNotNull(), F.struct(at.alias("p"), x.alias("x")))).over(frame)
    age = F.pow(F.lit(d), (at - last).cast("double"))

    def late(value):
        return F.aggregate(items, F.lit(0.0), lambda acc, e: acc + F.pow(F.lit(d), (at - e["p"]).cast("double")) * value(e))

    all_num = F.coalesce(age * num, F.lit(0.0)) + late(lambda e: e["x"])
    all_den = F.coalesce(age * den, F.lit(0.0)) + late(lambda e: F.lit(1.0))
    return F.when(at <= last, num / den).when(all_den > 0, all_num / all_den)


def trend_slope(c: str, n: int = 5, x: str = "game_num", keys=None, order=None) -> Column:
    """Least-squares slope of c on x over the last n rows; null unless all n are non-null."""
    frame = trailing(n, keys, order)
    full = F.count(c).over(frame) == F.lit(n)
    return F.when(full, F.regr_slope(F.col(c).cast("double"), F.col(x).cast("double")).over(frame))


def zscore(c: str, keys=None) -> Column:
    """(x - season mean) / season sample std; null for null x or zero or null spread."""
    w = whole(keys)
    sd = F.stddev_samp(c).over(w)
    return F.when(F.col(c).isNotNull() & (sd != 0), (F.col(c) - F.avg(c).over(w)) / sd)


def series_mean(c: str, keys=None) -> Column:
    return F.avg(c).over(whole(keys))
