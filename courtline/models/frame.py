"""The causal modelling frame, its time split, scaling parameters and folds.

Target: Game Score. Features: values known before the game (lags, the prior
season-to-date mean, minutes one game back) plus two facts of the game itself
(home side, starter). All of it is window work over player-season series, so
the frame costs the one exchange of the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.metrics import is_dnp
from courtline.operators import series as s

FEATURES = [
    "gs_lag1", "gs_lag2", "gs_lag3", "pts_lag1", "pts_lag2", "pts_lag3", "min_lag1",
    "gs_prior_mean", "is_home", "is_starter",
]
KEY = ["season", "player_id", "game_id"]
SERIES = ["season", "player_id"]


def model_frame(played_series: DataFrame) -> DataFrame:
    """One row per played game with every causal feature and the target present."""
    x = played_series.select(
        *KEY, "round_no",
        F.col("game_score").alias("y"),
        *[s.lag("game_score", k).alias(f"gs_lag{k}") for k in (1, 2, 3)],
        *[s.lag("pts", k).cast("double").alias(f"pts_lag{k}") for k in (1, 2, 3)],
        s.lag("minutes_dec", 1).alias("min_lag1"),
        s.prior_mean("game_score").alias("gs_prior_mean"),
        F.col("is_home").cast("double").alias("is_home"),
        F.col("is_starter").cast("double").alias("is_starter"),
    )
    complete = x.dropna(subset=["y", *FEATURES])
    w = Window.partitionBy(*SERIES).orderBy("round_no", "game_id")
    return complete.withColumn("pos", F.row_number().over(w).cast("long")).select(
        *KEY, "pos", "y", *FEATURES)


def next_game_features(rows: DataFrame) -> DataFrame:
    """What ``model_frame`` would know of each player-season before its next game.

    ``rows`` holds all listed games with their metrics. The club is that of the last
    listed game, played or not; all else comes from played games. The home side is the
    schedule's to tell and is left out.
    """
    x = rows.withColumn("_played", ~is_dnp("minutes"))
    back = F.row_number().over(Window.partitionBy(*SERIES, "_played").orderBy(F.desc("round_no"), F.desc("game_id")))
    x = x.withColumn("_back", F.when(F.col("_played"), back))

    def ago(c: str, k: int):
        return F.max(F.when(F.col("_back") == k, F.col(c))).cast("double")

    return x.groupBy(*SERIES).agg(
        F.max(F.struct("round_no", "game_id", "team"))["team"].alias("team"),
        *[ago("game_score", k).alias(f"gs_lag{k}") for k in (1, 2, 3)],
        *[ago("pts", k).alias(f"pts_lag{k}") for k in (1, 2, 3)],
        ago("minutes_dec", 1).alias("min_lag1"), ago("is_starter", 1).alias("is_starter"),
        F.avg(F.when(F.col("_played"), F.col("game_score"))).alias("gs_prior_mean"))


def temporal_split(frame: DataFrame, test_size: int = 7) -> DataFrame:
    """The last min(test_size, max(n-3, 0)) rows of each series are 'test'."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    n_test = F.least(F.lit(test_size), F.greatest(n - 3, F.lit(0)))
    return frame.withColumn("split", F.when(F.col("pos") > n - n_test, "test").otherwise("train"))


def standardize_params(train: DataFrame, features=None) -> DataFrame:
    """Pooled training mean and population std (1 when 0) of each feature."""
    features = features or FEATURES
    stats = train.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c) for c in features])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}.mean").alias("mean"),
                              F.col(f"{c}.sd").alias("sd")) for c in features])
    return stats.select(F.inline(rows)).select(
        "feature", "mean", F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0)).alias("scale"))


def scaling(train: DataFrame, features=None) -> dict[str, tuple[float, float]]:
    """Scaling parameters on the driver: p pairs, independent of the data size."""
    return {r["feature"]: (r["mean"] or 0.0, r["scale"]) for r in standardize_params(train, features).collect()}


def standardized(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Replaces each feature x by (x - mean) / scale."""
    return df.withColumns({c: (F.col(c) - F.lit(mu)) / F.lit(sc) for c, (mu, sc) in params.items()})


def contiguous_folds(train: DataFrame, kmax: int) -> DataFrame:
    """Unshuffled k-fold blocks per series, larger blocks first; k = min(kmax, m-1)."""
    mcount = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    x = train.withColumn("_m", mcount).withColumn("_k", F.least(F.lit(kmax), F.col("_m") - 1))
    i = F.col("pos") - 1
    q = F.floor(F.try_divide(F.col("_m"), F.col("_k")))
    r = F.col("_m") - q * F.col("_k")
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(F.try_divide(i, q + 1))).otherwise(r + F.floor(F.try_divide(i - big, q)))
    return x.withColumn("kmax", F.lit(kmax).cast("long")).withColumn(
        "fold", F.when(F.col("_k") >= 2, fold.cast("long"))).drop("_m", "_k")


def expanding_cv_folds(train: DataFrame, splits: int = 3) -> DataFrame:
    """For fold f: pos <= f*size trains, f*size < pos <= (f+1)*size tests; size = m div (splits+1)."""
    mcount = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    x = train.withColumn("_size", F.floor(mcount / (splits + 1)))
    folds = F.sequence(F.lit(1), F.lit(splits))
    exploded = x.where(F.col("_size") > 0).withColumn("fold", F.explode(folds)).withColumn(
        "fold", F.col("fold").cast("long"))
    role = (
        F.when(F.col("pos") <= F.col("fold") * F.col("_size"), "train")
        .when(F.col("pos") <= (F.col("fold") + 1) * F.col("_size"), "test")
    )
    return exploded.withColumn("role", role).where(F.col("role").isNotNull()).drop("_size")
