"""Modelling jobs: frame, split, scaling, folds, pooled linear fits and their reports.

Every model is fitted once, pooled over all player-seasons, on the training
rows of the time split; predictions cover every frame row.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.distributions import normal_quantile
from courtline.models.bootstrap import resampled_moments
from courtline.models import frame as fr
from courtline.models import linear as lin
from courtline.models.neighbors import knn_predict as _knn
from courtline.operators.league import next_games
from courtline.operators.series import with_game_metrics
from courtline.plans import loading as ld
from courtline.sources.tables import read_table, shared_dir

FEATURES = fr.FEATURES
KEY = fr.KEY


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.model_frame(ld.series(spark, data_dir, played_only=True))


def split_frame(spark: SparkSession, data_dir: str, test_size: int = 7) -> DataFrame:
    return fr.temporal_split(model_frame(spark, data_dir), test_size)


def temporal_split(spark: SparkSession, data_dir: str, test_size: int = 7) -> DataFrame:
    return split_frame(spark, data_dir, test_size).select(*KEY, "split")


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def standardize_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.standardize_params(_train(split_frame(spark, data_dir)))


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(split_frame(spark, data_dir))
    both = fr.contiguous_folds(train, 5).unionByName(fr.contiguous_folds(train, 3))
    return both.select(*KEY, "kmax", "fold")


def expanding_cv_folds(spark: SparkSession, data_dir: str, splits: int = 3) -> DataFrame:
    return fr.expanding_cv_folds(_train(split_frame(spark, data_dir)), splits).select(*KEY, "fold", "role")


class Prepared:
    """The split frame with its training scaling parameters and standardized view."""

    def __init__(self, spark: SparkSession, data_dir: str, test_size: int = 7):
        # Model jobs make several passes over the frame (scaling, fold moments,
        # scoring). It is checkpointed once in the shared folder, so later passes
        # and recovered tasks read it instead of re-running the cleaning windows.
        shared_dir(spark)
        self.frame = split_frame(spark, data_dir, test_size).checkpoint(eager=True)
        self.params = fr.scaling(_train(self.frame))
        self.std = fr.standardized(self.frame, self.params)

    def train_std(self) -> DataFrame:
        return _train(self.std)

    @cached_property
    def fold_moments(self) -> dict:
        """Moments of each of five folds; one aggregation serves all linear fits and their penalties."""
        return lin.moments_by(fr.contiguous_folds(self.train_std(), 5), FEATURES, group="fold")


def _linear_output(prep: Prepared, b0: float, b: np.ndarray, extra: dict) -> DataFrame:
    return prep.std.select(*KEY, "split", "y", *[F.lit(v).alias(k) for k, v in extra.items()],
                           lin.prediction(b0, b, FEATURES).alias("prediction"))


def _linear_fit(prep: Prepared):
    return lin.solve_ols(lin.total(prep.fold_moments))


def _linear(prep: Prepared) -> DataFrame:
    return _linear_output(prep, *_linear_fit(prep), {})


def _ridge(prep: Prepared) -> DataFrame:
    alphas = lin.log_grid(1e-3, 1e3, 20)
    alpha = lin.cv_pick(prep.fold_moments, lin.solve_ridge, alphas, lin.r2_score, True, prefer=lambda a: a)
    return _linear_output(prep, *lin.solve_ridge(lin.total(prep.fold_moments), alpha), {"alpha": alpha})


def _lasso(prep: Prepared) -> DataFrame:
    alphas = lin.log_grid(1e-3, 10, 20)
    alpha = lin.cv_pick(prep.fold_moments, lambda mo, a: lin.solve_elastic_net(mo, a, 1.0), alphas, lin.mse_score, False,
                        prefer=lambda a: -a)
    return _linear_output(prep, *lin.solve_elastic_net(lin.total(prep.fold_moments), alpha, 1.0), {"alpha": alpha})


def _elastic_net(prep: Prepared) -> DataFrame:
    grid = [(a, r) for a in lin.log_grid(1e-3, 10, 10) for r in (0.1, 0.3, 0.5, 0.7, 0.9)]
    alpha, rho = lin.cv_pick(prep.fold_moments, lambda mo, ar: lin.solve_elastic_net(mo, ar[0], ar[1]), grid, lin.mse_score,
                             False, prefer=lambda ar: (-ar[0], -ar[1]))
    fit = lin.solve_elastic_net(lin.total(prep.fold_moments), alpha, rho)
    return _linear_output(prep, *fit, {"alpha": alpha, "rho": rho})


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linear(Prepared(spark, data_dir)).select(*KEY, "split", "y", "prediction")


def fit_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ridge(Prepared(spark, data_dir)).select(*KEY, "split", "alpha", "prediction")


def fit_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lasso(Prepared(spark, data_dir)).select(*KEY, "split", "alpha", "prediction")


def fit_elastic_net_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _elastic_net(Prepared(spark, data_dir)).select(*KEY, "split", "alpha", "rho", "prediction")


def knn_predict(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return _knn(Prepared(spark, data_dir).std, FEATURES, k)


def _neighbours(prep: Prepared) -> DataFrame:
    return _knn(prep.std, FEATURES, 5).join(prep.frame.select(*KEY, "y"), KEY)


#: Each gives (.., split, y, prediction) for the rows of one prepared frame.
MODEL_JOBS = {"linear": _linear, "ridge": _ridge, "lasso": _lasso, "elastic_net": _elastic_net, "knn": _neighbours}


def metrics_of(preds: DataFrame) -> DataFrame:
    """RMSE, MAE and R^2 per (model, split) of rows (model, split, y, prediction)."""
    p = preds.where(F.col("prediction").isNotNull())
    err = F.col("y") - F.col("prediction")
    g = p.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_ssres"),
        F.var_pop("y").alias("_vy"),
    )
    sstot = F.col("_vy") * F.col("row_count")
    return g.select("model", "split", "row_count", "rmse", "mae",
                    F.when((F.col("row_count") >= 2) & (sstot > 0), 1 - F.col("_ssres") / sstot).alias("r2"))


def regression_metrics(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    """Train and test RMSE, MAE and R^2 of each model family, all fitted on one prepared frame."""
    models = models or list(MODEL_JOBS)
    prep = Prepared(spark, data_dir)
    parts = []
    for name in models:
        preds = MODEL_JOBS[name](prep)
        parts.append(preds.select(F.lit(name).alias("model"), "split", "y", "prediction"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return metrics_of(allp)


def model_leaderboard(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    test = regression_metrics(spark, data_dir, models).where(F.col("split") == "test")
    rounded = test.select("model", F.round("rmse", 4).alias("test_rmse"))
    w = Window.orderBy(F.col("test_rmse").asc_nulls_last(), F.col("model"))
    return rounded.withColumn("rank", F.row_number().over(w).cast("long")).select(
        "model", "rank", "test_rmse", (F.col("rank") == 1).alias("is_best"))


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_linear(spark, data_dir).select(*KEY, "split", (F.col("y") - F.col("prediction")).alias("residual"))


def with_row_index(df: DataFrame, order: list[str], name: str = "i") -> DataFrame:
    """1-based global position in ``order``, computed without a single-partition window.

    The rows are range-partitioned and sorted; each row's position is its rank
    within its partition plus the row counts of the earlier partitions, which
    are a handful of numbers (one per partition). The partitioned rows are
    checkpointed, so that counts and ranks see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    part = sorted_df.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = part.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (part.withColumn("_local", local)
            .join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_off"))


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    test = linear_residuals(spark, data_dir).where(F.col("split") == "test").select("residual")
    n = test.count()
    if n < 3:
        return spark.createDataFrame([], "i bigint, residual double, theoretical double, slope double, intercept double")
    idx = with_row_index(test, ["residual"])
    pos = (F.when(F.col("i") == 1, F.lit(1 - 0.5 ** (1 / n)))
           .when(F.col("i") == n, F.lit(0.5 ** (1 / n)))
           .otherwise((F.col("i") - 0.3175) / (n + 0.365)))
    q = idx.withColumn("theoretical", normal_quantile(pos))
    # The reference line is two numbers: one aggregate row read back and added as literals.
    line = q.agg(F.regr_slope("residual", "theoretical").alias("slope"),
                 F.regr_intercept("residual", "theoretical").alias("intercept")).first()
    return q.select("i", "residual", "theoretical",
                    F.lit(line["slope"]).cast("double").alias("slope"),
                    F.lit(line["intercept"]).cast("double").alias("intercept"))


def _raw_linear(prep: Prepared):
    """Coefficients of the least-squares fit on the original feature scale, and training means."""
    b0s, bs = _linear_fit(prep)
    b = np.array([bs[j] / prep.params[c][1] for j, c in enumerate(FEATURES)])
    b0 = b0s - sum(bs[j] * prep.params[c][0] / prep.params[c][1] for j, c in enumerate(FEATURES))
    means = np.array([prep.params[c][0] for c in FEATURES])
    return b0, b, means


def predict_next_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted Game Score of every squad player in each club's next scheduled game.

    The linear model is the one of ``fit_linear``; only played games train it.
    """
    b0, b, _ = _raw_linear(Prepared(spark, data_dir))
    upcoming = next_games(read_table(spark, data_dir, "games"), ld.raw_boxscores(spark, data_dir))
    form = fr.next_game_features(with_game_metrics(ld.player_box(spark, data_dir)))
    rows = form.join(upcoming, ["season", "team"]).withColumn("home", F.col("is_home").cast("double"))
    inputs = ["home" if c == "is_home" else c for c in FEATURES]
    return rows.dropna(subset=inputs).select(
        "season", "player_id", "team", "game_id", "opponent", "is_home", "gs_prior_mean",
        lin.prediction(b0, b, inputs).alias("prediction"))


def linear_attributions(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    prep = Prepared(spark, data_dir)
    b0, b, means = _raw_linear(prep)
    base = float(b0 + b @ means)
    rows = prep.frame if split is None else prep.frame.where(F.col("split") == split)
    items = F.array(*[F.struct(F.lit(c).alias("feature"),
                               (F.lit(float(b[j])) * (F.col(c) - F.lit(float(means[j])))).alias("attribution"))
                      for j, c in enumerate(FEATURES)])
    return rows.select(*KEY, F.inline(items), F.lit(base).alias("base"))


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    att = linear_attributions(spark, data_dir, split="test")
    imp = att.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("long"))


def value_grid(prep: Prepared, features: list[str], points: int = 20) -> dict[str, list[float]]:
    """Evenly spaced values from each feature's training minimum to its maximum; one if it is constant."""
    ends = _train(prep.frame).agg(*[F.array(F.min(c), F.max(c)).alias(c) for c in features]).first()
    grid = {}
    for c in features:
        lo, hi = ends[c]
        if lo is None:
            grid[c] = []
        elif hi > lo:
            grid[c] = [lo + (hi - lo) * i / (points - 1) for i in range(points - 1)] + [hi]
        else:
            grid[c] = [lo]
    return grid


def partial_dependence(spark: SparkSession, data_dir: str, feature: str = "gs_prior_mean",
                       points: int = 20) -> DataFrame:
    """Mean training prediction with one feature set to each of an even grid of values.

    For a linear model the mean prediction at grid value g equals the mean
    prediction with the feature's training mean replaced by g, so the grid is
    scored from training aggregates rather than by re-scoring every row.
    """
    if feature not in FEATURES:
        raise ValueError(f"unknown feature {feature!r}")
    prep = Prepared(spark, data_dir)
    b0, b, means = _raw_linear(prep)
    j = FEATURES.index(feature)
    rest = float(b0 + b @ means - b[j] * means[j])
    rows = [(feature, i + 1, v, rest + float(b[j]) * v) for i, v in enumerate(value_grid(prep, [feature], points)[feature])]
    return spark.createDataFrame(rows, "feature string, point long, value double, mean_prediction double")


OFFSETS = [-1.0, -0.5, 0.0, 0.5, 1.0]


def _profiles(prep: Prepared):
    train = _train(prep.frame)
    st = train.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in FEATURES]).first()
    m = np.array([st[f"m_{c}"] or 0.0 for c in FEATURES])
    sd = np.array([st[f"s_{c}"] or 0.0 for c in FEATURES])
    return m, sd


def sigma_scenarios(spark: SparkSession, data_dir: str, prep: Prepared | None = None) -> DataFrame:
    """Predictions of the five mean-plus-c-std profiles (scored from p aggregates)."""
    prep = prep or Prepared(spark, data_dir)
    b0, b, _ = _raw_linear(prep)
    m, sd = _profiles(prep)
    rows = [(c, float(b0 + b @ (m + c * sd))) for c in OFFSETS]
    return spark.createDataFrame(rows, "offset double, prediction double")


def _noise(seed: int, feature: int):
    """A standard normal value for each (offset, draw), by the Box-Muller transform of two hashes."""
    def uniform(part: int):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(feature), F.lit(part), "offset", "draw"), 11)
        return (bits + 0.5) / F.lit(float(1 << 53))

    return F.sqrt(-2 * F.log(uniform(0))) * F.cos(2 * F.pi() * uniform(1))


def prediction_sensitivity(spark: SparkSession, data_dir: str, draws: int = 500, noise: float = 0.05,
                           seed: int = 42) -> DataFrame:
    """2.5th and 97.5th percentiles of the prediction under small normal feature noise.

    A draw's noise comes from hashes of the seed, the profile, the draw and the feature,
    so it is independent among them and the same for any number of partitions.
    """
    prep = Prepared(spark, data_dir)
    b0, b, _ = _raw_linear(prep)
    m, sd = _profiles(prep)
    # One generated row per (profile, draw): the profile is the id's block of `draws` rows.
    offsets = F.array(*[F.lit(float(c)) for c in OFFSETS])
    draws_df = spark.range(len(OFFSETS) * draws).select(
        F.element_at(offsets, (F.col("id") / draws).cast("int") + 1).alias("offset"),
        (F.col("id") % draws).alias("draw"))
    pred = F.lit(float(b0))
    for j in range(len(FEATURES)):
        xj = F.lit(float(m[j])) + F.col("offset") * F.lit(float(sd[j])) + F.lit(float(noise * sd[j])) * _noise(seed, j)
        pred = pred + F.lit(float(b[j])) * xj
    scored = draws_df.withColumn("p", pred)
    return scored.groupBy("offset").agg(
        F.percentile("p", 0.025).alias("low"), F.percentile("p", 0.975).alias("high")
    ).join(sigma_scenarios(spark, data_dir, prep), "offset").select("offset", "prediction", "low", "high")


def scenario_intervals(spark: SparkSession, data_dir: str, draws: int = 500, seed: int = 42) -> DataFrame:
    """Predictions of the five profiles with 95% intervals from models refitted on resampled training rows.

    The profiles stay as they are; each resample gives a model and a prediction for each of them.
    """
    prep = Prepared(spark, data_dir)
    m, sd = _profiles(prep)
    b0, b = _linear_fit(prep)
    means, scales = (np.array([prep.params[c][i] for c in FEATURES]) for i in range(2))
    profiles = np.array([(m + c * sd - means) / scales for c in OFFSETS])
    fits = [lin.solve_ols(mo) for mo in resampled_moments(prep.train_std(), FEATURES, KEY, draws, seed=seed) if mo.n > 0]
    found = np.array([a0 + profiles @ a for a0, a in fits])
    if not len(found):
        return spark.createDataFrame([], "offset double, prediction double, low double, high double")
    low, high = np.percentile(found, [2.5, 97.5], axis=0)
    rows = [(c, float(b0 + x @ b), float(lo), float(hi)) for c, x, lo, hi in zip(OFFSETS, profiles, low, high)]
    return spark.createDataFrame(rows, "offset double, prediction double, low double, high double")


DEFAULT_WHAT_IF = [
    ("hot_shooting", "pts_lag1", 25.0),
    ("hot_shooting", "gs_lag1", 22.0),
    ("bench_role", "is_starter", 0.0),
    ("bench_role", "min_lag1", 12.0),
    ("starter_at_home", "is_starter", 1.0),
    ("starter_at_home", "is_home", 1.0),
    ("baseline", "is_home", None),
]


def what_if(spark: SparkSession, data_dir: str, overrides=None) -> DataFrame:
    """Score named scenarios: training-mean profile with chosen features overridden.

    ``overrides`` is a list of (scenario, feature, value); a later override of
    the same feature wins; a None value leaves the mean in place.
    """
    overrides = DEFAULT_WHAT_IF if overrides is None else overrides
    for _, f, _ in overrides:
        if f not in FEATURES:
            raise ValueError(f"unknown feature {f!r}")
    prep = Prepared(spark, data_dir)
    b0, b, _ = _raw_linear(prep)
    m, _ = _profiles(prep)
    scen: dict[str, dict[str, float]] = {}
    for name, f, v in overrides:
        scen.setdefault(name, {})
        if v is not None:
            scen[name][f] = float(v)
    rows = []
    for name, ov in scen.items():
        x = np.array([ov.get(c, m[j]) for j, c in enumerate(FEATURES)])
        rows.append((name, float(b0 + b @ x)))
    return spark.createDataFrame(rows, "scenario string, prediction double")


def prune_collinear(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Drop a feature whose |r| with any earlier feature exceeds the threshold (training rows)."""
    train = _train(split_frame(spark, data_dir))
    mo = lin.total(lin.moments_by(train, FEATURES))
    c_zz, _, _, _ = mo.centred()
    rows = []
    for j, c in enumerate(FEATURES):
        best = None
        for i in range(j):
            den = c_zz[i, i] * c_zz[j, j]
            if den <= 0:
                continue
            r = abs(c_zz[i, j] / np.sqrt(den))
            best = r if best is None else max(best, r)
        rows.append((c, None if best is None else float(best), not (best is not None and best > threshold)))
    return spark.createDataFrame(rows, "feature string, max_abs_r double, kept boolean")


def _pca(prep: Prepared):
    mo = lin.total(lin.moments_by(prep.train_std(), FEATURES))
    c_zz, _, _, _ = mo.centred()
    cov = c_zz / (mo.n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return mo, np.clip(vals, 0.0, None), vecs


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = Prepared(spark, data_dir)
    mo, vals, _ = _pca(prep)
    c = int(min(len(FEATURES), mo.n, 10))
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    hit = [i + 1 for i in range(c) if cum[i] >= 0.95 - 1e-12]
    n95 = hit[0] if hit else None
    rows = [(i + 1, float(ratio[i]), float(cum[i]), n95) for i in range(c)]
    return spark.createDataFrame(rows, "component bigint, ratio double, cumulative double, n95 bigint")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = Prepared(spark, data_dir)
    _, _, vecs = _pca(prep)
    pcs = [lin.prediction(0.0, vecs[:, k], FEATURES).alias(f"pc{k + 1}") for k in (0, 1)]
    return prep.std.select(*KEY, *pcs)
