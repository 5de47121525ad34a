"""Training jobs: tree ensembles, kernel model, stacking, learning curves, model selection.

All models are pooled over every player-season's training rows of the time
split and predict every model-frame row. Linear families are solved from
per-fold Gram moments (one pass over the data per grid); boosted trees and
shallow forests from histograms of binned features, the tuned forest by MLlib.
"""

from __future__ import annotations

import json
import os
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.models import frame as fr
from courtline.models import histogram_trees as trees
from courtline.models import linear as lin
from courtline.models import mllib as ml
from courtline.models import treeshap
from courtline.models.mutual_info import top_mutual_information
from courtline.models.neighbors import knn_predict
from courtline.models.shapley import shapley_values
from courtline.models.tuning import compare_settings
from courtline.plans import loading as ld
from courtline.plans.box import feature_columns
from courtline.plans.modelling import KEY, Prepared, _train, metrics_of, value_grid
from courtline.sources.tables import output_path

FEATURES = fr.FEATURES


def _with_folds(prep: Prepared, kmax: int) -> DataFrame:
    """Training rows with their contiguous fold, joined back by key (same partitioning)."""
    return fr.contiguous_folds(_train(prep.frame), kmax)


def _predict(model: PipelineModel, frame: DataFrame, name: str) -> DataFrame:
    return model.transform(frame).select(*KEY, "split", "y", F.lit(name).alias("model"), "prediction")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest tuned over trees, depth and minimum node size by 3-fold CV; refitted."""
    prep = Prepared(spark, data_dir)
    model, chosen = ml.fit_forest(_with_folds(prep, 3), FEATURES)
    params = json.dumps(chosen, sort_keys=True)
    return _predict(model, prep.frame, "forest").withColumn("params", F.lit(params))


def _validation_flag(prep: Prepared) -> DataFrame:
    """Training rows flagged: the last fold of each series (k = 5) is the early-stopping hold-out."""
    folds = _with_folds(prep, 5)
    last = F.max("fold").over(Window.partitionBy("season", "player_id"))
    return folds.withColumn("is_val", F.coalesce(F.col("fold") == last, F.lit(False)))


def fit_boosted(spark: SparkSession, data_dir: str, early_stopping: bool = True) -> DataFrame:
    """Boosted trees: 100 trees of depth 3, and a depth-4 variant, rate 0.1 both.

    The deep variant stops early on each series' last training block when
    ``early_stopping`` is set.
    """
    prep = Prepared(spark, data_dir)
    shallow = ml.fit_boosted(_train(prep.frame), FEATURES, depth=3)
    if early_stopping:
        deep = ml.fit_boosted(_validation_flag(prep), FEATURES, depth=4, validation_col="is_val")
    else:
        deep = ml.fit_boosted(_train(prep.frame), FEATURES, depth=4)
    return _predict(shallow, prep.frame, "boosted").unionByName(_predict(deep, prep.frame, "boosted_deep"))


def fit_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees of depth 4, as many as predict the held-out last part of each series best."""
    prep = Prepared(spark, data_dir)
    flagged = _validation_flag(prep)
    model = ml.fit_boosted(flagged, FEATURES, depth=4, validation_col="is_val")
    held = flagged.where("is_val").select(*KEY, F.lit(True).alias("held_out"))
    return model.transform(prep.frame).join(held, KEY, "left").select(
        *KEY, "split", F.coalesce("held_out", F.lit(False)).alias("held_out"), "y",
        F.lit(model.stages[-1].getNumTrees).cast("long").alias("trees"), "prediction")


def fit_kernel(spark: SparkSession, data_dir: str, c: float = 10.0, components: int = 200) -> DataFrame:
    """RBF-kernel regression (random Fourier features, Huber loss) on standardized features."""
    prep = Prepared(spark, data_dir)
    model, gamma = ml.fit_kernel(prep.train_std(), FEATURES, c, components)
    scored = ml.kernel_scored(prep.std, model, FEATURES, gamma, [*KEY, "split", "y"])
    return scored.select(*KEY, "split", "y", F.lit("kernel").alias("model"), "prediction", F.lit(gamma).alias("gamma"))


def tune_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of each setting of the neighbour and kernel models, and the best of each."""
    folds = fr.expanding_cv_folds(_train(Prepared(spark, data_dir).frame)).checkpoint()
    return spark.createDataFrame(compare_settings(folds, FEATURES),
                                 "family string, setting string, rmse_mean double, rmse_std double, chosen boolean")


def explain_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley values of the linear and the kernel model for every test row, from their predictions alone."""
    prep = Prepared(spark, data_dir)
    b0, b = lin.solve_ols(lin.total(prep.fold_moments))
    model, gamma = ml.fit_kernel(prep.train_std(), FEATURES)
    kernel = ml.kernel_prediction(model, len(FEATURES), gamma)
    kernel_sets = ml.kernel_set_predictions(model, len(FEATURES), gamma)
    test = prep.std.where(F.col("split") == "test")
    parts = [shapley_values(test, predict, FEATURES, [0.0] * len(FEATURES), KEY, sets).select(F.lit(name).alias("model"), "*")
             for name, predict, sets in (("linear", lambda x: b0 + x @ b, None), ("kernel", kernel, kernel_sets))]
    return parts[0].unionByName(parts[1])


STACK_BASES = ["p_ridge", "p_forest", "p_boosted"]


def _stacked_bases(rows: DataFrame, columns: list[str], alpha: float) -> PipelineModel:
    """Ridge, a forest (50 trees, depth 5) and boosting (50 trees, depth 3), each with its own prediction column."""
    ridge = ml.linear_stage(*lin.solve_ridge(lin.total(lin.moments_by(rows, columns)), alpha), columns, "p_ridge")
    forest = trees.fit_forest(rows, columns, 50, 5, ml.SEED, "p_forest")
    boosted = trees.fit_boosted(rows, columns, 50, 3, 0.1, ml.SEED, "p_boosted")
    return PipelineModel(stages=[ridge, ml.assembler(columns), forest, boosted])


def _ridge_alpha(moments: dict, count: int) -> float:
    """The penalty with the best cross-validated R squared, the larger of equals."""
    return lin.cv_pick(moments, lin.solve_ridge, lin.log_grid(1e-3, 1e3, count), lin.r2_score, True, prefer=lambda a: a)


def stacked_model(train: DataFrame, columns: list[str], folds: int = 3) -> PipelineModel:
    """Out-of-fold predictions of the bases feed a ridge meta-model; the bases are refitted on all training rows."""
    # Read some twenty times; without the checkpoint each time would number the folds anew.
    parts = fr.contiguous_folds(train, folds).checkpoint()
    alpha = _ridge_alpha(lin.moments_by(parts, columns, group="fold"), 20)
    held_out = [
        _stacked_bases(parts.where(~F.col("fold").eqNullSafe(F.lit(f))), columns, alpha).transform(parts.where(F.col("fold") == f))
        for f in range(folds)]
    moments = lin.moments_by(reduce(DataFrame.unionByName, held_out), STACK_BASES, group="fold")
    meta = lin.solve_ridge(lin.total(moments), _ridge_alpha(moments, 10))
    return PipelineModel(stages=[*_stacked_bases(train, columns, alpha).stages, ml.linear_stage(*meta, STACK_BASES)])


def fit_stack(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Ridge, forest and boosted trees combined by a ridge meta-model on their out-of-fold predictions."""
    prep = Prepared(spark, data_dir)
    return _predict(stacked_model(prep.train_std(), FEATURES, folds), prep.std, "stack")


def learning_curve(spark: SparkSession, data_dir: str, folds: int = 3,
                   fractions=(0.3, 0.475, 0.65, 0.825, 1.0)) -> DataFrame:
    """Train and validation RMSE of least squares at five training fractions, 3 unshuffled folds.

    For fold f the training part is every other fold; the first ``fraction``
    of each series' training part (by position) is fitted. All fits of the
    curve come from one aggregation of moments keyed by (fold, fraction).
    """
    prep = Prepared(spark, data_dir)
    x = fr.contiguous_folds(_train(prep.std), folds)
    rows = []
    fold_moments = lin.moments_by(x, FEATURES, group="fold")
    for f in range(folds):
        outside = x.where(~F.col("fold").eqNullSafe(F.lit(f)))
        rank = F.row_number().over(
            Window.partitionBy("season", "player_id").orderBy("pos"))
        size = F.count(F.lit(1)).over(Window.partitionBy("season", "player_id"))
        ranked = outside.withColumn("_r", rank).withColumn("_m", size)
        tagged = ranked.withColumn("frac", F.explode(F.array(*[F.lit(v) for v in fractions]))).where(
            F.col("_r") <= F.ceil(F.col("frac") * F.col("_m")))
        by_frac = lin.moments_by(tagged, FEATURES, group="frac")
        for frac, mo in by_frac.items():
            b0, b = lin.solve_ols(mo)
            train_rmse = float(np.sqrt(max(mo.sse(b0, b), 0.0) / mo.n))
            held = fold_moments.get(f)
            val_rmse = float(np.sqrt(max(held.sse(b0, b), 0.0) / held.n)) if held is not None else None
            rows.append((f, float(frac), int(mo.n), train_rmse, val_rmse))
    df = spark.createDataFrame(rows, "fold int, fraction double, train_size long, train_rmse double, val_rmse double")
    return df.groupBy("fraction").agg(
        F.avg("train_size").alias("train_size"),
        F.avg("train_rmse").alias("train_rmse_mean"), F.stddev_pop("train_rmse").alias("train_rmse_std"),
        F.avg("val_rmse").alias("val_rmse_mean"), F.stddev_pop("val_rmse").alias("val_rmse_std"),
    ).orderBy("fraction")


CV_FAMILIES = {
    "linear": lambda mo: lin.solve_ols(mo),
    "ridge": lambda mo: lin.solve_ridge(mo, 1.0),
    "lasso": lambda mo: lin.solve_elastic_net(mo, 0.01, 1.0),
    "elastic_net": lambda mo: lin.solve_elastic_net(mo, 0.01, 0.5),
}


def _forest(train: DataFrame, features: list[str]) -> PipelineModel:
    """A forest of 100 trees of depth 5."""
    return PipelineModel(stages=[ml.assembler(features), trees.fit_forest(train, features, 100, 5, ml.SEED)])


def expanding_cv_scores(spark: SparkSession, data_dir: str, splits: int = 3) -> DataFrame:
    """Mean and standard deviation of test RMSE over expanding time-series folds per model family.

    One aggregation gives the moments of every (fold, role) cell; each linear family
    is fitted on a fold's earlier games and scored on the next block. The tree families
    are fitted on the rows themselves.
    """
    prep = Prepared(spark, data_dir)
    cells = fr.expanding_cv_folds(_train(prep.std), splits).withColumn(
        "cell", F.concat_ws(":", F.col("fold").cast("string"), F.col("role")))
    mom = lin.moments_by(cells, FEATURES, group="cell")
    rows = []
    for name, fit in CV_FAMILIES.items():
        scores = []
        for f in range(1, splits + 1):
            tr, te = mom.get(f"{f}:train"), mom.get(f"{f}:test")
            if tr is None or te is None or te.n == 0:
                continue
            b0, b = fit(tr)
            scores.append(float(np.sqrt(max(te.sse(b0, b), 0.0) / te.n)))
        rows.append((name, scores))
    tree_families = {"forest": lambda part: _forest(part, FEATURES), "boosted": lambda part: ml.fit_boosted(part, FEATURES, trees=50)}
    filled = [f for f in range(1, splits + 1) if f"{f}:train" in mom and f"{f}:test" in mom]
    for name, fit in tree_families.items():
        scored = [fit(cells.where(F.col("cell") == f"{f}:train")).transform(cells.where(F.col("cell") == f"{f}:test"))
                  .agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0] for f in filled]
        rows.append((name, scored))
    rows = [(name, len(v), float(np.mean(v)) if v else None, float(np.std(v)) if v else None) for name, v in rows]
    return spark.createDataFrame(rows, "model string, folds int, rmse_mean double, rmse_std double")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of the boosted-tree model (100 trees, depth 3) for every frame row.

    Per row and feature: the attribution, the model's base value and its
    prediction; base plus a row's attributions equals the prediction.
    """
    prep = Prepared(spark, data_dir)
    model = ml.fit_boosted(_train(prep.frame), FEATURES, depth=3)
    path = output_path(spark, "boosted_model")
    model.stages[-1].write().overwrite().save(path)
    return treeshap.explain(prep.frame, *treeshap.load_trees(spark, path), FEATURES, KEY)


def tree_partial_dependence(spark: SparkSession, data_dir: str, points: int = 20,
                            forest_grid: dict | None = None) -> DataFrame:
    """Mean prediction of the forest and the boosted trees over all training rows, one feature at a time set to a value.

    Every training row is scored once per feature and value. The copies live only inside a
    task: means are partly aggregated before the shuffle, which carries one row per grid value.
    """
    prep = Prepared(spark, data_dir)
    train = _train(prep.frame)
    models = {"forest": ml.fit_forest(_with_folds(prep, 3), FEATURES, forest_grid)[0],
              "boosted": ml.fit_boosted(train, FEATURES, depth=3)}
    return partial_means(train, models, value_grid(prep, FEATURES, points))


def partial_means(train: DataFrame, models: dict[str, PipelineModel], grid: dict[str, list[float]]) -> DataFrame:
    """Mean prediction of each model with each feature set to each value of its grid.

    The rows are few in bytes but heavy to score, so they are first spread over all tasks.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).cast("long").alias("point"),
                               F.lit(float(v)).alias("value"))
                      for c, values in grid.items() for i, v in enumerate(values)])
    tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = train.select(*grid).repartition(tasks, F.xxhash64(*grid)).select("*", F.inline(cells)).withColumns(
        {c: F.when(F.col("feature") == c, F.col("value")).otherwise(F.col(c)) for c in grid})
    means = [model.transform(rows).groupBy("feature", "point", "value").agg(F.avg("prediction").alias("mean_prediction"))
             .select(F.lit(name).alias("model"), "*") for name, model in models.items()]
    return reduce(DataFrame.unionByName, means)


def mutual_information(spark: SparkSession, data_dir: str, k: int = 3, top: int = 15) -> DataFrame:
    """Kraskov k-NN mutual information of each feature-table column with Game Score, per player-season.

    The estimate runs inside each player-season (bounded groups) on
    standardized values with a tiny deterministic jitter; the top features of
    each series are kept.
    """
    table = feature_columns(ld.series(spark, data_dir, played_only=True))
    candidates = [c for c in table.columns
                  if c not in ("season", "player_id", "game_id", "team", "round_no", "is_home", "minutes",
                               "game_score", "game_num")]
    return top_mutual_information(table, candidates, "game_score", k=k, top=top)


def _linear_families(moments: dict) -> dict[str, tuple]:
    """Intercept and coefficients of least squares and of ridge, lasso and elastic net with cross-validated penalties."""
    total = lin.total(moments)
    lasso = lin.cv_pick(moments, lambda m, a: lin.solve_elastic_net(m, a, 1.0), lin.log_grid(1e-3, 10, 20),
                        lin.mse_score, False, prefer=lambda a: -a)
    net = lin.cv_pick(moments, lambda m, ar: lin.solve_elastic_net(m, *ar),
                      [(a, r) for a in lin.log_grid(1e-3, 10, 10) for r in (0.1, 0.3, 0.5, 0.7, 0.9)],
                      lin.mse_score, False, prefer=lambda ar: (-ar[0], -ar[1]))
    return {"linear": lin.solve_ols(total), "ridge": lin.solve_ridge(total, _ridge_alpha(moments, 20)),
            "lasso": lin.solve_elastic_net(total, lasso, 1.0), "elastic_net": lin.solve_elastic_net(total, *net)}


def train_select_model(spark: SparkSession, data_dir: str, out: str | None = None,
                       include_trees: bool = True) -> DataFrame:
    """Fit all model families on one frame, rank them by test RMSE and save the best.

    Build the causal frame, split each series by time, drop collinear features
    (training rows only) and fit the families on the kept ones. Every family but nearest
    neighbours is a Spark ML pipeline that starts from the frame's own columns; the best of
    them is saved beside a JSON manifest. Nearest neighbours are ranked for comparison: they need
    a player's training games to score a new one, so they are never the saved model.
    ``include_trees`` also covers the kernel and stacked models, which take as long.
    """
    from courtline.plans.modelling import prune_collinear

    out = out or output_path(spark, "best_model")
    kept = [r["feature"] for r in prune_collinear(spark, data_dir).where("kept").collect()]
    prep = Prepared(spark, data_dir)
    params = {c: prep.params[c] for c in kept}
    scaler = ml.scaler_stage(params)
    scaled = [c + ml.Z_SUFFIX for c in kept]
    train = _train(prep.frame)
    train_scaled = scaler.transform(train)
    moments = lin.moments_by(fr.contiguous_folds(train_scaled, 5), scaled, group="fold")
    fitted = {name: PipelineModel(stages=[scaler, ml.linear_stage(*fit, scaled)])
              for name, fit in _linear_families(moments).items()}
    test = prep.frame.where(F.col("split") == "test")
    predicted = []
    if include_trees:
        kernel, gamma = ml.fit_kernel(train_scaled, scaled)
        predicted.append(ml.kernel_scored(scaler.transform(test), kernel, scaled, gamma, ["split", "y"]).withColumn("model", F.lit("kernel")))
        fitted |= {
            "boosted": ml.fit_boosted(train, kept, depth=3), "boosted_deep": ml.fit_boosted(train, kept, depth=4),
            "forest": _forest(train, kept),
            "kernel": PipelineModel(stages=[scaler, *kernel.stages]),
            "stack": PipelineModel(stages=[scaler, *stacked_model(train_scaled, scaled).stages]),
        }
    neighbours = knn_predict(prep.std, kept).join(prep.frame.select(*KEY, "y"), KEY).withColumn("model", F.lit("neighbours"))
    predicted += [neighbours.where(F.col("split") == "test"),
                  *[_predict(m, test, name) for name, m in fitted.items() if name != "kernel"]]
    columns = ["model", "split", "y", "prediction"]
    metrics = metrics_of(reduce(DataFrame.unionByName, [p.select(*columns) for p in predicted])).collect()
    board = sorted((round(r["rmse"], 4), r["model"]) for r in metrics if r["rmse"] is not None)
    best = next(name for _, name in board if name in fitted)
    fitted[best].write().overwrite().save(os.path.join(out, "model"))
    manifest = {"model": best, "features": kept, "target": "game_score", "test_size": 7,
                "scaler": {c: list(v) for c, v in params.items()}}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out, "manifest"))
    rows = [(name, i + 1, rmse, name == best, out) for i, (rmse, name) in enumerate(board)]
    return spark.createDataFrame(rows, "model string, rank long, test_rmse double, is_best boolean, saved_to string")


def load_saved_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    manifest = json.loads(spark.read.text(os.path.join(path, "manifest")).first()["value"])
    return PipelineModel.load(os.path.join(path, "model")), manifest


def score_saved_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Reload a saved best model with its scaler and manifest and score every complete frame row.

    Without a path, the model is first trained and saved by ``train_select_model``.
    """
    if path is None:
        path = train_select_model(spark, data_dir).first()["saved_to"]
    model, manifest = load_saved_model(spark, path)
    frame = fr.model_frame(ld.series(spark, data_dir, played_only=True))
    scored = model.transform(frame)
    return scored.select(*KEY, "y", F.lit(manifest["model"]).alias("model"), "prediction")
