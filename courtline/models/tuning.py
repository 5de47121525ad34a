"""Settings of the kernel and nearest-neighbour models, compared on expanding folds.

Every fold is standardized by its own training rows. The neighbour model scores each fold
as series of its own. The kernel model is ridge regression on random Fourier features: one
pass adds up the moments of each fold, role and kernel width, from which every penalty is
fitted and scored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.models.linear import Moments, solve_ridge
from courtline.models.mllib import random_fourier_weights
from courtline.models.neighbors import knn_predict

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = range(1, 11)
PENALTIES, WIDTHS = (1, 10, 100), (0.1, 1, 10)
COMPONENTS = 100


def standardized_folds(folds: DataFrame, features: list[str]) -> DataFrame:
    """Each fold's rows, with features scaled by the mean and deviation of its 'train' rows."""
    train = folds.where("role = 'train'").groupBy("fold").agg(
        *[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(f"{c}_scale") for c in features])
    scaled = {c: (F.col(c) - F.col(f"{c}_scale.mean")) / F.when(F.col(f"{c}_scale.sd") > 0, F.col(f"{c}_scale.sd")).otherwise(1.0) for c in features}
    return folds.join(F.broadcast(train), "fold").withColumns(scaled).drop(*[f"{c}_scale" for c in features])


def neighbour_errors(folds: DataFrame, features: list[str]) -> dict[str, dict[int, float]]:
    """Test RMSE of each number of neighbours in each fold."""
    # A fold's series get a season number of their own.
    rows = folds.withColumn("season", F.col("season") * 10 + F.col("fold")).withColumn("split", F.col("role"))
    runs = [knn_predict(rows, features, k).where("split = 'test'").withColumn("k", F.lit(k)) for k in NEIGHBOURS]
    scored = reduce(DataFrame.union, runs).join(rows.select("season", "player_id", "game_id", "y", "fold"), ["season", "player_id", "game_id"])
    error = F.col("y") - F.col("prediction")
    out: dict[str, dict[int, float]] = {f"K={k}": {} for k in NEIGHBOURS}
    for r in scored.where("prediction is not null").groupBy("k", "fold").agg(F.sqrt(F.avg(error * error)).alias("rmse")).collect():
        out[f"K={r.k}"][r.fold] = r.rmse
    return out


def kernel_errors(folds: DataFrame, features: list[str]) -> dict[str, dict[int, float]]:
    """Test RMSE of each penalty and kernel width in each fold."""
    waves = {g: random_fourier_weights(len(features), g / len(features), COMPONENTS) for g in WIDTHS}
    size = COMPONENTS + 2

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, str, float], np.ndarray] = {}
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in features])
            y, fold, role = (batch[c].to_numpy(zero_copy_only=False) for c in ("y", "fold", "role"))
            for g, (w, b) in waves.items():
                table = np.column_stack([np.ones(len(y)), np.cos(x @ w.T + b) * np.sqrt(2 / COMPONENTS), y])
                for f in np.unique(fold):
                    for r in ("train", "test"):
                        part = table[(fold == f) & (role == r)]
                        sums[f, r, g] = sums.get((f, r, g), 0) + part.T @ part
        if sums:
            keys = [pa.array([k[i] for k in sums]) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array([v.ravel().tolist() for v in sums.values()])], ["fold", "role", "width", "sums"])

    parts = folds.select("fold", "role", "y", *features).mapInArrow(moments, "fold long, role string, width double, sums array<double>")
    total = parts.select("fold", "role", "width", F.posexplode("sums").alias("place", "value")).groupBy("fold", "role", "width", "place").agg(
        F.sum("value").alias("value")).groupBy("fold", "role", "width").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda v: v["value"]).alias("sums"))
    found = {}
    for r in total.collect():
        m = np.array(r.sums).reshape(size, size)
        found[r.fold, r.role, r.width] = Moments(m[0, 0], m[0, 1:-1], m[0, -1], m[1:-1, 1:-1], m[1:-1, -1], m[-1, -1])
    out: dict[str, dict[int, float]] = {}
    for c in PENALTIES:
        for g in WIDTHS:
            errors = out[f"C={c} g={g:g}"] = {}
            for (fold, role, width), test in found.items():
                train = found.get((fold, "train", width))
                if role == "test" and width == g and test.n and train and train.n:
                    errors[fold] = float(np.sqrt(max(test.sse(*solve_ridge(train, 1 / c)), 0.0) / test.n))
    return out


def compare_settings(folds: DataFrame, features: list[str]) -> list[tuple]:
    """(family, setting, rmse_mean, rmse_std, chosen) of every setting, from rows with ``fold`` and ``role``."""
    scaled, rows = standardized_folds(folds, features), []
    for family, errors in (("knn", neighbour_errors(scaled, features)), ("kernel", kernel_errors(scaled, features))):
        means = {s: float(np.mean(list(e.values()))) if e else None for s, e in errors.items()}
        best = min((s for s in means if means[s] is not None), key=means.get, default=next(iter(means)))
        rows += [(family, s, means[s], float(np.std(list(e.values()))) if e else None, s == best) for s, e in errors.items()]
    return rows
