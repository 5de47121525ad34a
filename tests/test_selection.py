"""Model selection, reloading the saved model, stacking and partial dependence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.functions.normality import shapiro_wilk
from courtline.plans import modelling, training


def test_the_saved_model_scores_as_well_as_the_leaderboard_says(spark, data_root):
    data = str(data_root / "sf0.001")
    board = training.train_select_model(spark, data, include_trees=False).collect()
    assert [r["test_rmse"] for r in board] == sorted(r["test_rmse"] for r in board)
    assert {r["model"] for r in board} == {"linear", "ridge", "lasso", "elastic_net", "neighbours"}
    best = next(r for r in board if r["is_best"])
    scored = training.score_saved_model(spark, data, best["saved_to"])
    test = modelling.temporal_split(spark, data).where("split = 'test'")
    rmse = scored.join(test, modelling.KEY).agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]
    assert rmse == pytest.approx(best["test_rmse"], abs=1e-4)


def test_normality_of_more_than_five_thousand_values():
    rng = np.random.default_rng(1)
    w, p = shapiro_wilk(rng.normal(size=6000))
    assert w > 0.999 and p > 0.01
    assert shapiro_wilk(rng.exponential(size=6000))[1] < 1e-6
