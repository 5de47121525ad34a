"""Settings of the neighbour and kernel models on made-up folds."""

import numpy as np
import pytest

from courtline.models.tuning import compare_settings


def test_settings_are_compared_fold_by_fold(spark):
    rng = np.random.default_rng(6)
    rows = [(2025, f"P{p}", 100 * p + i, i, float(np.sin(3 * x) + 0.05 * e), float(x), 1.0, fold, "train" if i < 8 * fold else "test")
            for fold in (1, 2) for p in range(30) for i, (x, e) in enumerate(rng.normal(size=(8 * fold + 8, 2)))]
    frame = spark.createDataFrame(rows, "season long, player_id string, game_id long, pos long, y double, x double, flat double, fold long, role string")
    got = {(family, setting): (mean, spread, chosen) for family, setting, mean, spread, chosen in compare_settings(frame, ["x", "flat"])}
    assert len(got) == 19 and sum(v[2] for v in got.values()) == 2
    for family in ("knn", "kernel"):
        own = {s: v for (f, s), v in got.items() if f == family}
        assert min(own.values())[2]
    errors = []
    for fold in (1, 2):
        table = [r for r in rows if r[7] == fold]
        miss = []
        for player in {r[1] for r in table}:
            train, test = ([r for r in table if r[1] == player and r[8] == role] for role in ("train", "test"))
            miss += [t[4] - min(train, key=lambda r: abs(r[5] - t[5]))[4] for t in test]
        errors.append(np.sqrt(np.mean(np.square(miss))))
    assert got["knn", "K=1"][:2] == pytest.approx((np.mean(errors), np.std(errors)))
    assert got["kernel", "C=100 g=1"][0] < 0.5 * np.std([r[4] for r in rows])
