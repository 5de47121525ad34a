"""Season outlooks and similar profiles on made-up rows."""

import math

import numpy as np
import pytest

from courtline.models.similar import nearest_profiles
from courtline.operators.previews import season_outlook

GAMES = "league_id long, season long, game_id long, home_team string, away_team string, status string"
RESULTS = GAMES + ", margin long"


def test_outlook_of_a_small_league(spark):
    done = [(1, 2025, 1, "A", "B", "final", 12), (1, 2025, 2, "B", "A", "final", 3), (1, 2025, 3, "A", "C", "final", -4), (2, 2025, 4, "X", "Y", "final", 5)]
    left = [(1, 2025, 5, "A", "B", "scheduled"), (1, 2025, 6, "C", "A", "postponed"), (2, 2025, 7, "X", "Y", "postponed")]
    ratings = spark.createDataFrame([(1, 2025, "A", 2.0), (1, 2025, "B", -3.0)], "league_id long, season long, team string, rating double")
    games = spark.createDataFrame([*left, *(d[:6] for d in done)], GAMES)
    got = {r.team: r for r in season_outlook(spark.createDataFrame(done, RESULTS), games, ratings).collect()}
    assert sorted(got) == ["A", "B", "C"]  # the other league has no scheduled game left
    edge, rating = (12 + 3 - 4) / 3, {"A": 2.0, "B": -3.0, "C": 0.0}
    spread = math.sqrt(sum((m - edge - rating[h] + rating[a]) ** 2 for _, _, _, h, a, _, m in done[:3]) / 3)
    first, second = (0.5 * math.erfc(-(edge + rating[h] - rating[a]) / spread / math.sqrt(2)) for h, a in (("A", "B"), ("C", "A")))
    assert [(got[t].won, got[t].remaining) for t in "ABC"] == [(1, 2), (1, 1), (1, 1)]
    assert [got[t].expected_won for t in "ABC"] == pytest.approx([1 + first + 1 - second, 2 - first, 1 + second])
    assert sum(r.title_chance for r in got.values()) == pytest.approx(1)
    assert got["B"].title_chance <= 1 - first + 0.02


@pytest.mark.parametrize("n", [40, 12_000])
def test_similar_profiles_are_nearly_always_the_nearest(spark, n):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 7)) * [1, 1, 1, 2, 0.5, 1, 0.2]
    x[: n // 10] = x[0]  # many equal profiles
    owner = np.arange(n) // 3
    names = [f"f{i}" for i in range(7)]
    rows = [(2000 + i % 3, f"P{o}", *map(float, v)) for i, (o, v) in enumerate(zip(owner, x, strict=True))]
    frame = spark.createDataFrame(rows, "season long, player_id string, " + ", ".join(f"{c} double" for c in names))
    got = nearest_profiles(frame, names).toPandas()
    place = {(r[0], r[1]): i for i, r in enumerate(rows)}
    a, b = ([place[k] for k in zip(got[s], got[p], strict=True)] for s, p in (("season", "player_id"), ("similar_season", "similar_player_id")))
    assert len(got) == 5 * n and len(set(zip(a, b, strict=True))) == 5 * n
    assert (owner[a] != owner[b]).all() and np.allclose(got["distance"], np.sqrt(((x[a] - x[b]) ** 2).sum(1)))
    fifth = np.empty(n)
    for i in range(n):
        d = ((x - x[i]) ** 2).sum(1)
        d[owner == owner[i]] = np.inf
        fifth[i] = np.partition(d, 4)[4] ** 0.5
    near = (got["distance"].to_numpy() <= fifth[a] + 1e-9).mean()
    assert near == 1 if n < 2000 else near >= 0.95
