"""Form, spread, fold and league reports on small made-up rows, against plain Python versions."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from courtline.models import frame
from courtline.operators import aggregates, league

SERIES = ["season", "player_id"]


@pytest.fixture(scope="module")
def games():
    """Series of 1 to 23 games with ties, missing points and far-off values, by (season, player)."""
    rng = random.Random(11)
    out = {}
    for n in range(1, 24):
        values = [rng.choice([None, 0, 3, 8, 9, 10, 11, 12, 12, 60, -30]) for _ in range(n)]
        out[2024 + n % 2, f"P{n}"] = values
    return out


@pytest.fixture(scope="module")
def series(spark, games):
    rows = [(s, p, i + 1, 100 + i, i + 1, v, None if v is None else v + 0.1) for (s, p), vs in games.items() for i, v in enumerate(vs)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "season long, player_id string, round_no long, game_id long, pos long, pts long, game_score double").cache()


def by_series(df):
    return {(r.season, r.player_id): r for r in df.collect()}


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_recent_form(series, games):
    got = by_series(aggregates.recent_form(series))
    assert got.keys() == games.keys()
    for key, values in games.items():
        scores = [None if v is None else v + 0.1 for v in values]
        last, prior, whole = mean(scores[-5:]), mean(scores[:-5]), mean(scores)
        r = got[key]
        assert (r.games, r.last5_mean, r.prior_mean, r.season_mean) == (len(values), *(v if v is None else pytest.approx(v) for v in (last, prior, whole)))
        if len(values) > 5 and last is not None and prior is not None and abs(last - prior) > 1e-9:
            assert r.vs_prior == ("UP" if last > prior else "DOWN")
        if len(values) < 5:
            assert r.delta is None and r.trend is None
        elif last is not None:
            gap = last - whole
            assert r.trend == ("STABLE" if abs(gap) < 1e-9 else "IMPROVING" if gap > 0 else "DECLINING")


@pytest.mark.parametrize("kmax", [3, 5])
def test_contiguous_folds(series, games, kmax):
    got = {(r.season, r.player_id, r.pos): r.fold for r in frame.contiguous_folds(series, kmax).collect()}
    for key, values in games.items():
        k = min(kmax, len(values) - 1)
        parts = np.array_split(np.arange(len(values)), k) if k >= 2 else []
        want = {int(i): f for f, part in enumerate(parts) for i in part}
        assert [got[*key, i + 1] for i in range(len(values))] == [want.get(i) for i in range(len(values))]


def test_expanding_folds_never_train_on_later_games(series, games):
    roles = defaultdict(lambda: defaultdict(list))
    for r in frame.expanding_cv_folds(series).collect():
        roles[r.season, r.player_id, r.fold][r.role].append(r.pos)
    expected = {(*key, f) for key, values in games.items() if len(values) >= 4 for f in (1, 2, 3)}
    assert roles.keys() == expected
    for (season, player, fold), role in roles.items():
        size = len(games[season, player]) // 4
        assert sorted(role["train"]) == list(range(1, fold * size + 1))
        assert sorted(role["test"]) == list(range(fold * size + 1, (fold + 1) * size + 1))


def test_informative_columns(series, games):
    got = {(r.season, r.player_id) for r in aggregates.informative_columns(series, ["pts"]).collect()}
    assert got == {key for key, values in games.items() if len({v for v in values if v is not None}) > 1}


def test_rank_teams_puts_missing_values_last(spark):
    rows = [(2024, "B", 80.0), (2024, "A", 80.0), (2024, "C", None), (2024, "D", 91.5), (2025, "A", None)]
    teams = spark.createDataFrame(rows, "season long, team string, ppg double")
    got = sorted((r.season, r["rank"], r.team) for r in aggregates.rank_teams(teams, k=3).collect())
    assert got == [(2024, 1, "D"), (2024, 2, "A"), (2024, 3, "B"), (2025, 1, "A")]
    assert aggregates.rank_teams(teams, k=None).count() == len(rows)


def test_records_by_state_after_each_period(spark):
    """Corrected and repeated period scores count once; a game without its fourth period is left out."""
    rng, day = random.Random(4), dt.datetime(2025, 1, 1)
    rows, want = [], defaultdict(lambda: [0, 0])
    for game in range(40):
        scores = {t: [rng.randrange(15, 19) for _ in range(4)] for t in ("A", "B")}
        complete = game % 10 != 0
        for team, pts in scores.items():
            for period, p in enumerate(pts[:4 if complete else 3], 1):
                rows += [(game, team, period, p + 5, day), (game, team, period, p, day + dt.timedelta(1))]
        for team, other in (("A", "B"), ("B", "A")) if complete else ():
            for n in (1, 2, 3):
                ahead = sum(scores[team][:n]) - sum(scores[other][:n])
                record = want[team, n, "ahead" if ahead > 0 else "behind" if ahead < 0 else "level"]
                final = sum(scores[team]) - sum(scores[other])
                record[0] += final > 0
                record[1] += final < 0
    periods = spark.createDataFrame(rows + rows[:9], "game_id long, team string, period long, pts long, ingested_at timestamp")
    played = spark.createDataFrame([(g, 2024, day) for g in range(40)], "game_id long, season long, updated_at timestamp")
    got = {(r.team, r.after_period, r.state): [r.won, r.lost] for r in league.standings_ahead_behind(periods, played).collect()}
    assert got == want


def test_snapshot_is_the_latest_one_not_after_the_round(spark):
    rng = random.Random(6)
    rows = [(g, 1, 2024, g // 2 + 1, *rng.sample("ABCD", 2), rng.randrange(60, 99), rng.randrange(60, 99)) for g in range(30)]
    results = spark.createDataFrame(rows, "game_id long, league_id long, season long, round_no long, home_team string, away_team string, home_pts long, away_pts long")
    for asked, snapshot in ((4, None), (5, 5), (9, 5), (14, 10), (34, 30)):
        table = defaultdict(lambda: [0, 0])
        for *_, round_no, home, away, ours, theirs in rows:
            if snapshot and round_no <= snapshot:
                for team, diff in ((home, ours - theirs), (away, theirs - ours)):
                    table[team][0] += diff > 0
                    table[team][1] += diff
        order = sorted(table, key=lambda t: (-table[t][0], -table[t][1], t))
        got = sorted(league.standings_snapshot_as_of(results, asked).collect(), key=lambda r: r.position)
        assert [(r.team, r.snapshot_round, r.won, r.point_diff) for r in got] == [(t, snapshot, *table[t]) for t in order]
