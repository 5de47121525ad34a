"""Standings, streaks and margins: brute force on built games, invariants on the test tables."""

import itertools
import random

from pyspark.sql import functions as F

from courtline.operators.league import head_to_head, league_standings, standings_margins, standings_streaks
from courtline.plans import league

RESULT_SCHEMA = ("game_id long, season long, round_no long, league_id long, game_ts timestamp, "
                 "home_team string, away_team string, home_pts long, away_pts long, margin long, winner string")


def _built_results(seed=3, teams=("A", "B", "C", "D"), rounds=6):
    """A double round robin of made-up scores, one level game included."""
    rng = random.Random(seed)
    rows, gid = [], 0
    pairs = list(itertools.permutations(teams, 2))
    for r in range(1, rounds + 1):
        for h, a in pairs[(r - 1) * 2:(r - 1) * 2 + 2] or pairs[:2]:
            gid += 1
            hp, ap = rng.randint(60, 100), rng.randint(60, 100)
            if gid == 3:
                ap = hp
            rows.append((gid, 2024, r, 1, None, h, a, hp, ap, hp - ap,
                         h if hp > ap else a if ap > hp else None))
    return rows


def _per_team(rows):
    out = {}
    for gid, season, rnd, _, _, h, a, hp, ap, *_ in rows:
        for team, pf, pa, home in ((h, hp, ap, True), (a, ap, hp, False)):
            res = "W" if pf > pa else "L" if pf < pa else "D"
            out.setdefault(team, []).append((rnd, gid, res, pf, pa, home))
    return {t: sorted(v) for t, v in out.items()}


def test_standings_brute_force(spark):
    rows = _built_results()
    got = {r["team"]: r for r in league_standings(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()}
    per = _per_team(rows)
    for team, games in per.items():
        r = got[team]
        assert r["played"] == len(games)
        assert r["won"] == sum(g[2] == "W" for g in games)
        assert r["lost"] == sum(g[2] == "L" for g in games)
        assert r["points_for"] == sum(g[3] for g in games)
        assert r["points_against"] == sum(g[4] for g in games)
        assert r["home_won"] == sum(g[2] == "W" and g[5] for g in games)
        assert r["last5"] == [g[2] for g in reversed(games)][:5]
    order = sorted(per, key=lambda t: (-got[t]["won"], -got[t]["point_diff"], t))
    assert [got[t]["position"] for t in order] == list(range(1, len(order) + 1))


def test_streaks_brute_force(spark):
    rows = _built_results(seed=11, rounds=8)
    got = {r["team"]: r for r in standings_streaks(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()}
    for team, games in _per_team(rows).items():
        results = [g[2] for g in games]
        runs = [(k, len(list(v))) for k, v in itertools.groupby(results)]
        r = got[team]
        assert r["longest_win"] == max([n for k, n in runs if k == "W"], default=0)
        assert r["longest_loss"] == max([n for k, n in runs if k == "L"], default=0)
        assert r["current_type"] == runs[-1][0]
        assert r["current_len"] == (0 if runs[-1][0] == "D" else runs[-1][1])


def test_margin_bands_add_up_to_the_record(spark):
    rows = _built_results(seed=5)
    df = spark.createDataFrame(rows, RESULT_SCHEMA)
    bands = standings_margins(df)
    assert set(bands.columns) >= {"season", "team", "won", "lost"}
    totals = {r["team"]: (r["w"], r["l"]) for r in bands.groupBy("team").agg(
        F.sum("won").alias("w"), F.sum("lost").alias("l")).collect()}
    st = {r["team"]: (r["won"], r["lost"]) for r in league_standings(df).collect()}
    assert totals == st


def test_league_wins_equal_losses(spark, sf_small):
    st = league.league_standings(spark, sf_small)
    bad = st.groupBy("league_id", "season").agg(F.sum("won").alias("w"), F.sum("lost").alias("l"),
                                                 F.sum("points_for").alias("pf"), F.sum("points_against").alias("pa"))
    assert bad.where("w != l or pf != pa").count() == 0
    assert st.where("played < won + lost").count() == 0


def test_each_game_yields_one_result(spark, sf_small):
    res = league.game_results(spark, sf_small)
    assert res.count() == res.select("game_id").distinct().count()
    assert res.where("winner is not null and winner != home_team and winner != away_team").count() == 0
    assert res.where("margin != home_pts - away_pts").count() == 0


def test_head_to_head_brute_force(spark):
    rows = _built_results(seed=5, rounds=12)
    got = {(r["team_a"], r["team_b"]): r for r in head_to_head(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()}
    want = {}
    for _, _, _, _, _, h, a, hp, ap, *_ in rows:
        ta, tb = sorted((h, a))
        pa, pb = (hp, ap) if h == ta else (ap, hp)
        w = want.setdefault((ta, tb), [0, 0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += h == ta
        w[2] += pa > pb
        w[3] += pb > pa
        w[4] += pa == pb
        w[5] += pa
        w[6] += pb
    assert set(got) == set(want)
    for pair, w in want.items():
        r = got[pair]
        assert [r["games"], r["a_home_games"], r["a_wins"], r["b_wins"], r["draws"],
                r["a_points"], r["b_points"]] == w
        assert r["a_margin"] == w[5] - w[6]
