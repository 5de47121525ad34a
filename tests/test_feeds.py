"""Feeds with other headings, exported logs, ratings and next games on small built rows."""

import datetime as dt

import pandas as pd
import pytest

from courtline.models.frame import next_game_features
from courtline.operators.league import next_games
from courtline.operators.ratings import team_ratings
from courtline.sources.headings import find_heading, land_feeds

T0 = dt.datetime(2024, 10, 1)


def test_headings_are_found_by_alias_and_case_does_not_count():
    assert find_heading(["Score", "PTS"], "pts") == "PTS"
    assert find_heading(["ValuationRating", "PIR"], "pir") == "ValuationRating"
    assert find_heading(["admin", "ptsx"], "minutes") is None       # short aliases match whole headings only
    assert find_heading(["TEAM"], "team") == "TEAM"
    assert find_heading(["team_name"], "team") is None


def test_feeds_with_other_headings_land_together(spark):
    first = spark.createDataFrame([(1, "A", "p", 7, T0)], "GAME_ID long, Team string, player_id string, Points long, ingested_at timestamp")
    second = spark.createDataFrame([(T0 + dt.timedelta(days=1), 9, "p", "A", 1, 3), (T0, 4, "q", "A", 1, None)],
                                   "ingested_at timestamp, pts long, player_id string, team string, game_id long, plus_minus long")
    got = {r["player_id"]: (r["pts"], r["plus_minus"], r["reb"]) for r in land_feeds([first, second]).collect()}
    assert got == {"p": (9, 3, None), "q": (4, None, None)}


def test_ratings_settle_uneven_schedules(spark):
    rows = [(1, 2024, "A", "B", 6), (1, 2024, "B", "C", 3),          # one chain of clubs
            (1, 2024, "X", "Y", 10), (1, 2024, "Y", "X", 0),         # clubs apart from it
            (2, 2024, "A", "B", -4), (None, 2024, "A", "B", 50)]
    results = spark.createDataFrame(rows, "league_id long, season long, home_team string, away_team string, margin long")
    got = {(r["league_id"], r["team"]): r for r in team_ratings(results).collect()}
    want = {(1, "A"): 5, (1, "B"): -1, (1, "C"): -4, (1, "X"): 2.5, (1, "Y"): -2.5, (2, "A"): -2, (2, "B"): 2}
    assert {k: r["rating"] for k, r in got.items()} == pytest.approx(want)
    assert got[1, "X"]["games"] == 2
    assert all(r["rating"] == pytest.approx(r["mean_margin"] + r["schedule"]) for r in got.values())


LINES = [  # a made-up export
    ("a.csv", 1, "10:00", ".500", "2", "8", "6.5"), ("a.csv", 2, "MP", "FG%", "AST", "PTS", "GmSc"),
    ("a.csv", 3, "Did Not Play", "", "", "", ""), ("a.csv", 4, "20:30", "", "", "0", "-1.0"),
    ("a.csv", 5, None, ".250", "1", "12", "x"), ("a.csv", 6, "30:00", "1.000", "4", "20", "17.2"),
]
LINE_SCHEMA = "log_file string, line_no long, mp string, fg_pct string, ast string, pts string, gmsc string"


def test_next_game_is_the_first_scheduled_one_without_a_box_score(spark):
    games = [(1, 5, "A", "B", "final", T0), (2, 6, "A", "C", "scheduled", T0), (3, 7, "B", "A", "scheduled", T0),
             (4, 8, "A", "B", "scheduled", T0), (3, 7, "B", "A", "postponed", T0 + dt.timedelta(days=1))]
    table = spark.createDataFrame([(g, 2024, r, h, a, s, t) for g, r, h, a, s, t in games],
                                  "game_id long, season long, round_no long, home_team string, away_team string, status string, updated_at timestamp")
    boxes = spark.createDataFrame([(1,), (2,)], "game_id long")
    got = {r["team"]: (r["game_id"], r["opponent"], r["is_home"]) for r in next_games(table, boxes).collect()}
    assert got == {"A": (4, "B", True), "B": (4, "A", False)}


def test_next_game_features_come_from_played_games(spark):
    rows = [(2024, "p", g, g, "A" if g < 5 else "B", m, 10.0 * g, g, 20.0 + g, g % 2)
            for g, m in [(1, "20:00"), (2, "DNP"), (3, None), (4, "21:00"), (5, "DNP")]]
    df = spark.createDataFrame(rows, "season long, player_id string, round_no long, game_id long, team string, minutes string, "
                                     "game_score double, pts long, minutes_dec double, is_starter long")
    r = next_game_features(df).first()
    assert (r["team"], r["gs_lag1"], r["gs_lag2"], r["gs_lag3"]) == ("B", 40.0, 30.0, 10.0)
    assert (r["pts_lag2"], r["min_lag1"], r["is_starter"]) == (3.0, 24.0, 0.0)
    assert r["gs_prior_mean"] == pytest.approx(80 / 3)
