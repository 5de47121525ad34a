"""What is known before a game: standings at tip-off, and how an unfinished season may end."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.grouped import map_groups

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAGUE = ["league_id", "season"]


def _sides(games: DataFrame, *columns) -> DataFrame:
    """Each game as two rows, one for each club, with ``columns`` and the home side's margin turned its way."""
    def side(home: bool):
        us, them = ("home_team", "away_team") if home else ("away_team", "home_team")
        margin = [(F.col("margin") if home else -F.col("margin")).alias("margin")] if "margin" in games.columns else []
        return F.struct(F.col(us).alias("team"), F.col(them).alias("opponent"), F.lit(home).alias("is_home"), *margin)

    return games.select(*columns, F.inline(F.array(side(True), side(False))))


def match_previews(results: DataFrame, games: DataFrame) -> DataFrame:
    """Both clubs' standing, record, form and rest at the tip-off of every game of ``games``.

    Only earlier results of the same league and season count. Every tip-off asks for the
    standing of all clubs of its league-season, a few hundred times a few dozen rows; one
    ordered window a club answers all of them.
    """
    time = F.unix_micros(F.col("game_ts").cast("timestamp")).alias("time")
    played = _sides(results.where("league_id is not null and game_ts is not null"), *LEAGUE, "game_id", time)
    mark = F.when(F.col("margin") > 0, "W").when(F.col("margin") < 0, "L").otherwise("D")
    events = played.select(*LEAGUE, "team", "time", "margin", F.struct("time", "game_id", mark.alias("mark")).alias("game"))
    listed = _sides(games, *LEAGUE, "game_id", "round_no", "game_ts", "status", time)
    clubs = events.select(*LEAGUE, "team").union(listed.select(*LEAGUE, "team")).distinct()
    asked = games.select(*LEAGUE, time).distinct().join(clubs, LEAGUE)
    timeline = events.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy(*LEAGUE, "team").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)

    def so_far(value):
        return F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long")

    known = timeline.select(
        *LEAGUE, "team", "time", "asks", F.count("game").over(before).alias("played"),
        so_far((F.col("margin") > 0).cast("int")).alias("won"), so_far((F.col("margin") < 0).cast("int")).alias("lost"),
        so_far("margin").alias("point_diff"), F.slice(F.sort_array(F.collect_list("game").over(before), asc=False), 1, 5).alias("last")).where("asks")
    table = Window.partitionBy(*LEAGUE, "time").orderBy(F.col("played") == 0, F.desc("won"), F.desc("point_diff"), "team")
    placed = known.withColumn("position", F.when(F.col("played") > 0, F.row_number().over(table)).cast("long"))
    rest = F.floor((F.col("time") - F.col("last")[0]["time"]) / 86_400_000_000).cast("long")
    return listed.join(placed, [*LEAGUE, "team", "time"]).select(
        "game_id", "is_home", *LEAGUE, "round_no", "game_ts", "status", "team", "opponent", "position", "played", "won", "lost",
        "point_diff", F.transform("last", lambda g: g["mark"]).alias("last5"), F.when(F.col("played") > 0, rest).alias("rest_days"))


DRAWS = 10_000
OUTLOOK = "league_id long, season long, team string, won long, remaining long, expected_won double, title_chance double"


def project_season(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """The outlook of a league-season from its results and remaining games (those without a margin)."""
    done, left = group[group["margin"].notna()], group[group["margin"].isna()]
    if done.empty or not (left["status"] == "scheduled").any():
        return pd.DataFrame()
    teams = np.unique(group[["home_team", "away_team"]])
    rating = group.groupby("home_team")["home_rating"].max().to_dict() | group.groupby("away_team")["away_rating"].max().to_dict()
    strength = np.array([rating[t] for t in teams])
    home, away = (np.searchsorted(teams, done[c]) for c in ("home_team", "away_team"))
    margin = done["margin"].to_numpy(float)
    edge = margin.mean()
    spread = max(math.sqrt(np.mean((margin - edge - strength[home] + strength[away]) ** 2)), 1e-9)
    won = np.bincount(home[margin > 0], minlength=len(teams)) + np.bincount(away[margin < 0], minlength=len(teams))
    diff = np.bincount(home, margin, len(teams)) - np.bincount(away, margin, len(teams))
    home, away = (np.searchsorted(teams, left[c]) for c in ("home_team", "away_team"))
    mean = edge + strength[home] - strength[away]
    chance = np.array([0.5 * math.erfc(-m / spread / math.sqrt(2)) for m in mean])
    expected = won + np.bincount(home, chance, len(teams)) + np.bincount(away, 1 - chance, len(teams))
    margins = mean + spread * np.random.default_rng([int(k) & 0xFFFFFFFF for k in key]).normal(size=(DRAWS, len(mean)))
    at_home, on_road = np.zeros((len(mean), len(teams))), np.zeros((len(mean), len(teams)))
    at_home[np.arange(len(mean)), home], on_road[np.arange(len(mean)), away] = 1, 1
    wins = won + (margins > 0) @ at_home + (margins < 0) @ on_road
    ahead = np.where(wins == wins.max(axis=1, keepdims=True), diff + margins @ (at_home - on_road), -np.inf)
    titles = np.bincount(ahead.argmax(axis=1), minlength=len(teams)) / DRAWS
    remaining = np.bincount(home, minlength=len(teams)) + np.bincount(away, minlength=len(teams))
    return pd.DataFrame({"league_id": key[0], "season": key[1], "team": teams, "won": won, "remaining": remaining,
                         "expected_won": expected, "title_chance": titles})


def season_outlook(results: DataFrame, games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Expected wins and title chance of every club in each unfinished league-season.

    A remaining game's margin is normal around the home advantage plus the difference in
    ratings. A league-season is one small group; its title chances come from ``DRAWS`` seeded
    seasons and add up to 1.
    """
    done = results.where("league_id is not null").select(*LEAGUE, "game_id", "home_team", "away_team", F.lit("final").alias("status"), "margin")
    left = games.where("status in ('scheduled', 'postponed')").join(results.select("game_id"), "game_id", "left_anti").select(
        *LEAGUE, "game_id", "home_team", "away_team", "status", F.lit(None).cast("long").alias("margin"))
    rows = done.union(left)
    for side in ("home", "away"):
        rated = ratings.select(*LEAGUE, F.col("team").alias(f"{side}_team"), F.col("rating").alias(f"{side}_rating"))
        rows = rows.join(rated, [*LEAGUE, f"{side}_team"], "left").fillna(0.0, [f"{side}_rating"])
    return map_groups(rows, LEAGUE, ["game_id"], project_season, OUTLOOK)
