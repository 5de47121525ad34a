"""Opponent-adjusted club ratings.

Games are first summed per pair of clubs, so what one league-season hands to its solver
is at most the square of its number of clubs, however many games were played.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.grouped import map_groups

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ratings(clubs: np.ndarray, opponents: np.ndarray, games: np.ndarray, margins: np.ndarray) -> pd.DataFrame:
    """Ratings that equal each club's mean margin plus the mean rating of its opponents.

    Takes one entry per ordered pair of clubs that met: their games and summed margin. The
    equations leave one constant free in every group of clubs linked by games; the
    shortest solution sets each group's mean to zero.
    """
    names, index = np.unique(np.concatenate([clubs, opponents]), return_inverse=True)
    i, j = np.split(index.reshape(-1), 2)
    met = np.zeros((len(names), len(names)))
    np.add.at(met, (i, j), games)
    played = met.sum(axis=1)
    total = np.bincount(i, weights=margins, minlength=len(names))
    rating = np.linalg.lstsq(np.diag(played) - met, total, rcond=None)[0]
    return pd.DataFrame({"team": names, "games": played.astype("int64"), "mean_margin": total / played,
                         "schedule": met @ rating / played, "rating": rating})


def team_ratings(results: DataFrame) -> DataFrame:
    """Strength in points per game of every club of a league-season, adjusted for its opponents.

    Games without a league are left out. Clubs that never met, directly or through
    others, are rated apart, each such group around zero.
    """
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.col("margin")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), (-F.col("margin")).alias("margin")))
    pairs = results.where(F.col("league_id").isNotNull()).select("league_id", "season", F.inline(sides)).groupBy(
        "league_id", "season", "team", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))

    def rate(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rated = solve_ratings(*(group[c].to_numpy() for c in ("team", "opponent", "games", "margin")))
        rated.insert(0, "league_id", key[0])
        rated.insert(1, "season", key[1])
        return rated

    return map_groups(pairs, ["league_id", "season"], ["team", "opponent"], rate,
                      "league_id long, season long, team string, games long, mean_margin double, schedule double, rating double")
