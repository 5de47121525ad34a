"""Shared first steps of the jobs: read a landed table and clean it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import series as s
from courtline.operators.league import current_games, game_results
from courtline.sources import boxscores as bx
from courtline.sources.tables import read_table


def raw_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boxscores")


def clean_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per (game_id, team, player_id), team rows kept."""
    return bx.clean_rows(raw_boxscores(spark, data_dir))


def player_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per key of player rows, partitioned by player-season."""
    return bx.player_rows(raw_boxscores(spark, data_dir))


def played_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return bx.played_rows(player_box(spark, data_dir))


def series(spark: SparkSession, data_dir: str, played_only: bool = False) -> DataFrame:
    """Player-season series with per-game metrics and game numbers."""
    rows = played_box(spark, data_dir) if played_only else player_box(spark, data_dir)
    return s.game_number(s.with_game_metrics(rows))


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_results(clean_box(spark, data_dir), read_table(spark, data_dir, "games"))


def games_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_games(read_table(spark, data_dir, "games"))
