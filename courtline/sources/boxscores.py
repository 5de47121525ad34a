"""Cleaning the raw box-score feed.

The feed repeats rows, re-delivers corrected rows later, carries broken clock
readings and the odd impossible shooting line. Cleaning keeps, for every
``(game_id, team, player_id)``, the delivery with the latest ``ingested_at``.

Scale notes. The team-total rows all share the player id ``TEAM`` (about a
tenth of the feed), so nothing here partitions by player alone when team rows
are kept: the full key spreads evenly. Player-only work is partitioned by
``(season, player_id)``; a player-season is bounded by the length of a season,
so those groups never grow with the data, and every later series window reuses
that one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from courtline.functions.metrics import COUNT_COLUMNS, is_dnp, minutes_decimal
from courtline.functions.names import canonical_name

KEY = ["game_id", "team", "player_id"]
SERIES_KEY = ["season", "player_id"]
TEAM_ROW_ID = "TEAM"

CLEAN_COLUMNS = [
    "game_id", "season", "round_no", "team", "is_home", "player_id", "player_name", "dorsal",
    "is_starter", "is_playing", "minutes", "minutes_dec", *COUNT_COLUMNS, "plus_minus",
    "ingested_at",
]


def latest_delivery(raw: DataFrame, key: list[str] | None = None, ts: str = "ingested_at") -> DataFrame:
    """One row per key: the delivery with the latest timestamp.

    Rows equal in key and timestamp are copies, so the choice among them is free.
    """
    key = key or KEY
    w = Window.partitionBy(*key).orderBy(F.col(ts).desc())
    return raw.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Latest delivery per (game_id, team, player_id), team rows included.

    Rows are exchanged by game_id: a game holds a bounded number of rows, the
    de-duplication window is satisfied by that partitioning, and so is every
    later per-game or per-team-game aggregation and pairing of the two sides.
    """
    return latest_delivery(raw.repartition("game_id"))


def player_rows(raw: DataFrame) -> DataFrame:
    """Latest delivery per key for player rows only, partitioned by player-season.

    The explicit exchange on ``(season, player_id)`` satisfies both the
    de-duplication window (its keys contain the player-season) and every series
    window downstream, so the whole chain shuffles once.
    """
    players = raw.where(F.col("player_id") != F.lit(TEAM_ROW_ID)).repartition(*SERIES_KEY)
    return latest_delivery(players, ["season", "player_id", "game_id", "team"])


def played_rows(players: DataFrame) -> DataFrame:
    """Rows of games actually played: DNP removed; null or broken minutes kept."""
    return players.where(~is_dnp("minutes"))


# Counts that can never be negative. PIR is a rating and plus-minus a difference,
# so both may legitimately be below zero.
NON_NEGATIVE = [c for c in COUNT_COLUMNS if c != "pir"]


def invalid_reason():
    """Why a row is impossible, or null. A null count never makes a row invalid."""
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in NON_NEGATIVE])
    return (
        F.when(negative, F.lit("negative count"))
        .when(F.coalesce(F.col("fgm2") > F.col("fga2"), F.lit(False)), F.lit("fgm2 > fga2"))
        .when(F.coalesce(F.col("fgm3") > F.col("fga3"), F.lit(False)), F.lit("fgm3 > fga3"))
        .when(F.coalesce(F.col("ftm") > F.col("fta"), F.lit(False)), F.lit("ftm > fta"))
    )


def standardize(latest: DataFrame) -> DataFrame:
    """Clean output columns: canonical upper-case name and decimal minutes."""
    return latest.select(
        *[
            F.upper(canonical_name("player")).alias("player_name") if c == "player_name"
            else minutes_decimal("minutes").alias("minutes_dec") if c == "minutes_dec"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Latest delivery per key with ``_reason``: why the row is impossible, or null."""
    return clean_rows(raw).withColumn("_reason", invalid_reason())


def split_valid(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows of ``with_reason`` into (clean rows, quarantined rows with a reason)."""
    good = standardize(latest.where(F.col("_reason").isNull()))
    bad = latest.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def write_by_season(df: DataFrame, path: str, seasons: list | None = None) -> None:
    """Write a table partitioned by season, replacing the given seasons, or those with rows.

    A season of ``seasons`` without rows is replaced by nothing, so rows that have left it
    do not stay behind. The rebalance hint sizes write tasks by bytes: a large season
    spreads over many tasks, and small ones do not leave many small files.
    """
    seen = Observation()
    rows = df.hint("rebalance", "season").observe(
        seen, F.collect_set("season").alias("seasons"), F.count_if(F.col("season").isNull()).alias("without"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)
    if seasons is not None:
        filled = {*seen.get["seasons"], *([None] if seen.get["without"] else [])}
        for season in set(seasons) - filled:
            part = "__HIVE_DEFAULT_PARTITION__" if season is None else season
            df.drop("season").limit(0).write.mode("overwrite").parquet(f"{path}/season={part}")
