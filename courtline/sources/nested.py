"""Nested game records (one JSON text per game) landed as flat tables.

A record holds the published versions of a game and, for each side, the deliveries of its
players' lines. It is parsed once with a fixed schema. A record that isn't a complete JSON
object, or in which any value has another type than its place, gives no rows: it is kept
with its full text in a quarantine table, and the others are loaded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.metrics import COUNT_COLUMNS

LINE = ("season long, round_no long, is_home boolean, player_id string, player string, dorsal string, is_starter long, "
        "is_playing long, minutes string, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS) + ", plus_minus long, ingested_at timestamp_ntz")
VERSION = ("league_id long, season long, round_no long, game_ts timestamp_ntz, home_team string, away_team string, venue string, "
           "attendance long, status string, updated_at timestamp_ntz")
#: Where the parser puts the text of a record that doesn't fit.
BROKEN = "_broken"
RECORD = (f"game_id long, versions array<struct<{VERSION}>>, "
          f"sides array<struct<club struct<code string>, players array<struct<{LINE}>>>>, {BROKEN} string")
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
BOXSCORE_COLUMNS = ["game_id", "season", "round_no", "team", "is_home", "player_id", "player", "dorsal", "is_starter", "is_playing",
                    "minutes", *COUNT_COLUMNS, "plus_minus", "ingested_at"]


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """(record, game): the parsed game, null for a broken record."""
    options = JSON_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    text = F.trim(F.col(column))
    whole = text.startswith("{") & text.endswith("}")
    parsed = records.select(F.col(column).alias("record"), F.when(whole, F.from_json(column, RECORD, options)).alias("game"))
    fits = F.col("game").isNotNull() & F.col(f"game.{BROKEN}").isNull() & F.col("game.game_id").isNotNull()
    return parsed.select("record", F.when(fits, F.col("game")).alias("game"))


def flat_boxscores(parsed: DataFrame) -> DataFrame:
    """One row per delivery of a player's line."""
    sides = parsed.select("game.game_id", F.inline("game.sides")).select("game_id", F.col("club.code").alias("team"), F.inline("players"))
    return sides.select(*BOXSCORE_COLUMNS)


def flat_games(parsed: DataFrame) -> DataFrame:
    """One row per published version of a game."""
    return parsed.select("game.game_id", F.inline("game.versions"))


def broken_records(parsed: DataFrame) -> DataFrame:
    """The full text of each record that gave no game.

    A parsed game always has its id, so the id alone tells, and no other part of the games is read.
    """
    return parsed.where("game.game_id is null").select("record")


def land_nested_feed(records: DataFrame, path: str, column: str = "record") -> dict[str, str]:
    """Writes ``boxscores``, ``games`` and ``quarantine`` under ``path``; gives the folder of each.

    The records are parsed once, into ``parsed``, from which the flat tables are made. Only
    broken records keep their text there.
    """
    spark = records.sparkSession
    folders = {name: os.path.join(path, name) for name in ("parsed", "boxscores", "games", "quarantine")}
    parse_records(records, column).withColumn("record", F.when(F.col("game").isNull(), F.col("record"))).write.parquet(folders["parsed"])
    parsed = spark.read.parquet(folders["parsed"])
    good = parsed.where("game is not null")
    flat_boxscores(good).write.parquet(folders["boxscores"])
    flat_games(good).write.parquet(folders["games"])
    broken_records(parsed).write.parquet(folders["quarantine"])
    return folders
