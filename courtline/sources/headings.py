"""Box-score feeds whose column headings differ, brought into one standard table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.boxscores import latest_delivery

# Headings that feeds use for a standard column, the preferred one first.
ALIASES = {
    "minutes": ["minutes", "timeplayed", "min"],
    "pts": ["points", "pts", "score"],
    "ast": ["assistances", "assists", "ast"],
    "reb": ["totalrebounds", "rebounds", "reb"],
    "stl": ["steals", "stl"],
    "tov": ["turnovers", "tov", "to"],
    "blk": ["blocksfavour", "blocks", "blk"],
    "fgm2": ["fieldgoalsmade2", "twopointsmade", "fgm2"],
    "fga2": ["fieldgoalsattempted2", "twopointsattempted", "fga2"],
    "fgm3": ["fieldgoalsmade3", "threepointsmade", "fgm3"],
    "fga3": ["fieldgoalsattempted3", "threepointsattempted", "fga3"],
    "ftm": ["freethrowsmade", "ftm"],
    "fta": ["freethrowsattempted", "fta"],
    "pir": ["valuation", "pir"],
}

FEED_SCHEMA = {
    "game_id": "bigint", "team": "string", "player_id": "string", "season": "bigint", "round_no": "bigint",
    "is_home": "boolean", "minutes": "string", "pts": "bigint", "fgm2": "bigint", "fga2": "bigint", "fgm3": "bigint",
    "fga3": "bigint", "ftm": "bigint", "fta": "bigint", "reb": "bigint", "ast": "bigint", "stl": "bigint",
    "tov": "bigint", "blk": "bigint", "pir": "bigint", "plus_minus": "bigint", "ingested_at": "timestamp",
}


def find_heading(headings: list[str], column: str) -> str | None:
    """The heading that holds a standard column, or None.

    Each alias is looked for as a whole heading and, above three letters, as part of one,
    before the next alias is tried. Case does not count; of several headings that
    contain an alias, the first by alphabet is taken, so column order does not count either.
    """
    by_name = {h.lower(): h for h in sorted(headings, reverse=True)}
    for alias in ALIASES.get(column, [column]):
        if alias in by_name:
            return by_name[alias]
        within = sorted(h for h in by_name if alias in h) if column in ALIASES and len(alias) > 3 else []
        if within:
            return by_name[within[0]]
    return None


def standard_columns(feed: DataFrame) -> DataFrame:
    """A feed under the standard headings and types; columns that it lacks are null."""
    found = {c: find_heading(feed.columns, c) for c in FEED_SCHEMA}
    return feed.select(*[(F.lit(None) if h is None else F.col(f"`{h}`")).cast(FEED_SCHEMA[c]).alias(c)
                         for c, h in found.items()])


def land_feeds(feeds: list[DataFrame]) -> DataFrame:
    """All feeds in one table with the latest delivery of each (game_id, team, player_id)."""
    rows = standard_columns(feeds[0])
    for feed in feeds[1:]:
        rows = rows.unionByName(standard_columns(feed))
    return latest_delivery(rows.repartition("game_id"))
