"""Which of the Four Factors decide games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import metrics as m
from courtline.operators.aggregates import team_game_totals

FACTORS = ("efg", "tov_rate", "oreb_rate", "ft_rate")
LEVELS = 10


def game_factors(clean: DataFrame) -> DataFrame:
    """The Four Factors of each side of a single game, to 8 decimals."""
    game = Window.partitionBy("game_id")
    totals = team_game_totals(clean).withColumn("opp_dreb", F.sum("dreb").over(game) - F.col("dreb"))
    fgm, fga = F.col("fgm2") + F.col("fgm3"), F.col("fga2") + F.col("fga3")
    values = (m.ratio(fgm + 0.5 * F.col("fgm3"), fga), m.ratio(F.col("tov"), fga + 0.44 * F.col("fta") + F.col("tov")),
              m.ratio(F.col("oreb"), F.col("oreb") + F.col("opp_dreb")), m.ratio(F.col("fta"), fga))
    return totals.select("game_id", "team", *[F.round(v, 8).alias(f) for f, v in zip(FACTORS, values, strict=True)])


def winning_factors(clean: DataFrame, results: DataFrame) -> DataFrame:
    """Share of wins at each level of each factor in a league, and what the factor tells about winning.

    Levels are tenths of a league's sides by the factor's value; equal values share one.
    ``information`` is the mutual information of level and outcome in nats. Sides with equal
    values are counted together before they are ranked.
    """
    sides = game_factors(clean).join(results.where("league_id is not null and winner is not null").select("game_id", "league_id", "winner"), "game_id")
    items = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])
    group = ["league_id", "factor"]
    won = F.count_if(F.col("team") == F.col("winner"))
    values = sides.select("league_id", "team", "winner", F.inline(items)).where("value is not null").groupBy(*group, "value").agg(
        F.count("*").alias("sides"), won.alias("won"))
    everyone, smaller = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("sides").over(smaller), F.lit(0))
    ranked = values.withColumn("level", F.expr("1").cast("long") + F.floor(LEVELS * below / F.sum("sides").over(everyone)))
    levels = ranked.groupBy(*group, "level").agg(F.sum("sides").alias("sides"), F.sum("won").alias("won"),
                                                F.min("value").alias("low"), F.max("value").alias("high"))
    n, wins = F.sum("sides").over(everyone), F.sum("won").over(everyone)

    def part(count, outcome):
        return F.when(count > 0, count / n * F.log(count * n / (F.col("sides") * outcome))).otherwise(0.0)

    told = levels.withColumn("told", part(F.col("won"), wins) + part(F.col("sides") - F.col("won"), n - wins))
    return told.select(*group, "level", "sides", "low", "high", (F.col("won") / F.col("sides")).alias("win_share"),
                       F.sum("told").over(everyone).alias("information"))
