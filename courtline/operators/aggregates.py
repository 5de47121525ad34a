"""Season aggregates of players and teams.

Every aggregate here is a plain ``groupBy().agg()``: Spark computes partial
aggregates before the shuffle, so only one small row per group and task
crosses the network. Team totals are built per team-game first (bounded
groups) and then per team-season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import metrics as m
from courtline.operators.ranking import top_k


def roster_averages(played: DataFrame) -> DataFrame:
    """Per (season, team, player): distinct rounds played and per-game means to one decimal."""
    def r1(c):
        return F.bround(F.avg(c), 1)

    return played.groupBy("season", "team", "player_id").agg(
        F.count_distinct("round_no").alias("gp"),
        r1("pts").alias("ppg"), r1("reb").alias("rpg"), r1("ast").alias("apg"),
        r1("stl").alias("spg"), r1("tov").alias("tpg"), r1("pir").alias("pir_pg"),
        r1("plus_minus").alias("pm_pg"),
    )


def team_round_points(played: DataFrame) -> DataFrame:
    """Team points per round and the team-season mean of those round totals."""
    per_round = played.groupBy("season", "team", "round_no").agg(
        F.sum("pts").cast("long").alias("round_pts")
    )
    w = Window.partitionBy("season", "team")
    return per_round.withColumn("mean_round_pts", F.avg("round_pts").over(w))


def player_kpis(played_metrics: DataFrame) -> DataFrame:
    """Games and mean points, rebounds, assists, PIR, Game Score, FG% and TS% per player-season."""
    return played_metrics.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("pts"), F.avg("reb").alias("reb"), F.avg("ast").alias("ast"),
        F.avg("pir").alias("pir"), F.avg("game_score").alias("game_score"),
        F.avg("fg_pct").alias("fg_pct"), F.avg("ts_pct").alias("ts_pct"),
    )


def player_careers(played_metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each player's seasons in order, with age, clubs, change in form and running career totals.

    Of several profiles the latest counts; where some share its time, each column takes
    its least value. Players without a profile stay, without age and position. The windows
    run over a player's seasons, a handful of rows.
    """
    seasons = played_metrics.groupBy("player_id", "season").agg(
        F.sort_array(F.collect_set("team")).alias("clubs"), F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("pts_mean"), F.avg("game_score").alias("gs_mean"),
        F.coalesce(F.sum("pts"), F.lit(0)).alias("_pts"), F.sum("game_score").alias("_gs"), F.count("game_score").alias("_n"))
    newest = Window.partitionBy("player_id").orderBy(F.col("updated_at").desc_nulls_last())
    latest = profiles.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").groupBy("player_id").agg(
        F.min("position").alias("position"), F.min(F.year("birth_date")).alias("_born"))
    career = Window.partitionBy("player_id").orderBy("season")
    return seasons.join(latest, "player_id", "left").select(
        "player_id", "season", F.row_number().over(career).cast("long").alias("season_no"), "position",
        (F.col("season") - F.col("_born")).cast("long").alias("age"), "clubs", "games", "pts_mean", "gs_mean",
        (F.col("gs_mean") - F.lag("gs_mean").over(career)).alias("gs_change"),
        F.sum("games").over(career).alias("career_games"), F.sum("_pts").over(career).cast("long").alias("career_pts"),
        F.try_divide(F.sum("_gs").over(career), F.sum("_n").over(career)).alias("career_gs_mean"))


def recent_form(series: DataFrame, col: str = "game_score", n: int = 5) -> DataFrame:
    """Mean of the last n games against earlier games and against the whole season.

    Game Scores are multiples of 0.1, so the comparisons are made on exact
    integer tenths rather than on floating means.
    """
    w = Window.partitionBy("season", "player_id").orderBy(F.col("round_no").desc(), F.col("game_id").desc())
    tenths = F.round(F.col(col) * 10).cast("long")
    x = series.withColumn("_back", F.row_number().over(w)).withColumn("_t", tenths)
    recent = F.col("_back") <= n
    agg = x.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.when(recent, F.col(col))).alias("last5_mean"),
        F.avg(F.when(~recent, F.col(col))).alias("prior_mean"),
        F.avg(col).alias("season_mean"),
        F.sum(F.when(recent, F.col("_t"))).alias("_ls"), F.count(F.when(recent, F.col("_t"))).alias("_lc"),
        F.sum(F.when(~recent, F.col("_t"))).alias("_ps"), F.count(F.when(~recent, F.col("_t"))).alias("_pc"),
        F.sum("_t").alias("_ss"), F.count("_t").alias("_sc"),
    )
    up = F.col("_ls") * F.col("_pc") >= F.col("_ps") * F.col("_lc")
    sign = F.signum(F.col("_ls") * F.col("_sc") - F.col("_ss") * F.col("_lc"))
    return agg.select(
        "season", "player_id", "games", "last5_mean", "prior_mean", "season_mean",
        F.when(F.col("games") > n, F.when(up, "UP").otherwise("DOWN")).alias("vs_prior"),
        F.when(F.col("games") >= n, F.col("last5_mean") - F.col("season_mean")).alias("delta"),
        F.when(F.col("games") >= n, F.when(sign > 0, "IMPROVING").when(sign < 0, "DECLINING").otherwise("STABLE")).alias("trend"),
    )


def player_report(series: DataFrame) -> DataFrame:
    """Game Score distribution and shooting and minutes means and spreads per player-season."""
    def ms(c, name):
        return [F.avg(c).alias(f"{name}_mean"), F.stddev_samp(c).alias(f"{name}_std")]

    return series.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("game_score").alias("gs_mean"),
        F.percentile("game_score", 0.5).alias("gs_median"),
        F.stddev_samp("game_score").alias("gs_std"),
        F.min("game_score").alias("gs_min"),
        F.max("game_score").alias("gs_max"),
        *ms("fg_pct", "fg"), *ms("ts_pct", "ts"), *ms("efg_pct", "efg"),
        *ms("pts_per_min", "ppm"), *ms("minutes_dec", "min"),
    )


SEASON_STATS = ["pts", "reb", "ast", "stl", "tov", "blk", "pir"]


def team_game_totals(clean: DataFrame) -> DataFrame:
    """Per (game_id, team) sums of every count, team row included, null counts 0, and its double-doubles."""
    tens = [(m.zero(c) >= 10).cast("int") for c in ("pts", "reb", "ast", "stl", "blk")]
    return clean.groupBy("game_id", "team").agg(
        F.first("season").alias("season"),
        F.first("round_no").alias("round_no"),
        F.first("is_home").alias("is_home"),
        *[F.sum(m.zero(c)).alias(c) for c in m.COUNT_COLUMNS],
        F.count_if((F.col("player_id") != "TEAM") & (sum(tens[1:], tens[0]) >= 2)).alias("double_doubles"),
    )


def player_season_stats(clean: DataFrame, modes=("PerGame", "Accumulated", "Per100")) -> DataFrame:
    """Player season statistics per game, accumulated and per 100 team possessions.

    A player's possessions are the team's possessions in each game prorated by
    the player's share of the side's minutes. The side's totals are windows over its rows of
    one game, so the feed is read once; the modes are rows made from the same sums.
    """
    side = Window.partitionBy("game_id", "team")
    minutes = F.coalesce(m.minutes_decimal("minutes"), F.lit(0.0))
    plays = F.sum(m.fga() - m.zero("oreb") + m.zero("tov")).over(side) + F.lit(0.44) * F.sum(m.zero("fta")).over(side)
    rows = clean.withColumns({"_min": minutes, "_plays": plays}).withColumn("_side_min", F.sum("_min").over(side))
    games = rows.where((F.col("player_id") != "TEAM") & (F.col("is_playing") == 1)).withColumn(
        "_poss", F.coalesce(F.try_divide(F.col("_plays") * F.col("_min"), F.col("_side_min")), F.lit(0.0)))
    sums = games.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(m.zero(c)).cast("double").alias(c) for c in SEASON_STATS],
        F.sum("_poss").alias("_poss"),
    )
    by_mode = {
        "Accumulated": F.col, "PerGame": lambda c: F.col(c) / F.col("games"),
        "Per100": lambda c: F.try_divide(F.col(c) * 100, F.col("_poss")),
    }
    unknown = set(modes) - set(by_mode)
    if unknown:
        raise ValueError(f"unknown mode {min(unknown)!r}")
    per_mode = F.array(*[F.struct(F.lit(mode).alias("mode"), "games", *[by_mode[mode](c).alias(c) for c in SEASON_STATS])
                         for mode in modes])
    return sums.select("season", "player_id", per_mode.alias("_modes")).select("season", "player_id", F.inline("_modes"))


def team_season_stats(clean: DataFrame) -> DataFrame:
    """Team per-game means of team-game totals; shooting as ratios of sums."""
    tg = team_game_totals(clean)
    return tg.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("ppg"), F.avg("reb").alias("rpg"), F.avg("ast").alias("apg"),
        F.avg("stl").alias("spg"), F.avg("tov").alias("tpg"), F.avg("pir").alias("pir_pg"),
        m.ratio(F.sum("fgm2"), F.sum("fga2")).alias("fg2_pct"),
        m.ratio(F.sum("fgm3"), F.sum("fga3")).alias("fg3_pct"),
        m.ratio(F.sum("ftm"), F.sum("fta")).alias("ft_pct"),
    )


def four_factors(clean: DataFrame) -> DataFrame:
    """Team-season Four Factors, points share by shot type and double-doubles.

    Only games with both sides count. The opponent's defensive rebounds come
    from the same game: team-game totals are paired within each game_id.
    """
    tg = team_game_totals(clean)
    w = Window.partitionBy("game_id")
    paired = (
        tg.withColumn("_sides", F.count(F.lit(1)).over(w))
        .withColumn("opp_dreb", F.sum("dreb").over(w) - F.col("dreb"))
        .where(F.col("_sides") == 2)
    )
    fgm = F.sum(F.col("fgm2") + F.col("fgm3"))
    fga = F.sum(F.col("fga2") + F.col("fga3"))
    return paired.groupBy("season", "team").agg(
        m.ratio(fgm + F.lit(0.5) * F.sum("fgm3"), fga).alias("efg"),
        m.ratio(F.sum("tov"), fga + F.lit(0.44) * F.sum("fta") + F.sum("tov")).alias("tov_rate"),
        m.ratio(F.sum("oreb"), F.sum("oreb") + F.sum("opp_dreb")).alias("oreb_rate"),
        m.ratio(F.sum("fta"), fga).alias("ft_rate"),
        m.ratio(F.lit(2) * F.sum("fgm2"), F.sum("pts")).alias("share2"),
        m.ratio(F.lit(3) * F.sum("fgm3"), F.sum("pts")).alias("share3"),
        m.ratio(F.sum("ftm"), F.sum("pts")).alias("share_ft"),
        F.sum("double_doubles").cast("long").alias("double_doubles"),
    )


def top_scorers(roster: DataFrame, k: int = 10) -> DataFrame:
    """The k best per (season, team) by rounded points per game, ties by player id."""
    ranked = top_k(roster, ["season", "team"], [F.col("ppg").desc_nulls_last(), F.col("player_id")], k,
                   spread_by="player_id")
    return ranked.select("season", "team", "rank", "player_id", "ppg", "gp")


def stat_leaders(players: DataFrame, stat: str = "pts", top_n: int = 20) -> DataFrame:
    """League leaders per season by per-game average; ties share a rank."""
    if stat not in ("pts", "reb", "ast", "stl", "blk", "pir"):
        raise ValueError(f"unknown statistic {stat!r}")
    per_player = (
        players.where(F.col("is_playing") == 1)
        .groupBy("season", "player_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(m.zero(stat)).cast("long").alias("total"),
            F.array_sort(F.collect_set("team")).alias("clubs"),
        )
        .withColumn("average", F.col("total") / F.col("games"))
    )
    ranked = top_k(per_player, ["season"], [F.col("average").desc()], top_n, spread_by="player_id", method="rank")
    return ranked.select("season", "player_id", "rank", "games", "total", "average", "clubs")


def rank_teams(team_stats: DataFrame, stat: str = "ppg", k: int | None = 18) -> DataFrame:
    """Each season's teams ordered on one statistic, nulls last, ties by team; top k kept."""
    ranked = top_k(team_stats, ["season"], [F.col(stat).desc_nulls_last(), F.col("team")], k, spread_by="team")
    return ranked.select("season", "rank", "team", F.col(stat).cast("double").alias("value"))


def first_rows(series: DataFrame, n: int = 5) -> DataFrame:
    """The first n games of every series (``game_num`` from ``game_number``)."""
    return series.where(F.col("game_num") <= n)


def informative_columns(played: DataFrame, columns=None) -> DataFrame:
    """Per player-season, the stat columns with more than one distinct non-null value."""
    columns = columns or [*m.COUNT_COLUMNS, "plus_minus"]
    agg = played.groupBy("season", "player_id").agg(
        *[(F.min(c) < F.max(c)).alias(c) for c in columns]
    )
    stacked = agg.select(
        "season", "player_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("varies")) for c in columns])).alias("v"),
    )
    return stacked.where(F.col("v.varies")).select("season", "player_id", F.col("v.column_name").alias("column_name"))



def home_away_splits(played_metrics: DataFrame) -> DataFrame:
    """Per player-season: games, mean points and Game Score, and true shooting at home and away.

    True shooting of a side is the ratio of that side's sums, pts / (2 * (FGA + 0.44 * FTA)),
    null without attempts. Rows with an unknown side count for neither.
    """
    def side(flag: bool, name: str):
        on = F.col("is_home") == F.lit(flag)
        pts = F.sum(F.when(on, m.zero("pts")))
        attempts = F.sum(F.when(on, m.fga() + F.lit(0.44) * m.zero("fta")))
        return [
            F.count_if(on).alias(f"{name}_games"),
            F.avg(F.when(on, F.col("pts"))).alias(f"{name}_pts"),
            F.avg(F.when(on, F.col("game_score"))).alias(f"{name}_game_score"),
            m.ratio(pts, F.lit(2.0) * attempts).alias(f"{name}_ts_pct"),
        ]

    return played_metrics.groupBy("season", "player_id").agg(*side(True, "home"), *side(False, "away")).withColumn(
        "game_score_gap", F.col("home_game_score") - F.col("away_game_score"))


def player_usage_rates(clean: DataFrame) -> DataFrame:
    """Share of its side's plays each player-season uses, and the minutes-adjusted usage rate.

    A play is a field-goal attempt, 0.44 of a free-throw attempt, or a turnover;
    the side's plays include its team row (team turnovers). Per player-season,
    over games played (DNP excluded):

    * ``usage_share``: the player's plays over the sides' plays, a ratio of sums;
    * ``mean_game_share``: the mean per-game share, games whose side made no play skipped;
    * ``usage_pct``: 100 * plays * (side minutes / 5) / (minutes * side plays), summed over
      games with readable minutes only, null without minutes.

    Side totals are window sums over (game_id, team) on the clean rows, which
    are already partitioned by game: one scan, no join and no extra exchange;
    only the final per-player-season aggregation shuffles.
    """
    def plays() -> Column:
        return m.fga() + F.lit(0.44) * m.zero("fta") + m.zero("tov")

    side = Window.partitionBy("game_id", "team")
    minutes = m.minutes_decimal("minutes")
    games = (
        clean.select("season", "player_id", "game_id", "team", "minutes", plays().alias("plays"),
                     minutes.alias("_min"))
        .withColumn("side_plays", F.sum("plays").over(side))
        .withColumn("team_minutes", F.sum(F.coalesce(F.col("_min"), F.lit(0.0))).over(side))
        .where((F.col("player_id") != F.lit("TEAM")) & ~m.is_dnp("minutes"))
    )
    timed = F.col("_min").isNotNull()
    sums = games.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("plays").alias("plays"),
        F.sum("side_plays").alias("side_plays"),
        F.avg(m.ratio(F.col("plays"), F.col("side_plays"))).alias("mean_game_share"),
        F.sum(F.when(timed, F.col("plays"))).alias("_t_plays"),
        F.sum(F.when(timed, F.col("side_plays"))).alias("_t_side_plays"),
        F.sum(F.when(timed, F.col("team_minutes"))).alias("_t_side_min"),
        F.sum("_min").alias("_t_min"),
    )
    return sums.select(
        "season", "player_id", "games", "plays", "side_plays",
        m.ratio(F.col("plays"), F.col("side_plays")).alias("usage_share"),
        "mean_game_share",
        m.ratio(F.lit(100.0) * F.col("_t_plays") * F.col("_t_side_min"),
                F.lit(5.0) * F.col("_t_min") * F.col("_t_side_plays")).alias("usage_pct"),
    )


def lineup_minutes_share(clean: DataFrame, n: int = 5) -> DataFrame:
    """Each played player-game's share of its side's counted minutes, and its trailing mean.

    Counted minutes are readable clock readings (``MM:SS``); a side's total sums
    them over its rows. A player-game with unreadable minutes, or a side without
    counted minutes, has a null share. ``share_mean{n}`` is the mean of the
    non-null shares among the player's last ``n`` played games of the season in
    (round, game) order, the current game included.

    The side total is a window over (game_id, team) on rows already partitioned
    by game; the trailing mean then needs one exchange on the player-season.
    """
    side = Window.partitionBy("game_id", "team")
    minutes = m.minutes_decimal("minutes")
    rows = (
        clean.select("season", "round_no", "game_id", "team", "player_id", "minutes", minutes.alias("minutes_dec"))
        .withColumn("side_minutes", F.sum("minutes_dec").over(side))
        .where((F.col("player_id") != F.lit("TEAM")) & ~m.is_dnp("minutes"))
        .withColumn("minutes_share", m.ratio(F.col("minutes_dec"), F.col("side_minutes")))
    )
    trailing = Window.partitionBy("season", "player_id").orderBy("round_no", "game_id").rowsBetween(-(n - 1), 0)
    return rows.select(
        "season", "player_id", "game_id", "team", "round_no", "minutes_dec", "side_minutes", "minutes_share",
        F.avg("minutes_share").over(trailing).alias(f"share_mean{n}"),
    )
