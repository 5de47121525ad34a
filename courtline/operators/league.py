"""Game results and standings.

Results are built from the clean box score with one aggregation per game_id;
the clean box score is already exchanged by game_id, so the aggregation and the
join to the current game version shuffle nothing more. Standings expand each
result into two team rows and aggregate per team-season; the per-team ordered
work (last five, streaks) runs over a season's games of one team, a bounded
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import metrics as m
from courtline.sources.boxscores import latest_delivery

MARGIN_BANDS = [("1-5", 1, 5), ("6-10", 6, 10), ("11-15", 11, 15), ("16+", 16, None)]


def current_games(games: DataFrame) -> DataFrame:
    """The latest published version of every game; all columns copied unchanged."""
    return latest_delivery(games.repartition("game_id"), ["game_id"], "updated_at")


def game_results(clean: DataFrame, games: DataFrame) -> DataFrame:
    """One row per game with both sides present: scores, margin, winner, date and league."""
    sides = clean.groupBy("game_id").agg(
        F.max("season").alias("season"),
        F.max("round_no").alias("round_no"),
        F.max(F.when(F.col("is_home"), F.col("team"))).alias("home_team"),
        F.max(F.when(~F.col("is_home"), F.col("team"))).alias("away_team"),
        F.sum(F.when(F.col("is_home"), m.zero("pts"))).cast("long").alias("home_pts"),
        F.sum(F.when(~F.col("is_home"), m.zero("pts"))).cast("long").alias("away_pts"),
    ).where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    cur = current_games(games).select("game_id", "league_id", "game_ts")
    res = sides.join(cur, "game_id", "left")
    return res.select(
        "game_id", "season", "round_no", "league_id", "game_ts", "home_team", "away_team",
        "home_pts", "away_pts",
        (F.col("home_pts") - F.col("away_pts")).alias("margin"),
        F.when(F.col("home_pts") > F.col("away_pts"), F.col("home_team"))
        .when(F.col("home_pts") < F.col("away_pts"), F.col("away_team")).alias("winner"),
    )


def team_results(results: DataFrame) -> DataFrame:
    """Each result as two rows, one per side: team, points for and against, outcome."""
    def side(home: bool):
        us, them = ("home", "away") if home else ("away", "home")
        return results.select(
            "game_id", "league_id", "season", "round_no",
            F.col(f"{us}_team").alias("team"), F.lit(home).alias("is_home"),
            F.col(f"{us}_pts").alias("pts_for"), F.col(f"{them}_pts").alias("pts_against"),
        )

    both = side(True).unionByName(side(False))
    diff = F.col("pts_for") - F.col("pts_against")
    return both.withColumn("result", F.when(diff > 0, "W").when(diff < 0, "L").otherwise("D"))


def league_standings(results: DataFrame, round_no: int | None = 34) -> DataFrame:
    """Standings of every league-season counting games up to a round, or all games."""
    tr = team_results(results if round_no is None else results.where(F.col("round_no") <= round_no))
    won, lost = F.col("result") == "W", F.col("result") == "L"
    home = F.col("is_home")
    agg = tr.groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"), F.count_if(lost).alias("lost"),
        F.sum("pts_for").cast("long").alias("points_for"),
        F.sum("pts_against").cast("long").alias("points_against"),
        F.count_if(won & home).alias("home_won"), F.count_if(lost & home).alias("home_lost"),
        F.count_if(won & ~home).alias("away_won"), F.count_if(lost & ~home).alias("away_lost"),
        F.slice(F.sort_array(F.collect_list(F.struct("round_no", "game_id", "result")), asc=False), 1, 5).alias("_last"),
    )
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("won").desc(), F.col("point_diff").desc(), F.col("team"))
    return (
        agg.withColumn("point_diff", F.col("points_for") - F.col("points_against"))
        .withColumn("win_pct", F.col("won") / F.col("played"))
        .withColumn("position", F.row_number().over(w).cast("long"))
        .withColumn("last5", F.transform("_last", lambda e: e["result"]))
        .select("league_id", "season", "team", "position", "played", "won", "lost", "win_pct",
                "points_for", "points_against", "point_diff", "home_won", "home_lost",
                "away_won", "away_lost", "last5")
    )


def standings_snapshot_as_of(results: DataFrame, round_no: int = 34, every: int = 5) -> DataFrame:
    """Latest standings snapshot at or before a round; snapshots are taken every ``every`` rounds.

    The latest snapshot round not after R is the same for every league-season,
    (R div every) * every; a league-season without a game by then has no rows.
    """
    snap = (round_no // every) * every
    if snap < every:
        return league_standings(results.limit(0), 0).select(
            "league_id", "season", "team", F.lit(None).cast("long").alias("snapshot_round"),
            "position", "played", "won", "lost", "point_diff")
    return league_standings(results, snap).select(
        "league_id", "season", "team", F.lit(snap).cast("long").alias("snapshot_round"),
        "position", "played", "won", "lost", "point_diff")


def standings_streaks(results: DataFrame) -> DataFrame:
    """Current and longest winning and losing runs of every team-season (gaps and islands)."""
    tr = team_results(results)
    w = Window.partitionBy("season", "team").orderBy("round_no", "game_id")
    wr = Window.partitionBy("season", "team", "result").orderBy("round_no", "game_id")
    runs = (
        tr.withColumn("_n", F.row_number().over(w))
        .withColumn("_island", F.col("_n") - F.row_number().over(wr))
        .groupBy("season", "team", "result", "_island")
        .agg(F.count(F.lit(1)).alias("len"), F.max("_n").alias("_end"))
    )
    return runs.groupBy("season", "team").agg(
        F.coalesce(F.max(F.when(F.col("result") == "W", F.col("len"))), F.lit(0)).cast("long").alias("longest_win"),
        F.coalesce(F.max(F.when(F.col("result") == "L", F.col("len"))), F.lit(0)).cast("long").alias("longest_loss"),
        F.max_by(F.struct("result", "len"), "_end").alias("_cur"),
    ).select(
        "season", "team", "longest_win", "longest_loss",
        F.col("_cur.result").alias("current_type"),
        F.when(F.col("_cur.result") == "D", F.lit(0)).otherwise(F.col("_cur.len")).cast("long").alias("current_len"),
    )


def standings_margins(results: DataFrame) -> DataFrame:
    """Wins and losses of every team-season per band of the absolute margin, zeros included."""
    tr = team_results(results).withColumn("_abs", F.abs(F.col("pts_for") - F.col("pts_against")))
    band = None
    for name, lo, hi in MARGIN_BANDS:
        cond = (F.col("_abs") >= lo) if hi is None else F.col("_abs").between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    counted = tr.withColumn("band", band).groupBy("season", "team").agg(
        *[F.count_if((F.col("band") == name) & (F.col("result") == r)).alias(f"{r}{i}")
          for i, (name, _, _) in enumerate(MARGIN_BANDS) for r in ("W", "L")]
    )
    bands = F.array(*[
        F.struct(F.lit(name).alias("band"), F.col(f"W{i}").alias("won"), F.col(f"L{i}").alias("lost"))
        for i, (name, _, _) in enumerate(MARGIN_BANDS)
    ])
    return counted.select("season", "team", F.inline(bands))


def head_to_head(results: DataFrame) -> DataFrame:
    """Season series of every pair of clubs that met: games, wins, draws, points and margin.

    A pair is named in code order (``team_a`` < ``team_b``), so both fixtures of a
    pairing land in one group whichever side was at home. One aggregation with a
    map-side partial step; a pair holds at most a few games per season.
    """
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    a_home = F.col("home_team") == F.col("team_a")
    a_pts = F.when(a_home, F.col("home_pts")).otherwise(F.col("away_pts"))
    b_pts = F.when(a_home, F.col("away_pts")).otherwise(F.col("home_pts"))
    paired = results.select(
        "league_id", "season", a.alias("team_a"), b.alias("team_b"), "home_team", "winner", "home_pts", "away_pts",
    ).select("league_id", "season", "team_a", "team_b", a_home.alias("a_home"), "winner",
             a_pts.alias("a_pts"), b_pts.alias("b_pts"))
    return (
        paired.groupBy("league_id", "season", "team_a", "team_b").agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("a_home")).alias("a_home_games"),
            F.count_if(F.col("winner") == F.col("team_a")).alias("a_wins"),
            F.count_if(F.col("winner") == F.col("team_b")).alias("b_wins"),
            F.count_if(F.col("winner").isNull()).alias("draws"),
            F.sum("a_pts").cast("long").alias("a_points"),
            F.sum("b_pts").cast("long").alias("b_points"),
        )
        .withColumn("a_margin", F.col("a_points") - F.col("b_points"))
    )


def period_states(periods: DataFrame, games: DataFrame) -> DataFrame:
    """Per side of a game with periods 1-4 on both sides: cumulative state after periods 1-3 and result."""
    one = latest_delivery(periods.repartition("game_id"), ["game_id", "team", "period"])
    side = one.groupBy("game_id", "team").agg(
        *[F.sum(F.when(F.col("period") <= p, F.col("pts"))).alias(f"c{p}") for p in (1, 2, 3)],
        F.sum("pts").alias("final"),
        F.count_distinct(F.when(F.col("period").between(1, 4), F.col("period"))).alias("_regular"),
    )
    w = Window.partitionBy("game_id")
    paired = (
        side.withColumn("_sides", F.count(F.lit(1)).over(w))
        .withColumn("_complete", F.min("_regular").over(w))
        .where((F.col("_sides") == 2) & (F.col("_complete") == 4))
    )
    for c in ("c1", "c2", "c3", "final"):
        paired = paired.withColumn(f"opp_{c}", F.sum(c).over(w) - F.col(c))
    season = current_games(games).select("game_id", "season")
    return paired.join(season, "game_id", "left")


def standings_ahead_behind(periods: DataFrame, games: DataFrame) -> DataFrame:
    """Final record of each team-season by state (ahead, level, behind) after periods 1-3."""
    st = period_states(periods, games)

    def state(p):
        d = F.col(f"c{p}") - F.col(f"opp_c{p}")
        return F.struct(F.lit(p).cast("long").alias("after_period"),
                        F.when(d > 0, "ahead").when(d < 0, "behind").otherwise("level").alias("state"))

    long = st.select("season", "team", "final", "opp_final",
                     F.explode(F.array(state(1), state(2), state(3))).alias("s"))
    return long.groupBy("season", "team", F.col("s.after_period").alias("after_period"),
                        F.col("s.state").alias("state")).agg(
        F.count_if(F.col("final") > F.col("opp_final")).alias("won"),
        F.count_if(F.col("final") < F.col("opp_final")).alias("lost"),
    )


def reconcile_feeds(games: DataFrame, clean: DataFrame, periods: DataFrame) -> DataFrame:
    """Whether schedule, box score and period scores agree on each club of each game.

    Each feed is first reduced to one row per (game_id, team); the three are then stacked and
    aggregated, so a club missing from any of them still has its row. A sum is null
    where a part of it is missing.
    """
    side = ["game_id", "team"]
    current = current_games(games)
    listed = current.select("game_id", F.explode(F.array("home_team", "away_team")).alias("team"), "status")
    box = clean.groupBy(*side).agg(
        F.when(F.count("pts") == F.count(F.lit(1)), F.sum("pts")).cast("long").alias("box_pts"))
    latest = latest_delivery(periods.repartition("game_id"), [*side, "period"])
    scored = latest.groupBy(*side).agg(
        F.when(F.count_if(F.col("period").between(1, 4)) == 4, F.sum("pts")).cast("long").alias("period_pts"))
    stacked = (listed.withColumn("_seen", F.lit(False))
               .unionByName(box.withColumn("_seen", F.lit(True)), allowMissingColumns=True)
               .unionByName(scored.withColumn("_seen", F.lit(True)), allowMissingColumns=True))
    both = stacked.groupBy(*side).agg(
        F.max("status").alias("status"), F.max("box_pts").alias("box_pts"), F.max("period_pts").alias("period_pts"),
        F.max("_seen").alias("_seen"))
    final = F.col("status") == "final"
    verdict = (F.when(F.col("status").isNull(), "unlisted").when(~final & ~F.col("_seen"), "unplayed")
               .when(~final, "unexpected").when(F.col("box_pts").isNull() | F.col("period_pts").isNull(), "incomplete")
               .when(F.col("box_pts") != F.col("period_pts"), "differs").otherwise("ok"))
    return both.select(*side, "status", "box_pts", "period_pts", verdict.alias("verdict"))


def next_games(games: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each club's first scheduled game of a season that has no box score yet, seen from its side."""
    waiting = current_games(games).where(F.col("status") == "scheduled").join(
        boxes.select("game_id"), "game_id", "left_anti")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.lit(True).alias("is_home")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), F.lit(False).alias("is_home")))
    first = F.min_by(F.struct("game_id", "opponent", "is_home"), F.struct("round_no", "game_id"))
    return waiting.select("season", "round_no", "game_id", F.inline(sides)).groupBy("season", "team").agg(
        first.alias("_next")).select("season", "team", "_next.*")


def team_overview(team_stats: DataFrame, standings: DataFrame) -> DataFrame:
    """Team season statistics beside the standing record; a full outer match on (season, team)."""
    left = team_stats.select("season", "team", "ppg", "rpg", "apg", "fg2_pct", "fg3_pct", "ft_pct", "pir_pg")
    right = standings.select("season", "team", "position", "won", "lost", "win_pct", "point_diff")
    return left.join(right, ["season", "team"], "full_outer").select(
        "season", "team", "ppg", "rpg", "apg", "fg2_pct", "fg3_pct", "ft_pct", "pir_pg",
        "position", "won", "lost",
        F.when(F.col("won").isNotNull(), F.concat_ws("-", F.col("won"), F.col("lost"))).alias("record"),
        "win_pct", "point_diff",
    )


def club_labels(teams: DataFrame, clubs: DataFrame) -> DataFrame:
    """Display name of every club code that plays, falling back to the code itself."""
    codes = teams.select("team").distinct()
    return codes.join(clubs.select("team", "club_name"), "team", "left").select(
        "team", "club_name", F.coalesce(F.col("club_name"), F.col("team")).alias("display_name"))


def report_labels(standings: DataFrame, labels: DataFrame) -> DataFrame:
    """Record, team label, season label and win-percentage text of each standing row."""
    return standings.join(labels, "team", "left").select(
        "league_id", "season", "team",
        F.concat_ws("-", F.col("won"), F.col("lost")).alias("record"),
        F.concat(F.col("team"), F.lit(" - "), F.coalesce(F.col("display_name"), F.col("team"))).alias("team_label"),
        F.concat(F.col("season").cast("string"), F.lit("-"), (F.col("season") + 1).cast("string")).alias("season_label"),
        F.concat(F.format_number(F.round(F.col("win_pct") * 100, 1), 1), F.lit("%")).alias("win_pct_text"),
    )
