"""League jobs: current games, results, standings and their report views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import league as lg
from courtline.operators.aggregates import team_season_stats
from courtline.operators import previews
from courtline.operators.factors import winning_factors as _winning_factors
from courtline.operators.log_features import log_features
from courtline.operators.ratings import team_ratings as _team_ratings
from courtline.plans import loading as ld
from courtline.sources.boxscores import write_by_season
from courtline.sources.game_logs import ingest_game_logs as _ingest_game_logs
from courtline.sources.game_logs import played_lines
from courtline.sources.tables import output_path, read_table, shared_dir

GAME_COLUMNS = ["game_id", "league_id", "season", "round_no", "game_ts", "home_team", "away_team",
                "venue", "attendance", "status", "updated_at"]


def clean_games(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current version of every game, written partitioned by season and read back."""
    out = out or output_path(spark, "current_games")
    write_by_season(ld.games_current(spark, data_dir), out)
    back = spark.read.parquet(out).withColumn("season", F.col("season").cast("long"))
    return back.select(*GAME_COLUMNS)


def ingest_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_game_logs(read_table(spark, data_dir, "game_logs"))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.results(spark, data_dir)


def league_standings(spark: SparkSession, data_dir: str, round_no: int = 34) -> DataFrame:
    return lg.league_standings(ld.results(spark, data_dir), round_no)


def standings_snapshot_as_of(spark: SparkSession, data_dir: str, round_no: int = 34) -> DataFrame:
    return lg.standings_snapshot_as_of(ld.results(spark, data_dir), round_no)


def standings_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.standings_streaks(ld.results(spark, data_dir))


def standings_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.standings_margins(ld.results(spark, data_dir))


def standings_ahead_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.standings_ahead_behind(read_table(spark, data_dir, "period_scores"),
                                     read_table(spark, data_dir, "games"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of clubs' season series from the game results."""
    return lg.head_to_head(ld.results(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-adjusted strength of every club of each league-season."""
    return _team_ratings(ld.results(spark, data_dir))


def match_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clubs' standing, record, form and rest before every game on the schedule."""
    return previews.match_previews(ld.results(spark, data_dir), ld.games_current(spark, data_dir))


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected wins and title chances in every unfinished league-season."""
    results = ld.results(spark, data_dir)
    return previews.season_outlook(results, ld.games_current(spark, data_dir), _team_ratings(results))


def winning_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the Four Factors tells about winning in each league."""
    return _winning_factors(ld.clean_box(spark, data_dir), ld.results(spark, data_dir))


def reconcile_game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check of the schedule, box-score and period-score feeds for every club of every game."""
    return lg.reconcile_feeds(read_table(spark, data_dir, "games"), ld.clean_box(spark, data_dir),
                              read_table(spark, data_dir, "period_scores"))


def game_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended feature table from exported game logs, for when the live feed is unavailable."""
    return log_features(played_lines(read_table(spark, data_dir, "game_logs")))


def team_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    clean = ld.clean_box(spark, data_dir).checkpoint()
    standings = lg.league_standings(lg.game_results(clean, read_table(spark, data_dir, "games")), round_no=None)
    return lg.team_overview(team_season_stats(clean), standings)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    standings = lg.league_standings(ld.results(spark, data_dir), round_no=None)
    labels = lg.club_labels(ld.raw_boxscores(spark, data_dir), read_table(spark, data_dir, "clubs"))
    return lg.report_labels(standings, labels)
