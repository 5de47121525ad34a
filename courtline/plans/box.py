"""Box-score jobs: cleaning, per-game metrics, series features and season tables.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
Parquet tables, and returns a DataFrame. Jobs that must persist a table write
it under the session's shared work folder and return the table read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import metrics as m
from courtline.models.similar import nearest_profiles, standard_scores
from courtline.operators import aggregates as agg
from courtline.operators import lookup
from courtline.operators import series as s
from courtline.operators.league import club_labels as _club_labels
from courtline.plans import loading as ld
from courtline.sources import boxscores as bx
from courtline.sources.tables import output_path, read_table, shared_dir

SERIES_COLS = ["season", "player_id", "game_id"]
GAME_KEY = ["game_id", "team", "player_id"]


def clean_boxscores(spark: SparkSession, data_dir: str, out: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Validate, de-duplicate and correct the raw feed; write it partitioned by season.

    Invalid latest deliveries are written to the quarantine table with a reason.
    The seasons present in the input are replaced in both tables, and only those. Both writes
    read the de-duplicated rows, kept in memory and on local disk for this job,
    so the feed is read and shuffled once; lost blocks recompute from lineage.
    """
    out = out or output_path(spark, "clean_boxscores")
    quarantine = quarantine or output_path(spark, "boxscore_quarantine")
    latest = bx.with_reason(ld.raw_boxscores(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = bx.split_valid(latest)
        seasons = [r["season"] for r in latest.select("season").distinct().collect()]
        bx.write_by_season(good, out, seasons)
        bx.write_by_season(bad, quarantine, seasons)
    finally:
        latest.unpersist()
    return spark.read.schema(good.schema).parquet(out).select(*bx.CLEAN_COLUMNS)


def played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.played_box(spark, data_dir).select(*GAME_KEY, "season", "round_no", "minutes")


def shooting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = s.with_game_metrics(ld.player_box(spark, data_dir))
    return rows.select(*GAME_KEY, "minutes_dec", "fg_pct", "efg_pct", "ts_pct", "pts_per_min", "ast_per_min")


def game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = s.with_game_metrics(ld.player_box(spark, data_dir))
    return rows.select(*GAME_KEY, "game_score", "game_score_simple")


def impact_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = s.with_game_metrics(ld.player_box(spark, data_dir))
    return rows.select(
        *GAME_KEY,
        (F.col("fg_pct") * m.zero("pts")).alias("fg_x_pts"),
        (F.col("fg_pct") * m.zero("ast")).alias("fg_x_ast"),
        (F.col("fg_pct") * F.col("minutes_dec")).alias("fg_x_min"),
        m.impact_score().alias("impact_score"),
    )


def game_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.series(spark, data_dir).select(*SERIES_COLS, "game_num", "season_progress")


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS,
                    *[s.rolling_mean("game_score", n).alias(f"gs_mean{n}") for n in (3, 5, 7)],
                    *[s.rolling_mean("pts", n).alias(f"pts_mean{n}") for n in (3, 5, 7)])


def rolling_stds(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS,
                    *[s.rolling_std("game_score", n).alias(f"gs_std{n}") for n in (3, 5, 7)],
                    *[s.rolling_std("pts", n).alias(f"pts_std{n}") for n in (3, 5, 7)])


def ewma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS,
                    s.ewma("game_score", 3).alias("gs_ewm3"), s.ewma("game_score", 5).alias("gs_ewm5"),
                    s.ewma("pts", 3).alias("pts_ewm3"), s.ewma("pts", 5).alias("pts_ewm5"))


def lagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS,
                    *[s.lag("pts", k).alias(f"pts_lag{k}") for k in (1, 2, 3)],
                    *[s.lag("game_score", k).alias(f"gs_lag{k}") for k in (1, 2, 3)])


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS, s.momentum("game_score").alias("gs_momentum"),
                    s.momentum("pts").alias("pts_momentum"))


def expanding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS, s.expanding_mean("pts").alias("pts_expanding"),
                    s.expanding_mean("fg_pct").alias("fg_expanding"))


def rolling_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    cols = []
    for n in (3, 5, 7):
        cols += [s.rolling_min("pts", n).alias(f"pts_min{n}"), s.rolling_max("pts", n).alias(f"pts_max{n}")]
    return x.select(*SERIES_COLS, *cols)


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS, s.trend_slope("pts", 5).alias("pts_slope5"))


def season_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    return x.select(*SERIES_COLS, s.zscore("pts").alias("pts_z"), s.zscore("game_score").alias("gs_z"))


def performance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ld.series(spark, data_dir)
    high = F.col("pts") > s.series_mean("pts")
    return x.select(
        *SERIES_COLS,
        (F.col("fg_pct") >= s.series_mean("fg_pct")).alias("good_shooting"),
        high.alias("high_scoring"),
        F.when(high.isNotNull(), high & (F.col("fg_pct") > 0.5)).alias("efficient_game"),
    )


def feature_columns(x: DataFrame, extended: bool = False) -> DataFrame:
    """The flagship per-player-game feature table over a numbered series.

    Thirty-one derived columns: decimal minutes, four shooting rates, two
    per-minute rates and Game Score; game number and season progress; trailing
    means, standard deviations and EWMAs; lags; momentum; season-to-date means.
    ``extended`` adds trailing extrema, trend slope, z-scores, flags and
    interaction terms. All windows share one partitioning and ordering, so the
    table costs one exchange and one sort.
    """
    base = [
        "minutes_dec", "fg_pct", "ts_pct", "efg_pct", "pts_per_min", "ast_per_min", "game_score",
        "game_num", "season_progress",
    ]
    cols = [F.col(c) for c in base]
    cols += [s.rolling_mean("game_score", n).alias(f"gs_mean{n}") for n in (3, 5, 7)]
    cols += [s.rolling_mean("pts", n).alias(f"pts_mean{n}") for n in (3, 5)]
    cols += [s.rolling_std("game_score", n).alias(f"gs_std{n}") for n in (3, 5, 7)]
    cols += [s.ewma("game_score", 3).alias("gs_ewm3"), s.ewma("game_score", 5).alias("gs_ewm5"),
             s.ewma("pts", 3).alias("pts_ewm3"), s.ewma("pts", 5).alias("pts_ewm5")]
    cols += [s.lag("pts", k).alias(f"pts_lag{k}") for k in (1, 2, 3)]
    cols += [s.lag("game_score", k).alias(f"gs_lag{k}") for k in (1, 2, 3)]
    cols += [s.momentum("game_score").alias("gs_momentum"), s.momentum("pts").alias("pts_momentum")]
    cols += [s.expanding_mean("pts").alias("pts_expanding"), s.expanding_mean("fg_pct").alias("fg_expanding")]
    if extended:
        cols += [s.rolling_mean("pts", 7).alias("pts_mean7")]
        for n in (3, 5, 7):
            cols += [s.rolling_min("pts", n).alias(f"pts_min{n}"), s.rolling_max("pts", n).alias(f"pts_max{n}")]
        cols += [s.trend_slope("pts", 5).alias("pts_slope5"), s.zscore("pts").alias("pts_z"),
                 s.zscore("game_score").alias("gs_z"),
                 (F.col("fg_pct") * m.zero("pts")).alias("fg_x_pts"),
                 (F.col("fg_pct") * m.zero("ast")).alias("fg_x_ast"),
                 (F.col("fg_pct") * F.col("minutes_dec")).alias("fg_x_min"),
                 m.impact_score().alias("impact_score")]
    ident = ["season", "player_id", "game_id", "team", "round_no", "is_home", "is_starter", "minutes",
             *m.COUNT_COLUMNS, "plus_minus"]
    return x.select(*ident, *cols)


def player_feature_table(spark: SparkSession, data_dir: str, extended: bool = False) -> DataFrame:
    """Feature table over played games of every player-season."""
    return feature_columns(ld.series(spark, data_dir, played_only=True), extended)


def roster_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.roster_averages(ld.played_box(spark, data_dir))


def team_round_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.team_round_points(ld.played_box(spark, data_dir))


def player_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.player_kpis(s.with_game_metrics(ld.played_box(spark, data_dir)))


PROFILE = ["pts", "reb", "ast", "pir", "game_score", "fg_pct", "ts_pct"]


def similar_players(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` player-seasons of other players that are most like each player-season."""
    shared_dir(spark)
    profiles = player_kpis(spark, data_dir).dropna().select("season", "player_id", *PROFILE).checkpoint()
    return nearest_profiles(standard_scores(profiles, PROFILE), PROFILE, k=k)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    played = s.with_game_metrics(ld.played_box(spark, data_dir))
    return agg.player_careers(played, read_table(spark, data_dir, "players"))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.recent_form(s.with_game_metrics(ld.played_box(spark, data_dir)))


def player_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.player_report(s.with_game_metrics(ld.player_box(spark, data_dir)))


def export_player_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the player-season report as a headed CSV folder and return it read back.

    Doubles are written with their full round-trip precision; an earlier
    export at the same path is replaced.
    """
    out = out or output_path(spark, "player_reports_csv")
    cols = ["season", "player_id", "games", "gs_mean", "gs_median", "gs_std"]
    report = player_report(spark, data_dir).select(*cols)
    as_text = report.select(*[F.col(c).cast("string").alias(c) for c in cols])
    as_text.write.mode("overwrite").option("header", True).csv(out)
    back = spark.read.option("header", True).schema(
        "season string, player_id string, games string, gs_mean string, gs_median string, gs_std string").csv(out)
    return back.select(
        F.col("season").cast("bigint").alias("season"), "player_id",
        F.col("games").cast("bigint").alias("games"),
        *[F.col(c).cast("double").alias(c) for c in ("gs_mean", "gs_median", "gs_std")],
    )


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.player_season_stats(ld.clean_box(spark, data_dir))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.team_season_stats(ld.clean_box(spark, data_dir))


def four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.four_factors(ld.clean_box(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return agg.top_scorers(roster_averages(spark, data_dir), k)


def stat_leaders(spark: SparkSession, data_dir: str, stat: str = "pts", top_n: int = 20) -> DataFrame:
    return agg.stat_leaders(ld.player_box(spark, data_dir), stat, top_n)


def rank_teams(spark: SparkSession, data_dir: str, stat: str = "ppg", k: int | None = 18) -> DataFrame:
    return agg.rank_teams(team_season_stats(spark, data_dir), stat, k)


def game_log_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    x = agg.first_rows(ld.series(spark, data_dir), n)
    return x.select("season", "player_id", "game_num", "game_id", "round_no", "team", "minutes",
                    "pts", "reb", "ast", "game_score")


def informative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.informative_columns(ld.played_box(spark, data_dir))


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.active_players(ld.player_box(spark, data_dir))


def entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.entity_directory(ld.player_box(spark, data_dir))


def union_seasons(spark: SparkSession, data_dir: str, start: int | None = None,
                  end: int | None = None) -> DataFrame:
    """Clean rows of a season range; the range filter runs before de-duplication."""
    raw = ld.raw_boxscores(spark, data_dir)
    if start is not None:
        raw = raw.where(F.col("season") >= start)
    if end is not None:
        raw = raw.where(F.col("season") <= end)
    return lookup.union_seasons(bx.clean_rows(raw))


DEFAULT_SEARCH = "an"


def search_players(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    return lookup.search_players(ld.player_box(spark, data_dir), text)


def games_of_player(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    return lookup.games_of_player(ld.player_box(spark, data_dir), text)


def club_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _club_labels(ld.raw_boxscores(spark, data_dir), read_table(spark, data_dir, "clubs"))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away games, scoring, Game Score and true shooting of every player-season."""
    return agg.home_away_splits(s.with_game_metrics(ld.played_box(spark, data_dir)))


def player_usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the side's plays (FGA + 0.44 FTA + TOV) each player-season uses, and its usage rate."""
    return agg.player_usage_rates(ld.clean_box(spark, data_dir))


def lineup_minutes_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the side's counted minutes of every played player-game, with its five-game trailing mean."""
    return agg.lineup_minutes_share(ld.clean_box(spark, data_dir))
