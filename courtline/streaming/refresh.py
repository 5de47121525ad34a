"""Keep the clean box score and per-game form current as feed files arrive.

Box-score files landing in a folder are read with Structured Streaming. Each
micro-batch, in ``foreachBatch``:

1. appends its raw deliveries to a delivery log, in a folder named by the
   batch id (a replayed batch overwrites its own folder, so a restart after a
   failure neither loses nor double counts rows);
2. finds the player-seasons the batch touches and recomputes only those from
   the log: latest delivery per (game_id, team, player_id), game numbers, Game
   Score and its trailing five-game mean. A late game renumbers the later games
   of its player-season because the whole player-season is recomputed;
3. writes the recomputed player-seasons as a new version, again in a folder
   named by the batch id.

The current form table is, per player-season, the rows of the newest version
that touched it (``current_form``): an upsert by player-season. No watermark is
used, since a watermark would drop late corrections; the state that grows is
the delivery log itself, which is ordinary Parquet partitioned by season and a hash
of the player, and can be compacted offline.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtline.operators import series as s
from courtline.sources.boxscores import TEAM_ROW_ID, latest_delivery

SERIES = ["season", "player_id"]
#: Parts of a season in the delivery log, by a hash of the player.
BUCKETS = 16
FORM_SCHEMA = ("season long, player_id string, game_id long, team string, round_no long, game_num long, "
               "game_score double, gs_mean5 double, version long")
FORM_COLUMNS = ["season", "player_id", "game_id", "team", "round_no", "game_num", "game_score", "gs_mean5"]


def form_of(deliveries: DataFrame) -> DataFrame:
    """Per-game form of player rows: latest delivery per key, numbered, scored, 5-game mean."""
    players = deliveries.where(F.col("player_id") != F.lit(TEAM_ROW_ID)).repartition(*SERIES)
    clean = latest_delivery(players, ["season", "player_id", "game_id", "team"])
    x = s.game_number(s.with_game_metrics(clean))
    return x.select(F.col("season").cast("long").alias("season"), "player_id", "game_id", "team", "round_no",
                    "game_num", "game_score",
                    s.rolling_mean("game_score", 5).alias("gs_mean5"))


class FormRefresher:
    """The ``foreachBatch`` function: log the batch, recompute touched player-seasons."""

    def __init__(self, log_path: str, form_path: str):
        self.log_path = log_path
        self.form_path = form_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("player_id"), F.lit(BUCKETS)).cast("int")
        rows = batch.withColumn("bucket", bucket)
        log_dir = os.path.join(self.log_path, f"batch={batch_id}")
        seen = Observation()
        observed = rows.observe(seen, F.collect_set(F.struct("season", "bucket")).alias("parts"))
        observed.write.mode("overwrite").partitionBy("season", "bucket").parquet(log_dir)
        parts = seen.get["parts"]
        if not parts:  # a batch without rows changes nothing
            return
        logged = StructType([*rows.schema.fields, StructField("batch", LongType())])
        log = spark.read.schema(logged).parquet(self.log_path)
        # Told apart by bucket too, they are gathered in tasks of their own and take no memory from the join's.
        touched = log.where(F.col("batch") == batch_id).select(*SERIES, "bucket").distinct()
        buckets: dict = {}
        for r in parts:
            buckets.setdefault(r["season"], []).append(r["bucket"])
        # Whole folders are pruned: only the touched buckets of the touched seasons are read.
        wanted = reduce(or_, [F.col("season").eqNullSafe(F.lit(s)) & F.col("bucket").isin(b) for s, b in buckets.items()])
        affected = log.where(wanted).join(touched.select(*SERIES), SERIES, "left_semi").drop("batch", "bucket")
        form_of(affected).write.mode("overwrite").parquet(os.path.join(self.form_path, f"version={batch_id}"))


def refresh_form(spark: SparkSession, landing: str, schema: StructType, log_path: str, form_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``landing`` (restartable from ``checkpoint``) and stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(FormRefresher(log_path, form_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_form(spark: SparkSession, form_path: str) -> DataFrame:
    """The newest version of every player-season's form rows."""
    versions = spark.read.schema(FORM_SCHEMA).parquet(form_path).dropna(subset=SERIES)
    newest_first = Window.partitionBy(*SERIES).orderBy(F.desc("version"))
    ranked = versions.repartition(*SERIES).withColumn("_age", F.rank().over(newest_first))
    return ranked.where("_age = 1").select(*FORM_COLUMNS)

