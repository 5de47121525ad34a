"""Reruns of the season tables and of the stream on small made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.plans import box
from courtline.streaming.refresh import FORM_SCHEMA, FormRefresher, current_form, form_of, refresh_form

T0 = dt.datetime(2024, 10, 1)


def deliveries(spark, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.001" / "boxscores.parquet"))
    return raw.where("season = 2024 or season = 2025")


def test_corrected_rows_leave_the_quarantine(spark, data_root, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    rows = deliveries(spark, data_root).where("fgm3 <= fga3 and fgm2 <= fga2 and ftm <= fta")
    broken = rows.withColumn("fgm3", F.when(F.col("player_id") != "TEAM", F.col("fga3") + 1).otherwise(F.col("fgm3")))
    key = ["season", "game_id", "team", "player_id"]
    for name, table in (("broken", broken), ("mended", rows)):
        folder = tmp_path / name
        table.write.parquet(str(folder / "boxscores.parquet"))
        box.clean_boxscores(spark, str(folder), clean, bad)
        kept, held = spark.read.parquet(clean).select(*key), spark.read.parquet(bad).select(*key)
        assert kept.join(held, key).count() == 0
        assert kept.count() + held.count() == rows.select(*key).distinct().count()
        assert (held.count() > 0) == (name == "broken")


def test_stream_passes_a_file_without_rows_and_restarts(spark, data_root, tmp_path):
    raw = deliveries(spark, data_root).where("game_id % 4 = 0")
    landing, log, form, checkpoint = (str(tmp_path / d) for d in ("landing", "log", "form", "checkpoint"))
    for part in (raw.where("game_id % 8 = 0"), raw.limit(0), raw.where("game_id % 8 = 4")):
        part.coalesce(1).write.mode("append").parquet(landing)
        refresh_form(spark, landing, raw.schema, log, form, checkpoint, max_files_per_trigger=1)
    got, want = current_form(spark, form), form_of(raw)
    assert got.count() == want.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_the_newest_form_comes_from_one_reading(spark, tmp_path):
    """Every row of a series' newest version stays, equal ones too; rows without a series don't count."""
    rows = [(2024, "P1", 1, 0), (2024, "P1", 1, 2), (2024, "P1", 1, 2), (2024, "P1", 3, 2), (2024, "P2", 1, 1), (None, "P1", 1, 3), (2024, None, 1, 3)]
    versions = spark.createDataFrame([(s, p, g, "AAA", 1, 1, 1.0, 1.0, v) for s, p, g, v in rows], FORM_SCHEMA)
    versions.write.partitionBy("version").parquet(str(tmp_path / "form"))
    form = current_form(spark, str(tmp_path / "form"))
    assert form._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted((r.season, r.player_id, r.game_id) for r in form.collect()) == [(2024, "P1", 1), (2024, "P1", 1), (2024, "P1", 3), (2024, "P2", 1)]


def test_batches_with_repeated_rows_and_rows_without_a_season(spark, data_root, tmp_path):
    raw = deliveries(spark, data_root).where("game_id % 4 = 0")
    odd = raw.union(raw.where("game_id % 8 = 0")).withColumn("season", F.when(F.col("round_no") != 3, F.col("season")))
    refresher = FormRefresher(str(tmp_path / "log"), str(tmp_path / "form"))
    for i in range(2):
        refresher(odd.where(F.pmod(F.xxhash64("game_id", "player_id"), F.lit(2)) == i), i)
    got, want = current_form(spark, refresher.form_path), form_of(odd.where("season is not null"))
    assert odd.where("season is null").count() > 0 and got.count() == want.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
