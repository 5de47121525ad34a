"""The box-score store under late, repeated and interrupted deliveries, made up from landed rows."""

import pytest
from pyspark.sql import functions as F

from courtline.sources.boxscores import KEY, latest_delivery
from courtline.streaming.store import BoxscoreStore, fill_store, season_totals


@pytest.fixture(scope="module")
def raw(spark, data_root):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "boxscores.parquet")).where("season >= 2024 and game_id % 4 = 0")
    later = rows.where("game_id % 8 = 0").withColumn("pts", F.col("pts") + 1).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("interval 400 days"))
    return rows.union(later).cache()


def same(store, rows):
    got, want = store.latest(), latest_delivery(rows)
    assert got.count() == want.count() == got.select(*KEY).distinct().count()
    facts = [*KEY, "season", "pts", "ingested_at"]
    assert got.select(*facts).exceptAll(want.select(*facts)).count() == 0


def test_late_and_repeated_deliveries_around_compactions(spark, raw, tmp_path):
    store = BoxscoreStore(spark, str(tmp_path / "store"), raw.schema)
    assert store.latest().count() == 0
    store.compact()
    newest, oldest = raw.where("ingested_at >= '2025-12-01'"), raw.where("ingested_at < '2025-12-01'")
    assert newest.count() > 0 and oldest.count() > 0
    store.append(newest)
    store.compact()
    same(store, newest)
    reader = store.latest()
    store.append(oldest)
    same(store, raw)
    store.append(newest)
    store.append(oldest.limit(0))
    same(store, raw)
    store.compact()
    assert reader.count() == latest_delivery(newest).count()
    same(store, raw)
    assert store.remove(store.superseded()) == []
    same(store, raw)
    kept = spark.read.parquet(store.path)
    assert kept.count() == latest_delivery(raw).count()


def test_a_compaction_reads_its_rows_once(spark, raw, tmp_path, monkeypatch):
    """Rows without a player, a club or a time stay too, one for each key."""
    odd = raw.limit(50).withColumn("player_id", F.lit(None).cast("string"))
    odd = odd.union(odd.withColumn("team", F.lit(None).cast("string"))).union(odd.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")))
    store = BoxscoreStore(spark, str(tmp_path / "store"), raw.schema)
    for rows in (raw, odd, odd):
        store.append(rows)
    plans, write = [], store._write
    monkeypatch.setattr(store, "_write", lambda rows, *a: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *a)))
    store.compact()
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1 and "rangepartitioning" not in plans[0]
    facts = [*KEY, "season", "ingested_at"]
    got, want = store.latest().select(*facts), latest_delivery(raw.union(odd)).select(*facts)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_half_written_parts_are_not_read(spark, raw, tmp_path):
    store = BoxscoreStore(spark, str(tmp_path / "store"), raw.schema)
    store.append(raw)
    stopped = store.path + "/part=000000001.merged.0"
    raw.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("season").parquet(stopped)
    same(store, raw)
    again = BoxscoreStore(spark, store.path, raw.schema)
    again.compact()
    same(again, raw)
    left = again.superseded()
    assert left and again.remove(left) == left
    same(store, raw)


def test_stream_restarts_and_files_stay_few(spark, raw, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = BoxscoreStore(spark, str(tmp_path / "store"), raw.schema)
    for wave in range(2):
        for i in range(4):
            raw.where(F.pmod(F.xxhash64("player_id", "ingested_at"), F.lit(8)) == wave * 4 + i).coalesce(1).write.mode("append").parquet(landing)
        fill_store(store, landing, checkpoint, compact_every=2, max_files_per_trigger=1)
    same(store, raw)
    store.compact()
    store.remove(store.superseded())
    seasons = raw.select("season").distinct().count()
    assert len(list((tmp_path / "store").rglob("*.parquet"))) <= 2 * seasons
    totals = season_totals(store.latest()).agg(F.sum("row_count"), F.sum("pts")).first()
    assert tuple(totals) == tuple(latest_delivery(raw).agg(F.count("*"), F.sum("pts")).first())
