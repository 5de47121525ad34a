"""Feed cleaning, per-row metrics and the duplicate profile on small built rows."""

import datetime as dt
import unicodedata

import pytest

from courtline.functions import metrics as m
from courtline.sources.boxscores import invalid_reason, latest_delivery

T0 = dt.datetime(2024, 10, 1, 12, 0, 0)
SCHEMA = "game_id long, team string, player_id string, ast long, ingested_at timestamp"


def test_latest_delivery_keeps_the_newest_row_per_key(spark):
    rows = [
        (1, "AAA", "p1", 3, T0),
        (1, "AAA", "p1", 5, T0 + dt.timedelta(days=3)),   # correction delivered later
        (1, "AAA", "p1", 3, T0),                          # exact repeat of the first delivery
        (1, "BBB", "p1", 1, T0),                          # same player id on the other side
        (2, "AAA", "p1", 7, T0 + dt.timedelta(hours=1)),
        (2, "AAA", "TEAM", 0, T0),
        (2, "AAA", "TEAM", 0, T0),
    ]
    got = sorted(tuple(r) for r in latest_delivery(spark.createDataFrame(rows, SCHEMA).repartition(4))
                 .select("game_id", "team", "player_id", "ast").collect())
    assert got == [(1, "AAA", "p1", 5), (1, "BBB", "p1", 1), (2, "AAA", "TEAM", 0), (2, "AAA", "p1", 7)]


@pytest.mark.parametrize("text, want", [
    ("25:30", 25.5), ("0:00", 0.0), (" 07:15 ", 7.25), ("25:30:12", 25.5), ("40:00", 40.0),
    ("25", None), ("", None), ("DNP", None), (None, None), ("a:bc", None),
])
def test_minutes_decimal(spark, text, want):
    got = spark.createDataFrame([(text,)], "minutes string").select(m.minutes_decimal("minutes").alias("v")).first()["v"]
    assert got == want


def test_shooting_and_game_score_formulas(spark):
    row = dict(pts=21, fgm2=6, fga2=10, fgm3=2, fga3=7, ftm=3, fta=4, reb=8, ast=5, stl=2, blk=1, tov=3, pf=2)
    cols = ", ".join(f"{k} long" for k in row)
    df = spark.createDataFrame([tuple(row.values())], cols)
    r = df.select(m.fg_pct().alias("fg"), m.efg_pct().alias("efg"), m.ts_pct().alias("ts"),
                  m.game_score().alias("gs"), m.game_score_simple().alias("gss")).first()
    fgm, fga = 8, 17
    assert r["fg"] == pytest.approx(fgm / fga)
    assert r["efg"] == pytest.approx((fgm + 0.5 * 2) / fga)
    assert r["ts"] == pytest.approx(21 / (2 * (17 + 0.44 * 4)))
    assert r["gs"] == pytest.approx(21 + 0.4 * fgm - 0.7 * fga - 0.4 * (4 - 3) + 0.7 * 8 + 0.7 * 5 + 2 + 0.7 * 1 - 3)
    assert r["gss"] == pytest.approx(21 + 0.7 * 8 + 0.7 * 5 + 2 + 0.7 * 1 - 0.4 * 2 - 3)


def test_ratios_with_no_attempts_and_null_counts(spark):
    df = spark.createDataFrame([(0, 0, 0, 0, None, None)], "fgm2 long, fga2 long, fgm3 long, fga3 long, pts long, fta long")
    r = df.select(m.fg_pct().alias("fg"), m.ts_pct().alias("ts")).first()
    assert (r["fg"], r["ts"]) == (0.0, 0.0)


def test_invalid_reason_flags_only_impossible_lines(spark):
    counts = [c for c in m.COUNT_COLUMNS]
    base = {c: 1 for c in counts}
    base.update(fgm2=2, fga2=3, fgm3=1, fga3=2, ftm=1, fta=2, pir=-4)
    cases = [
        dict(base),                                   # valid, negative rating allowed
        {**base, "fgm3": 3},                          # more threes made than tried
        {**base, "stl": -1},                          # negative count
        {**base, "fga3": None},                       # null count is not a reason
    ]
    schema = ", ".join(f"{c} long" for c in counts)
    df = spark.createDataFrame([tuple(c[k] for k in counts) for c in cases], schema)
    got = [r["reason"] for r in df.select(invalid_reason().alias("reason")).collect()]
    assert got == [None, "fgm3 > fga3", "negative count", None]


def test_clean_job_splits_every_latest_row_once(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from courtline.plans import box

    data_dir = str(data_root / "odd")
    raw = spark.read.parquet(f"{data_dir}/boxscores.parquet")
    keys = raw.select("game_id", "team", "player_id").distinct().count()
    clean = box.clean_boxscores(spark, data_dir, out=str(tmp_path / "clean"), quarantine=str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert clean.count() + bad.count() == keys
    assert clean.select("game_id", "team", "player_id").distinct().count() == clean.count()
    assert clean.where(invalid_reason().isNotNull()).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0
