"""Nested feeds and bulk log exports on small made-up records."""

import json

import pytest
from pyspark.sql import functions as F
from courtline.sources import log_export, nested

LINE = {"season": 2024, "player_id": "P1", "player": " ÑÚÑEZ,  J ", "pts": 7, "ingested_at": "2024-10-01T10:00:00.123456"}
GAME = {"game_id": 1, "versions": [{"season": 2024, "status": "final"}], "sides": [{"club": {"code": "AAA"}, "players": [LINE, LINE | {"pts": None}]}]}


def test_broken_records_are_kept_apart(spark, tmp_path):
    """Each made-up fault spoils its own record only."""
    whole = json.dumps(GAME, ensure_ascii=False)
    second = json.dumps({"sides": GAME["sides"], "game_id": 2})
    broken = [whole[: len(whole) // 2], json.dumps(GAME | {"sides": "n/a"}), json.dumps([GAME]), "", None, "{}", whole[:-1],
              json.dumps(GAME | {"versions": [{"season": "last"}]}),
              json.dumps(GAME | {"sides": [{"club": {"code": "AAA"}, "players": [LINE | {"pts": "many"}]}]}),
              json.dumps(GAME | {"sides": [{"club": {"code": "AAA"}, "players": [LINE | {"pts": 1.5}]}]})]
    records = spark.createDataFrame([(r, "x") for r in [whole, *broken, second]], "record string, game string")
    folders = nested.land_nested_feed(records, str(tmp_path / "feed"))
    rows = spark.read.parquet(folders["boxscores"])
    assert rows.columns == nested.BOXSCORE_COLUMNS
    got = sorted((r.game_id, r.team, r.player, r.pts or -1, r.ingested_at.microsecond) for r in rows.collect())
    assert got == [(g, "AAA", LINE["player"], pts, 123456) for g in (1, 2) for pts in (-1, 7)]
    assert [(r.game_id, r.status) for r in spark.read.parquet(folders["games"]).collect()] == [(1, "final")]
    assert spark.read.parquet(folders["parsed"]).where("game is not null and record is not null").count() == 0
    assert sorted(str(r.record) for r in spark.read.parquet(folders["quarantine"]).collect()) == sorted(map(str, broken))
    scan = nested.broken_records(spark.read.parquet(folders["parsed"]))._jdf.queryExecution().executedPlan().toString().partition("ReadSchema: ")[2]
    assert "game_id" in scan and "sides" not in scan and "versions" not in scan


@pytest.mark.parametrize("block", ["64", "1000", "128m"])
def test_lines_are_numbered_however_the_file_is_cut(spark, tmp_path, block):
    fields = [(f"log{i % 7}", f"{i}:00", "", "é,x" if i % 5 else 'say "hi"', f" {i} ", "MP") for i in range(300)]
    quote = lambda t: '"' + t.replace('"', '""') + '"' if set(t) & set(',"') else t
    head = " PTS , log_file ,MP,FG%, GmSc ,AST"
    text = "\n".join([head, *(",".join(map(quote, (f[4], f[0], f[1], f[2], f[5], f[3]))) for f in fields)])
    (tmp_path / "export.csv").write_text(text + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = log_export.read_log_export(spark, str(tmp_path / "export.csv")).orderBy("file_line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(log, i // 7 + 1, i + 1, mp, fg or None, ast, pts, gmsc) for i, (log, mp, fg, ast, pts, gmsc) in enumerate(fields)]
    assert [tuple(r) for r in rows] == want


def test_an_export_without_lines(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert log_export.read_log_export(spark, str(tmp_path / "empty.csv")).count() == 0
    assert log_export.numbered_lines(spark, str(tmp_path / "empty.csv")).agg(F.count("*")).first()[0] == 0
