"""Bulk CSV exports of game logs without line numbers, numbered in file order.

Spark reads a large file in blocks, in any order. Each line knows where its block starts and
how many lines of the block come before it, so the number of lines in the earlier blocks
gives its place in the file, however the file is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.sources.tables import output_path

#: The heading of each column in the export.
HEADINGS = {"log_file": "log_file", "mp": "MP", "fg_pct": "FG%", "ast": "AST", "pts": "PTS", "gmsc": "GmSc"}


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line, value) of the text files at ``path``; lines count from 1 in each file."""
    block = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    read = spark.read.text(path).select("value", block.alias("block"), F.monotonically_increasing_id().alias("id"))
    # Stored, so that ids and blocks belong together in both uses below.
    kept = output_path(spark, "lines")
    read.write.parquet(kept)
    lines = spark.read.parquet(kept)
    blocks = lines.groupBy("block").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("block.file").orderBy("block.start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return lines.join(blocks, "block").select(
        F.col("block.file").alias("file"), (F.col("before") + F.col("id") - F.col("first") + 1).alias("line"), "value")


def read_log_export(spark: SparkSession, path: str) -> DataFrame:
    """One row per line after the headings of a CSV file at ``path``, all fields as text.

    ``file_line`` counts them in the file and ``game_line`` within their ``log_file``. Blanks around
    headings don't matter, nor does their order. Empty fields are null; headings that are
    repeated further down stay as rows.
    """
    lines = numbered_lines(spark, path)
    options = {"escape": '"', "maxColumns": "1000"}
    first = lines.where("line = 1").select("value").first()
    if first is None:
        return spark.createDataFrame([], "log_file string, game_line long, file_line long, mp string, fg_pct string, ast string, pts string, gmsc string")
    width = first["value"].count(",") + 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    headings = [(h or "").strip() for h in lines.where("line = 1").select(F.from_csv("value", schema, options).alias("f")).first()["f"]]
    fields = lines.where("line > 1").select((F.col("line") - 1).alias("file_line"), F.from_csv("value", schema, options).alias("f"))
    columns = {name: F.nullif(F.col(f"f.c{headings.index(heading)}"), F.lit("")) for name, heading in HEADINGS.items()}
    rows = fields.select("file_line", *[c.alias(name) for name, c in columns.items()])
    in_log = F.row_number().over(Window.partitionBy("log_file").orderBy("file_line")).cast("long")
    return rows.withColumn("game_line", in_log).select("log_file", "game_line", "file_line", "mp", "fg_pct", "ast", "pts", "gmsc")
