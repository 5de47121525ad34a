"""Exact de-duplication of texts with a Bloom filter in front of the shuffle.

Texts are equal when they are identical without white space. A first pass counts
filter slots over hashes of the texts, which tells the texts that may occur more
than once. In the second pass only those rows shuffle; all others pass straight
through. Of equal texts, the row with the most characters stays, then the one with
the smallest id. A null text counts as empty. Rows that repeat an id are rows of
their own, and only one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.bloom import KeyFilter
from courtline.llm.storage import stored
from courtline.sources.tables import read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.sha2(bare.cast("binary"), 256)


def _preference(text_length: Column, doc_id: Column) -> list[Column]:
    return [(-text_length).alias("shorter"), doc_id.isNull().alias("no_id"), doc_id.alias("id")]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"),
                              F.char_length(text).alias("length"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    repeated = KeyFilter(rows, "digest", min_rows=2).may_have(F.col("digest"))
    marked = rows.withColumn("repeated", repeated)
    single = marked.where(~F.col("repeated")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                     F.lit(True).alias("kept"), "digest")
    maybe = marked.where("repeated")
    best = F.min(F.struct(*_preference(F.col("length"), F.col("id")), "row"))
    groups = maybe.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    several = maybe.join(groups, "digest").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest")
    return single.union(several).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, text_digest(F.col(text_col)).alias("digest"))
    digests = stored(rows.select("digest"), "digests")
    marked = rows.withColumn("repeated", KeyFilter(digests, "digest", min_rows=2).may_have(F.col("digest")))
    text_length = F.char_length(F.coalesce(F.col("row")[text_col], F.lit("")))
    # Ties are broken by the whole row, so that reruns agree.
    order = F.struct(*_preference(text_length, F.col("row")[id_col]), F.xxhash64("row").alias("hash"))
    kept = marked.where("repeated").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return marked.where(~F.col("repeated")).select("row.*").union(kept.select("row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the document that stays for it."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
