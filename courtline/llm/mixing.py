"""Mixing sources of documents to target weights, with a limit on repeats.

Every source gets a share of the wanted words in proportion to its weight, but never
more than ``max_epochs`` times its own words; what a full source leaves is shared
among the others by weight until none is above its limit. A source then gives whole
repetitions of all its documents, and the rest comes from its documents in a seeded
random order, the last of them in part, so that each source meets its target exactly.

The random order is cut into ranges. Only sums of ranges and the documents of the one
range in which a source's words run out are ever sorted, so a source that holds most
of all rows spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.storage import stored
from courtline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, share: float = 1.0) -> DataFrame:
    """Adds ``target`` to (source, source_size): the words that each source gives.

    ``weights`` go round over the sources in code-point order, null last. ``share`` is
    the size of the mix as a part of all words. Sources fill up in the order of
    limit over weight, so one ordered pass finds all that are clamped: a source is,
    if its limit is below its share of what the sources before it leave.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("place", place)
        .withColumn("weight", F.element_at(table, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("wanted", F.least(F.sum("source_size").over(everything) * F.lit(share), F.sum("limit").over(everything)))
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    clamped = ranked.withColumn("clamped", F.col("limit") * F.sum("weight").over(after) <= F.col("weight") * left)
    free = F.sum(F.when(~F.col("clamped"), F.col("weight"))).over(everything)
    rest = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("clamped"), F.col("limit"))).over(everything), F.lit(0.0))
    return clamped.select("source", "source_size",
                          F.when(F.col("clamped"), F.col("limit")).otherwise(F.col("weight") * rest / free).alias("target"))


def plan_mix(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **shares) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target and taken (words).

    ``taken`` counts repeats: ``taken div size`` whole copies, then the first
    ``taken % size`` words once more. Null and empty texts have no words and give none.
    Equal seeds give equal mixes.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), order.alias("order")), "sizes")
    rows = rows.withColumn("range", F.pmod("order", F.lit(RANGES)))
    by_range = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    by_source = by_range.groupBy("source").agg(F.sum("words").alias("source_size"))
    goal = F.round("target").cast("long")
    targets = source_targets(by_source, **shares).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", goal - F.col("copies") * F.col("source_size"))
    # The range in which the words of the last, partial repetition run out.
    ranges = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running = by_range.withColumn("before", F.coalesce(F.sum("words").over(ranges), F.lit(0)))
    same = F.col("t.source").eqNullSafe(F.col("r.source"))
    cut = running.alias("r").join(targets.alias("t"), same).groupBy("t.source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.first("copies").alias("copies"), F.first("rest").alias("rest"),
        F.max(F.when(F.col("before") <= F.col("rest"), F.struct("range", "before"))).alias("cut"))
    placed = rows.alias("r").join(cut.alias("t"), same).select("r.*", "source_size", "target", "copies", "rest", "cut")
    whole = F.col("copies") * F.col("size")
    outside = placed.where(F.col("range") != F.col("cut.range")).withColumn(
        "taken", whole + F.when(F.col("range") < F.col("cut.range"), F.col("size")).otherwise(0))
    inside = Window.partitionBy("source").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("cut.before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    last = placed.where(F.col("range") == F.col("cut.range")).withColumn(
        "taken", whole + F.greatest(F.lit(0), F.least("size", left)))
    return outside.union(last).select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "taken")


def first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word, white space kept."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mix_documents(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", **shares) -> DataFrame:
    """The mixed corpus: every taken copy of a document as a row of its own.

    Adds ``copy`` (1, 2, ..); the last copy of the document at which a source's words run
    out holds its first words only. Documents without a part in the mix have no row. A
    column ``copy`` of ``docs`` is replaced.
    """
    plan = plan_mix(docs, seed, id_col, text_col, **shares).where("taken > 0")
    # Rows that repeat an id and a size are alike for the plan: one plan row serves all of them.
    plan = plan.groupBy(F.col(id_col).alias("id"), "size").agg(F.max("taken").alias("taken"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & (word_count(F.col("row")[text_col]) == F.col("size"))
    number = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))).alias("number")
    copies = rows.join(plan, same).select("row", "size", "taken", number)
    part = F.col("taken") - (F.col("number") - 1) * F.col("size")
    text = F.when(part < F.col("size"), first_words(F.col("row")[text_col], part)).otherwise(F.col("row")[text_col])
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "copy"]
    return copies.select(*columns, F.col("number").alias("copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    return plan_mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
