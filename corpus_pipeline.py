"""From raw documents to a training corpus, in stages that each write their result.

Poor documents go first, then copies, near copies and documents with benchmark
passages; what is left is mixed by source. Each stage reads all that the one before it
kept, from Parquet in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm.decontamination import drop_contaminated
from courtline.llm.exact_dedup import drop_exact_duplicates
from courtline.llm.mixing import mix_documents
from courtline.llm.near_dedup import drop_near_duplicates
from courtline.llm.quality import corpus_quality_model, drop_low_quality
from courtline.llm.storage import stored
from courtline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the landed labels, does not reject."""
    return drop_low_quality(docs, corpus_quality_model(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Copies of documents, so that each source has its target share of words."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("benchmark passages", keep_clean),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the landed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
