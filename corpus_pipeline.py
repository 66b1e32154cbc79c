"""From raw documents to training sequences: the text operators as one pipeline.

Each stage takes what the one before it kept, written as Parquet in between.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import exact_copies, mixing, packing, quality_model, simhash
from landfall.llm.text import kept_table, table

#: Seed of the order in which mixed documents are written.
ORDER_SEED = 42


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows as ``row``, an id of their own (documents may repeat ids or have none), and ``document``, all their columns."""
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("at"))
    return kept_table(docs.select(row.alias("row"), F.struct("*").alias("document")), "numbered")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The operators' view of numbered rows."""
    return numbered.select(F.col("row").alias("doc_id"), "document.source", "document.text")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    Null texts are scored as empty ones. Without labels the model knows no
    bad documents, and each row is judged for itself, repeated or not.
    """
    model = quality_model.fit_quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_model.quality_score(model, "text") >= quality_model.KEEP_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, leave the longest, then the one with the smallest id.

    White space doesn't count, and all null and empty texts are the same
    text. One row stays of rows that are equal throughout.
    """
    docs = _numbered(docs)
    kept = exact_copies.find_copies(_by_row(docs)).where("kept").select(F.col("doc_id").alias("row"))
    return docs.join(kept, "row", "left_semi").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, leave the one with the smallest id; null ids come first.

    Texts without words are near-duplicates of each other.
    """
    docs = _numbered(docs)
    groups = simhash.near_duplicate_groups(_by_row(docs))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return docs.join(kept, "row", "left_semi").select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights.

    A null source is one of its own, and texts without words stay as they
    are. Documents are written in a seeded order, so that the repetitions of
    one don't end up in the same training sequence.
    """
    docs = _numbered(docs)
    taken = mixing.mix(_by_row(docs))
    # A last repetition that is only partly wanted counts as one from half of the document on.
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    times = taken.select(F.col("doc_id").alias("row"), times.alias("times")).where("times > 0")
    repeated = docs.join(times, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.sortWithinPartitions(F.xxhash64(F.lit(ORDER_SEED), "row", "copy")).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a null or empty text gives its end token alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
