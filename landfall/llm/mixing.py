"""Mixing sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.llm.text import WORD_PATTERN, kept_table, table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: The mix's words as a share of all words, and how often a source's words may be taken.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
SEED = 17
#: Slots that each source's documents are dealt to by hash; one slot is cut more finely.
SLOT_BITS = 12


def fill_targets(sources: DataFrame, total: Column, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (``weight``, ``source_size``), sharing ``total`` by weight.

    Water rises at the same height times weight in all sources until it
    reaches a source's cap, ``most_epochs`` times its size; the excess goes on
    to the others. With sources in order of the height that fills them, each
    height follows from running sums, so no rounds of resharing are needed.
    """
    cap = F.col("source_size") * F.lit(most_epochs)
    filled = W.orderBy("_full_at", "weight").rowsBetween(W.unboundedPreceding, -1)
    height = (total - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))) / (F.sum("weight").over(W.partitionBy()) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    rising = sources.withColumn("_cap", cap).withColumn("_full_at", F.col("_cap") / F.col("weight")).withColumn("_height", height)
    # The first source that its height doesn't fill, and all after it, stand at that height.
    level = F.min(F.when(F.col("_height") < F.col("_full_at"), F.struct("_full_at", "_height"))).over(W.partitionBy())["_height"]
    return rising.withColumn("target", F.coalesce(F.least("_cap", F.col("weight") * level), "_cap")).drop("_cap", "_full_at", "_height")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, most_epochs: float = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of every row of ``docs`` (``doc_id``, ``source``, ``text``).

    Each document is repeated the whole number of times that its source's
    target holds its size. What is left of the target is filled with one more
    repetition of documents in a seeded random order; of the last one only the
    missing words are taken. So every source meets its target to a word, and
    reruns agree.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``. Null sources are one source, the last in order; null and
    wordless texts have size 0. Repeated rows count each for itself; other
    columns may have any name.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    order = F.xxhash64("doc_id", F.lit(seed))
    rows = kept_table(docs.select("doc_id", "source", size.alias("size"), order.alias("_order")), "sizes")
    rows = rows.withColumn("_slot", F.shiftrightunsigned("_order", 64 - SLOT_BITS))

    slots = rows.groupBy("source", "_slot").agg(F.sum("size").alias("_slot_size"))
    sources = slots.groupBy("source").agg(F.sum("_slot_size").alias("source_size"))
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    total = F.sum("source_size").over(W.partitionBy()) * F.lit(share)
    sources = fill_targets(sources.withColumn("_total", total), F.col("_total"), most_epochs).drop("_total", "weight")
    sources = sources.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    sources = sources.withColumn("_left", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))

    # The slot in which the words that are left run out.
    before = F.sum("_slot_size").over(W.partitionBy("source").orderBy("_slot")) - F.col("_slot_size")
    named = sources.withColumnRenamed("source", "_name")
    cut = slots.withColumn("_before", before).join(named, F.col("source").eqNullSafe(F.col("_name")))
    cut = cut.where("_before < _left and _before + _slot_size >= _left").selectExpr("_name as _cut_name", "_slot as _cut", "_left - _before as _cut_left")
    plan = kept_table(named.join(cut, F.col("_name").eqNullSafe(F.col("_cut_name")), "left").drop("_cut_name", "_left"), "plan")

    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("_name")))
    inside = F.coalesce(F.col("_slot") == F.col("_cut"), F.lit(False))
    clear = planned.where(~inside).withColumn("_more", F.when(F.col("_slot") < F.col("_cut"), F.col("size")).otherwise(0))
    so_far = F.sum("size").over(W.partitionBy("source").orderBy("_order", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1))
    last = planned.where(inside).withColumn("_more", F.greatest(F.lit(0), F.least("size", F.col("_cut_left") - F.coalesce(so_far, F.lit(0)))))
    taken = (F.col("size") * F.col("_epochs") + F.col("_more")).cast("long")
    return clear.unionByName(last).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of each of ``documents``."""
    return mix(table(spark, tables, "documents")).drop("source")
