"""Near-duplicate documents by SimHash fingerprints and an index of their neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import components
from landfall.llm.text import kept_table, map_slices, table

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints that differ in at most so many bits are linked.
MOST_BITS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer.

    Shingles are runs of ``shingle_words`` words with A-Z in lower case,
    repeats included; a shorter text is one shingle. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes. Null and texts
    without words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = max(len(words) - shingle_words, 0) + 1
    spans = zip(starts[:last].tolist(), (ends[-last:] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[i:j], HASH_SEED) for i, j in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint, of every row of ``docs``."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            bits = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

        return apply

    docs = docs.select("doc_id", "text")
    return map_slices(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits bigint", make)


def near_links(distinct: DataFrame) -> DataFrame:
    """Link distinct fingerprints (``bits``) that differ in at most MOST_BITS bits.

    Two fingerprints this close differ by at most one bit each from a common
    value. So every fingerprint is entered under itself and under each value
    that differs from it by one bit. A slot of the index thus holds at most 65
    fingerprints, however large a group of near copies is, and all are tied to
    the slot's least. Close pairs that are not tied directly share the slot's
    least, so no component is lost.
    """
    ball = F.expr("concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")
    slots = distinct.select("bits", F.explode(ball).alias("slot")).groupBy("slot").agg(F.collect_list("bits").alias("found"))
    tied = slots.where("size(found) > 1").select(F.array_min("found").alias("a"), F.explode("found").alias("b"))
    return tied.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``bits`` and
    ``component_id``, the smallest id of the group. Null and wordless texts
    have fingerprint 0 and are linked like any other; rows that repeat an id
    are fingerprinted one by one; a group with null ids only has a null
    component. Only ``doc_id`` and ``text`` are read, so other columns may
    have any name.
    """
    known = kept_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct = known.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    grouped = distinct.join(components(near_links(distinct)).withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return known.join(grouped.join(first, "component").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
