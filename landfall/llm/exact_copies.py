"""Exact copies of texts, found in a minimal perfect hash table of known digests."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import kept_table, table

#: Digests that one shard of the table holds on average, and rows that one task looks up in it.
SHARD_DIGESTS = ROWS_A_TASK = 50_000
DIGEST_BYTES = 32
#: Bits a digest still without a slot gets on each level; more make lookups shorter and the table larger.
BITS_A_DIGEST = 2


@dataclass(frozen=True)
class History:
    """Known digests by shard: ``shard``, ``level_bits``, ``taken``, ``digests``, ``keep_ids``, ``keep_rows``, ``sizes``."""

    table: DataFrame
    shards: int


def _position(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests, as rows of four unsigned 64-bit words, fall on a level of ``size`` bits."""
    mixed = (words[:, level % 4] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) + words[:, (level + 1) % 4]
    # The upper half depends on all bits of both words, so digests that meet on one level part on a later one.
    return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def assign_slots(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct digests (rows of DIGEST_BYTES bytes).

    On each level, digests that alone fall on a bit take it, and the others
    go on to the next. A digest's slot is the number of bits taken before
    its own. Returns the levels' sizes, all bits, and each digest's slot.
    """
    words = digests.view("<u8").reshape(-1, 4)
    left, sizes, bits, own = np.arange(len(words)), [], [], np.zeros(len(words), np.int64)
    while len(left):
        size = BITS_A_DIGEST * len(left)
        at = _position(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        hit = alone[at]
        own[left[hit]] = sum(sizes) + at[hit]
        left = left[~hit]
        sizes.append(size)
        bits.append(alone)
    taken = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, taken, np.cumsum(taken)[own] - 1 if len(own) else own


def find_slots(digests: np.ndarray, sizes: list[int], taken: np.ndarray) -> np.ndarray:
    """The slot at which each digest would be; -1 if it falls on no taken bit. A slot's digest must still be compared."""
    words, slot = digests.view("<u8").reshape(-1, 4), np.full(len(digests), -1)
    rank, left, before = np.cumsum(taken) - 1, np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = before + _position(words[left], level, size)
        slot[left[taken[at]]] = rank[at[taken[at]]]
        left, before = left[~taken[at]], before + size
    return slot


def digests_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the text without white space), ``n_chars`` and a ``row_id`` of every row.

    A null text counts as empty. The row's number holds for one reading
    only: write the result before using it twice.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))
    return docs.select("doc_id", digest.alias("digest"), F.length(text).cast("long").alias("n_chars"), F.monotonically_increasing_id().alias("row_id"))


def _winners(rows: DataFrame) -> DataFrame:
    """Of each digest the row with the longest text, then the smallest id: ``keep_id``, ``keep_row`` and the number of rows."""
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row_id"))
    return rows.groupBy("digest").agg(first["doc_id"].alias("keep_id"), first["row_id"].alias("keep_row"), F.count("*").alias("group_size"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, DIGEST_BYTES)


def _enter(winners: DataFrame) -> History:
    """Write one slot for each digest of ``winners`` (see _winners) into a sharded table."""
    winners = kept_table(winners, "winners")
    shards = max(winners.sparkSession.sparkContext.defaultParallelism, -(-winners.count() // SHARD_DIGESTS))
    id_type = winners.schema["keep_id"].dataType.simpleString()

    def build(part: pa.Table) -> pa.Table:
        digests = _flat(part["digest"])
        sizes, taken, slots = assign_slots(digests)
        order = np.argsort(slots)
        part = part.take(order)
        columns = {to: pa.array([part[name].to_pylist()], pa.list_(part[name].type))
                   for to, name in (("keep_ids", "keep_id"), ("keep_rows", "keep_row"), ("sizes", "group_size"))}
        return pa.table({
            "shard": part["shard"][:1], "level_bits": pa.array([sizes], pa.list_(pa.int64())),
            "taken": pa.array([np.packbits(taken).tobytes()], pa.binary()), "digests": pa.array([digests[order].tobytes()], pa.binary()), **columns,
        })

    schema = (f"shard int, level_bits array<bigint>, taken binary, digests binary, keep_ids array<{id_type}>, "
              "keep_rows array<bigint>, sizes array<bigint>")
    built = winners.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, schema)
    return History(kept_table(built, "history"), shards)


def build_history(rows: DataFrame) -> History:
    """Enter every distinct digest of ``rows`` (see digests_of) into the table, with the row that stays."""
    return _enter(_winners(rows))


def look_up(rows: DataFrame, history: History) -> DataFrame:
    """Add ``known_id``, ``known_row`` and ``known_size`` from the history to rows that have a ``digest``.

    All three are null for a digest that the history doesn't hold. Rows meet
    their shard in tasks of about ROWS_A_TASK rows: a shard with more rows,
    as one very common text gives, is copied to several tasks.
    """
    columns = rows.columns
    rows = rows.withColumn("shard", _shard(history.shards))
    parts = rows.groupBy("shard").agg(F.ceil(F.count("*") / ROWS_A_TASK).cast("int").alias("parts"))
    spread = rows.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64(*columns), F.col("parts")).cast("int"))
    copied = history.table.join(parts, "shard").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")

    def find(asked: pa.Table, shard: pa.Table) -> pa.Table:
        n = asked.num_rows
        found = {"keep_ids": [None] * n, "keep_rows": [None] * n, "sizes": [None] * n}
        if n and shard.num_rows:
            sizes = shard["level_bits"][0].as_py()
            held, digests = _flat(shard["digests"]), _flat(asked["digest"])
            taken = np.unpackbits(np.frombuffer(shard["taken"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
            slots = find_slots(digests, sizes, taken)
            known = np.flatnonzero((slots >= 0) & (held[slots] == digests).all(1)).tolist()
            for name, values in found.items():
                of_slot = shard[name][0].as_py()
                for i in known:
                    values[i] = of_slot[slots[i]]
        found = [pa.array(values, shard[name].type.value_type) for name, values in found.items()]
        return pa.table([*(asked[c] for c in columns), *found], [*columns, "known_id", "known_row", "known_size"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("shard").schema]
    id_type = history.table.schema["keep_ids"].dataType.elementType.simpleString()
    schema = ", ".join([*fields, f"known_id {id_type}", "known_row bigint", "known_size bigint"])
    return spread.drop("parts").groupBy("shard", "part").cogroup(copied.groupBy("shard", "part")).applyInArrow(find, schema)


def _after(winners: DataFrame, history: History) -> DataFrame:
    """The new rows' winners once the history has had its say: a known digest keeps its earlier row, and counts all rows."""
    known = F.col("known_size").isNotNull()
    return look_up(winners, history).select(
        "digest", F.when(known, F.col("known_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(~known, F.col("keep_row")).alias("keep_row"), (F.col("group_size") + F.coalesce("known_size", F.lit(0))).alias("group_size"))


def find_copies(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Which row stays for every row of ``docs``, by text without white space.

    Of equal texts the row with the most characters stays, then the one with
    the smallest id; null texts are empty, and null ids come last. With a
    ``history`` of earlier documents, texts found there repeat its row, so
    none of their rows stays; only the others are grouped among themselves.

    Returns one row per row: ``doc_id``, ``keep_id``, ``group_size`` (earlier
    rows included), ``kept`` and ``digest``. Exactly one row of a new group is
    kept, also where rows repeat an id or are equal throughout. Only
    ``doc_id`` and ``text`` are read of ``docs``.
    """
    rows = kept_table(digests_of(docs), "digests")
    winners = _winners(rows)
    found = look_up(rows.drop("n_chars"), _enter(_after(winners, history) if history else winners))
    kept = F.coalesce(F.col("row_id") == F.col("known_row"), F.lit(False))
    return found.select("doc_id", F.col("known_id").alias("keep_id"), F.col("known_size").alias("group_size"), kept.alias("kept"), "digest")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The exact copies among all of ``documents``; ``text_sha256`` is the digest in hexadecimal."""
    copies = find_copies(table(spark, tables, "documents"))
    return copies.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
