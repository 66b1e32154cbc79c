"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with fast similarity sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import components
from landfall.llm.text import kept_table, map_slices, table

SHINGLE_WORDS = 5
#: Sets are linked if their intersection is at least so many hundredths of their union.
LEAST_PERCENT = 80
#: A sketch has BANDS x BAND_ROWS coordinates. At the least similarity a pair shares no band once in 20 million times.
BANDS, BAND_ROWS = 32, 4
#: Sets that one task compares with each other at a time.
SETS_AT_ONCE = 1000
#: Words whose hashes a worker remembers.
MOST_WORDS = 1_000_000

_SIZE = BANDS * BAND_ROWS
_BIN_BITS, _ROUND_BITS = (_SIZE - 1).bit_length(), (2 * _SIZE - 1).bit_length()
#: Odd multipliers of the xxHash family, used to tell apart a shingle's words and a sketch's rounds.
_ODD = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to another one."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, words_each: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    Words have A-Z in lower case. A text with fewer than ``words_each`` words
    is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    one = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
    n = min(words_each, len(one))
    total = np.full(len(one) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mixed(total * _ODD[i % len(_ODD)] + one[i : len(one) - n + 1 + i])
    return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a set that isn't empty: one number for each of its coordinates.

    In every round each element falls into a bin with a value; a bin keeps
    the least value of the first round that reaches it. In the second half of
    the rounds all elements fall into one bin, another each round, so that
    none stays empty. Two sets agree in a coordinate with a probability that
    is their Jaccard similarity. Rounds after the last empty bin is filled
    change nothing and are left out.
    """
    found, start = np.zeros(0, np.uint64), 0
    value_bits = np.uint64(64 - _BIN_BITS - _ROUND_BITS)
    while len(found) < _SIZE:
        rounds = np.arange(start, min(start + max(1, 2048 // len(shingles)), 2 * _SIZE), dtype=np.uint64)[:, None]
        drawn = _mixed(shingles + rounds * _ODD[0])
        bins = np.where(rounds < _SIZE, drawn >> np.uint64(64 - _BIN_BITS), rounds - np.uint64(_SIZE))
        value = (drawn << np.uint64(_BIN_BITS)) >> np.uint64(_BIN_BITS + _ROUND_BITS)
        keys = np.sort(np.concatenate([found, ((bins << np.uint64(_ROUND_BITS) | rounds) << value_bits | value).ravel()]))
        owner = keys >> np.uint64(64 - _BIN_BITS)
        found = keys[np.concatenate([[True], owner[1:] != owner[:-1]])]
        start += len(rounds)
    return found


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One number for each band of a sketch, equal where all of its coordinates are."""
    rows = coordinates.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = _mixed(keys * _ODD[1] + rows[:, i])
    return keys.view(np.int64)


def _text_key():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _sketched(docs: DataFrame, words_each: int) -> DataFrame:
    """Every row with a number of its own, its text's key, and its set's size, digest and bands; wordless texts have neither of these two."""

    def make():
        hashes = _WordHashes()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, digests, bands = [], [], []
            for text in batch.column(3).to_pylist():
                shingles = shingle_set(text, words_each, hashes)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(sketch(shingles)) if len(shingles) else None)
            made = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *made], ["doc_id", "at", "text_key", "n_shingles", "digest", "bands"])

        return apply

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("at"), _text_key().alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, f"doc_id {id_type}, at bigint, text_key binary, n_shingles bigint, digest binary, bands array<bigint>", make)


def _stars(distinct: DataFrame) -> DataFrame:
    """Tie each set to the hub of every band bucket that it shares with others: ``member`` and ``hub``.

    A bucket's hub is the set with the most companions in all of its buckets:
    among edited copies of a text that is the one closest to the original.
    """
    entries = distinct.select("set", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = kept_table(entries.join(crowded, "bucket"), "buckets")
    weights = entries.groupBy("set").agg(F.sum("n").alias("weight"))
    hubs = entries.join(weights, "set").groupBy("bucket").agg(F.max(F.struct("weight", "set"))["set"].alias("hub"))
    return kept_table(entries.join(hubs, "bucket").select(F.col("set").alias("member"), "hub").distinct(), "stars")


def _sets(docs: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """The shingles of each set in ``wanted`` (``set`` and the ``text_key`` of a text that has it)."""

    def make():
        hashes = _WordHashes()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [shingle_set(t, words_each, hashes).view(np.int64) for t in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["set", "shingles"])

        return apply

    texts = docs.select(_text_key().alias("text_key"), "text").join(wanted, "text_key").groupBy("set").agg(F.first("text").alias("text"))
    return kept_table(map_slices(texts, "set bigint, shingles array<bigint>", make), "sets")


def _parts(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.ceil(F.count("*") / SETS_AT_ONCE).cast("int").alias("parts"))


def _links_to_hubs(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """The ties whose two full sets are similar enough. Hubs with many members are copied to several tasks."""
    parts = _parts(stars, "hub")
    of_hubs = sets.join(parts, sets["set"] == parts["hub"]).select("hub", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.col("shingles").alias("other"))
    members = stars.where("member <> hub").join(parts, "hub").join(sets.withColumnRenamed("set", "member"), "member")
    members = members.withColumn("part", F.pmod(F.xxhash64("member"), "parts").cast("int"))
    both = members.join(of_hubs, ["hub", "part"]).withColumn("shared", F.size(F.array_intersect("shingles", "other")))
    union = F.size("shingles") + F.size("other") - F.col("shared")
    return both.where(100 * F.col("shared") >= LEAST_PERCENT * union).select(F.col("member").alias("a"), F.col("hub").alias("b"))


def _compare(asked: pa.Table, held: pa.Table) -> pa.Table:
    """One link from each set of ``asked`` to every other component among the ``held`` sets of its hub."""
    links = []
    sides = [{k: t[k].to_pylist() for k in ("hub", "component", "set")} | {"shingles": t["shingles"].combine_chunks()} for t in (asked, held)]
    of_hub: dict[int, tuple[list[int], list[int]]] = {}
    for side, columns in enumerate(sides):
        for i, hub in enumerate(columns["hub"]):
            of_hub.setdefault(hub, ([], []))[side].append(i)
    left, right = sides
    for ours, theirs in of_hub.values():
        if not ours or not theirs:
            continue
        sets = [right["shingles"][i].values.to_numpy() for i in theirs]
        sizes = np.array([len(s) for s in sets])
        every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        for i in ours:
            mine = left["shingles"][i].values.to_numpy()
            start, end = np.searchsorted(every, mine, "left"), np.searchsorted(every, mine, "right")
            counts = end - start
            hits = np.repeat(start - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            shared = np.bincount(owner[hits], minlength=len(sets))
            near = np.flatnonzero(100 * shared >= LEAST_PERCENT * (len(mine) + sizes - shared))
            others = {right["component"][theirs[k]]: right["set"][theirs[k]] for k in near.tolist()}
            others.pop(left["component"][i], None)
            links += [(left["set"][i], other) for other in others.values()]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links_beside_hubs(stars: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Links between sets of one hub that ``found``, the components so far, leaves apart.

    Only sets that are not in their hub's component are compared, with all
    others of the hub. Both sides are cut into blocks of SETS_AT_ONCE, so no
    task holds a whole group; small hubs share a task.
    """
    found = found.withColumnRenamed("node", "set")
    members = stars.withColumnRenamed("member", "set").join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    main = members.where("set = hub").select("hub", F.col("component").alias("main"))
    members = members.join(main, "hub").withColumn("apart", F.col("component") != F.col("main"))
    # A single set beside its hub has been compared with it already.
    sized = members.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart")).where("n > 2 and n_apart > 0")
    blocks = [F.ceil(F.col(c) / SETS_AT_ONCE).cast("int").alias(a) for c, a in (("n", "held_blocks"), ("n_apart", "asked_blocks"))]
    members = kept_table(members.join(sized.select("hub", *blocks), "hub").drop("main"), "apart")
    total = members.count()
    if not total:
        return stars.select(F.col("hub").alias("a"), F.col("hub").alias("b")).limit(0)
    shared_tasks = max(stars.sparkSession.sparkContext.defaultParallelism, -(-total // SETS_AT_ONCE))

    def placed(rows: DataFrame, own: str, other: str, first: str, second: str) -> DataFrame:
        rows = rows.withColumn("own", F.pmod(F.xxhash64("set"), F.col(own)).cast("int"))
        rows = rows.withColumn("other", F.explode(F.expr(f"sequence(0, {other} - 1)")))
        small = (F.col("held_blocks") == 1) & (F.col("asked_blocks") == 1)
        task = F.when(small, F.pmod(F.xxhash64("hub"), F.lit(shared_tasks))).otherwise(F.xxhash64("hub", first, second))
        found = rows.select(task.alias("task"), "hub", "component", "set").join(sets, "set")
        return found.toDF(*found.columns)  # new columns, as both sides come from the same tables

    asked = placed(members.where("apart"), "asked_blocks", "held_blocks", "own", "other")
    held = placed(members, "held_blocks", "asked_blocks", "other", "own")
    return asked.groupBy("task").cogroup(held.groupBy("task")).applyInArrow(_compare, "a bigint, b bigint")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest id of the group, and ``kept``, true for one
    row of each group. Null, empty and wordless texts have no shingles and
    are groups of their own. Equal sets count as one when links are searched,
    so any number of exact copies is cheap. Null ids come after all others;
    of rows that repeat the smallest id one is kept. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    known = kept_table(_sketched(docs, shingle_words), "sketches")
    # A set is called by the number of its first row.
    first_row = [F.min("at").alias("set"), F.min_by("text_key", "at").alias("text_key"), F.min_by("bands", "at").alias("bands")]
    distinct = known.where("digest is not null").groupBy("digest").agg(*first_row)
    stars = _stars(distinct)
    linked = stars.select(F.explode(F.array("member", "hub")).alias("set")).distinct()
    sets = _sets(docs, distinct.select("set", "text_key").join(linked, "set", "left_semi"), shingle_words)
    links = kept_table(_links_to_hubs(stars, sets), "links")
    links = links.unionByName(kept_table(_links_beside_hubs(stars, sets, components(links)), "more-links"))
    rows = known.drop("bands", "text_key").join(distinct.select("digest", "set"), "digest", "left")
    rows = rows.join(components(links).withColumnRenamed("node", "set"), "set", "left").withColumn("group", F.coalesce("component", "set", "at"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at")).alias("first"))
    kept = F.col("at") == F.col("first.at")
    return rows.join(first, "group").select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), kept.alias("kept"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The groups of near copies among all of ``documents``, by shingles of four words."""
    return near_copies(table(spark, tables, "documents"), shingle_words=4)
