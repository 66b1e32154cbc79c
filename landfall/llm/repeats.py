"""Removal of long passages that repeat anywhere in a corpus, found by recompression.

Texts are rewritten in rounds: runs of one symbol get a name, then pairs of
neighbours do. Names are hashes of what they stand for, so that all tasks give
the same name to the same words without exchanging a dictionary. Equal
passages are rewritten alike except near their ends, hence the symbols
inside them reveal them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import kept_table, map_slices, table, words_of

#: A passage of so many words that starts at two places is a repeat.
WINDOW_WORDS = 35
#: Rounds of naming; a symbol then depends on about a dozen words.
ROUNDS = 3
CACHED_WORDS = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class WordNames(dict):
    """The first name of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = name = xxhash.xxh64_intdigest(word)
        return name


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of a sequence of names, from running sums."""

    def __init__(self, names: np.ndarray):
        powers = np.full(len(names) + 1, _BASE, np.uint64)
        inverses = np.full(len(names) + 1, _INVERSE, np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.multiply.accumulate(inverses)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(names * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def rewrite(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite a sequence and return the words that each symbol depends on, as starts and ends.

    Where those words recur, so does the symbol.
    """
    left, right = np.arange(len(names)), np.arange(1, len(names) + 1)
    for _ in range(rounds):
        # A run is known to end where its neighbours are known.
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        last = np.append(first[1:], len(names)) - 1
        length = (last - first + 1).astype(np.uint64)
        names = np.where(length > 1, _mixed(names[first] + length), names[first])
        left, right = left[np.maximum(first - 1, 0)], right[np.minimum(last + 1, len(right) - 1)]
        # A pair is an opening symbol before a closing one; half of all names open.
        opens = _mixed(names) >> np.uint64(63) == 0
        heads = np.append(opens[:-1] & ~opens[1:], False)
        tails = np.concatenate([[False], heads[:-1]])
        after = np.minimum(np.arange(len(names)) + 1, len(names) - 1)
        before = np.maximum(np.arange(len(names)) - 1, 0)
        names = np.where(heads, _mixed(names * np.uint64(3) + names[after]), names)[~tails]
        left, right = np.where(opens, left, left[before])[~tails], np.where(opens, right[after], right)[~tails]
    return left, right


def _least_between(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The position of the first least key of each range; ranges aren't empty."""
    best, width, found = np.arange(len(keys)), 1, low.copy()
    while True:
        at = (high - low >= width) & (high - low < 2 * width)
        a, b = best[low[at]], best[high[at] - width]
        found[at] = np.where(keys[a] <= keys[b], a, b)
        if len(best) <= width or (high - low).max(initial=0) < 2 * width:
            return found
        a, b = best[:-width], best[width:]
        best, width = np.where(keys[a] <= keys[b], a, b), 2 * width


def anchors(texts: list[list[int]], window: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """Cover all windows of all texts (as names) by groups that share a symbol.

    Every window takes the symbol with the least hash of those that depend on
    its words alone, so equal windows take equal symbols. Neighbouring windows
    with one symbol form a group. Windows in long runs have no such symbol and
    stand alone. Returns for each group its text, first window, number of
    windows, the symbol's key and a hash of all its words.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes  # one separator stands before each text and one at the end
    names = np.full(sizes.sum() + len(texts) + 1, 0, np.uint64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(text_of)) + text_of + 1
    names[at] = np.fromiter((w for t in texts for w in t), np.uint64, len(at))
    names[np.append(starts - 1, len(names) - 1)] = np.arange(1, len(texts) + 2, dtype=np.uint64)
    fits = at + window <= (starts + sizes)[text_of]
    at, text_of = at[fits], text_of[fits]
    hashes = SpanHashes(names)
    if not len(at):
        return text_of, at, at, names[:0], names[:0]

    left, right = rewrite(names)
    keys = hashes.of(left, right)
    low, high = np.searchsorted(left, at, "left"), np.searchsorted(right, at + window, "right")
    has = high > low
    chosen = -1 - np.arange(len(at))
    chosen[has] = _least_between(_mixed(keys), low[has], high[has])
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)]))
    n = np.append(first[1:], len(at)) - first
    whole = hashes.of(at[first], at[first] + n + window - 1)
    key = np.where(has[first], keys[np.maximum(chosen[first], 0)], whole)
    return text_of[first], at[first] - starts[text_of[first]], n, key, whole


def _row() -> Column:
    """Tells rows apart when texts are met again; rows with one id and text are alike in all."""
    return F.xxhash64("doc_id", "text").alias("row")


def _groups(docs: DataFrame) -> DataFrame:
    def make():
        names = WordNames()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [list(map(names.__getitem__, words_of(t))) for t in batch.column(1).to_pylist()]
            text, start, n, key, whole = anchors(texts)
            rows = batch.column(0).to_numpy(zero_copy_only=False)[text]
            columns = [rows, start.astype(np.int32), n.astype(np.int32), key.view(np.int64), whole.view(np.int64)]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "start", "n", "key", "whole"])

        return apply

    return map_slices(docs.select(_row(), "text"), "row bigint, start int, n int, key bigint, whole bigint", make)


def _window_hashes(docs: DataFrame) -> DataFrame:
    """Two hashes of each window that ``spans`` (``start``, ``n``) names, from ``row``, ``text`` and ``spans``."""

    def make():
        names = WordNames()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            parts = [(np.zeros(0, np.int64),) * 4]
            for row, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = np.fromiter(map(names.__getitem__, words_of(text)), np.uint64)
                at = np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans])
                two = [SpanHashes(x).of(at, at + WINDOW_WORDS).view(np.int64) for x in (words, _mixed(words))]
                parts.append((np.full(len(at), row), at, *two))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], ["row", "start", "one", "two"])

        return apply

    return map_slices(docs.select("row", "text", "spans"), "row bigint, start bigint, one bigint, two bigint", make)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Spans of windows that start at two places or more: ``row``, ``start`` and ``n``.

    Groups whose key occurs once hold no repeat. If all groups of a key have
    the same words, all their windows repeat. The rest, as found at the ends of
    repeated passages, is settled window by window.
    """
    groups = kept_table(_groups(docs), "groups")
    shared = groups.groupBy("key").agg(F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    shared = shared.where("times > 1").select("key", F.expr("low = high").alias("alike"))
    found = kept_table(groups.join(shared, "key").select("row", "start", "n", "whole", "alike"), "shared")

    # Of groups with the same words, one stands for all in the search window by window.
    mixed = found.where("not alike")
    ranges = mixed.groupBy("whole").agg(F.count("*").alias("times"), F.min(F.struct("row", "start", "n")).alias("first"))
    ranges = kept_table(ranges, "ranges")
    spans = ranges.select("first.*").groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    windows = kept_table(_window_hashes(docs.select(_row(), "text").join(spans, "row")), "windows")
    again = windows.groupBy("one", "two").count().where("count > 1").drop("count")
    settled = windows.join(again, ["one", "two"]).select("row", F.col("start").cast("int").alias("start"), F.lit(1).alias("n"))
    copied = mixed.join(ranges.where("times > 1").select("whole"), "whole").select("row", "start", "n")
    return found.where("alike").select("row", "start", "n").unionByName(copied).unionByName(settled)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word of ``docs`` (``doc_id``, ``text``) that a repeated window covers.

    Returns a row per row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single spaces. All copies of a
    passage go, also those within one text and of repeated rows. Null, empty
    and short texts lose nothing. Other columns may have any name.
    """
    spans = repeated_windows(docs).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def make():
        def cut(text: str | None, spans: list[dict] | None) -> tuple[int, int, str]:
            words = words_of(text)
            if not spans:
                return len(words), 0, b" ".join(words).decode()
            edges = np.zeros(len(words) + 1, np.int64)
            at, n = (np.array([s[k] for s in spans]) for k in ("start", "n"))
            np.add.at(edges, at, 1)
            np.add.at(edges, at + n + WINDOW_WORDS - 1, -1)
            stay = np.flatnonzero(edges[:-1].cumsum() == 0).tolist()
            return len(words), len(words) - len(stay), b" ".join([words[i] for i in stay]).decode()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            n, removed, text = zip(*map(cut, batch.column(1).to_pylist(), batch.column(2).to_pylist()), strict=True)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

        return apply

    texts = docs.select("doc_id", "text", _row()).join(spans, "row", "left").select("doc_id", "text", "spans")
    return map_slices(texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string", make)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each of ``documents``, with the SHA-256 of the kept text."""
    kept = remove_repeats(table(spark, tables, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
