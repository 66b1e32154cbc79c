"""Document quality: histogram gradient-boosted trees over document statistics.

The trees are grown on a bounded sample of labelled documents and flattened
into arrays, so that scoring walks all documents of a batch through a tree
with a few numpy operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import table, words_of

#: Byte values counted together; each gives one share of the text's bytes.
BYTE_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond_ascii": range(128, 256),
    "newline": [10], "exclamation": [33], "pipe": [124], "hash": [35], "star": [42], "dollar": [36],
    "percent": [37], "ampersand": [38], "angle": [60, 62], "stop": [46], "comma": [44],
}
OTHER_STATISTICS = (
    "log_bytes", "log_words", "mean_word_bytes", "longest_word", "distinct_words", "commonest_word",
    "repeated_lines", "words_a_line", "words_a_stop",
)
STATISTICS = (*BYTE_CLASSES, *OTHER_STATISTICS)

#: Labelled documents that a model is grown on at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 120, 4, 64, 0.15, 5.0
KEEP_SCORE = 0.3

_CLASS_MATRIX = np.zeros((256, len(BYTE_CLASSES)))
for _i, _bytes in enumerate(BYTE_CLASSES.values()):
    _CLASS_MATRIX[list(_bytes), _i] = 1


def statistics_of(text: str | None) -> np.ndarray:
    """The statistics of one whole text, in the order of STATISTICS; zeros for null and empty texts."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct: dict[bytes, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    lines = [x for x in raw.split(b"\n") if x.strip()]
    other = (
        np.log1p(len(raw)), np.log1p(len(words)), lengths.mean(), lengths.max(), len(distinct) / len(words),
        max(distinct.values()) / len(words), 1 - len(set(lines)) / len(lines), len(words) / len(lines),
        len(words) / (1 + counts[46]),
    )
    return np.concatenate([counts @ _CLASS_MATRIX / len(raw), other])


@dataclass(frozen=True)
class QualityModel:
    """Complete binary trees, one row each: split features and thresholds by node, values by leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability that each row of statistics belongs to a good document."""
        total, rows = np.full(len(statistics), self.base), np.arange(len(statistics))
        inner = self.features.shape[1]
        for feature, threshold, value in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(statistics), np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (statistics[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(statistics: np.ndarray, good: np.ndarray) -> QualityModel:
    """Boost trees on rows of statistics and their labels (1: good).

    Without rows, or with one class only, the model has no trees and gives
    every document the smoothed share of good labels.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if 0 < good.sum() < len(good):
        edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in statistics.T]
        width = len(edges)
        binned = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, statistics.T, strict=True)], 1)
        cell = binned + np.arange(width) * BINS
        total = np.full(len(good), base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            slope, bend = good - p, p * (1 - p)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(good), np.int64)
            for level in range(DEPTH):
                first, n = 2**level - 1, 2**level
                at = ((node - first)[:, None] * (width * BINS) + cell).ravel()
                s, b = (
                    np.bincount(at, np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(2)
                    for v in (slope, bend)
                )
                s_all, b_all = s[:, :, -1:], b[:, :, -1:]
                gain = s**2 / (b + 1) + (s_all - s) ** 2 / (b_all - b + 1) - s_all**2 / (b_all + 1)
                gain[(b < LEAST_WEIGHT) | (b_all - b < LEAST_WEIGHT)] = 0
                best = gain.reshape(n, -1).argmax(1)
                for i, (f, k) in enumerate(zip(best // BINS, best % BINS, strict=True)):
                    if gain[i, f, k] > 0 and k < len(edges[f]):
                        feature[first + i], threshold[first + i] = f, edges[f][k]
                node = 2 * node + 1 + (statistics[np.arange(len(good)), feature[node]] > threshold[node])
            leaf = node - inner
            value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
            total += value[leaf]
            trees.append((feature, threshold, value))
    parts = [np.array(x) for x in zip(*trees, strict=True)] if trees else [np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1))]
    return QualityModel(*parts, base)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning: a fifth of all ids, by checksum; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> QualityModel:
    """Learn quality from labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad; null: no
    label). At most ``sample_rows`` of them, drawn by a seeded hash of the
    id, are joined to ``docs`` (``doc_id``, ``text``); only their statistics
    reach the driver.
    """
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality")
        .limit(sample_rows)
    )

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: statistics_of(t if isinstance(t, str) else None))

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most sample_rows short rows
        .select("doc_id", "quality", measure("text").alias("statistics")).toPandas()
        .sort_values(["doc_id", "quality"], kind="stable")
    )
    known = np.stack(rows["statistics"].to_list()) if len(rows) else np.zeros((0, len(STATISTICS)))
    return grow(known, rows["quality"].to_numpy(float))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """The score of each whole text, from 0 (bad) to 1 (good); null and empty texts get the score of zeros."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.scores(np.stack([statistics_of(t if isinstance(t, str) else None) for t in texts])))

    return score(text)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of ``documents`` with a model learnt from ``labels``.

    One row per row of ``documents``, whatever its text: ``doc_id``,
    ``held_out`` (not learnt from), ``score`` and ``predicted`` (1: good).
    """
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, table(spark, tables, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, "text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= KEEP_SCORE, 1).otherwise(0)
    )
