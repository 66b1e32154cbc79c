"""Hard negatives for contrastive training: vectors of another label that score close to an anchor's positives.

The search reads a block of vectors column by column (BOND: branch and bound
on decomposed data). For each anchor the columns come in the order of its
greatest components. What the columns still to come can add to a score lies
between bounds known from their least and greatest values, so most
candidates are given up before all of their components are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.text import kept_table

#: Components are scaled by this and rounded down, which makes scores whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score in percent of the positive's: at least, at most.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Vectors and anchors that one task compares with each other.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 50_000
#: Columns read between two looks at the bounds.
COLUMNS_AT_ONCE = 8


@dataclass(frozen=True)
class Block:
    """Vectors by column, with their ids and each column's least and greatest value."""

    ids: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, columns: np.ndarray) -> Block:
        wide = columns if columns.dtype == object else columns.astype(np.float64)
        return cls(ids, np.ascontiguousarray(columns), wide.min(1), wide.max(1))


def scan(block: Block, anchor: np.ndarray, still_open: Callable[[np.ndarray, object, object], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole scores of the candidates that stay open to the end.

    ``still_open`` gets the scores so far and the least and most that they
    can still gain, and tells which candidates to go on with.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    order = order[anchor[order] != 0]
    weights = anchor[order]
    ends = np.stack([weights * block.least[order], weights * block.most[order]])
    to_come = [np.concatenate([np.cumsum(e[::-1])[::-1], [0]]) for e in (ends.min(0), ends.max(0))]
    scores, alive = np.zeros(len(block.ids), block.columns.dtype), None
    weights = weights.astype(block.columns.dtype)
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        now, then = order[at : at + COLUMNS_AT_ONCE], min(at + COLUMNS_AT_ONCE, len(order))
        scores = scores + weights[at:then] @ (block.columns[now] if alive is None else block.columns[np.ix_(now, alive)])
        least, most = to_come[0][then], to_come[1][then]
        if len(scores) and scores.max() - scores.min() > most - least:  # else the bounds can't part any two
            going_on = still_open(scores, least, most)
            if 2 * np.count_nonzero(going_on) < len(scores):
                alive = np.flatnonzero(going_on) if alive is None else alive[going_on]
                scores = scores[going_on]
    return (block.ids if alive is None else block.ids[alive]), scores


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` best as (id, score): higher scores first, then smaller ids."""
    if len(ids) > 4 * n:
        near = scores >= np.partition(scores, len(scores) - n)[len(scores) - n]
        ids, scores = ids[near], scores[near]
    best = np.lexsort((ids, -scores))[:n]
    return [(int(i), int(s)) for i, s in zip(ids[best], scores[best], strict=True)]


def best_of(block: Block, anchor: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` vectors of a block that score highest."""

    def still_open(scores, least, most):
        if len(scores) <= n:
            return np.ones(len(scores), bool)
        return scores >= np.partition(scores, len(scores) - n)[len(scores) - n] + least - most

    return _first(*scan(block, anchor, still_open), n)


def best_within(block: Block, anchor: np.ndarray, windows: list[tuple[int, int]], n: int) -> list[list[tuple[int, int]]]:
    """The ``n`` vectors that score highest within each window of (least, greatest) scores."""
    bottom, top = min(low for low, _ in windows), max(high for _, high in windows)

    def still_open(scores, least, most):
        needed = []
        for low, high in windows:
            sure = scores[(scores >= low - least) & (scores <= high - most)]
            needed.append(low if len(sure) < n else np.partition(sure, len(sure) - n)[len(sure) - n] + least)
        return (scores >= max(min(needed), bottom) - most) & (scores <= top - least)

    ids, scores = scan(block, anchor, still_open)
    inside = [(scores >= low) & (scores <= high) for low, high in windows]
    return [_first(ids[i], scores[i], n) for i in inside]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    lengths = np.array([0 if v is None else v for v in vectors.combine_chunks().value_lengths().to_pylist()], np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


def _by_label(asked: pa.Table, held: pa.Table, others: bool) -> Iterator[tuple[list[int], np.ndarray, Block]]:
    """For each label: the places of its anchors, their vectors, and the block of vectors with that label or with all others."""
    width = max([0, *(v for t in (asked, held) for v in t["vector"].combine_chunks().value_lengths().to_pylist())])
    anchors, rows = _matrix(asked["vector"], width), _matrix(held["vector"], width)
    reach = [np.abs(x).max(0, initial=0).astype(object) for x in (anchors, rows)]
    if (total := sum(reach[0] * reach[1])) >= 2**53:  # beyond what floating-point numbers hold exactly
        anchors, kind = anchors.astype(object), object
    else:
        kind = np.float32 if total < 2**24 else np.float64
        anchors = anchors.astype(np.float64)
    labels = held["label"].to_numpy()
    order = np.argsort(labels, kind="stable")
    labels, ids, columns = labels[order], held["vec_id"].to_numpy()[order], rows[order].T.astype(kind)
    places: dict[int, list[int]] = {}
    for i, label in enumerate(asked["label"].to_pylist()):
        places.setdefault(label, []).append(i)
    for label, own in places.items():
        start, end = np.searchsorted(labels, [label, label + 1])
        if others:
            ids_in, columns_in = np.delete(ids, slice(start, end)), np.delete(columns, slice(start, end), axis=1)
        else:
            ids_in, columns_in = ids[start:end], columns[:, start:end]
        if len(ids_in):
            yield own, anchors[own], Block.of(ids_in, columns_in)


def _table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.table({name: pa.array(c, t) for (name, t), c in zip(schema.items(), columns, strict=True)})


def _in_blocks(asked: DataFrame, held: DataFrame, sizes: tuple[int, int], compare, schema: str) -> DataFrame:
    """Let every anchor meet every vector, a block of each at a time."""
    blocks = max(held.sparkSession.sparkContext.defaultParallelism, -(-sizes[1] // BLOCK_ROWS))
    parts = max(1, -(-sizes[0] // BLOCK_ANCHORS))

    def placed(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, every)

    held = placed(held, "block", blocks, "part", parts).groupBy("block", "part")
    return placed(asked, "part", parts, "block", blocks).groupBy("block", "part").cogroup(held).applyInArrow(compare, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, n: int) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the scaled components, of the rows that take part.

    Left out are rows without id, label or vector, those with a null or
    non-finite component, and vectors so long (2**31 after scaling) that
    scores would not fit 64 bits. Of rows that repeat an id the one with the
    least label and vector stays.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("value", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is the greatest number in Spark
    scaled = F.transform("value", lambda x: F.floor(x * SCALE))
    square = F.aggregate("value", F.lit(0.0), lambda sum_, x: sum_ + x * x * float(SCALE**2))
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), value.alias("value")).where(
        "vec_id is not null and label is not null and value is not null")
    rows = rows.where(F.when(finite, square < 2.0**61).otherwise(False)).select("vec_id", "label", scaled.alias("vector"))
    rows = kept_table(rows, "vectors")
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return rows
    single = rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v"))
    return kept_table(rows.join(repeated, "vec_id", "left_anti").unionByName(single.select("vec_id", "v.*")), "vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the hardest vectors of another label.

    ``vectors`` has ``vec_id``, ``label`` (a number) and ``embedding``;
    ``is_anchor`` picks the anchors by ``vec_id`` and ``label``. A score is
    the inner product of scaled vectors; vectors of unequal length are
    compared as if the shorter one ended in zeros. An anchor's positives are
    the POSITIVES best other vectors with its label. Its negatives for each
    are the NEGATIVES best of another label whose score is between
    LEAST_PERCENT and MOST_PERCENT of the positive's. Equal scores rank by
    smaller id. See whole_vectors for rows that take no part; an anchor
    without positives or negatives has no row. Other columns may have any
    name.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = whole_vectors(vectors)
    anchors = rows.where(is_anchor)
    sizes = anchors.count(), rows.count()
    positive = {"anchor_id": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.int64()}
    negative = positive | {"negative_id": pa.int64(), "negative_score": pa.int64()}

    def find_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found, ids = [], asked["vec_id"].to_pylist()
        for own, weights, block in _by_label(asked, held, others=False):
            for i, w in zip(own, weights, strict=True):
                found += [(ids[i], *x) for x in best_of(block, w, POSITIVES + 1) if x[0] != ids[i]]
        return _table(positive, found)

    def find_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found, ids, positives = [], asked["vec_id"].to_pylist(), asked["positives"].to_pylist()
        for own, weights, block in _by_label(asked, held, others=True):
            for i, w in zip(own, weights, strict=True):
                scores = [p["positive_score"] for p in positives[i]]
                windows = [(-(-LEAST_PERCENT * s // 100), MOST_PERCENT * s // 100) for s in scores]
                for p, best in zip(positives[i], best_within(block, w, windows, NEGATIVES), strict=True):
                    found += [(ids[i], p["positive_id"], p["positive_score"], *x) for x in best]
        return _table(negative, found)

    def ddl(schema: dict[str, pa.DataType]) -> str:
        return ", ".join(f"{name} bigint" for name in schema)

    best = _ranked(_in_blocks(anchors, rows, sizes, find_positives, ddl(positive)), ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = kept_table(anchors.join(best, "vec_id"), "anchors")
    found = _in_blocks(asked, rows, sizes, find_negatives, ddl(negative))
    found = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
