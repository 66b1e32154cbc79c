"""Hard negatives against every pair of vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector int, rank int"


def every_pair(rows, anchors):
    """The rule stated over whole numbers of any size."""
    usable = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        one = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        usable[i] = min(one, usable.get(i, one))
    found = []
    for a in sorted(set(anchors) & set(usable)):
        label, vector = usable[a]
        score = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label and i != a][:5]:
            near = [i for i in order if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[:3], 1)]
    return sorted(found)


def check(spark, rows):
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(3)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = sorted(map(tuple, found.collect()))
    assert found == every_pair(rows, [r[0] for r in rows if r[0] is not None and r[0] % 5 == 0])
    return found


@pytest.mark.parametrize("blocks", [(50_000, 32_768), (7, 20)])
def test_random_vectors(spark, monkeypatch, blocks):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", blocks[0])
    monkeypatch.setattr(mining, "BLOCK_ROWS", blocks[1])
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(4, 24))
    rows = []
    for i in range(300):
        label = int(chance.integers(4))
        vector = centres[label] * chance.uniform(0, 0.2) + chance.normal(size=24) * 0.1
        rows.append((i, vector.tolist(), label))
    assert check(spark, rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [0.5, 0.5], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1), (3, [0.4, 0.4], 2), (4, [0.4, 0.4], 2), (5, [0.0, 0.0], 2),
        (6, None, 1), (7, [0.1, None], 1), (8, [0.1, nan], 2), (9, [inf, 0.1], 2), (10, [0.5, 0.5], None), (None, [0.5, 0.5], 1),
        (11, [], 1), (12, [0.3], 2), (13, [0.3, 0.1, 0.9], 3), (15, [-0.5, -0.5], 1), (20, [0.2, 0.2], 1), (20, [0.1, 0.2], 1),
        (20, [0.1, 0.2], 1), (25, [90000.0, 0.25], 1), (26, [70000.0, 3.0], 2), (27, [80000.0, 2.0], 1),
    ]
    assert check(spark, rows)
    assert check(spark, rows[:2]) == check(spark, []) == []


def test_vectors_too_long_for_scores_take_no_part(spark):
    rows = [(0, [0.5], 1), (1, [0.5], 1), (2, [0.4], 2)]
    assert check(spark, rows) == sorted(map(tuple, mining.hard_negatives(
        spark.createDataFrame([(*r, 0, 0) for r in [*rows, (3, [1e30], 1)]], SCHEMA), F.col("vec_id") == 0).collect()))
