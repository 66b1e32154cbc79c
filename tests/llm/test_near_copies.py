"""Near copies against all pairs of sets, and fast similarity sketches."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import minhash
from tests.llm.conftest import ROWS


def exact_groups(rows, words_each):
    """Set size and group of every row, from every pair of sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words_each, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {g: min((i is None, i) for (i, _), h in zip(rows, group, strict=True) if h == g)[1] for g in group}
    return Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), len(set(group))


def check(spark, rows, words_each=5):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, set int, bands string").repartition(3)
    found = minhash.near_copies(docs, words_each).collect()
    want, groups = exact_groups(rows, words_each)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.kept for r in found) == groups
    assert all(r.doc_id == r.component_id for r in found if r.kept)


def test_odd_rows(spark):
    check(spark, ROWS)


def test_no_rows(no_docs):
    assert minhash.near_copies(no_docs).collect() == []


@pytest.mark.parametrize("block", [1000, 7])
def test_group_of_copies_edited_to_different_degrees(spark, monkeypatch, block):
    """Many copies are near the original, some only near each other, and some near none."""
    monkeypatch.setattr(minhash, "SETS_AT_ONCE", block)
    chance, rows = np.random.default_rng(5), []
    for text in range(2):
        words = [f"t{text}w{i}" for i in range(120)]
        for copy in range(60):
            edited = list(words)
            for i in chance.choice(120, chance.integers(0, 9), replace=False):
                edited[i] = f"new{chance.integers(10**9)}"
            rows.append((len(rows), " ".join(edited)))
            if copy % 9 == 0:
                edited[int(chance.integers(120))] = "again"
                rows.append((len(rows), " ".join(edited)))
    check(spark, rows, 4)


def test_sketch_agrees_as_often_as_sets_overlap():
    chance = np.random.default_rng(6)
    for size, shared in ((1, 1), (3, 2), (40, 30), (3000, 2400)):
        agreed = []
        for _ in range(60):
            every = chance.integers(0, 2**63, 2 * size - shared).astype(np.uint64)
            a, b = (minhash.sketch(np.unique(x)) for x in (every[:size], every[size - shared :]))
            assert len(a) == len(b) == minhash.BANDS * minhash.BAND_ROWS
            agreed.append(np.mean(a == b))
        assert np.mean(agreed) == pytest.approx(shared / (2 * size - shared), abs=0.05)
