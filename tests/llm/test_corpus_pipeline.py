"""The whole pipeline on a small corpus that the test makes up."""

import pytest

import corpus_pipeline
from landfall.llm.text import kept_table

PROSE = "On day {0} the crew of ship {0} wrote {1} short notes about the weather, the harbour of town {0} and what they ate. "
JUNK = "$$$ BUY NOW {0} !!! ### CLICK {0} $$$ | "


def prose(i):
    return "".join(PROSE.format(i, k) for k in range(6))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and bad documents, copies of the good ones, and odd rows; with columns of the names used inside."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(i), f"s{i % 3}") for i in range(60)]
    bad = [(100 + i, JUNK.format(i) * 20, "s0") for i in range(60)]
    copies = [(200 + i, "  " + prose(i).replace(" ", "\n"), "s1") for i in range(5)] + [good[7], good[7]]
    odd = [(300, None, None), (301, "", "s2"), (None, prose(61), "s2"), (302, prose(62), None)]
    rows = [(*r, "en", 1, 2, 3, 4) for r in good + bad + copies + odd]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, size int, target int, row int, copy int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = kept_table(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns
        seen[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {name: [i for i, _ in rows] for name, rows in seen.items()}
    assert set(range(60)) <= set(ids["quality classifier"]) and not set(range(100, 160)) & set(ids["quality classifier"])
    bare = ["".join((t or "").split()) for _, t in seen["exact dedup"]]
    assert len(set(bare)) == len(bare) == len({"".join((t or "").split()) for _, t in seen["quality classifier"]})
    assert set(seen["near dedup"]) <= set(seen["exact dedup"]) and set(seen["mixing"]) <= set(seen["near dedup"])
    assert max(ids["mixing"].count(i) for i in set(ids["mixing"])) <= 2


def test_repetitions_are_written_apart(spark, corpus):
    rows = [(i, prose(i), "small" if i < 40 else "large") for i in range(200)]
    mixed = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string").coalesce(1), corpus)
    parts = [[r.doc_id for r in part] for part in mixed.rdd.glom().collect()]
    repeated = sum(len(p) - len(set(p)) for p in parts)
    together = sum(a == b for p in parts for a, b in zip(p, p[1:]))
    assert repeated >= 40 and together <= repeated / 5


def test_run_packs_what_the_stages_leave(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    filled = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("kept", ["documents", "labels"])
def test_empty_tables(spark, corpus, tmp_path, kept):
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{corpus}/{name}.parquet")
        (table if name == kept else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).count()
    assert pieces == 0 if kept == "labels" else pieces > 0
