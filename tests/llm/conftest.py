import pytest

#: Rows made up for the tests: null, empty and wordless texts, copies, repeated rows and one very long text.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog."), (2, "The  quick brown fox\njumps over the lazy dog."), (3, None), (4, ""), (5, " \n\t"),
    (6, "One word"), (6, "One word"), (None, "No id here"), (7, "Straße İstanbul naïve 日本語 \x85 end"), (8, "a b c d e " * 30_000),
    *((i, " ".join(f"w{i}x{k}" for k in range(i * 7))) for i in range(9, 30)),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, f"s{(i or 0) % 4}" if (i or 0) % 5 else None, 1, 2) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, row int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
