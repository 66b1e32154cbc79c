"""The change feed of the latest table, over made-up messages."""

import datetime as dt

from landfall.plans.changes import changes_info, latest_changes, publish_changes
from landfall.session import configure
from landfall.sinks import TableInfo, Warehouse

T0 = dt.datetime(2026, 2, 23, 10, 0)
SCHEMA = "id string, message string, timestamp timestamp, user_id string, ingestion_ts timestamp"


def row(i, message, minute, batch, user="u"):
    return i, message, T0 + dt.timedelta(minutes=minute), user, T0 + dt.timedelta(hours=batch)


ROWS = [
    row("a", "first", 0, 1), row("a", "first", 0, 1), row("a", "first", 0, 2),  # sent again unchanged
    row("a", "edited", 5, 3), row("a", "between", 3, 4), row("a", "edited ", 5, 5),  # late version; padding is a change
    row("b", "x", 1, 2), row("b", "y", 2, 2), row("b", "y", 2, 3, "v"),
]


def found(df):
    return sorted((r["id"], (r["ingestion_ts"] - T0).seconds // 3600, r["change"], r["message"], r["user_id"]) for r in df.collect())


WANT = [("a", 1, "insert", "first", "u"), ("a", 3, "update", "edited", "u"), ("a", 5, "update", "edited ", "u"),
        ("b", 2, "insert", "y", "u"), ("b", 3, "update", "y", "v")]


def test_changes_of_each_batch(spark):
    load = spark.createDataFrame(ROWS, SCHEMA)
    assert found(latest_changes(load)) == WANT
    assert found(latest_changes(load, T0 + dt.timedelta(hours=3))) == [w for w in WANT if w[1] >= 3]
    assert found(latest_changes(load.limit(0))) == []


def test_publishing_again_replaces(spark, tmp_path):
    configure(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"), catalog_prefix=f"changes{abs(hash(str(tmp_path))) % 10**8}_")
    info = changes_info(TableInfo("d", "latest", "latest", ("id",), ("string",), None))
    publish_changes(wh, info, spark.createDataFrame(ROWS[:7], SCHEMA))
    for _ in range(2):
        publish_changes(wh, info, spark.createDataFrame(ROWS, SCHEMA), T0 + dt.timedelta(hours=2))
        assert found(wh.read(info)) == WANT
    # The third batch is delivered again without its rows: what it had changed is withdrawn.
    publish_changes(wh, info, spark.createDataFrame([r for r in ROWS if r[4] != T0 + dt.timedelta(hours=3)], SCHEMA), T0 + dt.timedelta(hours=3))
    assert found(wh.read(info)) == [WANT[0], ("a", 4, "update", "between", "u"), WANT[2], WANT[3]]
