"""Load tables whose days were compacted into one file each (all rows are made up)."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from landfall.plans.jobs import select_batch
from landfall.session import configure
from landfall.sinks import TableInfo, Warehouse

INFO = TableInfo("d", "t_load", "load", ("id", "ingestion_ts"), ("string", "timestamp"), "ingestion_ts")
DAY = dt.datetime(2026, 2, 23)
BATCHES = {DAY: ["a", "a", "b"], DAY + dt.timedelta(minutes=5): ["c"], DAY + dt.timedelta(hours=23): ["d", None],
           DAY + dt.timedelta(days=1): ["e"], DAY + dt.timedelta(days=2): ["f"], DAY + dt.timedelta(days=2, hours=1): ["f"]}


class Table:
    def __init__(self, spark, folder):
        configure(spark)
        self.spark, self.folder, self.sessions = spark, folder, 0
        self.reopen()
        self.warehouse.ensure_table(INFO)
        self.write(BATCHES)

    def reopen(self):
        """What a new session sees: the same files under catalog names that nothing was registered with."""
        self.sessions += 1
        self.warehouse = Warehouse(self.spark, str(self.folder), f"c{abs(hash(str(self.folder))) % 10**8}_{self.sessions}_")
        self.warehouse.ensure_dataset("d")

    def frame(self, batches):
        return self.spark.createDataFrame([(i, at) for at, ids in batches.items() for i in ids], "id string, ingestion_ts timestamp")

    def write(self, batches, add=False):
        self.warehouse.write_batches(INFO, self.frame(batches), add)

    def rows(self):
        return Counter(map(tuple, self.warehouse.read(INFO).collect()))

    def files_per_day(self):
        rows = self.warehouse.read_with_partitions(INFO).groupBy("p_date").agg(F.count_distinct(F.col("_metadata.file_path")))
        return [n for _, n in sorted(map(tuple, rows.collect()))]

    def data_files(self):
        return {p: p.stat().st_mtime_ns for p in Path(self.folder).rglob("*.parquet")}


def counted(batches):
    return Counter((i, at) for at, ids in batches.items() for i in ids)


@pytest.fixture()
def table(spark, tmp_path):
    return Table(spark, tmp_path)


def test_a_file_a_day_and_nothing_to_do_again(table):
    assert table.files_per_day() == [3, 1, 2]
    table.warehouse.compact(INFO)
    assert table.files_per_day() == [1, 1, 1] and table.rows() == counted(BATCHES)
    before = table.data_files()
    table.warehouse.compact(INFO)
    table.reopen()
    table.warehouse.compact(INFO)
    assert table.data_files() == before and table.rows() == counted(BATCHES)
    # A query that names the table sees the same rows.
    named = table.spark.table(table.warehouse.qualified("d", "t_load")).select("id", "ingestion_ts")
    assert Counter(map(tuple, named.collect())) == counted(BATCHES)


def test_batches_stay_replaceable(table):
    table.warehouse.compact(INFO)
    late, first = DAY + dt.timedelta(minutes=10), DAY
    table.write({first: ["new"], late: ["g", "g"], DAY + dt.timedelta(days=1): ["e2"]})
    want = BATCHES | {first: ["new"], late: ["g", "g"], DAY + dt.timedelta(days=1): ["e2"]}
    assert table.rows() == counted(want) and table.files_per_day() == [1, 1, 1]
    table.write({late: ["h"]}, add=True)
    want[late] = ["g", "g", "h"]
    assert table.rows() == counted(want)
    assert sorted(r.id for r in select_batch(table.warehouse, INFO, late).collect()) == ["g", "g", "h"]
    table.warehouse.clear_batch(INFO, late)
    table.warehouse.clear_batch(INFO, DAY + dt.timedelta(hours=5))
    del want[late]
    assert table.rows() == counted(want)
    for at in (DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=2, hours=1)):
        table.warehouse.clear_batch(INFO, at)
        del want[at]
    assert table.rows() == counted(want)


@pytest.mark.parametrize("step", ["_write_text", "_empty_partitions"])
@pytest.mark.parametrize("reopen", [False, True])
def test_stop_midway_loses_and_repeats_nothing(table, monkeypatch, step, reopen):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.warehouse.compact(INFO)
    if reopen:
        table.reopen()
    assert table.rows() == counted(BATCHES)
    table.warehouse.compact(INFO)
    assert table.rows() == counted(BATCHES) and table.files_per_day() == [1, 1, 1]
