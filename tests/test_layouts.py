"""A source whose files gain a column (all rows are made up)."""

import datetime as dt
import json

import pytest

from landfall.config import parse_source
from landfall.plans.ingest import backfill_append, provision, target_info
from landfall.plans.layouts import add_new_columns, backfill_layouts
from landfall.session import configure
from landfall.sinks import Warehouse, table_info
from tests.test_functions import _doc
from tests.test_ingest_files import T0, inventory, write

STEP = dt.timedelta(minutes=5)


def documents(mode="NULLABLE", kind="STRING"):
    old = json.loads(_doc(**{"dag.schedule": "*/5 * * * *"}))
    old["tables"].append({"dataset": old["tables"][0]["dataset"], "name": "t_newest", "type": "latest"})
    new = json.loads(json.dumps(old))
    new["extract"]["config"]["column_order"].append("channel")
    new["schema_fields"]["channel"] = {"name": "channel", "type": kind, "mode": mode}
    return parse_source("s", json.dumps(old)), parse_source("s", json.dumps(new))


def test_tables_gain_the_column(spark, tmp_path):
    configure(spark)
    old, new = documents()
    root, at = str(tmp_path / "landing"), [T0 + i * STEP + dt.timedelta(minutes=1) for i in range(4)]
    line = '"{}","u","text","2026-02-23T09:00:00Z"{}\n'
    files = inventory(spark, [
        write(root, "p/chat/a.csv", line.format("1", ""), at[0]), write(root, "p/chat/b.csv", line.format("2", ',"early"'), at[1]),
        write(root, "p/chat/c.csv", line.format("3", ',"web"') + line.format("4", ","), at[2]), write(root, "p/chat/d.csv", line.format("5", ""), at[3])])
    tables, change = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="layouts_"), T0 + 2 * STEP
    provision(tables, old)
    backfill_append(spark, old, root, files, tables, T0, change)
    newest = table_info(old, old.table_of_type("latest"))
    tables.replace(newest, tables.read(target_info(old)).drop("ingestion_ts"))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "tables").rglob("*.parquet")}
    for _ in range(2):
        add_new_columns(tables, new)
    assert before == {p: p.stat().st_mtime_ns for p in (tmp_path / "tables").rglob("*.parquet")}

    def rows():
        return sorted((r.id, r.channel) for r in tables.read(target_info(new)).collect())

    assert rows() == [("1", None)]
    assert [(r.id, r.channel) for r in tables.read(table_info(new, new.table_of_type("latest"))).collect()] == [("1", None)]
    # Each file is read by the layout of its time: a fifth field is wrong before the change, and its lack after it.
    for start in (change, T0, T0):
        backfill_layouts(spark, [(None, old), (change, new)], root, files, tables, start, T0 + 4 * STEP)
        assert rows() == [("1", None), ("3", "web"), ("4", None)]


def test_changes_that_old_rows_cannot_follow(spark, tmp_path):
    configure(spark)
    old, required = documents("REQUIRED")
    tables = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="layouts2_")
    with pytest.raises(ValueError, match="NULLABLE"):
        backfill_layouts(spark, [(None, old), (T0, required)], "", None, tables, T0, T0 + STEP)
    with pytest.raises(ValueError, match="begin with"):
        backfill_layouts(spark, [(None, old), (T0 + STEP / 2, documents()[1])], "", None, tables, T0, T0 + STEP)
    add_new_columns(tables, required)
    for other in (old, documents(kind="DATE")[1]):
        with pytest.raises(ValueError, match="lose or change"):
            add_new_columns(tables, other)
