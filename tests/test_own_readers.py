"""Sources whose files need a reader of their own, over small files written by the test (all text made up)."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from landfall.config import parse_source
from landfall.plans.ingest import backfill_sources, target_info
from landfall.session import configure
from landfall.sinks import Warehouse
from tests.test_functions import _doc
from tests.test_ingest_files import T0, inventory, write


def read_lines(files, folders):
    return files.text(folders).select(F.from_json("value", "array<string>").alias("fields"), "_metadata.file_path", "_metadata.file_modification_time")


def source(key, module, prefix):
    changes = {"dag.schedule": "*/5 * * * *", "extract.module_name": module, "extract.config.prefix": prefix}
    return parse_source(key, _doc(**changes), own_readers=True)


@pytest.fixture()
def loaded(spark, tmp_path):
    configure(spark)
    root, time = str(tmp_path / "landing"), "2026-02-23T09:00:00Z"

    def lines(*records):
        return "".join((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in records)

    files = [
        write(root, "json/a: 1.csv", lines(["1", "u1", 'a "quoted", text\nof two lines', time], ["2", "", "é", time]), T0, header=False),
        write(root, "json/_b.csv", lines(["9", "u9", "hidden", time]), T0, header=False),
        write(root, "json/c.csv", lines(["3", "u3", "good", time], ["4", "u4", "a field too many", time, "x"]), T0 + timedelta(minutes=5), header=False),
        write(root, "json/d.csv", lines("no record at all"), T0 + timedelta(minutes=10), header=False),
        write(root, "json/e.csv", lines(["5", "u5", "later", time]), T0 + timedelta(minutes=15), header=False),
        write(root, "csv/a.csv", f'"1","u1","plain","{time}"\n', T0),
    ]
    specs = {s.key: s for s in (source("lost", "my.missing", "csv/"), source("lines", "my.lines", "json/"), source("plain", "extract.extract_gcs", "csv/"))}
    outcomes = {}
    tables = {}
    for key, spec in specs.items():
        warehouse = Warehouse(spark, str(tmp_path / key), catalog_prefix=f"r{os.getpid()}_{abs(hash(str(tmp_path))) % 10**8}_{key}_")
        done = backfill_sources(spark, {key: spec}, root, inventory(spark, files), warehouse, T0, T0 + timedelta(hours=1), {"my.lines": read_lines})
        outcomes[key] = [(o.status, o.files, o.rows, o.invalid_rows) for o in done]
        tables[key] = sorted((r["id"], r["message"]) for r in warehouse.read(target_info(spec)).collect())
    return outcomes, tables


def test_named_reader_shares_selection_checks_and_batches(loaded):
    outcomes, tables = loaded
    assert tables["lines"] == [("1", 'a "quoted", text\nof two lines'), ("2", "é"), ("5", "later")]
    assert outcomes["lines"] == [("loaded", 4, 6, 2)]


def test_missing_reader_is_reported_and_loads_nothing(loaded):
    outcomes, tables = loaded
    assert outcomes["lost"] == [("no_reader", None, None, None)] and tables["lost"] == []
    assert tables["plain"] == [("1", "plain")]


def test_unknown_modules_stay_errors_without_own_readers():
    doc = _doc(**{"extract.module_name": "my.lines"})
    assert "unknown_module" in parse_source("s", doc).errors and parse_source("s", doc, own_readers=True).mode == "append"
    assert "unknown_module" in parse_source("s", _doc(**{"extract.module_name": None}), own_readers=True).errors
