"""Retries after failed writes, and sources that must not stop each other."""

from datetime import datetime, timedelta, timezone

from landfall.config import parse_source
from landfall.functions.timestamps import batch_id_text, to_instant
from landfall.sinks import TableInfo, Warehouse


def test_offsets_name_the_same_instant():
    local = datetime(2026, 2, 25, 1, 25, tzinfo=timezone(timedelta(hours=8)))
    for value in ("2026-02-25T01:25+08:00", local, "2026-02-24T17:25Z"):
        assert to_instant(value).strftime("%Y-%m-%d %H:%M") == "2026-02-24 17:25"
        assert batch_id_text(value) == "20260224T172500"


def test_malformed_documents_are_reported():
    for text in ('{"extract": ["x"]}', '{"extract": {"config": 3}}', '{"schema_fields": {"id": "STRING"}}', '{"dag": 1}'):
        assert parse_source("made_up", text).errors == ("bad_json",)


def test_replace_after_an_unfinished_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="retry_")
    info = TableInfo("made_up", "target", "latest", ("id",), ("string",), None)
    warehouse.ensure_table(info)
    version = warehouse.replace(info, spark.createDataFrame([("a",)], "id string"))
    left = tmp_path / "tables" / "made_up" / "target" / f"v{version + 1:06d}"
    left.mkdir()
    (left / "part-0").write_text("cut off")
    warehouse.replace(info, spark.createDataFrame([("b",)], "id string"))
    assert [r.id for r in warehouse.read(info).collect()] == ["b"]
