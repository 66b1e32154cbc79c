import datetime as dt

import pytest

from landfall.config import parse_source
from landfall.functions.timestamps import batch_id, interval_start, parse_instant
from landfall.session import configure

def _ts(*a):
    return dt.datetime(*a)


ACCEPTED = [
    ("2026-02-23T10:00:00Z", _ts(2026, 2, 23, 10, 0, 0)),
    ("2026-02-23 10:00:00", _ts(2026, 2, 23, 10, 0, 0)),
    ("2026-02-23T10:00:00.5Z", _ts(2026, 2, 23, 10, 0, 0, 500000)),
    ("2026-02-23T10:00:00.123456+08:00", _ts(2026, 2, 23, 2, 0, 0, 123456)),
    ("2026-02-23T10:00:00-05:30", _ts(2026, 2, 23, 15, 30, 0)),
    ("2024-02-29T00:00:00Z", _ts(2024, 2, 29)),
]
REJECTED = [
    "2026-02-30T00:00:00Z", "26/02/2026 09:29:57", "2026/02/26 09:30:13", "yesterday", "", None,
    " 2026-02-23T10:00:00Z", "2026-02-23T10:00:00Z ", "2026-02-23T10:00:00.1234567Z", "2026-02-23T25:00:00Z",
    "2026-02-23", "2026-02-23T10:00Z", "2025-02-29T00:00:00Z",
]


def test_parse_instant(spark):
    configure(spark)
    rows = [(t,) for t, _ in ACCEPTED] + [(t,) for t in REJECTED]
    got = {r["t"]: r["ts"] for r in spark.createDataFrame(rows, "t string").select("t", parse_instant("t").alias("ts")).collect()}
    for text, expected in ACCEPTED:
        assert got[text] == expected, text
    for text in REJECTED:
        assert got[text] is None, text


def test_interval_start_and_batch_id(spark):
    configure(spark)
    step = 5 * 60 * 1_000_000
    df = spark.createDataFrame(
        [(_ts(2026, 2, 23, 10, 5),), (_ts(2026, 2, 23, 10, 9, 59, 999999),), (_ts(2026, 2, 23, 10, 10),)], "t timestamp")
    out = df.select(interval_start("t", step).alias("s")).withColumn("b", batch_id("s")).collect()
    assert [r["s"] for r in out] == [_ts(2026, 2, 23, 10, 5), _ts(2026, 2, 23, 10, 5), _ts(2026, 2, 23, 10, 10)]
    assert out[0]["b"] == "20260223T100500"


def _doc(**over):
    # A made-up source document for the tests.
    doc = {
        "dag": {"id": "x", "disp_name": "X", "schedule": "*/10 * * * *"},
        "extract": {"module_name": "extract.extract_gcs", "config": {
            "bucket": "b", "prefix": "p/chat", "file_format": "csv", "dst_table": "t_load",
            "column_order": ["id", "user_id", "message", "timestamp"]}},
        "schema_fields": {
            "id": {"name": "id", "type": "STRING", "mode": "REQUIRED"},
            "message": {"name": "message", "type": "STRING", "mode": "REQUIRED"},
            "timestamp": {"name": "timestamp", "type": "TIMESTAMP", "mode": "REQUIRED"},
            "user_id": {"name": "user_id", "type": "STRING", "mode": "REQUIRED"}},
        "tables": [{"dataset": "d", "name": "t_load", "type": "load", "partition_field": "ingestion_ts"},
                   {"dataset": "d", "name": "t_hist", "type": "history", "partition_field": "timestamp"}],
    }
    for path, value in over.items():
        node = doc
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        if value is None:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    import json

    return json.dumps(doc)


@pytest.mark.parametrize("over,errors,warnings", [
    ({}, [], []),
    ({"extract.config.column_order": ["id", "sender", "message", "timestamp"]},
     ["column_not_in_schema", "field_not_in_columns"], []),
    ({"extract.config.column_order": ["id", "user_id", "message", "timestamp", "id"]}, ["duplicate_column"], []),
    ({"extract.config.dst_table": "t_hist"}, ["target_not_load"], []),
    ({"extract.config.dst_table": "nope"}, ["unknown_target"], []),
    ({"extract.module_name": "extract.other"}, ["unknown_module"], []),
    ({"extract.config.file_format": "text", "dag.disp_name": None}, [], ["format_not_csv", "no_display_name"]),
    ({"extract.module_name": "extract.extract_txt", "extract.config.dst_table": "t_hist"}, ["bad_keys", "bad_order_by"], []),
])
def test_config_rules(over, errors, warnings):
    s = parse_source("x", _doc(**over))
    assert list(s.errors) == errors
    assert list(s.warnings) == warnings
    assert s.valid == (not errors)


def test_bad_json_and_schedule():
    s = parse_source("x", "{not json")
    assert s.errors == ("bad_json",) and s.mode is None and not s.valid
    assert parse_source("x", _doc()).step_minutes == 10


def test_table_order_follows_schema_fields():
    s = parse_source("x", _doc())
    assert s.table_columns == ["id", "message", "timestamp", "user_id", "ingestion_ts"]
    assert s.column_names == ["id", "user_id", "message", "timestamp"]


@pytest.mark.parametrize("feed", ["chat", "comment"])
def test_unrolled_validity_equals_rule_arrays(spark, odd, feed):
    from pyspark.sql import functions as F

    from landfall.config import SPEC_SCHEMA, spec_row
    from landfall.functions.validity import layout_valid, record_valid
    from landfall.operators.records import CHAT_SPEC, COMMENT_SPEC, spec_columns
    from landfall.sources import tables as tb

    configure(spark)
    spec = CHAT_SPEC if feed == "chat" else COMMENT_SPEC
    recs = (tb.chat_records if feed == "chat" else tb.comment_records)(spark, odd)
    row = dict(zip(SPEC_SCHEMA.fieldNames(), spec_row(spec)))
    unrolled = layout_valid(row["n_cols"], row["required_pos"], row["ts_pos"], row["value_types"])
    got = recs.select("*", *spec_columns(spec)).select(record_valid().alias("a"), unrolled.alias("b"))
    assert got.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert got.where("a").count() > 0 and got.where("NOT a").count() > 0
