"""Ingestion over small CSV files written by the test (all text made up)."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.config import parse_source
from landfall.plans.ingest import BatchRejected, ingest_append, ingest_upsert, provision, target_info
from landfall.session import configure
from landfall.sinks import Warehouse, table_info
from landfall.sources.landing import scan_csv

from tests.test_functions import _doc

T0 = dt.datetime(2026, 2, 23, 10, 0, tzinfo=dt.timezone.utc)
HEADER = '"id","user","message","timestamp"\n'


def write(root, name, body, when, header=True):
    path = os.path.join(root, "b", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        if header:
            fh.write(HEADER)
        fh.write(body)
    us = int(when.timestamp()) * 1_000_000 + when.microsecond
    os.utime(path, ns=(us * 1000, us * 1000))
    return name, when


def inventory(spark, files):
    rows = [(i, "b", n, w.replace(tzinfo=None), ["id", "user", "message", "timestamp"]) for i, (n, w) in enumerate(files)]
    return spark.createDataFrame(rows, "object_id long, bucket string, object_name string, updated_at timestamp, header array<string>")


@pytest.fixture()
def land(tmp_path, spark):
    configure(spark)
    root = str(tmp_path / "landing")
    files = [
        write(root, "p/chat/2026/02/23/2026-02-23T10:01:00-a.csv",
              '"1","u1","hello, ""world""","2026-02-23T09:00:00Z"\n'
              '"2","","line1\r\nline2\nline3","2026-02-23 09:00:01.5"\n'
              '"007","u7","  padded  ","2026-02-23T17:00:00+08:00"\n', T0 + dt.timedelta(minutes=1)),
        write(root, "p/chat/2026/02/23/export 01 (1).csv",
              '"1","u1","hello, ""world""","2026-02-23T09:00:00Z"\n"3","u3","ผ่าน 😀","2026-02-20T00:00:00Z"\n',
              T0 + dt.timedelta(minutes=4, seconds=59, microseconds=999000)),
        write(root, "p/chat/2026/02/23/c.csv", '"4","u4","next","2026-02-23T10:05:00Z"\n', T0 + dt.timedelta(minutes=5)),
        write(root, "p/chat/2026/02/23/d.CSV", '"5","u5","upper","2026-02-23T10:05:00Z"\n', T0 + dt.timedelta(minutes=6)),
    ]
    return root, files


def spec():
    return parse_source("s", _doc(**{"dag.schedule": "*/5 * * * *"}))


def test_scan_keeps_text_exactly(spark, land):
    root, _ = land
    rows = scan_csv(spark, root, spec(), T0, T0 + dt.timedelta(minutes=5)).collect()
    by = {(r["object_name"], r["row_no"]): r for r in rows}
    a = by[("p/chat/2026/02/23/2026-02-23T10:01:00-a.csv", 2)]
    assert list(a["fields"]) == ["2", "", "line1\r\nline2\nline3", "2026-02-23 09:00:01.5"]
    assert by[("p/chat/2026/02/23/2026-02-23T10:01:00-a.csv", 1)]["fields"][2] == 'hello, "world"'
    assert by[("p/chat/2026/02/23/2026-02-23T10:01:00-a.csv", 3)]["fields"][0] == "007"
    assert by[("p/chat/2026/02/23/export 01 (1).csv", 2)]["fields"][2] == "ผ่าน 😀"
    assert len(rows) == 5 and all(r["field_count"] == 4 for r in rows)


def test_append_rerun_replaces_only_its_batch(spark, land, tmp_path):
    root, files = land
    s = spec()
    inv = inventory(spark, files)
    wh = Warehouse(spark, str(tmp_path / "wh"), catalog_prefix="t1_")
    out = ingest_append(spark, s, root, inv, wh, T0, T0 + dt.timedelta(minutes=5))
    assert out.status == "loaded" and out.files == 2 and out.rows == 5
    ingest_append(spark, s, root, inv, wh, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10))
    info = target_info(s)
    table = wh.read(info)
    assert table.count() == 6
    assert table.where(F.col("id") == "2").first()["user_id"] == ""
    # Rerun the first interval after one file lost a line: only that batch changes.
    write(root, files[1][0], '"3","u3","ผ่าน 😀","2026-02-20T00:00:00Z"\n', files[1][1])
    ingest_append(spark, s, root, inv, wh, T0, T0 + dt.timedelta(minutes=5))
    counts = Counter(r["ingestion_ts"] for r in wh.read(info).collect())
    assert counts == Counter({T0.replace(tzinfo=None): 4, (T0 + dt.timedelta(minutes=5)).replace(tzinfo=None): 1})
    # No file in an interval: nothing changes.
    assert ingest_append(spark, s, root, inv, wh, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)).status == "no_files"
    assert wh.read(info).count() == 5
    # An invalid line fails the batch and leaves the table as it was.
    write(root, files[0][0], '"9","u9","too","2026-02-23T09:00:00Z","many"\n', files[0][1])
    with pytest.raises(BatchRejected):
        ingest_append(spark, s, root, inv, wh, T0, T0 + dt.timedelta(minutes=5))
    assert wh.read(info).count() == 5
    # Header-only files empty their batch.
    write(root, files[0][0], "", files[0][1])
    write(root, files[1][0], "", files[1][1])
    ingest_append(spark, s, root, inv, wh, T0, T0 + dt.timedelta(minutes=5))
    assert [r["id"] for r in wh.read(info).collect()] == ["4"]


def test_upsert_has_no_recency_check(spark, land, tmp_path):
    root, files = land
    doc = json.loads(_doc(**{"dag.schedule": "*/5 * * * *"}))
    doc["extract"]["module_name"] = "extract.extract_txt"
    doc["extract"]["config"].update({"keys": ["id"], "order_by": "timestamp", "dst_table": "t_latest"})
    doc["tables"].append({"dataset": "d", "name": "t_latest", "type": "latest"})
    s = parse_source("u", json.dumps(doc))
    assert s.valid, s.errors
    inv = inventory(spark, files)
    wh = Warehouse(spark, str(tmp_path / "wh2"), catalog_prefix="t2_")
    info = target_info(s)
    wh.ensure_table(info)
    newer = dt.datetime(2030, 1, 1)
    seed = spark.createDataFrame([("1", "old", "x", newer), ("1", "old2", "y", newer), ("8", "keep", "k", newer)],
                                 "id string, user_id string, message string, timestamp timestamp")
    wh.replace(info, seed.select(*info.columns))
    ingest_upsert(spark, s, root, inv, wh, T0, T0 + dt.timedelta(minutes=5))
    rows = Counter((r["id"], r["user_id"], r["message"]) for r in wh.read(info).collect())
    assert rows == Counter({("1", "u1", 'hello, "world"'): 2, ("8", "keep", "k"): 1, ("2", "", "line1\r\nline2\nline3"): 1,
                            ("007", "u7", "  padded  "): 1, ("3", "u3", "ผ่าน 😀"): 1})


def test_provision_is_idempotent_and_detects_drift(spark, tmp_path):
    configure(spark)
    s = spec()
    wh = Warehouse(spark, str(tmp_path / "wh3"), catalog_prefix="t3_")
    infos = provision(wh, s)
    assert [i.name for i in infos] == ["t_load", "t_hist"]
    assert provision(wh, s) and wh.read(infos[0]).count() == 0
    drifted = parse_source("s", _doc(**{"schema_fields.message": {"name": "text", "type": "STRING", "mode": "REQUIRED"}}))
    with pytest.raises(ValueError):
        wh.ensure_table(table_info(drifted, drifted.tables[0]))
