"""Loads at the edges: folders that listings hide, typed fields, names by case, and local time (all rows made up)."""

import datetime as dt
import json
import re
import time

import pytest
from pyspark.sql import functions as F

from landfall.config import parse_source
from landfall.plans.ingest import BatchRejected, backfill_append, ingest_append, replay_append, scan_lines, stage_intervals, target_info
from landfall.session import configure
from landfall.sinks import TableInfo, Warehouse
from landfall.sources import landing
from landfall.sources.landing import manifest, object_folders, scan_csv
from tests.test_functions import _doc
from tests.test_ingest_files import T0, inventory, write

STEP = dt.timedelta(minutes=10)


def line(key):
    return f'"{key}","u","text","2026-02-23T09:00:00Z"\n'


def test_files_in_hidden_folders_load_once(spark, tmp_path):
    configure(spark)
    root, when = str(tmp_path / "landing"), T0 + dt.timedelta(minutes=1)
    names = ("p/chat/a.csv", "p/chat/_late/b.csv", "p/chat/_late/x/c.csv", "p/chat/_late/.y/d.csv", "p/chat/_k=v/e.csv", "p/chat/_late/_no.csv")
    files = [write(root, name, line(name), when) for name in names]
    warehouse = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="hidden_")
    source = parse_source("s", _doc())
    ingest_append(spark, source, root, inventory(spark, files), warehouse, T0, T0 + STEP)
    assert sorted(r.id for r in warehouse.read(target_info(source)).collect()) == sorted(names[:-1])


def test_only_folders_with_the_objects_of_an_interval_are_listed(spark, tmp_path, monkeypatch):
    configure(spark)
    root, source = str(tmp_path / "landing"), parse_source("s", _doc())
    files = [write(root, f"p/chat/{day}/{name}", line(f"{day}{name}"), T0 + dt.timedelta(days=day))
             for day in range(3) for name in ("a.csv", "again/b.csv", "_late/c.csv")]
    objects = manifest(spark, inventory(spark, files), source, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=3))
    assert object_folders(spark, root, objects, source) == ["p/chat/1/", "p/chat/1/_late/", "p/chat/2/", "p/chat/2/_late/"]
    gone = objects.withColumn("object_name", F.concat(F.lit("p/chat/gone/"), "object_name"))
    assert object_folders(spark, root, gone.union(objects.where("object_name like 'p/chat/1/%.csv'")), source) == ["p/chat/1/", "p/chat/1/_late/"]
    monkeypatch.setattr(landing, "MOST_FOLDERS", 2)
    assert set(object_folders(spark, root, objects, source)) == {"p/", "p/chat/1/_late/", "p/chat/2/_late/"}
    ids = [r.fields[0] for r in scan_lines(spark, root, source, inventory(spark, files), objects=False).collect()]
    assert sorted(ids) == sorted(f"{day}{name}" for day in range(3) for name in ("a.csv", "again/b.csv", "_late/c.csv"))


def test_one_task_reads_many_small_files(spark, tmp_path):
    configure(spark)
    root, source = str(tmp_path / "landing"), parse_source("s", _doc())
    files = [write(root, f"p/chat/{i}.csv", line(str(i)), T0) for i in range(300)]
    lines = scan_lines(spark, root, source, inventory(spark, files), objects=False)
    assert lines.count() == 300
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1


def test_prefixes_with_characters_that_paths_encode(spark, tmp_path):
    configure(spark)
    root, doc = str(tmp_path / "landing + 100% é"), json.loads(_doc())
    doc["extract"]["config"]["prefix"] = "p/c+h a%20t é/x y"
    source = parse_source("s", json.dumps(doc))
    names = ("p/c+h a%20t é/x y+z.csv", "p/c+h a%20t é/x y/1 %2B.csv", "p/c+h a%20t é/x+y.csv", "p/c+h a%20t é/x%20y.csv")
    files = [write(root, name, line("1"), T0) for name in names]
    assert sorted(r.object_name for r in scan_lines(spark, root, source, inventory(spark, files)).collect()) == sorted(names[:2])


def test_a_staged_batch_is_one_file_though_many_tasks_read_its_lines(spark, tmp_path):
    configure(spark)
    rows = [(["1", "u", "text", "2026-02-23T09:00:00Z"], T0 + dt.timedelta(minutes=10 * (i % 3))) for i in range(60)]
    lines = spark.createDataFrame(rows, "fields array<string>, ingestion_ts timestamp").repartition(6)
    stage_intervals(lines, parse_source("s", _doc()), str(tmp_path / "staged"))
    batches = sorted((tmp_path / "staged").glob("batch_id=*"))
    assert [len(list(b.glob("part-*"))) for b in batches] == [1, 1, 1]
    assert spark.read.parquet(str(tmp_path / "staged")).count() == 60


def test_fields_have_their_declared_types(spark, tmp_path):
    configure(spark)
    doc = json.loads(_doc())
    types = {"n": "INTEGER", "x": "FLOAT", "ok": "BOOLEAN", "day": "DATE", "cost": "NUMERIC", "note": "STRING"}
    doc["schema_fields"] = {k: {"name": k, "type": t, "mode": "NULLABLE"} for k, t in types.items()}
    doc["extract"]["config"]["column_order"] = list(types)
    source = parse_source("s", json.dumps(doc))
    root, when = str(tmp_path / "landing"), T0 + dt.timedelta(minutes=1)
    files = [write(root, "p/chat/a.csv", '"12","1.5","true","2026-02-23","0.10","12"\n,,,,,\n', when)]
    warehouse = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="typed_")
    ingest_append(spark, source, root, inventory(spark, files), warehouse, T0, T0 + STEP)
    rows = {tuple(r)[:4] + (r.cost and float(r.cost), r.note) for r in warehouse.read(target_info(source)).collect()}
    assert rows == {(12, 1.5, True, dt.date(2026, 2, 23), 0.1, "12"), (None,) * 6}
    for bad in ('"1.5",,,,,', '"x",,,,,', ',"x",,,,', ',,"x",,,', ',,,"2026-02-30",,', ',,,"2026",,', ',,,,"x",'):
        write(root, "p/chat/a.csv", bad + "\n", when)
        with pytest.raises(BatchRejected):
            ingest_append(spark, source, root, inventory(spark, files), warehouse, T0, T0 + STEP)


def test_names_that_differ_in_case_are_different_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="case_")
    infos = [TableInfo(d, t, "latest", ("id",), ("string",), None) for d in ("d", "D") for t in ("t_a", "T_a", "t_a__u1")]
    for info in infos:
        warehouse.ensure_table(info)
        warehouse.replace(info, spark.createDataFrame([(info.dataset + info.name,)], "id string"))
    assert [warehouse.read(i).first().id for i in infos] == [i.dataset + i.name for i in infos]


@pytest.fixture()
def far_from_utc(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Singapore")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_replays_do_not_depend_on_local_time(spark, tmp_path, far_from_utc):
    configure(spark)
    root = str(tmp_path / "landing")
    starts = [T0 + i * STEP for i in range(3)]
    files = [write(root, f"p/chat/{i}.csv", line(i), s + dt.timedelta(minutes=1)) for i, s in enumerate(starts)]
    objects = inventory(spark, [])
    objects = spark.createDataFrame([(i, "b", n, w, ["id"]) for i, (n, w) in enumerate(files)], objects.schema)
    runs = spark.createDataFrame([(i, "s", s, s + STEP, s) for i, s in enumerate(starts)],
                                 "run_id long, source_key string, interval_start timestamp, interval_end timestamp, queued_at timestamp")
    warehouse = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="zone_")
    source = parse_source("s", _doc())
    table = warehouse.read
    assert {r.status for r in replay_append(spark, source, root, objects, warehouse, runs).collect()} == {"loaded"}
    assert table(target_info(source)).count() == 3
    # A file without lines empties its batch, which the backfill finds by the batch's start.
    write(root, files[1][0], "", files[1][1])
    backfill_append(spark, source, root, objects, warehouse, starts[0], starts[-1] + STEP)
    stamps = table(target_info(source)).select("id", F.unix_micros("ingestion_ts").alias("at")).collect()
    assert {(r.id, r.at) for r in stamps} == {(str(i), int(starts[i].timestamp()) * 1_000_000) for i in (0, 2)}


def test_names_are_not_cut_out_of_the_path_for_each_line(spark, tmp_path, capsys):
    configure(spark)
    root, source = str(tmp_path / "landing"), parse_source("s", _doc())
    # The second object's name holds the path of the folder and the prefix again, but doesn't start with the prefix.
    names = ("p/chat/a.csv", f"q{root}/b/p/chat/b.csv", "p/other.csv", "p/chat/_c.csv", "p/chat/d.txt", "p/chat.csv")
    files = [write(root, name, line(name), T0) for name in names]
    lines = scan_csv(spark, root, source, line_numbers=False, folders=[""])
    assert len(files) == 6 and sorted(r.object_name for r in lines.collect()) == ["p/chat.csv", "p/chat/a.csv"]
    lines.select("fields").explain()
    assert "substr(" not in capsys.readouterr().out


def test_a_backfill_keeps_only_what_it_loads(spark, tmp_path, monkeypatch, capsys):
    configure(spark)
    root, source = str(tmp_path / "landing"), parse_source("s", _doc())
    files = [write(root, f"p/chat/{i}.csv", line(i), T0 + i * STEP) for i in range(3)]
    monkeypatch.setattr(Warehouse, "write_batches", lambda warehouse, info, rows: rows.explain())
    backfill_append(spark, source, root, inventory(spark, files), Warehouse(spark, str(tmp_path / "tables"), catalog_prefix="kept_"), T0, T0 + 3 * STEP)
    kept = re.findall(r"InMemoryRelation \[([^\]]*fields#[^\]]*)\]", capsys.readouterr().out)
    assert kept and all(re.sub(r"#\d+", "", k) == "fields, valid, ingestion_ts" for k in kept)
