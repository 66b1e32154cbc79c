"""Load tables after producers overwrote, moved and removed files (all rows are made up)."""

import datetime as dt

import pytest

from landfall.config import parse_source
from landfall.plans.ingest import backfill_append, target_info
from landfall.plans.rewritten import sync_rewritten
from landfall.session import configure
from landfall.sinks import Warehouse
from tests.test_functions import _doc
from tests.test_ingest_files import T0, inventory, write

STEP = dt.timedelta(minutes=5)


def line(key, text="text"):
    return f'"{key}","u","{text}","2026-02-23T09:00:00Z"\n'


@pytest.mark.parametrize("compacted", [False, True])
def test_table_follows_the_files(spark, tmp_path, compacted):
    configure(spark)
    root, spec = str(tmp_path / "landing"), parse_source("s", _doc(**{"dag.schedule": "*/5 * * * *"}))
    at = [T0 + i * STEP + dt.timedelta(minutes=1) for i in range(8)]
    bad = '"9","u",,"2026-02-23T09:00:00Z"\n'
    files = {"moved": (line("1"), at[0]), "kept": (line("2") + line("2"), at[1]), "beside": (line("3"), at[1]),
             "blocking": (bad, at[2]), "blocked": (line("4"), at[2]), "spoilt": (line("5"), at[3]), "gone": (line("6"), at[4]),
             "untouched": (line("7"), at[5])}

    def land(files):
        return inventory(spark, [write(root, f"p/chat/{name}.csv", body, when) for name, (body, when) in files.items()])

    def texts(warehouse):
        return sorted((r.id, r.message, r.ingestion_ts) for r in warehouse.read(info).collect())

    info, span = target_info(spec), (T0, T0 + 10 * STEP)
    tables = Warehouse(spark, str(tmp_path / "tables"), catalog_prefix=f"sync{int(compacted)}_")
    loaded = land(files)
    backfill_append(spark, spec, root, loaded, tables, *span)
    assert [t[0] for t in texts(tables)] == ["1", "2", "2", "3", "5", "6", "7"]
    if compacted:
        tables.compact(info)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "tables").rglob("*T102500/*.parquet")}
    files |= {"moved": (line("1", "new"), at[6]), "beside": (line("3", "new"), at[1] + dt.timedelta(seconds=9)),
              "blocking": (line("9", "mended"), at[7]), "spoilt": (bad, at[3] + dt.timedelta(seconds=9))}
    del files["gone"]
    (tmp_path / "landing/b/p/chat/gone.csv").unlink()
    present = land(files)
    fresh = Warehouse(spark, str(tmp_path / "fresh"), catalog_prefix=f"fresh{int(compacted)}_")
    backfill_append(spark, spec, root, present, fresh, *span)
    for _ in range(2):
        sync_rewritten(spark, spec, root, loaded, present, tables)
        assert texts(tables) == texts(fresh)
        assert [t[:2] for t in texts(tables)] == [("1", "new"), ("2", "text"), ("2", "text"), ("3", "new"), ("4", "text"), ("7", "text"), ("9", "mended")]
    if not compacted:
        assert untouched and untouched == {p: p.stat().st_mtime_ns for p in untouched}
    sync_rewritten(spark, spec, root, present, present, tables)
    assert texts(tables) == texts(fresh)
