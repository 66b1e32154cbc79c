import datetime as dt
from landfall.config import parse_source, spec_frame
from landfall.session import configure
from landfall.sources.landing import select_objects, with_interval

from tests.test_functions import _doc


def test_selection_rule(spark):
    configure(spark)
    csv = parse_source("csv", _doc())
    text = parse_source("text", _doc(**{"extract.config.file_format": "text"}))
    t = dt.datetime(2026, 2, 23, 10, 0)
    # Made-up inventory rows covering each selection rule.
    objs = spark.createDataFrame([
        (1, "b", "p/chat/2026/02/23/a.csv", t),
        (2, "b", "p/chat_archive/2026/a.csv", t),
        (3, "b", "p/chat/2026/02/23/a.CSV", t),
        (4, "b", "p/chat/2026/02/23/retry/b.txt", t),
        (5, "b", "p/chat/2026/02/23/_tmp.csv", t),
        (6, "b", "p/chat/2026/02/23/.hidden.csv", t),
        (7, "other", "p/chat/2026/02/23/a.csv", t),
        (8, "b", "p/chat/_folder/x (1) 10:00.csv", t),
        (9, "b", "q/chat/a.csv", t),
    ], "object_id long, bucket string, object_name string, updated_at timestamp")
    got = select_objects(objs, spec_frame(spark, [csv, text])).select("source_key", "object_id", "warned").collect()
    pairs = {(r["source_key"], r["object_id"]) for r in got}
    assert pairs == {("csv", 1), ("csv", 2), ("csv", 8), ("text", 1), ("text", 2), ("text", 3), ("text", 4), ("text", 8)}
    assert all(r["warned"] == (r["source_key"] == "text") for r in got)


def test_adjacent_intervals_cover_each_object_once(spark):
    configure(spark)
    spec = parse_source("s", _doc())
    base = dt.datetime(2026, 2, 23, 0, 0)
    times = [base + dt.timedelta(minutes=m, microseconds=u) for m in range(0, 60, 7) for u in (0, 1, 999999)]
    objs = spark.createDataFrame([(i, "b", f"p/chat/{i}.csv", t) for i, t in enumerate(times)],
                                 "object_id long, bucket string, object_name string, updated_at timestamp")
    out = with_interval(select_objects(objs, spec_frame(spark, [spec]))).collect()
    assert len(out) == len(times)
    for r in out:
        assert r["interval_start"] <= r["updated_at"] < r["interval_start"] + dt.timedelta(minutes=10)
        assert r["interval_start"].minute % 10 == 0 and r["interval_start"].second == 0


def test_prefixes_of_many_lengths(spark):
    configure(spark)
    prefixes = {"all": "", "p": "p", "folder": "p/chat", "deeper": "p/chat/2026", "same": "p/chat", "long": "p/chat/2026/a.csv.and.more", "q": "q/"}
    specs = [parse_source(k, _doc(**{"extract.config.prefix": p})) for k, p in prefixes.items()]
    names = ["p/chat/2026/a.csv", "p/chat_archive/a.csv", "p.csv", "q/ผ.csv", "P/chat/a.csv", ".csv", ""]
    objs = spark.createDataFrame([(i, "b", n) for i, n in enumerate(names)] + [(99, None, "p/a.csv"), (98, "b", None)],
                                 "object_id long, bucket string, object_name string")
    found = select_objects(objs, spec_frame(spark, specs))
    want = {(s.key, i) for s in specs if s.parsed for i, n in enumerate(names)
            if n.startswith(s.prefix or "") and n.endswith(".csv") and not n.rsplit("/", 1)[-1].startswith((".", "_"))}
    got = [(r.source_key, r.object_id) for r in found.collect()]
    assert set(got) == want and len(got) == len(want) > 10
