import datetime as dt
import math
import random
from collections import Counter

from landfall.operators.heavy import heavy_hitters
from landfall.operators.latest import latest_per_key, merge_by_key
from landfall.operators.percentiles import exact_percentiles
from landfall.operators.sessions import sessionize
from landfall.session import configure

BASE = dt.datetime(2026, 2, 23)
GAP = dt.timedelta(minutes=30)


def brute_sessions(events):
    out = []
    by_user = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start, prev, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - prev > GAP:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return Counter(out)


def test_sessions_match_brute_force(spark):
    configure(spark)
    rng = random.Random(7)
    events = []
    for u in ["u1", "u2", " u1", "007", "7"]:
        t = BASE
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([dt.timedelta(0), GAP, GAP + dt.timedelta(microseconds=1),
                             dt.timedelta(minutes=rng.randint(1, 90)), dt.timedelta(hours=5)])
            events.append((u, t))
    df = spark.createDataFrame(events, "user_id string, ts timestamp")
    got = sessionize(df, "user_id", "ts", gap_us=30 * 60 * 1_000_000).collect()
    assert Counter((r["user_id"], r["session_start"], r["session_end"], r["events"]) for r in got) == brute_sessions(events)


def test_exact_percentiles_nearest_rank(spark):
    rng = random.Random(3)
    rows = [("a", rng.uniform(-50, 5000)) for _ in range(997)] + [("b", 1.0)] * 5 + [("b", 2.0)] * 5 + [("c", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], 7.0).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert got[g][name] == vals[max(1, math.ceil(q * len(vals))) - 1], (g, name)
        assert got[g]["rows"] == len(vals)


def test_heavy_hitters_exact_counts(spark):
    rng = random.Random(5)
    rows = [("s", "hot")] * 3000 + [("s", "warm")] * 120 + [("s", f"u{rng.randint(0, 4000)}") for _ in range(6000)]
    rows += [("t", "x")] * 10 + [("t", "y")] * 990
    df = spark.createDataFrame(rows, "g string, u string").repartition(7)
    got = {(r["g"], r["u"]): (r["count"], r["total"]) for r in heavy_hitters(df, "g", "u", 0.01).collect()}
    exact = Counter(rows)
    totals = Counter(g for g, _ in rows)
    expected = {k: (c, totals[k[0]]) for k, c in exact.items() if c >= 0.01 * totals[k[0]]}
    assert got == expected


def test_latest_per_key_ignores_partitioning(spark):
    t = BASE
    rows = [("k", t, "b", "x"), ("k", t, "a", "y"), ("k", t - GAP, "z", "z"), ("j", t, "m", "m"), ("j", t, "m", "m")]
    df = spark.createDataFrame(rows, "id string, ts timestamp, user_id string, text string")
    one = latest_per_key(df, ["id"], ["ts", "user_id", "text"], ["ts", "user_id", "text"]).collect()
    many = latest_per_key(df.repartition(5), ["id"], ["ts", "user_id", "text"], ["ts", "user_id", "text"]).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many)) == [("j", t, "m", "m"), ("k", t, "b", "x")]


def test_merge_by_key_copies_and_inserts(spark):
    t = BASE
    target = spark.createDataFrame([("1", "a", t), ("1", "b", t), ("2", "c", t), ("007", "d", t)],
                                   "id string, v string, ts timestamp")
    batch = spark.createDataFrame([("1", "new", t - GAP), ("7", "seven", t), ("3", "three", t)],
                                  "id string, v string, ts timestamp")
    got = Counter(map(tuple, merge_by_key(target, batch, ["id"]).collect()))
    assert got == Counter([("1", "new", t - GAP), ("1", "new", t - GAP), ("2", "c", t), ("007", "d", t),
                           ("7", "seven", t), ("3", "three", t)])
