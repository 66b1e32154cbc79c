"""Property tests: the instant parser against a plain statement of the rule."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions.timestamps import parse_instant
from landfall.session import configure

FORM = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def expected(text):
    m = FORM.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7)
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh > 18 or (hh == 18 and mm > 0):
            return None
        off = dt.timedelta(hours=hh, minutes=mm)
        local = local - off if zone[0] == "+" else local + off
    return local


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


stamp = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: f"{pad}{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(1990, 2060).map(str), two(0, 13), two(0, 32), st.sampled_from(["T", " ", "t", "_"]),
    two(0, 25), two(0, 61), two(0, 61),
    st.one_of(st.just(""), st.integers(1, 8).flatmap(lambda n: st.text("0123456789", min_size=n, max_size=n).map(lambda x: "." + x))),
    st.one_of(st.just(""), st.just("Z"), st.just("z"),
              st.builds(lambda sg, hh, mm: f"{sg}{hh}:{mm}", st.sampled_from("+-"), two(0, 19), two(0, 61))),
    st.sampled_from(["", "", "", " "]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(stamp, min_size=20, max_size=60))
def test_parse_instant_matches_rule(spark, texts):
    configure(spark)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_instant("t").alias("ts")).collect()
    for r in rows:
        assert r["ts"] == expected(r["t"]), r["t"]
