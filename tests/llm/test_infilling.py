"""Fill-in-the-middle texts against a plain statement of the rule."""

import hashlib
import re
from collections import Counter

from landfall.llm import infilling
from tests.llm.conftest import ROWS

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    marked = [(i, f"text {i} with <{m}> inside") for i, m in enumerate("PSM", 100)]
    rows = [*ROWS, *marked, *((i, f" one\n\ntwo  {i} \t") for i in range(200, 300)), (300, "\n" * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n int").repartition(3)
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored()).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(expected(*r) for r in rows)
    assert Counter((r.doc_id, r.back) for r in found) == Counter((i, t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_rows(no_docs):
    assert infilling.fill_in_middle(no_docs).collect() == []
