"""How streams pass on the lines of arrived files (all rows made up)."""

import re

from landfall.config import parse_source, spec_frame
from landfall.session import configure
from landfall.sources.landing import select_objects
from landfall.streaming.jobs import arrived_lines
from tests.test_functions import _doc
from tests.test_ingest_files import T0, inventory, write


def test_arrived_lines_are_sent_between_tasks_once(spark, tmp_path, capsys):
    configure(spark)
    root = str(tmp_path / "landing")
    files = [write(root, f"p/chat/{i}.csv", f'"{i}","u","text","2026-02-23T09:00:00Z"\n', T0) for i in range(3)]
    arrived = inventory(spark, files).selectExpr("*", "'text/csv' AS content_type")
    lines = arrived_lines(spark, root, select_objects(arrived, spec_frame(spark, [parse_source("s", _doc())])), 4)
    assert sorted((r.object_id, r.row_no, r.valid) for r in lines.collect()) == [(0, 1, True), (1, 1, True), (2, 1, True)]
    # Broadcasts are off, as in joins with more objects than one would hold.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines.select("row_no", "fields").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\bfields#", capsys.readouterr().out)) == 1
