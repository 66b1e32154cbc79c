"""Stop and restart an append stream at given instants, and show that every file was delivered exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config import INGESTION_TS, SourceSpec
from landfall.functions.timestamps import to_instant
from landfall.plans.ingest import interval_summary, scan_lines, target_info, with_batch
from landfall.sinks import Warehouse
from landfall.sources.landing import manifest
from landfall.streaming.jobs import processed_files, stream_append


def run_with_restarts(spark: SparkSession, spec: SourceSpec, root: str, feed: str, warehouse: Warehouse, work: str,
                      restarts: Sequence, arrive_before: Callable[[object], None]) -> list[tuple[object, int]]:
    """Run the stream up to each restart, and then to the end.

    ``arrive_before`` is called with each instant, and at last with None, and
    lets the feed announce what arrived before it. Returns each restart with
    the last micro-batch that came before it, -1 if none did.
    """
    stops = []
    for at in [*sorted(restarts, key=to_instant), None]:
        arrive_before(at)
        stream_append(spark, spec, root, feed, warehouse, work)
        if at is not None:
            last = processed_files(spark, work).agg(F.max("epoch").alias("epoch")).first()["epoch"]
            stops.append((at, -1 if last is None else last))
    return stops


def restart_audit(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, warehouse: Warehouse,
                  processed: DataFrame, stops: Sequence[tuple[object, int]]) -> DataFrame:
    """Per restart and schedule interval, the files processed before and after it against what landed.

    Files count as often as ``processed``, the stream's own record, holds
    them. What the load table should hold is counted from the landing files:
    all lines of an interval, or none if one is invalid.
    """
    files = with_batch(manifest(spark, inventory, spec), spec)
    landed = interval_summary(with_batch(scan_lines(spark, root, spec, inventory, objects=False), spec), files)
    expected = F.when(F.col("invalid_rows") == 0, F.col("rows")).otherwise(0).cast("long")
    landed = landed.select("interval_start", F.col("files").alias("files_landed"), expected.alias("expected_rows"))
    loaded = warehouse.read(target_info(spec)).groupBy(F.col(INGESTION_TS).alias("interval_start")).agg(F.count("*").alias("loaded_rows"))
    done = with_batch(processed, spec).withColumnRenamed(INGESTION_TS, "interval_start")
    each = []
    for at, last in stops:
        counts = done.groupBy("interval_start").agg(
            F.count_if(F.col("epoch") <= last).alias("files_before"), F.count_if(F.col("epoch") > last).alias("files_after"))
        each.append(landed.join(counts, "interval_start", "left").withColumn("restart_at", F.lit(to_instant(at))))
    rows = reduce(DataFrame.unionByName, each).join(loaded, "interval_start", "left").na.fill(0, ["files_before", "files_after", "loaded_rows"])
    once = (F.col("files_before") + F.col("files_after") == F.col("files_landed")) & (F.col("loaded_rows") == F.col("expected_rows"))
    return rows.select("restart_at", "interval_start", "files_landed", "files_before", "files_after", "expected_rows", "loaded_rows",
                       once.alias("exactly_once"))
