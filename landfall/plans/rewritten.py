"""Bring a load table in line with files that were overwritten, moved or removed after they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config import INGESTION_TS, SourceSpec
from landfall.plans.ingest import backfill_append, target_info, with_batch
from landfall.sinks import Warehouse
from landfall.sources.landing import manifest


def changed_intervals(spark: SparkSession, spec: SourceSpec, loaded: DataFrame, present: DataFrame, anchor_us: int = 0) -> DataFrame:
    """``interval_start`` of each interval whose files differ between two inventories of the store.

    An overwritten object has a new modification time, so it leaves one
    interval and comes to another, or changes the one that it is in.
    """
    def files(inventory: DataFrame, side: int) -> DataFrame:
        mine = with_batch(manifest(spark, inventory, spec), spec, anchor_us=anchor_us)
        return mine.select(F.col(INGESTION_TS).alias("interval_start"), "object_name", "updated_at", F.lit(side).alias("side"))

    both = files(loaded, 1).unionByName(files(present, -1))
    differ = both.groupBy("interval_start", "object_name", "updated_at").agg(F.sum("side").alias("surplus")).where("surplus != 0")
    return differ.select("interval_start").distinct()


def sync_rewritten(spark: SparkSession, spec: SourceSpec, root: str, loaded: DataFrame, present: DataFrame, warehouse: Warehouse,
                   anchor_us: int = 0) -> DataFrame:
    """Withdraw the rows of content that is gone, load what replaced it, and return the load table.

    ``loaded`` is the object inventory at the time of loading and ``present``
    the one that the files under ``root`` have now. Only intervals whose files
    differ are loaded again; one that lost its last file, or that now holds an
    invalid line, is left without rows. The table then equals a load of the
    present files into an empty one. A job that stops midway is finished by
    running it again, and one more run changes no row.
    """
    spec.require_valid("append")
    info = target_info(spec)
    warehouse.ensure_table(info)
    changed = changed_intervals(spark, spec, loaded, present, anchor_us).persist()
    try:
        first, last = changed.agg(F.unix_micros(F.min("interval_start")), F.unix_micros(F.max("interval_start"))).first()
        if first is not None:
            done = backfill_append(spark, spec, root, present, warehouse, first, last + spec.step_us, only=changed, anchor_us=anchor_us)
            without = changed.join(done.where("status = 'loaded'"), "interval_start", "left_anti")
            stale = warehouse.read(info).select(F.col(INGESTION_TS).alias("interval_start")).distinct().join(without, "interval_start", "left_semi")
            for r in stale.select(F.unix_micros("interval_start").alias("at")).collect():
                warehouse.clear_batch(info, r["at"])
    finally:
        changed.unpersist()
    return warehouse.read(info)
