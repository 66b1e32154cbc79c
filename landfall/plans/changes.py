"""A change feed of the latest table: what each batch added to it or changed in it.

Readers downstream apply the changes in order of ``ingestion_ts`` instead of
reading the whole latest table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.config import INGESTION_TS
from landfall.sinks import TableInfo, Warehouse

VERSION = ("timestamp", INGESTION_TS, "message", "user_id")


def changes_info(latest: TableInfo) -> TableInfo:
    """The change table beside a latest table, partitioned by batch like a load table."""
    columns = ("id", "change", "message", "timestamp", "user_id", INGESTION_TS)
    return TableInfo(latest.dataset, f"{latest.name}_changes", "load", columns, ("string", "string", "string", "timestamp", "string", "timestamp"), INGESTION_TS)


def latest_changes(load: DataFrame, since=None) -> DataFrame:
    """Per batch and id, the newest version after the batch, where the batch added or changed it.

    ``load`` holds all batches. With ``since`` only batches from that instant
    on are reported, and only their ids' versions are compared. A message sent
    again unchanged and a late older version change nothing.
    """
    if since is not None:
        load = load.join(load.where(F.col(INGESTION_TS) >= since).select("id").distinct(), "id", "left_semi")
    best = load.groupBy("id", INGESTION_TS).agg(F.max(F.struct(*VERSION)).alias("newest"))
    by_batch = Window.partitionBy("id").orderBy(INGESTION_TS)
    held = best.withColumn("now", F.max("newest").over(by_batch.rowsBetween(Window.unboundedPreceding, 0)))
    held = held.withColumn("before", F.lag("now").over(by_batch))
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in ("timestamp", "message", "user_id")]
    new = F.col("before").isNull()
    changed = held.where(new | ~(same[0] & same[1] & same[2]))
    if since is not None:
        changed = changed.where(F.col(INGESTION_TS) >= since)
    return changed.select("id", F.when(new, "insert").otherwise("update").alias("change"), "now.message", "now.timestamp", "now.user_id", INGESTION_TS)


def publish_changes(warehouse: Warehouse, info: TableInfo, load: DataFrame, since=None) -> None:
    """Write the changes of all batches, or of those from ``since`` on, to the change table.

    Each batch's changes replace those published for it before, so processing
    a batch again publishes nothing twice. After a batch is replaced, publish
    from that batch on: later changes can depend on it.
    """
    warehouse.ensure_table(info)
    warehouse.write_batches(info, latest_changes(load, since))
    old = warehouse.read(info)
    if since is not None:
        old = old.where(F.col(INGESTION_TS) >= since)
    stale = old.join(latest_changes(load, since), INGESTION_TS, "left_anti").select(F.unix_micros(INGESTION_TS).alias("at")).distinct()
    for row in stale.collect():
        warehouse.clear_batch(info, row["at"])
