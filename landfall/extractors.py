"""Pluggable extractors: the source document names the code that reads a batch.

``extract.module_name`` selects how a batch is read. The two standard names
read the source's CSV files (append and upsert sources alike). Any other name
of the form ``package.module:function`` is imported and called as
``function(spark, spec, batch) -> DataFrame``; it returns one row per record
with the source's ``column_order`` names as raw text, and the standard path
then validates, stamps and writes those rows like any CSV batch.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config import APPEND_MODULE, INGESTION_TS, UPSERT_MODULE, SourceSpec
from landfall.functions.timestamps import interval_start, to_instant
from landfall.operators.records import validate_rows, typed
from landfall.sinks import Warehouse, table_info
from landfall.sources.landing import in_interval


@dataclass(frozen=True)
class Batch:
    """What an extractor is asked to read: a landing root, an inventory and an interval."""

    root: str
    inventory: DataFrame
    start: object
    end: object


Extractor = Callable[[SparkSession, SourceSpec, Batch], DataFrame]


def csv_extractor(spark: SparkSession, spec: SourceSpec, batch: Batch) -> DataFrame:
    """The standard extractor: the interval's CSV lines bound by position."""
    from landfall.plans.ingest import scan_lines

    lines = scan_lines(spark, batch.root, spec, batch.inventory, batch.start, batch.end, objects=False)
    names = spec.column_names
    return lines.select(*[F.element_at("fields", i + 1).alias(n) for i, n in enumerate(names)],
                        F.col("field_count"))


def resolve(module_name: str) -> Extractor:
    """The extractor a source document names."""
    if module_name in (APPEND_MODULE, UPSERT_MODULE):
        return csv_extractor
    if ":" not in module_name:
        raise ValueError(f"extractor {module_name!r} must be given as package.module:function")
    mod, fn = module_name.split(":", 1)
    return getattr(importlib.import_module(mod), fn)


def extract_append(spark: SparkSession, spec: SourceSpec, extractor: Extractor, batch: Batch,
                   warehouse: Warehouse) -> int:
    """Run ``extractor`` for one interval and append-replace its rows in the load table.

    The extractor's rows pass the same checks as CSV lines: field count
    (columns present), REQUIRED fields and TIMESTAMP text. Returns the number
    of rows written; an invalid row fails the batch before any write.
    """
    info = table_info(spec, spec.target)
    warehouse.ensure_table(info)
    ts = to_instant(batch.start)
    checked = _checked(extractor(spark, spec, batch), spec).persist()
    try:
        n = _count_valid(checked, spec)
        if n == 0:
            warehouse.clear_batch(info, ts)
        else:
            warehouse.write_batches(info, checked.select(*typed(spec), F.lit(ts).alias(INGESTION_TS)))
        return n
    finally:
        checked.unpersist()


def extract_append_range(spark: SparkSession, spec: SourceSpec, extractor: Extractor, batch: Batch,
                         warehouse: Warehouse) -> int:
    """Run ``extractor`` once for a range of whole intervals and load one batch per schedule interval.

    Its rows also have ``arrived_at``, the instant that places a row in its
    interval. The result is that of :func:`extract_append` for each interval,
    except that an invalid row fails the whole range before any write.
    """
    info = table_info(spec, spec.target)
    warehouse.ensure_table(info)
    rows = extractor(spark, spec, batch)
    checked = _checked(rows, spec, interval_start(F.col("arrived_at"), spec.step_us).alias(INGESTION_TS)).persist()
    try:
        n = _count_valid(checked, spec)
        if n:
            warehouse.write_batches(info, checked.select(*typed(spec), INGESTION_TS))
        old = warehouse.read(info).where(in_interval(F.col(INGESTION_TS), batch.start, batch.end)).select(INGESTION_TS).distinct()
        for row in old.join(checked, INGESTION_TS, "left_anti").select(F.unix_micros(INGESTION_TS).alias("start")).collect():
            warehouse.clear_batch(info, row["start"])
        return n
    finally:
        checked.unpersist()


def _checked(rows: DataFrame, spec: SourceSpec, *more: Column) -> DataFrame:
    names = spec.column_names
    count = F.col("field_count") if "field_count" in rows.columns else F.lit(len(names))
    positional = rows.select(F.array(*[F.col(n).cast("string") for n in names]).alias("fields"),
                             count.cast("int").alias("field_count"), *more)
    return validate_rows(positional, spec)


def _count_valid(checked: DataFrame, spec: SourceSpec) -> int:
    stats = checked.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("bad")).first()
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} extracted rows of {spec.key} are invalid")
    return int(stats["n"])
