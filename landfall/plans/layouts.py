"""Carry a source through changes of its files' columns: old files keep their old layout, tables gain the new columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from landfall.config import SourceSpec
from landfall.functions.timestamps import micros
from landfall.plans.ingest import backfill_append
from landfall.sinks import Warehouse, table_info

#: A source as its document described it, from an instant on (None: from the start).
Layout = tuple[object, SourceSpec]


def add_new_columns(warehouse: Warehouse, spec: SourceSpec) -> None:
    """Give all tables of a source the columns that its document has gained; no row is loaded again."""
    spec.require_valid()
    for table in spec.tables:
        warehouse.add_columns(table_info(spec, table))


def backfill_layouts(spark: SparkSession, layouts: Sequence[Layout], root: str, inventory: DataFrame, warehouse: Warehouse,
                     start, end, anchor_us: int = 0) -> list[DataFrame]:
    """Load ``[start, end)`` into the tables of the newest layout, each file by the layout of its time.

    ``layouts`` are in order of time. A layout begins with a schedule
    interval, so that no batch mixes two. Columns that a layout lacks are null
    in its rows, and so can't be REQUIRED. Intervals can be loaded again at
    any time, also those from before a change. Returns the outcome per
    interval of each layout in the range.
    """
    newest, first, last = layouts[-1][1], micros(start), micros(end)
    begins = [None if since is None else micros(since) for since, _ in layouts]
    for begin, (_, spec) in zip(begins, layouts, strict=True):
        missing = [f.name for f in newest.fields if f.required and f.key not in spec.column_order]
        if missing:
            raise ValueError(f"source {spec.key}: {missing} must be NULLABLE, as older files lack them")
        if begin is not None and (begin - anchor_us) % newest.step_us:
            raise ValueError(f"source {spec.key}: a layout must begin with a schedule interval")
    done = []
    for begin, until, (_, spec) in zip(begins, [*begins[1:], None], layouts, strict=True):
        low, high = first if begin is None else max(first, begin), last if until is None else min(last, until)
        if low < high:
            then = replace(newest, column_order=spec.column_order)
            done.append(backfill_append(spark, then, root, inventory, warehouse, low, high, anchor_us=anchor_us))
    return done
