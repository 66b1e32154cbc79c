"""End-to-end jobs over a landing root, the landing tables and a warehouse.

Each job takes ``(spark, tables_dir, landing_root, ...)``: source documents,
the object inventory and the run log are read from ``tables_dir``; the CSV
files themselves from ``landing_root`` (``<root>/<bucket>/<object_name>``).
Tables are written to ``warehouse`` when given, else to a new warehouse under
the session's checkpoint folder. Each job returns the table or report it
produced as a DataFrame.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.config import INGESTION_TS, SourceSpec, read_specs
from landfall.functions.timestamps import batch_id, micros, parse_instant, to_instant
from landfall.plans import changes, layers
from landfall.plans.ingest import (
    BatchRejected,
    backfill_append,
    backfill_sources,
    change_summary,
    file_order,
    ingest_append,
    ingest_sources,
    ingest_upsert,
    load_rows,
    run_span,
    provision,
    replay_append,
    replay_upsert,
    run_order,
    scan_lines,
    stage_intervals,
    target_info,
    with_batch,
)
from landfall.session import at_once, configure, new_workspace
from landfall.sinks import Warehouse, table_info
from landfall.sources import tables as tb
from landfall.sources.landing import RecordReader, manifest

log = logging.getLogger(__name__)

SPAN_START = "2026-02-23T00:00Z"
SPAN_END = "2026-03-09T00:00Z"


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    """A new, empty warehouse under the checkpoint folder, with its own catalog names."""
    path = new_workspace(spark, name)
    return Warehouse(spark, path, catalog_prefix=f"w{uuid.uuid4().hex[:8]}_")


def _setup(spark, tables_dir, warehouse):
    configure(spark)
    return read_specs(spark, tables_dir), tb.inventory(spark, tables_dir), warehouse or fresh_warehouse(spark)


def seed_target(warehouse: Warehouse, spec: SourceSpec, rows: DataFrame | None) -> None:
    """Give a keyed target its initial rows (an existing table being adopted)."""
    info = target_info(spec)
    warehouse.ensure_table(info)
    if rows is not None:
        warehouse.replace(info, rows.select(*info.columns))


# ------------------------------------------------------------------ provisioning


def provision_source_tables(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create the datasets and tables of every valid source; report what each declares."""
    specs, _, wh = _setup(spark, tables_dir, warehouse)
    rows = []
    for spec in specs.values():
        if not spec.valid:
            continue
        for info, t in zip(provision(wh, spec), spec.tables):
            rows.append((spec.key, t.dataset, t.name, t.type, t.partition_column, list(info.columns)))
    schema = ("source_key string, dataset string, table_name string, table_type string, "
              "partition_column string, columns array<string>")
    return spark.createDataFrame(rows, schema)


def ensure_datasets(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create every dataset valid sources declare; report which were new."""
    specs, _, wh = _setup(spark, tables_dir, warehouse)
    declared: dict[str, set[str]] = {}
    for spec in specs.values():
        if spec.valid:
            for t in spec.tables:
                declared.setdefault(t.dataset, set()).add(spec.key)
    rows = [(ds, sorted(keys), wh.ensure_dataset(ds)) for ds, keys in sorted(declared.items())]
    return spark.createDataFrame(rows, "dataset string, sources array<string>, created boolean")


# ------------------------------------------------------------------ one interval


def ingest_append_interval(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                           start=SPAN_START, end="2026-03-03T00:00Z", warehouse: Warehouse | None = None) -> DataFrame:
    """Load one interval of an append source; return the whole load table."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    try:
        ingest_append(spark, spec, landing_root, inv, wh, start, end)
    except BatchRejected as failed:
        log.warning("batch not loaded, table unchanged: %s", failed)
    return wh.read(target_info(spec))


def ingest_upsert_interval(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_comments",
                           start=SPAN_START, end="2026-03-05T00:00Z", warehouse: Warehouse | None = None,
                           initial: DataFrame | None = None) -> DataFrame:
    """Upsert one interval into the keyed target (seeded with ``initial``); return the target."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    spec.require_valid("upsert")
    seed_target(wh, spec, initial)
    try:
        ingest_upsert(spark, spec, landing_root, inv, wh, start, end)
    except BatchRejected as failed:
        log.warning("batch not merged, target unchanged: %s", failed)
    return wh.read(target_info(spec)).select(*file_order(spec))


def ingest_all_sources(spark: SparkSession, tables_dir: str, landing_root: str, start=SPAN_START,
                       end="2026-03-03T00:00Z", warehouse: Warehouse | None = None,
                       initial: dict[str, DataFrame] | None = None) -> DataFrame:
    """Provision, then ingest every source for one interval; one outcome row per source."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    outcomes = ingest_sources(spark, specs, landing_root, inv, wh, start, end, initial)
    rows = [(o.source_key, o.status, o.files, o.rows) for o in outcomes]
    return spark.createDataFrame(rows, "source_key string, status string, files bigint, rows bigint")


# ------------------------------------------------------------------ many intervals


def backfill_append_range(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                          start=SPAN_START, end=SPAN_END, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a range as one batch per schedule interval; return the load table."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    backfill_append(spark, spec, landing_root, inv, wh, start, end, anchor_us=micros(start))
    return wh.read(target_info(spec))


def ingest_named_extractors(spark: SparkSession, specs: dict[str, SourceSpec], inventory: DataFrame, landing_root: str,
                            readers: Mapping[str, RecordReader], start=SPAN_START, end=SPAN_END,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Load a range of every append source with the reader it names; return the rows of all load tables by source.

    Parse ``specs`` with ``own_readers``. What became of each source is logged.
    """
    wh = warehouse or fresh_warehouse(spark)
    for outcome in backfill_sources(spark, specs, landing_root, inventory, wh, start, end, readers, micros(start)):
        log.info("%s", outcome)
    infos = [(s.key, target_info(s)) for s in specs.values() if s.valid and s.mode == "append"]
    tables = [wh.read(info).select(F.lit(key).alias("source_key"), "*") for key, info in infos if wh.has_table(info)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def publish_latest_changes(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    """Load a source's batches and publish how each changed the newest version of its messages."""
    spec, wh, load = build_load(spark, tables_dir, landing_root, source_key)
    info = changes.changes_info(table_info(spec, spec.table_of_type("latest")))
    changes.publish_changes(wh, info, load)
    return wh.read(info)


def backfill_report(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                    start=SPAN_START, end=SPAN_END, warehouse: Warehouse | None = None) -> DataFrame:
    """The per-interval outcome of a backfill, including intervals rejected for invalid lines."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    return backfill_append(spark, specs[source_key], landing_root, inv, wh, start, end, anchor_us=micros(start))


def replay_append_runs(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Replay the run log of an append source; return the load table."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    replay_append(spark, spec, landing_root, inv, wh, tb.runs(spark, tables_dir))
    return wh.read(target_info(spec))


def backfill_missed_intervals(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                              warehouse: Warehouse | None = None) -> DataFrame:
    """After a replay, load every interval that holds files but never had a run."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    runs = tb.runs(spark, tables_dir)
    replay_append(spark, spec, landing_root, inv, wh, runs)
    files = with_batch(manifest(spark, inv, spec), spec).select(F.col(INGESTION_TS).alias("interval_start")).distinct()
    ran = runs.where(F.col("source_key") == spec.key).select("interval_start").distinct()
    missed = files.join(ran, "interval_start", "left_anti")
    first, last = missed.agg(F.unix_micros(F.min("interval_start")), F.unix_micros(F.max("interval_start"))).first()
    if first is not None:
        backfill_append(spark, spec, landing_root, inv, wh, first, to_instant(last) + _step(spec), only=missed)
    return wh.read(target_info(spec))


def _step(spec: SourceSpec):
    from datetime import timedelta

    return timedelta(minutes=spec.step_minutes)


def _upsert_replay(spark, tables_dir, landing_root, source_key, initial, upto_seq=None):
    specs, inv, _ = _setup(spark, tables_dir, None)
    spec = specs[source_key]
    spec.require_valid("upsert")
    info = target_info(spec)
    target = initial.select(*info.columns) if initial is not None else None
    if target is None:
        from landfall.sinks import empty_frame

        target = empty_frame(spark, info)
    return spec, target, replay_upsert(spark, spec, landing_root, inv, target, tb.runs(spark, tables_dir), upto_seq)


def replay_upsert_runs(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_comments",
                       initial: DataFrame | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replay the run log of an upsert source in queue order; return the final target."""
    spec, _, (result, _, _) = _upsert_replay(spark, tables_dir, landing_root, source_key, initial)
    wh = warehouse or fresh_warehouse(spark)
    info = target_info(spec)
    wh.ensure_table(info)
    wh.replace(info, result)
    return wh.read(info).select(*file_order(spec))


def comments_as_of_run(spark: SparkSession, tables_dir: str, landing_root: str, run_id: int | None = None,
                       source_key: str = "sg_comments", initial: DataFrame | None = None,
                       as_of="2026-03-01T00:00Z") -> DataFrame:
    """The target right after ``run_id`` (default: first run queued at or after ``as_of``)."""
    configure(spark)
    ordered = run_order(tb.runs(spark, tables_dir).where(F.col("source_key") == source_key))
    if run_id is None:
        pick = ordered.where(F.col("queued_at") >= F.lit(to_instant(as_of))).orderBy("run_seq").select("run_seq").first()
    else:
        pick = ordered.where(F.col("run_id") == run_id).select("run_seq").first()
    if pick is None:
        raise ValueError(f"unknown run {run_id} for source {source_key}")
    spec, _, (result, _, _) = _upsert_replay(spark, tables_dir, landing_root, source_key, initial, pick["run_seq"])
    return result.select(*file_order(spec))


def upsert_change_summary(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_comments",
                          initial: DataFrame | None = None) -> DataFrame:
    """Per replayed run: keys inserted, updated, and updates that went back in time."""
    spec, target, (_, per_run, applied) = _upsert_replay(spark, tables_dir, landing_root, source_key, initial)
    return change_summary(spec, target, per_run, applied)


# ------------------------------------------------------------------ staging and stamping


def stage_interval_batch(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Stage every run's interval; retries overwrite the same staging partition."""
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    runs = tb.runs(spark, tables_dir).where(F.col("source_key") == source_key)
    start, end = run_span(runs)
    lines = with_batch(scan_lines(spark, landing_root, spec, inv, start, end, objects=False), spec)
    lines = lines.join(runs.select(F.col("interval_start").alias(INGESTION_TS)).distinct(), INGESTION_TS, "left_semi")
    path = f"{wh.root}/_staging/{spec.dst_table}"
    stage_intervals(lines, spec, path)
    return spark.read.parquet(path).select("batch_id", *[c for c in spec.column_names], INGESTION_TS)


def stamp_ingestion_time(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    """Every run's lines stamped with the run's interval start, never the wall clock."""
    specs, inv, _ = _setup(spark, tables_dir, None)
    spec = specs[source_key]
    runs = tb.runs(spark, tables_dir).where(F.col("source_key") == source_key)
    start, end = run_span(runs)
    lines = with_batch(scan_lines(spark, landing_root, spec, inv, start, end), spec)
    return lines.select("object_id", "row_no", F.col(INGESTION_TS).alias("interval_start")).join(
        runs.select("run_id", "interval_start", "queued_at"), "interval_start"
    ).select("run_id", "object_id", "row_no", F.col("interval_start").alias(INGESTION_TS), "queued_at")


def append_rows_by_name(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Append the valid lines of the whole span, stamped per interval, matching columns by name.

    Files are added to the load table, and none that it has is read or
    rewritten. Running again appends the lines again.
    """
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    if not spec.valid:
        raise ValueError(f"source {source_key} is rejected: {', '.join(spec.errors)}")
    info = target_info(spec)
    wh.ensure_table(info)
    staged = with_batch(scan_lines(spark, landing_root, spec, inv, objects=False), spec).where("valid")
    wh.write_batches(info, load_rows(staged, spec), add=True)
    return wh.read(info)


# ------------------------------------------------------------------ load-table operations


def _load_table(spark, tables_dir, landing_root, source_key, start, end, warehouse):
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    backfill_append(spark, spec, landing_root, inv, wh, start, end, anchor_us=micros(start))
    return spec, wh, target_info(spec)


def delete_ingestion_batch(spark: SparkSession, tables_dir: str, landing_root: str, ts=None,
                           source_key: str = "sg_chat", start=SPAN_START, end="2026-03-01T00:00Z",
                           default_after="2026-02-26T00:00Z") -> DataFrame:
    """Remove exactly the rows stamped ``ts``, touching only that day's batch partition."""
    spec, wh, info = _load_table(spark, tables_dir, landing_root, source_key, start, end, None)
    if ts is None:
        later = wh.read(info).where(F.col(INGESTION_TS) >= F.lit(to_instant(default_after)))
        ts = later.agg(F.unix_micros(F.min(INGESTION_TS)).alias("t")).first()["t"]
    if ts is not None:
        wh.clear_batch(info, ts)
    return wh.read(info)


def select_ingestion_batch(spark: SparkSession, tables_dir: str, landing_root: str, ts="2026-03-02T12:00Z",
                           source_key: str = "sg_chat") -> DataFrame:
    """Rows of one batch, read through partition pruning on ``(p_date, batch_id)``."""
    spec, wh, info = _load_table(spark, tables_dir, landing_root, source_key, SPAN_START, SPAN_END, None)
    return select_batch(wh, info, ts)


def select_batch(wh: Warehouse, info, ts) -> DataFrame:
    from landfall.functions.timestamps import batch_id_text

    t = to_instant(ts)
    df = wh.read_with_partitions(info)
    return df.where(
        (F.col("p_date") == F.lit(t.date()))
        & (F.col("batch_id") == wh.compacted_days(info).get(t.date().isoformat(), batch_id_text(t)))
        & (F.col(INGESTION_TS) == F.lit(t))
    ).select(*info.columns)


def replace_ingestion_batch(spark: SparkSession, tables_dir: str, landing_root: str, interval_start_ts,
                            source_key: str = "sg_chat", warehouse: Warehouse | None = None,
                            before_rewrite=None) -> DataFrame:
    """Backfill, then rerun one interval after its files changed.

    ``before_rewrite`` is called between the backfill and the rerun (the
    files of the interval change there); the rerun replaces only that batch.
    """
    specs, inv, wh = _setup(spark, tables_dir, warehouse)
    spec = specs[source_key]
    backfill_append(spark, spec, landing_root, inv, wh, SPAN_START, "2026-03-01T00:00Z")
    if before_rewrite is not None:
        before_rewrite()
    start = to_instant(interval_start_ts)
    try:
        ingest_append(spark, spec, landing_root, inv, wh, start, start + _step(spec))
    except BatchRejected:
        pass
    return wh.read(target_info(spec))


def partition_rows_by_day(spark: SparkSession, tables_dir: str, landing_root: str, table_type: str = "load",
                          source_key: str = "sg_chat") -> DataFrame:
    """Rows per day partition of the load (or cleanse) table."""
    spec, wh, info = _load_table(spark, tables_dir, landing_root, source_key, SPAN_START, SPAN_END, None)
    if table_type == "cleanse":
        cinfo = table_info(spec, spec.table_of_type("cleanse"))
        wh.ensure_table(cinfo)
        layers.write_cleanse(wh, cinfo, wh.read(info))
        info = cinfo
    df = wh.read_with_partitions(info)
    return df.groupBy("p_date").agg(F.count(F.lit(1)).alias("rows"))


def load_partition_stats(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    """Per ingestion day: batches, rows, event-time range and the largest batch."""
    spec, wh, info = _load_table(spark, tables_dir, landing_root, source_key, SPAN_START, SPAN_END, None)
    df = wh.read(info).withColumn("day", F.to_date(INGESTION_TS))
    per_batch = df.groupBy("day", INGESTION_TS).agg(F.count(F.lit(1)).alias("n"))
    stats = df.groupBy("day").agg(
        F.count_distinct(INGESTION_TS).alias("batches"), F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("min_event"), F.max("timestamp").alias("max_event"),
    )
    return stats.join(per_batch.groupBy("day").agg(F.max("n").alias("max_batch_rows")), "day")


def load_table_compaction_plan(warehouse: Warehouse, specs: dict[str, SourceSpec]) -> DataFrame:
    """Per load table and day, the batches whose small files could become one file.

    Days with a single batch have nothing to gain and are left out.
    """
    plans = []
    for spec in (s for s in specs.values() if s.valid and s.mode == "append"):
        batches = warehouse.read(target_info(spec)).groupBy(INGESTION_TS).agg(F.count("*").alias("rows"))
        per_day = batches.groupBy(F.to_date(INGESTION_TS).alias("day")).agg(
            F.count("*").alias("batches"), F.sort_array(F.collect_list(batch_id(F.col(INGESTION_TS)))).alias("batch_ids"), F.sum("rows").alias("rows"))
        names = [F.lit(spec.key).alias("source_key"), F.lit(spec.dst_table).alias("table_name")]
        plans.append(per_day.where("batches > 1").select(*names, "day", "batches", "batch_ids", "rows"))
    schema = "source_key string, table_name string, day date, batches bigint, batch_ids array<string>, rows bigint"
    return reduce(DataFrame.unionByName, plans, warehouse.spark.createDataFrame([], schema))


def compact_load_tables(warehouse: Warehouse, specs: dict[str, SourceSpec]) -> DataFrame:
    """Compact each day of every load table into one data file; return each batch's rows and where they lie.

    ``file_batches`` counts the batches in the same file. Running it again
    writes nothing, and a job that stops midway leaves every row in place.
    """
    batches, mine = [], [s for s in specs.values() if s.valid and s.mode == "append"]
    at_once(warehouse.spark, lambda spec: warehouse.compact(target_info(spec)), mine)
    for spec in mine:
        info = target_info(spec)
        rows = warehouse.read_with_partitions(info).groupBy(INGESTION_TS, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
        counted = rows.withColumn("file_batches", F.count("*").over(Window.partitionBy("file")))
        batches.append(counted.select(F.lit(spec.key).alias("source_key"), INGESTION_TS, "rows", "file", "file_batches"))
    schema = "source_key string, ingestion_ts timestamp, rows bigint, file string, file_batches bigint"
    return reduce(DataFrame.unionByName, batches, warehouse.spark.createDataFrame([], schema))


def check_batch_quality(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    """Profile every interval's batch before loading: invalid lines by reason, duplicates, pass."""
    specs, inv, _ = _setup(spark, tables_dir, None)
    spec = specs[source_key]
    files = with_batch(manifest(spark, inv, spec), spec).groupBy(INGESTION_TS).agg(F.count(F.lit(1)).alias("files"))
    lines = with_batch(scan_lines(spark, landing_root, spec, inv, objects=False), spec)
    right_count = F.col("field_count") == F.col("n_cols")
    req_null = F.exists(F.col("required_pos"), lambda p: F.element_at("fields", p).isNull())
    bad_ts = F.exists(F.col("ts_pos"), lambda p: F.element_at("fields", p).isNotNull()
                      & parse_instant(F.element_at("fields", p)).isNull())
    id_pos = spec.column_names.index("id") + 1 if "id" in spec.column_names else 1
    per = lines.groupBy(INGESTION_TS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("invalid_rows"),
        F.count_if(~right_count).alias("bad_field_count"), F.count_if(right_count & req_null).alias("null_required"),
        F.count_if(right_count & bad_ts).alias("bad_timestamp"),
        F.count_if("valid").alias("_valid"),
        F.count_distinct(F.when(F.col("valid"), F.struct(F.element_at("fields", id_pos), F.col("event_ts")))).alias("_pairs"),
    )
    return files.join(per, INGESTION_TS, "left").select(
        INGESTION_TS, "files",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "invalid_rows", "bad_field_count", "null_required", "bad_timestamp")],
        (F.coalesce("_valid", F.lit(0)) - F.coalesce("_pairs", F.lit(0))).cast("long").alias("duplicate_rows"),
        (F.coalesce("invalid_rows", F.lit(0)) == 0).alias("passed"),
    )


def reconcile_load_with_landing(spark: SparkSession, tables_dir: str, landing_root: str,
                                source_key: str = "sg_chat") -> DataFrame:
    """Per interval: lines landed against rows loaded by the replayed run log, and why."""
    specs, inv, wh = _setup(spark, tables_dir, None)
    spec = specs[source_key]
    runs = tb.runs(spark, tables_dir)
    replay_append(spark, spec, landing_root, inv, wh, runs)
    loaded = wh.read(target_info(spec)).groupBy(F.col(INGESTION_TS).alias("interval_start")).agg(
        F.count(F.lit(1)).alias("loaded_rows"))
    files = with_batch(manifest(spark, inv, spec), spec).select(F.col(INGESTION_TS).alias("interval_start")).distinct()
    lines = with_batch(scan_lines(spark, landing_root, spec, inv, objects=False), spec).groupBy(
        F.col(INGESTION_TS).alias("interval_start")).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if(~F.col("valid")).alias("_bad"))
    ran = runs.where(F.col("source_key") == source_key).select("interval_start").distinct().withColumn("_ran", F.lit(True))
    out = files.join(lines, "interval_start", "left").join(loaded, "interval_start", "left").join(ran, "interval_start", "left")
    return out.select(
        "interval_start", F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.when(F.col("_ran").isNull(), "not_run").when(F.coalesce("_bad", F.lit(0)) > 0, "failed")
        .otherwise("loaded").alias("status"),
    )


# ------------------------------------------------------------------ parsing views


def parse_landing_csv(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    """Every data line of the source's files, bound by position, with field count and validity."""
    specs, inv, _ = _setup(spark, tables_dir, None)
    spec = specs[source_key]
    lines = scan_lines(spark, landing_root, spec, inv)
    names = ["id", "user_id", "message", "timestamp"]
    return lines.select(
        "object_name", "row_no", *[F.element_at("fields", i + 1).alias(n) for i, n in enumerate(names)],
        "field_count", "valid",
    )


def bind_columns_by_position(spark: SparkSession, tables_dir: str, landing_root: str,
                             source_key: str = "sg_chat") -> DataFrame:
    """Each line's fields named by column_order position; headers never consulted."""
    specs, inv, _ = _setup(spark, tables_dir, None)
    spec = specs[source_key]
    lines = scan_lines(spark, landing_root, spec, inv)
    heads = manifest(spark, inv, spec).select(
        "object_id", F.coalesce(F.col("header").eqNullSafe(F.lit(list(spec.column_order))), F.lit(False)).alias("header_ok"))
    names = ["id", "user_id", "message", "timestamp"]
    return lines.join(heads, "object_id").select(
        "object_id", "row_no", *[F.element_at("fields", i + 1).alias(n) for i, n in enumerate(names)], "header_ok"
    )


# ------------------------------------------------------------------ derived layers


def build_load(spark, tables_dir, landing_root, source_key="sg_chat", warehouse=None):
    spec, wh, info = _load_table(spark, tables_dir, landing_root, source_key, SPAN_START, SPAN_END, warehouse)
    return spec, wh, wh.read(info)


def _layer_info(wh, spec, kind):
    info = table_info(spec, spec.table_of_type(kind))
    wh.ensure_table(info)
    return info


def build_cleanse_table(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    spec, wh, load = build_load(spark, tables_dir, landing_root, source_key)
    info = _layer_info(wh, spec, "cleanse")
    layers.write_cleanse(wh, info, load)
    return wh.read(info)


def build_history_table(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    spec, wh, load = build_load(spark, tables_dir, landing_root, source_key)
    info = _layer_info(wh, spec, "history")
    layers.write_history(wh, info, load)
    return wh.read(info)


def build_daily_table(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    spec, wh, load = build_load(spark, tables_dir, landing_root, source_key)
    info = _layer_info(wh, spec, "daily")
    wh.replace(info, layers.daily(load))
    return wh.read(info)


def build_latest_table(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    spec, wh, load = build_load(spark, tables_dir, landing_root, source_key)
    info = _layer_info(wh, spec, "latest")
    wh.replace(info, layers.latest(load))
    return wh.read(info)


def refresh_derived_layers(spark: SparkSession, tables_dir: str, landing_root: str, source_key: str = "sg_chat") -> DataFrame:
    """Cleanse, then (gated by a null check on the load table) history, daily and latest."""
    spec, wh, load = build_load(spark, tables_dir, landing_root, source_key)
    out = []
    cinfo = _layer_info(wh, spec, "cleanse")
    layers.write_cleanse(wh, cinfo, load)
    out.append(("cleanse", cinfo.name, wh.read(cinfo).count(), True))
    required = [f.name for f in spec.fields if f.required]
    passed = layers.quality_gate(load, required)
    for kind in ("history", "daily", "latest"):
        info = _layer_info(wh, spec, kind)
        if passed:
            if kind == "history":
                layers.write_history(wh, info, load)
            else:
                wh.replace(info, layers.daily(load) if kind == "daily" else layers.latest(load))
        out.append((kind, info.name, wh.read(info).count(), passed))
    return spark.createDataFrame(out, "layer string, table_name string, rows bigint, built boolean")
