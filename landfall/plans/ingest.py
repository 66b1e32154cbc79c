"""Ingestion jobs: append and upsert one interval, backfills and run-log replays.

The reading side is the same for every job: the inventory says which objects
a source takes in an interval (the batch manifest), the CSV scan reads those
files from the landing root, and every line is bound by position and checked
against the source's rules. The writing side differs:

* **append** replaces the batch stamped with the interval start in the load
  table (one dynamic overwrite of its ``(p_date, batch_id)`` partition);
* **upsert** keeps the newest row per key within the batch and merges it
  into the keyed target, written as a new version.

No write happens before every line of the batch is validated, an invalid
source is rejected before anything is read, and an interval without files
leaves the targets untouched. Backfills and replays are set-based: one scan
of the span, validity decided per interval in one aggregate, and one
partition overwrite for all good intervals, instead of one Spark job per
interval.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.config import INGESTION_TS, SourceSpec
from landfall.functions.timestamps import batch_id, interval_start, to_instant
from landfall.operators.latest import latest_per_key, merge_by_key
from landfall.operators.records import validate_rows, named, typed
from landfall.session import at_once
from landfall.sinks import TableInfo, Warehouse, table_info
from landfall.sources.landing import RecordReader, manifest, object_folders, scan_csv, scan_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchOutcome:
    """What one ingestion run did: ``status`` is loaded, no_files, failed or rejected."""

    source_key: str
    status: str
    files: int | None
    rows: int | None
    invalid_rows: int | None = None


class BatchRejected(ValueError):
    """Raised when a batch holds invalid lines; nothing was written."""


# ------------------------------------------------------------------ reading


def scan_lines(spark: SparkSession, root: str, spec: SourceSpec, inventory: DataFrame, start=None, end=None,
               objects: bool = True, read: RecordReader | None = None) -> DataFrame:
    """Every data line of the source's files, checked.

    Columns: ``object_name, file_time, row_no, fields, field_count, valid,
    event_ts`` plus the source's rule columns. With ``objects`` (the
    default) lines are numbered and matched to the inventory by object name,
    adding ``object_id`` and ``updated_at``; files absent from the inventory
    are then dropped. Loading jobs pass ``objects=False``: they need neither,
    which saves two shuffles of every line, and take the interval from the
    file's modification time (the same interval: bounds are whole
    milliseconds). ``read`` takes the place of the CSV reader.
    """
    man = manifest(spark, inventory, spec, start, end)
    folders = object_folders(spark, root, man, spec)
    if read is None:
        lines = scan_csv(spark, root, spec, start, end, line_numbers=objects, folders=folders)
    else:
        lines = scan_records(spark, root, spec, read, start, end, folders)
    if not objects:
        return validate_rows(lines.withColumn("updated_at", F.col("file_time")), spec)
    return validate_rows(lines.join(man.select("object_id", "object_name", "updated_at"), "object_name"), spec)


def with_batch(df: DataFrame, spec: SourceSpec, time_col: str = "updated_at", anchor_us: int = 0) -> DataFrame:
    """Stamp each line with the start of its file's schedule interval."""
    return df.withColumn(INGESTION_TS, interval_start(F.col(time_col), spec.step_us, anchor_us))


def load_rows(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Table-ordered, typed columns of the load table (``ingestion_ts`` last)."""
    return df.select(*typed(spec), F.col(INGESTION_TS))


def target_info(spec: SourceSpec) -> TableInfo:
    return table_info(spec, spec.target)


# ------------------------------------------------------------------ provisioning


def provision(warehouse: Warehouse, spec: SourceSpec) -> list[TableInfo]:
    """Create the datasets and tables a valid source declares (idempotent)."""
    spec.require_valid()
    infos = [table_info(spec, t) for t in spec.tables]
    for info in infos:
        warehouse.ensure_table(info)
    return infos


def provision_all(warehouse: Warehouse, specs: dict[str, SourceSpec], initial: dict[str, DataFrame] | None = None) -> list[SourceSpec]:
    """Provision every valid source, and return those whose tables can be used.

    An upsert target that doesn't exist yet starts from its rows in
    ``initial``, by table name. What stops one source is logged.
    """
    ready = []
    for spec in (s for s in specs.values() if s.valid):
        try:
            if spec.mode == "upsert":
                warehouse.ensure_table(target_info(spec), (initial or {}).get(spec.dst_table))
            provision(warehouse, spec)
            ready.append(spec)
        except Exception:
            log.exception("tables of source %s can't be provided", spec.key)
    return ready


# ------------------------------------------------------------------ one interval


def _batch_stats(checked: DataFrame) -> tuple[int, int]:
    row = checked.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def ingest_append(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, warehouse: Warehouse,
                  start, end, keep_staging: bool = False) -> BatchOutcome:
    """Load one interval's files into the source's load table.

    The rows stamped ``ts = start`` are replaced by the batch's lines; files
    holding only a header therefore empty that batch. An invalid line fails
    the job before any write, and without files nothing changes.
    """
    spec.require_valid("append")
    info = target_info(spec)
    warehouse.ensure_table(info)
    ts = to_instant(start)
    files = manifest(spark, inventory, spec, start, end).count()
    if files == 0:
        return BatchOutcome(spec.key, "no_files", 0, 0)
    staged = scan_lines(spark, root, spec, inventory, start, end, objects=False).select("fields", "valid").persist()
    try:
        n, bad = _batch_stats(staged)
        if bad:
            raise BatchRejected(f"{spec.key}: {bad} of {n} lines in [{start}, {end}) are invalid")
        if keep_staging:
            stage_table(warehouse, spec, staged.select(*named(spec)).withColumn(INGESTION_TS, F.lit(ts)), ts)
        if n == 0:
            warehouse.clear_batch(info, ts)
        else:
            warehouse.write_batches(info, load_rows(staged.withColumn(INGESTION_TS, F.lit(ts)), spec))
        return BatchOutcome(spec.key, "loaded", files, n, 0)
    finally:
        staged.unpersist()


def dedup_batch(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Newest row per key within one batch; ties to the greater remaining columns, in file order."""
    keys, payload = upsert_order(spec)
    return latest_per_key(df, keys, payload, payload).select(*keys, *payload)


def upsert_order(spec: SourceSpec) -> tuple[list[str], list[str]]:
    """Keys, and the ordering within a batch: ``order_by``, then the other columns in file order."""
    keys = [spec.field_for(k).name for k in spec.keys]
    order = spec.field_for(spec.order_by).name
    rest = [c for c in file_order(spec) if c not in keys and c != order]
    return keys, [order] + rest


def file_order(spec: SourceSpec) -> list[str]:
    """Schema column names in the order the file delivers them (fields absent from the file last)."""
    bound = [spec.field_for(k).name for k in spec.column_order if spec.field_for(k) is not None]
    return bound + [f.name for f in spec.fields if f.name not in bound]


def ingest_upsert(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, warehouse: Warehouse,
                  start, end) -> BatchOutcome:
    """Load one interval, keep the newest row per key and merge it into the target."""
    spec.require_valid("upsert")
    info = target_info(spec)
    warehouse.ensure_table(info)
    files = manifest(spark, inventory, spec, start, end).count()
    if files == 0:
        return BatchOutcome(spec.key, "no_files", 0, 0)
    staged = scan_lines(spark, root, spec, inventory, start, end, objects=False).select("fields", "valid").persist()
    try:
        n, bad = _batch_stats(staged)
        if bad:
            raise BatchRejected(f"{spec.key}: {bad} of {n} lines in [{start}, {end}) are invalid")
        batch = dedup_batch(staged.select(*typed(spec)), spec)
        keys = [spec.field_for(k).name for k in spec.keys]
        merged = merge_by_key(warehouse.read(info), batch, keys)
        warehouse.replace(info, merged)
        return BatchOutcome(spec.key, "loaded", files, n, 0)
    finally:
        staged.unpersist()


def ingest(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, warehouse: Warehouse,
           start, end) -> BatchOutcome:
    """Ingest one interval by the source's mode, reporting instead of raising."""
    if not spec.valid:
        return BatchOutcome(spec.key, "rejected", None, None)
    try:
        if spec.mode == "append":
            return ingest_append(spark, spec, root, inventory, warehouse, start, end)
        return ingest_upsert(spark, spec, root, inventory, warehouse, start, end)
    except BatchRejected:
        lines = scan_lines(spark, root, spec, inventory, start, end, objects=False)
        n, bad = _batch_stats(lines)
        files = manifest(spark, inventory, spec, start, end).count()
        return BatchOutcome(spec.key, "failed", files, n, bad)


def ingest_sources(spark: SparkSession, specs: dict[str, SourceSpec], root: str, inventory: DataFrame,
                   warehouse: Warehouse, start, end, initial: dict[str, DataFrame] | None = None) -> list[BatchOutcome]:
    """Provision every source, then ingest each for one interval; what stops one source leaves the others."""
    outcomes, ready = [], {s.key for s in provision_all(warehouse, specs, initial)}
    for spec in specs.values():
        if spec.valid and spec.key not in ready:
            outcomes.append(BatchOutcome(spec.key, "failed", None, None))
            continue
        try:
            outcomes.append(ingest(spark, spec, root, inventory, warehouse, start, end))
        except Exception:
            log.exception("source %s failed", spec.key)
            outcomes.append(BatchOutcome(spec.key, "failed", None, None))
    return outcomes


# ------------------------------------------------------------------ staging


def stage_table(warehouse: Warehouse, spec: SourceSpec, rows: DataFrame, ts) -> str:
    """Overwrite the run-scoped staging table ``<target>_<batch_id>`` with ``rows``."""
    from landfall.functions.timestamps import batch_id_text

    name = f"{spec.dst_table}_{batch_id_text(to_instant(ts))}"
    path = f"{warehouse.root}/_staging/{name}"
    rows.write.mode("overwrite").parquet(path)
    return path


def stage_intervals(lines: DataFrame, spec: SourceSpec, path: str) -> None:
    """Stage many intervals at once: one partition per batch id, each overwritten whole.

    Writing again (a retry, a manual rerun) replaces the batch's staging
    partition instead of adding to it. Lines of a batch are brought together
    first, as its files are read by many tasks and each would write its own.
    """
    raw = lines.select(batch_id(F.col(INGESTION_TS)).alias("batch_id"), *named(spec), F.col(INGESTION_TS))
    raw.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


# ------------------------------------------------------------------ many intervals


def interval_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per interval: files, lines and invalid lines. ``files`` has one row per selected object."""
    per_lines = lines.groupBy(INGESTION_TS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("invalid_rows")
    )
    per_files = files.groupBy(INGESTION_TS).agg(F.count(F.lit(1)).alias("files"))
    return per_files.join(per_lines, INGESTION_TS, "left").select(
        F.col(INGESTION_TS).alias("interval_start"), "files",
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows"),
    )


def backfill_append(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, warehouse: Warehouse,
                    start, end, only: DataFrame | None = None, anchor_us: int = 0, read: RecordReader | None = None) -> DataFrame:
    """Load ``[start, end)`` as one batch per schedule interval, in one pass.

    ``only`` (a DataFrame with ``interval_start``) restricts the load to those
    intervals, as a replay of the run log does. Intervals with an invalid line
    contribute nothing and keep what they had; intervals whose files hold no
    line are emptied. Returns the per-interval outcome, which is small: one
    row per interval.
    """
    spec.require_valid("append")
    info = target_info(spec)
    warehouse.ensure_table(info)
    files = with_batch(manifest(spark, inventory, spec, start, end), spec, anchor_us=anchor_us)
    lines = with_batch(scan_lines(spark, root, spec, inventory, start, end, objects=False, read=read), spec, anchor_us=anchor_us)
    if only is not None:
        keep = only.select(F.col("interval_start").alias(INGESTION_TS)).distinct()
        files = files.join(keep, INGESTION_TS, "left_semi")
        lines = lines.join(keep, INGESTION_TS, "left_semi")
    lines = lines.select("fields", "valid", INGESTION_TS).persist()
    try:
        summary = interval_summary(lines, files).withColumn(
            "status", F.when(F.col("invalid_rows") > 0, "failed").otherwise("loaded")
        ).coalesce(spark.sparkContext.defaultParallelism).persist()
        # Worked out before the lines are joined to it, the summary has a known size: Spark then leaves the lines where they are.
        without_lines = summary.where("status = 'loaded' AND rows = 0").select(F.unix_micros("interval_start").alias("start")).collect()
        good = summary.where("status = 'loaded'").select(F.col("interval_start").alias(INGESTION_TS))
        rows = load_rows(lines.join(good, INGESTION_TS, "left_semi"), spec)
        warehouse.write_batches(info, rows)
        for r in without_lines:
            warehouse.clear_batch(info, r["start"])
        return summary
    finally:
        lines.unpersist()


def backfill_sources(spark: SparkSession, specs: dict[str, SourceSpec], root: str, inventory: DataFrame, warehouse: Warehouse,
                     start, end, readers: Mapping[str, RecordReader], anchor_us: int = 0) -> list[BatchOutcome]:
    """Load a range for every valid append source, each with the reader that its document names.

    ``readers`` has the user's readers by module name; sources with the
    standard module read CSV. All tables are provided first. A source whose
    reader is missing, or that fails otherwise, is reported and leaves the
    others alone.
    """
    mine = {key: s for key, s in specs.items() if s.valid and s.mode == "append"}
    ready = {s.key for s in provision_all(warehouse, mine)}

    def load(spec: SourceSpec) -> BatchOutcome:
        outcome = BatchOutcome(spec.key, "failed", None, None)
        if spec.own_reader and spec.module_name not in readers:
            log.error("source %s names the reader %s, which isn't supplied", spec.key, spec.module_name)
            outcome = BatchOutcome(spec.key, "no_reader", None, None)
        elif spec.key in ready:
            try:
                done = backfill_append(spark, spec, root, inventory, warehouse, start, end, anchor_us=anchor_us,
                                       read=readers.get(spec.module_name))
                files, rows, bad = done.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("files", "rows", "invalid_rows")]).first()
                outcome = BatchOutcome(spec.key, "loaded" if files else "no_files", files, rows, bad)
            except Exception:
                log.exception("source %s failed", spec.key)
        return outcome

    return at_once(spark, load, mine.values())


def run_span(runs: DataFrame) -> tuple[int | None, int | None]:
    """The first start and last end of the runs' intervals, in microseconds; nulls without runs."""
    return tuple(runs.agg(F.unix_micros(F.min("interval_start")), F.unix_micros(F.max("interval_end"))).first())


def run_order(runs: DataFrame) -> DataFrame:
    """Runs numbered per source in queue order (queued_at, then run_id).

    The run log has one row per scheduled run, which grows with time, not
    with data volume.
    """
    w = Window.partitionBy("source_key").orderBy("queued_at", "run_id")
    return runs.withColumn("run_seq", F.row_number().over(w))


def replay_append(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, warehouse: Warehouse,
                  runs: DataFrame) -> DataFrame:
    """The load table after every run of the source, in queue order.

    A run replaces only its own batch, and all files exist from the start,
    so every run of an interval produces the same rows; the result is the
    union of the valid batches of the intervals that have at least one run.
    Returns the per-run outcome.
    """
    mine = runs.where(F.col("source_key") == spec.key)
    start, end = run_span(mine)
    if start is None:
        return mine.select("run_id", "interval_start").withColumn("status", F.lit("no_files"))
    intervals = mine.select("interval_start").distinct()
    summary = backfill_append(spark, spec, root, inventory, warehouse, start, end, only=intervals)
    return mine.join(summary, "interval_start", "left").select(
        "run_id", "interval_start", F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("status", F.lit("no_files")).alias("status"),
    )


def interval_batches(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, start, end,
                     anchor_us: int = 0) -> tuple[DataFrame, DataFrame]:
    """Per-interval deduplicated upsert batches over ``[start, end)``.

    Returns ``(kept, summary)``: ``kept`` holds each interval's newest row per
    key (with ``ingestion_ts`` = interval start) for intervals without invalid
    lines; ``summary`` has files, rows and invalid rows per interval.
    """
    files = with_batch(manifest(spark, inventory, spec, start, end), spec, anchor_us=anchor_us)
    lines = with_batch(scan_lines(spark, root, spec, inventory, start, end, objects=False), spec, anchor_us=anchor_us)
    summary = interval_summary(lines, files)
    good = summary.where("invalid_rows = 0").select(F.col("interval_start").alias(INGESTION_TS))
    typed_lines = lines.join(good, INGESTION_TS, "left_semi").select(*typed(spec), INGESTION_TS)
    keys, payload = upsert_order(spec)
    kept = latest_per_key(typed_lines, [INGESTION_TS, *keys], payload, payload)
    return kept, summary


def replay_upsert(spark: SparkSession, spec: SourceSpec, root: str, inventory: DataFrame, target: DataFrame,
                  runs: DataFrame, upto_seq: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The target after the source's runs in queue order, computed in one pass.

    Each applied run merges its interval's batch, so for every key the row of
    the last applied run that holds the key wins, whatever its event time;
    keys no run touches keep their target rows. Returns ``(result,
    per_run, applied)`` where ``applied`` lists ``(run_seq, run_id, key
    columns..., values...)`` of every merged key.
    """
    mine = run_order(runs.where(F.col("source_key") == spec.key))
    if upto_seq is not None:
        mine = mine.where(F.col("run_seq") <= upto_seq)
    start, end = run_span(mine)
    keys = [spec.field_for(k).name for k in spec.keys]
    cols = list(target_info(spec).columns)
    if start is None:
        empty = mine.select("run_id", "interval_start").withColumn("status", F.lit("no_files"))
        return target, empty, None
    kept, summary = interval_batches(spark, spec, root, inventory, start, end)
    per_run = mine.join(summary, "interval_start", "left").select(
        "run_id", "run_seq", "interval_start",
        F.when(F.col("files").isNull(), "no_files").when(F.col("invalid_rows") > 0, "failed")
        .otherwise("merged").alias("status"),
    )
    applied_runs = per_run.where("status = 'merged'").select("run_id", "run_seq", F.col("interval_start").alias(INGESTION_TS))
    applied = kept.join(applied_runs, INGESTION_TS).drop(INGESTION_TS)
    winners = latest_per_key(applied, keys, ["run_seq"], [c for c in cols if c not in keys]).select(*cols)
    return merge_by_key(target.select(*cols), winners, keys), per_run, applied


def change_summary(spec: SourceSpec, target: DataFrame, per_run: DataFrame, applied: DataFrame) -> DataFrame:
    """Per run: batch keys, keys inserted, keys updated and updates that went back in time.

    For each merged key the state just before the run is the row of the
    previous applied run holding the key, else the initial target.
    """
    keys = [spec.field_for(k).name for k in spec.keys]
    order = spec.field_for(spec.order_by).name
    base = target.groupBy(*keys).agg(F.max(order).alias("_base_latest"))
    w = Window.partitionBy(*keys).orderBy("run_seq")
    a = applied.select("run_id", "run_seq", *keys, order).withColumn("_prev", F.lag(order).over(w)).withColumn(
        "_had_run", F.lag("run_seq").over(w).isNotNull()
    )
    a = a.join(base, keys, "left")
    before = F.when(F.col("_had_run"), F.col("_prev")).otherwise(F.col("_base_latest"))
    present = F.col("_had_run") | F.col("_base_latest").isNotNull()
    counts = a.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batch_keys"), F.count_if(~present).alias("inserted"),
        F.count_if(present).alias("updated"), F.count_if(present & (F.col(order) < before)).alias("older"),
    )
    return per_run.join(counts, "run_id", "left").select(
        "run_id", "interval_start", "status",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("batch_keys", "inserted", "updated", "older")],
    )
