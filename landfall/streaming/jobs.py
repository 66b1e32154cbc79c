"""Structured Streaming ingestion driven by an object-arrival feed.

Object stores announce each new or rewritten object (bucket, name,
modification time, header). landfall reads that feed as a file stream of
Parquet batches, oldest first. Each micro-batch:

1. applies the selection rule of every source to the arrived objects
   (a broadcast join against the small spec table);
2. reads exactly the arrived files (no folder listing, so the cost follows
   the arrivals, not the size of the landing tree) and validates every line;
3. updates its sink idempotently, so a micro-batch that Spark replays after
   a failure changes nothing twice.

Progress is kept in the query's checkpoint, so a restarted query neither
rereads a processed arrival nor skips one, and late files (old event times,
or a file older than ones already seen) are always processed: there is no
watermark, because ingestion must keep every row.

Sinks:

* append: lines are staged per arrival interval and micro-batch; each
  touched interval is then rebuilt from its staged lines, so an interval
  whose files span several micro-batches is loaded once, and an interval
  holding any invalid line contributes nothing;
* upsert: the winning version per key is the one from the latest valid
  arrival interval, then the latest event time; keys touched by a
  micro-batch are re-decided from the staged lines and merged into the
  target;
* distinct messages are kept as each micro-batch delivered them, and merged
  when they are read;
* running aggregates (interval counts, freshness) keep
  their state as epoch-versioned tables: micro-batch ``e`` reads the state of
  the last committed epoch and commits version ``e``, so a replayed epoch is
  skipped.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.config import INGESTION_TS, SourceSpec, read_specs, spec_frame
from landfall.functions.timestamps import batch_id, interval_start, to_instant
from landfall.operators.latest import latest_per_key, merge_by_key
from landfall.plans.ingest import file_order
from landfall.operators.records import bound, checked, sources_with_mode, typed
from landfall.session import configure, new_workspace
from landfall.sinks import Files, Warehouse, empty_frame, table_info
from landfall.sources.landing import read_objects, select_objects

FEED_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("content_type", T.StringType()),
])
REJECTED_SCHEMA = T.StructType([T.StructField("interval_start", T.TimestampType()), T.StructField("invalid_rows", T.LongType())])
#: Folder of the record of processed files in a stream's working folder.
PROCESSED = "processed"
_EPOCH = re.compile(r"^e(\d{12})$")


def arrivals(spark: SparkSession, feed_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The arrival feed as a stream, oldest feed file first, never aging files out."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(feed_dir)
    )


def arrived_lines(spark: SparkSession, root: str, selected: DataFrame, n_cols: int) -> DataFrame | None:
    """Validated lines of the arrived objects a set of sources selected.

    ``selected`` holds (source, object) pairs with spec columns; its object
    names are collected to read exactly those files, a list bounded by the
    feed's micro-batch size.
    """
    pairs = selected.drop("header", "content_type")
    # Joined for each bucket by name alone, which is how its lines were grouped for numbering, so they aren't shuffled again.
    parts = [lines.join(pairs.where(F.col("bucket") == bucket), "object_name") for bucket, lines in _read_arrived(spark, root, selected, n_cols)]
    return checked(reduce(DataFrame.unionByName, parts)) if parts else None


def _read_arrived(spark: SparkSession, root: str, selected: DataFrame, n_cols: int) -> list[tuple[str, DataFrame]]:
    """The lines of the selected objects, by bucket."""
    names: dict[str, list[str]] = {}
    for r in selected.select("bucket", "object_name").distinct().collect():
        names.setdefault(r["bucket"], []).append(r["object_name"])
    return [(bucket, read_objects(spark, root, bucket, names[bucket], n_cols)) for bucket in sorted(names)]


class EpochState:
    """A small state table with one committed version per micro-batch epoch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.files = Files(spark)

    def _epochs(self) -> list[int]:
        out = []
        for name in self.files.children(self.path):
            m = _EPOCH.match(name)
            if m and self.files.exists(f"{self.path}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def committed(self, epoch: int) -> bool:
        return epoch in self._epochs()

    def before(self, epoch: int) -> DataFrame:
        prior = [e for e in self._epochs() if e < epoch]
        if not prior:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/e{prior[-1]:012d}")

    def commit(self, epoch: int, df: DataFrame) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.path}/e{epoch:012d}")

    def current(self) -> DataFrame:
        return self.before(1 << 62)

    def all(self) -> DataFrame:
        """The rows of every committed epoch, for states that each epoch only adds to."""
        paths = [f"{self.path}/e{e:012d}" for e in self._epochs()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.before(0)


def write_staging(staged: DataFrame, path: str) -> None:
    """Stage one micro-batch's lines under ``day=/epoch=``; a replayed epoch overwrites its own folders."""
    (staged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "epoch").parquet(path))


def _run(query_df: DataFrame, fn, checkpoint: str, name: str) -> None:
    q = (query_df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _context(spark, tables_dir, workdir):
    configure(spark)
    specs = read_specs(spark, tables_dir)
    work = workdir or new_workspace(spark, "stream")
    return specs, work


# ------------------------------------------------------------------ append


def stream_append(spark: SparkSession, spec: SourceSpec, root: str, feed_dir: str, warehouse: Warehouse,
                  work: str, anchor_us: int = 0) -> EpochState:
    """Ingest an append source from the arrival feed; returns the rejected-interval log.

    Each micro-batch ends by recording the files that it processed, see
    :func:`processed_files`.
    """
    spec.require_valid("append")
    info = table_info(spec, spec.target)
    warehouse.ensure_table(info)
    sf = spec_frame(spark, [spec])
    staging = f"{work}/staging"
    rejected = EpochState(spark, f"{work}/rejected", REJECTED_SCHEMA)
    n = max(len(spec.column_order), 1)

    def batch(df: DataFrame, epoch: int) -> None:
        newest = df.groupBy("bucket", "object_name").agg(F.max_by(F.struct(*df.columns), "updated_at").alias("object"))
        sel = select_objects(newest.select("object.*"), sf).persist()
        try:
            load(sel, epoch)
            # Written last, and over its own folder, so a replayed micro-batch is recorded once.
            sel.select("object_id", "bucket", "object_name", "updated_at").write.mode("overwrite").parquet(f"{work}/{PROCESSED}/epoch={epoch}")
        finally:
            sel.unpersist()

    def load(sel: DataFrame, epoch: int) -> None:
        # Touched intervals come from the arrivals themselves (a handful of rows).
        touched = sel.select(
            F.to_date(interval_start(F.col("updated_at"), spec.step_us, anchor_us)).alias("day"),
            batch_id(interval_start(F.col("updated_at"), spec.step_us, anchor_us)).alias("batch_id"),
        ).distinct().collect()
        lines = arrived_lines(spark, root, sel, n) if touched else None
        if lines is None:
            return
        staged = lines.withColumn(INGESTION_TS, interval_start(F.col("updated_at"), spec.step_us, anchor_us))
        staged = staged.select(F.to_date(INGESTION_TS).alias("day"), F.lit(epoch).alias("epoch"),
                               batch_id(F.col(INGESTION_TS)).alias("batch_id"), INGESTION_TS, "object_id", "fields",
                               "field_count", "valid")
        write_staging(staged, staging)
        days = sorted({r["day"] for r in touched})
        all_lines = (spark.read.parquet(staging).where(F.col("day").isin(days))
                     .where(F.col("batch_id").isin([r["batch_id"] for r in touched])))
        # Of an object that was announced again, the lines read last count.
        last = all_lines.groupBy("batch_id", "object_id").agg(F.max("epoch").alias("epoch"))
        all_lines = all_lines.join(last, ["batch_id", "object_id", "epoch"], "left_semi").persist()
        try:
            status = all_lines.groupBy(F.unix_micros(INGESTION_TS).alias("start")).agg(
                F.count_if(~F.col("valid")).alias("invalid_rows")).collect()
            bad = [r for r in status if r["invalid_rows"] > 0]
            good = [r["start"] for r in status if r["invalid_rows"] == 0]
            rows = all_lines.where(F.unix_micros(INGESTION_TS).isin(good)) if good else None
            if rows is not None:
                warehouse.write_batches(info, rows.select(*typed(spec), INGESTION_TS))
        finally:
            all_lines.unpersist()
        for r in bad:
            warehouse.clear_batch(info, r["start"])
        if bad and not rejected.committed(epoch):
            prev = rejected.before(epoch)
            new = spark.createDataFrame([(to_instant(r["start"]), int(r["invalid_rows"])) for r in bad], rejected.schema)
            merged = prev.join(new.select("interval_start"), "interval_start", "left_anti").unionByName(new)
            rejected.commit(epoch, merged)

    _run(arrivals(spark, feed_dir), batch, f"{work}/checkpoint", f"append_{spec.key}")
    return rejected


def processed_files(spark: SparkSession, work: str) -> DataFrame:
    """The record that an append stream keeps: every file it processed, with the micro-batch (``epoch``) that did."""
    schema = "object_id bigint, bucket string, object_name string, updated_at timestamp, epoch bigint"
    if not Files(spark).exists(f"{work}/{PROCESSED}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/{PROCESSED}")


def stream_append_messages(spark: SparkSession, tables_dir: str, landing_root: str, feed_dir: str,
                           source_key: str = "sg_chat", workdir: str | None = None) -> DataFrame:
    """Stream an append source into its load table; returns the load table."""
    specs, work = _context(spark, tables_dir, workdir)
    spec = specs[source_key]
    wh = Warehouse(spark, f"{work}/warehouse", catalog_prefix=_prefix(work))
    stream_append(spark, spec, landing_root, feed_dir, wh, work)
    return wh.read(table_info(spec, spec.target))


def _prefix(work: str) -> str:
    return "s" + re.sub(r"[^A-Za-z0-9]", "", work)[-10:] + "_"


# ------------------------------------------------------------------ upsert


def stream_upsert(spark: SparkSession, spec: SourceSpec, root: str, feed_dir: str, warehouse: Warehouse,
                  work: str, initial: DataFrame | None = None, anchor_us: int = 0) -> EpochState:
    """Upsert a source from the arrival feed into its keyed target; returns the rejected-interval log.

    A new target starts with the rows of ``initial``, whether or not a file
    of the source ever arrives.
    """
    spec.require_valid("upsert")
    info = table_info(spec, spec.target)
    warehouse.ensure_table(info, initial)
    keys = [spec.field_for(k).name for k in spec.keys]
    order = spec.field_for(spec.order_by).name
    rest = [c for c in file_order(spec) if c not in keys and c != order]
    base_path = f"{work}/base"
    files = Files(spark)
    if not files.exists(f"{base_path}/_SUCCESS"):
        (initial.select(*info.columns) if initial is not None else empty_frame(spark, info)).write.mode(
            "overwrite").parquet(base_path)
    win_schema = T.StructType(
        [T.StructField(c, T._parse_datatype_string(t)) for c, t in zip(info.columns, info.types)]
        + [T.StructField(INGESTION_TS, T.TimestampType())])
    winners = EpochState(spark, f"{work}/winners", win_schema)
    rejected = EpochState(spark, f"{work}/rejected", REJECTED_SCHEMA)
    sf = spec_frame(spark, [spec])
    staging = f"{work}/staging"
    n = max(len(spec.column_order), 1)

    def decide(df: DataFrame, epoch: int) -> bool:
        """Settle the newest row of each key that arrived; False if no line did."""
        sel = select_objects(df, sf)
        lines = arrived_lines(spark, root, sel, n)
        if lines is None:
            winners.commit(epoch, winners.before(epoch))
            return False
        staged = lines.withColumn(INGESTION_TS, interval_start(F.col("updated_at"), spec.step_us, anchor_us))
        staged = staged.select(F.to_date(INGESTION_TS).alias("day"), F.lit(epoch).alias("epoch"),
                               batch_id(F.col(INGESTION_TS)).alias("batch_id"), INGESTION_TS, "fields",
                               "field_count", "valid", *typed(spec))
        write_staging(staged, staging)
        arrived = batch_id(interval_start(F.col("updated_at"), spec.step_us, anchor_us)).alias("batch_id")
        touched = [r["batch_id"] for r in sel.select(arrived).distinct().collect()]
        all_staged = spark.read.parquet(staging)
        status = all_staged.groupBy(INGESTION_TS).agg(F.count_if(~F.col("valid")).alias("_bad"))
        rejected.commit(epoch, status.where("_bad > 0").select(F.col(INGESTION_TS).alias("interval_start"), F.col("_bad").alias("invalid_rows")))
        good = status.where("_bad = 0").select(INGESTION_TS)
        touched_keys = all_staged.where(F.col("batch_id").isin(touched)).select(*keys).distinct()
        cand = all_staged.join(good, INGESTION_TS, "left_semi").join(touched_keys, keys, "left_semi")
        payload = [INGESTION_TS, order, *rest]
        decided = latest_per_key(cand.select(*keys, *payload), keys, payload, payload)
        prev = winners.before(epoch)
        new = prev.join(touched_keys, keys, "left_anti").unionByName(decided.select(*prev.columns))
        winners.commit(epoch, new)
        return True

    def batch(df: DataFrame, epoch: int) -> None:
        # A run may stop after its state is kept and before the table is switched, so a replay switches it again.
        if not winners.committed(epoch) and not decide(df, epoch):
            return
        target = merge_by_key(spark.read.parquet(base_path), winners.current().select(*info.columns), keys)
        warehouse.replace(info, target)

    _run(arrivals(spark, feed_dir), batch, f"{work}/checkpoint", f"upsert_{spec.key}")
    return rejected


def stream_upsert_comments(spark: SparkSession, tables_dir: str, landing_root: str, feed_dir: str,
                           source_key: str = "sg_comments", initial: DataFrame | None = None,
                           workdir: str | None = None) -> DataFrame:
    """Stream an upsert source into its target; returns the target's rows."""
    specs, work = _context(spark, tables_dir, workdir)
    spec = specs[source_key]
    wh = Warehouse(spark, f"{work}/warehouse", catalog_prefix=_prefix(work))
    stream_upsert(spark, spec, landing_root, feed_dir, wh, work, initial)
    info = table_info(spec, spec.target)
    return wh.read(info).select(*file_order(spec))


# ------------------------------------------------------------------ running aggregates


def _multi_source_batch(spark, specs_list, root, df):
    sf = spec_frame(spark, specs_list)
    sel = select_objects(df, sf)
    n = max([max(len(s.column_order), 1) for s in specs_list] or [1])
    return sel, arrived_lines(spark, root, sel, n)


DISTINCT_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("first", T.StructType([
        T.StructField("updated_at", T.TimestampType()), T.StructField("object_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()), T.StructField("user_id", T.StringType()),
        T.StructField("message", T.StringType())])),
    T.StructField("deliveries", T.LongType()),
])


def stream_distinct_messages(spark: SparkSession, tables_dir: str, landing_root: str, feed_dir: str,
                             workdir: str | None = None) -> DataFrame:
    """Each distinct message once per source, with its first delivery and delivery count.

    A micro-batch keeps only its own messages; they are merged when they are read.
    """
    specs, work = _context(spark, tables_dir, workdir)
    srcs = sources_with_mode(specs, "append", valid_only=True)
    state = EpochState(spark, f"{work}/state", DISTINCT_SCHEMA)

    def batch(df: DataFrame, epoch: int) -> None:
        if state.committed(epoch):
            return
        _, lines = _multi_source_batch(spark, srcs, landing_root, df)
        if lines is None:
            return
        v = lines.where("valid").select(
            "source_key", bound("id").alias("id"), F.col("event_ts").alias("timestamp"),
            F.struct("updated_at", "object_id", "row_no", bound("user_id").alias("user_id"),
                     bound("message").alias("message")).alias("first"))
        state.commit(epoch, merged(v.withColumn("deliveries", F.lit(1).cast("long"))))

    def merged(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy("source_key", "id", "timestamp").agg(
            F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"))

    _run(arrivals(spark, feed_dir), batch, f"{work}/checkpoint", "distinct_messages")
    return merged(state.all()).select(
        "source_key", "id", "timestamp", F.col("first.user_id").alias("user_id"),
        F.col("first.message").alias("message"), F.col("first.updated_at").alias("first_arrival"), "deliveries")


COUNTS_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()), T.StructField("interval_start", T.TimestampType()),
    T.StructField("files", T.LongType()), T.StructField("valid_rows", T.LongType()),
    T.StructField("invalid_rows", T.LongType()),
])


def stream_interval_counts(spark: SparkSession, tables_dir: str, landing_root: str, feed_dir: str,
                           workdir: str | None = None) -> DataFrame:
    """Running files and valid/invalid records per source and arrival interval."""
    specs, work = _context(spark, tables_dir, workdir)
    srcs = sources_with_mode(specs)
    state = EpochState(spark, f"{work}/state", COUNTS_SCHEMA)

    def batch(df: DataFrame, epoch: int) -> None:
        if state.committed(epoch):
            return
        sel, lines = _multi_source_batch(spark, srcs, landing_root, df)
        sel = sel.withColumn("interval_start", interval_start(F.col("updated_at"), F.col("step_us")))
        files = sel.groupBy("source_key", "interval_start").agg(F.count(F.lit(1)).alias("files"))
        parts = [files.withColumn("valid_rows", F.lit(0).cast("long")).withColumn("invalid_rows", F.lit(0).cast("long"))]
        if lines is not None:
            recs = lines.withColumn("interval_start", interval_start(F.col("updated_at"), F.col("step_us")))
            parts.append(recs.groupBy("source_key", "interval_start").agg(
                F.lit(0).cast("long").alias("files"), F.count_if("valid").alias("valid_rows"),
                F.count_if(~F.col("valid")).alias("invalid_rows")))
        cur = state.before(epoch)
        for p in parts:
            cur = cur.unionByName(p.select(*cur.columns))
        state.commit(epoch, cur.groupBy("source_key", "interval_start").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("files", "valid_rows", "invalid_rows")]))

    _run(arrivals(spark, feed_dir), batch, f"{work}/checkpoint", "interval_counts")
    return state.current()


FRESH_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()), T.StructField("files", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()), T.StructField("last_event", T.TimestampType()),
])


def stream_freshness_by_source(spark: SparkSession, tables_dir: str, landing_root: str, feed_dir: str,
                               workdir: str | None = None) -> DataFrame:
    """Per source: files seen, newest arrival and newest valid event time, kept across restarts."""
    specs, work = _context(spark, tables_dir, workdir)
    srcs = sources_with_mode(specs)
    state = EpochState(spark, f"{work}/state", FRESH_SCHEMA)
    sf, n = spec_frame(spark, srcs).persist(), max([len(s.column_order) for s in srcs] + [1])
    sf.count()  # Spark broadcasts a table whose size it knows to be small

    def batch(df: DataFrame, epoch: int) -> None:
        if state.committed(epoch):
            return
        sel = select_objects(df, sf)
        # Sources are found by the lines' file names: event times need nothing else of the objects.
        parts = [lines.withColumn("bucket", F.lit(bucket)) for bucket, lines in _read_arrived(spark, landing_root, sel, n)]
        lines = checked(select_objects(reduce(DataFrame.unionByName, parts), sf)) if parts else None
        parts = [sel.groupBy("source_key").agg(
            F.count(F.lit(1)).alias("files"), F.max("updated_at").alias("last_arrival"),
            F.lit(None).cast("timestamp").alias("last_event"))]
        if lines is not None:
            parts.append(lines.where("valid").groupBy("source_key").agg(
                F.lit(0).cast("long").alias("files"), F.lit(None).cast("timestamp").alias("last_arrival"),
                F.max("event_ts").alias("last_event")))
        cur = state.before(epoch)
        for p in parts:
            cur = cur.unionByName(p.select(*cur.columns))
        state.commit(epoch, cur.groupBy("source_key").agg(
            F.sum("files").cast("long").alias("files"), F.max("last_arrival").alias("last_arrival"),
            F.max("last_event").alias("last_event")))

    _run(arrivals(spark, feed_dir), batch, f"{work}/checkpoint", "freshness")
    base = spec_frame(spark, srcs).select("source_key")
    return base.join(state.current(), "source_key", "left").select(
        "source_key", F.coalesce("files", F.lit(0)).cast("long").alias("files"), "last_arrival", "last_event")


__all__ = [
    "EpochState", "arrivals", "processed_files", "stream_append", "stream_append_messages", "stream_distinct_messages",
    "stream_freshness_by_source", "stream_interval_counts", "stream_upsert", "stream_upsert_comments",
]
