"""Reports over the landing inventory, the delivered records and the run log.

Every function here takes ``(spark, tables_dir, ...)``, reads the landing
tables under ``tables_dir`` and returns a DataFrame; nothing is collected
except the source documents. They answer the operational questions of an
ingestion team: which files a source takes and when, which records would be
rejected and why, how late data arrives, what the scheduler missed, and how
users behave in the chat feeds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.config import INGESTION_TS, SourceSpec, parsed_documents, read_specs, spec_frame
from landfall.functions.timestamps import batch_id, interval_start, micros, parse_instant, to_instant
from landfall.operators.latest import latest_per_key, merge_by_key
from landfall.operators.percentiles import exact_percentiles
from landfall.operators.records import (
    CHAT_SPEC,
    COMMENT_SPEC,
    bound,
    validate_rows,
    position_of,
    source_records,
    sources_with_mode,
)
from landfall.operators.sessions import sessionize
from landfall.session import configure
from landfall.sources import tables as tb
from landfall.sources.landing import in_interval, select_objects, with_interval

HOUR_US = 3600 * 1_000_000
SLIDE_US = 300 * 1_000_000


def _specs(spark: SparkSession, tables_dir: str):
    configure(spark)
    return read_specs(spark, tables_dir)


def _selected(spark, tables_dir, specs, mode=None):
    return select_objects(tb.inventory(spark, tables_dir), spec_frame(spark, sources_with_mode(specs, mode)))


# ------------------------------------------------------------------ configs


def validate_source_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source document checked against the config rules, before any write."""
    schema = "source_key string, mode string, valid boolean, errors array<string>, warnings array<string>"
    return parsed_documents(tb.read_table(spark, tables_dir, "source_configs"),
                            lambda s: [(s.key, s.mode, s.valid, list(s.errors), list(s.warnings))], schema)


def _table_order(s: SourceSpec) -> list[tuple]:
    columns = [(f.name, s.column_order.index(f.key) + 1 if f.key in s.column_order else None) for f in s.fields]
    if s.mode == "append":
        columns.append((INGESTION_TS, None))
    return [(s.key, i, name, position, s.valid) for i, (name, position) in enumerate(columns, 1)] if s.parsed else []


def project_to_table_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target column order of every parsed source and each column's file position."""
    schema = "source_key string, position int, column_name string, file_position int, valid boolean"
    return parsed_documents(tb.read_table(spark, tables_dir, "source_configs"), _table_order, schema)


# ---------------------------------------------------------------- selection


def match_files_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (source, object) pair the selection rule admits, ignoring time."""
    specs = _specs(spark, tables_dir)
    return _selected(spark, tables_dir, specs).select("source_key", "object_id", F.col("warned"))


def list_interval_files(spark: SparkSession, tables_dir: str, source_key: str = "sg_chat",
                        start="2026-02-23T00:00Z", end="2026-03-09T00:00Z") -> DataFrame:
    """The batch manifest: what one source would load for ``[start, end)``."""
    specs = _specs(spark, tables_dir)
    sel = select_objects(tb.inventory(spark, tables_dir), spec_frame(spark, [specs[source_key]]))
    return sel.where(in_interval(F.col("updated_at"), start, end)).select("object_id", "object_name", "updated_at")


def assign_arrival_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selected object's schedule interval and the batch id its rows carry."""
    specs = _specs(spark, tables_dir)
    return with_interval(_selected(spark, tables_dir, specs)).select(
        "source_key", "object_id", "interval_start", "batch_id"
    )


def prefix_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects taken only because the prefix is a text prefix of another folder."""
    specs = _specs(spark, tables_dir)
    sel = _selected(spark, tables_dir, specs)
    rest = F.expr("substring(object_name, char_length(prefix) + 1)")
    return sel.where(F.substring(rest, 1, 1) != "/").select(
        "source_key", "object_id", "object_name", F.concat(F.col("prefix"), F.substring_index(rest, "/", 1)).alias("folder")
    )


def path_date_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose YYYY/MM/DD folder differs from their UTC arrival date."""
    configure(spark)
    objs = tb.inventory(spark, tables_dir)
    runs = F.regexp_extract_all(F.col("object_name"), F.lit(r"(?<![^/])([0-9]{4}/[0-9]{2}/[0-9]{2})(?![^/])"), 1)
    dates = F.transform(runs, lambda x: F.to_date(F.try_to_timestamp(x, F.lit("yyyy/MM/dd"))))
    path_date = F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))
    out = objs.select("object_id", "object_name", path_date.alias("path_date"), F.to_date("updated_at").alias("arrival_date"))
    return out.where(F.col("path_date").isNotNull() & (F.col("path_date") != F.col("arrival_date"))).withColumn(
        "days", F.datediff("arrival_date", "path_date")
    )


def header_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected files whose header names differ from the names bound by position."""
    specs = _specs(spark, tables_dir)
    sel = _selected(spark, tables_dir, specs).where(F.col("header").isNotNull())
    return sel.where(~F.col("header").eqNullSafe(F.col("column_names"))).select(
        "source_key", "object_id", "header", F.col("column_names").alias("expected")
    )


def _record_counts(spark, tables_dir) -> DataFrame:
    """Records per object, pre-aggregated before any join with the inventory."""
    return (
        tb.read_table(spark, tables_dir, "chat_rows").select("object_id")
        .unionByName(tb.read_table(spark, tables_dir, "comment_rows").select("object_id"))
        .groupBy("object_id").agg(F.count(F.lit(1)).alias("n_records"))
    )


def empty_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected objects with no data line: zero-byte or header-only."""
    specs = _specs(spark, tables_dir)
    sel = _selected(spark, tables_dir, specs)
    return sel.join(_record_counts(spark, tables_dir), "object_id", "left_anti").select(
        "source_key", "object_id", "object_name",
        F.when(F.col("header").isNull(), "zero_byte").otherwise("header_only").alias("kind"),
    )


def interval_volume_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and delivered records per source and schedule interval."""
    specs = _specs(spark, tables_dir)
    sel = with_interval(_selected(spark, tables_dir, specs))
    joined = sel.join(_record_counts(spark, tables_dir), "object_id", "left")
    return joined.groupBy("source_key", "interval_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("n_records").isNull()).alias("empty_files"),
    )


# ------------------------------------------------------------------ run log


def runs_by_bucket(runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Each run once per schedule bucket its interval overlaps.

    Matching objects to runs is a range condition (``interval_start <=
    updated_at < interval_end``). Expanding each run to the aligned buckets it
    covers turns it into an equi-join on ``(source_key, bucket)`` followed by
    the exact range filter, so no pairs outside a bucket are ever formed.
    """
    r = runs.join(specs.select("source_key", "step_us"), "source_key")
    first = F.unix_micros(interval_start(F.col("interval_start"), F.col("step_us")))
    last = F.unix_micros(interval_start(F.col("interval_end") - F.expr("INTERVAL 1 MICROSECOND"), F.col("step_us")))
    return r.withColumn(
        "bucket", F.explode(F.sequence(first, F.greatest(first, last), F.col("step_us")))
    ).withColumn("bucket", F.timestamp_micros("bucket")).drop("step_us")


def runs_with_objects(runs: DataFrame, selected: DataFrame) -> DataFrame:
    """(run, object) pairs with the object inside the run's interval."""
    objs = with_interval(selected).select(
        "source_key", F.col("interval_start").alias("bucket"), "object_id", "object_name", "updated_at"
    )
    return runs.join(objs, ["source_key", "bucket"]).where(
        (F.col("updated_at") >= F.col("interval_start")) & (F.col("updated_at") < F.col("interval_end"))
    )


def skip_empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's interval holds any selected file."""
    specs = _specs(spark, tables_dir)
    parsed = sources_with_mode(specs)
    sf = spec_frame(spark, parsed)
    runs = tb.runs(spark, tables_dir)
    rb = runs_by_bucket(runs, sf)
    pairs = runs_with_objects(rb, _selected(spark, tables_dir, specs))
    counts = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
    base = runs.join(sf.select("source_key"), "source_key")
    return base.join(counts, "run_id", "left").select(
        "run_id", "source_key", "interval_start",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.col("files").isNull().alias("skipped"),
    )


def batch_footprint_report(spark: SparkSession, tables_dir: str, source_key: str = "sg_chat") -> DataFrame:
    """Audit trail: every (run, object) pair a source's runs select."""
    specs = _specs(spark, tables_dir)
    s = specs[source_key]
    sf = spec_frame(spark, [s])
    runs = tb.runs(spark, tables_dir).where(F.col("source_key") == source_key)
    pairs = runs_with_objects(runs_by_bucket(runs, sf), select_objects(tb.inventory(spark, tables_dir), sf))
    location = f"{(s.bucket or '').rstrip('/')}/{(s.prefix or '').lstrip('/')}"
    glob = "**/*.csv" if s.csv_only else None
    return pairs.select(
        "run_id", batch_id(F.col("interval_start")).alias("batch_id"), F.lit(location).alias("location"),
        F.lit(glob).cast("string").alias("glob"), "interval_start", "interval_end", "object_id", "object_name",
    )


def missed_interval_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected objects that no run of their source ever covers."""
    specs = _specs(spark, tables_dir)
    sf = spec_frame(spark, sources_with_mode(specs))
    sel = _selected(spark, tables_dir, specs)
    covered = runs_with_objects(runs_by_bucket(tb.runs(spark, tables_dir), sf), sel).select("source_key", "object_id")
    return with_interval(sel).join(covered, ["source_key", "object_id"], "left_anti").select(
        "source_key", "object_id", "interval_start"
    )


def run_schedule_coverage(spark: SparkSession, tables_dir: str, start="2026-02-23T00:00Z",
                          end="2026-03-09T00:00Z") -> DataFrame:
    """Per source and day: intervals the schedule implies, covered and missed."""
    specs = _specs(spark, tables_dir)
    sf = spec_frame(spark, sources_with_mode(specs))
    s_us, e_us = micros(to_instant(start)), micros(to_instant(end))
    expected = sf.select(
        "source_key",
        F.explode(F.sequence(F.lit(s_us), F.lit(e_us) - F.col("step_us"), F.col("step_us"))).alias("t"),
    ).select("source_key", F.timestamp_micros("t").alias("t"))
    runs = tb.runs(spark, tables_dir)
    starts = runs.select("source_key", F.col("interval_start").alias("t")).distinct().withColumn("_run", F.lit(True))
    per_t = expected.join(starts, ["source_key", "t"], "left").withColumn("day", F.to_date("t"))
    cov = per_t.groupBy("source_key", "day").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(F.col("_run").isNotNull()).alias("covered")
    )
    per_day_runs = runs.groupBy("source_key", F.to_date("interval_start").alias("day")).agg(
        F.count(F.lit(1)).alias("runs")
    )
    return cov.join(per_day_runs, ["source_key", "day"], "left").select(
        "source_key", "day", "expected", "covered", (F.col("expected") - F.col("covered")).alias("missed"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
    )


def rerun_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals run more than once, and how late the last run came."""
    configure(spark)
    runs = tb.runs(spark, tables_dir)
    g = runs.groupBy("source_key", "interval_start").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("run_type") == "retry").alias("retry_runs"),
        F.count_if(F.col("run_type") == "manual").alias("manual_runs"),
        F.max("queued_at").alias("last_queued_at"),
        F.max("interval_end").alias("_end"),
    ).where(F.col("runs") >= 2)
    return g.select(
        "source_key", "interval_start", "runs", "retry_runs", "manual_runs", "last_queued_at",
        ((F.unix_micros("last_queued_at") - F.unix_micros("_end")) / F.lit(float(HOUR_US))).alias("delay_hours"),
    )


# --------------------------------------------------------- record validity


def _reasons(time_col: str, names: list[str]) -> F.Column:
    codes = [F.when(F.col("extra").isNotNull() & (F.size("extra") > 0), F.lit("field_count"))]
    codes += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in names]
    codes.append(F.when(F.col(time_col).isNotNull() & parse_instant(F.col(time_col)).isNull(), F.lit(f"bad_{time_col}")))
    return F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda x: x.isNotNull())))


def invalid_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record that fails validation, with all its reasons."""
    configure(spark)
    chat = tb.read_table(spark, tables_dir, "chat_rows").select(
        "object_id", "row_no", _reasons("timestamp", tb.CHAT_FIELDS).alias("reasons"))
    comments = tb.read_table(spark, tables_dir, "comment_rows").select(
        "object_id", "row_no", _reasons("created_at", tb.COMMENT_FIELDS).alias("reasons"))
    return chat.unionByName(comments).where(F.size("reasons") > 0).dropDuplicates(["object_id", "row_no"])


def parse_event_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat record's event-time text as a UTC instant, or null."""
    configure(spark)
    return tb.read_table(spark, tables_dir, "chat_rows").select(
        "object_id", "row_no", parse_instant(F.col("timestamp")).alias("ts")
    )


def valid_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid chat records with named columns: id, user_id, message, ts, object_id, row_no."""
    j = validate_rows(tb.chat_records(spark, tables_dir), CHAT_SPEC).where("valid")
    return j.select(
        "object_id", "row_no", F.col("fields")[0].alias("id"), F.col("fields")[1].alias("user_id"),
        F.col("fields")[2].alias("message"), F.col("event_ts").alias("ts"),
    )


def valid_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = validate_rows(tb.comment_records(spark, tables_dir), COMMENT_SPEC).where("valid")
    return j.select(
        "object_id", "row_no", F.col("fields")[0].alias("id"), F.col("fields")[1].alias("user_id"),
        F.col("fields")[2].alias("comment"), F.col("event_ts").alias("created_at"),
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages delivered more than once with the same id and event time."""
    configure(spark)
    v = valid_chat(spark, tables_dir)
    return v.groupBy("id", F.col("ts").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("object_id").alias("files"),
        F.count_distinct("message").alias("texts"), F.count_distinct("user_id").alias("users"),
    ).where(F.col("copies") >= 2)


def late_row_report(spark: SparkSession, tables_dir: str, threshold_us: int = HOUR_US) -> DataFrame:
    """Per arrival day: records, records later than the threshold, worst lag."""
    configure(spark)
    v = valid_chat(spark, tables_dir).join(tb.inventory(spark, tables_dir).select("object_id", "updated_at"), "object_id")
    lag = F.unix_micros("updated_at") - F.unix_micros("ts")
    return v.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lag > F.lit(threshold_us)).alias("late_rows"),
        (F.max(lag) / F.lit(float(HOUR_US))).alias("max_lag_hours"),
    )


def hourly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records, distinct messages and users per UTC hour of event time."""
    configure(spark)
    v = valid_chat(spark, tables_dir)
    return v.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id", "ts").alias("messages"),
        F.count_distinct("user_id").alias("users"),
    )


def user_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's distinct messages per UTC day, with first and last times."""
    configure(spark)
    v = valid_chat(spark, tables_dir)
    return v.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count_distinct("id", "ts").alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def top_users_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct messages on each day.

    The rank filter is planned as a map-side group limit, so each task ships
    at most k rows per day to the final ranking.
    """
    daily = user_daily_summary(spark, tables_dir)
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("user_id").asc())
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int"), "user_id", "messages"
    )


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users, users seen for the first time, and messages per UTC day."""
    configure(spark)
    v = valid_chat(spark, tables_dir).withColumn("day", F.to_date("ts"))
    daily = v.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"), F.count_distinct("id", "ts").alias("messages")
    )
    first = v.groupBy("user_id").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_users")
    )
    return daily.join(first, "day", "left").select(
        "day", "active_users", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"), "messages"
    )


def user_retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who first wrote on a day, how many write again on each later day.

    A user's first day is the UTC date of their earliest message, so a late
    delivery can move it back. Users are counted per active day once,
    however many messages they sent.
    """
    days = valid_chat(spark, tables_dir).select("user_id", F.to_date("ts").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    active = days.join(first, "user_id").groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(
        F.count("*").alias("active_users"))
    cohorts = first.groupBy("first_day").agg(F.count("*").alias("cohort_users"))
    return active.join(cohorts, "first_day").select(
        "first_day", "days_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_message_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per chat user, split by quiet gaps longer than ``gap``."""
    configure(spark)
    msgs = valid_chat(spark, tables_dir).select("user_id", "id", "ts").distinct()
    per_instant = msgs.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    s = sessionize(per_instant, "user_id", "ts", weight="n", gap_us=gap_minutes * 60 * 1_000_000)
    return s.select("user_id", "session_start", "session_end", F.col("events").cast("long").alias("messages"))


def comment_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delivered comment version in delivery order, with regressions."""
    configure(spark)
    v = valid_comments(spark, tables_dir).join(
        tb.inventory(spark, tables_dir).select("object_id", F.col("updated_at").alias("delivered_at")), "object_id"
    )
    w = Window.partitionBy("id").orderBy("delivered_at", "object_id", "row_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return v.select(
        "object_id", "row_no", "id", "created_at", "delivered_at",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.coalesce(F.col("created_at") < F.max("created_at").over(before), F.lit(False)).alias("regressed"),
        F.coalesce(F.col("user_id") != F.lag("user_id").over(w), F.lit(False)).alias("user_changed"),
    )


def dedup_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid comment per id; ties to the greatest user_id, then comment."""
    configure(spark)
    v = valid_comments(spark, tables_dir)
    return latest_per_key(v, ["id"], ["created_at", "user_id", "comment"], ["created_at", "user_id", "comment"]).select(
        "id", "user_id", "comment", "created_at"
    )


def merge_upsert_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """comment_base with the deduplicated comments merged in by id."""
    configure(spark)
    base = tb.read_table(spark, tables_dir, "comment_base").select("id", "user_id", "comment", "created_at")
    return merge_by_key(base, dedup_latest_per_key(spark, tables_dir), ["id"])


def target_key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that occur more than once in an existing upsert target."""
    configure(spark)
    base = tb.read_table(spark, tables_dir, "comment_base")
    return base.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("user_id", "comment", "created_at").alias("versions")
    ).where(F.col("copies") >= 2)


# ------------------------------------------------------ per-source records


def _source_records(spark, tables_dir, specs, mode=None) -> DataFrame:
    return source_records(_selected(spark, tables_dir, specs, mode), tb.records(spark, tables_dir))


def file_validity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid data lines of each selected file, for resend requests."""
    specs = _specs(spark, tables_dir)
    sel = _selected(spark, tables_dir, specs)
    per = source_records(sel, tb.records(spark, tables_dir)).groupBy("source_key", "object_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.min(F.when(~F.col("valid"), F.col("row_no"))).alias("first_invalid_row_no"),
    )
    return sel.select("source_key", "object_id").join(per, ["source_key", "object_id"], "left").select(
        "source_key", "object_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "valid_lines", "invalid_lines")],
        F.col("first_invalid_row_no").cast("int"),
    )


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and REQUIRED field: counted lines and nulls."""
    specs = _specs(spark, tables_dir)
    parsed = sources_with_mode(specs)
    slots = []
    for s in parsed:
        for i, key in enumerate(s.column_order, start=1):
            f = s.field_for(key)
            if f is not None and f.required:
                slots.append((s.key, f.name, i))
    slot_df = spark.createDataFrame(slots, "source_key string, field string, pos int")
    # Only which fields are null matters, so lines are counted by that for each object before they meet its sources.
    missing = F.array_compact(F.transform("fields", lambda value, i: F.when(value.isNull(), i + 1)))
    recs = tb.records(spark, tables_dir).groupBy("object_id", "field_count", missing.alias("missing")).agg(F.count("*").alias("n"))
    # Lines are those of the files: an object with a null header is a zero-byte file.
    sel = _selected(spark, tables_dir, specs).where(F.col("header").isNotNull()).select("source_key", "object_id", "n_cols")
    recs = sel.join(recs, "object_id").where(F.col("field_count") == F.col("n_cols"))
    counts = recs.groupBy("source_key", "missing").agg(F.sum("n").alias("n"))
    lines = counts.groupBy("source_key").agg(F.sum("n").alias("lines"))
    nulls = counts.select("source_key", F.explode("missing").alias("pos"), "n").join(slot_df, ["source_key", "pos"]).groupBy(
        "source_key", "field").agg(F.sum("n").alias("nulls"))
    return slot_df.join(lines, "source_key", "left").join(nulls, ["source_key", "field"], "left").select(
        "source_key", "field", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        (F.coalesce("nulls", F.lit(0)) == 0).alias("passed"),
    )


def freshness_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: selected files, newest arrival and newest valid event time."""
    specs = _specs(spark, tables_dir)
    sf = spec_frame(spark, sources_with_mode(specs))
    sel = _selected(spark, tables_dir, specs)
    files = sel.groupBy("source_key").agg(F.count(F.lit(1)).alias("files"), F.max("updated_at").alias("last_arrival"))
    events = source_records(sel, tb.records(spark, tables_dir)).where("valid").groupBy("source_key").agg(
        F.max("event_ts").alias("last_event")
    )
    return sf.select("source_key").join(files, "source_key", "left").join(events, "source_key", "left").select(
        "source_key", F.coalesce("files", F.lit(0)).cast("long").alias("files"), "last_arrival", "last_event"
    )


def arrival_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of arrival lag per source, in seconds."""
    specs = _specs(spark, tables_dir)
    recs = _source_records(spark, tables_dir, specs).where("valid")
    lag = ((F.unix_micros("updated_at") - F.unix_micros("event_ts")) / F.lit(1e6)).alias("lag")
    return exact_percentiles(recs.select("source_key", lag), "source_key", "lag", [0.5, 0.9, 0.99],
                             ["p50_s", "p90_s", "p99_s"], bucket_width=60.0)


def user_activity_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct chat messages and comments over all sources."""
    specs = _specs(spark, tables_dir)
    recs = _source_records(spark, tables_dir, specs).where("valid")
    idf = F.when(position_of("column_names", "id") > 0, bound("id")).otherwise(F.element_at("fields", 1))
    r = recs.select("source_key", "mode", F.element_at("fields", 2).alias("user_id"), idf.alias("id"), "event_ts")
    chat = F.when(F.col("mode") == "append", F.struct("source_key", "id", "event_ts"))
    comment = F.when(F.col("mode") == "upsert", F.struct("source_key", "id"))
    return r.groupBy("user_id").agg(
        F.count_distinct(chat).alias("chat_messages"), F.count_distinct(comment).alias("comments"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"),
    )


def rejected_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and schedule interval holding an invalid line: why its batch cannot load.

    Counts invalid lines by reason (wrong field count; right count but a null
    REQUIRED field; right count but a bad TIMESTAMP), the objects involved and
    the first arrival carrying an invalid line, so that the files to resend
    are known before any load is attempted. Objects with a null header are
    zero-byte files and hold no lines.
    """
    specs = _specs(spark, tables_dir)
    sel = with_interval(_selected(spark, tables_dir, specs)).where(F.col("header").isNotNull())
    recs = source_records(sel, tb.records(spark, tables_dir))
    right = F.col("field_count") == F.col("n_cols")
    null_req = F.exists(F.col("required_pos"), lambda p: F.element_at("fields", p).isNull())
    bad_ts = F.exists(F.col("ts_pos"), lambda p: F.element_at("fields", p).isNotNull()
                      & parse_instant(F.element_at("fields", p)).isNull())
    g = recs.groupBy("source_key", "interval_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("invalid_rows"),
        F.count_if(~right).alias("bad_field_count"), F.count_if(right & null_req).alias("null_required"),
        F.count_if(right & bad_ts).alias("bad_timestamp"),
        F.count_distinct(F.when(~F.col("valid"), F.col("object_id"))).alias("bad_files"),
        F.min(F.when(~F.col("valid"), F.col("updated_at"))).alias("first_bad_arrival"),
    )
    return g.where(F.col("invalid_rows") > 0)


def interval_validity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and hour, the share of schedule intervals that an invalid line keeps from loading.

    An interval counts once if a selected object arrived in it, whether or
    not a run ever covered it.
    """
    specs = _specs(spark, tables_dir)
    intervals = with_interval(_selected(spark, tables_dir, specs)).select("source_key", "interval_start").distinct()
    records = _source_records(spark, tables_dir, specs).where("not valid and header is not null")
    bad = with_interval(records).select("source_key", "interval_start").distinct().withColumn("bad", F.lit(1))
    per_hour = intervals.join(bad, ["source_key", "interval_start"], "left").groupBy("source_key", F.date_trunc("hour", "interval_start").alias("hour"))
    return per_hour.agg(F.count("*").alias("intervals"), F.count("bad").alias("rejected"), (F.count("bad") / F.count("*")).alias("rejected_share"))


def _append_records(spark, tables_dir):
    specs = _specs(spark, tables_dir)
    recs = _source_records(spark, tables_dir, specs, mode="append").where("valid")
    return recs.select(
        "source_key", "object_id", "updated_at", bound("id").alias("id"), user_field().alias("user_id"),
        bound("message").alias("message"), F.col("event_ts").alias("ts"),
    )


def user_field():
    """The sender: the column bound to user_id, or the second field when a layout names it otherwise."""
    return F.when(position_of("column_names", "user_id") > 0, bound("user_id")).otherwise(F.element_at("fields", 2))


def sliding_hour_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and users per append source over 1-hour windows sliding by 5 minutes."""
    r = _append_records(spark, tables_dir).where("ts is not null").withColumn("slot", F.unix_micros(interval_start(F.col("ts"), SLIDE_US)))
    # A message has one time and so one 5-minute slot: a window's messages are those of its slots together.
    messages = r.groupBy("source_key", "slot", "id", "ts").agg(F.count("*").alias("records")).groupBy("source_key", "slot").agg(
        F.sum("records").alias("records"), F.count("id").alias("messages"))
    slots = messages.select("source_key", F.explode(_windows_of(F.col("slot"))).alias("start"), "records", "messages", F.lit(0).alias("users"))
    # A user counts in a window at the first slot that they have in it.
    seen = r.where("user_id is not null").select("source_key", "user_id", "slot").distinct()
    before = F.lag("slot").over(Window.partitionBy("source_key", "user_id").orderBy("slot"))
    users = seen.withColumn("before", before).select(
        "source_key", F.explode(_windows_of(F.col("slot"), F.col("before"))).alias("start"), F.lit(0).alias("records"), F.lit(0).alias("messages"), F.lit(1).alias("users"))
    return slots.unionByName(users).groupBy("source_key", "start").agg(*[F.sum(c).alias(c) for c in ("records", "messages", "users")]).select(
        "source_key", F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + HOUR_US).alias("window_end"),
        "records", "messages", "users")


def _windows_of(slot: Column, after: Column | None = None) -> Column:
    """Starts of the hour-long windows that hold a slot, or only of those that begin later than ``after``."""
    return F.sequence(F.greatest(slot - HOUR_US, slot - HOUR_US if after is None else after) + SLIDE_US, slot, F.lit(SLIDE_US))


def event_arrival_day_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event day against arrival day per append source."""
    r = _append_records(spark, tables_dir)
    return r.groupBy("source_key", F.to_date("ts").alias("event_day"), F.to_date("updated_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id", "ts").alias("messages")
    ).select("source_key", "event_day", "arrival_day",
             F.datediff("arrival_day", "event_day").cast("int").alias("days_late"), "records", "messages")


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per append source and day (HyperLogLog++)."""
    r = _append_records(spark, tables_dir)
    return r.groupBy("source_key", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")
    )


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated p50, p90, p99 of message length in code points per chat source."""
    r = _append_records(spark, tables_dir).withColumn("len", F.char_length("message"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("source_key").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("len").alias("max_len")).select(
        "source_key", "rows", F.col("q")[0].cast("int").alias("p50_len"), F.col("q")[1].cast("int").alias("p90_len"),
        F.col("q")[2].cast("int").alias("p99_len"), F.col("max_len").cast("int"),
    )


def approx_top_users(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of a source's valid records, with counts.

    Candidates come from a per-partition heavy-hitter summary: each task keeps
    only users above a fraction of its own rows, which any user above
    ``share`` overall must pass in at least one task. Only candidates are then
    counted, so the job never holds a count for every user.
    """
    from landfall.operators.heavy import heavy_hitters

    r = _append_records(spark, tables_dir).select("source_key", "user_id")
    return heavy_hitters(r, "source_key", "user_id", share).select(
        "source_key", "user_id", F.col("count").alias("est_records"), F.col("total").alias("total_records")
    )


def interval_volume_anomalies(spark: SparkSession, tables_dir: str, history: int = 288, z: float = 4.0,
                              min_history: int = 12) -> DataFrame:
    """Intervals whose file or record volume departs from their recent past.

    For each source, every schedule interval between its first and last
    selected file gets its file and record counts (zero when nothing
    arrived). A trailing window of ``history`` earlier intervals gives a mean
    and standard deviation; an interval is flagged when a count lies more than
    ``z`` deviations away, or when nothing arrived where the trailing mean
    expects at least one file, which is how outages show.
    """
    vol = interval_volume_by_source(spark, tables_dir)
    specs = _specs(spark, tables_dir)
    sf = spec_frame(spark, sources_with_mode(specs)).select("source_key", "step_us")
    span = vol.groupBy("source_key").agg(F.min("interval_start").alias("lo"), F.max("interval_start").alias("hi"))
    grid = span.join(sf, "source_key").select(
        "source_key",
        F.explode(F.sequence(F.unix_micros("lo"), F.unix_micros("hi"), F.col("step_us"))).alias("t"),
    ).select("source_key", F.timestamp_micros("t").alias("interval_start"))
    full = grid.join(vol, ["source_key", "interval_start"], "left").select(
        "source_key", "interval_start", F.coalesce("files", F.lit(0)).cast("double").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("double").alias("rows"),
    )
    w = Window.partitionBy("source_key").orderBy("interval_start").rowsBetween(-history, -1)
    out = full
    for c in ("files", "rows"):
        out = out.withColumn(f"{c}_mean", F.avg(c).over(w)).withColumn(f"{c}_sd", F.stddev_pop(c).over(w))
        out = out.withColumn(
            f"{c}_z", (F.col(c) - F.col(f"{c}_mean")) / F.greatest(F.col(f"{c}_sd"), F.lit(1e-9))
        )
    n_hist = F.count(F.lit(1)).over(w)
    outage = (F.col("files") == 0) & (F.col("files_mean") >= 1.0)
    flagged = (F.abs("files_z") > z) | (F.abs("rows_z") > z) | outage
    return out.withColumn("_n", n_hist).where((F.col("_n") >= min_history) & flagged).select(
        "source_key", "interval_start", F.col("files").cast("long").alias("files"), F.col("rows").cast("long").alias("rows"),
        F.round("files_mean", 3).alias("expected_files"), F.round("rows_mean", 3).alias("expected_rows"),
        F.round("files_z", 3).alias("files_z"), F.round("rows_z", 3).alias("rows_z"),
        F.when(outage, "no_files").when(F.col("rows_z") < -z, "low_volume").when(F.col("rows_z") > z, "high_volume")
        .when(F.col("files_z") > z, "many_files").otherwise("few_files").alias("kind"),
    )


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"annotations", "datetime", "SourceSpec"}]
