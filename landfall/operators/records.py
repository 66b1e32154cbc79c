"""Binding delivered records to their sources.

``source_records`` pairs each object a source selects with that object's
records and evaluates, per row, the source's validity rule and event time.
The per-source rules are columns of the broadcast spec table, so sources with
different layouts are handled in one pass over the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config import SPEC_SCHEMA, FieldSpec, SourceSpec, spec_frame, spec_row, spark_type
from landfall.functions.timestamps import parse_instant
from landfall.functions.validity import bind_field, layout_valid, read_value, record_valid
from landfall.sources.landing import select_objects


def position_of(column_names: str, name: str) -> Column:
    """1-based position of ``name`` in a source's bound column names (0 if absent)."""
    return F.array_position(F.col(column_names), F.lit(name)).cast("int")


def bound(name: str, fields: str = "fields") -> Column:
    """The field bound to column ``name`` by the row's source, or null."""
    pos = position_of("column_names", name)
    return F.when(pos > 0, bind_field(fields, pos))


def event_time(fields: str = "fields") -> Column:
    """The source's first TIMESTAMP field read as an instant."""
    return F.when(F.col("time_pos").isNotNull(), parse_instant(bind_field(fields, F.col("time_pos"))))


def source_records(selected: DataFrame, records: DataFrame) -> DataFrame:
    """Join selected (source, object) pairs to their records and validate each row.

    Adds ``valid`` (the row passes the source's rules) and ``event_ts`` (its
    event time as an instant). Objects without records drop out; callers that
    count empty files join the selection separately.
    """
    return checked(selected.join(records, "object_id"))


def checked(records: DataFrame) -> DataFrame:
    """Validate records that have the columns of their source's spec row."""
    return records.withColumn("valid", record_valid()).withColumn("event_ts", event_time())


def sources_with_mode(specs: dict[str, SourceSpec], mode: str | None = None, valid_only: bool = False):
    out = [s for s in specs.values() if s.parsed]
    if mode is not None:
        out = [s for s in out if s.mode == mode]
    if valid_only:
        out = [s for s in out if s.valid]
    return out


def selected_records(spark: SparkSession, specs, objects: DataFrame, records: DataFrame) -> DataFrame:
    """Records of every object each of ``specs`` selects, ignoring time."""
    return source_records(select_objects(objects, spec_frame(spark, specs)), records)


# The fixed layout of the two delivered-row tables, used where a report reads
# them without a source document: all four named fields REQUIRED, the fourth a
# TIMESTAMP.
CHAT_SPEC = SourceSpec(
    key="chat",
    parsed=True,
    module_name="extract.extract_gcs",
    column_order=("id", "user_id", "message", "timestamp"),
    fields=(
        FieldSpec("id", "id", "STRING", "REQUIRED"),
        FieldSpec("message", "message", "STRING", "REQUIRED"),
        FieldSpec("timestamp", "timestamp", "TIMESTAMP", "REQUIRED"),
        FieldSpec("user_id", "user_id", "STRING", "REQUIRED"),
    ),
    file_format="csv",
)
COMMENT_SPEC = SourceSpec(
    key="comments",
    parsed=True,
    module_name="extract.extract_txt",
    column_order=("id", "user_id", "comment", "created_at"),
    fields=(
        FieldSpec("id", "id", "STRING", "REQUIRED"),
        FieldSpec("user_id", "user_id", "STRING", "REQUIRED"),
        FieldSpec("comment", "comment", "STRING", "REQUIRED"),
        FieldSpec("created_at", "created_at", "TIMESTAMP", "REQUIRED"),
    ),
    keys=("id",),
    order_by="created_at",
    file_format="csv",
)


def _literal(value) -> Column:
    return F.create_map(*(F.lit(x) for pair in value.items() for x in pair)) if isinstance(value, dict) else F.lit(value)


def spec_columns(spec: SourceSpec) -> list[Column]:
    """The spec-table columns of one source as literals, for a single-layout input."""
    row = spec_row(spec)
    names = [f.name for f in SPEC_SCHEMA.fields]
    keep = ("n_cols", "column_names", "required_pos", "ts_pos", "time_pos", "value_types")
    values = {n: _literal(v).cast(SPEC_SCHEMA[n].dataType).alias(n) for n, v in zip(names, row)}
    return [values[n] for n in names if n in keep]


def validate_rows(records: DataFrame, spec: SourceSpec) -> DataFrame:
    """Validate records against one fixed layout (no object selection)."""
    row = dict(zip([f.name for f in SPEC_SCHEMA.fields], spec_row(spec)))
    return (
        records.select("*", *spec_columns(spec))
        .withColumn("valid", layout_valid(row["n_cols"], row["required_pos"], row["ts_pos"], row["value_types"]))
        .withColumn("event_ts", event_time())
    )


def named(spec: SourceSpec, fields: str = "fields") -> list[Column]:
    """The schema's columns bound by position, named by the schema (raw text)."""
    out = []
    for i, key in enumerate(spec.column_order, start=1):
        f = spec.field_for(key)
        out.append(bind_field(fields, i).alias(f.name if f else key))
    return out


def typed(spec: SourceSpec, fields: str = "fields") -> list[Column]:
    """The schema's columns in table order, read as the types that the schema declares."""
    pos = {k: i for i, k in enumerate(spec.column_order, start=1)}
    out = []
    for f in spec.fields:
        raw = bind_field(fields, pos[f.key]) if f.key in pos else F.lit(None).cast("string")
        out.append(read_value(raw, spark_type(f.type)).alias(f.name))
    return out
