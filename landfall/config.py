"""Source documents: parsing, validation and the per-source spec table.

A source document has four parts: ``dag`` (id, optional display name,
retries, a ``*/N`` cron schedule), ``extract`` (the extractor module and its
config: bucket, prefix, file format, column order, destination table and,
for upserts, keys and order column), ``schema_fields`` (an ordered map of key
to ``{name, type, mode}``) and ``tables`` (dataset, name, type and optional
partition field).

Source documents are job configuration, one small document per source, so
they are parsed on the driver exactly as any job reads its settings. Row data
never passes through here. :func:`spec_frame` turns the parsed specs into a
one-row-per-source DataFrame that the data jobs join; Spark broadcasts it as
long as it is small. Reports about the documents themselves parse them in
Spark tasks (:func:`parsed_documents`).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Extractor modules named in source documents and the ingestion mode each selects.
APPEND_MODULE = "extract.extract_gcs"
UPSERT_MODULE = "extract.extract_txt"
MODES = {APPEND_MODULE: "append", UPSERT_MODULE: "upsert"}

TABLE_TYPES = ("load", "cleanse", "history", "daily", "latest")
INGESTION_TS = "ingestion_ts"
DEFAULT_STEP_MINUTES = 5

_CRON_STEP = re.compile(r"^\*/(\d+)\s+\*\s+\*\s+\*\s+\*$")


@dataclass(frozen=True)
class FieldSpec:
    key: str
    name: str
    type: str
    mode: str

    @property
    def required(self) -> bool:
        return str(self.mode).upper() == "REQUIRED"

    @property
    def is_timestamp(self) -> bool:
        return str(self.type).upper() == "TIMESTAMP"


@dataclass(frozen=True)
class TableSpec:
    dataset: str
    name: str
    type: str
    partition_field: str | None = None

    @property
    def partition_column(self) -> str | None:
        return INGESTION_TS if self.type == "load" else self.partition_field


@dataclass(frozen=True)
class SourceSpec:
    key: str
    parsed: bool
    module_name: str | None = None
    bucket: str | None = None
    prefix: str | None = None
    file_format: str | None = None
    column_order: tuple[str, ...] = ()
    dst_table: str | None = None
    keys: tuple[str, ...] | None = None
    order_by: str | None = None
    fields: tuple[FieldSpec, ...] = ()
    tables: tuple[TableSpec, ...] = ()
    step_minutes: int = DEFAULT_STEP_MINUTES
    disp_name: str | None = None
    dag_id: str | None = None
    retries: int | None = None
    errors: tuple[str, ...] = ()
    warnings: tuple[str, ...] = field(default_factory=tuple)
    #: The module isn't a standard one but names a reader that the run supplies.
    own_reader: bool = False

    @property
    def mode(self) -> str | None:
        return "append" if self.own_reader else MODES.get(self.module_name)

    @property
    def valid(self) -> bool:
        return self.parsed and not self.errors

    @property
    def csv_only(self) -> bool:
        return self.file_format == "csv"

    def field_for(self, key: str) -> FieldSpec | None:
        for f in self.fields:
            if f.key == key:
                return f
        return None

    @property
    def column_names(self) -> list[str]:
        """Name of each file column, by position: the schema name, else the key."""
        out = []
        for key in self.column_order:
            f = self.field_for(key)
            out.append(f.name if f is not None else key)
        return out

    @property
    def table_columns(self) -> list[str]:
        """Target column order: schema_fields order, then ingestion_ts for appends."""
        names = [f.name for f in self.fields]
        return names + [INGESTION_TS] if self.mode == "append" else names

    @property
    def target(self) -> TableSpec | None:
        found = [t for t in self.tables if t.name == self.dst_table]
        return found[-1] if found else None

    def table_of_type(self, table_type: str) -> TableSpec | None:
        for t in self.tables:
            if t.type == table_type:
                return t
        return None

    def timestamp_field(self) -> FieldSpec | None:
        for key in self.column_order:
            f = self.field_for(key)
            if f is not None and f.is_timestamp:
                return f
        return None

    def position_of_name(self, name: str) -> int | None:
        """1-based file position of the column bound to schema name ``name``."""
        for i, col_name in enumerate(self.column_names, start=1):
            if col_name == name and self.field_for(self.column_order[i - 1]) is not None:
                return i
        return None

    @property
    def step_us(self) -> int:
        return self.step_minutes * 60 * 1_000_000

    def require_valid(self, mode: str | None = None) -> None:
        if not self.valid:
            raise ValueError(f"source {self.key} is invalid: {', '.join(self.errors) or 'bad_json'}")
        if mode is not None and self.mode != mode:
            raise ValueError(f"source {self.key} is a {self.mode} source, not {mode}")


def _step(schedule) -> int:
    m = _CRON_STEP.match(str(schedule or "").strip())
    return int(m.group(1)) if m and int(m.group(1)) > 0 else DEFAULT_STEP_MINUTES


def parse_source(key: str, text: str | None, own_readers: bool = False) -> SourceSpec:
    """Parse one source document and check it against the config rules.

    With ``own_readers`` a module that isn't a standard one makes an append
    source whose records come from a reader of that name.
    """
    try:
        doc = json.loads(text) if text is not None else None
    except (TypeError, ValueError):
        doc = None
    if not isinstance(doc, dict):
        return SourceSpec(key=key, parsed=False, errors=("bad_json",))

    dag = doc.get("dag") or {}
    extract = doc.get("extract") or {}
    cfg = (extract.get("config") or {}) if isinstance(extract, dict) else None
    raw_fields = doc.get("schema_fields") or {}
    objects = (dag, extract, cfg, raw_fields, *(raw_fields.values() if isinstance(raw_fields, dict) else ()))
    if not all(x is None or isinstance(x, dict) for x in objects) or cfg is None:
        return SourceSpec(key=key, parsed=False, errors=("bad_json",))
    fields = tuple(
        FieldSpec(str(k), str((v or {}).get("name", k)), str((v or {}).get("type", "STRING")),
                  str((v or {}).get("mode", "NULLABLE")))
        for k, v in raw_fields.items()
    )
    tables = tuple(
        TableSpec(str(t.get("dataset")), str(t.get("name")), str(t.get("type")), t.get("partition_field"))
        for t in (doc.get("tables") or [])
        if isinstance(t, dict)
    )
    column_order = tuple(str(c) for c in (cfg.get("column_order") or []))
    keys = cfg.get("keys")
    keys = tuple(str(k) for k in keys) if isinstance(keys, list) else None
    module = extract.get("module_name")
    schema_keys = {f.key for f in fields}

    errors: set[str] = set()
    own_reader = own_readers and isinstance(module, str) and module not in MODES
    mode = "append" if own_reader else MODES.get(module)
    if mode is None:
        errors.add("unknown_module")
    if any(c not in schema_keys for c in column_order):
        errors.add("column_not_in_schema")
    if any(k not in column_order for k in schema_keys):
        errors.add("field_not_in_columns")
    if len(set(column_order)) != len(column_order):
        errors.add("duplicate_column")
    dst = cfg.get("dst_table")
    targets = [t for t in tables if t.name == dst]
    if not targets:
        errors.add("unknown_target")
    elif mode == "append" and targets[-1].type != "load":
        errors.add("target_not_load")
    if mode == "upsert":
        if not keys or any(k not in schema_keys for k in keys):
            errors.add("bad_keys")
        if cfg.get("order_by") not in schema_keys:
            errors.add("bad_order_by")

    warnings: set[str] = set()
    if cfg.get("file_format") != "csv":
        warnings.add("format_not_csv")
    if dag.get("disp_name") is None:
        warnings.add("no_display_name")

    return SourceSpec(
        key=key,
        parsed=True,
        module_name=module,
        bucket=cfg.get("bucket"),
        prefix=cfg.get("prefix"),
        file_format=cfg.get("file_format"),
        column_order=column_order,
        dst_table=dst,
        keys=keys,
        order_by=cfg.get("order_by"),
        fields=fields,
        tables=tables,
        step_minutes=_step(dag.get("schedule")),
        disp_name=dag.get("disp_name"),
        dag_id=dag.get("id"),
        retries=dag.get("retries"),
        errors=tuple(sorted(errors)),
        warnings=tuple(sorted(warnings)),
        own_reader=own_reader,
    )


def load_specs(configs: DataFrame, own_readers: bool = False) -> dict[str, SourceSpec]:
    """Parse every row of a ``(source_key, config_json)`` table, keyed by source."""
    return {r["source_key"]: parse_source(r["source_key"], r["config_json"], own_readers) for r in configs.select("source_key", "config_json").collect()}


def parsed_documents(configs: DataFrame, rows_of: Callable[[SourceSpec], list[tuple]], schema: str) -> DataFrame:
    """Parse every source document in Spark tasks and return the rows that ``rows_of`` makes of each."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for r in batch.to_pylist() for row in rows_of(parse_source(r["source_key"], r["config_json"]))]
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in found], arrow)

    arrow = to_arrow_schema(T._parse_datatype_string(schema))
    return configs.select("source_key", "config_json").mapInArrow(parse, schema)


def read_specs(spark: SparkSession, tables_dir: str, own_readers: bool = False) -> dict[str, SourceSpec]:
    return load_specs(spark.read.parquet(f"{tables_dir}/source_configs.parquet"), own_readers)


def spark_type(type_name: str) -> str:
    """Spark SQL type of a schema ``type``."""
    return {
        "TIMESTAMP": "timestamp", "INTEGER": "bigint", "INT64": "bigint", "LONG": "bigint",
        "FLOAT": "double", "FLOAT64": "double", "DOUBLE": "double", "BOOLEAN": "boolean", "BOOL": "boolean",
        "DATE": "date", "NUMERIC": "decimal(38,9)",
    }.get(str(type_name).upper(), "string")


SPEC_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType(), False),
    T.StructField("mode", T.StringType()),
    T.StructField("valid", T.BooleanType(), False),
    T.StructField("bucket", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("csv_only", T.BooleanType(), False),
    T.StructField("warned", T.BooleanType(), False),
    T.StructField("step_us", T.LongType(), False),
    T.StructField("n_cols", T.IntegerType(), False),
    T.StructField("column_names", T.ArrayType(T.StringType(), False), False),
    T.StructField("required_pos", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("ts_pos", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("time_pos", T.IntegerType()),
    T.StructField("value_types", T.MapType(T.IntegerType(), T.StringType(), False), False),
])


def spec_row(spec: SourceSpec) -> tuple:
    required, ts, values = [], [], {}
    for i, key in enumerate(spec.column_order, start=1):
        f = spec.field_for(key)
        if f is None:
            continue
        if f.required:
            required.append(i)
        if f.is_timestamp:
            ts.append(i)
        elif spark_type(f.type) != "string":
            values[i] = spark_type(f.type)
    return (
        spec.key, spec.mode, spec.valid, spec.bucket, spec.prefix, spec.csv_only,
        spec.file_format != "csv", spec.step_us, len(spec.column_order), spec.column_names,
        required, ts, ts[0] if ts else None, values,
    )


def spec_frame(spark: SparkSession, specs) -> DataFrame:
    """One row per parsed source, with everything the data jobs need per row.

    ``required_pos`` and ``ts_pos`` are 1-based file positions of REQUIRED and
    TIMESTAMP fields; ``time_pos`` is the first TIMESTAMP position (the event
    time). ``value_types`` gives the SQL type of each other field that isn't
    text, by position. Only sources whose document parses appear.
    """
    rows = [spec_row(s) for s in (specs.values() if isinstance(specs, dict) else specs) if s.parsed]
    return spark.createDataFrame(rows, SPEC_SCHEMA)
