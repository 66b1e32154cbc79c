"""Target tables: datasets, day-partitioned load tables and keyed tables.

A :class:`Warehouse` is a root folder on shared storage plus Spark's catalog.
Each dataset is a catalog database located at ``<root>/<dataset>`` and each
table an external Parquet table inside it. A small ``_table.json`` beside the
data records the declared columns, so a new session can re-register the
tables (the session catalog is in memory) and so that column drift of an
existing table is detected.

Layouts:

* ``load`` tables are partitioned by ``p_date`` (UTC day of
  ``ingestion_ts``) and then ``batch_id``. Replacing one batch is one dynamic
  partition overwrite of ``(p_date, batch_id)``: the other batches of the
  day are never touched, and a failed write leaves the old rows in place.
  A day that was compacted has one partition for all of its batches instead.
  A file in ``_days`` names it, and each change writes a new partition and
  then a new file, so readers see the day either as it was or as it is.
* ``cleanse`` and ``history`` tables are partitioned by ``p_date`` of their
  partition field and rewritten one touched day at a time.
* keyed targets (upserts) and the ``daily``/``latest`` tables are
  unpartitioned and replaced as one unit: each write goes to a new version
  folder and the catalog is then pointed at it, so readers see either the
  old or the new table and the write never reads and overwrites the same
  files.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.config import INGESTION_TS, SourceSpec, TableSpec, spark_type
from landfall.functions.timestamps import batch_id, batch_id_text, to_instant

P_DATE = "p_date"
BATCH_ID = "batch_id"
RESERVED = (P_DATE, BATCH_ID)
META = "_table.json"
DAYS = "_days"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_MARKED = re.compile(r"__u[0-9a-f]+$")
_VERSION = re.compile(r"^v(\d{6})$")


def quote(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a valid identifier: {name!r}")
    return f"`{name}`"


def catalog_name(name: str) -> str:
    """The name in Spark's catalog, which ignores case, of a dataset or table whose name doesn't.

    A name with capitals is written small and ends in ``__u`` and their
    positions as a hexadecimal bit mask; so does a name that looks like one.
    """
    capitals = sum(1 << i for i, c in enumerate(name) if c.isupper())
    return f"{name.lower()}__u{capitals:x}" if capitals or _MARKED.search(name) else name


@dataclass(frozen=True)
class TableInfo:
    dataset: str
    name: str
    type: str
    columns: tuple[str, ...]
    types: tuple[str, ...]
    partition_column: str | None
    #: Timestamp columns that are stored after the others for later merges, and not read back.
    stored_only: tuple[str, ...] = ()

    @property
    def keyed(self) -> bool:
        """Unpartitioned tables are replaced as a whole, version by version."""
        return self.type in ("daily", "latest") or self.partition_column is None

    def ddl_columns(self) -> str:
        stored_only = [f"{quote(c)} timestamp" for c in self.stored_only]
        return ", ".join([f"{quote(c)} {t}" for c, t in zip(self.columns, self.types)] + stored_only)


def table_info(spec: SourceSpec, table: TableSpec) -> TableInfo:
    """Columns of a declared table: the schema fields in ``schema_fields`` order (plus ``ingestion_ts`` for load)."""
    cols = [f.name for f in spec.fields]
    types = [spark_type(f.type) for f in spec.fields]
    if table.type == "load":
        cols.append(INGESTION_TS)
        types.append("timestamp")
    for c in cols:
        if c in RESERVED:
            raise ValueError(f"column name {c} is reserved for partitioning")
    return TableInfo(table.dataset, table.name, table.type, tuple(cols), tuple(types), table.partition_column,
                     (INGESTION_TS,) if table.type == "history" else ())


class Files:
    """Existence checks and listings on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self.fs(path)
        return bool(fs.exists(p))

    def delete(self, path: str) -> None:
        """Remove a folder that the calling job made for itself."""
        p, fs = self.fs(path)
        fs.delete(p, True)

    def children(self, path: str) -> list[str]:
        p, fs = self.fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


class Warehouse:
    """Datasets and tables under one root on shared storage.

    ``catalog_prefix`` is prepended to dataset names in Spark's catalog, so
    that independent warehouses can share one Spark application.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = catalog_prefix
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # ------------------------------------------------------------ storage

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def _write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    # ------------------------------------------------------------ names

    def db(self, dataset: str) -> str:
        return quote(catalog_name(f"{self.prefix}{dataset}"))

    def qualified(self, dataset: str, name: str) -> str:
        return f"{self.db(dataset)}.{quote(catalog_name(name))}"

    def dataset_path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def table_path(self, dataset: str, name: str) -> str:
        return f"{self.root}/{dataset}/{name}"

    # ------------------------------------------------------------ datasets

    def ensure_dataset(self, dataset: str) -> bool:
        """Create the dataset unless it exists; True when it was created."""
        quote(dataset)
        path = self.dataset_path(dataset)
        created = not self.exists(path)
        if created:
            self._mkdirs(path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(dataset)} LOCATION '{path}'")
        return created

    # ------------------------------------------------------------ tables

    def has_table(self, info: TableInfo) -> bool:
        return self.exists(f"{self.table_path(info.dataset, info.name)}/{META}")

    def ensure_table(self, info: TableInfo, initial: DataFrame | None = None) -> bool:
        """Create a missing table; keep an existing one, raising on column drift.

        A new keyed table starts with the rows of ``initial``. They are
        written before the table counts as existing, so a job that stops in
        between doesn't lose them. Returns True when the table was created.
        """
        self.ensure_dataset(info.dataset)
        path = self.table_path(info.dataset, info.name)
        meta_path = f"{path}/{META}"
        created = not self.exists(meta_path)
        if not created:
            old = json.loads(self._read_text(meta_path))
            if list(old["columns"]) != list(info.columns) or list(old["types"]) != list(info.types):
                raise ValueError(
                    f"table {info.dataset}.{info.name} exists with columns {old['columns']}, "
                    f"not {list(info.columns)}"
                )
        else:
            self._mkdirs(path)
            if info.keyed and self._current_version(path) == 0:
                rows = empty_frame(self.spark, info) if initial is None else initial.select(*info.columns)
                rows.write.mode("errorifexists").parquet(f"{path}/v{self._free_version(path):06d}")
            self._write_text(meta_path, json.dumps({
                "columns": list(info.columns), "types": list(info.types), "type": info.type,
                "partition_column": info.partition_column,
            }))
        self._register(info)
        return created

    def add_columns(self, info: TableInfo) -> None:
        """Create the table, or give an existing one the columns of ``info`` that it lacks.

        Rows that it has are null there; no data file is read or written. A
        column that was dropped or has another type raises. Repeating it, as
        after a stop midway, changes nothing.
        """
        meta_path = f"{self.table_path(info.dataset, info.name)}/{META}"
        if self.exists(meta_path):
            old = json.loads(self._read_text(meta_path))
            new = dict(zip(info.columns, info.types, strict=True))
            lost = [c for c, t in zip(old["columns"], old["types"], strict=True) if new.get(c) != t]
            if lost:
                raise ValueError(f"table {info.dataset}.{info.name} can't lose or change columns {lost}")
            if list(old["columns"]) != list(info.columns):
                self._write_text(meta_path, json.dumps(old | {"columns": list(info.columns), "types": list(info.types)}))
            name = self.qualified(info.dataset, info.name)
            self.ensure_dataset(info.dataset)
            if self.spark.catalog.tableExists(name) and self.spark.table(name).columns[:len(info.columns)] != list(info.columns):
                self.spark.sql(f"DROP TABLE {name}")  # only its name: the files of an external table stay
        self.ensure_table(info)

    def _register(self, info: TableInfo) -> None:
        name = self.qualified(info.dataset, info.name)
        path = self.table_path(info.dataset, info.name)
        if self.spark.catalog.tableExists(self.qualified(info.dataset, info.name)):
            return
        if info.keyed:
            location = f"{path}/v{self._current_version(path):06d}"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({info.ddl_columns()}) USING parquet LOCATION '{location}'")
        else:
            parts = f"{quote(P_DATE)} date" + (f", {quote(BATCH_ID)} string" if info.type == "load" else "")
            by = P_DATE + (f", {BATCH_ID}" if info.type == "load" else "")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({info.ddl_columns()}, {parts}) USING parquet "
                f"PARTITIONED BY ({by}) LOCATION '{path}'"
            )
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            if info.type == "load":
                self._unlist_superseded(info)

    def read(self, info: TableInfo) -> DataFrame:
        """The table's declared columns (partition helpers hidden)."""
        return self.read_with_partitions(info).select(*info.columns)

    def read_with_partitions(self, info: TableInfo) -> DataFrame:
        self._register(info)
        self.spark.sql(f"REFRESH TABLE {self.qualified(info.dataset, info.name)}")
        rows = self.spark.table(self.qualified(info.dataset, info.name))
        return rows.where(self._in_use(info)) if info.type == "load" else rows

    # ------------------------------------------------------------ load tables

    def _dynamic(self) -> None:
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        if self.spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() != "dynamic":
            raise RuntimeError("dynamic partition overwrite is required")

    def write_batches(self, info: TableInfo, rows: DataFrame, add: bool = False) -> None:
        """Replace the ``(p_date, batch_id)`` partitions present in ``rows``, or only ``add`` files to them.

        ``rows`` has the table's columns including ``ingestion_ts``; batches not
        in ``rows`` keep their rows.
        """
        self._dynamic()
        compacted = [date.fromisoformat(d) for d in self.compacted_days(info)]
        if compacted:
            there = F.to_date(INGESTION_TS).isin(compacted)
            self._write_into_days(info, rows.where(there), add)
            rows = rows.where(~there)
        out = rows.select(
            *info.columns,
            F.to_date(F.col(INGESTION_TS)).alias(P_DATE),
            batch_id(F.col(INGESTION_TS)).alias(BATCH_ID),
        )
        # One writer per batch partition keeps one file per batch; AQE still
        # splits a batch whose rows would overload one task.
        out = out.hint("rebalance", P_DATE, BATCH_ID)
        out.write.insertInto(self.qualified(info.dataset, info.name), overwrite=not add)

    def clear_batch(self, info: TableInfo, ts) -> None:
        """Remove every row stamped ``ts`` (only its day's batch partition is touched).

        A batch that has no partition holds no rows, and is left alone.
        """
        t = to_instant(ts)
        name = self.qualified(info.dataset, info.name)
        day = t.strftime("%Y-%m-%d")
        bid = batch_id_text(t)
        if day in self.compacted_days(info):
            rows = self.read_with_partitions(info).where(F.col(P_DATE) == F.lit(t.date()))
            if not rows.where(F.col(INGESTION_TS) == F.lit(t)).isEmpty():
                self._write_whole_days(info, rows.where(F.col(INGESTION_TS) != F.lit(t)), [t.date()])
            return
        if not self.exists(f"{self.table_path(info.dataset, info.name)}/{P_DATE}={day}/{BATCH_ID}={bid}"):
            return
        nulls = ", ".join(f"CAST(NULL AS {t}) AS {quote(c)}" for c, t in zip(info.columns, info.types))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION ({quote(P_DATE)} = DATE'{day}', {quote(BATCH_ID)} = '{bid}') "
            f"SELECT {nulls} WHERE 1 = 0"
        )

    # ------------------------------------------------------------ compacted days

    def compacted_days(self, info: TableInfo) -> dict[str, str]:
        """The days of a load table that have one partition for all batches, with its ``batch_id``."""
        folder = f"{self.table_path(info.dataset, info.name)}/{DAYS}"
        states = sorted(n for n in self._children(folder) if n.endswith(".json"))
        return json.loads(self._read_text(f"{folder}/{states[-1]}")) if states else {}

    def _in_use(self, info: TableInfo) -> Column:
        """Whether readers take a partition: a compacted day's only one, and the batches of other days."""
        days = self.compacted_days(info)
        of_batch = ~F.contains(F.col(BATCH_ID), F.lit("_"))
        if not days:
            return of_batch
        return (of_batch & ~F.col(P_DATE).isin([date.fromisoformat(d) for d in days])) | F.col(BATCH_ID).isin(list(days.values()))

    def compact(self, info: TableInfo) -> None:
        """Bring all rows of each UTC day of a load table into one data file, sorted by batch.

        Days that have one file already are left alone, so a second run writes
        nothing. One task writes a day: this is for feeds of many small
        batches. Batches can be replaced and cleared as before, which then
        writes their day's file again.
        """
        rows = self.read_with_partitions(info)
        files = rows.groupBy(P_DATE).agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"))
        days = [r[P_DATE] for r in files.where("files > 1").collect()]
        if days:
            self._write_whole_days(info, rows.where(F.col(P_DATE).isin(days)), days)
        else:
            self._empty_partitions(info)

    def _write_into_days(self, info: TableInfo, rows: DataFrame, add: bool) -> None:
        """Replace the batches of ``rows`` in their compacted days, or ``add`` the rows to them."""
        days = [r["day"] for r in rows.select(F.to_date(INGESTION_TS).alias("day")).distinct().collect()]
        if days:
            kept = self.read_with_partitions(info).where(F.col(P_DATE).isin(days)).select(*info.columns)
            if not add:
                kept = kept.join(rows.select(INGESTION_TS).distinct(), INGESTION_TS, "left_anti")
            self._write_whole_days(info, kept.unionByName(rows.select(*info.columns)), days)

    def _write_whole_days(self, info: TableInfo, rows: DataFrame, days: list[date]) -> None:
        """Make ``rows`` all that ``days`` hold, in a new partition a day that no reader sees before all are written."""
        self._dynamic()
        mark = uuid.uuid4().hex
        names = {day.isoformat(): f"{day:%Y%m%d}_{mark}" for day in days}
        out = rows.select(*info.columns, F.to_date(INGESTION_TS).alias(P_DATE),
                          F.concat(F.date_format(INGESTION_TS, "yyyyMMdd"), F.lit(f"_{mark}")).alias(BATCH_ID))
        out = out.repartition(P_DATE).sortWithinPartitions(P_DATE, BATCH_ID, INGESTION_TS)
        out.write.insertInto(self.qualified(info.dataset, info.name), overwrite=True)
        folder = f"{self.table_path(info.dataset, info.name)}/{DAYS}"
        number = max((int(n.removesuffix(".json")) for n in self._children(folder) if n.endswith(".json")), default=0) + 1
        self._write_text(f"{folder}/{mark}.new", json.dumps(self.compacted_days(info) | names))
        (new, fs), (state, _) = self._fs(f"{folder}/{mark}.new"), self._fs(f"{folder}/{number:08d}.json")
        if fs.exists(state) or not fs.rename(new, state):
            raise RuntimeError(f"another job changed the days of {info.dataset}.{info.name} meanwhile")
        self._empty_partitions(info)

    def _empty_partitions(self, info: TableInfo) -> None:
        """Overwrite the partitions that compacted days no longer use, also those that a stopped job left.

        One job does it for all. A dynamic overwrite skips partitions without
        rows, so each gets a row of nulls, and is taken off the catalog.
        """
        self._dynamic()
        name = self.qualified(info.dataset, info.name)
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        unused = self.spark.table(name).where(~self._in_use(info) & F.col(INGESTION_TS).isNotNull()).select(P_DATE, BATCH_ID).distinct()
        if not unused.isEmpty():
            nulls = [F.lit(None).cast(t).alias(c) for c, t in zip(info.columns, info.types, strict=True)]
            unused.select(*nulls, P_DATE, BATCH_ID).write.insertInto(name, overwrite=True)
        self._unlist_superseded(info)

    def _unlist_superseded(self, info: TableInfo) -> None:
        """Take partitions that readers don't use off the catalog, for queries that name the table in SQL."""
        days, name = self.compacted_days(info), self.qualified(info.dataset, info.name)
        unused = []
        for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            day, batch = (part.split("=", 1)[1] for part in row["partition"].split("/"))
            if (batch != days[day]) if day in days else ("_" in batch):
                unused.append(f"PARTITION ({P_DATE} = DATE'{day}', {BATCH_ID} = '{batch}')")
        if unused:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(unused)}")

    def clear_days(self, info: TableInfo, days: list[date]) -> None:
        """Remove every row of these ``p_date`` partitions; days without a partition are left alone."""
        name = self.qualified(info.dataset, info.name)
        columns = [*zip(info.columns, info.types), *((c, "timestamp") for c in info.stored_only)]
        nulls = ", ".join(f"CAST(NULL AS {t}) AS {quote(c)}" for c, t in columns)
        for day in days:
            if self.exists(f"{self.table_path(info.dataset, info.name)}/{P_DATE}={day}"):
                self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({quote(P_DATE)} = DATE'{day}') SELECT {nulls} WHERE 1 = 0")

    def write_days(self, info: TableInfo, rows: DataFrame) -> None:
        """Replace the ``p_date`` partitions present in ``rows`` (day of the partition field)."""
        self._dynamic()
        out = rows.select(*info.columns, *info.stored_only, F.to_date(F.col(info.partition_column)).alias(P_DATE))
        out = out.hint("rebalance", P_DATE)
        out.write.insertInto(self.qualified(info.dataset, info.name), overwrite=True)

    # ------------------------------------------------------------ whole-table versions

    def _current_version(self, path: str) -> int:
        best = 0
        for name in self._children(path):
            m = _VERSION.match(name)
            if m and self.exists(f"{path}/{name}/_SUCCESS"):
                best = max(best, int(m.group(1)))
        return best

    def _free_version(self, path: str) -> int:
        """The number after all version folders, also those that a failed write left unfinished."""
        return max((int(m.group(1)) for m in map(_VERSION.match, self._children(path)) if m), default=0) + 1

    def replace(self, info: TableInfo, rows: DataFrame) -> int:
        """Write ``rows`` as the table's next version and switch readers to it."""
        self._register(info)
        path = self.table_path(info.dataset, info.name)
        nxt = self._free_version(path)
        location = f"{path}/v{nxt:06d}"
        rows.select(*info.columns).write.mode("errorifexists").parquet(location)
        name = self.qualified(info.dataset, info.name)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {name}")
        return nxt

    def empty_superseded(self, info: TableInfo) -> None:
        """Write nothing over every version that readers no longer use, so that its rows are gone."""
        path = self.table_path(info.dataset, info.name)
        current = self._current_version(path)
        for version in sorted(int(m.group(1)) for m in map(_VERSION.match, self._children(path)) if m):
            old = f"{path}/v{version:06d}"
            if version < current and not self.spark.read.schema(empty_frame(self.spark, info).schema).parquet(old).isEmpty():
                empty_frame(self.spark, info).write.mode("overwrite").parquet(old)


def empty_frame(spark: SparkSession, info: TableInfo) -> DataFrame:
    schema = T.StructType([T.StructField(c, T._parse_datatype_string(t)) for c, t in zip(info.columns, info.types)])
    return spark.createDataFrame([], schema)
