"""Landing files: selection rules, schedule intervals and the CSV scan.

Selection (which objects a source takes) is evaluated on the object
inventory, one row per object, by a join with the small per-source spec table
on bucket and leading text, plus string predicates:

* the name starts with the source's prefix as plain text, so ``sg/chat``
  also takes ``sg/chat_archive/...``;
* with ``file_format`` exactly ``csv`` the name ends in ``.csv`` (case
  counts); any other format takes every name, and the source is warned;
* a last path segment starting with ``.`` or ``_`` is never data.

An interval ``[start, end)`` takes the objects with ``start <= updated_at <
end``, so adjacent intervals never share an object.

:func:`scan_csv` reads the files themselves with Spark's CSV reader: header
skipped, fields bound by position, text kept exactly (padding, quoted line
breaks, doubled quotes), a quoted empty field as the empty string and an
unquoted empty field as null. Lines with the wrong number of fields are kept
with their true field count so that validation can reject them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from landfall.config import SourceSpec, spec_frame
from landfall.functions.timestamps import batch_id, interval_start, to_instant

# A null marker that no delivered text is expected to contain: every unquoted
# empty field is null, every quoted empty field stays an empty string.
NULL_MARKER = "\u0000\u0001landfall-null\u0001\u0000"
CORRUPT = "_corrupt_record"

#: Reads files of a format of its own. It gets a prepared reader and the folders to read, and returns a row for each
#: record: ``fields`` (array of strings), and ``file_path`` and ``file_modification_time`` of Spark's ``_metadata``.
RecordReader = Callable[[DataFrameReader, list[str]], DataFrame]
# A quoted CSV value with doubled inner quotes; possessive to bound backtracking.
QUOTED_VALUE = r'"(?:[^"]++|"")*+"'

# A path up to its last folder that Spark's file listing takes for hidden.
HIDDEN_FOLDER = r"^(?:.*/)?(?:\.[^/]*|_(?!metadata|common_metadata)[^/=]*)/"

#: Folders of a source's objects that are listed one by one.
MOST_FOLDERS = 10_000


def hidden(name: Column) -> Column:
    return F.left(F.substring_index(name, "/", -1), F.lit(1)).isin(".", "_")


def selects(object_name: Column, prefix: Column, csv_only: Column) -> Column:
    """The selection rule, for a name and a source's prefix and format flag."""
    return (
        F.startswith(object_name, prefix)
        & (~csv_only | object_name.endswith(".csv"))
        & ~hidden(object_name)
    )


def select_objects(objects: DataFrame, specs: DataFrame) -> DataFrame:
    """Every (source, object) pair the selection rule admits, ignoring time.

    ``specs`` is the per-source table of :func:`landfall.config.spec_frame`;
    Spark broadcasts it as long as it is small. Sources are looked up by the
    leading text of an object's name, once for each prefix length that its
    bucket has, so an object never meets the sources of other prefixes.
    """
    s = specs.withColumnRenamed("bucket", "_bucket")
    lengths = s.groupBy("_bucket").agg(F.collect_set(F.length("prefix")).alias("_lengths"))
    leading = objects.join(lengths, objects["bucket"] == lengths["_bucket"]).drop("_bucket").select(
        *[F.col(c) for c in objects.columns], F.explode("_lengths").alias("_length"))
    leading = leading.withColumn("_leading", F.left("object_name", "_length")).drop("_length")
    joined = leading.join(s, (leading["bucket"] == s["_bucket"]) & (leading["_leading"] == s["prefix"])).drop("_bucket", "_leading")
    return joined.where(selects(F.col("object_name"), F.col("prefix"), F.col("csv_only")))


def with_interval(selected: DataFrame, time_col: str = "updated_at", anchor_us: int = 0) -> DataFrame:
    """Add each object's schedule ``interval_start`` and ``batch_id``."""
    return selected.withColumn("interval_start", interval_start(F.col(time_col), F.col("step_us"), anchor_us)).withColumn(
        "batch_id", batch_id(F.col("interval_start"))
    )


def in_interval(time_col: Column, start, end) -> Column:
    return (time_col >= F.lit(to_instant(start))) & (time_col < F.lit(to_instant(end)))


def manifest(spark: SparkSession, objects: DataFrame, spec: SourceSpec, start=None, end=None) -> DataFrame:
    """The batch manifest: objects one source selects, optionally in ``[start, end)``."""
    source = spec_frame(spark, [spec]).withColumnRenamed("bucket", "_bucket")
    sel = objects.join(source, objects["bucket"] == source["_bucket"]).drop("_bucket").where(
        selects(F.col("object_name"), F.col("prefix"), F.col("csv_only")))
    if start is not None and end is not None:
        sel = sel.where(in_interval(F.col("updated_at"), start, end))
    return sel


# ---------------------------------------------------------------- CSV files


def _reader(spark: SparkSession, n_cols: int, multiline: bool = True):
    schema = T.StructType(
        [T.StructField(f"_c{i}", T.StringType()) for i in range(1, n_cols + 1)]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    return (
        open_files(spark).schema(schema)
        .option("header", "true")
        .option("multiLine", str(multiline).lower())
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        # Landing files are small: the default buffer of a million characters for each costs more than parsing it.
        .option("inputBufferSize", str(1 << 16))
    )


def open_files(spark: SparkSession) -> DataFrameReader:
    """A reader of all files below the folders it is given, whatever their names."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        # Object names contain ':'; the checksum file system cannot build
        # their side-file paths, so local roots use the raw file system.
        .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .option("fs.file.impl.disable.cache", "true")
    )


def _path_part(root: str) -> str:
    """The path of a root URI without scheme and authority, without trailing slash."""
    r = root.rstrip("/")
    if "://" in r:
        rest = r.split("://", 1)[1]
        r = "/" + rest.split("/", 1)[1] if "/" in rest else ""
    elif r.startswith("file:"):
        r = r[len("file:"):]
    return r


def _encoded(spark: SparkSession, text: str) -> str:
    """A part of a path as ``_metadata.file_path`` writes it; the part before it makes no difference."""
    return spark.sparkContext._jvm.java.net.URI(None, None, f"/.{text}", None).getRawPath()[2:]


def _encoded_name(spark: SparkSession, file_path: Column, root: str, bucket: str) -> Column:
    """The URL-encoded object name in the scan's ``_metadata.file_path``; null outside the bucket's folder."""
    folder = _encoded(spark, f"{_path_part(root)}/{bucket}/")
    pos = F.instr(file_path, folder)
    return F.when(pos > 0, file_path.substr(pos + F.lit(len(folder)), F.lit(1 << 30)))


def object_name_of(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a path is read literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def hidden_folders(objects: DataFrame, spec: SourceSpec) -> list[str]:
    """Folders of the source's objects that a folder listing passes over.

    Spark's listing leaves out folders named ``_x`` or ``.x``, though only an
    object's own name can hide it. Each such folder below the one that the
    source is read from is returned once, down to the last hidden part.
    """
    folder = _folder(spec)
    below = F.col("object_name").substr(len(folder) + 1, 1 << 30)
    deepest = F.regexp_extract(below, HIDDEN_FOLDER, 0)
    return [folder + r["hidden"] for r in objects.select(deepest.alias("hidden")).where("hidden != ''").distinct().collect()]


def object_folders(spark: SparkSession, root: str, objects: DataFrame, spec: SourceSpec) -> list[str]:
    """Folders to list so that each of the source's ``objects`` is found, and few others.

    They are those that hold the objects, as far as they exist: Spark lists
    many folders at once in its tasks, but one folder and all below it in the
    driver. A feed with more than ``MOST_FOLDERS`` is listed from the folder
    that its prefix lies in.
    """
    name = F.col("object_name")
    holds = F.left(name, F.length(name) - F.length(F.substring_index(name, "/", -1)))
    found = {r["folder"] for r in objects.select(holds.alias("folder")).distinct().limit(MOST_FOLDERS + 1).collect()}
    if len(found) > MOST_FOLDERS:
        return [_folder(spec), *hidden_folders(objects, spec)]

    def listed_above(folder: str) -> bool:
        ends = [m.end() for m in re.finditer("/", folder)][:-1]
        return any(folder[:n] in found and not re.match(HIDDEN_FOLDER, folder[n:]) for n in (0, *ends) if n < len(folder))

    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{spec.bucket}")
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(folder: str) -> bool:
        return files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{folder}"))

    top = sorted(f for f in found if not listed_above(f))
    with ThreadPoolExecutor(16) as pool:
        return [f for f, there in zip(top, pool.map(exists, top), strict=True) if there] or [_folder(spec)]


def _folder(spec: SourceSpec) -> str:
    """The folder that holds the source's prefix, empty or ending in a slash."""
    prefix = spec.prefix or ""
    return prefix[: prefix.rfind("/") + 1]


def _selected_path(spark: SparkSession, file_path: Column, root: str, bucket: str, prefix: str, csv_only: bool) -> Column:
    """The selection rule for a whole ``_metadata.file_path``: true where :func:`selects` takes the object's name.

    Spark checks each line again after it has left out files, and cutting the
    name out of the path, or decoding it, costs more than parsing a line.
    """
    folder = _encoded(spark, f"{_path_part(root)}/{bucket}/")
    at = F.instr(file_path, folder)
    taken = (at > 0) & (F.instr(file_path, folder + _encoded(spark, prefix)) == at) & ~hidden(file_path)
    return taken & file_path.endswith(".csv") if csv_only else taken


def _taken(raw: DataFrame, root: str, bucket: str, path: Column, time: Column, prefix: str | None, csv_only: bool,
           start=None, end=None) -> DataFrame:
    """The records of selected files, in the interval if one is given."""
    if prefix is not None:
        raw = raw.where(_selected_path(raw.sparkSession, path, root, bucket, prefix, csv_only))
    return raw if start is None or end is None else raw.where(in_interval(time, start, end))


def _finish(raw: DataFrame, root: str, bucket: str, n: int, prefix: str | None, csv_only: bool,
            start=None, end=None, line_numbers: bool = True) -> DataFrame:
    name = _encoded_name(raw.sparkSession, F.col("_metadata.file_path"), root, bucket)
    # Filters on _metadata only, applied to the scan itself, prune whole files
    # before any is opened; they must come before the line-order projection.
    df = _taken(raw, root, bucket, F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"), prefix, csv_only, start, end).select(
        *[F.col(f"_c{i}") for i in range(1, n + 1)],
        F.col(CORRUPT),
        object_name_of(name).alias("object_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.monotonically_increasing_id().alias("_line_seq"),
    )
    unquoted = F.regexp_replace(F.col(CORRUPT), QUOTED_VALUE, "")
    counted = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    # Numbering lines needs all lines of a file together, a shuffle by file;
    # jobs that only load rows skip it.
    row_no = (F.row_number().over(Window.partitionBy("object_name").orderBy("_line_seq")) if line_numbers
              else F.lit(None)).cast("int")
    return df.select(
        "object_name",
        "file_time",
        row_no.alias("row_no"),
        F.array(*[F.col(f"_c{i}") for i in range(1, n + 1)]).alias("fields"),
        F.when(F.col(CORRUPT).isNull(), F.lit(n)).otherwise(counted).cast("int").alias("field_count"),
    )


def scan_csv(
    spark: SparkSession,
    root: str,
    spec: SourceSpec,
    start: datetime | None = None,
    end: datetime | None = None,
    line_numbers: bool = True,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a source's landing files under ``root/<bucket>/``.

    Returns ``object_name, file_time, row_no, fields, field_count``. Only
    ``folders`` of the bucket are listed (:func:`object_folders`; by default
    the one that the prefix lies in), and the selection rule and the
    interval bounds are applied to the scan's ``_metadata`` so that files
    outside them are never opened. ``row_no`` is the 1-based line number
    after the header (a quoted line break does not start a line); files are
    read whole (multi-line CSV is not split), so each file's lines keep their
    order within one task. With ``line_numbers=False`` ``row_no`` is null and
    no shuffle is needed.
    """
    n = max(len(spec.column_order), 1)
    raw = _reader(spark, n).csv(_folders(root, spec, folders))
    return _finish(raw, root, spec.bucket, n, spec.prefix or "", spec.csv_only, start, end, line_numbers)


def _folders(root: str, spec: SourceSpec, folders: Sequence[str] | None) -> list[str]:
    base = f"{root.rstrip('/')}/{spec.bucket}"
    return [escape_glob(f"{base}/{x}".rstrip("/")) for x in ([_folder(spec)] if folders is None else folders)]


def scan_records(spark: SparkSession, root: str, spec: SourceSpec, read: RecordReader, start=None, end=None,
                 folders: Sequence[str] | None = None) -> DataFrame:
    """The columns of :func:`scan_csv` for files that only ``read`` understands, without line numbers.

    The reader says nothing about selection: its records are kept or left out
    by their file's name and time, as CSV lines are. A record without fields
    has none, and so never passes validation.
    """
    raw = read(open_files(spark), _folders(root, spec, folders))
    name, time = _encoded_name(spark, F.col("file_path"), root, spec.bucket), F.col("file_modification_time")
    return _taken(raw, root, spec.bucket, F.col("file_path"), time, spec.prefix or "", spec.csv_only, start, end).select(
        object_name_of(name).alias("object_name"), time.alias("file_time"), F.lit(None).cast("int").alias("row_no"),
        "fields", F.coalesce(F.array_size("fields"), F.lit(0)).alias("field_count"))


def read_objects(spark: SparkSession, root: str, bucket: str, names: list[str], n_cols: int) -> DataFrame:
    """Read exactly the named objects of one bucket (no folder listing).

    Used when an arrival feed says which files to read; ``names`` is bounded
    by the feed's batch size.
    """
    if not names:
        return None
    paths = [escape_glob(f"{root.rstrip('/')}/{bucket}/{n}") for n in names]
    raw = _reader(spark, n_cols).option("recursiveFileLookup", "false").csv(paths)
    return _finish(raw, root, bucket, n_cols, None, False)
