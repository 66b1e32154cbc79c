"""The landing tables: object inventory, delivered records, run log, configs.

``landing_objects`` is the inventory of the landing store: one row per object
with bucket, name, modification time and header (null for a zero-byte file).
``chat_rows`` and ``comment_rows`` hold each delivered CSV record with its raw
fields in file order. :func:`records` folds both into one positional shape,
``fields: array<string>``, so that every source binds its own column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def empty_text_array():
    return F.array().cast("array<string>")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_objects")


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scheduled_runs")


def positional(rows: DataFrame, named: list[str]) -> DataFrame:
    """``object_id, row_no, fields, field_count``: the named fields, then the extra ones."""
    fields = F.concat(F.array(*[F.col(c) for c in named]), F.coalesce(F.col("extra"), empty_text_array()))
    return rows.select("object_id", "row_no", fields.alias("fields")).withColumn(
        "field_count", F.size("fields").cast("int")
    )


CHAT_FIELDS = ["id", "user_id", "message", "timestamp"]
COMMENT_FIELDS = ["id", "user_id", "comment", "created_at"]


def chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positional(read_table(spark, tables_dir, "chat_rows"), CHAT_FIELDS)


def comment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positional(read_table(spark, tables_dir, "comment_rows"), COMMENT_FIELDS)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record of either feed, positionally."""
    return chat_records(spark, tables_dir).unionByName(comment_records(spark, tables_dir))
