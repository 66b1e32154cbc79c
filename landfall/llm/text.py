"""What the text operators share: words, batches of texts and shared intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import new_workspace

#: White space between words: the six ASCII characters of [\x20\x09-\x0D].
SPACES = " \t\n\x0b\x0c\r"
#: A word: a longest run of anything else.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Rows that a Python task converts at once; texts can be long, so a batch is cut well below Arrow's.
ROWS_AT_ONCE = 500


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text; ``bytes.split`` parts at exactly the characters of SPACES."""
    return text.encode().split() if text else []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    A table that several later steps read is computed once, and a lost
    executor costs a re-read instead of the whole lineage.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_slices(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> DataFrame:
    """Apply a function to small slices of Arrow batches.

    ``make`` runs once in each task and returns the function, so that a task
    opens its tokenizer or builds its caches a single time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield apply(batch.slice(at, ROWS_AT_ONCE))

    return df.mapInArrow(run, schema)


def only_one_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """Leave one row of those that repeat an id; a table without such rows passes as it is."""
    repeated = df.groupBy(id_col).count().where("count > 1").select(F.col(id_col).alias("_repeated_id"))
    if repeated.isEmpty():
        return df
    same = df[id_col].eqNullSafe(repeated["_repeated_id"])
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").dropDuplicates([id_col]))
