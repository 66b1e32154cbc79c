"""Token counts of whole texts, looked up word by word without shuffling any word."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import map_slices, table

#: Pre-tokens whose lengths are broadcast at most, and those that a worker remembers besides.
FREQUENT, CACHED = 20_000, 300_000
#: A task reports the pre-tokens that make up at least this share of its own, so 2,000 at most.
LEAST_SHARE = 1 / 2000
#: Texts of more tokens are over the limit.
MOST_TOKENS = 4096

_SPACED = re.compile(rb" +[^ ]*")


def pre_tokens(text: str | None) -> list[bytes]:
    """Cut a text before each word that follows a space.

    No piece of the vocabulary holds a space after another character, so the
    parts are encoded independently. The one space that the tokenizer puts
    before any text is left out of each part; an empty part is a lone space.
    """
    raw = (text or "").replace("▁", " ").encode()  # the vocabulary writes a space as U+2581
    if not raw:
        return []
    if raw[:1] != b" " and b"  " not in raw:
        return raw.split(b" ")
    return [x[1:] for x in _SPACED.findall(b" " + raw)]


class Lengths(dict):
    """Token counts by pre-token: frequent ones are given, others are encoded once and cached."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.frequent: dict[bytes, int] = {}
        self.model = SentencePieceProcessor(model_file=model)

    def keep(self, frequent: dict[bytes, int]) -> Lengths:
        self.frequent = frequent
        self.update(frequent)
        return self

    def __missing__(self, part: bytes) -> int:
        if len(self) >= CACHED + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[part] = n = len(self.model.encode(part.decode())) if part else 1
        return n

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


@lru_cache(maxsize=1)
def worker_lengths(model: str) -> Lengths:
    """The counts that this Python worker keeps from task to task."""
    return Lengths(model)


def frequent_pre_tokens(docs: DataFrame) -> list[bytes]:
    """The most frequent pre-tokens of all texts, FREQUENT at most.

    Every task counts its own texts and reports only what reaches
    LEAST_SHARE there, so that short summaries are merged, not words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                parts = pre_tokens(text.as_py())
                seen.update(parts)
                total += len(parts)
                if len(seen) > CACHED:  # drop what is far below the share so far
                    seen = Counter({k: v for k, v in seen.items() if v > total * LEAST_SHARE / 10})
        often = [(k, v) for k, v in seen.items() if v >= total * LEAST_SHARE]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in often], pa.binary()), pa.array([v for _, v in often], pa.int64())], ["part", "n"])

    counts = docs.select("text").mapInArrow(count, "part binary, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
    return [bytes(r.part) for r in counts.orderBy(F.desc("n"), "part").limit(FREQUENT).select("part").collect()]


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Counts are those of the sentencepiece ``model`` for the whole text,
    without begin or end marks. Null and empty texts have none. Repeated rows
    are counted each for itself; other columns may have any name.
    """
    docs = docs.select("doc_id", "text")
    own = Lengths(model)
    frequent = docs.sparkSession.sparkContext.broadcast({part: own[part] for part in frequent_pre_tokens(docs)})

    def make():
        lengths = worker_lengths(model).keep(frequent.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(1).to_pylist()
            n_bytes, n_tokens = [len((t or "").encode()) for t in texts], [lengths.of_text(t) for t in texts]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

        return apply

    return map_slices(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint", make)


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; ``over_limit`` marks texts of more than MOST_TOKENS."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, tables, "documents"), path).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
