"""Fill-in-the-middle training texts: documents cut into prefix, middle and suffix, and put in another order."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import map_slices, table

SEED = 42
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the documents that are cut, and percent of those that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

#: A word with the white space before it, or white space at the end; every text is a sequence of such units.
_UNITS = regex.compile(r"((?>[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+))*+")


def _draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def cut(text: str, doc_id: object, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """The number of units, form, characters of prefix and middle, and the new order of one text.

    One match of the whole text keeps the end of every unit, so the two cuts
    are read from it by their number.
    """
    ends = _UNITS.fullmatch(text).ends(1)
    n = len(ends)
    first, second, whether, order = _draws(doc_id, seed)
    if not text or whether % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (ends[k - 1] if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Turn documents into texts from which a model learns to fill a gap.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` units, ``form``
    (plain, psm or spm, by the order of the parts), ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``. Null texts are empty;
    empty texts and texts that contain a mark stay plain. The cuts depend on
    the id and the seed only, so rows that repeat an id and a text get the
    same output; a null id is a value like any other. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [cut(t or "", i, seed) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

        return apply

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string", make)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an output, put together again from its marks."""
    text = F.col(output)

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(text, end, 1), start, -1)

    middle = F.substring_index(text, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)


def document_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """How each of ``documents`` was cut, with the digests of its output and of the text restored from it."""
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return fill_in_middle(table(spark, tables, "documents")).select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
