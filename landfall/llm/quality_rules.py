"""Quality rules for whole texts: repetition within a text and compression bands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.text import SPACES, map_slices, table

#: The fewest words of a kept text, and the largest share of them in repeated three-word windows.
FEWEST_WORDS, MOST_REPEATED = 50, 0.5
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"

LEVEL = 3
CHUNK_BYTES = 4096
#: Up to so many bytes, how often its compressed size a text may be long: at least, at most.
#: Short texts give a compressor little to refer back to, so both limits rise with length.
BANDS = ((512, 1.1, 2.2), (1024, 1.3, 2.3), (2048, 1.4, 2.5), (4096, 1.45, 2.6), (16384, 1.5, 2.9), (float("inf"), 1.5, 3.5))
#: The largest share of chunks outside their band.
MOST_ODD_CHUNKS = 0.2

_NO_SPACES = str.maketrans("", "", SPACES)
_NO_SYMBOLS = str.maketrans("", "", SYMBOLS)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    if len(words) <= window:
        return 0
    ids: dict[bytes, int] = {}
    at = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    starts = len(words) - window + 1
    name = at[:starts]
    for i in range(1, window):  # windows get dense names word by word, so that names stay small
        _, name = np.unique(name * len(ids) + at[i : i + starts], return_inverse=True)
    again = np.bincount(name)[name] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + starts] |= again
    return int(covered.sum())


def in_band(size: int, compressed: int) -> bool:
    """Whether a text of ``size`` bytes compresses as prose of its length does."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= size / compressed <= high


def compression_verdict(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """A text's ratio, its share of chunks outside their band, and whether it stays.

    The last chunk is as long as the others and overlaps the one before it.
    """
    if not raw:
        return 0.0, 0.0, False
    size = len(compressor.compress(raw))
    chunks = [raw[i : i + CHUNK_BYTES] for i in range(0, len(raw) - CHUNK_BYTES, CHUNK_BYTES)] + [raw[-CHUNK_BYTES:]]
    odd = sum(not in_band(len(x), len(compressor.compress(x))) for x in chunks) / len(chunks)
    return len(raw) / size, odd, in_band(len(raw), size) and odd <= MOST_ODD_CHUNKS


def check_texts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``word_chars`` are characters in words, ``n_symbols`` those of SYMBOLS,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in repeated windows. A text fails the base
    rules (``base_failed``) with too few words or too many repeated ones.
    ``kept`` texts also compress within their band, whole and by chunk
    (``ratio``, ``odd_chunks``), which repetitive and random text doesn't.
    Null, empty and wordless texts fail. Repeated rows are judged each for
    itself; other columns may have any name.
    """

    def make():
        compressor = zstandard.ZstdCompressor(level=LEVEL)

        def check(text: str | None) -> tuple:
            text = text or ""
            raw = text.encode()
            words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
            again = repeated_words(words)
            failed = len(words) < FEWEST_WORDS or again > MOST_REPEATED * len(words)
            ratio, odd, kept = compression_verdict(raw, compressor)
            symbols = len(text) - len(text.translate(_NO_SYMBOLS))
            return len(words), len(text.translate(_NO_SPACES)), symbols, len(lines) - len(set(lines)), again, failed, kept and not failed, ratio, odd

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = zip(*map(check, batch.column(1).to_pylist()), strict=True)
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(columns, kinds, strict=True))], names)

        return apply

    docs = docs.select("doc_id", "text")
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {counts}, base_failed boolean, kept boolean, ratio double, odd_chunks double"
    names = [x.split()[0] for x in schema.split(", ")]
    return map_slices(docs, schema, make)


def check_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on each of ``documents``."""
    return check_texts(table(spark, tables, "documents"))
