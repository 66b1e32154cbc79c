"""Packing tokenised documents into sequences of one length with little padding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import table

WINDOW_TOKENS = 2048
#: Follows each document's last token.
END_ID = 1
#: Partly filled windows that a task keeps open; beyond it their documents are cut to fill them.
OPEN_WINDOWS = 4096
#: Words whose ids a worker remembers.
CACHED_WORDS = 800_000
#: Marks that often end a word; the tokenizer parts them from letters.
ENDINGS = ".,;:!?"
ID_BYTES = 4


class WordIds(dict):
    """The ids of a word as little-endian 32-bit integers, encoded at its first use.

    The tokenizer drops white space and merges nothing across it, so a text's
    ids are those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(ENDINGS)
        plain = letters.lower() if letters.isascii() else letters  # the tokenizer reads lower case
        if letters.lower().isalpha() and plain != text:  # the letters are likely known already
            ids = self[plain.encode()] + (self[word[len(letters.encode()) :]] if len(letters) < len(text) else b"")
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def worker_ids(path: str) -> WordIds:
    """The ids that this Python worker keeps from task to task."""
    return WordIds(path)


class Packer:
    """Places documents one by one into open windows, each listed under its fill level.

    ``counts[h]`` is the number of windows with ``h`` tokens. A document goes
    to the level that leaves the smallest sum of squared counts, which keeps
    all levels stocked so that later documents find a window to fill.
    """

    def __init__(self, window: int = WINDOW_TOKENS, most_open: int = OPEN_WINDOWS):
        self.window, self.most_open = window, most_open
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: list[list[list]] = [[] for _ in range(window)]
        self.open = 0

    def add(self, doc: tuple, ids: bytes) -> Iterator[list]:
        """Take a document's ids; yield each window that is full as pieces ``(doc, start, ids)``."""
        step, n = self.window * ID_BYTES, len(ids) // ID_BYTES
        whole = n // self.window
        for i in range(whole):
            yield [(doc, i * self.window, ids[i * step : (i + 1) * step])]
        size = n - whole * self.window
        if size:
            after = 2 * self.counts[size:] + 1
            after[-1] = 0  # a full window is closed
            cost = after - (2 * self.counts[: len(after)] - 1)
            cost[self.counts[: len(after)] == 0] = np.iinfo(np.int64).max
            cost[0] = after[0]
            level = len(cost) - 1 - int(cost[::-1].argmin())  # of equal levels the fullest
            yield from self._place(level, size, (doc, whole * self.window, ids[whole * step :]))
        if self.open > self.most_open:
            yield from self.refill()

    def _place(self, level: int, size: int, piece: tuple) -> Iterator[list]:
        pieces = []
        if level:
            pieces = self.levels[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.levels[level + size].append(pieces)
            self.counts[level + size] += 1
            self.open += 1

    def refill(self) -> Iterator[list]:
        """Cut what open windows hold so that all but one are full; that one stays open."""
        held = [piece for level in reversed(self.levels) for pieces in level for piece in pieces]
        self.levels, self.open = [[] for _ in range(self.window)], 0
        self.counts[:] = 0
        pieces, fill = [], 0
        for doc, start, ids in held:
            while ids:
                part = ids[: (self.window - fill) * ID_BYTES]
                pieces.append((doc, start, part))
                ids, start, fill = ids[len(part) :], start + len(part) // ID_BYTES, fill + len(part) // ID_BYTES
                if fill == self.window:
                    yield pieces
                    pieces, fill = [], 0
        if pieces:
            self.levels[fill].append(pieces)
            self.counts[fill] = self.open = 1

    def rest(self) -> Iterator[list]:
        """Yield all that is still open; only the last window can be short."""
        yield from self.refill()
        yield from (pieces for level in self.levels for pieces in level)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``window`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``tokens``, the piece's ids as little-endian 32-bit integers.
    Each document ends with END_ID; null and wordless texts are that id alone.
    Each task packs its own rows and leaves at most one sequence short, so no
    text is shuffled. Repeated rows are packed each for itself; other columns
    may have any name.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = worker_ids(tokenizer), Packer(window)
        sequence, rows = TaskContext.get().partitionId() << 33, []

        def listed(windows: Iterator[list]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for (doc_id, n), start, ids in pieces:
                    rows.append((doc_id, start, len(ids) // ID_BYTES, n, sequence, offset, ids))
                    offset += len(ids) // ID_BYTES
                sequence += 1

        def batch() -> pa.RecordBatch:
            columns = [list(x) for x in zip(*rows, strict=True)] or [[]] * 7
            rows.clear()
            types = [id_kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

        names, id_kind = [x.split()[0] for x in schema.split(", ")], pa.int64()
        for given in batches:
            id_kind = given.schema.field(0).type
            for doc_id, text in zip(given.column(0).to_pylist(), given.column(1), strict=True):
                ids = words.of_text(text.as_py()) + end
                listed(packer.add((doc_id, len(ids) // ID_BYTES), ids))
                if len(rows) >= 2000:
                    yield batch()
        listed(packer.rest())
        if rows:
            yield batch()

    return docs.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all of ``documents``; ``ids_crc32`` is the checksum of each piece's ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, tables, "documents"), path).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
