"""Packing tokenised documents into training sequences by sums of squares.

A document's last, partly filling piece goes to the open window whose new fill level
keeps the sum of squared counts of partly filled windows smallest; the counts lie in an
array with one entry per fill level. Longer documents first fill whole windows of their
own. Documents are therefore cut only where they exceed a window, with one exception:
when a task has read its input, the pieces of its partly filled windows are joined and
cut anew into full windows, and the last one into sequences whose lengths are powers of
two, which need no padding. A task that holds more than ``OPEN_WINDOWS`` partly filled
windows closes the fullest one as it is; only such a window is padded.

Every task packs the documents it reads on its own, so nothing is shuffled and one
source or a very long document weighs on no other task. Sequence ids hold the number of
the Spark partition and a count within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.bpe import encoder, slices, tokenizer_json
from thermoline.llm.setup import prepare

#: Pieces that are passed on together; each has up to a whole window of ids.
PASSED_ON = 1000
#: Partly filled windows that a task keeps open, which bounds its memory.
OPEN_WINDOWS = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: One piece of a document: its id, the position of its first token, its tokens, and the document's token count.
Piece = tuple[object, int, np.ndarray, int]


class Packer:
    """Packs pieces into windows of ``size`` tokens and hands out each window once it is closed."""

    def __init__(self, size: int):
        self.size = size
        self.windows_at = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.held = 0

    def level_for(self, length: int) -> int:
        """The fill level to place a piece at; 0 opens a window. Ties go to the fullest."""
        counts = self.windows_at
        before = counts[: self.size - length + 1]
        after = counts[length:]
        # Moving a window from level h to h + length changes the sum by 2 * (after - before + 1);
        # level 0 and a full window are not counted.
        change = 2 * (after - before + 1)
        change[-1] -= 2 * after[-1] + 1
        change[0] = 2 * after[0] + 1 if length < self.size else 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Places a document; yields the windows it fills."""
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            yield [(doc_id, at, ids[at : at + self.size], len(ids))]
        rest = len(ids) - whole
        if not rest:
            return
        level = self.level_for(rest)
        if level:
            window = self.open[level].pop()
            self.windows_at[level] -= 1
            self.held -= 1
        else:
            window = []
        window.append((doc_id, whole, ids[whole:].copy(), len(ids)))  # a view would keep the whole document
        if level + rest == self.size:
            yield window
        else:
            self.open.setdefault(level + rest, []).append(window)
            self.windows_at[level + rest] += 1
            self.held += 1
        if self.held > OPEN_WINDOWS:
            fullest = int(np.flatnonzero(self.windows_at)[-1])
            self.windows_at[fullest] -= 1
            self.held -= 1
            yield self.open[fullest].pop()

    def close(self) -> Iterator[list[Piece]]:
        """Joins the pieces of all open windows and cuts them into full ones, the last into powers of two."""
        pieces = [p for level in sorted(self.open) for window in self.open[level] for p in window]
        self.open, self.windows_at, self.held = {}, np.zeros(self.size + 1, np.int64), 0
        left = sum(len(p[2]) for p in pieces)
        room, window = 0, []
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                part = ids[:room]
                window.append((doc_id, start, part, total))
                ids, start, room = ids[room:], start + len(part), room - len(part)
                if not room:
                    yield window
                    window = []


def pack(
    docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer_path: str | None = None
) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every token of ``docs`` (doc_id, text) once.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (binary, unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Each document ends with
    ``end_id``, so null and empty texts are pieces of one token. Rows that repeat a
    doc_id are packed like any other; other columns are ignored. No rows give no rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))  # one vocabulary, whatever the input

    def rows(windows: Iterator[list[Piece]], first: int) -> Iterator[tuple]:
        for number, window in enumerate(windows, first):
            offset = 0
            for doc_id, start, ids, total in window:
                yield doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset
                offset += len(ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(content.value), Packer(size)
        end = np.array([end_id], np.uint32)

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                at = 0
                for part in slices(texts):
                    for ids in own.encode(part):
                        yield from packer.add(doc_ids[at], np.concatenate([ids, end]))
                        at += 1
            yield from packer.close()

        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        types = [pa.binary() if n == "ids" else pa.int64() for n in names]
        held: list[tuple] = []
        for row in rows(windows(), TaskContext.get().partitionId() << 40):
            held.append(row)
            if len(held) == PASSED_ON:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack_partition, PIECE_SCHEMA)
