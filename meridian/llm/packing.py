"""Pack tokenised documents into sequences of a fixed length with little padding.

Full windows are cut off long documents first.  The rest of each document goes, as it comes,
into the fill level that keeps the sum of squared numbers of partly filled windows smallest
(sum-of-squares online packing), so no level collects many windows that fit nothing.  The
levels are one small array per task.  Windows still open at a task's end are poured together,
and what remains is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .bpe import coder

LENGTH, END = 2048, 1
PIECE = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class Packer:
    """Places documents into windows; ``rows`` holds the pieces of finished windows."""

    def __init__(self, length: int, first_id: int):
        self._length, self._next = length, first_id
        self._open: list[list[list]] = [[] for _ in range(length)]  # by fill level: lists of pieces
        self._counts = np.zeros(length + 1, np.int64)
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self._length
        for start in range(0, full, self._length):
            self._finish([(doc_id, start, ids[start : start + self._length], len(ids))])
        size = len(ids) - full
        if not size:
            return
        piece = (doc_id, full, ids[full:], len(ids))
        # Change of the sum of squares, halved, when a window moves from level f to f + size.
        fits = self._length - size
        counts = self._counts
        change = counts[size:].astype(float) - counts[: fits + 1] + 1
        change[0] = counts[size] + 0.5
        change[fits] = 0.5 - counts[fits] if fits else 0
        change[1:][counts[1 : fits + 1] == 0] = np.inf
        level = int(len(change) - 1 - np.argmin(change[::-1]))  # ties to the fullest window
        window = [*self._open[level].pop(), piece] if level else [piece]
        counts[level] -= level > 0
        if level + size == self._length:
            self._finish(window)
        else:
            counts[level + size] += 1
            self._open[level + size].append(window)

    def close(self) -> None:
        """Pour the open windows together; the last one is cut at powers of two."""
        window, room = [], self._length
        for held in reversed(self._open):
            for doc_id, start, ids, total in (piece for pieces in held for piece in pieces):
                while len(ids):
                    window.append((doc_id, start, ids[:room], total))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        self._finish(window)
                        window, room = [], self._length
        while window:
            filled = sum(len(p[2]) for p in window)
            room, part, rest = 1 << (filled.bit_length() - 1), [], []
            for doc_id, start, ids, total in window:
                if room:
                    part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                room = max(0, room - len(ids))
            self._finish(part)
            window = rest

    def _finish(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self._next, offset, ids))
            offset += len(ids)
        self._next += 1


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it starts there, its sequence and its place in it.

    ``docs`` needs doc_id and text; a null or empty text is the end token alone.  ``tokenizer``
    is the path of a tokenizer file that every machine has.  Each input partition packs its own
    documents without a shuffle, in the order it reads them; repeated rows are packed again.
    ``sequence_id`` holds the partition's number in its upper bits.  ``with_ids`` adds the ids.
    """
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECE.split(", ")] + [("ids", pa.list_(pa.uint32()))] * with_ids)
    if with_ids:
        schema = schema.set(7, pa.field("ids", pa.list_(pa.int32())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                coded = coder(tokenizer).encode(part.column(1))
                ids, ends = coded.values.to_numpy().astype(np.uint32), coded.offsets.to_numpy()
                for doc_id, a, b in zip(part.column(0).to_pylist(), ends[:-1], ends[1:], strict=True):
                    packer.add(doc_id, np.append(ids[a:b], np.uint32(end)))
                yield rows(packer)
        packer.close()
        yield rows(packer)

    def rows(packer: Packer) -> pa.RecordBatch:
        taken, packer.rows = packer.rows, []
        columns = list(zip(*taken, strict=True)) if taken else [[]] * 8
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=False)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE + ", ids array<int>" * with_ids)
