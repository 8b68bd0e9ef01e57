"""Shared steps for removing passages that repeat across a corpus.

A window is a fixed number of symbols (bytes or words) of one document.  Every window has a
key: the smallest hash among certain spots inside it, so equal windows have equal keys.
Consecutive windows of one key form a stretch.  Stretches, not windows, are compared first:
where two are equal, so are all their windows.  Only stretches that share a key but differ
are looked at window by window: in one task a key, or, where a key is crowded, as one row a
window that is grouped by its own hash.  Text that repeats nowhere costs one short row a stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import Rolling, pieces, ranges, segments, utf8
from .storage import stored

STRETCH = "key bigint, same bigint, doc_id bigint, start bigint, n bigint, inner boolean"
SPAN = "doc_id bigint, start bigint, end bigint"
#: Bytes of different stretches that one task compares for a key; a key with more is crowded.
CROWDED = 1 << 22
#: Gives a piece's symbols, the key of each window, each document's first symbol and, where
#: repeats inside a document count, the hash at each spot.
Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]


def stretches(keys: Keys, width: int) -> Callable:
    """For mapInArrow: the stretches of every document, as ``STRETCH`` rows.

    ``inner`` tells that a stretch holds its key twice, so it may hold a window twice.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0), np.int64)
            for at, part, own in pieces(*utf8(batch.column(1))):
                symbols, key, first, spots = keys(part, own)
                counts = np.maximum(0, np.diff(first) - width + 1)
                if not counts.sum():
                    continue
                window = ranges(first[:-1], counts)
                reach = 0 if spots is None else len(spots) - len(key)
                key = key[window]
                new = np.append(True, (np.diff(window) != 1) | (key[1:] != key[:-1]))
                begin, n = window[new], np.diff(np.append(np.flatnonzero(new), len(window)))
                same = Rolling(symbols).spans(begin, begin + n - 1 + width)
                doc = np.repeat(np.arange(len(counts)), counts)[new]
                inner = np.zeros(len(begin), bool)
                if spots is not None:
                    hits = spots[ranges(begin, n + reach)] == np.repeat(key[new], n + reach)
                    inner = np.add.reduceat(hits, np.cumsum(n + reach) - n - reach, dtype=np.int64) > 1
                columns = [key[new].view(np.int64), same.view(np.int64), ids[at + doc], begin - first[doc], n.astype(np.int64), inner]
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "same", "doc_id", "start", "n", "inner"])

    return cut


def compared(rows: DataFrame) -> DataFrame:
    """Stretches whose key occurs more than once, with what equals them.

    Adds ``copies`` (equal stretches, itself included), ``first`` (smallest place of those) and
    ``mixed`` (whether different stretches have the key).
    """
    alike, keyed = Window.partitionBy("key", "same"), Window.partitionBy("key")
    seen = rows.repartition("key").withColumns(
        {"copies": F.count(F.lit(1)).over(alike), "first": F.min(F.struct("doc_id", "start")).over(alike)}
    )
    return seen.withColumn("mixed", F.min("same").over(keyed) != F.max("same").over(keyed))


def unlike_texts(rows: DataFrame, docs: DataFrame, cut: Callable, kind: str) -> DataFrame:
    """The symbols of the given stretches: key, doc_id, start and ``symbols``.

    ``cut`` takes a text's bytes and offsets and yields, per document, an array to slice.
    """
    places = rows.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "size")).alias("places"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = np.asarray(batch.column(0), np.int64), batch.column(2)
            out = []
            for i, symbols in enumerate(cut(batch.column(1))):
                own = lists[i].values
                key, start, size = (own.field(c).to_numpy() for c in range(3))
                out += [(k, ids[i], s, symbols[s : s + n].tobytes()) for k, s, n in zip(key, start, size, strict=True)]
                if len(out) > 20_000:
                    yield _table(out)
                    out = []
            yield _table(out)

    return docs.select("doc_id", "text").join(places, "doc_id").mapInArrow(take, f"key bigint, doc_id bigint, start bigint, {kind} binary")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    kinds = [pa.int64()] * 3 + [pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "doc_id", "start", "symbols"])


def by_key(find: Callable, most: int) -> Callable:
    """For mapInArrow over rows sorted by key: call ``find`` on whole keys, about ``most`` bytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                keys = np.asarray(part.column(0), np.int64)
                change = np.flatnonzero(keys != held[-1].column(0)[-1].as_py()) if held else []
                if size > most and len(change):
                    yield spans([*held, part.slice(0, change[0])])
                    held, size, part = [], 0, part.slice(change[0])
                held.append(part)
                size += sum(len(x) for x in part.column(3).to_pylist())
        if held:
            yield spans(held)

    def spans(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        key, doc, start = (rows.column(c).to_numpy() for c in range(3))
        row, begin, end = find(key, doc, rows.column(3).to_pylist())
        return pa.record_batch([doc[row], start[row] + begin, start[row] + end], ["doc_id", "start", "end"])

    return run


def unlike_spans(rows: DataFrame, docs: DataFrame, cut: Callable, kind: type, width: int, find: Callable, most: int, gone: Column) -> DataFrame:
    """Spans of the windows that different stretches of one key share.

    ``rows`` has key, doc_id, start and size of the stretches, ``kind`` is the type of a symbol.
    ``find`` compares the stretches of whole keys (see ``by_key``).  For crowded keys, ``gone``
    tells by doc_id and ``least``, the smallest doc_id with an equal window, which windows count.
    """
    sizes = rows.groupBy("key").agg((F.sum("size") * np.dtype(kind).itemsize).alias("bytes"))
    crowd = stored(sizes.filter(F.col("bytes") > CROWDED).select("key"), "crowded-keys")
    some = not crowd.isEmpty()
    few = rows.join(F.broadcast(crowd), "key", "left_anti") if some else rows
    texts = unlike_texts(few, docs, cut, "symbols").repartition("key").sortWithinPartitions("key")
    spans = texts.mapInArrow(by_key(find, most), SPAN)
    if not some:
        return spans
    many = stored(unlike_texts(rows.join(F.broadcast(crowd), "key", "left_semi"), docs, cut, "symbols"), "crowded-texts")
    each = many.mapInArrow(_windows(kind, width), "key bigint, window bigint, doc_id bigint, start bigint")
    seen = each.groupBy("key", "window").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least")).filter("n > 1")
    return spans.union(each.join(seen, ["key", "window"]).filter(gone).select("doc_id", "start", (F.col("start") + width).alias("end")))


def _windows(kind: type, width: int) -> Callable:
    """For mapInArrow: key, hash, doc_id and start of every window of the given stretches."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                key, doc, start = (part.column(c).to_numpy() for c in range(3))
                texts = part.column(3).to_pylist()
                sizes = np.array([len(t) for t in texts]) // np.dtype(kind).itemsize
                first = np.cumsum(sizes) - sizes
                counts = np.maximum(0, sizes - width + 1)
                place, row = ranges(first, counts), np.repeat(np.arange(len(texts)), counts)
                window = Rolling(np.frombuffer(b"".join(texts), kind)).windows(width)[place].view(np.int64)
                columns = [key[row], window, doc[row], start[row] + place - first[row]]
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "window", "doc_id", "start"])

    return cut


def without(docs: DataFrame, spans: DataFrame, cut: Callable, names: tuple[str, str], keep: Callable, with_text: bool) -> DataFrame:
    """Per document: symbols, symbols removed, removed runs, SHA-256 of the rest (and the rest).

    ``keep`` joins the kept symbols of a document into bytes.  Spans go by doc_id, so where an
    id has several texts, each loses the places found in any of them.
    """
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = f"doc_id bigint, {names[0]} bigint, {names[1]} bigint, n_spans bigint, kept_sha256 string, kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, symbols in enumerate(cut(batch.column(1))):
                kept = np.ones(len(symbols), bool)
                runs = 0
                if batch.column(2)[i].is_valid:
                    own = batch.column(2)[i].values
                    begin, end = segments(*(np.minimum(own.field(c).to_numpy(), len(symbols)) for c in (0, 1)))
                    kept[ranges(begin, end - begin)] = False
                    runs = len(begin)
                rest = keep(symbols, kept)
                out.append((len(symbols), int((~kept).sum()), runs, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
            columns = [batch.column(0), *(pa.array(c, k) for c, k in zip(
                list(zip(*out, strict=True)) or [[]] * 5, [pa.int64()] * 3 + [pa.string(), pa.binary()], strict=True))]
            yield pa.record_batch(columns, ["doc_id", *names, "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text").join(lists, "doc_id", "left").mapInArrow(remove, schema)
