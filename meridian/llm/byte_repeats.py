"""Remove long byte strings that occur more than once, by difference-cover suffix sorting.

Stretches that can hold a repeat are found by key (see ``repeats``).  Those that aren't equal
as a whole are put together by key, and their suffixes are sorted: suffixes at two of every
three places by their first three symbols, again on the names so given while names tie, and
the remaining third by its first symbol and the rank of what follows.  In the merged order,
equal windows are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Rolling, ranges, utf8
from .repeats import STRETCH, compared, stretches, unlike_spans, without
from .storage import stored

WIDTH, GRAM = 200, 32
SEPARATOR = 257


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def byte_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest hash of 32 bytes in each window of 200."""
    grams = Rolling(data).windows(GRAM)
    if len(data) < WIDTH:
        return data, grams[:0], offsets, grams[:0]
    return data, sliding_least(grams, WIDTH - GRAM + 1), offsets, grams


def _dense(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the values, and each value's rank from 1, equal for equal values."""
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.append(1, values[order[1:]] != values[order[:-1]]))
    return order, ranks


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes of ``text`` (integers from 1) in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.append(text, [0, 0, 0, 0]).astype(np.int64)
    two = _dense(padded[:-1] * (padded.max() + 1) + padded[1:])[1]  # rank of the two symbols at each place
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.append(ones, twos)
    order, names = _dense(two[sampled] * (padded.max() + 1) + padded[sampled + 2])
    if names[order[-1]] < len(names):
        order = suffix_order(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    size = len(order) + 2
    by_one, by_two = padded[: n + 1] * size + rank[1 : n + 2], two[: n + 1] * size + rank[2 : n + 3]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one[rest], kind="stable")]
    ranked = sampled[order]
    ranked = ranked[ranked < n]
    before = np.searchsorted(by_one[ranked[ranked % 3 == 1]], by_one[rest]) + np.searchsorted(by_two[ranked[ranked % 3 == 2]], by_two[rest])
    out = np.full(n, -1)
    out[before + np.arange(len(rest))] = rest
    out[out < 0] = ranked
    return out


def repeated_windows(keys: np.ndarray, docs: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every span of ``texts`` that windows with an equal elsewhere cover."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    symbols = data.astype(np.int64) + 1
    symbols[starts + sizes] = SEPARATOR
    counts = np.maximum(0, sizes - WIDTH + 1)
    valid = np.zeros(len(data), bool)
    valid[ranges(starts, counts)] = True
    order = suffix_order(symbols)
    order = order[valid[order]]
    windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)
    equal = np.zeros(len(order) + 1, bool)
    for i in range(1, len(order), 20_000):
        a, b = order[i - 1 : i + 19_999], order[i : i + 20_000]
        equal[i : i + len(b)] = (windows[a[: len(b)]] == windows[b]).all(axis=1)
    found = np.sort(order[equal[1:] | equal[:-1]])
    row = np.searchsorted(starts, found, "right") - 1
    new = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(row) != 0))) if len(found) else np.empty(0, int)
    last = np.append(new[1:], len(found)) - 1 if len(new) else new
    return row[new], found[new] - starts[row[new]], found[last] - starts[row[new]] + WIDTH


def _bytes(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    return (data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` of byte spans covered by 200-byte strings that start elsewhere too."""
    rows = compared(docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(stretches(byte_keys, WIDTH), STRETCH))
    first = F.col("first") == F.struct("doc_id", "start")
    rows = rows.filter((F.col("copies") > 1) | F.col("mixed") | F.col("inner")).select(
        "key", "doc_id", "start", "n", (F.col("copies") > 1).alias("whole"), (first & (F.col("mixed") | F.col("inner"))).alias("open")
    )
    rows = stored(rows, "byte-stretches")
    whole = rows.filter("whole").select("doc_id", "start", (F.col("start") + F.col("n") + WIDTH - 1).alias("end"))
    unlike = rows.filter("open").withColumn("size", F.col("n") + WIDTH - 1)
    return whole.union(unlike_spans(unlike, docs, _bytes, np.uint8, WIDTH, repeated_windows, 1 << 20, F.lit(True)))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Each document without the bytes that 200-byte strings found elsewhere cover.

    Gives doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, ``with_text``, the rest as
    ``kept`` bytes (cuts can fall inside a character).  ``docs`` needs doc_id and text, one row
    a document.  All copies go, the first too.  Null and empty texts stay empty.  Rows
    without an id are compared with nothing and stay whole.
    """
    spans = stored(repeated_spans(docs), "byte-spans")
    out = without(docs, spans, _bytes, ("n_bytes", "n_removed"), lambda data, kept: data[kept].tobytes(), with_text)
    return out if with_text else out.drop("kept")
