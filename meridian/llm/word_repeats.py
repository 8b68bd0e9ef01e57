"""Remove passages of words that an earlier document already has, by recompression.

Each round renames a document's symbols, words at first: a run of equal symbols becomes one
symbol, then symbols of the left half of the alphabet join a following one of the right half.
Names are hashes of what they stand for, so the same words get the same name in every task
without a shared dictionary.  A symbol depends on a few words around it only; inside equal
passages the symbols are therefore equal, apart from those at the edges.  Documents that share
a high-level symbol are compared there, and the windows of words are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Rolling, mix, pieces, ranges, utf8, words
from .repeats import STRETCH, compared, stretches, unlike_spans, without
from .storage import stored

WIDTH, ROUNDS = 13, 2
#: Words that a symbol should depend on: enough to be rare, few enough to fit many windows.
CONTEXT = (5, 7)
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def compress(names: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: names of the new symbols and the span of words that each depends on."""
    before, after = np.append(-1, low[:-1]), np.append(high[1:], 2**40)
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    last = np.append(first[1:], len(names)) - 1
    length = (last - first + 1).astype(np.uint64)
    names = np.where(length > 1, mix(names[first] * _LEFT + length), names[first])
    low, high = before[first], after[last]  # a run ends where its neighbours differ
    left = (names >> np.uint64(level)) & np.uint64(1) == 1
    joins = np.append(left[:-1] & ~left[1:], False)
    joined = np.append(False, joins[:-1])
    pair = np.append(names[1:], np.uint64(0))
    # A left symbol that stays alone depends on the next one, a right symbol on the one before.
    low = np.where(left | joined, low, np.minimum(low, np.append(-1, low[:-1])))
    high = np.where(joins, np.append(high[1:], 2**40), np.where(left, np.maximum(high, np.append(high[1:], 2**40)), high))
    names = np.where(joins, mix(names * _LEFT + pair * _RIGHT + np.uint64(level)), names)
    return names[~joined], low[~joined], high[~joined]


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, None]:
    """The smallest name among the symbols that each window of words determines.

    Symbols of a good context come before others, and single words last, so that every window
    has a key.
    """
    begin, end, first = words(data, offsets)
    symbols = Rolling(data).spans(begin, end)
    n = len(symbols)
    rolling = Rolling(symbols)
    keys = np.full((WIDTH + 1, n + 1), 2**64 - 1, np.uint64)
    names, low, high = symbols, np.arange(n), np.arange(n) + 1
    for level in range(ROUNDS + 1):
        if level and n:
            names, low, high = compress(names, low, high, level)
        inside = (low >= 0) & (high <= n) & (high - low <= WIDTH)
        a, b = low[inside], high[inside]
        size = b - a
        rank = np.where(size < CONTEXT[0], 2, np.where(size > CONTEXT[1], 1, 0)).astype(np.uint64)
        keys[size, a] = rank << np.uint64(62) | rolling.spans(a, b) >> np.uint64(2)
    least = keys[1, :n]
    for size in range(2, WIDTH + 1):
        least = np.minimum(np.minimum(least[:-1], least[1:]), keys[size, : max(0, n - size + 1)])
    return symbols, least, first, None


def _words(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    for _, part, own in pieces(data, offsets):
        begin, end, first = words(part, own)
        symbols = Rolling(part).spans(begin, end)
        yield from (symbols[a:b] for a, b in zip(first[:-1], first[1:], strict=True))


def _raw_words(column: pa.Array) -> Iterator[np.ndarray]:
    """Each document's words as an array of byte strings."""
    data, offsets = utf8(column)
    for _, part, own in pieces(data, offsets):
        raw = part.tobytes()
        for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True):
            yield np.array(raw[a:b].split(), object)


def known_windows(keys: np.ndarray, docs: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the windows that a row of a smaller document has under the same key."""
    sizes = np.array([len(t) // 8 for t in texts])
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(0, sizes - WIDTH + 1)
    at = ranges(starts, counts)
    window = Rolling(np.frombuffer(b"".join(texts), np.uint64)).windows(WIDTH)[at]
    row = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((docs[row], window))
    new = np.append(True, window[order[1:]] != window[order[:-1]])
    least = docs[row[order]][np.flatnonzero(new)[np.cumsum(new) - 1]]
    found = np.sort(order[docs[row[order]] > least])
    return row[found], at[found] - starts[row[found]], at[found] - starts[row[found]] + WIDTH


def known_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` of word spans covered by windows that a smaller doc_id has."""
    rows = compared(docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(stretches(word_keys, WIDTH), STRETCH))
    later = F.col("first.doc_id") < F.col("doc_id")
    rows = stored(rows.filter(later | F.col("mixed")).select("key", "doc_id", "start", "n", later.alias("whole")), "word-stretches")
    whole = rows.filter("whole").select("doc_id", "start", (F.col("start") + F.col("n") + WIDTH - 1).alias("end"))
    unlike = rows.filter("NOT whole").withColumn("size", F.col("n") + WIDTH - 1)
    known = F.col("doc_id") > F.col("least")
    return whole.union(unlike_spans(unlike, docs, _words, np.uint64, WIDTH, known_windows, 1 << 22, known))


def remove_known_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Each document without words in passages of 13 or more that a smaller doc_id has.

    Gives doc_id, n_words, n_removed, n_spans, kept_sha256 and, ``with_text``, the kept words
    joined by single spaces as ``kept`` bytes.  ``docs`` needs doc_id and text, one row a
    document.  The first document with a passage keeps it, as often as it holds it.  Null and
    empty texts have no words.  Rows
    without an id are compared with nothing and stay whole.
    """
    spans = stored(known_spans(docs), "word-spans")
    out = without(docs, spans, _raw_words, ("n_words", "n_removed"), lambda own, kept: b" ".join(own[kept].tolist()), with_text)
    return out if with_text else out.drop("kept")
