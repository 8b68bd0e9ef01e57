"""Find stretches of words that repeat with a fixed period, by block convolution.

A run is a maximal stretch with smallest period q that holds at least four periods.  For every
block size B = 1, 2, 4, ... the text is cut into blocks of B words.  A run with B <= q < 2B holds
several whole blocks, and each occurs again q words later.  The sum of squared differences
between a block and the text at every distance from B to 2B - 1 is a convolution, taken for all
of them at once by a number-theoretic transform, which is exact; it is zero where the block
occurs.  Neighbouring blocks that occur at one distance seed a run, which is then extended word
by word.  Each document is searched in one task; there is no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run's least length in words and in periods.
SHORTEST, PERIODS = 6, 4
#: A prime with roots of unity of order 2^30, below 2^32 so that products fit 64 bits; 5 generates.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
#: Numbers transformed at a time, so that they stay in the processor's cache.
SLAB = 1 << 15
#: Bytes of text searched at a time; a longer document is searched on its own.
PIECE = 1 << 21
_P = np.uint64(PRIME)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """Numbers below 2 * PRIME modulo PRIME."""
    return np.minimum(x, x - _P)


def _product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = x * y
    return x - x // _P * _P


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 .. half - 1 of a root of unity of order 2 * half."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half) * (PRIME - 2 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, _product(powers, np.uint64(pow(root, len(powers), PRIME)))])
    return powers[:, None]


def transform(x: np.ndarray) -> np.ndarray:
    """Spectra of the columns of ``x``, frequencies in bit-reversed order."""
    size, columns = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(-1, 2, half, columns)
        a, b = pairs[:, 0], pairs[:, 1]
        x = np.stack([_reduced(a + b), _product(_reduced(a + _P - b), _roots(half, False))], 1)
        half //= 2
    return x.reshape(size, columns)


def restore(x: np.ndarray) -> np.ndarray:
    """Columns with the given spectra, times the number of rows."""
    size, columns = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(-1, 2, half, columns)
        a, b = pairs[:, 0], _product(pairs[:, 1], _roots(half, True))
        x = np.stack([_reduced(a + b), _reduced(a + _P - b)], 1)
        half *= 2
    return x.reshape(size, columns)


@lru_cache(maxsize=32)
def _negated(size: int) -> np.ndarray:
    """Where the negative of each frequency stands in bit-reversed order."""
    reverse = np.zeros(1, np.int64)
    while len(reverse) < size:
        reverse = np.concatenate([reverse * 2, reverse * 2 + 1])
    return reverse[-reverse % size]


def recurring_blocks(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the blocks of ``size`` symbols that occur again, and at which distances.

    Distances go from ``size`` to 2 * ``size`` - 1.  Different symbols are different numbers below
    PRIME.  A sum that is a multiple of PRIME counts as zero, so callers verify what they use.
    """
    count = len(text) // size
    blocks = np.zeros(((count + 2), size), np.uint64)
    blocks.reshape(-1)[: min(len(text), blocks.size)] = text[: blocks.size]
    step = max(4, SLAB // size)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    scale = np.uint64(pow(2 * size, -1, PRIME))
    for first in range(0, count, step):
        own = blocks[first : first + step + 2].T
        spectra = transform(np.concatenate([own, np.zeros_like(own)]))
        block, after, next_after = spectra[:, :-2], spectra[:, 1:-1], spectra[:, 2:]
        # Text after a block: the next block, and one shifted by half the transform's length,
        # which changes the sign of odd frequencies; those fill the second half.
        window = np.concatenate([_reduced(after[:size] + next_after[:size]), _reduced(after[size:] + _P - next_after[size:])])
        match = _product(restore(_product(block[_negated(2 * size)], window))[:size], scale)
        squares = _product(own, own)
        sums = np.cumsum(np.concatenate([np.zeros_like(squares[:1]), squares]), 0)
        total = sums[-1]
        # Squares of the window at offset t: the end of the next block and the start of the one after.
        squared = total[:-2] + total[1:-1] - sums[:-1, 1:-1] + sums[:-1, 2:]
        distance, block_no = np.nonzero((squared - squared // _P * _P) == _reduced(match + match))
        found.append((block_no + first, distance + size))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs in texts of the given lengths, one after another.

    ``words`` are small numbers from 1, equal where words are.  Places count from the first text.
    """
    runs: dict[tuple[int, int], int] = {}
    # Every text is followed by a symbol of its own, so no run crosses texts.
    ends = np.cumsum(lengths)
    text = np.insert(words, ends, len(words) + 1 + np.arange(len(lengths)))
    place = np.insert(np.arange(len(words)), ends, ends)
    room = np.repeat(lengths, lengths + 1)
    # For each place, the end and period of the run found there that reaches farthest.
    until, period = np.zeros(len(text), np.int64), np.ones(len(text), np.int64)
    size = 1
    while True:
        wide = room >= max(SHORTEST, PERIODS * size)
        if not wide.any():
            return sorted((start, end, q) for (start, end), q in runs.items())
        if not wide.all():
            text, place, room, until, period = (x[wide] for x in (text, place, room, until, period))
        block, distance = recurring_blocks(text, size)
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        new = np.append(True, (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + 1))[: len(block)]
        first = np.flatnonzero(new)
        chain = np.diff(np.append(first, len(block)))
        begin, distance = block[first] * size, distance[first]
        end = begin + chain * size
        # Words that equal the one a period later: all but the run's last period.
        least = np.maximum((PERIODS - 1) * distance, SHORTEST - distance)
        known = (until[begin] >= place[begin] + end - begin + distance) & (distance % period[begin] == 0)
        seeds = np.flatnonzero((end - begin + 2 * (size - 1) >= least) & ~known)
        for a, b, q, enough in zip(begin[seeds].tolist(), end[seeds].tolist(), distance[seeds].tolist(), least[seeds].tolist(), strict=True):
            a, b = max(0, a - size), min(len(text) - q, b + size)
            breaks = np.concatenate([[-1], np.flatnonzero(text[a:b] != text[a + q : b + q]), [b - a]])
            for i in np.flatnonzero(np.diff(breaks) > enough):
                start, stop = a + int(breaks[i]) + 1, a + int(breaks[i + 1]) + q
                key = int(place[start]), int(place[start]) + stop - start
                runs[key] = min(q, runs.get(key, q))
                inside = slice(start, stop)
                farther = until[inside] < key[1]
                until[inside][farther], period[inside][farther] = key[1], runs[key]
        size *= 2


def collapse_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Each document's runs, and its words without the repeats inside them.

    Gives doc_id, n_words, ``runs`` (start, length and period in words, by start, then period),
    ``collapsed_sha256`` and, ``with_text``, the kept words joined by single spaces as
    ``collapsed``.  Of every run only its first period stays; a word that any run repeats goes.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are separated by ASCII white
    space.  Null and empty texts have no words and no runs.  Repeated rows and null ids are
    documents like any other.
    """
    schema = f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed_sha256 string" + ", collapsed string" * with_text

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, first = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                held.append(data.split())
                size += len(data)
                if size >= PIECE or i == len(batch) - 1:
                    yield _collapsed(batch.column(0)[first : i + 1], held, with_text)
                    held, size, first = [], 0, i + 1

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def _collapsed(doc_ids: pa.Array, texts: list[list[bytes]], with_text: bool) -> pa.RecordBatch:
    lengths = np.array([len(t) for t in texts])
    names = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices
    runs = find_runs(names.to_numpy().astype(np.int64) + 1, lengths)
    starts = np.cumsum(lengths) - lengths
    # Texts without words share their start with the next one, which owns the runs there.
    owner = np.searchsorted(starts, [r[0] for r in runs], "right") - 1
    own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for doc, (start, end, period) in zip(owner.tolist(), runs, strict=True):
        own[doc].append((start - int(starts[doc]), end - start, period))
    kept = []
    for words, found in zip(texts, own, strict=True):
        if found:
            stay = np.ones(len(words), bool)
            for start, length, period in found:
                stay[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(stay)]
        kept.append(b" ".join(words))
    counts = np.append(0, np.cumsum([len(found) for found in own])).astype(np.int32)
    fields = [pa.array([r[c] for found in own for r in found], pa.int64()) for c in range(3)]
    columns = {
        "doc_id": doc_ids, "n_words": pa.array(lengths, pa.int64()),
        "runs": pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
        "collapsed_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in kept]),
    }
    if with_text:
        columns["collapsed"] = pa.array(kept, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
