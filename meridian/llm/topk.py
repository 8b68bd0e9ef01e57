"""Exact top-k search by integer inner product, with global score histograms.

Every query is scored against every row.  Each task counts its highest scores per query in
coarse bins; the summed histogram shows in which bin a query's kth score lies.  The search
narrows that bin until it is a single score.  Then only rows at or above the kth score leave
their task, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Rows in a block of queries and in a block of candidates, on average.
QUERIES, CANDIDATES = 1024, 4096
#: Widths of the bins of each pass, as powers of two.
BINS = (10, 0)
LOWEST = np.iinfo(np.int64).min
PAIR = ["query_ids", "query_values", "row_ids", "row_values", "floors"]


def finite(vector: str) -> Column:
    """True for a vector with components that are all numbers; false for a null vector."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def block_of(key: str, number: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(number)).cast("int")


def _blocks(rows: DataFrame, number: int, width: int, name: str) -> DataFrame:
    """Rows packed by a hash of their id; short vectors are padded with zeros."""
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width)
    packed = rows.groupBy(block_of("vec_id", number).alias(name)).agg(F.collect_list(F.struct("vec_id", padded.alias("v"))).alias("_b"))
    prefix = "query" if name == "query" else "row"
    return packed.select(name, F.col("_b.vec_id").alias(f"{prefix}_ids"), F.flatten("_b.v").alias(f"{prefix}_values"))


def _scores(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, row ids, scores and the floors so far, for each pair of blocks.

    Scores are computed in doubles where every partial sum is a whole number below 2^53.
    """
    for i in range(len(batch)):
        queries, q, rows, r, floors = (np.asarray(batch.column(c)[i].values or [], np.int64) for c in range(5))
        q, r = q.reshape(len(queries), -1), r.reshape(len(rows), -1)
        small = float(np.abs(q).max()) * float(np.abs(r).max()) * q.shape[1] < 2**53
        score = (q.astype(float) @ r.T.astype(float)).astype(np.int64) if small else q @ r.T
        score[queries[:, None] == rows[None, :]] = LOWEST
        yield queries, rows, score, floors if len(floors) else np.full(len(queries), LOWEST + 1)


def _histogram(shift: int, k: int) -> Callable:
    """Counts of the highest bins of each query, down to the bin of the task's kth score.

    The kth score over all rows can't be lower than that, so lower bins aren't needed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, rows, score, floors in _scores(batch):
                top = min(k, len(rows))
                kth = np.partition(score, len(rows) - top, axis=1)[:, len(rows) - top]
                least = np.maximum(np.maximum(kth >> shift << shift, floors), LOWEST + 1)
                at, column = np.nonzero(score >= least[:, None])
                pairs, n = np.unique(np.stack([at, score[at, column] >> shift]), axis=1, return_counts=True)
                yield pa.record_batch([queries[pairs[0]], pairs[1], n], ["query_id", "bin", "n"])

    return count


def _above(k: int) -> Callable:
    """Rows above each query's kth score, and of those that equal it the ``k`` smallest ids."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, rows, score, floors in _scores(batch):
                order = np.argsort(rows, kind="stable")
                rows, score = rows[order], score[:, order]
                tied = score == floors[:, None]
                at, column = np.nonzero((score > floors[:, None]) | (tied & (np.cumsum(tied, axis=1) <= k)))
                yield pa.record_batch([queries[at], rows[column], score[at, column]], ["query_id", "vec_id", "score"])

    return keep


def search(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and ``vector``, a non-null array of bigint.  A row is no answer to
    a query of its own id.  Equal scores rank by vec_id; a query with fewer than ``k`` other
    rows gets them all; with no queries or no rows the result is empty.  Short vectors count as
    padded with zeros.  Ids must not repeat within a table.
    """
    checkpoint_root(rows.sparkSession)
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked = queries.count()
    numbers, width = [max(1, -(-n // size)) for n, size in ((asked, QUERIES), (count, CANDIDATES))], width or 1
    every = F.explode(F.sequence(F.lit(0), F.lit(numbers[0] - 1))).alias("query")
    pairs = _blocks(rows, numbers[1], width, "block").select("row_ids", "row_values", every)
    pairs = pairs.join(_blocks(queries, numbers[0], width, "query"), "query").checkpoint()
    floors = F.lit(None).cast("array<bigint>")
    known = pairs.withColumn("floors", floors)
    for shift in BINS:
        bins = known.select(PAIR).mapInArrow(_histogram(shift, k), "query_id bigint, bin bigint, n bigint")
        total = bins.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.col("bin").desc()))
        top = total.withColumn("_upto", upto).filter(F.col("_upto") - F.col("n") < k)
        lowest = top.groupBy("query_id").agg((F.min("bin") * 2**shift).alias("floor"))
        held = lowest.groupBy(block_of("query_id", numbers[0]).alias("query")).agg(
            F.map_from_entries(F.collect_list(F.struct("query_id", "floor"))).alias("_f")
        )
        known = pairs.join(held, "query").withColumn("floors", F.transform("query_ids", lambda q: F.coalesce(F.col("_f")[q], F.lit(0))))
    hits = known.select(PAIR).mapInArrow(_above(k), "query_id bigint, vec_id bigint, score bigint")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return hits.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with whole components floor(scale * x); unusable vectors drop out."""
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.filter(finite(column)).select("vec_id", whole.alias("vector"))
