"""Matching departure and arrival messages of flight legs as they arrive.

Messages come in files.  After each file the clock is the latest ``actual_ms`` so far.  A message
24 hours or more behind the clock is ignored, and a leg's two messages lie less than 24 hours apart.
So 48 hours after a leg's message nothing more can come: an unmatched one is then reported alone,
and the leg is forgotten.

A batch takes all files that have arrived and gives every message the clock of the files before its
own, so the result doesn't depend on which files share a batch.  The clock and the legs that can
still get a message are kept in the checkpoint, a table per batch: a batch that is run again after
a failure starts from the same legs and reports the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import struct
from . import epochs
from .jobs import _run, read_stream

LEG_TIMES = "leg_id bigint, departed_ms bigint, arrived_ms bigint"
#: Legs that can still get a message; a row without a leg keeps the clock.
OPEN_LEGS = f"{LEG_TIMES}, clock bigint"
HOUR_MS = 3_600_000
#: How far behind the clock a message is ignored, and a leg's message is its last.
LATE_MS, WAIT_MS = 24 * HOUR_MS, 48 * HOUR_MS


def _with_clock(messages: DataFrame, clock: int | None) -> DataFrame:
    """Each message with the clock of the files before its own, without those that are late by it."""
    files = messages.groupBy("file_no").agg(F.max("actual_ms").alias("_latest"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    clocks = files.select("file_no", F.greatest(F.lit(clock).cast("bigint"), F.max("_latest").over(before)).alias("clock"))
    timed = messages.join(F.broadcast(clocks), "file_no")
    return timed.filter(F.col("clock").isNull() | (F.col("actual_ms") > F.col("clock") - LATE_MS))


def _matched(messages: DataFrame, waiting: DataFrame) -> DataFrame:
    """``waiting`` legs and those of ``messages``: the first time of each kind, and whether both were known."""
    kinds = F.array(F.struct(F.lit("D").alias("kind"), F.col("departed_ms").alias("actual_ms")),
                    F.struct(F.lit("A").alias("kind"), F.col("arrived_ms").alias("actual_ms")))
    # Known times have no file, which sorts before all files.
    known = waiting.select("leg_id", F.inline(kinds)).filter("actual_ms IS NOT NULL").select(
        "leg_id", "kind", F.lit(None).cast("bigint").alias("file_no"), "actual_ms", F.lit(None).cast("bigint").alias("clock"), F.lit(1).alias("known")
    )
    new = messages.select("leg_id", "kind", F.col("file_no").cast("bigint").alias("file_no"), "actual_ms", "clock", F.lit(0).alias("known"))
    first = F.struct("file_no", "actual_ms", "clock")
    legs = known.unionByName(new).groupBy("leg_id").agg(
        F.min(F.when(F.col("kind") == "D", first)).alias("d"), F.min(F.when(F.col("kind") == "A", first)).alias("a"),
        (F.sum("known") == 2).alias("reported"),
    )

    def time(own: str, other: str):
        # A message doesn't count if its leg was due to be reported alone before its file came.
        return F.when(F.col(f"{own}.clock") >= F.col(f"{other}.actual_ms") + WAIT_MS, None).otherwise(F.col(f"{own}.actual_ms"))

    return legs.select("leg_id", time("d", "a").alias("departed_ms"), time("a", "d").alias("arrived_ms"), "reported")


def track_legs(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
               files_per_batch: int | None = None) -> StreamingQuery:
    """Add a row per leg (leg_id, departed_ms, arrived_ms) to ``target`` as its messages come in.

    Files under ``source`` arrive in the order of ``file_no``.  Of repeated messages the first counts.
    """
    kept = f"{checkpoint}/open-legs"

    def track(batch: DataFrame, epoch: int) -> None:
        before = epochs.read_epoch(spark, kept, struct(OPEN_LEGS), epoch - 1)
        clock = before.agg(F.max("clock")).first()[0]
        latest = batch.agg(F.max("actual_ms")).first()[0]
        now = max((t for t in (clock, latest) if t is not None), default=None)
        legs = _matched(_with_clock(batch, clock), before.filter("leg_id IS NOT NULL")).persist()
        over = F.least("departed_ms", "arrived_ms") + WAIT_MS <= F.lit(now)
        both = F.col("departed_ms").isNotNull() & F.col("arrived_ms").isNotNull()
        times = legs.select("leg_id", "departed_ms", "arrived_ms", F.lit(now).cast("bigint").alias("clock"))
        epochs.write_epoch(legs.filter(~F.col("reported") & (both | over)).drop("reported"), target, epoch)
        epochs.write_epoch(times.filter(~over).union(spark.createDataFrame([(None, None, None, now)], OPEN_LEGS)), kept, epoch)
        legs.unpersist()

    messages = read_stream(spark, source, "leg_messages", fmt, files_per_batch).filter("kind IN ('D', 'A')")
    return _run(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(track))


def read_tracked_legs(spark: SparkSession, target: str) -> DataFrame:
    return epochs.latest_per_key(spark, target, struct(LEG_TIMES), ["leg_id"])
