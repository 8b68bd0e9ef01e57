"""Structured Streaming jobs over flight, follow, place-change and player streams.

Every job reads a folder (or glob) of files as a stream with a declared schema, keeps its
progress (and any state) in a checkpoint folder, and writes a result table:

* append-only results use Spark's file sink, whose commit log makes output exactly once;
* updated aggregates go through ``foreachBatch`` into epoch tables (``epochs``);
* place changes are appended as change batches of the merge-on-read place table.

Jobs run with an ``availableNow`` trigger: they process what has arrived (in batches of at
most ``files_per_batch`` files when given) and stop.  Running a job again with the same
checkpoint resumes where it stopped, without losing or repeating input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import epoch_ms_month, flight_date, scheduled_departure
from ..functions.text import country_key, is_yes
from ..operators.graph import parse_follow_lines
from ..sources import place_table, schemas
from ..sources.ingest import read_flight_table, with_flight_date
from ..sources.readers import SPLIT_LAYOUTS, TEXT_LAYOUTS, split_fields
from ..sources.schemas import struct
from . import epochs


def read_stream(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` from the files under ``source`` (Parquet or its text layout).

    ``files_per_batch`` caps the files per micro-batch; by default a batch takes every
    file that has arrived.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    lines = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines = lines.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.parquet(source)
    lines = lines.text(source)
    if name == "social_dump":
        return lines.withColumnRenamed("value", "line")
    if name in SPLIT_LAYOUTS:
        sep, header, token = SPLIT_LAYOUTS[name]
        return split_fields(lines, schemas.TABLES[name], sep, header, token)
    return reader.options(**TEXT_LAYOUTS[name]).csv(source)


def _run(writer, target: str | None = None) -> StreamingQuery:
    """Process everything that has arrived, then stop."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(target) if target else writer.start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Flights


def flights_incremental_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                             fmt: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Append arriving flight records to a table partitioned by flight date, exactly once.

    Late rows simply land in their own date's partition; nothing is dropped for lateness.
    Rows with an invalid date are kept, with a NULL date.  A date's rows of one batch go to
    one task, or a few where there are many, so a batch writes few files.
    """
    rows = with_flight_date(read_stream(spark, source, "flights", fmt, files_per_batch))
    rows = rows.repartition("flight_date", F.pmod(F.hash("FlightNum"), F.lit(2)))
    writer = (
        rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .partitionBy("flight_date").outputMode("append")
    )
    return _run(writer, target)


def read_loaded_flights(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table; only files committed by the stream's log are read."""
    return read_flight_table(spark, target)


DAILY_SCHEMA = struct("date date, flights bigint, cancelled bigint")


def daily_cancellations(spark: SparkSession, source: str, target: str, checkpoint: str,
                        fmt: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Running per-day flight and cancellation counts; late rows count in their own day.

    No watermark: every day's count stays open, so a row arriving late still counts.
    State is one row per day.
    """
    rows = read_stream(spark, source, "flights", fmt, files_per_batch)
    counts = rows.groupBy(flight_date().alias("date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
    )
    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: epochs.write_epoch(df, target, epoch))
    )
    return _run(writer)


def read_daily_cancellations(spark: SparkSession, target: str) -> DataFrame:
    cur = epochs.latest_per_key(spark, target, DAILY_SCHEMA, ["date"])
    return cur.withColumn(
        "cancel_rate", F.try_divide(F.col("cancelled").cast("double"), F.col("flights").cast("double"))
    )


def flight_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
                 fmt: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Deliver each distinct flight record once, late or not (all 29 columns, NULL = NULL).

    The seen-row state has no watermark, because a repeat may arrive at any time; it
    lives in the checkpoint's state store.
    """
    rows = read_stream(spark, source, "flights", fmt, files_per_batch)
    distinct = rows.dropDuplicates(schemas.FLIGHT_COLUMNS)
    writer = (
        distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, target)


def read_deduplicated(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.FLIGHTS).parquet(target)


WINDOW_SCHEMA = struct("Origin string, window_start timestamp, window_end timestamp, departures bigint, latest timestamp")


def windowed_departures(spark: SparkSession, source: str, target: str, checkpoint: str,
                        fmt: str = "parquet", files_per_batch: int | None = None,
                        window: str = "1 hour") -> StreamingQuery:
    """Running departures per origin per hour of scheduled departure.

    No row is dropped, however late: a late one corrects its window's count.  State is one
    row per airport and hour.  ``read_windowed_departures`` tells which windows are closed.
    """
    rows = read_stream(spark, source, "flights", fmt, files_per_batch)
    dep = scheduled_departure(flight_date(), "CRSDepTime")
    timed = rows.select("Origin", dep.alias("dep_ts")).filter(F.col("dep_ts").isNotNull())
    counts = (
        timed.groupBy(F.window("dep_ts", window).alias("w"), "Origin")
        .agg(F.count(F.lit(1)).alias("departures"), F.max("dep_ts").alias("latest"))
        .select("Origin", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "departures", "latest")
    )
    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: epochs.write_epoch(df, target, epoch))
    )
    return _run(writer)


def read_windowed_departures(spark: SparkSession, target: str, lateness: str = "1 day") -> DataFrame:
    """Windows that ended ``lateness`` or more before the latest departure seen so far."""
    windows = epochs.latest_per_key(spark, target, WINDOW_SCHEMA, ["Origin", "window_start", "window_end"])
    latest = windows.agg((F.max("latest") - F.expr(f"INTERVAL {lateness}")).alias("_closed"))
    return windows.join(F.broadcast(latest), F.col("window_end") <= F.col("_closed")).drop("latest", "_closed")


# ---------------------------------------------------------------------------
# Follow edges, places and players

EDGE_SCHEMA = struct("src bigint, dst bigint, weight bigint")


def follow_weights(spark: SparkSession, source: str, target: str, checkpoint: str,
                   fmt: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Running weight of every follow edge as dump lines arrive; state is one row per edge."""
    lines = read_stream(spark, source, "social_dump", fmt, files_per_batch)
    weights = parse_follow_lines(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    writer = (
        weights.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: epochs.write_epoch(df, target, epoch))
    )
    return _run(writer)


def read_follow_weights(spark: SparkSession, target: str) -> DataFrame:
    return epochs.latest_per_key(spark, target, EDGE_SCHEMA, ["src", "dst"])


def place_changes(spark: SparkSession, source: str, table: str, checkpoint: str,
                  fmt: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of the change feed into the place table at ``table``.

    Batches append to the table's change log; the latest change per id wins on read, so
    an out-of-order or replayed batch can never override a newer change.
    """
    changes = read_stream(spark, source, "place_updates", fmt, files_per_batch)

    def merge_batch(df: DataFrame, epoch: int) -> None:
        place_table.merge(spark, table, df, batch=f"{int(epoch)}-{uuid.uuid4().hex}")

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return _run(writer)


SIGNUP_SCHEMA = struct("country string, month string, accounts bigint, paid bigint")


def signups_by_country(spark: SparkSession, source: str, target: str, checkpoint: str,
                       fmt: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """New accounts per cleaned country and sign-up month; each id counts once.

    The seen-id state keeps repeats of an account, however late, from counting twice.
    """
    rows = read_stream(spark, source, "players", fmt, files_per_batch)
    first = rows.dropDuplicates(["id"])
    counts = first.groupBy(
        country_key("country").alias("country"), epoch_ms_month("signup_ms").alias("month")
    ).agg(F.count(F.lit(1)).alias("accounts"), F.count_if(is_yes("paid_customer")).alias("paid"))
    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: epochs.write_epoch(df, target, epoch))
    )
    return _run(writer)


def read_signups(spark: SparkSession, target: str) -> DataFrame:
    return epochs.latest_per_key(spark, target, SIGNUP_SCHEMA, ["country", "month"])

