"""Streaming jobs: input arrives as files in two runs with a restart in between; the final
result must equal the batch answer over the whole table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from meridian.functions.dates import flight_date, scheduled_departure
from meridian.operators import graph as graph_ops
from meridian.sources import place_table
from meridian.sources.ingest import with_flight_date
from meridian.sources.readers import load
from meridian.streaming import jobs

from .conftest import normalise, tables_dir
from .streams import glob, write_pieces

PIECES = 4


def _run_twice(spark, table_df, job, **kw):
    folder = tempfile.mkdtemp(prefix="meridian-landing-")
    out = tempfile.mkdtemp(prefix="meridian-out-") + "/result"
    cp = tempfile.mkdtemp(prefix="meridian-cp-")
    write_pieces(table_df, folder, PIECES, 0, PIECES // 2)
    kw.setdefault("files_per_batch", 1)
    job(spark, glob(folder), out, cp, **kw)
    write_pieces(table_df, folder, PIECES, PIECES // 2, PIECES)
    job(spark, glob(folder), out, cp, **kw)
    # A third run with nothing new must change nothing.
    job(spark, glob(folder), out, cp, **kw)
    return out


def _same(a, b, digits=6):
    assert normalise([tuple(r) for r in a.collect()], digits) == normalise(
        [tuple(r) for r in b.collect()], digits
    )


def test_incremental_load_equals_ingest(spark):
    flights = load(spark, tables_dir("odd"), "flights")
    out = _run_twice(spark, flights, jobs.flights_incremental_load)
    _same(jobs.read_loaded_flights(spark, out), with_flight_date(flights))


def test_daily_cancellations(spark):
    flights = load(spark, tables_dir("odd"), "flights")
    out = _run_twice(spark, flights, jobs.daily_cancellations)
    want = with_flight_date(flights).groupBy(F.col("flight_date").alias("date")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled")
    ).withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))
    _same(jobs.read_daily_cancellations(spark, out), want)


def test_flight_dedup_delivers_each_distinct_row_once(spark):
    flights = load(spark, tables_dir("odd"), "flights")
    out = _run_twice(spark, flights, jobs.flight_dedup)
    _same(jobs.read_deduplicated(spark, out), flights.distinct())


def test_follow_weights_equal_batch_edges(spark):
    lines = load(spark, tables_dir("odd"), "social_dump")
    out = _run_twice(spark, lines, jobs.follow_weights)
    _same(jobs.read_follow_weights(spark, out), graph_ops.build_edges(lines))


def test_signups_count_each_account_once(spark):
    players = load(spark, tables_dir("odd"), "players")
    out = _run_twice(spark, players, jobs.signups_by_country)
    got = jobs.read_signups(spark, out)
    assert got.agg(F.sum("accounts")).first()[0] == players.select("id").distinct().count()


def test_place_changes_equal_batch_merge(spark):
    folder = tables_dir("odd")
    places = load(spark, folder, "places")
    updates = load(spark, folder, "place_updates")
    table = tempfile.mkdtemp(prefix="meridian-places-") + "/table"
    place_table.create(spark, table, places)
    landing = tempfile.mkdtemp(prefix="meridian-landing-")
    cp = tempfile.mkdtemp(prefix="meridian-cp-")
    write_pieces(updates, landing, PIECES, 0, 2)
    jobs.place_changes(spark, glob(landing), table, cp, files_per_batch=1)
    write_pieces(updates, landing, PIECES, 2, PIECES)
    jobs.place_changes(spark, glob(landing), table, cp, files_per_batch=1)
    batch = place_table.resolve(places, updates)
    _same(place_table.read(spark, table), batch)


def test_windowed_departures_equal_a_batch_count(spark):
    flights = load(spark, tables_dir("odd"), "flights")
    timed = flights.select("Origin", scheduled_departure(flight_date(), "CRSDepTime").alias("t")).filter("t IS NOT NULL")
    last = timed.agg(F.max("t") - F.expr("INTERVAL 1 DAY")).first()[0]
    batch = timed.groupBy("Origin", F.window("t", "1 hour").alias("w")).count()
    want = normalise(tuple(r) for r in batch.select("Origin", "w.start", "w.end", "count").filter(F.col("end") <= last).collect())
    latest_first = flights.orderBy(F.desc("Year"), F.desc("Month"), F.desc("DayofMonth")).coalesce(1).checkpoint()
    for rows in (flights, latest_first):
        out = _run_twice(spark, rows, jobs.windowed_departures)
        assert normalise(tuple(r) for r in jobs.read_windowed_departures(spark, out).collect()) == want
