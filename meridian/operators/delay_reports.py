"""Arrival delays and aircraft per carrier for any range of dates, from stored daily summaries.

A summary holds counts and two mergeable sketches, a few kilobytes at most per carrier and day.
Reports merge summaries and never read flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import flight_date
from ..functions.text import known_tail

#: Size of the delay sketches (rank error about 0.3 % of the rows) and, as a power of two, of the
#: aircraft sketches (standard error 1.6 %).
RANKS, REGISTERS = 1000, 12


def daily_summaries(flights: DataFrame) -> DataFrame:
    """One row per date and carrier: flights, delays (rows with one), delay_sketch, tail_sketch.

    Flights without a valid date are left out.  Repeated rows count each time.
    """
    tail = F.when(known_tail("TailNum"), F.col("TailNum"))
    dated = flights.select(flight_date().alias("date"), F.col("UniqueCarrier").alias("carrier"), "ArrDelay", tail.alias("tail"))
    return dated.filter("date IS NOT NULL").groupBy("date", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("ArrDelay").alias("delays"),
        F.kll_sketch_agg_bigint(F.col("ArrDelay").cast("bigint"), RANKS).alias("delay_sketch"),
        F.hll_sketch_agg("tail", REGISTERS).alias("tail_sketch"),
    )


def calendar_ranges(summaries: DataFrame) -> DataFrame:
    """The calendar months, quarters and years that hold a summary: first_date, last_date."""
    def period(unit: str, months: int):
        first = F.trunc("date", unit)
        return F.struct(first.alias("first_date"), F.date_sub(F.add_months(first, months), 1).alias("last_date"))

    periods = F.array(period("month", 1), period("quarter", 3), period("year", 12))
    return summaries.select("date").distinct().select(F.inline(periods)).distinct()


def period_reports(summaries: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Flights, median and 95th percentile of arrival delay, and aircraft per range and carrier.

    ``ranges`` holds first_date and last_date, both inclusive; they may overlap.  By default these
    are all calendar months, quarters and years.  Percentiles are delays whose rank is off by less
    than 1 % of the rows (NULL without delays); ``aircraft`` is an estimate within 10 %.
    """
    ranges = calendar_ranges(summaries) if ranges is None else ranges.select("first_date", "last_date").distinct()
    days = ranges.filter("first_date <= last_date").withColumn("date", F.explode(F.sequence("first_date", "last_date")))
    merged = summaries.join(days, "date").groupBy("first_date", "last_date", "carrier").agg(
        F.sum("flights").alias("flights"),
        F.sum("delays").alias("_delays"),
        F.kll_merge_agg_bigint("delay_sketch", RANKS).alias("_delay"),
        F.hll_union_agg("tail_sketch").alias("_tails"),
    )

    def delay_at(share: float):
        return F.when(F.col("_delays") > 0, F.kll_sketch_get_quantile_bigint("_delay", F.lit(share))).cast("int")

    return merged.select(
        "first_date", "last_date", "carrier", "flights", delay_at(0.5).alias("p50"), delay_at(0.95).alias("p95"),
        F.hll_sketch_estimate("_tails").alias("aircraft"),
    )
