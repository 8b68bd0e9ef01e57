"""Connections between flights that meet at an airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import flight_date
from .common import ratio

#: Minutes between a scheduled arrival and the next scheduled departure that make a connection.
SHORTEST, LONGEST = 30, 240
#: Minutes of one time bin.  An arrival is sent to the few bins that its connections can depart in.
BIN = 60


def clock_minutes(hhmm: str) -> Column:
    """Minutes after midnight of an ``hhmm`` clock time; 2400 ends the day, invalid times give NULL."""
    c = F.col(hhmm)
    return F.when(c.between(1, 2400) & (c % 100 <= 59), F.floor(c / 100) * 60 + c % 100).cast("bigint")


def missed_connections(flights: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Per airport: scheduled connections, and how many of them delays and cancellations break.

    A connection is an arrival and a departure, not back to where the first leg came from, that is
    scheduled ``shortest`` to ``longest`` minutes later.  It is broken when less than ``shortest``
    minutes were left, or when either flight has no delay reported, as when it didn't fly.
    Repeated records count once.

    The two sides meet by airport and time bin, so a busy airport's flights are compared hour by
    hour on many tasks.
    """
    day = F.unix_date(flight_date()).cast("bigint") * 1440
    out, back = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    legs = flights.distinct().select(
        "Origin", "Dest", "DepDelay", "ArrDelay", (day + out).alias("leaves"),
        # An arrival well before its departure's clock time is on the next day.
        (day + back + F.when(back < out - 60, 1440).when(out.isNotNull(), 0)).alias("lands"),
    )
    bins = F.sequence(F.floor((F.col("lands") + shortest) / BIN), F.floor((F.col("lands") + longest) / BIN))
    arrivals = legs.filter("lands IS NOT NULL").select(
        F.col("Dest").alias("airport"), F.col("Origin").alias("from"), "lands", (F.col("lands") + F.col("ArrDelay")).alias("landed"),
        F.explode(bins).alias("bin"),
    )
    departures = legs.filter("leaves IS NOT NULL").select(
        F.col("Origin").alias("airport"), F.col("Dest").alias("to"), "leaves", (F.col("leaves") + F.col("DepDelay")).alias("left"),
        F.floor(F.col("leaves") / BIN).alias("bin"),
    )
    met = arrivals.join(departures, ["airport", "bin"]).filter(
        (F.col("leaves") - F.col("lands")).between(shortest, longest) & (F.col("to") != F.col("from"))
    )
    held = F.coalesce(F.col("left") - F.col("landed") >= shortest, F.lit(False))
    counts = met.groupBy("airport").agg(F.count(F.lit(1)).alias("connections"), F.count_if(~held).alias("broken"))
    return counts.withColumn("broken_rate", ratio(F.col("broken"), F.col("connections")))
