"""How early every airport can be reached from every other within a day's timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

#: Minutes between landing and the next departure.
CHANGE = 30


def useful_hops(legs: DataFrame) -> DataFrame:
    """Of each day's legs between two airports, those that no other leg makes pointless.

    A leg is pointless when one that leaves no earlier lands no later.  Whoever is ready after
    ``after_ms`` (NULL: at any time) and by ``dep_ms`` lands first with that row's leg, so a
    traveller matches one row per destination.
    """
    route = ["flight_date", "origin", "dest"]
    flown = legs.filter("sched_arr_ms > sched_dep_ms AND origin != dest")
    times = flown.groupBy(*route, F.col("sched_dep_ms").alias("dep_ms")).agg(F.min("sched_arr_ms").alias("arr_ms"))
    later = Window.partitionBy(*route).orderBy(F.desc("dep_ms")).rowsBetween(Window.unboundedPreceding, -1)
    best = times.withColumn("_later", F.min("arr_ms").over(later)).filter("_later IS NULL OR arr_ms < _later").drop("_later")
    return best.withColumn("after_ms", F.lag("dep_ms").over(Window.partitionBy(*route).orderBy("dep_ms")))


def earliest_arrivals(legs: DataFrame, change: int = CHANGE) -> DataFrame:
    """Per day, origin and other airport: the earliest arrival, and the fewest legs that reach it.

    Itineraries are made of legs of one ``flight_date``; each leaves ``change`` minutes or more
    after the one before it landed.  Cancelled legs count as scheduled; those that don't land
    after they depart are left out.

    Round n extends the itineraries of n legs that reached an airport earlier than any with fewer
    legs.  It ends when no arrival improves, after as many rounds as the longest itinerary has legs.
    """
    hops = written(useful_hops(legs), "hops")
    route = ["flight_date", "origin", "dest"]
    first = hops.groupBy(*route).agg(F.min("arr_ms").alias("arrival_ms"))
    best, n = written(first.withColumn("legs", F.lit(1)), "arrivals"), 1
    onward = hops.withColumnsRenamed({"origin": "via", "dest": "to"})
    while not best.filter(F.col("legs") == n).isEmpty():
        ready = best.filter(F.col("legs") == n).select(
            "flight_date", "origin", F.col("dest").alias("via"), (F.col("arrival_ms") + change * 60_000).alias("ready_ms")
        )
        caught = F.expr("ready_ms <= dep_ms AND (after_ms IS NULL OR ready_ms > after_ms) AND to != origin")
        n += 1
        further = ready.join(onward, ["flight_date", "via"]).filter(caught).select(
            "flight_date", "origin", F.col("to").alias("dest"), F.col("arr_ms").alias("arrival_ms"), F.lit(n).alias("legs")
        )
        earliest = F.min(F.struct("arrival_ms", "legs")).alias("_best")
        best = written(best.unionByName(further).groupBy(*route).agg(earliest).select(*route, "_best.*"), "arrivals")
    return best
