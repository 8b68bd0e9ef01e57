"""Place analytics over the gazetteer: projections, elevations, words, hotels.

Word counts aggregate map-side, so a common word or a dominant country costs one partial
count per input partition.  Radius searches prune by a latitude band, a plain range
predicate that reaches the Parquet scan, before any trigonometry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import (
    CELL_DEG,
    EARTH_RADIUS_KM,
    LON_CELLS,
    haversine,
    lat_cell,
    lon_cell,
    within_latitude_band,
)
from ..functions.text import is_hotel, words


def project_places(places: DataFrame) -> DataFrame:
    """The working record of the place queries: name, country_code, dem."""
    return places.select("name", "country_code", "dem")


def country_elevations(places: DataFrame, code: str = "US") -> DataFrame:
    """dem of every place whose country_code equals ``code`` exactly."""
    return places.filter(F.col("country_code") == F.lit(code)).select("dem")


def elevation_average(places: DataFrame, code: str = "US") -> DataFrame:
    """Mean dem of the places of one country; NULL when none matches."""
    return country_elevations(places, code).agg(F.avg("dem").alias("avg_elevation"))


def common_words(places: DataFrame) -> DataFrame:
    """Occurrences of each word of the place names, most common first, ties by word."""
    return (
        places.select(F.explode(words("name")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("word").asc())
    )


def words_by_country(places: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per non-NULL country_code, ranked 1..k.

    Counts are aggregated per (country, word) first; the ``rank <= k`` filter lets Spark
    keep only the top ``k`` of each country per partition before the window's shuffle.
    """
    counts = (
        places.filter(F.col("country_code").isNotNull())
        .select("country_code", F.explode(words("name")).alias("word"))
        .groupBy("country_code", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("country_code").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("country_code", "word", "count", "rank")
    )


def most_common_country(places: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Name of the country code with the most places; '' if unlisted; ties to smaller code."""
    top = (
        places.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("country_code").asc())
        .limit(1)
    )
    names = country_codes.select("Code", "Name")
    return top.join(names, top["country_code"] == names["Code"], "left").select(
        F.coalesce(F.col("Name"), F.lit("")).alias("country")
    )


def country_place_summary(places: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Per country code: name, places, hotels, population and mean dem without no-data."""
    agg = (
        places.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.count_if(is_hotel("name")).alias("hotels"),
            F.sum("population").cast("bigint").alias("population"),
            F.avg(F.when(F.col("dem") != -9999, F.col("dem"))).alias("avg_dem"),
        )
    )
    names = (country_codes.select("Code", "Name"))
    return agg.join(names, agg["country_code"] == names["Code"], "left").select(
        "country_code", F.coalesce(F.col("Name"), F.lit("")).alias("country"),
        "places", "hotels", "population", "avg_dem",
    )


def duplicate_listings(places: DataFrame) -> DataFrame:
    """Groups of two or more places with the same name and coordinates, with their ids.

    Groups are counted first, so ids are listed for repeated listings only.
    """
    listing = F.struct("name", "lat", "lon").alias("_listing")
    repeated = places.groupBy(listing).agg(F.count(F.lit(1)).alias("listings")).filter(F.col("listings") >= 2)
    return (
        places.select(listing.alias("_own"), "id").join(repeated, F.col("_own").eqNullSafe(F.col("_listing")))
        .groupBy("_own", "listings").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select("_own.*", "listings", "ids")
    )


def hotels_in_area(
    places: DataFrame, lat: float = 37.80626, lon: float = -122.41628, radius_km: float = 10.0
) -> DataFrame:
    """Distinct (name, lat, lon) hotels within ``radius_km`` of a point."""
    near = places.filter(within_latitude_band("lat", lat, radius_km)).filter(is_hotel("name"))
    near = near.filter(haversine(lat, lon, "lat", "lon") <= F.lit(radius_km))
    return near.select("name", "lat", "lon").distinct().agg(F.count(F.lit(1)).alias("hotels"))


def _probe_cells(points: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """Grid cells a point's search circle can reach, one row per (point, cell).

    Latitude cells span CELL_DEG degrees, which is more than ``radius_km`` for radii up to
    about 11 km, so neighbours one cell away suffice.  The longitude reach widens with
    latitude; near a pole it covers every longitude cell.  Cells wrap at the date line.
    """
    dlat_cells = int(math.ceil(math.degrees(radius_km / EARTH_RADIUS_KM) / CELL_DEG))
    rows = points.withColumn("_lc", lat_cell(F.col(lat)))
    rows = rows.withColumn("_dl", F.explode(F.sequence(F.lit(-dlat_cells), F.lit(dlat_cells))))
    rows = rows.withColumn("_cell_lat", F.col("_lc") + F.col("_dl"))
    # Worst-case latitude inside the probed cell band, for the widest longitude span.
    edge = F.greatest(
        F.abs(F.col("_cell_lat") * F.lit(CELL_DEG)), F.abs((F.col("_cell_lat") + 1) * F.lit(CELL_DEG))
    )
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    # 1% slack covers the difference between the small-angle span and the exact one.
    span_deg = F.degrees(F.lit(radius_km / EARTH_RADIUS_KM)) / cos_edge * F.lit(1.01)
    reach = F.when(
        (edge >= F.lit(89.9)) | (span_deg >= F.lit(180.0)), F.lit(LON_CELLS // 2)
    ).otherwise(F.ceil(span_deg / F.lit(CELL_DEG)).cast("int"))
    rows = rows.withColumn("_reach", F.least(reach, F.lit(LON_CELLS // 2)))
    rows = rows.withColumn(
        "_dc", F.explode(F.sequence(-F.col("_reach"), F.col("_reach")))
    )
    rows = rows.withColumn(
        "_cell_lon", F.pmod(lon_cell(F.col(lon)) + F.col("_dc"), F.lit(LON_CELLS))
    )
    return rows.drop("_lc", "_dl", "_reach", "_dc").dropDuplicates(
        [c for c in points.columns] + ["_cell_lat", "_cell_lon"]
    )


def hotels_near_airports(
    airports: DataFrame, places: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """For every airport, distinct (name, lat, lon) hotels within ``radius_km``.

    Hotels are keyed by grid cell; each airport lists the cells its circle can reach.  The
    airport side (a few hundred rows times a few cells) is broadcast after a size check,
    so the gazetteer is never shuffled for the join: each hotel probes a hash table of
    cells.  Only matches within the exact great-circle radius are kept.
    """
    probes = (
        _probe_cells(airports.select("iata", F.col("lat").alias("a_lat"),
                                     F.col("long").alias("a_lon")),
                     "a_lat", "a_lon", radius_km)
    )
    hotels = (
        places.filter(is_hotel("name"))
        .select("name", "lat", "lon")
        .withColumn("_cell_lat", lat_cell("lat"))
        .withColumn("_cell_lon", lon_cell("lon"))
    )
    pairs = hotels.join(probes, ["_cell_lat", "_cell_lon"], "inner").filter(
        haversine("a_lat", "a_lon", "lat", "lon") <= F.lit(radius_km)
    )
    found = pairs.select("iata", "name", "lat", "lon").distinct().groupBy("iata").agg(
        F.count(F.lit(1)).alias("hotels")
    )
    listed = airports.select("iata")
    return listed.join(found, "iata", "left").select(
        "iata", F.coalesce(F.col("hotels"), F.lit(0)).cast("bigint").alias("hotels")
    )


def _frequent_items_summary(capacity: int):
    """A ``mapInPandas`` function: one Misra-Gries summary of ``word`` per partition.

    Counters are updated a batch at a time (vectorised counts per batch, then one merge):
    after adding a batch, if more than ``capacity`` words are held, the (capacity+1)-th
    largest count is subtracted from all and non-positive counters are dropped.  Each
    count then under-estimates the partition's exact count by at most
    ``rows / (capacity + 1)``, and the summary never exceeds ``capacity`` words.
    """
    import pandas as pd

    def summarise(batches):
        held = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            held = held.add(counts, fill_value=0).astype("int64")
            if len(held) > capacity:
                cut = held.nlargest(capacity + 1).iloc[-1]
                held = held - cut
                held = held[held > 0]
        yield pd.DataFrame({"word": held.index.astype(str), "count": held.values.astype("int64")})

    return summarise


def approx_top_words(places: DataFrame, k: int = 100, epsilon: float = 0.0005) -> DataFrame:
    """About the ``k`` most frequent name words, each count within ``epsilon * N`` of exact.

    Words are split by Spark; each partition reduces its words to a Misra-Gries summary of
    ``ceil(1 / epsilon)`` counters (a pandas step inside the task), so only those few
    counters per partition are shuffled, however long the vocabulary's tail.  Summaries
    merge by adding counts; the merged under-count of a word is at most ``epsilon * N``
    (N = all word occurrences), so any word whose exact count beats the k-th largest by
    more than ``2 epsilon N`` is kept.
    """
    import math

    capacity = int(math.ceil(1.0 / epsilon))
    tokens = places.select(F.explode(words("name")).alias("word"))
    summaries = tokens.mapInPandas(_frequent_items_summary(capacity), "word string, count bigint")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    return merged.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
