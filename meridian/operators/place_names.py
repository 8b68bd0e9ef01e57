"""Places matched by similar names: new entries that are listed already, and airports' cities.

Names are compared by their letter groups, the distinct runs of three characters.  Similarity is
the number of groups in both names by that in either.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine
from ..session import written

#: Least similarity of matching names, and kilometres between entries for the same place.
SIMILAR, NEAR_KM = 0.5, 2.0


def plain_name(name: str) -> Column:
    """Lower case, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def letter_groups(name: str) -> Column:
    """Distinct runs of three characters; a shorter name is one group."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(3))))


def similar_names(left: DataFrame, right: DataFrame, within: list[str], least: float = SIMILAR) -> DataFrame:
    """Pairs of names with a similarity of ``least`` or more: ``within``, left_name, right_name, similarity.

    Both tables hold ``name`` and the columns ``within``, which must be equal too; repeated rows
    count once.  Each name is looked up by its rarest groups only: two similar names share so many
    groups that one of them is among these.  So groups that very many names hold are seldom keys.
    """
    sides = [written(side.select(*within, "name").filter("name IS NOT NULL").distinct(), "names") for side in (left, right)]
    named = sides[0].select("name").union(sides[1].select("name")).distinct().withColumn("_all", letter_groups("name"))
    groups = named.select("name", F.explode("_all").alias("_group"))
    counts = groups.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    ranked = groups.join(counts, "_group").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("_n", "_group"))).alias("_g"))
    looked_up = F.size("_g") - F.ceil(F.size("_g") * least).cast("int") + 1
    ranked = written(ranked.select("name", F.col("_g._group").alias("groups"), F.slice("_g._group", 1, looked_up).alias("rare")), "name-groups")

    def keyed(side: DataFrame, prefix: str) -> DataFrame:
        own = side.join(ranked, "name").withColumn("_key", F.explode("rare"))
        return own.withColumnsRenamed({c: f"{prefix}_{c}" for c in ("name", "groups", "rare")})

    met = keyed(sides[0], "left").join(keyed(sides[1], "right"), [*within, "_key"])
    # Names that share several keys meet at each; the first shared one speaks for the pair.
    once = F.get(F.array_intersect("left_rare", "right_rare"), F.lit(0)) == F.col("_key")
    shared = F.size(F.array_intersect("left_groups", "right_groups"))
    similarity = shared / (F.size("left_groups") + F.size("right_groups") - shared)
    return met.filter(once).select(*within, "left_name", "right_name", similarity.alias("similarity")).filter(F.col("similarity") >= least)


def _cell(lat: str, lon: str, km: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """Number of the cube of ``km`` side, in a grid around the Earth, that holds a place.

    Cubes have no seam at the date line and don't narrow towards the poles.
    """
    phi, theta = F.radians(lat), F.radians(lon)
    axes = F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)
    x, y, z = (F.floor((a + 1) * EARTH_RADIUS_KM / km) + s + 1 for a, s in zip(axes, shift, strict=True))
    side = int(2 * EARTH_RADIUS_KM / km) + 4
    return ((x * side + y) * side + z).cast("bigint")


def insert_matches(places: DataFrame, updates: DataFrame, km: float = NEAR_KM, least: float = SIMILAR) -> DataFrame:
    """New places that are probably listed already: new_id, place_id, similarity, distance_km.

    A place inserted by ``updates`` matches those of another id that lie within ``km`` and have a
    similar name.  Of several inserts of an id the most similar counts, then the nearest.  Rows
    without a name or a position match nothing.
    """
    spot = ["id", plain_name("name").alias("name"), "lat", "lon"]
    whole = "name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
    around = F.array(*(_cell("lat", "lon", km, s) for s in product((-1, 0, 1), repeat=3)))
    new = updates.filter("change = 'I'").filter(whole).select(*spot).distinct().withColumn("cell", F.explode(around))
    listed = places.filter(whole).select(*spot).withColumn("cell", _cell("lat", "lon", km))
    # Most cubes around a new place are empty, and most listed places have no new one near them.
    new = written(new.join(listed.select("cell").distinct(), "cell", "left_semi"), "new-places")
    listed = written(listed.join(new.select("cell").distinct(), "cell", "left_semi"), "listed-places")
    names = similar_names(new, listed, ["cell"], least)
    new = new.withColumnsRenamed({"id": "new_id", "name": "left_name", "lat": "_lat", "lon": "_lon"})
    listed = listed.withColumnsRenamed({"id": "place_id", "name": "right_name"})
    pairs = names.join(new, ["cell", "left_name"]).join(listed, ["cell", "right_name"]).filter("new_id != place_id")
    near = pairs.withColumn("_km", haversine("_lat", "_lon", "lat", "lon")).filter(F.col("_km") <= km)
    best = near.groupBy("new_id", "place_id").agg(F.max(F.struct("similarity", (-F.col("_km")).alias("closeness"))).alias("_best"))
    return best.select("new_id", "place_id", "_best.similarity", (-F.col("_best.closeness")).alias("distance_km"))


def airport_cities(airports: DataFrame, places: DataFrame, least: float = SIMILAR) -> DataFrame:
    """The populated place that each airport's city names: iata, place_id, similarity, distance_km.

    It is the nearest of those with a similar name, at any distance; of equally near ones the most
    similar, then the smallest id.  Airports without a city or such a place have NULLs.
    """
    cities = airports.select("iata", F.col("lat").alias("_lat"), F.col("long").alias("_lon"), plain_name("city").alias("name")).filter("name != ''")
    towns = places.filter("feature_class = 'P'").select("id", plain_name("ascii_name").alias("name"), "lat", "lon")
    names = similar_names(cities, towns, [], least)
    pairs = names.join(cities.withColumnRenamed("name", "left_name"), "left_name").join(towns.withColumnRenamed("name", "right_name"), "right_name")
    placed = pairs.withColumn("km", haversine("_lat", "_lon", "lat", "lon")).filter("km IS NOT NULL")
    nearest = placed.groupBy("iata").agg(F.min(F.struct("km", (-F.col("similarity")).alias("unlike"), "id")).alias("_n"))
    found = nearest.select("iata", F.col("_n.id").alias("place_id"), (-F.col("_n.unlike")).alias("similarity"), F.col("_n.km").alias("distance_km"))
    return airports.select("iata").join(found, "iata", "left")
