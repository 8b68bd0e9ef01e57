"""The nearest of many sites for every point on Earth, at any distance.

Points and sites lie on the unit sphere in cubic cells, which have no seam at the date line and no
narrow cells at the poles.  Starting from one cell that holds everything, cells are halved level by
level; for each cell of points only those cells of sites stay that can hold a nearest one.  So a
point is compared with a few sites around it, not with all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine
from ..session import written

#: Halvings of the outermost cell at most: cells of about 6 km.
FINEST = 11


def _cells(rows: DataFrame, lat: str, lon: str, levels: int, name: str) -> DataFrame:
    """``rows`` with the numbers x, y and z of their cell after ``levels`` halvings, prefixed ``name``."""
    phi, theta = F.radians(lat), F.radians(lon)
    places = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    last = 2**levels - 1
    return rows.withColumns({
        f"{name}{axis}": F.greatest(F.lit(0), F.least(F.lit(last), F.floor((p + 1) * (last + 1) / 2))).cast("int")
        for axis, p in places.items()
    })


def _possible_cells(points: DataFrame, sites: DataFrame, levels: int) -> DataFrame:
    """Pairs of a cell of points (px, py, pz) and one of sites that may hold the nearest of some point."""
    def at(rows: DataFrame, name: str, level: int) -> DataFrame:
        """Cells of a level, each with the numbers of the cell around it (ending in _up)."""
        own = {f"{name}{a}": F.shiftright(f"{name}{a}", levels - level) for a in "xyz"}
        up = {f"{name}{a}_up": F.shiftright(f"{name}{a}", levels - level + 1) for a in "xyz"}
        return rows.select(*(c.alias(n) for n, c in (own | up).items())).distinct()

    p, s = ([f"{name}{a}" for a in "xyz"] for name in "ps")
    points, sites = written(points.select(*p).distinct(), "point-cells"), written(sites.select(*s).distinct(), "site-cells")
    pairs = None
    for level in range(1, levels + 1):
        near, far = at(points, "p", level), at(sites, "s", level)
        if pairs is None:
            pairs = near.join(far, F.col("px_up") == F.col("sx_up"))  # both 0: at most eight cells each
        else:
            parents = pairs.select(*(F.col(c).alias(f"{c}_up") for c in [*p, *s]))
            pairs = parents.join(near, [f"{c}_up" for c in p]).join(far, [f"{c}_up" for c in s])
        # Squared distances between any two places of the cells lie between these, in cell widths.
        gaps = [F.abs(F.col(f"p{a}") - F.col(f"s{a}")).cast("bigint") for a in "xyz"]
        least = sum((F.greatest(g - 1, F.lit(0)) * F.greatest(g - 1, F.lit(0)) for g in gaps), F.lit(0))
        most = sum(((g + 1) * (g + 1) for g in gaps), F.lit(0))
        reach = F.min(most).over(Window.partitionBy(*p))
        pairs = pairs.select(*p, *s, least.alias("_least"), reach.alias("_reach")).filter("_least <= _reach")
        pairs = written(pairs.select(*p, *s), "cell-pairs")
    return pairs


def nearest_sites(points: DataFrame, sites: DataFrame, site_id: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The distinct places of ``points`` with the nearest row of ``sites``: lat, lon, ``site_id``, ``km``.

    Both need columns ``lat`` and ``lon`` in degrees; rows without them are left out.  Equally near
    sites give the one with the smallest ``site_id``.  The number of halvings follows that of the
    sites, so that a cell holds about one.  Without sites the result is empty.
    """
    where = points.select(lat, lon).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    known = sites.select(F.col(site_id), F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).filter("_lat IS NOT NULL AND _lon IS NOT NULL")
    levels = min(FINEST, max(1, math.ceil(math.log2(known.count() + 1) / 2) + 1))
    where, known = _cells(where, lat, lon, levels, "p"), _cells(known, "_lat", "_lon", levels, "s")
    pairs = _possible_cells(where, known, levels)
    met = where.join(pairs, ["px", "py", "pz"]).join(known, ["sx", "sy", "sz"])
    nearest = F.min(F.struct(haversine(lat, lon, "_lat", "_lon").alias("km"), F.col(site_id)))
    return met.groupBy(lat, lon).agg(nearest.alias("_n")).select(lat, lon, f"_n.{site_id}", "_n.km")


def airport_catchments(airports: DataFrame, places: DataFrame) -> DataFrame:
    """Per airport: the populated places nearest to it, their people, and how far the farthest is.

    Every place with feature class ``P`` belongs to its nearest airport, at any distance.
    """
    towns = places.filter("feature_class = 'P'").groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("places"), F.sum("population").alias("population")
    )
    served = nearest_sites(towns, airports.withColumnRenamed("long", "lon"), "iata")
    totals = towns.join(served, ["lat", "lon"]).groupBy("iata").agg(
        F.sum("places").alias("places"), F.sum("population").alias("population"), F.max("km").alias("farthest_km")
    )
    count = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("places", "population")]
    return airports.select("iata").join(totals, "iata", "left").select("iata", *count, "farthest_km")
