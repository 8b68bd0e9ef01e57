"""Great-circle distance and the bounding boxes used to prune before computing it."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees.

    ``2R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))``, with the asin
    argument capped at 1 so rounding can never push it out of the function's domain.
    Arguments are column names, Columns or numbers; numbers fold to constants.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def latitude_margin_deg(radius: float, earth_radius: float = EARTH_RADIUS_KM) -> float:
    """Degrees of latitude that contain every point within ``radius`` (plus slack)."""
    return math.degrees(radius / earth_radius) * 1.001 + 1e-9


def within_latitude_band(lat_col, center_lat: float, radius: float,
                         earth_radius: float = EARTH_RADIUS_KM) -> Column:
    """Cheap necessary condition for being within ``radius`` of a point.

    A plain range predicate on latitude, so Parquet row groups outside the band are
    skipped before any trigonometry runs.
    """
    m = latitude_margin_deg(radius, earth_radius)
    return _col(lat_col).between(center_lat - m, center_lat + m)


# Grid used for joining points to nearby points: cells of CELL_DEG by CELL_DEG degrees.
CELL_DEG = 0.1
LON_CELLS = int(round(360 / CELL_DEG))


def lat_cell(lat) -> Column:
    return F.floor(_col(lat) / F.lit(CELL_DEG)).cast("int")


def lon_cell(lon) -> Column:
    """Longitude cell in 0..LON_CELLS-1, wrapping across the date line."""
    return F.pmod(F.floor((_col(lon) + F.lit(180.0)) / F.lit(CELL_DEG)), F.lit(LON_CELLS)).cast("int")
