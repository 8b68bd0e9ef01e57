"""Builders for small made-up input rows in the declared schemas."""

from __future__ import annotations

from meridian.sources import schemas


def flights(spark, rows: list[dict]):
    """Flight rows; unspecified columns are NULL except the never-NULL ones."""
    base = {"Year": 2008, "Month": 1, "DayofMonth": 1, "DayOfWeek": 2, "CRSDepTime": 900,
            "UniqueCarrier": "AA", "FlightNum": 1, "Origin": "AAA", "Dest": "BBB",
            "Cancelled": 0, "Diverted": 0}
    full = [tuple({**base, **r}.get(c) for c in schemas.FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.FLIGHTS)


def places(spark, rows: list[dict]):
    base = {"ascii_name": "", "feature_class": "S", "feature_code": "HTL", "population": 0,
            "dem": 0, "timezone": "UTC"}
    cols = schemas.PLACE_COLUMNS
    full = [tuple({**base, **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.PLACES)
