"""Cleaning of coded values, and flight loads with nothing to keep or nothing to reject."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.functions import text
from meridian.sources import ingest

from .rows import flights


def test_any_surrounding_white_space_is_removed(spark):
    row = spark.range(1).select(
        text.trimmed_equals(F.lit("male\t"), "male").alias("male"), text.is_yes(F.lit("\nYes ")).alias("yes"),
        text.country_key(F.lit("\tUSA\r\n")).alias("country"),
    ).first()
    assert tuple(row) == (1.0, True, "USA")


def test_flight_loads_with_one_side_empty(spark, tmp_path):
    for name, day, valid in (("clean", 3, 1), ("broken", 31, 0)):
        source, out = str(tmp_path / f"{name}-in"), str(tmp_path / name)
        flights(spark, [{"Month": 2, "DayofMonth": day}]).write.parquet(source)
        assert ingest.ingest_flights(spark, source, out, fmt="parquet").count() == valid
        assert ingest.read_flight_quarantine(spark, out).count() == 1 - valid
        assert ingest.register_flights(spark, source, fmt="parquet").count() == 1
        assert spark.table("airtraffic").count() == 1
