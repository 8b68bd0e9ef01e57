"""Ingest and table-maintenance jobs over a folder of Parquet tables.

Each job writes into a fresh folder under the session's checkpoint root and returns what
it wrote, read back.  The ``*_SQL`` constants state the expected result in SQL (DuckDB
dialect, views named like the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources import ingest, place_table
from ..sources.readers import load, table_path
from .graph import EDGES_SQL
from .players import PLAYER_ROWS_SQL


def flights_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "flights_ingest")
    return ingest.ingest_flights(spark, table_path(tables, "flights"), out, "parquet")


FLIGHTS_INGEST_SQL = """
SELECT *, make_date(Year, Month, DayofMonth) AS flight_date FROM flights
"""


def flights_register(spark: SparkSession, tables: str) -> DataFrame:
    """All flights as SQL over the registered view sees them, without a written copy."""
    ingest.register_flights(spark, table_path(tables, "flights"), "parquet")
    return spark.sql("SELECT * FROM airtraffic")


REGISTERED_FLIGHTS_SQL = "SELECT * FROM flights"


def flight_dimensions_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.ingest_dimensions(
        spark, table_path(tables, "carriers"), table_path(tables, "airports"), "parquet"
    )


DIMENSIONS_SQL = """
SELECT 'carriers' AS source, Code AS code, Description AS name FROM carriers
UNION ALL
SELECT 'airports', iata, airport FROM airports
"""


def places_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.ingest_places(spark, table_path(tables, "places"), work_dir(spark, "places_ingest"), "parquet")


PLACES_INGEST_SQL = "SELECT * FROM places"


def players_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "players_ingest")
    return ingest.ingest_players(spark, table_path(tables, "players"), f"{out}/players", "parquet")


PLAYERS_INGEST_SQL = PLAYER_ROWS_SQL


def social_graph_build(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "social_graph")
    return ingest.build_social_graph(spark, table_path(tables, "social_dump"), out, "parquet")


SOCIAL_GRAPH_BUILD_SQL = EDGES_SQL


def flight_record_validation(spark: SparkSession, tables: str) -> DataFrame:
    out = work_dir(spark, "flight_validation")
    return ingest.validate_flights(
        spark, load(spark, tables, "flights"), load(spark, tables, "airports"),
        load(spark, tables, "carriers"), f"{out}/quarantine",
    )


def place_updates_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Create a place table from the gazetteer, merge the change feed, read it back."""
    path = work_dir(spark, "place_table")
    place_table.create(spark, path, load(spark, tables, "places"))
    place_table.merge(spark, path, load(spark, tables, "place_updates"), batch="feed")
    return place_table.read(spark, path)


PLACE_MERGE_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY modified DESC, (change = 'D') DESC, name DESC NULLS LAST,
               lat DESC NULLS LAST, lon DESC NULLS LAST) AS n
    FROM place_updates) WHERE n = 1)
SELECT id, name, lat, lon, feature_class, feature_code, country_code, population, dem,
       timezone, modified
FROM places WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT w.id, w.name, w.lat, w.lon, w.feature_class, w.feature_code, w.country_code,
       w.population, w.dem, p.timezone, w.modified
FROM w LEFT JOIN places p ON p.id = w.id
WHERE w.change <> 'D'
"""
