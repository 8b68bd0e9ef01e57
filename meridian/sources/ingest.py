"""Ingest jobs: read raw inputs with declared schemas, quarantine bad rows, write tables.

Each job takes a source path and format, and output folders.  Outputs are new folders;
nothing existing is overwritten.  Every job returns the written table read back, so the
result is exactly what a later reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.dates import flight_date
from ..operators import flights as flight_ops
from ..operators import graph as graph_ops
from ..operators import players as player_ops
from ..session import path_exists
from . import schemas
from .readers import read_table

FLIGHTS_WITH_DATE = StructType(list(schemas.FLIGHTS.fields) + [StructField("flight_date", DateType(), True)])


def with_flight_date(flights: DataFrame) -> DataFrame:
    """The 29 columns unchanged plus ``flight_date`` (NULL when the date is invalid)."""
    return flights.select(*schemas.FLIGHT_COLUMNS, flight_date().alias("flight_date"))


def flight_table_path(out: str) -> str:
    """The flight table written by ``ingest_flights(..., out)``."""
    return f"{out}/_part=table"


def flight_quarantine_path(out: str) -> str:
    """The quarantined rows written by ``ingest_flights(..., out)``."""
    return f"{out}/_part=quarantine"


def ingest_flights(
    spark: SparkSession, source: str, out: str, fmt: str = "text", view: str = "airtraffic",
) -> DataFrame:
    """Load raw flights in one pass: valid rows to the table, invalid dates to quarantine.

    Text input is the header CSV layout with ``NA`` for NULL.  Each row is written once,
    partitioned by its outcome and then by Year and Month: the table is
    ``flight_table_path(out)`` (partitioned by Year and Month) and the quarantine, with all
    29 columns and a ``reason``, is ``flight_quarantine_path(out)``.  The table is
    registered as SQL view ``view`` and returned.
    """
    rows = with_flight_date(read_table(spark, source, "flights", fmt))
    bad = F.col("flight_date").isNull()
    staged = rows.withColumn("reason", F.when(bad, F.lit("invalid_date"))).withColumn(
        "_part", F.when(bad, F.lit("quarantine")).otherwise(F.lit("table"))
    )
    # One task writes a month unless it is large, so files don't multiply with input tasks.
    staged.hint("rebalance", "_part", "Year", "Month").write.partitionBy("_part", "Year", "Month").parquet(out)
    table = read_flight_table(spark, flight_table_path(out))
    table.createOrReplaceTempView(view)
    return table


def register_flights(spark: SparkSession, source: str, fmt: str = "text", view: str = "airtraffic") -> DataFrame:
    """Flights read in place, without a copy, and registered as SQL view ``view``."""
    flights = read_table(spark, source, "flights", fmt)
    flights.createOrReplaceTempView(view)
    return flights


def read_flight_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined rows of ``ingest_flights(..., out)``: the 29 columns and ``reason``."""
    schema = StructType(list(schemas.FLIGHTS.fields) + [StructField("reason", StringType(), True)])
    if not path_exists(spark, flight_quarantine_path(out)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(flight_quarantine_path(out)).select(
        *schemas.FLIGHT_COLUMNS, "reason"
    )


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a flight table written by the ingest or incremental-load jobs, columns in order.

    Empty when no row was valid.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], FLIGHTS_WITH_DATE)
    return spark.read.schema(FLIGHTS_WITH_DATE).parquet(path).select(
        *[f.name for f in FLIGHTS_WITH_DATE.fields]
    )


def ingest_dimensions(
    spark: SparkSession, carriers_path: str, airports_path: str, fmt: str = "text"
) -> DataFrame:
    """Load the carrier and airport lists, register views ``carriers`` and ``airports``.

    Returns both lists as one (source, code, name) table for checking.
    """
    carriers = read_table(spark, carriers_path, "carriers", fmt)
    airports = read_table(spark, airports_path, "airports", fmt)
    carriers.createOrReplaceTempView("carriers")
    airports.createOrReplaceTempView("airports")
    return carriers.select(
        F.lit("carriers").alias("source"), F.col("Code").alias("code"),
        F.col("Description").alias("name"),
    ).unionByName(
        airports.select(
            F.lit("airports").alias("source"), F.col("iata").alias("code"),
            F.col("airport").alias("name"),
        )
    )


def ingest_places(spark: SparkSession, source: str, out: str, fmt: str = "text") -> DataFrame:
    """Load the gazetteer; quarantine rows with a NULL id or an id seen earlier.

    "Earlier" is the input order: the scan numbers rows in file order, and for each id
    the first row is kept.  Only ids that occur again are joined back, and a NULL id is
    joined on its row number, so neither meets in one task.  Each row is written once, to
    ``place_table_path(out)`` or with a ``reason`` to ``place_quarantine_path(out)``.  Codes
    stay strings with their leading zeros.
    """
    rows = read_table(spark, source, "places", fmt).withColumn("_seq", F.monotonically_increasing_id())
    seen = rows.filter(F.col("id").isNotNull()).groupBy(F.col("id").cast("bigint").alias("_id"))
    repeated = seen.agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    key = F.coalesce(F.col("id").cast("bigint"), F.xxhash64("_seq"))
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(F.col("_seq") != F.col("_first"), F.lit("repeated_id"))
    judged = rows.join(repeated, key == F.col("_id"), "left").withColumn("reason", reason)
    part = F.when(F.col("reason").isNull(), F.lit("table")).otherwise(F.lit("quarantine"))
    judged.select(*schemas.PLACE_COLUMNS, "reason", part.alias("_part")).write.partitionBy("_part").parquet(out)
    if not path_exists(spark, place_table_path(out)):
        return spark.createDataFrame([], schemas.PLACES)
    return spark.read.schema(schemas.PLACES).parquet(place_table_path(out))


def place_table_path(out: str) -> str:
    """The places written by ``ingest_places(..., out)``."""
    return f"{out}/_part=table"


def place_quarantine_path(out: str) -> str:
    """The rows that ``ingest_places(..., out)`` kept out, if there were any."""
    return f"{out}/_part=quarantine"


def ingest_players(spark: SparkSession, source: str, target: str, fmt: str = "text") -> DataFrame:
    """Raw player export to the ten-field numeric player table (with id), written out."""
    player_ops.model_rows(read_table(spark, source, "players", fmt)).write.parquet(target)
    return spark.read.parquet(target)


def build_social_graph(spark: SparkSession, source: str, target: str, fmt: str = "text") -> DataFrame:
    """Parse the follow dump; write ``<target>/edges`` and ``<target>/vertices``."""
    edges = graph_ops.build_edges(read_table(spark, source, "social_dump", fmt))
    edges.write.parquet(f"{target}/edges")
    written = spark.read.parquet(f"{target}/edges")
    graph_ops.vertices(written).write.parquet(f"{target}/vertices")
    return written


def validate_flights(
    spark: SparkSession, flights: DataFrame, airports: DataFrame, carriers: DataFrame,
    quarantine: str,
) -> DataFrame:
    """Write rows breaking any rule, with their rule names, and count rows per rule.

    The counts are taken from the written quarantine, so the flight table is scanned once.
    """
    flight_ops.flag_flight_rules(flights, airports, carriers).write.parquet(quarantine)
    return flight_ops.rule_counts(spark.read.parquet(quarantine))
