"""The place table as a base snapshot plus an append-only log of change batches.

Merging a change feed appends one batch folder; nothing already written is rewritten or
deleted, so a merge costs in proportion to the changes, a failed merge leaves the table
as it was, and the same batch applied twice changes nothing.  Reading the table resolves
each id's winning change over all batches:

* the latest ``modified`` wins; on a tie a delete (``D``) wins, then the greatest name,
  lat and lon;
* ids without changes keep their base values; a winning ``M`` or ``I`` takes the change's
  name, lat, lon, feature_class, feature_code, country_code, population, dem, modified
  and keeps the base timezone (NULL for new ids); a winning ``D`` removes the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGED = ["name", "lat", "lon", "feature_class", "feature_code", "country_code",
           "population", "dem", "modified"]
TABLE_COLUMNS = ["id", "name", "lat", "lon", "feature_class", "feature_code", "country_code",
                 "population", "dem", "timezone", "modified"]


def _order_key() -> F.Column:
    """Struct whose maximum is the winning change of an id."""
    return F.struct(
        F.col("modified"),
        (F.col("change") == F.lit("D")).cast("int").alias("is_delete"),
        F.col("name"), F.col("lat"), F.col("lon"),
        F.col("change"), F.col("feature_class"), F.col("feature_code"),
        F.col("country_code"), F.col("population"), F.col("dem"),
    )


def winning_changes(updates: DataFrame) -> DataFrame:
    """One row per id: its winning change (aggregated map-side, then per id)."""
    best = updates.groupBy("id").agg(F.max(_order_key()).alias("w"))
    return best.select(
        "id", F.col("w.change").alias("change"),
        *[F.col(f"w.{c}").alias(c) for c in CHANGED],
    )


def resolve(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The merged table: base rows overridden by winning changes, deletes removed."""
    win = winning_changes(updates)
    kept = base.select(*TABLE_COLUMNS).join(win.select("id"), "id", "left_anti")
    tz = base.select("id", "timezone")
    changed = win.filter(F.col("change") != F.lit("D")).join(tz, "id", "left")
    return kept.unionByName(changed.select(*TABLE_COLUMNS))


def history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every place with the dates it holds: id, valid_from, valid_to, values.

    A version holds from ``valid_from`` (NULL: since before all changes) until ``valid_to``, the
    day from which it no longer does (NULL: it still holds).  Of several changes of an id on one
    day, one wins as in the merged table.  A delete ends a version and starts none.

    Only the changes are sorted by id; the base needs no more than each id's first change.
    """
    values = [c for c in CHANGED if c != "modified"]
    daily = updates.groupBy("id", "modified").agg(F.max(_order_key()).alias("w"))
    following = F.lead("modified").over(Window.partitionBy("id").orderBy("modified"))
    changed = daily.withColumn("valid_to", following).filter(F.col("w.change") != F.lit("D"))
    later = changed.select("id", F.col("modified").alias("valid_from"), "valid_to", *[f"w.{c}" for c in values])
    first = updates.groupBy("id").agg(F.min("modified").alias("valid_to"))
    original = base.select("id", F.lit(None).cast("date").alias("valid_from"), *values).join(first, "id", "left")
    return original.select(*later.columns).union(later)


def create(spark: SparkSession, path: str, places: DataFrame) -> None:
    """Write the base snapshot of a new place table at ``path``."""
    places.select(*TABLE_COLUMNS).write.parquet(f"{path}/base")


def merge(spark: SparkSession, path: str, updates: DataFrame, batch: str) -> None:
    """Append change batch ``batch`` and the ids it deletes (as of this batch).

    The batch keeps only each id's winning change within it; winners across batches are
    resolved on read, so batches may arrive in any order.
    """
    win = winning_changes(updates).persist()
    try:
        win.write.parquet(f"{path}/changes/batch={batch}")
        win.filter(F.col("change") == F.lit("D")).select("id").write.parquet(
            f"{path}/deleted/batch={batch}"
        )
    finally:
        win.unpersist()


def read(spark: SparkSession, path: str) -> DataFrame:
    """The current table: base resolved against every change batch written so far."""
    from .schemas import struct

    base = spark.read.parquet(f"{path}/base")
    change_schema = struct(
        "id bigint, change string, name string, lat double, lon double, "
        "feature_class string, feature_code string, country_code string, "
        "population bigint, dem int, modified date, batch string"
    )
    changes = spark.read.schema(change_schema).parquet(f"{path}/changes")
    return resolve(base, changes.drop("batch"))


def deleted_ids(spark: SparkSession, path: str) -> DataFrame:
    """Ids whose winning change is a delete, over all batches."""
    current = read(spark, path).select("id")
    removed = spark.read.parquet(f"{path}/deleted").select("id").distinct()
    return removed.join(current, "id", "left_anti")
