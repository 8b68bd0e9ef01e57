"""Exactly-once result tables for streaming aggregates written with ``foreachBatch``.

A micro-batch in update mode emits the new values of the keys it touched.  Each batch is
appended to ``<table>/epoch=<batch id>/attempt=<unique>``; nothing is overwritten.  A batch
replayed after a restart carries the same batch id and the same values, so readers take,
per key, the row of the highest epoch, and identical replays collapse.  Spark's file
commit protocol publishes a folder only when its write job succeeds, so an interrupted
attempt leaves nothing visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import path_exists


def write_epoch(batch: DataFrame, table: str, epoch_id: int) -> None:
    batch.write.parquet(f"{table}/epoch={int(epoch_id)}/attempt={uuid.uuid4().hex}")


def read_epoch(spark: SparkSession, table: str, schema: StructType, epoch_id: int) -> DataFrame:
    """The rows that one batch wrote; none if there was no such batch."""
    path = f"{table}/epoch={int(epoch_id)}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).distinct()  # attempts wrote the same rows


def latest_per_key(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current value of every key: its row from the highest epoch that emitted it."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    full = StructType(
        list(schema.fields)
        + [StructField("epoch", LongType(), True), StructField("attempt", StringType(), True)]
    )
    rows = spark.read.schema(full).parquet(table)
    values = [c for c in schema.fieldNames() if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_v")
    )
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
