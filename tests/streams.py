"""Helpers that replay a table as files arriving in a landing folder, in table order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_pieces(df: DataFrame, folder: str, pieces: int, first: int, last: int) -> None:
    """Write pieces ``first..last-1`` of ``df`` (split in table order) as separate folders."""
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    top = seq.agg(F.max("_seq")).first()[0] or 0
    piece = F.floor(F.col("_seq") * F.lit(pieces) / F.lit(top + 1))
    staged = seq.withColumn("_piece", piece)
    for k in range(first, last):
        staged.filter(F.col("_piece") == k).drop("_seq", "_piece").write.parquet(f"{folder}/p{k:03d}")


def glob(folder: str) -> str:
    return f"{folder}/*/*.parquet"
