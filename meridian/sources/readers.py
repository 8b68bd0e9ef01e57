"""Readers for the raw inputs, in Parquet or in their original text layouts.

All readers take a path and a declared schema; none infers types.  Text layouts:

* flights: comma-separated with a header, no quoting, ``NA`` for NULL.
* carriers, airports, country codes, legs, leg messages: CSV with a header; values may be quoted and hold
  commas, quotes and surrounding blanks.
* places: tab-separated gazetteer without header; quotes have no meaning.
* place updates: tab-separated with a header; quotes have no meaning.
* players: comma-separated without header; quotes have no meaning.
* social dump: plain text, one line per row.

Unquoted layouts are read as lines and split with Spark's built-in ``split``, so an empty
field stays the empty string (Spark's CSV reader would turn it into NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import schemas

# Quoted text layouts, read with Spark's CSV reader.  Surrounding blanks are data.
_QUOTED = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TEXT_LAYOUTS: dict[str, dict[str, str]] = {
    "carriers": dict(_QUOTED),
    "airports": dict(_QUOTED),
    "country_codes": dict(_QUOTED),
    "legs": dict(_QUOTED),
    "leg_messages": dict(_QUOTED),
}

# Unquoted text layouts: (separator, has header line, null token or None).  An empty field
# is the empty string; only the null token means NULL.
SPLIT_LAYOUTS: dict[str, tuple[str, bool, str | None]] = {
    "flights": (",", True, "NA"),
    "places": ("\t", False, None),
    "place_updates": ("\t", True, None),
    "players": (",", False, None),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-file-per-table inputs."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(schema).parquet(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read quoted delimited text (CSV with a declared schema).

    A quoted empty field is ``''``; an unquoted empty field is NULL, as Spark's CSV reader
    has it.
    """
    opts = {"mode": "PERMISSIVE", "emptyValue": "", "encoding": "UTF-8"}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


def read_split(
    spark: SparkSession, path: str, schema: StructType, sep: str, header: bool,
    null_token: str | None,
) -> DataFrame:
    """Read unquoted delimited text: each line split at ``sep``, fields cast by ``schema``.

    Quotes are ordinary characters; an empty field stays ``''`` in text columns; the
    ``null_token`` (if any) is NULL; a field that does not parse as its column's type, or
    is missing from a short line, is NULL.  Header lines (first field equal to the first
    column name) are dropped, so several files with headers can be read together.
    """
    return split_fields(spark.read.text(path), schema, sep, header, null_token)


def split_fields(
    text: DataFrame, schema: StructType, sep: str, header: bool, null_token: str | None
) -> DataFrame:
    """Fields of the ``value`` lines of ``text`` (batch or stream), as in ``read_split``."""
    line = F.regexp_replace(F.col("value"), "\r$", "")
    parts = F.split(line, sep, -1)
    lines = text.select(parts.alias("_f"))
    if header:
        lines = lines.filter(F.get(F.col("_f"), 0) != F.lit(schema.fields[0].name))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        if null_token is not None:
            raw = F.when(raw == F.lit(null_token), F.lit(None)).otherwise(raw)
        if field.dataType.typeName() == "string":
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def write_split(df: DataFrame, path: str, sep: str, null_token: str | None) -> None:
    """Write ``df`` as unquoted delimited text without header lines (``read_split`` reads it).

    NULL becomes the null token, or the empty string when the layout has none.
    """
    token = F.lit(null_token if null_token is not None else "")
    fields = [F.coalesce(F.col(c).cast("string"), token) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read raw table ``name`` (a key of ``schemas.TABLES``) from ``path``.

    ``fmt`` is ``"parquet"`` or ``"text"`` (the table's original text layout).
    """
    schema = schemas.TABLES[name]
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt != "text":
        raise ValueError(f"unknown format {fmt!r}")
    if name == "social_dump":
        return read_lines(spark, path)
    if name in SPLIT_LAYOUTS:
        sep, header, token = SPLIT_LAYOUTS[name]
        return read_split(spark, path, schema, sep, header, token)
    return read_delimited(spark, path, schema, **TEXT_LAYOUTS[name])


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` per table."""
    return read_table(spark, table_path(folder, name), name)


def write_text(df: DataFrame, path: str, name: str) -> None:
    """Write ``df`` in table ``name``'s text layout (the inverse of ``read_table``)."""
    if name == "social_dump":
        df.select(F.col("line").alias("value")).write.text(path)
        return
    if name in SPLIT_LAYOUTS:
        sep, _, token = SPLIT_LAYOUTS[name]
        write_split(df, path, sep, token)
        return
    df.write.options(**TEXT_LAYOUTS[name]).csv(path)
