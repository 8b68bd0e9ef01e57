"""Turn raw documents into packed training sequences.

Toxic documents go, then near copies; credentials are blanked out; sources are mixed to their
target weights, which repeats or leaves out documents; and the result is packed.  Each stage's
result is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from meridian.llm.queries import tokenizer_path
from meridian.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the rejected toxicity grade, by a model fitted on the labels table."""
    grades = toxicity.label_grades(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = toxicity.grade_severity(docs, toxicity.fit_severity(docs, grades))
    return graded.filter(F.col("severity") < toxicity.REJECTED).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each that repeats as a whole.

    Documents without an id can't be told apart and stay.
    """
    found = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    # One small table tells which documents go and which rows to look at again; texts meet it once.
    flags = stored(found.filter("NOT kept OR rows > 1").select("doc_id", F.struct("kept", "rows").alias("_copies")), "copies")
    left = docs.join(flags, "doc_id", "left").filter("_copies IS NULL OR _copies.kept")
    if not flags.filter("_copies.kept").isEmpty():
        left = left.filter("_copies IS NULL").unionByName(left.filter("_copies.kept").dropDuplicates(["doc_id", "text"]))
    return left.select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
