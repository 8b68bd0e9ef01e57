"""Each operator applied to its whole table: ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, byte_repeats, mixing, near_duplicates, packing, phrases, secret_scan, topk, toxicity, url_filter, vector_graph, word_repeats


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere too."""
    return byte_repeats.remove_repeats(_read(spark, folder, "documents"), with_text=False)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each to keep."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in each document."""
    return secret_scan.secret_report(_read(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of each document, and whether it is rejected for it."""
    docs, grades = _read(spark, folder, "documents"), toxicity.label_grades(_read(spark, folder, "labels"))
    graded = toxicity.grade_severity(docs, toxicity.fit_severity(docs, grades))
    return graded.select("doc_id", "severity", (F.col("severity") >= toxicity.REJECTED).alias("rejected"))


def known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of words that an earlier one has."""
    return word_repeats.remove_known_passages(_read(spark, folder, "documents"), with_text=False)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to block or allow each page by its url."""
    labels = url_filter.unwanted_pages(_read(spark, folder, "labels"))
    verdicts = url_filter.filter_urls(_read(spark, folder, "pages").select("page_id", "url"), labels)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors and the one of each to keep."""
    return vector_graph.link_vectors(_read(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = topk.quantised(_read(spark, folder, "embeddings"))
    return topk.search(vectors.filter("vec_id % 50 = 0"), vectors)


def coded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each document's tokens, and of the text they decode to."""
    path = tokenizer_path()
    coded = bpe.decode(bpe.encode(_read(spark, folder, "documents").select("doc_id", "text"), path), path)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_read(spark, folder, "documents").select("lang", "text"))
