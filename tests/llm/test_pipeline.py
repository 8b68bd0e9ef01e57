"""Stages of the corpus pipeline, and all of them in a row, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and insulting documents, some copies, one credential; labels for half of them."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(600):
        words = [rng.choice("lorem ipsum dolor sit amet sed do tempor magna aliqua".split()) + str(rng.randint(0, 99)) for _ in range(40)]
        if i % 5 == 0:
            words[3:3] = ["snotwit", "grumbag"] * 3  # insults made up for the test
        rows.append((i, " ".join(words), "en", "ab"[i % 2], 1, 7))
        labels.append((i, 1, int(i % 5 == 0)))
    rows += [(1000 + i, rows[i][1], "en", "a", 1, 7) for i in (1, 2, 3)]
    rows += [(2000, 'use password = "abcdefgh12345" here', "en", "a", 1, 7), (2001, None, None, None, None, None), (None, "no id", "en", "b", 5, 7)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels[::2], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_all_stages_in_a_row(spark, folder):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
        ids[name] = {r["doc_id"] for r in docs.collect()}
    clean = {i for i in range(600) if i % 5} | {1001, 1002, 1003, 2000, 2001, None}
    assert ids["toxicity"] == clean
    assert ids["near_duplicates"] == ids["secrets"] == clean - {1001, 1002, 1003}
    assert "abcdefgh12345" not in " ".join(r["text"] or "" for r in docs.collect())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == ids["mixing"]
    assert all(len(r["ids"]) == r["length"] for r in packed)


def test_stages_without_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
