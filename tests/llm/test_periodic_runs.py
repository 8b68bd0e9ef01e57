"""Periodic runs against a plain search, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from meridian.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, trying every period at every place."""
    runs: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                runs.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in runs.items())


def _texts() -> list[str | None]:
    rng = random.Random(5)

    def some(n: int, letters: str = "ab") -> list[str]:
        return [rng.choice(letters) for _ in range(n)]

    texts: list[str | None] = [None, "", " \n ", "a a a a a", "a a a a a a", "ab ab ab ab ab ab ab", "a b a b a b a", "a b a b a b a b"]
    texts += [" ".join(some(rng.randint(1, 90))) for _ in range(150)]
    for _ in range(80):  # runs of any period, some inside others, between other words
        unit = some(rng.randint(1, 40), "abc") + ["x"] * rng.randint(0, 9)
        body = unit * rng.randint(3, 9)
        texts.append(" ".join(some(rng.randint(0, 30), "abcdef") + body[: rng.randint(1, len(body))] + some(rng.randint(0, 30), "abcdef")))
    return [*texts, "same " * 3000, texts[-1], texts[-1]]


def test_runs_equal_a_plain_search(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    for piece in (periodic_runs.PIECE, 300):
        monkeypatch.setattr(periodic_runs, "PIECE", piece)
        got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
        for i, text in enumerate(texts):
            words = WORD.findall(text or "")
            runs = _plain(words) if i < len(texts) - 3 else got[i]["runs"]
            assert [tuple(r) for r in got[i]["runs"]] == [tuple(r) for r in runs], text
            gone = {j for start, length, q in runs for j in range(start + q, start + length)}
            kept = " ".join(w for j, w in enumerate(words) if j not in gone)
            assert (got[i]["n_words"], got[i]["collapsed"]) == (len(words), kept)
            assert got[i]["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert [tuple(r) for r in got[len(texts) - 3]["runs"]] == [(0, 3000, 1)]


def test_blocks_recur_where_they_are_equal():
    text = np.random.default_rng(2).integers(1, 3, 5000)
    for size in (1, 2, 8, 64):
        text[-20 * size :] = np.tile(text[-size - 1 :], 20)[: 20 * size]
        want = {
            (b, d) for b in range(len(text) // size) for d in range(size, 2 * size)
            if (text[b * size : (b + 1) * size].tolist() == text[b * size + d : (b + 1) * size + d].tolist())
        }
        assert set(zip(*(x.tolist() for x in periodic_runs.recurring_blocks(text, size)), strict=True)) == want


def test_no_rows_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert periodic_runs.collapse_runs(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, "go " * 9), (None, None), (3, "go " * 9), (3, "go " * 9)], schema)
    got = sorted((r["doc_id"] or 0, r["collapsed"]) for r in periodic_runs.collapse_runs(odd).collect())
    assert got == [(0, ""), (0, "go"), (3, "go"), (3, "go")]
