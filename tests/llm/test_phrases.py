"""Phrase mining against a plain count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from meridian.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string"


def _rows() -> list[tuple]:
    rng = random.Random(6)
    words = [f"w{i}" for i in range(12)] + ["É", "Ab", "$$"]
    fixed = ["New york city", "as far as i know", "go go go go go go", "the Old man"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" "] * 8 + ["\t ", ". ", ",", "\n"]) for p in parts)
        rows.append((i, rng.choice(["en", "en", "en", "de", None]), text, "clash"))
    return [*rows, (1, "en", None, ""), (None, None, "", ""), *rows[:5]]


def _plain(rows: list[tuple], least: int, top: int, covered: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, lang, text, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        found = [p for p, c in own.items() if len(p) > 1 and c >= least]
        scored = []
        for p in found:
            inside = any(
                len(q) > len(p) and own[q] * 100 >= covered * own[p] and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q in found
            )
            if not inside:
                score, k = min((1000 * own[p] * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize(("least", "top", "covered", "piece"), [(5, 2000, 100, 1 << 23), (9, 7, 80, 500)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, least, top, covered, piece):
    monkeypatch.setattr(phrases, "PIECE", piece)
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = phrases.mine_phrases(docs, least=least, top=top, covered=covered)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == _plain(rows, least, top, covered)


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, "en", " ,. ", ""), (2, None, None, "")], SCHEMA)).count() == 0

