"""Text operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from meridian.llm import byte_repeats, mixing, near_duplicates, packing, repeats, secret_scan, toxicity, word_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string"


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)

    def line(n: int) -> str:
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))

    passage, body = line(60), line(300)
    edited = body.split()
    edited[150] = "changed"
    return {
        1: None, 2: "", 3: " \n\t ", 4: "two words", 5: "Two  Words", 6: body, 7: body, 8: " ".join(edited),
        9: f"{line(40)} {passage} {line(30)}", 10: f"{line(20)}\n{passage}\n{line(50)}", 11: "same " * 200,
        12: "abcdefg" * 60, 13: f"{passage} {line(9)} {passage}", 14: line(5000), 15: "x" * 199, 16: "x" * 199,
    }


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, v, None if k % 5 == 0 else f"s{k % 3}", "clash") for k, v in _texts().items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_bytes(docs, empty):
    texts = {k: (v or "").encode() for k, v in _texts().items()}
    count = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    got = _by_id(byte_repeats.remove_repeats(docs))
    for k, t in texts.items():
        gone = {j for i in range(len(t) - 199) if count[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        assert (got[k]["n_bytes"], got[k]["n_removed"], got[k]["n_spans"]) == (len(t), len(gone), runs)
        assert bytes(got[k]["kept"]) == kept and got[k]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert byte_repeats.remove_repeats(empty).count() == 0


def test_suffix_order():
    import numpy as np

    rng = np.random.default_rng(1)
    for n in range(1, 60):
        text = rng.integers(1, 3, n)
        assert byte_repeats.suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_known_passages(docs, empty):
    got, first = _by_id(word_repeats.remove_known_passages(docs)), {}
    for k, text in sorted(_texts().items()):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), k) < k:
                gone.update(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(words), len(gone))
        assert bytes(got[k]["kept"]).decode() == kept
    assert word_repeats.remove_known_passages(empty).count() == 0


@pytest.mark.parametrize(("module", "find", "remove"), [
    (byte_repeats, "repeated_windows", "remove_repeats"), (word_repeats, "known_windows", "remove_known_passages"),
])
def test_crowded_keys_are_not_compared_in_one_task(docs, monkeypatch, module, find, remove):
    def fail(*_):
        raise AssertionError("a whole key reached one task")

    want = sorted(map(repr, getattr(module, remove)(docs).collect()))
    monkeypatch.setattr(repeats, "CROWDED", 0, raising=False)
    monkeypatch.setattr(module, find, fail)
    assert sorted(map(repr, getattr(module, remove)(docs).collect())) == want


def test_near_duplicates(docs, empty, monkeypatch):
    want = {k: k for k in _texts()} | {5: 4, 7: 6, 8: 6, 16: 15}
    for crowded in (200, 1):  # the second compares every bucket in blocks
        monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
        got = _by_id(near_duplicates.near_duplicates(docs))
        assert {k: r["component_id"] for k, r in got.items()} == want
    assert (got[1]["n_shingles"], got[4]["n_shingles"], got[11]["n_shingles"]) == (0, 1, 1)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, "word " * (1 + i % 7), None if i % 4 == 3 else "abc"[i % 4], "") for i in range(8000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    total = sum(r["size"] for r in mixed)
    share = {s: sum(r["size"] for r in mixed if r["source"] == s) for s in ("a", "b", "c", None)}
    for source, weight in {"a": 5, "b": 2, "c": 1, None: 5}.items():
        own = [r for r in mixed if r["source"] == source]
        assert own[0]["source_size"] == share[source]
        assert own[0]["target"] == pytest.approx(total * weight / 13)
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=8)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], DOCS)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in mixed}
    assert len(_by_id(mixing.mix_sources(docs))) == len(_texts()) and mixing.mix_sources(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 3.0).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(980.0), "c": 0.0}


def test_secrets(spark, empty):
    # Credentials made up for the test.
    random_key = "q7Rz+K2mX9vLw4Tn8BsY1cJd"
    rows = [
        (1, f'é password = "abcdefgh12345" and AKIA{"Q7" * 8} end', "", ""), (2, "deadbeef" * 3, "", ""),
        (3, f"key {random_key} here", "", ""), (4, "2024-01-02-2024-01-02-2024 incomprehensibilities", "", ""),
        (5, None, "", ""), (6, "token: short", "", ""), (7, "", "", ""),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    got = _by_id(secret_scan.secret_report(docs))
    assert got[1]["spans"] == "assign:2:27,access:33:53" and got[2]["spans"] == "hex:0:24"
    assert got[3]["spans"].startswith("entropy:4:")
    assert all(got[k]["spans"] == "" for k in (4, 5, 6, 7))
    clean = _by_id(secret_scan.redact(docs))
    assert clean[1]["text"] == 'é password = "[secret]" and [secret] end' and clean[5]["text"] is None
    assert clean[4]["text"] == rows[3][1] and secret_scan.secret_report(empty).count() == 0


def test_random_strings_beside_known_ones_and_without_digits():
    # Credentials made up for the test.
    allowed = re.compile("|".join(f"(?:{p})" for p in secret_scan.ALLOWED))
    access, key, letters = "AKIA" + "Q7" * 8, "q7Rz+K2mX9vLw4Tn8BsY1cJd", "xKqZvJwRbTgHfPmXcYdL"
    assert secret_scan.find_secrets(f"{access}/{key}", allowed) == [(0, 1, 20), (20, 3, 45)]
    assert secret_scan.find_secrets(f"my {letters} key", allowed) == [(3, 3, 23)]
    for text in ("getElementsByClassNameFromDocument", "/usr/share/documentation/common-licenses", "the_quick_brown_fox_jumps_over"):
        assert secret_scan.find_secrets(text, allowed) == []


def test_toxicity_on_held_out_texts(spark, empty):
    # Insults made up for the test: one bad word makes grade 1, two kinds grade 2.
    rng, rows, grades = random.Random(9), [], []
    for i in range(1200):
        words = [rng.choice("lorem ipsum dolor sit amet sed do tempor".split()) for _ in range(30)]
        grade = i % 3
        words[3:3] = ["Grumbag,"] * (grade > 0) + ["snotwit"] * (grade > 1)
        rows.append((i, " ".join(words), "", ""))
        grades.append((i, grade))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.fit_severity(docs, spark.createDataFrame(grades[:800], "doc_id long, grade int"))
    got = _by_id(toxicity.grade_severity(docs, model))
    assert all(round(got[i]["severity"]) == grade for i, grade in grades[800:])
    unlabelled = toxicity.fit_severity(docs, spark.createDataFrame([], "doc_id long, grade int"))
    odd = spark.createDataFrame([(1, None, "", ""), (2, "", "", "")], DOCS)
    for m in (model, unlabelled):
        assert all(r["severity"] < toxicity.REJECTED for r in toxicity.grade_severity(odd, m).collect())


def test_packing_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, pieces = Tokenizer.from_file(path), packing.pack_documents(docs, path, length=64).collect()
    for k, text in _texts().items():
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        ids = plain.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert [i for p in own for i in p["ids"]] == ids and own[0]["doc_tokens"] == len(ids)
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        size = sum(p["length"] for p in own)
        assert size <= 64 and size & (size - 1) == 0  # full, or a power of two
    assert packing.pack_documents(empty, path).count() == 0


def test_rows_without_id_and_repeated_ids(spark):
    body = " ".join(f"w{i}" for i in range(300))
    rows = [
        (None, None, "a", ""), (None, "no id", None, ""), (1, body, "a", "x"), (1, body, "a", "x"), (2, f"{body} more", "a", ""),
        (4, "", None, ""), (4, "other text " * 60, None, ""), (5, None, None, None),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    assert byte_repeats.remove_repeats(docs).count() == word_repeats.remove_known_passages(docs).count() == len(rows)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(repr, left.collect())) == sorted(map(repr, docs.filter("doc_id > 2 OR doc_id IS NULL").collect() + docs.filter("doc_id = 1").take(1)))


def test_rows_without_id_leave_other_documents_alone(spark):
    twice, other = " ".join(f"w{i}" for i in range(200)), " ".join(f"v{i}" for i in range(200))
    docs = spark.createDataFrame([(None, twice, "", ""), (1, twice, "", ""), (0, other, "", ""), (None, other[:-1], "", "")], DOCS)
    for remove in (byte_repeats.remove_repeats, word_repeats.remove_known_passages):
        assert [r["n_removed"] for r in remove(docs).collect()] == [0] * 4
