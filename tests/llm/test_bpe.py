"""Byte-pair coding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meridian.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \t\n ", "it's ''s !'s x'S we'LL", "ǅ Σίσυφος ΟΔΟΣ İstanbul", "a<|endoftext|>b <|startoftext|> <|endoftext |>",
    "qzqzqz jqxz" * 30, "\x1c\x00 \x85 a\x1fb\xa0c", "é \xe9 \xc9 \xdf \xb5 \xaa\xb2 \xbd \xd7\xf7 a\xadb", "世界你好 한국어 1가",
    "﻿​x　y", "ﬁ Ⅷ ８", "x" * 5000, "\U0001f600\U0001f468‍\U0001f469 ok", "one two one",
]


def _texts() -> list[str | None]:
    rng = random.Random(4)
    letters = "aaeeiostnrlqzxjQWERTYéñüßµ'.,;-19²½€́<|>  \n"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(spark, monkeypatch):
    texts, plain = _texts(), Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, piece int")
    got = bpe.decode(bpe.encode(docs.repartition(2), PATH), PATH)
    assert got.columns == [*docs.columns, "decoded"]
    rows = {r["doc_id"]: r for r in got.collect()}
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids, text
        assert rows[i]["decoded"] == plain.decode(ids, skip_special_tokens=False)
        assert rows[i]["text"] == text
    assert bpe.decode(bpe.encode(docs.limit(0), PATH), PATH).count() == 0


def test_fragments_are_cut_where_no_token_joins_bytes():
    coder = bpe.Coder(PATH)
    tokens = [t.removesuffix("</w>") for t in Tokenizer.from_file(PATH).get_vocab()]
    parts = coder.fragments("theqzjqxing")
    assert "".join(parts) == "theqzjqxing" and len(parts) > 2
    for left, right in zip(parts, parts[1:], strict=False):
        assert not any(left[-1] + right[0] in t for t in tokens)
    assert coder.fragments("the") == ["the"]


def test_little_memory_and_small_slices(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    texts, coder = [t or "" for t in _texts()], bpe.Coder(PATH)
    plain = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    got = [ids for part in bpe._by_rows(pa.array(texts), 7) for ids in coder.encode(part).to_pylist()]
    assert got == [e.ids for e in plain]


def test_tokenizers_with_white_space_in_tokens_are_refused():
    with pytest.raises(ValueError):
        bpe.Coder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
