"""Byte-pair encoding and decoding of whole texts, fragment by fragment.

A merge can only join bytes that some vocabulary token holds side by side.  Where two
neighbouring bytes never occur together inside any token, every encoding has a boundary, so the
fragments between such places are encoded on their own and their ids put together.  White space
is beside no byte in any token, which cuts texts into words first; each distinct word of a
batch is looked at once, and its fragments are cut at the pairs that the vocabulary lacks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces of words whose ids a process remembers; the least recently used ones are dropped.
REMEMBERED = 200_000
#: Rows encoded at a time, which bounds memory.
ROWS = 500
#: Characters that composition and lower-casing treat one by one, in every Unicode version.
PLAIN = r"^[\x{21}-\x{7E}\x{A1}-\x{FF}]*$"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Coder:
    """Encodes and decodes with a tokenizer file whose tokens never hold white space.

    The file must describe lower-cased words split by one pattern into byte-level pieces, with a
    mark on the last token of each piece, and no decoder; otherwise ValueError.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        with open(path, encoding="utf-8") as file:
            text = file.read()
        parts = json.loads(text)
        model, steps = parts["model"], (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        self._mark = model.get("end_of_word_suffix")
        shape = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])], [s["type"] for s in steps]
        if shape != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or parts["decoder"] or not self._mark:
            raise ValueError("the tokenizer must lower-case, split words by a pattern and mark their ends")
        self._bytes = dict(enumerate(byte_alphabet()))
        inside = [token.removesuffix(self._mark) for token in model["vocab"]]
        self._joined = {token[i : i + 2] for token in inside for i in range(len(token) - 1)}
        if any(self._bytes[b] in pair for pair in self._joined for b in b" \t\n\r\x0b\x0c"):
            raise ValueError("the tokenizer's tokens must not hold white space")
        self._split = regex.compile(steps[0]["pattern"]["Regex"] + "| ")
        self._tokenizer = Tokenizer.from_str(text)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._last = self._tokenizer.model
        self._inner = BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]])
        special = [t["content"] for t in parts["added_tokens"]]
        self._special = "|".join(regex.escape(s, literal_spaces=True) for s in special) or "^$"
        names = {i: token for token, i in model["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
        self._names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self._ids = list(range(max(names) + 1))  # one object an id, shared by all remembered pieces
        self.piece = lru_cache(REMEMBERED)(self._encode_piece)
        self.odd_word = lru_cache(REMEMBERED // 10)(self._encode_odd_word)

    def fragments(self, piece: str) -> list[str]:
        """The byte-level form of a piece of printable text, cut between bytes that no token holds side by side."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._bytes)
        if self._joined.issuperset(map(add, text, text[1:])):
            return [text]
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self._joined]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        *inner, last = self.fragments(piece)
        tokens = [t for part in inner for t in self._inner.tokenize(part)] + self._last.tokenize(last)
        return tuple([self._ids[t.id] for t in tokens])

    def _encode_odd_word(self, word: str) -> tuple[int, ...]:
        """A word with special tokens or characters beyond ``PLAIN``, split by the tokenizer itself."""
        return tuple(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring_regex(words, self._special))
        ids: list[int] = []
        ends = [0]
        own = words.filter(plain)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), " ")[0].as_py() + " " * (len(own) > 0)
        for part in self._split.findall(joined.lower()):
            if part == " ":
                ends.append(len(ids))
            else:
                ids += self.piece(part)
        for word in words.filter(pc.invert(plain)).to_pylist():
            ids += self.odd_word(word)
            ends.append(len(ids))
        coded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
        return coded.take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.values.dictionary_encode()
        coded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(coded.offsets.take(split.offsets), coded.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list joined by single spaces; a null list gives null."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self._names.take(ids.values), mask=ids.is_null()), " ")


@lru_cache(maxsize=2)
def coder(path: str) -> Coder:
    """The coder of a file, built once a process, with what it remembers."""
    return Coder(path)


def _by_rows(column: pa.Array, rows: int = ROWS) -> Iterator[pa.Array]:
    # A copy of each slice, so that offsets start at zero.
    return (pa.concat_arrays([column.slice(i, rows), column.slice(0, 0)]) for i in range(0, max(1, len(column)), rows))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as array ``ids``.

    The ids are those of the tokenizers library without special tokens added.  ``tokenizer`` is
    the path of a file that every machine has.  All other columns stay; one named ``ids`` is
    replaced.  Null and empty texts have no ids.  Nothing is shuffled.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([coder(tokenizer).encode(part) for part in _by_rows(texts)])

    # Spark repeats a deterministic function in every column made from it; this one runs once.
    return docs.withColumn(ids, encoded.asNondeterministic()(text))


def decode(rows: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that the tokenizers library decodes ``ids`` to, special tokens included.

    All other columns stay; one named ``text`` is replaced.  An empty list gives an empty text.
    """
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([coder(tokenizer).decode(part) for part in _by_rows(lists)])

    return rows.withColumn(text, decoded(ids))
