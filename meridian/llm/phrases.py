"""Mine phrases whose words occur together more often than apart, by stripes.

Phrases grow by one word a pass.  Every task keeps, for each phrase that it has seen, a counter
of the words that follow: a stripe.  Stripes of equal phrases are added up entry by entry.  One
table of them gives how often each longer phrase occurs, how often a phrase goes on at all, and
the most frequent way in which it does, which tells phrases that are only a part of a longer one.
A phrase can only be frequent if its first and its last words are, so each pass counts nothing
else.  Tasks know the frequent phrases by a filter of fixed size, which may let others through but
misses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrays import LOWER, SPACE, Rolling, mix, pieces, utf8, words
from .storage import stored

LONGEST, LEAST, TOP, COVERED = 5, 100, 2000, 100
#: Bits of the filter of frequent phrases, as a power of two (8 MB).
FILTER = 26
#: The share of all words above which a phrase is hot: its stripe is dealt in parts of about that size.
HOT = 1 / 10_000
#: Bytes of text whose stripes are counted together.
PIECE = 1 << 22
#: Stripes travel in this many bundles a language, not one by one.
BUNDLES = 4096
#: A bundle is text, which takes far less room than maps do: a stripe a line, of the phrase and the words
#: that follow, with tabs between.  A word's count comes after a space and is left out if it is 1.
STRIPES = "lang string, bundle bigint, stripes string"
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring words, from hashes of single words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = mix(total * _STEP + words[i : i + count])
    return total


class Frequent:
    """The frequent phrases of one length, as every task knows them.

    ``bits`` has a bit for the first FILTER bits of each phrase's hash.  ``hot`` gives, by hash, the
    number of parts in which the stripe of a hot phrase is dealt.
    """

    def __init__(self, bits: np.ndarray, hot: dict[int, int]):
        self._bits = bits
        self._hot = np.array(sorted(hot), np.uint64)
        self._parts = np.array([hot[h] for h in sorted(hot)] + [1], np.uint64)

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        """False for phrases that aren't frequent, apart from a few; true for all that are."""
        place = hashes >> np.uint64(64 - FILTER)
        return (self._bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def parts(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._hot, hashes)
        return np.where(np.append(self._hot, np.uint64(0))[at] == hashes, self._parts[at], np.uint64(1))


class Text:
    """The lower-cased words of many texts: names, numbers, hashes, languages and pieces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        data = LOWER[data]
        cut = BREAK[data]
        data = np.where(cut, np.uint8(0x20), data)
        begin, end, first = words(data, offsets)
        ends = np.append(0, np.cumsum(end - begin)).astype(np.int32)
        letters = pa.py_buffer(data[~SPACE[data]])
        coded = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(ends), letters]).dictionary_encode()
        self.names, self.ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.hashes = Rolling(data).spans(begin, end)
        doc = np.repeat(np.arange(len(langs)), np.diff(first))
        self.langs = langs[doc]
        # Breaks and texts so far, so words of one piece, and no others, share a number.
        self.piece = np.cumsum(cut)[begin] + doc


def _stripes(length: int, frequent: Frequent | None = None) -> Callable:
    """For mapInArrow over lang and text: the stripes of phrases of ``length`` words, as ``STRIPES`` rows.

    ``frequent`` tells the frequent phrases that are one word shorter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)
            for at, part, own in pieces(*utf8(batch.column(1)), PIECE):
                text = Text(part, own, lang[at : at + len(own) - 1])
                if len(text.ids) >= length:
                    yield _counted(text, langs.dictionary, length, frequent)

    return count


def _counted(text: Text, langs: pa.Array, length: int, frequent: Frequent | None) -> pa.RecordBatch:
    count = len(text.ids) - length + 1
    stay = text.piece[:count] == text.piece[length - 1 :]
    owner, parts = np.zeros(count, np.uint64), np.ones(count, np.uint64)
    if frequent:
        shorter = _hashes(text.hashes, length - 1) + _lang_hashes(langs)[text.langs[: count + 1]]
        known = frequent.maybe(shorter)
        stay &= known[:-1] & known[1:]
        owner, parts = shorter[:-1], frequent.parts(shorter[:-1])
    at = np.flatnonzero(stay)
    # Number equal phrases alike, word by word.
    size = max(1, len(text.names))
    name = text.langs[at]
    for i in range(length - 1):
        name = np.unique(name * size + text.ids[at + i], return_inverse=True)[1]
    phrase, place, counts = np.unique(name * size + text.ids[at + length - 1], return_index=True, return_counts=True)
    prefix, place = phrase // size, at[place]
    part = text.hashes[place + length - 1] % parts[place]
    bundle = (mix(owner[place] + part) % np.uint64(BUNDLES)).astype(np.int64)
    lang = text.langs[place]
    order = np.lexsort((prefix, bundle, lang))
    prefix, place, counts, bundle, lang = (x[order] for x in (prefix, place, counts, bundle, lang))
    apart = np.append(True, (np.diff(lang) != 0) | (np.diff(bundle) != 0))[: len(prefix)]
    new = np.flatnonzero(apart | np.append(True, np.diff(prefix) != 0)[: len(prefix)])
    first = [text.names.take(pa.array(text.ids[place[new] + i])) for i in range(length - 1)]
    following = text.names.take(pa.array(text.ids[place + length - 1]))
    counted = pc.binary_join_element_wise(following, pc.cast(pa.array(counts), pa.string()), " ")
    following = pc.if_else(pa.array(counts == 1), following, counted)
    stripes = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(new, len(prefix)), pa.int32()), following), "\t")
    prefixes = pc.binary_join_element_wise(*first, " ") if first else pa.array([""] * len(new), pa.string())
    lines = pc.binary_join_element_wise(prefixes, stripes, "\t")
    rows = np.flatnonzero(apart[new])
    return pa.RecordBatch.from_arrays([
        langs.take(pa.array(lang[new[rows]])), pa.array(bundle[new[rows]]),
        pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(rows, len(new)), pa.int32()), lines), "\n"),
    ], names=["lang", "bundle", "stripes"])


def _entries(bundles: DataFrame) -> DataFrame:
    """The entries of ``STRIPES`` rows: lang, bundle, prefix, next and n."""
    lines = bundles.select("lang", "bundle", F.explode(F.split("stripes", "\n")).alias("line"))
    stripes = lines.select("lang", "bundle", F.split("line", "\t").alias("_s"))
    entries = stripes.select("lang", "bundle", F.col("_s")[0].alias("prefix"), F.explode(F.expr("slice(_s, 2, size(_s) - 1)")).alias("_e"))
    count = F.when(F.instr("_e", " ") > 0, F.substring_index("_e", " ", -1).cast("int")).otherwise(1)
    return entries.select("lang", "bundle", "prefix", F.substring_index("_e", " ", 1).alias("next"), count.alias("n"))


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    data, offsets = utf8(langs)
    return mix(Rolling(data).spans(offsets[:-1], offsets[1:]))


def _phrase_hashes(phrases: DataFrame, length: int) -> DataFrame:
    """``(hash, n)`` of phrases of ``length`` words, hashed as in texts."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                langs = batch.column(0).dictionary_encode()
                text = Text(*utf8(batch.column(1)), langs.indices.to_numpy().astype(np.int64))
                found = _hashes(text.hashes, length)[::length] + _lang_hashes(langs.dictionary)[text.langs[::length]]
                yield pa.record_batch([pa.array(found.view(np.int64)), batch.column(2)], ["hash", "n"])

    return phrases.select("lang", "phrase", "n").mapInArrow(hashed, "hash bigint, n bigint")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: lists of places below 2^16 as 8 KB of bits each."""
    for batch in batches:
        rows = []
        for places in batch.column(1):
            bits = np.zeros(1 << 16, np.uint8)
            bits[places.values.to_numpy()] = 1
            rows.append(np.packbits(bits, bitorder="little").tobytes())
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["block", "bits"])


def _frequent(phrases: DataFrame, length: int, hot: float) -> Frequent:
    """What tasks need to know of ``phrases``, of ``length`` words each.

    Tasks pack the bits, so the driver gets 8 MB at most.  Hot phrases occur more than ``hot`` times,
    which at most 1 / HOT phrases do.
    """
    hashes = stored(_phrase_hashes(phrases, length), "phrase-hashes")
    place = F.shiftrightunsigned("hash", 64 - FILTER)
    places = hashes.select(F.shiftright(place, 16).alias("block"), place.bitwiseAND(0xFFFF).alias("place"))
    blocks = places.groupBy("block").agg(F.collect_set("place")).mapInArrow(_packed, "block bigint, bits binary")
    bits = np.zeros(1 << (FILTER - 3), np.uint8)
    for row in blocks.collect():
        bits[row["block"] << 13 : (row["block"] + 1) << 13] = np.frombuffer(row["bits"], np.uint8)
    many = hashes.filter(F.col("n") > hot).collect()
    return Frequent(bits, {row["hash"] % 2**64: int(row["n"] / hot) + 1 for row in many})


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Words per language, and all phrases of up to ``longest`` words that occur ``least`` times.

    The second has lang, prefix, phrase, length and ``n``, its number of occurrences, overlapping
    ones included.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = _entries(texts.mapInArrow(_stripes(1), STRIPES)).withColumnRenamed("next", "phrase")
    single = stored(single.groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n")), "phrases-1")
    totals = single.groupBy("lang").agg(F.sum("n").alias("words"))
    hot = (single.agg(F.sum("n")).first()[0] or 0) * HOT
    found = single.filter(F.col("n") >= least).withColumn("length", F.lit(1))
    last = found
    for length in range(2, longest + 1):
        frequent = docs.sparkSession.sparkContext.broadcast(_frequent(last, length - 1, hot))

        def count(batches: Iterator[pa.RecordBatch], length: int = length, frequent: Broadcast = frequent) -> Iterator[pa.RecordBatch]:
            return _stripes(length, frequent.value)(batches)

        bundles = texts.mapInArrow(count, STRIPES).repartition("lang", "bundle")
        # Equal entries of stripes are in one place already, so adding them up shuffles nothing.
        merged = _entries(bundles).groupBy("lang", "bundle", "prefix", "next").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        phrase = F.concat_ws(" ", "prefix", "next").alias("phrase")
        last = stored(merged.select("lang", "prefix", phrase, "n", F.lit(length).alias("length")), f"phrases-{length}")
        found = found.unionByName(last)
    return totals, found


def _inner(phrases: DataFrame, covered: int) -> DataFrame:
    """Phrases that a longer one covers: its count is at least ``covered`` percent of theirs.

    One more word before or after is enough to look at: whatever lies between a phrase and a
    longer one that covers it occurs at least as often as the latter.
    """
    longer = phrases.filter("length > 2")
    after = longer.select("lang", F.col("prefix").alias("phrase"), "n")
    before = longer.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "n")
    most = after.unionByName(before).groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return phrases.join(most, ["lang", "phrase"]).filter(F.col("most") * 100 >= F.col("n") * covered).select("lang", "phrase")


def mine_phrases(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int | None = TOP, covered: int = COVERED
) -> DataFrame:
    """The ``top`` phrases of two or more words of each language, by how much their words belong together.

    Cutting a phrase in two parts that occur l and r times gives the score 1000 * a * n / (l * r),
    rounded down, where a is the phrase's own count and n that of all words; the cut with the lowest
    score counts, the earliest of equal ones.  Phrases inside a longer one that occurs ``covered``
    percent as often are left out.

    ``docs`` needs lang and text; null languages count as ``und``, null texts as empty.  Texts are
    lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases don't cross cuts.  Repeated rows
    count again.  Gives lang, rank, phrase, a, l, r, n and score.
    """
    totals, phrases = count_phrases(docs, longest, least)
    found = phrases.filter("length > 1").join(_inner(phrases, covered), ["lang", "phrase"], "left_anti")
    words = F.split("phrase", " ")
    cuts = found.withColumn("_w", words).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    left, right = F.slice("_w", F.lit(1), F.col("cut")), F.slice("_w", F.col("cut") + 1, F.col("length") - F.col("cut"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", F.array_join(left, " ").alias("left"), F.array_join(right, " ").alias("right"))
    for side in ("left", "right"):
        known = phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
        cuts = cuts.join(known, ["lang", side])
    a, left, right, n = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "words"))  # products may pass 64 bits
    scored = cuts.join(totals, "lang").withColumn("_above", F.lit(1000).cast("decimal(4,0)") * a * n).withColumn("_below", left * right)
    scored = scored.withColumn("score", F.expr("_above div _below")).withColumnRenamed("words", "n")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_b"))
    best = best.select("lang", "phrase", "a", "_b.l", "_b.r", "n", "_b.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
