"""Grade how toxic texts are with cumulative-link ordinal regression.

The model scores a text by the words it holds and compares the score with ordered
thresholds: P(grade > k) = sigmoid(score - threshold k).  All thresholds share the word
weights.  The output is the expected grade.  Words that tell labelled grades apart are
picked by a likelihood-ratio test, so most texts touch only a few features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, Rolling, pieces, utf8

LETTER = np.zeros(256, bool)
LETTER[[*range(97, 123), *range(128, 256)]] = True


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words (runs of letters) of some documents at a time.

    Yields the first document's index, each word's document counted from it, and the hashes.
    """
    data, offsets = utf8(column)
    for first, part, own in pieces(data, offsets):
        part = LOWER[part]
        letter = np.zeros(len(part) + 2, bool)
        letter[1:-1] = LETTER[part]
        edges = own[(own > 0) & (own < len(part))]
        split = np.zeros(len(part) + 1, bool)
        split[edges] = True
        starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | split[:-1]))
        ends = np.flatnonzero(letter[1:-1] & (~letter[2:] | split[1:])) + 1
        yield first, np.searchsorted(own, starts, "right") - 1, Rolling(part).spans(starts, ends)


@dataclass(frozen=True)
class SeverityModel:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, score: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))).sum(1)

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.zeros(len(column))
        for first, doc, h in features(column):
            at = np.searchsorted(self.words, h)
            at[at == len(self.words)] = 0
            known = self.words[at] == h if len(self.words) else np.zeros(len(h), bool)
            pairs = np.sort((doc[known] + first) * np.int64(len(self.words) or 1) + at[known])
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
            np.add.at(out, pairs // max(1, len(self.words)), self.weights[pairs % max(1, len(self.words))])
        return out


def labelled_words(docs: DataFrame, grades: DataFrame, most: int) -> pa.Table:
    """Grade and distinct word hashes of at most ``most`` labelled documents.

    The sample takes the smallest hashes of doc_id.  Its list of ids is broadcast, as ``most``
    bounds it, so the texts aren't shuffled.
    """
    chosen = grades.filter("grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "grade")), "doc_id").select("grade", "text")

    def words(batches):
        for batch in batches:
            lists = [np.empty(0, np.int64)] * len(batch)
            for first, doc, h in features(batch.column(1)):
                cuts = np.searchsorted(doc, np.arange(doc[-1] + 2)) if len(doc) else [0]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    own = np.sort(h[a:b])
                    lists[first + i] = own[np.append(True, own[1:] != own[:-1])].view(np.int64) if b > a else lists[first + i]
            yield pa.record_batch([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], ["grade", "words"])

    return texts.mapInArrow(words, "grade int, words array<bigint>").toArrow()


def fit_severity(docs: DataFrame, grades: DataFrame, most: int = 20_000, vocabulary: int = 2000, steps: int = 400) -> SeverityModel:
    """Fit on at most ``most`` labelled documents; ``grades`` has doc_id and an integer grade from 0.

    With no labels, or one grade only, every text gets the lowest grade.
    """
    table = labelled_words(docs, grades, most).combine_chunks()
    grade = np.asarray(table["grade"].to_numpy(), np.int64)
    levels = int(grade.max()) if len(grade) else 0
    if not levels or grade.min() == levels:
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(max(1, levels), 30.0))
    column = table["words"].combine_chunks()
    counts = np.diff(column.offsets.to_numpy())
    row, word = np.repeat(np.arange(len(grade)), counts), column.flatten().to_numpy().view(np.uint64)
    order = np.argsort(word)
    row, word = row[order], word[order]
    starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.empty(0, np.int64)
    names, total = word[starts], np.diff(np.append(starts, len(word)))
    bad = np.add.reduceat((grade[row] > 0).astype(float), starts) if len(starts) else np.empty(0)
    share = (grade > 0).mean()
    expected = total * share
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(bad > 0, bad * np.log(bad / expected), 0) + np.where(
            total > bad, (total - bad) * np.log((total - bad) / (total - expected)), 0
        )
    keep = np.sort(np.argsort(-ratio, kind="stable")[:vocabulary])
    keep = keep[ratio[keep] > 15]
    place = np.full(len(names), -1)
    place[keep] = np.arange(len(keep))
    col = np.repeat(place, total)
    row, col = row[col >= 0], col[col >= 0]
    return SeverityModel(names[keep], *_descend(row, col, grade, levels, len(keep), steps))


def _descend(row, col, grade, levels, width, steps) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by accelerated gradient steps on the penalised likelihood."""
    n, above = len(grade), grade[:, None] > np.arange(levels)[None, :]
    weights, gaps = np.zeros(width), np.zeros(levels)  # threshold k: gaps[0] + sum of exp(gaps[1..k])
    means, squares = np.zeros(width + levels), np.zeros(width + levels)
    for step in range(1, steps + 1):
        thresholds = gaps[0] + np.append(0, np.cumsum(np.exp(gaps[1:])))
        score = np.bincount(row, weights[col], n)
        upper = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))  # P(grade > k)
        edge = np.hstack([np.ones((n, 1)), upper, np.zeros((n, 1))])
        at = np.arange(n)
        chance = np.maximum(edge[at, grade] - edge[at, grade + 1], 1e-12)
        slope = upper * (1 - upper)
        pull = np.zeros((n, levels))  # derivative of log chance by (score - threshold k)
        low, high = grade > 0, grade < levels
        pull[at[low], grade[low] - 1] += (slope[at[low], grade[low] - 1]) / chance[low]
        pull[at[high], grade[high]] -= (slope[at[high], grade[high]]) / chance[high]
        by_score, by_threshold = pull.sum(1), -pull.sum(0)
        by_gap = np.array([by_threshold.sum(), *(by_threshold[k:].sum() * np.exp(gaps[k]) for k in range(1, levels))])
        up = np.append(np.bincount(col, by_score[row], width) - 0.05 * weights, by_gap - 0.01 * gaps) / n
        means, squares = 0.9 * means + 0.1 * up, 0.999 * squares + 0.001 * up * up
        move = 0.1 * (means / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-9)
        weights, gaps = weights + move[:width], gaps + move[width:]
    return weights, gaps[0] + np.append(0, np.cumsum(np.exp(gaps[1:])))


def grade_severity(docs: DataFrame, model: SeverityModel, column: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade; null and empty texts are scored as wordless.

    An existing column ``severity`` is replaced.
    """
    @F.pandas_udf("double")
    def severity(texts):
        import pandas as pd

        return pd.Series(model.severity(model.scores(pa.Array.from_pandas(texts, type=pa.large_string()))))

    return docs.withColumn("severity", severity(F.col(column)))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 not toxic, 1 toxic, 2 toxic in a text also labelled as poor."""
    grade = F.when(F.col("toxic") == 1, 2 - F.coalesce("quality", F.lit(1))).when(F.col("toxic") == 0, 0)
    return labels.select("doc_id", grade.cast("int").alias("grade"))


#: Expected grade from which a document is rejected.
REJECTED = 0.5
