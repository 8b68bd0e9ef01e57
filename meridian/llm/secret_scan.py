"""Find credentials in texts: known shapes, and strings too random to be prose.

Known shapes are assignments to names like ``password``, access keys and long hexadecimal
strings.  Beyond them, every long unbroken string is a candidate.  A window slides over it,
and the Shannon entropy of the window's characters is kept up to date by adding the entering
and removing the leaving character.  Each character class has its own threshold, because a
random hexadecimal string varies less than a random base-64 one.  Strings on the allow-list
(numbers, dates, addresses, alphabets, ids in the UUID layout) are left alone.  Letters without
digits between them pass only where their pairs are common in words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Shortest assigned value, access key and hexadecimal string.
ASSIGNED, ACCESS_KEY, HEX_RUN = 12, 18, 16
KINDS = ("assign", "access", "hex", "entropy")

#: Character classes, narrowest first, with the least entropy in bits of a random window.
WINDOW = 20
CLASSES = ((re.compile(r"[0-9A-Fa-f-]+"), 2.9), (re.compile(r"[0-9A-Za-z]+"), 3.6), (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.7))
CANDIDATE = re.compile(r"[0-9A-Za-z+/_=-]{%d,}" % WINDOW)
#: A match of the group ``words`` is allowed only where it reads like words.
ALLOWED = (
    r"[0-9_/=+-]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*(0123456789|abcdefghij|ABCDEFGHIJ).*",
    r"(?P<words>[A-Za-z_/=+-]+|/?([A-Za-z]+[/_-]|[0-9]+[/_-])+([A-Za-z]+|[0-9]+)?)",
)
#: The 200 most common pairs of letters (five in six of those in words, three in ten of random
#: ones), as a first letter and all that follow it, and the least share of them in a window.
_FOLLOW = (
    "abcdgilmnprstuy baeilou caehiklorstu dadeios eacdefgilmnprstvx faefiloru geirs haeio iabcdefglmnoprstvz "
    "ke ladeilostuy maeiops nacdefgiostuv obcdfgilmnoprstuvw paeiloprst qu racdegilmnorstu sacehilopstu "
    "tacdehiloprstuy uabeilmnprst vaei wai xt yp ze"
)
PAIRS = frozenset(group[0] + c for group in _FOLLOW.split() for c in group[1:])
COMMON = 0.6


def like_words(text: str) -> bool:
    """Whether most neighbouring letters are common pairs; too few letters to tell count as words."""
    lower = text.lower()
    pairs = [a + b for a, b in zip(lower, lower[1:], strict=False) if a.isalpha() and b.isalpha()]
    return len(pairs) < WINDOW // 2 or sum(p in PAIRS for p in pairs) >= COMMON * len(pairs)


def random_windows(text: str, width: int, least: float, words: bool = False) -> list[tuple[int, int]]:
    """Merged spans of all windows of ``width`` characters with ``least`` bits or more.

    With ``words``, windows that read like words are left out.
    """
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the window's characters
    found: list[tuple[int, int]] = []
    weigh = [0.0, *(n * math.log2(n) for n in range(1, width + 2))]
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += weigh[n + 1] - weigh[n]
        counts[c] = n + 1
        if i >= width:
            gone = text[i - width]
            n = counts[gone]
            total += weigh[n - 1] - weigh[n]
            counts[gone] = n - 1
        if i >= width - 1 and math.log2(width) - total / width >= least:
            start = i - width + 1
            if words and like_words(text[start : i + 1]):
                continue
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret by start and kind; places count code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{%d,}" % HEX_RUN, text)]
    known, passed = sorted((a, b) for a, _, b in found), 0
    for m in CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][1] <= m.start():
            passed += 1
        parts, at = [], m.start()  # what no known shape covers
        for a, b in (known[i] for i in range(passed, len(known))):
            if a >= m.end():
                break
            parts.append((at, a))
            at = max(at, b)
        for start, end in [*parts, (at, m.end())]:
            if end - start < WINDOW:
                continue
            part = text[start:end]
            allow = allowed.fullmatch(part)
            words = bool(allow and allow.groupdict().get("words"))
            if allow and not words:
                continue
            least = next(bits for shape, bits in CLASSES if shape.fullmatch(part))
            found += [(start + a, 3, start + b) for a, b in random_windows(part, WINDOW, least, words)]
    return sorted(found)


def secret_spans(docs: DataFrame, column: str = "text", allow: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) by start.

    A null or empty text has none.  An existing column ``secrets`` is replaced.  Only the text
    travels to Python; documents aren't shuffled.
    """
    pattern = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts):
        allowed = re.compile(pattern)
        return texts.map(lambda t: [(KINDS[k], a, b) for a, k, b in find_secrets(t, allowed)] if t else [])

    return docs.withColumn("secrets", scan(F.col(column)))


def redact(docs: DataFrame, column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``column`` replaced by ``mark``; no document is dropped.

    Of an assignment only the value goes.  Overlapping secrets become one mark.
    """
    pattern = "|".join(f"(?:{p})" for p in ALLOWED)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(pattern)
        for batch in batches:
            at = batch.schema.get_field_index(column)
            texts = [_redacted(t, allowed, mark) if t else t for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def _redacted(text: str, allowed: re.Pattern, mark: str) -> str:
    out, at = [], 0
    for start, kind, end in find_secrets(text, allowed):
        if kind == 0:
            start = ASSIGN.match(text, start).start(2)
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of secrets of each known shape, a digest of those, and all spans.

    The digest is the SHA-256 of ``kind:start:end`` of the known shapes, comma-joined.
    """
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)).alias(k) for k in KINDS]
    counts = [(F.size("secrets") - c).cast("bigint").alias(f"n_{k}") for k, c in zip(KINDS, counts, strict=True)]
    return secret_spans(docs.select("doc_id", "text")).select(
        "doc_id", *counts[:3], F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), counts[3]
    )
