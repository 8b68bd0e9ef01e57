"""Text expressions: word splitting and cleaning of coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(name) -> Column:
    """Words of a name: split at each single space (U+0020), empty pieces dropped.

    Other white space stays inside words; case, accents and punctuation are kept.
    """
    return F.filter(F.split(_col(name), " ", -1), lambda w: w != F.lit(""))


def is_hotel(name) -> Column:
    """True when the lower-cased name contains ``hotel`` anywhere."""
    return F.lower(_col(name)).contains("hotel")


def stripped(c) -> Column:
    """The value without surrounding white space of any kind (spaces, tabs, line ends)."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\v"))


def trimmed_equals(c, value: str) -> Column:
    """1.0 when the value without surrounding white space equals ``value`` exactly, else 0.0."""
    return F.when(stripped(c) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))


def is_yes(c) -> Column:
    """True when the value, trimmed and lower-cased, is ``yes``; NULL counts as no."""
    return F.coalesce(F.lower(stripped(c)) == F.lit("yes"), F.lit(False))


def country_key(c) -> Column:
    """Country trimmed and upper-cased; NULL or empty becomes ``UNKNOWN``."""
    v = F.upper(stripped(c))
    return F.when(v.isNull() | (v == F.lit("")), F.lit("UNKNOWN")).otherwise(v)


def known_tail(c) -> Column:
    """True for a tail number that identifies an aircraft (not NULL, '' or '0')."""
    t = _col(c)
    return t.isNotNull() & ~t.isin("", "0")
