"""Block or allow pages by their urls: listed rules first, mined token rules for the rest.

FP-growth finds combinations of url tokens (labels of the host, parts of the path) that
labelled pages share.  A combination becomes a rule when enough labelled pages hold it and
most of those are unwanted.  Each rule is filed under one of its tokens, its rarest, so a page
is compared only with the rules filed under a token of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UNWANTED = "label:unwanted"
#: Host, start of the path, verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-cased host and the path; both empty for a null url or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def listed_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits columns host and path, as a struct of rule and verdict.

    A rule fits its host and every subdomain of it, where the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [
        F.when(
            ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for host, path, verdict in ordered
    ]
    return F.coalesce(*fits)


def url_tokens() -> Column:
    """Distinct tokens of columns host and path; digits count as one sign, whatever they are."""
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host:"), t))
    steps = F.transform(F.split(F.translate("path", UPPER, LOWER), r"[/._-]+"), lambda t: F.concat(F.lit("path:"), t))
    named = F.transform(F.concat(labels, steps), lambda t: F.regexp_replace(t, r"\d+", "#"))
    return F.array_distinct(F.filter(named, lambda t: ~t.endswith(":")))


def mine_rules(pages: DataFrame, support: float, confidence: float) -> DataFrame:
    """``(tokens, key)`` of rules from ``pages`` with columns tokens and unwanted (boolean).

    ``support`` is the share of labelled pages that hold a rule's tokens and are unwanted,
    ``confidence`` the share of unwanted pages among those that hold them.
    """
    items = F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens"))
    baskets = pages.filter("unwanted IS NOT NULL").select(items.alias("items")).filter(F.size("items") > 0)
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    rules = model.associationRules.filter(F.array_contains("consequent", UNWANTED)).select(F.col("antecedent").alias("tokens"))
    each = rules.select("tokens", F.explode("tokens").alias("key")).join(single, "key")
    return each.groupBy("tokens").agg(F.min_by("key", F.struct("freq", "key")).alias("key"))


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    support: float = 0.002,
    confidence: float = 0.6,
) -> DataFrame:
    """``pages`` with host, path, the listed rule that decided (else null) and a verdict.

    ``pages`` needs page_id and url, ``labels`` page_id and a boolean ``unwanted``; null labels
    don't count, and with none at all only listed rules block.  A page that no listed rule fits
    is blocked if it holds all tokens of a mined rule.  Null and broken urls are allowed.
    Columns with the names of the results are replaced; repeated rows stay.
    """
    host, path = host_and_path()
    parsed = pages.withColumns({"host": host, "path": path})
    known = labels.groupBy("page_id").agg(F.max("unwanted").alias("unwanted"))
    labelled = parsed.select("page_id", url_tokens().alias("tokens")).join(known, "page_id")
    mined = mine_rules(labelled, support, confidence)
    urls = parsed.filter(listed_rule(rules).isNull()).select("host", "path").distinct()
    tokens = urls.withColumn("_own", url_tokens())
    met = tokens.select("host", "path", "_own", F.explode("_own").alias("key")).join(mined, "key")
    hits = met.filter(F.size(F.array_except("tokens", "_own")) == 0).select("host", "path").distinct().withColumn("_hit", F.lit(True))
    decided = parsed.withColumn("_listed", listed_rule(rules)).join(hits, ["host", "path"], "left")
    verdict = F.coalesce("_listed.verdict", F.when(F.col("_hit"), "block").otherwise("allow"))
    return decided.withColumns({"rule": F.col("_listed.rule"), "verdict": verdict}).drop("_listed", "_hit")


def unwanted_pages(labels: DataFrame) -> DataFrame:
    """Pages labelled as toxic or as poor are unwanted."""
    return labels.select(
        F.col("doc_id").alias("page_id"), ((F.coalesce("toxic", F.lit(0)) == 1) | (F.col("quality") == 0)).alias("unwanted")
    )
