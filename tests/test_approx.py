"""Approximate operators stay within their stated error bounds on the shared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.operators import flights as fops
from meridian.plans import flights as fplans
from meridian.plans import graph as gplans
from meridian.plans import places as pplans
from meridian.sources.readers import load

from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tails_within_ten_percent(spark, scale):
    flights = load(spark, tables_dir(scale), "flights")
    exact = {r[0]: r[1] for r in flights.groupBy("UniqueCarrier").agg(F.countDistinct("TailNum")).collect()}
    for r in fops.approx_distinct_tails_by_carrier(flights).collect():
        assert abs(r["tails"] - exact[r["carrier"]]) <= max(0.1 * exact[r["carrier"]], 2)


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v) - 1
    return any(abs(p - q * n) <= slack * n + 1 for p in range(lo, hi + 1))


def test_quantiles_within_rank_error(spark):
    folder = tables_dir("sf0.01")
    flights = load(spark, folder, "flights")
    by_origin = {}
    for r in flights.filter(F.col("ArrDelay").isNotNull()).select("Origin", "ArrDelay").collect():
        by_origin.setdefault(r[0], []).append(r[1])
    for r in fplans.approx_arr_delay_quantiles_by_origin(spark, folder).collect():
        vals = by_origin[r["Origin"]]
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _rank_ok(vals, v, q, 0.01)
    dist = [r[0] for r in flights.filter(F.col("Distance").isNotNull()).select("Distance").collect()]
    med = fplans.approx_distance_median(spark, folder).first()["median_distance"]
    assert _rank_ok(dist, med, 0.5, 0.001)


def test_follower_counts_within_bound(spark):
    folder = tables_dir("sf0.01")
    edges = gplans.social_graph_edges(spark, folder)
    exact = {r[0]: r[1] for r in edges.groupBy("dst").agg(F.countDistinct("src")).collect()}
    for r in gplans.approx_follower_counts(spark, folder).collect():
        e = exact.get(r["id"], 0)
        assert abs(r["followers"] - e) <= max(0.1 * e, 2)


def test_top_words_bounds(spark):
    folder = tables_dir("sf0.01")
    exact = {r["word"]: r["count"] for r in pplans.common_place_words(spark, folder).collect()}
    n = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    c100 = ordered[99] if len(ordered) >= 100 else 0
    got = {r["word"]: r["count"] for r in pplans.approx_top_place_words(spark, folder).collect()}
    assert len(got) <= 100
    assert all(abs(exact[w] - c) <= 0.001 * n for w, c in got.items())
    assert all(w in got for w, c in exact.items() if c > c100 + 0.002 * n)
