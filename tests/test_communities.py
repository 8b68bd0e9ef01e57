"""Communities: quality on the shared follow graph, and small made-up graphs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meridian.operators.communities import follow_communities, modularity
from meridian.operators.graph import build_edges, connected_groups, vertices
from meridian.sources.readers import load

from .conftest import tables_dir


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_on_the_follow_graph(spark, scale):
    lines = load(spark, tables_dir(scale), "social_dump")
    edges = build_edges(lines)
    found = follow_communities(edges).cache()
    assert sorted(r["id"] for r in found.collect()) == sorted(r["id"] for r in vertices(edges).collect())
    assert modularity(edges, found).first()[0] >= 0.15
    groups = found.join(connected_groups(edges), "id").groupBy("community_id")
    assert groups.agg(F.count_distinct("group_id").alias("n"), F.min("id").alias("id")).filter("n > 1 OR id <> community_id").isEmpty()
    other_order = follow_communities(build_edges(lines.orderBy(F.xxhash64("line")).repartition(5)))
    assert sorted(other_order.collect()) == sorted(found.collect())


def test_cliques_joined_by_single_links(spark):
    cliques = [[10 * c + i for i in range(6)] for c in range(5)]
    pairs = [(a, b) for c in cliques for a in c for b in c if a < b] + [(c[0], d[1]) for c, d in zip(cliques, cliques[1:])]
    random.Random(1).shuffle(pairs)
    edges = _edges(spark, [*pairs, (99, 99), *pairs[:4]])
    got = {r["id"]: r["community_id"] for r in follow_communities(edges).collect()}
    assert got == {i: c[0] for c in cliques for i in c} | {99: 99}


def test_modularity_of_a_known_split(spark):
    edges = _edges(spark, [(1, 2), (2, 1), (3, 4), (2, 3), (4, 4)])
    split = _edges(spark, [(1, 1), (2, 1), (3, 3), (4, 3)]).toDF("id", "community_id")
    assert modularity(edges, split).first()[0] == pytest.approx(2 / 3 - 2 * (3 / 6) ** 2)


def test_no_links(spark):
    assert follow_communities(_edges(spark, [])).count() == 0
    assert [tuple(r) for r in follow_communities(_edges(spark, [(5, 5)])).collect()] == [(5, 5)]
