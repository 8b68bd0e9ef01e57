"""Graph algorithms against independent Python computations and hand-made graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from meridian.operators import graph as ops
from meridian.plans import graph as plans

from .conftest import tables_dir


def _edges(spark, pairs):
    return ops.build_edges(spark.createDataFrame([(f" {a} | {b}",) for a, b in pairs], "line string"))


def _numpy_pagerank(edges, tol=1e-4):
    src = np.array([e[0] for e in edges])
    dst = np.array([e[1] for e in edges])
    ids = np.unique(np.concatenate([src, dst]))
    pos = {v: i for i, v in enumerate(ids)}
    s = np.array([pos[v] for v in src])
    d = np.array([pos[v] for v in dst])
    outdeg = np.bincount(s, minlength=len(ids)).astype(float)
    r = np.ones(len(ids))
    while True:
        contrib = np.bincount(d, weights=r[s] / outdeg[s], minlength=len(ids))
        new = 0.15 + 0.85 * contrib
        moved = np.abs(new - r).max()
        r = new
        if moved <= tol:
            break
    r = r * len(ids) / r.sum()
    return dict(zip(ids.tolist(), r.tolist()))


def test_pagerank_small_graph(spark):
    # 5 and 6 follow each other, 7 follows 5: r5 = 0.15 + 0.85 (r6 + r7), r6 = 0.15 + 0.85 r5, r7 = 0.15.
    edges = _edges(spark, [(5, 6), (6, 5), (7, 5)])
    ranks = {r["id"]: r["rank"] for r in ops.pagerank(edges).collect()}
    assert ranks[5] == pytest.approx(0.405 / 0.2775, abs=2e-3)
    assert ranks[6] == pytest.approx(0.15 + 0.85 * 0.405 / 0.2775, abs=2e-3)
    assert sum(ranks.values()) == pytest.approx(3.0)
    top = ops.pagerank_highest(edges).collect()
    assert top[0]["id"] == 5


def test_pagerank_matches_numpy_on_table(spark):
    edges = plans.social_graph_edges(spark, tables_dir("sf0.01"))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    # Both stop at the first round in which no rank moves by more than the tolerance.
    want = _numpy_pagerank(pairs)
    for per_job in (1, 4):
        got = {r["id"]: r["rank"] for r in ops.pagerank(edges, rounds_per_job=per_job).collect()}
        assert set(got) == set(want)
        assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert sum(got.values()) == pytest.approx(len(got))
    assert min(got.values()) > 0


def test_pagerank_empty_graph(spark):
    edges = _edges(spark, [])
    assert ops.pagerank_highest(edges).count() == 0


def _components(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_connected_groups_match_union_find(spark, scale):
    edges = plans.social_graph_edges(spark, tables_dir(scale))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    vertices = {v for p in pairs for v in p}
    want = _components(pairs, vertices)
    got = {r["id"]: r["group_id"] for r in ops.connected_groups(edges).collect()}
    assert got == want


def test_connected_groups_long_chain_and_loops(spark):
    pairs = [(i + 1, i) for i in range(1, 30)] + [(100, 100), (200, 201)]
    got = {r["id"]: r["group_id"] for r in ops.connected_groups(_edges(spark, pairs)).collect()}
    assert got[30] == 1 and got[100] == 100 and got[201] == 200


def test_triangles_small(spark):
    # Two triangles sharing the edge 1-2, a self-loop and a reverse duplicate.
    pairs = [(1, 2), (2, 3), (3, 1), (2, 4), (4, 1), (2, 1), (5, 5)]
    got = {r["id"]: r["triangles"] for r in ops.triangle_counts(_edges(spark, pairs)).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1, 5: 0}


def test_parse_ignores_malformed_lines(spark):
    # Made-up dump lines: headers, footers, malformed ids and padding variants.
    lines = [" first_user_id | second_user_id ", "---------------+-------", "  12 |\t 34 ",
             "5|6", "user_7 | 3", "4.5 | 2", " 7 | ", "(3 rows)", "", "12 | 34",
             "99999999999999999999 | 1", "1 | accounts_2", "\t8 | 8\t"]
    edges = ops.build_edges(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {(r["src"], r["dst"]): r["weight"] for r in edges.collect()}
    assert got == {(12, 34): 2, (5, 6): 1, (8, 8): 1}


def test_mutual_and_degrees_with_self_loop(spark):
    edges = _edges(spark, [(1, 2), (2, 1), (1, 1), (1, 2), (3, 1)])
    assert [tuple(r) for r in ops.mutual_follows(edges).collect()] == [(1, 2)]
    deg = {r["id"]: tuple(r)[1:] for r in ops.user_degrees(edges).collect()}
    assert deg[1] == (2, 3, 3, 3)
    assert deg[3] == (1, 0, 1, 0)


def test_suggestions_exclude_followed_and_self(spark):
    pairs = [(1, 2), (1, 3), (2, 4), (3, 4), (2, 1), (3, 5), (1, 5)]
    got = [tuple(r) for r in ops.follow_suggestions(_edges(spark, pairs)).orderBy("user_id", "rank").collect()]
    assert (1, 4, 2, 1) in got
    assert all(u != v for u, v, _, _ in got)
    assert not any(u == 1 and v in (2, 3, 5) for u, v, _, _ in got)


def test_suggestions_move_follows_and_not_paths(spark, monkeypatch):
    # 300 users follow account 0, which follows 300 others: 90,000 paths, which no task may pass on.
    pairs = [(i, 0) for i in range(1, 301)] + [(0, i) for i in range(301, 601)] + [(1, 301), (1, 302), (301, 303), (302, 304), (301, 304)]
    monkeypatch.setattr(ops, "PATHS_PER_BLOCK", 10_000)
    monkeypatch.setattr(ops, "FOLLOWS_PER_PART", 200)
    monkeypatch.setattr(ops, "PATHS_AT_ONCE", 1000)
    found = ops.follow_suggestions(_edges(spark, pairs))
    plan = found._jdf.queryExecution().executedPlan().toString()
    got = {tuple(r) for r in found.collect()}
    want = {(u, v, 1, v - 300) for u in range(2, 301) for v in range(301, 306)}
    assert got == want | {(1, 304, 3, 1), (1, 303, 2, 2), *((1, v, 1, v - 302) for v in (305, 306, 307))}
    assert "FlatMapCoGroupsInArrow" in plan


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_connected_groups_long_chain_settles_in_few_rounds(spark, order, monkeypatch):
    ids = list(range(1, 601))
    if order == "descending":
        ids.reverse()
    if order == "shuffled":
        random.Random(5).shuffle(ids)
    rounds = []
    monkeypatch.setattr(ops, "_small_star", lambda links, f=ops._small_star: rounds.append(1) or f(links))
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = {r["id"]: r["component_id"] for r in ops.connected_components(links).collect()}
    assert set(got.values()) == {1} and len(got) == 600
    assert len(rounds) <= 15


def test_blocks_of_a_dominant_account_change_nothing(spark, monkeypatch):
    # Account 1 follows everyone and everyone follows it.
    pairs = [(1, i) for i in range(2, 60)] + [(i, 1) for i in range(2, 60)] + [(i, i + 1) for i in range(2, 59)]
    edges = _edges(spark, pairs)

    def results():
        ranks = {r["id"]: round(r["rank"], 9) for r in ops.pagerank(edges).collect()}
        return ranks, sorted(map(tuple, ops.follow_suggestions(edges, 3).collect()))

    whole = results()
    monkeypatch.setattr(ops, "EDGES_PER_BLOCK", 7)
    monkeypatch.setattr(ops, "PATHS_PER_BLOCK", 100)
    monkeypatch.setattr(ops, "FOLLOWS_PER_PART", 50)
    assert results() == whole
    want = _numpy_pagerank(pairs)
    assert max(abs(whole[0][k] - want[k]) for k in want) < 1e-8


def test_approx_follower_counts_ignore_repeats(spark):
    follows = _edges(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (3, 1)])
    assert {r["id"]: r["followers"] for r in ops.approx_follower_counts(follows).collect()} == {1: 1, 2: 3, 3: 0}
