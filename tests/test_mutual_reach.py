"""Strongly connected groups against plain reachability on random follow graphs."""

from __future__ import annotations

import random

from meridian.operators.mutual_reach import strongly_connected_groups


def _plain(edges: list[tuple]) -> dict[int, int]:
    users = {u for e in edges for u in e}
    reach = {u: {u} for u in users}
    while True:
        grown = {u: reach[u].union(*(reach[b] for a, b in edges if a in reach[u])) for u in users}
        if grown == reach:
            return {u: min(v for v in reach[u] if u in reach[v]) for u in users}
        reach = grown


def test_equals_plain_reachability(spark):
    rng = random.Random(11)
    # Two random graphs and a ring with side branches, apart from each other.
    edges = [(rng.randint(first, first + 59), rng.randint(first, first + 59)) for first, n in ((100, 50), (200, 90)) for _ in range(n)]
    edges += [(i, i % 12 + 1) for i in range(1, 13)] + [(12, 20), (20, 21), (21, 20), (21, 30), (31, 1), (7, 7), (40, 40)]
    for way in (edges, [(b, a) for a, b in edges]):
        table = spark.createDataFrame([(*e, 1) for e in way], "src long, dst long, weight long")
        assert {r["id"]: r["group_id"] for r in strongly_connected_groups(table).collect()} == _plain(edges)


def test_no_cycles_and_no_edges(spark):
    chain = spark.createDataFrame([(1, 2), (2, 3), (3, 3)], "src long, dst long")
    assert {tuple(r) for r in strongly_connected_groups(chain).collect()} == {(1, 1), (2, 2), (3, 3)}
    assert strongly_connected_groups(chain.limit(0)).count() == 0
