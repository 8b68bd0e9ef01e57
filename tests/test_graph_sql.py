"""Graph jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from meridian.plans import graph as plans

from .conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.social_graph_edges, plans.EDGES_SQL),
    (plans.social_graph_vertices, plans.VERTICES_SQL),
    (plans.user_degrees, plans.USER_DEGREES_SQL),
    (plans.most_active_user, plans.MOST_ACTIVE_USER_SQL),
    (plans.out_degree_distribution, plans.OUT_DEGREE_HISTOGRAM_SQL),
    (plans.mutual_follows, plans.MUTUAL_FOLLOWS_SQL),
    (plans.triangle_counts, plans.TRIANGLE_COUNTS_SQL),
    (plans.follow_suggestions, plans.FOLLOW_SUGGESTIONS_SQL),
    (plans.follower_reach_two_hops, plans.FOLLOWER_REACH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
