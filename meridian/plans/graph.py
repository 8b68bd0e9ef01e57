"""Social-graph jobs: parse the follow dump from a folder, then analyse the graph.

The ``*_SQL`` constants state each job's result in SQL (DuckDB dialect, over a
``social_dump`` view); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import communities, mutual_reach
from ..operators import graph as ops
from ..sources.readers import load


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return ops.build_edges(load(spark, tables, "social_dump"))


def social_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    return _edges(spark, tables)


def social_graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    return ops.vertices(_edges(spark, tables))


def user_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return ops.user_degrees(_edges(spark, tables))


def most_active_user(spark: SparkSession, tables: str) -> DataFrame:
    return ops.most_active_user(_edges(spark, tables))


def out_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return ops.out_degree_distribution(_edges(spark, tables))


def mutual_follows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.mutual_follows(_edges(spark, tables))


def pagerank_highest(spark: SparkSession, tables: str) -> DataFrame:
    return ops.pagerank_highest(_edges(spark, tables))


def pagerank_all_users(spark: SparkSession, tables: str) -> DataFrame:
    return ops.pagerank(_edges(spark, tables))


def connected_groups(spark: SparkSession, tables: str) -> DataFrame:
    return ops.connected_groups(_edges(spark, tables))


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.triangle_counts(_edges(spark, tables))


def follow_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    return ops.follow_suggestions(_edges(spark, tables), 5)


def follower_reach_two_hops(spark: SparkSession, tables: str) -> DataFrame:
    return ops.follower_reach_two_hops(_edges(spark, tables), 100)


def approx_follower_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.approx_follower_counts(ops.parse_follow_lines(load(spark, tables, "social_dump")))


_LINE = r"'^\s*([0-9]+)[ \t]*\|[ \t]*([0-9]+)\s*$'"

# Parsed follow lines, distinct weighted edges and vertices, shared by the graph SQL.
GRAPH_CTE = f"""
WITH p AS (
  SELECT TRY_CAST(regexp_extract(line, {_LINE}, 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(line, {_LINE}, 2) AS BIGINT) AS dst
  FROM social_dump WHERE regexp_matches(line, {_LINE})),
e AS (SELECT src, dst, count(*) AS weight FROM p
      WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
"""

EDGES_SQL = GRAPH_CTE + "SELECT src, dst, weight FROM e"

VERTICES_SQL = GRAPH_CTE + "SELECT id FROM v"

USER_DEGREES_SQL = GRAPH_CTE + """
SELECT v.id,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
       coalesce((SELECT sum(weight) FROM e WHERE e.src = v.id), 0)::BIGINT AS out_weight,
       coalesce((SELECT sum(weight) FROM e WHERE e.dst = v.id), 0)::BIGINT AS in_weight
FROM v
"""

MOST_ACTIVE_USER_SQL = GRAPH_CTE + """
SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src
ORDER BY out_degree DESC, id LIMIT 1
"""

OUT_DEGREE_HISTOGRAM_SQL = GRAPH_CTE + """
, d AS (SELECT v.id, count(e.dst) AS out_degree FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id)
SELECT out_degree, count(*) AS users FROM d GROUP BY out_degree
"""

MUTUAL_FOLLOWS_SQL = GRAPH_CTE + """
SELECT a.src AS user_a, a.dst AS user_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

TRIANGLE_COUNTS_SQL = GRAPH_CTE + """
, l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT l1.a AS x, l1.b AS y, l2.b AS z FROM l l1 JOIN l l2 ON l1.b = l2.a
      JOIN l l3 ON l3.a = l1.a AND l3.b = l2.b),
m AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
SELECT v.id, count(m.id) AS triangles FROM v LEFT JOIN m ON m.id = v.id GROUP BY v.id
"""

FOLLOW_SUGGESTIONS_SQL = GRAPH_CTE + """
, c AS (
  SELECT a.src AS u, b.dst AS v, count(DISTINCT a.dst) AS via
  FROM e a JOIN e b ON b.src = a.dst
  WHERE a.dst <> a.src AND b.dst <> a.dst AND b.dst <> a.src
    AND NOT EXISTS (SELECT 1 FROM e f WHERE f.src = a.src AND f.dst = b.dst)
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY via DESC, v) AS rank FROM c)
SELECT u AS user_id, v AS suggested_id, via, rank::INTEGER AS rank FROM r WHERE rank <= 5
"""

FOLLOWER_REACH_SQL = GRAPH_CTE + """
, t AS (SELECT dst AS id FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 100),
r AS (
  SELECT e.dst AS t, e.src AS u, true AS direct FROM e JOIN t ON e.dst = t.id
  UNION ALL
  SELECT b.dst, a.src, false FROM e a JOIN e b ON a.dst = b.src JOIN t ON b.dst = t.id),
q AS (SELECT t, u, bool_or(direct) AS direct FROM r WHERE u <> t GROUP BY t, u)
SELECT t.id, count(*) FILTER (WHERE q.direct) AS direct, count(q.u) AS reach
FROM t LEFT JOIN q ON q.t = t.id GROUP BY t.id
"""


def follow_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of users that are linked more to each other than to the rest."""
    return communities.follow_communities(_edges(spark, tables))


def strongly_connected_groups(spark: SparkSession, tables: str) -> DataFrame:
    return mutual_reach.strongly_connected_groups(_edges(spark, tables))


STRONG_GROUPS_SQL = GRAPH_CTE.replace("WITH p", "WITH RECURSIVE p") + """
, r AS (SELECT id, id AS other FROM v UNION SELECT r.id, e.dst FROM r JOIN e ON e.src = r.other)
SELECT a.id, min(a.other) AS group_id FROM r a JOIN r b ON b.id = a.other AND b.other = a.id GROUP BY a.id
"""
