"""Communities of a follow graph: groups linked more to each other than to the rest.

Modularity is the share of links inside communities, less what chance would give.  Every user
starts alone; in rounds, users move to the neighbouring community that raises it most.  Then each
community becomes one vertex of a smaller graph, and the same goes on there until nothing merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .graph import _simple_links, vertices

#: Rounds of moves on one graph at most, and the share of moving vertices below which they end.
ROUNDS, SETTLED = 5, 0.02


def _moved(arcs: DataFrame, members: DataFrame, twice_links: int, turn: int) -> DataFrame:
    """One round: ``members`` (id, community, weight) after about half of all vertices chose again.

    Only vertices whose turn it is move, drawn by a hash of id and ``turn``; if all did, neighbours
    would swap places for ever.  Equal gains go to the smaller community id.
    """
    links = arcs.filter("src <> dst").join(members.select(F.col("id").alias("dst"), "community"), "dst")
    near = links.select(F.col("src").alias("id"), "community", "n")
    stay = members.select("id", "community", F.lit(0).cast("bigint").alias("n"))
    near = near.unionByName(stay).groupBy("id", "community").agg(F.sum("n").alias("n"))
    totals = members.groupBy("community").agg(F.sum("weight").alias("total"))
    own = members.select("id", F.col("community").alias("now"), "weight")
    choice = near.join(own, "id").join(totals, "community")
    rest = F.col("total") - F.when(F.col("community") == F.col("now"), F.col("weight")).otherwise(0)
    gain = F.col("n") - F.col("weight").cast("double") * rest / float(twice_links)
    best = choice.groupBy("id", "now", "weight").agg(
        F.max(F.struct(gain.alias("gain"), (-F.col("community")).alias("c"))).alias("best"),
        F.max(F.when(F.col("community") == F.col("now"), gain)).alias("kept"),
    )
    moves = (F.col("best.gain") > F.col("kept") + 1e-9) & (F.xxhash64("id", F.lit(turn)) % 2 == 0)
    return best.select("id", F.when(moves, -F.col("best.c")).otherwise(F.col("now")).alias("community"), "weight", moves.alias("moved"))


def modularity(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """The modularity of a split (id, community_id) of the graph, links taken without direction."""
    links = _simple_links(edges)
    side = {c: communities.select(F.col("id").alias(c), F.col("community_id").alias(f"_{c}")) for c in "ab"}
    ends = links.join(side["a"], "a").join(side["b"], "b")
    degree = ends.select(F.explode(F.array("_a", "_b")).alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("d"))
    chance = degree.agg(F.sum(F.col("d").cast("double") * F.col("d")).alias("squares"), F.sum("d").alias("ends"))
    inside = ends.agg(F.avg((F.col("_a") == F.col("_b")).cast("int")).alias("inside"))
    return inside.crossJoin(chance).select((F.col("inside") - F.col("squares") / F.col("ends") / F.col("ends")).alias("modularity"))


def follow_communities(edges: DataFrame) -> DataFrame:
    """``(id, community_id)`` for every user; a community is named by its smallest id.

    Two users are linked when either follows the other.  Users move only to communities of
    neighbours, so a community never spans unconnected groups, and a user without links is alone.
    The order of ``edges`` makes no difference.
    """
    links = _simple_links(edges)
    arcs = links.toDF("src", "dst").union(links.select("b", "a"))
    arcs = written(arcs.withColumn("n", F.lit(1).cast("bigint")), "community-links")
    result = written(vertices(edges).select("id", F.col("id").alias("community")), "communities")
    twice_links, turn = arcs.count(), 0
    while twice_links:
        members = arcs.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("weight"))
        members = members.select("id", F.col("id").alias("community"), "weight")
        for _ in range(ROUNDS):
            turn += 1
            members = written(_moved(arcs, members, twice_links, turn), "community-members")
            moved, count = members.agg(F.count_if("moved"), F.count(F.lit(1))).first()
            if moved <= SETTLED * count:
                break
        merged = members.select("id", F.col("community").alias("new"))
        if merged.agg(F.count_distinct("new")).first()[0] == count:
            break
        result = result.join(merged.withColumnRenamed("id", "community"), "community", "left")
        result = written(result.select("id", F.coalesce("new", "community").alias("community")), "communities")
        ends = arcs.join(merged.select(F.col("id").alias("src"), F.col("new").alias("s")), "src")
        ends = ends.join(merged.select(F.col("id").alias("dst"), F.col("new").alias("d")), "dst")
        arcs = written(ends.groupBy(F.col("s").alias("src"), F.col("d").alias("dst")).agg(F.sum("n").alias("n")), "community-links")
    names = result.groupBy("community").agg(F.min("id").alias("community_id"))
    return result.join(names, "community").select("id", "community_id")
