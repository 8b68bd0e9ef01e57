"""Groups of users in which everyone reaches everyone else along follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .graph import vertices


def _on_cycles(links: DataFrame) -> DataFrame:
    """``links`` without those of users that nobody leads to or that lead to nobody, once over."""
    starts, ends = links.select(F.col("src").alias("dst")), links.select(F.col("dst").alias("src"))
    return links.join(ends.distinct(), "src", "left_semi").join(starts.distinct(), "dst", "left_semi").select("src", "dst")


def _least_reached(links: DataFrame) -> DataFrame:
    """Per user: the smallest id that leads to it (``up``) and the smallest it leads to (``down``).

    Only users whose values fell in one step tell their neighbours in the next.  There are as many
    steps as the longest of the shortest paths that carry a value.
    """
    ways = links.select(F.col("src").alias("id"), F.col("dst").alias("to"), F.lit(True).alias("forward")).union(
        links.select("dst", "src", F.lit(False))
    )
    ways = written(ways, "follow-ways")
    known = vertices(links).select("id", F.col("id").alias("up"), F.col("id").alias("down"), F.lit(True).alias("fell"))
    known = written(known, "least-reached")
    while not known.filter("fell").isEmpty():
        told = ways.join(known.filter("fell"), "id").groupBy(F.col("to").alias("id")).agg(
            F.min(F.when(F.col("forward"), F.col("up"))).alias("_up"), F.min(F.when(~F.col("forward"), F.col("down"))).alias("_down")
        )
        fell = F.coalesce(F.col("_up") < F.col("up"), F.lit(False)) | F.coalesce(F.col("_down") < F.col("down"), F.lit(False))
        known = known.join(told, "id", "left").select(
            "id", F.least("up", "_up").alias("up"), F.least("down", "_down").alias("down"), fell.alias("fell")
        )
        known = written(known, "least-reached")
    return known.drop("fell")


def strongly_connected_groups(edges: DataFrame) -> DataFrame:
    """The group of every user at either end of an edge: id, group_id (the group's smallest id).

    Each round finds the smallest id that leads to a user and the smallest that it leads to.  If both
    are one id, the user is in that id's group.  Other users share a group only if both values agree,
    so follows between users that differ are dropped, and the rest goes to the next round.  In every
    connected piece at least the group of the smallest id is settled per round.
    """
    everyone = vertices(edges)
    links = written(edges.filter("src != dst").select("src", "dst").distinct(), "follows")
    settled = None
    while True:
        before = links.count()
        while True:  # users outside all cycles go first, which is most of a follow graph
            links = written(_on_cycles(links), "follows")
            left = links.count()
            if left > 0.9 * before:
                break
            before = left
            if not left:
                break
        if not left:
            break
        reached = _least_reached(links)
        found = reached.filter("up = down").select("id", F.col("up").alias("group_id"))
        settled = found if settled is None else settled.union(found)
        open_ = reached.filter("up != down")
        ends = [open_.select(F.col("id").alias(c), F.col("up").alias(f"{c}_up"), F.col("down").alias(f"{c}_down")) for c in ("src", "dst")]
        links = links.join(ends[0], "src").join(ends[1], "dst").filter("src_up = dst_up AND src_down = dst_down")
        links = written(links.select("src", "dst"), "follows")
    if settled is None:
        return everyone.select("id", F.col("id").alias("group_id"))
    return everyone.join(settled, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
