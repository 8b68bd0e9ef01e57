"""The follow graph: parsing the console dump, degrees, PageRank, components, triangles.

The graph is two DataFrames: ``edges(src, dst, weight)`` with one row per distinct ordered
pair, and ``vertices(id)``.  Iterative algorithms run as DataFrame joins and aggregates;
each round's state is checkpointed to the session's checkpoint folder (a reliable, shared
location), so the plan does not grow with the number of rounds and a lost executor costs
at most one round of recomputation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, remove_own_folder, work_dir, written

# A follow line: digits, optional spaces or tabs, a pipe, optional spaces or tabs, digits,
# with any surrounding white space.
EDGE_LINE = r"^\s*([0-9]+)[ \t]*\|[ \t]*([0-9]+)\s*$"


def parse_follow_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """One (src, dst) row per follow line; headers, footers and malformed lines drop out.

    Ids too long for a 64-bit integer are not follows and drop out as well.
    """
    m = lines.select(
        F.regexp_extract(column, EDGE_LINE, 1).alias("_s"),
        F.regexp_extract(column, EDGE_LINE, 2).alias("_d"),
    ).filter(F.col("_s") != "")
    return m.select(
        F.expr("try_cast(_s AS BIGINT)").alias("src"),
        F.expr("try_cast(_d AS BIGINT)").alias("dst"),
    ).filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def build_edges(lines: DataFrame, column: str = "line") -> DataFrame:
    """Weighted edges: one row per distinct (src, dst), weight = number of its lines."""
    return parse_follow_lines(lines, column).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight")
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def user_degrees(edges: DataFrame) -> DataFrame:
    """Distinct and weighted in- and out-degree of every vertex, in one aggregation."""
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    w = F.col("weight").cast("bigint")
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), one.alias("od"), z.alias("idg"),
                         w.alias("ow"), z.alias("iw")),
                F.struct(F.col("dst").alias("id"), z.alias("od"), one.alias("idg"),
                         z.alias("ow"), w.alias("iw")),
            )
        )
    )
    return ends.groupBy("id").agg(
        F.sum("od").alias("out_degree"), F.sum("idg").alias("in_degree"),
        F.sum("ow").alias("out_weight"), F.sum("iw").alias("in_weight"),
    )


def most_active_user(edges: DataFrame) -> DataFrame:
    """The id following the most distinct accounts (ties to the smaller id)."""
    return (
        edges.groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
        .orderBy(F.col("out_degree").desc(), F.col("id").asc())
        .limit(1)
    )


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """Number of vertices per distinct out-degree (0 for users only followed)."""
    return (
        user_degrees(edges)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("out_degree")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b that follow each other.

    Each non-loop edge is keyed by its unordered pair; a pair seen in both directions has
    two distinct edges.  One aggregation, no self-join.
    """
    pairs = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b")
    )
    return (
        pairs.groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == 2)
        .select("user_a", "user_b")
    )


def approx_follower_counts(follows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct followers per vertex; 0 for the unfollowed.

    ``follows`` may repeat a (src, dst) pair: the sketch ignores repeats, so they needn't be
    removed first.  A vertex's own follows add a NULL, which the sketch ignores too.
    """
    ends = follows.select(
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("id"), F.col("src").alias("follower")),
                F.struct(F.col("src").alias("id"), F.lit(None).cast("bigint").alias("follower")),
            )
        )
    )
    return ends.groupBy("id").agg(F.approx_count_distinct("follower", rsd).alias("followers"))


# ---------------------------------------------------------------------------
# Iterative algorithms


def _persist_round(df: DataFrame) -> DataFrame:
    """Materialise one round's state to the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Edges of one source that a task should get.
EDGES_PER_BLOCK = 1_000_000
#: Two-step paths that a task should count, and follows that it should know for that.
PATHS_PER_BLOCK, FOLLOWS_PER_PART = 150_000_000, 2_000_000
#: Paths and users that a task looks at together.
PATHS_AT_ONCE, USERS_AT_ONCE = 1 << 18, 1 << 16


def pagerank(
    edges: DataFrame,
    reset: float = 0.15,
    tol: float = 1e-4,
    rounds_per_job: int = 4,
) -> DataFrame:
    """PageRank of every vertex on the distinct edges (weights ignored, loops kept).

    ``r(v) = reset + (1 - reset) * sum over u -> v of r(u) / outdeg(u)``, starting from 1;
    vertices without out-edges pass nothing on.  Rounds run until the first round in which
    no rank moves by more than ``tol``; its ranks are then scaled to sum to the number of
    vertices.

    The edge table, with each edge's share ``1 / outdeg(src)``, is hash-partitioned by
    ``src`` and block once and checkpointed.  A source has a block per ``EDGES_PER_BLOCK``
    edges, and its rank is sent to each, so no task gets all edges of a huge one.  A round joins the shares with the ranks, sums them per
    destination (partially, before the shuffle) and joins the sums to the previous ranks.
    ``rounds_per_job`` rounds are chained in one plan whose output keeps every round's
    ranks as columns, while observed metrics collect each round's largest move; the
    output is written as a table in this run's checkpoint folder.  So a group of rounds is
    one job, the next group starts from a plan without lineage, a lost executor costs at
    most one group, and the result is exactly that of the first converged round.  Rounds
    go on until that one: ranks converge geometrically.
    """
    spark = edges.sparkSession
    n_part = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")).withColumn(
        "blocks", F.ceil(F.col("_deg") / EDGES_PER_BLOCK).cast("int")
    )
    shares = _persist_round(
        links.join(outdeg, "src")
        .select("src", F.pmod(F.xxhash64("dst"), "blocks").cast("int").alias("block"), "dst",
                (F.lit(1.0) / F.col("_deg")).alias("share"))
        .repartition(n_part, "src", "block")
    )
    damping = 1.0 - reset
    per_job = max(1, rounds_per_job)

    def one_round(state: DataFrame, prev: str, new: str) -> DataFrame:
        contrib = (
            shares.join(state.select(
                F.col("id").alias("src"), F.col(prev).alias("_r"),
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            ), ["src", "block"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("_r") * F.col("share")).alias("_in"))
        )
        rank = F.lit(reset) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
        return state.join(contrib, "id", "left").withColumn(new, rank).drop("_in")

    folder = work_dir(spark, "pagerank")
    ids = vertices(links).join(outdeg.select(F.col("src").alias("id"), "blocks"), "id", "left")
    state = _persist_round(ids.select("id", F.coalesce("blocks", F.lit(1)).alias("blocks"))).withColumn("r0", F.lit(1.0))
    spent = None
    done = 0
    while True:
        cols = [f"r{i}" for i in range(per_job + 1)]
        step = state
        for i in range(1, per_job + 1):
            step = one_round(step, cols[i - 1], cols[i])
        watch = Observation(f"pagerank_rounds_{done + per_job}")
        moves = [F.max(F.abs(F.col(cols[i]) - F.col(cols[i - 1]))).alias(f"m{i}") for i in range(1, per_job + 1)]
        path = f"{folder}/rounds={done + per_job}"
        step.observe(watch, *moves).select("id", "blocks", *cols[1:]).write.parquet(path)
        metrics = watch.get
        if spent is not None:
            remove_own_folder(spark, spent)
        spent = path
        ranked = spark.read.parquet(path)
        first = next(
            (i for i in range(1, per_job + 1)
             if metrics[f"m{i}"] is None or metrics[f"m{i}"] <= tol),
            None,
        )
        if first is not None:
            ranks = ranked.select("id", F.col(cols[first]).alias("rank"))
            break
        done += per_job
        state = ranked.select("id", "blocks", F.col(cols[-1]).alias("r0"))
    total = ranks.agg(F.sum("rank").alias("t"), F.count(F.lit(1)).alias("n")).first()
    if not total["n"]:
        return ranks
    scale = float(total["n"]) / float(total["t"])
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def pagerank_highest(edges: DataFrame, tol: float = 1e-4) -> DataFrame:
    """The vertex with the highest rank; ranks equal to four decimals tie to the smaller id."""
    return (
        pagerank(edges, tol=tol)
        .orderBy(F.round("rank", 4).desc(), F.col("id").asc())
        .limit(1)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``links(src, dst)`` -> ``(id, component_id)``.

    ``component_id`` is the smallest id reachable; every id at either end of a link gets one
    row, self-links included.  Large-star and small-star steps alternate: the first hangs
    each vertex's larger neighbours on its smallest neighbour, the second joins the smaller
    ones.  The links shrink to one star per component in about log2(n) rounds squared at
    worst and a handful in practice, whatever the order of ids along a chain.  A round is
    aggregates (partial first) and a join with one row per vertex on one side, so the links
    of a hub can be split by skew-join handling.  Each round is checkpointed.
    """
    ids = vertices(links)
    stars = _persist_round(
        links.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    before = _fingerprint(stars)
    while before[0]:
        stars = _persist_round(_small_star(_large_star(stars)))
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return ids.join(stars.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("component_id")
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free hash of them."""
    h = F.xxhash64("src", "dst")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.bitwiseAND(0xFFFFFFFF))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    return both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("_m"))
    hung = links.join(least, "src").filter("dst != _m").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return hung.union(least.select("src", F.col("_m").alias("dst"))).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Weakly connected groups, each vertex labelled by the smallest id of its group."""
    return connected_components(edges.select("src", "dst")).withColumnRenamed("component_id", "group_id")


def _simple_links(edges: DataFrame) -> DataFrame:
    """Undirected simple graph: one (a, b) row with a < b per linked pair, loops dropped."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles of the undirected simple graph containing each vertex (0 when none).

    Each link is oriented from the endpoint of lower (degree, id) to the higher one.  Then
    every vertex has at most about sqrt(2m) out-links, and the two-step paths
    ``u -> v -> w`` found by one equi-join number O(m^1.5) in total, the bound that keeps
    hubs from dominating.  A path closes a triangle when ``u -> w`` is also a link; each
    triangle is found exactly once.
    """
    links = _simple_links(edges)
    deg = links.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(
        F.count(F.lit(1)).alias("deg")
    )
    da = deg.select(F.col("v").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("deg").alias("db"))
    ranked = links.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _persist_round(
        ranked.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        )
    )
    first = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    second = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    triangles = first.join(second, "y").join(closing, ["x", "z"], "left_semi")
    per_vertex = (
        triangles.select(F.explode(F.array("x", "y", "z")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return vertices(edges).join(per_vertex, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


def follow_suggestions(edges: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts per user, ranked by how many of the user's follows follow them.

    Two-step paths ``u -> w -> v`` are far more than follows, so they are never rows of a table.
    Users ``u`` are dealt to blocks and accounts ``v`` to parts.  For a block and a part, one task
    gets the follows of the block's users and, for every account that they follow, the list of
    those it follows in the part.  It counts the paths of some users at a time and returns the
    best ``k`` candidates of each.  So what is moved grows with the follows and the number of
    blocks, and no task holds much more than ``FOLLOWS_PER_PART`` list entries.
    """
    follows = edges.select("src", "dst").distinct().filter(F.col("src") != F.col("dst"))
    links = written(follows, "follows")
    ends = links.select(F.inline(F.array(
        F.struct(F.col("dst").alias("w"), F.lit(1).alias("into"), F.lit(0).alias("out")),
        F.struct(F.col("src").alias("w"), F.lit(0).alias("into"), F.lit(1).alias("out")),
    )))
    degrees = ends.groupBy("w").agg(F.sum("into").alias("into"), F.sum("out").alias("out"))
    n_links, n_paths = degrees.agg(F.sum("out"), F.sum(F.col("into").cast("double") * F.col("out"))).first()
    parts = math.ceil((n_links or 1) / FOLLOWS_PER_PART)
    blocks = max(parts, math.ceil((n_paths or 1) / parts / PATHS_PER_BLOCK))

    block = F.pmod(F.xxhash64("src"), F.lit(blocks)).alias("block")
    first = links.select(
        block, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"),
        F.col("src").alias("u"), F.col("dst").alias("w"),
    )
    lists = links.groupBy(F.col("src").alias("w"), F.pmod(F.xxhash64("dst"), F.lit(parts)).alias("part")).agg(
        F.sort_array(F.collect_list("dst")).alias("vs")
    )
    second = links.select(block, F.col("dst").alias("w")).distinct().join(lists, "w").select("block", "part", "w", "vs")
    best = first.groupBy("block", "part").cogroup(second.groupBy("block", "part")).applyInArrow(
        lambda follows, lists: _best_candidates(follows, lists, k), "user_id bigint, suggested_id bigint, via bigint"
    )
    w = Window.partitionBy("user_id").orderBy(F.col("via").desc(), F.col("suggested_id").asc())
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _best_candidates(follows: pa.Table, lists: pa.Table, k: int) -> pa.Table:
    """For each user ``u`` of ``follows(u, w)``, the ``k`` accounts that most lists of its ``w`` hold.

    ``lists(w, vs)`` has a row per account.  The user and what it follows are no candidates.
    """
    u, w = follows["u"].to_numpy(), follows["w"].to_numpy()
    order = np.argsort(u)
    users, user = np.unique(u[order], return_inverse=True)
    w = w[order]
    ids, codes = np.unique(pc.list_flatten(lists["vs"]).to_numpy(), return_inverse=True)
    size = max(1, len(ids))

    def find(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(among, wanted)
        return at, np.append(among, 0)[at] == np.where(at < len(among), wanted, 1)

    by_id = np.argsort(lists["w"].to_numpy())
    lengths = pc.list_value_length(lists["vs"]).to_numpy().astype(np.int64)
    begins = (np.cumsum(lengths) - lengths)[by_id]
    at, there = find(lists["w"].to_numpy()[by_id], w)
    steps = np.where(there, np.append(lengths[by_id], 0)[at], 0)
    begins = np.append(begins, 0)[at]
    # What is no candidate, numbered like the paths below.
    barred = []
    for owner, account in ((user, w), (np.arange(len(users)), users)):
        code, known = find(ids, account)
        barred.append(owner[known] * size + code[known])
    barred = np.sort(np.concatenate(barred))

    found = []
    first = np.append(np.searchsorted(user, np.arange(len(users))), len(user))
    so_far = np.append(0, np.cumsum(steps))[first]
    low = 0
    while low < len(users):
        high = int(np.searchsorted(so_far, so_far[low] + PATHS_AT_ONCE, "right")) - 1
        high = min(max(high, low + 1), low + USERS_AT_ONCE, len(users))
        own = slice(first[low], first[high])
        n = steps[own]
        place = np.arange(n.sum()) + np.repeat(begins[own] - (np.cumsum(n) - n), n)
        number = np.int32 if (high - low) * size < 2**31 else np.int64
        pairs = np.sort(np.repeat(((user[own] - low) * size).astype(number), n) + codes[place].astype(number))
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        via, pairs = np.diff(np.append(new, len(pairs))), pairs[new]
        no = barred[slice(*np.searchsorted(barred, [low * size, high * size]))] - low * size
        at, there = find(pairs, no)
        stay = np.ones(len(pairs), bool)
        stay[at[there]] = False
        via, pairs = via[stay], pairs[stay].astype(np.int64)
        # Candidates with one path are out where k others have more.
        start = np.searchsorted(pairs, np.arange(high - low + 1) * size)
        more = via > 1
        few = np.diff(np.append(0, np.cumsum(more))[start]) < k
        stay = more | np.repeat(few, np.diff(start))
        via, pairs = via[stay], pairs[stay]
        if len(pairs):
            # By user, most paths first, then by account, all in one number.
            most = int(via.max()) + 1
            ranked = np.sort((pairs // size * most + (most - 1 - via)) * size + pairs % size)
            owner = ranked // size // most
            start = np.searchsorted(owner, np.arange(high - low))
            ranked = ranked[np.arange(len(ranked)) - start[owner] < k]
            owner, fewer = np.divmod(ranked // size, most)
            found.append((users[low + owner], ids[ranked % size], most - 1 - fewer))
        low = high
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("user_id", "suggested_id", "via"), columns, strict=True)))


def follower_reach_two_hops(edges: DataFrame, top: int = 100) -> DataFrame:
    """For the ``top`` most-followed vertices: direct followers and users within two steps.

    The target list is at most ``top`` rows, so it is broadcast; the one-step followers of
    the targets are then joined to their own followers to find the two-step ones.
    """
    links = edges.select("src", "dst").distinct()
    indeg = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("_in"))
    targets = F.broadcast(
        indeg.orderBy(F.col("_in").desc(), F.col("id").asc()).limit(top).select("id")
    )
    into = links.join(targets, links["dst"] == targets["id"], "left_semi").select(
        F.col("src").alias("w"), F.col("dst").alias("t")
    )
    one = into.select(F.col("w").alias("u"), "t")
    two = links.select(F.col("src").alias("u"), F.col("dst").alias("w")).join(into, "w").select("u", "t")
    reached = one.withColumn("_direct", F.lit(True)).unionByName(
        two.withColumn("_direct", F.lit(False))
    ).filter(F.col("u") != F.col("t"))
    per_pair = reached.groupBy("t", "u").agg(F.max("_direct").alias("_direct"))
    counts = per_pair.groupBy(F.col("t").alias("id")).agg(
        F.count_if(F.col("_direct")).alias("direct"), F.count(F.lit(1)).alias("reach")
    )
    return targets.join(counts, "id", "left").select(
        "id",
        F.coalesce(F.col("direct"), F.lit(0)).cast("bigint").alias("direct"),
        F.coalesce(F.col("reach"), F.lit(0)).cast("bigint").alias("reach"),
    )
