"""Near-duplicate vectors by range search on a pruned neighbour graph.

Vectors of one label are dealt to the nearest of a set of centroids, each to several, so
that cells overlap.  In every cell each vector gets a short list of neighbours: the nearest
first, skipping those that an earlier neighbour already leads to (robust pruning).  The lists
a vector has from different cells are united.  A search then walks greedily from the cell's
medoid to the vector's surroundings and from there spreads over every neighbour in range.
Cells too crowded for one task are compared exactly instead, in pairs of blocks.  All reported links
are verified in double precision.  An audit compares a sample with exact search and repeats the work
with more overlap while recall is too low.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_root
from .topk import finite

#: Vectors a cell is home to on average, most cells and most vectors to place centroids by.
CELL, CELLS, SAMPLE = 1500, 16_384, 50_000
DEGREE, BEAM, SLACK = 24, 16, 1.2
#: Members of a cell that one task searches; a cell with more is crowded.
CROWDED = 8192
#: Other vectors in range, the same with their copies (both -1 away from home), smallest linked id.
FOUND = "vec_id bigint, n_near bigint, n_links bigint, least_id bigint"
#: Vectors audited of those with and of those without links, and the least share of links to find.
AUDITED, RECALL = 500, 0.97


def unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def place_centroids(reps: DataFrame) -> dict[int, np.ndarray]:
    """Centroids of each label that fills more than one cell, from a bounded sample."""
    sizes = reps.groupBy("label").count().filter(F.col("count") > CELL).orderBy(F.desc("count")).limit(CELLS).collect()
    number = {r["label"]: min(CELLS, -(-r["count"] // CELL)) for r in sizes}
    if not number:
        return {}
    large = reps.filter(F.col("label").isin(list(number))).select("label", "embedding", F.xxhash64("vec_id").alias("h"))
    rows = large.orderBy("h").limit(SAMPLE).toPandas()
    out = {}
    for label, own in rows.groupby("label"):
        points = unit(own["embedding"])
        centres = points[: number[label]].copy()
        for _ in range(8):
            near = (points @ centres.T).argmax(axis=1)
            for c in range(len(centres)):
                if (near == c).any():
                    total = points[near == c].sum(axis=0)
                    centres[c] = total / max(np.linalg.norm(total), 1e-12)
        out[label] = centres
    return out


def _assign(centroids: dict[int, np.ndarray], overlap: int) -> Callable:
    """Each vector's nearest cells; the first is its home."""
    def cells(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        out = [[0]] * len(labels)
        for label, at in labels.groupby(labels).indices.items():
            if label in centroids:
                score = unit(vectors.iloc[at]) @ centroids[label].T
                for i, near in zip(at, np.argsort(-score, axis=1)[:, :overlap].tolist(), strict=True):
                    out[i] = near
        return pd.Series(out)

    return cells


def prune(points: np.ndarray, degree: int, rng: np.random.Generator) -> np.ndarray:
    """Neighbour lists (padded with the row itself) of up to ``degree`` members each."""
    n = len(points)
    lists = np.repeat(np.arange(n)[:, None], degree, axis=1)
    nearest = min(2 * degree, n - 1)
    far = rng.integers(0, n, 8)
    block = max(1, min(512, 4_000_000 // (nearest + len(far)) ** 2))  # bounds the distances held at once
    for start in range(0, n, block):
        own = np.arange(start, min(n, start + block))
        score = points[own] @ points.T
        score[np.arange(len(own)), own] = -2
        near = np.argpartition(-score, nearest - 1, axis=1)[:, :nearest] if nearest else np.empty((len(own), 0), int)
        pool = np.hstack([near, np.broadcast_to(far, (len(own), len(far)))])
        away = 1 - np.take_along_axis(score, pool, axis=1)
        order = np.argsort(away, axis=1, kind="stable")
        pool, away = np.take_along_axis(pool, order, axis=1), np.take_along_axis(away, order, axis=1)
        members = points[pool]
        between = 1 - members @ members.transpose(0, 2, 1)
        left = pool != own[:, None]
        for slot in range(degree):
            some = np.flatnonzero(left.any(axis=1))
            if not len(some):
                break
            first = left[some].argmax(axis=1)
            chosen = pool[some, first]
            lists[own[some], slot] = chosen
            left[some] &= (SLACK * between[some, first] > away[some]) & (pool[some] != chosen[:, None])
    return lists


def _build(degree: int, least: float) -> Callable:
    """Neighbour lists of a cell; neighbours in range also list the vector in return."""
    def build(cell: pd.DataFrame) -> pd.DataFrame:
        ids, points = cell["vec_id"].to_numpy(), unit(cell["embedding"])
        lists = prune(points, degree, np.random.default_rng(len(ids)))
        parts = [slice(i, i + 512) for i in range(0, len(ids), 512)]
        near = np.vstack([np.einsum("ijk,ik->ij", points[lists[p]], points[p]) >= least for p in parts])
        back, slot = np.nonzero(near)
        return pd.DataFrame({"vec_id": np.append(ids, ids[lists[back, slot]]), "near": [*ids[lists], *ids[back][:, None]]})

    return build


def in_range(query: np.ndarray, own: int, medoid: int, points: np.ndarray, lists: list[np.ndarray], least: float) -> np.ndarray:
    """Members with a cosine of ``least`` or more to ``query`` that the search reaches."""
    seen = np.zeros(len(points), bool)
    seen[[medoid, own]] = True
    beam = np.array([medoid, own])
    score = points[beam] @ query
    open_ = np.ones(len(beam), bool)
    found = [beam[score >= least]]
    while open_.any() and not (score[open_].max() >= least):
        best = np.flatnonzero(open_)[score[open_].argmax()]
        open_[best] = False
        new = lists[beam[best]]
        new = new[~seen[new]]
        seen[new] = True
        more = points[new] @ query
        found.append(new[more >= least])
        beam, score, open_ = np.append(beam, new), np.append(score, more), np.append(open_, np.ones(len(new), bool))
        top = np.argsort(-score, kind="stable")[:BEAM]
        beam, score, open_ = beam[top], score[top], open_[top]
    edge = np.unique(np.concatenate(found))
    reached = [edge]
    while len(edge):
        new = np.concatenate([lists[i] for i in edge])
        new = np.flatnonzero(np.bincount(new[~seen[new]], minlength=1)) if len(new) else new
        seen[new] = True
        edge = new[points[new] @ query >= least]
        reached.append(edge)
    return np.concatenate(reached)


def _search(least: float) -> Callable:
    """Links of a cell's own vectors, and each member's smallest linked id within the cell."""
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("vec_id", ignore_index=True)
        ids, points, copies = cell["vec_id"].to_numpy(), unit(cell["embedding"]), cell["copies"].to_numpy()
        lists = []
        for near in cell["near"]:
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            lists.append(at[ids[at] == near])
        medoid = int((points @ points.mean(axis=0)).argmax())
        group, count, links = np.arange(len(ids)), np.full(len(ids), -1), np.full(len(ids), -1)
        for i in np.flatnonzero(cell["home"].to_numpy()):
            near = in_range(points[i], i, medoid, points, lists, least)
            others = near[near != i]
            count[i], links[i] = len(others), copies[others].sum()
            own = np.append(group[near], group[i])
            if (own != own[0]).any():
                group[np.isin(group, own)] = own.min()
        return pd.DataFrame({"vec_id": ids, "n_near": count, "n_links": links, "least_id": ids[group]})

    return search


def _links(reps: DataFrame, centroids: dict[int, np.ndarray], overlap: int, degree: int, least: float) -> DataFrame:
    cells = F.pandas_udf(_assign(centroids, overlap), "array<int>")("label", "embedding")
    dealt = reps.select("*", F.posexplode(cells).alias("_place", "cell")).withColumn("home", F.col("_place") == 0).checkpoint()
    sizes = dealt.groupBy("label", "cell").count().filter(F.col("count") > CROWDED)
    crowd = sizes.select("label", "cell", F.ceil(F.col("count") / CROWDED).alias("blocks")).checkpoint()
    some = not crowd.isEmpty()
    few = dealt.join(F.broadcast(crowd), ["label", "cell"], "left_anti") if some else dealt
    lists = few.groupBy("label", "cell").applyInPandas(_build(degree, least), "vec_id bigint, near array<bigint>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    ready = few.join(united, "vec_id").select("label", "cell", "vec_id", "embedding", "copies", "home", "near")
    found = ready.groupBy("label", "cell").applyInPandas(_search(least), FOUND)
    return (found.union(_crowded_links(dealt, crowd, least)) if some else found).checkpoint()


def _crowded_links(dealt: DataFrame, crowd: DataFrame, least: float) -> DataFrame:
    """Links within crowded cells, where every pair of blocks of vectors is compared exactly."""
    members = dealt.join(F.broadcast(crowd), ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    columns = ["label", "cell", "vec_id", "embedding", "copies"]
    asking = members.filter("home").select(*columns, F.lit(True).alias("asks"), F.col("own").alias("a"), F.col("other").alias("b"))
    asked = members.select(*columns, F.lit(False).alias("asks"), F.col("other").alias("a"), F.col("own").alias("b"))
    return asking.union(asked).groupBy("label", "cell", "a", "b").applyInPandas(_match(least), FOUND)


def _match(least: float) -> Callable:
    """Links from one block's own vectors to another block, and the smallest id each is linked with there."""
    def match(pair: pd.DataFrame) -> pd.DataFrame:
        asks = pair["asks"].to_numpy()
        ids, at = np.unique(pair["vec_id"].to_numpy(), return_inverse=True)
        own, held = at[asks], at[~asks]
        group, count, links = np.arange(len(ids)), np.full(len(ids), -1), np.full(len(ids), -1)
        if len(own) and len(held):
            points, copies = unit(pair["embedding"]), pair["copies"].to_numpy()[~asks]
            queries, members = points[asks], points[~asks]
            for start in range(0, len(own), 512):
                near = queries[start : start + 512] @ members.T >= least
                for i, row in zip(own[start : start + 512], near, strict=True):
                    row &= held != i
                    count[i], links[i] = row.sum(), copies[row].sum()
                    linked = np.append(group[held[row]], group[i])
                    if (linked != linked[0]).any():
                        group[np.isin(group, linked)] = linked.min()
        return pd.DataFrame({"vec_id": ids, "n_near": count, "n_links": links, "least_id": ids[group]})

    return match


def audit(reps: DataFrame, links: DataFrame, least: float) -> float:
    """Estimated share of the links between different vectors that the search found (1.0: all).

    Vectors with and without found links are drawn apart and weighted by how many they stand
    for.  The share is taken over all links and as the mean of each vector's own share, so that
    a large group can't hide the losses of small ones; the lower counts.
    """
    linked = F.col("n_near") > 0
    sizes = links.groupBy(linked.alias("linked")).count().collect()
    if not sizes:
        return 1.0
    drawn = [
        links.filter(linked == r["linked"]).orderBy(F.xxhash64("vec_id")).limit(AUDITED).withColumn("weight", F.lit(max(1.0, r["count"] / AUDITED)))
        for r in sizes
    ]
    sample = reps.join(F.broadcast(reduce(DataFrame.union, drawn)), "vec_id").toPandas()
    ids = sample["vec_id"].to_numpy()
    asked = {label: (at, unit(sample["embedding"].iloc[at])) for label, at in sample.groupby("label").indices.items()}

    def count(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000).to_pandas()
                for label, own in part.groupby("label").indices.items():
                    if label in asked:
                        at, points = asked[label]
                        total[at] += (points @ unit(part["embedding"].iloc[own]).T >= least).sum(axis=1)
        yield pa.record_batch([pa.array(ids), pa.array(total)], ["vec_id", "n"])

    exact = reps.select("label", "embedding").mapInArrow(count, "vec_id bigint, n bigint").groupBy("vec_id").agg(F.sum("n").alias("n"))
    true = exact.toPandas().set_index("vec_id")["n"].reindex(ids).to_numpy() - 1
    some = true > 0
    if not some.any():
        return 1.0
    true, weight = true[some], sample["weight"].to_numpy()[some]
    found = np.minimum(sample["n_near"].to_numpy()[some], true)
    return float(min((weight * found).sum() / (weight * true).sum(), np.average(found / true, weights=weight)))


def link_vectors(vectors: DataFrame, least: float = 0.93, overlap: int = 3) -> DataFrame:
    """Links, component and whether to keep each vector: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id, embedding and label.  Two vectors link when their labels are
    equal and their cosine is ``least`` or more.  Null labels and vectors that are null, empty,
    zero or hold a null or non-finite component link with nothing and are kept.  Equal vectors
    are searched once and counted each.  Vectors of different lengths never link.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.withColumn("label", F.concat(F.col("label").cast("string"), F.lit(":"), F.size("embedding")))
    usable = vectors.filter(F.col("label").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    reps = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    centroids = place_centroids(reps)
    degree = DEGREE
    while True:
        found = _links(reps, centroids, overlap, degree, least)
        links = found.filter("n_near >= 0").groupBy("vec_id").agg(F.sum("n_near").alias("n_near"), F.sum("n_links").alias("n_links"))
        if audit(reps, links, least) >= RECALL:
            break
        overlap, degree = overlap * 2, degree * 2  # in the end every vector lists every other
    pairs = found.filter("vec_id != least_id").select(F.col("vec_id").alias("src"), F.col("least_id").alias("dst"))
    groups = connected_components(pairs).withColumnRenamed("id", "vec_id")
    known = reps.join(links, "vec_id").join(groups, "vec_id", "left")
    n_links = (F.col("n_links") + F.col("copies") - 1).alias("n_links")
    known = known.select("label", "embedding", n_links, F.coalesce("component_id", "vec_id").alias("component_id"))
    out = vectors.select("vec_id", "embedding", "label").join(known, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
