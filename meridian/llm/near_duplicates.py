"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle hashes gives two signature values, its smallest and its
largest image, so half as many permutations are evaluated as values are kept.  Documents that
agree on a band of values meet in a bucket.  Pairs from buckets are confirmed on their full
shingle sets.  A bucket's members are compared with one pivot first; those that are linked by
then need no further comparison.  Documents of crowded buckets are compared in blocks instead,
where one matrix product counts all shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_root
from .arrays import LOWER, Rolling, mix, pieces, utf8, words
from .storage import stored

#: Words of a shingle; least similarity in hundredths.
SHINGLE, SIMILAR = 5, 75
#: 80 permutations give 160 values in 40 bands of 4.  Two documents of similarity 0.75 share no
#: band with a chance of (1 - 0.75^4)^40 = 3e-7.
PERMUTATIONS, BAND = 80, 4
#: Bits by which the one-bit signatures of a similar pair may differ: 20 are expected, and more
#: than 45 have a chance of about 1e-8.
DIFFERENT = 45
#: Members from which a bucket is crowded, and documents in a block.
CROWDED, BLOCK = 200, 400
_FACTORS = np.random.default_rng(77).integers(0, 2**63, PERMUTATIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in order.

    A-Z count as a-z.  A text of fewer words than a shingle is one shingle; without words it
    has none.
    """
    data, offsets = utf8(column)
    for _, part, own in pieces(data, offsets):
        begin, end, first = words(part, own)
        rolling = Rolling(Rolling(LOWER[part]).spans(begin, end))
        every = rolling.windows(SHINGLE)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                found = np.sort(every[a : b - SHINGLE + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield rolling.spans(np.array([a]), np.array([b])) if b > a else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each band of the signature, and one bit of each of its values in three words."""
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), 4096):
        image = shingles[i : i + 4096][None, :] * _FACTORS[:, None]
        low, high = np.minimum(low, image.min(axis=1)), np.maximum(high, image.max(axis=1))
    values = np.concatenate([low, high])
    bits = np.zeros(192, np.uint8)
    bits[: len(values)] = (values >> np.uint64(13)) & np.uint64(1)
    rows = values.reshape(-1, BAND)
    out = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.view(np.int64), np.packbits(bits).view(np.int64)


SIGNED = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits array<bigint>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"]
    for batch in batches:
        sizes, sums, more, signed = [], [], [], []
        none = (None, None)
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            sums.append(found.sum(dtype=np.uint64))
            more.append(mix(found).sum(dtype=np.uint64))
            signed.append(signature(found) if len(found) else none)
        whole = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, more)]
        lists = [pa.array([x[i] for x in signed], pa.list_(pa.int64())) for i in (0, 1)]
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *whole, *lists], names)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True):
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILAR * (len(both) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text")) for c in ("src", "dst"))
    both = pairs.join(b, "dst").join(a, "src").select("src", "dst", "src_text", "dst_text")
    return both.mapInArrow(_alike, "src bigint, dst bigint")


def _similar(shingles: list[np.ndarray]) -> np.ndarray:
    """Matrix of which sets are similar enough."""
    sizes = np.array([len(x) for x in shingles])
    names, owner = np.concatenate(shingles), np.repeat(np.arange(len(shingles)), sizes)
    order = np.argsort(names, kind="stable")
    names, owner = names[order], owner[order]
    column = np.cumsum(np.append(False, names[1:] != names[:-1]))
    several = np.bincount(column)[column] > 1
    owner, column = owner[several], column[several]
    column = np.cumsum(np.append(False, column[1:] != column[:-1])) if len(column) else column
    shared = np.zeros((len(shingles), len(shingles)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(shingles), 4096), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)  # shingles of one document alone were left out
    shared = shared.astype(np.int64)
    return 100 * shared >= SIMILAR * (sizes[:, None] + sizes[None, :] - shared)


def _link_block(block: pa.Table) -> pa.Table:
    """Links that join the same documents as all links between the rows of a block would."""
    block = block.sort_by("doc_id").combine_chunks()
    ids = block["doc_id"].to_numpy()
    near = _similar(list(shingle_sets(block["text"].combine_chunks())))
    least = np.arange(len(ids))
    while True:
        new = np.where(near, least[None, :], len(ids)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == least).all():
            break
        least = new
    joined = np.flatnonzero(least != np.arange(len(ids)))
    return pa.table({"src": ids[joined], "dst": ids[least[joined]]})


def crowds(members: DataFrame) -> DataFrame:
    """Groups (id, component_id) of documents that crowded buckets (bucket, rep) connect."""
    least = members.groupBy("bucket").agg(F.min("rep").alias("dst"))
    return connected_components(members.join(least, "bucket").select(F.col("rep").alias("src"), "dst").distinct())


def crowded_links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among the documents of each group (id, component_id).

    Every pair of a group's blocks is one task, so each text is sent once per block.
    """
    blocks = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    dealt = groups.join(blocks, "component_id").select(
        F.col("id").alias("doc_id"), "component_id", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    )
    pair = dealt.withColumns({"_a": F.least("_own", "_other"), "_b": F.greatest("_own", "_other")})
    sent = texts.join(pair, "doc_id").select("component_id", "_a", "_b", "doc_id", "text")
    return sent.groupBy("component_id", "_a", "_b").applyInArrow(_link_block, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Shingles, component and whether to keep each document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs doc_id and text.  Documents with a similarity of 0.75 or more are linked;
    ``component_id`` is the smallest doc_id reachable, and that document is kept.  Null and
    empty texts link with nothing.  Rows that repeat a doc_id repeat in the result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign, SIGNED), "signatures")
    each = signed.filter("n_shingles > 0").groupBy("set_a", "set_b")
    sets = each.agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits"))
    sets = stored(sets, "shingle-sets")
    links = compare_buckets(sets, docs)
    groups = connected_components(links)
    known = sets.join(groups, sets["rep"] == groups["id"], "left").select("set_a", "set_b", F.coalesce("component_id", "rep").alias("_c"))
    component = F.when(F.col("n_shingles") > 0, F.col("_c")).otherwise(F.col("doc_id"))
    out = signed.drop("bands", "bits").join(known, ["set_a", "set_b"], "left").withColumn("component_id", component)
    return out.select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))


def compare_buckets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links (src, dst) that join all similar sets (rep, bands, bits).

    A pair is confirmed on its texts only if its one-bit signatures are close, which spares
    documents that share a passage but little else.  Crowded buckets
    are compared in blocks.  The others first compare each member with one pivot, then all pairs
    that aren't in one component by now.
    """
    buckets = sets.select("rep", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).filter("a < b").select("bucket")
    members = buckets.join(shared, "bucket").join(sets.select("rep", "bits"), "rep").withColumn("component_id", F.col("rep")).checkpoint()
    apart = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("_bits")[i])) for i in range(3)), F.lit(0))
    texts = docs.join(members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    texts = stored(texts, "candidate-texts")
    crowd = members.groupBy("bucket").count().filter(F.col("count") > CROWDED).select("bucket")
    together = crowds(members.join(crowd, "bucket").select("bucket", "rep")).checkpoint()
    links = crowded_links(together, texts).distinct()
    together = together.select(F.col("id").alias("rep"), F.col("component_id").alias("crowd"))
    members = members.join(crowd, "bucket", "left_anti").join(together, "rep", "left")
    members = members.withColumn("crowd", F.coalesce("crowd", "rep")).checkpoint()
    for pivots in (1, CROWDED):
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("rep"))
        first = members.withColumn("_place", place).filter(F.col("_place") <= pivots)
        heads = first.select(
            "bucket", F.col("rep").alias("dst"), F.col("component_id").alias("_other"), F.col("bits").alias("_bits"), F.col("crowd").alias("_crowd")
        )
        near = (heads["bucket"] == members["bucket"]) & F.expr("dst < rep AND component_id != _other AND crowd != _crowd")
        pairs = members.join(heads, near & (apart <= DIFFERENT)).select(F.col("rep").alias("src"), "dst")
        links = links.union(confirmed(pairs.distinct(), texts)).checkpoint()
        if pivots == 1:
            groups = connected_components(links).withColumnRenamed("id", "rep")
            members = members.drop("component_id").join(groups, "rep", "left")
            members = members.withColumn("component_id", F.coalesce("component_id", "rep")).checkpoint()
    return links
