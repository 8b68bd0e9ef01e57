"""Mix document sources to target weights.

Every source gets a number of words by its weight.  Whole passes over a source come first;
the rest is a weighted sample without replacement (Efraimidis and Spirakis): each document
draws an exponential key divided by its quality weight, and documents are taken in key order
until their words fill what is left.  The place where a source's budget ends is found with
histograms over the digits of the keys, so no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Keys are integers of four digits of 14 bits each.
DIGIT, DIGITS = 14, 4


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def prose_weight(text: str = "text") -> Column:
    """Quality weight 1 where words are as long as in prose on average, else 1/4."""
    mean = F.try_divide(F.length(text).cast("double"), word_count(text))
    return F.when(mean.between(3, 13), 1.0).otherwise(0.25)


def sample_key(doc_id: str, weight: Column, seed: int) -> Column:
    """Exponential key over weight as an integer; small keys are taken first.

    Weights are held between 1/64 and 64; a null weight counts as 1.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 1) / F.lit(float(2**53))
    held = F.greatest(F.least(F.coalesce(weight, F.lit(1.0)), F.lit(64.0)), F.lit(1 / 64))
    return F.floor(-F.log(uniform) / held * float(2**44)).cast("bigint")


def source_targets(sizes: DataFrame, ratios: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size)`` -> the same with each source's ``target`` words.

    Sources in code-point order, null last, weigh ``ratios``, repeating.  All targets together
    equal all sizes; none exceeds ``most`` times its source, and the excess goes to the others
    by weight.  With sources sorted by the level at which they reach that limit, the common
    level is the first one that the sources after it can carry.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ratio = F.element_at(F.array(*[F.lit(float(r)) for r in ratios]), (place % len(ratios) + 1).cast("int"))
    weighed = sizes.withColumn("_w", ratio).withColumn("_cap", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    )
    levels = weighed.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))
    return levels.withColumn("_common", F.max(fits).over(every)).select(
        "source", "source_size", F.least("_cap", F.col("_w") * F.coalesce("_common", F.lit(0.0))).alias("target")
    )


def source_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole passes per source (``epochs``) and the last key (``cut``) of the partial one.

    ``keyed`` has source, size and key.  Each step adds up words by the next digit of the key
    inside the digit where the budget ran out, so a step's result has at most 2^14 rows a
    source.  The document on the border is taken when at least half of it fits.
    """
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    cuts = targets.withColumn("epochs", epochs.cast("bigint")).withColumn(
        "_left", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    at = cuts.select(F.col("source").alias("_s"), F.col("_left"), F.lit(0).cast("bigint").alias("_at"))
    for digit in reversed(range(DIGITS)):
        inside = keyed.join(at, F.col("source").eqNullSafe(F.col("_s"))).filter(
            F.shiftright("key", (digit + 1) * DIGIT) == F.col("_at")
        )
        bins = inside.groupBy("_s", "_left", F.shiftright("key", digit * DIGIT).alias("_at")).agg(F.sum("size").alias("_n"))
        upto = bins.withColumn("_upto", F.sum("_n").over(Window.partitionBy("_s").orderBy("_at")))
        at = (
            upto.filter((F.col("_upto") > F.col("_left")) & (F.col("_upto") - F.col("_n") <= F.col("_left")))
            .groupBy("_s")
            .agg(F.min(F.struct("_at", (F.col("_left") - F.col("_upto") + F.col("_n")).alias("_left"), "_n")).alias("_b"))
            .select("_s", "_b.*")
        )
    border = at.select("_s", F.when(F.col("_left") * 2 >= F.col("_n"), F.col("_at")).otherwise(F.col("_at") - 1).alias("cut"))
    return cuts.join(border, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")
    )


def mix_sources(
    docs: DataFrame, ratios: Sequence[float] = (5, 2, 1), most: float = 3.0, weight: Column | None = None, seed: int = 7
) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken words of every document.

    ``docs`` needs doc_id, text and source; all its columns stay, except that columns with the
    names of the results are replaced.  ``copies`` is how often the mix repeats the document
    (0: left out).  Null texts have size 0.  Documents with equal keys, as repeated rows have,
    are taken together.  The draw depends on doc_id and ``seed`` alone, so reruns agree.
    """
    weight = prose_weight() if weight is None else weight
    key = sample_key("doc_id", weight, seed)
    keyed = docs.select("source", word_count().alias("size"), key.alias("key"))
    keyed = stored(keyed, "mixing-keys")
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = source_cuts(keyed, stored(source_targets(sizes, ratios, most), "mixing-targets"))
    cuts = cuts.select(F.struct("source").alias("_source"), F.struct("source_size", "target", "epochs", "cut").alias("_mix"))
    # From files, Spark knows how small the table is and sends it to the texts, not texts to it.
    cuts = stored(cuts, "mixing-cuts")
    out = docs.withColumn("size", word_count()).withColumn("_key", key)
    joined = out.join(cuts, F.struct(out["source"]).eqNullSafe(F.col("_source")), "left")
    copies = F.col("_mix.epochs") + F.when(F.col("_key") <= F.col("_mix.cut"), 1).otherwise(0)
    return (
        joined.withColumns({"source_size": F.col("_mix.source_size"), "target": F.col("_mix.target"), "copies": copies})
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_mix", "_source", "_key")
    )
