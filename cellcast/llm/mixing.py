"""Mixing sources to target weights, exact to a document.

Every document gets a hash-random key. Within a source the documents are
taken in key order until the source's budget of words is spent; a source
whose budget exceeds its size is repeated in whole passes first. The running
word count that places the cut is a distributed prefix sum: keys are split
into equal ranges, ranges are summed, the sums are accumulated, and only
then are rows accumulated within their own range. No range holds more than
its share of a source, so a source with most of the corpus is spread evenly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.texts import words
from cellcast.sources.workspace import stage_table

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources take the weights in turn, in code-point order with NULL last.
    The whole size is shared by weight; a target stops at ``max_passes``
    times its source's size and what is over goes to the others by weight,
    until none is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_passes))
    )
    # In order of limit per weight, the sources that stop at their limit come first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    rated = weighed.withColumn("rate", rate)
    free = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(free * F.col("weight"), F.col("limit")))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_passes: int = 3,
    seed: int = 17,
    rows_per_range: int = 20_000,
) -> DataFrame:
    """How often each document is taken: ``id_col``, ``source``, ``size``, ``source_size``, ``target``, ``passes``, ``taken``.

    ``size`` is a document's number of words, ``passes`` how often the mix
    takes it whole and ``taken`` their product. Documents of size 0 are
    taken 0 times. NULL sources form one source. The choice depends only on
    ids, texts, sources and ``seed``, so reruns agree; a NULL or repeated id
    is allowed, rows that agree in everything being interchangeable. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    thin = stage_table(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key"),
        ),
        "mix-sizes",
    )
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranges = 2 ** math.ceil(math.log2(max(1, thin.count() / rows_per_range)))
    bucket: Column = F.shiftrightunsigned("key", 64 - int(math.log2(ranges))) if ranges > 1 else F.lit(0).cast("long")
    ranged = thin.withColumn("range", bucket)

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("in_range"))
        .select("source", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("offset"))
    )
    plan = offsets.alias("o").join(
        source_targets(sizes, weights, max_passes).alias("t"), F.expr("o.source <=> t.source")
    ).select("o.source", "o.range", "offset", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    started = F.col("offset") + F.coalesce(F.col("earlier"), F.lit(0))
    whole = F.floor(F.try_divide(F.col("target"), F.col("source_size").cast("double")))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    # A document on the cut is taken when more than half of it fits.
    passes = F.col("whole") + (started + F.col("size") / 2 < rest).cast("long")
    return (
        ranged.withColumn("earlier", F.sum("size").over(within)).alias("r")
        .join(plan.alias("p"), F.expr("r.source <=> p.source AND r.range = p.range"))
        .withColumn("whole", F.coalesce(whole, F.lit(0)))
        .select(
            F.col("id").alias(id_col), F.col("r.source").alias("source"), "size", "source_size", "target",
            F.when(F.col("size") > 0, passes).otherwise(0).cast("long").alias("passes"),
        )
        .withColumn("taken", F.col("size") * F.col("passes"))
    )
