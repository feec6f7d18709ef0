"""Mixing text sources to target weights by weighted fair queueing.

The documents of a source queue up in shuffled order. A document's virtual finish time is the
number of words its source has served up to its end, divided by the source's target; all sources are
served at once, each at its own rate, so all reach their target at virtual time 1, when the total budget
is used up. Whoever is being served then is taken in part. A source whose target exceeds its size
starts over, up to ``PASSES`` times.

The size of a source decides nothing about the parallelism: running totals are taken over one
range-partitioned order of all documents, so a source with a third of all rows spreads over a third of the tasks.

Edge cases: a NULL source is a source of its own, ordered last. A NULL text has size 0 and is never taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.frames import WHITE_SPACE, cut, running_total, table

WEIGHTS = (5.0, 2.0, 1.0)
PASSES = 3


def word_count(text: str) -> Column:
    """Number of runs of other characters than ASCII white space; 0 for NULL."""
    bare = F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, 0).otherwise(F.size(F.split(bare, WHITE_SPACE + "+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """(source, source_size, target, source_start) for each source of ``sizes`` (source, size).

    Weights go to the sources in code-point order, again and again. Targets share the total size by weight,
    but none exceeds ``passes`` times its source's size; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = running_total(running_total(totals, order, F.lit(1), "nth"), order, F.col("source_size"), "source_end")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("nth") - 1) % len(weights) + 1).cast("int"))
    ranked = cut(ranked.withColumn("weight", weight).withColumn("most", F.lit(float(passes)) * F.col("source_size")))
    budget, all_weights = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (budget or 0) / (all_weights or 1.0)
    while True:  # each turn fills up at least one more source, or ends
        full = F.col("most") <= F.lit(level) * F.col("weight")
        filled, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (budget - (filled or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.select("source", "source_size", F.least("most", F.lit(float(level)) * F.col("weight")).alias("target"),
                         (F.col("source_end") - F.col("source_size")).alias("source_start"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """(key, size, source_size, target, taken, virtual_finish), in the order of the mix.

    ``taken`` is the number of words that the mix takes of a document, repeats counted.
    """
    sizes = cut(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")))
    queue = [F.col("source").isNull(), F.col("source"), F.xxhash64("key"), F.col("key"), F.col("size")]
    served = running_total(sizes, queue, F.col("size"), "served")
    targets = source_targets(sizes, weights, passes).withColumnRenamed("source", "of_source")
    placed = served.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    end = F.col("served") - F.col("source_start")
    whole = F.round("target").cast("long")
    taken = sum((F.least(end + F.lit(i) * F.col("source_size"), whole)
                 - F.least(end - F.col("size") + F.lit(i) * F.col("source_size"), whole) for i in range(passes)), F.lit(0))
    finish = F.when(F.col("target") > 0, end / F.col("target"))
    return (placed.select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"),
                          finish.alias("virtual_finish"))
            .repartitionByRange("virtual_finish", key).sortWithinPartitions("virtual_finish", key))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, by the default weights."""
    return mix(table(spark, data_dir, "documents"))
