"""How far the distribution of a column moves between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DECIMALS = 9  # to which values are rounded before they are compared


def distribution_shift(df: DataFrame, cols: Sequence[str], in_first: Column, in_second: Column) -> DataFrame:
    """(feature, n_first, n_second, mean_first, mean_second, distance) for each of the numeric or boolean ``cols``.

    ``distance`` is the largest difference between the shares of values up to any number (Kolmogorov and Smirnov's).
    NULLs are left out; without any value on a side its mean and the distance are NULL.

    Equal values are counted first. The distinct ones are sorted over all tasks; a task adds up its own stretch, and a table with one row
    for each task and column has what came before it. So no column has to fit into one task.
    """
    spark = df.sparkSession
    values = df.where(in_first | in_second).select(in_first.alias("first"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.round(F.col(c).cast("double"), DECIMALS) + 0.0).alias("value"), F.col(c).cast("double").alias("exact"))
        for i, c in enumerate(cols)])))
    side = lambda wanted, what: F.sum(F.when(wanted, what).otherwise(0))
    first = F.col("first")
    counted = values.where("value is not null").groupBy("i", "value").agg(
        side(first, F.lit(1)).alias("n1"), side(~first, F.lit(1)).alias("n2"),
        side(first, F.col("exact")).alias("s1"), side(~first, F.col("exact")).alias("s2"))
    placed = counted.repartitionByRange("i", "value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)

    parts = placed.groupBy("i", "part").agg(*[F.sum(c).alias(f"part_{c}") for c in ("n1", "n2", "s1", "s2")])
    earlier, whole = Window.partitionBy("i").orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("i")
    parts = parts.select(
        "i", "part", *[F.coalesce(F.sum(f"part_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("n1", "n2")],
        *[F.sum(f"part_{c}").over(whole).alias(f"all_{c}") for c in ("n1", "n2", "s1", "s2")])

    within = Window.partitionBy("i", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("i", "part", *[F.sum(c).over(within).alias(c) for c in ("n1", "n2")])
    share = lambda c: (F.col(f"before_{c}") + F.col(c)) / F.nullif(F.col(f"all_{c}"), F.lit(0))
    found = summed.join(F.broadcast(parts), ["i", "part"]).groupBy("i").agg(
        F.max(F.abs(share("n1") - share("n2"))).alias("distance"), *[F.first(f"all_{c}").alias(c) for c in ("n1", "n2", "s1", "s2")])
    names = spark.createDataFrame(list(enumerate(cols)), "i int, feature string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    mean = lambda s, n: F.col(s) / F.nullif(F.col(n), F.lit(0))
    return names.join(F.broadcast(found), "i", "left").select(
        "feature", count("n1").alias("n_first"), count("n2").alias("n_second"),
        mean("s1", "n1").alias("mean_first"), mean("s2", "n2").alias("mean_second"), "distance")
