"""What was known of a row's key before the row's own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_past(df: DataFrame, key: Column, time: str, value: str, count: str, mean: str) -> DataFrame:
    """Add the number of rows of the same ``key`` with a smaller ``time``, as ``count``, and the mean of their ``value``, as ``mean``.

    A NULL key or time has no earlier rows; without earlier rows the mean is NULL. Rows of the same time don't see each other.

    Rows are sorted by key and time over all tasks, so that a key of any size is spread over many of them. A task adds up its own stretch;
    only the one key that it takes over from the task before it needs a sum from elsewhere.
    """
    placed = (df.withColumn("__key", key).repartitionByRange("__key", time)
              .withColumn("__part", F.spark_partition_id()).checkpoint(eager=True))
    known = F.col("__key").isNotNull() & F.col(time).isNotNull()
    totals = {"__rows": F.count(F.when(known, 1)), "__values": F.count(F.when(known, F.col(value))), "__sum": F.sum(F.when(known, F.col(value)))}

    earlier = Window.partitionBy("__key").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.where(known).groupBy("__key", "__part").agg(*[total.alias(name) for name, total in totals.items()])
    before = sums.select("__key", "__part", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in totals])
    # A task takes over one key at most, so this has no more rows than there are tasks.
    before = before.where("__rows_before is not null")

    within = Window.partitionBy("__part", "__key").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    summed = placed.select("*", *[total.over(within).alias(name) for name, total in totals.items()])
    joined = summed.join(F.broadcast(before), ["__part", "__key"], "left")
    whole = {name: F.when(known, F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))).otherwise(0) for name in totals}
    return joined.select(*df.columns, whole["__rows"].alias(count), (whole["__sum"] / F.nullif(whole["__values"], F.lit(0))).alias(mean))
