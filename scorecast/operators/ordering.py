"""Ordering: dense indices over a sorted table, sorted heads and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_order_index(df: DataFrame, order: list[Column], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Number the rows 0..n-1 in ``order`` without funnelling them through one task.

    Rows are range-partitioned and sorted, each task numbers its own rows, and a table of
    per-partition counts (one row per partition) turns local numbers into global ones.
    The sorted table is checkpointed so both passes see the same partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or spark.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True))
    local = ordered.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)) - 1)
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, so a single-partition window here is small by construction.
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"))
    out = local.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop("__pid", "__local", "__offset")


def sorted_head(df: DataFrame, order: list[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its best n rows and only
    those are merged, so the cost does not depend on the table size.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
