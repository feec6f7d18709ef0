"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.session import run_path

WHITE_SPACE = r"[\x20\x09-\x0D]"
BROADCAST_ROWS = 300_000  # of a few numbers each, about 20 MB
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written as a table below the cluster's checkpoint folder, so a lost executor never recomputes its past.

    The files of its shuffles are removed at once, as nothing reads them again.
    """
    return _written(df, run_path(df.sparkSession, "steps"))


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``cut`` for tables that are read inside the ``with`` block only. Their files are removed at its end."""
    folder, names = run_path(spark, "passing_steps"), count()
    try:
        yield lambda df: _written(df, f"{folder}/{next(names)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def with_keys(df: DataFrame, keys: DataFrame, on: Column | str) -> DataFrame:
    """Inner join of a wide table with a table of a few narrow columns, which should be cut.

    Up to ``BROADCAST_ROWS`` rows are sent to every task, so the wide rows stay where they are. Beyond that both
    sides are shuffled.
    """
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on)


def remainder(key: str, parts: int) -> Column:
    """crc32 of the key written as text, modulo ``parts``; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def running_total(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the inclusive running total of ``value`` in ``order`` over the whole table.

    Rows are range-partitioned and sorted, each partition adds up its own rows, and a table
    with one row per partition turns those sums into global ones. ``order`` should tell
    all rows apart, so that no run of equal keys has to share a partition.
    """
    placed = cut(df.withColumn("__value", value.cast("long")).repartitionByRange(*order)
                 .withColumn("__part", F.spark_partition_id()))
    sums = placed.groupBy("__part").agg(F.sum("__value").alias("__sum"))
    # One row per partition: the single-task window and the broadcast are bounded by their number.
    before = sums.select("__part", (F.sum("__sum").over(Window.orderBy("__part")) - F.col("__sum")).alias("__before"))
    within = F.sum("__value").over(Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("__within", within).join(F.broadcast(before), "__part")
            .withColumn(name, F.col("__before") + F.col("__within"))
            .drop("__part", "__value", "__within", "__before"))
