"""Writing tables: parallel by default, one file only on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``.

    Every task writes its own part file; ``single_file`` funnels the table through one
    writer task and is only for small exports.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a written table; JSON is read with its declared schema, never inferred."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
