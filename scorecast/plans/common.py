"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecast.sources import submissions as src


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.submissions(spark, data_dir)


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of the train month."""
    return src.train_rows(src.submissions(spark, data_dir))


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of the test month."""
    return src.test_rows(src.submissions(spark, data_dir))


def side_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return src.read_table(spark, data_dir, name)
