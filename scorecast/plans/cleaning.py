"""Splitting the months, pruning columns and writing the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.operators import columns as cols
from scorecast.plans import common, profiling
from scorecast.session import run_path
from scorecast.sources import sinks
from scorecast.sources import submissions as src


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, created_utc and 'train' / 'test'; rows of other months are left out."""
    return src.both_months(common.submissions(spark, data_dir)).select("id", "created_utc", "split")


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return cols.select_rename(common.train(spark, data_dir), {"id": "id", "score": "label"})


def null_whitelist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cols.null_rows(common.submissions(spark, data_dir), "whitelist_status")
    return rows.select("id", "created_utc", "subreddit")


def drop_preset(df: DataFrame) -> DataFrame:
    """The fixed preset of 45 columns removed, id kept as the row key; cleaned column order."""
    kept = cols.drop_columns(df, preset.PRESET_DROP, keep=[preset.ROW_KEY])
    return kept.select(*[c for c in preset.CLEAN_COLUMNS if c in kept.columns])


def drop_preset_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_preset(common.submissions(spark, data_dir))


def fill_whitelist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cols.fill_nulls(common.submissions(spark, data_dir), preset.FILL_VALUES)
    return df.select("id", "whitelist_status")


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cols.indicator_columns(common.submissions(spark, data_dir), preset.INDICATORS)
    return df.select("id", *preset.INDICATORS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month and the column count of the preset-pruned table."""
    subs = common.submissions(spark, data_dir)
    n_cols = len(drop_preset(subs).columns)
    counts = src.both_months(subs).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return splits.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_cols"))


def cleaned(df: DataFrame) -> DataFrame:
    """Both months, preset-pruned, whitelist filled, in the shared cleaned schema."""
    pruned = cols.drop_columns(src.both_months(df), preset.PRESET_DROP, keep=[preset.ROW_KEY])
    out = cols.fill_nulls(pruned, preset.FILL_VALUES)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in src.clean_schema().fields])


def write_clean(df: DataFrame, path: str) -> DataFrame:
    """Write the cleaned months as one table partitioned by split, replacing it; read it back."""
    sinks.write_table(df, path, partition_by=["split"])
    back = sinks.read_back(df.sparkSession, path, schema=src.CLEAN_DDL)
    return back.select(*src.CLEAN_COLUMNS)


def clean_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read with the declared schema, split by month, prune, fill, and write both tables."""
    raw = spark.read.schema(src.SUBMISSIONS_DDL).parquet(src.table_path(data_dir, "submissions"))
    return write_clean(cleaned(raw), run_path(spark, "clean_dumps"))


def learned_prune_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile train, decide the drop list by the rules, and write both months without it."""
    reasons = profiling.prune_reasons(spark, data_dir).checkpoint(eager=True)
    # One row per column of the schema: bounded by the table's width, not its length.
    kept = [r["column_name"] for r in reasons.where(F.col("reason").isNull()).orderBy("column_index").collect()]
    both = src.both_months(common.submissions(spark, data_dir))
    out = cols.fill_nulls(both.select(*kept, "split"), preset.FILL_VALUES)
    sinks.write_table(out, run_path(spark, "learned_prune_clean"), partition_by=["split"])
    return reasons.select("column_name", "reason", F.col("reason").isNull().alias("kept"))


def feature_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned months as line-delimited JSON in parallel; read back with the schema."""
    raw = spark.read.schema(src.SUBMISSIONS_DDL).parquet(src.table_path(data_dir, "submissions"))
    path = run_path(spark, "feature_sink_roundtrip")
    sinks.write_table(cleaned(raw), path, fmt="json")
    return sinks.read_back(spark, path, schema=src.CLEAN_DDL, fmt="json")


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests.
_MONTHS = """CASE WHEN created_utc >= 1141171200 AND created_utc < 1143849600 THEN 'train'
                  WHEN created_utc >= 1143849600 AND created_utc < 1146441600 THEN 'test' END"""
_TRAIN = "SELECT * FROM submissions WHERE created_utc >= 1141171200 AND created_utc < 1143849600"

SPLIT_TRAIN_TEST_SQL = f"""
SELECT id, created_utc, {_MONTHS} AS split FROM submissions WHERE ({_MONTHS}) IS NOT NULL"""

LABEL_PROJECTION_SQL = f"SELECT id, score AS label FROM ({_TRAIN})"

NULL_WHITELIST_ROWS_SQL = "SELECT id, created_utc, subreddit FROM submissions WHERE whitelist_status IS NULL"

DROP_PRESET_COLUMNS_SQL = f"SELECT {', '.join(preset.CLEAN_COLUMNS)} FROM submissions"

FILL_WHITELIST_STATUS_SQL = "SELECT id, coalesce(whitelist_status, 'no_status') AS whitelist_status FROM submissions"

INDICATOR_COLUMNS_SQL = """
SELECT id, CASE WHEN subreddit_type = 'public' THEN 1 ELSE 0 END AS public,
       CASE WHEN subreddit_type = 'archived' THEN 1 ELSE 0 END AS archived,
       CASE WHEN whitelist_status = 'all_ads' THEN 1 ELSE 0 END AS all_ads,
       CASE WHEN whitelist_status = 'promo_adult_nsfw' THEN 1 ELSE 0 END AS promo_adult_nsfw
FROM submissions"""

TABLE_SHAPE_SQL = f"""
SELECT s.split, CAST(count(m.split) AS BIGINT) AS n_rows, CAST(16 AS INTEGER) AS n_cols
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN (SELECT {_MONTHS} AS split FROM submissions) m
  ON s.split = m.split GROUP BY s.split"""

CLEAN_DUMPS_SQL = f"""
SELECT id, {_MONTHS} AS split, created_utc, title, url, author, domain, subreddit, subreddit_type,
       coalesce(whitelist_status, 'no_status') AS whitelist_status, num_comments, score, brand_safe, can_gild,
       is_crosspostable, no_follow, over_18
FROM submissions WHERE ({_MONTHS}) IS NOT NULL"""
