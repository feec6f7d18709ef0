"""Jobs that watch over the inputs of the models: how features move between the months, and what is left to enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.operators.shift import distribution_shift
from scorecast.plans import common, encoding


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the train and test distributions of every numeric feature."""
    split = F.col("split")
    shift = distribution_shift(encoding.build_features(spark, data_dir), preset.FEATURE_CORRELATION_COLUMNS, split == "train", split == "test")
    return shift.toDF("feature", "n_train", "n_test", "mean_train", "mean_test", "ks_distance")


def unfinished(items: DataFrame, done: DataFrame, task: str, item: str, key: str, result: str) -> DataFrame:
    """(task, item, reason, n_rows) for each ``item`` without a ``result`` in the table ``done``.

    ``missing``: ``done`` has no row of it. ``failed``: it has, but without a result.
    """
    wanted = items.select(F.col(item).alias("item"), F.lit(1).alias("row"), F.lit(None).cast("boolean").alias("finished"))
    tried = done.select(F.col(key).alias("item"), F.lit(0).alias("row"), F.col(result).isNotNull().alias("finished"))
    # Both tables are added up in one grouping, which needs less memory than joining them by item.
    both = wanted.union(tried).where("item is not null").groupBy("item").agg(
        F.sum("row").alias("n_rows"), F.max("finished").alias("finished"))
    open_items = both.where("n_rows > 0 and (finished is null or not finished)")
    reason = F.when(F.col("finished").isNull(), "missing").otherwise("failed")
    return open_items.select(F.lit(task).alias("task"), "item", reason.alias("reason"), "n_rows")


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles still to be translated and submissions still to be tagged for entities."""
    posts = common.submissions(spark, data_dir).where("title is not null").select("id", "title")
    translations, entities = (common.side_table(spark, data_dir, name) for name in ("translations", "entity_counts"))
    return (unfinished(posts, translations, "translation", "title", "text", "translated")
            .union(unfinished(posts, entities, "entity_count", "id", "id", "ner_count")))


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests.
ENRICHMENT_BACKLOG_SQL = """
SELECT 'translation' AS task, title AS item,
       CASE WHEN title IN (SELECT text FROM translations) THEN 'failed' ELSE 'missing' END AS reason, count(*) AS n_rows
FROM submissions WHERE title IS NOT NULL AND title NOT IN (SELECT text FROM translations WHERE translated IS NOT NULL) GROUP BY title
UNION ALL
SELECT 'entity_count', id, CASE WHEN id IN (SELECT id FROM entity_counts) THEN 'failed' ELSE 'missing' END, count(*)
FROM submissions WHERE title IS NOT NULL AND id NOT IN (SELECT id FROM entity_counts WHERE ner_count IS NOT NULL) GROUP BY id"""
