"""Encodings learned on the train month and applied to both months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.models.features import FEATURE_COLUMNS, LOOKUPS, FeatureModel
from scorecast.operators import lookups as lk
from scorecast.operators.history import with_past
from scorecast.operators.joins import lookup_join
from scorecast.plans import cleaning, common
from scorecast.session import run_path
from scorecast.sources import sinks


def fit_lookups(spark: SparkSession, data_dir: str, *lookups: str) -> FeatureModel:
    """The named lookups, or all, learned from the raw train month and saved under the checkpoint folder."""
    return FeatureModel.fit(common.train(spark, data_dir), run_path(spark, "lookups"), lookups or LOOKUPS)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "subreddit")
    return model.table(spark, "subreddit").select("subreddit", F.col("n").cast("long"), "subreddit_index")


def one_hot_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "subreddit")
    return model.subreddit_onehot(common.train(spark, data_dir)).select("id", "subreddit", preset.ONEHOT_BLOCK)


def one_hot_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "subreddit")
    return model.subreddit_onehot(common.test(spark, data_dir)).select("id", "subreddit", preset.ONEHOT_BLOCK)


def subreddit_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "subreddit")
    return model.subreddit_index(common.test(spark, data_dir)).select("id", "subreddit", "subreddit_index")


def window_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "author", "domain")
    out = model.target_means(common.train(spark, data_dir), "train")
    return out.select("id", "author", "domain", "avg_author_score", "domain_avg_score")


def target_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "author", "domain")
    out = model.target_means(common.test(spark, data_dir), "test")
    return out.select("id", "author", "domain", "avg_author_score", "domain_avg_score")


def domain_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "domain")
    return model.domain_frequency(common.train(spark, data_dir)).select("id", "domain", "domaincount")


def common_domain_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "domain")
    return model.domain_frequency(common.train(spark, data_dir)).select("id", "domain", "commondomain")


def common_domain_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_lookups(spark, data_dir, "domain")
    return model.domain_frequency(common.test(spark, data_dir)).select("id", "domain", "commondomain")


def lookup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (domain, commondomain) pairs of train rows; one row per domain, NULL included."""
    stats = lk.key_stats(common.train(spark, data_dir), "domain", preset.LABEL)
    flag = F.when(F.col("domain").isNotNull() & (F.col("n") > preset.COMMON_DOMAIN_MIN_ROWS), 1).otherwise(0)
    return stats.select("domain", flag.alias("commondomain"))


def target_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.target_prior(common.train(spark, data_dir), preset.LABEL)


def test_lookup_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with train author and domain means, common-domain flag and subreddit index."""
    model = fit_lookups(spark, data_dir)
    out = model.domain_features(model.author_mean(common.test(spark, data_dir), "test"), "test")
    out = model.subreddit_index(out)
    return out.select("id", "author", "domain", "subreddit", "avg_author_score", "domain_avg_score",
                      "commondomain", "subreddit_index")


def unseen_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per key whose key is NULL, or never seen in train.

    Test keys are counted first (one row per distinct key), so the join with the train
    keys never sees a hot key more than once per task.
    """
    keys = ["author", "domain", "subreddit"]

    def long_keys(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("key_name"), F.col(k).alias("key")) for k in keys])))

    test_counts = long_keys(common.test(spark, data_dir)).groupBy("key_name", "key").agg(
        F.count(F.lit(1)).alias("cnt"))
    train_keys = (long_keys(common.train(spark, data_dir)).where(F.col("key").isNotNull())
                  .distinct().withColumn("seen", F.lit(True)))
    joined = test_counts.join(train_keys, ["key_name", "key"], "left")
    unseen = F.col("key").isNotNull() & F.col("seen").isNull()
    agg = joined.groupBy("key_name").agg(
        F.sum("cnt").alias("n_test"),
        F.sum(F.when(F.col("key").isNull(), F.col("cnt")).otherwise(0)).alias("n_null"),
        F.sum(F.when(unseen, F.col("cnt")).otherwise(0)).alias("n_unseen"),
        F.count(F.when(unseen, F.lit(1))).alias("n_distinct_unseen"))
    names = spark.createDataFrame([(k,) for k in keys], "key_name string")
    return names.join(F.broadcast(agg), "key_name", "left").select(
        "key_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_test", "n_null", "n_unseen", "n_distinct_unseen")])


def feature_tables(spark: SparkSession, data_dir: str) -> tuple[FeatureModel, DataFrame]:
    """Clean both months, fit the feature model on train, and write both feature tables."""
    clean = cleaning.clean_dumps(spark, data_dir)
    model = FeatureModel.fit(clean.where(F.col("split") == "train"), run_path(spark, "feature_model"))
    translations = common.side_table(spark, data_dir, "translations")
    lexicon = common.side_table(spark, data_dir, "lexicon")
    parts = [model.transform(clean.where(F.col("split") == s), s, translations, lexicon) for s in ("train", "test")]
    path = run_path(spark, "build_features")
    sinks.write_table(parts[0].unionByName(parts[1]), path, partition_by=["split"])
    return model, spark.read.schema(parts[0].schema).parquet(path)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train and test feature tables, every lookup learned on train."""
    return feature_tables(spark, data_dir)[1].select(*FEATURE_COLUMNS)


def feature_model_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups of a fitted feature model, as read back from where it was saved; NULL keys are no part of a lookup."""
    model = FeatureModel.load(spark, fit_lookups(spark, data_dir).path)
    common_flag = F.when(F.col("n") > preset.COMMON_DOMAIN_MIN_ROWS, 1).otherwise(0)
    tables = []
    for name in LOOKUPS:
        saved = model.table(spark, name).where(F.col(name).isNotNull())
        only = lambda wanted, value, kind: (value if name in wanted else F.lit(None)).cast(kind)
        tables.append(saved.select(
            F.lit(name).alias("lookup"), F.col(name).alias("key_value"), F.col("n").alias("n_train"),
            only(("author", "domain"), F.col("mean") if "mean" in saved.columns else None, "double").alias("mean_score"),
            only(("domain",), common_flag, "int").alias("commondomain"),
            only(("subreddit",), F.col("subreddit_index") if name == "subreddit" else None, "int").alias("subreddit_index"), F.lit(saved.count()).cast("long").alias("lookup_rows")))
    return tables[0].union(tables[1]).union(tables[2])


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """ner_count per submission id; rows with one id are identical, so one stands for all."""
    ents = common.side_table(spark, data_dir, "entity_counts")
    return ents.groupBy("id").agg(F.max("ner_count").alias("title_ner_counts"))


def with_entity_counts(df: DataFrame, entities: DataFrame) -> DataFrame:
    out = lookup_join(df, entities.checkpoint(eager=True), "id")
    return out.withColumn("title_ner_counts", F.coalesce(F.col("title_ner_counts"), F.lit(0)))


def past_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track record that each post's author and domain had when it was posted: no post's own or later score is in it."""
    posts = common.submissions(spark, data_dir).select("id", "created_utc", "author", "domain", "score")
    posts = with_past(posts, F.lit(0), "created_utc", "score", "past_posts", "past_score")
    for key in ("author", "domain"):
        posts = with_past(posts, F.col(key), "created_utc", "score", f"{key}_past_posts", f"{key}_past_score")
    score = lambda key: F.when(F.col(f"{key}_past_posts") > 0, F.col(f"{key}_past_score")).otherwise(F.col("past_score")).alias(f"{key}_past_score")
    return posts.select("id", "created_utc", "author", "domain", "author_past_posts", score("author"), "domain_past_posts", score("domain"))


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests.
_TRAIN = "SELECT * FROM submissions WHERE created_utc >= 1141171200 AND created_utc < 1143849600"
_TEST = "SELECT * FROM submissions WHERE created_utc >= 1143849600 AND created_utc < 1146441600"

TARGET_PRIOR_SQL = f"SELECT avg(score) AS prior FROM ({_TRAIN})"

LOOKUP_PAIRS_SQL = f"""
SELECT domain, CASE WHEN domain IS NOT NULL AND count(*) > 20 THEN 1 ELSE 0 END AS commondomain
FROM ({_TRAIN}) GROUP BY domain"""

CATEGORY_INDEX_SQL = f"""
SELECT subreddit, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) - 1 AS INTEGER) AS subreddit_index
FROM ({_TRAIN}) WHERE subreddit IS NOT NULL GROUP BY subreddit"""

WINDOW_TARGET_MEAN_SQL = f"""
SELECT id, author, domain, avg(score) OVER (PARTITION BY author) AS avg_author_score,
       avg(score) OVER (PARTITION BY domain) AS domain_avg_score
FROM ({_TRAIN})"""

TARGET_MEAN_LOOKUP_SQL = f"""
WITH p AS ({TARGET_PRIOR_SQL}),
a AS (SELECT author, avg(score) AS m FROM ({_TRAIN}) WHERE author IS NOT NULL GROUP BY author),
d AS (SELECT domain, avg(score) AS m FROM ({_TRAIN}) WHERE domain IS NOT NULL GROUP BY domain)
SELECT t.id, t.author, t.domain, coalesce(a.m, p.prior) AS avg_author_score,
       coalesce(d.m, p.prior) AS domain_avg_score
FROM ({_TEST}) t CROSS JOIN p LEFT JOIN a ON t.author = a.author LEFT JOIN d ON t.domain = d.domain"""

DOMAIN_FREQUENCY_SQL = f"""
SELECT id, domain, CAST(CASE WHEN domain IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY domain) END AS BIGINT)
       AS domaincount
FROM ({_TRAIN})"""

COMMON_DOMAIN_FLAG_SQL = f"""
SELECT id, domain, CASE WHEN domain IS NOT NULL AND count(*) OVER (PARTITION BY domain) > 20 THEN 1 ELSE 0 END
       AS commondomain
FROM ({_TRAIN})"""

COMMON_DOMAIN_LOOKUP_SQL = f"""
WITH d AS (SELECT domain, count(*) AS n FROM ({_TRAIN}) WHERE domain IS NOT NULL GROUP BY domain)
SELECT t.id, t.domain, CASE WHEN d.n > 20 THEN 1 ELSE 0 END AS commondomain
FROM ({_TEST}) t LEFT JOIN d ON t.domain = d.domain"""

SUBREDDIT_INDEX_LOOKUP_SQL = f"""
WITH v AS ({CATEGORY_INDEX_SQL}), s AS (SELECT count(*) AS size FROM v)
SELECT t.id, t.subreddit, CAST(coalesce(v.subreddit_index, s.size) AS INTEGER) AS subreddit_index
FROM ({_TEST}) t CROSS JOIN s LEFT JOIN v ON t.subreddit = v.subreddit"""

TEST_LOOKUP_ENCODING_SQL = f"""
WITH p AS ({TARGET_PRIOR_SQL}), v AS ({CATEGORY_INDEX_SQL}), s AS (SELECT count(*) AS size FROM v),
a AS (SELECT author, avg(score) AS m FROM ({_TRAIN}) WHERE author IS NOT NULL GROUP BY author),
d AS (SELECT domain, avg(score) AS m, count(*) AS n FROM ({_TRAIN}) WHERE domain IS NOT NULL GROUP BY domain)
SELECT t.id, t.author, t.domain, t.subreddit, coalesce(a.m, p.prior) AS avg_author_score,
       coalesce(d.m, p.prior) AS domain_avg_score, CASE WHEN d.n > 20 THEN 1 ELSE 0 END AS commondomain,
       CAST(coalesce(v.subreddit_index, s.size) AS INTEGER) AS subreddit_index
FROM ({_TEST}) t CROSS JOIN p CROSS JOIN s LEFT JOIN a ON t.author = a.author
LEFT JOIN d ON t.domain = d.domain LEFT JOIN v ON t.subreddit = v.subreddit"""

_ONEHOT = f"""
WITH v AS ({CATEGORY_INDEX_SQL}), s AS (SELECT CAST(count(*) AS INTEGER) AS size FROM v)
SELECT t.id, t.subreddit,
       CASE WHEN s.size = 0 THEN CAST([] AS INTEGER[])
            ELSE list_transform(range(s.size), lambda x: CASE WHEN x = v.subreddit_index THEN 1 ELSE 0 END) END
       AS subreddit_onehot
FROM ({{rows}}) t CROSS JOIN s LEFT JOIN v ON t.subreddit = v.subreddit"""
FEATURE_MODEL_LOOKUPS_SQL = f"""
WITH t AS ({_TRAIN}), k AS (
SELECT 'author' AS lookup, author AS key_value, count(*) AS n_train, avg(score) AS mean_score, NULL AS commondomain, NULL AS subreddit_index
FROM t WHERE author IS NOT NULL GROUP BY author
UNION ALL SELECT 'domain', domain, count(*), avg(score), CASE WHEN count(*) > 20 THEN 1 ELSE 0 END, NULL
FROM t WHERE domain IS NOT NULL GROUP BY domain
UNION ALL SELECT 'subreddit', subreddit, n, NULL, NULL, subreddit_index FROM ({CATEGORY_INDEX_SQL}))
SELECT *, count(*) OVER (PARTITION BY lookup) AS lookup_rows FROM k"""

ONE_HOT_SUBREDDIT_SQL = _ONEHOT.replace("{rows}", _TRAIN)
ONE_HOT_ALIGNED_SQL = _ONEHOT.replace("{rows}", _TEST)

UNSEEN_KEY_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{k}' AS key_name, CAST(count(*) AS BIGINT) AS n_test,
       CAST(count(*) FILTER (WHERE t.{k} IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE t.{k} IS NOT NULL AND s.{k} IS NULL) AS BIGINT) AS n_unseen,
       CAST(count(DISTINCT CASE WHEN t.{k} IS NOT NULL AND s.{k} IS NULL THEN t.{k} END) AS BIGINT)
       AS n_distinct_unseen
FROM ({_TEST}) t LEFT JOIN (SELECT DISTINCT {k} FROM ({_TRAIN})) s ON t.{k} = s.{k}""" for k in
    ("author", "domain", "subreddit"))


_EARLIER = "ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PAST = ", ".join(f"""CASE WHEN {key} IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY {key} {_EARLIER}) END AS {key}_past_posts,
  CASE WHEN {key} IS NOT NULL AND count(*) OVER (PARTITION BY {key} {_EARLIER}) > 0
       THEN avg(score) OVER (PARTITION BY {key} {_EARLIER}) ELSE avg(score) OVER ({_EARLIER}) END AS {key}_past_score""" for key in ("author", "domain"))
PAST_SCORE_FEATURES_SQL = f"SELECT id, created_utc, author, domain, {_PAST} FROM submissions"
