"""Per-row features of every submission, any month: title, URL and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions import calendar as cal
from scorecast.functions import text as tx
from scorecast.functions.sql import register_url_functions
from scorecast.operators import lookups as lk
from scorecast.plans import common


def with_translated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All submissions with title_translated and title_sentiment (one lookup per distinct title)."""
    subs = common.submissions(spark, data_dir)
    lookup = lk.title_lookup(subs, common.side_table(spark, data_dir, "translations"),
                             lk.word_polarity(common.side_table(spark, data_dir, "lexicon")))
    return lk.apply_title_lookup(subs, lookup)


def title_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_translated_titles(spark, data_dir).select("id", "title", "title_translated")


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_translated_titles(spark, data_dir).select("id", "title_sentiment")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_translated_titles(spark, data_dir)
    return df.select("id", tx.word_count("title_translated").alias("wordCount"))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_translated_titles(spark, data_dir)
    return df.select("id", tx.text_length("title_translated").alias("length_of_title"),
                     tx.text_length("url").alias("url_length"))


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_translated_titles(spark, data_dir)
    return df.select("id", tx.avg_word_length("title_translated").alias("avg_word_length"))


def tokenize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_translated_titles(spark, data_dir)
    return df.select("id", tx.tokenize("title_translated").alias("title_tokenized"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_translated_titles(spark, data_dir)
    return df.select("id", tx.remove_stopwords(tx.tokenize("title_translated")).alias("title_stopwords_removed"))


def url_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.submissions(spark, data_dir).select("id", tx.char_entropy("url").alias("entropy"))


def digit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.submissions(spark, data_dir).select("id", tx.digit_count("url").alias("no_of_digits"))


def epoch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.submissions(spark, data_dir).select("id", cal.epoch_timestamp("created_utc").alias("date"))


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.submissions(spark, data_dir).select("id", cal.day_name("created_utc").alias("day_of_week"))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.submissions(spark, data_dir).select("id", cal.hour_of_day("created_utc").alias("hour"))


def week_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.submissions(spark, data_dir).select("id", cal.week_day("created_utc").alias("week_day"))


def sql_url_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register entro() and digit() for the session and call them from SQL."""
    register_url_functions(spark)
    common.submissions(spark, data_dir).select("id", "url").createOrReplaceTempView("submission_urls")
    return spark.sql("SELECT id, entro(url) AS entropy, digit(url) AS no_of_digits FROM submission_urls")


def _stopword_free_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    from scorecast.sources import submissions as src

    df = with_translated_titles(spark, data_dir)
    return df.select("id", src.split_label().alias("split"),
                     tx.remove_stopwords(tx.tokenize("title_translated")).alias("tokens"))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word-free title tokens hashed into 15 term-count buckets."""
    from scorecast import preset
    from scorecast.operators import encoders

    out = encoders.hashed_tf(_stopword_free_tokens(spark, data_dir), "tokens", "title_tf", preset.HASHED_TF_BUCKETS)
    return out.select("id", "title_tf")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by the inverse document frequency of the train month."""
    from scorecast import preset
    from scorecast.operators import encoders

    tf = encoders.hashed_tf(_stopword_free_tokens(spark, data_dir), "tokens", "title_tf", preset.HASHED_TF_BUCKETS)
    tf = tf.where(F.col("split").isNotNull()).checkpoint(eager=True)
    model = encoders.fit_idf(tf.where(F.col("split") == "train"), "title_tf")
    return encoders.apply_idf(tf, model, "title_tf", "title_tf_idf").select("id", "split", "title_tf_idf")


def word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-dimensional word vectors learned from train titles; each title gets its mean vector."""
    from scorecast import preset
    from scorecast.operators import encoders

    tokens = _stopword_free_tokens(spark, data_dir).where(F.col("split").isNotNull()).checkpoint(eager=True)
    words = encoders.fit_word_vectors(tokens.where(F.col("split") == "train"), "tokens", preset.WORD2VEC_SIZE, seed=preset.SEED)
    return words.transform(tokens, "tokens", "title_vector").select("id", "split", "title_vector")


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests.
_TRANSLATED = """
SELECT s.*, CASE WHEN s.title IS NULL THEN NULL ELSE coalesce(t.translated, s.title) END AS title_translated
FROM submissions s LEFT JOIN (SELECT text, max(translated) AS translated FROM translations GROUP BY text) t
  ON s.title = t.text"""
_OUTER = r"'^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$'"

TITLE_TRANSLATION_SQL = f"SELECT id, title, title_translated FROM ({_TRANSLATED})"

WORD_COUNT_SQL = f"SELECT id, CAST(len(string_split(title_translated, ' ')) AS INTEGER) AS wordCount FROM ({_TRANSLATED})"

TEXT_LENGTH_SQL = f"""
SELECT id, CAST(length(title_translated) AS INTEGER) AS length_of_title, CAST(length(url) AS INTEGER) AS url_length
FROM ({_TRANSLATED})"""

AVG_WORD_LENGTH_SQL = f"""
SELECT id, (length(title_translated) - len(string_split(title_translated, ' ')) + 1)
           / CAST(len(string_split(title_translated, ' ')) AS DOUBLE) AS avg_word_length
FROM ({_TRANSLATED})"""

TOKENIZE_TITLE_SQL = f"""
SELECT id, list_filter(regexp_split_to_array(lower(title_translated), '[^a-zA-Z0-9_]+'), lambda x: x <> '')
       AS title_tokenized
FROM ({_TRANSLATED})"""

LEXICON_SENTIMENT_SQL = f"""
WITH t AS ({_TRANSLATED}),
w AS (SELECT word, avg(polarity) AS polarity FROM lexicon WHERE polarity IS NOT NULL GROUP BY word),
d AS (SELECT DISTINCT title_translated FROM t WHERE title_translated IS NOT NULL),
k AS (SELECT title_translated, unnest(list_filter(regexp_split_to_array(lower(title_translated), '[^a-zA-Z0-9_]+'),
                                                  lambda x: x <> '')) AS word FROM d),
s AS (SELECT k.title_translated, avg(w.polarity) AS sentiment FROM k JOIN w USING (word) GROUP BY 1)
SELECT t.id, coalesce(s.sentiment, 0.0) AS title_sentiment FROM t LEFT JOIN s USING (title_translated)"""

_URL_ENTROPY = f"""
WITH u AS (SELECT DISTINCT url, regexp_replace(url, {_OUTER}, '', 'g') AS s FROM submissions WHERE url IS NOT NULL),
c AS (SELECT url, s, unnest(string_split(s, '')) AS ch FROM u WHERE length(s) > 0),
n AS (SELECT url, ch, count(*) AS k, any_value(length(s)) AS total FROM c GROUP BY url, ch)
SELECT url, -sum((k / total) * log2(k / total)) AS entropy FROM n GROUP BY url"""
_ENTROPY = "CASE WHEN s.url IS NULL THEN NULL ELSE coalesce(e.entropy, 0.0) END"
_DIGITS = r"CAST(length(regexp_replace(s.url, '[^\p{Nd}]', '', 'g')) AS INTEGER)"

URL_ENTROPY_SQL = f"SELECT s.id, {_ENTROPY} AS entropy FROM submissions s LEFT JOIN ({_URL_ENTROPY}) e ON s.url = e.url"

DIGIT_COUNT_SQL = f"SELECT s.id, {_DIGITS} AS no_of_digits FROM submissions s"

SQL_URL_FUNCTIONS_SQL = f"""
SELECT s.id, {_ENTROPY} AS entropy, {_DIGITS} AS no_of_digits
FROM submissions s LEFT JOIN ({_URL_ENTROPY}) e ON s.url = e.url"""

EPOCH_TIMESTAMP_SQL = "SELECT id, make_timestamp(created_utc * 1000000) AS date FROM submissions"
DAY_NAME_SQL = "SELECT id, dayname(make_timestamp(created_utc * 1000000)) AS day_of_week FROM submissions"
HOUR_OF_DAY_SQL = "SELECT id, CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour FROM submissions"
WEEK_DAY_SQL = "SELECT id, CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS INTEGER) AS week_day FROM submissions"
