"""The feature model: every lookup learned on the train month, saved as tables.

``FeatureModel.fit`` learns, from train rows only, the author and domain score means,
the domain row counts and the subreddit vocabulary, and writes each as a Parquet table
under the model folder with a one-row metadata table (prior, train rows, vocabulary
size). ``transform`` applies them to either month with size-checked lookup joins, so
test features never depend on test scores.

Title features (translation, sentiment, tokens, lengths) come from side tables, not from
train labels; they are computed once per distinct title.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.functions import calendar as cal
from scorecast.functions import text as tx
from scorecast.operators import lookups as lk
from scorecast.operators.columns import indicator_columns

LOOKUPS = ("author", "domain", "subreddit")
_META_SCHEMA = "prior double, n_train long, vocab_size int"


def title_features(df: DataFrame, translations: DataFrame, lexicon: DataFrame, total_rows: int) -> DataFrame:
    """Adds title_translated, title_sentiment, tokens, word counts and lengths."""
    lookup = lk.title_lookup(df, translations, lk.word_polarity(lexicon))
    out = lk.apply_title_lookup(df, lookup, total_rows)
    t = F.col("title_translated")
    return out.withColumns({
        "title_tokenized": tx.tokenize(t),
        "wordCount": tx.word_count(t),
        "length_of_title": tx.text_length(t),
        "avg_word_length": tx.avg_word_length(t),
    }).withColumn("title_stopwords_removed", tx.remove_stopwords("title_tokenized"))


def row_features(df: DataFrame) -> DataFrame:
    """Calendar, URL and indicator features; each is a per-row expression."""
    t = F.col(preset.TIME)
    out = df.withColumns({
        "date": cal.epoch_timestamp(t),
        "day_of_week": cal.day_name(t),
        "hour": cal.hour_of_day(t),
        "week_day": cal.week_day(t),
        "entropy": tx.char_entropy("url"),
        "no_of_digits": tx.digit_count("url"),
        "url_length": tx.text_length("url"),
    })
    return indicator_columns(out, preset.INDICATORS)


@dataclass
class FeatureModel:
    path: str
    prior: float
    n_train: int
    vocab_size: int

    # ---- fitting -------------------------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, path: str, lookups: tuple[str, ...] = LOOKUPS) -> "FeatureModel":
        """Learn the ``lookups`` from ``train``, all of them by default, and write them under ``path`` (replacing it)."""
        spark = train.sparkSession
        for name in lookups:
            table = lk.category_index(train, name, "subreddit_index") if name == "subreddit" else lk.key_stats(train, name, preset.LABEL)
            table.write.mode("overwrite").parquet(f"{path}/{name}")
        vocab_size = spark.read.parquet(f"{path}/subreddit").count() if "subreddit" in lookups else 0
        # Prior and train rows follow from a table of means: NULL keys form a group.
        keyed = [name for name in lookups if name != "subreddit"]
        stats = spark.read.parquet(f"{path}/{keyed[0]}") if keyed else lk.key_stats(train.select(F.lit(0).alias("all"), preset.LABEL), "all", preset.LABEL)
        meta = stats.agg(
            (F.sum("total").cast("double") / F.sum("n")).alias("prior"),
            F.sum("n").cast("long").alias("n_train"),
        ).withColumn("vocab_size", F.lit(vocab_size).cast("int"))
        meta.write.mode("overwrite").json(f"{path}/meta")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        row = spark.read.schema(_META_SCHEMA).json(f"{path}/meta").first()
        return cls(path, row["prior"], int(row["n_train"] or 0), int(row["vocab_size"] or 0))

    def copy_to(self, spark: SparkSession, path: str) -> "FeatureModel":
        """Write the lookups and metadata to ``path`` (replacing it), e.g. beside a regressor."""
        for name in LOOKUPS:
            self.table(spark, name).write.mode("overwrite").parquet(f"{path}/{name}")
        spark.read.schema(_META_SCHEMA).json(f"{self.path}/meta").write.mode("overwrite").json(f"{path}/meta")
        return FeatureModel.load(spark, path)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")

    # ---- applying ------------------------------------------------------------------
    def author_mean(self, df: DataFrame, split: str) -> DataFrame:
        """avg_author_score.

        Train rows use their own group's mean (the row included, NULL keys grouped); test
        rows use the train mean of their key, or the prior when NULL or unseen.
        """
        stats = self.table(df.sparkSession, "author")
        if split == "train":
            return lk.window_mean(df, stats, "author", "avg_author_score", self.n_train)
        return lk.mean_or_prior(df, stats, "author", "avg_author_score", self.prior, self.n_train)

    def domain_features(self, df: DataFrame, split: str) -> DataFrame:
        """domain_avg_score, by the rule of ``author_mean``, with domaincount and commondomain."""
        return lk.mean_and_frequency(df, self.table(df.sparkSession, "domain"), "domain", "domain_avg_score", "domaincount", "commondomain",
                                     preset.COMMON_DOMAIN_MIN_ROWS, None if split == "train" else self.prior, self.n_train)

    def target_means(self, df: DataFrame, split: str) -> DataFrame:
        """avg_author_score and domain_avg_score."""
        return self.domain_features(self.author_mean(df, split), split).drop("domaincount", "commondomain")

    def domain_frequency(self, df: DataFrame) -> DataFrame:
        """domaincount (train rows with the domain; 0 for NULL or unseen) and commondomain."""
        return lk.frequency_and_flag(df, self.table(df.sparkSession, "domain"), "domain", "domaincount",
                                     "commondomain", preset.COMMON_DOMAIN_MIN_ROWS, self.n_train)

    def subreddit_index(self, df: DataFrame) -> DataFrame:
        """subreddit_index: the train index, or the vocabulary size when NULL or unseen."""
        return lk.index_or_unseen(df, self.table(df.sparkSession, "subreddit"), "subreddit",
                                  "subreddit_index", self.vocab_size, self.n_train)

    def subreddit_onehot(self, df: DataFrame) -> DataFrame:
        out = self.subreddit_index(df)
        return out.withColumn(preset.ONEHOT_BLOCK, lk.one_hot(F.col("subreddit_index"), self.vocab_size))

    def transform(self, df: DataFrame, split: str, translations: DataFrame, lexicon: DataFrame) -> DataFrame:
        """The feature table of one month's cleaned rows, with the keys it was made from.

        Narrow lookups are joined first; long texts and token arrays come last, so no join has to move them.
        """
        out = self.subreddit_index(self.domain_features(self.author_mean(df, split), split))
        out = title_features(out, translations, lexicon, self.n_train)
        out = row_features(out).withColumn(preset.ONEHOT_BLOCK, lk.one_hot(F.col("subreddit_index"), self.vocab_size))
        return out.select(*FEATURE_COLUMNS, *KEY_COLUMNS)


KEY_COLUMNS = ["created_utc", "author", "domain", "subreddit", "subreddit_type", "subreddit_index"]
FEATURE_COLUMNS = [
    "id", "split", "score", "num_comments", "brand_safe", "can_gild", "is_crosspostable", "no_follow",
    "over_18", "title_translated", "title_sentiment", "avg_author_score", "domain_avg_score",
    "title_tokenized", "title_stopwords_removed", "wordCount", "length_of_title", "avg_word_length",
    "date", "day_of_week", "hour", "week_day", "entropy", "no_of_digits", "url_length", "public",
    "archived", "all_ads", "promo_adult_nsfw", preset.ONEHOT_BLOCK, "domaincount", "commondomain",
]
