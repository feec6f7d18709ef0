"""Lookups learned on the train month and applied to either month.

Each builder is a grouped aggregate: partial aggregation combines rows before the
shuffle, so a key that holds a large share of the rows costs one row per task. Each
applier is a ``lookup_join``, which keeps the row count of its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.functions import text as tx
from scorecast.operators.joins import lookup_join
from scorecast.operators.ordering import dense_order_index


def key_stats(train: DataFrame, key: str, target: str) -> DataFrame:
    """(key, n, total, mean) per key; a NULL key forms one group of its own."""
    return train.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("total"),
                                  F.avg(target).alias("mean"))


def target_prior(train: DataFrame, target: str) -> DataFrame:
    """One row: the mean of ``target`` over all train rows (not the mean of group means)."""
    return train.agg(F.avg(target).alias("prior"))


def category_index(train: DataFrame, key: str, index: str = "index") -> DataFrame:
    """(key, n, index): 0 is the most frequent non-NULL value; ties by value ascending."""
    counts = train.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return dense_order_index(counts, [F.desc("n"), F.asc(key)], name=index)


def window_mean(df: DataFrame, stats: DataFrame, key: str, out: str, total_rows: int) -> DataFrame:
    """Each row gets the mean of its key's group, its own row included (NULL keys grouped)."""
    lookup = stats.select(key, "n", F.col("mean").alias(out))
    return lookup_join(df, lookup, key, null_safe=True, freq="n", total_rows=total_rows).drop("n")


def mean_or_prior(df: DataFrame, stats: DataFrame, key: str, out: str, prior: float, total_rows: int) -> DataFrame:
    """Each row gets the train mean of its key, or ``prior`` for a NULL or unseen key."""
    lookup = stats.where(F.col(key).isNotNull()).select(key, "n", F.col("mean").alias(out))
    joined = lookup_join(df, lookup, key, freq="n", total_rows=total_rows).drop("n")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(prior)))


def frequency_and_flag(df: DataFrame, stats: DataFrame, key: str, count_col: str, flag_col: str,
                       min_rows: int, total_rows: int) -> DataFrame:
    """Row count of the key in train (0 for NULL or unseen), and 1 when it exceeds ``min_rows``."""
    lookup = stats.where(F.col(key).isNotNull()).select(key, F.col("n").alias(count_col), F.col("n").alias("__f"))
    joined = lookup_join(df, lookup, key, freq="__f", total_rows=total_rows).drop("__f")
    count = F.coalesce(F.col(count_col), F.lit(0)).cast("long")
    return joined.withColumn(count_col, count).withColumn(flag_col, F.when(count > min_rows, 1).otherwise(0))


def mean_and_frequency(df: DataFrame, stats: DataFrame, key: str, mean_col: str, count_col: str, flag_col: str, min_rows: int,
                       prior: float | None, total_rows: int) -> DataFrame:
    """What ``frequency_and_flag`` adds, and the mean of the key's train rows, in one join.

    Without a ``prior`` NULL keys have the mean of their own group. With one, they and unseen keys get the prior.
    """
    lookup = stats.select(key, F.col("n").alias(count_col), F.col("mean").alias(mean_col))
    joined = lookup_join(df, lookup, key, null_safe=True, freq=count_col, total_rows=total_rows)
    known = F.col(key).isNotNull()
    mean = F.col(mean_col) if prior is None else F.coalesce(F.when(known, F.col(mean_col)), F.lit(prior))
    count = F.coalesce(F.when(known, F.col(count_col)), F.lit(0)).cast("long")
    return joined.withColumns({mean_col: mean, count_col: count, flag_col: F.when(count > min_rows, 1).otherwise(0)})


def index_or_unseen(df: DataFrame, vocab: DataFrame, key: str, index: str, size: int, total_rows: int) -> DataFrame:
    """The train index of the key, or ``size`` (out of range) when NULL or unseen."""
    lookup = vocab.select(key, index, F.col("n").alias("__f"))
    joined = lookup_join(df, lookup, key, freq="__f", total_rows=total_rows).drop("__f")
    return joined.withColumn(index, F.coalesce(F.col(index), F.lit(size)).cast("int"))


def one_hot(index: Column, size: int) -> Column:
    """An array of ``size`` 0/1 entries with a 1 at ``index`` (all zeros when out of range)."""
    if size <= 0:
        return F.array().cast("array<int>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(i == index, 1).otherwise(0))


def translation_table(translations: DataFrame, text: str = "text", translated: str = "translated") -> DataFrame:
    """One row per cached text; copies of a text are identical, so any one row stands for all."""
    return translations.groupBy(text).agg(F.max(translated).alias(translated))


def word_polarity(lexicon: DataFrame, word: str = "word", polarity: str = "polarity") -> DataFrame:
    """(word, polarity): the mean of a word's non-NULL senses; a word with none is left out."""
    return lexicon.where(F.col(polarity).isNotNull()).groupBy(word).agg(F.avg(polarity).alias(polarity))


def title_lookup(df: DataFrame, translations: DataFrame, polarity: DataFrame, title: str = "title") -> DataFrame:
    """Per distinct title: row count, English title and lexicon sentiment.

    Titles repeat (re-crawls, copies), so translation and scoring run once per distinct
    title; the token explode never touches the wide rows. The result is checkpointed so
    the join that applies it can check its size without recomputing it.
    """
    titles = df.where(F.col(title).isNotNull()).groupBy(title).agg(F.count(F.lit(1)).alias("n"))
    cache = translation_table(translations).withColumnRenamed("text", title)
    translated = lookup_join(titles, cache, title).withColumn(
        "title_translated", F.coalesce(F.col("translated"), F.col(title))).drop("translated")
    # One row per token (or one NULL token for a title without any). All rows of a title carry the same count and
    # translation. As grouping keys they let a hash aggregate add up the tokens, where max() of a text would sort them all.
    tokens = translated.select(title, "n", "title_translated",
                               F.explode_outer(tx.tokenize("title_translated")).alias("word"))
    scored = lookup_join(tokens, polarity, "word")
    out = scored.groupBy(title, "n", "title_translated").agg(F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("title_sentiment"))
    return out.checkpoint(eager=True)


def apply_title_lookup(df: DataFrame, lookup: DataFrame, total_rows: int | None = None,
                       title: str = "title") -> DataFrame:
    """Adds title_translated (NULL for a NULL title) and title_sentiment (0.0 without a match)."""
    joined = lookup_join(df, lookup, title, freq="n", total_rows=total_rows).drop("n")
    return joined.withColumn("title_sentiment", F.coalesce(F.col("title_sentiment"), F.lit(0.0)))
