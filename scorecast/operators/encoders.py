"""Text encoders over token arrays: hashed term counts, IDF weights and word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import IDF, HashingTF, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hashed_tf(df: DataFrame, tokens: str, out: str, buckets: int) -> DataFrame:
    """Term counts hashed into ``buckets`` (MurmurHash3 x86_32, seed 42, non-negative modulo).

    NULL token arrays give NULL; counts sum to the number of tokens.
    """
    tf = HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=buckets)
    staged = df.withColumn("__tokens", F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    hashed = tf.transform(staged)
    return hashed.withColumn(out, F.when(F.col(tokens).isNotNull(), vector_to_array(F.col("__tf")))).drop(
        "__tokens", "__tf")


def fit_idf(train: DataFrame, tf: str):
    """IDF over the train rows with term counts: ln((m + 1) / (df + 1)) per bucket."""
    from pyspark.ml.functions import array_to_vector

    rows = train.where(F.col(tf).isNotNull()).select(array_to_vector(F.col(tf)).alias("__tf"))
    return IDF(inputCol="__tf", outputCol="__idf", minDocFreq=0).fit(rows)


def apply_idf(df: DataFrame, model, tf: str, out: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    staged = df.withColumn("__tf", array_to_vector(F.coalesce(F.col(tf), F.array().cast("array<double>"))))
    weighted = model.transform(staged)
    return weighted.withColumn(out, F.when(F.col(tf).isNotNull(), vector_to_array(F.col("__idf")))).drop(
        "__tf", "__idf")


MIN_COUNT = 5  # rows' tokens that a word needs for a vector of its own
MOST_WORDS = 200_000  # words with vectors of their own, the most frequent ones; training keeps them all on the driver
RARE = " "  # stands for all other words; tokens hold no space


@dataclass
class WordVectors:
    """Word vectors, and the words that have one of their own. All rarer words share one."""

    model: Word2VecModel
    own: pa.Array

    def transform(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """Each row's mean word vector (zeros for no tokens; NULL tokens give NULL)."""
        known = F.coalesce(with_rare_words(df.sparkSession, self.own)(F.col(tokens)), F.array().cast("array<string>"))
        vectors = self.model.copy().setInputCol("__tokens").setOutputCol("__vector").transform(df.withColumn("__tokens", known))
        return vectors.withColumn(out, F.when(F.col(tokens).isNotNull(), vector_to_array(F.col("__vector")))).drop("__tokens", "__vector")


def with_rare_words(spark: SparkSession, own: pa.Array):
    """A column function that puts ``RARE`` in place of all words that have no vector of their own."""
    shared = spark.sparkContext.broadcast(own)

    @F.arrow_udf("array<string>")
    def replace(tokens: pa.Array) -> pa.Array:
        words = tokens.flatten()
        words = pc.if_else(pc.is_in(words, value_set=shared.value), words, RARE)
        sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.ListArray.from_arrays(offsets, words, mask=tokens.is_null())
    return replace


def fit_word_vectors(train: DataFrame, tokens: str, size: int, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS, seed: int = 42) -> WordVectors:
    """Word vectors learned from the train token arrays (NULL arrays skipped), in as many tasks as there are cores.

    Words are counted in Spark. Only the ``most_words`` most frequent ones with ``min_count`` occurrences reach the driver, which bounds its memory.
    """
    spark, rows = train.sparkSession, train.where(F.col(tokens).isNotNull()).select(tokens)
    counts = rows.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    own = pa.array([r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most_words).collect()], pa.string())
    known = rows.select(with_rare_words(spark, own)(F.col(tokens)).alias("__tokens"))
    learner = Word2Vec(numPartitions=spark.sparkContext.defaultParallelism, vectorSize=size, minCount=1, seed=seed, inputCol="__tokens", outputCol="__vector")
    return WordVectors(learner.fit(known), own)
