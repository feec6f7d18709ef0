"""Dropping lines that many documents share.

Lines are compared by the 128-bit hash of a normalised key. Hashes are range-partitioned with
documents and positions as the secondary order, so each partition streams through its keys and gives
one row for each: the number of documents and the one that keeps the line. A key that a third of all
documents hold spans many partitions, whose rows for it are added up. What goes is returned as one
bitmap per document, 64 lines to a number; no text moves for the decision.

Edge cases: a NULL or empty text is one empty line. Line breaks are ``\\n`` only. Rows that repeat an id count
as one document, and each is cut by its own text. A NULL id counts as smaller than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.frames import cut, table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


def dropped_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                  min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, text_hash, dropped, n_dropped) of each document that loses lines.

    Bit i of number j in ``dropped`` stands for line 64 * j + i. A key of at least ``min_chars`` characters in at
    least ``min_documents`` documents keeps its lines in the document of the largest id alone.
    """
    each = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(lines(text)).alias("line", "value"))
    each = each.withColumn("value", line_key(F.col("value"))).where(F.length("value") >= min_chars)
    each = cut(each.select("id", "text_hash", "line", F.xxhash64("value").alias("high"), F.xxhash64(F.lit(1), "value").alias("low")))
    order = [F.col("high"), F.col("low"), F.col("id").desc(), F.col("line")]
    streamed = each.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    holders = streamed.groupBy("high", "low", "id").agg(F.min("line").alias("line"))
    common = (holders.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
              .where(F.col("n") >= min_documents))
    gone = each.join(common, ["high", "low"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    words = (gone.groupBy("id", "text_hash", F.shiftright("line", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits")))
    sparse = words.groupBy("id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("sparse"), F.max("word").alias("last"),
        F.sum(F.bit_count("bits")).alias("n_dropped"))
    dense = F.transform(F.sequence(F.lit(0), F.col("last")), lambda i: F.coalesce(F.try_element_at("sparse", i), F.lit(0).cast("long")))
    return sparse.select("id", "text_hash", dense.alias("dropped"), "n_dropped")


def without_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``docs`` with its text column cut, and columns ``n_lines`` (before the cut) and ``n_dropped``."""
    gone = dropped_lines(docs, key, text, **limits).select(*[F.col(c).alias(f"__{c}") for c in ("id", "text_hash", "dropped", "n_dropped")])
    joined = docs.join(gone, F.col(key).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__text_hash")), "left")

    def stays(line: Column, i: Column) -> Column:
        word = F.coalesce(F.get("__dropped", F.shiftright(i, 6)), F.lit(0).cast("long"))
        return F.getbit(word, i % 64) == 0

    kept = F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(F.array_join(F.filter(lines(text), stays), "\n"))
    others = [F.col(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    cut_text = joined.select(*others, kept.alias(text), F.size(lines(text)).cast("long").alias("n_lines"),
                             F.coalesce("__n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    return cut_text.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of its lines, of those dropped, and a digest of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_common_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                             F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
