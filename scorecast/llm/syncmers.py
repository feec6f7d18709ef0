"""Document fingerprints from closed syncmers.

Of all runs of ``K`` characters of a text, those whose smallest inner run of ``S`` characters (by hash) is the
first or the last one are its anchors. Characters serve at every length, so that texts of different length, and texts
without spaces, stay comparable. That a run is an anchor depends on the run alone, not on its surroundings, so an edit moves no anchor that it doesn't touch. The
fingerprint holds the ``SKETCH`` smallest anchor hashes; comparing two of them estimates the share
of anchors that two texts have in common.

All of it is built-in array functions over one row, so nothing is shuffled to fingerprint a text.

Edge cases: a NULL text counts as empty, and an empty text has an empty fingerprint, which is like itself (1) and unlike any
other (0). A text without any anchor, such as one of fewer than ``K`` characters, gets the whole text as its anchor. Rows that repeat an id and text get the same
result; rows that repeat an id with another text follow each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.frames import cut, running_total, table

K, S = 5, 2
SKETCH = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """Hashes of the closed syncmers of a text, in the order of their positions."""
    hashes = F.transform(F.split(text, ""), lambda character: F.xxhash64(character))
    inner = let(hashes, lambda h: F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b)))
    # The last character's inner run lacks its second character, so the last K - 1 positions start no whole run.
    runs = let(inner, lambda h: let(F.greatest(F.size(h) - (K - 1), F.lit(0)), lambda n: F.arrays_zip(
        F.slice(h, 1, n), F.slice(h, 2, n), F.slice(h, 3, n), F.slice(h, 4, n))))
    edge = F.filter(runs, lambda r: F.least(r["0"], r["3"]) <= F.least(r["1"], r["2"]))
    found = F.transform(edge, lambda r: F.hash(r["0"], r["2"], r["3"]))
    whole = F.when(text == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    return let(found, lambda some: F.when(F.size(some) > 0, some).otherwise(whole))


def sketch(text: Column) -> Column:
    """The smallest distinct anchor hashes, in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(anchors(text))), 1, SKETCH)


def written(found: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the anchors behind two sketches."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def followers(docs: DataFrame) -> DataFrame:
    """(id, text_hash, wanted, next_id, next_hash): each document's successor by descending id; the first follows the last.

    ``wanted`` is a third of the document's length.
    """
    order = [F.col("id").desc_nulls_last(), F.col("text_hash")]
    numbered = cut(running_total(docs.groupBy("id", "text_hash").agg(F.first("n_chars").alias("n_chars")), order, F.lit(1), "nth"))
    n = max(numbered.count(), 1)
    ahead = numbered.select(F.col("nth").alias("follows"), F.col("id").alias("next_id"), F.col("text_hash").alias("next_hash"))
    return (numbered.withColumn("follows", F.col("nth") % n + 1).join(ahead, "follows")
            .select("id", "text_hash", F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"), "next_id", "next_hash"))


def with_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, found, edited, next_found): every text, its sketch, an edited text, and the next document's sketch.

    The edited text has its last third replaced by as many characters from the start of the next document.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.col(key).alias("id"), F.xxhash64(whole).alias("text_hash"), whole.alias("text"))
    pairs = followers(base.select("id", "text_hash", F.length("text").alias("n_chars")))
    base = base.withColumn("found", sketch(F.col("text")))
    same = F.col("id").eqNullSafe(F.col("next_id")) & (F.col("text_hash") == F.col("next_hash"))
    ahead = (base.join(pairs.withColumnsRenamed({"id": "for_id", "text_hash": "for_hash"}), same)
             .select("for_id", "for_hash", "wanted", F.substring("text", F.lit(1), F.col("wanted")).alias("start"), F.col("found").alias("next_found"))
             .dropDuplicates(["for_id", "for_hash"]))
    own = F.col("id").eqNullSafe(F.col("for_id")) & (F.col("text_hash") == F.col("for_hash"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("wanted")), F.col("start"))
    return base.join(ahead, own).select(F.col("id").alias(key), "text", "found", edited.alias("edited"), "next_found")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare both, and the document with the next one."""
    both = with_edited(table(spark, data_dir, "documents")).withColumn("edited_found", sketch(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("found")).alias("fingerprint"), written(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"), likeness(F.col("found"), F.col("next_found")).alias("near_next"))
