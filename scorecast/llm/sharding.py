"""Balanced shards by sampled splitters.

Documents are ordered by a key in which equal texts are neighbours. A sample of keys, drawn with
a probability that follows the document's size, gives quantile boundaries, and ranges between them hold about the same
number of bytes. A range that turns out overfull gets boundaries from a sample of its own. Exact byte
totals of the ranges then place every document. Large documents, of which there can be few only, are dealt
out first, and the others fill the shards up, so shard sizes differ by one small document at most.

A large group of equal texts is no obstacle: the lower bits of the key come from the document's id, so boundaries
can fall inside the group.

Edge cases: a NULL text has size 1, as an empty one. Rows that repeat an id are placed one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from scorecast.llm.frames import cut, table

SHARDS = 8
SAMPLE = 8_192  # keys drawn for the boundaries
RANGES = 256
LARGE = 500  # a document is large if it has more than this part of a shard
_GROUP_BITS = ~0xFFFFF


def size_weighted_keys(rows: DataFrame, n: int) -> list[int]:
    """``n`` keys, larger documents more likely, in ascending order; the same ones in each run."""
    chance = (F.pmod(F.xxhash64("place", "key", F.lit("draw")), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    drawn = rows.select("place", (-F.log(chance) / F.col("size")).alias("turn")).orderBy("turn", "place").limit(n)
    return sorted(r["place"] for r in drawn.collect())


def quantiles(keys: list[int], parts: int) -> list[int]:
    return [keys[len(keys) * i // parts] for i in range(1, parts)] if keys else []


def in_ranges(rows: DataFrame, boundaries: list[int]) -> DataFrame:
    """``rows`` with the number of the range that ``place`` falls in."""
    edges = np.array(boundaries, np.int64)

    @F.arrow_udf(IntegerType())
    def number(place: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, place.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return rows.withColumn("range", number("place"))


def shards(docs: DataFrame, n_shards: int = SHARDS, key: str = "doc_id", text: str = "text",
           n_ranges: int = RANGES, sample: int = SAMPLE) -> DataFrame:
    """(key, size, text_crc32, shard, slot): shards of near equal bytes; slots count from 0 in each shard."""
    whole = F.coalesce(F.col(text), F.lit(""))
    place = F.xxhash64(whole).bitwiseAND(F.lit(_GROUP_BITS)).bitwiseOR(F.xxhash64(F.col(key)).bitwiseAND(F.lit(~_GROUP_BITS)))
    rows = cut(docs.select(F.col(key).alias("key"), (F.octet_length(whole) + 1).cast("long").alias("size"),
                           F.crc32(whole.cast("binary")).alias("text_crc32"), place.alias("place")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    # Fewer than LARGE * n_shards documents can exceed this size, so one task may deal them out, largest first, to and fro.
    is_large = F.col("size") > total / (LARGE * n_shards)
    nth = F.row_number().over(Window.orderBy(F.desc("size"), "place", "key")) - 1
    turn = (nth % (2 * n_shards)).cast("int")
    dealt = rows.where(is_large).withColumn("shard", F.when(turn < n_shards, turn).otherwise(2 * n_shards - 1 - turn))
    dealt = cut(dealt.withColumn("slot", F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("size"), "place", "key")) - 1))
    taken = {r["shard"]: (r["n"], r["bytes"]) for r in
             dealt.groupBy("shard").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()}
    taken = [taken.get(shard, (0, 0)) for shard in range(n_shards)]
    room = level_room([used for _, used in taken], total - sum(used for _, used in taken))

    small = rows.where(~is_large)
    ranged, sums = ranges_of(small, total, n_ranges, sample)
    # One row per range; their number follows from n_ranges, not from the data.
    ends = np.cumsum([[r["bytes"], r["n"]] for r in sums], axis=0).tolist() if sums else []
    starts = docs.sparkSession.createDataFrame([(r["range"], b - r["bytes"], n - r["n"]) for r, (b, n) in zip(sums, ends)],
                                               "range int, bytes_before long, rows_before long")
    own = Window.partitionBy("range").orderBy("place", "key", "size")
    placed = (ranged.withColumn("upto", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("nth", F.row_number().over(own)).join(F.broadcast(starts), "range"))
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    shard = sum(((middle >= edge).cast("int") for edge in np.cumsum(room)[:-1].tolist()), F.lit(0))
    placed = cut(placed.select("key", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("nth")).alias("row")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    before = F.element_at(F.array(*[F.lit(n) for n, _ in taken]), F.col("shard") + 1)
    placed = placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("row") - F.col("first") + before)
    columns = ["key", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    return dealt.select(*columns).union(placed.select(*columns)).withColumnRenamed("key", key)


def level_room(used: list[int], rest: int) -> list[float]:
    """How much of ``rest`` each shard takes so that all end up as equal as can be."""
    order = sorted(used)
    level = next(x for n in range(len(used), 0, -1) if (x := (rest + sum(order[:n])) / n) >= order[n - 1])
    return [max(0.0, level - own) for own in used]


def ranges_of(rows: DataFrame, total: int, n_ranges: int, sample: int) -> tuple[DataFrame, list]:
    """``rows`` in ranges by sampled splitters, and (range, bytes, n) of each in order. Overfull ranges are subdivided."""
    boundaries = sorted(set(quantiles(size_weighted_keys(rows, sample), n_ranges)))
    while True:
        ranged = in_ranges(rows, boundaries)
        sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("range").collect()
        finer = set(boundaries)
        for r in sums:
            if r["bytes"] > 4 * total / n_ranges and r["n"] > 1:
                finer.update(quantiles(size_weighted_keys(ranged.where(F.col("range") == r["range"]), sample), 8))
        if len(finer) == len(boundaries):
            return ranged, sums
        boundaries = sorted(finer)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, by the law that shards hold near equal numbers of bytes."""
    return shards(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
