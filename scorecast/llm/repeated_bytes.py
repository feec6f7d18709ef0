"""Removing byte strings that occur earlier in the corpus, by ranks that double their reach.

A removed byte is covered by a string of ``length`` bytes that also starts earlier: in a document of
smaller id, or before it in the same one. Whether two positions start the same string follows from
ranks that double their reach: the rank of 2n bytes comes from the pair of ranks at a position and n bytes on.
Positions drop out as soon as a rank is unique, and the doubling ends past the length asked for.

* **Within a document** ranks double from 1 to 32 bytes in one pass over the text. Every string of ``length`` bytes
  is filed under its smallest 32-byte rank. Neighbouring strings under the same rank form a run, so there are
  about three runs for 100 bytes.
* **Runs** are sorted by rank in Spark. A rank that occurs once ends its run's part. Of equal runs all but the first go entirely.
* **What remains** are first runs that share a rank with a different run, at the edges of copied passages. Their
  positions are ranked for the whole length one by one and sorted again; all but the first of each rank go. Only these stretches
  of the texts are moved for it.

The doubling itself runs inside tasks, on a text's own positions. Spark sorts ranks twice, after 32 and after ``length`` bytes, not after every doubling.

Ranks are 64-bit fingerprints of what they stand for, so no global numbering has to be sent back between
the steps. Each task first reduces equal runs to their first one, so a text that a third of all rows hold arrives once per batch.

Edge cases: a NULL text counts as empty. A text shorter than ``length`` loses nothing. Exact repeats of a row (id and text) count as
one document; other rows that share an id follow each other in an arbitrary but fixed order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from scorecast.llm.frames import cut, table

LENGTH = 100
SEED_BYTES = 32  # strings are filed under their smallest rank of so many bytes
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_HALF, _SOME = np.uint64(32), np.uint64(29)
_RANKS_OF_BYTES, _FACTORS = np.random.default_rng(20).integers(0, 1 << 63, (2, 256)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
KEPT = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A rank for each pair of ranks."""
    mixed = left * _A + (right ^ right >> _SOME) * _B
    return mixed ^ mixed >> _HALF


def doubled_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the ``SEED_BYTES`` and of the ``length`` bytes that start at each position."""
    rank, reach, seeds = _RANKS_OF_BYTES[data], 1, None
    while reach * 2 <= length:
        rank, reach = paired(rank[:-reach], rank[reach:]), reach * 2
        if reach == SEED_BYTES:
            seeds = rank
    n = len(data) - length + 1
    return seeds, paired(rank[:n], rank[length - reach:length - reach + n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(smallest rank, rank of the run, first position, number of positions) of neighbours under one smallest rank."""
    seeds, ranks = doubled_ranks(data, length)
    smallest = sliding_min(seeds, length - SEED_BYTES + 1)
    # A run also ends where its smallest rank falls out of reach, as an equal one may follow.
    starts = np.flatnonzero(np.append(True, (smallest[1:] != smallest[:-1]) | (seeds[:len(ranks) - 1] == smallest[:-1])))
    sizes = np.diff(starts, append=len(ranks))
    within = np.arange(len(ranks)) - np.repeat(starts, sizes)
    return smallest[starts], np.add.reduceat(ranks * _FACTORS[within & 255], starts), starts, sizes


def _firsts(rank: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether a row has the smallest ``place`` of all rows of its rank."""
    order = np.lexsort((place, rank))
    new = np.append(True, rank[order][1:] != rank[order][:-1])
    least = place[order][new][np.cumsum(new) - 1]
    first = np.empty(len(rank), bool)
    first[order] = place[order] == least
    return first


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """(place in id order, row, bytes) of each text of the batch; equal rows share a place."""
    ids, copies = batch["id"].fill_null(np.iinfo(np.int64).min).to_numpy(), batch["copy"].to_numpy()
    order = np.lexsort((copies, ids))
    new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(copies[order]) != 0))[:len(ids)]
    place = np.empty(len(ids), np.int64)
    place[order] = np.cumsum(new)
    for row, data in enumerate(batch["data"]):
        yield int(place[row]), row, np.frombuffer(data.as_buffer(), np.uint8)


def _rows(batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows for Spark: id, the position in ``at`` below the copy number, and the columns given."""
    at = batch["copy"].to_numpy()[row] << 32 | start
    arrays = {"id": batch["id"].take(pa.array(row)), "at": pa.array(at)} | {k: pa.array(v) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict(arrays)


def _runs_of_texts(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(place, row, *runs(data, length)) for place, row, data in _documents(batch) if len(data) >= length]
            if not parts:
                continue
            sizes = [len(p[2]) for p in parts]
            place, row = (np.repeat([p[i] for p in parts], sizes) for i in (0, 1))
            smallest, rank, start, n = (np.concatenate([p[i] for p in parts]) for i in (2, 3, 4, 5))
            first = _firsts(rank, place << 32 | start)
            yield _rows(batch, row, start, n=n, seed=np.where(first, smallest, 0).view(np.int64),
                        rank=np.where(first, rank, 0).view(np.int64), gone=~first)
    return found


def _positions_of_stretches(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, parts = batch["start"].to_numpy(), []
            for place, row, data in _documents(batch):
                ranks = doubled_ranks(data, length)[1]
                n = len(ranks)
                parts.append((np.full(n, place), np.full(n, row), np.arange(begins[row], begins[row] + n), ranks))
            if not parts:
                continue
            place, row, start, rank = map(np.concatenate, zip(*parts))
            first = _firsts(rank, place << 32 | start)
            yield _rows(batch, row, start, rank=np.where(first, rank, 0).view(np.int64), gone=~first)
    return found


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, copy, data): ``copy`` tells rows of the same id apart by their text."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(key).alias("id"), F.xxhash64(data).bitwiseAND(F.lit(0x7FFFFFFF)).alias("copy"), data.alias("data"))


def _per_document(found: DataFrame, name: str) -> DataFrame:
    """Stretches (start, n) of positions per document."""
    stretch = F.struct(F.col("at").bitwiseAND(F.lit(0xFFFFFFFF)).alias("start"), "n")
    return (found.groupBy(F.col("id").alias("of_id"), F.shiftright("at", 32).alias("of_copy"))
            .agg(F.collect_list(stretch).alias(name)))


def _same() -> Column:
    return F.col("id").eqNullSafe(F.col("of_id")) & (F.col("copy") == F.col("of_copy"))


def repeated_positions(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, at, n): stretches of positions whose string of ``length`` bytes also starts earlier."""
    texts = _texts(docs, key, text)
    first_runs = texts.mapInArrow(_runs_of_texts(length), "id long, at long, n long, seed long, rank long, gone boolean")
    place = F.struct(F.col("id").isNotNull(), "id", "at")
    by_seed, by_rank = Window.partitionBy("seed"), Window.partitionBy("seed", "rank")
    spread = F.when(F.col("gone"), F.xxhash64("id", "at")).otherwise(F.col("seed"))  # decided rows need no company
    ranked = (first_runs.withColumn("seed", spread)
              .withColumn("later", F.col("gone") | (place > F.min(place).over(by_rank)))
              .withColumn("varied", F.min("rank").over(by_seed) != F.max("rank").over(by_seed)))
    decided = cut(ranked.where(F.col("later") | F.col("varied")).select("id", "at", "n", "later"))
    wanted = _per_document(decided.where(~F.col("later")), "wanted")
    stretch = lambda run: F.struct(run["start"].alias("start"), F.substring(F.col("data"), run["start"].cast("int") + 1, (run["n"] + length - 1).cast("int")).alias("data"))
    stretches = cut(texts.join(wanted, _same()).select("id", "copy", F.inline(F.transform("wanted", stretch))))
    single = stretches.mapInArrow(_positions_of_stretches(length), "id long, at long, rank long, gone boolean")
    spread = F.when(F.col("gone"), F.xxhash64("id", "at")).otherwise(F.col("rank"))
    later = F.col("gone") | (place > F.min(place).over(Window.partitionBy("rank")))
    single = cut(single.withColumn("rank", spread).withColumn("later", later).where("later").select("id", "at", F.lit(1).cast("long").alias("n")))
    return decided.where("later").select("id", "at", "n").union(single)


def remover(length: int):
    """A column function from bytes and stretches of repeated positions to ``struct<kept, n_removed, n_spans>``."""
    @F.arrow_udf(KEPT)
    def remove(data: pa.Array, repeated: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for value, stretches in zip(data, repeated):
            own = np.frombuffer(value.as_buffer(), np.uint8)
            if not stretches.is_valid:
                kept.append(value.as_py()), removed.append(0), spans.append(0)
                continue
            change = np.zeros(len(own) + 1, np.int64)
            flat = stretches.values
            start, n = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            np.add.at(change, start, 1)
            np.add.at(change, start + n + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(own[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                          names=KEPT.names)
    return remove


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, n_bytes, kept, n_removed, n_spans) of each document; ``kept`` holds the bytes that stay."""
    repeated = _per_document(repeated_positions(docs, key, text, length), "repeated")
    joined = _texts(docs, key, text).join(repeated, _same(), "left")
    cleaned = joined.select(F.col("id").alias(key), F.octet_length("data").cast("long").alias("n_bytes"),
                            remover(length)(F.col("data"), F.col("repeated")).alias("found"))
    return cleaned.select(key, "n_bytes", "found.*")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes repeat an earlier string of 100 bytes, and a digest of the others."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
