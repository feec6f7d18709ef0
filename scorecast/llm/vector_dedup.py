"""Near-duplicate vectors by randomly rotated binary codes.

Each unit vector is turned by several random rotations and reduced to the signs of its coordinates. A stored
factor, the code's own inner product with its vector, corrects what rounding to signs takes away: a code's
inner product with another vector, divided by the factor, estimates the cosine without bias, and the factor also
bounds the error. Only pairs whose bound reaches the threshold are computed exactly, in double precision.

Pairs are looked for in buckets of vectors that agree in a band of code bits. The number of bits follows from the
number of vectors, so buckets stay small; the number of bands follows from ``recall``, the chance that a pair right at
the threshold shares a bucket. Equal vectors are one vector with a weight. Buckets of more than ``BLOCK`` vectors are
split into pairs of blocks that different tasks compare. Per bucket only link counts and one link to the root of each component leave a task, not pairs.
Every vector length has rotations and buckets of its own, so only vectors of equal length are compared.

Edge cases: a vector that is NULL, empty or zero, or that holds a NULL or non-finite component, links with
nothing. Rows that repeat an id count as one more vector each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.components import connected, roots_of, smallest_member
from scorecast.llm.frames import cut, table

COSINE = 0.95
RECALL = 0.999
DEVIATIONS = 5.0  # the error bound of an estimate, in standard deviations
BLOCK = 4_096


class Codes:
    """Rotations and bands for vectors of ``size`` components."""

    def __init__(self, size: int, n_vectors: int, cosine: float = COSINE, recall: float = RECALL):
        self.size, self.cosine = size, cosine
        self.bits = min(30, max(4, round(math.log2(max(n_vectors, 2) / 8))))
        agree = (1 - math.acos(cosine) / math.pi) ** self.bits
        self.bands = math.ceil(math.log(1 - recall) / math.log(1 - agree))
        random = np.random.default_rng(11)
        self.rotations = np.stack([np.linalg.qr(random.normal(size=(size, size)))[0]
                                   for _ in range(math.ceil(self.bands * self.bits / size))]).astype(np.float32)

    def turned(self, unit: np.ndarray) -> np.ndarray:
        """(vector, rotation, coordinate)"""
        return np.einsum("rij,nj->nri", self.rotations, unit, optimize=True)

    def band_values(self, turned: np.ndarray) -> np.ndarray:
        """(vector, band): the number that each band of sign bits spells."""
        bits = (turned > 0).reshape(len(turned), -1)[:, :self.bands * self.bits].reshape(len(turned), self.bands, self.bits)
        return bits @ (1 << np.arange(self.bits))

    def estimators(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors whose inner product with another unit vector estimates the cosine, and their error bounds."""
        signs = np.where(turned > 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(self.size))
        factor = (signs * turned).sum(axis=2)
        back = np.einsum("rij,nri->nj", self.rotations, signs / factor[:, :, None], optimize=True) / len(self.rotations)
        spread = ((1 - np.minimum(factor, 1) ** 2) / factor**2).sum(axis=1)
        return back, DEVIATIONS * np.sqrt(spread / max(self.size - 1, 1)) / len(self.rotations)

    def links(self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (left < right, or from different blocks) with at least the wanted cosine."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        exact = vectors / norms
        unit = exact.astype(np.float32)
        found = []
        guess, bound = self.estimators(self.turned(unit[left]))
        for start in range(0, len(left), 1024):
            part = slice(start, start + 1024)
            near = guess[part] @ unit[right].T + bound[part, None] >= self.cosine
            i, j = np.nonzero(near)
            i, j = left[part][i], right[j]
            if left is right:
                i, j = i[i < j], j[i < j]
            for chunk in range(0, len(i), 1 << 16):
                a, b = i[chunk:chunk + (1 << 16)], j[chunk:chunk + (1 << 16)]
                close = np.einsum("nd,nd->n", exact[a], exact[b]) >= self.cosine
                found.append((a[close], b[close]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _bands(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy()
            for size in np.unique(sizes).tolist():
                if not (codes := shared.value.get(size)):
                    continue  # the only vector of its length
                own = batch.filter(pa.array(sizes == size))
                vectors = _vectors(own["vector"], size)
                unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
                bands = codes.band_values(codes.turned(unit))
                node = np.repeat(own["node"].to_numpy(), codes.bands)
                yield pa.RecordBatch.from_pydict({"node": pa.array(node), "size": pa.array(np.full(len(node), size, np.int32)),
                                                  "band": pa.array(np.tile(np.arange(codes.bands, dtype=np.int64), own.num_rows)),
                                                  "value": pa.array(bands.ravel().astype(np.int64))})
    return rows


def _linked(shared):
    """Rows sorted by bucket come in; (a, b, n) goes out: n more links of a, or a and b in one component."""
    def of_bucket(rows: pa.Table) -> pa.RecordBatch | None:
        codes = shared.value[rows["size"][0].as_py()]
        node, weight, side = (rows[c].to_numpy() for c in ("node", "weight", "side"))
        vectors, band = _vectors(rows["vector"].combine_chunks(), codes.size), int(rows["band"][0].as_py())
        every = np.arange(len(node))
        left, right = (every, every) if rows["low"][0].as_py() == rows["high"][0].as_py() else (every[side == 0], every[side == 1])
        a, b = codes.links(vectors, left, right)
        if not len(a):
            return None
        root = roots_of(len(node), a, b)
        moved = np.flatnonzero(root != every)
        # A pair counts in the first band in which it agrees.
        ends, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        norms = np.linalg.norm(vectors[ends], axis=1, keepdims=True)
        earlier = codes.band_values(codes.turned((vectors[ends] / norms).astype(np.float32)))[:, :band]
        new = np.ones(len(a), bool)
        for start in range(0, len(a) if band else 0, 1 << 16):
            part = slice(start, min(start + (1 << 16), len(a)))
            new[part] = ~(earlier[at[:len(a)][part]] == earlier[at[len(a):][part]]).any(axis=1)
        counts = np.bincount(a[new], weight[b[new]], len(node)) + np.bincount(b[new], weight[a[new]], len(node))
        counted = np.flatnonzero(counts)
        return pa.RecordBatch.from_pydict({"a": pa.array(np.append(node[moved], node[counted])),
                                           "b": pa.array(np.append(node[root[moved]], node[counted])),
                                           "n": pa.array(np.append(np.zeros(len(moved)), counts[counted]).astype(np.int64))})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            keys = np.stack([held[c].to_numpy() for c in ("size", "band", "value", "low", "high")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start > 1 and (found := of_bucket(held.slice(start, end - start))):
                    yield found
            waiting = held.slice(starts[-1])
        if waiting is not None and waiting.num_rows > 1 and (found := of_bucket(waiting)):
            yield found
    return rows


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                    recall: float = RECALL) -> DataFrame:
    """(key, n_links, component_id, kept) of each row; the component is named by its smallest key."""
    spark = vectors.sparkSession
    values = F.col("vector")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("vector")))
    members = rows.select("id", "node")
    nodes = cut(rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight")))
    lengths = nodes.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").collect()
    shared = spark.sparkContext.broadcast({r["size"]: Codes(r["size"], r["n"], cosine, recall) for r in lengths})

    bands = nodes.select("node", "vector").mapInArrow(_bands(shared), "node long, size int, band long, value long")
    bucket = ["size", "band", "value"]
    sizes = bands.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    own = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks"))
    spread = (bands.join(sizes, bucket).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("node", *bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))
    place = [*bucket, "low", "high"]
    met = spread.join(nodes, "node").repartition(*place).sortWithinPartitions(*place)
    found = cut(met.mapInArrow(_linked(shared), "a long, b long, n long"))

    roots = connected(found.where("a <> b").select("a", "b")).withColumnRenamed("root", "group")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    described = (nodes.select("node", "weight").join(counts, "node", "left").join(roots, "node", "left")
                 .select("node", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("group", "node").alias("group")))
    linked = smallest_member(members.join(described, "node"), "group", "id", "component_id")
    alone = members.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = linked.select("id", "n_links", "component_id").union(alone)
    return every.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, whatever their labels."""
    return near_duplicates(table(spark, data_dir, "embeddings"))
