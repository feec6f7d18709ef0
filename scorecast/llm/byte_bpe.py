"""Byte-level BPE encoding and decoding with a rank queue.

Every match of the split pattern is encoded on its own. Pieces not met before are laid end to
end as one linked list of parts. The positions of neighbouring parts that can merge wait in one
bucket per merge rank; a bitmap of three levels tells which buckets hold something, so three
find-first-set steps pick the lowest rank, and its whole bucket merges at once. A merge touches
its two neighbours only; entries that it makes stale stay in their bucket and are skipped when
they come up. The work follows the number of bytes, also for one piece of megabytes.

Edge cases: a NULL text counts as empty and has no tokens. Special tokens in a text are plain text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from scorecast.llm.frames import table

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
KEPT_PIECES = 300_000
TEXT_BATCH = 2_000_000  # characters that are split into pieces at once
DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                      StructField("decoded_sha256", StringType())])
_NONE = -1


class RankQueue:
    """Positions by merge rank. ``pop`` gives the lowest rank and its positions in ascending order."""

    def __init__(self, n_ranks: int):
        self.buckets: list[list[np.ndarray]] = [[] for _ in range(n_ranks)]
        self.leaves = [0] * (n_ranks // 64 + 1)
        self.middle = [0] * (n_ranks // 4096 + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            self.buckets[rank].append(positions[start:end])
            self.leaves[rank >> 6] |= 1 << (rank & 63)
            self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        word = self.middle[high]
        mid = high << 6 | (word & -word).bit_length() - 1
        word = self.leaves[mid]
        rank = mid << 6 | (word & -word).bit_length() - 1
        self.leaves[mid] &= word - 1
        if not self.leaves[mid]:
            self.middle[high] &= ~(1 << (mid & 63))
            if not self.middle[high]:
                self.top &= ~(1 << high)
        entries, self.buckets[rank] = self.buckets[rank], []
        return rank, np.unique(np.concatenate(entries)) if len(entries) > 1 else entries[0]


class BytePairCodec:
    """Encodes and decodes with the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        size = max(ranks.values()) + 1
        self.parts = [b""] * size
        for part, rank in ranks.items():
            self.parts[rank] = part
        self.queue = RankQueue(size)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.nothing = size  # a token that merges with none
        pairs = sorted((ranks[part[:i]] * (size + 1) + ranks[part[i:]], rank) for part, rank in ranks.items()
                       for i in range(1, len(part)) if part[:i] in ranks and part[i:] in ranks)
        self.pairs = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([rank for _, rank in pairs] + [_NONE])
        self.known: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges, or -1."""
        keys = left * (self.nothing + 1) + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)

    def merge(self, pieces: list[bytes], one_by_one: bool = False) -> list[bytes]:
        """Token ids of each non-empty piece, as little-endian unsigned 32-bit integers.

        Taking a whole bucket at once gives what merging one pair at a time gives, unless a merge
        opens a pair of lower rank. Pieces where that happens are merged again one by one.
        """
        ends = np.cumsum([len(p) for p in pieces])
        starts, n = np.concatenate([[0], ends[:-1]]), int(ends[-1])
        token = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], self.nothing)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], after[n], before[starts] = n, n, n  # n stands for "no neighbour"
        alive = np.ones(n, bool)
        waiting = self.pair_ranks(token, token[after])
        at = np.flatnonzero(waiting >= 0)
        self.queue.push(waiting[at], at)
        again: set[int] = set()
        while entry := self.queue.pop():
            rank, at = entry
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            if one_by_one:
                self.queue.push(np.full(len(at) - 1, rank), at[1:])
                at = at[:1]
            gone = after[at]
            touching = gone[:-1] == at[1:]
            if touching.any():  # of equal pairs in a row, the first, third, ... merge
                nth = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(True, ~touching), nth, 0))
                at, gone = at[(nth - first) % 2 == 0], gone[(nth - first) % 2 == 0]
            token[at], alive[gone], waiting[gone] = rank, False, _NONE
            after[at] = after[gone]
            before[after[at]] = at
            near = np.concatenate([before[at], at])
            near = near[near < n]
            new = self.pair_ranks(token[near], token[after[near]])
            waiting[near] = new
            self.queue.push(new[new >= 0], near[new >= 0])
            if not one_by_one and (lower := (new >= 0) & (new < rank)).any():
                again.update(np.searchsorted(ends, near[lower], "right").tolist())
        ids, cuts = token[:n][alive].astype("<u4").tobytes(), np.cumsum(np.add.reduceat(alive, starts, dtype=np.int64)) * 4
        found = [ids[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
        for i in again:
            found[i] = self.merge([pieces[i]], one_by_one=True)[0]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Ids of short pieces are kept for later texts, in bounded memory."""
        split = [self.split.findall(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > KEPT_PIECES:
            self.known.clear()
            new = list(set().union(*split))
        written = [piece.encode("utf-8") for piece in new]
        whole = [self.ranks.get(piece) for piece in written]
        self.known.update((p, rank.to_bytes(4, "little")) for p, rank in zip(new, whole) if rank is not None)
        rest = [i for i, rank in enumerate(whole) if rank is None]
        if rest:
            self.known.update(zip([new[i] for i in rest], self.merge([written[i] for i in rest])))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]
        for piece in new:
            if len(piece) > 64:
                del self.known[piece]
        return ids

    def forget(self) -> None:
        """Drop the kept ids. Worker processes live on after a task, and would hold them while they wait or do other work."""
        self.known.clear()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.parts.__getitem__, ids.tolist()))


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


@lru_cache(maxsize=2)
def codec_of(rank_file: bytes) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    return BytePairCodec(read_ranks(rank_file))


def encoder(spark: SparkSession, rank_path: str):
    """A column function from text to ``array<int>`` of token ids.

    The vocabulary file (under 1 MB) is read on the driver and sent to each executor once.
    """
    with open(rank_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(text: pa.Array) -> pa.Array:
        codec = codec_of(shared.value)
        ids = [x for texts in batches(text, TEXT_BATCH) for x in codec.encode(texts)]
        codec.forget()
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
        flat = np.concatenate(ids) if ids else np.empty(0)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.int32)))

    return encode


def decoder(spark: SparkSession, rank_path: str):
    """A column function from ``array<int>`` of token ids to the bytes they stand for."""
    with open(rank_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        codec = codec_of(shared.value)
        return pa.array([codec.decode(x) for x in lists(ids)], pa.binary())

    return decode


def digester(spark: SparkSession, rank_path: str):
    """A column function from token ids to their number, their digest, and that of the decoded bytes."""
    with open(rank_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(DIGESTS)
    def digest(ids: pa.Array) -> pa.Array:
        codec, own = codec_of(shared.value), lists(ids)
        return pa.StructArray.from_arrays([
            pa.array([len(x) for x in own], pa.int64()),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
            pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in own], pa.string())], names=DIGESTS.names)

    return digest


def batches(text: pa.Array, n_chars: int) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``n_chars`` characters or one longer text."""
    found, size = [], 0
    for value in text:
        found.append(value.as_py() or "")
        size += len(found[-1])
        if size >= n_chars:
            yield found
            found, size = [], 0
    if found:
        yield found


def lists(ids: pa.Array) -> list[np.ndarray]:
    flat, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def default_ranks() -> str:
    """The 50k vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of tokens and digests of ids and bytes."""
    return digests(table(spark, data_dir, "documents"), rank_path or default_ranks())


def digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256); ids count as little-endian unsigned 32-bit integers."""
    spark = docs.sparkSession
    found = digester(spark, rank_path)(encoder(spark, rank_path)(F.col("text")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
