"""Near-duplicate texts by an exact Jaccard join on word shingles.

Put the shingles of two similar sets in any global order: then the first few shingles of each have at least
``shared_firsts`` in common. Sets are candidates if that holds in the main order, and go on to be verified on
their whole sets only if they also meet the condition in every other order.

In all orders shingles that many texts share come last, so a common passage is no reason to compare texts. The
work on large groups of near copies is kept down by links instead of pairs:

1. Equal sets are one set from the start.
2. In each bucket of sets that share a shingle, every set is compared with the bucket's hub: the set
   with the most shingles that are common elsewhere, as the original of many copies has.
3. Sets that these links have joined to the same hub need no comparison. In buckets that still hold several such
   groups, tasks count the first shingles that sets of different groups share, one row for each pair. Short sketches
   of the whole sets rule out most pairs there: those that surely differ too much. Each set is compared with its
   closest candidate from another group, and then all candidates whose groups are still apart are compared, so no link
   between groups is lost.
4. Where many sets of a bucket are apart from its hub, as among heavily edited copies, the hub's sets are
   compared in blocks inside tasks, and links leave a task, not pairs.

Edge cases: a text of fewer than five words is one shingle of its whole sequence. A text without words, or
NULL, has none, and is linked with nothing. Rows are kept as they are, also where ids repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from scorecast.llm.components import connected, leaders, roots_of, smallest_member
from scorecast.llm.frames import BROADCAST_ROWS, cut, passing_steps, table, with_keys

WORDS = 5
PERCENT = 75
ORDERS = 3
COMMON = 100_000  # shingles that come last in all orders, the most common ones at the end
CROWD = 512  # sets apart from the hub in one bucket, from which on its sets are compared in blocks
BLOCK = 512
BUCKET_ROWS = 20_000  # larger buckets are dealt over several tasks
ROWS_AT_ONCE, PAIRS_AT_ONCE = 200_000, 2_000_000
SKETCH_BITS = 1024  # 128 bytes for each set; a power of two
_BLOCK_BYTES = 1 << 20
_ONE, _SHIFT = np.uint64(1), np.uint64(32)
_RANDOM = np.random.default_rng(5).integers(0, 1 << 63, (3, 256)).astype(np.uint64) * np.uint64(2) + _ONE
_BYTES, _PLACES, _WORD_PLACES = _RANDOM
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> _SHIFT) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> _SHIFT


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word of a text given as UTF-8 bytes, ASCII letters in lower case."""
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = start + _BLOCK_BYTES
        while end < len(data) and not _SPACE[data[end]]:  # blocks end between words
            end += 1
        part = data[start:end]
        inside = ~_SPACE[part]
        begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if len(begins):
            lengths = np.diff(begins, append=len(part))
            nth = np.arange(begins[0], len(part)) - np.repeat(begins, lengths)
            # The product takes in which stretch of 256 bytes a byte of a very long word stands in.
            factor = _PLACES[nth & 255] + (nth >> 8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
            values = np.where(inside, _BYTES[_LOWER[part]], 0)[begins[0]:] * factor
            found.append(mixed(np.add.reduceat(values, begins - begins[0])))
        start = end
    return np.concatenate(found)


def shingles(data: np.ndarray, n_words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text, as sorted hashes."""
    words = word_hashes(data)
    width = min(n_words, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * _WORD_PLACES[i]
    return np.unique(mixed(total))


def set_id(found: np.ndarray) -> int:
    return int(mixed(np.array([mixed(found ^ np.uint64(len(found))).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0])


def sketch(found: np.ndarray) -> bytes:
    """Whether an odd number of a set's shingles falls on each of ``SKETCH_BITS`` places.

    A shingle that only one of two sets holds changes one place. So they differ in as many shingles at least as their sketches do in bits.
    """
    odd = np.bincount((found & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_be_similar(sketches: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketches of sets ``a`` and ``b``, which have ``n`` shingles, leave it open that they are similar enough."""
    found = [np.empty(0, bool)]
    for start in range(0, len(a), 1 << 16):
        some = slice(start, start + (1 << 16))
        apart = np.bitwise_count(sketches[a[some]] ^ sketches[b[some]]).sum(axis=1, dtype=np.int64)
        found.append((100 + percent) * apart <= (100 - percent) * (n[a[some]] + n[b[some]]))
    return np.concatenate(found)


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for value in batch["data"]:
        yield np.frombuffer(value.as_buffer(), np.uint8)


def _sets_and_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with its set, and one per shingle that many texts of a batch hold."""
    for batch in batches:
        sets = [shingles(data) for data in _texts(batch)]
        shingle, count = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
        often = count >= max(8, len(sets) // 500)
        n, m = len(sets), int(often.sum())
        none = pa.nulls(m, pa.int64())
        yield pa.RecordBatch.from_pydict({
            "id": pa.concat_arrays([batch["id"].cast(pa.int64()), none]),
            "set_id": pa.concat_arrays([pa.array([set_id(s) for s in sets], pa.int64()), none]),
            "n": pa.array([len(s) for s in sets] + [0] * m, pa.int64()),
            "sketch": pa.array([sketch(s) for s in sets] + [None] * m, pa.binary()),
            "shingle": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(shingle[often].view(np.int64))]),
            "count": pa.array(np.append(np.zeros(n, np.int64), count[often]))})


def shared_firsts(n):
    """How many first shingles sets of ``n`` or more shingles share with a similar one; a number or a column."""
    return 1 + n // 16 if isinstance(n, int) else 1 + F.floor(n / 16)


def common_ranks(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Rank of each shingle among the common ones, 0 for others. ``common`` has the hashes, sorted, and their ranks."""
    hashes, ranks = common
    if not len(hashes):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(hashes, found.view(np.int64)), len(hashes) - 1)
    return np.where(hashes[at] == found.view(np.int64), ranks[at], 0)


def first_shingles(found: np.ndarray, ranks: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set in one of the orders.

    A similar set holds ``percent`` of this one at least. So at most n - percent of n shingles that it lacks can
    stand before the last of the shared firsts.
    """
    n = len(found) - -(-len(found) * percent // 100) + shared_firsts(len(found))
    key = mixed(found + np.uint64(order)) if order else found
    return found[np.lexsort((key, ranks))[:n]]


def _prefixes(shared, percent: int):
    """(shingle, set_id, n, company) for the first shingles of each set of a batch, in the main order."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(found): found for data in _texts(batch) if len(found := shingles(data))}
            ranks = [common_ranks(found, shared.value) for found in sets.values()]
            firsts = [first_shingles(found, rank, 0, percent) for found, rank in zip(sets.values(), ranks)]
            if firsts:
                lengths = [len(f) for f in firsts]
                columns = {"set_id": list(sets), "n": [len(f) for f in sets.values()], "company": [np.count_nonzero(r) for r in ranks]}
                yield pa.RecordBatch.from_pydict({"shingle": pa.array(np.concatenate(firsts).view(np.int64))} | {
                    name: pa.array(np.repeat(np.array(values, np.int64), lengths)) for name, values in columns.items()})
    return rows


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(data) for data in _texts(batch)]
        yield pa.RecordBatch.from_pydict({"set_id": pa.array([set_id(s) for s in sets], pa.int64()),
                                          "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


class WholeSet:
    """A set with its first shingles in the orders that candidates have not been tried in."""

    def __init__(self, found: np.ndarray, common: np.ndarray, percent: int):
        ranks = common_ranks(found, common)
        self.all, self.percent = frozenset(found.tolist()), percent
        self.firsts = [frozenset(first_shingles(found, ranks, order, percent).tolist()) for order in range(1, ORDERS)]

    def is_like(self, other: WholeSet) -> bool:
        wanted = shared_firsts(min(len(self.all), len(other.all)))
        if any(len(a & b) < wanted for a, b in zip(self.firsts, other.firsts)):
            return False
        both = len(self.all & other.all)
        return 100 * both >= self.percent * (len(self.all) + len(other.all) - both)


def similar(shared, percent: int):
    """A column function from two whole sets, and the id of the second one, to whether they are similar enough."""
    def whole(shingles: pa.ListScalar) -> WholeSet:
        return WholeSet(shingles.values.to_numpy().view(np.uint64), shared.value, percent)

    @F.arrow_udf(BooleanType())
    def check(left: pa.Array, right: pa.Array, right_id: pa.Array) -> pa.Array:
        found, last, other = [], None, None
        for a, b, name in zip(left, right, right_id.to_pylist()):
            if name != last:  # rows of the same right set mostly follow each other
                last, other = name, whole(b)
            found.append(whole(a).is_like(other))
        return pa.array(found, pa.bool_())
    return check


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = times > 1
    column, owner = (np.cumsum(met) - 1)[column[met[column]]], owner[met[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(met.sum()), 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[part], column[part] - start] = 1
        common += holds @ holds.T
    return common.astype(np.int64)


def _linked_in_block(percent: int):
    """Links between sets of different components in a block, one for each set at most."""
    def links(block: pa.Table) -> pa.Table:
        names, root = block["set_id"].to_numpy(), block["root"].to_numpy()
        sets = [x.values.to_numpy() for x in block["shingles"]]
        sizes, both = np.array([len(s) for s in sets]), overlaps(sets)
        a, b = np.nonzero((100 * both >= percent * (sizes[:, None] + sizes - both)) & (root[:, None] != root))
        first = roots_of(len(sets), a, b)
        return pa.table({"a": pa.array(names), "b": pa.array(names[first])})
    return links


def pairs_apart(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """(a, b, n_a, n_b, common) for sets of different roots and similar size that meet in the buckets of ``rows``.

    One of each two is apart from the bucket's hub. Rows of a bucket follow each other. Where they hold a ``sketch`` of their set,
    pairs that it rules out are left out.
    """
    shingle, part, n, root, apart = (rows[c].to_numpy() for c in ("shingle", "part", "n", "root", "apart"))
    names, first, nth = np.unique(rows["set_id"].to_numpy(), return_index=True, return_inverse=True)
    sizes_of = n[first]
    sketches = np.frombuffer(b"".join(rows["sketch"].take(first).to_pylist()), np.uint64).reshape(len(names), -1) if "sketch" in rows.column_names else None
    starts = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (part[1:] != part[:-1])))
    sizes = np.diff(starts, append=len(shingle))
    bucket = np.repeat(np.arange(len(starts)), sizes)
    left = np.flatnonzero(apart)
    turn = np.cumsum(sizes[bucket[left]]) // PAIRS_AT_ONCE
    for some in np.split(left, np.flatnonzero(np.diff(turn)) + 1):
        many = sizes[bucket[some]]
        a = np.repeat(some, many)
        b = np.arange(len(a)) + np.repeat(starts[bucket[some]] - np.cumsum(many) + many, many)
        # Two sets that are both apart from the hub meet twice in each part of the bucket.
        once = ~apart[b] | (nth[a] < nth[b]) & (part[a] == 0)
        near = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
        met = once & near & (root[a] != root[b])
        a, b = nth[a[met]], nth[b[met]]
        pair, common = np.unique(np.minimum(a, b) * len(names) + np.maximum(a, b), return_counts=True)
        a, b = pair // len(names), pair % len(names)
        if sketches is not None:
            near = may_be_similar(sketches, sizes_of, a, b, percent)
            a, b, common = a[near], b[near], common[near]
        yield pa.RecordBatch.from_pydict({"a": names[a], "b": names[b], "n_a": sizes_of[a], "n_b": sizes_of[b], "common": common})


def _pairs_apart(percent: int):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_rows = [], 0
        for batch in batches:
            waiting.append(batch)
            n_rows += len(batch)
            if n_rows >= ROWS_AT_ONCE:
                rows = pa.Table.from_batches(waiting)
                shingle, part = rows["shingle"].to_numpy(), rows["part"].to_numpy()
                whole = np.flatnonzero((shingle != shingle[-1]) | (part != part[-1]))  # the last bucket may go on
                end = len(whole) and int(whole[-1]) + 1
                yield from pairs_apart(rows.slice(0, end), percent)
                waiting, n_rows = rows.slice(end).to_batches(), len(rows) - end
        if n_rows:
            yield from pairs_apart(pa.Table.from_batches(waiting), percent)
    return pairs


def enough_in_common(placed: DataFrame, percent: int) -> DataFrame:
    """The rows of sets that stand in as many buckets as they would share with the smallest set that can be similar to them."""
    smallest = F.ceil(F.col("n") * percent / 100)
    buckets = placed.groupBy("set_id", "n").agg(F.count(F.lit(1)).alias("buckets"))
    return placed.join(buckets.where(F.col("buckets") >= shared_firsts(smallest)).select("set_id"), "set_id", "left_semi")


def met_apart(placed: DataFrame, percent: int) -> DataFrame:
    """How many first shingles sets of different roots share, as rows (a, b, n_a, n_b, common) to be added up.

    Buckets of one hub lie side by side, so that most pairs are counted within one task. Of a large bucket each task
    gets some of the sets that belong to the hub, and all that are apart from it. ``placed`` may hold a ``sketch`` of each set.
    """
    parts = F.ceil(F.col("size") / BUCKET_ROWS)
    own = F.pmod(F.xxhash64("set_id", F.lit("part")), parts)
    dealt = placed.withColumn("part", F.explode(F.when(F.col("apart"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own))))
    order = ["hub", "shingle", "part"]
    columns = [name for name in ("set_id", "n", "root", "apart", "sketch") if name in dealt.columns]
    return (dealt.select(*order, *columns).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_pairs_apart(percent), "a long, b long, n_a long, n_b long, common long"))


def candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that may be similar, of the rows (a, b, n_a, n_b, common) that count first shingles in common."""
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    near = pairs.where("a <> b").where(100 * smaller >= percent * larger).withColumn("wanted", shared_firsts(smaller))
    return (near.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "wanted")
            .agg(F.sum("common").alias("common")).where("common >= wanted").select("a", "b", "common"))


def closest(pairs: DataFrame) -> DataFrame:
    """Of the pairs (a, b, common) the one that has most in common for each ``a`` and each ``b``."""
    way = lambda end, other: F.struct(F.col(end).alias("end"), F.struct("common", F.col(other).alias("other")).alias("most"))
    ends = pairs.select(F.inline(F.array(way("a", "b"), way("b", "a"))))
    best = ends.groupBy("end").agg(F.max("most")["other"].alias("other"))
    return best.select(F.least("end", "other").alias("a"), F.greatest("end", "other").alias("b")).distinct()


def still_apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose ends the links don't connect."""
    roots = connected(links)
    placed = (pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left"))
    return placed.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def whole_sets(needed: DataFrame, texts: DataFrame, members: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(set_id, shingles) of the sets in ``needed``, each read from one text and written by ``step``. Where ids repeat, it may hold more."""
    chosen = step(members.join(needed, "set_id").groupBy("set_id").agg(F.min("id").alias("id")))
    return step(with_keys(texts, chosen.select("id").distinct(), "id").select("data")
               .mapInArrow(_whole_sets, "set_id long, shingles array<long>"))


def rarer_first(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b), where ``a`` is the end that fewer pairs name. A hub of many pairs is ``b`` in all of them."""
    many = pairs.select(F.explode(F.array("a", "b")).alias("end")).groupBy("end").agg(F.count(F.lit(1)).alias("many"))
    counted = pairs.join(many.toDF("a", "many_a"), "a").join(many.toDF("b", "many_b"), "b")
    swapped = F.col("many_a") > F.col("many_b")
    return counted.select(F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("a"),
                          F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("b"))


def verified(pairs: DataFrame, texts: DataFrame, members: DataFrame, shared, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    The set of ``a`` travels with each of its pairs to the set of ``b``.
    """
    with passing_steps(texts.sparkSession) as step:  # the whole sets take much room
        pairs = step(rarer_first(step(pairs)))
        sets = whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), texts, members, step)
        both = (pairs.join(sets.withColumnsRenamed({"set_id": "a", "shingles": "of_a"}), "a")
                .join(sets.withColumnsRenamed({"set_id": "b", "shingles": "of_b"}), "b"))
        return cut(both.where(similar(shared, percent)("of_a", "of_b", "b")).select("a", "b"))


def linked_in_blocks(groups: DataFrame, texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components among the sets (hub, set_id, root) of each hub."""
    sizes = cut(groups.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("set_id", F.lit("block")), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    placed = (with_keys(groups, sizes, "hub").withColumn("own", own).withColumn("other", F.explode(every))
              .select("hub", "set_id", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    with passing_steps(texts.sparkSession) as step:
        sets = whole_sets(groups.select("set_id").distinct(), texts, members, step)
        return cut(placed.join(sets, "set_id").groupBy("hub", "low", "high").applyInArrow(_linked_in_block(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                    crowd: int = CROWD) -> DataFrame:
    """(key, n_shingles, component_id) of each row; the component is named by its smallest key."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    scanned = cut(texts.mapInArrow(_sets_and_counts, "id long, set_id long, n long, sketch binary, shingle long, count long"))
    members = scanned.where("shingle is null").select("id", "set_id", "n")
    counts = scanned.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count"))
    # At most COMMON rows of two numbers. Any list gives a valid order; this one gives small buckets.
    common = sorted((r["shingle"], r["count"]) for r in counts.orderBy(F.desc("count"), "shingle").limit(COMMON).collect())
    shared = spark.sparkContext.broadcast(np.ascontiguousarray(np.array(common, np.int64).reshape(-1, 2).T))

    bucket = Window.partitionBy("shingle")
    with passing_steps(spark) as step:
        rows = (texts.mapInArrow(_prefixes(shared, percent), "shingle long, set_id long, n long, company long")
                .withColumn("hub", F.max(F.struct("company", "set_id", "n")).over(bucket))
                .withColumn("several", F.min("set_id").over(bucket) != F.max("set_id").over(bucket)).where("several"))
        rows = step(rows.select("shingle", "set_id", "n", F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("n_hub")).distinct())
        pairs = rows.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("hub").alias("b"), F.col("n_hub").alias("n_b"), F.lit(1).alias("common"))
        links = verified(candidates(pairs, percent), texts, members, shared, percent)

        roots = cut(leaders(links))
        hub_root = F.max(F.when(F.col("set_id") == F.col("hub"), F.col("root"))).over(bucket)
        placed = (rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
                  .withColumn("apart", hub_root != F.col("root")).withColumn("size", F.count(F.lit(1)).over(bucket))
                  .withColumn("n_apart", F.sum(F.col("apart").cast("int")).over(bucket)).where("n_apart > 0"))
        placed = step(placed.select("shingle", "set_id", "n", "root", "apart", "hub", "size", "n_apart"))
        # Sets that share a bucket of a crowded hub meet there, so pairs are needed for the other buckets only.
        crowded = cut(placed.where(F.col("n_apart") >= crowd).select("hub").distinct())
        groups = step(with_keys(placed, crowded, "hub").select("hub", "set_id", "root").distinct())
        links = links.union(linked_in_blocks(groups, texts, members, percent))
        few = F.broadcast(crowded) if crowded.count() <= BROADCAST_ROWS else crowded
        sketches = scanned.where("n > 0").select("set_id", "sketch").dropDuplicates(["set_id"])
        sparse = step(enough_in_common(placed.join(few, "hub", "left_anti"), percent).join(sketches, "set_id"))
        across = cut(candidates(met_apart(sparse, percent), percent))
    best = cut(closest(across))
    links = links.union(verified(best, texts, members, shared, percent))
    rest = still_apart(across.join(best, ["a", "b"], "left_anti"), links)

    roots = connected(links.union(verified(rest, texts, members, shared, percent)))
    joined = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    full = smallest_member(joined.where("n > 0"), "root", "id", "component_id")
    empty = joined.where("n = 0").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id"]
    return full.select(*columns).union(empty.select(*columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))
