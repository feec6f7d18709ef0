"""Groups of spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary is a minimised acceptor: a machine that reads exactly the known words, in which words share the states of equal
endings. Composed with a machine that lets one letter be inserted, deleted or replaced, and with the acceptor again, it reads the
pairs of words that are one edit apart. Its states are pairs of acceptor states, so endings are compared once, not once for each pair.

Of two words one edit apart, the first or the last half of the shorter one's letters is the same in both. So the work is dealt by initial state:
the state that a half leads to, in the acceptor of the words or in that of the words read backwards. Each word starts from four of
them at most, and words that meet in none are never compared. How many share one is bounded by the letters of the other half.

Each word points to its most frequent near word, if that is frequent enough to be what was meant. Frequencies at least double
along these pointers, so they end after a few steps, and jumping ahead of oneself finds the end in at most six turns.

Edge cases: a NULL text has no words, a NULL id counts as an empty one. Repeated rows count as often as they occur. Very long words are words like any other.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.frames import cut, table

SHORTEST = 5  # letters
LEAST = 3  # occurrences of a word
SLIPS = 97  # one in so many (document, word) pairs loses a letter
CLEARER = 2  # a form occurs so many times as often as its variant
MOST_WORDS = 1 << 20  # counted by a task before it passes its counts on
MOST_STATES = 1 << 20  # of an acceptor, before a new one is begun
# Latin-1 letters, A to Z in lower case; all else is a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 0x20 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def slipped(words: set[bytes], name: str) -> Iterator[tuple[bytes, bytes]]:
    """(word, word without one letter) for those words that a checksum of document and word picks."""
    start = crc32(name.encode() + b":")
    for word in words:
        h = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if h % SLIPS == 0:
            yield word, word[:h % len(word)] + word[h % len(word) + 1:]


def _counted(slips: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def flushed() -> pa.RecordBatch:
            kept = [(word.decode("latin-1"), n) for word, n in found.items() if n and len(word) >= SHORTEST]
            found.clear()
            words, times = zip(*kept) if kept else ((), ())
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "times": pa.array(times, pa.int64())})

        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())
                found.update(words)
                for word, other in slipped(set(words), name) if slips else ():
                    n = words.count(word)
                    found[word] -= n
                    found[other] += n
                if len(found) > MOST_WORDS:
                    yield flushed()
        yield flushed()
    return rows


def vocabulary(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST, slips: bool = True) -> DataFrame:
    """(word, n) of the words of ``SHORTEST`` letters or more that occur ``least`` times or more.

    With ``slips``, some words lose a letter wherever they stand in one document, which plants variants to find.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_counted(slips), "word string, times long")
    return cut(counted.groupBy("word").agg(F.sum("times").alias("n")).where(F.col("n") >= least))


class Acceptor:
    """A minimised acceptor. A state is (whether a word ends here, its edges); equal states are one.

    ``sizes`` has the number of words that each state still accepts. Words are known by their place in the order of a state's words.
    """

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.ends: list[bool] = []
        self.edges: list[tuple[tuple[str, int, int], ...]] = []  # (letter, next state, words before those of this edge)
        self.sizes: list[int] = []
        self.common: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[int, list[tuple[int, int]]] = {}

    def state(self, ends: bool, edges: tuple[tuple[str, int], ...]) -> int:
        found = self.known.get((ends, edges))
        if found is None:
            found = self.known[ends, edges] = len(self.ends)
            size, placed = int(ends), []
            for letter, target in edges:
                placed.append((letter, target, size))
                size += self.sizes[target]
            self.ends.append(ends), self.edges.append(tuple(placed)), self.sizes.append(size)
        return found

    def accept(self, words: list[str], start: int) -> int:
        """The state that accepts what follows the first ``start`` letters of the sorted words."""
        if len(words) == 1:
            target = self.state(True, ())
            for letter in reversed(words[0][start:]):
                target = self.state(False, ((letter, target),))
            return target
        ends = len(words[0]) == start
        following = groupby(words[ends:], lambda word: word[start])
        return self.state(ends, tuple((letter, self.accept(list(rest), start + 1)) for letter, rest in following))

    def same(self, one: int, two: int) -> list[tuple[int, int]]:
        """Places of the words that both states accept."""
        if one == two:
            return [(i, i) for i in range(self.sizes[one])]
        found = self.common.get((one, two))
        if found is None:
            found = [(0, 0)] if self.ends[one] and self.ends[two] else []
            others = {letter: (target, before) for letter, target, before in self.edges[two]}
            for letter, target, before in self.edges[one]:
                if letter in others:
                    other, other_before = others[letter]
                    found += [(before + i, other_before + j) for i, j in self.same(target, other)]
            self.common[one, two] = found
        return found

    def one_edit_apart(self, state: int) -> list[tuple[int, int]]:
        """Places of each two words of a state that are one edit apart, by the composed machine; some pairs may come twice."""
        if self.sizes[state] == 1:
            return []
        found = self.apart.get(state)
        if found is None:
            found = self.apart[state] = []
            edges = self.edges[state]
            for nth, (_, target, before) in enumerate(edges):
                found += [(before + i, before + j) for i, j in self.one_edit_apart(target)]
                found += [(i, before + j) for i, j in self.same(state, target)]  # this letter inserted
                for _, other, other_before in edges[nth + 1:]:  # or replaced
                    found += [(before + i, other_before + j) for i, j in self.same(target, other)]
        return found


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n, near, near_n) for each two near words, both ways. Rows come sorted by initial state and word."""
    acceptor, pairs = Acceptor(), []
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (backwards, shorter, half), group in groupby(rows, lambda row: row[:3]):
        group = [row[3:] for row in group]
        words = [word for word, _ in group]
        if len(words) == 1 or all(len(word) > shorter for word in words):
            continue
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * shorter + 1000))
        if len(acceptor.ends) > MOST_STATES:
            acceptor = Acceptor()
        for i, j in set(acceptor.one_edit_apart(acceptor.accept(words, len(half)))):
            one, two = words[i], words[j]
            if len(one) > shorter and len(two) > shorter:
                continue  # they meet among longer words
            if backwards and one[::-1][:shorter // 2] == two[::-1][:shorter // 2]:
                continue  # they meet by their first half, too
            pairs += [(*group[i], *group[j], backwards), (*group[j], *group[i], backwards)]
        if len(pairs) > 100_000:
            yield _pair_rows(pairs)
            pairs = []
    yield _pair_rows(pairs)


def _pair_rows(pairs: list[tuple]) -> pa.RecordBatch:
    rows = [(one[::-1], n, two[::-1], m) if backwards else (one, n, two, m) for one, n, two, m, backwards in pairs]
    columns = zip(*rows) if rows else ((), (), (), ())
    kinds = {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    return pa.RecordBatch.from_pydict({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each two of the ``words`` (word, n) that are one edit apart, both ways."""
    length = F.length("word")
    starts = words.withColumn("shorter", F.explode(F.array(length, length - 1))).where(F.col("shorter") >= SHORTEST)
    starts = starts.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    read = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    first = F.floor(F.col("shorter") / 2)
    half = F.when(F.col("backwards"), F.col("shorter") - first).otherwise(first)
    starts = starts.select("backwards", "shorter", F.substring(read, F.lit(1), half.cast("int")).alias("half"), read.alias("word"), "n")
    state = ["backwards", "shorter", "half"]
    return starts.repartition(*state).sortWithinPartitions(*state, "word").mapInArrow(_near_words, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the pointers ``forms`` (word, form) lead in the end."""
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        joined = ahead.join(ahead.toDF("root", "further"), "root", "left")
        ahead = cut(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.select("word", "root")


def variants(words: DataFrame, clearer: int = CLEARER) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the ``words`` (word, n).

    ``form`` is the most frequent near word, if it occurs ``clearer`` times as often; ``root`` is the last one that forms lead to.
    """
    near = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best"))
    clear = -F.col("best.least") >= clearer * F.col("n")
    near = cut(near.select("word", "n_near", F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.least")).alias("form_n")))
    found = words.join(near, "word", "left").join(last_forms(near.where("form is not null").select("word", "form")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling group of each word of the documents."""
    return variants(vocabulary(table(spark, data_dir, "documents")))
