"""Quality rules for repetitive texts, by suffix arrays with longest common prefixes.

The words of a text are sorted by all that follows them (its suffixes). Neighbours in that order share the longest
prefixes, so an interval of the order in which at least ``shortest`` words are shared is a repeated passage, and the
longest prefix that a word shares with a neighbour is the longest repeat that starts there. The union of these spans is
the part of the text that repeats. A text is kept if that part is small and no single repeat is long.

Ranks in the order come from prefix doubling, over many texts at once; words whose rank is unique take no further part.
Doubling ends past the longest repeat that the rules tell apart, which bounds the memory for a text of any length and any repetition.

Edge cases: a NULL text, or one without words, has no words and fails the basic rules. Rows are judged one by one, so repeated rows
get equal results. The text's length doesn't matter; very long texts are taken alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorecast.llm.frames import table

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3  # words of the short windows that the basic rules count
WORDS_AT_ONCE = 1 << 20
FOUND = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "n_covered_words long, longest_repeat long")


@dataclass(frozen=True)
class Limits:
    """What a kept text may hold. Lengths are in words, shares in percent of the text's words."""

    fewest_words: int = 50
    window_share: int = 50
    shortest: int = 8
    covered_share: int = 60
    longest: int = 60


def told_apart(rank: np.ndarray, shared: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Rank the positions ``shared`` anew by what follows them; return those whose new rank is still shared.

    A rank is the place of its first member in the order of suffixes, so ranks stay in order when they are refined.
    """
    key = rank[shared].astype(np.int64) << 32 | following
    order = np.argsort(key)
    key, shared = key[order], shared[order]
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    new_before = np.append(True, key[1:] >> 32 != key[:-1] >> 32)[:len(key)]
    place = np.arange(len(key))
    first, first_before = (np.maximum.accumulate(np.where(x, place, 0)) for x in (new, new_before))
    rank[shared] = (key >> 32) + first - first_before
    alone = new & np.append(new[1:], True)[:len(key)]
    return shared[~alone]


def first_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of single words, and the positions whose word occurs again."""
    order = np.argsort(keys)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    rank = np.empty(len(keys) + 1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    rank[-1] = -1
    return rank, order[~(new & np.append(new[1:], True)[:len(keys)])]


def marked_words(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in at least one of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:n]) > 0


def repeats(words: np.ndarray, text: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(in a repeated window, in a repeated passage, longest repeat that starts here) for each word.

    ``words`` has a number for each word, ``text`` the text it stands in; repeats don't cross texts. Repeats of more than
    ``longest`` words may count as any length above it.
    """
    n = len(words)
    rank, shared = first_ranks(words + text * np.int64(0x9E3779B97F4A7C15 - (1 << 64)))
    ends = np.append(text[1:] != text[:-1], True)[:n]
    end = np.minimum.accumulate(np.where(ends, np.arange(1, n + 1), n)[::-1])[::-1]  # where each word's text ends

    def after(at: np.ndarray, reach: int, by: np.ndarray) -> np.ndarray:
        return np.where(at + reach < end[at], by[np.minimum(at + reach, n)] + 1, 0)

    levels, reach, candidates, in_window = [rank], 1, np.empty(0, np.int64), np.zeros(n, bool)
    while len(shared) and reach <= longest:
        rank = rank.copy()
        shared = told_apart(rank, shared, after(shared, reach, levels[-1]))
        reach *= 2
        if reach == 2:
            windows = rank.copy()
            in_window = marked_words(told_apart(windows, shared, after(shared, 2, levels[0])), WINDOW, n)
        if reach <= shortest:
            candidates = shared
        levels.append(rank)
    length = np.zeros(n, np.int64)
    if len(candidates):
        inorder = candidates[np.argsort(rank[candidates])]
        one, two = inorder[:-1].copy(), inorder[1:].copy()
        common = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][np.minimum(one, n)] == levels[level][np.minimum(two, n)]
            for part in (common, one, two):
                part[same] += 1 << level
        length[inorder[:-1]] = common
        length[inorder[1:]] = np.maximum(length[inorder[1:]], common)
        length[length < shortest] = 0
    starts = np.flatnonzero(length)
    return in_window, marked_words(starts, length[starts], n), length


def counts(texts: list[str], limits: Limits) -> np.ndarray:
    """A row for each text, with the columns of ``FOUND``."""
    found = np.zeros((len(texts), 7), np.int64)
    words, sizes = [], []
    for i, value in enumerate(texts):
        own = value.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
        words.append(np.fromiter(map(hash, own), np.int64, len(own)))
        sizes.append(len(own))
        lines = [line for line in value.split("\n") if line.strip(WHITE)]
        found[i, :4] = (len(own), len(value) - sum(map(value.count, WHITE)), sum(map(value.count, SYMBOLS)), len(lines) - len(set(lines)))
    text = np.repeat(np.arange(len(texts)), sizes)
    if len(text):
        in_window, covered, length = repeats(np.concatenate(words), text, limits.shortest, limits.longest)
        found[:, 4] = np.bincount(text, in_window, len(texts))
        found[:, 5] = np.bincount(text, covered, len(texts))
        np.maximum.at(found[:, 6], text[length > 0], length[length > 0])
    return found


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in blocks of bounded size; a longer one stands alone."""
    block, size = [], 0
    for value in texts:
        value = value.as_py() or ""
        if block and size + len(value) > 4 * WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(value)
        size += len(value)
    if block:
        yield block


def counter(limits: Limits):
    """A column function from a text to ``struct<FOUND>``."""
    names = [part.split(" ")[0] for part in FOUND.split(", ")]

    @F.arrow_udf(StructType.fromDDL(FOUND))
    def count(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, 7), np.int64), *(counts(block, limits) for block in blocks(texts))])
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in found.T], names=names)
    return count


def judged(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the counts of ``FOUND``, ``base_failed`` and ``kept``; columns of these names are replaced.

    ``base_failed``: too few words, or too many in short windows that repeat. ``kept``: passed that, and neither
    the part of the text that repeats nor its longest repeat exceeds the limits.
    """
    share = lambda part, most: 100 * F.col(part) > most * F.col("n_words")
    failed: Column = (F.col("n_words") < limits.fewest_words) | share("n_repeat_words", limits.window_share)
    repetitive: Column = share("n_covered_words", limits.covered_share) | (F.col("longest_repeat") > limits.longest)
    names = [part.split(" ")[0] for part in FOUND.split(", ")] + ["base_failed", "kept"]
    found = docs.withColumn("__found", counter(limits)(F.col(text)))
    return found.select(*[c for c in docs.columns if c not in names], "__found.*").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & ~repetitive)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are too short or too repetitive to train on, with the counts that decide it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs).drop("text").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "n_covered_words", "longest_repeat")
