"""Phrases whose words occur together more often than apart, counted on a prefix-free parse of the texts.

A text is cut into chunks wherever the letters around a gap hash to a trigger. Cuts depend on the neighbouring words only, so copied
and shared passages fall into the same chunks wherever they stand. Neighbouring chunks overlap by the words that a phrase can
reach beyond its first one. So each phrase lies whole in the chunk that holds its first word, and is counted there alone.

1. The distinct chunks and how often each occurs form the dictionary of the parse, which is dealt over bins of bounded size.
2. Phrases are counted inside distinct chunks, each weighted by its chunk's frequency. A bin adds up its own counts first and
   sends them on as arrays, one for each share of the phrases' 64-bit keys, so that a shuffle moves few and large rows.
3. Frequent keys return to one of their bins to fetch the phrases' words.
4. Frequent phrases are joined with the counts of their parts, which are at least as frequent, and scored.

Everything is counted by language. Scores use decimals, as products of counts may pass 64 bits. Counts are exact unless two phrases
have the same key, which among a hundred million different ones has a chance of one in 3,000.

Edge cases: a NULL language is ``und``, a NULL text has no words. Repeated rows count as often as they occur. A language without
frequent phrases gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.frames import cut, table
from scorecast.llm.shingle_join import mixed, word_hashes

LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a phrase
TOP = 2000  # phrases reported for a language
COVERED = 50  # percent of a phrase's occurrences inside one longer phrase, from which on it is left out
CHUNK = 64  # gaps for each cut, on average
BIN_BYTES = 1 << 24  # of chunks in a bin
END = b"\xff"  # stands for the end of a piece; no UTF-8 text holds this byte
_SPACE = 0x20
_SIMPLER = bytes(b + 32 if 65 <= b <= 90 else 0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else _SPACE if b == 9 else b for b in range(256))


def simplified(text: bytes, overlap: int) -> bytes:
    """The lower-case words of a text, a space after each, with ``END`` between its pieces and ``overlap`` times at its end."""
    return b" ".join(text.translate(_SIMPLER).replace(END, b" \xff ").split()) + b" \xff" * overlap + b" "


def chunks_of(text: bytes, overlap: int) -> Iterator[tuple[bytes, int]]:
    """(chunk, words that it counts) of a simplified text. Each one's last ``overlap`` words stand at the start of the next one, or after the text's end."""
    data = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero(data == _SPACE)[:-overlap]  # those after words that a chunk may start with
    around = sum(data[gaps + i].astype(np.uint32) * np.uint32(factor) for i, factor in ((-1, 0x9E3779B1), (1, 0x85EBCA77), (2, 0xC2B2AE3D)))
    cuts = np.flatnonzero((around >> np.uint32(8)) % np.uint32(CHUNK) == 0)
    ends = np.append(gaps, np.flatnonzero(data[gaps[-1] + 1:] == _SPACE) + gaps[-1] + 1)
    words = np.append(0, np.cumsum(data[gaps - 1] != END[0]))
    first = 0
    for last in [*cuts[cuts < len(gaps) - 1].tolist(), len(gaps) - 1]:
        yield text[ends[first - 1] + 1 if first else 0:ends[last + overlap] + 1], int(words[last + 1] - words[first])
        first = last + 1


def _parse(longest: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["data"]):
                if not (simple := simplified(text.as_py(), longest - 1)).startswith(b" "):  # has a word or an end
                    found.update((lang, *chunk) for chunk in chunks_of(simple, longest - 1))
            lang, chunk, words = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.string()), "chunk": pa.array(chunk, pa.binary()),
                                              "words": pa.array(words, pa.int64()), "times": pa.array(found.values(), pa.int64())})
    return rows


def words_in(chunks: pa.BinaryArray) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
    """(code of each word, words by code with a space after each, number of words in each chunk)."""
    joined = pa.concat_arrays([chunks])  # without an offset into the buffer
    bounds = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)
    data = np.frombuffer(joined.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    ends = np.flatnonzero(data == _SPACE) + 1
    offsets = np.append(0, ends).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.diff(np.searchsorted(ends, bounds - bounds[0], "right"))


class Phrases:
    """The phrases of up to ``longest`` words in the chunks of one bin."""

    def __init__(self, chunks: pa.Table, longest: int):
        self.longest = longest
        self.code, self.words, sizes = words_in(chunks["chunk"].combine_chunks())
        langs = chunks["lang"].combine_chunks().dictionary_encode()
        self.langs, lang = langs.dictionary, np.repeat(langs.indices.to_numpy(), sizes)
        self.times, self.lang = np.repeat(chunks["times"].to_numpy(), sizes), lang
        hashes = word_hashes(np.frombuffer(self.words.buffers()[2], np.uint8))
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs.to_pylist()], np.uint64)
        self.hash, self.seed = hashes[self.code], seeds[lang]
        self.is_word = self.code != pc.index(self.words, END + b" ").as_py()
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.code))  # words from here to the chunk's end
        self.starts = np.flatnonzero((left >= longest) & self.is_word)

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first word, key) of all phrases of each length."""
        starts, key = self.starts, self.seed[self.starts]
        for length in range(1, self.longest + 1):
            inside = self.is_word[starts + length - 1]
            starts = starts[inside]
            key = mixed(key[inside] * np.uint64(0x9E3779B97F4A7C15) + self.hash[starts + length - 1])
            yield length, starts, key

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct keys in order and how often each occurs, first in chunks that occur once and then in all others."""
        keys, times = map(np.concatenate, zip(*((key, self.times[starts]) for _, starts, key in self.keys())))
        once = np.sort(keys[times == 1])  # much faster than ordering places by key
        new = np.flatnonzero(np.append(True, once[1:] != once[:-1])[:len(once)])
        yield once[new], np.diff(new, append=len(once))
        yield summed(keys[times > 1], times[times > 1])[:2]

    def texts(self, starts: np.ndarray, length: int) -> pa.StringArray:
        words = [self.words.take(pa.array(self.code[starts + i])) for i in range(length)]
        return pc.binary_slice(pc.binary_join_element_wise(*words, b""), 0, -1).cast(pa.string())


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys in order, sum of their times, a place of each)."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(times[order], new) if len(new) else times, order[new]


def _counts_of_bin(longest: int, shares: int):
    def rows(key: tuple, chunks: pa.Table) -> pa.Table:
        limits, parts = np.array([(i << 64) // shares for i in range(1, shares)], np.uint64), []
        for keys, times in Phrases(chunks, longest).counts():
            bounds = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
            parts += [(i, keys[a:b].tobytes(), times[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        share, keys, times = zip(*parts) if parts else ((), (), ())
        return pa.table({"share": pa.array(share, pa.int32()), "bin": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "keys": pa.array(keys, pa.binary()), "times": pa.array(times, pa.binary())})
    return rows


def _frequent_keys(least: int):
    def rows(share: pa.Table) -> pa.Table:
        keys, times = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in share[name]]) for name, kind in (("keys", np.uint64), ("times", np.int64)))
        bins = np.repeat(share["bin"].to_numpy(), [len(x.as_buffer()) // 8 for x in share["keys"]])
        keys, times, places = summed(keys, times)
        often = times >= least
        return pa.table({"bin": pa.array(bins[places[often]]), "key": pa.array(keys[often].view(np.int64)), "f": pa.array(times[often])})
    return rows


def _phrases_of_keys(longest: int):
    def rows(wanted: pa.Table, chunks: pa.Table) -> pa.Table:
        found = [pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "f": pa.array([], pa.int64())})]
        if len(wanted) and len(chunks):
            keys = wanted["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, f = keys[order], wanted["f"].to_numpy()[order]
            phrases = Phrases(chunks, longest)
            for length, starts, key in phrases.keys():
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                met = np.flatnonzero(keys[at] == key)
                at, first = np.unique(at[met], return_index=True)
                starts = starts[met[first]]
                found.append(pa.table({"lang": phrases.langs.take(pa.array(phrases.lang[starts])), "phrase": phrases.texts(starts, length),
                                       "f": pa.array(f[at])}))
        return pa.concat_tables(found)
    return rows


def parse_dictionary(docs: DataFrame, text: str, lang: str, longest: int) -> DataFrame:
    """(lang, chunk, words, times) of the distinct chunks; ``words`` is the number of words that a chunk counts."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    parsed = texts.mapInArrow(_parse(longest), "lang string, chunk binary, words long, times long")
    return cut(parsed.groupBy("lang", "chunk", "words").agg(F.sum("times").alias("times")))


def frequent_phrases(dictionary: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, f) of the phrases of up to ``longest`` words that occur at least ``least`` times."""
    size = dictionary.agg(F.sum(F.octet_length("chunk"))).first()[0] or 0
    bins = size // BIN_BYTES + 1
    dealt = dictionary.withColumn("bin", F.pmod(F.xxhash64("lang", "chunk"), F.lit(bins)).cast("int"))
    counted = dealt.groupBy("bin").applyInArrow(_counts_of_bin(longest, bins), "share int, bin int, keys binary, times binary")
    keys = cut(counted.groupBy("share").applyInArrow(_frequent_keys(least), "bin int, key long, f long"))
    return cut(keys.groupBy("bin").cogroup(dealt.groupBy("bin")).applyInArrow(_phrases_of_keys(longest), "lang string, phrase string, f long"))


def part(words: str, start: str, length: str) -> str:
    return f"array_join(slice({words}, {start}, {length}), ' ')"


def scored(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two words or more, by their lowest-scoring cut into two parts."""
    f_of = lambda name: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(f"f_{name}"))
    cuts = (frequent.where("phrase like '% %'").withColumn("words", F.split("phrase", " "))
            .withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .select("lang", "phrase", F.col("f").alias("a"), "k", F.expr(part("words", "1", "k")).alias("first"),
                    F.expr(part("words", "k + 1", "size(words) - k")).alias("rest")))
    both = cuts.join(f_of("first"), ["lang", "first"]).join(f_of("rest"), ["lang", "rest"])
    exact = lambda name: f"cast({name} as decimal(16, 0))"
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact('a')} * {exact('a')}) div ({exact('f_first')} * {exact('f_rest')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "f_first", "f_rest")).alias("cut")
    return both.groupBy("lang", "phrase", "a").agg(lowest).select(
        "lang", "phrase", "a", F.col("cut.f_first").alias("l"), F.col("cut.f_rest").alias("r"), F.col("cut.score").alias("score"))


def inside_longer(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, f_longer): the most frequent longer phrase that holds each phrase of two words or more."""
    parts = (frequent.where("phrase like '% % %'").withColumn("words", F.split("phrase", " "))
             .withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)"))))
    return parts.groupBy("lang", F.expr(part("words", "start", "size")).alias("phrase")).agg(F.max("f").alias("f_longer"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its lowest-scoring cut, ``n`` all words of the language. The score is a
    million times a² / (l r). Phrases that mostly occur inside one longer phrase are left out.
    """
    dictionary = parse_dictionary(docs, text, lang, longest)
    frequent = frequent_phrases(dictionary, longest, least)
    standing = (scored(frequent).join(inside_longer(frequent), ["lang", "phrase"], "left")
                .where(F.coalesce(100 * F.col("f_longer") < covered * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = standing.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
