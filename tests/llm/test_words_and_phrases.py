"""Repetition rules, phrases and spelling variants against brute-force versions on small made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from scorecast.llm import collocations, repetition, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def spans(words, size):
    """Where each sequence of ``size`` words starts, if it occurs again."""
    places = defaultdict(list)
    for i in range(len(words) - size + 1):
        places[tuple(words[i:i + size])].append(i)
    return [found for found in places.values() if len(found) > 1]


def covered(words, size):
    return len({i + k for found in spans(words, size) for i in found for k in range(size)})


def longest_repeat(words, shortest):
    longest = 0
    for found in spans(words, shortest):
        for a in found:
            for b in found:
                length = shortest
                while a < b and b + length < len(words) and words[a + length] == words[b + length]:
                    length += 1
                longest = max(longest, length)
    return longest


def test_repetition_counts_match_a_scan():
    random.seed(1)
    texts = [" ".join(random.choices("abc", k=random.randrange(80))) for _ in range(200)]
    texts += [" ".join(random.choices("abcdefgh", k=60)) * random.randrange(1, 3) for _ in range(40)]
    texts += ["", "a", "a " * 500, "one line # of <six> words\n" * 3 + "\n\n", "naïve 中文\xa0text\x1fhere \U0001F600|"]
    limits = repetition.Limits()
    for text, found in zip(texts, repetition.counts(texts, limits)):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        assert found[:6].tolist() == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                                      covered(words, 3), covered(words, limits.shortest)]
        expected = longest_repeat(words, limits.shortest)
        assert found[6] == expected or min(found[6], expected) > limits.longest


def test_repetitive_texts_are_not_kept(spark):
    words = [f"word{i * 7919 % 1009}" for i in range(400)]
    plain, passage = " ".join(words), " ".join(words[:100])
    texts = [plain, plain + " " + passage, "\n".join([passage] * 2), " ".join(words[:49]), "again " * 60, None, "", plain]
    docs = spark.createDataFrame([(i, t, True, -1) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean, n_words int")
    rows = sorted(repetition.judged(docs).collect(), key=lambda r: r["doc_id"])
    assert [r["kept"] for r in rows] == [True, False, False, False, False, False, False, True]
    assert [r["base_failed"] for r in rows] == [False, False, True, True, True, True, True, False]


def phrases_by_scan(rows, top):
    pieces, out = defaultdict(list), []
    for text, lang in rows:
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text))]
    for lang, found in pieces.items():
        f = Counter(tuple(words[i:i + size]) for words in found for size in (1, 2, 3) for i in range(len(words) - size + 1))
        often = {phrase: a for phrase, a in f.items() if a >= 10 and len(phrase) > 1}
        standing = []
        for phrase, a in often.items():
            score, k = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            if not any(len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:]) and 100 * b >= 50 * a for other, b in often.items()):
                standing.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(standing)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sum(map(len, found)), -score))
    return sorted(out)


@pytest.mark.parametrize("bin_bytes", [collocations.BIN_BYTES, 4096])
def test_phrases_match_a_scan(spark, monkeypatch, bin_bytes):
    monkeypatch.setattr(collocations, "BIN_BYTES", bin_bytes)
    random.seed(2)
    words, gaps = ["the", "The", "of", "é", "x\x00y", "中文", "new", "york", "a\xa0b"], [" ", "  ", "\t", " ", " ", ", ", "\n", ". "]
    rows = [("".join(random.choice(words) + random.choice(gaps) for _ in range(random.randrange(300))), random.choice(["en", "de", None]), 1)
            for _ in range(60)]
    rows += rows[:20] + [(None, "en", 1), ("", "fr", 1), ("the " * 500, "en", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, n int")
    found = collocations.collocations(docs, top=40).collect()
    assert sorted(map(tuple, found)) == phrases_by_scan([row[:2] for row in rows], 40)


def test_texts_of_one_letter_count(spark):
    rows = [("a b", "en")] * 12 + [("a", "en")] * 5 + [("B", "en")] * 3 + [(".", "en"), (" ", "en")]
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert list(map(tuple, found)) == phrases_by_scan(rows, 40) == [("en", 1, "a b", 12, 17, 15, 32, 1000000 * 144 // (17 * 15))]


def test_scores_of_huge_counts_are_exact(spark):
    counts = {"a": 9_999_999_999_937, "b": 8_888_888_888_901, "a b": 7_777_777_777_777}
    rows = spark.createDataFrame([("en", phrase, f) for phrase, f in counts.items()], "lang string, phrase string, f long")
    assert collocations.scored(rows).first()["score"] == 1000000 * counts["a b"] ** 2 // (counts["a"] * counts["b"])


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    random.seed(5)
    words = ["".join(random.choices("abÉé", k=random.randrange(4, 9))) for _ in range(300)] + ["x" * 3000, "x" * 3001, "Ab" * 900 + "c", "ab" * 900 + "d"]
    rows = [(i, random.choice(" -中1").join(random.choices(words[:random.randrange(1, 300)], k=200))) for i in range(120)]
    rows += [(500 + i, " ".join(words[-4:])) for i in range(5)] + [(None, None), (7, ""), (7, "hello")]
    n = Counter()
    for name, text in rows:
        for word in map(lower, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            h = crc32(f"{name}:{word}".encode())
            n[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    n = {word: times for word, times in n.items() if len(word) >= 5 and times >= 3}
    near = {word: [other for other in n if one_edit_apart(word, other)] for word in n}
    best = {word: min(found, key=lambda other: (-n[other], other), default=None) for word, found in near.items()}
    form = {word: other if other and n[other] >= 2 * n[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, word string")
    found = spelling.variants(spelling.vocabulary(docs)).collect()
    assert {tuple(row) for row in found} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n} and len(found) == len(n)


@pytest.mark.parametrize("job", [repetition.repetition_rules, collocations.phrase_report, spelling.spelling_variants])
def test_empty_tables(spark, tmp_path, documents, job):
    documents.limit(0).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
