"""Text and URL features as built-in expressions (no Python in the row path)."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: ASCII controls \t to \r and
# \x1c to \x1f, NEL, and every Unicode space and line or paragraph separator.
_OUTER_SPACE = r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$"
# Tokens of a lower-case text: ASCII letters, digits and underscores.
_WORD = "[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(s: Column | str) -> Column:
    """Pieces after splitting at every single space; empty pieces count, so '' gives 1."""
    s = _col(s)
    return F.when(s.isNotNull(), F.size(F.split(s, " ", -1)))


def text_length(s: Column | str) -> Column:
    """Length in code points, untrimmed."""
    return F.length(_col(s))


def avg_word_length(s: Column | str) -> Column:
    """(length - words + 1) / words: letters per word with the separating spaces removed."""
    n = word_count(s)
    return ((text_length(s) - n + 1) / n).cast("double")


def tokenize(s: Column | str) -> Column:
    """Lower-case, then take the runs of word characters; order and repeats kept.

    Spark keeps the pattern of an extraction from row to row. A split reads its pattern anew for each row, which takes several times as long.
    """
    return F.regexp_extract_all(F.lower(_col(s)), F.lit(_WORD), 0)


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """Spark's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stopwords(tokens: Column | str, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words, ignoring case; keeps order and repeats (unlike array_except)."""
    words = [w.lower() for w in (stop_words or english_stop_words())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def char_entropy(s: Column | str) -> Column:
    """Shannon entropy in bits of the code points of ``s`` after stripping outer white space.

    The characters are sorted and joined again, so that equal ones form a run. The entropy is
    log2 n - (sum r log2 r) / n for n characters in runs of length r; '' gives 0.
    """
    stripped = F.regexp_replace(_col(s), _OUTER_SPACE, "")
    n = F.length(stripped)
    in_order = F.array_join(F.sort_array(F.split(stripped, "", -1)), "")
    runs = F.transform(F.regexp_extract_all(in_order, F.lit(r"(?s)(.)\1*"), 0), F.length)
    total = F.aggregate(runs, F.lit(0.0), lambda acc, run: acc + run * F.log2(run))
    return F.when(n > 0, F.log2(n) - total / n).when(n == 0, F.lit(0.0))


def digit_count(s: Column | str) -> Column:
    """Code points in the Unicode decimal-digit category (Nd), any script."""
    return F.regexp_count(_col(s), F.lit(r"\p{Nd}"))
