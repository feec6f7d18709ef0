"""Column expressions: every feature is a built-in Spark expression, so it stays in codegen."""

from scorecast.functions.calendar import day_name, epoch_timestamp, hour_of_day, week_day
from scorecast.functions.text import (
    avg_word_length, char_entropy, digit_count, remove_stopwords, text_length, tokenize, word_count,
)

__all__ = [
    "avg_word_length", "char_entropy", "day_name", "digit_count", "epoch_timestamp", "hour_of_day",
    "remove_stopwords", "text_length", "tokenize", "week_day", "word_count",
]
