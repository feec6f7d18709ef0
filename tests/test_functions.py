import math

import pytest
from pyspark.sql import functions as F

from scorecast import functions as sf
from scorecast.functions.distributions import t_two_sided_p
from scorecast.functions.sql import register_url_functions


def _one(spark, value, expr, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("text,words,avg", [("", 1, 0.0), ("ab cd", 2, 2.0), ("a  b", 3, 2 / 3), ("a\tb", 1, 3.0)])
def test_word_count_and_average(spark, text, words, avg):
    assert _one(spark, text, sf.word_count("s")) == words
    assert _one(spark, text, sf.avg_word_length("s")) == pytest.approx(avg)


def test_text_functions_keep_null(spark):
    for expr in (sf.word_count("s"), sf.text_length("s"), sf.avg_word_length("s"), sf.char_entropy("s"),
                 sf.digit_count("s"), sf.tokenize("s")):
        assert _one(spark, None, expr) is None


@pytest.mark.parametrize("url,entropy", [("", 0.0), ("aaaa", 0.0), ("aabb", 1.0), ("abcd", 2.0),
                                         ("http://a1.com/22", 3.452820), ("\t aabb　 ", 1.0), ("Aa", 1.0)])
def test_char_entropy(spark, url, entropy):
    assert _one(spark, url, sf.char_entropy("s")) == pytest.approx(entropy, abs=1e-6)


@pytest.mark.parametrize("url,digits", [("http://a1.com/22", 3), ("٣", 1), ("²", 0), ("", 0)])
def test_digit_count_is_decimal_digits_only(spark, url, digits):
    assert _one(spark, url, sf.digit_count("s")) == digits


def test_sql_functions_equal_column_functions(spark):
    # Made-up URLs with odd spacing and non-ASCII digits.
    urls = ["http://a1.com/22", " x٣y ", "", None, "ééè", "HTTP://Ex.org/?a=1&b=22"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    register_url_functions(spark)
    df.createOrReplaceTempView("urls_under_test")
    via_sql = spark.sql("SELECT url, entro(url) AS e, digit(url) AS d FROM urls_under_test").collect()
    via_cols = df.select("url", sf.char_entropy("url").alias("e"), sf.digit_count("url").alias("d")).collect()
    assert sorted(map(tuple, via_sql), key=repr) == sorted(map(tuple, via_cols), key=repr)


@pytest.mark.parametrize("seconds,name,hour,day", [(1141171200, "Wednesday", 0, 4), (1141603199, "Sunday", 23, 1)])
def test_calendar_is_utc(spark, seconds, name, hour, day):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([(seconds,)], "t long").select(
            sf.day_name("t").alias("n"), sf.hour_of_day("t").alias("h"), sf.week_day("t").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["n"], row["h"], row["d"]) == (name, hour, day)


def test_tokenize_and_stop_words(spark):
    tokens = _one(spark, "Don't stop_2, café!", sf.tokenize("s"))
    assert tokens == ["don", "t", "stop_2", "caf"]
    kept = _one(spark, "The new NEW cat and the dog", sf.remove_stopwords(sf.tokenize("s")))
    assert kept == ["new", "new", "cat", "dog"]
    assert _one(spark, "   ", sf.tokenize("s")) == []


def test_student_t_p_values():
    assert t_two_sided_p(2.0, 8) == pytest.approx(0.080516, abs=1e-6)
    assert t_two_sided_p(1.0, 8) == pytest.approx(0.346594, abs=1e-6)
    assert t_two_sided_p(2.618615, 6) == pytest.approx(0.039660, abs=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert math.isnan(t_two_sided_p(1.0, 0))


def test_tokens_take_no_step_of_their_own(spark):
    assert "lambda" not in str(sf.tokenize("s"))
    assert _one(spark, "Été a_1--B\nK9 !", sf.tokenize("s")) == ["t", "a_1", "b", "k9"]


def test_entropy_counts_characters_beyond_the_basic_plane(spark):
    assert _one(spark, "😀a\n😀", sf.char_entropy("s")) == 1.5
