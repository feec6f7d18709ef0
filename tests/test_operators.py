import pytest
from pyspark.sql import functions as F
from scorecast.operators import lookups as lk
from scorecast.operators import profile as pf
from scorecast.operators import stats as st
from scorecast.operators.joins import lookup_join


def _profile(spark, rows, ddl):
    p = pf.column_profile(spark.createDataFrame(rows, ddl))
    return {r["column_name"]: r for r in p.collect()}, p


def test_profile_rules(spark):
    rows = [(None, "x" if i == 0 else None, None if i < 8 else "v", "a" if i < 9 else "b", [] if i % 2 else None,
             None if i % 2 else "[deleted]", "None" if i % 2 else "") for i in range(10)]
    ddl = ("all_null string, one_plus_null string, sparse string, dominant string, empty_list array<string>, "
           "deleted_or_null string, none_text string")
    prof, p = _profile(spark, rows, ddl)
    constant = {r["column_name"] for r in p.where(pf.is_constant(p)).collect()}
    placeholder = {r["column_name"] for r in p.where(pf.is_placeholder(p)).collect()}
    sparse = {r["column_name"] for r in p.where(pf.is_sparse(0.8)).collect()}
    dominant = {r["column_name"] for r in p.where(pf.is_dominant(0.9)).collect()}
    assert constant == {"all_null"}
    assert placeholder == {"empty_list"}
    assert "sparse" in sparse and "one_plus_null" in sparse
    assert "dominant" in dominant and "sparse" not in dominant
    assert prof["one_plus_null"]["n_distinct"] == 1 and prof["one_plus_null"]["n_groups"] == 2
    assert prof["none_text"]["n_null"] == 0


def test_profile_of_empty_table_flags_nothing(spark):
    p = pf.column_profile(spark.createDataFrame([], "a string, b long"))
    assert p.where(pf.is_constant(p) | pf.is_sparse(0.8) | pf.is_dominant(0.9)).count() == 0
    assert {r["n_rows"] for r in p.collect()} == {0}


def test_profile_digests_long_values_without_merging(spark):
    long_a, long_b = "a" * 100, "a" * 99 + "b"
    prof, _ = _profile(spark, [(long_a,), (long_b,), (long_a,)], "s string")
    assert prof["s"]["n_distinct"] == 2


def test_placeholder_deleted_and_empty(spark):
    _, p = _profile(spark, [("[deleted]",), ("",), ("",)], "s string")
    assert p.where(pf.is_placeholder(p)).count() == 1
    _, p = _profile(spark, [(None,), ("[deleted]",)], "s string")
    assert p.where(pf.is_placeholder(p)).count() == 0


def test_target_mean_lookup_uses_prior(spark):
    train = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 10)], "author string, score long")
    test = spark.createDataFrame([("1", "a"), ("2", "c"), ("3", None)], "id string, author string")
    stats = lk.key_stats(train, "author", "score").checkpoint()
    out = lk.mean_or_prior(test, stats, "author", "m", prior=4.0, total_rows=4)
    assert {r["id"]: r["m"] for r in out.collect()} == {"1": 2.0, "2": 4.0, "3": 4.0}


def test_common_flag_threshold(spark):
    rows = [("d20",)] * 20 + [("d21",)] * 21 + [(None,)] * 30
    train = spark.createDataFrame(rows, "domain string").withColumn("score", F.lit(1))
    stats = lk.key_stats(train, "domain", "score").checkpoint()
    out = lk.frequency_and_flag(train, stats, "domain", "n_dom", "flag", 20, train.count())
    got = {(r["domain"], r["n_dom"], r["flag"]) for r in out.collect()}
    assert got == {("d20", 20, 0), ("d21", 21, 1), (None, 0, 0)}


def test_category_index_and_aligned_one_hot(spark):
    train = spark.createDataFrame([(s,) for s in "bbaac"], "subreddit string")
    vocab = lk.category_index(train, "subreddit", "idx").checkpoint()
    assert {r["subreddit"]: r["idx"] for r in vocab.collect()} == {"a": 0, "b": 1, "c": 2}
    test = spark.createDataFrame([("a",), ("z",), (None,)], "subreddit string")
    out = lk.index_or_unseen(test, vocab.withColumnRenamed("idx", "idx"), "subreddit", "idx", 3, 5)
    out = out.withColumn("hot", lk.one_hot(F.col("idx"), 3))
    got = {r["subreddit"]: (r["idx"], r["hot"]) for r in out.collect()}
    assert got == {"a": (0, [1, 0, 0]), "z": (3, [0, 0, 0]), None: (3, [0, 0, 0])}


def test_salted_join_matches_broadcast_join(spark):
    # A hot key holding most rows, a NULL key, and an unseen key.
    left = spark.createDataFrame([(i, "hot" if i % 4 else ("cold" if i % 8 else None)) for i in range(400)]
                                 + [(999, "unseen")], "i int, k string")
    lookup = spark.createDataFrame([("hot", 300, 1.5), ("cold", 50, 2.5), (None, 50, 3.5)],
                                   "k string, n long, v double").checkpoint()
    plain = lookup_join(left, lookup, "k", null_safe=True, freq="n", total_rows=400)
    salted = lookup_join(left, lookup, "k", null_safe=True, freq="n", total_rows=400, broadcast_max_bytes=0,
                         hot_share=0.1, salt_buckets=8)
    assert salted.count() == left.count()
    assert sorted(map(tuple, plain.select("i", "v").collect())) == sorted(map(tuple, salted.select("i", "v").collect()))


@pytest.mark.parametrize("freq", [None, "n"])
def test_large_lookups_are_not_sent_to_all_tasks(spark, freq):
    lookup = spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("n"), F.lit("v").alias("v"))
    joined = lookup_join(spark.range(100).toDF("k"), lookup, "k", freq=freq, broadcast_max_bytes=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and joined.where("v is not null").count() == 50


def test_binary_t_test_worked_values(spark):
    rows = [(True, float(v)) for v in range(1, 6)] + [(False, float(v)) for v in range(3, 8)]
    rows += [(None, 100.0)]
    df = spark.createDataFrame(rows, "f boolean, y double").withColumn("g", F.lit(True))
    out = {r["flag"]: r for r in st.binary_t_test(df, ["f", "g"], "y").collect()}
    assert out["f"]["abs_t"] == pytest.approx(2.0) and out["f"]["dof"] == 8
    assert out["f"]["p"] == pytest.approx(0.080516, abs=1e-6) and out["f"]["verdict"] == "Variable significant"
    assert out["g"]["verdict"] == "column not binary" and out["g"]["abs_t"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 24, 25, 599, 600, 601, None]], "score long")
    got = {r["bin"]: r["frequency"] for r in st.histogram(df, "score", 0, 600, 24).collect()}
    assert len(got) == 24 and got[0] == 2 and got[25] == 1 and got[575] == 2
    assert sum(1 for v in got.values() if v == 0) == 21


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(str(i), "g", v) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 100])],
                               "id string, key string, score long")
    long = st.unpivot_keys(df, {"key": F.col("key")}, "score", extra=("id",))
    stats = st.box_stats(long, "score")
    row = stats.first()
    assert (row["q1"], row["median"], row["q3"], row["mean"], row["lo"], row["hi"]) == (2.75, 4.5, 6.25, 16.0, 1.0, 7.0)
    outliers = st.box_outliers(long, stats, "score", ["id", "score"]).collect()
    assert [(r["id"], r["score"]) for r in outliers] == [("7", 100)]


def test_correlations_null_for_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, None), (2.0, 1.0, 5.0), (3.0, 1.0, 6.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in st.pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (3, None)
    assert got[("a", "c")][0] == 2 and got[("a", "c")][1] == pytest.approx(1.0)
