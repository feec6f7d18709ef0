import json

import numpy as np
from pyspark.sql import functions as F

from scorecast.operators import history, shift
from scorecast.operators import stats as st
from scorecast.plans import ingest, monitoring
from scorecast.sources import dumps

MARCH, APRIL = 1141171200, 1143849600


def test_dump_lines_are_read_or_set_aside(spark, tmp_path):
    # Made-up lines, many of them deliberately broken.
    post = {"id": "a1", "created_utc": MARCH, "score": 5, "title": "A é \U0001F600 \"title\"", "over_18": False, "crawler": {"score": "x"}}
    text = json.dumps(post)
    good = {1: text, 2: f" \t{text}\n", 3: json.dumps({**post, "created_utc": str(APRIL)}), 4: json.dumps(dict(reversed(post.items())), ensure_ascii=False),
            5: '{"id": "x", "score": 1, "score": 2, "created_utc": %d, "whitelist_status": null}' % MARCH}
    elsewhere = {10: json.dumps({**post, "created_utc": MARCH - 1}), 11: "", 12: "  \t "}
    bad = {20: text[:40], 21: text + text, 22: f"{text},{text}", 23: f"{text}] [{text}", 24: f"[{text}]", 25: "503 Service Unavailable",
           26: json.dumps({**post, "score": "many"}), 27: json.dumps({**post, "id": 7}), 28: json.dumps({**post, "created_utc": 1.5}),
           29: json.dumps({**post, "created_utc": None}), 30: json.dumps({**post, "over_18": "false"}), 31: text.replace('"', "'"), 32: "null",
           33: text.replace("5", "NaN", 1), 34: "{}", 35: json.dumps({**post, "created_utc": "9" * 30})}
    lines = spark.createDataFrame([(i, "posts", line) for i, line in (good | elsewhere | bad).items()], "line_id long, dump_file string, line string")
    posts, quarantine = ingest.ingest(lines, str(tmp_path))
    rows = {r["line_id"]: r for r in posts.collect()}
    assert sorted(rows) == sorted(good)
    assert all(rows[i]["title"] == post["title"] and rows[i]["score"] == 5 for i in (1, 2, 3, 4))
    assert [rows[i]["split"] for i in sorted(rows)] == ["train", "train", "test", "train", "train"]
    assert rows[5]["score"] in (1, 2) and rows[5]["whitelist_status"] == "no_status" and rows[5]["over_18"] is None
    assert {r["line_id"]: r["line"] for r in quarantine.collect()} == bad


def test_one_translation_settles_one_title(spark):
    posts = spark.createDataFrame([("p1", "uno"), ("p1", "uno"), ("p2", "Uno"), ("p3", "dos"), ("p4", " "), ("p5", None)], "id string, title string")
    cache = [("dos", None), ("tres", "three")]
    backlog = lambda rows: {tuple(r) for r in monitoring.unfinished(posts, spark.createDataFrame(rows, "text string, translated string"),
                                                                    "translation", "title", "text", "translated").collect()}
    before = backlog(cache)
    assert before == {("translation", "uno", "missing", 2), ("translation", "Uno", "missing", 1), ("translation", "dos", "failed", 1),
                      ("translation", " ", "missing", 1)}
    assert before - backlog([*cache, ("uno", "one")]) == {("translation", "uno", "missing", 2)}


def test_backlog_needs_no_join(spark):
    posts, cache = spark.createDataFrame([("p", "uno")], "id string, title string"), spark.createDataFrame([("dos", "two")], "text string, translated string")
    left = monitoring.unfinished(posts, cache, "translation", "title", "text", "translated")
    assert "Join" not in left._jdf.queryExecution().executedPlan().toString() and left.count() == 1


def test_shift_matches_a_scan(spark):
    random = np.random.default_rng(4)
    first, second = random.normal(size=400).round(1), random.normal(0.3, 1.2, size=300).round(1)
    rows = [("a", float(x), bool(x > 0), None) for x in first] + [("b", float(x), bool(x > 0), None) for x in second] + [("b", None, None, None), ("c", 99.0, True, 1.0)]
    df = spark.createDataFrame(rows, "side string, x double, flag boolean, empty double").repartition(7)
    out = {r["feature"]: r for r in shift.distribution_shift(df, ["x", "flag", "empty"], F.col("side") == "a", F.col("side") == "b").collect()}
    distance = max(abs((first <= x).mean() - (second <= x).mean()) for x in np.append(first, second))
    assert np.isclose(out["x"]["distance"], distance) and np.isclose(out["x"]["mean_second"], second.mean())
    assert (out["x"]["n_first"], out["x"]["n_second"]) == (400, 300)
    assert np.isclose(out["flag"]["distance"], abs((first > 0).mean() - (second > 0).mean()))
    assert out["empty"]["n_first"] == 0 and out["empty"]["distance"] is None and out["empty"]["mean_first"] is None


def test_shift_example(spark):
    df = spark.createDataFrame([(True, x) for x in (1, 2, 3, 4)] + [(False, x) for x in (3, 4, 5, 6)], "early boolean, x int")
    assert shift.distribution_shift(df, ["x"], F.col("early"), ~F.col("early")).first()["distance"] == 0.5


def test_correlations_match_numpy_pair_by_pair(spark):
    random = np.random.default_rng(6)
    values = random.normal(1e6, 1, size=(300, 4)) @ random.normal(size=(4, 4))
    values[random.random(values.shape) < 0.2] = np.nan
    values = np.column_stack([values, np.where(np.isnan(values[:, 0]), random.random(300), 0.1)])  # constant wherever the first is present
    names = list("abcde")
    df = spark.createDataFrame([[None if np.isnan(x) else float(x) for x in row] for row in values], ", ".join(f"{c} double" for c in names)).repartition(5)
    for row in st.pairwise_correlations(df, names).collect():
        x, y = (values[:, names.index(row[c])] for c in ("col_a", "col_b"))
        both = ~np.isnan(x) & ~np.isnan(y)
        assert row["n"] == both.sum()
        if {row["col_a"], row["col_b"]} == {"a", "e"}:
            assert row["r"] is None
        else:
            assert np.isclose(row["r"], np.corrcoef(x[both], y[both])[0, 1], atol=1e-7)


def test_fields_and_types_of_dump_lines(spark):
    # Made-up lines, some of them deliberately broken.
    lines = [("f2", '{"a": {"b": [1, "x", [2.0, {}]]}, "n": 1e3}'), ("f1", ' {"n": 12345678901234567890123, "a": null, "é\\u0041": true}\t'),
             ("f3", '{"n": 7, "n": 8, "e": [], "l": [{"k": 1}, {"k": 2}]}'), ("f3", '{"n": -1}'), ("f0", '{"n": NaN}'), ("f0", '{"n": 01}'), ("f0", "[1]"),
             ("f0", '{"n": 1} {"n": 1}'), ("f0", "\u00a0{}"), ("f0", ""), ("f0", None), ("f0", '{"n": ' + "[" * 100_000), (None, '{"z": ""}')]
    df = spark.createDataFrame(lines, "dump_file string, line string").repartition(3)
    assert {tuple(r) for r in dumps.field_types(df).collect()} == {
        ("a", "object", 1, 1, "f2", "f2"), ("a.b", "array", 1, 1, "f2", "f2"), ("a.b[]", "integer", 1, 1, "f2", "f2"), ("a.b[]", "string", 1, 1, "f2", "f2"),
        ("a.b[]", "array", 1, 1, "f2", "f2"), ("a.b[][]", "decimal", 1, 1, "f2", "f2"), ("a.b[][]", "object", 1, 1, "f2", "f2"),
        ("n", "decimal", 1, 1, "f2", "f2"), ("n", "integer", 3, 2, "f1", "f3"), ("a", "null", 1, 1, "f1", "f1"), ("éA", "boolean", 1, 1, "f1", "f1"),
        ("e", "array", 1, 1, "f3", "f3"), ("l", "array", 1, 1, "f3", "f3"), ("l[]", "object", 1, 1, "f3", "f3"), ("l[].k", "integer", 1, 1, "f3", "f3"),
        ("z", "string", 1, 0, None, None)}
    assert dumps.field_types(df.limit(0)).count() == 0


def test_the_latest_crawl_stays(spark, tmp_path):
    columns = ["id", "retrieved_on", *[name for name in ingest.CLEAN_FIELDS if name != "id"]]
    crawl = lambda at, comments, score: {**dict.fromkeys(columns), "id": "p", "retrieved_on": at, "num_comments": comments, "score": score, "created_utc": 1}
    kinds = ", ".join(f"{name} {ingest.CLEAN_FIELDS.get(name, 'bigint')}" for name in columns)
    table = [crawl(None, 9, 9), crawl(100, 1, 5), crawl(200, None, 8), crawl(200, 1, 3)]
    posts = spark.createDataFrame([tuple(row.values()) for row in table], kinds)
    merged = lambda *rows: [(r["retrieved_on"], r["score"]) for r in ingest.merge(posts, spark.createDataFrame(
        [(json.dumps(row),) for row in rows], "line string"), str(tmp_path / str(len(rows)))).collect()]
    assert merged({"id": 1}) == [(200, 3)]
    assert merged(crawl("200", 1, 4), crawl("soon", 99, 99)) == [(200, 4)]
    assert merged(crawl(300.5, 99, 99), crawl(200, 1, 3), crawl(200, 1, 3)) == [(200, 3)]


def test_past_of_a_key_that_fills_many_tasks(spark):
    random = np.random.default_rng(3)
    rows = [(i, None if i % 50 == 0 else ["hot", "b", "c"][max(0, i % 6 - 3)], None if i % 97 == 0 else int(random.integers(0, 300)),
             None if i % 31 == 0 else int(random.integers(0, 9))) for i in range(3000)]
    df = spark.createDataFrame(rows, "i int, k string, t long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = {r["i"]: r for r in history.with_past(df, F.col("k"), "t", "v", "n", "mean").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(out) == len(rows)
    for i, k, t, _ in rows[::7]:
        past = [v for _, k2, t2, v in rows if None not in (k, t, t2) and k2 == k and t2 < t]
        known = [v for v in past if v is not None]
        assert out[i]["n"] == len(past) and (np.isclose(out[i]["mean"], np.mean(known)) if known else out[i]["mean"] is None)
