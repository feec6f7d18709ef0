"""Searches, reports and encoders of the models, on small made-up rows and on the smallest tables."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.models import importance as imp
from scorecast.models import vectors as vec
from scorecast.operators import encoders
from scorecast.plans import encoding, exploration, modeling, profiling, scalars
from scorecast.streaming import jobs as streams


@pytest.fixture(scope="module")
def projected(spark, small_dir):
    return modeling.projected(spark, small_dir, modeling.ERROR_KEYS)


def test_tuning_finds_the_best_of_the_grid(projected):
    search = modeling.tune(projected, "linear")
    assert len(search.rows()) == 20 and all(score <= 1 for score in search.scores.values())
    assert modeling.refitted(projected, "linear", search).getRegParam() == search.best()[0]["regParam"]


def test_errors_by_group_add_up(spark, small_dir, monkeypatch, projected):
    monkeypatch.setattr(modeling, "projected", lambda *args: projected)
    report = modeling.prediction_error_report(spark, small_dir).toPandas()
    n_test = projected.test.count()
    overall = {family: modeling._test_metrics(make().fit(projected.train), projected.test)["rmse"] for family, (make, _) in modeling.FAMILIES.items()}
    for (model, _), part in report.groupby(["model", "dimension"]):
        assert part["n"].sum() == n_test
        assert (part["n"] * part["rmse"] ** 2).sum() == pytest.approx(n_test * overall[model] ** 2)
    assert len(report) == 3 * len(report[["dimension", "group_value"]].drop_duplicates())


def test_variants_of_neutral_features_come_from_a_small_table(projected, capsys):
    train, test = (projected.inputs.where(F.col("split") == split) for split in ("train", "test"))
    found = imp.neutralised(projected.projection, projected.feature_model.vocab_size, train, test)
    assert {r["count"] for r in found.groupBy("feature").count().collect()} == {test.count()}
    found.explain()
    assert "Generate" not in capsys.readouterr().out


def test_thousands_of_subreddits_fit_into_a_vector(spark):
    size, single = 3000, [name for name in preset.MODEL_INPUTS if name != preset.ONEHOT_BLOCK]
    inputs = spark.range(size + 1).select("id", F.col("id").cast("int").alias("subreddit_index"), *[F.lit(2.0).alias(name) for name in single])
    from pyspark.ml import Pipeline

    model = Pipeline(stages=vec.assembly_stages()).fit(inputs.where(f"id < {size}"))
    made = model.transform(inputs).select("id", "features", vec.assemble(size, "expected"))
    assert made.where(vector_to_array("features") != F.col("expected")).isEmpty()
    unseen = made.where(f"id = {size}").first()["features"]
    assert unseen.size == size + len(single) and unseen.toArray().sum() == 2.0 * len(single)
    with pytest.raises(ValueError, match="at most 100"):
        vec.check_width(size, most=100)


def test_rare_words_share_a_vector(spark):
    texts = [["common", "word"]] * 20 + [["rare1"], ["rare2"], ["common", "rare3"], [], None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, tokens array<string>")
    words = encoders.fit_word_vectors(df, "tokens", 3, most_words=1)
    assert len(words.own) == 1 and words.model.getVectors().count() == 2
    found = {r["id"]: r["v"] for r in words.transform(df, "tokens", "v").collect()}
    assert found[20] == found[21] != [0.0] * 3 and found[23] == [0.0] * 3 and found[24] is None
    assert found[22] == found[0]  # one frequent and one rare word each


def test_hashed_counts_and_their_weights(spark, small_dir):
    counts = scalars.hashed_tf(spark, small_dir).where("title_tf is not null")
    tokens = scalars.remove_stopwords(spark, small_dir).groupBy("id").agg(F.sum(F.size("title_stopwords_removed")).alias("n"))
    sums = counts.groupBy("id").agg(F.sum(F.aggregate("title_tf", F.lit(0.0), lambda a, x: a + x)).alias("total"))
    assert sums.join(tokens, "id").where("total <> n").isEmpty() and not sums.isEmpty()
    weighted = scalars.tf_idf(spark, small_dir).where("title_tf_idf is not null")
    train = np.array([r["title_tf"] for r in counts.join(weighted.where("split = 'train'").select("id").distinct(), "id", "left_semi").collect()])
    weights = np.log((len(train) + 1) / ((train > 0).sum(axis=0) + 1))
    expected = {tuple(np.round(row * weights, 6)) for row in train}
    assert {tuple(np.round(r["title_tf_idf"], 6)) for r in weighted.where("split = 'train'").collect()} == expected


def test_linear_summary_describes_the_fit(spark, small_dir, monkeypatch, projected):
    monkeypatch.setattr(modeling, "projected", lambda *args: projected)
    terms = {r["term"]: r["value"] for r in modeling.linear_summary(spark, small_dir).collect()}
    x, y = map(np.array, zip(*[(r["pcaFeatures"].toArray(), r["score"]) for r in projected.train.collect()]))
    errors = y - terms["intercept"] - x @ [terms[f"coef_{i}"] for i in range(6)]
    assert terms["train_rmse"] == pytest.approx(np.sqrt((errors ** 2).mean())) and terms["train_r2"] == pytest.approx(1 - (errors ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_approximate_reports_are_close(spark, small_dir):
    exact = {r["column_name"]: r["n_distinct"] for r in profiling.distinct_counts(spark, small_dir).collect()}
    for row in profiling.approx_distinct_counts(spark, small_dir).collect():
        assert row[1] == pytest.approx(exact[row[0]], rel=0.05, abs=1)
    boxes = {(r["dimension"], r["group_value"]): r for r in exploration.box_stats(spark, small_dir).collect()}
    close = exploration.approx_box_stats(spark, small_dir).collect()
    assert len(close) == len(boxes) and all(r["n"] == boxes[r["dimension"], r["group_value"]]["n"] for r in close)


def test_pruning_reasons_follow_the_profile(spark, small_dir):
    reasons = {r["column_name"]: r["reason"] for r in profiling.prune_plan(spark, small_dir).collect()}
    found = lambda job: {r["column_name"] for r in job(spark, small_dir).collect()}
    assert found(profiling.constant_columns) <= {*reasons, *preset.NEVER_DROP} and not set(preset.NEVER_DROP) & {c for c, r in reasons.items() if r}
    assert found(profiling.sparse_columns) <= {*reasons, *preset.NEVER_DROP}


def test_streams_notice_replaced_files(spark, small_dir, tmp_path):
    posts = spark.read.parquet(os.path.join(small_dir, "submissions.parquet")).repartition(2)
    folder = str(tmp_path / "submissions.parquet")
    posts.write.parquet(folder)
    count = lambda: sum(r["n"] for r in streams.stream_hourly_mean_score(spark, str(tmp_path)).collect())
    train = exploration.mean_score_by_hour(spark, str(tmp_path)).agg(F.sum("n")).first()[0]
    assert count() == count() == train
    name = next(f for f in sorted(os.listdir(folder)) if f.startswith("part"))
    os.remove(os.path.join(folder, f".{name}.crc"))
    posts.limit(50).toPandas()[["id", "created_utc", "score"]].to_parquet(os.path.join(folder, name))
    spark.catalog.refreshByPath(folder)
    expected = exploration.mean_score_by_hour(spark, str(tmp_path)).agg(F.sum("n")).first()[0]
    assert expected < train and count() == expected


def test_saved_model_scores_arriving_posts(spark, small_dir):
    first = sorted(map(tuple, streams.stream_score_posts(spark, small_dir).collect()))
    assert first == sorted(map(tuple, streams.stream_score_posts(spark, small_dir).collect()))
    assert [i for i, _ in first] == sorted(r["id"] for r in encoding.build_features(spark, small_dir).where("split = 'test'").select("id").collect())
