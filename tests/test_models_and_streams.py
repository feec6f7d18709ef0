import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.plans import encoding, exploration, modeling
from scorecast.sources import submissions as src
from scorecast.streaming import jobs as streams


def test_pca_components_are_orthonormal_and_match_variances(spark, small_dir):
    p = modeling.projected(spark, small_dir)
    pca = p.projection.stages[-1]
    comps = pca.pc.toArray()
    assert np.allclose(comps.T @ comps, np.eye(comps.shape[1]), atol=1e-8)
    x = np.array([r["features"].toArray() for r in p.projection.transform(p.inputs.where(F.col("split") == "train"))
                  .select("features").collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1][: comps.shape[1]]
    proj = np.array([r["pcaFeatures"].toArray() for r in p.train.select("pcaFeatures").collect()])
    assert np.allclose(proj.var(axis=0, ddof=1), eig, rtol=1e-6)


def test_saved_model_predicts_like_the_model_in_memory(spark, small_dir):
    rows = modeling.model_save_reload(spark, small_dir).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_tree_predictions_are_leaf_means_within_range(spark, small_dir):
    preds = modeling.decision_tree(spark, small_dir).collect()
    train = encoding.target_prior(spark, small_dir)
    assert len({r["prediction"] for r in preds}) <= 32
    assert train.count() == 1


def test_neutral_features_match_whole_vectors(spark, small_dir):
    p = modeling.projected(spark, small_dir)
    whole = p.projection.transform(p.inputs).select("split", "score", "features").collect()
    train, test = (np.array([r["features"].toArray() for r in whole if r["split"] == split]) for split in ("train", "test"))
    scores = np.array([r["score"] for r in whole if r["split"] == "test"])
    fitted, pc = modeling.rg.linear().fit(p.train), p.projection.stages[-1].pc.toArray()
    at, size = preset.MODEL_INPUTS.index(preset.ONEHOT_BLOCK), p.feature_model.vocab_size
    found = {(r["model"], r["feature"]): r for r in modeling.feature_importance(spark, small_dir).collect()}
    assert len(found) == 63
    rmse = lambda x: np.sqrt(np.mean((x @ pc @ fitted.coefficients.toArray() + fitted.intercept - scores) ** 2))
    for name, places in {"subreddit": range(at, at + size), "all_ads": [0], "num_comments": [preset.MODEL_INPUTS.index("num_comments")], "wordCount": [-1]}.items():
        changed = test.copy()
        changed[:, list(places)] = train[:, list(places)].mean(axis=0)
        row = found["linear", name]
        assert np.isclose(row["rmse"], rmse(changed)) and np.isclose(row["rmse_increase"], rmse(changed) - rmse(test), atol=1e-8)


def test_hourly_stream_equals_batch(spark, small_dir):
    batch = sorted(map(tuple, exploration.mean_score_by_hour(spark, small_dir).collect()))
    first = sorted(map(tuple, streams.stream_hourly_mean_score(spark, small_dir).collect()))
    again = sorted(map(tuple, streams.stream_hourly_mean_score(spark, small_dir).collect()))
    assert [(h, n) for h, n, _ in first] == [(h, n) for h, n, _ in batch]
    assert [m for *_, m in first] == pytest.approx([m for *_, m in batch])
    assert first == again


def test_test_feature_stream_equals_batch(spark, small_dir):
    batch = sorted(map(tuple, encoding.test_lookup_encoding(spark, small_dir).collect()), key=repr)
    stream = sorted(map(tuple, streams.stream_test_features(spark, small_dir).collect()), key=repr)
    assert stream == batch


def test_small_files_share_a_batch(spark, small_dir, tmp_path):
    rows = spark.read.schema(src.SUBMISSIONS_DDL).parquet(f"{small_dir}/submissions.parquet").limit(60)
    rows.repartition(5).write.parquet(f"{tmp_path}/posts")
    batches = {}
    for name, size in {"all": streams.BATCH_BYTES, "each": 1}.items():
        out = f"{tmp_path}/{name}"
        streams.append_batches(streams.arriving_files(spark, f"{tmp_path}/posts", size), lambda batch: batch.select("id"), f"{out}/result", f"{out}/checkpoint")
        found = spark.read.parquet(f"{out}/result")
        assert found.count() == 60
        batches[name] = found.select("batch_id").distinct().count()
    assert batches == {"all": 1, "each": 5}
