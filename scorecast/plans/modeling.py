"""Feature vectors, principal components, regressors, tuning and model comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.models import importance as imp
from scorecast.models import regression as rg
from scorecast.models import tuning as tn
from scorecast.models import vectors as vec
from scorecast.models.features import FeatureModel
from scorecast.operators import encoders
from scorecast.operators.stats import unpivot_keys
from scorecast.plans import cleaning, common, encoding
from scorecast.plans.exploration import box_keys
from scorecast.session import path_tag, run_path, work_path


@dataclass
class Projected:
    """Train and test rows as (id, split, score, fold, pcaFeatures), checkpointed."""

    feature_model: FeatureModel
    projection: PipelineModel
    inputs: DataFrame
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def feature_table(spark: SparkSession, data_dir: str) -> tuple[FeatureModel, DataFrame]:
    """Both months' feature tables, with the keys they were made from and the entity counts."""
    model, features = encoding.feature_tables(spark, data_dir)
    return model, encoding.with_entity_counts(features, encoding.entity_lookup(spark, data_dir))


def projected(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> Projected:
    """Principal components fitted on train inputs only, applied to both months; ``keep`` names further columns to carry along."""
    model, features = feature_table(spark, data_dir)
    keep = ("id", "split", "score", *keep)
    inputs = vec.model_inputs(features, keep).checkpoint(eager=True)
    projection = vec.projection_pipeline(model.vocab_size).fit(inputs.where(F.col("split") == "train"))
    rows = vec.project(projection, inputs, keep).withColumn(tn.FOLD, tn.fold_of()).checkpoint(eager=True)
    return Projected(model, projection, inputs, rows)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    model, features = feature_table(spark, data_dir)
    return vec.model_inputs(features).select("id", "split", vec.assemble(model.vocab_size))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return projected(spark, data_dir).rows.select("id", "split", vec.as_array("pcaFeatures"))


def _predict(estimator, spark: SparkSession, data_dir: str) -> DataFrame:
    p = projected(spark, data_dir)
    fitted = estimator.fit(p.train)
    return fitted.transform(p.test).select("id", "prediction")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(rg.linear(), spark, data_dir)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(rg.tree(), spark, data_dir)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(rg.forest(), spark, data_dir)


def linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, six coefficients, train RMSE and train R² of the baseline linear model."""
    p = projected(spark, data_dir)
    fitted = rg.linear().fit(p.train)
    train_metrics = rg.regression_metrics(fitted.transform(p.train)).first()
    terms = [("intercept", float(fitted.intercept))]
    terms += [(f"coef_{i}", float(c)) for i, c in enumerate(fitted.coefficients.toArray())]
    terms += [("train_rmse", train_metrics["rmse"]), ("train_r2", train_metrics["r2"])]
    return spark.createDataFrame(terms, "term string, value double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R² of the baseline that predicts the train prior for every row."""
    from scorecast.plans import common

    prior = encoding.target_prior(spark, data_dir).first()["prior"]
    test = common.test(spark, data_dir).withColumn("prediction", F.lit(prior).cast("double"))
    return rg.regression_metrics(test)


FAMILIES = {
    "linear": (rg.linear, tn.search_linear),
    "tree": (rg.tree, tn.search_tree),
    "forest": (rg.forest, tn.search_forest),
}


def tune(p: Projected, family: str) -> tn.Search:
    """The family's grid search. Its many fits read the train rows from memory, not each from the checkpoint's files."""
    train = tn.in_few_parts(p.train).persist()
    try:
        return FAMILIES[family][1](train)
    finally:
        train.unpersist()


def refitted(p: Projected, family: str, search: tn.Search):
    """The family's best grid point, fitted on all train rows."""
    return FAMILIES[family][0](**search.best()[0]).fit(p.train)


def _tuning_table(spark: SparkSession, data_dir: str, family: str, kind: str) -> DataFrame:
    search = tune(projected(spark, data_dir), family)
    schema = ", ".join(f"{name} {kind}" for name, _, _ in search.grid) + ", mean_r2 double"
    return spark.createDataFrame(search.rows(), schema)


def tune_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning_table(spark, data_dir, "linear", "double")


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning_table(spark, data_dir, "tree", "int")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning_table(spark, data_dir, "forest", "int")


def _test_metrics(model, test: DataFrame):
    return rg.regression_metrics(model.transform(test)).first()


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: the best grid point, its mean cross-validated R² and its refitted test R²."""
    p = projected(spark, data_dir)
    rows = []
    for family in FAMILIES:
        search = tune(p, family)
        _, params, mean_r2 = search.best()
        rows.append((family, params, mean_r2, _test_metrics(refitted(p, family, search), p.test)["r2"]))
    return spark.createDataFrame(rows, "model string, params string, mean_r2 double, test_r2 double")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and tuned test RMSE and R² of the three families; each tuned model is saved."""
    p = projected(spark, data_dir)
    tag = path_tag(data_dir)
    rows = []
    for family, (make, _) in FAMILIES.items():
        base = _test_metrics(make().fit(p.train), p.test)
        best = refitted(p, family, tune(p, family))
        best.write().overwrite().save(work_path(spark, "models", tag, family))
        tuned = _test_metrics(best, p.test)
        rows += [(family, "baseline", base["rmse"], base["r2"]), (family, "tuned", tuned["rmse"], tuned["r2"])]
    return spark.createDataFrame(rows, "model string, stage string, rmse double, r2 double")


ERROR_KEYS = ("created_utc", "author", "domain", "subreddit", "subreddit_type")


def errors_by_group(predictions: DataFrame, keys: dict[str, Column], models: list[str], label: str = preset.LABEL) -> DataFrame:
    """(model, dimension, group_value, n, mean_score, mean_prediction, rmse) for each of the ``models``, whose predictions are columns."""
    long = unpivot_keys(predictions, keys, label, extra=models)
    error = lambda name: F.col(name) - F.col(label)
    sums = long.groupBy("dimension", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean_score"),
        *[F.struct(F.lit(name).alias("model"), F.avg(name).alias("mean_prediction"), F.sqrt(F.avg(error(name) * error(name))).alias("rmse")).alias(name)
          for name in models])
    each = sums.withColumn("of_model", F.explode(F.array(*models)))
    return each.select("of_model.model", "dimension", "group_value", "n", "mean_score", "of_model.mean_prediction", "of_model.rmse")


def prediction_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each baseline regressor goes wrong: its test error by author, domain, community, kind of community, weekday and hour."""
    p = projected(spark, data_dir, ERROR_KEYS)
    predictions = p.test
    for family, (make, _) in FAMILIES.items():
        predictions = make(predictionCol=family).fit(p.train).transform(predictions)
    return errors_by_group(predictions, box_keys(preset.BOX_DIMENSIONS), list(FAMILIES))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the test error of each baseline regressor grows when one feature tells it nothing."""
    p = projected(spark, data_dir)
    train, test = (p.inputs.where(F.col("split") == split) for split in ("train", "test"))
    rows = imp.neutralised(p.projection, p.feature_model.vocab_size, train, test)
    for family, (make, _) in FAMILIES.items():
        rows = make(predictionCol=family).fit(p.train).transform(rows)
    error = lambda name: F.col(name) - F.col(preset.LABEL)
    found = {r["feature"]: r for r in rows.groupBy("feature").agg(*[F.sqrt(F.avg(error(name) * error(name))).alias(name) for name in FAMILIES]).collect()}
    base = found.pop(imp.NOTHING, None)
    table = [(family, feature, r[family], r[family] - base[family]) for family in FAMILIES for feature, r in sorted(found.items())]
    return spark.createDataFrame(table, "model string, feature string, rmse double, rmse_increase double")


def with_further_features(spark: SparkSession, features: DataFrame) -> DataFrame:
    """``features`` with title_tf_idf and title_vector, learned on the train month as vectors."""
    tokens, train = "title_stopwords_removed", F.col("split") == "train"
    counted = encoders.hashed_tf(features, tokens, "title_tf", preset.HASHED_TF_BUCKETS).checkpoint(eager=True)
    weighted = encoders.apply_idf(counted, encoders.fit_idf(counted.where(train), "title_tf"), "title_tf", "title_tf_idf")
    words = encoders.fit_word_vectors(counted.where(train), tokens, preset.WORD2VEC_SIZE, seed=preset.SEED)
    out = words.transform(weighted, tokens, "title_vector")
    return out.withColumns({"title_tf_idf": vec.as_vector("title_tf_idf", preset.HASHED_TF_BUCKETS),
                            "title_vector": vec.as_vector("title_vector", preset.WORD2VEC_SIZE)})


TARGET_MEANS = {"avg_author_score": 1, "domain_avg_score": 1, "commondomain": 1}
FURTHER_FEATURES = {
    "base": {},
    "tf_idf": {"title_tf_idf": preset.HASHED_TF_BUCKETS},
    "word2vec": {"title_vector": preset.WORD2VEC_SIZE},
    "target_means": TARGET_MEANS,
    "all": {"title_tf_idf": preset.HASHED_TF_BUCKETS, "title_vector": preset.WORD2VEC_SIZE, **TARGET_MEANS},
}


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test results of the linear model with and without further features, to decide which belong in it."""
    model, features = feature_table(spark, data_dir)
    numbers = {name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in TARGET_MEANS}
    wide = with_further_features(spark, features).withColumns(numbers)
    inputs = vec.model_inputs(wide, ("id", "split", "score", *FURTHER_FEATURES["all"])).checkpoint(eager=True)
    train, test = (inputs.where(F.col("split") == split) for split in ("train", "test"))

    def compared(name: str) -> tuple:
        more = FURTHER_FEATURES[name]
        width = sum(more.values())
        pipeline = vec.projection_pipeline(model.vocab_size, more=tuple(more), n_more=width).fit(train)
        fitted = rg.linear().fit(vec.project(pipeline, train))
        found = _test_metrics(fitted, vec.project(pipeline, test))
        return name, len(preset.MODEL_INPUTS) - 1 + model.vocab_size + width, found["rmse"], found["r2"]

    rows = tn.in_parallel(compared, list(FURTHER_FEATURES), len(FURTHER_FEATURES))
    return spark.createDataFrame(rows, "feature_set string, n_features int, rmse double, r2 double")


def save_scoring_model(p: Projected, regressor, path: str) -> PipelineModel:
    """Projection and fitted regressor as one pipeline, saved beside the feature model."""
    fitted = regressor.fit(p.train)
    scoring = PipelineModel(stages=[*p.projection.stages, fitted])
    scoring.write().overwrite().save(f"{path}/pipeline")
    return scoring


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline linear model with its feature steps, reload it, and compare predictions."""
    p = projected(spark, data_dir)
    path = run_path(spark, "saved_linear")
    in_memory = save_scoring_model(p, rg.linear(), path)
    reloaded = PipelineModel.load(f"{path}/pipeline")
    p.feature_model.copy_to(spark, f"{path}/features")
    features = FeatureModel.load(spark, f"{path}/features")
    clean = cleaning.cleaned(common.test(spark, data_dir)).where(F.col("split") == "test")
    table = features.transform(clean, "test", common.side_table(spark, data_dir, "translations"),
                               common.side_table(spark, data_dir, "lexicon"))
    entities = encoding.entity_lookup(spark, data_dir)
    inputs = vec.model_inputs(encoding.with_entity_counts(table, entities))
    # Rows of one id pair up in the order of their predictions.
    nth = F.row_number().over(Window.partitionBy("id").orderBy("prediction"))
    a = in_memory.transform(p.inputs.where(F.col("split") == "test")).select("id", "prediction", nth.alias("__nth"))
    b = reloaded.transform(inputs).select("id", F.col("prediction").alias("reloaded_prediction"), nth.alias("__nth"))
    return a.join(b, ["id", "__nth"]).select("id", "prediction", "reloaded_prediction")
