"""Streaming versions of the hourly report, the test encodings and the scoring job.

Each job reads submission files as they arrive, keeps its progress in a checkpoint
folder, and writes its result table idempotently: the aggregate is rewritten whole from
checkpointed state, and per-batch outputs go to a folder named by the batch id, so a
batch replayed after a failure replaces its own output instead of doubling it. Rerunning
a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.functions import calendar as cal
from scorecast.models import vectors as vec
from scorecast.models.features import FeatureModel
from scorecast.plans import cleaning, common, encoding, modeling
from scorecast.session import path_tag, work_path
from scorecast.sources import submissions as src


BATCH_BYTES = 16 << 30  # of files in a batch


def arriving_files(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Submission files under ``path`` (a folder or glob) as a stream with the declared schema.

    A batch takes as many waiting files as fit into ``batch_bytes``, at least one. Every batch plans its joins and sends its lookups
    to the tasks anew, so many small files should share one. Files count whatever their age, as an archive can hold older ones than those read already.
    """
    return (spark.readStream.schema(src.SUBMISSIONS_DDL).option("maxBytesPerTrigger", batch_bytes)
            .option("maxFileAge", "36500d").parquet(path))


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's file or folder (streams need a folder or glob)."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def state_folder(spark: SparkSession, base: str, path: str) -> str:
    """Where a stream over the files of ``path`` keeps its progress and results.

    A stream knows a file by its name and never reads it again. So size and time of all files are noted, and if one that was read
    before has changed since or is gone, the stream starts over in a new folder.
    """
    about = F.col("_metadata")
    files = spark.read.schema(src.SUBMISSIONS_DDL).parquet(path).select(
        about["file_path"].alias("file"), about["file_size"].alias("size"), about["file_modification_time"].alias("changed")).distinct()
    try:
        seen = spark.read.parquet(f"{base}/files").checkpoint(eager=True)
    except AnalysisException:
        files.withColumn("start", F.lit(0)).write.parquet(f"{base}/files")
        return f"{base}/start=0"
    start = seen.agg(F.max("start")).first()[0]
    seen = seen.where(F.col("start") == start).drop("start")
    if not seen.exceptAll(files).isEmpty():
        start, seen = start + 1, seen.limit(0)
    files.exceptAll(seen).withColumn("start", F.lit(start)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/start={start}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Note that a model is saved whole, so a restarted stream goes on with it instead of fitting anew."""
    spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")


def is_complete(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.parquet(f"{path}/complete").count() == 1
    except AnalysisException:
        return False


def _run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hourly_mean_score(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Keep (hour, n, mean_score) of train-month rows up to date; state lives in the checkpoint."""
    rows = src.train_rows(stream).select(cal.hour_of_day(preset.TIME).alias("hour"), preset.LABEL)
    agg = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.avg(preset.LABEL).alias("mean_score"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (agg.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run_until_caught_up(query)


def stream_hourly_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    base = state_folder(spark, work_path(spark, "stream_hourly_mean_score", path_tag(data_dir)), table_glob(data_dir, "submissions"))
    hourly_mean_score(arriving_files(spark, table_glob(data_dir, "submissions")), f"{base}/result",
                      f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result").select("hour", "n", "mean_score")


def append_batches(stream: DataFrame, transform, result_path: str, checkpoint: str) -> None:
    """Run ``transform`` on each micro-batch and write it to ``result_path/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run_until_caught_up(query)


def read_batches(spark: SparkSession, result_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(result_path).select(*columns)


TEST_ENCODING_COLUMNS = ["id", "author", "domain", "subreddit", "avg_author_score", "domain_avg_score",
                         "commondomain", "subreddit_index"]


def encode_test_rows(model: FeatureModel):
    def transform(batch: DataFrame) -> DataFrame:
        out = model.target_means(src.test_rows(batch), "test")
        out = model.subreddit_index(model.domain_frequency(out))
        return out.select(*TEST_ENCODING_COLUMNS)
    return transform


def stream_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving test-month rows encoded with lookups learned once from the train month."""
    base = state_folder(spark, work_path(spark, "stream_test_features", path_tag(data_dir)), table_glob(data_dir, "submissions"))
    if not is_complete(spark, f"{base}/lookups"):
        encoding.fit_lookups(spark, data_dir).copy_to(spark, f"{base}/lookups")
        mark_complete(spark, f"{base}/lookups")
    model = FeatureModel.load(spark, f"{base}/lookups")
    append_batches(arriving_files(spark, table_glob(data_dir, "submissions")), encode_test_rows(model),
                   f"{base}/result", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/result", TEST_ENCODING_COLUMNS)


def score_test_rows(spark: SparkSession, data_dir: str, model_path: str):
    """Per batch: clean, build features with the saved feature model, and apply the saved pipeline."""
    features = FeatureModel.load(spark, f"{model_path}/features")
    pipeline = PipelineModel.load(f"{model_path}/pipeline")
    translations = common.side_table(spark, data_dir, "translations")
    lexicon = common.side_table(spark, data_dir, "lexicon")
    entities = encoding.entity_lookup(spark, data_dir)

    def transform(batch: DataFrame) -> DataFrame:
        clean = cleaning.cleaned(batch).where(F.col("split") == "test")
        table = features.transform(clean, "test", translations, lexicon)
        inputs = vec.model_inputs(encoding.with_entity_counts(table, entities))
        return pipeline.transform(inputs).select("id", "prediction")
    return transform


def save_tuned_linear(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the feature model and the tuned linear model on train, and save both under ``path``."""
    p = modeling.projected(spark, data_dir)
    best = modeling.refitted(p, "linear", modeling.tune(p, "linear"))
    PipelineModel(stages=[*p.projection.stages, best]).write().overwrite().save(f"{path}/pipeline")
    p.feature_model.copy_to(spark, f"{path}/features")


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving test-month rows scored by the saved tuned linear model."""
    base = state_folder(spark, work_path(spark, "stream_score_posts", path_tag(data_dir)), table_glob(data_dir, "submissions"))
    if not is_complete(spark, f"{base}/model"):
        save_tuned_linear(spark, data_dir, f"{base}/model")
        mark_complete(spark, f"{base}/model")
    append_batches(arriving_files(spark, table_glob(data_dir, "submissions")),
                   score_test_rows(spark, data_dir, f"{base}/model"), f"{base}/result", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/result", ["id", "prediction"])
