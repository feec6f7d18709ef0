"""How much a fitted model relies on each of its inputs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.models.regression import FEATURES
from scorecast.models.vectors import INDEX

NOTHING, SUBREDDIT = "", "subreddit"


def neutralised(projection: PipelineModel, vocab_size: int, train: DataFrame, test: DataFrame) -> DataFrame:
    """(feature, score, pcaFeatures): each test row once for every feature, with that feature at its train mean, and once unchanged.

    Components are sums of weighted inputs, so replacing an input moves a row by the change times the input's weights. Vectors of all
    inputs are therefore built once, not once for each feature. The subreddit's entries are replaced together.
    """
    weights = projection.stages[-1].pc.toArray()
    at = preset.MODEL_INPUTS.index(preset.ONEHOT_BLOCK)
    place = {name: i if i < at else i + vocab_size - 1 for i, name in enumerate(preset.MODEL_INPUTS) if i != at}
    means = train.agg(F.count(F.lit(1)).alias("__n"), *[F.avg(name).alias(name) for name in place]).first()

    # One row for each subreddit of the vocabulary, whose size the projection limits.
    block = weights[at:at + vocab_size]
    shares = {r[INDEX]: r["count"] / means["__n"] for r in train.where(F.col(INDEX) < vocab_size).groupBy(INDEX).count().collect()}
    mean_block = sum((share * block[int(i)] for i, share in shares.items()), start=0 * weights[0])
    moves = test.sparkSession.createDataFrame([(i, (mean_block - own).tolist()) for i, own in enumerate(block)], "__index int, __move array<double>")
    unseen = F.array(*map(F.lit, mean_block.tolist()))

    # One row for each variant: the input to replace, its train mean and its weights.
    single, still = list(place), [0.0] * weights.shape[1]
    variants = [(NOTHING, 0, 0.0, still, 0.0), (SUBREDDIT, 0, 0.0, still, 1.0)]
    variants += [(name, nth, means[name], weights[place[name]].tolist(), 0.0) for nth, name in enumerate(single)]
    variants = test.sparkSession.createDataFrame(variants, "feature string, __nth int, __mean double, __weights array<double>, __whole double")

    rows = (projection.transform(test).withColumn("__at", vector_to_array(FEATURES)).withColumn("__inputs", F.array(*single))
            .join(F.broadcast(moves), F.col(INDEX) == F.col("__index"), "left").withColumn("__move", F.coalesce("__move", unseen))
            .select(preset.LABEL, "__at", "__inputs", "__move").crossJoin(F.broadcast(variants)))
    change = F.col("__mean") - F.col("__inputs")[F.col("__nth")]
    moved = [F.col("__at")[k] + change * F.col("__weights")[k] + F.col("__whole") * F.col("__move")[k] for k in range(weights.shape[1])]
    return rows.select("feature", preset.LABEL, array_to_vector(F.array(*moved)).alias(FEATURES))
