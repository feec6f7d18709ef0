"""Model inputs: one numeric vector per row, then principal components fitted on train."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast import preset

MOST_PCA_INPUTS = 10_000  # the covariance matrix of so many inputs takes 800 MB on the driver
INDEX, SPARSE_BLOCK = "subreddit_index", "subreddit_vector"


def _number(name: str) -> Column:
    """Booleans become 1 / 0 and any NULL input becomes 0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def model_inputs(features: DataFrame, keep: tuple[str, ...] = ("id", "split", "score")) -> DataFrame:
    """One double column per single model input, NULL filled with 0, and the index of the subreddit."""
    single = [name for name in preset.MODEL_INPUTS if name != preset.ONEHOT_BLOCK]
    return features.select(*keep, INDEX, *[_number(name).alias(name) for name in single])


def assemble(vocab_size: int, out: str = "features") -> Column:
    """The inputs packed into one array<double>, in model order; the subreddit takes ``vocab_size`` entries."""
    places = F.sequence(F.lit(0), F.lit(vocab_size - 1)) if vocab_size else F.array().cast("array<int>")
    block = F.transform(places, lambda i: (i == F.col(INDEX)).cast("double"))
    at = preset.MODEL_INPUTS.index(preset.ONEHOT_BLOCK)
    before, after = (F.array(*map(_number, names)) for names in (preset.MODEL_INPUTS[:at], preset.MODEL_INPUTS[at + 1:]))
    return F.concat(before, block, after).alias(out)


def assembly_stages(more: tuple[str, ...] = ()) -> list:
    """Stages that pack the inputs into one vector, ``more`` columns at its end.

    The subreddit's entries are sparse: a row holds one number for them, however many subreddits there are. One unseen in train has none.
    """
    names = [SPARSE_BLOCK if name == preset.ONEHOT_BLOCK else name for name in preset.MODEL_INPUTS]
    return [OneHotEncoder(inputCols=[INDEX], outputCols=[SPARSE_BLOCK], handleInvalid="keep", dropLast=True),
            VectorAssembler(inputCols=[*names, *more], outputCol="features", handleInvalid="error")]


def check_width(width: int, most: int = MOST_PCA_INPUTS) -> None:
    """Refuse principal components of more inputs than the driver's memory is planned for."""
    if width > most:
        raise ValueError(f"principal components of {width} inputs need a {width} x {width} matrix on the driver; at most {most} are allowed")


def projection_pipeline(vocab_size: int, k: int = preset.PCA_COMPONENTS, more: tuple[str, ...] = (), n_more: int = 0) -> Pipeline:
    """Vector assembly, then k principal components of the unscaled train vectors."""
    check_width(len(preset.MODEL_INPUTS) - 1 + vocab_size + n_more)
    return Pipeline(stages=[*assembly_stages(more), PCA(k=k, inputCol="features", outputCol="pcaFeatures")])


def project(model: PipelineModel, inputs: DataFrame, keep: tuple[str, ...] = ("id", "split", "score")) -> DataFrame:
    return model.transform(inputs).select(*keep, "pcaFeatures")


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col)).alias(col)


def as_vector(col: str, size: int) -> Column:
    """An array column as a vector of ``size`` numbers; a NULL array gives zeros."""
    return array_to_vector(F.coalesce(F.col(col), F.array_repeat(F.lit(0.0), size))).alias(col)
