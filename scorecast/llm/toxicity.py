"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram of a text, hashed into a fixed table, counts by its share of all n-grams of that
text, scaled by the naive Bayes log-count ratio of toxic to other texts. A logistic regression on these scaled
features gives the score. Scoring reads each text once and needs no shuffle.

Edge cases: a NULL or empty text is scored like a text without any known n-gram, which is
close to the share of toxic labels. Labelled rows without text or label are left out of the fit.
Where the labels hold one class only, that class's share is everyone's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scorecast.llm.frames import cut, remainder, table

ORDERS = (3, 4, 5)
TABLE_BITS = 18
TEXTS_PER_CLASS = 2_000  # labelled texts that the fit uses, of each class
CLEAR = 4.0  # n-grams whose log-count ratio is within so many standard errors of 0 have no weight
STEPS = 150
_BLOCK = 1 << 20
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass
class ToxicityModel:
    """One weight per n-gram slot, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        total, n = 0.0, 0
        for slots in ngram_slots(text):
            total += float(self.weights[slots].sum(dtype=np.float64))
            n += len(slots)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.intercept, -500, 500))))


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """Table slots of all character n-grams of the lower-cased text, in blocks."""
    if not text:
        return
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(code), _BLOCK):
        block = code[start:start + _BLOCK + max(ORDERS) - 1]
        mixed = np.zeros(len(block), np.uint32)
        for i in range(max(ORDERS)):
            if len(block) <= i:
                break
            mixed = mixed[:len(block) - i] + block[i:] * _MULTIPLIERS[i]
            if i + 1 in ORDERS:
                own = mixed[:_BLOCK]  # what starts in the next block is counted there
                own = (own ^ own >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
                yield own >> np.uint32(32 - TABLE_BITS)


def slot_counts(text: str) -> np.ndarray:
    """How often each slot of the table occurs in a text of any length."""
    counts = np.zeros(1 << TABLE_BITS, np.int64)
    for slots in ngram_slots(text):
        counts += np.bincount(slots, minlength=len(counts))
    return counts


def log_count_ratios(holds: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """Naive Bayes ratios from the number of texts of either label that hold each slot; 0 where the evidence is thin."""
    ratio = np.log((holds[1] + 1) / (n_texts[1] + 2)) - np.log((holds[0] + 1) / (n_texts[0] + 2))
    ratio[np.abs(ratio) < CLEAR * np.sqrt(1 / (holds[1] + 1) + 1 / (holds[0] + 1))] = 0
    return ratio


def shares(counts: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of the ``used`` slots a text holds, their shares of all its n-grams)."""
    held = np.flatnonzero(counts[used])
    return held, counts[used][held] / counts.sum()


def regress(features: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, ratio: np.ndarray, share: float) -> ToxicityModel:
    """Logistic regression on the shares of the slots with a ratio; ``share`` is the share of toxic labels among all texts."""
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    weights = np.zeros(len(ratio), np.float32)
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(weights, prior)
    used = np.flatnonzero(ratio)
    slot, part = (np.concatenate(x) for x in zip(*features))
    text_of = np.repeat(np.arange(len(toxic)), [len(held) for held, _ in features])

    def means(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, values[slot] * part, len(toxic))

    scaled = ratio[used]
    scaled = scaled * 3 / max(float(means(scaled).std()), 1e-9)  # margins of a few units, where the logistic bends
    weight, intercept = np.ones(len(used)), -float(means(scaled).mean())
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        error = (1 / (1 + np.exp(-means(weight * scaled) - intercept)) - toxic) / len(toxic)
        slope = np.bincount(slot, error[text_of] * part, len(used)) * scaled + 1e-7 * weight
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weight, intercept = weight - move[:-1], intercept - move[-1]
    weights[used] = weight * scaled
    balance = float(np.log(toxic.mean() / (1 - toxic.mean())))
    return ToxicityModel(weights, float(intercept) + prior - balance)


def _slots_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slot, plain, toxic): the number of texts of either label in this task that hold each slot."""
    holds = np.zeros((2, 1 << TABLE_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            holds[label] += slot_counts(text.as_py()) > 0
    slot = np.flatnonzero(holds.any(axis=0))
    yield pa.RecordBatch.from_pydict({"slot": pa.array(slot), "plain": pa.array(holds[0, slot]), "toxic": pa.array(holds[1, slot])})


def _shares_of_texts(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, part = zip(*(shares(slot_counts(text.as_py()), shared.value) for text in batch["text"])) if len(batch) else ((), ())
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "label": batch["label"], "held": pa.array(held, pa.list_(pa.int64())),
                                              "part": pa.array(part, pa.list_(pa.float64()))})
    return rows


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
           per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` texts of each label, chosen by a hash of their key; one text stands for a repeated key.

    Texts are learned from whole, however long: tasks count their n-grams, and only the shares of telling ones reach the driver.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    n, n_toxic = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # The broadcast side has at most 2 * per_class rows of two numbers.
    texts = docs.where("length(text) > 0").select(F.col(key).alias("key"), "text").join(F.broadcast(chosen.distinct()), "key")
    texts = cut(texts.groupBy("key", "label").agg(F.min("text").alias("text")))
    held = texts.mapInArrow(_slots_held, "slot long, plain long, toxic long").groupBy("slot").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
    holds = np.zeros((2, 1 << TABLE_BITS), np.int64)
    found = held.toArrow()  # one row for each slot of the table at most
    holds[:, found["slot"].to_numpy()] = found["plain"].to_numpy(), found["toxic"].to_numpy()
    sizes = dict(texts.groupBy("label").count().collect())
    ratio = log_count_ratios(holds, np.array([sizes.get(0, 0), sizes.get(1, 0)]))
    used = spark.sparkContext.broadcast(np.flatnonzero(ratio))
    rows = sorted(texts.mapInArrow(_shares_of_texts(used), "key long, label int, held array<long>, part array<double>").collect())
    features = [(np.array(r["held"], np.int64), np.array(r["part"], float)) for r in rows]
    return regress(features, np.array([r["label"] for r in rows], float), ratio, n_toxic / n if n else 0.0)


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from text to its score between 0 and 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py() or "") for t in text], pa.float64())

    return score


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. A fifth of the keys is held out from the fit, to measure accuracy on."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_on(docs, labels.where(remainder("doc_id", 5) != 0))
    scored = docs.select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
