"""Language identification with a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, character n-grams and lexicon entries.
Learned transition scores say how readily one language follows another, and forward-backward
turns both into the probability of each language at each word, so texts that switch languages
get one label per stretch. A text's language is the one with the highest mean probability.

Training texts carry one label each. To learn transitions, stretches of differently labelled
texts are spliced into one sequence. The fit uses a bounded sample of labelled texts, and of long ones a bounded
number of stretches spread evenly from beginning to end. Labelling reads each text once and needs no shuffle. A text of
any length is labelled as one chain.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0, and so is every text when
there was no labelled text to learn from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from scorecast.llm.frames import remainder, table

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 400  # labelled texts that the fit uses, of each language
STRETCHES = 25  # of each of these texts at most, spread over the whole of it
STRETCH_WORDS = 50
FIT_WORDS = 60_000  # that the weights are fitted on, shared equally by the languages
STEPS = 40
KEPT_WORDS = 400_000
TEXT_BATCH = 4_000_000
_WORDS = re.compile(r"[^\W\d_]+")  # runs of letters, and of number signs such as ² and ½

LABELLED = StructType([
    StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("familiar", BooleanType()),
    StructField("spans", ArrayType(StructType([StructField("lang", StringType()), StructField("n_words", IntegerType())]))),
])


def letters_of(run: str) -> list[str]:
    """The words in a run that may hold number signs."""
    return [run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split()


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, letters only."""
    runs = _WORDS.findall(text.lower())
    return runs if text.isascii() else [word for run in runs for word in letters_of(run)]


def word_features(word: str, lexicon: dict[str, str]) -> list[str]:
    """Prefixes, suffixes, inner character n-grams, and the word's lexicon entries."""
    marked = f"^{word}$"
    found = [marked[:2], marked[:3], marked[:4], marked[-2:], marked[-3:], marked[-4:]]
    found += [word[i:i + 2] for i in range(len(word) - 1)] + [word[i:i + 3] for i in range(len(word) - 2)]
    if word in lexicon:
        found += [f"={word}", f"@{lexicon[word]}"]
    return found


def marginals(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward: (sequence, position, label) probabilities. ``real`` is False behind a sequence's end."""
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = (forward[:, t - 1] @ move) * emit[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = np.where(real[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True)


def chain_marginals(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over whole texts of any length: (word, label) probabilities for texts of ``counts`` words that follow each other.

    All texts take a step at once; those that have ended drop out, which needs no padding.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    longest_first = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[longest_first]
    running = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), "right")  # texts with more than t words
    both, step = np.empty_like(emit), None
    for t, n in enumerate(running):
        at = begins[:n] + t
        step = emit[at] if step is None else (step[:n] @ move) * emit[at]
        step /= step.sum(axis=1, keepdims=True)
        both[at] = step
    after = np.ones((0, emit.shape[1]), emit.dtype)  # what follows, as seen from each running text's next word
    for t in range(len(running) - 1, -1, -1):
        at = begins[:running[t]] + t
        behind = np.ones((len(at), emit.shape[1]), emit.dtype)
        if len(after):
            behind[:len(after)] = after @ move.T
            behind[:len(after)] /= behind[:len(after)].sum(axis=1, keepdims=True)
        both[at] *= behind
        after = emit[at] * behind
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Labels, feature weights, lexicon and transitions; keeps the scores of words met before."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, str]
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if self.scores is None or len(self.known) + len(new) > KEPT_WORDS:
            self.known, self.scores = {}, np.zeros((0, len(self.languages)), np.float32)
            new = list(set(words))
        if new:
            ids = [[self.features[f] for f in word_features(w, self.lexicon) if f in self.features] for w in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, sum_rows(self.weights, *flattened(ids)).astype(np.float32)])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def forget(self) -> None:
        """Drop the kept scores. Worker processes live on after a task, and would hold them while they wait or do other work."""
        self.known, self.scores = {}, None

    def familiar(self, text: str) -> bool:
        """Whether any word shares a feature with the labelled texts; without labelled texts, whether there is any word."""
        words = (word for found in _WORDS.finditer(text.lower()) for word in letters_of(found.group()))
        return any(not self.languages or any(f in self.features for f in word_features(w, self.lexicon)) for w in words)

    def label(self, texts: list[str]) -> list[tuple[str, float, list[tuple[str, int]]]]:
        """(language, score, stretches of one language) of each text."""
        split = [words_of(text) for text in texts]
        counts = np.array([len(words) for words in split])
        found: list[tuple[str, float, list[tuple[str, int]]]] = [(UNKNOWN, 0.0, [])] * len(texts)
        if not self.languages or not counts.sum():
            return found
        scores = self.word_scores([w for words in split for w in words])
        ends = np.cumsum(counts)
        chance = chain_marginals(scores, counts, self.transitions.astype(np.float32))
        best = chance.argmax(axis=1)
        for i in np.flatnonzero(counts):
            own = slice(ends[i] - counts[i], ends[i])
            mean = chance[own].mean(axis=0, dtype=np.float64)
            starts = np.flatnonzero(np.diff(best[own], prepend=-1))
            runs = zip(best[own][starts].tolist(), np.diff(starts, append=counts[i]).tolist())
            found[i] = (self.languages[mean.argmax()], min(1.0, float(mean.max())), [(self.languages[k], n) for k, n in runs])
        return found


def sum_rows(weights: np.ndarray, flat: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Row i is the sum of the rows of ``weights`` that ``flat`` names where ``owner`` is i."""
    return np.stack([np.bincount(owner, column[flat], n) for column in weights.T], axis=1)


def flattened(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, int]:
    return (np.fromiter((i for own in ids for i in own), np.int64),
            np.repeat(np.arange(len(ids)), [len(own) for own in ids]), len(ids))


def fit(texts: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit on (language, text) pairs."""
    languages = sorted({lang for lang, _ in texts})
    split = [(languages.index(lang), words) for lang, text in texts if (words := words_of(text))]
    if not split:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros((0, 0)), {})
    counts: dict[str, np.ndarray] = {}
    for k, words in split:
        for w in words:
            counts.setdefault(w, np.zeros(len(languages)))[k] += 1
    lexicon = {w: languages[n.argmax()] for w, n in counts.items() if n.sum() >= 5 and n.max() >= 0.9 * n.sum()}
    random = np.random.default_rng(seed)
    stretches = []
    for k, words in split:
        at = 0
        while at < len(words):
            n = int(random.integers(3, 60))
            stretches.append((k, words[at:at + n]))
            at += n
    random.shuffle(stretches)
    # Every language gets the same number of words, so a common label is no argument for a word.
    room = np.full(len(languages), FIT_WORDS // len(languages))
    words, labels = [], []
    for k, own in stretches:
        if room[k] > 0:
            room[k] -= len(own)
            words += own
            labels += [k] * len(own)
    length = 64
    words, labels = words + words[:-len(words) % length], labels + labels[:-len(labels) % length]
    while len(words) % length:
        words, labels = words + words[:-len(words) % length], labels + labels[:-len(labels) % length]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(words))}
    features: dict[str, int] = {}
    ids = [[features.setdefault(f, len(features)) for f in word_features(w, lexicon)] for w in vocabulary]
    word = np.array([vocabulary[w] for w in words])
    truth = np.eye(len(languages))[labels].reshape(-1, length, len(languages))
    real = np.ones(truth.shape[:2], bool)
    flat, owner, n_words = flattened(ids)
    k = len(languages)
    weights, transitions = np.zeros((len(features), k)), np.zeros((k, k))
    state = [np.zeros(weights.size + k * k) for _ in range(2)]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    for step in range(1, STEPS + 1):
        scores = sum_rows(weights, flat, owner, n_words)[word].reshape(truth.shape)
        chance = marginals(scores, real, transitions)
        error = (chance - truth).reshape(-1, k) / len(word)
        by_word = np.stack([np.bincount(word, error[:, j], n_words) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], len(features)) for j in range(k)], axis=1) + 1e-7 * weights
        expected = pair_marginals(scores, chance, transitions)
        slope = np.concatenate([slope.ravel(), ((expected - pairs) / len(word) + 1e-6 * transitions).ravel()])
        state = [0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2]
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-9)
        weights = weights - move[:weights.size].reshape(weights.shape)
        transitions = transitions - move[weights.size:].reshape(k, k)
    return LanguageModel(languages, features, weights.astype(np.float32), transitions, lexicon)


def pair_marginals(scores: np.ndarray, chance: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of times that label i is followed by label j."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    expected, forward = np.zeros_like(move), emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        arriving = (forward @ move) * emit[:, t]
        # Given the label at t, the label before it depends on the past alone.
        expected += move * (forward.T @ (chance[:, t] * emit[:, t] / np.maximum(arriving, 1e-300)))
        forward = arriving / arriving.sum(axis=1, keepdims=True)
    return expected


def spread_words(text: Column) -> Column:
    """The words of a text as one string; of a long text, stretches spread evenly from its beginning to its end."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}{1,100}"), F.lit(0))

    def sample(words: Column) -> Column:
        n = F.size(words)
        parts = F.least(F.lit(STRETCHES), F.ceil(n / STRETCH_WORDS)).cast("int")
        begin = lambda i: F.floor(i * n.cast("long") / parts).cast("int")
        stretch = lambda i: F.slice(words, begin(i) + 1, F.least(F.lit(STRETCH_WORDS), begin(i + 1) - begin(i)))
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), parts - 1), stretch)), " ")

    # As an element of an array, the words are extracted once for all stretches.
    return F.transform(F.array(words), sample)[0]


def fit_on(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each value of ``lang``, chosen by a hash of their key."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    first = lambda *order: F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", *order))
    chosen = labelled.select("lang", "doc_id").withColumn("nth", first()).where(F.col("nth") <= per_language)
    # The broadcast side has per_language rows for each language. Where ids repeat, more texts match and are counted again.
    texts = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("lang", "doc_id", spread_words(F.col("text")).alias("words"))
    rows = texts.withColumn("nth", first("words")).where(F.col("nth") <= per_language).collect()
    return fit([(r["lang"], r["words"]) for r in sorted(rows, key=lambda r: (r["lang"], r["nth"]))])


def labeller(spark: SparkSession, model: LanguageModel):
    """A column function from text to ``struct<lang_pred, score, familiar, spans>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(LABELLED)
    def label(text: pa.Array) -> pa.Array:
        found, familiar, batch, size = [], [], [], 0
        for value in text:
            batch.append(value.as_py() or "")
            familiar.append(shared.value.familiar(batch[-1]))
            size += len(batch[-1])
            if size >= TEXT_BATCH:
                found += shared.value.label(batch)
                batch, size = [], 0
        found += shared.value.label(batch)
        shared.value.forget()
        spans = pa.array([[{"lang": lang, "n_words": n} for lang, n in runs] for _, _, runs in found],
                         pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64()), pa.array(familiar, pa.bool_()), spans],
                                          names=["lang_pred", "score", "familiar", "spans"])

    return label


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. A quarter of the keys is held out from the fit, to measure accuracy on."""
    docs = table(spark, data_dir, "documents")
    model = fit_on(docs.where(remainder("doc_id", 4) != 2))
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, labeller(spark, model)(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.spans")
