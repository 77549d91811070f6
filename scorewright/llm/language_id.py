"""Language of a text from averaged hashed subword embeddings.

Every run of two to four bytes of the text is hashed to one of a fixed number of embeddings;
their average goes through a linear softmax. Embeddings and softmax are trained together by
stochastic gradient descent in numpy, on a bounded sample that holds every language. For
prediction the two are multiplied out to one small table, which is all that tasks need.

On documents kept back from training, a temperature turns the softmax into probabilities,
and a threshold is set below which a prediction is not reliable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.text import only_columns
from scorewright.sources.tables import read_table

BUCKETS = 1 << 14
DIMENSIONS = 16
#: Labelled documents of each language that training is expected to sample.
SAMPLE_PER_LANGUAGE = 1_000
UNKNOWN = "und"
#: Subwords that count in no bucket are added to each text, so that a few letters say little.
NEUTRAL = 100


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur in the whole text, as shares of all and the neutral ones."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    codes = data
    for width in (2, 3, 4):
        codes = (codes[:-1] << 8) | data[width - 1 :]
        mixed = (codes + np.uint32(width)) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
    return (counts / (counts.sum() + NEUTRAL)).astype(np.float32)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _features(texts: pd.Series) -> pd.DataFrame:
    counted = [subword_counts(text) for text in texts]
    return pd.DataFrame({"buckets": [np.flatnonzero(c).astype(np.int32) for c in counted], "shares": [c[c > 0] for c in counted]})


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.logits / self.temperature)


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def training_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, lang), about ``per_language`` of each language.

    A row is taken when the hash of its doc_id falls below its language's share, so a rerun
    takes the same rows and no language is missed for being rare.
    """
    labelled = only_columns(docs, "doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return labelled.join(sizes, F.col("lang") == F.col("of")).filter(draw < per_language / F.col("n")).drop("of", "n")


def _dense(features: pa.StructArray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives rows of ``features`` with all buckets. They stay packed otherwise."""
    buckets, shares = features.field("buckets"), features.field("shares")
    offsets, buckets, shares = buckets.offsets.to_numpy(), buckets.values.to_numpy(), shares.values.to_numpy()

    def rows(index: np.ndarray) -> np.ndarray:
        out = np.zeros((len(index), BUCKETS), np.float32)
        for i, row in enumerate(index):
            of_row = slice(offsets[row], offsets[row + 1])
            out[i, buckets[of_row]] = shares[of_row]
        return out

    return rows


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 12, rate: float = 200.0, accuracy: float = 0.99) -> LanguageModel:
    """Train on ``docs`` (doc_id, text, lang). A fifth of the sample calibrates, each document once
    whole and once as a few words of it, so that scores are right for short texts too.

    The threshold is the lowest score at or above which ``accuracy`` of the calibration
    texts are right. Without labelled texts the model knows no language.
    """
    features = F.pandas_udf(_features, "buckets array<int>, shares array<float>")
    draw = [F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.greatest(most, F.lit(1))) for name, most in (("place", F.length("text")), ("length", F.lit(60)))]
    few_words = F.substring("text", draw[0].cast("int") + 1, draw[1].cast("int") + 5)
    sample = training_sample(docs, per_language).select("doc_id", "lang", features("text").alias("whole"), features(few_words).alias("few"))
    rows = sample.toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")]).combine_chunks()
    whole, few = (_dense(pa.concat_arrays(rows[name].chunks)) if len(rows) else None for name in ("whole", "few"))
    spoken = rows["lang"].to_pylist()
    languages = sorted(set(spoken))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    truth = np.searchsorted(languages, spoken)
    random = np.random.default_rng(0)
    order = random.permutation(len(rows))
    cut = max(len(rows) // 5, 1) if len(rows) >= 20 else 0
    held, train = order[:cut], order[cut:]

    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(train), -(-len(train) // 32)):
            x = whole(batch)
            hidden = x @ embeddings
            error = _softmax(hidden @ weights)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            weights -= step / 100 * (hidden.T @ error)
            embeddings -= step * (x.T @ back)
    model = LanguageModel(languages, embeddings @ weights)
    if cut:
        parts = np.array_split(held, -(-cut // 64))
        logits = [dense(part) @ model.logits for dense in (whole, few) for part in parts]
        _calibrate(model, np.concatenate(logits), np.tile(truth[held], 2), accuracy)
    return model


def _calibrate(model: LanguageModel, logits: np.ndarray, truth: np.ndarray, accuracy: float) -> None:
    """Set the temperature of least log loss, then the threshold.

    One text more than were seen is taken to be wrong, so that a sample without errors doesn't make
    every score a certainty.
    """
    each = np.arange(len(truth))
    target = np.full(logits.shape, 1 / (len(truth) + 2) / max(logits.shape[1] - 1, 1))
    target[each, truth] = 1 - 1 / (len(truth) + 2)
    model.temperature = float(min(np.geomspace(0.001, 20, 100), key=lambda t: -(target * np.log(_softmax(logits / t) + 1e-12)).sum()))
    scores = _softmax(logits / model.temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) / (each + 1) >= accuracy)
    model.threshold = float(best[order][good[-1]]) if len(good) else 1.0


def predict(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A struct of lang_pred, score and reliable for each whole text.

    Null texts, texts without a letter, and any text under a model that knows no language
    are ``und`` with score 0. The rest get the likeliest language that was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, reliable boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = []
        for text in texts:
            if not model.languages or not _has_letter(text):
                out.append((UNKNOWN, 0.0, False))
                continue
            scores = model.probabilities(subword_counts(text))
            best = int(scores.argmax())
            out.append((model.languages[best], float(scores[best]), bool(scores[best] >= model.threshold)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "reliable"])

    return guess(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, with a quarter of the documents held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.filter(~held_out))
    guessed = docs.select("doc_id", held_out.alias("held_out"), predict(spark, model, "text").alias("guess"))
    return guessed.select("doc_id", "held_out", "guess.lang_pred", "guess.score", "guess.reliable")
