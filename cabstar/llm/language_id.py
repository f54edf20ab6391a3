"""Language identification by error-correcting output codes.

Every language has a codeword. For each bit of the codewords a binary classifier on
byte n-grams predicts the bit; the language whose codeword fits the predictions at
the least loss is chosen, so that a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.llm.text_arrays import ngram_counts, text_blocks

UNDETERMINED = "und"
# Texts that the classifiers learn from, about, for each language.
SAMPLE_PER_LANGUAGE = 1200
# Languages that the model learns, those with the most texts; training is in one process.
MOST_LANGUAGES = 200
# A text is ambiguous when the best language is less likely than this.
LEAST_SCORE = 0.4

_BIGRAMS, _TRIGRAMS = 512, 2048
# Upper case is lowered before; all ASCII that is no letter counts as a gap between words.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (languages x bits, -1 or 1) and a linear classifier per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords of ``n`` classes as rows of -1 and 1.

    Up to 7 classes get the exhaustive code: every way to split them in two, once. More
    classes get 12 random, balanced bits for each doubling of their number.
    """
    if n <= 1:
        return np.ones((n, 1), np.float32)
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        bits = np.vstack([np.zeros_like(splits), *((splits >> i) & 1 for i in range(n - 1))])
        return (1 - 2 * bits).astype(np.float32)
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(n) < n // 2, 1, -1)
    return np.stack([rng.permutation(half) for _ in range(12 * int(np.ceil(np.log2(n))))], axis=1).astype(np.float32)


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the n-gram shares of each text, so that long and short texts compare."""
    parts = [
        np.sqrt(ngram_counts(data, offsets, _LETTERS, size, buckets)) for size, buckets in ((2, _BIGRAMS), (3, _TRIGRAMS))
    ]
    counts = np.hstack(parts)
    return counts / np.maximum(np.sqrt((counts * counts).sum(axis=1, keepdims=True)), 1e-9)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(0)):
            rows = [x.tobytes() for x in _features(data, offsets).astype(np.float16)]
            languages = batch.column(1).slice(first, len(rows))
            yield pa.RecordBatch.from_arrays([languages, pa.array(rows, pa.binary())], ["lang", "features"])


def fit_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, steps: int = 300) -> LanguageModel:
    """Learn a model from the columns text and lang of ``docs``.

    Rows whose text or lang is null are left out. About ``sample`` different texts of each
    language are used, chosen by a hash of the text; copies count once. Of more than
    ``MOST_LANGUAGES`` languages, those with the fewest texts aren't learned.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("text").alias("hash"))
    texts = known.select("lang", "hash").distinct().groupBy("lang").count()
    counts = texts.orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return LanguageModel([], codewords(0), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    place = F.pmod("hash", F.lit(1_000_000)) / 1e6
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, sample / r["count"]))))
    chosen = known.where(place < share[F.col("lang")]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    rows = chosen.select("text", "lang").mapInArrow(_feature_rows, "lang string, features binary").toArrow()
    order = np.argsort(np.array(rows["features"].to_pylist(), object), kind="stable")  # the same for every run
    features = np.stack([np.frombuffer(rows["features"][int(i)].as_py(), np.float16) for i in order]).astype(np.float32)
    found = rows["lang"].take(pa.array(order)).to_pylist()
    languages = sorted(set(found))
    codes = codewords(len(languages))
    wanted = codes[np.searchsorted(languages, found)]
    # Each language weighs the same, whatever its share of the sample.
    per_row = 1 / np.bincount(np.searchsorted(languages, found))[np.searchsorted(languages, found)]
    per_row = (per_row / per_row.sum()).astype(np.float32)[:, None]
    weights, bias = np.zeros((features.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    pace, slope, slope_bias = 20.0, np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):  # logistic loss by gradient descent with momentum
        margin = wanted * (features @ weights + bias)
        pull = per_row * wanted / (1 + np.exp(np.minimum(margin, 60)))
        slope = 0.9 * slope + features.T @ pull - 1e-5 * weights
        slope_bias = 0.9 * slope_bias + pull.sum(axis=0)
        weights, bias = weights + pace * slope, bias + 0.1 * pace * slope_bias
    return LanguageModel(languages, codes, weights, bias)


def _decoded(features: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its likelihood, from the logistic loss of each codeword against the predictions."""
    said = features @ model.weights + model.bias
    losses = np.stack([np.logaddexp(0, -said * code).mean(axis=1) for code in model.codewords], axis=1)
    # Half of the bits tell two languages apart: scale the mean loss to that of a single decision.
    fits = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
    return losses.argmin(axis=1), fits.max(axis=1) / fits.sum(axis=1)


def _predictions(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, object)
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(0)):
            best, score = _decoded(_features(data, offsets), model)
            others = [c.slice(first, len(best)) for c in batch.columns[1:]]
            written = np.asarray(others[0].to_pylist(), bool)
            lang = np.where(written, names[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [others[1], pa.array(lang, pa.string()), pa.array(np.where(written, score, 0.0), pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """Predict the language of each text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred, score (0 to 1) and ambiguous. A text that is null or has
    no letter gets ``und`` and the score 0. A text is ambiguous when its score is below
    ``least_score``. A model that knows no language answers ``und`` for all.
    """
    rows = docs.select("text", has_letter(F.col("text")).alias("written"), F.col("doc_id").cast("long"))
    if not model.languages:
        found = rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        schema = "doc_id long, lang_pred string, score double"
        found = rows.mapInArrow(partial(_predictions, model=model), schema)
    return found.withColumn("ambiguous", F.col("score") < least_score)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts of no or an ambiguous language. Columns stay as they are.

    A model that knows no language finds none ambiguous: all texts with letters stay.
    """
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    good = predict_languages(docs, model).where("not ambiguous and lang_pred <> 'und'").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)
