"""Text quality by votes of the nearest labelled texts in a latent-semantic space.

Terms are the shapes of short character runs (letters, capitals, digits, each
punctuation mark) and repeated words. A truncated singular value decomposition of
the weighted term counts gives each text a short vector. Every document is compared
with all labelled vectors; the nearest ones vote, each by its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.text_arrays import ngram_counts, text_blocks, word_hashes

# Labelled texts that vote, at most about this many: their vectors go to every task.
LABELLED_SAMPLE = 6000
NEIGHBOURS = 25
DIMENSIONS = 48
# Documents compared with the labelled vectors at a time.
ROWS_PER_BLOCK = 512
LEAST_SCORE = 0.3

_SHAPES = np.array(
    [97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b for b in range(256)],
    np.uint8,
)
_TRIGRAMS = 1024


@dataclass(frozen=True)
class QualityModel:
    """Term weights, the projection to latent dimensions, and the labelled unit vectors with their labels."""

    term_weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Term counts of each text, dampened by their logarithm."""
    shapes = ngram_counts(data, offsets, _SHAPES, 3, _TRIGRAMS)
    words, bounds = word_hashes(data, offsets)
    # again[i]: words up to i that equal the word before them.
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
    n = np.diff(bounds)
    repeats = np.where(n > 1, again[np.maximum(bounds[1:] - 1, 0)] - again[bounds[:-1]], 0)
    # Scaled to the size of common terms, so that repetition is not drowned.
    share = repeats / np.maximum(n, 1)
    return np.hstack([np.log1p(shapes), (8 * share)[:, None].astype(np.float32)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(0), lower=False):
            rows = [x.tobytes() for x in _terms(data, offsets)]
            labels = batch.column(1).slice(first, len(rows))
            yield pa.RecordBatch.from_arrays([labels, pa.array(rows, pa.binary())], ["label", "terms"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> QualityModel | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``; None without any label.

    About ``sample`` labelled documents are used, chosen by a hash of their doc_id;
    null labels and labels without a document are left out.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = texts.mapInArrow(_term_rows, "label int, terms binary").toArrow()
    if not len(rows):
        return None
    order = np.argsort(np.array(rows["terms"].to_pylist(), object), kind="stable")  # the same for every run
    counts = np.stack([np.frombuffer(rows["terms"][int(i)].as_py(), np.float32) for i in order])
    found = np.array(rows["label"].to_pylist(), np.float32)[order]
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.3).astype(np.float32)
    weighted = _unit(counts * weights)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)  # ascending: the last are the strongest
    projection = vectors[:, -DIMENSIONS:].astype(np.float32)
    return QualityModel(weights, projection, _unit(weighted @ projection), found)


def _votes(vectors: np.ndarray, model: QualityModel) -> np.ndarray:
    """Share of the similarity of the nearest labelled vectors that belongs to label 1."""
    near = np.round(vectors @ model.vectors.T, 5)
    k = min(NEIGHBOURS, near.shape[1])
    least = np.partition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k][:, None]
    # Equally near vectors all vote; the sharp power lets close neighbours outvote distant ones.
    weight = np.where(near >= least, np.maximum(near, 1e-3) ** 8, 0)
    return (weight @ model.labels) / weight.sum(axis=1)


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(0), lower=False):
            out = []
            for at in range(0, len(offsets) - 1, ROWS_PER_BLOCK):
                cut = offsets[at : at + ROWS_PER_BLOCK + 1]
                terms = _terms(data[cut[0] : cut[-1]], cut - cut[0])
                votes = _votes(_unit(_unit(terms * model.term_weights) @ model.projection), model)
                out.append(np.where(np.diff(cut) > 0, votes, model.labels.mean()))
            scores = np.clip(np.concatenate(out).astype(np.float64), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"]
            )


def score_quality(docs: DataFrame, model: QualityModel | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text) from 0 to 1; higher means that label 1 is likelier.

    Returns doc_id, score and predicted (1 from ``least_score`` on, else 0). An empty or
    null text gets the mean label, and so does every text without a model: then 0.5.
    """
    rows = docs.select("text", F.col("doc_id").cast("long"))
    if model is None:
        scored = rows.select("doc_id", F.lit(0.5).alias("score"))
    else:
        scored = rows.mapInArrow(partial(_scores, model=model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
