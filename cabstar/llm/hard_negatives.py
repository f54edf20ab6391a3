"""Hard negatives for training an embedding model: close to an anchor, but of another label.

Rows are joined with anchors on a threshold of their inner product. Each row is indexed by its
leading dimensions only: those after them can't reach the threshold on their own, by the norms
of both sides. Partial scores over indexed dimensions are accumulated; a pair is dropped as soon
as the norms of what remains can't lift it to the threshold, and the others are completed. Each
anchor starts with a high threshold, which is lowered while its windows are not filled.

Anchors are sent to the tasks in blocks of a fixed size, so one pass over the rows serves a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabstar.session import new_run_dir

SCALE = 256  # components are scaled and rounded down, so that scores are whole numbers
POSITIVES, NEGATIVES = 5, 10
# Scores of negatives as shares of the positive's score, in percent.
LOWEST, HIGHEST = 30, 90
# Anchors that are sent to the tasks together, and rows that a task compares with them at once.
ANCHOR_BLOCK, ROW_BLOCK = 2048, 1024
# Rows whose scores suggest the first thresholds. They have no influence on the result.
SAMPLE = 4096
# Dimensions that are accumulated together, and the share of pairs from which on they are completed one by one.
STEP, FEW = 8, 0.02

_HITS = "anchor long, position int, vec_id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Queries:
    """Anchors, for each of which the first ``wanted`` rows in every window are searched.

    A window is a range of scores; ``lows`` and ``highs`` are anchors x windows. ``floors`` are the
    thresholds of the join.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    wanted: int
    same_label: bool
    floors: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> Queries:
        return replace(self, **{f: getattr(self, f)[rows] for f in ("ids", "labels", "vectors", "lows", "highs")})


@dataclass(frozen=True)
class Sample:
    """Some rows, and their share of all."""

    labels: np.ndarray
    vectors: np.ndarray
    share: float


def scaled_rows(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows of ``embeddings`` (vec_id, embedding, label) with whole numbers as components, in the column vector.

    Rows with a null label or vector, or with a component that is null or not finite, are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("embedding").isNotNull() & F.col("label").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector")
    )


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; missing dimensions are zero, and those after ``dims`` meet nothing."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(sizes), dims))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < dims], column[column < dims]] = values[column < dims]
    return out


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from each dimension on (vectors x dimensions + 1)."""
    squares = np.cumsum(np.square(vectors, dtype=np.float64)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))])) * (1 + 1e-9)


def pairs_above(rows: np.ndarray, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, query and inner product of all pairs that reach the threshold of their query.

    Vectors hold whole numbers; products are exact as long as they stay below 2**53.
    """
    dims = rows.shape[1]
    rest, rest_q = _rest_norms(rows), _rest_norms(queries)
    # The first dimension from which on a row can't reach the lowest threshold with any query.
    alone = rest * rest_q.max(axis=0) < floors.min()
    indexed = np.where(alone.any(axis=1), alone.argmax(axis=1), dims)
    indexed = np.minimum(-(-indexed // STEP) * STEP, dims)
    found = []
    for at in np.unique(indexed[indexed > 0]):
        members = np.flatnonzero(indexed == at)
        part = rows[members]
        scores = part[:, :at] @ queries[:, :at].T
        while True:
            alive = scores + rest[members, at][:, None] * rest_q[:, at] >= floors
            if at == dims or np.count_nonzero(alive) <= FEW * alive.size:
                break
            ahead = min(at + STEP, dims)
            scores += part[:, at:ahead] @ queries[:, at:ahead].T
            at = ahead
        r, q = np.nonzero(alive)
        total = scores[r, q] + np.einsum("ij,ij->i", part[r, at:], queries[q, at:])
        reached = total >= floors[q]
        found.append((members[r[reached]], q[reached], total[reached]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _first(hits: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """The first hits of each window: higher scores first, ties by smaller id."""
    hits = hits.sort_values(["anchor", "position", "score", "vec_id"], ascending=[True, True, False, True])
    return hits[hits.groupby(["anchor", "position"]).cumcount() < wanted]


def _window_hits(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, queries: Queries) -> pd.DataFrame:
    row, query, score = pairs_above(vectors, queries.vectors, queries.floors)
    fits = ((labels[row] == queries.labels[query]) == queries.same_label) & (ids[row] != queries.ids[query])
    row, query, score = row[fits], query[fits], score[fits]
    parts = []
    for position in range(queries.lows.shape[1]):
        inside = (score >= queries.lows[query, position]) & (score <= queries.highs[query, position])
        parts.append(pd.DataFrame({
            "anchor": queries.ids[query[inside]], "position": np.full(inside.sum(), position, np.int32),
            "vec_id": ids[row[inside]], "score": np.clip(score[inside], -(2.0**62), 2.0**62).astype(np.int64),
        }))
    return _first(pd.concat(parts), queries.wanted)


def _hits(batches: Iterator[pa.RecordBatch], queries) -> Iterator[pa.RecordBatch]:
    """The first hits of the rows of a task in each window."""
    queries, best = queries.value, None
    for batch in batches:
        for start in range(0, len(batch), ROW_BLOCK):
            ids, labels, vectors = batch.slice(start, ROW_BLOCK).columns
            matrix = _matrix(vectors, queries.vectors.shape[1])
            found = _window_hits(ids.to_numpy(), labels.to_numpy(), matrix, queries)
            best = found if best is None else _first(pd.concat([best, found]), queries.wanted)
    if best is not None:
        yield pa.RecordBatch.from_pandas(best, preserve_index=False)


def _threshold(sample: Sample, queries: Queries, rank: int) -> np.ndarray:
    """For each anchor the score of the row at ``rank`` in the sample, of those within all its windows."""
    scores = sample.vectors[:, : queries.vectors.shape[1]] @ queries.vectors.T
    highest = np.where(queries.lows <= queries.highs, queries.highs, np.inf).min(axis=1)
    fits = ((sample.labels[:, None] == queries.labels) == queries.same_label) & (scores <= highest)
    lowest = queries.lows.min(axis=1)
    if rank > len(scores):
        return lowest
    return np.maximum(np.partition(np.where(fits, scores, -np.inf), -rank, axis=0)[-rank], lowest)


def _search(rows: DataFrame, queries: Queries, sample: Sample, folder: str) -> None:
    """Write the first rows in each window of the anchors: a folder for each threshold that was tried."""
    spark, lowest = rows.sparkSession, queries.lows.min(axis=1)
    windows = (queries.lows <= queries.highs).sum(axis=1)
    first = Window.partitionBy("anchor", "position").orderBy(F.desc("score"), "vec_id")
    # The windows should just fill at the first threshold.
    rank, tried, unfilled = max(1, round(2 * queries.wanted * sample.share)), 0, np.arange(len(queries.ids))
    while len(unfilled):
        queries, lowest, windows = queries.take(unfilled), lowest[unfilled], windows[unfilled]
        queries = replace(queries, floors=_threshold(sample, queries, rank))
        sent = spark.sparkContext.broadcast(queries)  # of the size of an anchor block
        found = rows.mapInArrow(partial(_hits, queries=sent), _HITS).withColumn("place", F.row_number().over(first))
        path = f"{folder}/tried={tried}"
        found.where(F.col("place") <= queries.wanted).write.parquet(path)
        last = spark.read.parquet(path).where(F.col("place") == queries.wanted)
        full = {r["anchor"]: r["count"] for r in last.groupBy("anchor").count().collect()}
        done = np.array([full.get(i, 0) for i in queries.ids.tolist()]) == windows
        unfilled = np.flatnonzero(~done & (queries.floors > lowest))
        rank, tried = 8 * rank, tried + 1


def _found(spark: SparkSession, folder: str) -> DataFrame:
    """Results of a search, of each anchor those of its last threshold."""
    last = F.max("tried").over(Window.partitionBy("anchor"))
    return spark.read.parquet(folder).withColumn("last", last).where("tried = last")


def mine_negatives(embeddings: DataFrame, anchor: Column) -> DataFrame:
    """Find hard negatives for the rows of ``embeddings`` (vec_id, embedding, label) where ``anchor`` holds.

    ``anchor`` may use vec_id and label. A score is the inner product of two vectors of components
    times ``SCALE``, rounded down; it is exact below 2**53. Higher scores come first, ties by
    smaller vec_id. The positives of an anchor are the first ``POSITIVES`` other rows of its label. For
    each of them, the first ``NEGATIVES`` rows of other labels are returned whose score is between
    ``LOWEST`` and ``HIGHEST`` percent of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null label or vector, or a component that is null or not finite, take no part.
    Missing dimensions count as zero. Rows that repeat a vec_id are rows of their own, but one
    anchor; which of different ones is the anchor isn't defined.
    """
    spark, folder = embeddings.sparkSession, new_run_dir(embeddings.sparkSession, "hard-negatives")
    scaled_rows(embeddings).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    total, anchors = rows.count(), rows.where(anchor).dropDuplicates(["vec_id"])
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    if not blocks:
        return spark.createDataFrame([], _RESULT)
    sampled = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if not len(chosen):
            continue
        dims = max(pc.max(pc.list_value_length(chosen["vector"])).as_py(), 1)
        ids, labels = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
        sample = Sample(sampled["label"].to_numpy(), _matrix(sampled["vector"].combine_chunks(), dims), len(sampled) / total)
        endless = np.full((len(ids), 1), np.inf)
        queries = Queries(ids, labels, _matrix(chosen["vector"].combine_chunks(), dims), -endless, endless, POSITIVES, True)
        _search(rows, queries, sample, f"{folder}/positives/block={block}")
        positives = _found(spark, f"{folder}/positives/block={block}").select("anchor", "place", "score").toArrow()
        lows, highs = np.full((len(ids), POSITIVES), np.inf), np.full((len(ids), POSITIVES), -np.inf)
        at = np.searchsorted(ids, positives["anchor"].to_numpy()), positives["place"].to_numpy() - 1
        score = positives["score"].to_numpy()
        lows[at], highs[at] = -(-LOWEST * score // 100), HIGHEST * score // 100
        lows[lows > highs] = np.inf  # no score is within these
        _search(rows, replace(queries, lows=lows, highs=highs, wanted=NEGATIVES, same_label=False), sample, f"{folder}/negatives/block={block}")
    positives = _found(spark, f"{folder}/positives").select(
        "anchor", (F.col("place") - 1).alias("position"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return _found(spark, f"{folder}/negatives").join(positives, ["anchor", "position"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
