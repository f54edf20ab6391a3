"""Finding passages of a benchmark in training documents with a BM25 index of the test items.

Every document is cut into overlapping passages and every passage is a query against
an inverted index of the items. BM25 scores are divided by the score that the item's
own text would get, so that one threshold fits all items. Items lie in blocks; the
largest scores within a block bound what a passage can reach there, and blocks that
cannot reach the threshold are skipped (block-max WAND). Items that do reach it are
verified: runs of words of both the question and the answer must be in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.text_arrays import ALPHANUMERIC, shingle_hashes, text_blocks, word_hashes, words_apart
from cabstar.operators.joins import broadcast_if_small
from cabstar.session import checkpoint_reliably

# Share of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.7
# Share of the word runs of the question and of the answer that the passage must hold.
LEAST_OVERLAP = 0.5
RUN_LENGTH = 5
# Shorter items are ordinary language within a text; they are found where they are a line of their own.
LEAST_WORDS = 5
# Items in one index. A larger benchmark is searched in slices, each with a pass over the documents.
ITEMS_PER_INDEX = 16_000
ITEMS_PER_BLOCK = 16
SHORTEST_STRIDE = 64
# Pairs of a passage and a block of items whose bounds are held at once.
HELD_BOUNDS = 1 << 22

_LEAK = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class ItemIndex:
    """Inverted index of items of similar length; passages are two strides long."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], least_score: float, k1=1.2, b=0.75):
        """``items``: id, word hashes of the question and of the answer."""
        items = sorted(items, key=lambda x: len(x[1]) + len(x[2]))
        self.items = items
        words = [np.concatenate(x[1:]) for x in items]
        self.stride = max(SHORTEST_STRIDE, *(len(x) for x in words))
        self.vocabulary, term, n = [], [], len(items)
        counted = [np.unique(x, return_counts=True) for x in words]
        self.vocabulary, df = np.unique(np.concatenate([x[0] for x in counted]), return_counts=True)
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        mean = sum(map(len, words)) / n
        self.terms, self.impacts = [], []
        for own, (distinct, tf) in zip(words, counted, strict=True):
            term = np.searchsorted(self.vocabulary, distinct)
            score = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(own) / mean))
            self.terms.append(term)
            self.impacts.append(score / score.sum())
        block = np.concatenate([np.full(len(t), i // ITEMS_PER_BLOCK) for i, t in enumerate(self.terms)])
        term, impact = np.concatenate(self.terms), np.concatenate(self.impacts)
        self.blocks = int(block[-1]) + 1
        # Terms that nearly all items have cost the most and tell the least: leave out of the
        # bounds as many as add up to at most a tenth in any item, and lower the bar by that.
        spare, free = np.full(n, 0.1), np.zeros(len(self.vocabulary), bool)
        item = np.repeat(np.arange(n), [len(t) for t in self.terms])
        order = np.argsort(term, kind="stable")
        starts = np.searchsorted(term[order], np.arange(len(df) + 1))
        for t in np.argsort(-df, kind="stable")[:256]:
            rows = order[starts[t] : starts[t + 1]]
            if (impact[rows] <= spare[item[rows]]).all():
                spare[item[rows]] -= impact[rows]
                free[t] = True
        self.bar = least_score - 0.1
        self.least_score = least_score
        keys = term * self.blocks + block
        cells, at = np.unique(keys[~free[term]], return_inverse=True)
        self.most = np.zeros(len(cells))
        np.maximum.at(self.most, at, impact[~free[term]])
        self.block_of = cells % self.blocks
        self.first = np.searchsorted(cells // self.blocks, np.arange(len(self.vocabulary) + 1))

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, float]]:
        """Yield (row, words of the passage, item, score) for all items that reach the threshold."""
        term = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        hit = np.flatnonzero(self.vocabulary[term] == words)
        if not len(hit):
            return
        # A piece is one stride of words of a row; a passage is a piece with the next one.
        pieces = np.maximum(1, -(-np.diff(bounds) // self.stride))
        first_piece = np.concatenate([[0], np.cumsum(pieces)])
        row = np.searchsorted(bounds, hit, "right") - 1
        piece = first_piece[row] + (hit - bounds[row]) // self.stride
        same_row = np.ones(first_piece[-1], bool)
        same_row[first_piece[1:] - 1] = False
        held = max(1, HELD_BOUNDS // self.blocks)
        for begin in range(0, int(first_piece[-1]), held):
            end = min(begin + held, int(first_piece[-1]))
            near = slice(*np.searchsorted(piece, [begin, end + 1]))
            at = term[hit[near]]
            many = self.first[at + 1] - self.first[at]
            entry = np.repeat(self.first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
            reach = np.bincount(
                np.repeat(piece[near] - begin, many) * self.blocks + self.block_of[entry],
                self.most[entry],
                minlength=(end - begin + 1) * self.blocks,
            ).reshape(-1, self.blocks)
            bound = reach[:-1] + np.where(same_row[begin:end, None], reach[1:], 0)
            for at, block in zip(*np.nonzero(bound >= self.bar - 1e-9), strict=True):
                yield from self._scored(int(at) + begin, int(block), words, bounds, first_piece, hit, term)

    def _scored(self, piece, block, words, bounds, first_piece, hit, term) -> Iterator[tuple[int, np.ndarray, int, float]]:
        """The items of a block that the passage starting with ``piece`` holds."""
        row = int(np.searchsorted(first_piece, piece, "right")) - 1
        start = bounds[row] + (piece - first_piece[row]) * self.stride
        stop = min(bounds[row + 1], start + 2 * self.stride)
        present = np.zeros(len(self.vocabulary), bool)
        here = hit[np.searchsorted(hit, start) : np.searchsorted(hit, stop)]
        present[term[here]] = True
        for item in range(block * ITEMS_PER_BLOCK, min((block + 1) * ITEMS_PER_BLOCK, len(self.items))):
            score = min(1.0, float(self.impacts[item] @ present[self.terms[item]]))
            if score >= self.least_score:
                yield row, words[start:stop], item, score


class LineIndex:
    """Items of a few words, by a hash of all their words."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        hashes = [(self._hashes(words, np.array([0, len(words)]))[0][0], item_id) for item_id, words in items]
        self.hashes, self.ids = (np.array(column) for column in zip(*sorted(hashes), strict=True))

    @staticmethod
    def _hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shingle_hashes(words, bounds, LEAST_WORDS)

    def found(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (row, item id) for every line that has just the words of an item."""
        cuts = np.union1d(offsets, np.flatnonzero((data == 10) | (data == 13)))
        words, bounds = word_hashes(data, cuts, ALPHANUMERIC)
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < LEAST_WORDS))
        hashes, places = self._hashes(words, bounds)
        hashes = hashes[places[short]]
        first, last = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        for line in np.flatnonzero(last > first):
            row = int(np.searchsorted(offsets, cuts[short[line]], "right")) - 1
            yield from ((row, int(item_id)) for item_id in self.ids[first[line] : last[line]])


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the word runs of ``part`` that ``passage`` holds; a part without words is held by any."""
    if not len(part):
        return 1.0
    width = min(RUN_LENGTH, len(part))
    runs = [shingle_hashes(x, np.array([0, len(x)]), width)[0] for x in (part, passage)]
    return float(np.isin(runs[0], runs[1]).mean())


def _leaks(
    batches: Iterator[pa.RecordBatch], indexes: list[ItemIndex], lines: LineIndex | None, least_overlap: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, out = batch.column(1), {}
        for first, data, offsets in text_blocks(batch.column(0), prepare=words_apart):
            for row, item_id in lines.found(data, offsets) if lines else ():
                out[first + row, item_id] = (1.0, 1.0, 1.0)
            words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
            for index in indexes:
                for row, passage, item, score in index.candidates(words, bounds):
                    item_id, question, answer = index.items[item]
                    shares = _overlap(question, passage), _overlap(answer, passage)
                    if min(shares) >= least_overlap:
                        key = (first + row, item_id)
                        out[key] = max(out.get(key, (0.0, 0.0, 0.0)), (score, *shares))
        columns = [ids.take(pa.array([k[0] for k in out], pa.int64())), pa.array([k[1] for k in out], pa.int64())]
        columns += [pa.array([v[i] for v in out.values()], pa.float64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _LEAK.split(", ")])


def build_indexes(items: list[tuple], least_score: float = LEAST_SCORE) -> tuple[list[ItemIndex], LineIndex | None]:
    """Indexes of (item_id, text, answer) rows: one for each doubling of the items' length, and one of short items.

    Without an answer, the second half of the text stands for it.
    """
    by_length: dict[int, list] = {}
    short = []
    for item_id, text, answer in items:
        parts = []
        for part in (text, answer):
            block = next(text_blocks(pa.array([part or ""]), prepare=words_apart))
            parts.append(word_hashes(block[1], block[2], ALPHANUMERIC)[0])
        if not len(parts[1]):
            half = (len(parts[0]) + 1) // 2
            parts = [parts[0][:half], parts[0][half:]]
        n = len(parts[0]) + len(parts[1])
        if item_id is not None and n >= LEAST_WORDS:
            by_length.setdefault(max(SHORTEST_STRIDE, n - 1).bit_length(), []).append((item_id, *parts))
        elif item_id is not None and n:
            short.append((item_id, np.concatenate(parts)))
    return [ItemIndex(x, least_score) for _, x in sorted(by_length.items())], LineIndex(short) if short else None


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP
) -> DataFrame:
    """Find the documents that hold items of ``benchmark`` (item_id, text and, if it has one, answer).

    Returns one row per document and item found in it: doc_id, item_id, score (share of the
    item's own BM25 score) and the shares of the question's and the answer's word runs in the
    passage. Case, punctuation and white space do not matter; a character of a script without
    spaces, such as Chinese, counts as a word. An item of under five words is found where a line
    consists of just these words. Null and empty texts, items without an id and items without
    words are never found. Clean documents have no row.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).distinct()
    slices = max(1, -(-items.count() // ITEMS_PER_INDEX))
    rows = docs.select("text", F.col("doc_id").cast("long"))
    found = []
    for i in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i)
        indexes, lines = build_indexes(sorted(map(tuple, part.collect()), key=str), least_score)
        found.append(rows.mapInArrow(partial(_leaks, indexes=indexes, lines=lines, least_overlap=least_overlap), _LEAK))
    return reduce(DataFrame.unionByName, found)


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Columns stay as they are."""
    leaked = checkpoint_reliably(benchmark_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(docs.columns)
