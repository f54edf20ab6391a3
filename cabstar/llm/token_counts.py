"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a text. Dynamic
programming over the positions keeps the best score and the number of pieces of the best
segmentation; the pieces themselves are never formed. No piece reaches over the start of
a word, so words are counted one by one and common words only once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
# Distinct words that a task remembers, and the longest word that it does.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
# Positions of a long run of text whose scores are held at once.
HELD_POSITIONS = 1 << 14


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores. With ``byte_fallback`` a character in no piece is a token per UTF-8 byte."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool


def load_vocabulary(path: str) -> UnigramVocabulary:
    """Read the pieces and scores of a sentencepiece model file.

    Control, unknown and byte pieces never match text. The scores of the file are used as
    unigram scores, whatever the type of the model.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in plain)
    return UnigramVocabulary(pieces, any(model.is_byte(i) for i in ids))


class PieceCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max((len(piece) for piece, _ in vocabulary.pieces), default=1)
        self.held = max(HELD_POSITIONS, 2 * self.longest)
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        # Words are independent when spaces occur at the start of pieces only.
        self.by_word = all(SPACE not in piece.lstrip(SPACE) for piece, _ in vocabulary.pieces)
        self.known: dict[str, int] = {}

    def count_run(self, text: str) -> int:
        """Pieces of ``text`` taken as a whole, spaces written as in pieces.

        The best total score wins. Of equal ones that with the longest last piece does, at
        every position, and a known piece before an unknown character. Unknown characters
        in a row are one token, or one for each byte with byte fallback.
        """
        best, count, unknown_end = [0.0], [0], [False]  # of the positions that a piece can reach back to
        matches = self.automaton.iter(text)
        end, match = next(matches, (-1, None))
        for at, character in enumerate(text):
            here = []
            while end == at:
                here.append(match)
                end, match = next(matches, (-1, None))
            top, pieces, single, unknown = None, 0, False, False
            for length, score in sorted(here, reverse=True):
                total = best[-length] + score
                single = single or length == 1
                if top is None or total > top:
                    top, pieces = total, count[-length] + 1
            if not single:
                total = best[-1] + self.unknown
                if top is None or total > top:
                    if self.byte_fallback:
                        more = len(character.encode("utf-8", "surrogatepass"))
                    else:
                        more = 0 if unknown_end[-1] else 1
                    top, pieces, unknown = total, count[-1] + more, True
            best.append(top)
            count.append(pieces)
            unknown_end.append(unknown)
            if len(best) > self.held:
                for values in (best, count, unknown_end):
                    del values[: -self.longest]
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text; a space is put before its first word, as the tokenizer does."""
        if not text:
            return 0
        if not self.by_word:
            return self.count_run(SPACE + text.replace(" ", SPACE))
        known, total = self.known, 0
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        else:
            words = [SPACE + word for word in text.replace(SPACE, " ").split(" ")]
        for word in words:
            pieces = known.get(word)
            if pieces is None:
                pieces = self.count_run(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = pieces
            total += pieces
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: UnigramVocabulary) -> PieceCounter:
    return PieceCounter(vocabulary)


def _counts(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    counter = _counter(vocabulary.value)
    for batch in batches:
        counts = [counter.count(text.as_py() or "") for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Tokens of each text of ``docs`` (doc_id, text): doc_id and n_tokens. A null or empty text has none."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as a tokenizer file
    rows = docs.select("text", F.col("doc_id").cast("long"))
    return rows.mapInArrow(partial(_counts, vocabulary=sent), "doc_id long, n_tokens long")
