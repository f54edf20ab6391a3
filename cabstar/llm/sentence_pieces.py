"""Token ids of a byte-pair sentencepiece model, and the texts of token ids.

Every prefix of a text has one last token in its encoding. An automaton finds the pieces that
end at a position; the last token is the piece that can stand beside the last token of the
text before it. The table of last tokens is filled from left to right, and the ids are read
from it backwards. No piece reaches over the start of a word, so words are encoded on their
own and common words only once per task.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
# Distinct words that a task remembers, and the longest word that it does.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64
REMEMBERED_PAIRS = 2_000_000
# Characters that are split into words at once, and bytes of ids and texts that leave a task together.
SLICE = 1 << 16
BATCH_BYTES = 4 << 20

_SLICES = re.compile(f".{{1,{SLICE}}}{SPACE}*[^{SPACE}]*", re.DOTALL)
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id with their scores; ``kinds`` has n(ormal), b(yte), c(ontrol) or u(nknown) for each."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str
    begin: int
    end: int


def load_piece_model(path: str) -> PieceModel:
    """Read a byte-pair model with byte fallback that leaves texts as they are, apart from a space put first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    probe = "  ﬁ  Å\t"
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not any(map(model.is_byte, ids)):
        raise ValueError("the model changes texts before it encodes them, or has no byte pieces")
    kinds = "".join(
        "c" if model.is_control(i) else "u" if model.is_unknown(i) else "b" if model.is_byte(i) else "n" for i in ids
    )
    pieces, scores = zip(*((model.id_to_piece(i), model.get_score(i)) for i in ids), strict=True)
    return PieceModel(pieces, scores, kinds, model.bos_id(), model.eos_id())


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("cabstar-each-byte", _each_byte)


class PieceCoder:
    """Encodes and decodes texts with a ``PieceModel``."""

    def __init__(self, model: PieceModel):
        normal = {piece: i for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds, strict=True)) if kind == "n"}
        # When merges happen: the best score first, equal scores at the same time.
        places = {score: place for place, score in enumerate(sorted({model.scores[i] for i in normal.values()}, reverse=True))}
        self.order = {piece: places[model.scores[i]] for piece, i in normal.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in normal.items():
            if self._comes_about(piece):
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.pieces, self.begin, self.end = model.pieces, model.begin, model.end
        self.bytes = {int(piece[1:-1], 16): i for i, piece in enumerate(model.pieces) if model.kinds[i] == "b"}
        self.by_word = all(SPACE not in piece.lstrip(SPACE) for piece in normal)
        self.standing: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.shown = [self._shown(piece, kind) for piece, kind in zip(model.pieces, model.kinds, strict=True)]
        self.silent = {i for i, kind in enumerate(model.kinds) if kind == "c"}

    @staticmethod
    def _shown(piece: str, kind: str) -> bytes:
        if kind == "b":
            return bytes([int(piece[1:-1], 16)])
        return {"c": "", "u": " ⁇ "}.get(kind, piece.replace(SPACE, " ")).encode()

    def _comes_about(self, piece: str) -> bool:
        """Whether merges make the piece from its characters; if so, keep the halves of the last merge."""
        parts = list(piece)
        while len(parts) > 1:
            joined = [self.order.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            at = min((i for i, place in enumerate(joined) if place is not None), key=lambda i: joined[i], default=None)
            if at is None:
                return False
            if len(parts) == 2:
                self.halves[piece] = (parts[0], parts[1])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _stand(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart: no merge joins the end of one to the start of the other.

        The merges that made both pieces are undone, the latest first. Before each of them, the two
        parts at the border must not have had an earlier merge. Of equal merges the left one is first.
        """
        limit = 2 * len(self.order)
        while True:
            if 2 * self.order.get(left + right, limit) < limit:
                return False
            made_left = 2 * self.order[left] if left in self.halves else -1
            made_right = 2 * self.order[right] + 1 if right in self.halves else -1
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                limit, right = made_right, self.halves[right][0]
            else:
                return True

    def encode_run(self, text: str) -> bytes:
        """Ids of a run of text that is encoded as a whole, spaces written as in pieces."""
        pieces, standing = self.pieces, self.standing
        last = array("i", bytes(4 * (len(text) + 1)))  # of each prefix; 0 after a character in no piece
        for stop, token in self.automaton.iter(text):
            if last[stop + 1]:
                continue
            before = last[stop + 1 - len(pieces[token])]
            if before:
                pair = before * len(pieces) + token
                stands = standing.get(pair)
                if stands is None:
                    if len(standing) >= REMEMBERED_PAIRS:
                        standing.clear()
                    stands = standing[pair] = self._stand(pieces[before], pieces[token])
                if not stands:
                    continue
            last[stop + 1] = token
        ids, at = array("I"), len(text)
        while at:
            token = last[at]
            if token:
                ids.append(token)
                at -= len(pieces[token])
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(text[at].encode()))
        ids.reverse()
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.encode_run(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text between those for begin and end, each as four bytes, the lowest first."""
        out = bytearray(array("I", [self.begin]).tobytes())
        if text:
            text = SPACE + text.replace(" ", SPACE)
            if self.by_word:
                known = self.known.get
                for part in _SLICES.finditer(text):
                    out += b"".join([known(word) or self._word(word) for word in _WORDS.findall(part[0])])
            else:
                out += self.encode_run(text)
        return bytes(out + array("I", [self.end]).tobytes())

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. Bytes that are no UTF-8 give a replacement character each."""
        tokens = ids.tolist()
        shown = b"".join([self.shown[i] for i in tokens])
        first = next((i for i in tokens if i not in self.silent), None)
        if first is not None and self.pieces[first].startswith(SPACE):
            shown = shown[1:]  # the space that was put before the text
        return shown.decode("utf-8", "cabstar-each-byte")


@lru_cache(maxsize=2)
def _coder(model: PieceModel) -> PieceCoder:
    return PieceCoder(model)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; the last column holds most of the bytes."""
    held, size = [], 0
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
            size += len(row[-1]) + 64
        if held and (row is None or size >= BATCH_BYTES):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*held, strict=True), schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            held, size = [], 0


def _encoded(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    coder = _coder(model.value)
    rows = ((i.as_py(), coder.encode(text.as_py() or "")) for b in batches for i, text in zip(*b.columns, strict=True))
    return _in_batches(rows, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))


def _decoded(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    coder = _coder(model.value)
    packed = ((i.as_py(), ids.as_py() or b"") for b in batches for i, ids in zip(*b.columns, strict=True))
    rows = ((i, ids, coder.decode(np.frombuffer(ids, "<u4"))) for i, ids in packed)
    return _in_batches(rows, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())]))


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Ids of each text of ``docs`` (doc_id, text): doc_id and ids, packed as unsigned 32-bit little-endian integers.

    The ids start with that for the beginning and close with that for the end. A null or empty
    text has no others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # as large as a tokenizer file
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_encoded, model=sent), "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Texts of packed ids (doc_id, ids): doc_id, ids and text. Null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(partial(_decoded, model=sent), "doc_id long, ids binary, text string")
