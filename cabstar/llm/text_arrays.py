"""Vectorised work on the texts of an Arrow batch: word hashes, shingles, byte n-grams.

The functions read the UTF-8 buffer of a string column directly, so the cost per
text is a few array operations, whatever its length. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that a block of texts holds at most, unless a single text is longer.
BLOCK_BYTES = 2 << 20
ROWS_PER_BLOCK = 4096

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SPACES = [9, 10, 11, 12, 13, 32]
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[SPACES] = False
# Letters and digits; every byte of a character outside ASCII counts as a letter.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

# Characters outside ASCII that are no letter, mark or digit, and letters of scripts that put no spaces between words.
SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def words_apart(texts: pa.Array) -> pa.Array:
    """Texts with spaces in place of separators outside ASCII, and around characters of scripts without spaces."""
    data, _ = _bytes(texts)
    high = np.flatnonzero(data >= 0xC0)
    # Most texts have only ASCII and the letters from U+00C0 to U+00FF, without the two signs among them.
    if (data[high] == 0xC3).all() and not np.isin(data[high + 1], (0x97, 0xB7)).any():
        return texts
    return pc.replace_substring_regex(pc.replace_substring_regex(texts, SEPARATOR, " "), UNSPACED, r" \1 ")


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a large_string array, and where each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(
    texts: pa.Array, lower: bool = True, prepare: Callable[[pa.Array], pa.Array] | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets): the UTF-8 bytes of some rows and where each row starts and ends.

    ``prepare`` changes the texts of a block first.
    """
    first = 0
    while first < len(texts):
        # Rows that fit in a block, by their bytes; each block is lowered on its own to save memory.
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts.slice(first, ROWS_PER_BLOCK)), 0).to_numpy(zero_copy_only=False))
        rows = max(1, int(np.searchsorted(sizes, BLOCK_BYTES, "right")))
        block = pc.fill_null(texts.slice(first, rows), "").cast(pa.large_string())
        if prepare is not None:
            block = prepare(block)
        if lower:
            block = pc.utf8_lower(block)
        yield first, *_bytes(block)
        first += rows


def _factor_powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_FACTOR, _INVERSE)):
            powers = np.full(n, factor, np.uint64)
            powers[0] = 1
            _powers[i] = np.cumprod(powers)
    return _powers


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and for each row the range of its words.

    A word is a longest run of bytes marked in ``word_bytes``. The hash of a word
    depends on its bytes alone. Row i has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0] - 1
    ends[cuts] = inside[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _factor_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and the range of each row.

    A row with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    row_end = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        there = at + k < row_end
        factor = np.uint64((_FACTOR * (2 * k + 3)) % (1 << 64) | 1)
        total[there] += words[at[there] + k] * factor
    first = np.zeros(len(words), bool)
    first[bounds[:-1][counts > 0]] = True
    kept = np.flatnonzero((at + width <= row_end) | first)
    return mixed(total[kept]), np.searchsorted(kept, bounds)


def ngram_counts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """For each row, how often each bucket of byte ``size``-grams occurs (rows x buckets, float32).

    ``classes`` maps a byte to the value it counts as, so that bytes can be treated alike.
    """
    mapped = classes[data].astype(np.uint32)
    out = np.zeros((len(offsets) - 1, buckets), np.float32)
    if len(mapped) < size:
        return out
    codes = np.zeros(len(mapped) - size + 1, np.uint32)
    for k in range(size):
        codes = codes * np.uint32(257) + mapped[k : len(mapped) - size + 1 + k]
    codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - (buckets - 1).bit_length())
    for i, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if stop - start >= size:
            out[i] = np.bincount(codes[start : stop - size + 1], minlength=buckets)[:buckets]
    return out
