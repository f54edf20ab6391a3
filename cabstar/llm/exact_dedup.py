"""Exact duplicates by an extendible-hash index of texts, kept in shared files.

The 64-bit hash of a text decides its place. A directory maps the leading bits of
the hash to buckets; a bucket that would hold too many bytes is split, and the
directory doubles when that needs one more bit. Each bucket is owned by one task,
which gets the bucket's range of hashes, chains texts that share a hash and
compares their bytes. The owners' entries are the index; documents look up theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.session import checkpoint_reliably, new_run_dir

# Bytes of distinct texts that a bucket holds before it is split.
BUCKET_BYTES = 64 << 20
# Slots of the largest directory, and how many of them an even bucket fills there. When buckets of the size above would
# need more slots, buckets grow with the corpus: owners read theirs in order, and hold the texts of one hash at a time.
FINEST_SLOTS = 1 << 17
SLOTS_PER_BUCKET = 8
# Bytes of texts that a task holds to combine their copies before it sends them on.
COMBINE_BYTES = 48 << 20

_ENTRY = "bucket int, text_key long, text binary, keep_id long, copies long"
_INDEX = "text_key long, chain int, text_sha256 string, keep_id long, group_size long"


def grow_directory(loads: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """Bucket of each value of the leading ``bits`` bits, given the bytes that fall to each value.

    The directory starts with one bucket. While a bucket holds more than ``capacity``
    bytes it is split by its next bit. A value's own load cannot be split further here.
    The directory has two slots, doubled as often as the splits need.
    """
    sums = np.zeros((1 << bits) + 1, np.int64)
    for prefix, load in loads.items():
        sums[prefix + 1] = load
    sums = np.cumsum(sums)
    directory, bucket, todo = np.zeros(1 << bits, np.int32), 0, [(0, 1 << bits)]
    while todo:
        start, width = todo.pop()
        if width > 1 and sums[start + width] - sums[start] > capacity:
            todo += [(start + width // 2, width // 2), (start, width // 2)]
        else:
            directory[start : start + width] = bucket
            bucket += 1
    while len(directory) > 2 and np.array_equal(directory[::2], directory[1::2]):
        directory = directory[::2]
    return np.ascontiguousarray(directory)


def _combined(batches: Iterator[pa.RecordBatch], directory: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per distinct text that a task has seen, with its largest id and number of copies."""
    held: dict[bytes, list] = {}
    size, bits = 0, len(directory).bit_length() - 1

    def flush() -> pa.RecordBatch:
        keys = np.array([v[0] for v in held.values()], np.int64)
        buckets = directory[keys.view(np.uint64) >> np.uint64(64 - bits)]
        columns = [buckets, keys, pa.array(list(held), pa.binary()), *([v[i] for v in held.values()] for i in (1, 2))]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
            ["bucket", "text_key", "text", "keep_id", "copies"],
        )

    for batch in batches:
        for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            known = held.get(text)
            if known is None:
                held[text] = [key, doc_id, 1]
                size += len(text)
                if size > COMBINE_BYTES:
                    yield flush()
                    held, size = {}, 0
            else:
                known[1] = doc_id if known[1] is None else max(known[1], doc_id if doc_id is not None else known[1])
                known[2] += 1
    if held:
        yield flush()


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of an owner's buckets, from rows sorted by hash."""
    names = ["text_key", "chain", "text_sha256", "keep_id", "group_size"]
    types = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64())
    key, chain = None, []  # the entries of one hash: text, largest id, copies
    out: list[tuple] = []

    def closed() -> list[tuple]:
        return [(key, i, hashlib.sha256(text).hexdigest(), keep, n) for i, (text, keep, n) in enumerate(chain)]

    def rows(entries: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*entries, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for _, row_key, text, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row_key != key:
                out += closed()
                key, chain = row_key, []
            for entry in chain:
                if entry[0] == text:
                    entry[1] = max((x for x in (entry[1], doc_id) if x is not None), default=None)
                    entry[2] += copies
                    break
            else:
                chain.append([text, doc_id, copies])
        if len(out) >= 10_000:
            yield rows(out)
            out = []
    out += closed()
    if out:
        yield rows(out)


def hashed_texts(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with hash, digest and length in place of the text, stored so that the texts are read once for it."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return checkpoint_reliably(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id", F.xxhash64("text").alias("text_key"), F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("bytes")
        )
    )


def text_directory(hashes: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """Directory over the distinct texts of ``hashes``, from their bytes in each of ``FINEST_SLOTS`` ranges of hashes."""
    bits = FINEST_SLOTS.bit_length() - 1
    texts = hashes.groupBy("text_key").agg(F.max("bytes").alias("bytes"))
    slots = texts.groupBy(F.shiftrightunsigned("text_key", 64 - bits).alias("slot")).agg(F.sum("bytes").alias("bytes"))
    loads = {r["slot"]: r["bytes"] for r in slots.collect()}
    return grow_directory(loads, bits, max(bucket_bytes, sum(loads.values()) * SLOTS_PER_BUCKET // FINEST_SLOTS))


def build_text_index(docs: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES, hashes: DataFrame | None = None) -> DataFrame:
    """Write the index of the distinct texts of ``docs`` to ``path`` and return it.

    ``hashes`` is the result of ``hashed_texts`` for ``docs``, if it is there already.

    Columns: text_key (hash), chain (position among texts of that hash), text_sha256,
    keep_id (largest doc_id of the text) and group_size (documents with the text).
    """
    directory = text_directory(hashed_texts(docs) if hashes is None else hashes, bucket_bytes)
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    combined = rows.mapInArrow(partial(_combined, directory=directory), _ENTRY)
    owners = combined.repartitionById(int(directory[-1]) + 1, F.col("bucket")).sortWithinPartitions("text_key")
    owners.mapInArrow(_owned, _INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Find documents with equal texts.

    Texts are equal when all their bytes are; a null text equals an empty one. Of
    equal texts the document with the largest ``doc_id`` is kept.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256. Rows without an id never stay when an equal text has one. Other
    columns of ``docs`` are ignored.
    """
    hashes = hashed_texts(docs)
    index = build_text_index(docs, new_run_dir(docs.sparkSession, "text-index"), bucket_bytes, hashes)
    return hashes.join(index.drop("chain"), ["text_key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text another, kept document has. Columns stay as they are.

    Rows that repeat the kept doc_id stay; rows without a doc_id are left out.
    """
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
