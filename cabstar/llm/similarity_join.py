"""Near-duplicate documents by banded MinHash signatures with exact verification.

A document is the set of its runs of five words. Each band labels a set by a few MinHash values;
sets with the same label in any band are compared. The number of values in a label follows from the
threshold and the recall asked for, before any data is read. Pairs are compared exactly, within the
tasks that own a label; only link counts and group roots leave them, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.text_arrays import mixed, shingle_hashes, text_blocks, word_hashes
from cabstar.operators.graph import connected_components
from cabstar.operators.joins import broadcast_if_small
from cabstar.session import checkpoint_reliably

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 12
FULL_LABEL = 8
TARGET_RECALL = 0.995
# Members of a shared prefix that one task compares with as many others at a time.
MEMBERS_PER_BLOCK = 1024
# Runs of words in all those members, so that long texts come in smaller blocks.
RUNS_PER_BLOCK = 4 << 20
# Compared documents up to which their list is sent to every task instead of shuffling all texts.
BROADCAST_MEMBERS = 200_000

_SIGNATURE = "doc_id long, set_key binary, runs long, labels array<long>"
_MEMBER = "place long, side int, tree int, doc_id long, copies long, labels binary, shingles binary"


def prefix_length(threshold: float, trees: int = TREES, target: float = TARGET_RECALL, full: int = FULL_LABEL) -> int:
    """Longest label prefix that finds pairs of similarity ``threshold`` with the recall ``target``."""
    length = full
    while length > 1 and 1 - (1 - threshold**length) ** trees < target:
        length -= 1
    return length


def _sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each row, some rows at a time."""
    for first, data, offsets in text_blocks(texts):
        shingles, bounds = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        yield first, [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _labels(sets: list[np.ndarray], trees: int, prefix: int) -> np.ndarray:
    """Hash of the label prefix of each (non-empty) set in each tree."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(11).integers(1, 1 << 63, (trees, prefix, 2), np.uint64) | np.uint64(1)
    labels = np.zeros((len(sets), trees), np.uint64)
    for tree in range(trees):
        for flip, factor in factors[tree]:
            labels[:, tree] = mixed(labels[:, tree] + np.minimum.reduceat((values ^ flip) * factor, starts))
    return labels.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], trees: int, prefix: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _sets(batch.column(0)):
            full = [i for i, x in enumerate(sets) if len(x)]
            if full:
                labels = _labels([sets[i] for i in full], trees, prefix)
                keys = [hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest() for i in full]
                ids = batch.column(1).take(pa.array([first + i for i in full], pa.int64()))
                offsets = pa.array(np.arange(0, labels.size + 1, trees), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(labels.ravel()))
                runs = pa.array([len(sets[i]) for i in full], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), runs, lists], ["doc_id", "set_key", "runs", "labels"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set and shared prefix, a row for each pair of blocks in which the set is compared."""
    names = [x.split()[0] for x in _MEMBER.split(", ")]
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    for batch in batches:
        for first, sets in _sets(batch.column(0)):
            rows, held = [], 0
            others = zip(*(c.slice(first, len(sets)).to_pylist() for c in batch.columns[1:]), strict=True)
            for shingles, (doc_id, copies, labels, shared) in zip(sets, others, strict=True):
                own = np.array(labels, np.int64)
                for tree, blocks in shared:
                    mine = int(mixed(np.array([doc_id], np.int64).view(np.uint64))[0] % np.uint64(blocks))
                    for other in range(blocks):
                        low, high = sorted((mine, other))
                        place = mixed(own[tree : tree + 1].view(np.uint64) + np.uint64((tree * blocks + low) * blocks + high))
                        side = int(mine > other)
                        rows.append((int(place.view(np.int64)[0]), side if low != high else 2, tree, doc_id, copies, own.tobytes(), shingles.tobytes()))
                        held += shingles.nbytes
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets."""
    values, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    column = np.cumsum(often > 1) - 1
    kept = often[at] > 1  # the others are in one set only
    owner, column = owner[kept], column[at[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        there = np.zeros((len(sets), 4096), np.float32)
        there[owner[part], column[part] - start] = 1
        shared += there @ there.T
    return shared


def _links_of_group(rows: list[tuple], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with a link in this group, the smallest id each is connected with, and the documents each is linked to.

    A pair counts in the first tree in which its prefixes agree, so once in all. Rows that
    repeat an id are one document.
    """
    rows = list({r[3]: r for r in rows}.values())
    side, tree, ids, copies = (np.array([r[i] for r in rows], np.int64) for i in range(1, 5))
    labels = np.stack([np.frombuffer(r[5], np.int64) for r in rows])
    sets = [np.frombuffer(r[6], np.uint64) for r in rows]
    sizes = np.array([len(x) for x in sets], np.float64)
    shared = _shared_counts(sets)
    linked = shared * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6
    for earlier in range(int(tree[0])):
        linked &= labels[:, None, earlier] != labels[None, :, earlier]
    if side[0] != 2:
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    linked &= labels[:, None, tree[0]] == labels[None, :, tree[0]]
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids = linked[np.ix_(some, some)], ids[some]
    roots, before = ids.copy(), None
    while len(ids) and not np.array_equal(roots, before):
        before = roots
        roots = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
    return ids, roots, linked @ copies[some]


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links found in each place, from rows sorted by place."""
    group: list[tuple] = []
    out: list[tuple] = []

    def rows() -> pa.RecordBatch:
        columns = [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "root", "links"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if group and row[0] != group[0][0]:
                out.append(_links_of_group(group, threshold))
                group = []
                if len(out) >= 1000:
                    yield rows()
                    out = []
            group.append(row)
    if group:
        out.append(_links_of_group(group, threshold))
    if out:
        yield rows()


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Group the documents whose sets of five-word runs have a Jaccard similarity of ``threshold`` or more.

    Words are what white space separates, in lower case. A text of under five words has
    one run of all its words; a null or empty text is similar to none, not even another.

    Returns one row per document: doc_id, class_id (smallest doc_id among the documents
    that links connect it with, its own if there is none) and links (documents it is
    linked to directly, copies included). Repeated rows each get their row and count as copies.
    Documents without an id are in no class; their copies count as links.
    """
    prefix = prefix_length(threshold, trees, target_recall)
    ids = docs.select("text", F.col("doc_id").cast("long"))
    signed = checkpoint_reliably(ids.mapInArrow(partial(_signatures, trees=trees, prefix=prefix), _SIGNATURE))
    # Equal sets are compared once: the smallest id stands for all.
    sets = checkpoint_reliably(
        signed.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
            F.any_value("runs").alias("runs"), F.any_value("labels").alias("labels"),
        )
    )
    placed = sets.select("doc_id", "runs", F.posexplode("labels").alias("tree", "label"))
    crowded = placed.groupBy("tree", "label").agg(F.count(F.lit(1)).alias("size"), F.sum("runs").alias("all_runs")).where("size > 1")
    blocks = F.greatest(F.ceil(F.col("size") / MEMBERS_PER_BLOCK), F.ceil(F.col("all_runs") / RUNS_PER_BLOCK))
    crowded = crowded.select("tree", "label", F.least("size", blocks).alias("blocks"))
    shared = (
        placed.join(crowded, ["tree", "label"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("tree", "blocks")).alias("shared"))  # one entry per tree at most
    )
    wanted = checkpoint_reliably(sets.drop("set_key", "runs").join(shared, "doc_id"))
    texts = ids.join(broadcast_if_small(wanted, BROADCAST_MEMBERS), "doc_id")
    pairs = F.transform("shared", lambda x: F.array(x["tree"].cast("long"), x["blocks"]))
    texts = texts.select("text", "doc_id", "copies", "labels", pairs.alias("shared"))
    members = texts.mapInArrow(_members, _MEMBER).repartition("place").sortWithinPartitions("place")
    links = checkpoint_reliably(members.mapInArrow(partial(_links, threshold=threshold), "doc_id long, root long, links long"))
    groups = connected_components(
        links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), links.select(F.col("doc_id").alias("node"))
    )
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        sets.join(counts, "doc_id", "left")
        .join(groups.withColumnsRenamed({"node": "doc_id"}), "doc_id", "left")
        .select(
            "set_key",
            F.coalesce("label", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
    )
    found = signed.select("doc_id", "set_key").join(classes, "set_key").drop("set_key")
    empty = ids.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return found.unionByName(
        empty.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, that of the smallest doc_id. Columns stay."""
    kept = similar_documents(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
