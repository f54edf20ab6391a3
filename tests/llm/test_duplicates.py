"""Exact and near duplicates against brute-force versions."""

import hashlib
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from cabstar.llm import similarity_join
from cabstar.llm.exact_dedup import FINEST_SLOTS, drop_exact_duplicates, exact_duplicates, grow_directory, text_directory
from cabstar.llm.similarity_join import keep_one_of_each, prefix_length, similar_documents

SCHEMA = "doc_id long, text string, source string"


def test_exact_duplicates_match_brute_force(spark):
    # Texts made up for the test: copies, empty and null, a long one, and one differing in a space.
    texts = ["a b", "a b", "a  b", None, "", "x" * 300_000, "x" * 300_000, "é", "a b"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in exact_duplicates(docs, bucket_bytes=4).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(r["doc_id"] for r in drop_exact_duplicates(docs).collect()) == [2, 4, 6, 7, 8]


def test_empty_tables_have_no_duplicates(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert similar_documents(docs).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = grow_directory({0: 10, 1: 10, 9: 1}, 4, 12)
    assert directory[0] != directory[1] and len(set(directory[8:])) == 1
    assert (np.diff(directory) >= 0).all()
    assert len(set(grow_directory({3: 100}, 3, 1))) == 4  # a single value's load is not split


def test_directory_doubles_only_as_often_as_splits_need():
    even = dict.fromkeys(range(1 << 10), 1)
    assert list(grow_directory(even, 10, 1 << 10)) == [0, 0]
    assert list(grow_directory(even, 10, 1 << 8)) == [0, 1, 2, 3]


def test_buckets_grow_when_the_largest_directory_is_full(spark):
    # Lengths made up for the test: 32 TB of distinct texts, which would fill half a million buckets of 64 MB.
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("text_key"), F.lit(160 << 20).alias("bytes"))
    directory = text_directory(hashes)
    assert len(directory) <= FINEST_SLOTS and 8_000 < directory[-1] < 40_000


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, threshold=0.8):
    sets = [shingles(t) for t in texts]
    links, group = [0] * len(texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
            links[i] += 1
            links[j] += 1
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return {i: (group[i], links[i]) for i in range(len(texts))}


def test_similar_documents_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " \n", "Two words", "two  WORDS", "three other words"]
    for _ in range(25):  # families of texts made up for the test, each word changed with some chance
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((8, 60, 300)))]
        for _ in range(rng.choice((1, 2, 6))):
            texts.append(" ".join(w if rng.random() > 0.01 else "changed" for w in base))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    want = brute_force(texts)
    for _ in range(2):
        got = {r["doc_id"]: (r["class_id"], r["links"]) for r in similar_documents(docs).collect()}
        assert got == want
    kept = {r["doc_id"] for r in keep_one_of_each(docs).collect()}
    assert kept == {i for i, (group, _) in want.items() if i == group}


def test_repeated_rows_and_missing_ids(spark):
    # Rows made up for the test: document 1 comes twice, and one copy has no id.
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, near, "b"), (None, near, None), (None, None, None)], SCHEMA)
    got = sorted(((r["doc_id"], r["class_id"], r["links"]) for r in similar_documents(docs).collect()), key=str)
    assert got == [(1, 1, 3), (1, 1, 3), (2, 1, 3), (None, 1, 3), (None, None, 0)]
    assert [r["source"] for r in keep_one_of_each(docs).collect()] == ["a", "a"]
    assert sorted(r["doc_id"] for r in drop_exact_duplicates(docs).collect()) == [1, 1, 2]


def test_large_groups_are_compared_in_blocks(spark):
    # 1500 variants of one text made up for the test: more than one block compares.
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i % 190] + [f"v{i}"] + base[i % 190 + 1 :]) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    rows = similar_documents(docs).collect()
    assert {r["class_id"] for r in rows} == {0}
    assert min(r["links"] for r in rows) >= 0.99 * 1499


def test_long_texts_are_compared_in_smaller_blocks(spark, monkeypatch):
    # 40 variants of one text made up for the test, with room for about three of them in a block.
    monkeypatch.setattr(similarity_join, "RUNS_PER_BLOCK", 1000)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[: 7 * i], f"v{i}", *base[7 * i + 1 :]]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in similar_documents(docs).collect()} == brute_force(texts)


def test_prefix_is_shortened_until_the_recall_is_reached():
    for threshold in (0.5, 0.8, 0.95):
        length = prefix_length(threshold, trees=12, target=0.99)
        assert 1 - (1 - threshold**length) ** 12 >= 0.99 or length == 1
        assert 1 - (1 - threshold ** (length + 1)) ** 12 < 0.99 or length == 8
