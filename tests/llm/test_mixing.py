"""Targets by water-filling, and mixes that come near them."""

import random

import pytest
from pyspark.sql import functions as F

from cabstar.llm.mixing import mix_sources, mixed_documents, sampling_key, source_targets, text_quality


def filled(sizes, weights, most=3):
    """Targets by sharing the excess again until no source is above its cap."""
    open_, targets, left = set(range(len(sizes))), [0.0] * len(sizes), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in over or open_:
            targets[i] = most * sizes[i] if over else left * weights[i] / total
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 1000, 2, 0], [5], [10, 1, 1, 1000, 3, 50, 7]])
def test_targets_match_repeated_sharing(spark, sizes):
    names = [*(f"s{i}" for i in range(len(sizes) - 1)), None]  # null comes last
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    want = filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert [got[n] for n in names] == pytest.approx(want)


def test_mix_comes_near_its_targets_and_repeats(spark):
    # Texts made up for the test; one source is large, one null, one without words.
    docs = [(i, "word " * (i % 7 + 1), "a" if i % 3 else "b", 1) for i in range(3000)]
    docs += [(5000 + i, "one two", None, 1) for i in range(50)] + [(6000, None, "empty", 1), (6001, " ", "empty", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, passes int")
    rows = mix_sources(frame).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(frame).collect()), key=str)
    assert len(rows) == len(docs)
    taken, target = {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 7 for s in taken)
    mixed = mixed_documents(frame)
    assert mixed.columns == [*frame.columns, "epoch"]
    assert mixed.where("doc_id < 5000 or source is null").count() == sum(r["passes"] for r in rows if r["source"] != "empty")


def test_no_documents_give_no_mix(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_repeated_rows_are_taken_equally_often(spark):
    # Rows made up for the test: one source, so that each word is taken once.
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (2, "c", "s"), (None, "d", "s")], "doc_id long, text string, source string")
    assert sorted(r["doc_id"] for r in mixed_documents(docs).collect()) == [1, 1, 2]


def test_documents_are_taken_in_the_order_of_their_keys(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(("word", "other", "###", "text")) for _ in range(rng.randrange(40))) for _ in range(900)]
    docs = spark.createDataFrame([(i, t, "abc"[i % 7 % 3]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    keys = dict(map(tuple, docs.select("doc_id", sampling_key(text_quality(F.col("text")), 17)).collect()))
    rows = mix_sources(docs).collect()
    for source in "abc":
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: keys[r["doc_id"]])
        whole, rest = divmod(own[0]["target"], sum(r["size"] for r in own))
        for r in own:
            if r["size"]:
                assert r["passes"] == whole + (rest >= r["size"] / 2)
            rest -= r["size"]


def test_poor_texts_weigh_less(spark):
    # Texts made up for the test: prose, symbols, one word over and over, capitals, an empty and a null text.
    texts = ["the old harbour lay quiet under a pale winter sun", "$$$ the### %%% and&&& 12 *** of$$$", "buy " * 50, "ALL OF THIS IS LOUD", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    weights = [r[0] for r in frame.orderBy("i").select(text_quality(F.col("text"))).collect()]
    assert weights[0] > 0.3 and max(weights[1:]) < weights[0] / 3 and min(weights) == 0.01


def test_columns_of_clashing_names_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8)], "doc_id long, text string, source string, mixed_id int, passes int")
    assert [tuple(r) for r in mixed_documents(docs).collect()] == [(1, "a b", "s", 7, 8, 1)]
