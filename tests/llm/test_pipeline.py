"""The pipeline from documents to a training mix, on documents made up for the test."""

import random

import corpus_pipeline

WORDS = {
    "en": "the a of and to in that was house river road they with from night over small people walked home".split(),
    "de": "der die das und ist nicht ein mit von haus fluss strasse nacht auf kleine leute gingen nach heim zum".split(),
}


def test_copies_and_leaks_do_not_reach_the_mix(spark, workdir):
    rng = random.Random(12)
    texts = [(" ".join(rng.choices(WORDS[lang], k=120)), lang) for lang in ("en", "de") for _ in range(60)]
    item = " ".join(rng.choices(WORDS["en"], k=30))
    rows = [(i, text, lang, f"source{i % 3}") for i, (text, lang) in enumerate(texts)]
    rows += [(1000, texts[5][0], "en", "source0"), (1001, texts[6][0] + " again", None, "source1")]  # an exact and a near copy
    rows += [(1002, f"{texts[0][0][:200]} {item} {texts[1][0][:200]}", "en", "source2"), (1003, "12 34 !", "en", "source0"), (1004, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, workdir)
    kept = {r["doc_id"]: r["text"] for r in found.collect()}
    assert set(docs.columns) <= set(found.columns)
    assert not {1002, 1003, 1004} & set(kept) and item not in " ".join(kept.values())
    assert len({5, 1000} & set(kept)) <= 1 and len({6, 1001} & set(kept)) <= 1
    # The mix wants more of source0 than there is, and less of the others: all clean documents of source0 are in it.
    assert set(range(0, 120, 3)) <= set(kept) <= {r[0] for r in rows}
