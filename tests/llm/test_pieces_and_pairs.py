"""Token ids against the tokenizer library; spelling variants and hard negatives against brute force."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cabstar.llm.hard_negatives import mine_negatives, pairs_above
from cabstar.llm.sentence_pieces import PieceCoder, decode_texts, encode_texts, load_piece_model
from cabstar.llm.spelling_variants import spelling_variants, text_words

ODD_TEXTS = [
    "", " ", "  two  spaces ", "\n\ttabs\r\n", "▁ a▁▁b", "日本語のテキスト 한국어 😀😀 ñ", "a" * 300, "\0 nul", "é" * 50,
    "    if x:\n        return 1", "\u0378\u0378 unassigned",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_those_of_the_library(model_file):
    model = load_piece_model(model_file)
    coder, library = PieceCoder(model), sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(3)
    pieces = [p for p, kind in zip(model.pieces, model.kinds, strict=True) if kind == "n"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 8))).replace("▁", " ") for _ in range(4000)]
    texts += ["".join(rng.choices("abcdeinrst  \n.,AE1230é日😀", k=rng.randint(1, 40))) for _ in range(4000)]
    for text in texts:
        wanted = library.encode(text, add_bos=True, add_eos=True)
        ids = np.frombuffer(coder.encode(text), "<u4")
        assert ids.tolist() == wanted, text
        assert coder.decode(ids) == library.decode(wanted), text


def test_broken_bytes_decode_like_the_library(model_file):
    coder, library = PieceCoder(load_piece_model(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000), 0]) for _ in range(rng.randint(0, 7))]
        assert coder.decode(np.array(ids, int)) == library.decode(ids), ids


def test_long_texts_are_split_between_words_only(model_file):
    coder, library = PieceCoder(load_piece_model(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file)
    text = "some words   apart " * 12_000 + " " * 70_000 + "x" + "none" * 20_000
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_encoded_documents_come_back(spark, model_file):
    model = load_piece_model(model_file)
    docs = spark.createDataFrame(
        [(i, text, b"x") for i, text in enumerate([*ODD_TEXTS, None, ODD_TEXTS[2]])], "doc_id int, text string, ids binary"
    )
    encoded = encode_texts(docs, model)
    texts = {r["doc_id"]: r["text"] for r in decode_texts(encoded, model).collect()}
    assert texts == {i: (t or "").replace("▁", " ") for i, t in enumerate([*ODD_TEXTS, None, ODD_TEXTS[2]])}
    assert decode_texts(encode_texts(docs.limit(0), model), model).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(7)
    stems = ["abcabc", "aaaaaaa", "abababab", "éléphant", "colour", "wordwords"]
    words = []
    for stem in stems:
        for _ in range(60):
            word = list(stem)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word))
                word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            words += ["".join(word)] * rng.choice([1, 4, 5, 6, 30, 170, 900])
    table = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    found = {tuple(r) for r in spelling_variants(table).collect()}
    assert found == brute_variants(words)
    assert any(root not in (w, form) for w, form, root, *_ in found)  # a chain of forms
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    long = "ab" * 60_000
    docs = spark.createDataFrame(
        [(1, "Straße ÉCOLES short foo-barbaz9quxqux"), (2, None), (3, ""), (4, f"{' ' * 65_530}letters {long}")],
        "doc_id long, text string",
    )
    found = sorted(map(tuple, text_words(docs).collect()))
    assert found == sorted([(1, "straße"), (1, "Écoles"), (1, "barbaz"), (1, "quxqux"), (4, "letters"), (4, long)])


def brute_negatives(rows):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in kept:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, vector, strict=False)), i, other) for i, other, v in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fitting)]
    return sorted(out)


def test_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 12))
    rows = [(i, (centres[i % 3] + rng.normal(size=12)).tolist(), i % 3 if i % 11 else 7) for i in range(400)]
    rows += [(400 + i, rows[20][1], i % 3) for i in range(40)]  # ties
    rows += [(500, None, 1), (501, [None] * 12, 1), (502, [math.nan] * 12, 1), (503, [math.inf] + [0.0] * 11, 1),
             (505, rows[3][1], None), (510, [], 2), (515, [0.0] * 12, 1), (520, rows[4][1][:5], 1), (525, rows[5][1] + [3.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = mine_negatives(table.withColumn("score", F.lit(0)), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows)
    assert mine_negatives(table, F.col("vec_id") < 0).count() == 0


def test_threshold_join_finds_every_pair():
    rng = np.random.default_rng(6)
    for floor in (-50, 0, 400, 2500, 10**6):
        rows, queries = (np.floor(rng.normal(size=(n, 21)) * 12 * rng.random((n, 1))) for n in (300, 40))
        floors = np.full(40, floor) + np.arange(40)
        row, query, score = pairs_above(rows, queries, floors)
        wanted = {(r, q, s) for (r, q), s in np.ndenumerate(rows @ queries.T) if s >= floors[q]}
        assert set(zip(row.tolist(), query.tolist(), score.tolist(), strict=True)) == wanted
