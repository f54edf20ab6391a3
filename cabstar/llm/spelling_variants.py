"""Groups spellings that differ by one inserted, deleted or replaced letter.

Words are joined on chunks. A word is cut into two disjoint chunks, of which one edit leaves
one as it is; the chunk with the edit is cut in two again, so that three quarters of the word
stay. The other word offers its own letters at these places, for a partner that is as long or
one letter shorter or longer: what follows the edit then lies one place further left or right.
Words that agree in three quarters are verified by their edit distance. Only words that differ
within a single quarter share a key, so keys stay small, however many words there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.session import new_run_dir

LETTER = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A spelling is a variant of a near word that occurs so many times as often, at least.
VARIANT_FACTOR = 5
QUARTERS = 4
# Characters of a text that are split into words at once; a word is never cut.
SLICE = 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every occurrence of a word in ``docs`` (doc_id, text): doc_id and word.

    A word is a longest run of Latin letters, of at least ``least_length``; A to Z are lowered.
    A null text has none.
    """
    slices = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{SLICE}}}{LETTER}*+"), F.lit(0))
    runs = F.regexp_extract_all("slice", F.lit(f"{LETTER}{{{least_length},}}+"), F.lit(0))
    found = docs.select("doc_id", F.explode(slices).alias("slice")).select("doc_id", F.explode(runs).alias("word"))
    only_ascii = F.octet_length("word") == F.length("word")
    lowered = F.when(only_ascii, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER))
    return found.select("doc_id", lowered.alias("word"))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct values of the column word that are long and frequent enough: word and n, how often each occurs."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _keys(word: Column, length: Column) -> list[Column]:
    """For each quarter, a hash of a word without it. The quarters are those of a word of ``length`` letters."""
    cuts = [F.floor(length * i / QUARTERS).cast("int") for i in range(QUARTERS + 1)]
    return [
        F.xxhash64(length, F.lit(i), F.left(word, cuts[i]), F.right(word, length - cuts[i + 1])) for i in range(QUARTERS)
    ]


def near_words(counts: DataFrame) -> DataFrame:
    """All ordered pairs of words at an edit distance of one: word, near and near_n (its count)."""
    length = F.length("word")
    chunks = counts.select("word", F.explode(F.array(*_keys(F.col("word"), length))).alias("key"))
    lengths = counts.select("word", "n", F.explode(F.array(length - 1, length, length + 1)).alias("partner"))
    grams = lengths.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"),
        F.explode(F.array(*_keys(F.col("word"), F.col("partner")))).alias("key"),
    )
    one_edit = F.levenshtein("word", "near", 1) == 1
    return chunks.join(grams, (chunks["key"] == grams["key"]) & one_edit).select("word", "near", "near_n").distinct()


def _roots(forms: DataFrame, largest: int) -> DataFrame:
    """Follow ``forms`` (word, form) to their ends: word and root.

    Each round doubles the steps that are taken. A form is ``VARIANT_FACTOR`` times as frequent
    as its word, so the largest count bounds the steps.
    """
    links = forms.select("word", F.col("form").alias("root"))
    steps = max(1.0, math.log(max(largest, 1), VARIANT_FACTOR))
    folder = new_run_dir(forms.sparkSession, "spelling-roots")
    for step in range(math.ceil(math.log2(steps)) + 1):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        joined.write.parquet(f"{folder}/{step}")
        links = forms.sparkSession.read.parquet(f"{folder}/{step}")
    return links


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Group the spellings in ``words`` (word, a row per occurrence).

    Returns a row per distinct word of at least ``least_length`` letters and ``least_count``
    occurrences: word, n, n_near (words at an edit distance of one), form and form_n. The form is
    the most frequent near word, the first in code-point order of equals, if it is at least
    ``VARIANT_FACTOR`` times as frequent as the word; otherwise both are null. root is the end of
    the chain of forms, the word itself if it has none. Null words are left out.
    """
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "spelling-variants")
    count_words(words, least_length, least_count).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    frequent = -F.col("most.less") >= VARIANT_FACTOR * F.col("n")
    counts.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("most.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    roots = _roots(found.where("form is not null"), counts.agg(F.max("n")).first()[0] or 0)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
