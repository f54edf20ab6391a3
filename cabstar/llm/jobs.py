"""Jobs over the corpus tables: each applies one operator to a whole table.

Every function takes the session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import decontamination, exact_dedup, language_id, mixing, page_text, quality, similarity_join
from cabstar.llm import sentence_pieces, token_counts, web_archive
from cabstar.sources.tables import read_table


def _in_fold(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to a held-out fold, by the checksum of its id."""
    return F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(folds)) == fold


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    documents, benchmark = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return decontamination.benchmark_leaks(documents, benchmark)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(read_table(spark, source_dir, "pages"))


def text_quality(spark: SparkSession, source_dir: str, folds: int = 5) -> DataFrame:
    """Quality of every document, learned from the labels outside of the held-out fold."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = _in_fold(folds, 0)
    model = quality.fit_quality(documents, labels.where(~held_out))
    return quality.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, source_dir: str, folds: int = 3) -> DataFrame:
    """Language of every document, learned from the documents outside of the held-out fold."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(folds, 1)
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.predict_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def token_totals(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Unigram tokens of every document; the default vocabulary lies in the folder TOKENIZER_DIR."""
    vocabulary = token_counts.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), vocabulary)


def token_ids(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded as token ids and decoded again: number of ids, and digests of ids and text."""
    model = sentence_pieces.load_piece_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentence_pieces.encode_texts(read_table(spark, source_dir, "documents"), model)
    return sentence_pieces.decode_texts(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them, without the payloads."""
    index = web_archive.archive_pages(read_table(spark, source_dir, "pages"))
    records = web_archive.read_archives(index)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of near-duplicate documents, with the links of each document."""
    return similarity_join.similar_documents(read_table(spark, source_dir, "documents"))
