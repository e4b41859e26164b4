"""Each operator applied to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import (bpe, embedding_dedup, exact_dedup, fill_in_middle, language_id, language_model,
                         license_scan, mixing, quality, ranked_search, simhash, url_filter, warc)

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int):
    """The document's fold: a checksum of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model learnt from six sevenths of them."""
    documents = _table(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(_fold(7) == 2, F.lit(False)))
    return language_model.score_documents(spark, documents, "held_out")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(spark, _table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    documents = _table(spark, sf_dir, "documents")
    machine = quality.learn_quality(documents, _table(spark, sf_dir, "labels").where(_fold(5) != 0),
                                    metadata=["n_chars"])
    return quality.score_quality(spark, documents, machine).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and their decoded text."""
    return bpe.encoding_digests(spark, _table(spark, sf_dir, "documents"), tokenizer_json())


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by its url."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings."""
    return embedding_dedup.near_duplicate_vectors(spark, _table(spark, sf_dir, "embeddings"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    documents = _table(spark, sf_dir, "documents")
    model = language_id.learn_languages(documents.where(_fold(4) != 2))
    return language_id.identify_languages(spark, documents, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with close SimHash fingerprints."""
    return simhash.near_duplicates(spark, _table(spark, sf_dir, "documents"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact_dedup.exact_duplicates(spark, _table(spark, sf_dir, "documents"))


def reordered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document reordered for filling in its middle, as digests of the new text and of the old one rebuilt."""
    reordered = fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return reordered.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                            F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_search.rank_documents(spark, _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it is found in web archives that were written from the table."""
    return warc.archived_pages(spark, _table(spark, sf_dir, "pages"))
