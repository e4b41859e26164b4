"""From raw documents to encoded training text, one written table per stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import bpe, exact_dedup, language_id, mixing, queries, simhash
from almanac.llm.scratch import written


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``row`` beside its ``key``, a hash of its id and text.

    Operators get the key as the document's id. Null and repeated ids with
    different texts are therefore told apart, and no further column can clash.
    """
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def _keyed(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(F.col("key").alias("doc_id"), *[f"row.{c}" for c in columns])


def _one_of_each(spark: SparkSession, rows: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """The rows whose ``doc_id`` in ``marks`` is ``kept``, those equal in id and text once."""
    marks = written(spark, marks.select(F.col("doc_id").alias("key"), "kept"), f"{name}-marks")
    # Written on their own, few keys are known to be few, and the texts need no shuffle.
    found = marks.groupBy("key").agg(F.count("*").alias("n"), F.every("kept").alias("kept"))
    odd = written(spark, found.where("n > 1 or not kept"), f"{name}-dropped")
    repeated = rows.join(odd.where("kept").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(odd.select("key"), "key", "left_anti").unionByName(repeated).select("row.*")


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, such as null, empty and other texts without a letter.

    Each row is judged by its own text. An empty table stays empty.
    """
    rows = _rows(docs)
    model = language_id.learn_languages(_keyed(rows, "text", "lang"))
    found = language_id.identify_languages(spark, _keyed(rows, "text"), model)
    dropped = written(spark, found.where("rejected").select(F.col("doc_id").alias("key")).distinct(), "rejected")
    return rows.join(dropped, "key", "left_anti").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the longest original, and any but always the same one at equal length.

    Null and all empty texts equal each other. Of repeated rows one stays.
    """
    rows = _rows(docs)
    return _one_of_each(spark, rows, exact_dedup.exact_duplicates(spark, _keyed(rows, "text")), "copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, always the same one.

    Null and empty texts are near copies of each other. Of repeated rows one stays.
    """
    rows = _rows(docs)
    groups = simhash.near_duplicates(spark, _keyed(rows, "text"), shingle_words=3, max_bits=3)
    return _one_of_each(spark, rows, groups.withColumn("kept", F.expr("doc_id = component_id")), "near-copies")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for, repeats as further rows.

    A null source is a source too. Null and empty texts have no words, so it
    doesn't matter how often they are taken. Repeated rows are taken equally often.
    """
    rows = _rows(docs)
    copies = mixing.mix_sources(spark, _keyed(rows, "text", "source")).where("copies > 0").select(
        F.col("doc_id").alias("key"), "copies")
    # The few bytes a document has here are hashed, so that the texts are neither sorted nor spilled.
    repeated = rows.join(copies.hint("shuffle_hash"), "key")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every taken document: ``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` bytes.

    Null and empty texts have no tokens. Repeated rows and null ids stay.
    """
    return bpe.encode_documents(spark, docs, queries.tokenizer_json())


STAGES = [
    ("language identification", identified_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
