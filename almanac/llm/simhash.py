"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.scratch import written

#: Seed of the shingles' hash.
SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as an unsigned number; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space. A text of
    fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(stops), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED)
                           for a, b in zip(starts[i:i + CHUNK], stops[i:i + CHUNK])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(counts * 2 > len(stops), bitorder="little")
    return int(packed.view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                             np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _block_keys(max_bits: int, shared: int) -> list[Column]:
    """One key per choice of ``shared`` blocks out of ``max_bits + shared``.

    Differing bits spoil at most ``max_bits`` blocks, so a close pair agrees on
    at least one choice. More shared blocks make longer, rarer keys.
    """
    count = max_bits + shared
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(signed)]


def close_fingerprints(prints: DataFrame, max_bits: int, shared_blocks: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose distinct fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has ``node`` and ``fingerprint``, each fingerprint once. Copies
    are therefore never paired, and a fingerprint has only so many close ones.
    """
    keyed = prints.select("node", "fingerprint",
                          F.explode(F.array(*_block_keys(max_bits, shared_blocks))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    distance = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    on = [F.col("a.key") == F.col("b.key"), F.col("a.node") < F.col("b.node"), distance <= max_bits]
    return a.join(b, reduce(Column.__and__, on)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 3,
                    max_bits: int = 3, shared_blocks: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest document id that links reach.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows get the same answer; an empty table gives no rows. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    marked = written(spark, fingerprints(documents, shingle_words), "fingerprints")
    prints = written(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "prints")
    groups = connected_components(spark, close_fingerprints(prints, max_bits, shared_blocks))
    labelled = prints.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
