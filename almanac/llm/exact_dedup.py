"""Exact text deduplication through a minimal perfect hash of known digests.

Part of the documents are the history. A minimal perfect hash gives each distinct
digest of their texts a slot of its own, and no slot stays empty. A slot holds the
full digest and where the text's winner is. Every document looks up its slot and
compares all 32 bytes: on a match it is a copy of the slot's text; otherwise its
text isn't in the history and it is grouped with the other nonmembers.

The hash is built in shards of bounded size, so it is never whole in one
process, and lookups are two joins on integers that Spark can split when one
text makes up much of the table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.scratch import written

#: Digests in a shard of the hash, on average. A shard is built in one task.
SHARD_DIGESTS = 20_000
#: Buckets in each shard; with as many as digests, most buckets hold one or none.
SHARD_BUCKETS = 20_000
#: A prime below 2**31, so that products of two residues fit a long.
PRIME = 2_147_483_629

INDEX_SCHEMA = ("shard long, bucket long, seed long, digests long, slot long, "
                "digest binary, best struct<length: int, negated: long>, copies long")


def digest_keys(documents: DataFrame, historic: Column) -> DataFrame:
    """Per document its id, the digest of its text without white space, its length and ``historic``.

    A null text counts as empty. Only ``doc_id``, ``text`` and what ``historic`` names are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id",
        F.unhex(F.sha2(F.translate(text, " \t\n\x0b\x0c\r", ""), 256)).alias("digest"),
        F.char_length(text).alias("length"), F.coalesce(historic, F.lit(False)).alias("historic"))


def winners(keys: DataFrame, *text: str) -> DataFrame:
    """Per text, which the columns ``text`` identify, its ``best`` document and number of ``copies``.

    The longest original text is best, then the smallest id, which is held negated.
    """
    best = F.max(F.struct("length", (-F.col("doc_id").cast("long")).alias("negated")))
    return keys.groupBy(*text).agg(best.alias("best"), F.count("*").alias("copies"))


def _word(position: int) -> Column:
    """Four bytes of the digest as a number below PRIME."""
    return F.conv(F.hex(F.substring("digest", 4 * position + 1, 4)), 16, 10).cast("long") % PRIME


def _addressed(df: DataFrame, shards: int) -> DataFrame:
    """Add each digest's shard, bucket, and the three numbers its slot is computed from."""
    return df.withColumns({"shard": _word(0) % shards, "bucket": _word(1) % SHARD_BUCKETS,
                           "x": _word(2), "y": _word(3), "z": _word(4)})


def slot_of(x, y, z, seed, digests):
    """The slot that a bucket's seed gives a digest; works on numbers and on columns."""
    return (((x * seed + y) % PRIME) * seed + z) % PRIME % digests


def place_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Find a seed for each bucket so that the shard's digests fill its slots one to one.

    Buckets of several digests go first and try seeds until all their slots are
    free. A bucket of one digest takes any free slot, written as a negative seed.
    """
    n = len(shard)
    keys = list(zip(shard.x.tolist(), shard.y.tolist(), shard.z.tolist()))
    buckets: dict[int, list[int]] = {}
    for row, bucket in enumerate(shard.bucket.tolist()):
        buckets.setdefault(bucket, []).append(row)
    taken, seeds, slots = [False] * n, [0] * n, [0] * n
    order = sorted(buckets.values(), key=len, reverse=True)
    for rows in (r for r in order if len(r) > 1):
        seed = 0
        while True:
            seed += 1
            tried = {slot_of(*keys[r], seed, n) for r in rows}
            if len(tried) == len(rows) and not any(taken[s] for s in tried):
                break
        for r in rows:
            seeds[r], slots[r] = seed, slot_of(*keys[r], seed, n)
            taken[slots[r]] = True
    free = (s for s in range(n) if not taken[s])
    for rows in (r for r in order if len(r) == 1):
        slots[rows[0]] = next(free)
        seeds[rows[0]] = -slots[rows[0]] - 1
    return shard.assign(seed=seeds, slot=slots, digests=n)[
        ["shard", "bucket", "seed", "digests", "slot", "digest", "best", "copies"]]


def build_index(spark: SparkSession, history: DataFrame) -> tuple[DataFrame, int]:
    """The hash of ``history`` (``winners`` by digest) and its shard count."""
    history = written(spark, history, "history")
    shards = max(1, math.ceil(history.count() / SHARD_DIGESTS))
    placed = _addressed(history, shards).groupBy("shard").applyInPandas(place_shard, INDEX_SCHEMA)
    return written(spark, placed, "digest-index"), shards


def look_up(keys: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Add the ``shard`` and ``slot`` that hold each key's digest; ``slot`` is null for nonmembers."""
    seeds = written(keys.sparkSession, index.select("shard", "bucket", "seed", "digests").distinct(), "seeds")
    held = index.select("shard", "slot", F.col("digest").alias("held"))
    slot = F.when(F.col("seed") < 0, -F.col("seed") - 1).otherwise(
        slot_of(F.col("x"), F.col("y"), F.col("z"), F.col("seed"), F.col("digests")))
    return (_addressed(keys, shards).join(seeds, ["shard", "bucket"], "left")
            .withColumn("slot", slot).join(held, ["shard", "slot"], "left")
            .select(*keys.columns, "shard", F.when(F.col("held") == F.col("digest"), F.col("slot")).alias("slot")))


def exact_duplicates(spark: SparkSession, documents: DataFrame, historic: Column | None = None) -> DataFrame:
    """Group documents whose texts are equal without white space.

    ``historic`` marks the documents whose texts are known beforehand, such as
    those of earlier crawls. It decides which texts are hashed, never the
    result. By default half of the ids, picked by their hash, are the history.

    Returns one row per row of ``documents``: ``doc_id``, ``keep_id`` (the
    document that stays: the longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty,
    and empty texts equal each other. Rows that repeat a ``doc_id`` with the
    same text count in ``group_size`` and get the same answer. An empty table
    gives no rows. Columns other than ``doc_id``, ``text`` and those that
    ``historic`` names are ignored.
    """
    if historic is None:
        historic = F.xxhash64("doc_id") % 2 == 0
    keys = written(spark, digest_keys(documents, historic), "digests")
    index, shards = build_index(spark, winners(keys.where("historic"), "digest"))
    found = written(spark, look_up(keys, index, shards), "looked-up")
    members, others = found.where("slot is not null"), found.where("slot is null")
    # The slots' winners already speak for the history; later copies may beat them.
    later = winners(members.where("not historic"), "shard", "slot").select(
        "shard", "slot", F.col("best").alias("later_best"), F.col("copies").alias("later_copies"))
    # Both lists of winners are written, so that Spark can split the copies of a very common text among tasks.
    slots = written(spark, index.join(later, ["shard", "slot"], "left").select(
        "shard", "slot", F.greatest("best", "later_best").alias("best"),
        (F.col("copies") + F.coalesce("later_copies", F.lit(0))).alias("copies")), "slots")
    others_best = written(spark, winners(others, "digest"), "other-winners")
    answer = ["doc_id", "digest", "best", "copies"]
    grouped = members.join(slots, ["shard", "slot"]).select(answer).union(
        others.join(others_best, "digest").select(answer))
    keep_id = -F.col("best.negated")
    return grouped.select(
        "doc_id", keep_id.alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
