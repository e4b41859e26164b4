"""Mixing sources to target weights by cube-method balanced sampling.

Each source gets a target number of words. Its documents are all taken the same
whole number of times, and a balanced sample of them once more. The sample is
drawn by the cube method: the documents' inclusion probabilities move along
directions that change neither the expected words nor the expected documents,
until each is 0 or 1. Blocks of documents move in parallel; the few that stay
fractional meet in further rounds, and what is left at the end is rounded.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task moves together.
BLOCK_DOCUMENTS = 1000
#: Documents that can move at a time; more make it easier to settle the longest.
ACTIVE = 8
#: A block leaves about two documents unsettled, so each level has far fewer than the last.
FEWER = 250
#: Columns that a document carries while it moves.
UNIT = {"doc_id": "long", "source_no": "int", "size": "long", "documents": "long", "chance": "double"}
#: Distance from 0 or 1 that counts as rounding error.
TINY = 1e-9


def source_targets(sizes: Sequence[float], weights: Sequence[float], share: float,
                   most: float) -> list[float]:
    """Words to take from each source.

    ``share`` times all words are divided by weight, which repeat along the
    sources. No source gives over ``most`` times its own words; what it can't
    give is divided among the others in the same way.
    """
    targets = [0.0] * len(sizes)
    left, active = share * sum(sizes), {i: weights[i % len(weights)] for i in range(len(sizes))}
    while active:
        unit = left / sum(active.values())
        full = [i for i, w in active.items() if w * unit > most * sizes[i]]
        if not full:
            return [active[i] * unit if i in active else t for i, t in enumerate(targets)]
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
            del active[i]
    return targets


def _direction(sizes: list[float]) -> list[float] | None:
    """Changes of probability that keep words and documents, moving the longest unit if possible.

    This is a unit vector's projection on the null space of the two constraints.
    """
    m, top = len(sizes), max(sizes) or 1.0
    x = [s / top for s in sizes]
    mean = sum(x) / m
    spread = sum((v - mean) ** 2 for v in x)
    for k in sorted(range(m), key=lambda i: -x[i]):
        slope = (x[k] - mean) / spread if spread > 1e-12 else 0.0
        v = [(i == k) - 1 / m - slope * (x[i] - mean) for i in range(m)]
        if max(map(abs, v)) > 1e-6:
            return v
    return None


def flight(sizes: list[float], chances: list[float], rng: random.Random) -> list[float]:
    """Move inclusion probabilities until all but about two are 0 or 1.

    Units are taken longest first, so those left fractional are short ones.
    """
    chances = list(chances)
    waiting = iter([i for i, p in enumerate(chances) if TINY < p < 1 - TINY])
    active: list[int] = []
    while True:
        while len(active) < ACTIVE and (unit := next(waiting, None)) is not None:
            active.append(unit)
        v = _direction([sizes[i] for i in active]) if active else None
        if v is None:
            return chances
        up = min(((1 - chances[i]) if d > 0 else chances[i]) / abs(d)
                 for i, d in zip(active, v) if abs(d) > TINY)
        down = min((chances[i] if d > 0 else (1 - chances[i])) / abs(d)
                   for i, d in zip(active, v) if abs(d) > TINY)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(active, v):
            moved = chances[i] + step * d
            chances[i] = 0.0 if moved < TINY else 1.0 if moved > 1 - TINY else moved
        active = [i for i in active if 0 < chances[i] < 1]


def landing(sizes: list[float], chances: list[float]) -> list[float]:
    """Round what is still fractional, longest first, keeping the words nearest to their expectation."""
    chances, owed = list(chances), 0.0
    for i in sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: -sizes[i]):
        expected = owed + chances[i] * sizes[i]
        chances[i] = 1.0 if abs(expected - sizes[i]) < abs(expected) else 0.0
        owed = expected - chances[i] * sizes[i]
    return chances


def _mover(level: int, last: bool, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """What moves one block of a source's documents; on the last level it also rounds."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True])
        sizes = block["size"].astype(float).tolist()
        rng = random.Random(f"{seed} {level} {block.source_no.iloc[0]} {block.doc_id.iloc[0]}")
        chances = flight(sizes, block.chance.tolist(), rng)
        return block.assign(chance=landing(sizes, chances) if last else chances)[list(UNIT)]

    return run


def _settle(spark: SparkSession, units: DataFrame, largest: int, seed: int) -> DataFrame:
    """Give each unit ``extra`` 0 or 1. ``largest``: documents of the largest source."""
    schema = ", ".join(f"{name} {kind}" for name, kind in UNIT.items())
    settled, level = [], 0
    while True:
        last = largest <= BLOCK_DOCUMENTS
        # Each level holds at most 1/FEWER of the documents of the one before it.
        blocks = F.lit(1) if last else F.ceil(F.col("documents") / (BLOCK_DOCUMENTS * FEWER ** level))
        block = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), blocks)
        moved = written(spark, units.withColumn("block", block).groupBy("source_no", "block")
                        .applyInPandas(_mover(level, last, seed), schema), "mixing")
        settled.append(moved.where("chance in (0, 1)"))
        if last:
            return reduce(DataFrame.union, settled).select("doc_id", F.col("chance").cast("int").alias("extra"))
        units = moved.where("chance not in (0, 1)")
        largest, level = math.ceil(largest / FEWER), level + 1


def mix_sources(spark: SparkSession, documents: DataFrame, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often to take each document so that its source's words meet a target.

    Sources in code-point order, null last, get the repeating ``weights``;
    together they give ``share`` times the words of all documents, each at most
    ``most`` times its own. Returns per document ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (both of its source), ``copies`` and ``taken``
    (size times copies). Reruns agree.

    Null and empty texts have size 0 and take part in the document count. Rows
    that repeat a ``doc_id`` form one document of their joint size. Rows
    without a ``doc_id`` are left out. An empty table gives no rows. Other
    columns are ignored. One row per source is held
    on the driver.
    """
    counted = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = written(spark, counted.groupBy("doc_id").agg(F.max("source").alias("source"),
                                                         F.sum("size").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    sources.sort(key=lambda r: (r[0] is None, r[0]))
    targets = source_targets([r[1] for r in sources], weights, share, most)
    rates = spark.createDataFrame(
        [(i, r[0], r[1], r[2], t) for i, (r, t) in enumerate(zip(sources, targets))],
        "source_no int, name string, source_size long, documents long, target double")
    planned = sized.join(rates, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    units = planned.select("doc_id", "source_no", "size", "documents",
                           (F.col("rate") - F.floor("rate")).alias("chance"))
    extra = _settle(spark, units, max((r[2] for r in sources), default=0), seed)
    copies = (F.floor("rate") + F.col("extra")).cast("int")
    return planned.join(extra, "doc_id").withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
