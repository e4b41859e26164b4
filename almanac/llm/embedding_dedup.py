"""Near-duplicate vectors by random hyperplanes, with every link checked exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.scratch import written

#: Vectors of one bucket that are compared at once; larger buckets are cut into blocks.
BLOCK_VECTORS = 1024
#: Further planes whose sides tell most unrelated vectors of a bucket apart before any vector is sent.
SKETCH_BITS = 128
GROUP = ["size", "hash_table", "code", "low", "high"]


def sketch_limit(cosine: float) -> int:
    """Bits in which the sketches of two vectors at ``cosine`` differ at most: the mean and five deviations."""
    differ = math.acos(cosine) / math.pi
    return math.ceil(SKETCH_BITS * differ + 5 * math.sqrt(SKETCH_BITS * differ * (1 - differ)))


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables for ``vectors`` vectors.

    A bit per doubling keeps unrelated vectors per bucket constant. Two vectors
    at angle a agree on a bit with probability 1 - a/pi, which gives the tables
    needed to find a pair exactly at ``cosine`` with probability ``recall``.
    """
    bits = max(8, math.ceil(math.log2(max(2, vectors))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


class Hyperplanes:
    """The same random planes in every task, drawn anew from the seed for each vector length."""

    def __init__(self, bits: int, tables: int, seed: int):
        self.bits, self.tables, self.seed = bits, tables, seed
        self.planes: dict[int, np.ndarray] = {}

    def hashes(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vector's sketch as two numbers, and per table the sides of its planes as the bits of a number."""
        if len(unit) not in self.planes:
            rng = np.random.default_rng([self.seed, len(unit)])
            self.planes[len(unit)] = rng.normal(size=(SKETCH_BITS + self.tables * self.bits, len(unit)))
        sides = self.planes[len(unit)] @ unit > 0
        codes = sides[SKETCH_BITS:].reshape(self.tables, self.bits) @ (1 << np.arange(self.bits, dtype=np.int64))
        return np.packbits(sides[:SKETCH_BITS]).view(np.int64), codes


def _unit(vector: np.ndarray) -> np.ndarray:
    """The vector at length 1, in double precision and without overflow."""
    x = vector.astype(float)
    x /= np.abs(x).max()
    return x / np.linalg.norm(x)


def _hashed(classes: DataFrame, planes: Hyperplanes) -> DataFrame:
    """One row per vector and table with its bucket and the vector's sketch, but not the vector."""
    names = ["size", "hash_table", "code", "node", "sketch_a", "sketch_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = planes.tables
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            vectors = [np.array(v.as_py()) for v in batch.column(1)]
            sketches, codes = zip(*(planes.hashes(_unit(v)) for v in vectors))
            sketches = np.repeat(np.array(sketches), tables, axis=0)
            columns = [np.repeat(np.array([len(v) for v in vectors], np.int32), tables),
                       np.tile(np.arange(tables, dtype=np.int32), len(batch)), np.concatenate(codes),
                       np.repeat(batch.column(0).to_numpy(), tables), sketches[:, 0], sketches[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return classes.select("node", "embedding").mapInArrow(
        run, "size int, hash_table int, code long, node long, sketch_a long, sketch_b long")


def _blocks(spark: SparkSession, hashed: DataFrame) -> DataFrame:
    """Put each bucket's rows together, those of a large one as pairs of blocks.

    Each pair of vectors of a bucket meets in exactly one pair of blocks. The
    list of large buckets is written first, so that Spark knows its size and
    needs no shuffle to join it when it is short.
    """
    bucket = ["size", "hash_table", "code"]
    large = written(spark, hashed.groupBy(bucket).count().where(F.col("count") > BLOCK_VECTORS), "large-buckets")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_VECTORS), F.lit(1)).cast("int")
    return (hashed.join(large, bucket, "left")
            .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(*bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "own", "node", "sketch_a", "sketch_b"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows, cut between groups only, with the places where groups start and the last one ends."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if len(rows):
            keys = np.array([rows[name].to_numpy() for name in GROUP])
            starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts
            rest = rows.slice(starts[-1])
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _with_partner(rows: pa.Table, bounds: np.ndarray, limit: int) -> np.ndarray:
    """Whether each row's group has another whose sketch differs in at most ``limit`` bits."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    sketches = [rows[name].to_numpy().view(np.uint64) for name in ("sketch_a", "sketch_b")]
    own, low, high = (rows[name].to_numpy() for name in ("own", "low", "high"))
    found = np.zeros(len(rows), bool)
    left, step = np.arange(len(rows)), 1
    while len(left := left[left + step < ends[left]]):
        right = left + step
        differing = sum(np.bitwise_count(s[left] ^ s[right]) for s in sketches)
        close = (differing <= limit) & ((low[left] == high[left]) | (own[left] != own[right]))
        found[left[close]] = found[right[close]] = True
        step += 1
    return found


def _candidates(blocks: DataFrame, limit: int) -> DataFrame:
    """The rows that have a partner in their pair of blocks by their sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_groups(batches):
            kept = rows.filter(pa.array(_with_partner(rows, bounds, limit)))
            yield from kept.select([*GROUP, "own", "node"]).to_batches()

    return (blocks.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(
        run, "size int, hash_table int, code long, low int, high int, own int, node long"))


def _compare(rows: pa.Table, cosine: float, planes: Hyperplanes) -> list[np.ndarray]:
    """Links within one pair of blocks: node, smallest node its links reach here, and vectors linked.

    A pair that shares a bucket in an earlier table was counted there.
    """
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    units = np.array([_unit(v) for v in vectors])
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    nodes, copies, own = (rows[name].to_numpy() for name in ("node", "copies", "own"))
    if rows["low"][0] != rows["high"][0]:
        near &= own[:, None] != own
    linking = np.flatnonzero(near.any(axis=1))
    if not len(linking):
        return [linking] * 3
    near, nodes = near[np.ix_(linking, linking)], nodes[linking]
    codes = np.array([planes.hashes(units[i])[1] for i in linking])
    new = near.copy()
    for t in range(rows["hash_table"][0].as_py()):
        new &= codes[:, None, t] != codes[None, :, t]
    reached, before = nodes, None
    while before is None or (reached != before).any():
        before = reached
        reached = np.minimum(before, np.where(near, before, before.max()).min(axis=1))
    return [nodes, reached, new @ copies[linking]]


def _links(candidates: DataFrame, classes: DataFrame, cosine: float, planes: Hyperplanes) -> DataFrame:
    """``node``, ``reached`` and ``linked`` from every pair of blocks; only candidates' vectors are sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_groups(batches):
            found = [_compare(rows.slice(start, end - start), cosine, planes)
                     for start, end in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)],
                                             ["node", "reached", "linked"])

    return (candidates.join(classes.select("node", "copies", "embedding"), "node")
            .repartition(*GROUP).sortWithinPartitions(*GROUP)
            .mapInArrow(run, "node long, reached long, linked long"))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.95,
                           recall: float = 0.98, seed: int = 11) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group what links connect.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id that links
    reach, itself included) and ``kept`` (whether that is its own). Every link
    is checked in double precision; a pair at exactly ``cosine`` is found with
    probability ``recall``, closer ones more surely.

    Equal vectors are one class: they link with each other and share all other
    links. Vectors that are null, empty, zero or hold null or non-finite parts
    link with nothing, nor do vectors of different lengths. An empty table gives
    no rows. Columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    keyed = vectors.select(F.col("vec_id").cast("long"), vector, usable.alias("usable")).withColumns(
        {"key": F.xxhash64(F.lit(1), "embedding"), "check": F.xxhash64(F.lit(2), "embedding")})
    classes = written(spark, keyed.where("usable").groupBy("key", "check").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding")), "vectors")
    planes = Hyperplanes(*table_sizes(classes.count(), cosine, recall), seed)
    hashed = written(spark, _hashed(classes, planes), "vector-buckets")
    candidates = _candidates(_blocks(spark, hashed), sketch_limit(cosine))
    links = _links(candidates, classes, cosine, planes)
    found = written(spark, links, "vector-links")
    groups = connected_components(spark, found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    totals = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    labelled = (classes.drop("embedding").join(totals, "node", "left").join(groups, "node", "left")
                .select("key", "check", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    joined = keyed.where("usable").select("vec_id", "key", "check").join(labelled, ["key", "check"]).select(
        "vec_id", "n_links", "component_id")
    alone = keyed.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
