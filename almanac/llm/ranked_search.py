"""The best matching documents for many queries at once, by a ranking of shared terms.

Queries share terms, and whole sets of them. Each such set is scored once per
document, and every query's score is put together from the sets it consists of.
The sets form a graph: terms that occur in exactly the same queries are one node,
and two nodes that several queries share are joined into a further one.

Documents are read once for the terms that any query has, and once more, in that
short form, to be scored. Each task keeps its best documents for every query, so
few rows are left to be ranked together.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.batches import cut
from almanac.llm.scratch import written

#: ASCII characters that are neither letters nor digits separate terms; A-Z are lower-cased.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries are taken up in blocks of about so many terms, which bounds what every task is sent.
BLOCK_TERMS = 50_000
#: Accumulators that a task holds at once.
HELD = 1 << 22
#: Tasks' best documents are first ranked in so many parts of a query.
PARTS = 64
#: Stands for a null document id, which comes last among equal scores.
NO_ID = (1 << 63) - 1


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


class Sharing(NamedTuple):
    """How to score all queries of a block together.

    Nodes are numbered: first those of ``node_of_term``, then each pair of nodes
    in ``joined``, whose score is the sum of both. ``levels`` splits the pairs
    into runs that don't depend on each other. A query's score is its node's.
    """

    node_of_term: np.ndarray
    joined: np.ndarray
    levels: list[int]
    node_of_query: np.ndarray

    @property
    def nodes(self) -> int:
        return int(self.node_of_term.max(initial=-1)) + 1 + len(self.joined)


def share(queries: Sequence[set[int]], terms: int) -> Sharing:
    """Find the term sets that queries share, the most shared ones first.

    ``queries`` hold numbers below ``terms``; each has at least one, and each
    number is in at least one query.
    """
    holders: list[list[int]] = [[] for _ in range(terms)]
    for q, held in enumerate(queries):
        for term in held:
            holders[term].append(q)
    classes: dict[tuple[int, ...], int] = {}
    node_of_term = np.array([classes.setdefault(tuple(h), len(classes)) for h in holders], np.int64)
    parts = [{int(node_of_term[t]) for t in held} for held in queries]
    sharing: defaultdict[tuple[int, int], set[int]] = defaultdict(set)
    for q, held in enumerate(parts):
        for pair in combinations(sorted(held), 2):
            sharing[pair].add(q)
    heap = [(-len(qs), pair) for pair, qs in sharing.items() if len(qs) > 1]
    heapq.heapify(heap)
    joined: list[tuple[int, int]] = []

    def join(pair: tuple[int, int], users: set[int]) -> int:
        node = len(classes) + len(joined)
        joined.append(pair)
        for q in users:
            parts[q] -= set(pair)
            parts[q].add(node)
        return node

    while heap:
        count, pair = heapq.heappop(heap)
        users = {q for q in sharing[pair] if parts[q].issuperset(pair)}
        if len(users) < 2:
            continue
        if len(users) < -count:  # others took some of its queries meanwhile
            heapq.heappush(heap, (-len(users), pair))
            continue
        node = join(pair, users)
        beside = Counter(other for q in users for other in parts[q] if other != node)
        for other, n in beside.items():
            if n > 1:
                sharing[other, node] = {q for q in users if other in parts[q]}
                heapq.heappush(heap, (-n, (other, node)))
    for q, held in enumerate(parts):  # what is left belongs to one query alone
        while len(held) > 1:
            a, b, *_ = sorted(held)
            join((a, b), {q})
            held = parts[q]
    # Put the pairs in an order in which all of a level can be added up at once.
    depth = [0] * len(classes)
    for a, b in joined:
        depth.append(1 + max(depth[a], depth[b]))
    order = sorted(range(len(depth)), key=lambda n: (depth[n], n))
    place = {n: i for i, n in enumerate(order)}
    pairs = np.array([[place[a], place[b]] for a, b in (joined[n - len(classes)] for n in order[len(classes):])],
                     np.int64).reshape(-1, 2)
    sizes = Counter(d for d in depth if d)
    levels = np.cumsum([0, *[sizes[d] for d in sorted(sizes)]]).tolist()
    return Sharing(node_of_term, pairs, levels, np.array([place[next(iter(held))] for held in parts], np.int64))


def count_terms(spark: SparkSession, documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which ``terms`` of the vocabulary it has how often (``counts``)."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up, size = shared.value.get, len(shared.value)
        for batch in cut(batches, 1, 4096):
            words = [terms_of(text.as_py()) for text in batch.column(1)]
            lengths = np.array([len(w) for w in words], np.int64)
            codes = np.concatenate([np.fromiter(map(look_up, w, repeat(-1)), np.int64, len(w)) for w in words])
            row = np.repeat(np.arange(len(words)), lengths)[codes >= 0]
            found, counts = np.unique(row * size + codes[codes >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(found, np.arange(len(words) + 1) * size).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths),
                 pa.ListArray.from_arrays(offsets, pa.array((found % max(1, size)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))],
                ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<long>")


def documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs, added up in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        known = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(held[known])], ["term", "documents"])

    found = np.zeros(terms, np.int64)
    for term, n in counted.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(
            F.sum("documents")).collect():
        found[term] = n
    return found


class Best:
    """The best documents of every query so far, in a task."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * queries
        self.least = np.ones(queries, np.int64)  # lower scores can't get in any more

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per query and a column per document."""
        possible = scores >= self.least[:, None]
        for q in np.flatnonzero(possible.any(axis=1)):
            new = possible[q]
            own_ids = np.concatenate([self.found[q][0], ids[new]])
            own_scores = np.concatenate([self.found[q][1], scores[q, new]])
            top = np.lexsort((own_ids, -own_scores))[:self.most]
            self.found[q] = own_ids[top], own_scores[top]
            if len(top) == self.most:
                self.least[q] = own_scores[top[-1]]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score."""
        query = np.repeat(np.arange(len(self.found)), [len(ids) for ids, _ in self.found])
        return query, *[np.concatenate([f[i] for f in self.found]) for i in (0, 1)]


def score_terms(spark: SparkSession, counted: DataFrame, sharing: Sharing, weights: np.ndarray, documents: int,
                length: int, most: int) -> DataFrame:
    """Each task's best documents: ``query`` (its number), ``doc_id`` and ``score``."""
    shared = spark.sparkContext.broadcast((sharing, weights))

    def accumulated(batch: pa.RecordBatch) -> np.ndarray:
        """The score of every node (rows) for every document (columns)."""
        plan, weight = shared.value
        terms = batch.column(2).flatten().to_numpy()
        tf = batch.column(3).flatten().to_numpy()
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(2)).to_numpy())
        m = 50 + 50 * batch.column(1).to_numpy() * documents // length
        held = np.zeros((plan.nodes, len(batch)), np.int64)
        np.add.at(held, (plan.node_of_term[terms], row), weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row])))
        first = plan.nodes - len(plan.joined)
        for start, end in zip(plan.levels, plan.levels[1:]):
            held[first + start:first + end] = held[plan.joined[start:end, 0]] + held[plan.joined[start:end, 1]]
        return held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value[0]
        best, rows = Best(len(plan.node_of_query), most), max(1, HELD // plan.nodes)
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                ids = pc.fill_null(part.column(0), NO_ID).to_numpy()
                best.add(ids, accumulated(part)[plan.node_of_query])
        query, ids, scores = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         ["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def _ranked_block(spark: SparkSession, documents: DataFrame, queries: DataFrame, most: int) -> DataFrame | None:
    """The best documents of one block of queries, or None if these or the documents have no term."""
    held: defaultdict[object, set[bytes]] = defaultdict(set)
    for item, text in queries.select("item_id", "text").collect():
        held[item].update(terms_of(text))
    items = [(item, terms) for item, terms in held.items() if terms]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*[terms for _, terms in items])))}
    if not vocabulary:
        return None
    counted = written(spark, count_terms(spark, documents, vocabulary), "term-counts")
    total, length = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not total:
        return None
    found = documents_with(counted, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in found.tolist()], np.int64)
    sharing = share([{vocabulary[t] for t in terms} for _, terms in items], len(vocabulary))
    scored = score_terms(spark, counted, sharing, weights, total, length, most)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    part = F.pmod(F.spark_partition_id(), F.lit(PARTS))
    firsts = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("rank") <= most)
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(items)],
                                  f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents that score highest for each query.

    ``queries`` has ``item_id`` and ``text``. Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``, which is above 0. The smaller id comes first at
    equal scores, a null id last.

    A term counts the more, the fewer documents have it and the shorter these
    are; a term that is repeated in the document counts somewhat more, one that
    is repeated in the query does not. Null and empty texts have no terms.
    Queries with the same ``item_id`` are one query. Repeated documents are
    ranked each. Empty tables give no rows, and further columns are ignored.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 6 / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = [_ranked_block(spark, documents, queries.where(block == k), most) for k in range(blocks)]
    item_type = queries.schema["item_id"].dataType.simpleString()
    none = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, [r for r in ranked if r is not None] or [none])
