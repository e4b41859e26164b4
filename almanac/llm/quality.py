"""Text quality by a factorisation machine.

A text is described by its hashed words, by what its layout looks like (length,
capitals, punctuation, repetition) and by what else is known about it. The model adds a weight per feature
and a product of short vectors per pair of features. The sum over all pairs is
half the difference between the square of the sum and the sum of the squares, so
scoring takes linear time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.sampling import class_sample

#: Slots for hashed words.
WORD_SLOTS = 2048
#: Upper edges of the classes that each layout measure falls into.
LAYOUT = {
    "words": (5, 20, 50, 100, 200, 500, 1000, 3000),
    "letters per word": (2, 3, 4, 5, 6, 7, 9, 12),
    "capital share": (0.01, 0.03, 0.06, 0.1, 0.2, 0.4, 0.7),
    "letter share": (0.3, 0.5, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85),
    "distinct word share": (0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9),
    "commonest word share": (0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.25, 0.5),
    "repeated neighbour share": (0.001, 0.01, 0.03, 0.1, 0.3, 0.6),
    "words per line": (2, 5, 10, 20, 40, 80),
    "words ending in a symbol": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8),
}
#: Slots for hashed values of metadata columns, the last features.
METADATA_SLOTS = 128
FEATURES = WORD_SLOTS + sum(len(edges) + 1 for edges in LAYOUT.values()) + METADATA_SLOTS


class Machine(NamedTuple):
    """Bias, weight per feature, short vector per feature, and the metadata columns it has learnt from."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()


def _metadata_slot(name: str, value: object) -> int:
    """Numbers fall into classes that double in width; null is a class of its own."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        value = math.copysign(math.frexp(value)[1], value) if math.isfinite(value) else "not finite"
    return FEATURES - METADATA_SLOTS + crc32(repr((name, value)).encode("utf-8", "surrogatepass")) % METADATA_SLOTS


def describe(text: str | None, metadata: Iterable[tuple[str, object]] = ()) -> np.ndarray:
    """The feature vector of a whole text and its metadata; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.lower().split()
    counts, n = Counter(words), max(1, len(words))
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small, wide = kinds[65:91].sum(), kinds[97:123].sum(), kinds[128:].sum()
    measures = (len(words), len(data) / n, capitals / max(1, capitals + small),
                (capitals + small + wide) / max(1, len(data)), len(counts) / n,
                max(counts.values(), default=0) / n,
                sum(map(bytes.__eq__, words, words[1:])) / n, n / (1 + data.count(b"\n")),
                sum(c for w, c in counts.items() if not (w[-1:].isalnum() or w[-1] > 127)) / n)
    row = np.zeros(FEATURES, np.float32)
    if words:
        slots = np.fromiter((crc32(w) % WORD_SLOTS for w in counts), np.int64, len(counts))
        hashed = np.bincount(slots, np.fromiter(counts.values(), float, len(counts)), WORD_SLOTS)
        row[:WORD_SLOTS] = hashed / np.linalg.norm(hashed)
    at = WORD_SLOTS
    for value, edges in zip(measures, LAYOUT.values()):
        row[at + np.searchsorted(edges, value, side="right")] = 1
        at += len(edges) + 1
    for name, value in metadata:
        row[_metadata_slot(name, value)] = 1
    return row


def _described(batch: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[np.ndarray]:
    """Feature vectors of a batch's rows, whose second column is the text and whose further ones are metadata."""
    for text, *values in zip(*batch.columns[1:]):
        yield describe(text.as_py(), zip(metadata, (v.as_py() for v in values)))


def scores(machine: Machine, rows: np.ndarray) -> np.ndarray:
    """Probability of the label 1 per row."""
    pairs = ((rows @ machine.factors) ** 2).sum(axis=1) - (rows ** 2) @ (machine.factors ** 2).sum(axis=1)
    margin = machine.bias + rows @ machine.weights + pairs / 2
    return 1 / (1 + np.exp(-np.clip(margin.astype(float), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, importance: np.ndarray, factors: int = 8, epochs: int = 30,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 1) -> Machine:
    """Fit by Adam on the weighted log loss. Without rows every text scores 0.5."""
    if not len(rows):
        return Machine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, factors), np.float32))
    rng = np.random.default_rng(seed)
    params = [np.zeros(1, np.float32), np.zeros(FEATURES, np.float32),
              rng.normal(0, 0.05, (FEATURES, factors)).astype(np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            x, step = rows[part], step + 1
            machine = Machine(float(params[0][0]), params[1], params[2])
            error = ((scores(machine, x) - labels[part]) * importance[part] / len(part)).astype(np.float32)
            summed = x @ params[2]
            slopes = [error.sum(keepdims=True), x.T @ error + decay * params[1],
                      x.T @ (error[:, None] * summed) - ((x ** 2).T @ error)[:, None] * params[2] + decay * params[2]]
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Machine(float(params[0][0]), params[1], params[2])


def _numbered(metadata: Sequence[str]) -> list[Column]:
    """The columns under names that can't clash with others."""
    return [F.col(name).alias(f"metadata_{i}") for i, name in enumerate(metadata)]


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 4000,
                  metadata: Sequence[str] = ()) -> Machine:
    """Fit on documents whose ``quality`` (0 or 1) ``labels`` holds by ``doc_id``.

    At most about ``per_label`` documents of each label are used, weighted back
    to the labels' true shares. That bounds the labels sent to every executor
    and the feature vectors, not texts, that the driver gets. Without labels
    every text scores 0.5. ``metadata`` names further columns of ``documents`` to
    learn from, of numbers or strings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [row.astype(np.float16).tobytes() for row in _described(batch, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["quality", "row"])

    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    shares = {r[0]: r[1] for r in labels.groupBy("quality").count().collect()}
    sample = class_sample(labels, "quality", "doc_id", per_label)
    known = F.struct("text", *_numbered(metadata)).alias("known")
    found = (documents.select("doc_id", known).join(F.broadcast(sample), "doc_id").select("quality", "known.*")
             .mapInArrow(run, "quality int, row binary").collect())
    found.sort()
    rows = np.array([np.frombuffer(r[1], np.float16) for r in found], np.float32).reshape(-1, FEATURES)
    y = np.array([r[0] for r in found], float)
    weight = {k: n / sum(shares.values()) / max(1e-9, (y == k).mean()) for k, n in shares.items()} if len(y) else {}
    return fit(rows, y, np.array([weight[int(k)] for k in y]))._replace(metadata=tuple(metadata))


def score_quality(spark: SparkSession, documents: DataFrame, machine: Machine,
                  threshold: float = 0.3) -> DataFrame:
    """Score every document's whole text.

    Returns ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from ``threshold`` on). Null and empty texts are scored as texts without
    words. Repeated rows get the same answer; an empty table gives no rows.
    The machine's metadata columns are read too, and all others ignored.
    """
    shared = spark.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found = scores(shared.value, np.array(list(_described(part, shared.value.metadata))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text", *_numbered(machine.metadata)).mapInArrow(
        run, "doc_id long, score double, predicted int")
