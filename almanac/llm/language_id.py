"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and normalised.
Each language's training texts are clustered; a text gets the language of the
centroid with the highest cosine, and is rejected if that is hardly higher than
trigrams that only share slots by chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.sampling import class_sample

UNDETERMINED = "und"
#: Length of the hashed trigram vectors.
DIMENSIONS = 4096
#: Characters whose trigrams are counted at once.
CHUNK = 1 << 20
#: A known language's cosine is at least so many times the one that shared slots alone would give.
ABOVE_CHANCE = 1.5
_LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters count as a space.
_FOLDED = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


class Centroids(NamedTuple):
    """A fitted model: IDF weights, and unit centroids (rows) with their language."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of the lower-cased text's trigrams."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(DIMENSIONS, np.int64)
    for i in range(0, len(codes) - 2, CHUNK):
        c = codes[i:i + CHUNK + 2]
        c = np.where(c < 128, _FOLDED[np.minimum(c, 127)], c)
        mixed = c[:-2] * np.uint32(2654435761) + c[1:-1] * np.uint32(2246822519) + c[2:] * np.uint32(3266489917)
        counts += np.bincount((mixed ^ mixed >> np.uint32(15)) >> np.uint32(7) & np.uint32(DIMENSIONS - 1),
                              minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts.astype(np.float32)) * idf)


def slot_weights(texts: DataFrame) -> np.ndarray:
    """The IDF weight of each slot over all rows of ``text``, counted in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(DIMENSIONS + 1, np.int64)  # the last counts the texts
        for batch in batches:
            held[-1] += len(batch)
            for text in batch.column(0):
                held[:-1] += trigram_counts(text.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["slot", "texts"])

    held = np.zeros(DIMENSIONS + 1, np.int64)
    for slot, n in texts.select("text").mapInArrow(run, "slot long, texts long").groupBy("slot").agg(F.sum("texts")).collect():
        held[slot] = n
    return np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32) + np.float32(1)


def fit_centroids(counts: np.ndarray, languages: list[str], idf: np.ndarray, clusters: int, rounds: int = 10) -> Centroids:
    """Cluster each language's rows of ``counts`` by cosine."""
    rows, labels = _weighted(counts, idf), np.array(languages)
    vectors, names = [], []
    for language in sorted(set(languages)):
        own = rows[labels == language]
        # Start far apart: each next centre is the row least like those before it.
        centres = own.mean(axis=0, keepdims=True)
        while len(centres) < min(clusters, len(own)):
            centres = np.vstack([centres, own[(own @ _unit(centres).T).max(axis=1).argmin()]])
        for _ in range(rounds):
            nearest = (own @ _unit(centres).T).argmax(axis=1)
            centres = np.array([own[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                for k in range(len(centres))])
        vectors.append(_unit(centres))
        names += [language] * len(centres)
    return Centroids(idf, np.vstack(vectors).astype(np.float32) if vectors else np.zeros((0, DIMENSIONS), np.float32),
                     names)


def learn_languages(labelled: DataFrame, per_language: int = 600, clusters: int = 4) -> Centroids:
    """Fit centroids on ``doc_id``, ``text`` and ``lang`` of labelled documents.

    All texts count for the trigrams' weights. At most about ``per_language``
    texts of each language are clustered. Executors count their trigrams, so the
    driver gets vectors of fixed length, not texts.
    Rows without text or language are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.minimum(trigram_counts(t.as_py()), 65535).astype(np.uint16).tobytes()
                       for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["lang", "counts"])

    labelled = labelled.where("text is not null and lang is not null")
    sample = class_sample(labelled, "lang", "doc_id", per_language)
    rows = sample.select("lang", "text").mapInArrow(run, "lang string, counts binary").collect()
    rows.sort()
    counts = np.array([np.frombuffer(r[1], np.uint16) for r in rows]).reshape(-1, DIMENSIONS)
    return fit_centroids(counts, [r[0] for r in rows], slot_weights(labelled), clusters)


def identify_languages(spark: SparkSession, documents: DataFrame, model: Centroids,
                       nearest_allowed: float = 0.05) -> DataFrame:
    """Predict every document's language from its whole text.

    Returns ``doc_id``, ``lang_pred`` (the nearest centroid's language), ``score``
    (the cosine, 0 to 1) and ``rejected``: whether the cosine is below
    ``nearest_allowed`` or ``ABOVE_CHANCE`` times the one expected by chance. The
    latter grows with the slots a text fills, so that long texts in an unknown
    language are rejected too. A null text or one without a letter is ``und``,
    scores 0 and is rejected, as is everything when nothing was learnt. Repeated
    rows get the same answer; an empty table gives no rows. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, vectors, languages = shared.value
        # The mean cosine if a text's weights were dealt to random slots is its sum times this.
        by_chance = vectors.sum(axis=1) / DIMENSIONS
        for batch in batches:
            found, scores, rejected = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                if not text or not languages or not _LETTER.search(text):
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                weights = _weighted(trigram_counts(text)[None], idf)[0]
                cosines = vectors @ weights
                best = int(cosines.argmax())
                found.append(languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
                least = max(nearest_allowed, ABOVE_CHANCE * weights.sum() * by_chance[best])
                rejected.append(bool(cosines[best] < least))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
