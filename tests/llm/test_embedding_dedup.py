import math

import numpy as np

from almanac.llm import embedding_dedup
from tests.llm.test_simhash import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)  # the close group takes several blocks
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=12) for _ in range(150)]
    vectors += [vectors[0] + rng.normal(size=12) * 0.05 for _ in range(60)] + [vectors[1]] * 5 + [vectors[2] * 3]
    vectors = [np.float32(v).tolist() for v in vectors]
    odd = [None, [], [0.0] * 12, [math.nan] + [1.0] * 11, [math.inf] * 12, [None] + [1.0] * 11, [1.0] * 5, [1.0] * 12]
    rows = [(i, v, None, "x") for i, v in enumerate(vectors + odd)]
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v in enumerate(vectors)}
    linked = [(a, b) for a in units for b in units if a < b and units[a] @ units[b] >= 0.95]
    groups = smallest_reachable(range(len(rows)), linked)
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark, df, recall=0.9999).collect()}
    assert len(found) == len(rows)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert all(r.kept == (i == groups[i]) for i, r in found.items())
    counts = [sum(i in pair for pair in linked) for i in range(len(rows))]
    missed = sum(counts) - sum(r.n_links for r in found.values())
    assert 0 <= missed <= 0.01 * sum(counts)
    assert all(found[i].n_links <= n for i, n in enumerate(counts))


def test_empty_table(spark):
    assert embedding_dedup.near_duplicate_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_limit_are_found_by_default(spark):
    rng = np.random.default_rng(8)
    pairs = 400
    rows = []
    for i in range(pairs):  # two vectors whose cosine is just above 0.95
        a, b = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.9501 * a + math.sqrt(1 - 0.9501 ** 2) * b).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(spark, df).collect()
    linked = sum(r.n_links for r in found)
    assert all(r.component_id in (r.vec_id, r.vec_id - r.vec_id % 2) for r in found)
    assert 0.95 * 2 * pairs <= linked <= 2 * pairs
