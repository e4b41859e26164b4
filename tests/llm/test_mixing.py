import random

import pytest

from almanac.llm import mixing
from tests.llm.odd_rows import SCHEMA, documents


def test_targets_refill_what_small_sources_cannot_give():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.source_targets([10, 10], [1], 3.0, 2.0) == [20, 20]
    assert mixing.source_targets([], [1], 1.5, 2.0) == []


def test_flight_keeps_words_and_documents():
    rng = random.Random(4)
    sizes = sorted((float(int(rng.lognormvariate(5, 1.2))) for _ in range(500)), reverse=True)
    done = mixing.flight(sizes, [0.37] * 500, rng)
    assert sum(0 < p < 1 for p in done) <= 3
    assert sum(done) == pytest.approx(185)
    assert sum(p * s for p, s in zip(done, sizes)) == pytest.approx(0.37 * sum(sizes))


def test_each_document_is_as_likely_as_its_probability():
    counts = [0.0] * 12
    for seed in range(2000):
        taken = mixing.flight([float(s) for s in range(12, 0, -1)], [0.25] * 12, random.Random(seed))
        counts = [c + t for c, t in zip(counts, taken)]
    assert all(abs(c / 2000 - 0.25) < 0.05 for c in counts)


def test_mix_meets_targets_and_reruns_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 20)  # several levels
    monkeypatch.setattr(mixing, "FEWER", 4)
    rows = documents(800)[:-1]
    df = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(spark, df).collect()
    assert sorted(found) == sorted(mixing.mix_sources(spark, df.repartition(5)).collect())
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    source = {r[0]: r[3] for r in rows}
    for name in set(source.values()):
        own = [r for r in found if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(20, 0.02 * own[0].target)
        assert own[0].source_size == sum(r["size"] for r in own)
    assert all(r.taken == r["size"] * r.copies and 0 <= r.copies <= 2 for r in found)
    assert {r.doc_id: r["size"] for r in found} == {r[0]: len((r[1] or "").encode().split()) for r in rows}


def test_empty_table_and_empty_texts(spark):
    assert mixing.mix_sources(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, None, None, None, None), (2, "", None, "a", None, None)], SCHEMA)
    assert [r.taken for r in mixing.mix_sources(spark, blank).collect()] == [0, 0]
