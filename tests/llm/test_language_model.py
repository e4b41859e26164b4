import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import language_model, recurrent
from tests.llm.odd_rows import SCHEMA, documents


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 2000)  # so that some tokens are rare
    rows = documents(600)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", F.col("doc_id") % 7 == 2)
    found = {r.doc_id: r for r in language_model.score_documents(spark, df, "held_out").collect()}
    split = {r[0]: (r[1] or "").encode().lower().split() + [b""] for r in rows}
    counts = Counter(w for d, words in split.items() if d % 7 != 2 for w in words)
    total = sum(counts.values())
    for d, words in split.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[d].base_score == pytest.approx(base)
        assert (found[d].n_tokens, found[d].n_known) == (len(words), sum(w in counts for w in words))
        assert found[d].train_tokens == total and found[d].held_out == (d % 7 == 2)
    held_out = [found[i] for i in range(600) if i % 7 == 2]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_the_network_reads_every_document_once(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    repeated = df.union(df.limit(1)).union(df.limit(1).select(F.lit(None).cast("long"), F.lit("no id")))
    read = Counter(r.text for part in language_model.training_parts(repeated) for r in part.collect())
    assert read == Counter(r.text for r in repeated.collect())


def test_nothing_learnt_and_empty_table(spark):
    df = spark.createDataFrame(documents(5), SCHEMA).withColumn("held_out", F.lit(True))
    assert all(r.base_score == 0 and r.n_known == 0 and math.isfinite(r.score)
               for r in language_model.score_documents(spark, df, "held_out").collect())
    assert language_model.score_documents(spark, df.limit(0), "held_out").count() == 0


def small_corpus(seed=10, count=40):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 60, count)
    return rng.integers(0, 90, lengths.sum()), lengths


def test_windows_cover_every_token_once_and_in_order():
    _, lengths = small_corpus()
    starts, seen = set(np.cumsum(lengths) - lengths), []
    last = {}
    for position, first, live in recurrent.windows(lengths, lanes=7, steps=9):
        for column, lane in enumerate(live):
            for p, new in zip(position[:, column].tolist(), first[:, column]):
                if p >= 0:
                    assert new == (p in starts) and (new or last[lane] == p - 1)
                    last[lane] = p
                    seen.append(p)
    assert sorted(seen) == list(range(lengths.sum()))


def test_state_carries_over_and_probabilities_sum_to_one():
    tokens, lengths = small_corpus()
    model = recurrent.new_model(np.bincount(tokens, minlength=recurrent.VOCABULARY) + 1.0)
    recurrent.train(model, tokens, lengths, 0, lanes=5, steps=7)
    whole = recurrent.token_log_probabilities(model, tokens, lengths, 0, lanes=3, steps=100)
    assert np.allclose(whole, recurrent.token_log_probabilities(model, tokens, lengths, 0, lanes=8, steps=5), atol=1e-4)
    every = np.arange(recurrent.VOCABULARY)
    ends = np.column_stack([np.full(len(every), 3), np.full(len(every), 8), every]).ravel()
    logs = recurrent.token_log_probabilities(model, ends, [3] * len(every), 0)[2::3]
    assert np.exp(logs.astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_training_fits_a_small_corpus():
    tokens, lengths = small_corpus(count=6)
    model = recurrent.new_model(np.bincount(tokens, minlength=recurrent.VOCABULARY) + 1.0)
    loss = lambda: -recurrent.token_log_probabilities(model, tokens, lengths, 0).mean()
    before = loss()
    for _ in range(60):
        recurrent.train(model, tokens, lengths, 0, lanes=6, steps=80)
    assert loss() < before - 0.5
