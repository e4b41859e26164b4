from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from almanac.llm import queries, ranked_search
from tests.conftest import data_dir


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plainly(documents, items, most):
    """Every document scored for every item, one term at a time, in plain integers."""
    counted = [(i, Counter(terms(t))) for i, t in documents]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(term for _, c, _ in counted for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    found = set()
    for item, own in wanted.items():
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) *
                        (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_for_every_item(spark, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(data_dir(folder) + "/benchmark.parquet").select("item_id", "text").collect()
    found = queries.ranked_documents(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in found} == plainly(docs, items, 50) and len({tuple(r)[:2] for r in found}) == len(found)


@pytest.mark.parametrize("block", [50_000, 3])
def test_odd_documents_and_queries(spark, monkeypatch, block):
    """Made-up rows: nulls, ties, repeated ids and items, no common term, tiny blocks and accumulators."""
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked_search, "HELD", 40)
    rng = random.Random(7)
    words = ["Ab", "ab", "c1", "é", "É", "日本", "x", "the", "-", "\n", "q"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 9))), i) for i in range(150)]
    docs += [(500 + i, "ab ab x", 0) for i in range(12)] + [(None, "ab x", 0), (900, None, 0), (901, "c1 " * 5000, 0)]
    items = [(1, "ab x the", 0), (2, "the AB x c1", 0), (3, None, 0), (4, "!!", 0), (5, "unknown", 0), (6, "é É", 0),
             (6, "q", 0), (7, "ab x the", 0), (8, "x", 0), (-9, "日本 x ab", 0)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, score long")
    wanted = spark.createDataFrame(items, "item_id long, text string, rank long")
    found = ranked_search.rank_documents(spark, documents, wanted, 10).collect()
    assert {tuple(r) for r in found} == plainly([d[:2] for d in docs], [i[:2] for i in items], 10)
    twice = spark.createDataFrame([(1, "ab"), (1, "ab"), (2, "x")], "doc_id long, text string")
    assert [r.doc_id for r in ranked_search.rank_documents(spark, twice, wanted.where("item_id = 1")).collect()
            if r.item_id == 1].count(1) == 2
    for none in (ranked_search.rank_documents(spark, documents.limit(0), wanted),
                 ranked_search.rank_documents(spark, documents, wanted.limit(0))):
        assert none.collect() == [] and none.columns == ["item_id", "rank", "doc_id", "score"]


def test_shared_term_sets_add_up_to_the_queries():
    rng = random.Random(3)
    for _ in range(60):
        common = rng.sample(range(30), 9)
        asked = [set(rng.sample(common, rng.randrange(1, 9))) | set(rng.sample(range(30), rng.randrange(3)))
                 for _ in range(rng.randrange(1, 12))]
        names = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
        asked = [{names[t] for t in q} for q in asked]
        plan = ranked_search.share(asked, len(names))
        held = [set() for _ in range(plan.nodes)]
        for term, node in enumerate(plan.node_of_term):
            held[node].add(term)
        first = plan.nodes - len(plan.joined)
        for start, end in zip(plan.levels, plan.levels[1:]):
            for k in range(start, end):
                a, b = plan.joined[k]
                assert max(a, b) < first + start and not held[a] & held[b]  # ready before, and no term twice
                held[first + k] = held[a] | held[b]
        assert plan.levels[-1] == len(plan.joined)
        assert [held[n] for n in plan.node_of_query] == asked
        assert len(plan.joined) <= sum(len(q) - 1 for q in asked)
