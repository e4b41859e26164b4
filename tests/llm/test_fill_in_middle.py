from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from almanac.llm import fill_in_middle, queries
from tests.conftest import data_dir


def plainly(doc_id, text):
    """The same by a list of units and joins."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(units)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", text, None, None
    low, high = sorted([h1 % (n + 1), h2 % (n + 1)])
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 20:
        return n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_reordered_and_restored_on_odd_texts(spark):
    """Made-up texts: markers and pieces of them, no letters, other scripts, empty and long ones."""
    rng = random.Random(4)
    texts = [None, "", "a", "<P>", "x<M>y", "<", ">", "<<S", "S>P>M>", "\n \t", "été 😀 日本語", "word " * 30_000, "z" * 99_999]
    texts += ["".join(rng.choices("ab<>PSM 1é\n", k=rng.randrange(60))) for _ in range(600)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "twice", "x"), (3, "twice", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle.fill_in_middle(docs).withColumn(
        "restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted([tuple(r)[:6] for r in found], key=str) == sorted(
        [(i, *plainly(i, t or "")) for i, t, _ in rows], key=str)
    assert sorted([(r.doc_id, r.restored) for r in found], key=str) == sorted([(i, t or "") for i, t, _ in rows], key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_long_texts_are_matched_in_stretches(monkeypatch):
    text = "some words, then 12 more\n" * 40 + "a" * 100 + " end"
    whole = list(fill_in_middle.unit_ends(text))
    for stretch in (1, 7, 50, 999):
        monkeypatch.setattr(fill_in_middle, "STRETCH", stretch)
        assert list(fill_in_middle.unit_ends(text)) == whole


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    want = {}
    for r in docs:
        n, form, output, prefix, middle = plainly(r.doc_id, r.text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, r.text or "")]
        want[r.doc_id] = (r.doc_id, n, form, prefix, middle, *digests)
    found = queries.reordered_documents(spark, data_dir(folder)).collect()
    assert {r.doc_id: tuple(r) for r in found} == want and len(found) == len(docs)
