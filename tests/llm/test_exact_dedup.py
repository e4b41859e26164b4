import hashlib
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from almanac.llm import exact_dedup
from tests.llm.odd_rows import SCHEMA, documents


def grouped(rows):
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append(row)
    want = {}
    for text, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        want |= {r[0]: (keep, len(members), r[0] == keep, digest) for r in members}
    return want


@pytest.mark.parametrize("historic", [None, "doc_id < 1008", "false", "true", "null"])
def test_groups_equal_plain_python(spark, historic):
    rows = documents() + [(2000 + i, "hot copy" + " " * (i % 3), "en", "s0", 1, None) for i in range(300)]
    found = exact_dedup.exact_duplicates(spark, spark.createDataFrame(rows, SCHEMA),
                                         historic and F.expr(historic).cast("boolean")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == grouped(rows)
    assert len(found) == len(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b", None, None, None, None)] * 2 + [(2, "ab", None, None, None, None)]
    found = exact_dedup.exact_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [(1, 1, 3, True)] * 2 + [(2, 1, 3, False)]
    assert exact_dedup.exact_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_hash_is_minimal_and_perfect():
    n = 3000
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(n)]
    numbers = [[int.from_bytes(d[4 * k:4 * k + 4], "big") % exact_dedup.PRIME for k in range(5)] for d in digests]
    shard = pd.DataFrame(numbers, columns=["shard", "bucket", "x", "y", "z"]).assign(
        shard=0, digest=digests, best=None, copies=2)
    shard["bucket"] %= 1000
    placed = exact_dedup.place_shard(shard)
    assert sorted(placed.slot) == list(range(n))
    for row, keys in zip(placed.itertuples(), numbers):
        slot = -row.seed - 1 if row.seed < 0 else exact_dedup.slot_of(*keys[2:], row.seed, n)
        assert slot == row.slot


def test_nonmembers_are_not_found(spark):
    keys = exact_dedup.digest_keys(spark.createDataFrame(documents(), SCHEMA), F.col("doc_id") < 50)
    history = exact_dedup.winners(keys.where("historic"), "digest")
    found = exact_dedup.look_up(keys, *exact_dedup.build_index(spark, history)).collect()
    known = {r.digest for r in history.collect()}
    assert len(found) == keys.count()
    assert all((r.slot is not None) == (r.digest in known) for r in found)
