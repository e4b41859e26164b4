import random

import xxhash

from almanac.llm import simhash
from almanac.llm.components import connected_components
from tests.llm.odd_rows import SCHEMA, documents


def plain_fingerprint(text, size):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_groups_equal_all_pairs(spark):
    rows = documents()[:-1]
    marks = {r[0]: plain_fingerprint(r[1], 3) for r in rows}
    linked = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    want = smallest_reachable(marks, linked)
    found = simhash.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        d: (f"{m:016x}", want[d]) for d, m in marks.items()}


def test_long_text_in_chunks():
    text = documents()[-1][1]
    whole = simhash.fingerprint(text, 3)
    simhash.CHUNK, before = 1000, simhash.CHUNK
    try:
        assert simhash.fingerprint(text, 3) == whole == plain_fingerprint(text, 3)
    finally:
        simhash.CHUNK = before


def test_close_pairs_share_a_key(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 6) for p in prints[:60]]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash.close_fingerprints(spark.createDataFrame(signed, "node long, fingerprint long"), 3, 3).distinct()
    want = {(a, b) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == want


def test_components_of_paths_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 400)
    links = [(names[i], names[i + 1]) for i in range(100)] + [(names[150], n) for n in names[151:300]]
    links += [(names[300], names[300]), (names[310], names[311]), (names[311], names[310])]
    want = smallest_reachable({n for l in links for n in l}, links)
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: c for n, c in want.items() if n != c}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0
