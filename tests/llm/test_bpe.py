import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from almanac.llm import bpe
from tests.llm.odd_rows import SCHEMA, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def text():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_same_tokens_as_merging_in_order(text):
    own, library, rng = bpe.WordBpe(text), Tokenizer.from_file(PATH), random.Random(8)
    letters = ["ab", "aeinorst", "abcdefghijklmnopqrstuvwxyz", "éèüßñçæ", "0123 !?.'-s", "日本語한국어עברית"]
    for _ in range(3000):
        sample = "".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(40)))
        ids, back = expected(library, sample)
        assert own.encode(sample).tolist() == ids, sample
        assert own.decode(own.encode(sample)).decode() == back


def test_documents(spark, text):
    rows, library = documents(), Tokenizer.from_file(PATH)
    df = spark.createDataFrame(rows, SCHEMA)
    want = {r[0]: expected(library, r[1]) for r in rows}
    found = bpe.encode_documents(spark, df, text).collect()
    assert {r.doc_id: (list(r.ids), r.decoded.decode()) for r in found} == want
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {tuple(r) for r in bpe.encoding_digests(spark, df, text).collect()} == {
        (d, len(ids), digest(" ".join(map(str, ids))), digest(back)) for d, (ids, back) in want.items()}
    assert bpe.encode_documents(spark, df.limit(0), text).count() == 0
