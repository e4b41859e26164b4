import math
import random

from almanac.llm import language_id
from tests.llm.odd_rows import SCHEMA, documents


def test_held_out_accuracy_and_odd_texts(spark):
    df = spark.createDataFrame(documents(400), SCHEMA)
    model = language_id.learn_languages(df.where("doc_id % 4 != 2"), per_language=80)
    found = {r.doc_id: r for r in language_id.identify_languages(spark, df, model).collect()}
    truth = {r[0]: r for r in documents(400)}
    assert set(found) == set(truth)
    held_out = [i for i in range(400) if i % 4 == 2]
    assert sum(found[i].lang_pred == truth[i][2] for i in held_out) >= 0.97 * len(held_out)
    assert not any(found[i].rejected for i in range(400))
    for i, row in truth.items():
        if not any(c.isalpha() for c in row[1] or ""):
            assert (found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True)
        else:
            assert found[i].lang_pred in ("en", "de", "fr") and 0 <= found[i].score <= 1


def test_far_texts_are_rejected(spark):
    df = spark.createDataFrame(documents(200), SCHEMA)
    greek = spark.createDataFrame([(1, "Ελληνικό κείμενο χωρίς άλλα γράμματα μέσα του")], "doc_id long, text string")
    assert language_id.identify_languages(spark, greek, language_id.learn_languages(df)).first().rejected


def test_texts_of_any_length_in_unknown_languages_are_rejected(spark):
    rng = random.Random(4)
    df = spark.createDataFrame(documents(200), SCHEMA)
    letters = ["αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщ", "abcdefghijklmnopqrstuvwxyz"]
    # Words made up of random letters.
    texts = [" ".join("".join(rng.choices(own, k=rng.randrange(2, 10))) for _ in range(words))
             for own in letters for words in (50, 500, 5000)]
    unknown = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_id.identify_languages(spark, unknown, language_id.learn_languages(df)).collect()
    assert len(found) == 9 and all(r.rejected for r in found)


def test_nothing_learnt_and_empty_table(spark):
    df = spark.createDataFrame(documents(5), SCHEMA)
    model = language_id.learn_languages(df.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(spark, df, model).collect()} == {"und"}
    assert language_id.identify_languages(spark, df.limit(0), model).count() == 0


def test_prediction_is_the_nearest_centroid(spark):
    """Weights and cosines by plain loops over all texts and centroids."""
    rows = documents(90)
    df = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn_languages(df, per_language=10)
    texts = [r[1] for r in rows if r[1] is not None and r[2] is not None]
    slots = [{i for i, n in enumerate(language_id.trigram_counts(t).tolist()) if n} for t in texts]
    for slot in range(0, language_id.DIMENSIONS, 37):
        held = sum(slot in s for s in slots)
        assert math.isclose(model.idf[slot], math.log((1 + len(texts)) / (1 + held)) + 1, rel_tol=1e-5)
    found = {r.doc_id: r for r in language_id.identify_languages(spark, df, model).collect()}
    for i, text, *_ in rows:
        if any(c.isalpha() for c in text or ""):
            counts = language_id.trigram_counts(text).tolist()
            weights = {s: math.sqrt(n) * float(model.idf[s]) for s, n in enumerate(counts) if n}
            length = math.sqrt(sum(w * w for w in weights.values()))
            cosines = [sum(w * float(v[s]) for s, w in weights.items()) / length for v in model.vectors]
            best = max(cosines)
            assert math.isclose(found[i].score, best, rel_tol=1e-4)
            near = {model.languages[k] for k, c in enumerate(cosines) if c > best - 1e-5}
            assert found[i].lang_pred in near
