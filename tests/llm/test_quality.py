import numpy as np

from almanac.llm import quality
from tests.llm.odd_rows import SCHEMA, documents


def test_linear_time_score_equals_all_pairs():
    rng = np.random.default_rng(9)
    rows = rng.normal(size=(4, quality.FEATURES)) * (rng.random((4, quality.FEATURES)) < 0.01)
    machine = quality.Machine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 3)) * 0.1)
    for row, score in zip(rows, quality.scores(machine, rows)):
        used = np.flatnonzero(row)
        margin = 0.3 + row @ machine.weights + sum(
            machine.factors[i] @ machine.factors[j] * row[i] * row[j] for i in used for j in used if i < j)
        assert np.isclose(score, 1 / (1 + np.exp(-margin)))


def test_held_out_accuracy(spark):
    # Invented labels: texts in capitals or of a repeated word are bad.
    rows, labels = [], []
    for i, row in enumerate(documents(600)):
        bad = i % 5 == 0 and i < 600
        text = (row[1].upper() if i % 2 else row[1].split()[0] + " ") * (1 if i % 2 else 50) if bad else row[1]
        rows.append((row[0], text, *row[2:]))
        labels += [(row[0], int(not bad), 0)] if i < 600 else []
    df = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    machine = quality.learn_quality(df, known.where("doc_id % 3 != 0"), per_label=200)
    found = {r.doc_id: r for r in quality.score_quality(spark, df, machine).collect()}
    held_out = [x for x in labels if x[0] % 3 == 0]
    assert sum(found[d].predicted == q for d, q, _ in held_out) >= 0.97 * len(held_out)
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())


def test_no_labels_and_empty_table(spark):
    df = spark.createDataFrame(documents(5), SCHEMA)
    machine = quality.learn_quality(df, spark.createDataFrame([], "doc_id long, quality int"))
    assert {round(r.score, 2) for r in quality.score_quality(spark, df, machine).collect()} == {0.5}
    assert quality.score_quality(spark, df.limit(0), machine).count() == 0


def test_metadata_counts(spark):
    """Invented labels that only the metadata tells: big or missing sizes are bad, in texts that are alike."""
    sizes = [10, 12, None, 5000, 15, None, 7000, 9]
    rows = [(i, "the same words in every text", sizes[i % 8], "a" if i % 3 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, kind string")
    known = spark.createDataFrame([(i, int((sizes[i % 8] or 9999) < 100)) for i in range(300)], "doc_id long, quality int")
    machine = quality.learn_quality(df, known, metadata=["quality", "kind"])
    found = {r.doc_id: r.predicted for r in quality.score_quality(spark, df, machine).collect()}
    assert all(found[i] == int((sizes[i % 8] or 9999) < 100) for i in range(400))
    without = {r.score for r in quality.score_quality(spark, df, quality.learn_quality(df, known)).collect()}
    assert len(without) == 1
