import functools
import re
import textwrap

from almanac.llm.license_scan import scan_licenses
from almanac.llm.license_templates import FULL_TEXTS, GPL_NOTICE, MIT, TEMPLATES
from tests.llm.odd_rows import SCHEMA, documents


@functools.cache
def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def plain(doc_id, text):
    lines = (text or "").split("\n")
    for number, unit in ([(0, text)] if len(lines) > 1 else []) + list(enumerate(lines, 1)):
        own = bigrams(unit)
        best = max((2 * len(own & t) / (len(own) + len(t)), name)
                   for name, t in ((name, bigrams(t)) for name, t in TEMPLATES))
        if best[0] >= 0.8:
            yield doc_id, number, best[1], best[0]


def test_matches_equal_all_comparisons(spark):
    added = ["prose before\nReleased under the MIT license\nprose after", MIT, MIT.replace("\n", " "),
             "LICENSED UNDER CC BY-NC 4.0!!", "licensed under cc by", "x " + MIT[:400], "\n\nReleased under MIT License."]
    rows = documents(40) + [(3000 + i, t, None, None, None, "x") for i, t in enumerate(added)]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == sorted(m for r in rows for m in plain(*r[:2]))
    assert found.where("doc_id = 3001 and line = 0 and license = 'MIT'").count() == 1
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices_within_longer_texts(spark):
    prose = " ".join(f"word{i} and" for i in range(400))
    wrapped = "\n".join(textwrap.wrap(" ".join(GPL_NOTICE.split()), 50))
    commented = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(MIT.split()), 60))
    added = [f"{prose}\n{wrapped}\n{prose}", f"/*\n{commented}\n */\n{prose}",
             "It is a small tool. Released under the MIT License. It runs anywhere.",
             f"{prose} {' '.join(MIT.split())} {prose}. Licensed under CC BY 4.0. {prose}", prose,
             f"{prose}\n{commented.replace('free of charge', 'gratis')}\n{prose}\n\n{wrapped}"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(added)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (0, 2, "GPL-3.0"), (1, 2, "MIT"), (2, 1, "MIT"), (3, 1, "CC-BY-4.0"), (3, 1, "MIT"),
        (5, 2, "MIT"), (5, 4 + commented.count("\n") + 1, "GPL-3.0")]
    assert all(r.dice == 1 for r in found if r.doc_id < 5)


def test_full_texts_alone_and_within_longer_texts(spark):
    prose = " ".join(f"word{i} and" for i in range(5000))
    rows = [(name, text) for name, text in FULL_TEXTS.items()]
    rows += [(f"{name} within", f"{prose}\n{text}\n{prose}") for name, text in rows]
    numbered = [(i, text) for i, (_, text) in enumerate(rows)]
    found = {(r.doc_id, r.line > 0, r.license)
             for r in scan_licenses(spark.createDataFrame(numbered, "doc_id long, text string")).collect()}
    assert len(FULL_TEXTS) >= 15
    for i, (name, _) in enumerate(rows):
        assert (i, name.endswith("within"), name.split()[0]) in found, name


def test_plan_has_no_python_and_no_shuffle(spark):
    plan = scan_licenses(spark.createDataFrame(documents(5), SCHEMA))._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Python" not in plan.replace("PythonRDD", "")
