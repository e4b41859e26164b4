"""Licence notices in texts, found by comparing word bigrams with templates.

Everything is a built-in expression on the row itself: no join, no shuffle.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.license_templates import TEMPLATES

TEMPLATE_TYPE = ("array<struct<license: string, length: int, bigrams: array<string>, marks: array<string>, "
                 "places: array<int>, needed: int>>")


class Template(NamedTuple):
    """A licence text's bigrams, and the marks that every similar text has some of."""

    license: str
    length: int
    bigrams: list[str]
    marks: list[str]
    places: list[int]  # of the marks
    needed: int


def _template(name: str, text: str, slack: float) -> Template:
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    counts = Counter(pairs)
    # A similar text lacks at most so many bigrams. Long words are rare ones, so the longest are the marks.
    lacking = int(len(counts) * (1 - slack) + 1e-9)
    needed = max(1, min(len(counts) // 20, len(counts) - lacking))
    marks = sorted(counts, key=lambda b: (counts[b] > 1, -len(b), b))[:lacking + needed]
    return Template(name, len(pairs), sorted(counts), marks, [pairs.index(m) for m in marks], needed)


def _one_of(values: set[str]) -> str:
    """An SQL list; as columns, thousands of strings would be slow to plan."""
    return "(" + ", ".join(f"'{v}'" for v in sorted(values)) + ")"


def _worked_out(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later expressions use them."""
    # The optimizer would put a plain column's expression wherever it is used, also into lambdas. Outer, as it
    # would also work out an inner explode's input a second time in a filter.
    added = F.struct(*[value.alias(name) for name, value in columns.items()])
    kept = [F.col(c) for c in rows.columns]
    return rows.select(*kept, F.explode_outer(F.array(added)).alias("_added")).select(*kept, "_added.*")


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def _dice(shared: Column, template: Column, size: Column) -> Column:
    return 2.0 * shared / (F.size(template["bigrams"]) + size)


def _best(unit: Column, slack: float) -> Column:
    """The most similar template of a whole text or line."""
    size = F.size(unit)
    sized = F.filter("fitting", lambda t: (F.size(t["bigrams"]) >= size * slack) &
                     (size >= F.size(t["bigrams"]) * slack))
    return F.array_max(F.transform(sized, lambda t: F.struct(
        _dice(F.size(F.array_intersect(t["bigrams"], unit)), t, size).alias("dice"), t["license"].alias("license"))))


def _starts(template: Column) -> Column:
    """Where the template would start in the text, by each of its marks there."""
    marked = F.filter("marked", lambda m: F.array_contains(template["marks"], m["mark"]))
    return F.array_distinct(F.transform(marked, lambda m: m["place"] - F.element_at(
        template["places"], F.array_position(template["marks"], m["mark"]).cast("int"))))


def _overlap(p: Column, q: Column) -> Column:
    """Whether more than half of the shorter passage is in the other."""
    shorter = F.least(p["end"] - p["start"], q["end"] - q["start"])
    return 2 * (F.least(p["end"], q["end"]) - F.greatest(p["start"], q["start"])) > shorter


def scan_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  similarity: float = 0.8) -> DataFrame:
    """Find texts, lines and passages of texts that say nearly the same as a licence template.

    Case, punctuation and line breaks are ignored. Two sets of bigrams are
    compared by their Dice coefficient, which can reach ``similarity`` only if
    the text has some of the template's marks; all other texts are passed over.
    Passages have the length of their template and lie where a mark puts them;
    of those that overlap, the one that shares most bigrams counts.

    Returns a row per match: ``doc_id``, ``line`` (from 1, where a passage
    starts; 0 for the whole of a text of several lines), ``license`` of the most
    similar template and ``dice``. Of equally similar licences the last by name
    wins. A passage is left out if its text or line already matches that licence
    as a whole. Null and empty texts match nothing. Repeated rows give repeated
    matches; an empty table gives none. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    slack = similarity / (2 - similarity)
    known = [_template(name, text, slack) for name, text in templates]
    marks = {m for t in known for m in t.marks}
    models = F.from_json(F.lit(json.dumps([t._asdict() for t in known])), TEMPLATE_TYPE)

    # Nearly all texts have too few marks and end here.
    rows = _worked_out(documents.select("doc_id", "text"), words=F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    rows = _worked_out(rows, found=F.expr(
        f"array_distinct(filter(transform(words, (w, i) -> if(w in {_one_of({m.split(' ')[0] for m in marks})}, "
        f"concat_ws(' ', w, get(words, i + 1)), null)), b -> b in {_one_of(marks)}))")).drop("words")
    rows = _worked_out(rows, fitting=F.filter(models, lambda t: (F.size("found") >= t["needed"]) & (
        F.size(F.array_intersect("found", t["marks"])) >= t["needed"]))).where(F.size("fitting") > 0)

    text = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ")
    rows = _worked_out(rows.select("doc_id", "found", "fitting", "text"), lines=F.transform(
        F.split(text, "\n"), lambda line: F.filter(F.split(line, " "), lambda w: w != ""))).drop("text")
    rows = _worked_out(rows, pairs=_pairs(F.flatten("lines")), line_of=F.flatten(
        F.transform("lines", lambda words, i: F.array_repeat(i + 1, F.size(words)))))
    whole = F.when(F.size("lines") > 1, F.col("pairs")).otherwise(F.slice("pairs", 1, 0))
    rows = _worked_out(
        rows, units=F.transform(F.concat(F.array(whole), F.transform("lines", _pairs)), F.array_distinct),
        marked=F.filter(F.transform("pairs", lambda b, i: F.struct(b.alias("mark"), i.alias("place"))),
                        lambda m: F.array_contains("found", m["mark"])))
    # A passage that would start before the text or end after it is cut there.
    rows = _worked_out(
        rows, matched=F.filter(
            F.transform("units", lambda u, i: F.struct(i.alias("line"), _best(u, slack).alias("best"))),
            lambda u: u["best"]["dice"] >= similarity),
        passages=F.flatten(F.transform("fitting", lambda t, k: F.transform(_starts(t), lambda s: F.struct(
            k.alias("template"), F.greatest(s, F.lit(0)).alias("start"),
            F.least(s + t["length"], F.size("pairs")).alias("end")))))).drop("units", "marked", "found", "lines")

    def bigrams(p: Column) -> Column:
        return F.slice("pairs", p["start"] + 1, p["end"] - p["start"])

    rows = _worked_out(rows, compared=F.transform("passages", lambda p: F.struct(
        F.size(F.array_intersect(F.get("fitting", p["template"])["bigrams"], bigrams(p))).alias("shared"),
        F.size(F.array_distinct(bigrams(p))).alias("size"), p.alias("passage")))).drop("passages", "pairs")
    rows = _worked_out(rows, similar=F.sort_array(F.filter(F.transform("compared", lambda c: F.struct(
        c["shared"].alias("shared"),
        _dice(c["shared"], F.get("fitting", c["passage"]["template"]), c["size"]).alias("dice"),
        F.get("fitting", c["passage"]["template"])["license"].alias("license"),
        c["passage"]["start"].alias("start"), c["passage"]["end"].alias("end"))),
        lambda p: p["dice"] >= similarity), asc=False)).drop("compared", "fitting")
    rows = _worked_out(
        rows, apart=F.aggregate("similar", F.slice("similar", 1, 0), lambda kept, p: F.when(
            F.exists(kept, lambda q: _overlap(p, q)), kept).otherwise(F.concat(kept, F.array(p)))),
        known=F.transform("matched", lambda u: F.concat_ws(" ", u["line"], u["best"]["license"])))

    def is_known(p: Column) -> Column:
        middle = F.get("line_of", F.floor((p["start"] + p["end"]) / 2).cast("int"))
        return (F.array_contains("known", F.concat_ws(" ", F.lit(0), p["license"])) |
                F.array_contains("known", F.concat_ws(" ", middle, p["license"])))

    found = F.concat(
        F.transform("matched", lambda u: F.struct(
            u["line"].alias("line"), u["best"]["license"].alias("license"), u["best"]["dice"].alias("dice"))),
        F.transform(F.filter("apart", lambda p: ~is_known(p)), lambda p: F.struct(
            F.get("line_of", p["start"]).alias("line"), p["license"].alias("license"), p["dice"].alias("dice"))))
    return (rows.select("doc_id", F.explode_outer(found).alias("match")).where("match is not null")
            .select("doc_id", "match.line", "match.license", "match.dice"))
