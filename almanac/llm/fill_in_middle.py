"""Reorder texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two units chosen by its id. One
match of ``(unit)*`` over the text keeps the end of every repetition, which gives
both the number of units and the places to cut.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.batches import cut

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A run of letters, or any other character. Texts are never cut within one.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
LETTERS_END = regex.compile(r"[^A-Za-z]|$")
#: Texts longer than this are matched in stretches, as a match takes about 50 bytes a character.
STRETCH = 1 << 22


class Reordered(NamedTuple):
    """A text's number of units, its form and new text, and the characters in its prefix and middle."""

    n: int
    form: str
    output: str
    prefix_chars: int | None
    middle_chars: int | None


def unit_ends(text: str) -> Sequence[int]:
    """Where each unit of the text ends."""
    if len(text) <= STRETCH:
        return UNITS.fullmatch(text).ends(1)
    found, start = array("q"), 0
    while start < len(text):
        end = LETTERS_END.search(text, start + STRETCH).start() if len(text) - start > STRETCH else len(text)
        found.extend(UNITS.fullmatch(text, start, end).ends(1))
        start = end
    return found


def reorder(text: str, key: str, plain_percent: int = 10, spm_percent: int = 20) -> Reordered:
    """Reorder one text; ``key`` decides on the form and the cuts.

    ``psm`` puts the suffix between prefix and middle, ``spm`` puts it first.
    Empty texts, those that hold a marker already and ``plain_percent`` of all
    others stay as they are (``plain``).
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    ends = unit_ends(text)
    n = len(ends)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= 100 - plain_percent:
        return Reordered(n, "plain", text, None, None)
    a, b = (ends[k - 1] if k else 0 for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < spm_percent:
        return Reordered(n, "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle, a, b - a)
    return Reordered(n, "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle, a, b - a)


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Reorder the whole text of every document.

    Returns ``doc_id``, ``n`` (units), ``form``, ``output``, ``prefix_chars`` and
    ``middle_chars`` (null in plain texts). A null text counts as empty and a
    null id as an empty one. Repeated rows get the same result, an empty table
    gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, 1, 4096):
            rows = [reorder(t.as_py() or "", f"{seed}:{'' if i is None else i}", plain_percent, spm_percent)
                    for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(values, kind) for values, kind in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()))]],
                ["doc_id", *Reordered._fields])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column) -> Column:
    """The original text of a reordered one."""
    def parts(second: str) -> tuple[Column, Column, Column]:
        """What follows the first marker, the ``second`` one and the middle's."""
        rest = F.substr(output, F.lit(len(PREFIX) + 1))
        tail = F.substring_index(rest, second, -1)
        return F.substring_index(rest, second, 1), F.substring_index(tail, MIDDLE, 1), F.substring_index(tail, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    first_suffix, later_prefix, last_middle = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(later_prefix, last_middle, first_suffix)).otherwise(output))
