"""URL allow and block rules, matched all at once by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLASH = ord("/")


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``.

    ``*`` stands for any run without a slash, ``**`` for any run at all.
    """

    host: str
    path: str
    verdict: str


class Automaton:
    """Shift-And over many glob patterns packed into 64-bit words.

    Each pattern has one bit per literal byte and one for its start. A byte
    moves every set bit on by one where that byte is expected. A wildcard is a
    bit that stays set while the bytes it allows go by.
    """

    def __init__(self, patterns: Sequence[str]):
        parsed = [self._parse(p) for p in patterns]
        bits = sum(len(literals) + 1 for literals, _ in parsed)
        self.words = bits // 64 + 1
        expects, stays = np.zeros((2, 256, bits), bool)
        start, final, absorbing = np.zeros((3, bits), bool)
        self.ends, at = [], 0
        for literals, loops in parsed:
            start[at] = True
            for i, byte in enumerate(literals, 1):
                expects[byte, at + i] = True
            for i, any_byte in loops.items():
                stays[:, at + i] = True
                stays[SLASH, at + i] = any_byte
            at += len(literals) + 1
            final[at - 1] = True
            absorbing[at - 1] = loops.get(len(literals), False)
            self.ends.append(at - 1)
        self.expects, self.stays = self._pack(expects), self._pack(stays)
        self.start, self.final = self._pack(start[None])[0], self._pack(final[None])[0]
        self.open = ~self._pack(absorbing[None])[0]

    @staticmethod
    def _parse(pattern: str) -> tuple[bytes, dict[int, bool]]:
        """Literal bytes, and the positions of wildcards with whether they cross slashes."""
        literals, loops = b"", {}
        for k, run in enumerate(pattern.replace("**", "\0\1").replace("*", "\0").split("\0")):
            if k:
                wide = run.startswith("\1")
                loops[len(literals)] = wide or loops.get(len(literals), False)
                run = run[wide:]
            literals += run.encode()
        return literals, loops

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.words * 64), bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A matrix of booleans: which text (row) fits which pattern (column) as a whole."""
        lengths = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        at = np.cumsum(lengths) - lengths
        states = np.tile(self.start, (len(texts), 1))
        rows = np.flatnonzero(lengths)
        step = 0
        while len(rows):
            state, byte = states[rows], data[at[rows] + step]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = moved & self.expects[byte] | state & self.stays[byte]
            states[rows] = state
            step += 1
            # A text is done at its end, or once only patterns are left that fit whatever follows.
            rows = rows[(lengths[rows] > step) & (state & self.open).any(axis=1)]
        ended = np.unpackbits((states & self.final).view(np.uint8), axis=1, bitorder="little")
        return ended[:, self.ends].astype(bool)


def canonical(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` (A-Z lower-cased) and ``path`` of every page's ``url``.

    Both are empty for a null url or one without ``://``.
    """
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its url.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    rule, else null) and ``verdict`` (``otherwise`` where no rule fits, as for
    null urls and those without a host). Of equally long rules the first wins.
    Repeated rows get the same answer; an empty table gives no rows. Columns
    other than ``page_id`` and ``url`` are ignored.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each rule one pattern for the host itself and one for its subdomains.
        automaton = Automaton([f"{prefix}{r.host}{r.path}**" for r in ranked for prefix in ("", "*.")])
        names = np.array([r.host + r.path for r in ranked] + [None], object)
        verdicts = np.array([r.verdict for r in ranked] + [otherwise], object)
        for batch in batches:
            urls = [(h + p).encode("utf-8", "surrogatepass")
                    for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            fits = automaton.match(urls).reshape(len(urls), len(ranked), 2).any(axis=2)
            fits = np.column_stack([fits, np.ones(len(urls), bool)])
            first = fits.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return canonical(pages).withColumn("page_id", F.col("page_id").cast("long")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
