"""Byte-pair encoding by backtracking over longest token matches, and decoding.

Merging pairs in rank order gives a word's tokens one way. The same tokens come
from reading left to right: take the longest token that starts here, check that
merging could have left it beside the token before it, else try a shorter one or
step back. Aho-Corasick finds the tokens at all positions in one pass, and each
position is given up at most once, so a word takes linear time.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.batches import cut

#: Pieces that are encoded on their own; what lies between them is dropped.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Stands for the vocabulary's word-end mark inside this module.
END = "\n"
#: Encoded runs, and pieces, that a worker remembers before it starts afresh.
REMEMBERED = 1 << 18
#: Documents whose tokens and text are held at once; fewer if they are long.
TOGETHER = 500
#: Tokens decoded at once.
RUN_TOKENS = 1 << 18


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (spec["model"]["vocab"] | self.special).items()}
        size = max(names) + 1
        shorten = lambda t: t[:-len(self.suffix)] + END if t.endswith(self.suffix) else t
        ids = {shorten(t): i for t, i in spec["model"]["vocab"].items()}
        self.length = {i: len(t) for t, i in ids.items()}
        # Per merged token its rank and halves; per pair of tokens what they merge into.
        self.rank = dict.fromkeys(ids.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            pair, whole = (ids[shorten(a)], ids[shorten(b)]), ids[shorten(a + b)]
            self.merged[pair] = rank
            self.halves.setdefault(whole, pair)
            if self.rank[whole] < 0:
                self.rank[whole] = rank
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in self.halves or self._side_by_side(*self.halves[i], self.rank[i]):
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.bytes = str.maketrans(byte_characters())
        self.piece = regex.compile(PIECE)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Offset tables: token names, and the ids as decimal numbers, each with a space behind it.
        self.names = _table([names.get(i, "") for i in range(size)])
        self.numbers = _table([str(i) for i in range(size)])
        # str.split() also splits at these four, which the vocabulary treats as text.
        self.separators = re.compile("[\x1c-\x1f]")
        self.space = regex.compile(r"\p{White_Space}+")
        self.runs: dict[str, bytes] = {}
        self.pieces: dict[str, list[int]] = {}

    def _side_by_side(self, a: int, b: int, before: int | None = None) -> bool:
        """Whether merging leaves ``a`` and ``b`` as neighbours, up to the merge ``before``.

        The tokens are taken apart again, last merge first. If the parts that
        met at the border could merge earlier than that, they would have.
        """
        limit = len(self.merged) if before is None else before
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            rank_a, rank_b = self.rank[a], self.rank[b]
            if rank_a < 0 and rank_b < 0:
                return True
            # Undo the later merge. At equal ranks the left token was merged first,
            # and a pair across the border comes before one inside ``b``.
            if rank_a > rank_b:
                limit, a = rank_a, self.halves[a][1]
            else:
                limit, b = rank_b + 1, self.halves[b][0]

    def _fits(self, a: int, b: int) -> bool:
        """``_side_by_side`` from the table of pairs seen so far."""
        fits = self.compatible.get((a, b))
        if fits is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            fits = self.compatible[a, b] = self._side_by_side(a, b)
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece of lower-cased text."""
        word = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.bytes) + END
        # Longest matches from left to right are right as they are if all neighbours fit.
        tokens = [token for _, token in self.automaton.iter_long(word)]
        if sum(map(self.length.__getitem__, tokens)) == len(word) and all(map(self._fits, tokens, tokens[1:])):
            return tokens
        starting: list[list[int]] = [[] for _ in word]
        for last, token in self.automaton.iter(word):
            starting[last + 1 - self.length[token]].append(token)  # shorter ones come first
        tokens, at = [], 0
        while at < len(word):
            options = starting[at]
            while options:
                token = options[-1]
                end = at + self.length[token]
                if (end == len(word) or starting[end]) and (not tokens or self._fits(tokens[-1], token)):
                    break
                options.pop()
            if options:
                tokens.append(token)
                at = end
            else:  # nothing can start here: the token before must end elsewhere
                last = tokens.pop()
                at -= self.length[last]
        return tokens

    def encode_run(self, run: str) -> bytes:
        """The ids, as 32-bit integers, of a run of text without white space."""
        tokens: list[int] = []
        for i, part in enumerate(self.specials.split(run)):
            if i % 2:
                tokens.append(self.special[part])
            elif part:
                # Lower case letter by letter: a final sigma is no special case.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for piece in self.piece.findall(part):
                    tokens += self._remembered(self.pieces, piece, self.encode_piece)
        return np.array(tokens, np.int32).tobytes()

    @staticmethod
    def _remembered(known: dict, key: str, make):
        found = known.get(key)
        if found is None:
            if len(known) >= REMEMBERED:
                known.clear()
            found = known[key] = make(key)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids. No token spans white space, so runs between it are encoded alone."""
        runs = self.space.split(text) if self.separators.search(text) else text.split()
        known = self.runs
        if len(known) >= REMEMBERED:
            known.clear()
        for run in set(runs).difference(known):
            known[run] = self.encode_run(run)
        return np.frombuffer(b"".join(map(known.__getitem__, runs)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' names in UTF-8, joined by a space."""
        return _joined(self.names, ids)


def _table(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array of bytes, each followed by a space, and where each one starts."""
    encoded = [t.encode() + b" " for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def _joined(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
    """The table's texts for ``ids``, a space between them."""
    data, offsets = table
    out = []
    for i in range(0, len(ids), RUN_TOKENS):
        part = ids[i:i + RUN_TOKENS]
        starts, lengths = offsets[part], offsets[part + 1] - offsets[part]
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        out.append(data[shifts + np.arange(len(shifts))].tobytes())
    return b"".join(out)[:-1]


_loaded: dict[str, WordBpe] = {}


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every document's text and decode it again.

    ``tokenizer_json`` is the text of the tokenizer's file, which has a fixed
    size and goes to the executors as a broadcast. Returns ``doc_id``,
    ``n_tokens``, ``ids`` (array of int) and ``decoded`` (binary, UTF-8). Null
    and empty texts have no tokens. Repeated rows give repeated rows; an empty
    table gives none. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _encoded(spark, documents, tokenizer_json, False)


def encoding_digests(spark: SparkSession, documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests of the ids and the decoded text instead of both."""
    return _encoded(spark, documents, tokenizer_json, True)


def _encoded(spark: SparkSession, documents: DataFrame, tokenizer_json: str, digests: bool) -> DataFrame:
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(shared.value.encode()).hexdigest()
        bpe = _loaded.get(key) or _loaded.setdefault(key, WordBpe(shared.value))
        for batch in cut(batches, 1, TOGETHER):
            counts, ids, decoded = [], [], []
            for text in batch.column(1):
                tokens = bpe.encode(text.as_py() or "")
                back = bpe.decode(tokens)
                counts.append(len(tokens))
                if digests:
                    ids.append(hashlib.sha256(_joined(bpe.numbers, tokens)).hexdigest())
                    decoded.append(hashlib.sha256(back).hexdigest())
                else:
                    ids.append(tokens)
                    decoded.append(back)
            kinds = (pa.string(), pa.string()) if digests else (pa.list_(pa.int32()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, kinds[0]), pa.array(decoded, kinds[1])],
                names)

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = ["long", "long", *(("string", "string") if digests else ("array<int>", "binary"))]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
