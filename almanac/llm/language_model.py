"""Log-likelihood of whole documents under a model learnt from the same corpus.

Frequent tokens are predicted by a recurrent network. All others fall into
buckets by their last letters: the network predicts the bucket, and the token's
count in the whole corpus its share of the bucket. The network reads every
training document once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.llm import recurrent
from almanac.llm.batches import cut
from almanac.llm.scratch import written

#: Buckets for tokens outside the network's vocabulary.
BUCKETS = 32
#: Tokens that make up at least one in so many of the corpus go to every
#: executor. There can't be more of them than this.
FREQUENT = 1 << 20
#: Distinct tokens counted in a task before the counts are passed on.
COUNTED = 400_000
#: Parts of the corpus that are read one after another, and about the tokens per learner.
PARTS, LEARNER_TOKENS = 3, 500_000
#: Longer documents are cut into pieces of so many tokens for training only.
PIECE = 512
#: Documents encoded together; fewer if they are long.
TOGETHER = 4096
#: Documents scored together and the bytes of their token numbers. The more there are, the more of
#: them are beside the longest, which takes as many steps as it has tokens.
SCORED, NUMBERED = 1 << 14, 1 << 23
#: Trained models that one task adds up.
ADDED = 64
#: What follows a document's last word.
END = b""


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def token_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per token, whose low bits are the token's bucket."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    buckets = np.array([(w[-1] * 31 + w[-2:][0] * 7) % BUCKETS if w else 0 for w in words], np.uint64)
    return (hashes & ~np.uint64(BUCKETS - 1) | buckets).view(np.int64)


def count_tokens(documents: DataFrame) -> DataFrame:
    """``token`` (key) and ``n`` over all texts, added up in each task before the shuffle."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(token_keys(list(counts))), pa.array(counts.values(), pa.int64())],
                                          ["token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return documents.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """The frequent tokens by key, and what it takes to score all others."""

    keys: np.ndarray  # sorted
    logs: np.ndarray  # log10(count + 1)
    ids: np.ndarray  # in the network, or -1
    bucket_logs: np.ndarray  # log10 of each bucket's count with one more for each of its tokens and for unseen ones
    end: int

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per word its key, whether it is frequent, its ``logs`` (else 0) and its id or bucket."""
        keys = token_keys(words)
        if not len(self.keys):
            return keys, np.zeros(len(keys), bool), np.zeros(len(keys)), keys & (BUCKETS - 1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        frequent = self.keys[at] == keys
        ids = np.where(frequent & (self.ids[at] >= 0), self.ids[at], keys & (BUCKETS - 1))
        return keys, frequent, np.where(frequent, self.logs[at], 0.0), ids


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray, int, int]:
    """The vocabulary, the count of each of the network's ids, all tokens and all distinct tokens."""
    buckets = counts.groupBy(F.col("token").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).agg(
        F.sum("n"), F.count("*")).collect()
    sums, kinds = np.zeros((2, BUCKETS), np.int64)
    for bucket, n, distinct in buckets:
        sums[bucket], kinds[bucket] = n, distinct
    total, distinct = int(sums.sum()), int(kinds.sum())
    frequent = counts.where(F.col("n") * FREQUENT >= total).toPandas()
    frequent = frequent.sort_values(["n", "token"], ascending=[False, True])
    keys, n = frequent.token.to_numpy(np.int64), frequent.n.to_numpy(np.int64)
    room = recurrent.VOCABULARY - BUCKETS
    ids = np.where(np.arange(len(keys)) < room, np.arange(len(keys)) + BUCKETS, -1)
    np.subtract.at(sums, keys[:room] & (BUCKETS - 1), n[:room])
    np.subtract.at(kinds, keys[:room] & (BUCKETS - 1), 1)
    id_counts = np.zeros(recurrent.VOCABULARY)
    id_counts[:BUCKETS] = sums + kinds + 1
    id_counts[BUCKETS:BUCKETS + len(n[:room])] = n[:room]
    order = np.argsort(keys)
    vocabulary = Vocabulary(keys[order], np.log10(n[order] + 1.0), ids[order], np.log10(sums + kinds + 1.0), 0)
    return vocabulary._replace(end=int(vocabulary.look_up([END])[3][0])), id_counts, total, distinct


def encode(spark: SparkSession, documents: DataFrame, held_out: str, vocabulary: Vocabulary) -> DataFrame:
    """Every document as the network's token numbers (``ids``, two bytes each), with all that needs no network.

    ``share_logs`` is what the tokens outside the network add to its score: their
    share of their bucket. Both logarithms leave out rare tokens, whose keys are listed.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words = shared.value
        for batch in cut(batches, 2, TOGETHER):
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            parts = [np.fromiter(map(numbers.__getitem__, tokens_of(t.as_py())), np.int32)
                     for t in batch.column(2)]
            lengths = np.array([len(p) for p in parts])
            codes, starts = np.concatenate(parts), np.cumsum(lengths) - lengths
            keys, frequent, logs, ids = frequent_words.look_up(list(numbers))
            share = np.where(ids < BUCKETS, logs - frequent_words.bucket_logs[np.minimum(ids, BUCKETS - 1)], 0.0)
            totals = [np.add.reduceat(x[codes], starts) for x in (frequent.astype(np.int64), logs, share)]
            rare = ~frequent[codes]
            offsets = np.concatenate(([0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))))
            bytes_at = np.concatenate(([0], np.cumsum(2 * lengths))).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(lengths), [
                None, pa.py_buffer(bytes_at), pa.py_buffer(ids.astype("<u2")[codes])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths, pa.int64()), *map(pa.array, totals),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[codes[rare]])), packed],
                ["doc_id", "held_out", "n_tokens", "known", "base_logs", "share_logs", "rare", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col(held_out), "text").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, known long, base_logs double, share_logs double, "
             "rare array<long>, ids binary")


def training_parts(documents: DataFrame) -> list[DataFrame]:
    """Documents dealt into parts by their ids: each is in exactly one."""
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(PARTS))
    return [documents.where(part == k) for k in range(PARTS)]


def mean_model(spark: SparkSession, learnt: DataFrame) -> recurrent.Params | None:
    """The mean of trained models (``values``), weighted by the ``tokens`` behind each; None without any.

    Tasks add up some models each until one task's worth is left.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            for n, values in zip(*batch.columns):
                tokens, total = tokens + n.as_py(), total + n.as_py() * values.values.to_numpy().astype(float)
        if tokens:
            yield _model_row(tokens, total / tokens)

    left = written(spark, learnt, "models")
    while True:
        models = left.count()
        left = left.repartition(math.ceil(max(1, models) / ADDED)).mapInArrow(run, learnt.schema)
        if models <= ADDED:
            mean = left.first()
            return recurrent.restored(np.array(mean.values)) if mean else None
        left = written(spark, left, "models")


def _model_row(tokens: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([tokens], pa.int64()), pa.array([values.astype(np.float32)], pa.list_(pa.float32()))], ["tokens", "values"])


def learn(spark: SparkSession, encoded: DataFrame, vocabulary: Vocabulary, id_counts: np.ndarray,
          total: int) -> recurrent.Params:
    """Train the network on the ``ids`` of every document once.

    Each part of the corpus is dealt to learners of equal work, whose number grows
    with the corpus. They start from the same model, and the next part's start
    from the mean of theirs.
    """
    model = recurrent.new_model(id_counts)
    learners = max(1, math.ceil(total / PARTS / LEARNER_TOKENS))
    for part in training_parts(encoded):
        shared = spark.sparkContext.broadcast((model, vocabulary.end))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start, end = shared.value
            documents = [_numbers(ids) for batch in batches for ids in batch.column(0)]
            pieces = [ids[i:i + PIECE] for ids in documents for i in range(0, len(ids), PIECE)]
            if pieces:
                own = {name: value.copy() for name, value in start.items()}
                learnt = recurrent.train(own, np.concatenate(pieces), [len(p) for p in pieces], end)
                yield _model_row(sum(map(len, pieces)), recurrent.flattened(learnt))

        learnt = part.select("ids").repartition(learners).mapInArrow(run, "tokens long, values array<float>")
        model = mean_model(spark, learnt) or model
    return model


def _numbers(ids: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(ids.as_buffer(), "<u2")


def _score(spark: SparkSession, encoded: DataFrame, end: int, model: recurrent.Params) -> DataFrame:
    """Add ``model_logs``, the network's log10 probability of all token numbers of a document, in place of these."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, batch_column, SCORED, NUMBERED):
            parts = [_numbers(ids) for ids in batch.column(batch_column)]
            lengths = np.array([len(p) for p in parts])
            logs = recurrent.token_log_probabilities(shared.value, np.concatenate(parts).astype(np.int64), lengths, end)
            sums = np.add.reduceat(logs.astype(float), np.cumsum(lengths) - lengths) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:batch_column], pa.array(sums)], [*kept, "model_logs"])

    kept = [c for c in encoded.columns if c not in ("ids", "rare")]
    batch_column = len(kept)
    fields = [encoded.schema[c] for c in kept] + [T.StructField("model_logs", T.DoubleType())]
    return encoded.select(*kept, "ids").mapInArrow(run, T.StructType(fields))


def score_documents(spark: SparkSession, documents: DataFrame, held_out: str) -> DataFrame:
    """Score every document, learning only from those where the boolean column ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known``
    (tokens that the training documents have), ``train_tokens`` (theirs in all),
    ``base_score`` (log10 probability if tokens were drawn by their add-one
    smoothed counts) and ``score`` (log10 probability under the model).

    Null and empty texts are an end alone. Repeated rows get the same scores; an
    empty table gives no rows. Without training documents every token counts as
    unseen. Columns other than ``doc_id``, ``text`` and ``held_out`` are ignored.
    """
    training = documents.where(~F.col(held_out))
    counts = written(spark, count_tokens(training), "token-counts")
    vocabulary, id_counts, total, distinct = build_vocabulary(counts)
    encoded = written(spark, encode(spark, documents, held_out, vocabulary)
                      .withColumn("row", F.monotonically_increasing_id()), "encoded")
    model = learn(spark, encoded.where("not held_out"), vocabulary, id_counts, total)
    rare = (encoded.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known")))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return _score(spark, encoded, vocabulary.end, model).join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_logs") + rare_logs - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("model_logs") + F.col("share_logs") + rare_logs).alias("score"))
