"""A keyed Parquet table partitioned by year, kept current by idempotent merges.

``merge_into`` applies incoming rows to the table: only the partitions the
incoming rows touch are read, merged (see :func:`almanac.operators.merge.keep_greatest`)
and rewritten with dynamic partition overwrite; other years keep their files.

Dynamic overwrite replaces a partition by deleting and then moving files, so
a crash in between could lose rows. The merged partitions are therefore
first written completely to ``_staging/<token>`` and copied into the table from
there. While that happens, the writer lock names the stage. A writer that takes
over a lock with such a name finishes the copy before anything else, which is
harmless because the stage holds the final rows of its partitions. Stages that
no lock names never began to be copied and are left alone. Folders starting
with ``_`` are ignored by Parquet readers, so stages never show up as data.

One writer at a time: a merge holds the table's
:class:`almanac.sources.writer_lock.WriterLock` while it runs. Another writer
waits, and follows a crashed one within a minute. A writer that was suspended
and overtaken is refused before it copies anything.

One case remains open. If a writer's process is suspended for longer than the
lease *during* the copy, and others commit before it wakes, then the end of its
copy replaces their rows in the partitions it touched. Run those loads again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.operators.merge import INCOMING, SOURCE, STORED, keep_greatest
from almanac.sources import files
from almanac.sources.writer_lock import LEASE_SECONDS, NO_STAGE, WAIT_SECONDS, WriterLock

STAGING = "_staging"
INCOMING_DIR = "_incoming"
# An incoming batch is merged by broadcasting its keys (about 20 bytes each),
# without shuffling stored rows, when it has at most this many rows and is at
# most SMALL_BATCH_FRACTION of the touched partitions; otherwise stored and
# incoming rows are merged with one shuffle.
MAX_BROADCAST_KEYS = 1_000_000
SMALL_BATCH_FRACTION = 0.25


Partitioning = str | Sequence[str]


def _parts(partition_by: Partitioning) -> tuple[str, ...]:
    return (partition_by,) if isinstance(partition_by, str) else tuple(partition_by)


def create_table(df: DataFrame, path: str, partition_by: Partitioning = "year") -> None:
    """Write ``df`` as a new partitioned table; fails if the path exists."""
    df.write.mode("errorifexists").partitionBy(*_parts(partition_by)).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: Partitioning = "year",
                     values: Sequence | None = None) -> DataFrame:
    """Read the table with its declared schema, optionally only some partitions.

    ``values`` lists partition values: scalars for one partition column,
    tuples for several. The filter is on partition columns only, so Spark
    prunes the other partitions' directories.
    """
    df = spark.read.schema(schema).parquet(path)
    parts = _parts(partition_by)
    if values is not None:
        if len(parts) == 1:
            df = df.where(F.col(parts[0]).isin([v[0] if isinstance(v, tuple) else v
                                                for v in values]))
        else:
            wanted = F.lit(False)
            for v in values:
                match = F.lit(True)
                for c, x in zip(parts, v):
                    match = match & (F.col(c) == F.lit(x))
                wanted = wanted | match
            df = df.where(wanted)
    return df.select(*schema.fieldNames())


def _copy(spark: SparkSession, path: str, stage: str, partition_by: Partitioning) -> None:
    staged = spark.read.parquet(f"{path}/{STAGING}/{stage}")  # with its own columns, whoever finishes it
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*_parts(partition_by)).parquet(path))


def _as_candidates(stored: DataFrame, incoming: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored rows shaped like incoming rows: source 0, NULL for ordering-only columns."""
    extra = [c for c in incoming.columns if c not in columns and c != SOURCE]
    return stored.select(*columns,
                         *[F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in extra],
                         F.lit(STORED).alias(SOURCE))


def _merge_rows(stored: DataFrame, new: DataFrame, key: Sequence[str],
                order: Sequence[str | Column], columns: Sequence[str],
                incoming_rows: int) -> DataFrame:
    """Merged rows of the touched partitions.

    A batch that is small in absolute terms and next to the touched
    partitions (stored rows counted from Parquet metadata) is first reduced to one
    row per key; its keys are broadcast to split the stored rows into
    untouched ones, passed through without a shuffle, and contested ones,
    merged with the batch. Otherwise stored and incoming rows are merged with
    one aggregation.
    """
    values = [c for c in columns if c not in key]
    if (incoming_rows > MAX_BROADCAST_KEYS
            or incoming_rows > SMALL_BATCH_FRACTION * stored.count()):
        rows = _as_candidates(stored, new, columns).unionByName(new)
        return keep_greatest(rows, key, order, values).select(*columns)
    carried = [c for c in new.columns if c not in key]
    latest = keep_greatest(new, key, order, carried)
    keys = F.broadcast(latest.select(*key))
    untouched = stored.join(keys, list(key), "left_anti")
    contested = _as_candidates(stored.join(keys, list(key), "left_semi"), latest, columns)
    merged = keep_greatest(contested.unionByName(latest.select(*contested.columns)), key, order,
                           values)
    return untouched.select(*columns).unionByName(merged.select(*columns))


def merge_into(spark: SparkSession, path: str, incoming: DataFrame, key: Sequence[str],
               order: Sequence[str | Column], schema: T.StructType,
               partition_by: Partitioning = "year",
               lease_seconds: float = LEASE_SECONDS, land: bool = True,
               wait_seconds: float = WAIT_SECONDS) -> list:
    """Merge ``incoming`` into the table at ``path``; returns the rewritten partitions.

    Partitions are values of ``partition_by`` (scalars for one column, tuples
    for several). Every row of a key must fall in the same partition, which
    holds for any partitioning derived from the key (year of date, a bucket
    of location_id).

    ``incoming`` has the table's columns plus any extra ordering columns.
    Stored rows get ``_source = 0`` and NULL for ordering columns they lack;
    incoming rows get ``_source = 1``. Per key the row with the greatest
    ``order`` tuple is kept. With ``land`` the incoming rows are first written
    once to ``_incoming/<token>`` (never mistaken for a stage), so they are
    computed once however often the merge reads them; callers whose incoming
    rows are a cheap, deterministic read of written files pass ``land=False``.

    Another writer's merge is waited for up to ``wait_seconds``; a writer that
    stopped renewing its lock for ``lease_seconds`` counts as crashed.
    """
    with WriterLock(spark, path, lease_seconds, wait_seconds) as lock:
        if lock.stage != NO_STAGE:  # the writer before this one stopped while it copied
            _copy(spark, path, lock.stage, partition_by)
            lock.copied()
        landed = f"{path}/{INCOMING_DIR}/{lock.token}" if land else None
        stage = f"{path}/{STAGING}/{lock.token}"
        try:
            return _merge_locked(spark, path, incoming, key, order, schema, partition_by, lock, landed, stage)
        finally:
            if landed:
                files.delete_own(spark, landed)
            if lock.stage != lock.token:  # else the copy stopped halfway, and the next writer needs the stage
                files.delete_own(spark, stage)


def _merge_locked(spark: SparkSession, path: str, incoming: DataFrame, key: Sequence[str],
                  order: Sequence[str | Column], schema: T.StructType, partition_by: Partitioning,
                  lock: WriterLock, landed: str | None, stage: str) -> list:
    columns = schema.fieldNames()
    new = incoming.withColumn(SOURCE, F.lit(INCOMING))
    if landed:
        new.write.mode("errorifexists").parquet(landed)
        new = spark.read.parquet(landed)
    parts = _parts(partition_by)
    # One small job gives both the touched partitions and the batch size.
    per_partition = new.groupBy(*parts).count().collect()
    touched = sorted(tuple(r[c] for c in parts) for r in per_partition)
    if not touched:
        return []
    stored = read_partitioned(spark, path, schema, parts, touched)
    merged = _merge_rows(stored, new, key, order, columns,
                         sum(r["count"] for r in per_partition))
    merged.select(*columns).write.mode("errorifexists").partitionBy(*parts).parquet(stage)
    lock.copying(lock.token)
    _copy(spark, path, lock.token, partition_by)
    lock.copied()
    return [t[0] for t in touched] if len(parts) == 1 else touched
