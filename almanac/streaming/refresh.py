"""Keep the daily table and the load status current from landed files, as streams.

Landed files (update rows or archive responses) are read with a file stream
and a declared schema. Each micro-batch is merged into the year-partitioned
tables with ``foreachBatch``; the stream checkpoint records which files were
applied, so a restart neither skips nor re-reads a file.

Merges are keyed and guarded, which makes them idempotent and independent
of arrival order: the daily table keeps, per (location_id, date), the row
with the greatest fetched_at (an incoming row beats a stored row of the same
fetch time, then the greater array position wins), so a late file holding
an old fetch never overwrites newer values; status and quarantine rows are
keyed by response_id, so a response landed twice, or a micro-batch replayed
after a crash between the table commit and the checkpoint commit, leaves the
same rows. No watermark is needed and Spark keeps no state beyond the file
source log; revisions of any age are accepted.

Row frames are not supported on streaming DataFrames, so the views stay
batch queries over the merged table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac import schemas
from almanac.operators import payloads, status
from almanac.operators.merge import SOURCE
from almanac.plans import jobs
from almanac.sources import files, partitioned_table


def landed_files(spark: SparkSession, schema, max_files_per_trigger: int | None):
    """A stream reader for landed files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def start(stream: DataFrame, apply, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Pass every micro-batch to ``apply``: once for the files at hand, or each minute from now on."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def stream_updates(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   location_buckets: int | None = None) -> StreamingQuery:
    """Merge update-row files at ``source_path`` into the daily table; newest fetch wins.

    ``location_buckets`` selects the (year, location bucket) table layout.
    """
    stream = landed_files(spark, schemas.WEATHER_UPDATES, max_files_per_trigger).parquet(source_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is a deterministic read of its files; no need to land it again.
        jobs.upsert_updates(batch.sparkSession, batch, table_path, newest_fetch_wins=True,
                            land=False, location_buckets=location_buckets)

    return start(stream, apply, checkpoint, available_now)


def apply_responses(spark: SparkSession, batch: DataFrame, locations: DataFrame,
                    table_path: str | None, status_path: str, quarantine_path: str | None,
                    work: str, location_buckets: int | None = None) -> None:
    """Validate one micro-batch of landed responses and merge its results.

    The batch is parsed once into ``work`` (a folder this call creates and
    removes); status rows, quarantined failures and the valid daily rows are
    merged from that copy.
    """
    typed = jobs.prepare_responses(spark, batch, f"{work}/responses")
    # The tables are independent (each has its own lock), so they merge concurrently.
    steps = [lambda: partitioned_table.merge_into(
        spark, status_path, status.status_rows(typed, locations), ["response_id"], [SOURCE],
        status.STATUS_TABLE, land=False)]
    if quarantine_path is not None:
        failed = status.quarantine(typed).withColumn("year", F.year("start_date"))
        steps.append(lambda: partitioned_table.merge_into(
            spark, quarantine_path, failed, ["response_id"], [SOURCE], status.QUARANTINE_TABLE,
            land=False))
    if table_path is not None:
        rows = payloads.normalize_typed(typed).select(*schemas.DAILY_COLUMNS, "pos")
        steps.append(lambda: jobs.merge_guarded(spark, table_path, rows, land=False,
                                                location_buckets=location_buckets))
    jobs.run_concurrently(*steps)
    files.delete_own(spark, work)


def stream_responses(spark: SparkSession, source_path: str, locations: DataFrame,
                     status_path: str, checkpoint: str, table_path: str | None = None,
                     quarantine_path: str | None = None,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True,
                     location_buckets: int | None = None) -> StreamingQuery:
    """Validate landed response files as they arrive and keep the tables current.

    Always maintains the per-response status table at ``status_path``; with
    ``table_path`` also merges valid days into the daily table (guarded:
    newest fetch wins), and with ``quarantine_path`` keeps failed responses
    with their body and label.
    """
    stream = landed_files(spark, schemas.API_RESPONSES, max_files_per_trigger).parquet(source_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        work = f"{checkpoint}/_batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        apply_responses(batch.sparkSession, batch, locations, table_path, status_path,
                        quarantine_path, work, location_buckets)

    return start(stream, apply, checkpoint, available_now)
