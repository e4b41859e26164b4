"""Load jobs: apply landed archive responses or update rows to the daily table.

``load_runs`` is the backfill and the refresh. It replays fetch runs of one
kind in ascending (started_at, run_id) as one set-based merge whose result
equals applying the runs one after another: a key takes the whole row
(nulls included) of the latest run holding it, and within a run the row with
the greatest fetched_at, then array position. Responses are parsed once and
written to the job folder; the status, summary, quarantine and the merge all
read that copy. Failures are rows of the status table, never exceptions, so
one bad response or location never stops the others.

Reports are keyed tables under ``out_dir`` and the daily table is merged in
place, rewriting only touched partitions
(see :mod:`almanac.sources.partitioned_table`), so a load can be run again
with the same folders after a stop.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac import schemas
from almanac.operators import payloads, quality, status
from almanac.operators.merge import KEY, SOURCE
from almanac.sources import archive, files, partitioned_table


def prepare_responses(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Validate landed responses once, write the compact typed form, and read it back.

    Repeated landings stay: every merge after this is keyed and ignores copies.
    """
    typed = payloads.typed_payloads(payloads.validate(responses))
    typed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions from separate threads; re-raises the first failure.

    Each step is its own Spark job; running them together keeps the cluster
    busy while one job waits on its last tasks.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def report_steps(spark: SparkSession, typed: DataFrame, runs: DataFrame | None,
                 locations: DataFrame, out_dir: str) -> list[Callable[[], object]]:
    """Merges of load_status, run_summary (when ``runs`` is given) and quarantine.

    Each report is a keyed table under ``out_dir`` (status and quarantine by
    response_id, the summary by run_id), so running a load again, after a
    stop or not, replaces the same rows instead of failing or repeating them.
    """
    steps = [lambda: partitioned_table.merge_into(
        spark, f"{out_dir}/load_status", status.status_rows(typed, locations), ["response_id"],
        [SOURCE], status.STATUS_TABLE, land=False)]
    if runs is not None:
        summary = (status.run_summary(runs, typed)
                   .join(archive.run_windows(runs), "run_id", "left")
                   .join(runs.select("run_id", F.year("as_of").alias("year")), "run_id"))
        steps.append(lambda: partitioned_table.merge_into(
            spark, f"{out_dir}/run_summary", summary, ["run_id"], [SOURCE],
            status.RUN_SUMMARY_TABLE, land=False))
    failed = status.quarantine(typed).withColumn("year", F.year("start_date"))
    steps.append(lambda: partitioned_table.merge_into(
        spark, f"{out_dir}/quarantine", failed, ["response_id"], [SOURCE],
        status.QUARANTINE_TABLE, land=False))
    return steps


def write_reports(spark: SparkSession, typed: DataFrame, runs: DataFrame | None,
                  locations: DataFrame, out_dir: str) -> None:
    """Merge load_status, run_summary and quarantine into their tables under ``out_dir``."""
    run_concurrently(*report_steps(spark, typed, runs, locations, out_dir))


LOCATION_BUCKET = "location_bucket"


def with_location_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add ``location_bucket``: a stable hash bucket of location_id in [0, buckets)."""
    return df.withColumn(LOCATION_BUCKET,
                         F.pmod(F.xxhash64("location_id"), F.lit(buckets)).cast("int"))


def bucketed_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with the location bucket column added."""
    return T.StructType(list(schema.fields) + [T.StructField(LOCATION_BUCKET, T.IntegerType())])


def _layout(incoming: DataFrame, schema: T.StructType, location_buckets: int | None):
    """Incoming rows, table schema and partition columns for a year or year-and-bucket table.

    Year partitions make a refresh of a few days rewrite whole years; with
    ``location_buckets`` the table is partitioned by (year, location_bucket)
    and a merge rewrites only the buckets its locations fall in.
    """
    if not location_buckets:
        return incoming, schema, "year"
    return (with_location_bucket(incoming, location_buckets), bucketed_schema(schema),
            ("year", LOCATION_BUCKET))


def load_runs(spark: SparkSession, responses: DataFrame, runs: DataFrame, locations: DataFrame,
              table_path: str, out_dir: str, kind: str,
              location_buckets: int | None = None) -> list:
    """Apply every ``kind`` run ('backfill' or 'refresh') to the table at ``table_path``.

    Returns the partitions rewritten. Re-running the same runs changes nothing.
    """
    chosen = runs.where(F.col("kind") == kind)
    ordered = responses.join(chosen.select("run_id"), "run_id", "left_semi")
    parsed = f"{out_dir}/_parsed/{uuid.uuid4().hex}"
    typed = prepare_responses(spark, ordered, parsed)
    order = chosen.select("run_id", F.col("started_at").alias("run_started_at"))
    incoming = (payloads.normalize_typed(typed, keep=("run_id",))
                .join(order, "run_id", "inner")
                .select(*schemas.DAILY_COLUMNS, "run_started_at", "run_id", "pos"))
    rows, schema, parts = _layout(incoming, schemas.DAILY_WEATHER, location_buckets)

    def merge() -> list:
        return partitioned_table.merge_into(
            spark, table_path, rows, KEY,
            [SOURCE, "run_started_at", "run_id", "fetched_at", "pos"], schema,
            partition_by=parts, land=False)

    try:
        return run_concurrently(merge, *report_steps(spark, typed, chosen, locations,
                                                     out_dir))[0]
    finally:
        files.delete_own(spark, parsed)


Fetch = Callable[[DataFrame], DataFrame]


def _landed(spark: SparkSession, requests: DataFrame, fetch: Fetch, out_dir: str) -> DataFrame:
    """Fetch ``requests`` once into ``out_dir``, where the raw responses stay, and read them."""
    path = f"{out_dir}/responses/{uuid.uuid4().hex}"
    archive.land_responses(fetch(requests), path)
    return spark.read.schema(schemas.API_RESPONSES).parquet(path)


def fetch_and_refresh(spark: SparkSession, locations: DataFrame, table_path: str, out_dir: str,
                      as_of: dt.date | None = None, runs: DataFrame | None = None,
                      fetch: Fetch = archive.fetch, location_buckets: int | None = None) -> DataFrame:
    """Plan, fetch and load a refresh, and return its run summary.

    Re-fetches the days before ``as_of`` (default: today where the archive is) of
    every valid location, or does so for each refresh run in ``runs``. A location
    that fails is quarantined and reported under ``out_dir``; the others go on.
    """
    chosen = (archive.refresh_run(spark, as_of) if runs is None else runs).where("kind = 'refresh'")
    requests = archive.plan_requests(chosen, archive.location_registry(locations))
    responses = _landed(spark, requests, fetch, out_dir)
    load_runs(spark, responses, chosen, locations, table_path, out_dir, "refresh", location_buckets)
    summary = partitioned_table.read_partitioned(spark, f"{out_dir}/run_summary", status.RUN_SUMMARY_TABLE)
    return summary.drop("year").join(chosen.select("run_id"), "run_id", "left_semi")


def repair_gaps(spark: SparkSession, locations: DataFrame, table_path: str, out_dir: str,
                fetch: Fetch = archive.fetch) -> DataFrame:
    """Fetch the days missing between stored ones and add them; stored rows never change.

    Returns the requested days that the archive lacks, also written under
    ``out_dir`` beside the load status and quarantined responses.
    """
    registry = archive.location_registry(locations)
    run = F.lit(time.time_ns() // 1000)
    requests = quality.gap_backfill_requests(read_table(spark, table_path), registry).withColumn("run_id", run)
    responses = _landed(spark, requests, fetch, out_dir)
    token = uuid.uuid4().hex
    typed = prepare_responses(spark, responses, f"{out_dir}/_parsed/{token}")
    rows = payloads.normalize_typed(typed).select(*schemas.DAILY_COLUMNS, "pos")
    run_concurrently(
        lambda: partitioned_table.merge_into(spark, table_path, rows, KEY, [-F.col(SOURCE), "fetched_at", "pos"],
                                             schemas.DAILY_WEATHER, land=False),
        *report_steps(spark, typed, None, locations, out_dir))
    files.delete_own(spark, f"{out_dir}/_parsed/{token}")
    valid = registry.where("valid").select(F.col("id").alias("location_id"))
    missing = quality.missing_days(read_table(spark, table_path)).join(valid, "location_id", "left_semi")
    missing.write.parquet(f"{out_dir}/still_missing/{token}")
    return spark.read.schema(missing.schema).parquet(f"{out_dir}/still_missing/{token}")


# A table that responses and update rows are loaded into at once also keeps each row's response.
SHARED_DAILY = T.StructType([*schemas.GUARDED_DAILY.fields, T.StructField("response_id", T.LongType())])


def load_together(spark: SparkSession, responses: DataFrame, updates: DataFrame, locations: DataFrame,
                  table_path: str, out_dir: str) -> None:
    """Load landed responses and update rows into one table at the same time.

    The newest fetch of a key wins; at equal times a response beats an update
    row, which beats a stored row. That ranking is kept in the table, so the
    result does not depend on which load commits first. Each waits for the other.
    """
    def merge(rows: DataFrame, rank: int) -> None:
        ranked = rows.withColumn("ingested", F.lit(rank)).select(*SHARED_DAILY.fieldNames())
        partitioned_table.merge_into(spark, table_path, ranked, KEY, [*schemas.GUARDED_ORDER, "response_id"],
                                     SHARED_DAILY, land=False)

    def load_responses() -> None:
        parsed = f"{out_dir}/_parsed/{uuid.uuid4().hex}"
        typed = prepare_responses(spark, responses, parsed)
        run_concurrently(lambda: merge(payloads.normalize_typed(typed), 2),
                         *report_steps(spark, typed, None, locations, out_dir))
        files.delete_own(spark, parsed)

    def load_updates() -> None:
        merge(updates.withColumn("year", F.year("date")).withColumn("response_id", F.lit(None).cast("long")), 1)

    run_concurrently(load_responses, load_updates)


def upsert_updates(spark: SparkSession, updates: DataFrame, table_path: str,
                   newest_fetch_wins: bool = False, land: bool = True,
                   location_buckets: int | None = None) -> list:
    """Merge update rows into the table at ``table_path``.

    By default the batch replaces every key it holds (newest update of the
    batch wins, even over a newer stored row). With ``newest_fetch_wins`` the
    merge is guarded: the greatest fetched_at wins and a late old row never
    overwrites newer stored values. ``land=False`` skips writing the updates
    once before merging, for updates that are a plain read of written files.
    """
    incoming = updates.withColumn("year", F.year("date")).select(*schemas.DAILY_COLUMNS, "pos")
    if newest_fetch_wins:
        return merge_guarded(spark, table_path, incoming, land=land,
                             location_buckets=location_buckets)
    rows, schema, parts = _layout(incoming, schemas.DAILY_WEATHER, location_buckets)
    return partitioned_table.merge_into(spark, table_path, rows, KEY,
                                        [SOURCE, "fetched_at", "pos"], schema,
                                        partition_by=parts, land=land)


def merge_guarded(spark: SparkSession, table_path: str, incoming: DataFrame,
                  land: bool = True, location_buckets: int | None = None) -> list:
    """Newest-fetch-wins merge of daily rows carrying ``pos`` into the table.

    The table keeps each row's ``pos`` and ``ingested`` flag, so the ranking
    is the same whichever merge a candidate arrives in: greatest fetched_at,
    then an ingested row over a row stored before merging began, then the
    greater position.
    """
    rows, schema, parts = _layout(incoming.withColumn("ingested", F.lit(1)),
                                  schemas.GUARDED_DAILY, location_buckets)
    return partitioned_table.merge_into(spark, table_path, rows, KEY, list(schemas.GUARDED_ORDER),
                                        schema, partition_by=parts, land=land)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    return partitioned_table.read_partitioned(spark, table_path, schemas.DAILY_WEATHER)
