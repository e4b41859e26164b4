"""Per-response load outcomes, per-run summaries, quarantine and failure streaks.

All inputs are the output of :func:`almanac.operators.payloads.validate`
(one row per landed row). Landed copies share a response_id and are
identical, so outcomes are de-duplicated on the small status columns after
validation, never on the bodies; only failed responses keep their body, for
the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac import schemas

STATUS_COLUMNS = ("response_id", "run_id", "location_id", "location", "status", "records",
                  "error_class", "reason", "error")

QUARANTINE_COLUMNS = ("response_id", "run_id", "location_id", "start_date", "end_date",
                      "fetched_at", "http_status", "body", "error", "error_class", "reason")

# Stored form of the status table: the outcome plus the year of the fetch,
# by which the table is partitioned.
STATUS_TABLE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("location_id", T.LongType()), T.StructField("location", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("error_class", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("year", T.IntegerType()),
])

# Stored form of the run summary table: one row per run, with its requested
# window, partitioned by the year of the run's as_of.
RUN_SUMMARY_TABLE = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("succeeded", T.LongType()),
    T.StructField("failed", T.LongType()), T.StructField("ok", T.BooleanType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
])

# Stored form of the quarantine table: landed columns, label, year of the first requested day.
QUARANTINE_TABLE = T.StructType(
    list(schemas.API_RESPONSES.fields)
    + [T.StructField("error_class", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField("year", T.IntegerType())])


def _outcomes(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """Status rows with the year of the first requested day, which no time zone moves."""
    outcomes = (validated
                .select("response_id", "run_id", "location_id", "ok", "records",
                        "error_class", "reason", "error_text", F.year("start_date").alias("year"))
                .dropDuplicates(["response_id"]))
    names = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location"))
    return outcomes.join(names, "location_id", "left").select(
        "response_id", "run_id", "location_id", "location",
        F.when(F.col("ok"), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "records", "error_class", "reason", F.col("error_text").alias("error"), "year")


def load_status(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """One outcome per distinct response: success with days received, or failure with cause.

    ``location`` is the location's name, NULL for ids missing from the
    location table (a left join, so no outcome is dropped).
    """
    return _outcomes(validated, locations).drop("year")


def status_rows(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """load_status rows in the stored form of the status table."""
    return _outcomes(validated, locations).select(*STATUS_TABLE.fieldNames())


def failed_locations(status: DataFrame) -> DataFrame:
    """Failed responses with their run, location and error, for follow-up."""
    return status.where(F.col("status") == "failed").select(
        "response_id", "run_id", "location_id", "location", "error_class", "reason", "error")


def run_summary(runs: DataFrame, validated: DataFrame) -> DataFrame:
    """Per run: successful and failed responses; a run is ok when nothing failed.

    Runs without responses report 0, 0 and ok; responses of unknown runs are
    ignored. Counting happens before the join, so only one row per run meets
    the run table.
    """
    outcomes = validated.select("response_id", "run_id", "ok").dropDuplicates(["response_id"])
    counts = outcomes.groupBy("run_id").agg(
        F.count_if("ok").alias("succeeded"), F.count_if(~F.col("ok")).alias("failed"))
    joined = runs.select("run_id").join(counts, "run_id", "left")
    succeeded = F.coalesce(F.col("succeeded"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    return joined.select("run_id", succeeded.alias("succeeded"), failed.alias("failed"),
                         (failed == 0).alias("ok"))


def quarantine(validated: DataFrame) -> DataFrame:
    """Failed responses with every landed column, body unchanged, plus their label."""
    return (validated.where(~F.col("ok"))
            .select(*QUARANTINE_COLUMNS)
            .dropDuplicates(["response_id"]))


def failure_streaks(validated: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed responses per location.

    Responses of a location are ordered by (fetched_at, response_id). A
    streak is a group of failures that share the running count of successes
    before them (gaps and islands). The running count is a distributed prefix
    sum, so no location's history has to fit one task: successes are counted
    within each (location, fetch day) bucket, each bucket gets the number of
    successes of the location's earlier buckets from a window over the small
    per-bucket table, and streaks are aggregated with a partial aggregation.
    """
    outcomes = (validated.select("response_id", "location_id", "fetched_at", "ok")
                .dropDuplicates(["response_id"])
                .withColumn("_bucket", F.to_date("fetched_at")))
    within = Window.partitionBy("location_id", "_bucket").orderBy("fetched_at", "response_id")
    local = outcomes.withColumn(
        "_local", F.sum(F.col("ok").cast("int")).over(
            within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = outcomes.groupBy("location_id", "_bucket").agg(
        F.sum(F.col("ok").cast("int")).alias("_ok_in_bucket"))
    earlier = Window.partitionBy("location_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "location_id", "_bucket",
        F.coalesce(F.sum("_ok_in_bucket").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, ["location_id", "_bucket"]).withColumn(
        "_streak", F.col("_offset") + F.col("_local"))
    return (numbered.where(~F.col("ok"))
            .groupBy("location_id", "_streak")
            .agg(F.min(F.struct("fetched_at", "response_id")).alias("_first"),
                 F.max("fetched_at").alias("last_failed_at"),
                 F.count(F.lit(1)).alias("failures"))
            .select("location_id", F.col("_first.response_id").alias("first_response_id"),
                    F.col("_first.fetched_at").alias("first_failed_at"),
                    "last_failed_at", "failures"))
