"""Calendar-day baselines that follow a stream of updates.

The baselines are a table of exact sums and counts of ``temp_mean`` per location
and calendar day. Each micro-batch is merged into the daily table, and what it
changed there is added to the sums or taken from them, so the daily table is
never read as a whole again.

A change must count once even if the batch is stopped halfway and run again.
Before the daily table changes, the batch's changes are therefore written down;
a second run uses what the first has written. Every baseline also holds the
number of the last batch it took up, and skips a batch that it has already.
Only this stream may write to the daily table while it runs, since it can't see
what others change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from almanac import schemas
from almanac.functions.exact import exact_ratio
from almanac.operators import analytics
from almanac.operators.merge import KEY, keep_greatest
from almanac.plans import jobs
from almanac.sources import files, partitioned_table
from almanac.streaming import refresh

CALENDAR_DAY = ["location_id", "month", "day"]
SUM = T.DecimalType(20, 2)

#: Stored form of the baselines, partitioned by month: a day's updates touch few calendar days.
BASELINE_TABLE = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("day", T.IntegerType()),
    T.StructField("temp_sum", SUM), T.StructField("days", T.LongType()),
    T.StructField("batch", T.LongType()), T.StructField("month", T.IntegerType())])


def create_baselines(daily: DataFrame, path: str) -> None:
    """Write the baselines of a daily table, from which a stream of updates keeps them current."""
    sums = analytics.calendar_day_sums(daily)
    rows = sums.select("location_id", "day", F.coalesce("temp_sum", F.lit(0)).cast(SUM).alias("temp_sum"), "days",
                       F.lit(-1).cast("long").alias("batch"), "month")
    partitioned_table.create_table(rows, path, "month")


def read_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Exact mean of temp_mean per location and calendar day, and the number of values behind it."""
    stored = partitioned_table.read_partitioned(spark, path, BASELINE_TABLE, "month")
    mean = F.when(F.col("days") > 0, exact_ratio("temp_sum", "days"))
    return stored.select(*CALENDAR_DAY, mean.alias("historical_avg_temp"), "days")


def baseline_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """What merging ``updates`` will add to each calendar day's sum and count of temp_mean.

    ``stored`` is the daily table with what ranks its rows (``schemas.GUARDED_DAILY``).
    Updates that lose to a stored row change nothing. A new day without a value
    gives its calendar day a row of zeros.
    """
    rank = [F.col("fetched_at"), F.coalesce("ingested", F.lit(0)).alias("ingested"),
            F.coalesce("pos", F.lit(-1)).alias("pos")]
    new = keep_greatest(updates.withColumn("ingested", F.lit(1)), KEY, ["fetched_at", "pos"],
                        ["temp_mean", "fetched_at", "ingested", "pos"])
    new = new.select(*KEY, F.struct(*rank).alias("rank"), "temp_mean")
    old = stored.select(*KEY, F.struct(*rank).alias("old_rank"), F.col("temp_mean").alias("old_temp"))
    won = new.join(old, KEY, "left").where("old_rank is null or rank > old_rank")
    change = F.coalesce("temp_mean", F.lit(0)) - F.coalesce("old_temp", F.lit(0))
    count = F.col("temp_mean").isNotNull().cast("long") - F.col("old_temp").isNotNull().cast("long")
    return won.groupBy("location_id", F.month("date").alias("month"), F.dayofmonth("date").alias("day")).agg(
        F.sum(change).cast(SUM).alias("sum_change"), F.sum(count).alias("days_change"))


def apply_updates(spark: SparkSession, batch: DataFrame, number: int, table_path: str, baselines_path: str,
                  changes_path: str) -> None:
    """Merge one batch of updates into the daily table and its changes into the baselines.

    Running a batch again, after a stop at any point, changes nothing more.
    """
    written_down = f"{changes_path}/{number}"
    if "_SUCCESS" not in files.list_files(spark, written_down):
        years = [r[0] for r in batch.select(F.year("date")).distinct().collect()]
        stored = partitioned_table.read_partitioned(spark, table_path, schemas.GUARDED_DAILY, values=years)
        baseline_changes(stored, batch).write.mode("overwrite").parquet(written_down)
    changes = spark.read.parquet(written_down)
    jobs.upsert_updates(spark, batch, table_path, newest_fetch_wins=True, land=False)
    months = [r[0] for r in changes.select("month").distinct().collect()]
    held = partitioned_table.read_partitioned(spark, baselines_path, BASELINE_TABLE, "month", months)
    open_to_it = held.where(F.col("batch") < number)
    done = held.where(F.col("batch") >= number).select(*CALENDAR_DAY)
    moved = changes.join(done, CALENDAR_DAY, "left_anti").join(open_to_it, CALENDAR_DAY, "left").select(
        "location_id", "day", (F.coalesce("temp_sum", F.lit(0)) + F.col("sum_change")).cast(SUM).alias("temp_sum"),
        (F.coalesce("days", F.lit(0)) + F.col("days_change")).alias("days"),
        F.lit(number).cast("long").alias("batch"), "month")
    # Landed first, since the merge replaces the files that these rows are made from.
    partitioned_table.merge_into(spark, baselines_path, moved, CALENDAR_DAY, ["batch"], BASELINE_TABLE, "month")


def stream_updates(spark: SparkSession, source_path: str, table_path: str, baselines_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge update-row files into the daily table (newest fetch wins) and keep its baselines current."""
    stream = refresh.landed_files(spark, schemas.WEATHER_UPDATES, max_files_per_trigger).parquet(source_path)

    def apply(batch: DataFrame, number: int) -> None:
        apply_updates(batch.sparkSession, batch, number, table_path, baselines_path, f"{checkpoint}/_changes")

    return refresh.start(stream, apply, checkpoint, available_now)
