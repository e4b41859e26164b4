"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the Parquet tables ``locations``,
``fetch_runs``, ``api_responses``, ``daily_weather``, ``weather_updates`` and ``archive_versions``
(one ``<name>.parquet`` each). Every query reads whole tables; queries that
write (loads, sinks, streams, quarantine) put their output under a fresh
folder of the session's shared root (see :mod:`almanac.session`) and return
the written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import analytics, climate, merge, payloads, quality, status, versions
from almanac import session
from almanac.plans import jobs, views
from almanac.sources import archive, partitioned_table, tables
from almanac.streaming import baselines, outages, refresh

# Periods of the two period reports.
ANOMALY_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
MOVING_AVG_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_daily(spark, tables_dir)


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_locations(spark, tables_dir)

# ---------------------------------------------------------------- analytics


def attach_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of known locations with the location name."""
    return analytics.attach_location(_daily(spark, tables_dir), _locations(spark, tables_dir)).select(
        "location_id", "location_name", "date", "temp_max", "temp_min", "temp_mean",
        "precipitation", "humidity", "wind_speed")


def calendar_day_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean temp_mean per location and calendar day over all years."""
    return analytics.calendar_day_baseline(_daily(spark, tables_dir))


def attach_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row with its unrounded calendar-day baseline."""
    return analytics.attach_baseline(_daily(spark, tables_dir))


def monthly_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded monthly means and exact precipitation totals for all locations."""
    return analytics.monthly_aggregate(_daily(spark, tables_dir))


def temp_mean_7d_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-row mean of temp_mean per location."""
    return analytics.temp_mean_7d_avg(_daily(spark, tables_dir))


def temp_mean_30d_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-row mean of temp_mean per location."""
    return analytics.temp_mean_30d_avg(_daily(spark, tables_dir))


def precipitation_7d_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-row precipitation total per location."""
    return analytics.precipitation_7d_sum(_daily(spark, tables_dir))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moving-average view sorted by location and date."""
    return analytics.weather_moving_avg(_daily(spark, tables_dir), _locations(spark, tables_dir),
                                        ordered=True)


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of every stored day."""
    return analytics.calendar_parts(_daily(spark, tables_dir))


def round_2dp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-day baselines rounded half away from zero to two places."""
    return analytics.round_2dp(_daily(spark, tables_dir))


def temp_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_mean minus the unrounded calendar-day baseline."""
    return analytics.temp_deviation(_daily(spark, tables_dir))


def weather_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly view: rounded baseline and deviation per day of known locations."""
    return analytics.weather_anomaly(_daily(spark, tables_dir), _locations(spark, tables_dir))


def anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that were unusually hot or cold for their location and time of year."""
    return analytics.anomaly_detection(_daily(spark, tables_dir), _locations(spark, tables_dir))


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming of each location in degrees a year, seasons taken out."""
    return analytics.temperature_trend(_daily(spark, tables_dir))


def anomaly_for_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly view for 2025, baselines over all years."""
    start, end = ANOMALY_PERIOD
    return analytics.anomaly_for_period(_daily(spark, tables_dir), _locations(spark, tables_dir),
                                        start, end)


def weather_yoy_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly view: rounded monthly means and totals of known locations."""
    return analytics.weather_yoy_monthly(_daily(spark, tables_dir), _locations(spark, tables_dir))


def yoy_monthly_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location-month against the same month a year earlier."""
    return analytics.yoy_monthly_delta(_daily(spark, tables_dir), _locations(spark, tables_dir))


def weather_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moving-average view: trailing 7/30-row means and 7-row precipitation."""
    return analytics.weather_moving_avg(_daily(spark, tables_dir), _locations(spark, tables_dir))


def moving_avg_for_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moving-average view for January 2025, frames reaching back before it."""
    start, end = MOVING_AVG_PERIOD
    return analytics.weather_moving_avg(_daily(spark, tables_dir), _locations(spark, tables_dir),
                                        start, end)


def moving_avg_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing means and sums over the last 7 and 30 calendar days."""
    return analytics.moving_avg_calendar_days(_daily(spark, tables_dir),
                                              _locations(spark, tables_dir))


def climate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual temperature range of each location around every day of the year."""
    return climate.climate_percentiles(_daily(spark, tables_dir))


def climate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between lasting changes of each location's temperature level."""
    return climate.climate_shifts(_daily(spark, tables_dir))


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures of the week after each location's latest day, with 90% bounds."""
    return climate.temperature_forecast(_daily(spark, tables_dir))


def neighbour_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing temperatures estimated from locations nearby."""
    return climate.neighbour_fill(_daily(spark, tables_dir), location_registry(spark, tables_dir))

# ---------------------------------------------------------------- merges


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_updates(spark, tables_dir)


def latest_update_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest incoming update row of each location and day."""
    return merge.latest_update_per_key(_updates(spark, tables_dir))


def upsert_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after applying every update row as one batch."""
    return merge.upsert(_daily(spark, tables_dir), _updates(spark, tables_dir))


def sequential_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after applying the update batches in batch order."""
    return merge.sequential_batch_replay(_daily(spark, tables_dir), _updates(spark, tables_dir))


def upsert_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, how many update keys would be inserted, changed or left unchanged."""
    return merge.upsert_change_counts(_daily(spark, tables_dir), _updates(spark, tables_dir))


def revision_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and day, the change between its first and latest fetched values."""
    return merge.revision_drift(_updates(spark, tables_dir))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update rows older than the stored row of their key."""
    return merge.late_revisions(_daily(spark, tables_dir), _updates(spark, tables_dir))

# ---------------------------------------------------------------- payloads and status


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.spread_for_parsing(tables.read_responses(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_fetch_runs(spark, tables_dir)


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation outcome, error class and reason of every landed response."""
    return payloads.validate_payloads(_responses(spark, tables_dir))


def explode_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of every valid response, numbers as written (as doubles)."""
    days = payloads.explode_daily(payloads.validate(_responses(spark, tables_dir)))
    return days.dropDuplicates(["response_id", "pos"])


def normalize_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded days with stored names and DECIMAL(10,2) measures."""
    days = payloads.normalize_daily(payloads.validate(_responses(spark, tables_dir)))
    return days.dropDuplicates(["response_id", "pos"])


def payload_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days encoded as archive bodies and parsed back."""
    return payloads.payload_roundtrip(_daily(spark, tables_dir))


def response_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested versus received days of every valid response."""
    return payloads.response_date_coverage(payloads.validate(_responses(spark, tables_dir)))


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every landed response."""
    return status.load_status(payloads.validate(_responses(spark, tables_dir)),
                              _locations(spark, tables_dir))


def failed_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed responses with location, run and error."""
    return status.failed_locations(load_status(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful and failed responses per run."""
    return status.run_summary(_runs(spark, tables_dir), payloads.validate(_responses(spark, tables_dir)))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive failed fetches per location."""
    # The outcomes are read twice, so the small rows are written once: one parse per body.
    outcomes = payloads.validate(_responses(spark, tables_dir)).select(
        "response_id", "location_id", "fetched_at", "ok")
    path = session.new_work_dir(spark, "outcomes")
    outcomes.write.parquet(path)
    return status.failure_streaks(spark.read.schema(outcomes.schema).parquet(path))

# ---------------------------------------------------------------- requests and quality


def location_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with a validity flag for requesting them."""
    return archive.location_registry(_locations(spark, tables_dir))


def lookback_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-fetch window of every refresh run."""
    return archive.lookback_window(_runs(spark, tables_dir))


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive request per run and valid location."""
    return archive.plan_requests(_runs(spark, tables_dir),
                                 archive.location_registry(_locations(spark, tables_dir)))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days absent between each location's first and last stored day."""
    return quality.missing_days(_daily(spark, tables_dir))


def gap_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill requests covering each run of missing days of a valid location."""
    return quality.gap_backfill_requests(_daily(spark, tables_dir),
                                         archive.location_registry(_locations(spark, tables_dir)))


def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History summary of every stored location."""
    return quality.location_coverage(_daily(spark, tables_dir), _locations(spark, tables_dir))


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid locations whose newest stored day lags the latest refresh by over 3 days."""
    return quality.stale_locations(_daily(spark, tables_dir),
                                   archive.location_registry(_locations(spark, tables_dir)),
                                   _runs(spark, tables_dir))


def orphan_location_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored locations missing from the location table."""
    return quality.orphan_location_rows(_daily(spark, tables_dir), _locations(spark, tables_dir))


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physically impossible values among stored, incoming and archived days."""
    return quality.quality_checks({name: tables.read_table(spark, tables_dir, name) for name in
                                   ("daily_weather", "weather_updates", "archive_versions")})


def lookback_sufficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the archive's revisions that come after a day has left the refresh window."""
    return quality.lookback_sufficiency(tables.read_versions(spark, tables_dir))


def table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archive held of each fetched day at the time of the fetch."""
    return versions.versions_at_fetches(_updates(spark, tables_dir), tables.read_versions(spark, tables_dir))


def archive_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the stored table and the archive disagree, and why."""
    return versions.reconcile(spark, _daily(spark, tables_dir), tables.read_versions(spark, tables_dir))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored daily row unchanged, with the location name where known."""
    names = analytics.location_names(_locations(spark, tables_dir))
    return _daily(spark, tables_dir).join(names, "location_id", "left")


# ---------------------------------------------------------------- loads, sinks, views


def stored_copy(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Copy the stored daily table into a year-partitioned table under ``work``."""
    path = f"{work}/daily_weather"
    partitioned_table.create_table(_daily(spark, tables_dir).withColumn("year", F.year("date")), path)
    return path


def _load(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    work = session.new_work_dir(spark, f"load-{kind}")
    path = stored_copy(spark, tables_dir, work)
    jobs.load_runs(spark, _responses(spark, tables_dir), _runs(spark, tables_dir),
                   _locations(spark, tables_dir), path, work, kind)
    return jobs.read_table(spark, path)


def historical_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after applying every backfill run's landed responses."""
    return _load(spark, tables_dir, "backfill")


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after applying every refresh run's landed responses in run order."""
    return _load(spark, tables_dir, "refresh")


def concurrent_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after loading responses and update rows into it at the same time."""
    work = session.new_work_dir(spark, "concurrent-loads")
    path = stored_copy(spark, tables_dir, work)
    jobs.load_together(spark, _responses(spark, tables_dir), _updates(spark, tables_dir),
                       _locations(spark, tables_dir), path, work)
    return jobs.read_table(spark, path)


def refreshed_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly view over the table after all refresh runs."""
    return analytics.weather_anomaly(incremental_refresh(spark, tables_dir),
                                     _locations(spark, tables_dir))


def upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All update rows upserted into a year-partitioned copy of the daily table, read back."""
    work = session.new_work_dir(spark, "upsert-sink")
    path = stored_copy(spark, tables_dir, work)
    jobs.upsert_updates(spark, _updates(spark, tables_dir), path, land=False)
    return jobs.read_table(spark, path)


def quarantine_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed responses written as a table of their own, with body and label."""
    work = session.new_work_dir(spark, "quarantine")
    # Of valid responses only the outcome is written: filtering before would parse every body twice.
    outcomes = payloads.typed_payloads(payloads.validate(_responses(spark, tables_dir))).drop("days")
    outcomes.write.parquet(f"{work}/outcomes")
    status.quarantine(spark.read.schema(outcomes.schema).parquet(f"{work}/outcomes")).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the three views over the tables and report their row counts."""
    names = views.publish_views(spark, tables.table_path(tables_dir, "daily_weather"),
                                tables.table_path(tables_dir, "locations"))
    return views.view_row_counts(spark, names)


# ---------------------------------------------------------------- streams


def _updates_source(tables_dir: str) -> str:
    # A glob matching exactly the landed update file; a landing folder works the same way.
    return f"{tables_dir.rstrip('/')}/weather_update[s].parquet"


def _responses_source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/api_response[s].parquet"


def streaming_upsert_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after streaming every update row into it (newest fetch wins)."""
    work = session.new_work_dir(spark, "stream-updates")
    path = stored_copy(spark, tables_dir, work)
    refresh.stream_updates(spark, _updates_source(tables_dir), path,
                           f"{work}/checkpoint").awaitTermination()
    return jobs.read_table(spark, path)


def maintained_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar-day baselines kept current while every update row is streamed into the daily table."""
    work = session.new_work_dir(spark, "stream-baselines")
    path = stored_copy(spark, tables_dir, work)
    baselines.create_baselines(jobs.read_table(spark, path), f"{work}/baselines")
    baselines.stream_updates(spark, _updates_source(tables_dir), path, f"{work}/baselines",
                             f"{work}/checkpoint").awaitTermination()
    return baselines.read_baselines(spark, f"{work}/baselines")


def outage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than three days, from a stream of all landed responses."""
    work = session.new_work_dir(spark, "stream-outages")
    outages.stream_outages(spark, _responses_source(tables_dir), f"{work}/alerts",
                           f"{work}/checkpoint").awaitTermination()
    return outages.read_alerts(spark, f"{work}/alerts")


# DuckDB statement of maintained_baselines: the baselines of the merged table.
MAINTAINED_BASELINES_SQL = (
    "WITH daily_weather AS (" + merge.STREAMING_UPSERT_UPDATES_SQL + ") "
    "SELECT * FROM (" + analytics.CALENDAR_DAY_BASELINE_SQL + ") v")

# DuckDB statement of refreshed_moving_avg: the moving-average view over the
# newest-fetch-wins merge of daily_weather and weather_updates.
REFRESHED_MOVING_AVG_SQL = (
    "WITH daily_weather AS (" + merge.STREAMING_UPSERT_UPDATES_SQL + ") "
    "SELECT * FROM (" + analytics.WEATHER_MOVING_AVG_SQL + ") v")


def refreshed_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moving-average view over the table after the update stream is merged."""
    return analytics.weather_moving_avg(streaming_upsert_updates(spark, tables_dir),
                                        _locations(spark, tables_dir))


def streaming_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after streaming every landed response into it (newest fetch wins)."""
    work = session.new_work_dir(spark, "stream-responses")
    path = stored_copy(spark, tables_dir, work)
    refresh.stream_responses(spark, _responses_source(tables_dir), _locations(spark, tables_dir),
                             f"{work}/load_status", f"{work}/checkpoint", table_path=path,
                             quarantine_path=f"{work}/quarantine").awaitTermination()
    return jobs.read_table(spark, path)


def streaming_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-response status table kept current from a stream of landed responses."""
    work = session.new_work_dir(spark, "stream-status")
    refresh.stream_responses(spark, _responses_source(tables_dir), _locations(spark, tables_dir),
                             f"{work}/load_status", f"{work}/checkpoint").awaitTermination()
    return partitioned_table.read_partitioned(spark, f"{work}/load_status",
                                              status.STATUS_TABLE).drop("year")


# DuckDB statement of table_scan over tables named daily_weather and locations.
TABLE_SCAN_SQL = """
SELECT d.location_id, d.date, d.temp_max, d.temp_min, d.temp_mean, d.precipitation, d.humidity,
       d.wind_speed, d.fetched_at, d.year, l.name AS location_name
FROM daily_weather d LEFT JOIN locations l ON l.id = d.location_id
"""
