"""Data-quality reports on the stored daily table.

Gaps are found with ``lead(date)`` per location in date order: one window
over the location's days, which are bounded by the calendar (one row per
day). Each gap expands only into its own missing days.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac import schemas
from almanac.sources.archive import DEFAULT_LOOKBACK_DAYS


def _gaps(daily: DataFrame) -> DataFrame:
    """(location_id, gap_start, gap_end) for each run of missing days between stored days."""
    following = F.lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    steps = daily.select("location_id", "date", following.alias("_next"))
    return steps.where(F.datediff("_next", "date") > 1).select(
        "location_id", F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"))


def missing_days(daily: DataFrame) -> DataFrame:
    """Every day absent from a location's series between its first and last stored day."""
    return _gaps(daily).select(
        "location_id", F.explode(F.sequence("gap_start", "gap_end")).alias("date"))


def gap_backfill_requests(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """One backfill request per run of missing days of a valid location."""
    valid = registry.where("valid").select(
        F.col("id").alias("location_id"), F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"))
    return _gaps(daily).join(valid, "location_id", "inner").select(
        "location_id", F.col("gap_start").alias("start_date"), F.col("gap_end").alias("end_date"),
        (F.datediff("gap_end", "gap_start") + 1).alias("days"), "latitude", "longitude",
        F.lit(schemas.DAILY_PARAMETER).alias("daily"),
        F.lit(schemas.ARCHIVE_TIMEZONE).alias("timezone"))


def _per_location(daily: DataFrame) -> DataFrame:
    return daily.groupBy("location_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("temp_mean").isNull()).alias("null_temp_mean"),
        F.count_if(F.col("precipitation").isNull()).alias("null_precipitation"))


def location_coverage(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Per stored location: first/last day, days held and missing, null counts, known id."""
    known = locations.select(F.col("id").alias("location_id"), F.lit(True).alias("_known"))
    per = _per_location(daily).join(known, "location_id", "left")
    return per.select(
        "location_id", "first_date", "last_date", "days",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint").alias("missing"),
        "null_temp_mean", "null_precipitation",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def orphan_location_rows(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored locations missing from the location table, with their row counts and span.

    Aggregated before the anti join, so only one row per location meets the
    location table.
    """
    per = daily.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    ids = locations.select(F.col("id").alias("location_id"))
    return per.join(ids, "location_id", "left_anti")


def stale_locations(daily: DataFrame, registry: DataFrame, runs: DataFrame,
                    grace_days: int = 3) -> DataFrame:
    """Valid locations whose newest stored day lags the latest refresh.

    The expected newest day is the day before the latest refresh run's
    ``as_of``. ``days_behind`` counts the days from the location's newest
    stored day to it (NULL when the location has no rows); a location is
    stale when it has no rows or lags by more than ``grace_days``. The
    expected day is a scalar subquery over the run table.
    """
    expected = runs.where(F.col("kind") == "refresh").agg(
        F.date_sub(F.max("as_of"), 1)).scalar()
    newest = daily.groupBy("location_id").agg(F.max("date").alias("last_date"))
    valid = registry.where("valid").select(F.col("id").alias("location_id"), "name")
    behind = F.datediff("expected_date", "last_date")
    return (valid.join(newest, "location_id", "left")
            .withColumn("expected_date", expected)
            .select("location_id", "name", "last_date", "expected_date",
                    behind.alias("days_behind"),
                    (F.col("last_date").isNull() | (behind > grace_days)).alias("stale")))


def impossible_values() -> dict[str, Column]:
    """Checks that no real day fails, by name; comparisons with NULL never fail."""
    low, high, mean = F.col("temp_min"), F.col("temp_max"), F.col("temp_mean")
    return {
        "temperature": (low > high) | (mean < low) | (mean > high),
        "precipitation": F.col("precipitation") < 0,
        "humidity": (F.col("humidity") < 0) | (F.col("humidity") > 100),
        "wind_speed": F.col("wind_speed") < 0,
    }


def quality_checks(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source, location, day and failed check: how many distinct rows fail it.

    ``sources`` maps a name to a table of daily rows. Only failing rows are
    shuffled; identical repeated rows count once.
    """
    found = []
    for name, rows in sources.items():
        failed = F.filter(F.array(*[F.when(fails, F.lit(check))
                                    for check, fails in impossible_values().items()]),
                          lambda check: check.isNotNull())
        bad = rows.withColumn("_failed", failed).where(F.size("_failed") > 0).distinct()
        found.append(bad.select(F.lit(name).alias("source"), "location_id", "date",
                                F.explode("_failed").alias("failed_check")))
    return reduce(DataFrame.union, found).groupBy(
        "source", "location_id", "date", "failed_check").agg(F.count("*").alias("failures"))


def lookback_sufficiency(versions: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per location, the share of published versions that a refresh comes too late to catch.

    A version's age is the number of days from its day to its publication, both
    in the archive's time zone. A refresh re-fetches ``lookback_days`` days, so
    older versions are ``late``. ``lookback_needed`` is the lookback, at least a
    day, with which none would be.
    """
    local = F.convert_timezone(None, F.lit(schemas.ARCHIVE_TIMEZONE), F.col("published_at").cast("timestamp_ntz"))
    aged = versions.select("location_id", F.datediff(local.cast("date"), "date").alias("age"))
    counted = aged.groupBy("location_id").agg(
        F.count("*").alias("revisions"), F.count_if(F.col("age") > lookback_days).alias("late"),
        F.greatest(F.max("age"), F.lit(1)).alias("lookback_needed"))
    return counted.select("location_id", "revisions", "late",
                          (F.col("late") / F.col("revisions")).alias("late_share"), "lookback_needed")


# ---------------------------------------------------------------- DuckDB statements

_GAPS_CTE = """
WITH s AS (
  SELECT location_id, date, lead(date) OVER (PARTITION BY location_id ORDER BY date) AS nxt
  FROM daily_weather),
g AS (
  SELECT location_id, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end
  FROM s WHERE nxt - date > 1)
"""

MISSING_DAYS_SQL = _GAPS_CTE + """
SELECT location_id, CAST(unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS DATE) AS date
FROM g
"""

GAP_BACKFILL_REQUESTS_SQL = _GAPS_CTE + f"""
SELECT g.location_id, gap_start AS start_date, gap_end AS end_date,
       CAST(gap_end - gap_start + 1 AS INTEGER) AS days, l.lat AS latitude, l.lon AS longitude,
       '{schemas.DAILY_PARAMETER}' AS daily, '{schemas.ARCHIVE_TIMEZONE}' AS timezone
FROM g JOIN locations l ON l.id = g.location_id
WHERE l.name IS NOT NULL AND l.lat BETWEEN -90 AND 90 AND l.lon BETWEEN -180 AND 180
"""

LOCATION_COVERAGE_SQL = """
SELECT d.location_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing,
       count(*) FILTER (WHERE temp_mean IS NULL) AS null_temp_mean,
       count(*) FILTER (WHERE precipitation IS NULL) AS null_precipitation,
       bool_or(l.id IS NOT NULL) AS known
FROM daily_weather d LEFT JOIN locations l ON l.id = d.location_id
GROUP BY d.location_id
"""

ORPHAN_LOCATION_ROWS_SQL = """
SELECT location_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM daily_weather d
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.id = d.location_id)
GROUP BY location_id
"""

STALE_LOCATIONS_SQL = """
WITH e AS (SELECT CAST(max(as_of) - 1 AS DATE) AS expected_date FROM fetch_runs
           WHERE kind = 'refresh'),
n AS (SELECT location_id, max(date) AS last_date FROM daily_weather GROUP BY 1)
SELECT l.id AS location_id, l.name, n.last_date, e.expected_date,
       CAST(e.expected_date - n.last_date AS INTEGER) AS days_behind,
       n.last_date IS NULL OR e.expected_date - n.last_date > 3 AS stale
FROM locations l LEFT JOIN n ON n.location_id = l.id CROSS JOIN e
WHERE l.name IS NOT NULL AND l.lat BETWEEN -90 AND 90 AND l.lon BETWEEN -180 AND 180
"""

QUALITY_CHECKS_SQL = """
WITH checked AS (
    SELECT 'daily_weather' AS source, * FROM (SELECT DISTINCT * FROM daily_weather)
    UNION ALL BY NAME
    SELECT 'weather_updates' AS source, * FROM (SELECT DISTINCT * FROM weather_updates)
    UNION ALL BY NAME
    SELECT 'archive_versions' AS source, * FROM (SELECT DISTINCT * FROM archive_versions)
), failed AS (
    SELECT source, location_id, date, 'temperature' AS failed_check FROM checked
    WHERE temp_min > temp_max OR temp_mean < temp_min OR temp_mean > temp_max
    UNION ALL
    SELECT source, location_id, date, 'precipitation' FROM checked WHERE precipitation < 0
    UNION ALL
    SELECT source, location_id, date, 'humidity' FROM checked WHERE humidity NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT source, location_id, date, 'wind_speed' FROM checked WHERE wind_speed < 0
)
SELECT source, location_id, date, failed_check, count(*) AS failures FROM failed GROUP BY ALL
"""

LOOKBACK_SUFFICIENCY_SQL = f"""
WITH aged AS (
    SELECT location_id, date_diff('day', date, CAST(
        CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE '{schemas.ARCHIVE_TIMEZONE}' AS DATE)) AS age
    FROM archive_versions
)
SELECT location_id, count(*) AS revisions, count(*) FILTER (age > 3) AS late,
       count(*) FILTER (age > 3) / count(*) AS late_share,
       CAST(greatest(max(age), 1) AS INTEGER) AS lookback_needed
FROM aged GROUP BY location_id
"""
