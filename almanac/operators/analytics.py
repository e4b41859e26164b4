"""Calendar-day anomalies, monthly summaries and trailing moving metrics.

All three analyses read the daily table ``(location_id, date, measures...)``
and the location table ``(id, name, ...)``:

* anomaly: each day's ``temp_mean`` beside the exact mean of the same
  location and calendar day (month, day of month) over all years. The
  baseline is a window over ``(location_id, month, day)``, so the fact table
  is scanned and shuffled once instead of being aggregated and joined back.
* monthly: means of daily mean/max/min temperature and total precipitation
  per location, year and month. Partial aggregation runs before the shuffle,
  and names are joined to the (30x smaller) result.
* moving: trailing 7-row and 30-row means and a 7-row sum per location in
  date order. All frames share one partitioning and ordering, so Spark plans
  a single shuffle, sort and Window node.

Names are joined with an inner join, which hides rows of unknown locations.
The join carries no broadcast hint: Spark broadcasts the two-column name
table only while it is below the broadcast threshold and otherwise falls back
to a sort-merge join on ``location_id`` whose partitioning the per-location
windows reuse.

Means are exact (see :mod:`almanac.functions.exact`). Frames count rows
unless a function says it counts days. The ``*_SQL`` constants state the
same results for DuckDB over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.calendar import calendar_parts_columns
from almanac.functions.exact import exact_ratio, exact_ratio_rounded

# ---------------------------------------------------------------- helpers


def location_names(locations: DataFrame) -> DataFrame:
    """(location_id, location_name) of the location table, name unchanged."""
    return locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))


def attach_location(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily rows with their location's name; rows of unknown locations are dropped."""
    return daily.join(location_names(locations), "location_id", "inner")


def _with_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumn("month", F.month("date")).withColumn("day", F.dayofmonth("date"))


def _baseline_window_columns() -> tuple[Column, Column]:
    calendar_day = Window.partitionBy("location_id", "month", "day")
    return (F.sum("temp_mean").over(calendar_day), F.count("temp_mean").over(calendar_day))


def _between(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df

# ---------------------------------------------------------------- calendar


def calendar_parts(daily: DataFrame) -> DataFrame:
    """(location_id, date, year, month, day) of every stored day; ``year`` is derived from date."""
    return daily.select("location_id", "date", *calendar_parts_columns("date"))

# ---------------------------------------------------------------- baselines


def calendar_day_sums(daily: DataFrame) -> DataFrame:
    """Decimal sum and non-null count of temp_mean per location and calendar day."""
    return (daily
            .groupBy("location_id", F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
            .agg(F.sum("temp_mean").alias("temp_sum"), F.count("temp_mean").alias("days")))


def calendar_day_baseline(daily: DataFrame) -> DataFrame:
    """Exact mean of temp_mean per (location_id, month, day) over all years, unrounded."""
    return calendar_day_sums(daily).select(
        "location_id", "month", "day",
        exact_ratio("temp_sum", "days").alias("historical_avg_temp"), "days")


def round_2dp(daily: DataFrame) -> DataFrame:
    """Calendar-day baselines rounded to two places, halves away from zero."""
    return calendar_day_sums(daily).select(
        "location_id", "month", "day",
        exact_ratio_rounded("temp_sum", "days").alias("historical_avg_temp"))


def attach_baseline(daily: DataFrame) -> DataFrame:
    """Every daily row with the unrounded baseline of its location and calendar day."""
    s, n = _baseline_window_columns()
    return (_with_calendar(daily)
            .select("location_id", "date", "temp_mean",
                    exact_ratio(s, n).alias("historical_avg_temp")))


def temp_deviation(daily: DataFrame) -> DataFrame:
    """temp_mean minus its unrounded calendar-day baseline, as the nearest double."""
    s, n = _baseline_window_columns()
    return (_with_calendar(daily)
            .select("location_id", "date",
                    exact_ratio(F.col("temp_mean") * n - s, n).alias("temp_anomaly")))


def anomaly_detection(daily: DataFrame, locations: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Days of known locations that were unusually hot or cold for the time of year.

    A day is unusual when its deviation from the calendar-day baseline exceeds
    ``spreads`` sample standard deviations of all the location's deviations.
    ``score`` is the deviation in such units, positive for hot days.
    """
    s, n = _baseline_window_columns()
    anomalies = _with_calendar(daily).select(
        "location_id", "date", "temp_mean", exact_ratio(F.col("temp_mean") * n - s, n).alias("temp_anomaly"))
    spread = anomalies.groupBy("location_id").agg(F.stddev_samp("temp_anomaly").alias("spread"))
    unusual = anomalies.join(spread.where("spread > 0"), "location_id").where(
        F.abs("temp_anomaly") > spreads * F.col("spread"))
    return attach_location(unusual, locations).select(
        "location_id", "location_name", "date", "temp_mean", "temp_anomaly",
        (F.col("temp_anomaly") / F.col("spread")).alias("score"))


def temperature_trend(daily: DataFrame) -> DataFrame:
    """How fast each location warms, in degrees a year, with the seasons taken out.

    The slope of temp_mean over time, where both are taken relative to their
    mean over the same calendar day of all years. Sums per calendar day are
    whole numbers (days and hundredths of a degree), so they are exact. NULL
    when no calendar day has values in two years.
    """
    y = (F.col("temp_mean") * 100).cast("bigint")
    x = F.when(y.isNotNull(), F.unix_date("date").cast("bigint"))
    sums = (_with_calendar(daily).groupBy("location_id", "month", "day")
            .agg(F.count(y).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
                 F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")))
    within = {c: F.sum(F.try_divide(F.col("n") * F.col(c) - F.col("x") * F.col(c[1]), F.col("n")))
              for c in ("xx", "xy")}
    return sums.groupBy("location_id").agg(
        F.sum("n").alias("days"),
        (F.try_divide(within["xy"], within["xx"]) * 365.25 / 100).alias("trend_per_year"))


def weather_anomaly(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Each day's temp_mean beside its calendar-day baseline and the deviation.

    ``historical_avg_temp`` is the baseline rounded to two places and
    ``temp_anomaly`` is temp_mean minus the *unrounded* baseline, rounded
    afterwards.
    """
    s, n = _baseline_window_columns()
    return (_with_calendar(attach_location(daily, locations))
            .select("location_id", "location_name", "date", "temp_mean",
                    exact_ratio_rounded(s, n).alias("historical_avg_temp"),
                    exact_ratio_rounded(F.col("temp_mean") * n - s, n).alias("temp_anomaly")))


def anomaly_for_period(daily: DataFrame, locations: DataFrame, start: dt.date,
                       end: dt.date) -> DataFrame:
    """The anomaly view for days in [start, end], baselines still over all years.

    Only the period's rows are shuffled: baselines are partial aggregates of
    three columns over the whole table (combined before the shuffle) and are
    joined to the period's rows, whose date filter reaches the scan.
    """
    sums = calendar_day_sums(daily)
    days = _between(attach_location(daily.select("location_id", "date", "temp_mean"), locations),
                    start, end)
    joined = _with_calendar(days).join(sums, ["location_id", "month", "day"], "inner")
    n, s = F.col("days"), F.col("temp_sum")
    return joined.select(
        "location_id", "location_name", "date", "temp_mean",
        exact_ratio_rounded(s, n).alias("historical_avg_temp"),
        exact_ratio_rounded(F.col("temp_mean") * n - s, n).alias("temp_anomaly"))

# ---------------------------------------------------------------- monthly


def monthly_sums(daily: DataFrame) -> DataFrame:
    """Decimal sums and non-null counts per (location_id, year, month)."""
    return (daily
            .groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("temp_mean").alias("mean_sum"), F.count("temp_mean").alias("mean_n"),
                 F.sum("temp_max").alias("max_sum"), F.count("temp_max").alias("max_n"),
                 F.sum("temp_min").alias("min_sum"), F.count("temp_min").alias("min_n"),
                 F.sum("precipitation").alias("total_precipitation"),
                 F.count(F.lit(1)).alias("days")))


def monthly_aggregate(daily: DataFrame) -> DataFrame:
    """Unrounded monthly means and the exact precipitation total, all locations."""
    return monthly_sums(daily).select(
        "location_id", "year", "month",
        exact_ratio("mean_sum", "mean_n").alias("avg_temp"),
        exact_ratio("max_sum", "max_n").alias("avg_temp_max"),
        exact_ratio("min_sum", "min_n").alias("avg_temp_min"),
        "total_precipitation", "days")


def weather_yoy_monthly(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Rounded monthly figures of known locations, one row per location-month."""
    rounded = monthly_sums(daily).select(
        "location_id", "year", "month",
        exact_ratio_rounded("mean_sum", "mean_n").alias("avg_temp"),
        exact_ratio_rounded("max_sum", "max_n").alias("avg_temp_max"),
        exact_ratio_rounded("min_sum", "min_n").alias("avg_temp_min"),
        F.col("total_precipitation").cast("double").alias("total_precipitation"))
    return attach_location(rounded, locations).select(
        "location_id", "location_name", "year", "month",
        "avg_temp", "avg_temp_max", "avg_temp_min", "total_precipitation")


def yoy_monthly_delta(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Each location-month beside the same month of the previous year.

    The previous year is found with a range frame of exactly one year back
    on ``(location_id, month)`` ordered by year, so a missing year gives NULL
    rather than an older year. Changes are computed from exact sums and
    counts and rounded once.
    """
    sums = monthly_sums(daily).select("location_id", "year", "month",
                                      "mean_sum", "mean_n", "total_precipitation")
    prev = Window.partitionBy("location_id", "month").orderBy("year").rangeBetween(-1, -1)
    with_prev = sums.select(
        "*",
        F.max("mean_sum").over(prev).alias("prev_sum"),
        F.max("mean_n").over(prev).alias("prev_n"),
        F.max("total_precipitation").over(prev).alias("prev_precipitation"))
    cur_n, prev_n = F.col("mean_n"), F.col("prev_n")
    out = with_prev.select(
        "location_id", "year", "month",
        exact_ratio_rounded("mean_sum", "mean_n").alias("avg_temp"),
        exact_ratio_rounded("prev_sum", "prev_n").alias("prev_avg_temp"),
        exact_ratio_rounded(F.col("mean_sum") * prev_n - F.col("prev_sum") * cur_n,
                            cur_n * prev_n).alias("temp_change"),
        F.col("total_precipitation").cast("double").alias("total_precipitation"),
        F.col("prev_precipitation").cast("double").alias("prev_total_precipitation"),
        F.round(F.col("total_precipitation") - F.col("prev_precipitation"), 2)
        .cast("double").alias("precipitation_change"))
    return attach_location(out, locations).select(
        "location_id", "location_name", "year", "month", "avg_temp", "prev_avg_temp",
        "temp_change", "total_precipitation", "prev_total_precipitation", "precipitation_change")

# ---------------------------------------------------------------- moving


def _row_frames() -> tuple[Window, Window]:
    by_date = Window.partitionBy("location_id").orderBy("date")
    return by_date.rowsBetween(-6, Window.currentRow), by_date.rowsBetween(-29, Window.currentRow)


def moving_sums(daily: DataFrame) -> DataFrame:
    """Trailing 7-row and 30-row sums and counts per location in date order."""
    w7, w30 = _row_frames()
    return daily.select(
        "*",
        F.sum("temp_mean").over(w7).alias("t7_sum"), F.count("temp_mean").over(w7).alias("t7_n"),
        F.sum("temp_mean").over(w30).alias("t30_sum"), F.count("temp_mean").over(w30).alias("t30_n"),
        F.sum("precipitation").over(w7).alias("p7_sum"))


def temp_mean_7d_avg(daily: DataFrame) -> DataFrame:
    w7, _ = _row_frames()
    return daily.select(
        "location_id", "date",
        exact_ratio(F.sum("temp_mean").over(w7), F.count("temp_mean").over(w7))
        .alias("temp_mean_7d_avg"))


def temp_mean_30d_avg(daily: DataFrame) -> DataFrame:
    _, w30 = _row_frames()
    return daily.select(
        "location_id", "date",
        exact_ratio(F.sum("temp_mean").over(w30), F.count("temp_mean").over(w30))
        .alias("temp_mean_30d_avg"))


def precipitation_7d_sum(daily: DataFrame) -> DataFrame:
    w7, _ = _row_frames()
    return daily.select("location_id", "date",
                        F.sum("precipitation").over(w7).alias("precipitation_7d_sum"))


# Rows of history a 30-row frame can reach back, and the calendar span that
# holds them for a location without long gaps.
FRAME_ROWS_BACK = 29
PERIOD_LOOKBACK_DAYS = 60


def rows_for_period(daily: DataFrame, start: dt.date, end: dt.date,
                    rows_back: int = FRAME_ROWS_BACK,
                    lookback_days: int | None = None) -> DataFrame:
    """The daily rows that row frames of days in [start, end] can reach.

    Reads the period plus ``lookback_days`` before it (a filter that reaches
    the scan and prunes year partitions). A location with fewer than
    ``rows_back`` rows in that lookback, where a frame may reach further
    back across a gap, also contributes all its older rows.
    """
    if lookback_days is None:
        lookback_days = PERIOD_LOOKBACK_DAYS
    window_start = start - dt.timedelta(days=lookback_days)
    recent = daily.where((F.col("date") >= F.lit(window_start)) & (F.col("date") <= F.lit(end)))
    sparse = (recent.groupBy("location_id")
              .agg(F.count_if(F.col("date") < F.lit(start)).alias("_before"))
              .where(F.col("_before") < rows_back).select("location_id"))
    older = daily.where(F.col("date") < F.lit(window_start)).join(sparse, "location_id",
                                                                   "left_semi")
    return recent.unionByName(older)


def weather_moving_avg(daily: DataFrame, locations: DataFrame,
                       start: dt.date | None = None, end: dt.date | None = None,
                       ordered: bool = False) -> DataFrame:
    """Daily values of known locations with trailing 7/30-row means and a 7-row sum.

    With ``start`` and ``end`` only days in the period are returned, but
    their frames still reach back before it: the input is narrowed to the
    rows those frames can touch (:func:`rows_for_period`) and the period
    filter is applied after the frames. ``ordered`` sorts by location and
    date (a range shuffle), which only readers that need the order should ask
    for.
    """
    if start is not None and end is not None:
        daily = rows_for_period(daily, start, end)
    named = attach_location(daily.select("location_id", "date", "temp_mean", "precipitation"),
                            locations)
    out = moving_sums(named).select(
        "location_id", "location_name", "date", "temp_mean", "precipitation",
        exact_ratio("t7_sum", "t7_n").alias("temp_mean_7d_avg"),
        exact_ratio("t30_sum", "t30_n").alias("temp_mean_30d_avg"),
        F.col("p7_sum").cast("double").alias("precipitation_7d_sum"))
    out = _between(out, start, end)
    return out.orderBy("location_id", "date") if ordered else out


def moving_avg_calendar_days(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Trailing means and sums over the last 7 and 30 calendar days (range frames)."""
    by_day = Window.partitionBy("location_id").orderBy(F.unix_date("date"))
    d7, d30 = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-29, 0)
    named = attach_location(daily.select("location_id", "date", "temp_mean", "precipitation"),
                            locations)
    return named.select(
        "location_id", "location_name", "date",
        exact_ratio(F.sum("temp_mean").over(d7), F.count("temp_mean").over(d7))
        .alias("temp_mean_7d_avg"),
        exact_ratio(F.sum("temp_mean").over(d30), F.count("temp_mean").over(d30))
        .alias("temp_mean_30d_avg"),
        F.sum("precipitation").over(d7).cast("double").alias("precipitation_7d_sum"))


# ---------------------------------------------------------------- DuckDB statements
# Same results in DuckDB SQL over tables named daily_weather and locations.
# Exact means: with h the sum in integer hundredths and n the count,
# nearest double = h / (100 n); rounded = sign(h) * ((2|h| + n) // (2n)) / 100.


def _near(h: str, n: str) -> str:
    return f"(CAST({h} AS DOUBLE) / CAST(100 * ({n}) AS DOUBLE))"


def _round(h: str, n: str) -> str:
    return (f"(CAST(sign({h}) * ((2 * abs({h}) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100)")


def _hundredths(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS BIGINT)"


CALENDAR_PARTS_SQL = """
SELECT location_id, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM daily_weather
"""

_BASELINE_CTE = """
WITH b AS (
  SELECT location_id, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
         sum(temp_mean) AS s, count(temp_mean) AS n
  FROM daily_weather GROUP BY 1, 2, 3)
"""

CALENDAR_DAY_BASELINE_SQL = _BASELINE_CTE + f"""
SELECT location_id, month, day, {_near(_hundredths('s'), 'n')} AS historical_avg_temp,
       CAST(n AS BIGINT) AS days
FROM b
"""

ROUND_2DP_SQL = _BASELINE_CTE + f"""
SELECT location_id, month, day, {_round(_hundredths('s'), 'n')} AS historical_avg_temp FROM b
"""

ATTACH_BASELINE_SQL = _BASELINE_CTE + f"""
SELECT d.location_id, d.date, d.temp_mean, {_near(_hundredths('b.s'), 'b.n')} AS historical_avg_temp
FROM daily_weather d JOIN b ON b.location_id = d.location_id
  AND b.month = month(d.date) AND b.day = day(d.date)
"""

TEMP_DEVIATION_SQL = _BASELINE_CTE + f"""
SELECT d.location_id, d.date,
       {_near(_hundredths('d.temp_mean * b.n - b.s'), 'b.n')} AS temp_anomaly
FROM daily_weather d JOIN b ON b.location_id = d.location_id
  AND b.month = month(d.date) AND b.day = day(d.date)
"""

ATTACH_LOCATION_SQL = """
SELECT d.location_id, l.name AS location_name, d.date, d.temp_max, d.temp_min, d.temp_mean,
       d.precipitation, d.humidity, d.wind_speed
FROM daily_weather d JOIN locations l ON l.id = d.location_id
"""

WEATHER_ANOMALY_SQL = _BASELINE_CTE + f"""
SELECT d.location_id, l.name AS location_name, d.date, d.temp_mean,
       {_round(_hundredths('b.s'), 'b.n')} AS historical_avg_temp,
       {_round(_hundredths('d.temp_mean * b.n - b.s'), 'b.n')} AS temp_anomaly
FROM daily_weather d
JOIN locations l ON l.id = d.location_id
JOIN b ON b.location_id = d.location_id AND b.month = month(d.date) AND b.day = day(d.date)
"""

ANOMALY_FOR_PERIOD_SQL = ("SELECT * FROM (" + WEATHER_ANOMALY_SQL + ") a "
                          "WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'")

_MONTHLY_CTE = """
WITH m AS (
  SELECT location_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(temp_mean) AS ts, count(temp_mean) AS tn, sum(temp_max) AS xs, count(temp_max) AS xn,
         sum(temp_min) AS ns, count(temp_min) AS nn, sum(precipitation) AS ps,
         count(*) AS days
  FROM daily_weather GROUP BY 1, 2, 3)
"""

MONTHLY_AGGREGATE_SQL = _MONTHLY_CTE + f"""
SELECT location_id, year, month,
       {_near(_hundredths('ts'), 'tn')} AS avg_temp,
       {_near(_hundredths('xs'), 'xn')} AS avg_temp_max,
       {_near(_hundredths('ns'), 'nn')} AS avg_temp_min,
       CAST(ps AS DECIMAL(20, 2)) AS total_precipitation, CAST(days AS BIGINT) AS days
FROM m
"""

WEATHER_YOY_MONTHLY_SQL = _MONTHLY_CTE + f"""
SELECT m.location_id, l.name AS location_name, year, month,
       {_round(_hundredths('ts'), 'tn')} AS avg_temp,
       {_round(_hundredths('xs'), 'xn')} AS avg_temp_max,
       {_round(_hundredths('ns'), 'nn')} AS avg_temp_min,
       CAST(ps AS DOUBLE) AS total_precipitation
FROM m JOIN locations l ON l.id = m.location_id
"""

YOY_MONTHLY_DELTA_SQL = _MONTHLY_CTE + f"""
SELECT c.location_id, l.name AS location_name, c.year, c.month,
       {_round(_hundredths('c.ts'), 'c.tn')} AS avg_temp,
       {_round(_hundredths('p.ts'), 'p.tn')} AS prev_avg_temp,
       {_round(_hundredths('c.ts * p.tn - p.ts * c.tn'), 'c.tn * p.tn')} AS temp_change,
       CAST(c.ps AS DOUBLE) AS total_precipitation,
       CAST(p.ps AS DOUBLE) AS prev_total_precipitation,
       CAST(c.ps - p.ps AS DOUBLE) AS precipitation_change
FROM m c
JOIN locations l ON l.id = c.location_id
LEFT JOIN m p ON p.location_id = c.location_id AND p.month = c.month AND p.year = c.year - 1
"""

_MOVING_CTE = """
WITH w AS (
  SELECT d.location_id, l.name AS location_name, d.date, d.temp_mean, d.precipitation,
         sum(temp_mean) OVER r7 AS s7, count(temp_mean) OVER r7 AS n7,
         sum(temp_mean) OVER r30 AS s30, count(temp_mean) OVER r30 AS n30,
         sum(precipitation) OVER r7 AS p7
  FROM daily_weather d JOIN locations l ON l.id = d.location_id
  WINDOW r7 AS (PARTITION BY d.location_id ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         r30 AS (PARTITION BY d.location_id ORDER BY d.date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""

WEATHER_MOVING_AVG_SQL = _MOVING_CTE + f"""
SELECT location_id, location_name, date, temp_mean, precipitation,
       {_near(_hundredths('s7'), 'n7')} AS temp_mean_7d_avg,
       {_near(_hundredths('s30'), 'n30')} AS temp_mean_30d_avg,
       CAST(p7 AS DOUBLE) AS precipitation_7d_sum
FROM w
"""

MOVING_AVG_FOR_PERIOD_SQL = ("SELECT * FROM (" + WEATHER_MOVING_AVG_SQL + ") a "
                             "WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'")

ORDERED_SERIES_SQL = WEATHER_MOVING_AVG_SQL + " ORDER BY location_id, date"

_ROW_FRAMES_CTE = """
WITH w AS (
  SELECT location_id, date,
         sum(temp_mean) OVER r7 AS s7, count(temp_mean) OVER r7 AS n7,
         sum(temp_mean) OVER r30 AS s30, count(temp_mean) OVER r30 AS n30,
         sum(precipitation) OVER r7 AS p7
  FROM daily_weather
  WINDOW r7 AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         r30 AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""

TEMP_MEAN_7D_AVG_SQL = _ROW_FRAMES_CTE + f"""
SELECT location_id, date, {_near(_hundredths('s7'), 'n7')} AS temp_mean_7d_avg FROM w
"""

TEMP_MEAN_30D_AVG_SQL = _ROW_FRAMES_CTE + f"""
SELECT location_id, date, {_near(_hundredths('s30'), 'n30')} AS temp_mean_30d_avg FROM w
"""

PRECIPITATION_7D_SUM_SQL = _ROW_FRAMES_CTE + """
SELECT location_id, date, CAST(p7 AS DECIMAL(20, 2)) AS precipitation_7d_sum FROM w
"""

MOVING_AVG_CALENDAR_DAYS_SQL = f"""
WITH w AS (
  SELECT d.location_id, l.name AS location_name, d.date,
         sum(temp_mean) OVER d7 AS s7, count(temp_mean) OVER d7 AS n7,
         sum(temp_mean) OVER d30 AS s30, count(temp_mean) OVER d30 AS n30,
         sum(precipitation) OVER d7 AS p7
  FROM daily_weather d JOIN locations l ON l.id = d.location_id
  WINDOW d7 AS (PARTITION BY d.location_id ORDER BY d.date
                RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
         d30 AS (PARTITION BY d.location_id ORDER BY d.date
                 RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW))
SELECT location_id, location_name, date,
       {_near(_hundredths('s7'), 'n7')} AS temp_mean_7d_avg,
       {_near(_hundredths('s30'), 'n30')} AS temp_mean_30d_avg,
       CAST(p7 AS DOUBLE) AS precipitation_7d_sum
FROM w
"""

ANOMALY_DETECTION_SQL = """
WITH anomalies AS (
    SELECT location_id, date, temp_mean, CAST(temp_mean AS DOUBLE)
           - avg(temp_mean) OVER (PARTITION BY location_id, month(date), day(date)) AS temp_anomaly
    FROM daily_weather
), spreads AS (
    SELECT *, stddev_samp(temp_anomaly) OVER (PARTITION BY location_id) AS spread FROM anomalies
)
SELECT location_id, name AS location_name, date, temp_mean, temp_anomaly, temp_anomaly / spread AS score
FROM spreads JOIN locations ON id = location_id
WHERE spread > 0 AND abs(temp_anomaly) > 3 * spread
"""

TEMPERATURE_TREND_SQL = """
WITH parts AS (
    SELECT location_id, temp_mean, date_diff('day', DATE '2000-01-01', date) AS t,
           avg(t) FILTER (temp_mean IS NOT NULL) OVER same_day AS t0, avg(temp_mean) OVER same_day AS y0
    FROM daily_weather WINDOW same_day AS (PARTITION BY location_id, month(date), day(date))
)
SELECT location_id, count(temp_mean) AS days,
       sum((t - t0) * (temp_mean - y0)) / nullif(sum((t - t0) * (t - t0)) FILTER (temp_mean IS NOT NULL), 0)
       * 365.25 AS trend_per_year
FROM parts GROUP BY location_id
"""
