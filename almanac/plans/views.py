"""The three dashboard views, published as named, replaceable SQL views.

Views are defined by SQL text over the table locations, not by a DataFrame
plan: a temporary view made from SQL text is parsed and resolved again at
every read, so it lists the table's files anew and reflects every merge,
while a view made from a DataFrame would keep the file listing it saw when
it was created. The statements use the same exact means as
:mod:`almanac.operators.analytics` and give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import schemas

VIEW_NAMES = ("vw_weather_anomaly", "vw_weather_yoy_monthly", "vw_weather_moving_avg")


def _rounded(s: str, n: str) -> str:
    return (f"CAST(round(try_divide(CAST({s} AS DECIMAL(24,2)), CAST({n} AS DECIMAL(10,0))), 2)"
            " AS DOUBLE)")


def _nearest(s: str, n: str) -> str:
    return f"try_divide(CAST(CAST({s} * 100 AS BIGINT) AS DOUBLE), CAST({n} * 100 AS DOUBLE))"


def _source(path: str, schema) -> str:
    cols = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                     for f in schema.fields)
    return f"(SELECT {cols} FROM parquet.`{path}`)"


def view_statements(daily_path: str, locations_path: str) -> dict[str, str]:
    """SQL text of the three views over the daily and location tables at these paths."""
    daily = _source(daily_path, schemas.DAILY_WEATHER)
    locations = _source(locations_path, schemas.LOCATIONS)
    anomaly = f"""
SELECT location_id, location_name, date, temp_mean,
       {_rounded('s', 'n')} AS historical_avg_temp,
       {_rounded('temp_mean * n - s', 'n')} AS temp_anomaly
FROM (SELECT d.location_id, l.name AS location_name, d.date, d.temp_mean,
             sum(d.temp_mean) OVER cal AS s, count(d.temp_mean) OVER cal AS n
      FROM {daily} d JOIN {locations} l ON l.id = d.location_id
      WINDOW cal AS (PARTITION BY d.location_id, month(d.date), dayofmonth(d.date)))"""
    monthly = f"""
SELECT m.location_id, l.name AS location_name, year, month,
       {_rounded('ts', 'tn')} AS avg_temp, {_rounded('xs', 'xn')} AS avg_temp_max,
       {_rounded('ns', 'nn')} AS avg_temp_min, CAST(ps AS DOUBLE) AS total_precipitation
FROM (SELECT location_id, year(date) AS year, month(date) AS month,
             sum(temp_mean) AS ts, count(temp_mean) AS tn, sum(temp_max) AS xs,
             count(temp_max) AS xn, sum(temp_min) AS ns, count(temp_min) AS nn,
             sum(precipitation) AS ps
      FROM {daily} GROUP BY location_id, year(date), month(date)) m
JOIN {locations} l ON l.id = m.location_id"""
    moving = f"""
SELECT location_id, location_name, date, temp_mean, precipitation,
       {_nearest('s7', 'n7')} AS temp_mean_7d_avg, {_nearest('s30', 'n30')} AS temp_mean_30d_avg,
       CAST(p7 AS DOUBLE) AS precipitation_7d_sum
FROM (SELECT d.location_id, l.name AS location_name, d.date, d.temp_mean, d.precipitation,
             sum(d.temp_mean) OVER r7 AS s7, count(d.temp_mean) OVER r7 AS n7,
             sum(d.temp_mean) OVER r30 AS s30, count(d.temp_mean) OVER r30 AS n30,
             sum(d.precipitation) OVER r7 AS p7
      FROM {daily} d JOIN {locations} l ON l.id = d.location_id
      WINDOW r7 AS (PARTITION BY d.location_id ORDER BY d.date
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             r30 AS (PARTITION BY d.location_id ORDER BY d.date
                     ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""
    return dict(zip(VIEW_NAMES, (anomaly, monthly, moving)))


def publish_views(spark: SparkSession, daily_path: str, locations_path: str) -> list[str]:
    """Create or replace the three temporary views; returns their names."""
    for name, sql in view_statements(daily_path, locations_path).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """(view_name, row_count) of each view, computed lazily by Spark."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
