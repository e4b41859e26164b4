"""Declared schemas of every stored table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE_TYPE = T.DecimalType(10, 2)

# The six daily variables requested from the archive, in request order,
# paired with the column names of the stored daily table.
ARCHIVE_VARIABLES = (
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("temperature_2m_mean", "temp_mean"),
    ("precipitation_sum", "precipitation"),
    ("relative_humidity_2m_mean", "humidity"),
    ("wind_speed_10m_max", "wind_speed"),
)
VARIABLE_NAMES = tuple(v for v, _ in ARCHIVE_VARIABLES)
MEASURES = tuple(m for _, m in ARCHIVE_VARIABLES)
# Comma-joined variable list sent as the archive's `daily` parameter.
DAILY_PARAMETER = ",".join(VARIABLE_NAMES)
# Time zone in which the archive reports local days.
ARCHIVE_TIMEZONE = "America/Bogota"

KEY = ("location_id", "date")


def _measures() -> list[T.StructField]:
    return [T.StructField(m, MEASURE_TYPE, True) for m in MEASURES]


LOCATIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("as_of", T.DateType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("lookback_days", T.IntegerType(), True),
    T.StructField("start_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("triggered_by", T.StringType(), False),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("location_id", T.LongType(), False),
    T.StructField("start_date", T.DateType(), False),
    T.StructField("end_date", T.DateType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

DAILY_WEATHER = T.StructType(
    [T.StructField("location_id", T.LongType(), False),
     T.StructField("date", T.DateType(), False)]
    + _measures()
    + [T.StructField("fetched_at", T.TimestampType(), False),
       T.StructField("year", T.IntegerType(), False)]
)

WEATHER_UPDATES = T.StructType(
    [T.StructField("batch_id", T.LongType(), False),
     T.StructField("location_id", T.LongType(), False),
     T.StructField("date", T.DateType(), False)]
    + _measures()
    + [T.StructField("fetched_at", T.TimestampType(), False),
       T.StructField("pos", T.IntegerType(), False)]
)

# What the archive holds: one row per published version of a location's day.
ARCHIVE_VERSIONS = T.StructType(
    [T.StructField("location_id", T.LongType(), False),
     T.StructField("date", T.DateType(), False),
     T.StructField("published_at", T.TimestampType(), False)]
    + _measures())

# Times during which the archive did not answer for a location.
ARCHIVE_OUTAGES = T.StructType([
    T.StructField("outage_id", T.LongType(), False),
    T.StructField("location_id", T.LongType(), False),
    T.StructField("from_at", T.TimestampType(), False),
    T.StructField("until_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
])

TABLE_SCHEMAS = {
    "locations": LOCATIONS,
    "fetch_runs": FETCH_RUNS,
    "api_responses": API_RESPONSES,
    "daily_weather": DAILY_WEATHER,
    "weather_updates": WEATHER_UPDATES,
    "archive_versions": ARCHIVE_VERSIONS,
    "archive_outages": ARCHIVE_OUTAGES,
}

DAILY_COLUMNS = tuple(f.name for f in DAILY_WEATHER.fields)

# The daily table as kept by guarded (newest-fetch-wins) merges: each row also
# keeps what ranks it against later candidates of its key, its position in
# the fetched response and whether it came from an incoming fetch (1) or was
# stored before merging began (NULL or 0). Readers of the daily table select
# DAILY_COLUMNS and never see these.
GUARDED_DAILY = T.StructType(
    list(DAILY_WEATHER.fields)
    + [T.StructField("pos", T.IntegerType(), True),
       T.StructField("ingested", T.IntegerType(), True)])
GUARDED_ORDER = ("fetched_at", "ingested", "pos")
