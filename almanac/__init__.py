"""almanac: daily per-location weather series on Spark.

The package lands archive responses (JSON bodies of parallel daily arrays),
validates and explodes them into typed daily rows, keeps a year-partitioned
daily table current with idempotent upserts (batch or streaming), and serves
calendar-day anomalies, monthly summaries and trailing moving metrics as
DataFrames and SQL views.

Layout:
    almanac.schemas     declared table schemas and the archive variable list
    almanac.session     session settings and the shared work folder
    almanac.functions   exact decimal means and rounding, calendar parts
    almanac.sources     table readers/writers, request planning, archive fetch
    almanac.operators   payload validation, merges, analytics, data quality
    almanac.plans       named queries over a folder of tables, views, jobs
    almanac.streaming   micro-batch refresh of the daily and status tables
"""

__version__ = "0.1.0"
