"""Read the stored tables with their declared schemas.

Every reader passes an explicit schema, so a column with a wrong type fails
at read time instead of being guessed. Column pruning and filters on the
returned DataFrames reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def read_fetch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_updates")


def read_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_versions")


def read_daily(spark: SparkSession, tables_dir: str,
               years: Iterable[int] | None = None) -> DataFrame:
    """The stored daily table; ``years`` restricts it to those years.

    The year filter is on the partition column, so on a year-partitioned
    table it prunes directories and on a single file it becomes a pushed
    Parquet filter.
    """
    df = read_table(spark, tables_dir, "daily_weather")
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df


def read_daily_table(spark: SparkSession, path: str,
                     years: Iterable[int] | None = None) -> DataFrame:
    """A year-partitioned daily table written by :mod:`almanac.sources.partitioned_table`."""
    df = spark.read.schema(schemas.DAILY_WEATHER).parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df.select(*schemas.DAILY_COLUMNS)
