"""The daily and location tables in a relational database, through JDBC.

Reading splits the daily table on ``location_id`` into parallel range
queries. Writing an upsert lands the rows in a staging table with Spark's
JDBC writer (parallel inserts from the executors) and then applies one
set-based statement in the database, so the target's unique key on
(location_id, date) decides inserts and updates atomically.

Nothing here is exercised against a live database in this repository; the
statement text and the read options are tested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almanac import schemas

DAILY_TABLE = "daily_weather"
LOCATIONS_TABLE = "locations"


def location_id_bounds(spark: SparkSession, url: str, properties: dict[str, str],
                       table: str = DAILY_TABLE) -> tuple[int, int]:
    """Smallest and largest location_id in the table, computed by the database."""
    query = f"(SELECT MIN(location_id) AS lo, MAX(location_id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_daily(spark: SparkSession, url: str, properties: dict[str, str], lower_id: int,
               upper_id: int, partitions: int, table: str = DAILY_TABLE) -> DataFrame:
    """The daily table read as ``partitions`` range queries over location_id.

    Bounds only shape the ranges (rows outside them land in the first and
    last range); :func:`location_id_bounds` supplies them.
    """
    df = spark.read.jdbc(url, table, column="location_id", lowerBound=lower_id,
                         upperBound=upper_id, numPartitions=partitions, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in schemas.DAILY_WEATHER.fields if f.name in df.columns])


def read_locations(spark: SparkSession, url: str, properties: dict[str, str],
                   table: str = LOCATIONS_TABLE) -> DataFrame:
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.LOCATIONS.fields])


def upsert_statement(target: str, staging: str, key: Sequence[str] = schemas.KEY,
                     columns: Sequence[str] = (*schemas.KEY, *schemas.MEASURES, "fetched_at")) -> str:
    """PostgreSQL statement applying the staging rows to the target, whole rows replaced."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in key)
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}")


def write_upsert(spark: SparkSession, rows: DataFrame, url: str, properties: dict[str, str],
                 target: str = DAILY_TABLE, staging: str | None = None,
                 partitions: int = 8) -> None:
    """Upsert ``rows`` (one row per key) into ``target`` through a staging table.

    The staging table is replaced on every call, so a failed run can simply
    be repeated; the final statement runs in one transaction.
    """
    staging = staging or f"{target}_staging"
    columns = (*schemas.KEY, *schemas.MEASURES, "fetched_at")
    (rows.select(*columns).repartition(partitions)
     .write.jdbc(url, staging, mode="overwrite", properties=properties))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_statement(target, staging))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
