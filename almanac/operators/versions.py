"""What the archive held at a given time, and where the stored table differs from it.

The archive publishes a day once and then revises it, so each version of a day
holds from its ``published_at`` until the next one's. These periods answer any
question about the past with one join on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac import session
from almanac.operators.merge import KEY, MEASURES, keep_greatest


def version_periods(versions: DataFrame) -> DataFrame:
    """Every version with ``next_published_at``, the time the next version of its day came (or NULL).

    Before its first version a day has one more period, whose ``published_at``
    and measures are NULL.
    """
    by_day = Window.partitionBy(*KEY).orderBy("published_at")
    periods = versions.select(
        *KEY, "published_at", F.lead("published_at").over(by_day).alias("next_published_at"), *MEASURES,
        F.lag("published_at").over(by_day).isNull().alias("_first"))
    # The period before the first version needs no second pass over the table.
    unpublished = F.struct(F.lit(None).cast("timestamp").alias("published_at"),
                           F.col("published_at").alias("next_published_at"),
                           *[F.lit(None).cast(versions.schema[m].dataType).alias(m) for m in MEASURES])
    own = F.struct("published_at", "next_published_at", *MEASURES)
    return periods.select(*KEY, F.explode(F.when(F.col("_first"), F.array(unpublished, own))
                                          .otherwise(F.array(own))).alias("_p")).select(*KEY, "_p.*")


def versions_at_fetches(fetches: DataFrame, versions: DataFrame) -> DataFrame:
    """The version of each fetched day that the archive held when it was fetched.

    One row per distinct (location_id, date, fetched_at) of ``fetches``, whose
    measures are not read. Days and locations that the archive doesn't know stay,
    with NULLs. A version without measures is never passed over for an older one.
    """
    asked = fetches.select(*KEY, "fetched_at").distinct().alias("f")
    held = version_periods(versions).alias("v")
    match = [F.col(f"f.{k}") == F.col(f"v.{k}") for k in KEY]
    since = F.col("v.published_at").isNull() | (F.col("v.published_at") <= F.col("f.fetched_at"))
    until = F.col("v.next_published_at").isNull() | (F.col("f.fetched_at") < F.col("v.next_published_at"))
    return asked.join(held, match + [since, until], "left").select(
        *[F.col(f"f.{k}") for k in KEY], "f.fetched_at", "v.published_at", "v.next_published_at",
        *[F.col(f"v.{m}") for m in MEASURES])


def archive_as_of(versions: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Every day that the archive held at one time (default: now), in its version of that time."""
    if at is not None:
        versions = versions.where(F.col("published_at") <= (at if isinstance(at, Column) else F.lit(at)))
    return keep_greatest(versions, KEY, ["published_at"], ["published_at", *MEASURES])


#: Days of one location in one month: the unit that digests compare.
BRANCH = ["location_id", "month"]


def _month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.trunc("date", "month"))


def branch_digests(days: DataFrame) -> DataFrame:
    """Number of days of every location and month, and a digest of all their measures.

    Two sums of 64-bit hashes make the digest: rows add up in any order and in
    each task before the shuffle.
    """
    held = F.struct("date", *[F.coalesce(F.col(m).cast("string"), F.lit("")) for m in MEASURES])
    sums = [F.sum(F.xxhash64(F.lit(seed), held).cast("decimal(38,0)")).alias(f"digest_{seed}") for seed in (1, 2)]
    return _month(days).groupBy(*BRANCH).agg(F.count("*").alias("days"), *sums)


def reconcile(spark: SparkSession, stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Days on which the stored table and the archive's current versions disagree, and why.

    ``difference`` is ``missing`` (only the archive has the day), ``extra`` (only
    the table has it), ``outdated`` (the archive has revised it since it was
    fetched) or ``wrong`` (the fetch should have brought other values). NULL
    equals NULL. Digests of whole months are compared first, and only the months
    that differ are joined day by day, so a table in good order costs one small
    shuffle. The archive's current versions are written once and read twice.
    """
    path = session.new_work_dir(spark, "current-versions")
    current = archive_as_of(versions)
    current.write.parquet(path)
    current = spark.read.schema(current.schema).parquet(path)
    ours, theirs = branch_digests(stored).alias("a"), branch_digests(current).alias("b")
    equal = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("days", "digest_1", "digest_2")]
    differing = ours.join(theirs, BRANCH, "full").where(~(equal[0] & equal[1] & equal[2])).select(*BRANCH)

    def within(rows: DataFrame) -> DataFrame:
        return _month(rows).join(differing, BRANCH, "left_semi").drop("month")

    a, b = within(stored).alias("a"), within(current).alias("b")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}"))
    why = (F.when(F.col("a.fetched_at").isNull(), "missing").when(F.col("b.published_at").isNull(), "extra")
           .when(~same, F.when(F.col("b.published_at") > F.col("a.fetched_at"), "outdated").otherwise("wrong")))
    return a.join(b, KEY, "full").withColumn("difference", why).where("difference is not null").select(
        *KEY, "difference", "a.fetched_at", "b.published_at")


# ---------------------------------------------------------------- DuckDB statements

_M = ", ".join(MEASURES)

TABLE_AS_OF_SQL = f"""
WITH f AS (SELECT DISTINCT location_id, date, fetched_at FROM weather_updates),
v AS (SELECT *, lead(published_at) OVER (PARTITION BY location_id, date ORDER BY published_at) AS next_at
      FROM archive_versions),
first AS (SELECT location_id, date, min(published_at) AS first_at FROM archive_versions GROUP BY 1, 2)
SELECT f.location_id, f.date, f.fetched_at, v.published_at,
       CASE WHEN v.published_at IS NULL THEN first.first_at ELSE v.next_at END AS next_published_at, {_M}
FROM f LEFT JOIN first USING (location_id, date)
LEFT JOIN v ON v.location_id = f.location_id AND v.date = f.date AND v.published_at <= f.fetched_at
    AND (v.next_at IS NULL OR f.fetched_at < v.next_at)
"""

ARCHIVE_RECONCILE_SQL = f"""
WITH a AS (SELECT * FROM archive_versions
           QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY published_at DESC) = 1)
SELECT location_id, date, CASE WHEN d.fetched_at IS NULL THEN 'missing' WHEN a.published_at IS NULL THEN 'extra'
       WHEN a.published_at > d.fetched_at THEN 'outdated' ELSE 'wrong' END AS difference, fetched_at, published_at
FROM daily_weather d FULL JOIN a USING (location_id, date)
WHERE d.fetched_at IS NULL OR a.published_at IS NULL
   OR ({", ".join("d." + m for m in MEASURES)}) IS DISTINCT FROM ({", ".join("a." + m for m in MEASURES)})
"""
