"""Keyed merges of daily rows: latest update per key, upserts, guarded merges.

Every merge here is one aggregation: candidate rows for a key (stored rows
and incoming rows) are unioned and the row with the greatest ordering tuple
wins, taken with ``max(struct(order..., values...))``. Compared with
``row_number()`` over a window this

* pre-aggregates on the map side, so a key with very many revisions (a
  location fetched many times a day) is reduced in every input partition
  before the shuffle and never lands whole in one task;
* is idempotent and order-independent: applying the same rows again, in any
  split or order, gives the same winners, which is what makes replays and
  stream restarts safe.

The ordering decides the semantics:

================================  =========================================
merge                             ordering (greatest wins)
================================  =========================================
latest update per key             fetched_at, pos
upsert (incoming always wins)     source, fetched_at, pos
sequential batch replay           source, batch_id, fetched_at, pos
guarded merge (newest fetch wins) fetched_at, source, pos
run replay (backfill / refresh)   source, run start, run id, fetched_at, pos
================================  =========================================

``source`` is 0 for a stored row and 1 for an incoming row. Rows equal in the
whole ordering tuple are identical copies, so ties cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import schemas

KEY = list(schemas.KEY)
MEASURES = list(schemas.MEASURES)
SOURCE = "_source"
STORED, INCOMING = 0, 1


def keep_greatest(rows: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                  columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple; returns ``key + columns``.

    ``order`` entries are column names or expressions (aliased expressions
    keep their alias); they are compared left to right, NULL lowest.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    value_cols = [c for c in columns if c not in key]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(c) for c in value_cols])
    best = rows.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def with_year(df: DataFrame) -> DataFrame:
    """Set ``year`` to the year of ``date`` and order columns as the daily table."""
    return df.withColumn("year", F.year("date")).select(*schemas.DAILY_COLUMNS)


def latest_update_per_key(updates: DataFrame) -> DataFrame:
    """The newest fetch of each (location_id, date): greatest fetched_at, then pos."""
    cols = ["batch_id", *MEASURES, "fetched_at", "pos"]
    return keep_greatest(updates, KEY, ["fetched_at", "pos"], cols).select(
        "location_id", "date", "batch_id", *MEASURES, "fetched_at", "pos")


def _candidates(stored: DataFrame, incoming: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Stored and incoming rows in one frame, tagged with their source."""
    cols = [*KEY, *MEASURES, "fetched_at", *extra]
    s = stored.select(*KEY, *MEASURES, "fetched_at",
                      *[F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in extra],
                      F.lit(STORED).alias(SOURCE))
    i = incoming.select(*cols, F.lit(INCOMING).alias(SOURCE))
    return s.unionByName(i)


def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` as one batch: new keys are inserted, existing keys replaced.

    For each key in the batch the newest update (fetched_at, then pos) replaces
    the whole stored row, nulls included, even when the stored row was fetched
    later. Keys outside the batch keep their stored row; nothing is deleted.
    """
    rows = _candidates(stored, updates, ["pos"])
    merged = keep_greatest(rows, KEY, [SOURCE, "fetched_at", "pos"], [*MEASURES, "fetched_at"])
    return with_year(merged)


def sequential_batch_replay(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the update batches one after another in ascending batch_id.

    Equivalent to running one upsert per batch: a key holds the newest row of
    the highest batch containing it. Computed as a single merge.
    """
    rows = _candidates(stored, updates, ["batch_id", "pos"])
    merged = keep_greatest(rows, KEY, [SOURCE, "batch_id", "fetched_at", "pos"],
                           [*MEASURES, "fetched_at"])
    return with_year(merged)


def guarded_merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge where the newest fetch wins, so a late old row never overwrites newer values.

    Candidates are the stored row and all incoming rows of a key; the winner
    has the greatest fetched_at, an incoming row beats a stored row of equal
    fetched_at, and among incoming rows the greater ``pos`` wins.
    """
    rows = _candidates(stored, incoming, ["pos"])
    merged = keep_greatest(rows, KEY, ["fetched_at", SOURCE, "pos"], [*MEASURES, "fetched_at"])
    return with_year(merged)


def upsert_change_counts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Per location: incoming keys inserted, updated (some measure differs) or unchanged.

    NULL equals NULL and differs from any value; fetched_at is not compared.
    The aggregation output is already partitioned by the key, so only the
    stored side is shuffled for the join.
    """
    latest = latest_update_per_key(updates)
    old = stored.select(*KEY, F.lit(True).alias("_present"),
                        *[F.col(m).alias(f"_old_{m}") for m in MEASURES])
    joined = latest.join(old, KEY, "left")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"_old_{m}"))
    present = F.col("_present").isNotNull()
    return joined.groupBy("location_id").agg(
        F.count_if(~present).alias("inserted"),
        F.count_if(present & ~same).alias("updated"),
        F.count_if(present & same).alias("unchanged"))


def late_revisions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Update rows older than the stored row of their key (a guarded merge skips them)."""
    stored_at = stored.select(*KEY, F.col("fetched_at").alias("stored_fetched_at"))
    late = (updates.select("location_id", "date", "fetched_at", "pos", "batch_id")
            .join(stored_at, KEY, "inner")
            .where(F.col("stored_fetched_at") > F.col("fetched_at")))
    return late.dropDuplicates(["location_id", "fetched_at", "pos"])


def revision_drift(updates: DataFrame) -> DataFrame:
    """How much each day's values move between its first and its latest fetch.

    Per (location_id, date): the number of distinct fetches, the first and
    latest fetch time, temp_mean as first and as last fetched with a value
    (greatest position within a fetch), and its change and precipitation's
    between the two. Fetches without a value, common for the newest day, don't
    hide a change. Large late changes argue for a longer refresh lookback. One
    aggregation with map-side partial results; repeated rows count once.
    """
    def ends(measure: str) -> tuple[Column, Column]:
        held = F.col(measure).isNotNull()
        first = F.min(F.when(held, F.struct("fetched_at", F.negative("pos"), F.col(measure).alias("value"))))
        last = F.max(F.when(held, F.struct("fetched_at", "pos", F.col(measure).alias("value"))))
        return first.getField("value"), last.getField("value")

    first, last = ends("temp_mean")
    first_rain, last_rain = ends("precipitation")
    return updates.groupBy(*KEY).agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        first.alias("first_temp_mean"), last.alias("last_temp_mean"),
        (last - first).alias("temp_mean_change"), (last_rain - first_rain).alias("precipitation_change"))


# ---------------------------------------------------------------- DuckDB statements

_M = ", ".join(MEASURES)
_LATEST_CTE = f"""
WITH u AS (
  SELECT location_id, date, batch_id, {_M}, fetched_at, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, date
                                 ORDER BY fetched_at DESC, pos DESC) AS rn
    FROM weather_updates) WHERE rn = 1)
"""

LATEST_UPDATE_PER_KEY_SQL = _LATEST_CTE + "SELECT * FROM u"

UPSERT_DAILY_SQL = _LATEST_CTE + f"""
SELECT location_id, date, {_M}, fetched_at, CAST(year(date) AS INTEGER) AS year FROM u
UNION ALL
SELECT d.location_id, d.date, {", ".join("d." + m for m in MEASURES)}, d.fetched_at,
       CAST(year(d.date) AS INTEGER) AS year
FROM daily_weather d
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.location_id = d.location_id AND u.date = d.date)
"""

SEQUENTIAL_BATCH_REPLAY_SQL = f"""
WITH c AS (
  SELECT location_id, date, {_M}, fetched_at, 1 AS src, batch_id, pos FROM weather_updates
  UNION ALL
  SELECT location_id, date, {_M}, fetched_at, 0 AS src, NULL, NULL FROM daily_weather),
r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, date
      ORDER BY src DESC, batch_id DESC NULLS LAST, fetched_at DESC, pos DESC NULLS LAST) AS rn
  FROM c)
SELECT location_id, date, {_M}, fetched_at, CAST(year(date) AS INTEGER) AS year FROM r WHERE rn = 1
"""

STREAMING_UPSERT_UPDATES_SQL = f"""
WITH c AS (
  SELECT location_id, date, {_M}, fetched_at, 1 AS src, pos FROM weather_updates
  UNION ALL
  SELECT location_id, date, {_M}, fetched_at, 0 AS src, NULL FROM daily_weather),
r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, date
      ORDER BY fetched_at DESC, src DESC, pos DESC NULLS LAST) AS rn
  FROM c)
SELECT location_id, date, {_M}, fetched_at, CAST(year(date) AS INTEGER) AS year FROM r WHERE rn = 1
"""

UPSERT_CHANGE_COUNTS_SQL = _LATEST_CTE + f"""
SELECT u.location_id,
       CAST(count(*) FILTER (WHERE d.location_id IS NULL) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE d.location_id IS NOT NULL AND NOT ({
           " AND ".join(f"u.{m} IS NOT DISTINCT FROM d.{m}" for m in MEASURES)})) AS BIGINT)
           AS updated,
       CAST(count(*) FILTER (WHERE d.location_id IS NOT NULL AND ({
           " AND ".join(f"u.{m} IS NOT DISTINCT FROM d.{m}" for m in MEASURES)})) AS BIGINT)
           AS unchanged
FROM u LEFT JOIN daily_weather d ON d.location_id = u.location_id AND d.date = u.date
GROUP BY u.location_id
"""

LATE_REVISIONS_SQL = """
SELECT DISTINCT u.location_id, u.date, u.fetched_at, u.pos, u.batch_id,
       d.fetched_at AS stored_fetched_at
FROM weather_updates u
JOIN daily_weather d ON d.location_id = u.location_id AND d.date = u.date
WHERE d.fetched_at > u.fetched_at
"""

REVISION_DRIFT_SQL = """
SELECT location_id, date, count(DISTINCT fetched_at) AS fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       first(temp_mean ORDER BY fetched_at, pos DESC) FILTER (temp_mean IS NOT NULL) AS first_temp_mean,
       last(temp_mean ORDER BY fetched_at, pos) FILTER (temp_mean IS NOT NULL) AS last_temp_mean,
       last_temp_mean - first_temp_mean AS temp_mean_change,
       last(precipitation ORDER BY fetched_at, pos) FILTER (precipitation IS NOT NULL)
       - first(precipitation ORDER BY fetched_at, pos DESC) FILTER (precipitation IS NOT NULL)
       AS precipitation_change
FROM weather_updates GROUP BY location_id, date
"""
