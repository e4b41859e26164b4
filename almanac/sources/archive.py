"""Archive requests: the location registry, request windows, the request plan, the fetch.

A request asks the weather archive for the six daily variables of one
location over an inclusive date range, in the archive's local time zone.
Backfill runs request their own range; refresh runs re-fetch the last
``lookback_days`` days ending the day before ``as_of``, whatever the table
already holds, so late revisions are picked up by the next runs.

The fetch runs on executors with ``mapInArrow``; the number of partitions
bounds how many requests run at once. Fetching is a side effect, so
:func:`land_responses` writes the responses once and every later step reads
the landed copy. A task that is retried before that sends its requests again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterator
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac import schemas

# Base address of the daily weather archive.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
REQUEST_TIMEOUT_SECONDS = 30
DEFAULT_LOOKBACK_DAYS = 3

Transport = Callable[..., tuple]

REQUEST_COLUMNS = ("run_id", "location_id", "latitude", "longitude", "start_date", "end_date",
                   "daily", "timezone")


def location_registry(locations: DataFrame) -> DataFrame:
    """Locations with ``valid`` / ``reason``: a location needs a name and coordinates in range."""
    lat, lon = F.col("lat"), F.col("lon")
    usable = (F.col("name").isNotNull() & lat.isNotNull() & lon.isNotNull()
              & lat.between(-90, 90) & lon.between(-180, 180))
    return locations.select(
        "id", "name", "country", "lat", "lon", usable.alias("valid"),
        F.when(~usable, F.lit("bad_location")).alias("reason"))


def lookback_window(runs: DataFrame, default_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Each refresh run's re-fetch window: ``days`` days ending the day before ``as_of``."""
    days = F.coalesce(F.col("lookback_days"), F.lit(default_days))
    return runs.where(F.col("kind") == "refresh").select(
        "run_id", "as_of", days.alias("days"),
        F.date_sub("as_of", days).alias("start_date"), F.date_sub("as_of", 1).alias("end_date"))


def run_windows(runs: DataFrame, default_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Requested range of every run: its own range for a backfill, the lookback for a refresh."""
    days = F.coalesce(F.col("lookback_days"), F.lit(default_days))
    refresh = F.col("kind") == "refresh"
    return runs.select(
        "run_id", "kind",
        F.when(refresh, F.date_sub("as_of", days)).otherwise(F.col("start_date")).alias("start_date"),
        F.when(refresh, F.date_sub("as_of", 1)).otherwise(F.col("end_date")).alias("end_date"))


def plan_requests(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """One request per run and valid location.

    Every run requests every valid location, so the plan is the product of
    the two. Spark broadcasts the smaller side while it is under its threshold.
    """
    windows = run_windows(runs).select("run_id", "start_date", "end_date")
    valid = registry.where("valid").select(
        F.col("id").alias("location_id"), F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"))
    return valid.crossJoin(windows).select(
        "run_id", "location_id", "latitude", "longitude", "start_date", "end_date",
        F.lit(schemas.DAILY_PARAMETER).alias("daily"),
        F.lit(schemas.ARCHIVE_TIMEZONE).alias("timezone"))


def request_url(base_url: str = ARCHIVE_URL):
    """Column with the full GET address of each planned request."""
    def q(name: str, value) -> F.Column:
        return F.concat(F.lit(name + "="), F.url_encode(value.cast("string")))
    return F.concat(F.lit(base_url + "?"), F.concat_ws(
        "&", q("latitude", F.col("latitude")), q("longitude", F.col("longitude")),
        q("start_date", F.col("start_date")), q("end_date", F.col("end_date")),
        q("daily", F.col("daily")), q("timezone", F.col("timezone"))))


def record_name(url: str) -> str:
    """File name under which a recorded answer to ``url`` is kept."""
    return hashlib.sha256(url.encode("utf-8")).hexdigest() + ".json"


# Transports run inside executor tasks. They are closures that use only the
# standard library, so Spark ships them to executors by value and the
# executors need not have this package installed.


def http_transport() -> Transport:
    """GET each request once, no retry: (http_status, body, error).

    The status is NULL for transport errors (timeouts, refused connections,
    bad addresses), which become rows rather than job failures.
    """
    def get(url: str, timeout: float) -> tuple:
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body, f"HTTP {e.code}"
        except Exception as e:  # transport failures become rows, not job failures
            return None, None, f"{type(e).__name__}: {e}"
    return get


def file_transport(root: str) -> Transport:
    """Answer requests from recorded files instead of the network.

    ``root`` is a folder every executor can read (a local or mounted path)
    holding one JSON file per request, named by :func:`record_name`, with
    members ``http_status``, ``body`` and ``error``. A request without a
    recorded answer fails like a transport error. Useful for replaying a
    past fetch and for running without network access.
    """
    def answer(url: str, timeout: float) -> tuple:
        import hashlib
        import json
        import os
        path = os.path.join(root, hashlib.sha256(url.encode("utf-8")).hexdigest() + ".json")
        if not os.path.exists(path):
            return None, None, "no recorded answer for this request"
        with open(path, encoding="utf-8") as f:
            rec = json.load(f)
        return rec.get("http_status"), rec.get("body"), rec.get("error")
    return answer


def replay_transport() -> Transport:
    """Answer each request with the recorded answer that :func:`fetch` hands over with it.

    An answer is a JSON text with members ``http_status``, ``body`` and ``error``.
    A request without one fails like a transport error.
    """
    def answer(url: str, timeout: float, recorded: str | None) -> tuple:
        import json
        if recorded is None:
            return None, None, "no recorded answer for this request"
        found = json.loads(recorded)
        return found.get("http_status"), found.get("body"), found.get("error")
    return answer


http_get = http_transport()


_FETCHED = T.StructType([
    *[f for f in schemas.API_RESPONSES.fields if f.name not in ("response_id",)],
])


def fetch(requests: DataFrame, transport: Transport | None = None, partitions: int = 8,
          timeout: float = REQUEST_TIMEOUT_SECONDS, base_url: str = ARCHIVE_URL,
          threads: int = 4, recorded: str | None = None) -> DataFrame:
    """Send every planned request through ``transport`` on the executors.

    At most ``partitions`` times ``threads`` requests run at once. ``recorded``
    names a column of answers that the transport gets as a third argument. Then
    there is no archive to spare and nothing to wait for: requests are answered
    one by one in the partitions they come in, however many those are. Returns the
    landed-response schema; each attempt at a request has its own ``response_id``.
    """
    transport = transport or http_transport()
    columns = ["run_id", "location_id", "start_date", "end_date", request_url(base_url).alias("url")]
    with_url = requests.select(*columns, *([recorded] if recorded else []))

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        def send(url: str, *answer: str | None) -> tuple:
            found = transport(url, timeout, *answer)
            return dt.datetime.now(dt.timezone.utc), *found

        types = (pa.timestamp("us", "UTC"), pa.int32(), pa.string(), pa.string())
        with ThreadPoolExecutor(threads) as pool:
            send_all = map if recorded else pool.map
            for batch in batches:
                *keys, url = batch.columns[:5]
                found = list(send_all(send, *(c.to_pylist() for c in (url, *batch.columns[5:]))))
                if found:
                    answers = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
                    yield pa.RecordBatch.from_arrays([*keys, *answers], names=[f.name for f in _FETCHED.fields])

    dealt = with_url if recorded else with_url.repartition(partitions)
    fetched = dealt.mapInArrow(fetch_batches, _FETCHED)
    return fetched.select(
        F.xxhash64("run_id", "location_id", "start_date", "fetched_at").alias("response_id"), "*")


def refresh_run(spark: SparkSession, as_of: dt.date | None = None,
                lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """A new refresh run, as a row of the run table; ``as_of`` defaults to the archive's today."""
    now = dt.datetime.now(dt.timezone.utc)
    today = now.astimezone(ZoneInfo(schemas.ARCHIVE_TIMEZONE)).date()
    return spark.createDataFrame(
        [(int(now.timestamp() * 1e6), "refresh", as_of or today, now, lookback_days, None, None, "manual")],
        schemas.FETCH_RUNS)


def land_responses(responses: DataFrame, path: str) -> None:
    """Write fetched responses once; later steps read this copy."""
    responses.write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------- DuckDB statements

LOCATION_REGISTRY_SQL = """
SELECT id, name, country, lat, lon,
       COALESCE(name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
                AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, FALSE) AS valid,
       CASE WHEN COALESCE(name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
                AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, FALSE)
            THEN NULL ELSE 'bad_location' END AS reason
FROM locations
"""

LOOKBACK_WINDOW_SQL = """
SELECT run_id, as_of, CAST(COALESCE(lookback_days, 3) AS INTEGER) AS days,
       CAST(as_of - COALESCE(lookback_days, 3) AS DATE) AS start_date,
       CAST(as_of - 1 AS DATE) AS end_date
FROM fetch_runs WHERE kind = 'refresh'
"""

REQUEST_PLAN_SQL = f"""
SELECT r.run_id, l.id AS location_id, l.lat AS latitude, l.lon AS longitude,
       CASE WHEN r.kind = 'refresh' THEN CAST(r.as_of - COALESCE(r.lookback_days, 3) AS DATE)
            ELSE r.start_date END AS start_date,
       CASE WHEN r.kind = 'refresh' THEN CAST(r.as_of - 1 AS DATE) ELSE r.end_date END AS end_date,
       '{schemas.DAILY_PARAMETER}' AS daily, '{schemas.ARCHIVE_TIMEZONE}' AS timezone
FROM fetch_runs r, locations l
WHERE l.name IS NOT NULL AND l.lat BETWEEN -90 AND 90 AND l.lon BETWEEN -180 AND 180
"""
