"""Request planning and the executor-side fetch, with a stub transport (no network)."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

from pyspark.sql import functions as F

from almanac import schemas
from almanac.operators import payloads
from almanac.plans import jobs
from almanac.sources import archive, partitioned_table


def stub_transport(url: str, timeout: float) -> tuple:
    """Answers like the archive for even latitudes and fails odd ones; made up for the test."""
    params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
    assert timeout == archive.REQUEST_TIMEOUT_SECONDS
    assert params["daily"] == schemas.DAILY_PARAMETER
    assert params["timezone"] == schemas.ARCHIVE_TIMEZONE
    if float(params["latitude"]) % 2:
        return None, None, "read timed out after 30 seconds"
    start = dt.date.fromisoformat(params["start_date"])
    end = dt.date.fromisoformat(params["end_date"])
    days = [(start + dt.timedelta(d)).isoformat() for d in range((end - start).days + 1)]
    daily = {"time": days, **{v: [1.25] * len(days) for v in schemas.VARIABLE_NAMES}}
    return 200, json.dumps({"latitude": float(params["latitude"]), "daily": daily}), None


def test_fetch_lands_one_response_per_request(spark, tmp_path):
    locations = spark.createDataFrame(
        [(1, "A", "X", 2.0, 10.0), (2, "B", "X", 3.0, 11.0), (3, None, "X", 4.0, 12.0),
         (4, "D", None, 100.0, 0.0)], schemas.LOCATIONS)
    runs = spark.createDataFrame(
        [(10, "backfill", dt.date(2024, 1, 10), dt.datetime(2024, 1, 10, 6), None,
          dt.date(2024, 1, 1), dt.date(2024, 1, 5), "manual"),
         (11, "refresh", dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 6), None, None, None,
          "schedule")], schemas.FETCH_RUNS)
    registry = archive.location_registry(locations)
    assert {r["id"]: r["valid"] for r in registry.collect()} == {1: True, 2: True, 3: False,
                                                                   4: False}
    plan = archive.plan_requests(runs, registry)
    windows = {(r["run_id"], r["location_id"]): (r["start_date"], r["end_date"])
               for r in plan.collect()}
    assert windows == {
        (10, 1): (dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
        (10, 2): (dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
        (11, 1): (dt.date(2024, 2, 28), dt.date(2024, 3, 1)),
        (11, 2): (dt.date(2024, 2, 28), dt.date(2024, 3, 1))}
    fetched = archive.fetch(plan, stub_transport, partitions=2)
    archive.land_responses(fetched, str(tmp_path / "landed"))
    landed = spark.read.schema(schemas.API_RESPONSES).parquet(str(tmp_path / "landed"))
    outcome = {(r["run_id"], r["location_id"]): (r["ok"], r["reason"], r["records"])
               for r in payloads.validate_payloads(landed).collect()}
    assert outcome == {(10, 1): (True, None, 5), (11, 1): (True, None, 3),
                       (10, 2): (False, "http", None), (11, 2): (False, "http", None)}
    assert landed.select("response_id").distinct().count() == 4


def test_file_transport_answers_recorded_requests(tmp_path):
    url = "https://archive.example/v1?latitude=1.0&longitude=2.0"   # made up for the test
    (tmp_path / archive.record_name(url)).write_text(
        json.dumps({"http_status": 200, "body": "{}", "error": None}), encoding="utf-8")
    transport = archive.file_transport(str(tmp_path))
    assert transport(url, 30) == (200, "{}", None)
    assert transport(url + "&x=1", 30) == (None, None, "no recorded answer for this request")


def test_request_url_encodes_every_parameter(spark):
    row = spark.createDataFrame(
        [(1, 7, 6.25, -75.5, dt.date(2024, 1, 1), dt.date(2024, 1, 3),
          schemas.DAILY_PARAMETER, schemas.ARCHIVE_TIMEZONE)],
        "run_id long, location_id long, latitude double, longitude double, start_date date, "
        "end_date date, daily string, timezone string")
    url = row.select(archive.request_url("https://archive.example/v1").alias("u")).first()["u"]
    parts = urllib.parse.urlsplit(url)
    assert f"{parts.scheme}://{parts.netloc}{parts.path}" == "https://archive.example/v1"
    assert dict(urllib.parse.parse_qsl(parts.query)) == {
        "latitude": "6.25", "longitude": "-75.5", "start_date": "2024-01-01",
        "end_date": "2024-01-03", "daily": schemas.DAILY_PARAMETER,
        "timezone": schemas.ARCHIVE_TIMEZONE}
    assert "America%2FBogota" in url


def test_transport_errors_become_rows():
    status, body, error = archive.http_get("not-a-url", 1)
    assert status is None and body is None and error.startswith("ValueError")


def test_refresh_goes_on_past_a_failure_and_keeps_a_second_attempt(spark, tmp_path):
    # Places and days are made up for the test; odd latitudes fail at first.
    locations = spark.createDataFrame([(1, "A", "X", 2.0, 10.0), (2, "B", "X", 3.0, 11.0)], schemas.LOCATIONS)
    table, out = str(tmp_path / "daily"), str(tmp_path / "reports")
    partitioned_table.create_table(spark.createDataFrame([], schemas.DAILY_WEATHER), table)

    def refresh(day: int, transport) -> tuple:
        summary = jobs.fetch_and_refresh(spark, locations, table, out, dt.date(2024, 3, day),
                                         fetch=lambda requests: archive.fetch(requests, transport))
        return tuple(summary.select("succeeded", "failed", "ok").first())

    def days() -> set:
        return {(r["location_id"], r["date"].isoformat()) for r in jobs.read_table(spark, table).collect()}

    assert refresh(4, stub_transport) == (1, 1, False)
    assert days() == {(1, f"2024-03-0{d}") for d in (1, 2, 3)}
    assert refresh(5, lambda url, timeout: stub_transport(url.replace("latitude=3.0", "latitude=4.0"), timeout)) == (
        2, 0, True)
    assert days() == {(1, f"2024-03-0{d}") for d in (1, 2, 3, 4)} | {(2, f"2024-03-0{d}") for d in (2, 3, 4)}


def test_recorded_answers_are_read_in_the_partitions_they_come_in(spark):
    # Requests and answers are made up for the test.
    answer = json.dumps({"http_status": 200, "body": "{}", "error": None})
    requests = spark.range(0, 4000, 1, 40).selectExpr(
        "1L as run_id", "id as location_id", "5D as latitude", "-70D as longitude", "date'2024-01-01' as start_date",
        "date'2024-01-03' as end_date", "'' as daily", "'' as timezone", f"'{answer}' as recorded")
    fetched = archive.fetch(requests, archive.replay_transport(), recorded="recorded")
    by_task = fetched.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_if(F.col("body") == "{}").alias("ok"))
    assert [(r.n, r.ok) for r in by_task.collect()] == [(100, 100)] * 40
