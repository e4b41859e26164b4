"""Payload validation and parsing against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from almanac import schemas
from almanac.operators import payloads as P
from almanac.plans import queries as Q
from tests import brute
from tests.conftest import data_dir


def _landed(folder):
    return pq.read_table(f"{folder}/api_responses.parquet").to_pylist()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_validate_matches_python(spark, tables):
    folder = data_dir(tables)
    want = {}
    for r in _landed(folder):
        cls, why, n = brute.classify(r["http_status"], r["body"])
        want[r["response_id"]] = (cls is None, cls, why, n)
    got = {r["response_id"]: (r["ok"], r["error_class"], r["reason"], r["records"])
           for r in Q.validate_payloads(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_normalize_matches_python(spark, tables):
    folder = data_dir(tables)
    want = set()
    for r in _landed(folder):
        if brute.classify(r["http_status"], r["body"])[0] is None:
            for pos, date, *vals in brute.days(r["body"]):
                want.add((r["response_id"], pos, r["location_id"], date, *vals, date.year))
    rows = Q.normalize_daily(spark, folder).collect()
    got = [(r["response_id"], r["pos"], r["location_id"], r["date"],
            *[r[m] for m in schemas.MEASURES], r["year"]) for r in rows]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_explode_keeps_arrays_aligned(spark):
    body = ('{"latitude": 1, "daily": {"time": ["2024-02-28", "2024-02-29"],'
            '"temperature_2m_max": [19.4, null], "temperature_2m_min": [null, 9.0],'
            '"temperature_2m_mean": [13.6, 14], "precipitation_sum": [0.0, 4.3],'
            '"relative_humidity_2m_mean": [78, 84], "wind_speed_10m_max": [11.2, 6.695]}}')
    df = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.datetime(2024, 3, 1), 200,
          body, None)], schemas.API_RESPONSES)
    rows = P.explode_daily(P.validate(df)).orderBy("pos").collect()
    assert [(r["pos"], r["date"], r["temperature_2m_max"], r["temperature_2m_min"])
            for r in rows] == [(0, dt.date(2024, 2, 28), 19.4, None),
                               (1, dt.date(2024, 2, 29), None, 9.0)]
    norm = P.normalize_daily(P.validate(df)).orderBy("pos").collect()
    assert norm[1]["wind_speed"] == Decimal("6.70")


def test_failure_isolation_cases(spark):
    good = ('{"daily": {"time": ["2024-02-28", "2024-02-29"], "temperature_2m_max": [19.4, 20.1],'
            '"temperature_2m_min": [8.2, 9.0], "temperature_2m_mean": [13.6, null],'
            '"precipitation_sum": [0.0, 4.3], "relative_humidity_2m_mean": [78, 84],'
            '"wind_speed_10m_max": [11.2, 9.7]}}')
    cases = [
        (1, 200, good, (True, None, None, 2)),
        (2, 500, good, (False, "api", "http", None)),
        (3, 200, "<html>", (False, "api", "not_json", None)),
        (4, 200, '{"x": 1}', (False, "data", "missing_daily", None)),
        (5, 200, good.replace("[19.4, 20.1]", "[19.4]"), (False, "data", "ragged", None)),
        (6, 200, good.replace('"precipitation_sum"', '"precip"'),
         (False, "data", "missing_variable", None)),
        (7, 200, '{"daily": {' + ", ".join(f'"{m}": []' for m in P.ARRAY_MEMBERS) + "}}",
         (False, "data", "empty", None)),
        (8, 200, good.replace("2024-02-29", "2024-02-30"), (False, "data", "bad_value", None)),
        (9, 200, good.replace("[8.2, 9.0]", '[8.2, "9.0"]'), (False, "data", "bad_value", None)),
        (10, 200, good.replace("[8.2, 9.0]", "[8.2, 123456789.0]"),
         (False, "data", "bad_value", None)),
        (11, 200, '{"daily": null}', (False, "data", "missing_daily", None)),
        (12, 200, good.replace('"daily"', '"Daily"'), (False, "data", "missing_daily", None)),
        (13, None, good, (False, "api", "http", None)),
        (14, 200, good[:-40], (False, "api", "not_json", None)),
        (15, 200, good.replace("2024-02-29", "2024-2-29"), (False, "data", "bad_value", None)),
        (16, 200, good.replace('"2024-02-29"', '" 2024-02-29"'), (False, "data", "bad_value", None)),
        (17, 200, good.replace('"2024-02-29"', "null"), (False, "data", "bad_value", None)),
        (18, 200, good.replace("[78, 84]", "[78, true]"), (False, "data", "bad_value", None)),
        (19, 200, good.replace("[78, 84]", "[78, [84]]"), (False, "data", "bad_value", None)),
        (20, 200, good.replace("[0.0, 4.3]", "[null, null]"), (True, None, None, 2)),
        (21, 200, good.replace("[0.0, 4.3]", "[0.0, 4.3e1]"), (True, None, None, 2)),
        (22, 200, good.replace('"precipitation_sum": [0.0, 4.3]', '"precipitation_sum": "x"'),
         (False, "data", "missing_variable", None)),
        (23, 200, "[1, 2]", (False, "api", "not_json", None)),
        (24, 399, good, (True, None, None, 2)),
        (25, 400, good, (False, "api", "http", None)),
        (26, 199, good, (False, "api", "http", None)),
        (27, 200, good + " trailing", (False, "api", "not_json", None)),
        (28, 200, good + good, (False, "api", "not_json", None)),
        (29, 200, good + ", 1", (False, "api", "not_json", None)),
        (30, 200, good[:-1] + ', "x": 1, "x": 2}', (True, None, None, 2)),
    ]
    rows = [(i, 1, i, dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.datetime(2024, 3, 1), s, b,
             None) for i, s, b, _ in cases]
    df = spark.createDataFrame(rows, schemas.API_RESPONSES)
    got = {r["response_id"]: (r["ok"], r["error_class"], r["reason"], r["records"])
           for r in P.validate_payloads(df).collect()}
    assert got == {i: want for i, _, _, want in cases}
    normalized = P.normalize_daily(P.validate(df)).collect()
    assert {r["response_id"] for r in normalized} == {1, 20, 21, 24, 30}
    for i, s_, b, _ in cases:
        assert brute.classify(s_, b)[:2] == _[1:3], i


def test_numbers_are_cast_once_unless_nulls_need_explaining(spark):
    # Bodies are made up for the test: a null measure is fine, a number out of range beside it is not.
    daily = {"time": ["2024-02-28", "2024-02-29"], **{v: [1.5, 2] for v in schemas.VARIABLE_NAMES}}
    bodies = [json.dumps({"daily": {**daily, "precipitation_sum": values}})
              for values in ([None, 4.3], [None, 123456789.0], [None, None])]
    df = spark.createDataFrame(
        [(i, 1, i, dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.datetime(2024, 3, 1), 200, body, None)
         for i, body in enumerate(bodies)], schemas.API_RESPONSES)
    typed = P.typed_payloads(P.validate(df))
    assert {r["response_id"]: r["reason"] for r in typed.collect()} == {0: None, 1: "bad_value", 2: None}
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrayType(VariantType,true)" not in plan and "_dbl_" not in plan


def test_payload_roundtrip_is_exact(spark):
    folder = data_dir("odd")
    stored = Q.table_scan(spark, folder).select("location_id", "date", *schemas.MEASURES, "year")
    back = Q.payload_roundtrip(spark, folder)
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
