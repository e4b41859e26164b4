"""Hand-built cases for frames, baselines, rounding, partial months and lookbacks."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from almanac import schemas
from almanac.operators import analytics
from almanac.sources import archive

D = dt.date
# A padded name in decomposed Unicode form, which must come back unchanged.
NAME = "  " + unicodedata.normalize("NFD", "Medellín") + " "


def _daily(spark, rows):
    """rows: (location_id, date, temp_mean, precipitation, temp_max, temp_min)."""
    def dec(x):
        return None if x is None else Decimal(str(x))
    full = [(loc, d, dec(tmax), dec(tmin), dec(tm), dec(p), None, None,
             dt.datetime(2024, 12, 31), d.year) for loc, d, tm, p, tmax, tmin in rows]
    return spark.createDataFrame(full, schemas.DAILY_WEATHER)


@pytest.fixture()
def locations(spark):
    return spark.createDataFrame([(1, NAME, None, 6.2, -75.6), (2, None, "X", 1.0, 1.0)],
                                 schemas.LOCATIONS)


def test_row_frames_with_nulls_and_a_gap(spark, locations):
    rows = [(1, D(2024, 1, 1), 10, None), (1, D(2024, 1, 2), 11, 1), (1, D(2024, 1, 3), 12, 0),
            (1, D(2024, 1, 4), None, 2.5), (1, D(2024, 1, 5), 14, 0), (1, D(2024, 1, 6), 15, 0),
            (1, D(2024, 1, 7), 16, 4), (1, D(2024, 1, 20), 24, 1)]
    daily = _daily(spark, [(*r, None, None) for r in rows])
    got = {r["date"]: (r["temp_mean_7d_avg"], r["temp_mean_30d_avg"], r["precipitation_7d_sum"],
                       r["location_name"])
           for r in analytics.weather_moving_avg(daily, locations).collect()}
    assert got == {
        D(2024, 1, 1): (10.0, 10.0, None, NAME), D(2024, 1, 2): (10.5, 10.5, 1.0, NAME),
        D(2024, 1, 3): (11.0, 11.0, 1.0, NAME), D(2024, 1, 4): (11.0, 11.0, 3.5, NAME),
        D(2024, 1, 5): (11.75, 11.75, 3.5, NAME), D(2024, 1, 6): (12.4, 12.4, 3.5, NAME),
        D(2024, 1, 7): (13.0, 13.0, 7.5, NAME), D(2024, 1, 20): (92 / 6, 102 / 7, 8.5, NAME)}


def test_anomaly_ties_leap_day_lone_day_and_nulls(spark, locations):
    rows = [(1, D(2020, 2, 29), 18.0, None), (1, D(2020, 3, 1), 20.0, None),
            (1, D(2021, 3, 1), 20.1, None), (1, D(2022, 3, 1), 20.0, None),
            (1, D(2023, 3, 1), 20.0, None), (1, D(2024, 2, 29), 19.0, None),
            (1, D(2024, 3, 1), None, None), (1, D(2024, 6, 1), 15.0, None),
            (1, D(2024, 7, 1), None, None), (99, D(2024, 6, 1), 30.0, None)]
    daily = _daily(spark, [(*r, None, None) for r in rows])
    got = {r["date"]: (r["historical_avg_temp"], r["temp_anomaly"])
           for r in analytics.weather_anomaly(daily, locations).collect()}
    assert got == {
        D(2020, 2, 29): (18.5, -0.5), D(2020, 3, 1): (20.03, -0.03),
        D(2021, 3, 1): (20.03, 0.08), D(2022, 3, 1): (20.03, -0.03),
        D(2023, 3, 1): (20.03, -0.03), D(2024, 2, 29): (18.5, 0.5),
        D(2024, 3, 1): (20.03, None), D(2024, 6, 1): (15.0, 0.0), D(2024, 7, 1): (None, None)}
    deviation = {r["date"]: r["temp_anomaly"] for r in analytics.temp_deviation(daily).collect()
                 if r["location_id"] == 1}
    assert deviation[D(2021, 3, 1)] == 0.075 and deviation[D(2024, 6, 1)] == 0.0


def test_monthly_partial_months_and_nulls(spark, locations):
    daily = _daily(spark, [(1, D(2023, 1, 30), 15.0, 1.5, 20.0, 10.0),
                           (1, D(2023, 1, 31), 16.1, None, 21.0, 11.0),
                           (1, D(2024, 1, 1), None, None, 22.0, 12.0)])
    got = {(r["year"], r["month"]): (r["avg_temp"], r["avg_temp_max"], r["avg_temp_min"],
                                     r["total_precipitation"])
           for r in analytics.weather_yoy_monthly(daily, locations).collect()}
    assert got == {(2023, 1): (15.55, 20.5, 10.5, 1.5), (2024, 1): (None, 22.0, 12.0, None)}
    delta = {(r["year"], r["month"]): (r["prev_avg_temp"], r["temp_change"],
                                       r["precipitation_change"])
             for r in analytics.yoy_monthly_delta(daily, locations).collect()}
    assert delta == {(2023, 1): (None, None, None), (2024, 1): (15.55, None, None)}


def test_lookback_windows(spark):
    runs = spark.createDataFrame(
        [(1, "refresh", D(2024, 3, 2), dt.datetime(2024, 3, 2), 3, None, None, "schedule"),
         (2, "refresh", D(2023, 3, 2), dt.datetime(2023, 3, 2), None, None, None, "schedule"),
         (3, "refresh", D(2024, 1, 2), dt.datetime(2024, 1, 2), 3, None, None, "manual"),
         (4, "refresh", D(2024, 1, 2), dt.datetime(2024, 1, 2), 1, None, None, "manual"),
         (5, "backfill", D(2024, 1, 2), dt.datetime(2024, 1, 2), None, D(2020, 1, 1),
          D(2022, 12, 31), "manual")], schemas.FETCH_RUNS)
    got = {r["run_id"]: (r["days"], r["start_date"], r["end_date"])
           for r in archive.lookback_window(runs).collect()}
    assert got == {1: (3, D(2024, 2, 28), D(2024, 3, 1)), 2: (3, D(2023, 2, 27), D(2023, 3, 1)),
                   3: (3, D(2023, 12, 30), D(2024, 1, 1)), 4: (1, D(2024, 1, 1), D(2024, 1, 1))}
