"""Analytics queries against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from almanac.operators import analytics as A
from almanac.plans import queries as Q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "attach_location": (Q.attach_location, A.ATTACH_LOCATION_SQL),
    "calendar_day_baseline": (Q.calendar_day_baseline, A.CALENDAR_DAY_BASELINE_SQL),
    "attach_baseline": (Q.attach_baseline, A.ATTACH_BASELINE_SQL),
    "monthly_aggregate": (Q.monthly_aggregate, A.MONTHLY_AGGREGATE_SQL),
    "temp_mean_7d_avg": (Q.temp_mean_7d_avg, A.TEMP_MEAN_7D_AVG_SQL),
    "temp_mean_30d_avg": (Q.temp_mean_30d_avg, A.TEMP_MEAN_30D_AVG_SQL),
    "precipitation_7d_sum": (Q.precipitation_7d_sum, A.PRECIPITATION_7D_SUM_SQL),
    "calendar_parts": (Q.calendar_parts, A.CALENDAR_PARTS_SQL),
    "round_2dp": (Q.round_2dp, A.ROUND_2DP_SQL),
    "temp_deviation": (Q.temp_deviation, A.TEMP_DEVIATION_SQL),
    "weather_anomaly": (Q.weather_anomaly, A.WEATHER_ANOMALY_SQL),
    "anomaly_for_period": (Q.anomaly_for_period, A.ANOMALY_FOR_PERIOD_SQL),
    "weather_yoy_monthly": (Q.weather_yoy_monthly, A.WEATHER_YOY_MONTHLY_SQL),
    "yoy_monthly_delta": (Q.yoy_monthly_delta, A.YOY_MONTHLY_DELTA_SQL),
    "weather_moving_avg": (Q.weather_moving_avg, A.WEATHER_MOVING_AVG_SQL),
    "moving_avg_for_period": (Q.moving_avg_for_period, A.MOVING_AVG_FOR_PERIOD_SQL),
    "moving_avg_calendar_days": (Q.moving_avg_calendar_days, A.MOVING_AVG_CALENDAR_DAYS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, tables):
    query, sql = CASES[name]
    folder = data_dir(tables)
    assert_same_rows(query(spark, folder), duck_for(folder), sql)


def test_ordered_series_order(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(Q.ordered_series(spark, folder), duck_for(folder), A.ORDERED_SERIES_SQL,
                     ordered=True)


@pytest.mark.parametrize("lookback", [0, 3, 60])
def test_moving_period_with_short_lookbacks(spark, lookback, monkeypatch):
    """Narrowing the input to a lookback never changes the period's frames."""
    monkeypatch.setattr(A, "PERIOD_LOOKBACK_DAYS", lookback)
    folder = data_dir("odd")
    assert_same_rows(Q.moving_avg_for_period(spark, folder), duck_for(folder),
                     A.MOVING_AVG_FOR_PERIOD_SQL)
