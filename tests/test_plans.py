"""Plan shape of the views, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from almanac.operators import analytics, merge
from almanac.sources import tables
from tests.compare import spark_rows
from tests.conftest import data_dir

VIEWS = {
    "anomaly": analytics.weather_anomaly,
    "monthly": analytics.weather_yoy_monthly,
    "moving": analytics.weather_moving_avg,
}


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_view_scans_facts_once_without_python(spark, name):
    folder = data_dir("sf0.01")
    df = VIEWS[name](tables.read_daily(spark, folder), tables.read_locations(spark, folder))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("daily_weather.parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<location_id:bigint,date:date" in plan
    assert "humidity" not in plan.split("daily_weather.parquet")[1].split("\n")[0]


CASES = {
    "anomaly": lambda d, l, u: analytics.weather_anomaly(d, l),
    "monthly": lambda d, l, u: analytics.monthly_aggregate(d),
    "moving": lambda d, l, u: analytics.weather_moving_avg(d, l),
    "calendar_days": lambda d, l, u: analytics.moving_avg_calendar_days(d, l),
    "upsert": lambda d, l, u: merge.upsert(d, u),
    "guarded": lambda d, l, u: merge.guarded_merge(d, u),
    "latest": lambda d, l, u: merge.latest_update_per_key(u),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("odd")
    daily, locations = tables.read_daily(spark, folder), tables.read_locations(spark, folder)
    updates = tables.read_updates(spark, folder)
    base = spark_rows(CASES[name](daily, locations, updates))
    shuffled = CASES[name](daily.repartition(13, F.rand(7)), locations.repartition(3),
                           updates.repartition(11, F.rand(3)).orderBy(F.rand(5)))
    assert sorted(base) == sorted(spark_rows(shuffled))
