"""Percentile bands, lasting shifts, forecasts and estimates from neighbours."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from almanac.operators import analytics, climate
from almanac.plans import queries as Q
from almanac.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_match_sql(spark, folder):
    assert_same_rows(Q.climate_percentiles(spark, data_dir(folder)), duck_for(data_dir(folder)),
                     climate.CLIMATE_PERCENTILES_SQL)


def test_percentiles_reach_around_the_year(spark):
    """Made-up values: the pool of January 1 holds those of late December and February 29 has its own place."""
    rows = [(1, dt.date(2023, 12, 31), Decimal(1)), (1, dt.date(2024, 1, 1), Decimal(2)),
            (1, dt.date(2024, 1, 8), Decimal(3)), (1, dt.date(2022, 12, 26), Decimal(4)), (2, dt.date(2024, 1, 1), None)]
    daily = spark.createDataFrame(rows, "location_id long, date date, temp_mean decimal(10,2)")
    found = {(r.month, r.day): tuple(r)[3:] for r in climate.climate_percentiles(daily).collect()}
    assert found[1, 1] == (1, 2, 4, 4)
    assert found[1, 3] == (1, 2, 3, 3)
    assert found[12, 19] == (4, 4, 4, 1)
    assert (1, 16) not in found and (1, 15) in found


def cheapest_split(values, least):
    """The best of all splits, tried one by one."""
    n, mean = len(values), sum(values) / len(values)
    price = 2 * sum((v - mean) ** 2 for v in values) / n * math.log(n)

    def splits(start):
        yield [start]
        for cut in range(start + least, n - least + 1):
            for rest in splits(cut):
                yield [start, *rest]

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + price * (len(starts) - 1)

    return min(splits(0), key=lambda s: (round(cost(s), 6), len(s)))


def test_level_periods_are_the_cheapest():
    rng = np.random.default_rng(1)
    for n in (1, 4, 5, 9, 13, 18):
        for jump in (0, 1, 6):
            values = rng.normal(size=n).round(1) + np.where(np.arange(n) > n // 2, jump, 0)
            assert climate.level_periods(values, 4) == cheapest_split(values.tolist(), 4)
    assert climate.level_periods(np.full(50, 0.1), 4) == [0]


def test_climate_shifts_describe_the_deviations(spark):
    folder = data_dir("odd")
    series = defaultdict(list)
    for r in analytics.temp_deviation(tables.read_daily(spark, folder)).where("temp_anomaly is not null").collect():
        series[r.location_id].append((r.date, r.temp_anomaly))
    found = defaultdict(list)
    for r in Q.climate_shifts(spark, folder).orderBy("location_id", "start_date").collect():
        found[r.location_id].append(r)
    assert found.keys() == series.keys()
    for location, periods in found.items():
        days, before = sorted(series[location]), None
        assert sum(p.days for p in periods) == len(days)
        assert len(periods) == 1 or min(p.days for p in periods) >= 365
        for p in periods:
            own = [v for d, v in days if p.start_date <= d <= p.end_date]
            level = math.fsum(own) / len(own)
            assert len(own) == p.days

            def rounded(x):
                return float(Decimal(repr(round(x, 10))).quantize(Decimal("0.01"), ROUND_HALF_UP))

            assert p.level == rounded(level)
            assert p.change == (None if before is None else rounded(level - before))
            before = level


def test_a_planted_shift_is_found(spark):
    """Two made-up locations, of which one moved to a warmer place after its fourth year."""
    rng = np.random.default_rng(5)
    start = dt.date(2015, 1, 1)
    rows = [(k, start + dt.timedelta(i), Decimal(str(round(10 + rng.normal() + (3 if k == 2 and i >= 1461 else 0), 2))))
            for k in (1, 2) for i in range(8 * 365)]
    daily = spark.createDataFrame(rows, "location_id long, date date, temp_mean decimal(10,2)")
    found = [(r.location_id, r.start_date, r.change) for r in climate.climate_shifts(daily).collect()]
    assert sorted(found)[0] == (1, start, None) and len(found) == 3
    moved = sorted(found)[2]
    assert abs((moved[1] - dt.date(2019, 1, 1)).days) <= 3 and abs(moved[2] - 3) < 0.3


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_of_held_back_days(spark, folder):
    daily = tables.read_daily(spark, data_dir(folder)).select("location_id", "date", "temp_mean")
    rows = defaultdict(list)
    for r in daily.collect():
        rows[r.location_id].append((r.date, r.temp_mean))
    kept, held_back = [], {}
    for location, days in rows.items():
        last = max(d for d, _ in days) - dt.timedelta(7)
        kept += [(location, d, t) for d, t in days if d <= last]
        held_back |= {(location, d): float(t) for d, t in days if d > last and t is not None}
    rest = spark.createDataFrame(kept, daily.schema)
    newest, means = {}, defaultdict(list)
    for location, date, temp in sorted(r for r in kept if r[2] is not None):
        newest[location] = float(temp)
        means[location, date.month, date.day].append(float(temp))
    errors, last_errors, base_errors, inside = [], [], [], []
    for r in climate.temperature_forecast(rest).collect():
        assert r.lower <= r.forecast <= r.upper
        real = held_back.get((r.location_id, r.date))
        if real is not None:
            errors.append(abs(r.forecast - real))
            last_errors.append(abs(newest[r.location_id] - real))
            inside.append(r.lower <= real <= r.upper)
            own = means.get((r.location_id, r.date.month, r.date.day))
            if own:
                base_errors.append((errors[-1], abs(sum(own) / len(own) - real)))
    assert np.mean(errors) < np.mean(last_errors)
    assert np.mean([e for e, _ in base_errors]) <= 1.05 * np.mean([b for _, b in base_errors])
    assert 0.8 <= np.mean(inside) <= 0.98


def test_forecast_of_short_and_flat_histories(spark):
    """Made-up series: one value, a constant, empty newest days, no value at all."""
    day = dt.date(2024, 2, 27)
    rows = [(1, day, Decimal(5))] + [(2, day - dt.timedelta(i), Decimal(7)) for i in range(400)]
    rows += [(3, day - dt.timedelta(i), None if i < 5 else Decimal(9)) for i in range(30)] + [(4, day, None)]
    daily = spark.createDataFrame(rows, "location_id long, date date, temp_mean decimal(10,2)")
    found = climate.temperature_forecast(daily).collect()
    assert {(r.location_id, r.date) for r in found} == {
        (k, day + dt.timedelta(i)) for k in (1, 2, 3) for i in range(1, 8)}
    for r in found:
        assert r.lower < r.forecast < r.upper and abs(r.forecast - {1: 5, 2: 7, 3: 9}[r.location_id]) < 0.5


def km(a, b):
    (la, lo), (ma, mo) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((la - ma) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_near_places_match_all_pairs(spark):
    """Random made-up places, many at the poles and the date line."""
    rng = np.random.default_rng(2)
    places = {(round(float(a), 2), round(float(b), 2)) for a, b in zip(
        np.concatenate([rng.uniform(-90, 90, 300), rng.uniform(87, 90, 100)]),
        np.concatenate([rng.uniform(-180, 180, 200), rng.uniform(178, 180, 100), rng.uniform(-180, 180, 100)]))}
    places |= {(10.0, 179.9), (10.0, -179.9), (90.0, 0.0), (90.0, 120.0), (0.0, 0.0)}
    found = climate.near_places(spark.createDataFrame(sorted(places), "lat double, lon double"), 300.0).collect()
    got = {(r.lat, r.lon, r.near_lat, r.near_lon): r.km for r in found}
    want = {(*a, *b): km(a, b) for a in places for b in places if km(a, b) < 300}
    assert len(found) == len(got) and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbour_fill_matches_python(spark, folder):
    folder = data_dir(folder)
    valid = {r.id: (r.lat, r.lon) for r in Q.location_registry(spark, folder).where("valid").collect()}
    sums, held, wanted = defaultdict(list), {}, set()
    for r in tables.read_daily(spark, folder).collect():
        if r.temp_mean is None:
            wanted.add((r.location_id, r.date))
        else:
            sums[r.location_id, r.date.month, r.date.day].append(r.temp_mean)
            held[r.location_id, r.date] = r.temp_mean
    wanted |= {(r.location_id, r.date) for r in Q.missing_days(spark, folder).collect()}
    means = {k: float(sum(v)) / len(v) for k, v in sums.items()}
    near = {a: [(b, km(valid[a], valid[b])) for b in valid if b != a and km(valid[a], valid[b]) < 300] for a in valid}
    found = {(r.location_id, r.date): r for r in Q.neighbour_fill(spark, folder).collect()}
    assert found.keys() == {(k, d) for k, d in wanted if k in valid}
    for (location, date), r in found.items():
        others = [(1 - far / 300, float(held[b, date]) - means[b, date.month, date.day])
                  for b, far in near[location] if (b, date) in held]
        assert r.neighbours == len(others)
        own = means.get((location, date.month, date.day))
        if not others or own is None:
            assert r.temp_estimate is None
        else:
            want = own + sum(w * v for w, v in others) / sum(w for w, _ in others)
            assert abs(r.temp_estimate - want) < 1e-9


def shuffled_rows(df):
    """Run ``df`` and count the rows that its plan sent between tasks."""
    df.collect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            rows += node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_neighbours_are_not_shuffled_pair_by_pair(spark):
    """Made-up places close to each other, each without a value on every other day."""
    places, days = 200, 20
    ids = spark.range(places)
    registry = ids.selectExpr("id", "true as valid", "5 + id / 1000 as lat", "-70 - id / 1000 as lon")
    daily = ids.crossJoin(spark.range(days).withColumnRenamed("id", "day")).selectExpr(
        "id as location_id", "date_add(date'2024-03-01', int(day)) as date",
        "if((id + day) % 2 = 0, cast(id % 7 as decimal(10,2)), null) as temp_mean")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {key: spark.conf.get(key, None) for key in keys}
    try:
        for key in keys:
            spark.conf.set(key, "-1")
        filled = climate.neighbour_fill(daily, registry)
        assert shuffled_rows(filled) < 30 * places * days
        assert {r.neighbours for r in filled.collect()} == {places // 2}
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
