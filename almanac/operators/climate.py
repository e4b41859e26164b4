"""What is usual at a place: temperature bands, lasting shifts, forecasts, estimates from neighbours.

A location has at most one row a day, so its whole history is small however
large the table is. Where an analysis needs a history in order, Spark deals the
locations to tasks and numpy works through one of them at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.exact import exact_ratio
from almanac.operators import analytics, quality

# ---------------------------------------------------------------- percentile bands

#: Calendar days, February 29 included, in a ring: the last is next to the first.
RING_DAYS = 366


def _ring_day(date: str) -> Column:
    """Position of the date's month and day in a leap year, from 0."""
    return F.dayofyear(F.make_date(F.lit(2000), F.month(date), F.dayofmonth(date))) - 1


def climate_percentiles(daily: DataFrame, reach: int = 7) -> DataFrame:
    """The 10th, 50th and 90th percentile of temp_mean around every calendar day, per location.

    Each calendar day's pool holds the values of all years from that day and
    ``reach`` calendar days on either side. A percentile is the smallest value
    with at least that share of the pool at or below it. Calendar days with an
    empty pool give no row.
    """
    per_day = (daily.where("temp_mean is not null").groupBy("location_id", _ring_day("date").alias("ring"))
               .agg(F.collect_list("temp_mean").alias("temps")))
    ring = F.map_from_entries(F.collect_list(F.struct("ring", "temps")))
    years = per_day.groupBy("location_id").agg(ring.alias("held"))
    none = F.array().cast("array<decimal(10,2)>")
    dense = years.select("location_id", F.transform(
        F.sequence(F.lit(0), F.lit(RING_DAYS - 1)), lambda d: F.coalesce(F.try_element_at("held", d), none)).alias("days"))
    # Both ends are repeated beyond the other, so that every pool is one slice.
    unrolled = dense.select("location_id", F.concat(
        F.slice("days", RING_DAYS - reach + 1, reach), "days", F.slice("days", 1, reach)).alias("days"))
    pools = unrolled.select("location_id", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.lit(RING_DAYS)),
        lambda d: F.array_sort(F.flatten(F.slice("days", d, 2 * reach + 1))))).alias("ring", "pool"))
    size = F.size("pool")

    def percentile(p: int) -> Column:
        return F.element_at("pool", ((size * p + 99) / 100).cast("int")).alias(f"temp_p{p}")

    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("ring"))
    return pools.where(size > 0).select("location_id", F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
                                        percentile(10), percentile(50), percentile(90), size.cast("bigint").alias("days"))


CLIMATE_PERCENTILES_SQL = """
WITH v AS (SELECT location_id, temp_mean, dayofyear(make_date(2000, month(date), day(date))) - 1 AS ring
           FROM daily_weather WHERE temp_mean IS NOT NULL),
pool AS (SELECT location_id, (ring + k + 366) % 366 AS ring, temp_mean FROM v, range(-7, 8) r(k)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY location_id, ring ORDER BY temp_mean) AS i,
                  count(*) OVER (PARTITION BY location_id, ring) AS n FROM pool)
SELECT location_id, CAST(month(DATE '2000-01-01' + ring::INT) AS INT) AS month,
       CAST(day(DATE '2000-01-01' + ring::INT) AS INT) AS day,
       min(temp_mean) FILTER (i * 10 >= n) AS temp_p10, min(temp_mean) FILTER (i * 2 >= n) AS temp_p50,
       min(temp_mean) FILTER (i * 10 >= 9 * n) AS temp_p90, count(*) AS days
FROM ranked GROUP BY location_id, ring
"""

# ---------------------------------------------------------------- lasting shifts


def level_periods(values: np.ndarray, least: int) -> list[int]:
    """Where to cut a series into periods of ``least`` values or more, each with a level of its own.

    The cuts minimise the squared distances from the levels plus a price for each
    further period: twice the variance of all values times the logarithm of their
    number. At equal cost fewer periods win. Returns the periods' starts, from 0.
    """
    n = len(values)
    x = values - values[0]
    x = x - x.mean()
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    variance = squares[-1] / n
    price = 2 * variance * math.log(n)
    equal = 1e-9 * squares[-1]  # costs closer than this differ by rounding alone
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -price
    for end in range(min(least, n), n + 1):
        starts = np.arange(0, max(1, end - least + 1))
        total = sums[end] - sums[starts]
        found = cost[starts] + price + squares[end] - squares[starts] - total * total / (end - starts)
        close = np.flatnonzero(found <= found.min() + equal)
        best = close[np.argmin(periods[close])]
        cost[end], periods[end], start[end] = found[best], periods[best] + 1, best
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[:0:-1]


def climate_shifts(daily: DataFrame, least_days: int = 365) -> DataFrame:
    """Periods of each location between lasting changes of its temperature level.

    Works on deviations from the calendar-day baseline, in date order. ``level``
    is a period's mean deviation and ``change`` its distance from the level
    before. Locations without a temperature give no row.
    """
    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        values = days.temp_anomaly.to_numpy(float)
        starts = level_periods(values, least_days)
        ends = [*starts[1:], len(values)]
        levels = [math.fsum(values[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "location_id": days.location_id.iloc[0], "start_date": days.date.iloc[starts].to_numpy(),
            "end_date": days.date.iloc[[e - 1 for e in ends]].to_numpy(), "days": np.subtract(ends, starts),
            "level": levels, "change": [None, *np.diff(levels)]})

    found = analytics.temp_deviation(daily).where("temp_anomaly is not null").groupBy("location_id").applyInPandas(
        split, "location_id long, start_date date, end_date date, days long, level double, change double")

    def rounded(name: str) -> Column:  # through decimals, which have exact halves and no negative zero
        return F.round(F.col(name).cast("decimal(24,10)"), 2).cast("double").alias(name)

    change = F.when(~F.isnan("change"), F.col("change")).alias("change")
    return found.select("location_id", "start_date", "end_date", "days", "level", change).select(
        "location_id", "start_date", "end_date", "days", rounded("level"), rounded("change"))

# ---------------------------------------------------------------- forecasts

#: Yearly waves that describe the seasons, and how strongly short histories are held to none.
WAVES, PULL = 3, 4.0
#: Tried weights of the newest deviation in the running level, and daily shares of it that last.
WEIGHTS, LASTING = np.array([0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 1.0]), np.array([0.0, 0.5, 0.7, 0.8, 0.9, 0.97, 1.0])
#: Spread in degrees that is assumed before there are errors to learn it from, and for how many errors it counts.
FIRST_SPREAD, FIRST_COUNT = 4.0, 5
#: Half the width of an interval that holds a normal value with probability 0.9, in standard deviations.
NORMAL_90 = 1.645


def _seasons(day: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * np.outer(day, np.arange(1, WAVES + 1)) / 365.25
    return np.concatenate([np.ones((len(day), 1)), np.sin(angle), np.cos(angle)], axis=1)


def forecast_series(day: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Forecast, lower and upper bound for each ``wanted`` day after a series in day order.

    Yearly waves give the season. What remains is smoothed into a running level
    that fades with time, both at the pace that forecast this series best. The
    spread of those forecasts' errors gives the bounds.
    """
    waves = _seasons(day)
    hold = PULL * np.eye(waves.shape[1])
    hold[0, 0] = 1e-6
    middle = value.mean()
    weights = np.linalg.solve(waves.T @ waves + hold, waves.T @ (value - middle))
    rest = value - middle - waves @ weights
    # The running level after each day, one column per weight; days without a value fade nothing.
    levels, level = np.empty((len(rest), len(WEIGHTS))), np.zeros(len(WEIGHTS))
    for i, r in enumerate(rest):
        level = level + WEIGHTS * (r - level)
        levels[i] = level
    result = []
    for ahead in (wanted - day[-1]).tolist():
        later = np.searchsorted(day, day + ahead)
        pairs = np.flatnonzero((later < len(day)) & (day[np.minimum(later, len(day) - 1)] == day + ahead))
        fades = LASTING ** ahead
        errors = rest[later[pairs], None, None] - levels[pairs, :, None] * fades
        squares = (errors ** 2).sum(axis=0)
        best = np.unravel_index(np.argmin(squares), squares.shape) if len(pairs) > 2 * FIRST_COUNT else (3, 4)
        spread = math.sqrt((squares[best] + FIRST_COUNT * FIRST_SPREAD ** 2) / (len(pairs) + FIRST_COUNT))
        expected = middle + _seasons(day[-1:] + ahead)[0] @ weights + level[best[0]] * fades[best[1]]
        result.append((expected, expected - NORMAL_90 * spread, expected + NORMAL_90 * spread))
    return np.array(result)


def temperature_forecast(daily: DataFrame, days: int = 7) -> DataFrame:
    """Expected temp_mean of the ``days`` days after each location's latest stored date, with 90% bounds.

    Locations that never had a temperature give no row.
    """
    latest = daily.groupBy("location_id").agg(F.max("date").alias("latest"))
    series = daily.where("temp_mean is not null").select(
        "location_id", F.unix_date("date").alias("day"), F.col("temp_mean").cast("double").alias("value"))

    def forecast(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("day")
        wanted = held.latest.iloc[0] + np.arange(1, days + 1)
        found = forecast_series(held.day.to_numpy(), held.value.to_numpy(float), wanted)
        return pd.DataFrame({"location_id": held.location_id.iloc[0], "day": wanted, "forecast": found[:, 0],
                             "lower": found[:, 1], "upper": found[:, 2]})

    found = series.join(latest.select("location_id", F.unix_date("latest").alias("latest")), "location_id").groupBy(
        "location_id").applyInPandas(forecast, "location_id long, day int, forecast double, lower double, upper double")
    return found.select("location_id", F.date_from_unix_date("day").alias("date"), "forecast", "lower", "upper")

# ---------------------------------------------------------------- estimates from neighbours

EARTH_RADIUS_KM = 6371.0


def _on_grid(places: DataFrame, within_km: float) -> DataFrame:
    """Add the cube of each place: ``x``, ``y`` and ``z`` on a grid through the earth with edges of ``within_km``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    scale = EARTH_RADIUS_KM / within_km
    cube = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return places.select("*", *[F.floor(axis * scale).alias(n) for axis, n in zip(cube, "xyz")])


def _cubes_around(places: DataFrame, within_km: float) -> DataFrame:
    """Each place once for its own cube and each of the 26 adjacent ones, which hold all places within reach."""
    around = F.array(*[F.struct(*[(F.col(n) + F.lit(s)).alias(n) for n, s in zip("xyz", (i, j, k))])
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    return _on_grid(places, within_km).withColumn("cube", F.explode(around)).drop(*"xyz").select(
        *places.columns, "cube.*")


def near_places(places: DataFrame, within_km: float) -> DataFrame:
    """Pairs of places less than ``within_km`` apart (great circle), each place with itself too.

    ``places`` has one row per ``lat`` and ``lon``. Places are put on a grid of
    cubes through the earth, with edges as long as the reach, so that near ones
    lie in the same or adjacent cubes, also across the date line and at the poles.
    Returns both coordinates (``lat``, ``lon``, ``near_lat``, ``near_lon``) and ``km``.
    """
    places = places.select("lat", "lon")
    other = _on_grid(places, within_km).withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"})
    a, b = F.radians("lat"), F.radians("near_lat")
    half = (F.pow(F.sin((a - b) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col("lon") - F.col("near_lon")) / 2), 2))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return _cubes_around(places, within_km).join(other, list("xyz")).withColumn("km", km).where(
        F.col("km") < within_km).select("lat", "lon", "near_lat", "near_lon", "km")


#: Distances worked out at once, few enough to stay in a core's cache.
DISTANCES_AT_ONCE = 1 << 16


def _numbered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place as a number, and the places as points on a sphere of radius 1, one array row per axis."""
    number, places = pd.MultiIndex.from_frame(rows[["lat", "lon"]]).factorize()
    lat, lon = (np.radians(places.get_level_values(n).to_numpy(float)) for n in (0, 1))
    return number, np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def weighted_sums(asked: pd.DataFrame, held: pd.DataFrame, within_km: float) -> np.ndarray:
    """Per asked row: held values of its date nearer than ``within_km``, their weights' sum, their weighted sum.

    ``held`` has the number of values at a place on a date (``held``) and their sum (``deviations``).
    """
    place, points = _numbered(asked)
    held_place, held_points = _numbered(held)
    day, dates = pd.factorize(pd.concat([held.date, asked.date]))
    count, total = np.zeros((2, held_points.shape[1], len(dates)))
    count[held_place, day[:len(held)]] = held.held
    total[held_place, day[:len(held)]] = held.deviations
    day = day[len(held):]
    found = np.empty((len(asked), 3))
    order = np.argsort(place, kind="stable")
    step = max(1, DISTANCES_AT_ONCE // held_points.shape[1])
    for i in range(0, points.shape[1], step):
        rows = order[slice(*np.searchsorted(place[order], (i, i + step)))]
        chord = np.sqrt(sum((p[i:i + step, None] - q) ** 2 for p, q in zip(points, held_points)))
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
        near = (km < within_km).astype(float)
        weight = near * (1 - km / within_km)
        at = place[rows] - i, day[rows]
        found[rows] = np.stack([(near @ count)[at], (weight @ count)[at], (weight @ total)[at]], axis=1)
    return found


def deviation_nearby(asked: DataFrame, held: DataFrame, places: DataFrame, within_km: float) -> DataFrame:
    """Weighted mean of the deviations held near each asked place on its date, and their number.

    ``asked`` has one row per ``lat``, ``lon`` and ``date``; ``held`` also has
    ``deviations`` (a sum) and ``held`` (how many), all at one of ``places``.
    Both are dealt by quarter and grid cube. Pairs of places exist only inside a
    task, so that what is shuffled grows with the rows and not with the pairs.
    """
    block = [F.trunc("date", "quarter").alias("quarter"), *"xyz"]
    settled = _on_grid(places, within_km).select(*"xyz").distinct()

    def sums(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = weighted_sums(asked, held, within_km) if len(asked) and len(held) else np.empty((0, 3))
        neighbours, weights, weighted = found.T
        parts = asked[["lat", "lon", "date"]].iloc[:len(found)].assign(
            neighbours=neighbours, weights=weights, weighted=weighted)
        return parts[neighbours > 0]

    held = held.toDF(*held.columns)  # columns of its own, as both sides can come from one table
    around = _cubes_around(asked, within_km).join(settled, list("xyz"), "left_semi")
    parts = around.groupBy(*block).cogroup(
        _on_grid(held, within_km).groupBy(*block)).applyInPandas(
        sums, "lat double, lon double, date date, neighbours double, weights double, weighted double")
    return parts.groupBy("lat", "lon", "date").agg(
        F.sum("neighbours").cast("bigint").alias("neighbours"),
        F.try_divide(F.sum("weighted"), F.sum("weights")).alias("deviation"))


def neighbour_fill(daily: DataFrame, registry: DataFrame, within_km: float = 300.0) -> DataFrame:
    """Estimated temp_mean of every missing day and empty value of a valid location.

    The estimate is the location's own calendar-day baseline plus the deviations
    of all valid locations nearer than ``within_km`` on that date, the nearer the
    weightier. Without neighbours or a baseline it is NULL. Estimates never serve
    as input. Deviations are added up per place first, so that many locations at
    one place cost no more than one.
    """
    valid = registry.where("valid").select(F.col("id").alias("location_id"), "lat", "lon")
    empty = daily.where("temp_mean is null").select("location_id", "date")
    wanted = quality.missing_days(daily).union(empty).join(valid, "location_id")
    # A location without a value on a date adds nothing to its place, so its own place counts like the others.
    held = (analytics.temp_deviation(daily).where("temp_anomaly is not null").join(valid, "location_id")
            .groupBy("lat", "lon", "date").agg(F.sum("temp_anomaly").alias("deviations"), F.count("*").alias("held")))
    # One estimate of the deviation per place and date, however many locations ask for it.
    deviation = deviation_nearby(wanted.select("lat", "lon", "date").distinct(), held, valid, within_km)
    sums = analytics.calendar_day_sums(daily)
    return (wanted.join(deviation, ["lat", "lon", "date"], "left")
            .withColumn("month", F.month("date")).withColumn("day", F.dayofmonth("date"))
            .join(sums, ["location_id", "month", "day"], "left")
            .select("location_id", "date",
                    (exact_ratio("temp_sum", "days") + F.col("deviation")).alias("temp_estimate"),
                    F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours")))
