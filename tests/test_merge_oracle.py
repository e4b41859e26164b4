"""Merge queries against their DuckDB statements, plus merge properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from almanac import schemas
from almanac.operators import merge as M
from almanac.plans import queries as Q
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "latest_update_per_key": (Q.latest_update_per_key, M.LATEST_UPDATE_PER_KEY_SQL),
    "upsert_daily": (Q.upsert_daily, M.UPSERT_DAILY_SQL),
    "sequential_batch_replay": (Q.sequential_batch_replay, M.SEQUENTIAL_BATCH_REPLAY_SQL),
    "upsert_change_counts": (Q.upsert_change_counts, M.UPSERT_CHANGE_COUNTS_SQL),
    "late_revisions": (Q.late_revisions, M.LATE_REVISIONS_SQL),
    "revision_drift": (Q.revision_drift, M.REVISION_DRIFT_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, tables):
    query, sql = CASES[name]
    folder = data_dir(tables)
    assert_same_rows(query(spark, folder), duck_for(folder), sql)


def test_guarded_merge_matches_sql(spark):
    folder = data_dir("odd")
    from almanac.sources import tables
    out = M.guarded_merge(tables.read_daily(spark, folder), tables.read_updates(spark, folder))
    assert_same_rows(out, duck_for(folder), M.STREAMING_UPSERT_UPDATES_SQL)


def _daily_rows(spark, rows):
    full = [(1, d, None, None, Decimal(t) if t is not None else None, None, None, None,
             dt.datetime(2024, 1, 5), d.year) for d, t in rows]
    return spark.createDataFrame(full, schemas.DAILY_WEATHER)


def _update_rows(spark, rows):
    full = [(b, 1, d, None, None, Decimal(t) if t is not None else None, None, None, None,
             fa, p) for b, d, t, fa, p in rows]
    return spark.createDataFrame(full, schemas.WEATHER_UPDATES)


def test_upsert_golden_and_idempotent(spark):
    d = dt.date
    stored = _daily_rows(spark, [(d(2023, 12, 29), "10"), (d(2023, 12, 30), "11"),
                                 (d(2023, 12, 31), "12")])
    updates = _update_rows(spark, [
        (1, d(2023, 12, 30), "11.5", dt.datetime(2024, 1, 1), 0),
        (1, d(2023, 12, 31), None, dt.datetime(2024, 1, 1), 1),
        (1, d(2024, 1, 1), "13", dt.datetime(2024, 1, 1), 2),
        (2, d(2024, 1, 1), "14", dt.datetime(2024, 1, 2), 0),
        (2, d(2024, 1, 1), "14", dt.datetime(2024, 1, 2), 0),   # an identical copy
    ])
    once = M.upsert(stored, updates)
    got = {r["date"]: r["temp_mean"] for r in once.collect()}
    assert got == {d(2023, 12, 29): Decimal("10.00"), d(2023, 12, 30): Decimal("11.50"),
                   d(2023, 12, 31): None, d(2024, 1, 1): Decimal("14.00")}
    twice = M.upsert(once, updates)
    assert sorted(spark_rows(twice)) == sorted(spark_rows(once))


def test_guarded_merge_keeps_newer_stored_row(spark):
    d = dt.date
    stored = _daily_rows(spark, [(d(2024, 1, 1), "10")])   # fetched 2024-01-05
    updates = _update_rows(spark, [
        (1, d(2024, 1, 1), "99", dt.datetime(2024, 1, 2), 0),   # late, older fetch
        (1, d(2024, 1, 2), "7", dt.datetime(2024, 1, 2), 1),
        (1, d(2024, 1, 2), "8", dt.datetime(2024, 1, 2), 2),    # same fetch, later position
    ])
    got = {r["date"]: r["temp_mean"] for r in M.guarded_merge(stored, updates).collect()}
    assert got == {d(2024, 1, 1): Decimal("10.00"), d(2024, 1, 2): Decimal("8.00")}
