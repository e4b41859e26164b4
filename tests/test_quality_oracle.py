"""Request planning and data-quality queries against their DuckDB statements."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from almanac.operators import analytics as AN
from almanac.operators import quality as QL
from almanac.plans import queries as Q
from almanac.sources import archive as AR
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "location_registry": (Q.location_registry, AR.LOCATION_REGISTRY_SQL),
    "lookback_window": (Q.lookback_window, AR.LOOKBACK_WINDOW_SQL),
    "request_plan": (Q.request_plan, AR.REQUEST_PLAN_SQL),
    "missing_days": (Q.missing_days, QL.MISSING_DAYS_SQL),
    "gap_backfill_requests": (Q.gap_backfill_requests, QL.GAP_BACKFILL_REQUESTS_SQL),
    "location_coverage": (Q.location_coverage, QL.LOCATION_COVERAGE_SQL),
    "orphan_location_rows": (Q.orphan_location_rows, QL.ORPHAN_LOCATION_ROWS_SQL),
    "quality_checks": (Q.quality_checks, QL.QUALITY_CHECKS_SQL),
    "lookback_sufficiency": (Q.lookback_sufficiency, QL.LOOKBACK_SUFFICIENCY_SQL),
    "stale_locations": (Q.stale_locations, QL.STALE_LOCATIONS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, tables):
    query, sql = CASES[name]
    folder = data_dir(tables)
    assert_same_rows(query(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(Q.anomaly_detection, AN.ANOMALY_DETECTION_SQL),
                                        (Q.temperature_trend, AN.TEMPERATURE_TREND_SQL)])
def test_statistics_match_sql(spark, query, sql, tables):
    folder = data_dir(tables)
    key = lambda r: (r[0], str(r[2]) if len(r) > 3 else "")
    got = sorted(map(tuple, query(spark, folder).collect()), key=key)
    want = sorted(duck_for(folder).execute(sql).fetchall(), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert [v for v in g if not isinstance(v, float)] == [v for v in w if not isinstance(v, float)]
        assert [v for v in g if isinstance(v, float)] == pytest.approx(
            [v for v in w if isinstance(v, float)], rel=1e-6, abs=1e-9)


def _outcomes(folder):
    """response_id -> (row, ok, class, reason, records), copies once."""
    out = {}
    for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist():
        cls, why, n = brute.classify(r["http_status"], r["body"])
        out[r["response_id"]] = (r, cls is None, cls, why, n)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_status_queries_match_python(spark, tables):
    folder = data_dir(tables)
    outcomes = _outcomes(folder)
    names = {r["id"]: r["name"] for r in pq.read_table(f"{folder}/locations.parquet").to_pylist()}
    status = {r["response_id"]: r for r in Q.load_status(spark, folder).collect()}
    assert set(status) == set(outcomes)
    for rid, (row, ok, cls, why, n) in outcomes.items():
        s = status[rid]
        assert (s["status"], s["records"], s["error_class"], s["reason"]) == (
            "success" if ok else "failed", n, cls, why)
        assert s["location"] == names.get(row["location_id"])
        assert (s["error"] is None) == ok
    failed = {r["response_id"] for r in Q.failed_locations(spark, folder).collect()}
    assert failed == {rid for rid, o in outcomes.items() if not o[1]}
    runs = [r["run_id"] for r in pq.read_table(f"{folder}/fetch_runs.parquet").to_pylist()]
    per_run = collections.defaultdict(lambda: [0, 0])
    for row, ok, *_ in outcomes.values():
        per_run[row["run_id"]][0 if ok else 1] += 1
    want = {r: (per_run[r][0], per_run[r][1], per_run[r][1] == 0) for r in runs}
    got = {r["run_id"]: (r["succeeded"], r["failed"], r["ok"])
           for r in Q.run_summary(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_failure_streaks_match_python(spark, tables):
    folder = data_dir(tables)
    by_loc = collections.defaultdict(list)
    for rid, (row, ok, *_) in _outcomes(folder).items():
        by_loc[row["location_id"]].append((row["fetched_at"], rid, ok))
    want = set()
    for loc, items in by_loc.items():
        streak = []
        for fetched, rid, ok in sorted(items) + [(None, None, True)]:
            if ok and streak:
                want.add((loc, streak[0][1], streak[0][0], streak[-1][0], len(streak)))
                streak = []
            elif not ok:
                streak.append((fetched, rid))
    got = {(r["location_id"], r["first_response_id"], r["first_failed_at"],
            r["last_failed_at"], r["failures"]) for r in Q.failure_streaks(spark, folder).collect()}
    norm = {(a, b, c.replace(tzinfo=None), d.replace(tzinfo=None), e) for a, b, c, d, e in want}
    assert {(a, b, c.replace(tzinfo=None), d.replace(tzinfo=None), e)
            for a, b, c, d, e in got} == norm


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_response_date_coverage_matches_python(spark, tables):
    folder = data_dir(tables)
    want = {}
    for rid, (row, ok, *_) in _outcomes(folder).items():
        if not ok:
            continue
        days = brute.days(row["body"])
        dates = {d for _, d, *_ in days}
        start, end = row["start_date"], row["end_date"]
        requested = (end - start).days + 1
        inside = {d for d in dates if start <= d <= end}
        null_days = {d for _, d, *vals in days if all(v is None for v in vals)}
        want[rid] = (row["location_id"], requested, len(inside), len(dates - inside),
                     requested - len(inside), len(null_days))
    got = {r["response_id"]: (r["location_id"], r["requested"], r["received"], r["outside"],
                              r["missing"], r["all_null_days"])
           for r in Q.response_date_coverage(spark, folder).collect()}
    assert got == want
