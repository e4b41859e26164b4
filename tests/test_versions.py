"""The archive's past states and the differences between it and the stored table."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from almanac import schemas
from almanac.operators import versions
from almanac.plans import queries as Q
from almanac.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_at_fetches(spark, folder):
    folder = data_dir(folder)
    assert_same_rows(Q.table_as_of(spark, folder), duck_for(folder), versions.TABLE_AS_OF_SQL)
    held = defaultdict(list)
    for r in tables.read_versions(spark, folder).collect():
        held[r.location_id, r.date].append((r.published_at, *[r[m] for m in schemas.MEASURES]))
    asked = {(r.location_id, r.date, r.fetched_at) for r in tables.read_updates(spark, folder).collect()}
    found = Q.table_as_of(spark, folder).collect()
    assert {tuple(r)[:3] for r in found} == asked and len(found) == len(asked)
    for r in found:
        known = sorted(held[r.location_id, r.date], key=lambda v: v[0])
        past = [v for v in known if v[0] <= r.fetched_at]
        later = [v[0] for v in known if v[0] > r.fetched_at]
        assert tuple(r)[5:] == (past[-1][1:] if past else (None,) * 6)
        assert r.published_at == (past[-1][0] if past else None)
        assert r.next_published_at == (later[0] if later else None)


def test_archive_as_of_one_time(spark):
    folder, at = data_dir("odd"), dt.datetime(2023, 6, 1, 12)
    best = {}
    for r in tables.read_versions(spark, folder).collect():
        key = r.location_id, r.date
        if r.published_at <= at and (key not in best or r.published_at > best[key].published_at):
            best[key] = r
    found = versions.archive_as_of(tables.read_versions(spark, folder), at)
    want = {(*k, r.published_at, *[r[m] for m in schemas.MEASURES]) for k, r in best.items()}
    assert {tuple(r) for r in found.collect()} == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_matches_sql(spark, folder):
    assert_same_rows(Q.archive_reconcile(spark, data_dir(folder)), duck_for(data_dir(folder)),
                     versions.ARCHIVE_RECONCILE_SQL)


def test_reconcile_names_each_difference(spark):
    """A stored copy of the archive with a few made-up faults: only these are reported."""
    archive = tables.read_versions(spark, data_dir("odd"))
    current = sorted(versions.archive_as_of(archive).where("temp_mean is not null").limit(2000).collect())
    held = spark.createDataFrame(current, "location_id long, date date, published_at timestamp, " + ", ".join(
        f"{m} decimal(10,2)" for m in schemas.MEASURES))
    hour, rows, want = dt.timedelta(hours=1), [], set()
    for i, r in enumerate(current):
        fetched, values = r.published_at + hour, [r[m] for m in schemas.MEASURES]
        if i == 5:
            want.add((r.location_id, r.date, "missing", None, r.published_at))
            continue
        if i in (50, 51):
            values[2] = None
            fetched -= 2 * hour * (i == 51)
            want.add((r.location_id, r.date, "outdated" if i == 51 else "wrong", fetched, r.published_at))
        rows.append((r.location_id, r.date, *values, fetched, r.date.year))
    extra = dt.date(1999, 1, 1)
    rows.append((1, extra, *[None] * 6, dt.datetime(2000, 1, 1), 1999))
    want.add((1, extra, "extra", dt.datetime(2000, 1, 1), None))
    stored = spark.createDataFrame(rows, schemas.DAILY_WEATHER)
    assert {tuple(r) for r in versions.reconcile(spark, stored, held).collect()} == want
    equal = versions.branch_digests(stored).join(versions.branch_digests(held), [
        *versions.BRANCH, "days", "digest_1", "digest_2"]).count()
    assert equal >= versions.branch_digests(held).count() - 3
