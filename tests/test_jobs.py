"""Load jobs, the partitioned sink, views and streams against independent statements."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almanac import schemas
from almanac.operators import analytics, merge
from almanac.plans import jobs, queries as Q, views
from almanac.sources.writer_lock import TableLockedError, WriterLock
from almanac.sources import partitioned_table, tables
from almanac.streaming import refresh
from tests import brute
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir, duck_for


def _replay_runs(folder, kind):
    """Plain-Python replay of runs of one kind over the stored table."""
    table = {}
    for r in pq.read_table(f"{folder}/daily_weather.parquet").to_pylist():
        table[(r["location_id"], r["date"])] = (
            tuple(r[m] for m in schemas.MEASURES), r["fetched_at"])
    runs = {r["run_id"]: r for r in pq.read_table(f"{folder}/fetch_runs.parquet").to_pylist()
            if r["kind"] == kind}
    best = {}
    seen = set()
    for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist():
        if r["run_id"] not in runs or r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        if brute.classify(r["http_status"], r["body"])[0] is not None:
            continue
        run = runs[r["run_id"]]
        for pos, date, *vals in brute.days(r["body"]):
            order = (run["started_at"], run["run_id"], r["fetched_at"], pos)
            key = (r["location_id"], date)
            if key not in best or order > best[key][0]:
                best[key] = (order, (tuple(vals), r["fetched_at"]))
    for key, (_, row) in best.items():
        table[key] = row
    return {(k[0], k[1], *v[0], v[1], k[1].year) for k, v in table.items()}


def _rows(df):
    cols = schemas.DAILY_COLUMNS
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("kind", ["backfill", "refresh"])
def test_load_runs_match_python_replay(spark, kind):
    folder = data_dir("sf0.01")
    query = Q.historical_backfill if kind == "backfill" else Q.incremental_refresh
    got = _rows(query(spark, folder))
    want = _replay_runs(folder, kind)
    norm = lambda rows: {(*r[:8], r[8].astimezone().replace(tzinfo=None) if r[8].tzinfo else r[8],
                          r[9]) for r in rows}
    assert len(got) == len(want)
    assert norm(got) == norm(want)


def test_load_rerun_changes_nothing_and_reports(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-load-")
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    args = (tables.read_responses(spark, folder), tables.read_fetch_runs(spark, folder),
            tables.read_locations(spark, folder), path)
    jobs.load_runs(spark, *args, f"{work}/first", "refresh")
    once = spark_rows(jobs.read_table(spark, path))
    reports = {n: sorted(spark_rows(spark.read.parquet(f"{work}/first/{n}")))
               for n in ("load_status", "run_summary", "quarantine")}
    # Running the same load again, into the same folders, changes nothing.
    jobs.load_runs(spark, *args, f"{work}/first", "refresh")
    assert sorted(spark_rows(jobs.read_table(spark, path))) == sorted(once)
    for n, rows in reports.items():
        assert sorted(spark_rows(spark.read.parquet(f"{work}/first/{n}"))) == rows
    assert os.listdir(f"{work}/first/_parsed") == []
    summary = spark.read.parquet(f"{work}/first/run_summary")
    assert {"run_id", "succeeded", "failed", "ok", "start_date", "end_date"} <= set(summary.columns)
    quarantined = {r["response_id"]: r for r in
                   spark.read.parquet(f"{work}/first/quarantine").collect()}
    runs = {r["run_id"] for r in pq.read_table(f"{folder}/fetch_runs.parquet").to_pylist()
            if r["kind"] == "refresh"}
    landed = {r["response_id"]: r for r in
              pq.read_table(f"{folder}/api_responses.parquet").to_pylist() if r["run_id"] in runs}
    failed = {rid: brute.classify(r["http_status"], r["body"]) for rid, r in landed.items()}
    failed = {rid: c for rid, c in failed.items() if c[0] is not None}
    assert set(quarantined) == set(failed)
    for rid, row in quarantined.items():
        assert row["body"] == landed[rid]["body"]
        assert (row["error_class"], row["reason"]) == failed[rid][:2]


def test_upsert_sink_rewrites_only_touched_years(spark):
    folder = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="almanac-sink-")
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    updates = tables.read_updates(spark, folder)
    touched = {r[0] for r in updates.select(F.year("date")).distinct().collect()}
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("year=")}
    jobs.upsert_updates(spark, updates, path)
    for d, names in before.items():
        if int(d.split("=")[1]) not in touched:
            assert sorted(os.listdir(f"{path}/{d}")) == names
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder), merge.UPSERT_DAILY_SQL)
    jobs.upsert_updates(spark, updates, path)
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder), merge.UPSERT_DAILY_SQL)


def _daily_row(location_id, temp):
    return (location_id, dt.date(2024, 5, 1), *[Decimal(temp)] * 6, dt.datetime(2024, 5, 2), 2024)


def _small_table(spark):
    """A table of one row and a function that merges further rows, made up for these tests."""
    path = f"{tempfile.mkdtemp(prefix='almanac-writers-')}/daily"

    def rows(*wanted):
        return spark.createDataFrame([_daily_row(*w) for w in wanted], schemas.DAILY_WEATHER)

    def add(*wanted, **options):
        return partitioned_table.merge_into(spark, path, rows(*wanted), merge.KEY, [merge.SOURCE],
                                            schemas.DAILY_WEATHER, **options)

    partitioned_table.create_table(rows((1, "10.00")), path)
    return path, add


def _held(spark, path):
    return {r["location_id"]: str(r["temp_mean"]) for r in jobs.read_table(spark, path).collect()}


def test_second_writer_waits_then_gives_up(spark):
    path = tempfile.mkdtemp(prefix="almanac-lock-")
    with WriterLock(spark, path, lease_seconds=1) as first:
        with pytest.raises(TableLockedError):
            with WriterLock(spark, path, wait_seconds=3):  # longer than the lease, which is renewed
                pass
        first.copying("stage")
        first.copied()
    with WriterLock(spark, path, wait_seconds=0) as second:
        assert second.number == first.number + 1
        with pytest.raises(TableLockedError):
            first.copying("stage")


def test_lock_numbers_are_never_used_again(spark):
    path = tempfile.mkdtemp(prefix="almanac-lock-")
    numbers = []
    for _ in range(3):
        with WriterLock(spark, path) as lock:
            numbers.append(lock.number)
    assert numbers == [1, 2, 3]


def test_many_writers_hold_the_lock_one_at_a_time(spark):
    path = tempfile.mkdtemp(prefix="almanac-lock-")
    inside, most, numbers = [], [], []

    def write():
        with WriterLock(spark, path, lease_seconds=0.4) as lock:
            inside.append(lock.number)
            time.sleep(0.2)
            most.append(len(inside))
            numbers.append(lock.number)
            inside.remove(lock.number)

    jobs.run_concurrently(*[write] * 12)
    assert set(most) == {1}
    assert sorted(numbers) == list(range(1, 13))


def _suspended(monkeypatch, at):
    """Let the next merge stand still, lock renewals included, before or after it stages its rows."""
    asleep, wake = threading.Event(), threading.Event()
    merge_rows, copying = partitioned_table._merge_rows, WriterLock.copying
    first = []

    def stop(step):
        if at == step and not first:
            first.append(step)
            asleep.set()
            wake.wait(60)

    def slow_merge(*args):
        stop("before staging")
        return merge_rows(*args)

    def slow_copying(lock, stage):
        if stage != "none":
            stop("after staging")
        return copying(lock, stage)

    monkeypatch.setattr(partitioned_table, "_merge_rows", slow_merge)
    monkeypatch.setattr(WriterLock, "copying", slow_copying)
    monkeypatch.setattr(WriterLock, "_renew", lambda lock: None)
    return asleep, wake


@pytest.mark.parametrize("at", ["before staging", "after staging"])
def test_suspended_writer_undoes_no_later_commit(spark, monkeypatch, at):
    path, add = _small_table(spark)
    asleep, wake = _suspended(monkeypatch, at)
    with ThreadPoolExecutor(1) as pool:
        late = pool.submit(add, (2, "20.00"), lease_seconds=1)
        assert asleep.wait(60)
        add((3, "30.00"))
        add((4, "40.00"))
        wake.set()
        # Waking before it reads the table, it may also find files gone that it had listed.
        with pytest.raises(TableLockedError if at == "after staging" else Exception):
            late.result()
    # Its stage is not taken for an interrupted copy either.
    assert _held(spark, path) == {1: "10.00", 3: "30.00", 4: "40.00"}
    add((5, "50.00"))
    assert _held(spark, path) == {1: "10.00", 3: "30.00", 4: "40.00", 5: "50.00"}
    add((2, "20.00"))
    assert _held(spark, path)[2] == "20.00"


def test_stage_of_a_writer_that_never_woke_is_left_alone(spark):
    path, add = _small_table(spark)
    jobs.read_table(spark, path).where("false").write.partitionBy("year").parquet(f"{path}/_staging/1-gone")
    add((3, "30.00"))
    assert _held(spark, path) == {1: "10.00", 3: "30.00"}


@pytest.mark.parametrize("stopped", ["before staging", "after staging", "before the copy", "during the copy"])
def test_crashed_writer_is_followed(spark, stopped):
    folder = data_dir("odd")
    path = f"{tempfile.mkdtemp(prefix='almanac-crash-')}/daily"
    daily, updates = tables.read_daily(spark, folder), tables.read_updates(spark, folder)
    partitioned_table.create_table(daily, path)
    merged = merge.upsert(daily, updates)
    crashed = WriterLock(spark, path, lease_seconds=2).__enter__()
    if stopped != "before staging":
        merged.write.partitionBy("year").parquet(f"{path}/_staging/{crashed.token}")
    if "copy" in stopped:
        crashed.copying(crashed.token)
    crashed.stopped.set()  # no renewals from here on
    if stopped == "during the copy":  # one year lost its old files before it got the new ones
        year = merged.agg(F.max("year")).first()[0]
        os.rename(f"{path}/year={year}", f"{path}/_lost")
    if "copy" in stopped:  # the next writer finishes the copy, whatever else it does
        assert jobs.upsert_updates(spark, updates.limit(0), path) == []
    else:
        jobs.upsert_updates(spark, updates, path)
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder), merge.UPSERT_DAILY_SQL)


def test_failed_copy_is_finished_by_the_next_writer(spark, monkeypatch):
    path, add = _small_table(spark)

    def broken(*args):
        raise OSError("made up for this test")

    with monkeypatch.context() as patched:
        patched.setattr(partitioned_table, "_copy", broken)
        with pytest.raises(OSError):
            add((2, "20.00"))
    assert _held(spark, path) == {1: "10.00"}
    add((3, "30.00"))
    assert _held(spark, path) == {1: "10.00", 2: "20.00", 3: "30.00"}


def test_two_writers_at_once_lose_no_row(spark):
    folder = data_dir("odd")
    path = f"{tempfile.mkdtemp(prefix='almanac-two-')}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    updates = tables.read_updates(spark, folder)
    halves = [updates.where(F.col("location_id") % 2 == k) for k in (0, 1)]
    jobs.run_concurrently(*[lambda half=half: jobs.upsert_updates(spark, half, path) for half in halves])
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder), merge.UPSERT_DAILY_SQL)


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` and return their paths."""
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, n) for n in os.listdir(folder) if n.endswith(".parquet"))


def test_stream_updates_survive_restart_and_late_files(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-stream-")
    updates = tables.read_updates(spark, folder)
    files = _split(spark, updates, f"{work}/all", 6)
    source = f"{work}/landing"
    os.makedirs(source)
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    # First run sees the newest half of the files; a restart then sees the rest (older, late).
    for f in files[3:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    refresh.stream_updates(spark, source, path, f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    for f in files[:3]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    refresh.stream_updates(spark, source, path, f"{work}/ckpt", max_files_per_trigger=2).awaitTermination()
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder),
                     merge.STREAMING_UPSERT_UPDATES_SQL)


def test_stream_status_counts_each_response_once(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-status-")
    responses = tables.read_responses(spark, folder)
    files = _split(spark, responses.unionByName(responses.limit(40)), f"{work}/all", 4)
    source = f"{work}/landing"
    os.makedirs(source)
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))
    locations = tables.read_locations(spark, folder)
    refresh.stream_responses(spark, source, locations, f"{work}/status", f"{work}/ckpt",
                             max_files_per_trigger=1).awaitTermination()
    got = partitioned_table.read_partitioned(spark, f"{work}/status", __import__(
        "almanac.operators.status", fromlist=["STATUS_TABLE"]).STATUS_TABLE).drop("year")
    want = Q.load_status(spark, folder)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want.select(*got.columns)))


def test_views_follow_the_table(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-views-")
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    loc_path = tables.table_path(folder, "locations")
    views.publish_views(spark, path, loc_path)
    views.publish_views(spark, path, loc_path)
    daily, locations = jobs.read_table(spark, path), tables.read_locations(spark, folder)
    for name, fn in [("vw_weather_anomaly", analytics.weather_anomaly),
                     ("vw_weather_yoy_monthly", analytics.weather_yoy_monthly),
                     ("vw_weather_moving_avg", analytics.weather_moving_avg)]:
        assert sorted(spark_rows(spark.table(name))) == sorted(spark_rows(fn(daily, locations)))
    before = spark.table("vw_weather_moving_avg").count()
    jobs.upsert_updates(spark, tables.read_updates(spark, folder), path)
    after = spark.table("vw_weather_moving_avg").count()
    assert after == analytics.weather_moving_avg(jobs.read_table(spark, path), locations).count()
    assert after >= before


def test_year_filter_prunes_partitions(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-prune-")
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    df = tables.read_daily_table(spark, path, years=[2024])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2024" in plan
    assert df.count() == tables.read_daily(spark, folder).where("year = 2024").count()


def _guarded_replay(folder):
    """Plain-Python newest-fetch-wins merge of every valid landed response."""
    table = {}
    for r in pq.read_table(f"{folder}/daily_weather.parquet").to_pylist():
        table[(r["location_id"], r["date"])] = (
            (r["fetched_at"], 0, -1), (tuple(r[m] for m in schemas.MEASURES), r["fetched_at"]))
    for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist():
        if brute.classify(r["http_status"], r["body"])[0] is not None:
            continue
        for pos, date, *vals in brute.days(r["body"]):
            key, rank = (r["location_id"], date), (r["fetched_at"], 1, pos)
            if key not in table or rank > table[key][0]:
                table[key] = (rank, (tuple(vals), r["fetched_at"]))
    return {(k[0], k[1], *v[1][0], v[1][1], k[1].year) for k, v in table.items()}


def _naive(rows):
    return {(*r[:8], r[8].replace(tzinfo=None) if r[8].tzinfo else r[8], r[9]) for r in rows}


def test_streaming_refresh_matches_python(spark):
    folder = data_dir("odd")
    assert _naive(_rows(Q.streaming_refresh(spark, folder))) == _naive(_guarded_replay(folder))


def test_concurrent_loads_match_python(spark):
    folder = data_dir("odd")
    table = {}
    rows = [((r["fetched_at"], 0), r) for r in tables.read_daily(spark, folder).collect()]
    rows += [((r["fetched_at"], 1, r["pos"]), r) for r in tables.read_updates(spark, folder).collect()]
    rows += [((r["fetched_at"], 2, r["pos"], r["response_id"]), r) for r in Q.normalize_daily(spark, folder).collect()]
    for rank, r in rows:
        key = r["location_id"], r["date"]
        if key not in table or rank > table[key][0]:
            table[key] = rank, (*key, *[r[m] for m in schemas.MEASURES], r["fetched_at"], r["date"].year)
    assert {tuple(r) for r in Q.concurrent_loads(spark, folder).collect()} == {row for _, row in table.values()}


def test_quarantine_holds_each_failed_response_unchanged(spark):
    folder = data_dir("odd")
    landed = {r["response_id"]: r for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist()}
    failed = {i: brute.classify(r["http_status"], r["body"])[:2] for i, r in landed.items()}
    got = Q.quarantine_responses(spark, folder).collect()
    assert {r["response_id"]: (r["error_class"], r["reason"]) for r in got} == {
        i: why for i, why in failed.items() if why[0] is not None}
    assert len(got) == len({r["response_id"] for r in got})
    assert all(r["body"] == landed[r["response_id"]]["body"] for r in got)


def test_response_stream_restart_with_late_files(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-rstream-")
    responses = tables.read_responses(spark, folder)
    # Newest fetches land first; older ones arrive after a restart, some twice.
    newest = responses.where("fetched_at >= timestamp'2025-01-01'")
    oldest = responses.where("fetched_at < timestamp'2025-01-01'")
    first = _split(spark, newest, f"{work}/new", 3)
    later = _split(spark, oldest.unionByName(oldest.limit(25)), f"{work}/old", 3)
    source = f"{work}/landing"
    os.makedirs(source)
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    locations = tables.read_locations(spark, folder)
    args = dict(table_path=path, quarantine_path=f"{work}/quarantine", max_files_per_trigger=1)
    for batch in (first, later):
        for f in batch:
            os.link(f, os.path.join(source, os.path.basename(f)))
        refresh.stream_responses(spark, source, locations, f"{work}/status", f"{work}/ckpt",
                                 **args).awaitTermination()
    assert _naive(_rows(jobs.read_table(spark, path))) == _naive(_guarded_replay(folder))
    status_rows = spark.read.parquet(f"{work}/status")
    assert status_rows.count() == status_rows.select("response_id").distinct().count() == \
        responses.select("response_id").distinct().count()


@pytest.mark.parametrize("bound", [0, 10**9])
def test_sink_merge_paths_agree(spark, monkeypatch, bound):
    """Large batches (one shuffle) and small ones (broadcast keys) give the same table."""
    monkeypatch.setattr(partitioned_table, "MAX_BROADCAST_KEYS", bound)
    monkeypatch.setattr(partitioned_table, "SMALL_BATCH_FRACTION", 10.0 if bound else 0.0)
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-paths-")
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    jobs.upsert_updates(spark, tables.read_updates(spark, folder), path)
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder), merge.UPSERT_DAILY_SQL)
    guarded = f"{work}/guarded"
    partitioned_table.create_table(tables.read_daily(spark, folder), guarded)
    jobs.upsert_updates(spark, tables.read_updates(spark, folder), guarded, newest_fetch_wins=True)
    assert_same_rows(jobs.read_table(spark, guarded), duck_for(folder),
                     merge.STREAMING_UPSERT_UPDATES_SQL)


def test_empty_batch_changes_nothing(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-empty-")
    path = f"{work}/daily"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    before = sorted(spark_rows(jobs.read_table(spark, path)))
    assert jobs.upsert_updates(spark, tables.read_updates(spark, folder).limit(0), path) == []
    assert sorted(spark_rows(jobs.read_table(spark, path))) == before
    assert [n.split("_")[1] for n in os.listdir(f"{path}/_writer") if n[0].isdigit()] == ["free"]
    assert os.listdir(f"{path}/{partitioned_table.INCOMING_DIR}") == []


def test_year_and_bucket_layout(spark):
    """A (year, location bucket) table merges to the same rows and rewrites less."""
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="almanac-bucket-")
    path = f"{work}/daily"
    daily = jobs.with_location_bucket(tables.read_daily(spark, folder), 4)
    partitioned_table.create_table(daily, path, ("year", jobs.LOCATION_BUCKET))
    updates = tables.read_updates(spark, folder)
    one = updates.where(updates.location_id == updates.select("location_id").first()[0])
    bucket = jobs.with_location_bucket(one, 4).select(jobs.LOCATION_BUCKET).first()[0]

    def files_of(p):
        return {(y, b): sorted(os.listdir(f"{p}/{y}/{b}")) for y in os.listdir(p)
                if y.startswith("year=") for b in os.listdir(f"{p}/{y}")}

    before = files_of(path)
    touched = jobs.upsert_updates(spark, one, path, location_buckets=4)
    assert touched and all(b == bucket for _, b in touched)
    for (y, b), names in before.items():
        if b != f"{jobs.LOCATION_BUCKET}={bucket}":
            assert files_of(path)[(y, b)] == names
    jobs.upsert_updates(spark, updates, path, location_buckets=4)
    assert_same_rows(jobs.read_table(spark, path), duck_for(folder), merge.UPSERT_DAILY_SQL)


def test_refreshed_moving_avg_matches_sql(spark):
    folder = data_dir("odd")
    assert_same_rows(Q.refreshed_moving_avg(spark, folder), duck_for(folder),
                     Q.REFRESHED_MOVING_AVG_SQL)


def _half_up(x):
    return float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_refreshed_anomaly_matches_python(spark):
    folder = data_dir("odd")
    names = {r.id: r.name for r in tables.read_locations(spark, folder).select("id", "name").collect()}
    groups, want = {}, set()
    rows = [(r[0], r[1], r[4]) for r in _replay_runs(folder, "refresh") if r[0] in names]
    for location, date, temp in rows:
        groups.setdefault((location, date.month, date.day), []).append(temp)
    for location, date, temp in rows:
        held = [t for t in groups[location, date.month, date.day] if t is not None]
        mean = sum(held) / len(held) if held else None
        want.add((location, names[location], date, temp, None if mean is None else _half_up(mean),
                  None if temp is None else _half_up(temp - mean)))
    assert {tuple(r) for r in Q.refreshed_anomaly(spark, folder).collect()} == want


def test_streaming_load_status_matches_python(spark):
    folder, want = data_dir("odd"), set()
    names = {r.id: r.name for r in tables.read_locations(spark, folder).select("id", "name").collect()}
    for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist():
        kind, reason, days = brute.classify(r["http_status"], r["body"])
        want.add((r["response_id"], r["run_id"], r["location_id"], names.get(r["location_id"]),
                  "success" if kind is None else "failed", days, kind, reason))
    found = Q.streaming_load_status(spark, folder).collect()
    assert {tuple(r)[:8] for r in found} == want and len(found) == len(want)


def test_published_view_counts(spark):
    folder = data_dir("odd")
    known = {r["id"] for r in pq.read_table(f"{folder}/locations.parquet").to_pylist()}
    days = [(r["location_id"], r["date"]) for r in pq.read_table(f"{folder}/daily_weather.parquet").to_pylist()
            if r["location_id"] in known]
    assert {tuple(r) for r in Q.publish_views(spark, folder).collect()} == {
        ("vw_weather_anomaly", len(days)), ("vw_weather_moving_avg", len(days)),
        ("vw_weather_yoy_monthly", len({(k, d.year, d.month) for k, d in days}))}
