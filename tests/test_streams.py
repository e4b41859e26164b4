"""Baselines and outage alerts kept by streams, whatever the order, split and interruptions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from almanac import schemas
from almanac.plans import jobs, queries as Q
from almanac.sources import partitioned_table, tables
from almanac.streaming import baselines, outages
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


def _landed(df, work, parts):
    """``df`` as ``parts`` files and the empty folder they will land in."""
    df.repartition(parts).write.parquet(f"{work}/all")
    os.makedirs(f"{work}/landing")
    return [n for n in sorted(os.listdir(f"{work}/all")) if n.endswith(".parquet")], f"{work}/landing"


def _land(work, names):
    for n in names:
        os.link(f"{work}/all/{n}", f"{work}/landing/{n}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baselines_follow_the_stream(spark, folder):
    assert_same_rows(Q.maintained_baselines(spark, data_dir(folder)), duck_for(data_dir(folder)),
                     Q.MAINTAINED_BASELINES_SQL)


def test_baselines_match_after_every_batch(spark):
    folder, work = data_dir("odd"), tempfile.mkdtemp(prefix="almanac-baselines-")
    names, landing = _landed(tables.read_updates(spark, folder), work, 4)
    path, kept = f"{work}/daily", f"{work}/baselines"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    baselines.create_baselines(jobs.read_table(spark, path), kept)
    for part in (names[2:], names[:1], names[1:2]):
        _land(work, part)
        baselines.stream_updates(spark, landing, path, kept, f"{work}/checkpoint", 1).awaitTermination()
        want = Q.analytics.calendar_day_baseline(jobs.read_table(spark, path))
        assert sorted(map(tuple, baselines.read_baselines(spark, kept).collect()), key=str) == sorted(
            map(tuple, want.select("location_id", "month", "day", "historical_avg_temp", "days").collect()), key=str)


@pytest.mark.parametrize("stopped", ["upsert_updates", "merge_into", "after"])
def test_a_repeated_batch_counts_once(spark, monkeypatch, stopped):
    """Stop a batch before the daily merge, between both merges and after them, then run it again."""
    folder, work = data_dir("odd"), tempfile.mkdtemp(prefix="almanac-again-")
    path, kept = f"{work}/daily", f"{work}/baselines"
    partitioned_table.create_table(tables.read_daily(spark, folder), path)
    baselines.create_baselines(jobs.read_table(spark, path), kept)

    def run():
        baselines.apply_updates(spark, tables.read_updates(spark, folder), 0, path, kept, f"{work}/changes")

    def fail(*args, **options):
        raise OSError("made up for this test")

    if stopped == "after":
        run()
    else:
        where = jobs if stopped == "upsert_updates" else partitioned_table
        merge = partitioned_table.merge_into

        def fail_on_baselines(spark, table, *args, **options):
            return fail() if table == kept else merge(spark, table, *args, **options)

        with monkeypatch.context() as patched:
            patched.setattr(where, stopped, fail if where is jobs else fail_on_baselines)
            with pytest.raises(OSError):
                run()
    run()
    assert_same_rows(baselines.read_baselines(spark, kept), duck_for(folder), Q.MAINTAINED_BASELINES_SQL)


def plain_silences(responses, limit):
    """Silences by sorting all responses (time, id, success) of one location."""
    distinct = sorted(set(responses))
    successes = sorted({t for t, _, ok in distinct if ok})
    newest = distinct[-1][0]
    found = []
    for start in sorted({distinct[0][0], *successes}):
        end = next((t for t in successes if t > start), None)
        if (newest if end is None else end) - start > limit:
            found.append((start, end, sum(not ok and start <= t and (end is None or t < end) for t, _, ok in distinct)))
    return found


def test_silences_in_any_order_and_split():
    """Random made-up responses at whole hours, in shuffled parts with repeated ones."""
    for seed in range(300):
        rng = random.Random(seed)
        rows = [(rng.randrange(rng.choice([20, 100])), i, rng.random() < rng.choice([0.0, 0.2, 0.6]))
                for i in range(rng.randrange(1, 25))]
        dealt = rows + rng.sample(rows, len(rows) // 3)
        rng.shuffle(dealt)
        state = None
        while dealt:
            part, dealt = dealt[:rng.randrange(1, 9)], dealt[rng.randrange(1, 2):]
            known = outages.Silences(12, state)
            known.add(part)
            found, state = known.all(), known.state()
        newest = max(t for t, _, _ in rows)
        assert [s for s in found if (newest if s[1] is None else s[1]) - s[0] > 12] == plain_silences(rows, 12)


def _plain_alerts(spark, folder):
    ok = {r.response_id: r.ok for r in Q.validate_payloads(spark, folder).collect()}
    rows, limit = {}, dt.timedelta(hours=72)
    for r in tables.read_responses(spark, folder).select("location_id", "response_id", "fetched_at").collect():
        rows.setdefault(r.location_id, set()).add((r.fetched_at, r.response_id, ok[r.response_id]))
    newest = max(t for own in rows.values() for t, _, _ in own)
    want = set()
    for location, own in rows.items():
        successes = sorted({t for t, _, good in own if good})
        for start in {min(own)[0], *successes}:
            end = next((t for t in successes if t > start), None)
            if (end or newest) - start > limit:
                failures = sum(not good and start <= t and (end is None or t < end) for t, _, good in own)
                want.add((location, start, start + limit, end, failures))
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outage_alerts_match_python(spark, folder):
    found = Q.outage_alerts(spark, data_dir(folder)).collect()
    want = _plain_alerts(spark, data_dir(folder))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_outage_alerts_survive_restarts_and_late_files(spark):
    folder, work = data_dir("odd"), tempfile.mkdtemp(prefix="almanac-outages-")
    names, landing = _landed(tables.read_responses(spark, folder), work, 6)
    for part in (names[3:], names[:3]):
        _land(work, part)
        outages.stream_outages(spark, landing, f"{work}/alerts", f"{work}/checkpoint",
                               max_files_per_trigger=2).awaitTermination()
    assert {tuple(r) for r in outages.read_alerts(spark, f"{work}/alerts").collect()} == _plain_alerts(spark, folder)


def test_a_lasting_silence_becomes_an_alert_in_time(spark):
    """One made-up response: silent after it, which is an alert once three days are over."""
    work, at = tempfile.mkdtemp(prefix="almanac-silent-"), dt.datetime(2024, 5, 1, 6)
    row = (1, 1, 7, at.date(), at.date(), at, 500, None, "down")
    _land(work, _landed(spark.createDataFrame([row], schemas.API_RESPONSES), work, 1)[0])
    outages.stream_outages(spark, f"{work}/landing", f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    day = dt.timedelta(days=1)
    assert outages.read_alerts(spark, f"{work}/alerts").count() == 0
    assert outages.read_alerts(spark, f"{work}/alerts", now=at + 3 * day).count() == 0
    found = outages.read_alerts(spark, f"{work}/alerts", now=at + 4 * day).collect()
    assert [tuple(r) for r in found] == [(7, at, at + 3 * day, None, 1)]
