"""Alerts for locations that have had no successful fetch for some days, from a stream of responses.

A location's silence starts at its first response and again at each success, and
ends at the next success. Responses may arrive late and in any order, so a
silence can turn out to have started earlier, ended sooner or been two. Spark
keeps what is needed to correct that in each location's state: the silences that
are long or still last, and the failures in them. Silences only get shorter as
successes arrive, so short ones are forgotten at once and the state stays small.

The alerts table has one row per location with all its silences, which each
micro-batch replaces for the locations it touches. Whether a lasting silence is
an alert by now is decided when the table is read, by the newest response of any
location or a time that the reader gives. Nobody needs to wait for the silent
location, and no alert can be raised twice.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from almanac import schemas
from almanac.operators import payloads
from almanac.sources import partitioned_table
from almanac.streaming import refresh

#: The span that a daily refresh re-fetches: a longer silence loses days.
ALERT_HOURS = 72
#: Parts of the alerts table, so that a micro-batch rewrites only some of it.
BUCKETS = 16

SILENCE = T.StructType([T.StructField(n, T.LongType()) for n in ("silent_since", "resolved_at", "failures")])
ALERTS_TABLE = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("silences", T.ArrayType(SILENCE)),
    T.StructField("latest", T.LongType()), T.StructField("batch", T.LongType()),
    T.StructField("bucket", T.IntegerType())])
STATE = "first long, first_success long, last_success long, latest long, gaps array<long>, failures array<long>"


class Silences:
    """One location's silences. Times are whole microseconds; ``None`` means not yet.

    ``gaps`` are the starts and ends of long silences between successes, in order.
    ``failures`` are times and response ids of failed responses in any silence kept.
    """

    def __init__(self, limit: int, state: tuple | None = None):
        self.limit = limit
        self.first, self.first_success, self.last_success, self.latest, gaps, failures = state or (None,) * 4 + ([], [])
        self.gaps = [(gaps[i], gaps[i + 1]) for i in range(0, len(gaps), 2)]
        self.failures = {(failures[i], failures[i + 1]) for i in range(0, len(failures), 2)}

    def state(self) -> tuple:
        return (self.first, self.first_success, self.last_success, self.latest,
                [t for gap in self.gaps for t in gap], [x for failure in sorted(self.failures) for x in failure])

    def _add_gap(self, at: int, start: int, end: int) -> None:
        if end - start > self.limit:
            self.gaps.insert(at, (start, end))

    def succeed(self, time: int) -> None:
        """Take up a success, which ends or splits the silence it falls in."""
        if self.first_success is None:
            self.first_success = self.last_success = time
        elif time < self.first_success:
            self._add_gap(0, time, self.first_success)
            self.first_success = time
        elif time > self.last_success:
            self._add_gap(len(self.gaps), self.last_success, time)
            self.last_success = time
        else:
            at = bisect.bisect_left(self.gaps, (time,)) - 1
            if at >= 0 and self.gaps[at][0] < time < self.gaps[at][1]:
                start, end = self.gaps.pop(at)
                self._add_gap(at, time, end)
                self._add_gap(at, start, time)

    def add(self, rows: Iterator[tuple[int, int, bool]]) -> None:
        """Take up responses (time, id, success) in any order; copies count once."""
        for time, response, ok in rows:
            self.first = time if self.first is None else min(self.first, time)
            self.latest = time if self.latest is None else max(self.latest, time)
            if ok:
                self.succeed(time)
            else:
                self.failures.add((time, response))

    def all(self) -> list[tuple[int, int | None, int]]:
        """Every silence kept with its number of failures; failures outside them are forgotten."""
        spans: list[tuple[int, int | None]] = list(self.gaps)
        if self.first_success is None or self.first < self.first_success:
            spans.insert(0, (self.first, self.first_success))
        if self.last_success is not None:
            spans.append((self.last_success, None))
        failures, kept, found = sorted(self.failures), set(), []
        for start, end in spans:
            inside = failures[bisect.bisect_left(failures, (start,)):
                              len(failures) if end is None else bisect.bisect_left(failures, (end,))]
            kept.update(inside)
            found.append((start, end, len(inside)))
        self.failures = kept
        return found


def silences(responses: DataFrame, hours: int = ALERT_HOURS) -> DataFrame:
    """Stream of ``location_id``, its silences and its latest response, for locations with new responses.

    ``responses`` is a stream of landed responses. Those that pass validation are successes.
    """
    def take_up(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = Silences(hours * 3_600_000_000, state.get if state.exists else None)
        for chunk in chunks:
            known.add(zip(chunk.time.tolist(), chunk.response_id.tolist(), chunk.ok.tolist()))
        found = known.all()
        state.update(known.state())
        yield pd.DataFrame({"location_id": [key[0]], "silences": [found], "latest": [known.latest]})

    outcomes = payloads.validate(responses).select(
        "location_id", "response_id", F.unix_micros("fetched_at").alias("time"), "ok")
    return outcomes.groupBy("location_id").applyInPandasWithState(
        take_up, T.StructType(ALERTS_TABLE.fields[:3]), STATE, "update", GroupStateTimeout.NoTimeout)


def stream_outages(spark: SparkSession, source_path: str, alerts_path: str, checkpoint: str,
                   hours: int = ALERT_HOURS, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the silences of all locations current from landed response files.

    A micro-batch that runs again after a stop replaces the same rows.
    """
    stream = refresh.landed_files(spark, schemas.API_RESPONSES, max_files_per_trigger).parquet(source_path)

    def apply(batch: DataFrame, number: int) -> None:
        rows = batch.withColumns({"batch": F.lit(number).cast("long"),
                                  "bucket": F.pmod(F.xxhash64("location_id"), F.lit(BUCKETS)).cast("int")})
        partitioned_table.merge_into(batch.sparkSession, alerts_path, rows, ["location_id"], ["batch"],
                                     ALERTS_TABLE, "bucket")

    return refresh.start(silences(stream, hours), apply, checkpoint, available_now, "update")


def read_alerts(spark: SparkSession, alerts_path: str, hours: int = ALERT_HOURS,
                now: dt.datetime | Column | None = None) -> DataFrame:
    """One row per silence of more than ``hours``, lasting ones measured up to ``now``.

    ``now`` is by default the time of the newest response of any location.
    """
    table = partitioned_table.read_partitioned(spark, alerts_path, ALERTS_TABLE, "bucket")
    if now is None:
        clock = table.agg(F.max("latest")).scalar()
    else:
        clock = F.unix_micros(now if isinstance(now, Column) else F.lit(now))
    limit = hours * 3_600_000_000
    long = F.coalesce("resolved_at", clock) - F.col("silent_since") > limit
    return table.select("location_id", F.inline("silences")).where(long).select(
        "location_id", F.timestamp_micros("silent_since").alias("silent_since"),
        F.timestamp_micros(F.col("silent_since") + limit).alias("alert_at"),
        F.timestamp_micros("resolved_at").alias("resolved_at"), "failures")
