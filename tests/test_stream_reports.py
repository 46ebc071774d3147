"""Lateness, running maxima and the comparison of stream and batch against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from streakwise import trips as T
from streakwise.operators.running import max_before
from streakwise.plans.stream_jobs import audit_sessions, lateness
from tests.test_messages import brute_force_decode

BASE = dt.datetime(2030, 5, 1)


@pytest.mark.parametrize("rows", [0, 1, 3000])
def test_running_maximum(spark, rows):
    rng = random.Random(3)
    data = [(rng.choice([None, *range(400)]), rng.choice([None, *range(-500, 500)]), i) for i in range(rows)]
    table = spark.createDataFrame(data, "at long, value long, id int").repartition(5)
    got = {r.id: r.top for r in max_before(table, "at", "value", "top").collect()}
    assert len(got) == rows
    for at, _, i in data:
        earlier = [v for t, v, _ in data if None not in (at, t, v) and t < at]
        assert got[i] == max(earlier, default=None), i


def late_share(trips, delays):
    """Rows of ``lateness`` from (arrival, drop-off) pairs."""
    trips = sorted((a, d) for a, d in trips if d is not None)
    late, latest, at = dict.fromkeys(delays, 0), None, 0
    for i, (arrival, drop) in enumerate(trips):
        while trips[at][0] < arrival:
            latest = max(latest or trips[at][1], trips[at][1])
            at += 1
        for delay in delays:
            late[delay] += latest is not None and latest - drop > dt.timedelta(seconds=delay)
    return [(delay, len(trips), n, n / len(trips) if trips else None) for delay, n in late.items()]


@pytest.mark.parametrize("rows", [0, 1, 2000])
def test_lateness(spark, rows):
    rng = random.Random(5)
    arrivals = [BASE + dt.timedelta(seconds=rng.randrange(900)) for _ in range(rows)]
    trips = [(a, rng.choice([None, a - dt.timedelta(seconds=rng.choice([0, 1, 5, 6, 60, 61, 400]))])) for a in arrivals]
    table = spark.createDataFrame(trips * 2, "timestamp timestamp, lpep_dropoff_datetime timestamp").repartition(4)
    assert [tuple(r) for r in lateness(table, [5, 60, 300]).collect()] == late_share(trips * 2, [5, 60, 300])


def test_watermark_delay_report(spark, odd):
    from streakwise.plans.stream_jobs import DELAYS, watermark_delay_report

    trips = []
    for row in spark.read.parquet(f"{odd}/trip_messages.parquet").select("timestamp", "value").collect():
        decoded = brute_force_decode(row.value)
        trips.append((row.timestamp, decoded[1] if decoded else None))
    assert sorted(tuple(r) for r in watermark_delay_report(spark, odd).collect()) == late_share(trips, DELAYS)


def test_stream_and_batch_are_compared_session_by_session(spark):
    def session(pu, start, length, trips):
        start = BASE + dt.timedelta(minutes=start)
        return (pu, 1, start, start + dt.timedelta(minutes=length), float(length), trips, 1, 1.0, 1.0, 1.0)

    emitted = [session(None, 0, 5, 1), session(1, 0, 9, 3), session(2, 0, 5, 1), session(3, 0, 5, 0)]
    batch = [session(None, 0, 5, 1), session(1, 0, 9, 4), session(3, 1, 5, 0), session(4, 90, 10, 2)]
    frames = [spark.createDataFrame(rows, T.SESSION_SCHEMA) for rows in (emitted, batch)]
    # the last drop-off is at minute 95, so the watermark stands five seconds before it
    trips = spark.createDataFrame([(BASE + dt.timedelta(minutes=95),), (None,)], "lpep_dropoff_datetime timestamp")
    got = {(r.pu_location, r.session_start.minute + 60 * r.session_start.hour): (r.status, r.stream_trip_count, r.batch_trip_count)
           for r in audit_sessions(*frames, trips).collect()}
    assert got == {(None, 0): ("same", 1, 1), (1, 0): ("changed", 3, 4), (2, 0): ("stream_only", 1, None),
                   (3, 0): ("stream_only", 0, None), (3, 1): ("missing", None, 0), (4, 90): ("open", None, 2)}
    empty = frames[0].limit(0)
    assert audit_sessions(empty, empty, trips.limit(0)).count() == 0
