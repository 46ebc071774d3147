"""The batch sessionizer: hand-written cases, laws and a brute-force check."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from streakwise import trips as T
from streakwise.operators import sessions
from streakwise.operators.sessions import Measure, label_sessions, minutes, sessionize, sessionize_gaps

BASE = dt.datetime(2019, 10, 1)


def at(m: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=m)


def trips_df(spark, rows):
    """Rows of (pickup, dropoff, pu, do, passengers, distance, tip)."""
    return spark.createDataFrame(rows, T.TRIP_SCHEMA)


def test_timeline_gives_three_sessions(spark):
    # drop-offs at 00, 03, 08, 12, 18, 45, 48, 52: the 6-minute gap from 12 to 18 splits
    drops = [0, 3, 8, 12, 18, 45, 48, 52]
    rows = [(at(m - 5), at(m), 1, 2, 1, 1.0, 0.5) for m in drops]
    out = T.trip_sessions(trips_df(spark, rows)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.session_duration_minutes, r.trip_count) for r in out] == [
        (at(0), at(17), 17.0, 4),
        (at(18), at(23), 5.0, 1),
        (at(45), at(57), 12.0, 3),
    ]


def test_exactly_the_gap_continues_and_null_time_is_ignored(spark):
    rows = [
        (at(0), at(0), 1, 1, 1, 1.0, 1.0),
        (at(0), at(5), 1, 1, 1, 1.0, 1.0),
        (at(0), BASE + dt.timedelta(minutes=10, milliseconds=1), 1, 1, 1, 1.0, 1.0),
        (at(0), None, 1, 1, 1, 1.0, 1.0),
    ]
    out = T.trip_sessions(trips_df(spark, rows)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.trip_count) for r in out] == [
        (at(0), at(10), 2),
        (BASE + dt.timedelta(minutes=10, milliseconds=1), BASE + dt.timedelta(minutes=15, milliseconds=1), 1),
    ]


def test_nulls_nan_and_zero_count(spark):
    rows = [
        (None, at(0), None, 7, None, float("nan"), None),
        (None, at(1), None, 7, None, None, float("nan")),
        (at(0), at(30), None, 7, 2, 3.0, 4.0),
    ]
    out = T.trip_sessions(trips_df(spark, rows)).orderBy("session_start").collect()
    first, second = out
    assert first.pu_location is None and first.do_location == 7
    assert first.trip_count == 0
    assert first.total_passengers is None and first.total_distance is None
    assert first.total_tips is None and first.avg_tip is None
    assert first.session_duration_minutes == 6.0
    assert (second.trip_count, second.total_passengers, second.avg_tip) == (1, 2, 4.0)


def test_whole_minutes_and_revenue(spark):
    rows = [
        (at(0), at(0), 1, 1, 1, 1.0, 2.0),
        (at(0), at(4) + dt.timedelta(seconds=59), 1, 1, 1, None, 2.0),
        (at(0), at(4) + dt.timedelta(seconds=59), 1, 1, 1, 1.5, 0.5),
    ]
    out = T.trip_sessions(trips_df(spark, rows), whole_minutes=True, revenue=True).collect()
    assert len(out) == 1
    assert out[0].session_duration_minutes == 9.0
    assert out[0].total_revenue == 5.0


def test_repeated_rows_count_each_time(spark):
    row = (at(0), at(0), 3, 4, 2, 1.0, 1.0)
    out = T.trip_sessions(trips_df(spark, [row, row, row])).collect()
    assert [(r.trip_count, r.total_passengers) for r in out] == [(3, 6)]


def brute_force_sessions(events, gap_ms):
    """Brute-force sessionization in plain Python over (key, millis, value)."""
    by_key = {}
    for k, t, v in events:
        by_key.setdefault(k, []).append((t, v))
    out = []
    for k, evs in by_key.items():
        evs.sort()
        start, last, n, total = evs[0][0], evs[0][0], 0, 0
        for t, v in evs:
            if t - last > gap_ms:
                out.append((k, start, last + gap_ms, n, total))
                start, n, total = t, 0, 0
            last = t
            n += 1
            total += v
        out.append((k, start, last + gap_ms, n, total))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 3_600_000), st.integers(-5, 5)),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([1, 300_000, 299_999, 60_000]),
)
def test_matches_brute_force(spark, events, gap_ms):
    df = spark.createDataFrame(events, "k int, ms long, v int").select(
        "k", F.timestamp_millis("ms").alias("t"), "v"
    )
    out = sessionize(
        df.repartition(3), ["k"], "t", gap_ms, [Measure("n", "rows", cast="bigint"), Measure("total", "sum", "v")]
    )
    got = sorted(
        [(r.k, round(r.session_start.timestamp() * 1000), round(r.session_end.timestamp() * 1000), r.n, r.total)
         for r in out.collect()],
        key=lambda r: (r[0] is None, r[0] or 0, r[1]),
    )
    assert got == brute_force_sessions(events, gap_ms)


def test_laws_sessions_never_touch_and_last_at_least_the_gap(spark, sf001):
    from streakwise.plans.trip_sessions import trip_sessions

    sessions = trip_sessions(spark, sf001)
    assert sessions.where(F.col("session_duration_minutes") < 5).count() == 0
    prev_end = F.lag("session_end").over(Window.partitionBy("pu_location", "do_location").orderBy("session_start"))
    # consecutive sessions of a key are more than one gap apart: start > previous end
    assert sessions.select((F.col("session_start") > prev_end).alias("ok")).where(~F.col("ok")).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark):
    rng = random.Random(7)
    rows = [(at(0), at(rng.uniform(0, 300)), rng.choice([1, 2, None]), 1, 1, 1.0, 1.0) for _ in range(300)]
    a = T.trip_sessions(trips_df(spark, rows).repartition(1))
    shuffled = rows[:]
    rng.shuffle(shuffled)
    b = T.trip_sessions(trips_df(spark, shuffled).repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_spreads_over_slots(spark):
    # one key holds almost every row and one unbroken streak; the result is one session
    rows = [(at(0), BASE + dt.timedelta(seconds=10 * i), 97, 98, 1, 1.0, 1.0) for i in range(5000)]
    rows += [(at(0), at(3), 5, 6, 1, 1.0, 1.0)]
    out = T.trip_sessions(trips_df(spark, rows)).where("pu_location = 97").collect()
    assert len(out) == 1 and out[0].trip_count == 5000
    assert minutes(1) == 60_000


def test_labels_of_a_table_with_most_trips_on_one_pair(spark):
    """A hot pair's trips are spread over its time slots, and each gets the bounds that its session has."""
    rng = random.Random(9)
    rows = []
    for _ in range(20_000):
        pair = (97, 98) if rng.random() < 0.9 else (rng.choice([None, 1, 2]), rng.choice([None, 3]))
        drop = None if rng.random() < 0.01 else BASE + dt.timedelta(seconds=rng.randrange(2_000_000))
        rows.append((None, drop, *pair, 1, 1.0, float("nan")))
    trips = trips_df(spark, rows)
    labelled = T.label_trips(trips)
    assert labelled.count() == len(rows)
    without_drop = labelled.where("lpep_dropoff_datetime is null")
    assert 0 < without_drop.count() == without_drop.where("session_start is null and session_end is null").count()
    counted = labelled.where("session_start is not null").groupBy(*T.KEYS, "session_start", "session_end").count()
    sessions = sessionize(trips, T.KEYS, "lpep_dropoff_datetime", minutes(5), [Measure("count", "rows")])
    sessions = sessions.drop("session_duration_minutes")
    assert counted.exceptAll(sessions).count() == sessions.exceptAll(counted).count() == 0
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "_slot" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_labels_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, at(0), "a"), (1, None, "b")], "_key0 int, session_id timestamp, note string")
    got = label_sessions(rows.withColumnRenamed("_key0", "who"), ["who"], "session_id", minutes(5))
    assert [(r.note, r.session_end) for r in got.orderBy("note").collect()] == [("a", at(5)), ("b", None)]


def test_sessions_of_several_gaps_spread_over_more_tasks_with_more_rows(spark, monkeypatch):
    rows = [(at(7 * i), at(7 * i), i % 5, 1, 1, 1.0, 1.0) for i in range(200)]
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 10)
    found = sessionize_gaps(trips_df(spark, rows), T.KEYS, "lpep_dropoff_datetime", [minutes(5), minutes(35)], [Measure("n", "rows")])
    assert found.rdd.getNumPartitions() == 21
    assert sorted((r.gap_ms, r.n) for r in found.collect()) == [(minutes(5), 1)] * 200 + [(minutes(35), 40)] * 5
