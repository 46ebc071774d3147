"""The stored table of streaks after days of late and repeated deliveries, against sessions of all trips at once."""

from __future__ import annotations

import datetime as dt
import random

from streakwise import trips as T
from streakwise.operators.sessions import label_sessions
from streakwise.plans import streak_table
from tests.helpers import same_rows, spark_rows

BASE = dt.datetime(2030, 5, 1)


def test_table_equals_sessions_of_everything_delivered(spark, tmp_path):
    # made-up trips for the test: many of one pair, up to five days late, some in streaks across midnight
    rng, store, delivered = random.Random(6), str(tmp_path / "streaks"), []
    streak_table.add_day(spark, store, spark.createDataFrame([], T.TRIP_SCHEMA), dt.date(2030, 4, 30))
    assert streak_table.current_streaks(spark, store).count() == 0
    for day in [0, 1, 2, 2, 4, 7]:
        step = (BASE + dt.timedelta(days=day)).date()
        if not delivered or delivered[-1][1] != step:
            rows = []
            for _ in range(250):
                drop = BASE + dt.timedelta(days=day, seconds=rng.randrange(86_400) - rng.choice([0, 0, 0, 86_400, 400_000]))
                pair = rng.choice([(97, 98), (97, 98), (None, 3)])
                rows += [(rng.choice([None, drop]), drop + dt.timedelta(minutes=4 * i), *pair, 1, 0.5, rng.choice([None, 2.0]))
                         for i in range(rng.choice([1, 1, 40]))]
            rows.append((BASE, None, 1, 1, 1, 1.0, 1.0))
            delivered += [(row, step) for row in rows]
        trips = spark.createDataFrame([row for row, own in delivered if own == step], T.TRIP_SCHEMA)
        streak_table.add_day(spark, store, trips, step)
        current = streak_table.current_streaks(spark, store)
        everything = spark.createDataFrame([(*row, own) for row, own in delivered], f"{T.TRIP_SCHEMA}, step date")
        assert same_rows(spark_rows(current.drop("last_change", "delivery_days")), spark_rows(T.trip_sessions(everything))) is None
    labelled = label_sessions(everything, T.KEYS, "lpep_dropoff_datetime", T.SESSION_GAP_MS).where("session_start is not null")
    days = labelled.groupBy(*T.KEYS, "session_start").agg({"step": "max"}).collect()
    counts = labelled.select(*T.KEYS, "session_start", "step").distinct().groupBy(*T.KEYS, "session_start").count().collect()
    got = {tuple(r)[:3]: (r.last_change, r.delivery_days) for r in current.collect()}
    assert {tuple(r)[:3]: r[3] for r in days} == {key: last for key, (last, _) in got.items()}
    assert {tuple(r)[:3]: r[3] for r in counts} == {key: n for key, (_, n) in got.items()}


def test_an_unfinished_step_can_be_repeated(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "streaks")
    trips = spark.createDataFrame([(BASE, BASE, 1, 1, 1, 1.0, 1.0)], T.TRIP_SCHEMA)
    streak_table.add_day(spark, store, trips, BASE.date())
    with monkeypatch.context() as broken:
        broken.setattr(streak_table, "write_version", lambda *_: 1 / 0)
        try:
            streak_table.add_day(spark, store, trips, dt.date(2030, 5, 2))
        except ZeroDivisionError:
            pass
    assert [r.trip_count for r in streak_table.current_streaks(spark, store).collect()] == [1]
    for _ in range(2):
        streak_table.add_day(spark, store, trips, dt.date(2030, 5, 2))
    assert [(r.trip_count, r.delivery_days) for r in streak_table.current_streaks(spark, store).collect()] == [(2, 2)]


def test_a_step_writes_only_the_streaks_it_changes(spark, tmp_path):
    store = str(tmp_path / "streaks")
    trip = lambda minute, pair=1: (BASE, BASE + dt.timedelta(minutes=minute), pair, 1, 1, 1.0, 1.0)
    steps = [
        [trip(20 * i, pair) for i in range(30) for pair in (1, None)],
        [trip(25), trip(30), trip(35)],  # joins two streaks
        [trip(27), trip(601, None), trip(9000)],  # within one, after one, and a new one
    ]
    for day, rows in enumerate(steps):
        streak_table.add_day(spark, store, spark.createDataFrame(rows, T.TRIP_SCHEMA), (BASE + dt.timedelta(days=day)).date())
    written = spark.read.parquet(f"{store}/streaks").groupBy("step").count().orderBy("step").collect()
    assert [row["count"] for row in written] == [60, 1, 3]
    everything = spark.createDataFrame([row for rows in steps for row in rows], T.TRIP_SCHEMA)
    current = streak_table.current_streaks(spark, store).drop("last_change", "delivery_days")
    assert same_rows(spark_rows(current), spark_rows(T.trip_sessions(everything))) is None


def test_day_ranges():
    day = lambda number: dt.date(2030, 5, number)
    days = {day(1), day(2), day(5), day(20), day(22)}
    assert streak_table.day_ranges(days) == [(day(1), day(2)), (day(5), day(5)), (day(20), day(20)), (day(22), day(22))]
    assert streak_table.day_ranges(days, 2) == [(day(1), day(5)), (day(20), day(22))]
    assert streak_table.day_ranges(set()) == []
