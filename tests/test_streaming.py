"""The streaming session job on a hand-written timeline, and its sinks' retries.

Times are on 2019-10-01; the gap is 5 minutes and the watermark delay 5
seconds. Step 1 sends A at 00:00, B at 00:04 and 00:08, Z at 00:10; the
watermark reaches 00:09:55, so only A's first session closes. Step 2 sends
C at 00:07 (kept, though behind the watermark), D at 00:01 and B at 00:02
(late: dropped), A at 00:04:59 (a new session overlapping A's emitted one)
and a row without a drop-off. Step 3 sends Z at 01:00, which flushes the rest.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from streakwise import trips as T
from streakwise.streaming import session_job, sinks

# Made-up trips for the test: one zone pair per letter.
KEYS = {"A": (1, 1), "B": (2, 2), "C": (3, 3), "D": (4, 4), "E": (5, 5), "Z": (9, 9)}
STEPS = [
    [("A", "00:00:00"), ("B", "00:04:00"), ("B", "00:08:00"), ("Z", "00:10:00")],
    [("C", "00:07:00"), ("D", "00:01:00"), ("B", "00:02:00"), ("A", "00:04:59"), ("E", None)],
    [("Z", "01:00:00")],
]


def body(key, time, tip=1.0):
    pu, do = KEYS[key]
    drop = None if time is None else f"2019-10-01 {time}"
    return json.dumps({"lpep_pickup_datetime": "2019-10-01 00:00:00", "lpep_dropoff_datetime": drop,
                       "PULocationID": pu, "DOLocationID": do, "passenger_count": 1,
                       "trip_distance": 1.0, "tip_amount": tip})


def at(time):
    return dt.datetime.strptime(f"2019-10-01 {time}", "%Y-%m-%d %H:%M:%S")


def run(spark, root, sink_for, stop_after=None):
    watched, checkpoint = os.path.join(root, "watched"), os.path.join(root, "checkpoint")
    os.makedirs(watched)

    def start():
        stream = session_job.session_stream(session_job.read_message_folder(spark, watched))
        return sinks.start(stream, sink_for(root), checkpoint, state_partitions=2)

    query, dropped = start(), 0
    try:
        for i, step in enumerate(STEPS):
            staging = os.path.join(root, f"incoming-{i}")
            os.makedirs(staging)
            with open(os.path.join(staging, "part.txt"), "w") as f:
                f.write("\n".join(body(k, t) for k, t in step) + "\n")
            seen = len(query.recentProgress)
            os.rename(staging, os.path.join(watched, f"step={i}"))  # the step arrives at once
            query.processAllAvailable()
            dropped += sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress[seen:]
                           for op in p["stateOperators"])
            if i == stop_after:
                query.stop()
                query = start()
    finally:
        query.stop()
    return dropped


EXPECTED = [
    ((1, 1), at("00:00:00"), at("00:05:00"), 1),
    ((1, 1), at("00:04:59"), at("00:09:59"), 1),
    ((2, 2), at("00:04:00"), at("00:13:00"), 2),
    ((3, 3), at("00:07:00"), at("00:12:00"), 1),
    ((9, 9), at("00:10:00"), at("00:15:00"), 1),
]


def emitted(rows):
    return sorted(((r.pu_location, r.do_location), r.session_start, r.session_end, r.trip_count) for r in rows)


@pytest.mark.parametrize("stop_after", [None, 0, 1])
def test_late_rows_and_emission(spark, tmp_path, stop_after):
    dropped = run(spark, str(tmp_path), lambda root: sinks.FolderSink(os.path.join(root, "out")), stop_after)
    assert dropped == 2
    out = spark.read.schema(T.SESSION_SCHEMA).parquet(str(tmp_path / "out")).collect()
    assert emitted(out) == EXPECTED


def test_running_top_table(spark, tmp_path):
    run(spark, str(tmp_path), lambda root: sinks.TopStreaksSink(os.path.join(root, "top"), 3))
    top = sinks.stored_version(spark, str(tmp_path / "top"), sinks.TOP_SCHEMA).orderBy("streak_rank").collect()
    assert [((r.pu_location, r.do_location), r.session_start) for r in top] == [
        ((2, 2), at("00:04:00")), ((1, 1), at("00:00:00")), ((1, 1), at("00:04:59"))]
    assert [r.streak_rank for r in top] == [1, 2, 3]


def test_retried_batches_change_nothing(spark, tmp_path):
    from streakwise.sources import landing

    batch = spark.createDataFrame(
        [(1, 1, at("00:00:00"), at("00:05:00"), 5.0, 1, 1, 1.0, 1.0, 1.0)], T.SESSION_SCHEMA)
    table = landing.new_table(spark, "retry_check")
    landing.reset_batches(spark, table, T.SESSION_SCHEMA)
    for _ in range(2):
        landing.replace_batch(batch, table, 7)
    assert landing.landed_rows(spark, table).count() == 1

    top = sinks.TopStreaksSink(str(tmp_path / "top"), 10)
    sinks.create_versions(spark, top.path, sinks.TOP_SCHEMA)
    merge = sinks.merge_top_streaks(top)
    for _ in range(2):
        merge(batch, 0)
    assert sinks.stored_version(spark, top.path, sinks.TOP_SCHEMA).count() == 1


def test_late_row_next_to_an_on_time_row_is_still_dropped(spark, tmp_path):
    # made-up rows for the test: step 2 holds a late row and, 5 minutes later, an on-time row of one pair
    root = str(tmp_path)
    watched, checkpoint = os.path.join(root, "watched"), os.path.join(root, "checkpoint")
    os.makedirs(watched)
    query = sinks.start(session_job.session_stream(session_job.read_message_folder(spark, watched)),
                        sinks.FolderSink(os.path.join(root, "out")), checkpoint, state_partitions=2)
    try:
        for i, step in enumerate([["00:10:00"], ["00:04:54", "00:09:54"], ["01:00:00"]]):
            staging = os.path.join(root, f"incoming-{i}")
            os.makedirs(staging)
            with open(os.path.join(staging, "part.txt"), "w") as f:
                f.write("\n".join(body("A", t) for t in step) + "\n")
            os.rename(staging, os.path.join(watched, f"step={i}"))
            query.processAllAvailable()
    finally:
        query.stop()
    out = spark.read.schema(T.SESSION_SCHEMA).parquet(os.path.join(root, "out")).collect()
    assert emitted(out) == [((1, 1), at("00:09:54"), at("00:15:00"), 2)]


def test_bounded_batches_of_ordered_files_give_the_same_sessions(spark, tmp_path):
    # made-up rows for the test; a session reaches from the first file into the second
    topic = tmp_path / "topic"
    topic.mkdir()
    for i, times in enumerate([["00:00:00", "00:03:00"], ["00:06:00", "00:20:00"], ["01:00:00"]]):
        (topic / f"{i}.txt").write_text("\n".join(body("A", t) for t in times) + "\n")
        os.utime(topic / f"{i}.txt", (1_900_000_000 + i, 1_900_000_000 + i))
    results = []
    for limit in (None, 1):
        out = str(tmp_path / f"out-{limit}")
        messages = session_job.read_message_folder(spark, str(topic), limit)
        query = sinks.start(session_job.session_stream(messages), sinks.FolderSink(out), f"{out}-state", state_partitions=2)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        results.append(emitted(spark.read.schema(T.SESSION_SCHEMA).parquet(out).collect()))
    assert results[0] == results[1] == [
        ((1, 1), at("00:00:00"), at("00:11:00"), 3), ((1, 1), at("00:20:00"), at("00:25:00"), 1)]


def test_messages_are_dealt_in_turn_over_a_whole_run(spark, tmp_path):
    sink, numbers = sinks.MessageFolderSink(str(tmp_path / "topic"), 4), str(tmp_path / "numbers")
    sinks.create_versions(spark, numbers, sinks.NUMBERS_SCHEMA)
    write = sinks.write_messages(sink, numbers)
    batches = [spark.range(a, b, 1, 3).selectExpr("cast(1000 + id as string) as value") for a, b in [(0, 9), (9, 9), (9, 110)]]
    for batch_id, batch in enumerate(batches):
        write(batch, batch_id)
        stored = [tuple(r)[:3] for r in spark.read.schema(sinks.RESULT_MESSAGE_SCHEMA).parquet(sink.path).collect()]
        write(batch.repartition(5), batch_id)  # a retried batch gives every message its place again
        again = [tuple(r)[:3] for r in spark.read.schema(sinks.RESULT_MESSAGE_SCHEMA).parquet(sink.path).collect()]
        assert sorted(stored) == sorted(again)
    assert sorted(again) == sorted((n % 4, n // 4, str(1000 + n)) for n in range(110))


def test_open_sessions_are_listed_from_the_state(spark, tmp_path):
    root = str(tmp_path)
    run(spark, root, lambda _: sinks.FolderSink(os.path.join(root, "out")))
    state = os.path.join(root, "checkpoint")

    def listed(batch_id=None):
        return {((r.pu_location, r.do_location), r.session_start, r.session_end, r.trip_count)
                for r in session_job.open_sessions(spark, state, batch_id).collect()}

    assert listed() == {((9, 9), at("01:00:00"), at("01:05:00"), 1)}
    # after the first step and the micro-batch that closes A's session
    assert listed(1) == {((2, 2), at("00:04:00"), at("00:13:00"), 2), ((9, 9), at("00:10:00"), at("00:15:00"), 1)}


def test_open_sessions_count_trips_without_a_tip(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "a.txt").write_text(body("A", "00:00:00", None) + "\n" + body("A", "00:01:00") + "\n")
    stream = session_job.session_stream(session_job.read_message_folder(spark, str(tmp_path / "topic")))
    state = str(tmp_path / "state")
    sinks.start(stream, sinks.FolderSink(str(tmp_path / "out")), state, trigger={"availableNow": True}).awaitTermination()
    assert [r.trip_count for r in session_job.open_sessions(spark, state).collect()] == [2]


def test_printed_lines_hold_every_value(spark, tmp_path, capsys):
    run(spark, str(tmp_path), lambda _: sinks.ConsoleSink())
    lines = [line.split(" | ") for line in capsys.readouterr().out.splitlines() if line.startswith("+I")]
    assert sorted(lines) == sorted(
        ["+I", str(key[0]), str(key[1]), f"{start}.000", f"{end}.000", str((end - start).total_seconds() / 60), str(n), str(n),
         f"{n:.1f}", f"{n:.1f}", "1.0"] for key, start, end, n in EXPECTED)
    empty = spark.createDataFrame([(None,) * 10], T.SESSION_SCHEMA)
    assert sinks.session_lines(empty).first().value == " | ".join(["+I"] + ["NULL"] * 10)
