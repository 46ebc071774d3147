"""The command line runs a named job and writes its result."""

from __future__ import annotations

import datetime as dt
import random

from streakwise.__main__ import main


def test_writes_a_table_job(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_streaks", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_converts_csv_files(spark, tmp_path):
    # a made-up two-line trip file for the test
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "t.csv").write_text(
        "PULocationID,DOLocationID,lpep_dropoff_datetime\n97,98,2030-05-01 10:00:00\n")
    out = str(tmp_path / "trips")
    assert main(["csv_to_trip_table", "--csv", str(tmp_path / "raw"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert (row.PULocationID, row.DOLocationID, row.VendorID) == (97, 98, None)


def test_publishes_trips_and_streams_their_sessions(spark, tmp_path):
    # made-up trips for the test, the newest first; the last one closes the others' sessions
    (tmp_path / "raw").mkdir()
    times = ["2030-05-03 12:00:00", "2030-05-02 10:03:00", "2030-05-01 10:00:00", "2030-05-02 10:00:00"]
    lines = ["PULocationID,DOLocationID,lpep_pickup_datetime,lpep_dropoff_datetime", *(f"97,98,{t},{t}" for t in times)]
    (tmp_path / "raw" / "t.csv").write_text("\n".join(lines) + "\n")
    topic, out = str(tmp_path / "topic"), str(tmp_path / "sessions")
    assert main(["publish", "--csv", str(tmp_path / "raw"), "--topic", topic, "--oldest-first"]) == 0
    assert spark.read.text(topic).count() == 4
    state = str(tmp_path / "state")
    assert main(["stream", "--topic", topic, "--checkpoint", state, "--out", out, "--until-done"]) == 0
    found = spark.read.parquet(out).orderBy("session_start").collect()
    assert [(str(row.session_start), row.trip_count) for row in found] == [
        ("2030-05-01 10:00:00", 1), ("2030-05-02 10:00:00", 2)]


def test_a_stream_that_takes_ordered_files_in_turn_loses_no_trip(spark, tmp_path):
    # made-up trips for the test: one every four minutes of a pair of its own each hour, in random order
    rng = random.Random(2)
    start = dt.datetime(2030, 5, 1)
    trips = [(i // 15, start + dt.timedelta(minutes=4 * i)) for i in range(600)]
    rng.shuffle(trips)
    (tmp_path / "raw").mkdir()
    for part in range(3):
        lines = ["PULocationID,lpep_pickup_datetime,lpep_dropoff_datetime", *(f"{k},{t},{t}" for k, t in trips[part::3])]
        (tmp_path / "raw" / f"{part}.csv").write_text("\n".join(lines) + "\n")
    topic, out, state = (str(tmp_path / name) for name in ("topic", "sessions", "state"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # would make one file of so few trips
    spark.conf.set(coalesce, False)
    try:
        assert main(["publish", "--csv", str(tmp_path / "raw"), "--topic", topic, "--oldest-first"]) == 0
    finally:
        spark.conf.unset(coalesce)
    assert len(spark.read.text(topic).inputFiles()) > 2
    assert main(["stream", "--topic", topic, "--checkpoint", state, "--out", out, "--until-done", "--batch-limit", "1"]) == 0
    found = {r.pu_location: r.trip_count for r in spark.read.parquet(out).collect()}
    assert found == {k: 15 for k in range(39)}  # the last session is still open
