"""Connector settings that cannot run here (no broker): option building only."""

from __future__ import annotations

import pytest

from streakwise.sources.publish import TopicTarget
from streakwise.streaming import sinks


def test_topic_target_batches_and_compresses_like_the_producer():
    options = TopicTarget("broker:9092", "cab-trips", {"kafka.acks": "all"}).writer_options()
    assert options["kafka.bootstrap.servers"] == "broker:9092" and options["topic"] == "cab-trips"
    assert (options["kafka.compression.type"], options["kafka.batch.size"], options["kafka.linger.ms"]) == (
        "gzip", "16384", "5")
    assert options["kafka.acks"] == "all"


def test_session_messages_carry_every_field(spark):
    from streakwise import trips as T

    rows = spark.createDataFrame([(None, 2, None, None, None, 0, None, None, None, None)], T.SESSION_SCHEMA)
    value = sinks.session_messages(rows).first().value
    assert value.count(":null") == 8 and '"do_location":2' in value and '"trip_count":0' in value


def test_overflowing_passenger_sum_is_an_error(spark):
    import datetime as dt

    from streakwise import trips as T

    t = dt.datetime(2030, 5, 1)
    rows = [(t, t, 1, 1, 2**31 - 1, 1.0, 1.0), (t, t, 1, 1, 5, 1.0, 1.0)]
    with pytest.raises(Exception, match="total_passengers does not fit the type int"):
        T.trip_sessions(spark.createDataFrame(rows, T.TRIP_SCHEMA)).first()


def test_every_message_of_a_batch_is_printed(spark, capsys):
    sinks.print_batch(spark.range(50).selectExpr("concat('message ', id) value"), 0)
    assert capsys.readouterr().out.split("\n") == [*(f"message {i}" for i in range(50)), ""]


def test_printed_lines_are_no_results_of_tasks(spark, capsys, monkeypatch, tmp_path):
    lines = spark.range(0, 3000, numPartitions=3).selectExpr("concat('Zürich ', id) value")
    for fetch in ("collect", "toLocalIterator", "toPandas", "toArrow"):
        monkeypatch.setattr(type(lines), fetch, lambda *_, **__: pytest.fail("rows went to the driver as results"))
    sinks.print_beside(f"{tmp_path}/state")(lines, 0)
    assert capsys.readouterr().out.splitlines() == [f"Zürich {i}" for i in range(3000)]
    assert not list(tmp_path.iterdir())
