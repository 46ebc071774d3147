"""Tolerant decoding and explicit-null encoding of JSON trip messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

import duckdb
from pyspark.sql import functions as F

from streakwise.functions.json_messages import decode_messages, encode_trips, parse_messages
from streakwise.plans import trip_messages as M
from streakwise.trips import TRIP_COLUMNS
from tests.helpers import same_rows, spark_rows

T = '"2019-10-01 00:26:02"'
T_VALUE = dt.datetime(2019, 10, 1, 0, 26, 2)


def test_dirty_messages(spark):
    # the bodies below are made up for the test: deliberately malformed messages
    kinds = {"t": "time", "p": "int", "d": "double"}
    bodies = [
        ('{"t":' + T + ',"p":1,"d":5.88}', (T_VALUE, 1, 5.88)),
        ('{"t":' + T + ',"p":1.0,"d":5.88}', (T_VALUE, 1, 5.88)),
        ('{"t":' + T + ',"p":NaN,"d":NaN}', (T_VALUE, None, None)),
        ('{"t":' + T + ',"p":"2","d":"NaN"}', (T_VALUE, 2, None)),
        ('{"t":"2019-10-01 00:26:02.123999","x":3}', (T_VALUE.replace(microsecond=123000), None, None)),
        ('{"t":"bad","p":1,"d":1}', (None, 1, 1.0)),
        ("{}", (None, None, None)),
        ('{"t":"2019-10-01","p":1.5,"d":"x"}', (None, None, None)),
        ('{"t": "2019', "rejected"),
        ("not json", "rejected"),
        ('[{"p": 1}]', "rejected"),
        ("", "rejected"),
        (None, "rejected"),
        ("null", "rejected"),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(bodies)], "id int, value string")
    parsed = {r.id: r for r in parse_messages(df, kinds=kinds).collect()}
    for i, (_, want) in enumerate(bodies):
        r = parsed[i]
        if want == "rejected":
            assert r.kept is False, bodies[i]
        else:
            assert r.kept is True, bodies[i]
            assert (r.t, r.p, r.d) == want, bodies[i]


def test_non_utf8_body_is_rejected(spark):
    # made-up bytes for the test: a UTF-16 byte-order mark before a JSON object
    df = spark.createDataFrame([(bytearray(b'\xff\xfe{"PULocationID": 1}'),), (bytearray(b'{"PULocationID": 1}'),)],
                               "value binary")
    assert [r.kept for r in parse_messages(df).collect()] == [False, True]


_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def _time(v):
    if not isinstance(v, str) or not _TIME.match(v):
        return None
    day, _, frac = v.partition(".")
    base = dt.datetime.strptime(day, "%Y-%m-%d %H:%M:%S")
    return base + dt.timedelta(milliseconds=int((frac + "000")[:3])) if frac else base


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return None if math.isnan(x) else x


def _int(v):
    x = _number(v)
    if x is None or math.isinf(x) or x != math.floor(x) or not -(2**31) <= x < 2**31:
        return None
    return int(x)


def brute_force_decode(value):
    """Decode one body with Python's json module, or None when it is rejected."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    g = obj.get
    return (_time(g("lpep_pickup_datetime")), _time(g("lpep_dropoff_datetime")), _int(g("PULocationID")),
            _int(g("DOLocationID")), _int(g("passenger_count")), _number(g("trip_distance")), _number(g("tip_amount")))


def test_decode_matches_brute_force_on_odd_topic(spark, odd):
    rows = duckdb.sql(f"SELECT \"partition\", \"offset\", value FROM '{odd}/trip_messages.parquet'").fetchall()
    want_kept = [(p, o, *brute_force_decode(v)) for p, o, v in rows if brute_force_decode(v) is not None]
    want_rejected = [(p, o, None if v is None else len(v)) for p, o, v in rows if brute_force_decode(v) is None]
    assert same_rows(spark_rows(M.message_decode(spark, odd)), want_kept) is None
    assert same_rows(spark_rows(M.rejected(spark, odd)), want_rejected) is None
    assert len(want_kept) + len(want_rejected) == len(rows)


def test_encoded_messages_have_every_field(spark, odd):
    values = [json.loads(r.value) for r in M.trip_message_encode(spark, odd).limit(2000).collect()]
    assert all(list(v) == TRIP_COLUMNS for v in values)
    assert any(v["passenger_count"] is None for v in values)


def test_roundtrip_gives_the_trips_back(spark, odd):
    trips = spark.read.parquet(f"{odd}/trips.parquet").select(
        *[
            F.date_trunc("MILLISECOND", F.col(c).cast("timestamp")).alias(c)
            if c.startswith("lpep") else F.nanvl(F.col(c), F.lit(None)).alias(c) if c in ("trip_distance", "tip_amount")
            else F.col(c)
            for c in TRIP_COLUMNS
        ]
    )
    back = M.encode_decode_roundtrip(spark, odd)
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_decode_accepts_text_values(spark):
    df = spark.createDataFrame([('{"PULocationID": "7", "trip_distance": "1.5"}',)], "value string")
    row = decode_messages(df).first()
    assert (row.PULocationID, row.trip_distance) == (7, 1.5)
    assert encode_trips(decode_messages(df)).first().value.startswith('{"lpep_pickup_datetime":null')


def test_a_body_with_more_than_one_object_is_rejected(spark):
    # Deliberately malformed bodies, made up for the test.
    bodies = [
        '{"PULocationID":1} junk', '{"PULocationID":1}{"PULocationID":2}', '{"PULocationID":1}}', '[{"PULocationID":1}]',
        '{"PULocationID":1', '{"PULocationID":"2d"}', ' {"PULocationID":3} ',
    ]
    rows = decode_messages(spark.createDataFrame([(b,) for b in bodies], "value string")).collect()
    assert sorted(str(r.PULocationID) for r in rows) == ["3", "None"]


def test_bodies_are_kept_as_python_reads_them(spark):
    """Every cut, doubling and splice of some bodies, deliberately corrupted for the test."""
    bodies = ['{"PULocationID":1,"x":[{"a":2}],"tip_amount":NaN}', "{'PULocationID':1}", '{"PULocationID":1},"x":2',
              '{"PULocationID":1},"body":{"PULocationID":7}', '{"PULocationID":1},{"PULocationID":2}', "{}", "{},{}",
              '{"PULocationID":1}],[{"PULocationID":2}', '{"PULocationID":{"a":1},"DOLocationID":[2]}', "1", '"{}"',
              '{"PULocationID":01}', "{PULocationID:1}", '{"PULocationID":1,}', '/* */{}', '{"PULocationID":1}\n\t ']
    rng = random.Random(4)
    for body in list(bodies):
        for _ in range(60):
            at, to = sorted(rng.choices(range(len(body) + 1), k=2))
            bodies.append(rng.choice([body[:at] + body[to:], body[:to] + body[at:], body[:at] + rng.choice('{}[],:"1') + body[at:]]))
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, value string")
    for row in parse_messages(rows).collect():
        want = brute_force_decode(row.value.encode())
        assert (tuple(row[3:]) if row.kept else None) == want, row.value


def test_distinct_messages_count_every_delivery(spark, sf001):
    sent = [r.asDict() for r in M.message_decode(spark, sf001).collect()]
    trips = M.distinct_trip_messages(spark, sf001).collect()
    assert sum(r.delivery_count for r in trips) == len(sent)
    assert len(trips) == len({tuple(r[c] for c in TRIP_COLUMNS) for r in sent})
    assert any(r.delivery_count > 1 for r in trips)
