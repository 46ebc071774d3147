"""Plan properties: no Python in the hot path, pruned scans, few and small shuffles."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from streakwise import trips as T
from streakwise.functions.json_messages import decode_messages, encode_trips
from streakwise.plans import trip_messages, trip_sessions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_plan_is_jvm_only_pruned_and_pre_aggregated(spark, sf001):
    plan = plan_text(trip_sessions.trip_sessions(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert plan.count("Exchange") == 2
    # the first shuffle carries partial aggregates per (pair, slot), not rows
    assert "partial_min" in plan and "partial_count" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,lpep_dropoff_datetime:timestamp_ntz,PULocationID:int," in plan
    assert "fare_amount" not in plan
    assert "IsNotNull(lpep_dropoff_datetime)" in plan


def test_top_streaks_takes_ordered_without_a_full_sort(spark, sf001):
    plan = plan_text(trip_sessions.top_streaks(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_decoding_parses_each_body_once(spark, sf001):
    plan = plan_text(trip_messages.message_decode(spark, sf001))
    assert plan.count("from_json") == 1 and "Python" not in plan


MOMENT = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
    lambda t: t.replace(microsecond=(t.microsecond // 1000) * 1000))
TRIP = st.tuples(
    st.none() | MOMENT, st.none() | MOMENT, st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.integers(1, 265), st.none() | st.integers(0, 9),
    st.none() | st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.none() | st.floats(allow_nan=True, allow_infinity=False, width=64),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(TRIP, min_size=1, max_size=30))
def test_decoding_undoes_encoding(spark, trips):
    df = spark.createDataFrame(trips, T.TRIP_SCHEMA)
    back = decode_messages(encode_trips(df))
    nan_free = [tuple(None if isinstance(v, float) and v != v else v for v in t) for t in trips]
    got = sorted(back.collect(), key=repr)
    want = sorted(spark.createDataFrame(nan_free, T.TRIP_SCHEMA).collect(), key=repr)
    assert got == want
