"""Ranking operators against plain Python sorting, on random rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streakwise.operators.ranking import best_per_key, global_row_number, top_k

ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(-3, 3), st.floats(-5, 5, allow_nan=False)),
    min_size=0,
    max_size=80,
)


def frame(spark, rows, parts):
    data = [(i, k, v, x) for i, (k, v, x) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k int, v int, x double").repartition(parts)


def python_order(data):
    # v descending, k ascending with nulls last, id ascending: a total order
    return sorted(data, key=lambda r: (-r[2], r[1] is None, r[1] or 0, r[0]))


def order():
    return [F.col("v").desc(), F.col("k").asc_nulls_last(), F.col("id").asc()]


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 6))
def test_global_row_number_is_the_sorted_position(spark, rows, parts):
    df = frame(spark, rows, parts)
    got = {r.id: r.rank for r in global_row_number(df, order()).collect()}
    data = [(i, k, v, x) for i, (k, v, x) in enumerate(rows)]
    assert got == {r[0]: n + 1 for n, r in enumerate(python_order(data))}


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 6), st.integers(1, 12))
def test_top_k(spark, rows, parts, k):
    df = frame(spark, rows, parts)
    got = [(r.id, r.rank) for r in top_k(df, order(), k).orderBy("rank").collect()]
    data = [(i, kk, v, x) for i, (kk, v, x) in enumerate(rows)]
    assert got == [(r[0], n + 1) for n, r in enumerate(python_order(data)[:k])]


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 6))
def test_best_per_key(spark, rows, parts):
    df = frame(spark, rows, parts)
    got = {r.k: (r.id, r.v) for r in best_per_key(df, ["k"], [F.col("v"), -F.col("id")]).collect()}
    want = {}
    for i, (k, v, _) in enumerate(rows):
        if k not in want or (v, -i) > (want[k][1], -want[k][0]):
            want[k] = (i, v)
    assert got == want
