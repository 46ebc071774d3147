"""Profiles: statistics with interpolated and approximate quartiles."""

from __future__ import annotations

import math

import pytest

from streakwise.operators import profile
from streakwise.plans import trip_profile as P


def test_describe_small_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    r = profile.describe(df, ["x"]).first()
    assert (r.column_name, r["count"], r.mean, r.min, r.max) == ("x", 4, 2.5, 1.0, 4.0)
    assert math.isclose(r.std, 1.290994, rel_tol=1e-6)
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)


def test_describe_edge_counts(spark):
    df = spark.createDataFrame([(None, 5), (None, None)], "empty double, one int")
    rows = {r.column_name: r for r in profile.describe(df, ["empty", "one"]).collect()}
    assert rows["empty"]["count"] == 0 and rows["empty"].mean is None and rows["empty"].p50 is None
    assert rows["one"]["count"] == 1 and rows["one"].std is None and rows["one"].p75 == 5.0


def test_approx_quartiles_are_within_the_rank_bound(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    for r in P.trip_describe_approx(spark, sf001).collect():
        values = sorted(
            x[0] for x in trips.selectExpr(f"CAST({r.column_name} AS DOUBLE)").collect()
            if x[0] is not None and not math.isnan(x[0])
        )
        n = len(values)
        assert r["count"] == n
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (r.column_name, p, q)
            assert min(abs(k - p * n) for k in ranks) <= max(1, 0.001 * n), (r.column_name, p)


def test_exact_quartiles_equal_percentile(spark):
    rows = [(float(i * i % 101), None if i % 3 else float(i)) for i in range(1000)] + [(float("nan"), None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.column_name: (r.p25, r.p50, r.p75) for r in profile.describe(df, ["a", "b"]).collect()}
    for name in ("a", "b"):
        exact = df.where(f"{name} IS NOT NULL AND NOT isnan({name})").selectExpr(f"percentile({name}, array(0.25, 0.5, 0.75)) q")
        assert got[name] == pytest.approx(exact.first().q)
