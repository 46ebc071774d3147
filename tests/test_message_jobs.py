"""Jobs over the trip topic and the landing table, compared value by value.

Messages are decoded in plain Python; DuckDB then computes what the jobs should
return from the decoded trips.
"""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from streakwise.plans import landing_jobs, trip_messages
from streakwise.plans.trip_profile import TRIP_DESCRIBE_SQL
from streakwise.plans.trip_sessions import TOP_STREAKS_SQL, TRIP_SESSIONS_SQL
from streakwise.trips import TRIP_COLUMNS
from tests.helpers import _plain, assert_matches_sql, same_rows, spark_rows
from tests.test_messages import brute_force_decode


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, data_root):
    tables = f"{data_root}/{request.param}"
    values = duckdb.sql(f"SELECT value FROM '{tables}/trip_messages.parquet'").fetchall()
    trips = pd.DataFrame([t for (v,) in values if (t := brute_force_decode(v))], columns=TRIP_COLUMNS, dtype=object)
    con = duckdb.connect()
    con.register("decoded", trips)
    kinds = ["TIMESTAMP", "TIMESTAMP", "INTEGER", "INTEGER", "INTEGER", "DOUBLE", "DOUBLE"]
    casts = ", ".join(f"CAST({c} AS {kind}) AS {c}" for c, kind in zip(TRIP_COLUMNS, kinds, strict=True))
    con.execute(f"CREATE TABLE trips AS SELECT {casts} FROM decoded")
    return tables, con


@pytest.mark.parametrize(
    "job,sql",
    [(trip_messages.message_sessions, TRIP_SESSIONS_SQL), (trip_messages.message_top_streaks, TOP_STREAKS_SQL),
     (trip_messages.decoded_message_describe, TRIP_DESCRIBE_SQL)],
    ids=["message_sessions", "message_top_streaks", "decoded_message_describe"],
)
def test_topic_jobs(spark, topic, job, sql):
    tables, con = topic
    want = [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]
    assert same_rows(spark_rows(job(spark, tables)), want) is None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_landing_table_holds_every_stored_row(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    assert_matches_sql(landing_jobs.landing_scan(spark, tables), tables, landing_jobs.LANDING_SCAN_SQL)
    first = landing_jobs.landing_roundtrip(spark, tables)
    landing_jobs.landing_roundtrip(spark, tables)  # a later run leaves the earlier result alone
    assert_matches_sql(first, tables, landing_jobs.LANDING_SCAN_SQL)
    preview, stored = landing_jobs.landing_preview(spark, tables), landing_jobs.landing_scan(spark, tables)
    assert preview.count() == 5 and preview.exceptAll(stored).count() == 0
