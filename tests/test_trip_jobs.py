"""Every trip and event job against its equivalent SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from streakwise.plans import event_sessions as E
from streakwise.plans import streak_reports as R
from streakwise.plans import trip_profile as P
from streakwise.plans import trip_sessions as S
from tests.helpers import assert_matches_sql

CASES = [
    (S.trip_sessions, S.TRIP_SESSIONS_SQL),
    (S.trip_sessions_whole_minutes, S.TRIP_SESSIONS_WHOLE_MINUTES_SQL),
    (S.trip_sessions_revenue, S.TRIP_SESSIONS_REVENUE_SQL),
    (S.streak_rank, S.STREAK_RANK_SQL),
    (S.longest_per_pair, S.LONGEST_PER_PAIR_SQL),
    (S.top_streaks, S.TOP_STREAKS_SQL),
    (S.longest_streaks_view, S.STREAK_RANK_SQL),
    (E.event_trip_sessions, E.EVENT_TRIP_SESSIONS_SQL),
    (E.event_top_streaks, E.EVENT_TOP_STREAKS_SQL),
    (E.user_event_sessions, E.USER_EVENT_SESSIONS_SQL),
    (P.trip_table_shape, P.TRIP_TABLE_SHAPE_SQL),
    (P.trip_column_types, P.TRIP_COLUMN_TYPES_SQL),
    (P.trip_describe, P.TRIP_DESCRIBE_SQL),
    (R.streak_length_bands, R.STREAK_LENGTH_BANDS_SQL),
    (R.daily_longest_streaks, R.DAILY_LONGEST_STREAKS_SQL),
    (R.pair_streak_share, R.PAIR_STREAK_SHARE_SQL),
    (R.session_gap_report, R.SESSION_GAP_REPORT_SQL),
    (S.trip_streak_labels, S.TRIP_STREAK_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_event_flagship_check_values(spark, sf001):
    top = E.event_top_streaks(spark, sf001).orderBy("streak_rank").first()
    assert (top.pu_location, top.do_location, top.trip_count) == (2, 2, 8)
    assert str(top.session_start) == "2024-01-18 14:50:21.528000"
    assert round(top.session_duration_minutes, 3) == 21.511


def test_longest_streaks_view_is_registered(spark, sf001):
    S.longest_streaks_view(spark, sf001)
    ranks = spark.sql("SELECT min(streak_rank), max(streak_rank), count(*) FROM longest_streaks").first()
    assert ranks[0] == 1 and ranks[1] == ranks[2]
    assert spark.table("session_results").count() == ranks[2]


def test_preview_rows_come_from_the_table(spark, sf001):
    from streakwise.trips import TRIP_COLUMNS

    preview = P.trip_preview(spark, sf001)
    assert preview.count() == 5
    trips = spark.read.parquet(f"{sf001}/trips.parquet").select(*TRIP_COLUMNS)
    assert preview.exceptAll(trips).count() == 0
