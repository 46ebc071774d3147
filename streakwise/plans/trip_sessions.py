"""Batch session jobs over the typed trip table, and the streak rankings.

Each job reads ``trips`` from the given folder, sessionizes it per directed
zone pair with a 5-minute gap on drop-off time, and reports or ranks the
sessions. The ``*_SQL`` constants state the same results in plain SQL over a
view named ``trips`` (lag and a running sum instead of session windows); the
tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise import trips as T
from streakwise.session import fresh_dir, use_utc
from streakwise.sources.tables import read_table


def read_trip_sessions(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Trip sessions of ``tables_dir/trips.parquet`` (options as ``trips.trip_sessions``)."""
    use_utc(spark)
    return T.trip_sessions(read_table(spark, tables_dir, "trips"), **options)


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unbroken streak of trips between a directed zone pair."""
    return read_trip_sessions(spark, tables_dir)


def trip_sessions_whole_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip sessions with the duration rounded down to whole minutes."""
    return read_trip_sessions(spark, tables_dir, whole_minutes=True)


def trip_sessions_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip sessions plus the revenue proxy, the sum of distance plus tip."""
    return read_trip_sessions(spark, tables_dir, revenue=True)


def streak_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip session ranked by duration, longest first, fully tie-broken."""
    return T.rank_streaks(read_trip_sessions(spark, tables_dir))


def longest_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone pair's longest streak, and the pairs ranked by it."""
    return T.longest_per_pair(read_trip_sessions(spark, tables_dir))


def top_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest unbroken streaks over all trips."""
    return T.top_streaks(read_trip_sessions(spark, tables_dir), 10)


def trip_streak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the bounds of its streak, to trace a long streak back to its trips."""
    use_utc(spark)
    return T.label_trips(read_table(spark, tables_dir, "trips"))


def longest_streaks_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the session results, then rank them as the ``longest_streaks`` view.

    The sessions are written once as a Parquet table under the shared folder
    and registered as ``session_results``; the view ranks the stored rows, so
    scanning it does not recompute the sessions.
    """
    stored_at = fresh_dir(spark, "session_results")
    read_trip_sessions(spark, tables_dir).write.parquet(stored_at)
    stored = spark.read.parquet(stored_at)
    stored.createOrReplaceTempView("session_results")
    T.rank_streaks(spark.table("session_results")).createOrReplaceTempView("longest_streaks")
    return spark.table("longest_streaks")


# Trips as the session jobs see them: drop-off cut to milliseconds, NaN as null
# (NaN is the one value that is neither finite nor infinite).
_PREPARED_TRIPS_SQL = """
prepared AS (
  SELECT lpep_pickup_datetime AS pickup,
         date_trunc('millisecond', lpep_dropoff_datetime) AS dropoff,
         PULocationID AS pu, DOLocationID AS dl,
         passenger_count AS pax,
         CASE WHEN isfinite(trip_distance) OR isinf(trip_distance) THEN trip_distance END AS dist,
         CASE WHEN isfinite(tip_amount) OR isinf(tip_amount) THEN tip_amount END AS tip
  FROM trips
  WHERE lpep_dropoff_datetime IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN dropoff - lag(dropoff) OVER pair <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM prepared
  WINDOW pair AS (PARTITION BY pu, dl ORDER BY dropoff)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY pu, dl ORDER BY dropoff RANGE UNBOUNDED PRECEDING) AS session_no
  FROM marked
)"""

# One row per session of the trips view, as ``trip_sessions`` returns it.
TRIP_SESSIONS_SQL = (
    "WITH"
    + _PREPARED_TRIPS_SQL
    + """
SELECT pu AS pu_location, dl AS do_location,
       min(dropoff) AS session_start,
       max(dropoff) + INTERVAL 5 MINUTE AS session_end,
       CAST(epoch_ms(max(dropoff)) + 300000 - epoch_ms(min(dropoff)) AS DOUBLE) / 60000 AS session_duration_minutes,
       count(pickup) AS trip_count,
       CAST(sum(pax) AS INTEGER) AS total_passengers,
       sum(dist) AS total_distance,
       sum(tip) AS total_tips,
       avg(tip) AS avg_tip
FROM numbered
GROUP BY pu, dl, session_no"""
)

# Trip sessions with the duration rounded down to whole minutes.
TRIP_SESSIONS_WHOLE_MINUTES_SQL = f"""
SELECT pu_location, do_location, session_start, session_end,
       CAST(floor(session_duration_minutes) AS DOUBLE) AS session_duration_minutes,
       trip_count, total_passengers, total_distance, total_tips, avg_tip
FROM ({TRIP_SESSIONS_SQL})"""

# Trip sessions with the revenue proxy.
TRIP_SESSIONS_REVENUE_SQL = (
    "WITH"
    + _PREPARED_TRIPS_SQL
    + """
SELECT pu AS pu_location, dl AS do_location,
       min(dropoff) AS session_start,
       max(dropoff) + INTERVAL 5 MINUTE AS session_end,
       CAST(epoch_ms(max(dropoff)) + 300000 - epoch_ms(min(dropoff)) AS DOUBLE) / 60000 AS session_duration_minutes,
       count(pickup) AS trip_count,
       CAST(sum(pax) AS INTEGER) AS total_passengers,
       sum(dist) AS total_distance,
       sum(tip) AS total_tips,
       avg(tip) AS avg_tip,
       sum(dist + tip) AS total_revenue
FROM numbered
GROUP BY pu, dl, session_no"""
)

_STREAK_ORDER_SQL = (
    "session_duration_minutes DESC, pu_location ASC NULLS LAST, do_location ASC NULLS LAST, session_start ASC"
)

# Every session with its global streak rank.
STREAK_RANK_SQL = f"""
SELECT pu_location, do_location, session_start, session_end, session_duration_minutes,
       trip_count, total_passengers, total_distance, total_tips,
       row_number() OVER (ORDER BY {_STREAK_ORDER_SQL}) AS streak_rank
FROM ({TRIP_SESSIONS_SQL})"""

# The ten longest sessions.
TOP_STREAKS_SQL = f"SELECT * FROM ({STREAK_RANK_SQL}) WHERE streak_rank <= 10"

# Each pair's best session (longest, then earliest), pairs ranked.
LONGEST_PER_PAIR_SQL = f"""
SELECT pu_location, do_location, session_start, session_end, session_duration_minutes,
       trip_count, total_passengers, total_distance, total_tips,
       row_number() OVER (ORDER BY {_STREAK_ORDER_SQL}) AS streak_rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY pu_location, do_location
                               ORDER BY session_duration_minutes DESC, session_start ASC) AS pick
  FROM ({TRIP_SESSIONS_SQL})
)
WHERE pick = 1"""


# Every trip with the bounds of its session; trips without a drop-off have none.
TRIP_STREAK_LABELS_SQL = (
    "WITH"
    + _PREPARED_TRIPS_SQL.replace("SELECT lpep_pickup_datetime AS pickup,", "SELECT trips.*, lpep_pickup_datetime AS pickup,")
    + """
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount,
       min(dropoff) OVER session AS session_start,
       max(dropoff) OVER session + INTERVAL 5 MINUTE AS session_end
FROM numbered
WINDOW session AS (PARTITION BY pu, dl, session_no)
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount,
       NULL, NULL
FROM trips
WHERE lpep_dropoff_datetime IS NULL"""
)
