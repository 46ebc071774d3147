"""Reports on trip streaks beyond the top ten.

* ``streak_length_bands``: per zone pair, how many streaks (and trips) fall in
  each duration band, to show how streaks are distributed.
* ``daily_longest_streaks``: for each day, its longest streak (by the day the
  streak starts), the day-by-day view of the longest-streak question.
* ``pair_streak_share``: per zone pair, the share of its trips that fall in
  streaks longer than 10 minutes, to tell steady flows from bursts.
* ``session_gap_report``: how the number of streaks and the longest one depend on
  the gap, to choose it.

All aggregate the sessions per key with map-side combining; the per-day
best is a ``max`` over a struct, so a busy day is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise import trips as T
from streakwise.functions.times import epoch_millis
from streakwise.operators.ranking import best_per_key
from streakwise.operators.sessions import Measure, minutes, sessionize_gaps
from streakwise.plans.trip_sessions import TRIP_SESSIONS_SQL, read_trip_sessions
from streakwise.session import use_utc
from streakwise.sources.tables import read_table


def _band():
    """Duration band: exactly 5 minutes (a lone trip), then up to 10, 30, 60 and beyond."""
    minutes = F.col("session_duration_minutes")
    return (
        F.when(minutes >= 60, "60+")
        .when(minutes >= 30, "30-60")
        .when(minutes >= 10, "10-30")
        .when(minutes > 5, "5-10")
        .otherwise("5")
    )


# The gaps compared, in minutes.
GAPS = [1, 2, 3, 5, 10, 15, 30, 60]


def session_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each gap: the number of streaks, how many are a single trip, and the longest streak.

    Ties go to the lowest zones (nulls last), then to the earliest start.
    """
    use_utc(spark)
    trips = T.prepare_trips(read_table(spark, tables_dir, "trips"))
    measures = [Measure("rows", "rows"), Measure("trip_count", "count", "lpep_pickup_datetime")]
    sessions = sessionize_gaps(trips, T.KEYS, "lpep_dropoff_datetime", [minutes(gap) for gap in GAPS], measures)
    length = epoch_millis("session_end") - epoch_millis("session_start")
    lowest_last = [part for key in T.KEYS for part in (F.col(key).isNotNull(), -F.coalesce(F.col(key), F.lit(0)))]
    preference = F.struct(length, *lowest_last, -epoch_millis("session_start"))
    longest = F.max_by(F.struct(*T.KEYS, "session_start", (length / 60_000).alias("minutes"), "trip_count"), preference)
    found = sessions.groupBy("gap_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rows") == 1).alias("lone"), longest.alias("longest")
    )
    gaps = spark.createDataFrame([(gap,) for gap in GAPS], "gap_minutes int")
    return gaps.join(found, F.col("gap_minutes") * F.lit(minutes(1)) == F.col("gap_ms"), "left").select(
        "gap_minutes",
        F.coalesce("n", F.lit(0)).alias("session_count"),
        F.coalesce("lone", F.lit(0)).alias("lone_trips"),
        F.col("longest.PULocationID").alias("pu_location"),
        F.col("longest.DOLocationID").alias("do_location"),
        "longest.session_start",
        F.col("longest.minutes").alias("session_duration_minutes"),
        "longest.trip_count",
    )


def streak_length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone pair and duration band: streaks, trips and the longest duration."""
    sessions = read_trip_sessions(spark, tables_dir)
    return sessions.groupBy("pu_location", "do_location", _band().alias("duration_band")).agg(
        F.count(F.lit(1)).alias("streaks"),
        F.sum("trip_count").alias("trips"),
        F.max("session_duration_minutes").alias("longest_minutes"),
    )


def daily_longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each start day, its longest streak (ties: zones, nulls last, then earliest start)."""
    sessions = read_trip_sessions(spark, tables_dir).drop("avg_tip").withColumn("day", F.to_date("session_start"))
    best = best_per_key(
        sessions,
        ["day"],
        [
            F.col("session_duration_minutes"),
            F.col("pu_location").isNotNull(),
            -F.coalesce(F.col("pu_location"), F.lit(0)),
            F.col("do_location").isNotNull(),
            -F.coalesce(F.col("do_location"), F.lit(0)),
            -epoch_millis("session_start"),
        ],
    )
    return best.select("day", *[c for c in T.SESSION_COLUMNS if c != "avg_tip"])


def pair_streak_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone pair: its trips, those in streaks longer than 10 minutes, and their share (null without trips)."""
    long_streak = F.col("session_duration_minutes") > 10
    sums = read_trip_sessions(spark, tables_dir).groupBy("pu_location", "do_location").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum(F.when(long_streak, F.col("trip_count")).otherwise(0)).alias("long_streak_trips"),
    )
    return sums.withColumn("long_streak_share", F.try_divide("long_streak_trips", "trip_count"))


# Trips of each zone pair, and the share in streaks longer than 10 minutes.
PAIR_STREAK_SHARE_SQL = f"""
SELECT pu_location, do_location, sum(trip_count)::BIGINT AS trip_count,
       coalesce(sum(trip_count) FILTER (session_duration_minutes > 10), 0)::BIGINT AS long_streak_trips,
       long_streak_trips / nullif(sum(trip_count), 0)::DOUBLE AS long_streak_share
FROM ({TRIP_SESSIONS_SQL})
GROUP BY pu_location, do_location"""

# Streaks per zone pair and duration band.
STREAK_LENGTH_BANDS_SQL = f"""
SELECT pu_location, do_location,
       CASE WHEN session_duration_minutes >= 60 THEN '60+'
            WHEN session_duration_minutes >= 30 THEN '30-60'
            WHEN session_duration_minutes >= 10 THEN '10-30'
            WHEN session_duration_minutes > 5 THEN '5-10'
            ELSE '5' END AS duration_band,
       count(*) AS streaks, sum(trip_count) AS trips, max(session_duration_minutes) AS longest_minutes
FROM ({TRIP_SESSIONS_SQL})
GROUP BY ALL"""

# Each start day's longest streak.
DAILY_LONGEST_STREAKS_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, pu_location, do_location, session_start, session_end,
       session_duration_minutes, trip_count, total_passengers, total_distance, total_tips
FROM ({TRIP_SESSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY CAST(session_start AS DATE)
                           ORDER BY session_duration_minutes DESC, pu_location ASC NULLS LAST,
                                    do_location ASC NULLS LAST, session_start ASC) = 1"""


def _gap_sql(minutes: int) -> str:
    sessions = TRIP_SESSIONS_SQL.replace("INTERVAL 5 MINUTE", f"INTERVAL {minutes} MINUTE").replace(
        "300000", str(minutes * 60_000)).replace("count(pickup) AS trip_count", "count(pickup) AS trip_count, count(*) AS n")
    return f"""
SELECT {minutes} AS gap_minutes, count(*) AS session_count, count(*) FILTER (n = 1) AS lone_trips,
       first(pu_location ORDER BY {_LONGEST}) AS pu_location, first(do_location ORDER BY {_LONGEST}) AS do_location,
       first(session_start ORDER BY {_LONGEST}) AS session_start,
       first(session_duration_minutes ORDER BY {_LONGEST}) AS session_duration_minutes,
       first(trip_count ORDER BY {_LONGEST}) AS trip_count
FROM ({sessions})"""


_LONGEST = "session_duration_minutes DESC, pu_location NULLS LAST, do_location NULLS LAST, session_start"

# For each gap, the number of sessions, those of a single row, and the longest session.
SESSION_GAP_REPORT_SQL = " UNION ALL ".join(_gap_sql(gap) for gap in GAPS)
