"""Session jobs over the shared ``events`` table.

``events`` (event_id, ts, user_id, event_type, value, props) is the
repository's benchmark workload. Two forms are sessionized:

* mapped onto trip columns (``events_as_trips``): four directed zone pairs
  with null pickups and passenger counts mixed in, so the trip session job
  and its rankings run over long, merging streaks;
* per user (``user_event_sessions``): the many-key form of the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise import trips as T
from streakwise.functions.times import to_millis_timestamp
from streakwise.operators.sessions import Measure, sessionize
from streakwise.plans import trip_sessions as T_SQL
from streakwise.session import use_utc
from streakwise.sources.tables import read_table


def events_as_trips(events: DataFrame) -> DataFrame:
    """Map events onto the seven trip columns.

    Drop-off is ``ts`` cut to milliseconds; ``k`` from ``props`` sets the trip
    length, passengers and distance; every 97th event has no pickup time and
    every tenth ``k`` no passenger count; zones come from the user's parity
    and the event type.
    """
    # k and the time are computed once, then used by several columns
    events = events.select(
        "event_id", "user_id", "event_type", "value",
        F.get_json_object("props", "$.k").try_cast("int").alias("_k"),
        to_millis_timestamp("ts").alias("_t"),
    )
    k, t = F.col("_k"), F.col("_t")
    return events.select(
        F.when(F.col("event_id") % 97 != 0, t - F.make_dt_interval(F.lit(0), F.lit(0), k % 30 + 1)).alias(
            "lpep_pickup_datetime"
        ),
        t.alias("lpep_dropoff_datetime"),
        (F.col("user_id") % 2 + 1).cast("int").alias("PULocationID"),
        F.when(F.col("event_type").isin("click", "view"), 1).otherwise(2).cast("int").alias("DOLocationID"),
        F.when(k % 10 != 0, k % 6 + 1).cast("int").alias("passenger_count"),
        (k / F.lit(4.0)).cast("double").alias("trip_distance"),
        F.col("value").cast("double").alias("tip_amount"),
    )


def _event_trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return T.trip_sessions(events_as_trips(read_table(spark, tables_dir, "events")))


def event_trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip sessions of the events table mapped onto trips."""
    return _event_trip_sessions(spark, tables_dir)


def event_top_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest streaks of the events table mapped onto trips."""
    return T.top_streaks(_event_trip_sessions(spark, tables_dir), 10)


def user_event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user with a 5-minute inactivity gap."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "events").select(
        "user_id", to_millis_timestamp("ts").alias("t"), "value"
    )
    return sessionize(
        events,
        ["user_id"],
        "t",
        T.SESSION_GAP_MS,
        [Measure("event_count", "rows", cast="bigint"), Measure("total_value", "sum", "value")],
    )


# The events table mapped onto trips, as a view body over ``events``.
EVENTS_AS_TRIPS_SQL = """
SELECT CASE WHEN event_id % 97 <> 0 THEN t - to_minutes(k % 30 + 1) END AS lpep_pickup_datetime,
       t AS lpep_dropoff_datetime,
       CAST(user_id % 2 + 1 AS INT) AS PULocationID,
       CASE WHEN event_type IN ('click', 'view') THEN 1 ELSE 2 END AS DOLocationID,
       CASE WHEN k % 10 <> 0 THEN k % 6 + 1 END AS passenger_count,
       k / 4.0 AS trip_distance,
       value AS tip_amount
FROM (SELECT *, date_trunc('millisecond', ts) AS t,
             TRY_CAST(json_extract_string(props, '$.k') AS INT) AS k
      FROM events)"""

# Sessions per user over ``events``.
USER_EVENT_SESSIONS_SQL = """
WITH prepared AS (
  SELECT user_id, date_trunc('millisecond', ts) AS t, value FROM events WHERE ts IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER u <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM prepared WINDOW u AS (PARTITION BY user_id ORDER BY t)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session_no
  FROM marked
)
SELECT user_id,
       min(t) AS session_start,
       max(t) + INTERVAL 5 MINUTE AS session_end,
       CAST(epoch_ms(max(t)) + 300000 - epoch_ms(min(t)) AS DOUBLE) / 60000 AS session_duration_minutes,
       count(*) AS event_count,
       sum(value) AS total_value
FROM numbered
GROUP BY user_id, session_no"""

# Trip sessions of the events mapped onto trips (the mapping shadows ``trips``).
EVENT_TRIP_SESSIONS_SQL = f"WITH trips AS ({EVENTS_AS_TRIPS_SQL}) SELECT * FROM ({T_SQL.TRIP_SESSIONS_SQL})"

# The ten longest of those sessions.
EVENT_TOP_STREAKS_SQL = f"WITH trips AS ({EVENTS_AS_TRIPS_SQL}) SELECT * FROM ({T_SQL.TOP_STREAKS_SQL})"
