"""The cab-trip domain: trip columns, the session job's measures and order.

A trip session is an unbroken streak of trips between one directed pair of
zones (pickup zone, drop-off zone): ordered by drop-off time, each trip
follows the previous one by at most five minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.functions.numbers import nan_to_null
from streakwise.functions.times import epoch_millis, to_millis_timestamp
from streakwise.operators.ranking import best_per_key, global_row_number, top_k
from streakwise.operators.sessions import Measure, label_sessions, minutes, sessionize

# The seven trip fields that the session job consumes, in message order.
TRIP_COLUMNS = [
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
]

TRIP_SCHEMA = (
    "lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, PULocationID int, "
    "DOLocationID int, passenger_count int, trip_distance double, tip_amount double"
)

# The full typed trip record, in file order.
TRIP_RECORD_SCHEMA = (
    "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

SESSION_GAP_MS = minutes(5)
WATERMARK_DELAY = "5 seconds"
KEYS = ["PULocationID", "DOLocationID"]
KEY_NAMES = ["pu_location", "do_location"]

SESSION_COLUMNS = [
    "pu_location",
    "do_location",
    "session_start",
    "session_end",
    "session_duration_minutes",
    "trip_count",
    "total_passengers",
    "total_distance",
    "total_tips",
    "avg_tip",
]
RANKED_COLUMNS = [c for c in SESSION_COLUMNS if c != "avg_tip"] + ["streak_rank"]

SESSION_SCHEMA = (
    "pu_location int, do_location int, session_start timestamp, session_end timestamp, "
    "session_duration_minutes double, trip_count bigint, total_passengers int, "
    "total_distance double, total_tips double, avg_tip double"
)


def session_measures(revenue: bool = False) -> list[Measure]:
    """The session job's measures over prepared trips (see ``prepare_trips``)."""
    measures = [
        # trips are counted by their pickup time, so a session can count 0
        Measure("trip_count", "count", "lpep_pickup_datetime", cast="bigint"),
        Measure("total_passengers", "sum", "passenger_count", cast="int"),
        Measure("total_distance", "sum", "trip_distance"),
        Measure("total_tips", "sum", "tip_amount"),
        Measure("avg_tip", "avg", "tip_amount"),
    ]
    if revenue:
        # revenue proxy: distance plus tip, only where both are present
        measures.append(Measure("total_revenue", "sum", F.col("trip_distance") + F.col("tip_amount")))
    return measures


def prepare_trips(df: DataFrame) -> DataFrame:
    """The seven trip columns typed for sessionizing.

    Times become millisecond TIMESTAMPs (wall-clock in a UTC session) and NaN
    distances and tips become null, so they count as missing.
    """
    return df.select(
        to_millis_timestamp("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        to_millis_timestamp("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        nan_to_null(F.col("trip_distance").cast("double")).alias("trip_distance"),
        nan_to_null(F.col("tip_amount").cast("double")).alias("tip_amount"),
    )


def trip_sessions(df: DataFrame, *, whole_minutes: bool = False, revenue: bool = False) -> DataFrame:
    """Sessions of trips per directed zone pair, 5-minute gap on drop-off time."""
    # rows without a drop-off have no event time; filtering the stored column
    # lets the Parquet reader skip them
    return sessionize(
        prepare_trips(df.where(F.col("lpep_dropoff_datetime").isNotNull())),
        KEYS,
        "lpep_dropoff_datetime",
        SESSION_GAP_MS,
        session_measures(revenue),
        key_names=KEY_NAMES,
        whole_minutes=whole_minutes,
    )


def label_trips(df: DataFrame) -> DataFrame:
    """The seven columns of every trip as they are, plus the bounds of the session that it counts towards.

    Trips without a drop-off time belong to no session: their bounds are null.
    """
    times = {c: F.col(c).cast("timestamp") for c in TRIP_COLUMNS if c.endswith("datetime")}
    return label_sessions(df.select(*TRIP_COLUMNS).withColumns(times), KEYS, "lpep_dropoff_datetime", SESSION_GAP_MS)


def streak_order() -> list[Column]:
    """Longest first; ties by zones (nulls last), then earliest start."""
    return [
        F.col("session_duration_minutes").desc(),
        F.col("pu_location").asc_nulls_last(),
        F.col("do_location").asc_nulls_last(),
        F.col("session_start").asc(),
    ]


def rank_streaks(sessions: DataFrame) -> DataFrame:
    """Every session numbered by ``streak_order`` as ``streak_rank``."""
    ranked = global_row_number(sessions.drop("avg_tip"), streak_order(), "streak_rank")
    return ranked.select(*RANKED_COLUMNS)


def top_streaks(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest sessions, numbered by ``streak_order``."""
    return top_k(sessions.drop("avg_tip"), streak_order(), k, "streak_rank").select(*RANKED_COLUMNS)


def longest_per_pair(sessions: DataFrame) -> DataFrame:
    """Each zone pair's longest session (ties: earliest start), pairs ranked."""
    best = best_per_key(
        sessions.drop("avg_tip"),
        KEY_NAMES,
        [F.col("session_duration_minutes"), -epoch_millis("session_start")],
    )
    return rank_streaks(best.withColumn("avg_tip", F.lit(None).cast("double")))
