"""Jobs over the trip topic as a batch, and the JSON encoding of trips.

``trip_messages`` holds the trip topic as a stream reader gets it (topic,
partition, offset, timestamp, key, value). Processing the whole topic as a
batch gives the ground truth for the streaming session job: nothing is late
and arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise import trips as T
from streakwise.functions.json_messages import decode_messages, encode_trips, rejected_messages
from streakwise.operators import profile
from streakwise.plans.trip_profile import NUMERIC_TRIP_COLUMNS
from streakwise.session import use_utc
from streakwise.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trip_messages")


def decoded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept message of the topic as a typed trip row."""
    return decode_messages(_messages(spark, tables_dir))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages as typed trips, keyed by partition and offset."""
    return decode_messages(_messages(spark, tables_dir), keep=["partition", "offset"])


def distinct_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's first message, with the number of times the trip was sent.

    Messages whose seven fields are equal (nulls included) are one trip, however
    their bodies are written. Counts and first messages combine before the
    shuffle, so a trip sent very often is no single task's work.
    """
    place = ["timestamp", "partition", "offset"]
    sent = decode_messages(_messages(spark, tables_dir), keep=place)
    first = sent.groupBy(*T.TRIP_COLUMNS).agg(
        F.min(F.struct(*place)).alias("first"), F.count(F.lit(1)).alias("delivery_count")
    )
    return first.select("first.partition", "first.offset", *T.TRIP_COLUMNS, "delivery_count")


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages decoding discards as malformed, with their size in bytes."""
    return rejected_messages(_messages(spark, tables_dir), keep=["partition", "offset"])


def trip_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip as one JSON message with the seven trip fields."""
    use_utc(spark)
    return encode_trips(read_table(spark, tables_dir, "trips"))


def encode_decode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips encoded as messages and decoded again."""
    return decode_messages(trip_message_encode(spark, tables_dir))


def message_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch trip sessions over the whole topic."""
    return T.trip_sessions(decoded_trips(spark, tables_dir))


def message_top_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest streaks over the whole topic."""
    return T.top_streaks(message_sessions(spark, tables_dir), 10)


def decoded_message_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric fields of every kept message."""
    return profile.describe(decoded_trips(spark, tables_dir), NUMERIC_TRIP_COLUMNS)
