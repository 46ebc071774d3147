"""The streaming session job: topic -> tolerant decode -> watermark -> sessions.

Event time is the drop-off time, cut to milliseconds. Rows may arrive up to
five seconds out of order (the watermark delay); a session closes, and is
emitted once in append mode, when the watermark passes its end. A row whose
drop-off plus the gap is at or before the watermark is dropped as late and
counted in the query progress (``numRowsDroppedByWatermark``). Open sessions
live in the state store, which the checkpoint makes durable: a restarted
query resumes them with no loss and no repeat.

State is keyed by zone pair, so one state partition serves a hot pair; its
per-batch work is bounded by the micro-batch size (``max_offsets_per_trigger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from streakwise import trips as T
from streakwise.functions.json_messages import decode_messages
from streakwise.operators.sessions import aggregate

# The columns of a topic record as a Kafka reader returns them.
TOPIC_RECORD_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"

TRIP_TOPIC = "cab-trips"
RESULT_TOPIC = "session-results"
CONSUMER_GROUP_PREFIX = "streakwise-session-job"


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TRIP_TOPIC,
    options: dict | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic from its earliest offset (needs the Kafka connector).

    ``max_offsets_per_trigger`` bounds each micro-batch. All of one zone
    pair's rows in a micro-batch meet in one state partition, so bounding the
    batch bounds the work a hot pair puts on one task.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("groupIdPrefix", CONSUMER_GROUP_PREFIX)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.options(**(options or {})).load()


def _folder_reader(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def read_record_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records stored as Parquet files (the topic's columns) in a folder tree.

    ``max_files_per_trigger`` bounds each micro-batch; files are taken in the
    order of their modification times. Rows older than the watermark of
    earlier files are late, so bound the batches only of files that follow
    one another in event time.
    """
    return _folder_reader(spark, max_files_per_trigger).schema(TOPIC_RECORD_SCHEMA).parquet(folder)


def read_message_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message bodies from text files, one message per line; bounded like ``read_record_folder``."""
    return _folder_reader(spark, max_files_per_trigger).text(folder)


def late_rows_dropped(progress: list[dict]) -> int:
    """Late input dropped, from query progress reports (``recentProgress``).

    Spark counts after pre-aggregating identical (pair, drop-off) rows of a
    micro-batch, so repeated late rows count once.
    """
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in progress for op in p.get("stateOperators", []))


def decoded_trip_stream(messages: DataFrame) -> DataFrame:
    """Kept messages as typed trips, with the watermark on drop-off time."""
    trips = T.prepare_trips(decode_messages(messages))
    return trips.withWatermark("lpep_dropoff_datetime", T.WATERMARK_DELAY)


def session_stream(messages: DataFrame, *, revenue: bool = False) -> DataFrame:
    """Closed trip sessions, each emitted once (append mode), with the session columns.

    The measures are the batch job's (``trips.session_measures``); with
    ``revenue`` the revenue proxy is added.
    """
    trips = decoded_trip_stream(messages)
    measures = T.session_measures(revenue)
    window = F.session_window("lpep_dropoff_datetime", f"{T.SESSION_GAP_MS // 1000} seconds")
    sessions = trips.groupBy("PULocationID", "DOLocationID", window.alias("w")).agg(
        *[aggregate(m) for m in measures]
    )
    span_ms = F.unix_millis(F.col("w.end")) - F.unix_millis(F.col("w.start"))
    return sessions.select(
        F.col("PULocationID").alias("pu_location"),
        F.col("DOLocationID").alias("do_location"),
        F.col("w.start").alias("session_start"),
        F.col("w.end").alias("session_end"),
        (span_ms / F.lit(60000.0)).alias("session_duration_minutes"),
        *[m.name for m in measures],
    )


def open_sessions(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The sessions that the stream with this checkpoint still holds open, as its state store has them.

    ``trip_count`` is that of the trips so far, and ``session_end`` moves on with
    each further trip. By default the state after the last finished micro-batch
    is read; reading it does not touch the stream.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    stored = reader.load(checkpoint)
    # The stored row: both keys, the window, then what the measures need, in their order; trips are counted first.
    # Some of its names occur twice, so the fields are renamed by position.
    fields = stored.schema["value"].dataType.fields
    names = ["pu_location", "do_location", "window", "trip_count", *(f"measure_{i}" for i in range(4, len(fields)))]
    renamed = StructType([StructField(name, field.dataType) for name, field in zip(names, fields, strict=True)])
    return stored.select(F.col("value").cast(renamed).alias("value")).select(
        "value.pu_location",
        "value.do_location",
        F.col("value.window.start").alias("session_start"),
        F.col("value.window.end").alias("session_end"),
        "value.trip_count",
    )
