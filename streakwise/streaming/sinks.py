"""Where emitted sessions go, each sink exactly once per micro-batch.

* ``FolderSink``: Spark's file sink, which records committed batches in its own
  log, so a retried batch is not written twice.
* ``MessageFolderSink``: JSON messages dealt in turn to numbered partitions over
  the whole run; a retried batch replaces its own folder.
* ``ConsoleSink``: prints each session (for watching a job, not for delivery).
* ``TopicSink``: JSON messages to a Kafka topic, dealt in turn to its
  partitions. Kafka appends are at-least-once.
* ``LandingSink``: a relational landing table; each batch overwrites only its
  own ``batch_id`` partition, so a retried batch replaces its rows.
* ``TopStreaksSink``: a stored top-k table, versioned by batch id. Each
  version merges the previous version (k rows) with the batch's sessions, so
  the state is k rows whatever the stream's size; a retried batch rewrites the
  same version from the same inputs.
* ``PairBestSink``: each zone pair's longest emitted session, versioned the
  same way; a version holds one row per pair seen so far.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise import trips as T
from streakwise.functions.json_messages import encode_rows
from streakwise.functions.times import epoch_millis
from streakwise.operators.ranking import best_per_key, global_row_number, top_k
from streakwise.session import fresh_dir
from streakwise.sources import landing
from streakwise.sources.storage import remove, text_lines
from streakwise.sources.versions import create_versions, stored_version, write_version

# Merging a micro-batch's rows into sessions within each task before the
# shuffle sends a hot zone pair's partial sessions instead of every row, but
# the late-row check then sees partial sessions: a late row merged with an
# on-time row of the same pair is kept, and late rows are counted per partial
# session. It is therefore opt-in (``merge_locally``).
LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@dataclass(frozen=True)
class FolderSink:
    path: str
    format: str = "parquet"


@dataclass(frozen=True)
class MessageFolderSink:
    """Sessions as JSON messages under ``path/batch=<id>``, each with its ``partition`` and its ``offset`` there."""

    path: str
    partitions: int = 4


@dataclass(frozen=True)
class ConsoleSink:
    """Every session as a line ``+I | value | ...`` on the standard output of the driver."""


@dataclass(frozen=True)
class TopicSink:
    """A Kafka topic; without its number of ``partitions`` the producer deals the messages out."""

    bootstrap_servers: str
    topic: str
    partitions: int | None = None
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class LandingSink:
    table: str


@dataclass(frozen=True)
class TopStreaksSink:
    path: str
    k: int = 10


@dataclass(frozen=True)
class PairBestSink:
    path: str


def session_lines(sessions: DataFrame) -> DataFrame:
    """``value``: each session as an inserted row, its values in full and separated by bars."""
    values = []
    for column in sessions.schema.fields:
        value = F.col(column.name)
        if column.dataType.typeName().startswith("timestamp"):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSS")
        values.append(F.coalesce(value.cast("string"), F.lit("NULL")))
    return sessions.select(F.concat_ws(" | ", F.lit("+I"), *values).alias("value"))


def print_batch(lines: DataFrame, batch_id: int, folder: str | None = None) -> None:
    """Print every line of a micro-batch.

    The tasks write the lines to a new ``folder``, which is read line by line and
    then removed, so the driver's memory holds none of the tasks' results.
    """
    spark = lines.sparkSession
    folder = folder or fresh_dir(spark, "printed-lines")
    lines.write.option("compression", "none").text(folder)
    for line in text_lines(spark, folder):
        print(line, flush=True)
    remove(spark, folder)


def print_beside(checkpoint: str):
    def write(lines: DataFrame, batch_id: int) -> None:
        print_batch(lines, batch_id, f"{checkpoint.rstrip('/')}-printed-{uuid.uuid4().hex[:12]}")

    return write


def number_messages(messages: DataFrame, batch_id: int, numbers: str) -> DataFrame:
    """``messages`` plus ``number``, which counts from 0 over all micro-batches of a run.

    Each micro-batch stores under ``numbers`` where the next one begins. A
    retried micro-batch starts from the same number again, and sorting its
    messages gives each the number it had.
    """
    spark = messages.sparkSession
    before = stored_version(spark, numbers, NUMBERS_SCHEMA, before=batch_id)
    first = 0 if before is None else before.first()[0]
    numbered = global_row_number(messages, [F.col("value")], "number").withColumn("number", F.col("number") + F.lit(first - 1))
    write_version(numbered.agg((F.count(F.lit(1)) + F.lit(first)).alias("following")), numbers, batch_id)
    return numbered


def in_turn(partitions: int) -> Column:
    return F.pmod("number", F.lit(partitions)).cast("int").alias("partition")


def write_messages(sink: MessageFolderSink, numbers: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = number_messages(batch, batch_id, numbers)
        offset = F.floor(F.col("number") / sink.partitions).alias("offset")
        numbered.select(in_turn(sink.partitions), offset, "value").write.mode("overwrite").parquet(f"{sink.path}/batch={batch_id}")

    return write


def send_messages(sink: TopicSink, options: dict, numbers: str):
    def send(batch: DataFrame, batch_id: int) -> None:
        numbered = number_messages(batch, batch_id, numbers)
        numbered.select(in_turn(sink.partitions), "value").write.format("kafka").options(**options).save()

    return send


def session_messages(sessions: DataFrame) -> DataFrame:
    """Sessions as JSON messages: every field present, times with milliseconds."""
    return encode_rows(sessions, "yyyy-MM-dd HH:mm:ss.SSS")


TOP_SCHEMA = (
    "pu_location int, do_location int, session_start timestamp, session_end timestamp, "
    "session_duration_minutes double, trip_count bigint, total_passengers int, total_distance double, "
    "total_tips double, streak_rank bigint"
)
PAIR_SCHEMA = TOP_SCHEMA.rsplit(",", 1)[0]
NUMBERS_SCHEMA = "following bigint"
RESULT_MESSAGE_SCHEMA = "partition int, offset bigint, value string"


def merge_top_streaks(sink: TopStreaksSink):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        emitted = batch.drop("avg_tip")
        previous = stored_version(spark, sink.path, TOP_SCHEMA, before=batch_id)
        candidates = emitted if previous is None else emitted.unionByName(previous.drop("streak_rank"))
        best = top_k(candidates, T.streak_order(), sink.k, "streak_rank").select(*T.RANKED_COLUMNS)
        write_version(best, sink.path, batch_id)

    return merge


def merge_pair_best(sink: PairBestSink):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        emitted = batch.drop("avg_tip")
        previous = stored_version(spark, sink.path, PAIR_SCHEMA, before=batch_id)
        candidates = emitted if previous is None else emitted.unionByName(previous)
        best = best_per_key(
            candidates, T.KEY_NAMES, [F.col("session_duration_minutes"), -epoch_millis("session_start")]
        )
        write_version(best.select(*[c for c in T.SESSION_COLUMNS if c != "avg_tip"]), sink.path, batch_id)

    return merge


def land_batch(sink: LandingSink):
    def write(batch: DataFrame, batch_id: int) -> None:
        landing.replace_batch(batch, sink.table, batch_id)

    return write


def start(
    sessions: DataFrame,
    sink,
    checkpoint: str,
    *,
    query_name: str | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    merge_locally: bool = False,
) -> StreamingQuery:
    """Start ``sessions`` (a streaming DataFrame) into ``sink`` in append mode.

    ``state_partitions`` sets the number of state-store partitions (and the
    shuffle width of every micro-batch). It is fixed by the checkpoint at the
    query's first start, so choose it for the key space and throughput; by
    default the session's ``spark.sql.shuffle.partitions`` is used.
    ``merge_locally`` merges sessions within each task before the shuffle
    (less shuffle for hot pairs; see ``LOCAL_MERGE`` for what it changes).
    """
    spark = sessions.sparkSession
    settings = {LOCAL_MERGE: "true" if merge_locally else "false"}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # the query clones the session's settings when it starts
        return _start(sessions, sink, checkpoint, query_name, trigger)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _start(sessions: DataFrame, sink, checkpoint: str, query_name, trigger) -> StreamingQuery:
    def writer(rows: DataFrame):
        w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        if query_name:
            w = w.queryName(query_name)
        return w.trigger(**(trigger or {"processingTime": "0 seconds"}))

    if isinstance(sink, FolderSink):
        return writer(sessions).format(sink.format).option("path", sink.path).start()
    numbers = f"{checkpoint.rstrip('/')}-numbers"
    if isinstance(sink, MessageFolderSink):
        create_versions(sessions.sparkSession, numbers, NUMBERS_SCHEMA)
        return writer(session_messages(sessions)).foreachBatch(write_messages(sink, numbers)).start()
    if isinstance(sink, ConsoleSink):
        return writer(session_lines(sessions)).foreachBatch(print_beside(checkpoint)).start()
    if isinstance(sink, TopicSink):
        options = {"kafka.bootstrap.servers": sink.bootstrap_servers, "topic": sink.topic, **sink.options}
        if sink.partitions:
            create_versions(sessions.sparkSession, numbers, NUMBERS_SCHEMA)
            return writer(session_messages(sessions)).foreachBatch(send_messages(sink, options, numbers)).start()
        options.setdefault("kafka.partitioner.class", "org.apache.kafka.clients.producer.RoundRobinPartitioner")
        return writer(session_messages(sessions)).format("kafka").options(**options).start()
    if isinstance(sink, LandingSink):
        return writer(sessions).foreachBatch(land_batch(sink)).start()
    if isinstance(sink, TopStreaksSink):
        create_versions(sessions.sparkSession, sink.path, TOP_SCHEMA)
        return writer(sessions).foreachBatch(merge_top_streaks(sink)).start()
    if isinstance(sink, PairBestSink):
        create_versions(sessions.sparkSession, sink.path, PAIR_SCHEMA)
        return writer(sessions).foreachBatch(merge_pair_best(sink)).start()
    raise TypeError(f"unknown sink {sink!r}")
