"""Jobs around the streaming session job: late-row audit and live replay.

``late_rows_by_step`` states in batch which rows the stream drops when the
topic is delivered in daily steps (each step processed fully before the next):
a row of step ``d`` is late when its drop-off plus the gap is at or before
``W(d-1)``, the latest drop-off of the earlier steps minus the watermark delay.

``watermark_delay_report`` shows how many trips are later than the 5-second
watermark and than longer ones, to choose the delay.

``audit_sessions`` compares what the stream emitted with the batch sessions of
the same topic, and says which streaks late trips left wrong or missing.

``live_replay`` runs the project end to end: the session job reads the topic
while historical trips are published into it, oldest day first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise import trips as T
from streakwise.functions.json_messages import decode_messages, encode_trips, parse_messages
from streakwise.functions.times import epoch_millis
from streakwise.operators.running import max_before
from streakwise.plans import csv_jobs
from streakwise.session import fresh_dir, shared_root, use_utc
from streakwise.sources.publish import FolderTarget, publish
from streakwise.sources.storage import move
from streakwise.sources.tables import read_table
from streakwise.streaming import session_job, sinks

WATERMARK_DELAY_MS = 5_000


def late_rows_by_step(messages: DataFrame) -> DataFrame:
    """Rows the stream drops as late, per delivery step (UTC day of arrival).

    One row per day with messages: ``step_date`` and ``rows_dropped`` (decoded
    rows with a drop-off that are late). The table of steps has one row per
    day of the topic, a few thousand over ten years, so it is broadcast.
    """
    # each body is parsed once: the two narrow columns both passes need are stored
    shared_root(messages.sparkSession)
    stamped = parse_messages(messages).select(
        F.to_date("timestamp").alias("step_date"),
        F.when(F.col("kept"), epoch_millis(F.date_trunc("MILLISECOND", F.col("lpep_dropoff_datetime"))))
        .alias("dropoff_ms"),
    ).checkpoint(eager=True)
    steps = stamped.groupBy("step_date").agg(F.max("dropoff_ms").alias("step_max"))
    earlier = Window.orderBy("step_date").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        "step_date", (F.max("step_max").over(earlier) - F.lit(WATERMARK_DELAY_MS)).alias("previous_watermark")
    )
    late = F.col("dropoff_ms") + F.lit(T.SESSION_GAP_MS) <= F.col("previous_watermark")
    return (
        stamped.join(F.broadcast(steps), "step_date")
        .groupBy("step_date")
        .agg(F.count_if(F.coalesce(late, F.lit(False))).alias("rows_dropped"))
    )


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows per daily delivery step of the trip topic."""
    use_utc(spark)
    return late_rows_by_step(read_table(spark, tables_dir, "trip_messages"))


# The watermark delays compared: 5 seconds, a minute, an hour, and one to seven days.
DELAYS = [5, 60, 3600, *(day * 86_400 for day in range(1, 8))]


def lateness(trips: DataFrame, delays: Sequence[int]) -> DataFrame:
    """For each delay in seconds: all trips, those that arrive later than it allows, and their share.

    ``trips`` has ``timestamp`` (arrival) and ``lpep_dropoff_datetime``; trips
    without a drop-off are ignored. A trip is late when a trip that arrived
    strictly earlier was dropped off more than the delay after it.
    """
    arrived = trips.where(F.col("lpep_dropoff_datetime").isNotNull()).select(
        F.unix_micros("timestamp").alias("arrival"), epoch_millis("lpep_dropoff_datetime").alias("dropoff_ms")
    )
    # trips equal in both times are as late as each other
    distinct = arrived.groupBy("arrival", "dropoff_ms").agg(F.count(F.lit(1)).alias("n"))
    lag = F.col("latest") - F.col("dropoff_ms")
    late = [F.sum(F.when(lag > F.lit(delay * 1000), F.col("n")).otherwise(0)).alias(f"late_{delay}") for delay in delays]
    totals = max_before(distinct, "arrival", "dropoff_ms", "latest").agg(F.sum("n").alias("trips"), *late)
    each = [F.struct(F.lit(delay).alias("delay_seconds"), F.col(f"late_{delay}").alias("late")) for delay in delays]
    return totals.select(F.coalesce("trips", F.lit(0)).alias("trips"), F.inline(F.array(*each))).select(
        "delay_seconds",
        "trips",
        F.coalesce("late", F.lit(0)).alias("late_trips"),
        F.try_divide("late", "trips").alias("late_share"),
    )


def watermark_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips of the topic are too late for watermark delays from 5 seconds to a week."""
    use_utc(spark)
    return lateness(decode_messages(read_table(spark, tables_dir, "trip_messages"), keep=["timestamp"]), DELAYS)


def audit_sessions(emitted: DataFrame, batch: DataFrame, trips: DataFrame) -> DataFrame:
    """Sessions of the stream and of the batch job side by side, matched on zones and start.

    ``status`` is ``same``, ``changed`` (another end or trip count) or
    ``stream_only``; a session that only the batch has is ``open`` if it ends
    after the watermark that ``trips`` leave behind, so the stream will still
    emit it, and else ``missing``.
    """
    final = trips.agg(F.max(epoch_millis("lpep_dropoff_datetime"))).first()[0]
    watermark = F.lit(None if final is None else final - WATERMARK_DELAY_MS).cast("bigint")
    names = [*T.KEY_NAMES, "session_start"]

    def side(sessions: DataFrame, name: str) -> DataFrame:
        return sessions.select(
            *[F.col(n).alias(f"{name}_{n}") for n in names],
            F.col("session_end").alias(f"{name}_end"),
            F.col("trip_count").alias(f"{name}_trip_count"),
        )

    one, other = side(emitted, "stream"), side(batch, "batch")
    same_session = reduce(and_, [one[f"stream_{n}"].eqNullSafe(other[f"batch_{n}"]) for n in names])
    equal = (F.col("stream_end") == F.col("batch_end")) & (F.col("stream_trip_count") == F.col("batch_trip_count"))
    status = (
        F.when(F.col("batch_end").isNull(), "stream_only")
        .when(F.col("stream_end").isNull(), F.when(epoch_millis("batch_end") > watermark, "open").otherwise("missing"))
        .when(equal, "same")
        .otherwise("changed")
    )
    # a session always has an end, while its zones may be null on both sides
    key = [
        F.when(F.col("stream_end").isNotNull(), F.col(f"stream_{n}")).otherwise(F.col(f"batch_{n}")).alias(n) for n in names
    ]
    return one.join(other, same_session, "full").select(
        *key, "stream_end", "batch_end", "stream_trip_count", "batch_trip_count", status.alias("status")
    )


def hand_over(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(closed, open)``: what a batch job makes of a topic's past before the stream takes over.

    ``closed`` has the sessions that no later trip can change, as the stream
    would have emitted them; ``open`` the trips of all others. The stream starts
    with the open trips as its first input. The latest drop-off is always among
    them, so the stream also judges lateness as if it had read everything.
    """
    latest = history.agg(F.max(epoch_millis("lpep_dropoff_datetime"))).first()[0]
    watermark = F.lit(None if latest is None else latest - WATERMARK_DELAY_MS).cast("bigint")
    over = epoch_millis("session_end") <= watermark
    return T.trip_sessions(history).where(over), T.label_trips(history).where(~over).select(*T.TRIP_COLUMNS)


def live_replay(spark: SparkSession, csv_path, *, work_dir: str | None = None) -> DataFrame:
    """Publish trip files into a topic folder while the session job reads it.

    Trips are loaded once, then published one drop-off day at a time, oldest
    first (arrival roughly follows event time, as from live producers), while
    the streaming job runs. Returns the sessions the job emitted.
    """
    use_utc(spark)
    work_dir = work_dir or fresh_dir(spark, "live-replay")
    topic, checkpoint, results = f"{work_dir}/topic", f"{work_dir}/checkpoint", f"{work_dir}/sessions"
    loaded_at = f"{work_dir}/loaded"
    trips, days = csv_jobs.store_by_day(csv_jobs.csv_trip_ingest(spark, csv_path), loaded_at)
    # the topic folder must exist before the stream starts listing it
    publish(encode_trips(trips.limit(0)), FolderTarget(f"{topic}/start"))
    query = sinks.start(
        session_job.session_stream(session_job.read_message_folder(spark, topic)),
        sinks.FolderSink(results),
        checkpoint,
    )
    try:
        for day in days:
            part = "none" if day is None else dt.date.isoformat(day)
            outgoing = f"{work_dir}/outgoing/day={part}"
            publish(encode_trips(csv_jobs.trips_of_day(trips, day)), FolderTarget(outgoing))
            # the stream must see a whole day or none of it: its newest trip makes the rest late
            move(spark, outgoing, f"{topic}/day={part}")
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(results)
