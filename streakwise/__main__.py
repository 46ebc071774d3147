"""Run a named job and write its result.

    python -m streakwise trip_sessions --tables /data/tables --out /data/out/trip_sessions
    python -m streakwise csv_to_trip_table --csv "/data/raw/*.csv.gz" --out /data/trips
    python -m streakwise publish --csv "/data/raw/*.csv.gz" --topic /data/topic --oldest-first
    python -m streakwise stream --topic cab-trips --servers broker:9092 --checkpoint /data/state --out /data/sessions
    spark-submit --master yarn streakwise/__main__.py top_streaks --tables ... --out ...

Table jobs read ``<tables>/<name>.parquet``; CSV jobs read the given files.
The result is written as Parquet (or ``--format``) to ``--out``, which must
not exist yet, or printed with ``--show``.

``publish`` sends the trips of CSV files as messages; ``stream`` turns messages
into sessions as they arrive, written to ``--out`` or printed. ``--topic`` is a
folder of message files, or with ``--servers`` a Kafka topic. ``open_streaks``
lists the streaks that the stream with ``--checkpoint`` still holds open.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from streakwise.plans import (
    csv_jobs,
    event_sessions,
    landing_jobs,
    stream_jobs,
    streak_reports,
    trip_messages,
    trip_profile,
    trip_sessions,
)
from streakwise.session import use_utc
from streakwise.sources.publish import FolderTarget, TopicTarget
from streakwise.streaming import session_job, sinks

TABLE_JOBS = {
    "trip_sessions": trip_sessions.trip_sessions,
    "trip_sessions_whole_minutes": trip_sessions.trip_sessions_whole_minutes,
    "trip_sessions_revenue": trip_sessions.trip_sessions_revenue,
    "streak_rank": trip_sessions.streak_rank,
    "longest_per_pair": trip_sessions.longest_per_pair,
    "top_streaks": trip_sessions.top_streaks,
    "event_trip_sessions": event_sessions.event_trip_sessions,
    "event_top_streaks": event_sessions.event_top_streaks,
    "user_event_sessions": event_sessions.user_event_sessions,
    "trip_table_shape": trip_profile.trip_table_shape,
    "trip_column_types": trip_profile.trip_column_types,
    "trip_preview": trip_profile.trip_preview,
    "trip_describe": trip_profile.trip_describe,
    "trip_describe_approx": trip_profile.trip_describe_approx,
    "message_decode": trip_messages.message_decode,
    "rejected_messages": trip_messages.rejected,
    "trip_message_encode": trip_messages.trip_message_encode,
    "message_sessions": trip_messages.message_sessions,
    "message_top_streaks": trip_messages.message_top_streaks,
    "decoded_message_describe": trip_messages.decoded_message_describe,
    "stream_late_rows": stream_jobs.stream_late_rows,
    "landing_scan": landing_jobs.landing_scan,
    "landing_roundtrip": landing_jobs.landing_roundtrip,
    "streak_length_bands": streak_reports.streak_length_bands,
    "daily_longest_streaks": streak_reports.daily_longest_streaks,
    "session_gap_report": streak_reports.session_gap_report,
    "trip_streak_labels": trip_sessions.trip_streak_labels,
    "watermark_delay_report": stream_jobs.watermark_delay_report,
}

CSV_JOBS = {
    "csv_trip_ingest": csv_jobs.csv_trip_ingest,
    "csv_table_shape": csv_jobs.csv_table_shape,
    "csv_inferred_types": csv_jobs.csv_inferred_types,
    "csv_preview": csv_jobs.csv_preview,
    "csv_sessions": csv_jobs.csv_sessions,
    "csv_top_streaks": csv_jobs.csv_top_streaks,
    "message_preview": csv_jobs.message_preview,
}


def publish_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    target = TopicTarget(args.servers, args.topic) if args.servers else FolderTarget(args.topic)
    sent = csv_jobs.publish_trips(spark, args.csv, target, oldest_first=args.oldest_first)
    rate = f", {sent.records_per_second:.0f} a second" if sent.records_per_second else ""
    print(f"published {sent.records_sent} trips to {args.topic} in {sent.elapsed_seconds:.1f} s{rate}")


def stream_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    use_utc(spark)
    if args.servers:
        messages = session_job.read_topic(spark, args.servers, args.topic, max_offsets_per_trigger=args.batch_limit)
    else:
        messages = session_job.read_message_folder(spark, args.topic, args.batch_limit)
    sink = sinks.FolderSink(args.out, args.format) if args.out else sinks.ConsoleSink()
    trigger = {"availableNow": True} if args.until_done else None
    sinks.start(session_job.session_stream(messages), sink, args.checkpoint, trigger=trigger).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streakwise", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted([*TABLE_JOBS, *CSV_JOBS, "csv_to_trip_table", "publish", "stream", "open_streaks"]))
    parser.add_argument("--tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--csv", help="CSV files: a folder, a glob or a file")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows (default without --out: all)")
    parser.add_argument("--topic", help="publish, stream: a folder of message files, or a Kafka topic")
    parser.add_argument("--servers", help="publish, stream: the Kafka servers of the topic")
    parser.add_argument("--oldest-first", action="store_true", help="publish: send the trips in the order of their drop-offs")
    parser.add_argument("--checkpoint", help="stream, open_streaks: folder that keeps the stream's state across restarts")
    parser.add_argument("--batch-limit", type=int, help="stream: files (Kafka: messages) taken at a time at most")
    parser.add_argument("--until-done", action="store_true", help="stream: stop once all present messages are read")
    args = parser.parse_args(argv)
    needed = {"publish": ("csv", "topic"), "stream": ("topic", "checkpoint"), "open_streaks": ("checkpoint",)}.get(args.job, ())
    if missing := [name for name in needed if not getattr(args, name)]:
        parser.error(f"{args.job} needs --{' and --'.join(missing)}")

    spark = SparkSession.builder.appName(f"streakwise-{args.job}").getOrCreate()
    if args.job in ("publish", "stream"):
        (publish_messages if args.job == "publish" else stream_sessions)(spark, args)
        return 0
    if args.job == "csv_to_trip_table":
        if not (args.csv and args.out):
            parser.error("csv_to_trip_table needs --csv and --out")
        rows = csv_jobs.csv_to_trip_table(spark, args.csv, args.out).count()
        print(f"wrote {rows} trips to {args.out}")
        return 0
    if args.job in CSV_JOBS:
        if not args.csv:
            parser.error(f"{args.job} needs --csv")
        result = CSV_JOBS[args.job](spark, args.csv)
    elif args.job == "open_streaks":
        use_utc(spark)
        result = session_job.open_sessions(spark, args.checkpoint)
    else:
        if not args.tables:
            parser.error(f"{args.job} needs --tables")
        result = TABLE_JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
        print(f"wrote {args.out}")
    if args.show or not args.out:
        for row in (result.limit(args.show) if args.show else result).toLocalIterator():
            print(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False))
    return 0


if __name__ == "__main__":
    sys.exit(main())
