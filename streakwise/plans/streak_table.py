"""A stored table of all streaks that each day's trips bring up to date, late ones included.

A late trip may lengthen a streak, join two or start a new one, so nothing is
ever final. Still, neither old messages nor the whole table are read again, and
only what changes is written:

* Streaks are stored with sums and counts that can be added up, so two streaks
  merge without their trips.
* A step looks up the streaks that its trips touch and writes what becomes of
  them, with the new ones, into a folder of its own. What a streak was before
  lies within the bounds of what it became, so readers can tell the two apart.
* A small versioned index names the finished steps; writing it finishes a step.
  A step that failed before can be repeated, and repeating a finished one
  changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise import trips as T
from streakwise.operators.sessions import Measure, narrowed, sessionize
from streakwise.sources.versions import create_versions, stored_version, write_version

MEASURES = [
    Measure("trip_count", "count", "lpep_pickup_datetime"),
    Measure("total_passengers", "sum", "passenger_count"),
    Measure("total_distance", "sum", "trip_distance"),
    Measure("total_tips", "sum", "tip_amount"),
    Measure("tips_given", "count", "tip_amount"),
]
STREAK_SCHEMA = (
    "pu_location int, do_location int, session_start timestamp, session_end timestamp, trip_count bigint, "
    "total_passengers bigint, total_distance double, total_tips double, tips_given bigint, days array<date>"
)
INDEX_SCHEMA = "step date"
# Ranges of days in one filter; with more, neighbouring ones are read as one.
MOST_RANGES = 40
_EPOCH = dt.date(1970, 1, 1)


def merge_streaks(streaks: DataFrame) -> DataFrame:
    """Join streaks of a zone pair that overlap or follow each other within the gap."""
    by_pair = Window.partitionBy(*T.KEY_NAMES).orderBy("session_start", "session_end")
    # a streak's end includes the gap, so the next one continues it up to that very moment
    reached = F.max("session_end").over(by_pair.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reached, F.lit(True))
    so_far = by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = streaks.withColumn("_opens", opens).withColumn("_streak", F.count_if("_opens").over(so_far))
    return numbered.groupBy(*T.KEY_NAMES, "_streak").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(m.name).alias(m.name) for m in MEASURES],
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
    ).drop("_streak")


def latest_streaks(streaks: DataFrame) -> DataFrame:
    """The rows of ``streaks`` that no later step has replaced: each of those before lies within one of these."""
    by_pair = Window.partitionBy(*T.KEY_NAMES).orderBy("session_start", F.desc("session_end"), F.desc("step"))
    reached = F.max("session_end").over(by_pair.rowsBetween(Window.unboundedPreceding, -1))
    is_latest = F.coalesce(F.col("session_end") > reached, F.lit(True))
    return streaks.withColumn("_latest", is_latest).where("_latest").drop("_latest")


def day_ranges(days: set[dt.date], most: int = MOST_RANGES) -> list[tuple[dt.date, dt.date]]:
    """First and last days of at most ``most`` ranges that hold all ``days``, parted at the longest pauses."""
    ordered = sorted(days)
    pauses = [i for i in range(1, len(ordered)) if (ordered[i] - ordered[i - 1]).days > 1]
    cuts = sorted(sorted(pauses, key=lambda i: ordered[i - 1] - ordered[i])[: most - 1])
    return [(ordered[a], ordered[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(ordered)])] if ordered else []


def _stored(spark: SparkSession, store: str, steps: list[dt.date]) -> DataFrame:
    stored = spark.read.schema(f"{STREAK_SCHEMA}, step date").parquet(f"{store}/streaks")
    return stored.where(F.col("step").isin(steps))


def _touched(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The ``stored`` streaks that overlap or adjoin an ``arrived`` one of their zone pair."""
    spans = arrived.select(F.to_date("session_start").alias("first"), F.to_date("session_end").alias("last")).distinct().collect()
    days = {span.first + dt.timedelta(days=i) for span in spans for i in range((span.last - span.first).days + 1)}
    near = F.lit(False)
    for first, last in day_ranges(days):
        after = F.lit(last + dt.timedelta(days=1)).cast("timestamp")
        near = near | ((F.col("session_end") >= F.lit(first).cast("timestamp")) & (F.col("session_start") < after))
    new = arrived.select(*[F.col(name).alias(f"_{name}") for name in (*T.KEY_NAMES, "session_start", "session_end")])
    touches = (F.col("session_start") <= F.col("_session_end")) & (F.col("session_end") >= F.col("_session_start"))
    for name in T.KEY_NAMES:
        touches = touches & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return stored.where(near).join(new, touches, "left_semi")


def add_day(spark: SparkSession, store: str, trips: DataFrame, step: dt.date) -> None:
    """Bring the table in the folder ``store`` up to date with the ``trips`` that arrived on the day ``step``."""
    number = (step - _EPOCH).days
    create_versions(spark, f"{store}/index", INDEX_SCHEMA)
    if spark.read.schema("version bigint").parquet(f"{store}/index").where(F.col("version") >= number).count():
        return  # finished before
    arrived = sessionize(T.prepare_trips(trips), T.KEYS, "lpep_dropoff_datetime", T.SESSION_GAP_MS, MEASURES, key_names=T.KEY_NAMES)
    arrived = arrived.drop("session_duration_minutes").withColumn("days", F.array(F.lit(step)))
    folder = f"{store}/arrived/step={step}"
    arrived.write.mode("overwrite").parquet(folder)
    arrived = spark.read.schema(STREAK_SCHEMA).parquet(folder)

    index = stored_version(spark, f"{store}/index", INDEX_SCHEMA, before=number)
    steps = [] if index is None else [row.step for row in index.collect()]
    if steps:
        old = latest_streaks(_touched(_stored(spark, store, steps), arrived))
        arrived = arrived.unionByName(old.drop("step"))
    # in order of time, so that later steps can skip most of a file
    merge_streaks(arrived).sortWithinPartitions("session_start").write.mode("overwrite").parquet(f"{store}/streaks/step={step}")
    write_version(spark.createDataFrame([(own,) for own in [*steps, step]], INDEX_SCHEMA), f"{store}/index", number)


def current_streaks(spark: SparkSession, store: str) -> DataFrame:
    """All streaks as the last finished step left them, with the last day that changed each and the number of such days."""
    index = stored_version(spark, f"{store}/index", INDEX_SCHEMA)
    if index is None:
        raise ValueError(f"no step into {store} has finished yet")
    current = latest_streaks(_stored(spark, store, [row.step for row in index.collect()]))
    passengers = narrowed(F.col("total_passengers"), Measure("total_passengers", "rows", cast="int"))
    span_ms = F.unix_millis("session_end") - F.unix_millis("session_start")
    return current.select(
        *T.KEY_NAMES,
        "session_start",
        "session_end",
        (span_ms / F.lit(60_000.0)).alias("session_duration_minutes"),
        "trip_count",
        passengers.alias("total_passengers"),
        "total_distance",
        "total_tips",
        F.try_divide("total_tips", "tips_given").alias("avg_tip"),
        F.array_max("days").alias("last_change"),
        F.size("days").cast("bigint").alias("delivery_days"),
    )
