"""Jobs over raw trip-record CSV files (gzip or plain, one header line each).

Every job takes the CSV location (a folder, a glob or a list of files) and
chooses columns by header name, so files with different column orders or
missing columns are read correctly. Converting the files once into a typed
Parquet table (``csv_to_trip_table``) lets later jobs read in parallel: a
gzip file can only be read by a single task.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streakwise import trips
from streakwise.functions.json_messages import encode_trips
from streakwise.functions.numbers import text_to_double
from streakwise.functions.times import text_to_millis_timestamp
from streakwise.operators import profile
from streakwise.plans.trip_profile import NUMERIC_TRIP_COLUMNS
from streakwise.session import fresh_dir, use_utc
from streakwise.sources import csv_files, quoted_csv
from streakwise.sources.publish import FolderTarget, TopicTarget, publish

log = logging.getLogger(__name__)

Paths = str | Sequence[str]


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """A CSV field's text as ``data_type``; anything that does not parse is null."""
    if isinstance(data_type, T.IntegerType):
        return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))
    if isinstance(data_type, T.LongType):
        return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))
    if isinstance(data_type, T.DoubleType):
        return text_to_double(text)
    if isinstance(data_type, T.TimestampType):
        return text_to_millis_timestamp(text)
    return text


def read_typed(spark: SparkSession, path: Paths, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Data lines typed by ``schema``, columns matched by header name."""
    use_utc(spark)
    return typed_lines(csv_files.data_lines(csv_files.read_lines(spark, path)), schema, keep)


def typed_lines(lines: DataFrame, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lines with their column names, typed by ``schema``."""
    struct = T.StructType.fromDDL(schema)
    text = csv_files.fields_by_name(lines, [f.name for f in struct.fields])
    return text.select(*keep, *[typed_field(F.col(f.name), f.dataType).alias(f.name) for f in struct.fields])


def quoted_csv_ingest(spark: SparkSession, path: Paths, schema: str) -> DataFrame:
    """Records of CSV files whose quoted fields may hold line breaks, typed by ``schema``.

    Columns are matched by header name. Text stays as it is, white space
    included; empty fields and those that do not fit their type are null.
    """
    use_utc(spark)
    fields = T.StructType.fromDDL(schema).fields
    text = quoted_csv.read_by_header(spark, path, [f.name for f in fields])
    return text.select(*[typed_field(F.col(f.name), f.dataType).alias(f.name) for f in fields])


def csv_trip_ingest(spark: SparkSession, path: Paths) -> DataFrame:
    """The seven trip columns of every data line, typed."""
    return read_typed(spark, path, trips.TRIP_SCHEMA)


def csv_to_trip_table(spark: SparkSession, path: Paths, table_path: str) -> DataFrame:
    """Write every data line as a typed 20-column trip record to Parquet; read it back."""
    read_typed(spark, path, trips.TRIP_RECORD_SCHEMA).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def csv_table_shape(spark: SparkSession, path: Paths) -> DataFrame:
    """Per file: data lines, header columns and how many of the seven trip columns it has."""
    return csv_files.file_shapes(spark, path, trips.TRIP_COLUMNS)


def csv_inferred_types(spark: SparkSession, path: Paths) -> DataFrame:
    """Per file and column, the type its values imply."""
    return csv_files.inferred_types(spark, path)


def first_file(spark: SparkSession, path: Paths) -> str:
    """The file whose name sorts first (from the file listing, no data read)."""
    files = spark.read.text(path if isinstance(path, str) else list(path)).inputFiles()
    if not files:
        raise FileNotFoundError(f"no files under {path}")
    # Listed paths are URL-encoded; the reader takes them as they are spelled.
    return min(map(unquote, files), key=lambda f: (os.path.basename(f), f))


def csv_preview(spark: SparkSession, path: Paths, n: int = 5) -> DataFrame:
    """The first ``n`` data lines (lines 2 to n + 1) of the first file, typed."""
    use_utc(spark)
    lines = csv_files.data_lines(csv_files.first_lines(spark, first_file(spark, path), n))
    return typed_lines(lines, trips.TRIP_SCHEMA, keep=["line_no"]).orderBy("line_no").drop("line_no")


def message_preview(spark: SparkSession, path: Paths) -> DataFrame:
    """The first trip of the first file in its wire form: one JSON message."""
    return encode_trips(csv_preview(spark, path, 1))


def csv_sessions(spark: SparkSession, path: Paths) -> DataFrame:
    """Trip sessions straight from the CSV files."""
    return trips.trip_sessions(csv_trip_ingest(spark, path))


def csv_top_streaks(spark: SparkSession, path: Paths) -> DataFrame:
    """The ten longest streaks straight from the CSV files."""
    return trips.top_streaks(csv_sessions(spark, path), 10)


@dataclass
class TripFileReport:
    """What exploring the trip files shows: shape, columns, preview, types, statistics."""

    shapes: DataFrame
    column_names: list[str]
    preview: DataFrame
    column_types: DataFrame
    statistics: DataFrame


def explore_trip_files(spark: SparkSession, path: Paths) -> TripFileReport:
    """Profile raw trip files: shape, columns, five trips, types and statistics.

    File and row totals and the first file's header are computed now and
    logged; the other parts are DataFrames. The statistics cover the numeric
    trip columns over all data lines of all files.
    """
    shapes = csv_table_shape(spark, path)
    first = first_file(spark, path)
    header = csv_files.first_lines(spark, first, 0).select("header").first()
    names = [] if header is None else [c.strip() for c in header[0].split(",")]
    trips_df = csv_trip_ingest(spark, path)
    report = TripFileReport(
        shapes=shapes,
        column_names=names,
        preview=csv_preview(spark, path),
        column_types=profile.column_types(trips_df),
        statistics=profile.describe(trips_df, NUMERIC_TRIP_COLUMNS),
    )
    totals = shapes.agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("rows")).first()
    log.info("%d files, %d rows; columns of %s: %s", totals.files, totals.rows or 0, os.path.basename(first), names)
    for row in report.preview.take(5):
        log.info("trip: %s", row.asDict())
    log.info("types: %s", [(f.name, f.dataType.simpleString()) for f in trips_df.schema.fields])
    return report


@dataclass(frozen=True)
class LoadMetrics:
    rows_loaded: int
    records_sent: int
    column_count: int
    elapsed_seconds: float
    records_per_second: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_loaded, self.records_sent, self.column_count, self.elapsed_seconds, self.records_per_second)],
            "rows_loaded bigint, records_sent bigint, column_count int, elapsed_seconds double, "
            "records_per_second double",
        )


def store_by_day(trips_df: DataFrame, folder: str) -> tuple[DataFrame, list[dt.date | None]]:
    """Store trips by drop-off day; return them (plus ``_day``) and the days, oldest first, none before all."""
    dated = trips_df.withColumn("_day", F.to_date("lpep_dropoff_datetime"))
    dated.write.partitionBy("_day").parquet(folder)
    stored = dated.sparkSession.read.schema(dated.schema).parquet(folder)
    return stored, [r[0] for r in stored.select("_day").distinct().orderBy("_day").collect()]


def trips_of_day(stored: DataFrame, day: dt.date | None) -> DataFrame:
    """One day's trips of ``store_by_day``; only that day's files are read."""
    return stored.where(F.col("_day").isNull() if day is None else F.col("_day") == F.lit(day))


def publish_trips(
    spark: SparkSession,
    path: Paths,
    target: FolderTarget | TopicTarget,
    staging_dir: str | None = None,
    oldest_first: bool = False,
) -> LoadMetrics:
    """Load the trip files, then publish one JSON message per trip.

    Loading (reading and typing the seven columns) is done first into a
    Parquet table in ``staging_dir`` (a fresh shared folder by default), so
    the timer covers sorting, encoding, sending and flushing only.
    ``oldest_first`` sends all trips in the order of their drop-offs, across
    files and with trips without one first, so that a stream which reads them
    in turn finds none late. Raises if fewer messages were sent than rows loaded.
    """
    staging_dir = staging_dir or fresh_dir(spark, "loaded-trips")
    csv_trip_ingest(spark, path).write.parquet(staging_dir)
    loaded = spark.read.parquet(staging_dir)
    rows_loaded = loaded.count()
    if oldest_first:
        loaded = loaded.orderBy(F.col("lpep_dropoff_datetime").asc_nulls_first())
    result = publish(encode_trips(loaded), target, in_order=oldest_first)
    if result.records_sent != rows_loaded:
        raise RuntimeError(f"sent {result.records_sent} messages for {rows_loaded} loaded rows")
    log.info("published %d of %d loaded trips in %.3f s (%.0f messages/s)", result.records_sent, rows_loaded,
             result.elapsed_seconds, result.records_per_second or 0.0)
    return LoadMetrics(rows_loaded, result.records_sent, len(trips.TRIP_COLUMNS), result.elapsed_seconds,
                       result.records_per_second)
