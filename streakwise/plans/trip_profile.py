"""Profiles of the typed trip table: shape, schema, preview and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.operators import profile
from streakwise.session import use_utc
from streakwise.sources.tables import read_table
from streakwise.trips import TRIP_COLUMNS

# The numeric trip fields that the statistics summarize.
NUMERIC_TRIP_COLUMNS = ["PULocationID", "DOLocationID", "passenger_count", "trip_distance", "tip_amount"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trips")


def trip_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the trip table."""
    return profile.table_shape(_trips(spark, tables_dir))


def trip_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip column's position, name and short type name."""
    return profile.column_types(_trips(spark, tables_dir))


def trip_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five trips with the seven trip columns, values unchanged."""
    return profile.preview(_trips(spark, tables_dir), 5, TRIP_COLUMNS)


def trip_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric trip columns, exact quartiles."""
    return profile.describe(_trips(spark, tables_dir), NUMERIC_TRIP_COLUMNS)


def trip_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric trip columns, approximate quartiles."""
    return profile.describe_approx(_trips(spark, tables_dir), NUMERIC_TRIP_COLUMNS)


# Row and column counts of ``trips``.
TRIP_TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM trips) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'trips') AS INTEGER) AS column_count"""

# The schema report of ``trips`` with Spark's short type names.
TRIP_COLUMN_TYPES_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'trips'"""


def describe_sql(table: str, columns: list[str]) -> str:
    """Summary statistics of ``columns`` of ``table`` (NaN as null), one row per column."""
    parts = []
    for c in columns:
        v = f"(CASE WHEN isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# Summary statistics of the numeric trip columns.
TRIP_DESCRIBE_SQL = describe_sql("trips", NUMERIC_TRIP_COLUMNS)
