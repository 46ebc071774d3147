"""Jobs on the landing table: scan, preview, reset and a write/read round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.session import use_utc
from streakwise.sources import landing
from streakwise.sources.tables import read_table

LANDING_NAME = "processed_events"


def _as_landing_table(spark: SparkSession, tables_dir: str) -> str:
    """Register the stored landing rows under the landing table's name."""
    use_utc(spark)
    read_table(spark, tables_dir, LANDING_NAME).createOrReplaceTempView(LANDING_NAME)
    return LANDING_NAME


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the landing table."""
    return landing.scan(spark, _as_landing_table(spark, tables_dir))


def landing_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the landing table, to confirm it can be read."""
    return landing.preview(spark, _as_landing_table(spark, tables_dir), 5)


def landing_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a fresh landing table, append every stored row once, read it back."""
    use_utc(spark)
    table = landing.new_table(spark, LANDING_NAME)
    landing.reset(spark, table)
    landing.append(read_table(spark, tables_dir, LANDING_NAME), table)
    return landing.scan(spark, table)


def reset_and_preview(spark: SparkSession, table: str) -> DataFrame:
    """Drop and recreate the landing table, then select up to five rows from it."""
    landing.reset(spark, table)
    return landing.preview(spark, table, 5)


# Every row of the landing table.
LANDING_SCAN_SQL = "SELECT test_data, event_timestamp FROM processed_events"
