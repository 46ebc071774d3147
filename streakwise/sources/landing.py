"""The landing table: where processed results land for relational readers.

The table is a Spark catalog table (Parquet files under the catalog's
warehouse location). Reset drops it if present and creates it empty with
the given columns; appends add rows; a streaming job replaces one micro-batch
at a time by writing into its own ``batch_id`` partition with
``INSERT OVERWRITE``, so a retried batch replaces its rows instead of adding
them.

For a database reached over JDBC (``jdbc_*``), Spark's JDBC writer creates,
drops and appends; it cannot replace one batch's rows, so batch writes there
are at-least-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.session import fresh_dir

# The landing table's own columns: a payload value and its event time.
LANDING_SCHEMA = "test_data int, event_timestamp timestamp_ntz"
BATCH_COLUMN = "batch_id"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the catalog database ``name`` (at ``location`` if given) if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def reset(spark: SparkSession, table: str, schema: str = LANDING_SCHEMA) -> None:
    """Drop ``table`` if it exists, whatever it holds, and create it empty."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet")


def append(rows: DataFrame, table: str) -> None:
    """Append ``rows`` to ``table``, matching columns by name."""
    columns = rows.sparkSession.table(table).columns
    rows.select(*columns).write.insertInto(table)


def scan(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of ``table``."""
    return spark.table(table)


def preview(spark: SparkSession, table: str, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of ``table``."""
    return spark.table(table).limit(n)


def reset_batches(spark: SparkSession, table: str, schema: str) -> None:
    """Create ``table`` empty with ``schema`` plus a ``batch_id`` partition column."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({schema}, {BATCH_COLUMN} bigint) USING parquet PARTITIONED BY ({BATCH_COLUMN})"
    )


def replace_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Make ``rows`` the whole content of partition ``batch_id`` of ``table``."""
    spark = rows.sparkSession
    columns = [c for c in spark.table(table).columns if c != BATCH_COLUMN]
    view = f"landing_batch_{uuid.uuid4().hex}"
    rows.select(*columns).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH_COLUMN} = {int(batch_id)}) "
        f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def landed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a batch-partitioned table without the batch column."""
    return spark.table(table).drop(BATCH_COLUMN)


def jdbc_reset(spark: SparkSession, url: str, table: str, schema: str = LANDING_SCHEMA, properties=None) -> None:
    """Drop and recreate ``table`` in the database, empty, with ``schema``."""
    empty = spark.createDataFrame([], schema)
    empty.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def jdbc_append(rows: DataFrame, url: str, table: str, properties=None) -> None:
    rows.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_scan(spark: SparkSession, url: str, table: str, properties=None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def with_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    """``rows`` tagged with their micro-batch, for at-least-once JDBC appends."""
    return rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))


DATABASE = "streakwise_landing"


def new_table(spark: SparkSession, name: str, database: str = DATABASE) -> str:
    """A table name for one run, so that a later run leaves earlier results alone.

    The database is created under the shared folder if it is missing.
    """
    ensure_database(spark, database, fresh_dir(spark, f"{database}.db"))
    return f"{database}.{name}_{uuid.uuid4().hex[:12]}"
