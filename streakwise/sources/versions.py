"""Small stored tables of which every change is a new version.

A version lies in a folder of its own, ``version=<number>``, so writing it again
after a failure replaces it, and readers never see half of one. Versions that a
run has written itself are removed once enough later ones exist; those of
earlier runs stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.sources.storage import exists, remove

VERSION = "version"
# A reader has this many changes' time to finish with a version.
KEPT_VERSIONS = 10

_written: dict[str, list[int]] = {}


def create_versions(spark: SparkSession, path: str, schema: str) -> None:
    """Make sure the versioned table's folder exists (an empty append creates it)."""
    spark.createDataFrame([], f"{schema}, {VERSION} bigint").write.mode("append").parquet(path)


def stored_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The latest stored version (below ``before`` if given), without its version column.

    Every micro-batch writes a version, so the previous one is read directly
    from its own folder; the whole table is scanned only when that folder is
    missing (the first batch, or a table read from outside the stream).
    """
    if before is not None and before > 0 and exists(spark, f"{path}/{VERSION}={before - 1}"):
        return spark.read.schema(schema).parquet(f"{path}/{VERSION}={before - 1}")
    stored = spark.read.schema(f"{schema}, {VERSION} bigint").parquet(path)
    if before is not None:
        stored = stored.where(F.col(VERSION) < before)
    latest = stored.agg(F.max(VERSION)).first()[0]
    if latest is None:
        return None
    return stored.where(F.col(VERSION) == latest).drop(VERSION)


def write_version(rows: DataFrame, path: str, number: int, kept: int | None = KEPT_VERSIONS) -> None:
    """Make ``rows`` version ``number``; of the versions written by this run, the last ``kept`` stay (None: all)."""
    (
        rows.withColumn(VERSION, F.lit(number).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(path)
    )
    if kept is None:
        return
    own = _written.setdefault(path, [])
    if number not in own:
        own.append(number)
    while len(own) > kept:
        remove(rows.sparkSession, f"{path}/{VERSION}={own.pop(0)}")
