"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark keeps what a job shuffled until the driver's memory is next cleaned up, which can be long after.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sessions are computed on wall-clock times. Spark's TIMESTAMP type is
# interpreted in the session time zone, so every job runs in UTC: a
# TIMESTAMP_NTZ value then converts to TIMESTAMP without shifting.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so wall-clock times do not shift."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``), which every executor can reach.
    Only when nothing is configured, as in a local test session, a fresh
    local folder is created and registered as the checkpoint folder; a session
    on a cluster gets an error, as its executors would not see that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="streakwise-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run's data."""
    return f"{shared_root(spark)}/streakwise/{label}-{uuid.uuid4().hex[:12]}"


def write_table(rows: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``rows`` from a Parquet copy in a new folder under the shared root, and that folder.

    What Spark shuffled to compute them is removed as soon as they are written.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, label)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(folder), folder
