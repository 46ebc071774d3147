"""Publishing messages to a topic or a folder, with load metrics.

A message is one row with a ``value`` column (JSON text), sent without a key.
The target is either a Kafka topic (``TopicTarget``, needs the Spark Kafka
connector on the classpath) or a folder of text files with one message per
line (``FolderTarget``), which a streaming job can read as its topic.

Publishing is one distributed write: every task encodes and sends its own
rows, and Spark's commit protocol makes a folder write all-or-nothing. The
number of messages written is counted on the write itself with an
``Observation``, not by a second pass.

Sorted messages can be published in their order (``in_order``). A sorted
DataFrame consists of ranges, so a folder gets one file for each range, written
in parallel and dated in turn: a stream takes the files in the order of their
dates. A topic partition takes messages one after another only, so there the
stored ranges are sent in turn, one bounded task each.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streakwise.operators.ranking import global_row_number
from streakwise.session import fresh_dir
from streakwise.sources.storage import data_files, date_in_turn


@dataclass(frozen=True)
class FolderTarget:
    """Messages as text files, one per line, appended under ``path``."""

    path: str


@dataclass(frozen=True)
class TopicTarget:
    """A Kafka topic. ``options`` are extra ``kafka.*`` producer settings."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def writer_options(self) -> dict:
        # the trip producer's settings: 16 KB batches, 5 ms linger, gzip
        base = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
            "kafka.compression.type": "gzip",
            "kafka.batch.size": "16384",
            "kafka.linger.ms": "5",
        }
        base.update(self.options)
        return base


@dataclass(frozen=True)
class PublishResult:
    records_sent: int
    elapsed_seconds: float

    @property
    def records_per_second(self) -> float | None:
        return self.records_sent / self.elapsed_seconds if self.elapsed_seconds > 0 else None


def publish(messages: DataFrame, target: FolderTarget | TopicTarget, in_order: bool = False) -> PublishResult:
    """Write every message once; return how many were written and how long it took.

    With ``in_order`` the messages, which the caller has sorted, keep their
    order; on a topic they all go to partition 0.
    """
    observation = Observation("published")
    counted = messages.select("value").observe(observation, F.count(F.lit(1)).alias("records_sent"))
    started = time.perf_counter()
    if isinstance(target, FolderTarget):
        spark = messages.sparkSession
        earlier = set(data_files(spark, target.path)) if in_order else set()
        counted.write.mode("append").text(target.path)
        if in_order:
            date_in_turn(spark, [name for name in data_files(spark, target.path) if name not in earlier])
    elif in_order:
        _send_in_order(counted, target)
    else:
        counted.write.format("kafka").options(**target.writer_options()).save()
    elapsed = time.perf_counter() - started
    return PublishResult(int(observation.get["records_sent"]), elapsed)


def _send_in_order(messages: DataFrame, target: TopicTarget) -> None:
    spark, stored = messages.sparkSession, fresh_dir(messages.sparkSession, "sorted-messages")
    messages.withColumn("place", F.monotonically_increasing_id()).write.parquet(stored)
    for name in data_files(spark, stored):
        part = spark.read.parquet(name).coalesce(1).sortWithinPartitions("place")
        sent = part.select("value", F.lit(0).alias("partition"))
        sent.write.format("kafka").options(**target.writer_options()).save()


def read_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """``offset, value``: the messages of a folder, numbered from 0 in the order in which a stream takes them."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_modification_time").alias("written"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    order = [F.col(name) for name in ("written", "file_name", "block_start", "line")]
    return global_row_number(lines, order, "number").select((F.col("number") - 1).alias("offset"), "value")
