"""Ranking operators: global row numbers, top-k and the best row per key.

``Window.orderBy`` without a partition moves every row into a single task, so
a full ranking is built differently here:

1. Range-partition the rows on the sort key and sort each partition
   (``orderBy``); partition ``p`` then holds a contiguous slice of the order.
2. Tag each row with its partition and ``monotonically_increasing_id``, whose
   lower 33 bits count rows within the partition, and store the result with
   ``checkpoint()`` so the ranges and ids cannot change between uses.
3. Count rows per partition (one row per partition), turn the counts into
   offsets, and broadcast them: the offsets table has exactly one row per
   partition, so its size is bounded by the partition count.

The rank is ``offset[p] + position in p + 1``: 1..n without gaps or repeats,
provided the order is total (callers pass a full tie-break).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.session import shared_root

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Append ``rank_col`` (bigint, from 1) numbering rows in ``order``."""
    spark = df.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder is set
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + local + F.lit(1)).cast("bigint").alias(rank_col),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    its own best ``k`` rows and only those are merged, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def best_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """For each key, the row that is greatest by ``preference`` (compared in order).

    This is a ``max`` over a struct, an ordinary aggregation, so a hot key is
    reduced map-side before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[p.alias(f"_pref{i}") for i, p in enumerate(preference)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in others])
