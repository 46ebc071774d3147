"""Running maxima over an ordered table, computed in parallel.

A window over the whole table would put all rows into one task. Here the rows
are cut into ranges of the order, and the maximum of each range is carried over
to all later ones; within a range an ordinary window does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakwise.session import shared_root


def max_before(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Every row plus ``name``: the greatest ``value_col`` among rows with a strictly smaller ``order_col``.

    ``order_col`` holds whole numbers. Equal ones do not see each other, and
    rows where it is null neither see others nor are seen. The ranges are stored
    with ``checkpoint()``, so that they stay the same in both passes. Rows with
    equal ``order_col`` share a task: combine repeated rows first if many can be equal.
    """
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ranges = df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    seen = F.when(F.col(order_col).isNotNull(), F.col(value_col))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range, so the window over them and the broadcast are small
    carried = ranges.groupBy("_range").agg(F.max(seen).alias("_top")).select("_range", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    found = F.greatest("_carried", F.max(seen).over(within))
    return ranges.join(F.broadcast(carried), "_range").select(
        *df.columns, F.when(F.col(order_col).isNotNull(), found).alias(name)
    )
