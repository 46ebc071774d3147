"""Table profiling: shape, schema report, preview and summary statistics.

Summary statistics are one global aggregation over all requested columns
(partial aggregates per task, one small merge), unpivoted to a row per column.
Exact quartiles interpolate linearly at position ``p * (n - 1)`` of the sorted
values; they come from counts of distinct values sorted by range, so no task
holds them all. ``describe_approx`` uses ``percentile_approx`` instead, a
bounded-memory sketch that needs no sort.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions.numbers import nan_to_null
from streakwise.session import shared_root

DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)
QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: the rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (bigint) and ``column_count`` (int)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def column_types(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (from 1), ``column_name``, ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def preview(df: DataFrame, n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of ``df`` (or of ``columns``), values unchanged."""
    return (df.select(*columns) if columns else df).limit(n)


def _stats(df: DataFrame, columns: Sequence[str], quartiles: Callable[[Column], Column]) -> DataFrame:
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        q = quartiles(v)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            q.alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("count"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"std{i}").alias("std"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"q{i}")[0].cast("double").alias("p25"),
                    F.col(f"q{i}")[1].cast("double").alias("p50"),
                    F.col(f"q{i}")[2].cast("double").alias("p75"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(per_column)


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, p25, p50, p75`` by linear interpolation; NaN counts as missing.

    Values are counted, the counts sorted by range, and running totals tell
    which value holds each position. A task sees one range of values at a time.
    """
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is set
    each = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns]
    counts = df.select(F.inline(F.array(*each))).where("v IS NOT NULL").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.orderBy("column_name", "v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    parts = ranged.groupBy("column_name", "_part").agg(F.sum("n").alias("_sum"))
    by_column = Window.partitionBy("column_name")
    offsets = parts.select(
        "column_name",
        "_part",
        F.coalesce(F.sum("_sum").over(by_column.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_sum").over(by_column).alias("_total"),
    )
    within = Window.partitionBy("column_name", "_part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.sum("n").over(within)
    placed = ranged.join(offsets, ["column_name", "_part"]).select("column_name", "v", "_total", "n", end.alias("_end"))

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_end")) & (position >= F.col("_end") - F.col("n")), F.col("v")))

    quartiles = []
    for name, p in zip(("p25", "p50", "p75"), QUARTILES, strict=True):
        at = F.lit(p) * (F.col("_total") - 1)
        share = F.max(at - F.floor(at))
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        quartiles.append(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(name))
    return placed.groupBy("column_name").agg(*quartiles)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max.

    NaN counts as missing; statistics over no values are null, and the
    standard deviation of a single value is null.
    """
    rest = _stats(df, columns, lambda v: F.array(F.min(v), F.min(v), F.min(v)))
    exact = exact_quartiles(df, columns)
    return rest.drop("p25", "p50", "p75").join(exact, "column_name", "left").select(*rest.columns)


def describe_approx(df: DataFrame, columns: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``describe``, with quartiles from ``percentile_approx``.

    Each quartile is a value of the column whose rank is within
    ``n / accuracy`` of ``p * n``; memory per column is bounded by the
    accuracy, not by the number of distinct values.
    """
    return _stats(
        df, columns, lambda v: F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
    )
