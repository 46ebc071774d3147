"""Summary statistics of trip files that stay current as new files arrive.

Each new file is read once and reduced to one row for each numeric column:
count, mean, sum of squared deviations, smallest and largest value, and a
quantile sketch (KLL). Such rows can be merged, so the profile of all files so
far comes from the stored profile and the new file's rows; earlier files are not
read again. The profile after each file is kept.

Counts, means, deviations and extremes are exact. A quartile is a value of the
column whose rank is off by less than 0.2 % of the values in nearly all cases;
up to ``SKETCH_SIZE`` values it is exact.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions.numbers import nan_to_null
from streakwise.plans.csv_jobs import csv_trip_ingest
from streakwise.plans.trip_profile import NUMERIC_TRIP_COLUMNS
from streakwise.sources.versions import create_versions, write_version

SKETCH_SIZE = 4096
PROFILE_SCHEMA = (
    "file_name string, column_name string, n bigint, mean double, squares double, least double, most double, sketch binary"
)


def column_profiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row of mergeable statistics for each column; NaN counts as missing."""
    aggregates, rows = [], []
    for i, name in enumerate(columns):
        value = nan_to_null(F.col(name).cast("double"))
        parts = {
            "n": F.count(value),
            "mean": F.avg(value),
            "squares": F.var_pop(value) * F.count(value),
            "least": F.min(value),
            "most": F.max(value),
            "sketch": F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)),
        }
        aggregates += [part.alias(f"{key}{i}") for key, part in parts.items()]
        rows.append(F.struct(F.lit(name).alias("column_name"), *[F.col(f"{key}{i}").alias(key) for key in parts]))
    return df.agg(*aggregates).select(F.inline(F.array(*rows)))


def merged(one: DataFrame, other: DataFrame) -> DataFrame:
    """The profile of both tables' values together, column by column."""
    a, b = one.alias("a"), other.alias("b")
    n = F.col("a.n") + F.col("b.n")
    apart = F.col("b.mean") - F.col("a.mean")

    def either(both: Column, name: str) -> Column:
        return F.when(F.col("a.n") == 0, F.col(f"b.{name}")).when(F.col("b.n") == 0, F.col(f"a.{name}")).otherwise(both).alias(name)

    # The sketches are large for a table of few rows; a merge join does not send them through the driver.
    return a.hint("merge").join(b, "column_name").select(
        "column_name",
        n.alias("n"),
        either(F.col("a.mean") + apart * F.col("b.n") / n, "mean"),
        either(F.col("a.squares") + F.col("b.squares") + apart * apart * F.col("a.n") * F.col("b.n") / n, "squares"),
        F.least("a.least", "b.least").alias("least"),
        F.greatest("a.most", "b.most").alias("most"),
        either(F.kll_sketch_merge_double("a.sketch", "b.sketch"), "sketch"),
    )


def add_file(spark: SparkSession, store: str, file: str) -> None:
    """Bring the profile kept in the folder ``store`` up to date with a new trip file.

    A file that the profile already covers is not read again.
    """
    create_versions(spark, store, PROFILE_SCHEMA)
    name = unquote(os.path.basename(file))
    stored = spark.read.schema(f"{PROFILE_SCHEMA}, version bigint").parquet(store)
    covered = [(row.version, row.file_name) for row in stored.select("version", "file_name").distinct().collect()]
    if name in {file_name for _, file_name in covered}:
        return
    profile = column_profiles(csv_trip_ingest(spark, file), NUMERIC_TRIP_COLUMNS)
    latest = max((version for version, _ in covered), default=0)
    if latest:
        profile = merged(stored.where(F.col("version") == latest).drop("version", "file_name"), profile)
    write_version(profile.select(F.lit(name).alias("file_name"), "*"), store, latest + 1, kept=None)


def file_profiles(spark: SparkSession, store: str) -> DataFrame:
    """For each file and column, the statistics of that file and all earlier ones together."""
    quartiles = {
        name: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
        for name, share in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]
    }
    return spark.read.schema(PROFILE_SCHEMA).parquet(store).select(
        "file_name",
        "column_name",
        F.col("n").alias("count"),
        "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std"),
        F.col("least").alias("min"),
        *[value.alias(name) for name, value in quartiles.items()],
        F.col("most").alias("max"),
    )
