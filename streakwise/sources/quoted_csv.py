"""Headed CSV files whose quoted fields may hold line breaks, read in parallel.

A record ends at a line break outside quotes, so whether a line starts a record
depends on how many quotes come before it in its file. Spark can read such files
in one task each only (``multiLine``). Here they are read as lines, in as many
splits as Spark likes:

1. Each task counts the quotes before each line of a split, and how many lines so
   far would start a record if the split began outside quotes. The lines are
   stored with ``checkpoint()``, so that the splits stay the same below.
2. The quotes of earlier splits are carried over to the later ones of their file
   (one row for each split). Now it is known which lines start records, and how
   many records come before.
3. A line that is a whole record stays where it is. Only the lines of longer
   records are brought together.

Quotes must occur in quoted fields only, doubled where they are part of the text.
Nothing inside quotes is changed, and an empty field is null. A record must fit
in memory; one quote too many makes the rest of a file a single record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.session import shared_root

# A field with the comma before it. The possessive forms match long texts without recursion.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

_COUNTED = "file_path string, block_start long, line string, place long, quotes long, inside boolean, outside_lines long"


def count_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line, counted from the start of its split: its place, the parity of quotes before it, and starts so far."""
    split, place, before, outside = None, 0, 0, 0
    for batch in batches:
        quotes = pc.count_substring(pc.fill_null(batch.column("line"), ""), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        keys = list(zip(batch.column("file_path").to_pylist(), batch.column("block_start").to_pylist(), strict=True))
        edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
        columns: list[list[np.ndarray]] = [[], [], []]
        for start, stop in zip(edges, edges[1:], strict=False):
            if keys[start] != split:
                split, place, before, outside = keys[start], 0, 0, 0
            own = quotes[start:stop]
            odd = (before + np.cumsum(own) - own) % 2 == 1
            starts = outside + np.cumsum(~odd)
            for column, values in zip(columns, (place + np.arange(1, stop - start + 1), odd, starts), strict=True):
                column.append(values)
            place, before, outside = place + stop - start, before + int(own.sum()), int(starts[-1])
        if len(keys):
            places, inside, outside_lines = (pa.array(np.concatenate(column)) for column in columns)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, places, pa.array(quotes), inside, outside_lines],
                [*batch.schema.names, "place", "quotes", "inside", "outside_lines"],
            )


def read_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``file_path, record_no, record``: the text of every record; number 0 is its file's header."""
    shared_root(spark)  # makes sure a checkpoint folder is set
    scanned = spark.read.text(path if isinstance(path, str) else list(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line")
    )
    lines = scanned.mapInArrow(count_quotes, _COUNTED).checkpoint(eager=True)

    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "block_start").agg(
        F.sum("quotes").alias("split_quotes"), F.max("place").alias("lines"), F.max("outside_lines").alias("outside")
    )
    splits = splits.withColumn("begins_inside", F.coalesce(F.sum("split_quotes").over(in_file), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("begins_inside"), F.col("lines") - F.col("outside")).otherwise(F.col("outside"))
    splits = splits.select(
        "file_path", "block_start", "begins_inside", F.coalesce(F.sum(starts).over(in_file), F.lit(0)).alias("records_before")
    )

    starts = F.when(F.col("begins_inside"), F.col("place") - F.col("outside_lines")).otherwise(F.col("outside_lines"))
    numbered = lines.join(splits, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("records_before") + starts - 1).alias("record_no"),
        "block_start",
        "place",
        "line",
        ((F.col("inside") == F.col("begins_inside")) & (F.col("quotes") % 2 == 0)).alias("whole"),
    )
    parts = F.array_sort(F.collect_list(F.struct("block_start", "place", "line")))
    longer = numbered.where(~F.col("whole")).groupBy("file_path", "record_no").agg(parts.alias("parts"))
    whole = numbered.where("whole").select("file_path", "record_no", F.col("line").alias("record"))
    return whole.unionByName(longer.select("file_path", "record_no", F.array_join("parts.line", "\n").alias("record")))


def split_record(record: Column) -> Column:
    """The fields of a record as ``array<string>``, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(0))
    inner = F.transform(found, lambda field: F.substring(field, F.lit(2), F.length(field)))
    return F.transform(
        inner,
        lambda field: F.when(
            field.startswith('"'), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(field),
    )


def read_by_header(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The fields named ``columns`` of every record, as text.

    Names are matched with each file's own header; a column that a file lacks,
    an empty field and fields missing from a short record are null. Empty lines
    are no records.
    """
    # A carriage return before the line break belongs to the break.
    records = read_records(spark, path).withColumn("record", F.regexp_replace("record", "\r$", "")).where("record != ''")
    # a one-row generator keeps the split from being copied into every column
    split = records.select("file_path", "record_no", F.inline(F.array(F.struct(split_record(F.col("record")).alias("fields")))))
    names = split.where("record_no = 0").select("file_path", F.col("fields").alias("names"))
    found = split.where("record_no > 0").join(names, "file_path")

    def named(name: str) -> Column:
        value = F.get("fields", F.array_position("names", name).cast("int") - 1)
        return F.when(value != "", value).alias(name)

    return found.select(*[named(name) for name in columns])
