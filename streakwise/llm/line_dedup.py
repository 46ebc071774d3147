"""Line dedup: deletes runs of lines that an earlier document holds too.

A run is deleted if an earlier place holds the same lines in the same order and
they have ``min_words`` words together. So a heading with a blank line stays
however often it occurs, and a short line goes with the passage it belongs to.

Not every run needs a look. Each line of a run with enough words is in a
shortest such run within it: one that has too few words without its last line,
or without its first. A document has at most two of these for each line, and
the union of those that occur earlier is the union of all maximal repeated runs
with enough words, whatever their length.

Equal runs are summed up by the first of them before any shuffle, so a line
found in a third of the documents is no single task's work.

Defined results: lines are compared as they are; blank ones have no words. The
first copy stays (the one with the smallest id, then the first in its text).
Null and empty texts stay as they are. Rows with a null id come after all
others; rows with the same id and text are one document and not copies of each
other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.words import hash_words, mixed, rows_of, text_slices

MIN_WORDS = 5

_LAST = 2**63 - 1
_DOCUMENT = ["_id", "_key"]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def shortest_runs(offsets: np.ndarray, n_words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ends)`` of the runs of lines that have ``min_words`` words, but not without their last or first line."""
    before = np.concatenate([[0], np.cumsum(n_words)])
    rows, lines = rows_of(offsets), np.arange(len(n_words))
    ends = np.maximum(np.searchsorted(before, before[:-1] + min_words), lines + 1)
    starts = np.minimum(np.searchsorted(before, before[1:] - min_words, side="right") - 1, lines)
    forward, backward = ends <= offsets[rows + 1], starts >= offsets[rows]
    other = backward & ~(forward[starts] & (ends[starts] == lines + 1))
    return np.concatenate([lines[forward], starts[other]]), np.concatenate([ends[forward], lines[other] + 1])


def hash_runs(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of lines, given the hashes of all lines."""
    powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(lines), base, np.uint64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * powers(_BASE)[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64))[starts] + (ends - starts).astype(np.uint64))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``_id, _key, at, end``: runs of lines to delete, from ``at`` to before ``end``; ``docs`` has ``_id, _key, text``."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            split = pc.split_pattern(batch.column("text"), "\n")
            offsets, lines = split.offsets.to_numpy().astype(np.int64), split.flatten()
            n_words = pc.count_substring_regex(lines, "[^ \t-\r]+").to_numpy().astype(np.int64)
            starts, ends = shortest_runs(offsets, n_words, min_words)
            rows = rows_of(offsets)[starts]
            names = hash_runs(hash_words(lines), starts, ends).view(np.int64)
            own = [batch.column(name).take(pa.array(rows)) for name in _DOCUMENT]
            places = [pa.array((values - offsets[rows]).astype(np.int32)) for values in (starts, ends)]
            yield pa.RecordBatch.from_arrays([*own, *places, pa.array(names)], [*_DOCUMENT, "at", "end", "name"])

    texts = docs.where("text is not null").select(*_DOCUMENT, "text")
    runs = texts.mapInArrow(find, "_id long, _key long, at int, end int, name long")
    here = F.struct(*_DOCUMENT, "at")
    first = runs.groupBy("name").agg(F.min(here).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return runs.join(first, "name").where(F.col("_first") < here).select(*_DOCUMENT, "at", "end")


def _covered(runs: pa.Array) -> pa.Array:
    """The lines in each list of runs, a run being ``at * 2**32 + end``."""
    found = []
    for own in runs:
        starts, ends = np.divmod(own.values.to_numpy(), 2**32) if own.is_valid else (np.zeros(0, np.int64),) * 2
        size = int(ends.max(initial=0)) + 1
        depth = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))
        found.append(np.flatnonzero(depth).astype(np.int32))
    return pa.array(found, pa.list_(pa.int32()))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with what is left of ``text``, plus ``n_lines`` and ``n_removed``."""
    keyed = docs.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_key": F.xxhash64("text")}
    )
    run = F.col("at").cast("long") * F.lit(2**32) + F.col("end")
    runs = repeated_runs(keyed, min_words).groupBy(*_DOCUMENT).agg(F.collect_set(run).alias("_runs"))
    covered = F.arrow_udf(_covered, "array<int>")
    cuts = runs.select(*_DOCUMENT, covered("_runs").alias("_cut"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), "_cut")
    joined = keyed.join(cuts, _DOCUMENT, "left").withColumn("_split", F.split("text", "\n"))
    return joined.select(
        *[F.col(name) for name in docs.columns if name not in ("text", "n_lines", "n_removed")],
        F.when(F.col("_cut").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda at: F.get("_split", at)), "\n"))
        .alias("text"),
        F.coalesce(F.size("_split"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_cut"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once lines repeated from earlier documents are deleted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
