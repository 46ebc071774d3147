"""Benchmark decontamination: finds test items copied into training documents.

All word n-grams of the items serve as seeds, common phrases included: of an
edited copy only a few n-grams may be left, and any of them can be common. One
pass finds the seeds in the documents and aligns the passages around them with
the items by the Smith-Waterman method, which scores copies with words changed,
left out or put in. A passage that shares too few words with an item to reach
the least score is dropped before that, so chance matches of phrases cost
little and no copy is lost by it.

The items are the query set: they are compared with all documents in blocks of
bounded size, each of which is sent to the tasks.

Defined results: words are compared in lower case (A-Z). Items with fewer words
than a seed are found by all their words. Items without words match nothing, as
do null and empty texts. Rows with equal ids or texts are reported alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.words import hash_words, mixed, rows_of, split_words, text_slices, windows

SEED_WORDS = 3
LEAST_SCORE = 0.5  # of the score of an exact copy

BLOCK_WORDS = 2_000_000  # of items compared at a time

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_ALIGNED_CELLS = 4_000_000  # of alignment rows held at a time


def item_grams(items: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(word hashes, offsets, n-gram hashes, items, places)`` of the items' texts."""
    offsets, words = split_words(items["text"].combine_chunks(), lower=True)
    hashes = hash_words(words)
    grams, starts = windows(hashes, offsets, SEED_WORDS)
    own = np.searchsorted(offsets, starts, side="right") - 1
    short = []
    for length in range(1, SEED_WORDS):
        found, at = windows(hashes, offsets, length)
        rows = np.searchsorted(offsets, at, side="right") - 1
        whole = np.diff(offsets)[rows] == length
        short.append((found[whole], at[whole], rows[whole]))
    grams, starts, own = (np.concatenate(values) for values in zip((grams, starts, own), *short, strict=True))
    return hashes, offsets, grams, own, starts - offsets[own]


def shared_words(known: np.ndarray, items: np.ndarray, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many of the words from ``begin`` to ``end`` each item holds too; ``known`` has the ``item_words``, in order."""
    sizes = end - begin
    rows = np.repeat(np.arange(len(items)), sizes)
    places = np.arange(len(rows)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    wanted = item_words(items[rows], hashes[places])
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.bincount(rows[known[at] == wanted], minlength=len(items))


def item_words(items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each pair of an item's number and a word."""
    return mixed(hashes + mixed(items.astype(np.uint64) + np.uint64(1)))


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item against its passage, relative to an exact copy."""
    width, length = max(map(len, passages)), max(map(len, items))
    own = np.zeros((len(items), length), np.uint64)
    other = np.ones((len(items), width), np.uint64)
    for row, (item, passage) in enumerate(zip(items, passages, strict=True)):
        own[row, : len(item)], other[row, : len(passage)] = item, passage
    steps = -_GAP * np.arange(width + 1, dtype=np.int32)
    before, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for at in range(length):
        here = np.zeros_like(before)
        same = own[:, at : at + 1] == other
        here[:, 1:] = np.maximum(before[:, :-1] + np.where(same, _MATCH, _MISMATCH), before[:, 1:] + _GAP)
        # A gap within the item costs the same for each word, so the best start of one is a running maximum.
        here = np.maximum(np.maximum.accumulate(here + steps, axis=1) - steps, 0)
        best = np.maximum(best, here.max(axis=1))
        before = here
    return best / (_MATCH * np.array([len(item) for item in items]))


def _grams_of(batch: pa.RecordBatch, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    offsets, words = split_words(batch.column("text"), lower=True)
    hashes = hash_words(words)
    grams, starts = (np.concatenate(v) for v in zip(*(windows(hashes, offsets, n) for n in lengths), strict=True))
    return offsets, hashes, grams, starts


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id, item_id, score``: each pair of a document (``doc_id, text``) and an item (``item_id, text``) it holds."""
    words = items.agg(F.sum(F.regexp_count("text", F.lit("[^ \t-\r]+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {items.schema['item_id'].dataType.simpleString()}, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        table = own.where("text is not null").toArrow()
        if table.num_rows and sum(map(len, table["text"].to_pylist())):
            found = found.union(_find_block(docs.select("doc_id", "text"), table, least, schema))
    return found


def _find_block(docs: DataFrame, items: pa.Table, least: float, schema: str) -> DataFrame:
    own_words, item_offsets, grams, owners, places = item_grams(items)
    sizes = np.diff(item_offsets)
    lengths = sorted({int(min(size, SEED_WORDS)) for size in sizes if size})
    known = np.unique(item_words(rows_of(item_offsets), own_words))
    order = np.argsort(grams, kind="stable")
    seeds, seed_items, seed_places = grams[order], owners[order], places[order]
    ids = items["item_id"].combine_chunks()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, hashes, found, starts = _grams_of(batch, lengths)
            first, last = (np.searchsorted(seeds, found, side=side) for side in ("left", "right"))
            hit = np.flatnonzero(last > first)
            if not len(hit):
                continue
            # A document's n-gram can be a seed of several items.
            times = (last - first)[hit]
            which = np.repeat(first[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            starts = np.repeat(starts[hit], times)
            rows = np.searchsorted(offsets, starts, side="right") - 1
            owner = seed_items[which]
            slack = sizes[owner] // 4 + 2
            begin = starts - seed_places[which] - slack
            # Seeds that put an item at nearly the same place ask for one alignment.
            asked = np.unique(np.stack([rows, owner, begin // slack * slack]), axis=1)
            begin = np.maximum(asked[2], offsets[asked[0]])
            end = np.minimum(asked[2] + sizes[asked[1]] + 3 * (sizes[asked[1]] // 4 + 2), offsets[asked[0] + 1])
            scores = np.zeros(asked.shape[1])
            by_size = np.argsort(end - begin)
            at = 0
            while at < len(by_size):
                widest = int((end - begin)[by_size[at]]) + 1
                part = by_size[at : at + max(1, _ALIGNED_CELLS // (4 * widest))]
                at += len(part)
                # Only shared words add to a score, so it is at most their share of the item.
                shared = shared_words(known, asked[1][part], hashes, begin[part], end[part])
                part = part[shared >= least * sizes[asked[1][part]]]
                if len(part):
                    scores[part] = align(
                        [own_words[item_offsets[i] : item_offsets[i + 1]] for i in asked[1][part]],
                        [hashes[b:e] for b, e in zip(begin[part], end[part], strict=True)],
                    )
            best = np.lexsort((-scores, asked[1], asked[0]))
            new = np.ones(len(best), bool)
            new[1:] = (np.diff(asked[0][best]) != 0) | (np.diff(asked[1][best]) != 0)
            best = best[new & (scores[best] >= least)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(asked[0][best])), ids.take(pa.array(asked[1][best])), pa.array(scores[best])],
                ["doc_id", "item_id", "score"],
            )

    return docs.mapInArrow(find, schema)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a copy of which benchmark item, edited copies included."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
