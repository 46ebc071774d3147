"""Substring dedup: removes passages that a document with a smaller id holds too.

A passage is found by its windows of a fixed number of words. A count-min
sketch of all windows (``repeat_sketch``) comes first; a second pass takes only
the windows estimated to be repeated and groups them by their exact hash. The
sketch never underestimates, so no repeated window is lost.

The second pass moves columns, not rows: a task sends each bucket of the hash
range one list of windows. Of a window that one task finds in several
documents only the first has to be compared with those of other tasks. The
others are copies already and go to a bucket by document, so a passage that fills
the corpus meets in its own bucket only once each time a task sends its windows.

Windows are compared by 64-bit hashes: among a billion distinct windows two
share a hash with a probability of 3 %.

Defined results: null and empty texts, and texts shorter than a window, stay as
they are (null gives no words). Rows with a null id come after all others and
are not compared with each other; nor are rows that share an id. Words are
joined by one space in the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.repeat_sketch import may_repeat, sketch_repeats
from streakwise.llm.words import hash_words, mixed, rows_of, split_words, text_slices, windows

WINDOW = 13

_FLUSH = 1_000_000  # windows a task keeps before it sends them
_PER_BUCKET = 8_000_000  # characters of text for each bucket of the hash range
_LAST = 2**63 - 1

_FOUND = "bucket int, ids binary, keys binary, starts binary, hashes binary"
_PACKED = "share int, ids binary, keys binary, counts binary, starts binary"
_REMOVED = "_id long, _key long, starts binary"


def _buckets(docs: DataFrame) -> int:
    return 32 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // _PER_BUCKET


def _dealt(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _by_share(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, shares: int) -> pa.RecordBatch:
    """One row for each share of the documents: its documents, how many starts each has, and these starts."""
    target = _dealt(mixed(ids.view(np.uint64) + keys.view(np.uint64)), shares)
    order = np.lexsort((starts, keys, ids, target))
    ids, keys, starts, target = (values[order] for values in (ids, keys, starts, target))
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]))
    full, first = np.unique(target[new], return_index=True)
    ends = np.append(new, len(ids))
    documents = (ids[new], keys[new], np.diff(ends).astype(np.int32))
    lists = [[own.tobytes() for own in np.split(values, first[1:])] for values in documents]
    lists.append([own.tobytes() for own in np.split(starts, ends[first[1:]])])
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), *(pa.array(own, pa.binary()) for own in lists)],
        ["share", "ids", "keys", "counts", "starts"],
    )


def _by_document(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row for each document, with its starts."""
    order = np.lexsort((keys, ids))
    ids, keys, starts = ids[order], keys[order], starts[order]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]))
    lists = [own.tobytes() for own in np.split(starts, new[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[new]), pa.array(keys[new]), pa.array(lists, pa.binary())], ["_id", "_key", "starts"]
    )


def find_repeated(docs: DataFrame, size: int = WINDOW, buckets: int | None = None) -> DataFrame:
    """The windows of ``docs`` that may be repeated, as lists for each bucket; those of settled copies have no ``hashes``."""

    def window_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            yield windows(hash_words(words), offsets, size)[0]

    sketch = sketch_repeats(docs, window_hashes)
    buckets = buckets or _buckets(docs)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            hashes, ids, keys, starts = (np.concatenate(own) for own in zip(*found, strict=True))
            order = np.lexsort((ids, hashes))
            new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
            copies = np.zeros(len(ids), bool)
            copies[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
            # Within a bucket, windows stay in document order, which packs well.
            dealt = np.where(copies, mixed(ids.view(np.uint64) + keys.view(np.uint64)), hashes)
            target = _dealt(dealt, buckets)
            order = np.argsort(target, kind="stable")
            hashes, ids, keys, starts, target, copies = (v[order] for v in (hashes, ids, keys, starts, target, copies))
            for settled in (False, True):
                own = copies == settled
                edges = np.searchsorted(target[own], np.arange(buckets + 1))
                columns = [values[own] for values in (ids, keys, starts, hashes)]
                full = np.flatnonzero(np.diff(edges))
                cut = [[values[edges[b] : edges[b + 1]].tobytes() for b in full] for values in columns]
                if settled:
                    cut[3] = [None] * len(full)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), *(pa.array(values, pa.binary()) for values in cut)],
                    ["bucket", "ids", "keys", "starts", "hashes"],
                )

        planes, found, count = sketch.value, [], 0
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            hashes, starts = windows(hash_words(words), offsets, size)
            some = may_repeat(planes, hashes)
            hashes, starts = hashes[some], starts[some]
            rows = np.searchsorted(offsets, starts, side="right") - 1
            ids, keys = (batch.column(name).to_numpy()[rows] for name in ("_id", "_key"))
            found.append((hashes, ids, keys, (starts - offsets[rows]).astype(np.int32)))
            count += len(hashes)
            if count >= _FLUSH:
                yield from sent(found)
                found, count = [], 0
        if count:
            yield from sent(found)

    return docs.mapInArrow(find, _FOUND)


def repeated_starts(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``_id, _key, starts``: where windows start that a smaller ``_id`` holds too.

    ``docs`` has ``_id``, ``_key`` (a hash of the text) and ``text``; ``starts``
    are 4-byte word positions. A document has one row, or none.

    The windows of a document are compared in many buckets. Each bucket sends what
    it finds as one list for a share of the documents, not as a row for each
    document, of which there would be more with every bucket.
    """
    buckets = _buckets(docs)
    shares = (buckets + 32) // 2

    def compare(group: pa.Table) -> pa.Table:
        settled = pc.is_null(group["hashes"])
        removed = []
        for copies in (True, False):
            own = group.filter(settled if copies else pc.invert(settled))
            if not own.num_rows:
                continue
            ids, keys, starts = (
                np.frombuffer(b"".join(own[name].to_pylist()), kind)
                for name, kind in (("ids", np.int64), ("keys", np.int64), ("starts", np.int32))
            )
            if not copies:
                hashes = np.frombuffer(b"".join(own["hashes"].to_pylist()), np.uint64)
                order = np.lexsort((ids, hashes))
                new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
                later = order[ids[order] > ids[order][new][np.cumsum(new) - 1]]
                ids, keys, starts = ids[later], keys[later], starts[later]
            if len(ids):
                removed.append((ids, keys, starts))
        removed = [np.concatenate(own) for own in zip(*removed, strict=True)]
        schema = pa.schema([("share", pa.int32()), *((name, pa.binary()) for name in ("ids", "keys", "counts", "starts"))])
        return pa.Table.from_batches([_by_share(*removed, shares)] if removed else [], schema)

    def gather(group: pa.Table) -> pa.Table:
        ids, keys, counts, starts = (
            np.frombuffer(b"".join(group[name].to_pylist()), kind)
            for name, kind in (("ids", np.int64), ("keys", np.int64), ("counts", np.int32), ("starts", np.int32))
        )
        return pa.Table.from_batches([_by_document(np.repeat(ids, counts), np.repeat(keys, counts), starts)])

    packed = find_repeated(docs, size, buckets).groupBy("bucket").applyInArrow(compare, _PACKED)
    return packed.groupBy("share").applyInArrow(gather, _REMOVED)


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document with the words left to it."""
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_id"),
        F.xxhash64("text").alias("_key"),
        "text",
    )
    lists = repeated_starts(keyed.select("_id", "_key", "text"), size)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            change = np.zeros(len(words) + 1, np.int64)
            for row, own in enumerate(batch.column("starts").to_pylist()):
                if own:
                    starts = np.unique(np.frombuffer(own, np.int32)) + offsets[row]
                    change[starts] += 1
                    np.subtract.at(change, starts + size, 1)
            kept = np.cumsum(change)[:-1] == 0
            n_kept = np.bincount(rows_of(offsets)[kept], minlength=batch.num_rows)
            left, at, texts = words.filter(pa.array(kept)).to_pylist(), 0, []
            for own in n_kept:
                texts.append(" ".join(left[at : at + own]))
                at += own
            n_words = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_words - n_kept), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(lists, ["_id", "_key"], "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
