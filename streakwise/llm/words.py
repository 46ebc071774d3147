"""Words and word windows of Arrow text columns, computed a batch at a time.

A word is a run of characters other than space and the control characters
tab to carriage return. The functions run inside ``mapInArrow`` tasks and
handle a bounded slice of text at a time, so memory does not depend on how
many documents a partition holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """``(offsets, words)``: text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``.

    A null text has no words. ``lower`` turns A-Z into a-z and leaves every
    other character as it is.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(words), 0)
    if pc.all(full).as_py() is False:
        kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        offsets, words = kept[offsets], words.filter(full)
    return offsets, words


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word; each distinct word is hashed once."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word) for word in coded.dictionary.to_pylist()),
        np.uint64,
        len(coded.dictionary),
    )
    return hashes[coded.indices.to_numpy()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(window hashes, starts)`` of all runs of ``size`` words within one text.

    A start counts words from the beginning of the slice, so
    ``np.searchsorted(offsets, starts, "right") - 1`` gives the text.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for shift in range(size):
        rolled = rolled * _ODD + hashes[shift : shift + count]
    lengths = np.diff(offsets)
    inside = np.repeat(offsets[1:], lengths)[:count] - np.arange(count) >= size
    return mixed(rolled[inside]), np.flatnonzero(inside)


def window_hash(*words: np.ndarray) -> np.ndarray:
    """The hashes ``windows`` gives to windows whose first, second, ... words have these hashes."""
    rolled = np.zeros(len(words[0]), np.uint64)
    for own in words:
        rolled *= _ODD
        rolled += own
    return mixed(rolled)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
