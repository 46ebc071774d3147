"""A count-min sketch over all documents that tells which hashes may occur twice.

Each task counts its hashes in the cells of a few rows; tasks' counts are added
cell by cell. As several hashes can share a cell, the smallest of a hash's
cells is never below its true count: a hash whose estimate is one occurs once.
Only "none, one, more" is needed, so a cell is two bits while counting and one
bit in the result. Its size is bounded (``MAX_BITS``). Of more hashes than the
cells can tell apart, only the lowest are counted, and the others are taken for
repeated; this costs later steps work but loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.session import write_table
from streakwise.sources.storage import remove

ROWS = 2
MIN_BITS, MAX_BITS = 16, 28  # of a row's number of cells
LOAD = 2  # hashes counted for each cell at most; with more, hardly any would be told to occur once

_BUFFER = 3_000_000  # hashes a task sorts at a time
_CHUNK_BITS = 16
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * _FACTORS[row]) >> np.uint64(64 - bits)).astype(np.uint32)


def _encoded(cells: np.ndarray) -> bytes:
    """Sorted cells as gaps of a byte each; 255 adds to the gap that follows."""
    gaps = np.diff(cells, prepend=np.uint32(0)).astype(np.int64)
    ends = np.cumsum(gaps // 255 + 1) - 1
    coded = np.full(ends[-1] + 1, 255, np.uint8)
    coded[ends] = gaps % 255
    return coded.tobytes()


def _decoded(coded: bytes) -> np.ndarray:
    steps = np.frombuffer(coded, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def may_repeat(sketch: tuple[np.ndarray, np.uint64], hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is estimated to occur twice or more; those above the highest counted one may."""
    planes, highest = sketch
    bits = (planes.shape[1] * 8).bit_length() - 1
    found = np.ones(len(hashes), bool)
    for row, plane in enumerate(planes):
        cells = _cells(hashes, row, bits)
        found &= (plane[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 == 1
    return found | (hashes > highest)


def sketch_repeats(
    docs: DataFrame, hashes_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
) -> Broadcast[tuple[np.ndarray, np.uint64]]:
    """The sketch of what ``hashes_of`` finds in the ``text`` of ``docs``, for ``may_repeat``."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, (characters // 2).bit_length()))
    chunk_bits = min(bits, _CHUNK_BITS + max(0, bits - 24))
    words = max(1, characters // 6)
    highest = np.uint64(min(1, LOAD * 2**bits / words) * (2**64 - 2**11))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate(buffer)
            for row in range(ROWS):
                cells = np.sort(_cells(hashes, row, bits))
                more = np.zeros(len(cells), bool)
                more[2:] = cells[2:] == cells[:-2]
                cells = cells[~more]
                chunks, starts = np.unique(cells >> np.uint32(chunk_bits), return_index=True)
                parts = [_encoded(own) for own in np.split(cells & np.uint32((1 << chunk_bits) - 1), starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks.astype(np.int64) * ROWS + row), pa.array(parts, pa.binary())], ["part", "cells"]
                )

        buffer, size = [], 0
        for hashes in hashes_of(batches):
            hashes = hashes[hashes <= highest]
            buffer.append(hashes)
            size += len(hashes)
            if size >= _BUFFER:
                yield from counted(buffer)
                buffer, size = [], 0
        if size:
            yield from counted(buffer)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros(1 << chunk_bits, bool), np.zeros(1 << chunk_bits, bool)
        for batch in batches:
            for coded in batch.column("cells").to_pylist():
                cells = _decoded(coded)
                more[cells[once[cells]]] = True
                more[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        packed = np.packbits(more, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([packed], pa.binary())], ["part", "bits"])

    parts = docs.select("text").mapInArrow(count, "part long, cells binary")
    planes = np.zeros((ROWS, (1 << bits) // 8), np.uint8)
    width = (1 << chunk_bits) // 8
    merged, folder = write_table(parts.groupBy("part").applyInArrow(merge, "part long, bits binary"), "sketch")
    for row in merged.toLocalIterator():
        at = row.part // ROWS * width
        planes[row.part % ROWS, at : at + width] = np.frombuffer(row.bits, np.uint8)
    remove(docs.sparkSession, folder)
    return docs.sparkSession.sparkContext.broadcast((planes, highest))
