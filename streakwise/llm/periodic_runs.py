"""Finds stretches of words that repeat with a fixed period, and collapses them.

A run is a stretch of consecutive words in which words one period apart are
equal, with the smallest such period, long enough to count, and extended as far
as it goes on both sides. Generated and scraped texts hold such loops.

A run of period ``p`` covers a word on a grid whose spacing is about ``p``, and
enough words after it, so few places have to be compared for each period: over
all periods their number grows as ``n log n``. Where the first words at a grid
place and one period later agree, the run is extended both ways with queries
for the longest common extension (LCE) of two places:

* Only suffixes that start at places of a difference cover are sorted, by
  prefix doubling in steps of the cover's modulus.
* For any two places there is a shift below the modulus that takes both into
  the cover. The words before it are compared one by one; from there the answer
  is a minimum over neighbouring common prefixes, read from a sparse table.

Most texts have no grid place with equal words and need no sorting. Documents
are treated on their own, so nothing is shuffled.

Defined results: null and empty texts have no runs and an empty text. Rows are
neither dropped nor merged, and columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.llm.words import split_words, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3

# Every difference modulo 13 is one between two of these residues.
MODULUS = 13
COVER = (0, 1, 3, 9)

_FIRST_WORDS = 8  # words that agree from some grid place of every run
_PLACES = 1 << 20  # grid places compared at a time
_PAIRS = 1 << 16  # pairs extended at a time

_SHIFTS = np.array([next(a for a in COVER if (a + gap) % MODULUS in COVER) for gap in range(MODULUS)])

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


def common_extension(codes: np.ndarray) -> Extension:
    """A function of places ``i < j`` that tells how many words from there on are equal."""
    n = len(codes)
    padded = np.concatenate([codes, np.full(2 * MODULUS, -1, codes.dtype)])
    places = np.flatnonzero(np.isin(np.arange(n + 1) % MODULUS, COVER))
    number = np.full(n + 1, -1)
    number[places] = np.arange(len(places))
    blocks = padded[places[:, None] + np.arange(MODULUS)]

    order = np.lexsort(blocks.T[::-1])
    new = np.any(blocks[order][1:] != blocks[order][:-1], axis=1)
    rank = np.empty(len(places), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(new)])
    ranks, step = [rank], MODULUS
    while rank.max() < len(places) - 1:
        later = places + step
        following = np.where(later <= n, rank[number[np.minimum(later, n)]] + 1, 0)
        rank = np.unique(rank * (len(places) + 1) + following, return_inverse=True)[1]
        ranks.append(rank)
        step *= 2

    order = np.argsort(rank)
    one, other = places[order[:-1]], places[order[1:]]
    shared = np.zeros(len(one), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        known = ranks[level]
        same = known[number[one + shared]] == known[number[other + shared]]
        shared += np.where(same, MODULUS << level, 0)
    shared += (blocks[number[one + shared]] != blocks[number[other + shared]]).argmax(axis=1)

    lowest = [shared]
    while 2 << (len(lowest) - 1) <= len(shared):
        half = 1 << (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1][:-half], lowest[-1][half:]))

    def extension(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = (_SHIFTS[(j - i) % MODULUS] - i) % MODULUS
        near = np.arange(MODULUS)
        differ = (padded[i[:, None] + near] != padded[j[:, None] + near]) & (near < shift[:, None])
        found = differ.argmax(axis=1)
        on = np.flatnonzero(~differ.any(axis=1))
        ends = rank[number[i[on] + shift[on]]], rank[number[j[on] + shift[on]]]
        low, high = np.minimum(*ends), np.maximum(*ends)
        levels = np.frexp(high - low)[1] - 1
        least = np.empty(len(on), np.int64)
        for level in np.unique(levels):
            own = levels == level
            table = lowest[level]
            least[own] = np.minimum(table[low[own]], table[high[own] - (1 << level)])
        found[on] = shift[on] + least
        return found

    return extension


def grid_pairs(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, places, periods)``: grid places where the next words recur one period later.

    Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``; places
    count from the start of their text. Every run of a text holds such a place.
    """
    lengths = np.diff(offsets)
    longest = np.where(lengths >= LEAST_WORDS, lengths // LEAST_PERIODS, 0)
    rows = np.repeat(np.arange(len(lengths)), longest)
    periods = np.arange(len(rows)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    # A run's words that have an equal one a period later fill two grid steps but for one word.
    steps = np.maximum(((LEAST_PERIODS - 1) * periods + 1) // 2, (LEAST_WORDS - periods + 1) // 2)
    counts = np.maximum(lengths[rows] - periods - _FIRST_WORDS, -1) // steps + 1
    ends = np.cumsum(counts)
    found = []
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _PLACES, side="right")))
        own = np.repeat(np.arange(start, stop), counts[start:stop])
        places = (np.arange(len(own)) + done - (ends - counts)[own]) * steps[own]
        at = offsets[rows[own]] + places
        for word in range(_FIRST_WORDS):
            same = codes[at + word] == codes[at + word + periods[own]]
            own, places, at = own[same], places[same], at[same]
        found.append((rows[own], places, periods[own]))
        start = stop
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def runs_of(codes: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Rows of ``start, length, period``, in this order, of the runs through the given pairs of one text."""
    n = len(codes)
    after, before = common_extension(codes), common_extension(codes[::-1])
    found = []
    for at in range(0, len(places), _PAIRS):
        i, p = places[at : at + _PAIRS], periods[at : at + _PAIRS]
        right = after(i, i + p)
        left = np.zeros(len(i), np.int64)
        inner = i > 0
        left[inner] = before(n - i[inner] - p[inner], n - i[inner])
        length = left + p + right
        kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        found.append(np.unique(np.stack([i - left, length, p], axis=1)[kept], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is also found with multiples of its period; the smallest comes first.
    first = np.concatenate([[True], np.any(runs[1:, :2] != runs[:-1, :2], axis=1)])[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start: long, length: long, period: long>>, text string"


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: each text's runs by start, then period, and the text without their repetitions.

    ``start`` counts words from 0. Of each run the first period stays; the words
    left are joined by one space.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            rows, places, periods = grid_pairs(codes, offsets)
            order = np.argsort(rows, kind="stable")
            rows, places, periods = rows[order], places[order], periods[order]
            edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            change = np.zeros(len(codes) + 1, np.int64)
            found, counts = [np.zeros((0, 3), np.int64)], np.zeros(batch.num_rows, np.int64)
            for row in np.unique(rows):
                own = slice(edges[row], edges[row + 1])
                runs = runs_of(codes[offsets[row] : offsets[row + 1]], places[own], periods[own])
                np.add.at(change, offsets[row] + runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, offsets[row] + runs[:, 0] + runs[:, 1], -1)
                found.append(runs)
                counts[row] = len(runs)
            kept = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[offsets]
            texts = pc.binary_join(pa.LargeListArray.from_arrays(before, words.filter(pa.array(kept))), " ")
            values = np.concatenate(found)
            structs = pa.StructArray.from_arrays([pa.array(values[:, k]) for k in range(3)], fields=list(_RUN))
            edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            runs = pa.ListArray.from_arrays(edges, structs)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, texts], ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {_FOUND}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one that repeats most often, and digests of all runs and of the text left.

    Ties go to the first start, then to the shortest period.
    """

    def repeats_more(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return b.isNull() | (more > less) | ((more == less) & earlier)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.aggregate("runs", none, lambda best, run: F.when(repeats_more(run, best), run).otherwise(best))
    line = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    lines = F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), "")
    return find_runs(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
