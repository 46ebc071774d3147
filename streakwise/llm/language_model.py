"""Scores texts by a smoothed n-gram model, read as a weighted backoff automaton.

The states of the automaton are histories of up to two tokens. From a state,
an arc leads on for each token that followed this history often enough; its
weight is the token's log-probability. For any other token a failure arc leads
to the state of the shorter history, at the cost of the state's backoff weight.
A text is read once from left to right, and its score is the sum of weights on
the way. As histories are short, the tokens before a position tell its state,
so a whole slice of texts takes its steps at once.

The model grows with the corpus: every token is counted, and every n-gram that
occurs twice or more is an arc. Those of common tokens are all counted; of the
others, only those that may be repeated by a sketch (``repeat_sketch``), which
also tells what texts need to look up. Tasks hold the
most frequent arcs in memory. The rest stays in a table, where each n-gram has
the *correction* it makes to the weight of a way that does not know it.
Corrections add up, so what a text holds of the rest is joined to the table and
summed for each document. ``MOST_TOKENS`` and ``MOST_ARCS`` say only how much is
kept in memory; scores do not depend on them.

Probabilities are discounted counts: what the discount takes from known tokens
goes to a single unknown token, so that they sum to one for each history.

Defined results: tokens are words in lower case (A-Z), then one end, which null
and empty texts have too. With nothing to learn from every token is unknown and
has the log-probability 0. Repeated rows count as often as they occur in
training and in the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.repeat_sketch import may_repeat, sketch_repeats
from streakwise.llm.words import hash_words, mixed, split_words, text_slices, window_hash, windows
from streakwise.session import write_table
from streakwise.sources.storage import remove

MOST_TOKENS = 1 << 20
MOST_ARCS = 3 << 19
LEAST = 2  # occurrences of an n-gram that becomes an arc
ORDER = 3
SHARE = 1 << 20  # training tokens for each share of the n-grams, which a task holds at once

_END = np.uint64(0x2545F4914F6CDD1D)
_FLUSH = 2_000_000
_RANK_BITS = (MOST_TOKENS - 1).bit_length()  # three ranks fit in one number


class Arcs(NamedTuple):
    """N-grams in order of their hashes, with the weight of each and of failing after it."""

    keys: np.ndarray
    weight: np.ndarray
    backoff: np.ndarray
    starts: np.ndarray  # of the keys, for finding them


class Model(NamedTuple):
    tokens: int  # all training tokens
    distinct: int
    discount: float
    common: np.ndarray  # hashes of common tokens, in order
    counts: np.ndarray  # of the common tokens
    orders: list[Arcs]  # by length, from one token: the most frequent
    corrections: DataFrame  # key, n (of single tokens), weight: all tokens and n-grams
    repeated: Broadcast[np.ndarray]  # the sketch of n-grams


def token_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: each text as an end, its words and an end; the first end is only a history."""
    offsets, words = split_words(texts, lower=True)
    around = offsets + 2 * np.arange(len(offsets))
    tokens = np.full(around[-1], _END, np.uint64)
    inside = np.ones(around[-1], bool)
    inside[around[:-1]] = inside[around[1:] - 1] = False
    tokens[inside] = hash_words(words)
    return around, tokens


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where the sorted hashes with each of the possible first bits begin; so many bits that few hashes share them."""
    bits = max(1, len(keys).bit_length())
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def _found(keys: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(starts[wanted >> np.uint64(65 - len(starts).bit_length())], len(keys) - 1).astype(np.int64)
    left = np.flatnonzero(keys[at] < wanted)
    while len(left):
        left = left[at[left] < len(keys) - 1]
        at[left] += 1
        left = left[keys[at[left]] < wanted[left]]
    return at, keys[at] == wanted


def _packed(values: np.ndarray) -> bytes:
    """The bytes of all values, the lowest of each first, so that the zeros of small values lie together and compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(packed: Iterable[bytes], kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(own, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for own in packed]


def _gaps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=np.uint64(0))


def _shares(hashes: np.ndarray, shares: int) -> np.ndarray:
    """The share of each hash, of so many; greater hashes have no lower ones."""
    return ((hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)


def _split(shares: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The different values of the sorted ``shares``, and where each lies."""
    found, starts = np.unique(shares, return_index=True)
    return found, [slice(*own) for own in pairwise([*starts, len(shares)])]


def _summed(hashes: list[np.ndarray]) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["token", "n"])


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, n``: how often each token occurs in the ``text`` of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in text_slices(batches):
            offsets, tokens = token_sequence(batch.column("text"))
            found.append(np.delete(tokens, offsets[:-1]))
            size += len(found[-1])
            if size >= _FLUSH:
                yield _summed(found)
                found, size = [], 0
        if found:
            yield _summed(found)

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def most_frequent(table: DataFrame, most: int) -> pa.Table:
    """The rows of ``table`` with the greatest ``n``, ``most`` at most; rows with equal ``n`` stay or go together."""
    level = F.floor(F.log("n") / math.log(1.2))  # about a fifth apart
    sizes = table.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("level")).collect()
    fitting = [row.level for row, total in zip(sizes, np.cumsum([row["size"] for row in sizes])) if total <= most]
    return table.where(level >= fitting[-1] if fitting else F.lit(False)).toArrow()


def rank_tokens(counts: DataFrame) -> Broadcast[tuple[np.ndarray, np.ndarray]]:
    """The hashes of the most frequent tokens in order, and the rank of each by frequency."""
    frequent = most_frequent(counts, MOST_TOKENS)
    hashes, n = frequent["token"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    ranks = np.empty(len(n), np.uint32)
    ranks[np.argsort(-n, kind="stable")] = np.arange(len(n), dtype=np.uint32)
    order = np.argsort(hashes)
    return counts.sparkSession.sparkContext.broadcast((hashes[order], ranks[order]))


def count_ngrams(
    docs: DataFrame, repeated: Broadcast[np.ndarray], common: Broadcast[tuple[np.ndarray, np.ndarray]], shares: int
) -> DataFrame:
    """``length, key, history, shorter, n`` of each n-gram that occurs ``LEAST`` times or more.

    ``history`` is the n-gram without its last token, ``shorter`` the one without its first. ``common`` has the hashes
    of common tokens in order, and their ranks. An n-gram of these is counted as its ranks in one number, which takes
    a few bytes; of the others, those that may be repeated are counted with all their hashes.
    """
    bits, longest = np.uint64(_RANK_BITS), np.uint64(1 << 3 * _RANK_BITS)
    names = ["length", "key", "history", "shorter", "n"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(ranked: list[np.ndarray], others: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(ranked), return_counts=True)
            share = _shares(mixed(keys), shares).astype(np.uint16 if shares < 1 << 16 else np.int64)
            order = np.argsort(share, kind="stable")
            keys, counts = keys[order], counts[order].astype(np.uint32)
            found, places = _split(share[order])
            parts = [[_packed(_gaps(keys[own])) for own in places], [_packed(counts[own]) for own in places]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), *(pa.array(own, pa.binary()) for own in parts), pa.nulls(len(found), pa.binary())], columns
            )
            rows = np.concatenate(others)
            keys, first, counts = np.unique(rows[:, 1], return_index=True, return_counts=True)
            rows = np.column_stack([rows[first], counts.astype(np.uint64)])
            found, places = _split(_shares(keys, shares))
            none = pa.nulls(len(found), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), none, none, pa.array([rows[own].tobytes() for own in places], pa.binary())], columns
            )

        columns, ranked, others, size = ["share", "ranks", "counts", "others"], [], [], 0
        hashes, ranks = common.value
        places = _starts(hashes)
        for batch in text_slices(batches):
            offsets, tokens = token_sequence(batch.column("text"))
            at, known = _found(hashes, places, tokens)
            rank = ranks[at].astype(np.uint64) if len(ranks) else np.zeros(len(tokens), np.uint64)
            parts, likely = tokens, np.ones(len(tokens), bool)
            packed, all_known = rank, known
            for length in range(2, ORDER + 1):
                keys, starts = windows(tokens, offsets, length)
                ends = starts + length - 1
                is_ranked = all_known[ends - 1] & known[ends]
                longer, both = np.zeros(len(tokens), np.uint64), np.zeros(len(tokens), bool)
                longer[ends], both[ends] = packed[ends - 1] << bits | rank[ends], is_ranked
                own = longer[ends[is_ranked]]
                ranked.append(own | longest if length == ORDER else own)
                # An n-gram is no more frequent than its parts.
                new = likely[ends - 1] & likely[ends] & ~is_ranked
                new[new] = may_repeat(repeated.value, keys[new])
                others.append(
                    np.column_stack([np.full(new.sum(), length, np.uint64), keys[new], parts[ends[new] - 1], parts[ends[new]]])
                )
                size += len(own) + 4 * len(others[-1])
                parts, likely = np.zeros(len(tokens), np.uint64), np.zeros(len(tokens), bool)
                parts[ends], likely[ends] = keys, new | is_ranked
                packed, all_known = longer, both
            if size >= _FLUSH:
                yield from counted(ranked, others)
                ranked, others, size = [], [], 0
        if ranked:
            yield from counted(ranked, others)

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated_rows(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(keys)
            keys = keys[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sums = np.add.reduceat(counts[order].astype(np.int64), starts)
            return order[starts[sums >= LEAST]], sums[sums >= LEAST]

        def rows(length: np.ndarray, hashes: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
            kept = [pa.array(length.astype(np.int32)), *(pa.array(own.view(np.int64)) for own in hashes), pa.array(n)]
            return pa.RecordBatch.from_arrays(kept, names)

        ranks, counts, others = [], [], []
        for batch in batches:
            ranks += [np.cumsum(own, dtype=np.uint64) for own in _unpacked(batch.column("ranks").drop_null().to_pylist(), np.uint64)]
            counts += _unpacked(batch.column("counts").drop_null().to_pylist(), np.uint32)
            others += [np.frombuffer(own, np.uint64).reshape(-1, 5) for own in batch.column("others").drop_null().to_pylist()]
        if ranks:
            keys = np.concatenate(ranks)
            kept, n = repeated_rows(keys, np.concatenate(counts))
            keys = keys[kept]
            hashes = np.zeros(len(common.value[0]), np.uint64)
            hashes[common.value[1]] = common.value[0]
            token = lambda place: hashes[keys[own] >> np.uint64(place * _RANK_BITS) & np.uint64((1 << _RANK_BITS) - 1)]
            own = keys < longest
            first, last = token(1), token(0)
            yield rows(np.full(len(first), 2), [window_hash(first, last), first, last], n[own])
            own = ~own
            first, middle, last = token(2), token(1), token(0)
            triples = [window_hash(first, middle, last), window_hash(first, middle), window_hash(middle, last)]
            yield rows(np.full(len(first), 3), triples, n[own])
        if others:
            table = np.concatenate(others)
            kept, n = repeated_rows(table[:, 1], table[:, 4])
            length, *hashes = (np.ascontiguousarray(own) for own in table[kept, :4].T)
            yield rows(length, hashes, n)

    parts = docs.select("text").mapInArrow(count, "share long, ranks binary, counts binary, others binary")
    return parts.groupBy("share").applyInArrow(add, "length int, key long, history long, shorter long, n long")


def lengthen(states: DataFrame, ngrams: DataFrame, discount: float) -> tuple[DataFrame, DataFrame, list[str]]:
    """``states`` with the ``backoff`` of each, and the arcs that ``ngrams``, one token longer, lead on from them.

    Both have ``key, n, chance, correction``; the folders that hold them follow. The tables hold each n-gram once,
    so a frequent history has no more rows than there are distinct tokens, and what is joined to them has each key
    once, which suits a hash join.
    """
    history = states.select(F.col("key").alias("history"), F.col("n").alias("_n")).hint("shuffle_hash")
    shorter = states.select(F.col("key").alias("shorter"), F.col("chance").alias("_lower")).hint("shuffle_hash")
    chances, folder = write_table(
        ngrams.join(history, "history")
        .join(shorter, "shorter")
        .select("key", "history", "n", ((F.col("n") - discount) / F.col("_n")).alias("chance"), "_lower"),
        "chances",
    )
    left = lambda name: F.greatest(1 - F.sum(name), F.lit(1e-12))
    fails = chances.groupBy("history").agg(F.log10(left("chance") / left("_lower")).alias("backoff"))
    # Without the arc, its token would cost the failure and the chance after the shorter history.
    correction = F.log10("chance") - F.col("backoff") - F.log10("_lower")
    fails, fails_folder = write_table(fails, "backoffs")
    fails = fails.hint("shuffle_hash")
    arcs, arcs_folder = write_table(chances.join(fails, "history").select("key", "n", "chance", correction.alias("correction")), "arcs")
    remove(states.sparkSession, folder)
    states = states.join(fails.withColumnRenamed("history", "key").hint("shuffle_hash"), "key", "left")
    states, states_folder = write_table(states.withColumn("backoff", F.coalesce("backoff", F.lit(0.0))), "states")
    remove(states.sparkSession, fails_folder)
    return states, arcs, [states_folder, arcs_folder]


def learn(docs: DataFrame, counts: DataFrame) -> Model:
    """The automaton learned from the ``text`` of ``docs``, whose tokens have these ``counts``."""

    def ngram_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_slices(batches):
            offsets, tokens = token_sequence(batch.column("text"))
            for length in range(2, ORDER + 1):
                yield windows(tokens, offsets, length)[0]

    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    repeated = sketch_repeats(docs, ngram_hashes)
    common = rank_tokens(counts)
    ngrams, folder = write_table(count_ngrams(docs, repeated, common, total // SHARE + 1), "ngrams")
    common.destroy()
    chance = (F.col("n") - discount) / F.lit(float(total))
    longest = counts.select(F.col("token").alias("key"), "n", chance.alias("chance"), F.log10(chance).alias("correction"))
    tables, folders = [], []
    for length in range(2, ORDER + 1):
        states, longest, (states_folder, arcs_folder) = lengthen(longest, ngrams.where(F.col("length") == length), discount)
        tables.append(states)
        if folders:  # the states hold what the arcs before had
            remove(docs.sparkSession, folders.pop())
        folders += [states_folder, arcs_folder]
    remove(docs.sparkSession, folder)
    tables.append(longest.withColumn("backoff", F.lit(0.0)))

    orders, corrections = [], None
    for length, table in enumerate(tables, 1):
        kept = most_frequent(table.select("key", "n", "chance", "backoff"), MOST_TOKENS if length == 1 else MOST_ARCS)
        keys = kept["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        # No way fails after the longest n-grams, as they are no histories.
        backoff = kept["backoff"].to_numpy()[order] if length < ORDER else np.zeros(0)
        keys = keys[order]
        orders.append(Arcs(keys, np.log10(kept["chance"].to_numpy())[order], backoff, _starts(keys)))
        if length == 1:
            ns = kept["n"].to_numpy()[order]
        # Whatever a text goes through is a history, too; nothing follows an end, whose backoff is that of the first one.
        n = F.col("n") if length == 1 else F.lit(0).cast("long")
        own = table.select("key", n.alias("n"), (F.col("correction") + F.col("backoff")).alias("weight"))
        corrections = own if corrections is None else corrections.union(own)
    corrections, _ = write_table(corrections, "corrections")
    for folder in folders:
        remove(docs.sparkSession, folder)
    return Model(total, distinct, discount, orders[0].keys, ns, orders, corrections, repeated)


def traverse(
    model: Model, offsets: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """``(weights, counts, common, steps)`` of a way through the arcs in memory.

    The weights lack what tokens and n-grams outside the memory correct. For
    each length from two, ``steps`` has the n-grams, where they end, and which
    of them are arcs in memory.
    """
    at, common = _found(model.common, model.orders[0].starts, tokens)
    weights = np.where(common, model.orders[0].weight[at], 0.0) if len(model.common) else np.zeros(len(tokens))
    state, known, steps = at, common, []
    for length in range(2, ORDER + 1):
        arcs, backoff = model.orders[length - 1], model.orders[length - 2].backoff
        keys, starts = windows(tokens, offsets, length)
        ends = starts + length - 1
        # An arc in memory is used only if its n-gram without the first or last token is there, too.
        likely = known[ends - 1] & known[ends]
        arc, there = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        arc[likely], there[likely] = _found(arcs.keys, arcs.starts, keys[likely])
        history = ends - 1
        fail = np.where(known[history], backoff[state[history]], 0.0) if len(backoff) else 0.0
        weights[ends] += fail
        weights[ends[there]] = arcs.weight[arc[there]]
        state, known = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        state[ends], known[ends] = arc, there
        steps.append((keys, ends, there))
    counts = np.where(common, model.counts[at], 0) if len(model.common) else np.zeros(len(tokens), np.int64)
    return weights, counts, common, steps


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of each of ``docs`` (``doc_id, text``).

    ``base_score`` is the log-probability with one added to every count. What a slice of texts holds outside the memory
    is looked up by shares of the hashes: each share gets the hashes with the rows that have them, and answers with
    a sum for each row.
    """
    total, distinct, discount, common, counts, orders, corrections, repeated = model
    # Broadcast values are plain data: tasks know this module's classes only from functions.
    shared = docs.sparkSession.sparkContext.broadcast((common, counts, [tuple(own) for own in orders]))
    unknown = math.log10(discount * distinct / total) if total else 0.0
    shares = total // SHARE + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["share", "_slice", "ids", "keys", "data"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts, orders = shared.value
        model = Model(total, distinct, discount, common, counts, [Arcs(*own) for own in orders], None, None)
        for number, batch in enumerate(text_slices(batches), TaskContext.get().partitionId() << 32):
            count = batch.num_rows
            offsets, tokens = token_sequence(batch.column("text"))
            weights, seen, common, steps = traverse(model, offsets, tokens)
            scored = np.ones(len(tokens), bool)
            scored[offsets[:-1]] = False
            rows = np.repeat(np.arange(count, dtype=np.uint32), np.diff(offsets))
            sums = lambda values: np.bincount(rows[scored], values[scored], count)
            base = np.log10((seen + 1) / (total + distinct + 1))
            own = np.stack([np.diff(offsets) - 1, sums(common), sums(base), sums(np.where(common, weights, weights + unknown))])
            ids = pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), batch.column("doc_id"))
            # These rows look nothing up; their share spreads them.
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - number]), pa.array([number]), ids, pa.nulls(1, pa.binary()), pa.array([own.tobytes()], pa.binary())], columns
            )
            rare = scored & ~common
            asked, likely = [(rows[rare], tokens[rare])], np.ones(len(tokens), bool)
            for keys, ends, there in steps:
                some = ~there & likely[ends - 1] & likely[ends]
                some[some] = may_repeat(repeated.value, keys[some])
                asked.append((rows[ends[some]], keys[some]))
                likely = np.zeros(len(tokens), bool)
                likely[ends[there | some]] = True
            rows, keys = (np.concatenate(own) for own in zip(*asked, strict=True))
            order = np.argsort(keys)
            rows, keys = rows[order], keys[order]
            found, places = _split(_shares(keys, shares))
            parts = [[_packed(_gaps(keys[own])) for own in places], [_packed(rows[own]) for own in places]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), number)), pa.nulls(len(found), ids.type), *(pa.array(own, pa.binary()) for own in parts)],
                columns,
            )

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(table: pa.Table) -> pa.RecordBatch:
            keys = table["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, n, weight = keys[order], table["n"].to_numpy()[order], table["weight"].to_numpy()[order]
            found, places = _split(_shares(keys, shares))
            data = [_packed(n[own]) + weight[own].tobytes() for own in places]
            return pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([_packed(_gaps(keys[own])) for own in places], pa.binary()), pa.array(data, pa.binary())],
                ["share", "keys", "data"],
            )

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= _FLUSH:
                yield dealt(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield dealt(pa.Table.from_batches(held))

    def answer(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, asked = ["_slice", "ids", "rows", "data"], [], []
        for batch in batches:
            if key[0].as_py() < 0:
                yield pa.RecordBatch.from_arrays([batch.column(name) for name in columns[1:]], names)
                continue
            kinds = batch.column("ids").type
            for number, keys, data in zip(*(batch.column(name).to_pylist() for name in ("_slice", "keys", "data")), strict=True):
                (known if number is None else asked).append((number, keys, data))
        if not known or not asked:
            return
        keys = np.concatenate([np.cumsum(own, dtype=np.uint64) for own in _unpacked([own for _, own, _ in known], np.uint64)])
        n = np.concatenate(_unpacked([data[: len(data) // 2] for *_, data in known], np.int64))
        weight = np.concatenate([np.frombuffer(data[len(data) // 2 :]) for *_, data in known])
        order = np.argsort(keys)
        keys, n, weight = keys[order], n[order], weight[order]
        numbers, answers = [], []
        for number, wanted, rows in asked:
            wanted, rows = np.cumsum(*_unpacked([wanted], np.uint64), dtype=np.uint64), *_unpacked([rows], np.uint32)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            there = keys[at] == wanted
            at, rows = at[there], rows[there]
            if len(rows):
                own = np.flatnonzero(np.bincount(rows))
                sums = [np.bincount(rows, values)[own] for values in (n[at] > 0, np.log10(n[at] + 1), weight[at])]
                numbers.append(number)
                answers.append((own.astype(np.uint32).tobytes(), np.stack(sums).tobytes()))
        if numbers:
            parts = [pa.array(own, pa.binary()) for own in zip(*answers, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.nulls(len(numbers), kinds), *parts], names)

    def total_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own, answers = None, None, []
        for batch in batches:
            for at, (rows, data) in enumerate(zip(batch.column("rows").to_pylist(), batch.column("data").to_pylist(), strict=True)):
                if rows is None:
                    ids, own = batch.column("ids").slice(at, 1).flatten(), np.frombuffer(data).reshape(4, -1).copy()
                else:
                    answers.append((np.frombuffer(rows, np.uint32), np.frombuffer(data).reshape(3, -1)))
        for rows, sums in answers:
            own[1:, rows] += sums
        n_tokens, n_known = own[:2].round().astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [ids, *map(pa.array, (n_tokens, n_known, own[2], own[3]))], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )

    asked = docs.select("doc_id", "text").mapInArrow(read, f"share long, _slice long, ids array<{kind}>, keys binary, data binary")
    # A token that is found was taken for an unknown one before.
    weight = F.col("weight") - F.when(F.col("n") > 0, unknown).otherwise(0.0)
    known = corrections.select("key", "n", weight.alias("weight")).mapInArrow(deal, "share long, keys binary, data binary")
    return (
        asked.unionByName(known, allowMissingColumns=True)
        .groupBy("share")
        .applyInArrow(answer, f"_slice long, ids array<{kind}>, rows binary, data binary")
        .groupBy("_slice")
        .applyInArrow(total_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model learned from six sevenths of them.

    Documents whose ``crc32(doc_id) mod 7`` is 2 are held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    training = docs.where(~held_out)
    counts, _ = write_table(count_tokens(training), "tokens")
    model = learn(training, counts)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
