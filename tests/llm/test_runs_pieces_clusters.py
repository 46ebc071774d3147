"""Periodic runs, SentencePiece ids and centroid clusters against plain Python and the library."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from streakwise.llm import centroid_clusters, periodic_runs, sentence_pieces
from tests.llm.conftest import words_of


def runs_in(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def looped() -> dict[int, str | None]:
    """Texts made up of repeated blocks, some broken off, some inside others, among odd rows."""
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a " * 23, 4: "a " * 24, 5: "a b " * 4000, 6: "\x1f " * 30}
    for i in range(10, 160):
        words: list[str] = []
        while len(words) < rng.choice([20, 60, 250]):
            block = [f"w{rng.randrange(rng.choice([2, 40]))}" for _ in range(rng.randint(1, 25))]
            words += block * rng.choice([1, 1, 3, 4, 9])
            if rng.random() < 0.3:
                words.pop()
        texts[i] = " ".join(words)
    return texts


def test_runs(spark, looped):
    docs = spark.createDataFrame(list(looped.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(report) == len(looped)
    for i, text in looped.items():
        words = words_of(text)
        runs = runs_in(words)
        assert [tuple(run) for run in got[i].runs] == runs, i
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        left = " ".join(word for at, word in enumerate(words) if at not in dropped)
        assert got[i].text == left
        most = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(report[i]) == (
            i, len(runs), *most, 1000 * most[1] // most[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert sum(len(r.runs) > 1 for r in got.values()) > 10


def test_runs_of_repeated_rows_and_other_columns(spark, documents, no_documents):
    rows = spark.createDataFrame([(None, "x y " * 20, 1), (None, "x y " * 20, 1)], "doc_id int, text string, runs int")
    assert [(r.doc_id, len(r.runs), r.text) for r in periodic_runs.find_runs(rows).collect()] == [(None, 1, "x y")] * 2
    assert periodic_runs.run_report(no_documents).count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentence_pieces.read_model()


@pytest.fixture(scope="module")
def strange(texts) -> list[str | None]:
    rng = random.Random(8)
    parts = [*" ▁\n\tabcé漢🙂　\x00", "the", "</s>", "  ", "<0x0A>", "<unk>", "ing"]
    return [*texts.values(), *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000))]


@pytest.mark.parametrize("limit", [32 << 20, 100])
def test_ids_and_texts_equal_those_of_the_library(spark, model, strange, monkeypatch, limit):
    monkeypatch.setattr(sentence_pieces, "_TABLE_CHARACTERS", limit)
    monkeypatch.setattr(sentence_pieces, "_SLICE_IDS", limit)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(strange)), "doc_id long, text string").repartition(3)
    encoded = sentence_pieces.encode(docs.withColumn("ids", F.lit("clash")), model)
    got = {r.doc_id: r for r in sentence_pieces.decode(encoded, model).collect()}
    assert len(got) == len(strange)
    for i, text in enumerate(strange):
        ids = library.encode(text or "")
        assert (got[i].ids, got[i].text) == (ids, library.decode(ids) if ids else ""), repr(text)


def test_models_without_separate_chunks_encode_whole_texts(spark, model, strange):
    assert sentence_pieces.has_separate_chunks(model)
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.pieces[500].piece = "of▁the"  # made up for the test: a piece across two words
    crossing = proto.SerializeToString()
    assert not sentence_pieces.has_separate_chunks(crossing)
    library = sentencepiece.SentencePieceProcessor(model_proto=crossing)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(strange)], "doc_id long, text string")
    got = {r.doc_id: r.ids for r in sentence_pieces.encode(docs, crossing).collect()}
    assert got == {i: library.encode(text or "") for i, text in enumerate(strange)}


def test_no_ids_and_no_rows(spark, model, no_documents):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [264])], "doc_id long, ids array<int>")
    assert [r.text for r in sentence_pieces.decode(rows, model).orderBy("doc_id").collect()] == ["", "", "a"]
    assert sentence_pieces.encode(no_documents, model).count() == 0


def clusters_of(vectors: list[tuple[int, list | None]], size: int, count: int, rounds: int) -> dict[int, tuple]:
    kept = [(i, v) for i, v in vectors if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in kept]
    kept.sort(key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:count]]

    def assigned():
        for i, v in kept:
            yield (i, v, *min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, v, _, k in assigned():
            members.setdefault(k, []).append(v)
        for k, own in members.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, distance, tuple(centroids[k])) for i, _, distance, k in assigned()}


@pytest.mark.parametrize("step", [0.5, 1 / 1024])
def test_clusters(spark, step):
    """Coarse steps give many ties, fine ones none."""
    rng = random.Random(3)
    vectors: list[tuple[int, list | None]] = [(i, [rng.randint(-4, 4) * step for _ in range(5)]) for i in range(600)]
    vectors += [(1000 + i, list(vectors[0][1])) for i in range(200)]
    vectors += [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0] * 6), (2004, [1.0, None, 1.0, 1.0, 1.0]),
                (2005, [float("nan")] * 5), (2006, [1.0, 2.0, float("-inf"), 0.0, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    members, clusters = centroid_clusters.cluster(table, size=5, count=30, rounds=4)
    found = {r.cluster: r for r in clusters.collect()}
    got = {r.vec_id: (r.cluster, r.distance, tuple(found[r.cluster].centroid)) for r in members.collect()}
    want = clusters_of(vectors, 5, 30, 4)
    assert got == want
    for k, row in found.items():
        assert row.cluster_inertia == sum(distance for own, distance, _ in want.values() if own == k)


def test_tree_finds_the_smallest_of_equally_near_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-2, 3, (60, 3))
    vectors = rng.integers(-4, 5, (3000, 3))
    numbers, distances = centroid_clusters.nearest(vectors, centroids, centroid_clusters.build_tree(centroids))
    table = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (numbers == table.argmin(axis=1)).all() and (distances == table.min(axis=1)).all()


def test_few_no_and_huge_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.0, 0.0])], "vec_id long, embedding array<float>")
    members, _ = centroid_clusters.cluster(few, size=2)
    assert sorted((r.vec_id or 0, r.distance) for r in members.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroid_clusters.cluster(few.limit(0), size=2)[0].count() == 0
    huge = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="must stay below"):
        centroid_clusters.cluster(huge, size=2)
