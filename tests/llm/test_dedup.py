"""Passage, line and near-copy dedup against plain Python."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from streakwise.llm import line_dedup, passage_dedup, repeat_sketch
from streakwise.llm.words import hash_words, split_words
from tests.llm.conftest import words_of


def test_passages(documents, texts):
    first: dict[tuple[str, ...], int] = {}
    runs = {i: [tuple(w[at : at + 13]) for at in range(len(w) - 12)] for i, w in ((i, words_of(t)) for i, t in texts.items())}
    for i in sorted(runs):
        for run in runs[i]:
            first.setdefault(run, i)
    got = {r.doc_id: r for r in passage_dedup.remove_repeats(documents).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        cut = {at + k for at, run in enumerate(runs[i]) if first[run] < i for k in range(13)}
        left = [word for at, word in enumerate(words_of(text)) if at not in cut]
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words_of(text)), len(cut), " ".join(left))


def test_a_passage_in_every_document_fills_no_single_bucket(spark):
    """Bucket sizes while one passage is in all documents; the rest of each text is its own."""
    passage = " ".join(f"shared{k}" for k in range(13))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{k}" for k in range(3))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "_id long, text string").select("_id", F.xxhash64("text").alias("_key"), "text")
    sizes = [
        r.n
        for r in passage_dedup.find_repeated(docs.coalesce(2))
        .groupBy("bucket")
        .agg((F.sum(F.octet_length("ids")) / 8).cast("long").alias("n"))
        .collect()
    ]
    # The sketch may take a few windows for repeated that are not.
    assert len(rows) <= sum(sizes) < 1.02 * len(rows)
    assert max(sizes) < 3 * sum(sizes) / len(sizes)


def test_a_document_gets_one_row_however_many_buckets_find_its_copies(spark):
    passage = " ".join(f"shared{k}" for k in range(60))
    docs = spark.range(40, numPartitions=4).select(F.col("id").alias("_id"), F.col("id").alias("_key"), F.lit(passage).alias("text"))
    found = {r._id: len(r.starts) // 4 for r in passage_dedup.repeated_starts(docs).collect()}
    assert found == dict.fromkeys(range(1, 40), 48)
    assert passage_dedup.repeated_starts(docs).count() == 39


def test_lines(documents, texts):
    seen, pairs = set(), set()
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents).collect()}
    for i in sorted(texts):
        if texts[i] is None:
            assert got[i].text is None and got[i].n_removed == 0
            continue
        lines, cut = texts[i].split("\n"), set()
        for at, line in enumerate(lines):
            if line in seen and len(words_of(line)) >= line_dedup.MIN_WORDS:
                cut.add(at)
            seen.add(line)
            if at + 1 < len(lines):
                if (line, lines[at + 1]) in pairs:
                    cut |= {at, at + 1}
                pairs.add((line, lines[at + 1]))
        assert got[i].text == "\n".join(line for at, line in enumerate(lines) if at not in cut), i
        assert got[i].n_removed == len(cut)


def test_runs_of_short_and_blank_lines(spark):
    """Headings and blank lines stay unless they belong to a repeated run with enough words."""
    rng = random.Random(6)
    lines = ["", "", " ", "Introduction", "a b", "c d", "e f g", "one two three four five six"]
    texts = [f"Introduction\n\nparagraph {i} has words of its {i} own" for i in range(3)]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(3)] == texts[:3]
    seen = set()
    for i, text in enumerate(texts):
        own, cut = text.split("\n"), set()
        for start in range(len(own)):
            # Longest first, so that the first one seen is the maximal run from here.
            end = next((end for end in range(len(own), start, -1) if tuple(own[start:end]) in seen), start)
            if sum(len(words_of(line)) for line in own[start:end]) >= line_dedup.MIN_WORDS:
                cut |= set(range(start, end))
            seen |= {tuple(own[start:end]) for end in range(start + 1, len(own) + 1)}
        assert got[i] == "\n".join(line for at, line in enumerate(own) if at not in cut), i


def test_a_full_sketch_still_finds_hashes_that_occur_once(spark, monkeypatch):
    monkeypatch.setattr(repeat_sketch, "MAX_BITS", 10)
    once = [f"word{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(" ".join([*once[at::4], "twice"]),) for at in range(4)], "text string")

    def word_hashes(batches):
        for batch in batches:
            yield hash_words(split_words(batch.column("text"))[1])

    sketch = repeat_sketch.sketch_repeats(docs, word_hashes).value
    assert repeat_sketch.may_repeat(sketch, hash_words(pa.array(["twice"]))).all()
    assert (~repeat_sketch.may_repeat(sketch, hash_words(pa.array(once)))).mean() > 0.02
