"""Language identification, toxicity and the language model on texts made up for the tests."""

from __future__ import annotations

import functools
import math
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from streakwise.llm import language_id, language_model, toxicity
from tests.llm.conftest import words_of


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    letters = {"aa": "abcde", "bb": "defgh"}
    make = lambda own: " ".join("".join(rng.choices(own, k=5)) for _ in range(20))
    return spark.createDataFrame([(make(own), lang) for lang, own in letters.items() for _ in range(50)], "text string, lang string")


def test_languages(spark, labelled):
    languages, logs = language_id.train(labelled)
    assert languages == ["aa", "bb"]
    rows = spark.createDataFrame([("abca cbaa",), ("HGFH ghf",), (None,), ("",), ("12 --",)], "text string")
    got = language_id.predict(rows, languages, logs).collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.train(labelled.limit(0))[0] == []
    assert [r.lang_pred for r in language_id.predict(rows, *language_id.train(labelled.limit(0))).collect()] == ["und"] * 5


@pytest.mark.parametrize(
    ("symbols", "kinds"),
    [
        (["insult"], ["insult"]),
        (["target", "insult"], ["aimed insult"]),
        (["threat"], []),
        (["threat", "target"], ["aimed threat"]),
        (["negation", "insult", "end", "insult"], ["denied insult", "insult"]),
        (["report", "target", "threat"], ["aimed quoted threat"]),
    ],
)
def test_grammar(symbols, kinds):
    assert toxicity.matches([*symbols, "end"]) == Counter(kinds)


def test_toxicity_is_learned(spark):
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(200)]
    make = lambda bad: " ".join([*rng.choices(plain, k=30), *(["glork"] if bad else [])])
    sample = spark.createDataFrame([(make(i % 4 == 0), int(i % 4 == 0)) for i in range(200)], "text string, toxic int")
    lexicon = toxicity.learn_lexicon(sample)
    assert lexicon == {"glork"}
    rows = spark.createDataFrame([("a Glork!",), ("a word",), ("",), (None,)], "text string")
    scores = [r.score for r in toxicity.score_matches(rows, lexicon, *toxicity.learn_weights(sample, lexicon)).collect()]
    assert scores[0] > 0.5 > max(scores[1:])
    assert toxicity.learn_lexicon(sample.limit(0)) == frozenset()


def test_base_scores(documents, texts):
    tokens = {i: [*words_of((text or "").lower()), "<end>"] for i, text in texts.items()}
    counts = language_model.count_tokens(documents).checkpoint()
    model = language_model.learn(documents, counts)
    seen = Counter(token for own in tokens.values() for token in own)
    assert (model.tokens, model.distinct) == (sum(seen.values()), len(seen))
    for row in language_model.score_texts(documents, model).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((seen[token] + 1) / (model.tokens + model.distinct + 1)) for token in own)
        assert (row.n_tokens, row.n_known) == (len(own), len(own))
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


@pytest.mark.parametrize(("most_tokens", "most_arcs"), [(language_model.MOST_TOKENS, language_model.MOST_ARCS), (90, 40), (0, 0)])
def test_scores_equal_a_plain_backoff_model(documents, texts, monkeypatch, most_tokens, most_arcs):
    """The score against a discounted backoff model computed token by token, whatever part of the model is in memory."""
    monkeypatch.setattr(language_model, "MOST_TOKENS", most_tokens)
    monkeypatch.setattr(language_model, "MOST_ARCS", most_arcs)
    lines = [["<end>", *words_of((text or "").lower()), "<end>"] for text in texts.values()]
    one = Counter(token for line in lines for token in line[1:])
    two = Counter(pair for line in lines for pair in zip(line, line[1:]))
    three = Counter(triple for line in lines for triple in zip(line, line[1:], line[2:]))
    for ngrams in (two, three):
        for ngram in [ngram for ngram, n in ngrams.items() if n < language_model.LEAST]:
            del ngrams[ngram]
    total = sum(one.values())
    singles = Counter(one.values())
    discount = singles[1] / (singles[1] + 2 * singles[2])
    after: dict[tuple, list] = {}
    for ngram in [*two, *three]:
        after.setdefault(ngram[:-1], []).append(ngram[-1])

    def chance(history: tuple, token: str) -> float:
        if not history:
            return (one[token] - discount) / total
        counts, before = (two, one[history[0]]) if len(history) == 1 else (three, two[history])
        if counts[(*history, token)]:
            return (counts[(*history, token)] - discount) / before
        own = after.get(history, [])
        left = 1 - sum(chance(history, other) for other in own) if own else 1
        rest = 1 - sum(chance(history[1:], other) for other in own) if own else 1
        return chance(history[1:], token) * left / rest

    chance = functools.cache(chance)
    counts = language_model.count_tokens(documents).checkpoint()
    got = {r.doc_id: r.score for r in language_model.score_texts(documents, language_model.learn(documents, counts)).collect()}
    for i, line in zip(texts, lines, strict=True):
        want = sum(math.log10(chance(tuple(line[max(0, at - 2) : at]), line[at])) for at in range(1, len(line)))
        assert got[i] == pytest.approx(want, rel=1e-6), i


def test_most_frequent_rows(spark):
    table = spark.createDataFrame([(i, n) for i, n in enumerate([1, 1, 1, 2, 2, 3, 50, 1000])], "key int, n long")
    kept = {most: sorted(language_model.most_frequent(table, most)["n"].to_pylist()) for most in (0, 1, 4, 5, 7, 8)}
    assert kept == {0: [], 1: [1000], 4: [3, 50, 1000], 5: [2, 2, 3, 50, 1000], 7: [2, 2, 3, 50, 1000], 8: [1, 1, 1, 2, 2, 3, 50, 1000]}


def test_learning_leaves_no_shuffled_data(spark, documents):
    """Shuffled n-grams take more disk than the texts, so they must not stay until the memory is cleaned up."""
    stored = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    size = lambda: sum(1 for file in stored.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in file and file.endswith(".data"))
    counts = language_model.count_tokens(documents).checkpoint()
    before = size()
    language_model.learn(documents, counts)
    assert size() - before < 10  # of sums and counts, a row from each task


def test_ngrams_are_counted_in_few_rows(spark, documents, monkeypatch):
    """Tasks send n-grams on in a row for each share; a row for each n-gram took too much memory and disk."""
    repeated = language_model.sketch_repeats(documents, lambda batches: iter([np.arange(2, dtype=np.uint64)]))
    common = language_model.rank_tokens(language_model.count_tokens(documents))
    counted = language_model.count_ngrams(documents, repeated, common, 3)
    assert counted.count() > 100
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Aggregate" not in plan


def test_chances_of_a_history_sum_to_one(spark):
    rows = spark.createDataFrame([("a b c a b d a b c",)] * 9 + [("c a d b rare",)] * 2 + [("once",), ("twice twice",)], "text string")
    counts = language_model.count_tokens(rows).checkpoint()
    model = language_model.learn(rows, counts)
    vocabulary = counts.toArrow()["token"].to_numpy().view(np.uint64)
    known = dict(zip(model.common, model.counts, strict=True))
    unknown = math.log10(model.discount * model.distinct / model.tokens)
    by_count = sorted(known, key=known.get)
    for history in ([by_count[-1]], [by_count[-1], by_count[-2]], [by_count[-2], by_count[-1]], [by_count[0]]):
        total = 0.0
        for token in [*vocabulary, np.uint64(12345)]:
            line = np.array([*history, token], np.uint64)
            weights, _, common, _ = language_model.traverse(model, np.array([0, len(line)]), line)
            total += 10 ** (weights[-1] + (0 if common[-1] else unknown))
        assert total == pytest.approx(1, abs=1e-6)


def test_pipeline_without_labels(spark, tmp_path):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30)), None, "web", 200) for i in range(8)] + [(8, "12 --", None, "web", 5), (9, None, None, "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(8))


def test_repeated_rows_are_all_scored(spark):
    rows = spark.createDataFrame([(1, "a b a b")] * 3 + [(None, "a b")] * 2 + [(2, "a b")], "doc_id long, text string")
    model = language_model.learn(rows, language_model.count_tokens(rows).checkpoint())
    got = language_model.score_texts(rows, model).collect()
    assert Counter(r.doc_id for r in got) == {1: 3, None: 2, 2: 1}
    assert len({(r.n_tokens, round(r.score, 9)) for r in got}) == 2


def test_nothing_to_learn(documents, no_documents):
    counts = language_model.count_tokens(no_documents).checkpoint()
    model = language_model.learn(no_documents, counts)
    assert all(r.score == 0 and r.n_known == 0 for r in language_model.score_texts(documents, model).collect())
