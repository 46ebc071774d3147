"""Prepares documents for language-model training, one stage after another.

Each stage takes what its predecessor kept and writes it as Parquet, so a
stage never repeats the work of an earlier one and a lost executor costs only
its own tasks. All stages but the last return the columns of ``documents``; the
last one adds each document's place in the training mix.

A stage takes ``(spark, docs, tables_dir)``; ``tables_dir`` also holds the
``benchmark`` items that must not leak into training. Rows with nulls in any
column pass through; documents whose text is null or empty have no language and
leave with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import curriculum, decontamination, jaccard_join, language_id, line_dedup
from streakwise.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in which no language can be recognized; with no labels to learn from, those without a letter."""
    languages, logs = language_id.train(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    labelled = language_id.predict(docs, languages, logs)
    return labelled.where(F.col("lang_pred") != language_id.UNKNOWN).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes lines that an earlier document holds, and documents of which nothing is left."""
    left = line_dedup.remove_repeated_lines(docs)
    return left.where(F.col("n_lines") > F.col("n_removed")).withColumn(
        "n_chars", F.length("text").cast("long")
    ).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keeps the document with the smallest id."""
    groups = jaccard_join.similar_groups(docs.select("doc_id", "text"), size=5, percent=80)
    copies = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """What the training mix takes, in training order."""
    return curriculum.mix(docs).where("taken > 0")


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
