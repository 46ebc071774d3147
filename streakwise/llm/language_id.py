"""Language identification: naive Bayes over hashed character n-grams.

Texts are lower-cased, every run of characters other than letters counts as a
break, and the character pairs and triples around each letter are hashed into
a fixed number of buckets. Training sums bucket counts per language on the
executors; the model is one matrix of log-probabilities, languages x buckets,
which is broadcast after a check of its size. Scoring sums the matrix columns
of a text's n-grams, a batch of texts at a time.

Defined results: a text without a letter, a null text and any text where no
labelled text exists get ``und`` and the score 0. Rows are neither dropped nor
merged, so repeated rows give repeated results, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.words import text_slices

UNKNOWN = "und"
BUCKETS = 1 << 16
MAX_MODEL_BYTES = 256 << 20

_BREAK = 32
_SLICE_BYTES = 2 << 20


def letter_table() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else a break."""
    return np.fromiter(
        (ord(chr(c).lower()[0]) if chr(c).isalpha() else _BREAK for c in range(0x110000)), np.uint32, 0x110000
    )


def ngram_buckets(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, rows)``: the bucket of every n-gram, and the text it comes from."""
    joined = "  ".join(text or "" for text in texts) + "  "
    points = letters[np.frombuffer(("  " + joined).encode("utf-32-le", "replace"), np.uint32)]
    centre = np.flatnonzero(points[1:-1] != _BREAK) + 1
    ends = np.cumsum([len(text or "") + 2 for text in texts]) + 2
    rows = np.searchsorted(ends, centre, side="right")
    before, here, after = points[centre - 1], points[centre], points[centre + 1]
    pair = here * np.uint32(0x9E3779B1) + after * np.uint32(0x85EBCA77)
    triple = pair + before * np.uint32(0xC2B2AE3D) + np.uint32(1)
    both = np.concatenate([pair, triple])
    both = (both ^ (both >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (both >> np.uint32(16)).astype(np.int64) % BUCKETS, np.concatenate([rows, rows])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """``(languages, log-probabilities)`` from the ``text`` and ``lang`` of every labelled row.

    The matrix has one row per language; its last column is the share of the
    language among the texts.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        letters = letter_table()
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            langs = batch.column("lang").dictionary_encode()
            buckets, rows = ngram_buckets(batch.column("text").to_pylist(), letters)
            codes = langs.indices.to_numpy()
            names = langs.dictionary.to_pylist()
            texts = np.bincount(codes, minlength=len(names))
            for code, name in enumerate(names):
                own = np.bincount(buckets[codes[rows] == code], minlength=BUCKETS + 1)
                own[BUCKETS] = texts[code]
                totals[name] = totals[name] + own if name in totals else own
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"]
            )

    named = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    most = MAX_MODEL_BYTES // (4 * BUCKETS)
    languages = sorted(row.lang for row in named.select("lang").distinct().limit(most + 1).collect())
    if len(languages) > most:
        raise ValueError(f"lang has over {most} values: these are not languages")
    counts = named.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most one row per language and bucket
    matrix = np.zeros((len(languages), BUCKETS + 1))
    codes = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    matrix[codes, table["bucket"].to_numpy()] = table["n"].to_numpy()
    ngrams = matrix[:, :BUCKETS] + 0.5
    logs = np.log(ngrams / ngrams.sum(axis=1, keepdims=True)) if languages else ngrams
    priors = np.log((matrix[:, BUCKETS:] + 1) / (matrix[:, BUCKETS:].sum() + len(languages))) if languages else matrix[:, :1]
    return languages, np.concatenate([logs, priors], axis=1).astype(np.float32)


def predict(docs: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``score``, the posterior of that language."""
    model = docs.sparkSession.sparkContext.broadcast(logs)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, letters = model.value, letter_table()
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            buckets, rows = ngram_buckets(batch.column("text").to_pylist(), letters)
            n = batch.num_rows
            found = np.bincount(rows, minlength=n) > 0
            names, scores = np.full(n, UNKNOWN, object), np.zeros(n)
            if languages and found.any():
                sums = np.stack([np.bincount(rows, own[buckets], n) + own[BUCKETS] for own in logs], axis=1)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                names = np.where(found, np.array(languages, object)[sums.argmax(axis=1)], UNKNOWN)
                scores = np.where(found, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"]
            )

    kept = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(label, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, learning from three quarters of the labelled documents.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out of training.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    languages, logs = train(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), languages, logs).drop("text")
