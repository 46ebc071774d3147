"""Encodes texts as SentencePiece ids, and decodes ids, with a table of distinct chunks.

SentencePiece turns white space into markers and prefixes each text with one.
If no piece of the vocabulary has a marker behind another character, a text
falls into chunks, each of them markers and the characters up to the next
marker, which are segmented independently of each other. Each task then keeps a
table of the chunks it has met: the library segments a distinct chunk once, and
the ids of a text are put together from the table by the positions of its
chunks. The table starts anew when it holds a fixed number of characters, so its
size does not grow with the data, and nothing is shuffled.

Models that normalize their input, or whose pieces cross markers, encode each
text as a whole.

The driver reads the model file and sends its content to the tasks, so the file
need not exist elsewhere.

Defined results: null and empty texts have no ids, and no or null ids give an
empty text. Rows are neither dropped nor merged; all other columns are kept
apart from one named like the result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from streakwise.llm.words import text_slices

MODEL = "piece_bpe_32k.model"
MARKER = "▁"

_TABLE_CHARACTERS = 32 << 20  # characters of the chunks that a task's table holds at most
_CHUNK = re.compile(" +[^ ]*")
_SLICE_IDS = 1 << 20


def has_separate_chunks(model: bytes) -> bool:
    """Whether every text is segmented chunk by chunk: no normalization, and no piece with an inner marker."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal, trained = proto.normalizer_spec, proto.trainer_spec
    plain = not normal.precompiled_charsmap and not normal.remove_extra_whitespaces
    prefixed = normal.add_dummy_prefix and normal.escape_whitespaces and not trained.treat_whitespace_as_suffix
    return plain and prefixed and not any(MARKER in piece.piece.lstrip(MARKER) for piece in proto.pieces)


class ChunkTable(dict):
    """Numbers of chunks by their text, with the ids of all of them."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self.processor = processor
        # The marker that ends a text is a chunk of its own, which the library never gets as a text.
        word = processor.encode("a")
        self.last_marker = processor.encode("a ")[len(word) :]
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.characters = 0
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        self.characters += len(chunk)
        return number

    def segment_new(self) -> None:
        """Segment the chunks numbered since the last call."""
        lists = self.processor.encode([chunk[1:] for chunk in self.new], num_threads=1)
        found = [ids if chunk != " " else self.last_marker for chunk, ids in zip(self.new, lists, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((number for ids in found for number in ids), np.int32, sizes.sum())
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.new = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)``: text ``i`` has the ids from ``offsets[i]`` to ``offsets[i + 1]``."""
        if self.characters > _TABLE_CHARACTERS:
            self.restart()
        numbers: list[int] = []
        counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            if text:
                before = len(numbers)
                numbers.extend(map(self.__getitem__, _CHUNK.findall(" " + text.replace(MARKER, " "))))
                counts[row] = len(numbers) - before
        if self.new:
            self.segment_new()
        chunks = np.array(numbers, np.int64)
        sizes = self.ends[chunks + 1] - self.ends[chunks]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(self.ends[chunks] - ends[:-1], sizes)
        return ends[np.concatenate([[0], np.cumsum(counts)])], self.ids[places]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``docs`` but ``text``, plus ``ids``: the ids of each text, without begin and end ids."""
    sent = docs.sparkSession.sparkContext.broadcast((model, has_separate_chunks(model)))

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, separate = sent.value
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        table = ChunkTable(processor) if separate else None
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            if table is None:
                ids = pa.array(processor.encode([text or "" for text in texts], num_threads=1), pa.list_(pa.int32()))
            else:
                offsets, flat = table.encode(texts)
                ids = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(flat))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, ids], [*rest.schema.names, "ids"])

    kept = docs.drop("ids")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.mapInArrow(segment, ", ".join([*fields, "ids array<int>"]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``encoded`` plus ``text``: the text that its ``ids`` stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            ends = np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + _SLICE_IDS, side="right")))
                part = batch.slice(start, stop - start)
                flat = part.column("ids").flatten().to_numpy().tolist()
                edges = [0, *(ends[start:stop] - before).tolist()]
                texts = [processor.decode(flat[a:b]) if a < b else "" for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"]
                )
                start = stop

    kept = encoded.drop("text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(join, ", ".join([*fields, "text string"]))


def read_model(path: str | None = None) -> bytes:
    """The content of a model file; by default the one named ``MODEL`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids of each document, with digests of the ids and of the text decoded from them."""
    model = read_model()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    encoded = encode(docs, model).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"))
    return decode(encoded, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
