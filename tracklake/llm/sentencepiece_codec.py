"""SentencePiece encoding that segments each distinct word once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TABLE_CHUNKS = 100_000
_BATCH_IDS = 250_000


class ChunkTable(dict):
    """Ids of marked words, segmented when first seen.

    A chunk is a run of whitespace marks and the characters up to the next one.
    If no piece of the model has a mark after another character, no merge
    crosses a chunk's end, and a text's ids are those of its chunks in order.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces) or self.processor.normalize("a") != f"{MARK}a":
            raise ValueError("the model has pieces across whitespace marks, or adds no mark before a text")
        self.chunks = re.compile(f"{MARK}+[^{MARK}]*").findall

    def __missing__(self, chunk: str) -> list[int]:
        if len(self) >= TABLE_CHUNKS:  # bounds the memory; later uses segment the word again
            self.clear()
        # The library puts the first mark back, but makes nothing of an empty text.
        ids = self.processor.encode(chunk[1:]) if len(chunk) > 1 else [self.processor.piece_to_id(MARK)]
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        chunks = self.chunks(self.processor.normalize(text))
        ids = chain.from_iterable(map(self.__getitem__, chunks))
        return np.fromiter(chain([self.processor.bos_id()], ids, [self.processor.eos_id()]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def encoded(docs: DataFrame, model_path: str, with_text: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text, with begin and end ids.

    Equal to the library's own encoding without sampling.  A null text is empty.
    Other columns of ``docs`` are ignored.  ``with_text`` adds ``text``, what the
    ids decode to, in the same pass; ``decoded`` after it takes a second Python
    worker, with its own memory, for every task.
    """
    schema = "doc_id bigint, ids array<int>" + ", text string" * with_text
    model = _read(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for batch in batches:
            for start, ids in _slices(map(table.encode, _texts(batch.column(1)))):
                ends = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
                flat = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                columns = {"doc_id": batch.column(0).slice(start, len(ids)), "ids": flat}
                if with_text:
                    columns["text"] = pa.array(map(table.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, schema)


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they decode to; null ids decode to an empty text."""
    model = _read(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [processor.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def _read(path: str) -> bytes:
    """The model file, about half a megabyte, which is sent to the tasks."""
    with open(path, "rb") as handle:
        return handle.read()


def _texts(column: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in column)


def _slices(encodings: Iterator[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of encodings with about _BATCH_IDS ids each, and where they start."""
    start, held, run = 0, 0, []
    for ids in encodings:
        run.append(ids)
        held += len(ids)
        if held > _BATCH_IDS:
            yield start, run
            start, held, run = start + len(run), 0, []
    if run:
        yield start, run
