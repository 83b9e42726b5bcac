"""Packed token-id matrices in binary form, ready for training.

Documents are packed best-fit decreasing within blocks of tokens; a segment
tree over free room finds the tightest sequence that still takes a piece. Each
output row is one matrix of sequences with its cumulative segment lengths and
position ids that restart with every segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents
from reviewlens.llm.token_ids import END, tokenizer_json, worker_encoder

MATRIX = ("matrix_id long, sequences int, capacity int, ids binary, positions binary, "
          "segment_ends array<int>, doc_ids array<long>, starts array<long>")
PADDING = -1


class FreeRoom:
    """Segment tree over amounts of free room 0..capacity; a node tells whether any open sequence lies below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        node = room + self.leaves
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room that is at least `length`, removed from the tree."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.open[node] -= 1
            node >>= 1
        return room, self.sequences[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of piece indexes."""
    room, packed = FreeRoom(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        free, sequence = room.take(length) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(piece)
        if free > length:
            room.add(free - length, sequence)
    return packed


def matrices(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, rows: int) -> Iterator[dict]:
    """Matrices of up to `rows` sequences; unused places hold id 0 and form a segment without a document (start -1)."""
    packed = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), capacity)
    for first in range(0, len(packed), rows):
        part = packed[first:first + rows]
        ids = np.zeros((len(part), capacity), "<u4")
        positions = np.zeros((len(part), capacity), "<u4")
        ends, docs, starts = [], [], []
        for row, sequence in enumerate(part):
            at = 0
            for doc, start, values in [pieces[k] for k in sequence] + [(None, PADDING, np.zeros(0, "<u4"))]:
                n = len(values) if start != PADDING else capacity - at
                if n:
                    ids[row, at:at + len(values)] = values
                    positions[row, at:at + n] = np.arange(n)
                    at += n
                    ends.append(row * capacity + at)
                    docs.append(doc)
                    starts.append(start)
        yield {"sequences": len(part), "capacity": capacity, "ids": ids.tobytes(), "positions": positions.tobytes(),
               "segment_ends": ends, "doc_ids": docs, "starts": starts}


def token_matrices(docs: DataFrame, capacity: int = 2048, rows: int = 64, block_tokens: int = 4_000_000,
                   tokenizer_dir: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All documents as packed matrices; columns as in `MATRIX`.

    Ids are little-endian unsigned 32-bit, `sequences` rows of `capacity`.
    Segment k ends at `segment_ends[k]` in the flattened matrix and holds the
    ids of `doc_ids[k]` from its id number `starts[k]` on. A document longer
    than `capacity` is cut into pieces and loses nothing. NULL texts take one
    token, the closing id 0. Packing needs no shuffle: blocks of
    `block_tokens` fill their sequences almost completely on their own.
    """
    definition = tokenizer_json(tokenizer_dir)
    schema = pa.schema([("matrix_id", pa.int64()), ("sequences", pa.int32()), ("capacity", pa.int32()),
                        ("ids", pa.binary()), ("positions", pa.binary()), ("segment_ends", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        number = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, np.ndarray]] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for matrix in matrices(held, capacity, rows):
                yield pa.RecordBatch.from_pylist([{"matrix_id": number, **matrix}], schema)
                number += 1

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py()) + END, "<u4")
                held += [(doc, k, ids[k:k + capacity]) for k in range(0, len(ids), capacity)]
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield from flush()
                    held, tokens = [], 0
        if held:
            yield from flush()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(write, MATRIX)


def document_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table as packed matrices of 64 sequences with 2,048 tokens."""
    return token_matrices(read_documents(spark, base_dir))
