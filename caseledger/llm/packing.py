"""Pack tokenized documents into fixed-length training sequences by vector best fit.

A sequence is a bin with three capacities: tokens, documents, and attention
cost (the sum of squared piece lengths, what block-diagonal attention pays).
Pieces are placed longest first, each into the open sequence that fits it best
among those with room in every capacity.

Every task packs the rows of its own input split, so nothing is shuffled and
token ids are made once; what splitting costs is a few part-filled sequences a
task. A task holds one batch of texts and at most ``OPEN_SEQUENCES`` residuals.
Sequence ids name the split, so a table read from files packs alike each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caseledger.llm.text_batches import slices
from caseledger.llm.word_pieces import word_encoder

#: Sequences kept open at once; beyond that the fullest ones are closed.
OPEN_SEQUENCES = 2048


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each capacity weighs in choosing a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    #: ``norm`` leaves the shortest weighted residual; ``dot`` aligns the piece with the residual.
    rule: str = "norm"


class OpenSequences:
    """Residual capacities of the sequences that still take pieces."""

    def __init__(self, capacity: Capacity, first_id: int):
        self.full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
        self.weights = np.array(capacity.weights) / self.full**2
        self.rule = capacity.rule
        self.next_id = first_id
        self.room = np.zeros((3, 0))
        self.ids = np.zeros(0, dtype=np.int64)

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence id and offset of each piece; pieces are placed longest first, ties in the given order."""
        ids, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        # Room for every piece to open a sequence of its own.
        n = len(self.ids)
        room = np.concatenate([self.room, np.zeros((3, len(lengths)))], axis=1)
        names = np.concatenate([self.ids, np.zeros(len(lengths), dtype=np.int64)])
        for i in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
            at = self._best(room[:, :n], need) if lengths[i] < self.full[0] else -1
            if at < 0:
                if (need > self.full).any():
                    raise ValueError(f"a piece of {lengths[i]} tokens exceeds the capacity of an empty sequence")
                at, n = n, n + 1
                room[:, at], names[at] = self.full, self.next_id
                self.next_id += 1
            ids[i], offsets[i] = names[at], self.full[0] - room[0, at]
            room[:, at] -= need
            if room[0, at] < 1 or room[1, at] < 1 or room[2, at] < 1:  # full: the last open one takes its place
                n -= 1
                room[:, at], names[at] = room[:, n], names[n]
        keep = np.argsort(-room[0, :n], kind="stable")[:OPEN_SEQUENCES]
        self.room, self.ids = room[:, keep], names[keep]
        return ids, offsets

    def _best(self, room: np.ndarray, need: np.ndarray) -> int:
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2]))
        if not len(fits):
            return -1
        if self.rule == "dot":
            return int(fits[np.argmax((self.weights * need) @ room[:, fits])])
        return int(fits[np.argmin(self.weights @ (room[:, fits] - need[:, None]) ** 2)])


def pack(documents: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity(), end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id``, ``offset``.

    A document is its token ids and ``end_id``; only one longer than a sequence
    is cut. ``tokens`` holds the piece's ids as little-endian unsigned 32-bit
    numbers. A null or empty text is a piece of ``end_id`` alone, a null id
    stays null, repeated rows are packed each, an empty table gives no rows,
    and other columns of the input are not read.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {id_type}, piece int, start bigint, length bigint, tokens binary, "
              "sequence_id bigint, `offset` bigint")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        sequences = OpenSequences(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, 1):
                yield _packed_slice(part, encoder, sequences, capacity.tokens, end_id, id_column)

    return documents.select(id_column, text_column).mapInArrow(packed, schema)


def _packed_slice(part, encoder, sequences, most, end_id, id_column) -> pa.RecordBatch:
    ids, edges = encoder.encode_texts(pa.compute.fill_null(part.column(1), ""), end_id)
    lengths = np.diff(edges)
    pieces = -(-lengths // most)
    row = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * most
    size = np.minimum(lengths[row] - start, most)
    sequence, offset = sequences.place(size)
    ends = np.concatenate([[0], np.cumsum(size)]) * 4
    tokens = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)),
                                                            pa.py_buffer(ids.astype("<u4"))])
    columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size),
               tokens, pa.array(sequence), pa.array(offset)]
    return pa.RecordBatch.from_arrays(columns, [id_column, "piece", "start", "length", "tokens", "sequence_id", "offset"])
