"""Words and characters of Arrow batches of texts, counted by column operations instead of text by text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice's texts hold about ``most_bytes``, and at least one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class Words(NamedTuple):
    """All words of a batch in order, the row of each, and the words per row."""

    words: pa.StringArray
    row: np.ndarray
    counts: np.ndarray


def buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of texts without nulls; the bytes start at the first text."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def split_words(texts: pa.StringArray, table: bytes | None = None) -> Words:
    """Cut at ASCII white space, after each byte was replaced by ``table``; null has no words."""
    texts = pc.fill_null(texts, "")
    if table is not None and len(texts):
        offsets, data = buffers(texts)
        texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)),
                                            pa.py_buffer(data.tobytes().translate(table)))
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    real = pc.greater(pc.binary_length(words), 0)
    words, row = words.filter(real), row[real.to_numpy(zero_copy_only=False)]
    return Words(words, row, np.bincount(row, minlength=len(texts)))


def count_bytes(texts: pa.StringArray, characters: str) -> np.ndarray:
    """How often any of some ASCII characters stands in each text."""
    offsets, data = buffers(pc.fill_null(texts, ""))
    wanted = np.zeros(256, dtype=bool)
    wanted[list(characters.encode("ascii"))] = True
    before = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])
    return before[offsets[1:]] - before[offsets[:-1]]
