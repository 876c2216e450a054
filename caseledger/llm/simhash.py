"""SimHash near-duplicates, linked through the bit counts of fingerprint segments.

A fingerprint's 32 segments of two bits are mapped to their bit counts. The
Manhattan distance of two such vectors is never above the fingerprints'
Hamming distance, so near fingerprints are near points of a grid. The
coordinates are put into bands: when at most ``k`` bits differ, at most ``k``
bands differ, so the points share a cell formed by some ``bands - k`` bands.
Fingerprints that meet in a cell are compared bit by bit.

Only distinct fingerprints are joined, so exact copies cost one row however
many there are, and a crowded cell yields links that connect it rather than
all its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import session
from caseledger.operators.components import components
from caseledger.llm.tokens import LOWER

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
#: log2 of how seldom two random fingerprints have equal counts in one segment: chances 1/4, 1/2, 1/4.
_SEGMENT_SELECTIVITY = 1.415
#: Cells are made fine enough for about this many fingerprints at random.
_CELL_ROWS = 32
#: Cells with more rows are searched from one fingerprint to the next instead of in pairs.
_CROWDED = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; zero when it has no words."""
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    shingles = [joined[a:b] for a, b in zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())]
    digest = xxhash.xxh64_digest
    bits = np.unpackbits(np.frombuffer(b"".join([digest(s, 42) for s in shingles]), dtype=np.uint8).reshape(-1, 8), axis=1)
    whole = len(bits) // 255 * 255  # up to 255 ones fit a byte
    total = bits[whole:].sum(0, dtype=np.int64)
    if whole:
        total += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(bits)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``id_column`` and ``fingerprint`` (bigint) of every row."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_column, "fingerprint"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(made, f"`{id_column}` {id_type}, fingerprint bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each row's id, ``fingerprint`` (bigint) and ``component_id``, the smallest id reachable over links.

    Two rows are linked when at most ``most_bits`` bits of their fingerprints
    differ. A null or empty text has fingerprint zero and is linked like any
    other; repeated rows come back each. Null ids are never the smallest: the
    component id is null only where a component has no other. Other columns of
    the input are not read; an empty table gives no rows.
    """
    marked = session.cut_lineage(with_fingerprints(documents, shingle_words, id_column, text_column)
                                 .toDF("row_id", "fingerprint"))
    placed = _grouped(marked.groupBy("fingerprint").agg(F.min("row_id").alias("least_id")), most_bits)
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_fingerprint = placed.join(least, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        F.col("row_id").alias(id_column), "fingerprint", "component_id")


def keep_one(documents: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, of one document per near-duplicate group: the one with the smallest id.

    A row without an id stays only where its group has no other. Different
    texts under one id, or under none, are different documents: each group
    among them keeps its own. Of repeated rows one stays.
    """
    rows = documents.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    marked = with_fingerprints(rows.select(F.struct("row_id", "text_hash").alias("row"), "text"), shingle_words, "row", "text")
    first = F.min(F.struct(F.col("row.row_id").isNull().alias("unnamed"), "row"))
    placed = _grouped(marked.groupBy("fingerprint").agg(first.alias("first")), most_bits)
    kept = placed.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.row.row_id").alias("kept_id"), F.col("first.row.text_hash").alias("kept_hash"))
    same = documents[id_column].eqNullSafe(kept["kept_id"]) & (F.xxhash64(documents[text_column]) == kept["kept_hash"])
    return documents.join(kept, same, "left_semi").dropDuplicates([id_column, text_column])


def _grouped(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Distinct fingerprints, with their other columns, and the ``root`` that those of one group share."""
    distinct = session.cut_lineage(distinct)
    roots = components(links(distinct.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def links(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``most_bits`` bits, enough to connect all of them."""
    bands = _bands(fingerprints.count(), most_bits)
    cells = [F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(mask)) for i, mask in enumerate(_cell_masks(bands, most_bits))]
    # Two bits hold each segment's count: their exclusive or below, their conjunction above.
    points = fingerprints.select("fingerprint", F.expr(
        f"((fingerprint & {_LOW_BITS}L) ^ (shiftrightunsigned(fingerprint, 1) & {_LOW_BITS}L)) | "
        f"shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {_LOW_BITS}L, 1)").alias("counts"))
    met = points.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
    found = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _linked(batches, most_bits), "a bigint, b bigint")
    return found.distinct()


def _bands(n: int, most_bits: int) -> int:
    """The fewest bands whose cells hold few of ``n`` random fingerprints; every choice finds all links."""
    for bands in range(most_bits + 1, _SEGMENTS + 1):
        if n <= _CELL_ROWS * 2 ** (_SEGMENT_SELECTIVITY * _SEGMENTS * (bands - most_bits) / bands):
            return bands
    return _SEGMENTS


def _cell_masks(bands: int, most_bits: int) -> list[int]:
    """For each choice of ``bands - most_bits`` bands, the bits their segments' counts take up, as a signed number."""
    edges = [_SEGMENTS * i // bands for i in range(bands + 1)]
    masks = [reduce(int.__or__, (3 << 2 * s for s in range(a, b))) for a, b in zip(edges, edges[1:])]
    chosen = [reduce(int.__or__, c) for c in itertools.combinations(masks, bands - most_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _linked(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each cell; rows come sorted by cell."""
    cell, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            prints = np.concatenate([prints, batch.column(0).to_numpy()])
            cell = np.concatenate([cell, batch.column(1).to_numpy()])
        if not len(cell):
            continue
        # The last cell may go on in the next batch.
        whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
        for a, b in _links_of_cells(cell[:whole], prints[:whole], most_bits):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        cell, prints = cell[whole:], prints[whole:]


def _links_of_cells(cell, prints, most_bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    edges = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]]) if len(cell) else np.zeros(1, dtype=np.int64)
    sizes = np.diff(edges)
    for k in np.flatnonzero(sizes > _CROWDED):
        yield from _links_of_crowd(prints[edges[k]:edges[k + 1]], most_bits)
    # In the other cells, each row meets those up to _CROWDED - 1 places further on.
    left = np.repeat(np.where(sizes > _CROWDED, 0, edges[1:]), sizes) - np.arange(len(cell)) - 1
    at = np.flatnonzero(left > 0)
    for step in range(1, _CROWDED):
        if not len(at):
            return
        a, b = prints[at], prints[at + step]
        near = _distance(a, b) <= most_bits
        if near.any():
            yield a[near], b[near]
        at = at[left[at] > step]


def _links_of_crowd(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected: each fingerprint is reached once."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _distance(rest, one) <= most_bits
            if near.any():
                yield np.full(int(near.sum()), one), rest[near]
                reached += rest[near].tolist()
                rest = rest[~near]


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
