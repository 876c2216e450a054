"""Find and cut word passages that stand in the corpus more than once.

Seeds: every window of a text chooses the smallest hash among its short word
runs, so equal windows choose equal seeds at the same place. Successive
windows that chose one seed form its stretch. Documents meet on equal seeds,
and each stretch is extended both ways from there:

* Stretches that are equal throughout repeat as a whole; one count settles
  them, however many copies there are.
* Where a seed stands in different stretches, one of each kind is taken and
  compared window by window, which finds where a passage really ends.

Overlapping repeated windows make up the longest repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.stored import join_back, stored
from caseledger.llm.text_batches import slices, split_words

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Runs:
    """Hashes of any word runs of a batch of texts, from running sums."""

    def __init__(self, texts: pa.StringArray):
        import xxhash

        words = split_words(texts)
        self.row, self.first = words.row, np.cumsum(words.counts) - words.counts
        codes = words.words.dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in codes.dictionary.cast(pa.binary()).to_pylist()], dtype=np.uint64)
        n = len(words.words)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes[codes.indices.to_numpy()] * _powers(_BASE, n), out=self._sums[1:])
        self._undo = _powers(_BASE_INVERSE, n)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _smallest(hashes: np.ndarray, length: int) -> np.ndarray:
    """Position of the smallest of every ``length`` successive hashes, the first of equal ones."""
    best, covered = np.arange(len(hashes)), 1
    while covered < length and len(best):
        shift = min(covered, length - covered)
        a, b = best[:-shift], best[shift:]
        best = np.where(hashes[b] < hashes[a], b, a)
        covered += shift
    return best


def stretches(texts: pa.StringArray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """For every stretch of the texts: its text's position, the hashes of seed and stretch, its first and last window."""
    runs = _Runs(texts)
    n = len(runs.row)
    starts = np.arange(max(n - window + 1, 0))
    starts = starts[runs.row[starts] == runs.row[starts + window - 1]]
    if not len(starts):
        nothing = np.zeros(0, dtype=np.int64)
        return nothing, nothing.view(np.uint64), nothing.view(np.uint64), nothing, nothing
    at = np.arange(n - gram + 1)
    grams = runs.hashes(at, at + gram)
    chosen = _smallest(grams, window - gram + 1)[starts]
    edge = np.flatnonzero(np.diff(chosen)) + 1
    first, last = starts[np.append(0, edge)], starts[np.append(edge, len(starts)) - 1]
    row = runs.row[first]
    return row, grams[chosen[np.append(0, edge)]], runs.hashes(first, last + window), first - runs.first[row], last - runs.first[row]


def _seeds(documents: DataFrame, window: int, gram: int) -> DataFrame:
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                row, seed, stretch, first, last = stretches(part.column(1), window, gram)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(seed.view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["row", "seed", "stretch", "first", "last"])

    row = documents.schema["row"].dataType.simpleString()
    return documents.mapInArrow(made, f"row {row}, seed bigint, stretch bigint, first int, last int")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Every window of the ``mixed`` stretches of each text."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                runs = _Runs(part.column(1))
                mixed = part.column(2)
                row = np.repeat(np.arange(len(part)), np.diff(mixed.offsets.to_numpy()))
                seed, first, last, copies = (c.to_numpy() for c in mixed.flatten().flatten())
                n = last - first + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start, row = np.repeat(first, n) + step, np.repeat(row, n)
                at = start + runs.first[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(np.repeat(seed, n)), pa.array(runs.hashes(at, at + window).view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(np.repeat(copies, n))], ["row", "seed", "window", "start", "copies"])

    row = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(made, f"row {row}, seed bigint, window bigint, start int, copies bigint")


def _repeated_windows(documents: DataFrame, window: int, gram: int) -> DataFrame:
    """``row``, ``first`` and ``last``: ranges of windows that also start elsewhere."""
    seeds = stored(_seeds(documents, window, gram), "seeds")
    kinds = seeds.groupBy("seed", "stretch").agg(F.count("*").alias("copies"))
    shared = kinds.groupBy("seed").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    kinds = stored(kinds.join(shared, "seed"), "repeated-stretches")
    met = stored(join_back(seeds, kinds, ["seed", "stretch"], "copies", seeds.count()), "met-stretches")
    whole = met.where("copies > 1").select("row", "first", "last")

    one = met.where("kinds > 1").groupBy("seed", "stretch").agg(F.min(F.struct("row", "first", "last", "copies")).alias("one"))
    mixed = one.groupBy("one.row").agg(F.collect_list(F.struct("seed", "one.first", "one.last", "one.copies")).alias("mixed"))
    windows = stored(_windows(documents.join(mixed, "row"), window), "compared-windows")
    place = F.struct("row", "start")
    again = windows.groupBy("seed", "window").agg(
        F.count("*").alias("n"), (~F.min(place).eqNullSafe(F.max(place)) | (F.max("copies") > 1)).alias("again")).where("again").drop("again")
    edges = join_back(windows.where("copies = 1"), again, ["seed", "window"], "n", windows.count())
    return whole.unionByName(edges.select("row", F.col("start").alias("first"), F.col("start").alias("last")))


def cut_repeats(documents: DataFrame, window: int = 35, gram: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``repeats`` (repeated passages as word ranges, end exclusive) and ``kept`` (the other words, spaced by one).

    A passage of ``window`` words or more is repeated when it stands anywhere
    else in the table, in the same text or in another row; all its places are
    cut, the first one too. Texts shorter than a window stay whole; null and
    empty texts have no words. Repeated rows repeat each other. Other columns
    are not read; an empty table gives no rows.
    """
    rows = documents.select(F.struct(F.col(id_column).alias("row_id"), F.xxhash64(text_column).alias("text_hash")).alias("row"),
                            F.col(text_column).alias("text"))
    found = _repeated_windows(rows, window, gram).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                n_words, repeats, kept = [], [], []
                for text, ranges in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                    words = (text or b"").split()
                    passages = _joined(sorted((r["first"], r["last"] + window) for r in ranges or ()))
                    n_words.append(len(words))
                    repeats.append([{"start": a, "end": b} for a, b in passages])
                    for a, b in reversed(passages):
                        del words[a:b]
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).field(0), pa.array(n_words, pa.int64()), pa.array(repeats, passages_type), pa.array(kept, pa.binary()).cast(pa.string())],
                    [id_column, "n_words", "repeats", "kept"])

    passages_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    id_type = documents.schema[id_column].dataType.simpleString()
    return rows.join(found, "row", "left").mapInArrow(
        cut, f"`{id_column}` {id_type}, n_words bigint, repeats array<struct<start:bigint,end:bigint>>, kept string")


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, those that touch or overlap made one."""
    passages: list[tuple[int, int]] = []
    for a, b in ranges:
        if passages and a <= passages[-1][1]:
            passages[-1] = passages[-1][0], max(b, passages[-1][1])
        else:
            passages.append((a, b))
    return passages
