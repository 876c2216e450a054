"""Align the tokens of two tokenizers by bytes, and count how often any two ids meet.

One tokenizer is byte-level, the other writes pieces. Where tokens of both end
at the same byte, a text is cut into groups. Two tokens are linked where their
bytes overlap. The links of all texts are counted per pair of ids:

1. Every task aligns its texts and counts the pairs it meets.
2. The distinct pairs get a minimal perfect hash, so counts are plain vectors:
   tasks fill one from their share of the first counts, and the vectors are added.
3. A second pass aligns the texts again and looks up the count of each link.

Neither tokenizer joins anything across a space that follows a visible
character, so each distinct word of a batch is aligned once.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.stored import stored
from caseledger.llm.text_batches import slices

#: How the byte-level vocabulary cuts texts before it merges.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends that a word can't be cut after, or no word at all.
_OPEN_END = r"[\s\p{Z}\x0B\x1C-\x1F\x{85}]\z|^\z"
#: Words for the faster of two equal encoders: short, of ASCII and Latin letters, with a visible end.
_PLAIN_WORD = r"^[\t\n\r\x20-\x7EÀ-ƿ]{0,200}[\x21-\x7EÀ-ƿ]\z"
_LINE = 4096
#: Bytes of text aligned at a time: an alignment takes many times their space.
_SLICE_BYTES = 4 << 20


class ByteTokens:
    """Ids of a byte-level ``tokenizers`` JSON file; special tokens count as plain text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Each byte is written as one character: visible ones as themselves, the others as those beyond.
        alphabet = sorted(ByteLevel.alphabet())
        hidden = [b for b in range(256) if chr(b) not in alphabet]
        byte_of = {c: ord(c) if ord(c) < 256 else hidden.pop(0) for c in alphabet}
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        special = self.tokenizer.get_added_tokens_decoder()
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocabulary.items() if i not in special}
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(p) for p in ranks]
        self._fast = tiktoken.Encoding("bytes", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, a space before each, and how many ids each word has."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
        some = words.filter(pa.array(plain))
        fast = np.asarray(self._fast.encode_to_numpy("".join(f" {w}" for w in some.to_pylist())), dtype=np.int64)
        word_ends = np.cumsum(pc.binary_length(some).to_numpy().astype(np.int64) + 1)
        fast_counts = np.diff(np.searchsorted(np.cumsum(self.sizes[fast]), word_ends), prepend=-1)
        slow = [e.ids for e in self.tokenizer.encode_batch([f" {w}" for w in words.filter(pa.array(~plain)).to_pylist()],
                                                           add_special_tokens=False)]
        counts = np.zeros(len(words), dtype=np.int64)
        counts[plain], counts[~plain] = fast_counts, [len(x) for x in slow]
        ids, from_fast = np.empty(counts.sum(), dtype=np.int64), np.repeat(plain, counts)
        ids[from_fast], ids[~from_fast] = fast, list(itertools.chain.from_iterable(slow))
        return ids, counts


class PieceTokens:
    """Ids of a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in zip(ids, self.model.id_to_piece(list(ids)))]
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the words, how many each word has, and whether their bytes are the word's, a space before it."""
        words = words.to_pylist()
        found = self.model.encode(words, num_threads=1)
        counts = np.array([len(x) for x in found], dtype=np.int64)
        same = np.array([b"".join([self.bytes[i] for i in ids]) == b" " + w.encode() for ids, w in zip(found, words)], dtype=bool)
        return np.array(list(itertools.chain.from_iterable(found)), dtype=np.int64), counts, same


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_path), PieceTokens(piece_path)


def _per(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Exact sums of the values between successive edges."""
    return np.diff(np.append(0, np.cumsum(values))[edges])


class Aligned:
    """The aligned words of a batch of texts, and where the texts use them."""

    def __init__(self, texts: pa.StringArray, byte_tokens: ByteTokens, piece_tokens: PieceTokens):
        words, self.edges, self.word = _words(texts)
        a, n_a = byte_tokens.encode(words)
        b, n_b, same = piece_tokens.encode(words)
        filled = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
        #: Texts whose tokens spell them out.
        self.real = filled & (_per(self.edges, ~same[self.word]) == 0)
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        self.n_a, self.n_b = n_a * same, n_b * same
        a_ends, b_ends = np.cumsum(byte_tokens.sizes[a]), np.cumsum(piece_tokens.sizes[b])
        word_ends = np.cumsum((pc.binary_length(words).to_numpy().astype(np.int64) + 1) * same)
        # Between two neighbouring ends of any token lies one overlap of two tokens.
        ends = np.union1d(a_ends, b_ends)
        self.a, self.b = a[np.searchsorted(a_ends, ends)], b[np.searchsorted(b_ends, ends)]
        self.links = np.append(0, np.searchsorted(ends, word_ends, side="right"))
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.groups = np.append(0, np.searchsorted(shared, word_ends, side="right"))
        self._tokens = [(a, np.append(0, np.searchsorted(a_ends, shared, side="right"))),
                        (b, np.append(0, np.searchsorted(b_ends, shared, side="right")))]

    def written(self) -> pa.StringArray:
        """The groups of each text, as ``a1,a2|b1;a3|b2``; null without tokens."""
        sides = [_joined(pa.array(ids).cast(pa.string()), edges, ",") for ids, edges in self._tokens]
        groups = pc.binary_join_element_wise(*sides, "|")
        of_words = _joined(groups, self.groups, ";")
        texts = _joined(of_words.take(pa.array(self.word)), self.edges, ";")
        return pc.if_else(pa.array(self.real), texts, None)

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        return np.where(self.real, _per(self.edges, of_words[self.word]), 0)


def _joined(strings: pa.StringArray, edges: np.ndarray, separator: str) -> pa.StringArray:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), strings), separator)


def _words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Distinct words, the edges of each text among its words, and which word stands at each place.

    Texts are cut at spaces, but not beside other white space, where a token may reach across.
    """
    split = pc.split_pattern(pc.fill_null(texts, ""), " ")
    edges = split.offsets.to_numpy().astype(np.int64)
    parts = split.flatten().dictionary_encode()
    edges = edges - edges[0]
    codes = parts.indices.to_numpy()
    open_end = pc.match_substring_regex(parts.dictionary, _OPEN_END).to_numpy(zero_copy_only=False)[codes]
    empty = pc.equal(pc.binary_length(parts.dictionary), 0).to_numpy(zero_copy_only=False)[codes]
    goes_on = np.append(False, open_end[:-1]) | empty if len(codes) else np.zeros(0, dtype=bool)
    goes_on[edges[:-1]] = False
    if goes_on.any():
        starts = np.flatnonzero(~goes_on)
        parts = _joined(parts.dictionary.take(parts.indices), np.append(starts, len(codes)), " ").dictionary_encode()
        edges, codes = np.searchsorted(starts, edges), parts.indices.to_numpy()
    return parts.dictionary, edges, codes


class PairHash:
    """Minimal perfect hash: gives each key of a set its own place from 0 on, without gaps.

    Every level has a bit for each place that exactly one of the remaining keys
    falls on; the other keys go on to the next level. A key's place is the
    number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        before = 0
        while len(keys):
            size = 2 * len(keys) + 1
            at = self._spread(keys, len(self._levels), size)
            alone = np.bincount(at, minlength=-(-size // 64) * 64) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = before + np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self._levels.append((words, ranks[:-1], size))
            before, keys = int(ranks[-1]), keys[~alone[at]]

    @staticmethod
    def _spread(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        h = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; a key outside the set gets any place, or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, ranks, size) in enumerate(self._levels):
            at = self._spread(keys[left], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (ranks[at >> 6] + below)[hit]
            left = left[~hit]
        return found


class PairCounts(NamedTuple):
    """Counts of pairs at their hashed places, with the pairs to check them by."""

    places: PairHash
    pairs: np.ndarray
    counts: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for one that isn't here."""
        if not len(self.pairs):
            return np.zeros(len(pairs), dtype=np.int64)
        at = self.places.places(pairs)
        return np.where((at >= 0) & (self.pairs[at] == pairs), self.counts[at], 0)


def _first_counts(texts: DataFrame, paths: tuple[str, str], most: int = 1 << 20) -> DataFrame:
    """``pair`` and ``n``: the links of each task's texts, counted per pair of ids."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*paths)
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0, _SLICE_BYTES):
                found = Aligned(part.column(0), *tokenizers)
                used = np.bincount(found.word[np.repeat(found.real, np.diff(found.edges))], minlength=len(found.n_a))
                new = found.a * len(tokenizers[1].sizes) + found.b
                pairs, counts = _summed(np.append(pairs, new), np.append(counts, np.repeat(used, np.diff(found.links))))
                if len(pairs) > most:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return texts.mapInArrow(counted, "pair bigint, n bigint").where("n > 0")


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _count_vector(first_counts: DataFrame, pairs: np.ndarray) -> PairCounts:
    """Add the tasks' counts up as vectors indexed by the pairs' hash, a line of each vector at a time."""
    spark = first_counts.sparkSession
    hashed = PairHash(pairs)
    shared = spark.sparkContext.broadcast(hashed)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(-(-len(pairs) // _LINE) * _LINE, dtype=np.int64)
        for batch in batches:
            np.add.at(vector, shared.value.places(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield _lines({i: line for i, line in enumerate(vector.reshape(-1, _LINE)) if line.any()})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[i] = totals.get(i, 0) + line.values.to_numpy()
        yield _lines(totals)

    schema = "line int, counts array<bigint>"
    counts = np.zeros(-(-len(pairs) // _LINE) * _LINE, dtype=np.int64)
    for r in first_counts.mapInArrow(filled, schema).repartition("line").mapInArrow(added, schema).toLocalIterator():
        counts[r.line * _LINE:(r.line + 1) * _LINE] = r.counts
    at_place = np.empty_like(pairs)
    at_place[hashed.places(pairs)] = pairs
    return PairCounts(hashed, at_place, counts[:len(pairs)])


def _lines(lines: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int32()), pa.array(list(lines.values()), pa.list_(pa.int64()))],
                                      ["line", "counts"])


def align(documents: DataFrame, byte_path: str, piece_path: str, most_pairs: int = 4_000_000, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``a`` are the tokens of the byte-level vocabulary file, given the text after
    a space, ``b`` those of the piece model, which puts a space itself. ``groups``
    lists the ids as ``a1,a2|b1;a3|b2``. ``count_sum`` adds up, over the
    links, how many links of the whole table join the same two ids; ``n_best``
    counts the links whose count no other pair with their ``b`` exceeds.

    Null and empty texts, and those that the tokens don't spell out byte by
    byte, have no tokens: zeros, and null ``groups``. Repeated rows come back
    each, and count each. Other columns are not read.

    Counts are held for ``most_pairs`` pairs at a time; where there are more,
    the second pass runs once for each such share of them.
    """
    spark = documents.sparkSession
    paths = byte_path, piece_path
    rows = documents.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    first = stored(_first_counts(rows.select("text"), paths), "first-pair-counts")
    shares = max(1, -(-first.select("pair").distinct().count() // most_pairs))
    share = F.pmod(F.xxhash64("pair"), F.lit(shares))
    n_b = len(_tokenizers(*paths)[1].sizes)
    tables, best = [], np.zeros(n_b, dtype=np.int64)
    for i in range(shares):
        mine = first.where(share == i)
        pairs = mine.select("pair").distinct().toArrow().column(0).combine_chunks().to_numpy()
        table = _count_vector(mine, pairs)
        np.maximum.at(best, table.pairs % n_b, table.counts)
        tables.append(spark.sparkContext.broadcast(table))
    highest = spark.sparkContext.broadcast(best)

    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for table in tables[:-1]:
        rows = stored(_looked_up(rows, paths, table, highest, last=False), "partly-counted-texts")
    return _looked_up(rows, paths, tables[-1], highest, last=True).withColumnRenamed("row_id", id_column)


def _looked_up(rows: DataFrame, paths: tuple[str, str], table, highest, last: bool) -> DataFrame:
    """Add one table's share of the counts to each row; the last one puts the alignment in the text's place."""
    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*paths)
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                found = Aligned(part.column(1), *tokenizers)
                pairs, at = np.unique(found.a * len(tokenizers[1].sizes) + found.b, return_inverse=True)
                counts = table.value.of(pairs)[at]
                is_best = (counts > 0) & (counts == highest.value[found.b])
                sums = [found.per_text(_per(found.links, is_best)) + part.column(2).to_numpy(),
                        found.per_text(_per(found.links, counts)) + part.column(3).to_numpy()]
                sizes = [found.n_a, found.n_b, np.diff(found.groups), np.diff(found.links)]
                columns = [*(found.per_text(s) for s in sizes), *sums] if last else sums
                yield pa.RecordBatch.from_arrays([part.column(0), *([] if last else [part.column(1)]), *map(pa.array, columns),
                                                  *([found.written()] if last else [])], names)

    names = ["row_id", *(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"] if last else ["text", "n_best", "count_sum"])]
    types = {"row_id": rows.schema["row_id"].dataType.simpleString(), "text": "string", "groups": "string"}
    return rows.mapInArrow(looked_up, ", ".join(f"{c} {types.get(c, 'bigint')}" for c in names))
