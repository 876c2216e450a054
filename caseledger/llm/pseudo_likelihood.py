"""Score documents by masked pseudo-likelihood under a small bidirectional network.

Every word is predicted from the three words on each side of it, and a
document's score is the sum of the logarithms of those chances. Each word that
the corpus holds often enough is an outcome of its own, so the vocabulary grows
with the corpus. A rarer word is predicted by its ending, and then spelled
backwards from there by a model of letters; so every word has its own chance,
and the chances of all possible words sum to one.

The network has one hidden layer over the neighbours' embeddings. It first
chooses a group of outcomes and then one of the group, which takes far less
time than choosing among all. Groups of frequent outcomes are small and those of
rare ones large, so most choices are short. A set number of trainers share
the texts, and after each round their weights are averaged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.text_batches import buffers, slices, split_words
from caseledger.llm.tokens import LOWER_ALNUM

#: Neighbours on each side.
REACH = 3
#: Classes of endings that rare words are predicted by.
ENDINGS = 61
#: Added to the number of an ending, to tell it from the letters before it.
_ENDING = 1 << 24
#: Letters that a letter's general frequency weighs as much as.
_PRIOR = 10
#: Words that the network works on at a time.
_CHUNK = 16384


def _spelling(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's last two bytes as a number; then for each byte before them, and the start, its number with the two after it, and its word."""
    offsets, data = buffers(words)
    which = np.repeat(np.arange(len(words)), np.diff(offsets))
    letters = np.zeros(len(data) + len(words) + 2, dtype=np.int64)  # a zero stands before each word
    letters[np.arange(len(data)) + which + 1] = data
    last = offsets[1:] + np.arange(len(words))
    word = np.repeat(np.arange(len(words)), np.diff(offsets) + 1)
    at = np.flatnonzero(np.arange(len(word)) <= last[word] - 2)
    return letters[last - 1] << 8 | letters[last], letters[at + 1] << 16 | letters[at + 2] << 8 | letters[at], word[at]


def _endings(words: pa.StringArray) -> np.ndarray:
    """Each word's last two bytes as a number; a zero stands before a single one."""
    offsets, data = buffers(words)
    ends = offsets[1:]
    return np.where(ends - offsets[:-1] > 1, data[np.maximum(ends - 2, 0)].astype(np.int64), 0) << 8 | data[ends - 1]


@dataclass(frozen=True)
class Vocabulary:
    """Number 0 is the edge of a text, then the classes of endings, then the words by frequency."""

    words: pa.StringArray
    #: How often each class and each word was seen.
    counts: np.ndarray
    #: Logarithm of each ending's share of its class.
    endings: np.ndarray
    #: Letters with the two after them, in order, and the logarithms of their chances.
    spelled: np.ndarray
    spelled_logs: np.ndarray
    #: For letters not seen before two others: their own part, and that of the two.
    alone: np.ndarray
    after: np.ndarray

    def of(self, words: pa.StringArray, numbers_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and the logarithm of its chance within that number: zero for all but rare words, or for ``numbers_only``."""
        coded = words.dictionary_encode()
        number = pc.fill_null(pc.index_in(coded.dictionary, self.words), -1).to_numpy().astype(np.int64) + 1 + ENDINGS
        logs = np.zeros(len(number))
        rare = np.flatnonzero(number == ENDINGS)
        if len(rare):
            spelled = coded.dictionary.take(pa.array(rare))
            number[rare] = 1 + _endings(spelled) % ENDINGS
        if len(rare) and not numbers_only:
            ending, cells, word = _spelling(spelled)
            chance = self.alone[cells & 255] + self.after[cells >> 8]
            if len(self.spelled):
                place = np.minimum(np.searchsorted(self.spelled, cells), len(self.spelled) - 1)
                chance = np.where(self.spelled[place] == cells, self.spelled_logs[place], chance)
            logs[rare] = self.endings[ending] + np.bincount(word, weights=chance, minlength=len(rare))
        codes = coded.indices.to_numpy()
        return number[codes], logs[codes]


def vocabulary(documents: DataFrame, least_count: int = 500, text_column: str = "text") -> Vocabulary:
    """All words that stand ``least_count`` times or more in the documents, and the spelling of all others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = split_words(part.column(0), LOWER_ALNUM).words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            often = pc.greater_equal(batch.column(1), least_count)
            words, rare = batch.filter(often), batch.filter(pc.invert(often))
            ending, cells, word = _spelling(rare.column(0))
            n = rare.column(1).to_numpy()
            cells, which = np.unique(np.concatenate([ending + _ENDING, cells]), return_inverse=True)
            sums = np.bincount(which, weights=np.concatenate([n, n[word]]), minlength=len(cells)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words.column(0), pa.nulls(len(words), pa.int64()), words.column(1)], ["word", "cell", "n"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(cells), pa.string()), pa.array(cells), pa.array(sums)], ["word", "cell", "n"])

    counts = documents.select(text_column).mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.mapInArrow(told, "word string, cell bigint, n bigint").groupBy("word", "cell").agg(F.sum("n").alias("n")).toArrow()
    words = found.filter(pc.is_valid(found["word"])).sort_by([("n", "descending"), ("word", "ascending")])
    cells = found.filter(pc.is_valid(found["cell"])).sort_by("cell")
    cell, n = cells["cell"].to_numpy(), cells["n"].to_numpy().astype(np.float64)
    first = np.searchsorted(cell, _ENDING)

    endings = np.bincount(cell[first:] - _ENDING, weights=n[first:], minlength=1 << 16)
    of_class = np.arange(1 << 16) % ENDINGS
    classes = np.bincount(of_class, weights=endings)
    cell, n = cell[:first], n[:first]
    alone = np.bincount(cell & 255, weights=n, minlength=256) + 1.0
    alone /= alone.sum()
    after = np.bincount(cell >> 8, weights=n, minlength=1 << 16) + _PRIOR
    return Vocabulary(
        pa.array(words["word"].to_pylist(), pa.string()), np.concatenate([classes, words["n"].to_numpy()]),
        np.log((endings + 1) / (classes + np.bincount(of_class))[of_class]), cell,
        np.log((n + _PRIOR * alone[cell & 255]) / after[cell >> 8]), np.log(alone), np.log(_PRIOR / after))


def _numbers(texts: pa.StringArray, known: Vocabulary, numbers_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words as numbers with edges around each text; each word's place there, chance within its number and row; words per row."""
    words = split_words(texts, LOWER_ALNUM)
    place = np.arange(len(words.row)) + REACH * (words.row + 1)
    numbers = np.zeros(len(words.row) + REACH * (len(texts) + 1), dtype=np.int64)
    numbers[place], logs = known.of(words.words, numbers_only)
    return numbers, place, logs, words.row, words.counts


class _Network:
    """All weights are rows of one matrix. The first hidden unit is always one, so its weights are the outcomes' own."""

    def __init__(self, weights: np.ndarray, counts: np.ndarray):
        self.weights, self.group, self.edges = weights, *_groups(counts)
        self.embedded, self.out, self.groups, self.near, self.bias = np.split(
            weights, np.cumsum([len(counts) + 1, len(counts), len(self.edges) - 1, 2 * REACH]))

    @classmethod
    def untrained(cls, counts: np.ndarray, hidden: int = 32, seed: int = 0) -> _Network:
        """Gives every outcome its share of the counts wherever it stands."""
        n, edges = len(counts), _groups(counts)[1]
        groups = len(edges) - 1
        new = cls(np.zeros((2 * n + 2 + groups + 2 * REACH, hidden), dtype=np.float32), counts)
        new.embedded[:] = np.random.default_rng(seed).normal(0, 0.1, new.embedded.shape)
        new.near[:] = 1 + np.random.default_rng(seed + 1).normal(0, 0.5, new.near.shape)
        new.out[:, 1:] = np.random.default_rng(seed + 2).normal(0, 0.1, (n, hidden - 1))
        new.groups[:, 1:] = np.random.default_rng(seed + 3).normal(0, 0.1, (groups, hidden - 1))
        new.out[:, 0] = np.log(counts + 1)
        new.groups[:, 0] = np.log(np.add.reduceat(counts + 1, edges[:-1]))
        return new

    def logs(self, numbers: np.ndarray, slopes: _Network | None = None) -> np.ndarray:
        """Log-chance of each number but the first and last few; zero for edges. Adds to ``slopes`` how the weights would lower it."""
        n = len(numbers) - 2 * REACH
        seen = self.embedded[numbers]
        shifts = [s for s in range(2 * REACH + 1) if s != REACH]
        inner = np.repeat(self.bias, n, axis=0)
        weighed = np.empty_like(inner)
        for near, s in zip(self.near, shifts):
            inner += np.multiply(near, seen[s:s + n], out=weighed)
        inner = np.tanh(inner, out=inner)
        inner[:, 0] = 1
        own = numbers[REACH:REACH + n] - 1
        order = np.argsort(own, kind="stable")
        order = order[np.searchsorted(own[order], 0):]
        own, inner = own[order], inner[order]
        group = self.group[own]
        # Unless weights are large, no exponential can overflow or vanish.
        large = max(np.abs(w).sum(1).max() for w in (self.groups, self.out)) > 60
        found, back = _choose(inner, self.groups, group, large, slopes and slopes.groups)
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(own)] if len(own) else []
        for a, b in zip(edges, edges[1:]):
            first = self.edges[group[a]]
            part = slice(first, self.edges[group[a] + 1])
            more, more_back = _choose(inner[a:b], self.out[part], own[a:b] - first, large, slopes and slopes.out[part])
            found[a:b] += more
            if slopes:
                back[a:b] += more_back
        logs = np.zeros(n)
        logs[order] = found
        if slopes and len(own):
            whole = np.zeros((n, inner.shape[1]), dtype=np.float32)
            whole[order] = back * (1 - inner**2)
            slopes.bias[0] += whole.sum(0)
            embedded = np.zeros_like(seen)
            for i, s in enumerate(shifts):
                slopes.near[i] += np.einsum("ij,ij->j", whole, seen[s:s + n])
                embedded[s:s + n] += np.multiply(whole, self.near[i], out=weighed)
            order = np.argsort(numbers, kind="stable")
            new = np.flatnonzero(np.diff(numbers[order], prepend=-1))
            slopes.embedded[numbers[order[new]]] += np.add.reduceat(embedded[order], new)
        return logs


def _groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each outcome, and the groups' edges.

    A choice costs as many steps as there are groups and outcomes in the own
    group. That is least on average when a group's size is one over the root of its
    outcomes' share.
    """
    steps = np.sqrt((counts + 1) / (counts + 1).sum())
    first = np.diff(np.floor(np.cumsum(steps) - steps / 2), prepend=-1) > 0
    return np.cumsum(first) - 1, np.append(np.flatnonzero(first), len(counts))


def _choose(inner, weights, own, large, slope):
    """Log-chance of each row's own choice; with ``slope``, also how the loss changes with ``inner``."""
    chances = inner @ weights.T
    if large:
        chances -= chances.max(1, keepdims=True, initial=-np.inf)
    rows = np.arange(len(own))
    logs = chances[rows, own]
    np.exp(chances, out=chances)
    total = chances.sum(1, keepdims=True)
    logs = logs - np.log(total[:, 0])
    if slope is None:
        return logs, None
    chances[rows, own] -= total[:, 0]
    slope += chances.T @ (inner / total)
    return logs, chances @ weights / total


def _chunks(numbers: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts that overlap by the neighbours, so that every window is in one."""
    for a in range(0, len(numbers) - 2 * REACH, size):
        yield a, numbers[a:a + size + 2 * REACH]


def train(documents: DataFrame, known: Vocabulary, rounds: int = 4, passes: int = 1, trainers: int = 8, rate: float = 0.1,
          chunk: int = _CHUNK, text_column: str = "text") -> np.ndarray:
    """The network's weights after every window of the documents was learned from ``passes`` times, with Adagrad.

    Each of a pass's ``rounds`` reads another share of the texts. More
    ``trainers`` are faster, but each sends all its weights.
    """
    outcomes = len(known.counts)
    weights = _Network.untrained(known.counts).weights
    columns = [f"w{i}" for i in range(weights.shape[1])]

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Network(weights.copy(), known.counts)
        slopes, squares, waiting = _Network(np.zeros_like(weights), known.counts), np.ones_like(weights), 0

        def step():
            squares[:] += slopes.weights**2
            own.weights[:] -= rate * slopes.weights / np.sqrt(squares)
            slopes.weights[:] = 0

        for batch in batches:
            for part in slices(batch, 0):
                for _, numbers in _chunks(_numbers(part.column(0), known, numbers_only=True)[0], chunk):
                    own.logs(numbers, slopes)
                    waiting += len(numbers)
                    if waiting >= outcomes:  # a step takes time for every outcome
                        step()
                        waiting = 0
        step()
        changed = np.flatnonzero((squares > 1).any(1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(c) for c in own.weights[changed].T.copy())], ["at", *columns])

    for i in range(passes * rounds):
        texts = documents.select(text_column).where(F.pmod(F.xxhash64(text_column), F.lit(rounds)) == i % rounds)
        found = (texts.coalesce(trainers).mapInArrow(trained, ", ".join(["at bigint", *(f"{c} float" for c in columns)]))
                 .groupBy("at").agg(*(F.avg(c).cast("float").alias(c) for c in columns)).toArrow())
        weights = weights.copy()
        weights[found["at"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], axis=1)
    return weights


def score(documents: DataFrame, known: Vocabulary, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``log_likelihood`` (the sum over its words) and ``mean_log_likelihood``.

    A null or empty text has no words, the sum zero and no mean. Repeated rows
    come back each; other columns are not read.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _Network(weights, known.counts)
        for batch in batches:
            for part in slices(batch, 1):
                numbers, place, within, row, n = _numbers(part.column(1), known)
                logs = np.zeros(len(numbers))
                for a, some in _chunks(numbers, _CHUNK):
                    logs[a + REACH:a + len(some) - REACH] = network.logs(some)
                total = np.bincount(row, weights=logs[place] + within, minlength=len(part))
                mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), pa.array(total), mean],
                                                 [id_column, "n_words", "log_likelihood", "mean_log_likelihood"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        scored, f"`{id_column}` {id_type}, n_words bigint, log_likelihood double, mean_log_likelihood double")


def fit_and_score(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """:func:`score` by a network trained on the same documents."""
    known = vocabulary(documents, text_column=text_column)
    return score(documents, known, train(documents, known, text_column=text_column), id_column, text_column)
