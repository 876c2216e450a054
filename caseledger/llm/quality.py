"""Quality rules as a short-circuit cascade, cheapest rejection first.

Each rule looks at a batch of texts and says which ones it rejects. On a small
sample, every rule's time per byte and share of rejections are measured; the
rules are then applied in order of rejections per cost, each only to the texts
that all earlier rules kept. A text is kept when no rule rejects it, so the
order changes the time taken and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseledger.llm.text_batches import count_bytes, slices, split_words

SYMBOLS = "#*$%&|<>"
#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[pa.StringArray], np.ndarray]


def repeated_words(texts: pa.StringArray, window: int = 5) -> np.ndarray:
    """Words of each text inside a run of ``window`` words that the text holds twice or more."""
    words, row, counts = split_words(texts)
    runs = len(words) - window + 1
    if runs <= 0:
        return np.zeros(len(texts), dtype=np.int64)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    # A 64-bit hash of the row and the run's words; each part is mixed in before the next.
    key = np.zeros(runs, dtype=np.uint64)
    for part in (row[:runs].astype(np.uint64), *(codes[i:i + runs] for i in range(window))):
        key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    inside = np.flatnonzero(row[:runs] == row[window - 1:])
    which = pa.array(key[inside]).dictionary_encode().indices.to_numpy()
    again = inside[np.bincount(which)[which] > 1] if len(which) else inside
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + window, -1)
    return np.bincount(row[np.cumsum(covered[:-1]) > 0], minlength=len(texts))


def duplicate_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and how many of them equal an earlier one."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    lines = split.flatten()
    real = pc.match_substring_regex(lines, r"[^\t\n\x0B\f\r ]").to_numpy(zero_copy_only=False)
    codes = lines.dictionary_encode()
    key = row[real].astype(np.int64) * max(1, len(codes.dictionary)) + codes.indices.to_numpy()[real]
    first = np.unique(key) // max(1, len(codes.dictionary))
    n = np.bincount(row[real], minlength=len(texts))
    return n, n - np.bincount(first, minlength=len(texts))


def statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, duplicate lines, and words in repeated runs."""
    words = split_words(texts)
    chars = np.bincount(words.row, weights=pc.utf8_length(words.words).to_numpy(), minlength=len(texts))
    return {"n_words": words.counts, "word_chars": chars.astype(np.int64), "n_symbols": count_bytes(texts, SYMBOLS),
            "n_dup_lines": duplicate_lines(texts)[1], "n_repeat_words": repeated_words(texts)}


def _letters(texts):
    """Bytes of ASCII letters and of non-ASCII characters."""
    ascii_letters = count_bytes(texts, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    other = pc.fill_null(pc.binary_length(texts), 0).to_numpy() - count_bytes(texts, "".join(map(chr, range(128))))
    return ascii_letters + other


def _visible(texts):
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy() - count_bytes(texts, "\t\n\x0b\f\r ")


def _long_words(texts):
    words = split_words(texts)
    chars = np.bincount(words.row, weights=pc.utf8_length(words.words).to_numpy(), minlength=len(texts))
    long = chars > 30 * np.maximum(words.counts, 1)
    some = pc.fill_null(texts.filter(pa.array(long)), "")
    letters, unspaced = (pc.count_substring_regex(some, p).to_numpy() for p in (r"[\p{L}\p{M}]", UNSPACED))
    long[long] = 2 * unspaced <= letters
    return long


def _mostly_duplicate_lines(texts):
    n, again = duplicate_lines(texts)
    return 2 * again > n


#: Rules for web text in any language. A text is rejected that has fewer than ten words, a fifth of its words in
#: repeated runs, more than half of its lines repeated, three symbols to ten words, few letters, or no word breaks in a script that has them.
RULES = (
    Rule("too_short", lambda t: split_words(t).counts < 10),
    Rule("repetitive", lambda t: 100 * repeated_words(t) > 20 * split_words(t).counts),
    Rule("duplicate_lines", _mostly_duplicate_lines),
    Rule("symbols", lambda t: 10 * count_bytes(t, SYMBOLS) > 3 * split_words(t).counts),
    Rule("few_letters", lambda t: 2 * _letters(t) < _visible(t)),
    Rule("long_words", _long_words),
)


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text",
                sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejections per second, as measured on at most ``sample_rows`` rows; ties keep the given order."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, rejected = np.full(len(rules), 1e-9), np.zeros(len(rules), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += int(rule.rejects(part.column(0)).sum())
                    cost[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(rejected / cost)], ["rule", "gain"])

    # As one partition, the rows are read by one task that stops at the limit, and none are shuffled.
    sample = documents.select(text_column).coalesce(1).limit(sample_rows)
    gains = dict.fromkeys(range(len(rules)), 0.0)
    for r in sample.mapInArrow(measured, "rule bigint, gain double").collect():
        gains[r.rule] += r.gain
    return [rules[i] for i in sorted(gains, key=lambda i: -gains[i])]


def first_rejection(texts: pa.StringArray, rules: Sequence[Rule]) -> np.ndarray:
    """Position of the rule that rejects each text, or -1; a rule sees only what the earlier ones kept."""
    found = np.full(len(texts), -1)
    left = np.arange(len(texts))
    for i, rule in enumerate(rules):
        if not len(left):
            break
        out = np.asarray(rule.rejects(texts.take(pa.array(left))), dtype=bool)
        found[left[out]] = i
        left = left[~out]
    return found


def judge(documents: DataFrame, rules: Sequence[Rule] | None = None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Each row's id, its :func:`statistics`, and ``rejected_by``: the name of the rule that ended it, null when kept.

    ``rules`` are applied in the given order; by default the standard rules in
    the order measured on the table. A null text counts as empty, which has too
    few words. Repeated rows come back each; other columns are not read.
    """
    rules = order_rules(documents, text_column=text_column) if rules is None else list(rules)
    id_type = documents.schema[id_column].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([r.name for r in rules] + [None], pa.string())
        for batch in batches:
            for part in slices(batch, 1):
                counts = statistics(part.column(1))
                rejected = names.take(pa.array(first_rejection(part.column(1), rules) % len(names)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, counts.values()), rejected],
                                                 [id_column, *counts, "rejected_by"])

    return documents.select(id_column, text_column).mapInArrow(
        judged, f"`{id_column}` {id_type}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                "n_repeat_words bigint, rejected_by string")


def keep_good(documents: DataFrame, rules: Sequence[Rule] | None = None, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text no rule rejects."""
    rules = order_rules(documents, text_column=text_column) if rules is None else list(rules)
    column = documents.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield part.filter(pa.array(first_rejection(part.column(column), rules) < 0))

    return documents.mapInArrow(kept, documents.schema)
