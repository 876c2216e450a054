"""Aligned tokens against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseledger.llm import alignment, jobs

SCHEMA = "doc_id long, text string, n_best string, groups string, row_id string"
TEXTS = ["The quick brown fox isn't 12345 over", "a  b   c", " lead", "trail ", "trail \n", "x\n \n y", "x \t\n\n  y z\n", "é ё 東京 🦊 ﬁ é",
         "a▁b", "▁", "<s> </s> <unk> <|endoftext|> <0x41>", " ", "\n", "a\x00b", "a  b　 c\x85 d", "don't we'll I'M", "" , None,
         "http://example.com/a_b?c=d&e=%20", "​ zero ﻿", "   x", "Z" * 3000, "x" + " " * 50 + "y"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, paths):
    a_tokens, b_tokens = alignment._tokenizers(*paths)
    byte_of = dict(zip(range(len(b_tokens.bytes)), b_tokens.bytes))

    def spans(sizes):
        ends = np.cumsum(sizes).tolist()
        return list(zip([0, *ends], ends))

    aligned = []
    for text in texts:
        if not text:
            aligned.append(None)
            continue
        a = a_tokens.tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = b_tokens.model.encode(text)
        if b"".join(byte_of[i] for i in b) != b" " + text.encode():
            aligned.append(None)
            continue
        a_spans, b_spans = spans([a_tokens.sizes[i] for i in a]), spans([b_tokens.sizes[i] for i in b])
        assert a_spans[-1][1] == len(text.encode()) + 1
        links = [(a[i], b[j]) for i, s in enumerate(a_spans) for j, t in enumerate(b_spans) if s[0] < t[1] and t[0] < s[1]]
        cuts = sorted({s[1] for s in a_spans} & {t[1] for t in b_spans})
        groups = ";".join(",".join(str(x) for x, s in zip(a, a_spans) if c0 < s[1] <= c) + "|" + ",".join(str(x) for x, s in zip(b, b_spans) if c0 < s[1] <= c)
                          for c0, c in zip([0, *cuts], cuts))
        aligned.append((len(a), len(b), len(cuts), links, groups))
    counts = Counter(pair for x in aligned if x for pair in x[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*x[:3], len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]), x[4]) if x else (0,) * 6 + (None,) for x in aligned]


@pytest.mark.parametrize("most_pairs", [4_000_000, 150])
def test_against_byte_ranges(spark, paths, most_pairs):
    rng = random.Random(13)
    word = lambda: rng.choice(["house", "unbelievable", "tokenizer", "Straße", "año", "3.14", "--", "xqzt", "\n", "", "東"]) + rng.choice(["", ",", "s", "\t"])
    texts = TEXTS + [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(60)] + [TEXTS[0]]
    rows = [(i // 2, t, "x", "y", "z") for i, t in enumerate(texts)]
    found = alignment.align(spark.createDataFrame(rows, SCHEMA).repartition(3), *paths, most_pairs=most_pairs).collect()
    expected = [(r[0], *p) for r, p in zip(rows, plain(texts, paths))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_texts(spark, paths):
    assert alignment.align(spark.createDataFrame([], SCHEMA), *paths).collect() == []
    assert alignment.align(spark.createDataFrame([(1, None, None, None, None)], SCHEMA), *paths).collect() == [(1, 0, 0, 0, 0, 0, 0, None)]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 50_000))
    hashed = alignment.PairHash(keys)
    assert np.array_equal(np.sort(hashed.places(keys)), np.arange(len(keys)))
    table = alignment.PairCounts(hashed, keys[np.argsort(hashed.places(keys))], np.ones(len(keys), dtype=np.int64))
    others = np.setdiff1d(np.arange(100_000), keys)
    assert table.of(keys).all() and not table.of(others).any()


def test_words_of_a_sliced_batch(paths):
    texts = pa.array(["one two", "three  four", None, "five"]).slice(1)
    found = alignment.Aligned(texts, *alignment._tokenizers(*paths))
    assert found.real.tolist() == [True, False, True]


def test_digest(spark, paths, tmp_path):
    spark.createDataFrame([(1, "one two", None, None, None), (2, "", None, None, None)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.groups_sha256 for r in jobs.aligned_documents(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(plain(["one two"], paths)[0][6].encode()).hexdigest(), 2: ""}
