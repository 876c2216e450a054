"""Packing: ids equal the tokenizer's, sequences are gapless and within every capacity."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseledger.llm import packing

SCHEMA = "doc_id long, text string, tokens string, piece string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rows():
    rng = random.Random(5)
    letters = "abcdefgh ABC  'st'll 01239 !!!??.,--__ éÉñßœ Σςσ 漢字 ́ <|endoftext|> \x01    "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += [None, "", " ", "it's Don't we'll THE END", "word " * 9000, "İstanbul", "ﬁ ½ ٣", "!!!!!!!!!!!!!!!!!", "a_b__c"]
    out = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id", None, None)]


def test_ids_and_places(spark, vocabulary):
    data = rows()
    found = packing.pack(spark.createDataFrame(data, SCHEMA).repartition(3), vocabulary,
                         packing.Capacity(tokens=512, documents=9, attention=200_000 + 512 * 512)).collect()
    plain = Tokenizer.from_file(vocabulary)
    documents = {}
    for r in sorted(found, key=lambda r: r.piece):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length <= 512
        documents.setdefault((r.doc_id, r.sequence_id if r.doc_id == 3 else 0), []).append((r.start, ids))
    for (doc, _), pieces in documents.items():
        text = "no id" if doc is None else data[doc][1] or ""
        joined = []
        for start, ids in pieces[:1] if doc == 3 else pieces:
            assert start == len(joined)
            joined += ids
        assert joined == [*plain.encode(text, add_special_tokens=False).ids, 0]
    assert sum(r.doc_id == 3 and r.piece == 0 for r in found) == 2
    by_sequence = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512 and len(places) <= 9 and sum(n * n for _, n in places) <= 200_000 + 512 * 512


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_few_sequences(rule):
    lengths = np.random.default_rng(1).integers(1, 2048, 3000)
    ids, _ = packing.OpenSequences(packing.Capacity(rule=rule), 0).place(lengths)
    assert len(set(ids)) <= 1.03 * lengths.sum() / 2048


def test_empty_table(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []
