"""Pseudo-likelihood: counts and sums against plain Python, chances that sum to one, and accuracy on held-out word order."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from caseledger.llm import pseudo_likelihood as pl

SCHEMA = "doc_id long, text string, n_words string, word string, n string"


def sentence(rng):
    return " ".join(f"{rng.choice(['the', 'a'])} {rng.choice(['cat', 'dog', 'cow'])} {rng.choice(['sees', 'likes'])}" for _ in range(rng.randrange(5, 15)))


def test_counts_scores_and_held_out_order(spark):
    rng = random.Random(5)
    data = [(i, sentence(rng), "a", "b", "c") for i in range(300)] + [(300, None, "", "", ""), (301, " .", "", "", ""), (None, "The cat", "", "", "")]
    table = spark.createDataFrame([*data, data[0]], SCHEMA)
    words = Counter(w for d in [*data, data[0]] for w in (d[1] or "").lower().replace(".", "").split())
    known = pl.vocabulary(table, 5)
    assert known.words.to_pylist() == sorted(words, key=lambda w: (-words[w], w))
    assert known.counts.sum() == sum(words.values())
    weights = pl.train(table, known, rounds=1, passes=6, chunk=128)
    network = pl._Network(weights, known.counts)
    edges = [0] * pl.REACH
    the, cat = known.of(pa.array(["the", "cat"]))[0]
    every = [network.logs(np.array([*edges, i, cat, *edges]))[0] for i in range(1, len(known.counts) + 1)]
    np.testing.assert_allclose(np.exp(every).sum(), 1, rtol=1e-4)
    found = {r[0]: r for r in pl.score(table, known, weights).collect()}
    assert abs(found[None].log_likelihood - network.logs(np.array([*edges, the, cat, *edges])).sum()) < 1e-4
    assert found[300][1:] == found[301][1:] == (0, 0.0, None)
    held_out = []
    for i in range(200):
        text = sentence(rng).split()
        held_out += [(2 * i, " ".join(text), "", "", ""), (2 * i + 1, " ".join(rng.sample(text, len(text))), "", "", "")]
    scores = {r[0]: r.log_likelihood for r in pl.score(spark.createDataFrame(held_out, SCHEMA), known, weights).collect()}
    assert sum(scores[2 * i] > scores[2 * i + 1] for i in range(200)) >= 198


def test_slopes():
    rng = np.random.default_rng(3)
    counts = np.arange(1.0, 12)
    network = pl._Network.untrained(counts, hidden=4)
    network = pl._Network(network.weights.astype(np.float64), counts)
    slopes = pl._Network(np.zeros_like(network.weights), counts)
    numbers = np.concatenate([[0] * 3, rng.integers(1, 12, 20), [0] * 3, rng.integers(1, 12, 9), [0] * 3])
    network.logs(numbers, slopes)
    for at in np.ndindex(network.weights.shape):
        before, sums = network.weights[at], []
        for change in (1e-5, -1e-5):
            network.weights[at] = before + change
            sums.append(-network.logs(numbers).sum())
        network.weights[at] = before
        assert abs((sums[0] - sums[1]) / 2e-5 - slopes.weights[at]) < 1e-3


def test_rare_words_have_their_own_chances(spark):
    # Made-up words: the nonsense has the same endings as the rare words.
    rare = [f"{a}{b}tion" for a in ("rela", "na", "sta", "mo", "crea") for b in ("", "la", "ra")]
    table = spark.createDataFrame([(i, f"the {w} of the {w}", "", "", "") for i, w in enumerate(rare)], SCHEMA)
    known = pl.vocabulary(table, 10)
    assert known.words.to_pylist() == ["the", "of"]
    weights = pl.train(table, known)
    texts = spark.createDataFrame([(0, "the relation of the nation", "", "", ""), (1, "the xqzwkion of the vjxion", "", "", "")], SCHEMA)
    scores = {r[0]: r.log_likelihood for r in pl.score(texts, known, weights).collect()}
    assert scores[0] > scores[1] + 5
    every = pa.array([chr(a) + chr(b) for a in range(97, 123) for b in range(97, 123)] + [chr(a) for a in range(97, 123)])
    number, logs = known.of(every)
    assert max(np.bincount(number, weights=np.exp(logs))) <= 1


def test_distant_neighbours_count():
    network = pl._Network.untrained(np.ones(9))
    a, b = (network.logs(np.array([0, 0, 0, 1, 2, 3, far, 0, 0, 0]))[0] for far in (4, 5))
    assert a != b


def test_empty_table(spark):
    assert pl.fit_and_score(spark.createDataFrame([], SCHEMA)).collect() == []
