"""SimHash links and components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from caseledger.llm import simhash
from caseledger.operators.components import components

SCHEMA = "doc_id long, text string, fingerprint string, component_id string, root string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= 4:
                label[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return [least.get(root(i)) for i in range(len(rows))]


def test_near_duplicates(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        words = [rng.choice("Ash oak ELM fir yew bay É fig\x85x tea sloe".split()) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 600))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "new"
            texts.append("\n".join(words))
    texts += ["", None, " \t", "one two", "one two", texts[0]]
    data = [(100 - i, t, "a", "b", "c") for i, t in enumerate(texts)]
    data += [data[5], (None, texts[7], None, None, None), (None, "only without an id", None, None, None)]
    prints = [(d[0], plain_fingerprint(d[1])) for d in data]
    expected = sorted(((d, f, c) for (d, f), c in zip(prints, plain_components(prints))), key=str)
    found = simhash.near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted(((r[0], r.fingerprint % 2**64, r.component_id) for r in found), key=str) == expected
    assert len({c for _, _, c in expected}) < len(set(texts)) - 20
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_connect_crowded_and_sparse_cells(spark):
    rng = np.random.default_rng(4)
    centre = int(rng.integers(0, 2**62))
    near = {centre ^ int(sum(1 << int(b) for b in rng.choice(64, 3, replace=False))) for _ in range(400)}
    prints = [p - 2**64 if p >= 2**63 else p for p in near | {int(x) for x in rng.integers(0, 2**63, 2000)}]
    for bands in (None, 7):
        if bands:
            simhash_bands, simhash._bands = simhash._bands, lambda *_: bands
        try:
            roots = {r.node: r.root for r in components(simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)).collect()}
        finally:
            if bands:
                simhash._bands = simhash_bands
        expected = plain_components([(p, p % 2**64) for p in prints])
        assert [roots.get(p, p) for p in prints] == expected


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(500)] + [(900, 901), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 501)}, 901: 900}


def test_keep_one_keeps_every_different_text(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choice("ash oak elm fir yew bay fig".split()) + str(rng.randrange(90)) for _ in range(60)) for _ in range(4))
    data = [(1, a), (1, a), (1, b), (2, b), (3, a), (None, c), (None, c), (None, d), (7, d), (8, ""), (9, None)]
    rows = [(i, t, "x", "y", "z") for i, t in data]
    kept = simhash.keep_one(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r[0]), r[1]) for r in kept) == sorted([("1", a), ("1", b), ("None", c), ("7", d), ("8", "")])
    assert simhash.keep_one(spark.createDataFrame([], SCHEMA)).collect() == []
