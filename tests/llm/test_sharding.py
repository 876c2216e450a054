"""Shards: the capacity against every possible cut, and whole, gapless shards."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np

from caseledger.llm import sharding

SCHEMA = "doc_id long, text string, size string, shard string, part string"


def test_smallest_capacity_of_all_cuts():
    rng = random.Random(3)
    for _ in range(150):
        sizes = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert sharding.smallest_capacity(np.array(sizes), shards) == best
        ends = sharding.cut(np.array(sizes), shards)
        assert len(ends) == shards and ends[-1] == len(sizes) and ends == sorted(ends)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *ends])) == best


def test_assignment(spark):
    rng = random.Random(4)
    texts = [None, "", "é漢"] + ["x" * rng.randrange(300) + str(i) for i in range(3000)] + ["copy " * 20] * 400
    data = [(i, t, "a", "b", "c") for i, t in enumerate(texts)] + [(5, texts[5], "", "", ""), (None, "no id", None, None, None)]
    found = sharding.assign(spark.createDataFrame(data, SCHEMA), shards=6).collect()
    assert sorted(((r[0], r.size, r.text_crc32) for r in found), key=str) == sorted(
        ((d[0], len((d[1] or "").encode()) + 8, zlib.crc32((d[1] or "").encode())) for d in data), key=str)
    sizes = {}
    for shard, rows in itertools.groupby(sorted(found, key=lambda r: (r.shard, r.slot)), key=lambda r: r.shard):
        rows = list(rows)
        assert [r.slot for r in rows] == list(range(len(rows)))
        sizes[shard] = sum(r.size for r in rows)
    assert len({r.shard for r in found if r[0] is not None and 3003 <= r[0] < 3403}) == 1
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert sharding.assign(spark.createDataFrame([], SCHEMA)).collect() == []
