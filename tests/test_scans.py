"""The sliced ordered scans against brute-force running sums and previous values."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from caseledger.operators.scans import previous_values, running_sums


def _data(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        key = rng.choice(["a", "b", "c"])
        # Slices of 13 consecutive seqs: every key spreads over many slices, some of them empty.
        rows.append((key, seq, seq // 13, rng.choice([-1, 0, 1, 2]), rng.choice([None, "x", "y", None])))
    return rows


def test_running_sums_and_previous_values_match_brute_force(spark):
    for seed in range(3):
        rows = _data(seed)
        df = spark.createDataFrame(rows, "k string, seq long, slice long, v long, w string")
        sums = running_sums(df, ["k"], "seq", "slice", {"inc": F.col("v")})
        sums = running_sums(sums, ["k"], "seq", "slice", {"exc": F.col("v")}, inclusive=False)
        prev = previous_values(sums, ["k"], "seq", "slice", {"p": F.when(F.col("w").isNotNull(), F.struct("w"))})
        got = {r["seq"]: (r["inc"], r["exc"], r["p"]["w"] if r["p"] else None) for r in prev.collect()}

        total = defaultdict(int)
        last = {}
        want = {}
        for key, seq, _, v, w in sorted(rows, key=lambda r: r[1]):
            before = total[key]
            total[key] += v
            want[seq] = (total[key], before, last.get(key))
            if w is not None:
                last[key] = w
        assert got == want


def test_keys_without_slices_are_scanned_whole(spark):
    rows = [(key, seq, None if key == "b" else part, v, w) for key, seq, part, v, w in _data(7)]
    df = spark.createDataFrame(rows, "k string, seq long, slice long, v long, w string")
    sums = running_sums(df, ["k"], "seq", "slice", {"upto": F.col("v")})
    prev = previous_values(sums, ["k"], "seq", "slice", {"p": F.when(F.col("w").isNotNull(), F.struct("w"))})
    got = {r["seq"]: (r["upto"], r["p"]["w"] if r["p"] else None) for r in prev.collect()}
    total, last, want = defaultdict(int), {}, {}
    for key, seq, _, v, w in rows:
        total[key] += v
        want[seq] = (total[key], last.get(key))
        last[key] = w or last.get(key)
    assert got == want
