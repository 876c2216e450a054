"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from caseledger.llm import jobs, repeats

SCHEMA = "doc_id long, text string, row string, seed string, kept string"


def plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        hit = {j for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept.append((len(w), len(hit), " ".join(x for j, x in enumerate(w) if j not in hit)))
    return kept


def made_up_texts(rng, window):
    word = lambda: rng.choice("ash Oak elm fir yew bay É fig\x85x".split()) + str(rng.randrange(60))
    passages = [[word() for _ in range(rng.randrange(window - 2, 3 * window))] for _ in range(12)]
    texts = []
    for _ in range(120):
        words = [word() for _ in range(rng.randrange(2 * window))]
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(3):]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts + ["", None, " \n", "a " * 300, "b " * window, "b " * (window - 1), "c d " * 200, texts[0], texts[0]]


def test_against_all_windows(spark):
    rng = random.Random(11)
    for window, gram in ((35, 8), (6, 2), (5, 5)):
        texts = made_up_texts(rng, window)
        data = [(None if i % 9 == 0 else i // 2, t, "x", "y", "z") for i, t in enumerate(texts)]
        data += [data[4], data[18]]
        found = repeats.cut_repeats(spark.createDataFrame(data, SCHEMA).repartition(3), window, gram).collect()
        expected = [(d[0], *p) for d, p in zip(data, plain([d[1] for d in data], window))]
        assert sorted(((r.doc_id, r.n_words, sum(p.end - p.start for p in r.repeats), r.kept) for r in found), key=str) == sorted(expected, key=str)
        assert sum(e[2] for e in expected) > 1000
    assert repeats.cut_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_many_copies_and_variants_of_one_text(spark):
    rng = random.Random(12)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [" ".join(base)] * 300
    for i in range(200):
        words = list(base)
        words[rng.randrange(120)] = f"v{i}"
        texts.append(" ".join(words))
    found = repeats.cut_repeats(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, sum(p.end - p.start for p in r.repeats), r.kept) for r in found) == [
        (i, *p) for i, p in enumerate(plain(texts, 35))]


def test_digest_of_what_is_kept(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, None, None, None), (2, "start " + text + " end", None, None, None), (3, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda kept: hashlib.sha256(kept.encode()).hexdigest()
    assert sorted(map(tuple, jobs.unrepeated_documents(spark, str(tmp_path)).collect())) == [
        (1, 60, 60, digest("")), (2, 62, 60, digest("start end")), (3, 0, 0, digest(""))]
