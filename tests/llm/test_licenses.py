"""Licence scans: phrases against plain search, matching statistics against all runs of the templates."""

from __future__ import annotations

import random
import re

from caseledger.llm import licenses

SCHEMA = "doc_id long, text string, n_words string, spans string"


def test_matching_statistics():
    rng = random.Random(2)
    templates = tuple((str(i), " ".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))) for i in range(6))
    automaton = licenses.TemplateAutomaton(templates)
    number = {w: i for i, w in enumerate(automaton.vocabulary.to_pylist())}
    texts = [t.split() for _, t in templates]
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(15)]
        words = [w for w in words if w in number]
        expected, before = [], 0
        longest = [max(n for n in range(i + 1) if not n or any(words[i - n:i] == t[k:k + n] for t in texts for k in range(len(t))))
                   for i in range(len(words) + 1)]
        for i in range(1, len(words) + 1):
            if i == len(words) or longest[i + 1] != longest[i] + 1:
                expected.append((i, longest[i]))
        found = list(automaton.matches([number[w] for w in words]))
        assert [(end, length) for end, length, _ in found] == [e for e in expected if e[1]]
        for end, length, ends in found:
            run = words[end - length:end]
            assert {w for w, t in enumerate(texts) if any(run == t[k:k + length] for k in range(len(t)))} == set(ends)
            assert all(texts[w][p - length:p] == run for w, p in ends.items())


def test_phrases_and_spans(spark):
    rng = random.Random(6)
    words = "under the MIT license Apache, License version 2 cc-by-nc 4.0 é under_the x\x00mit".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(200)]
    notice = licenses.TEMPLATES[5][1]
    texts += [None, "", f"Intro words. {notice}! The end", "This program is free software", "of the to in any the of " * 30,
              notice.replace("redistribute it", "share it") + " tail " + licenses.TEMPLATES[6][1]]
    data = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(None, "cc by nc", None, None), (0, texts[0], "a", "b")]
    found = licenses.scan(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(found) == len(data)
    for r, (doc, text, *_) in zip(sorted(found, key=lambda r: str(r[0])), sorted(data, key=lambda d: str(d[0]))):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert r.n_words == len(own)
        expected = [(label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(own))
                    if own[i:i + len(phrase.split())] == phrase.split()]
        assert sorted(map(tuple, r.phrases)) == sorted(expected)
        if doc == 202:
            assert [tuple(s) for s in r.spans] == [("gpl-3", 2, 2 + len(licenses.words_of(notice)), 1.0)]
        if doc in (203, 204):
            assert r.spans == []
        if doc == 205:
            assert {s.label for s in r.spans} == {"gpl-3", "bsd"}
    assert licenses.scan(spark.createDataFrame([], SCHEMA)).collect() == []


def test_neighbouring_licences_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons {} International License."
    gnu = "This work is licensed under the GNU {}."
    expected = {
        cc.format("Attribution 4.0"): "cc-by", cc.format("Attribution-ShareAlike 4.0"): "cc-by-sa",
        cc.format("Attribution-NonCommercial 4.0"): "cc-by-nc", cc.format("Attribution-NonCommercial-ShareAlike 4.0"): "cc-by-nc-sa",
        cc.format("Attribution-Non-Commercial 3.0"): "cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Licensed under CC BY 4.0.": "cc-by",
        gnu.format("General Public License, version 2"): "gpl-2", gnu.format("General Public License, version 3"): "gpl-3",
        gnu.format("General Public License v3"): "gpl-3", gnu.format("Lesser General Public License, version 3"): "lgpl-3",
        gnu.format("Affero General Public License, version 3"): "agpl-3", "Licensed under the Apache License, Version 1.1": None,
        licenses.TEMPLATES[5][1].replace("version 3", "version 2"): "gpl-2", "Licensed under the Mozilla Public License, version 2.0": "mpl-2",
    }
    found = licenses.scan(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(expected)], SCHEMA)).collect()
    assert {r[0]: [s.label for s in r.spans] for r in found} == {i: [x] if x else [] for i, x in enumerate(expected.values())}


def test_short_notices_titles_and_identifiers(spark):
    expected = {
        "Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply": "cc-by-sa",
        "Creative Commons Attribution License": "cc-by", "Photo: Attribution 3.0 Unported": "cc-by",
        "Attribution-NonCommercial 3.0 Unported": "cc-by-nc", "Image by A. Writer, CC BY-SA 3.0": "cc-by-sa", "(CC BY 4.0)": "cc-by",
        "To the public domain under CC0 1.0": "cc0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl-3",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "gpl-2", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "lgpl-3",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2", "# SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Private": None,
        "The public domain is free software for any purpose": None, "Attribution of 3.0 points": None,
    }
    found = licenses.scan(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(expected)], SCHEMA)).collect()
    assert {r[0]: [s.label for s in r.spans] for r in found} == {i: [x] if x else [] for i, x in enumerate(expected.values())}
