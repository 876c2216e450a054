"""Find licence text by matching statistics over a suffix automaton of licence templates.

The automaton holds every run of words of all templates. Reading a text word
by word, it gives at each place the longest run ending there that some template
contains. Long matches that follow each other in text and template alike are
chained; a template whose words are covered well enough is a licence span, if
the words that tell its licence from others are there. Of spans that overlap,
the one with the most matching words counts.

Few words of ordinary text stand in the templates, so only runs of known words
are read through the automaton; any other word resets it anyway.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseledger.llm.text_batches import slices, split_words
from caseledger.llm.tokens import LOWER_ALNUM

#: Phrases that name a licence by themselves wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label and name of the licences that Creative Commons publishes, in both spellings in use.
CREATIVE_COMMONS = (
    ("cc-by", "Attribution"), ("cc-by-nc", "Attribution-Non-Commercial"),
    ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-sa", "Attribution-Share-Alike"),
    ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nd", "Attribution-NoDerivs"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"), ("cc-by-nc-sa", "Attribution-Non-Commercial-Share-Alike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"), ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs"),
)

#: Label and SPDX identifier of licences that source files name in one line.
SPDX = (
    ("mit", "MIT"), ("apache-2", "Apache-2.0"), ("bsd", "BSD-2-Clause"), ("bsd", "BSD-3-Clause"), ("isc", "ISC"), ("mpl-2", "MPL-2.0"),
    ("gpl-2", "GPL-2.0"), ("gpl-3", "GPL-3.0"), ("lgpl-2.1", "LGPL-2.1"), ("lgpl-3", "LGPL-3.0"), ("agpl-3", "AGPL-3.0"),
    ("cc0", "CC0-1.0"), ("cc-by", "CC-BY-4.0"), ("cc-by-sa", "CC-BY-SA-4.0"), ("unlicense", "Unlicense"),
)

#: Label and text of the notices that public licences ask authors to put on their work. Words in brackets tell a licence from others.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, [Version 2].0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/[LICENSE-2.0]"),
    ("gpl-3", "This work is licensed under the GNU General Public License, [version 3]."),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either [version 3] of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "Licensed under [CC BY-NC] 4.0."),
    ("cc-by-nc", "licensed under a Creative Commons [Attribution-NonCommercial] 4.0 International License"),
    *((label, f"licensed under a Creative Commons [{name}] 4.0 International License") for label, name in CREATIVE_COMMONS),
    *((f"cc-{kind}", f"Licensed under [CC {kind}] 4.0.") for kind in ("by", "by-sa", "by-nd", "by-nc-sa", "by-nc-nd")),
    *((label, f"This work is licensed under the GNU {name} Public License, [{version}].") for label, name, version in (
        ("gpl-3", "General", "v3"), ("gpl-2", "General", "version 2"), ("gpl-2", "General", "v2"),
        ("lgpl-3", "[Lesser] General", "version 3"), ("lgpl-3", "[Lesser] General", "v3"), ("lgpl-2.1", "[Lesser] General", "version 2.1"),
        ("lgpl-2.1", "[Lesser] General", "v2.1"), ("agpl-3", "[Affero] General", "version 3"), ("agpl-3", "[Affero] General", "v3"))),
    *((label, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              f"{name} Public License as published by the Free Software Foundation, either [{version}] of the License")
      for label, name, version in (("gpl-2", "General", "version 2"), ("lgpl-3", "[Lesser] General", "version 3"),
                                   ("lgpl-2.1", "[Lesser] General", "version 2.1"), ("agpl-3", "[Affero] General", "version 3"))),
    ("mpl-2", "This Source Code Form is subject to the terms of the [Mozilla] Public License, [v. 2].0."),
    ("mpl-2", "Licensed under the [Mozilla] Public License, [version 2].0"),
    *((label, text.format(name)) for label, name in (*CREATIVE_COMMONS, ("cc-by-nc", "Attribution-NonCommercial"))
      for text in ("Creative Commons [{}] License", "[{}] 3.0 Unported")),
    *((f"cc-{kind}", f"[CC {kind}] {version}") for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("3.0", "4.0")),
    ("cc0", "[CC0] 1.0"),
    ("gpl-2", "GNU General Public License [Version 2], June 1991"),
    ("gpl-3", "GNU General Public License [Version 3], 29 June 2007"),
    ("lgpl-2.1", "GNU [Lesser] General Public License [Version 2.1], February 1999"),
    ("lgpl-3", "GNU [Lesser] General Public License [Version 3], 29 June 2007"),
    ("agpl-3", "GNU [Affero] General Public License [Version 3], 19 November 2007"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, [provided that the above copyright notice] and this permission notice appear in all copies."),
    ("unlicense", "This is free and unencumbered software released into the [public domain]."),
    *((label, f"SPDX-License-Identifier: [{name}]") for label, name in SPDX),
)


def words_of(text: str) -> list[str]:
    return text.encode().translate(LOWER_ALNUM).decode().split()


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Template and position after the last word of one occurrence, for every template that holds this run.
    ends: dict[int, int] = field(default_factory=dict)


class TemplateAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, templates: tuple[tuple[str, str], ...], phrases: tuple[str, ...] = ()):
        self.labels = [label for label, _ in templates]
        texts = [words_of(text) for _, text in templates]
        known = sorted({w for words in [*texts, *map(words_of, phrases)] for w in words})
        self.vocabulary = pa.array(known, pa.string())
        number = {w: i for i, w in enumerate(known)}
        self.phrases = [[number[w] for w in words_of(p)] for p in phrases]
        self.sizes = list(map(len, texts))
        #: For each template, the runs of words without which it is another licence.
        self.marks = [[[number[w] for w in words_of(m)] for m in re.findall(r"\[(.*?)\]", text)] for _, text in templates]
        self.states = [_State()]
        for which, words in enumerate(texts):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, number[word])
                state = last
                while state > 0 and which not in self.states[state].ends:
                    self.states[state].ends[which] = at + 1
                    state = self.states[state].link

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None:
            if states[known].length == states[last].length + 1:
                return known
            return self._split(last, known, word)
        new = len(states)
        states.append(_State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            target = states[at].next[word]
            states[new].link = target if states[target].length == states[at].length + 1 else self._split(at, target, word)
        return new

    def _split(self, at: int, target: int, word: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        states = self.states
        copy = len(states)
        old = states[target]
        states.append(_State(states[at].length + 1, old.link, dict(old.next), dict(old.ends)))
        old.link = copy
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, dict[int, int]]]:
        """End, length and template places of each match that the next word doesn't extend."""
        state, length = 0, 0
        for i, word in enumerate(words):
            if word not in self.states[state].next:
                if length:
                    yield i, length, self.states[state].ends
                while state and word not in self.states[state].next:
                    state = self.states[state].link
                    length = self.states[state].length
            if word in self.states[state].next:
                state, length = self.states[state].next[word], length + 1
        if length:
            yield len(words), length, self.states[state].ends


@functools.lru_cache(maxsize=4)
def _automaton(templates, phrases) -> TemplateAutomaton:
    return TemplateAutomaton(templates, phrases)


def _chained(matches: list[tuple[int, int, int, int]], least_cover: float, most_gap: int, sizes: list[int]):
    """Template, first and end word, and cover of every chain: matches ``(template, start, template end, length)`` whose
    places grow in text and template, with at most ``most_gap`` words between them."""
    best: dict[int, tuple[int, int, int, int]] = {}
    for which, start, place, length in [*matches, *((w, 1 << 60, 0, 0) for w in {m[0] for m in matches})]:
        chain = best.get(which)
        if chain and start - chain[1] <= most_gap and place > chain[2]:
            new = min(length, place - chain[2], start + length - chain[1])
            best[which] = (chain[0], start + length, place, chain[3] + new)
            continue
        if chain and chain[3] >= least_cover * sizes[which]:
            yield which, chain[0], chain[1], min(1.0, chain[3] / sizes[which])
        best[which] = (start, start + length, place, length)


def _best(spans, codes: list[int], automaton: TemplateAutomaton):
    """Of spans that overlap, the one with the most matching words; none without the marks of its template."""
    def marked(which, start, end):
        return all(any(codes[i:i + len(m)] == m for i in range(start, end - len(m) + 1)) for m in automaton.marks[which])

    kept = []
    for span in sorted((s for s in spans if marked(*s[:3])), key=lambda s: (-s[3] * automaton.sizes[s[0]], -s[3], s[0])):
        if all(span[2] <= k[1] or k[2] <= span[1] for k in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: s[1])


def scan(documents: DataFrame, templates=TEMPLATES, phrases: Mapping[str, str] = PHRASES, least_match: int = 3,
         least_cover: float = 0.75, most_gap: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``phrases`` and ``spans``.

    ``phrases`` lists every place where a given phrase's words stand in a row
    (label, first word); ``spans`` lists template matches (label, first word,
    end word, share of the template covered). Matches of ``least_match`` words
    or more count, at most ``most_gap`` words apart in a chain. A null or empty text has no
    words and empty lists; repeated rows come back each.
    """
    templates, texts, labels = tuple(templates), tuple(phrases), list(phrases.values())
    id_type = documents.schema[id_column].dataType.simpleString()
    places = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    covers = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                                 ("cover", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(templates, texts)
        for batch in batches:
            for part in slices(batch, 1):
                words = split_words(part.column(1), LOWER_ALNUM)
                codes = pc.fill_null(pc.index_in(words.words, automaton.vocabulary), -1).to_numpy().astype(np.int64)
                first = np.cumsum(words.counts) - words.counts
                found, spans = [[] for _ in range(len(part))], [[] for _ in range(len(part))]
                for phrase, label in zip(automaton.phrases, labels):
                    for at in _places(codes, words.row, phrase):
                        found[words.row[at]].append({"label": label, "first_word": int(at - first[words.row[at]])})
                for row, matches in _long_matches(automaton, codes, words.row, first, least_match):
                    chains = list(_chained(matches, least_cover, most_gap, automaton.sizes))
                    own = codes[first[row]:first[row] + words.counts[row]].tolist() if chains else []
                    spans[row] = [{"label": automaton.labels[w], "first_word": a, "end_word": b, "cover": c}
                                  for w, a, b, c in _best(chains, own, automaton)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words.counts), pa.array(found, places), pa.array(spans, covers)],
                    [id_column, "n_words", "phrases", "spans"])

    return documents.select(id_column, text_column).mapInArrow(
        scanned, f"`{id_column}` {id_type}, n_words bigint, phrases array<struct<label: string, first_word: bigint>>, "
                 "spans array<struct<label: string, first_word: bigint, end_word: bigint, cover: double>>")


def _places(codes: np.ndarray, row: np.ndarray, phrase: list[int]) -> np.ndarray:
    n = len(codes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(codes[:n] == phrase[0])
    for i, word in enumerate(phrase):
        at = at[codes[at + i] == word]
    return at[row[at] == row[at + len(phrase) - 1]]


def _long_matches(automaton, codes, row, first, least_match):
    """Per row, in order: the matches of its runs of known words."""
    known = codes >= 0
    turn = np.flatnonzero(np.diff(np.where(known, row + 1, 0), prepend=0, append=0))
    row_matches, current = [], -1
    for a, b in zip(turn[:-1].tolist(), turn[1:].tolist()):
        if b - a < least_match or not known[a]:
            continue
        if row[a] != current:
            if row_matches:
                yield current, row_matches
            current, row_matches = int(row[a]), []
        start = a - int(first[current])
        row_matches += [(which, start + end - length, place, length)
                        for end, length, ends in automaton.matches(codes[a:b].tolist()) if length >= least_match
                        for which, place in ends.items()]
    if row_matches:
        yield current, row_matches
