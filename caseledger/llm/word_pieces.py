"""Fast token ids for word-piece vocabularies whose merges end at a word.

Such a tokenizer lower-cases, drops white space and never merges across it,
so a text's ids are its words' ids in order. Each distinct word of a batch is
encoded once and the ids are gathered from there.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks the end of a pre-token for the byte-level encoder; words that hold it take the plain path.
_END = "\x01"
#: Pre-tokens as the vocabulary's own file defines them, for words of Latin letters.
_PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: Words made only of these characters take the fast path: ASCII and Latin letters with accents.
_PLAIN_WORD = r"^[\x21-\x7EÀ-ÖØ-öø-ƿ]*$"


class WordEncoder:
    """Ids of words under a ``tokenizers`` JSON file with ``</w>`` word ends."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        if model.get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path} is not a vocabulary with </w> word ends")
        self.tokenizer = Tokenizer.from_file(path)
        visible = _bytes_of_visible_characters()
        pieces = {}
        for piece, number in model["vocab"].items():
            body = piece.removesuffix("</w>")
            if all(c in visible for c in body) and not piece.startswith("<|"):
                pieces[bytes(visible[c] for c in body) + (b"\x01" if body != piece else b"")] = number
        single = [bytes([b]) for b in range(256)]
        # A byte joins its word end before any other merge; then merges go in the order of their ids.
        merged = sorted((p for p in pieces if len(p) > 1),
                        key=lambda p: (not (len(p) == 2 and p.endswith(b"\x01")), pieces[p]))
        ranked = single + merged
        self._id_of_rank = np.array([pieces.get(p, -1) for p in ranked], dtype=np.int32)
        self._ends_word = np.array([p.endswith(b"\x01") for p in ranked])
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x01 ]*\x01", special_tokens={},
                                       mergeable_ranks={p: i for i, p in enumerate(ranked)})

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many ids each word has."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        plain = pc.and_(plain, pc.invert(pc.match_substring(words, "<|"))).to_numpy(zero_copy_only=False)
        fast_ids, fast_counts = self._encode_plain(words.filter(pa.array(plain)).to_pylist())
        others = [e.ids for e in self.tokenizer.encode_batch(words.filter(pa.array(~plain)).to_pylist(),
                                                             add_special_tokens=False)]
        counts = np.zeros(len(words), dtype=np.int64)
        counts[plain] = fast_counts
        counts[~plain] = [len(x) for x in others]
        ids = np.empty(int(counts.sum()), dtype=np.int32)
        from_fast = np.repeat(plain, counts)
        ids[from_fast] = fast_ids
        ids[~from_fast] = np.array([i for x in others for i in x], dtype=np.int32)
        return ids, counts

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = _PRE_TOKEN.sub(r"\g<0>" + _END, unicodedata.normalize("NFC", " ".join(words)).lower())
        ranks = np.asarray(self._fast.encode_to_numpy(text), dtype=np.int64)
        tokens_per_piece = np.diff(np.flatnonzero(np.append(True, self._ends_word[ranks])))
        pieces_per_word = np.array([w.count(_END) for w in text.split(" ")] if words else [], dtype=np.int64)
        edges = np.concatenate([[0], np.cumsum(tokens_per_piece)])
        ends = np.cumsum(pieces_per_word)
        return self._id_of_rank[ranks], edges[ends] - edges[ends - pieces_per_word]

    def encode_texts(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the offset at which each text starts (one more than texts)."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, counts = self.encode_words(words.dictionary)
        # The closing id acts as one more word at the end of every text.
        ids, counts = np.append(ids, np.int32(end_id)), np.append(counts, 1)
        edges = split.offsets.to_numpy().astype(np.int64)
        edges = edges - edges[0]
        closes = edges[1:] + np.arange(len(texts))
        order = np.full(len(words) + len(texts), len(counts) - 1, dtype=np.int64)
        inner = np.ones(len(order), dtype=bool)
        inner[closes] = False
        order[inner] = words.indices.to_numpy()
        lengths = counts[order]
        ends = np.cumsum(lengths)
        firsts = (np.cumsum(counts) - counts)[order]
        flat = ids[np.repeat(firsts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return flat, np.concatenate([[0], ends[closes]]).astype(np.int64)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return WordEncoder(path)


def _bytes_of_visible_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: printable ones as themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
