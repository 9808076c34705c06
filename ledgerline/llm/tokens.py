"""Token ids of whole texts, with each different word encoded once."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.text_arrays import IS_SPACE, LOWER_ASCII, ragged, word_spans

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
#: Words to encode at once: the tokenizer's answer takes far more memory than the ids in it.
LEARNT_WORDS = 10_000
#: Bytes of text to encode at once: a word is looked up once in each slice.
SLICE = 4 << 20
#: A control character that stands between words while they are encoded together.
MARK = "\x01"
PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe may belong to letters after it
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the word vocabulary in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text("utf8")


class WordEncoder:
    """Encode texts with a tokenizer file, without special tokens around them.

    If the tokenizer discards white space, a text's ids are those of its words in a row.  Each
    word is then encoded when it first appears and looked up afterwards.  Otherwise whole texts
    are encoded.  If the tokenizer also parts letters from punctuation and ignores case, words
    are cut there and lower-cased first, so fewer differ.  The cache is emptied when it holds
    ``CACHED_WORDS`` words.
    """

    def __init__(self, source: str):
        self._tokenizer = Tokenizer.from_str(source)
        self._added = [t["content"].lower().encode() for t in json.loads(source)["added_tokens"]]
        mark = self._encode(MARK)
        self._mark = mark[0] if len(mark) == 1 else None
        self._by_word = self._same("ab cd\n\tef 1", "ab", "cd", "ef", "1")
        self._by_part = self._by_word and self._same(string.ascii_uppercase,
                                                     string.ascii_lowercase) and all(
            self._same(w + p + w, w, p, w) for p in PUNCTUATION for w in ("ab", "\u00e9"))
        self.forget()

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _same(self, text: str, *parts: str) -> bool:
        return self._encode(text) == [i for part in parts for i in self._encode(part)]

    def forget(self) -> None:
        """Empty the cache, which takes about 170 bytes per word."""
        self._index: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._edges = np.zeros(1 << 16, np.int64)

    def _append(self, words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        n, used = len(self._index), self._edges[len(self._index)]
        while len(self._edges) < n + len(words) + 1:
            self._edges = np.concatenate([self._edges, np.zeros_like(self._edges)])
        while len(self._ids) < used + len(ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used:used + len(ids)] = ids
        self._edges[n + 1:n + len(words) + 1] = used + np.cumsum(counts)
        self._index.update(zip(words, range(n, n + len(words)), strict=True))

    def _learn(self, words: set[bytes]) -> None:
        mark = MARK.encode()
        together = [w for w in words if mark not in w] if self._mark is not None else []
        for first in range(0, len(together), LEARNT_WORDS):
            some = together[first:first + LEARNT_WORDS]
            text = f" {MARK} ".join(b"\n".join(some).decode().split("\n"))
            ids = np.array(self._encode(f"{text} {MARK}"), np.uint32)
            ends = np.flatnonzero(ids == self._mark)
            self._append(some, ids[ids != self._mark], np.diff(ends, prepend=-1) - 1)
        for word in words.difference(together):
            ids = np.array(self._encode(word.decode()), np.uint32)
            self._append([word], ids, np.array([len(ids)]))

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """All words, or parts of words, and for every text the index of its first one."""
        edges = offsets
        lower = LOWER_ASCII[data]
        # a combining mark (first byte CC or CD) may join a small letter but not its capital
        if self._by_part and not ((data | 1) == 0xCD).any() and not any(
                t in lower.tobytes() for t in self._added):
            data = lower
            # characters that begin with C3 are letters, but for the signs at 97 and B7
            latin = data == 0xC3
            latin[:-1] &= (data[1:] != 0x97) & (data[1:] != 0xB7)
            letter = IS_ASCII_LETTER[data] | latin
            letter[1:] |= latin[:-1]
            sign = IS_PUNCTUATION[data]
            cuts = np.flatnonzero(letter[1:] & sign[:-1] | sign[1:] & letter[:-1]) + 1
            edges = np.concatenate([offsets, cuts])
        starts, ends, _ = word_spans(data, edges)
        places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(places), pa.py_buffer(data[~IS_SPACE[data]])])
        return words, np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if not self._by_word:
            raw = data.tobytes()
            parts = [np.array(self._encode(raw[a:b].decode()), np.uint32)
                     for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return np.concatenate(parts), np.array([len(p) for p in parts])
        words, edges = self._words(data, offsets)
        words = words.dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self._index) > CACHED_WORDS:
            self.forget()
        new = {w for w in different if w not in self._index}
        if new:
            self._learn(new)
        at = np.fromiter(map(self._index.__getitem__, different), np.int64, len(different))
        at = at[words.indices.to_numpy()]
        counts = self._edges[at + 1] - self._edges[at]
        ids = self._ids[ragged(self._edges[at], counts)]
        sums = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(sums[edges])


@lru_cache(maxsize=1)
def word_encoder(source: str) -> WordEncoder:
    """The process's encoder; tasks that follow each other share the words it has seen."""
    return WordEncoder(source)


def with_end(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the id ``end`` to every text."""
    return np.insert(ids, np.cumsum(counts), end).astype("<u4"), counts + 1
