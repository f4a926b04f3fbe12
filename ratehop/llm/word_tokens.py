"""Token ids of many texts, encoding each different word once.

For tokenizers that never build a token across white space, a text's ids are its words' ids in a
row. A worker keeps the ids of the words it has seen, so the tokenizer itself only runs on
new ones. Texts in which a special token's opening ``<|`` occurs are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratehop.llm.text_arrays import split_words, word_hashes

MAX_WORDS = 1 << 21
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


class Encoded(NamedTuple):
    ids: np.ndarray
    begin: np.ndarray  # where each text's ids begin, and the end of the last
    hashes: np.ndarray  # of the words
    first: np.ndarray  # where each text's words begin, and the end of the last


class WordEncoder:
    """Encodes Arrow text columns as ``tokenizer.encode(text, add_special_tokens=False)`` would."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the words, ascending
        self.entry = np.zeros(0, np.int64)  # and the place of their ids in ``at``
        self.ids = np.zeros(0, np.uint32)
        self.at = np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        known = np.concatenate([self.known, hashes])
        entry = np.concatenate([self.entry, np.arange(len(self.at) - 1, len(self.at) - 1 + len(words))])
        order = np.argsort(known, kind="stable")  # two sorted runs, which it merges
        self.known, self.entry = known[order], entry[order]
        ends = self.at[-1] + np.cumsum([len(x) for x in found])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.at = np.concatenate([self.at, ends.astype(np.int64)])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ascending hashes are or would be in ``known``, and which are there."""
        place = np.searchsorted(self.known, hashes)
        if not len(self.known):
            return place, np.zeros(len(hashes), bool)
        return place, self.known[np.minimum(place, len(self.known) - 1)] == hashes

    def encode(self, texts: pa.Array) -> Encoded:
        words = split_words(texts, lower=True)
        # A full stop or comma after an ASCII letter is always a token of its own.
        ends_in = words.data[np.maximum(words.end - 1, 0)]
        before = words.data[np.maximum(words.end - 2, words.start)] if len(words.start) else ends_in
        tail = ((ends_in == 44) | (ends_in == 46)) & (before >= 97) & (before <= 122)
        at = np.repeat(np.arange(len(tail)), 1 + tail)
        second = np.concatenate([[False], at[1:] == at[:-1]]) if len(at) else np.zeros(0, bool)
        start = np.where(second, words.end[at] - 1, words.start[at])
        end = np.where(tail[at] & ~second, words.end[at] - 1, words.end[at])
        first = words.first + np.concatenate([[0], np.cumsum(tail)])[words.first]
        units = words._replace(start=start, end=end, first=first)

        hashes = word_hashes(units)
        different, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(different) > MAX_WORDS:
            self.forget()
        at, known = self.places(different)
        if not known.all():
            new, raw = np.flatnonzero(~known), words.data.tobytes()
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist())
            self.learn(different[new], [raw[a:b].decode(errors="replace") for a, b in spans])
            at, _ = self.places(different)
        entry = self.entry[at][place]
        size = self.at[entry + 1] - self.at[entry]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.at[entry] - ends[:-1], size) + np.arange(ends[-1])]
        begin = ends[first]
        if b"<|" in words.data.tobytes():
            ids, begin = self._with_special(texts, ids, begin)
        return Encoded(ids, begin, hashes, first)

    def _with_special(self, texts: pa.Array, ids: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.split(ids, begin[1:-1])
        for i, text in enumerate(texts.to_pylist()):
            if text and "<|" in text:
                parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(path)
