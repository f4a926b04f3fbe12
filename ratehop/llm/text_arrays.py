"""Words of Arrow text columns as numpy arrays: offsets, 64-bit hashes and shingles.

The functions work on about a megabyte of text at a time, so a task's memory does not
depend on how many documents a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b"\t\n\v\f\r "
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 14
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Words of a list of texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # byte offsets of each word
    end: np.ndarray
    first: np.ndarray
    text_start: np.ndarray  # byte offsets of each text, and the end of the last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER)) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            begin = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, begin + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the byte offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Byte offsets around each character of scripts that put no spaces between words."""
    lead = np.flatnonzero(data >= 0xE0)
    kind, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    alone = (kind >= 0xE3) & (kind <= 0xE9)  # Chinese and Japanese
    alone |= (kind == 0xE0) & (second >= 0xB8) & (second <= 0xBB)  # Thai and Lao
    alone |= (kind == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])  # Burmese and Khmer
    alone |= (kind == 0xF0) & (second >= 0xA0) & (second <= 0xB3)  # rare Chinese characters
    lead, kind = lead[alone], kind[alone]
    return np.concatenate([lead, lead + np.where(kind == 0xF0, 4, 3)])


def split_words(texts: pa.Array, separators: bytes = BLANKS, lower: bool = False, characters: bool = False) -> Words:
    """Split texts at runs of separator bytes; ``lower`` turns A-Z into a-z first.

    With ``characters``, each character of a script without spaces between words is a word.
    """
    data, text_start = text_bytes(texts)
    if lower:
        data = LOWER[data]
    table = np.ones(257, bool)
    table[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    border = np.concatenate([text_start[1:-1], _unspaced(data)]) if characters else text_start[1:-1]
    joined = border[inside[border] & inside[border + 1]]
    opens[joined] = True
    closes[joined] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, start, end, np.searchsorted(start, text_start), text_start)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    up, down = np.full(size, MULTIPLIER, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of the bytes of each word (a polynomial over prefix sums)."""
    start, end = words.start, words.end
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        block = words.data[base : end[j - 1]]
        up, down = _powers(max(BLOCK_BYTES, len(block)) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[block] * up[: len(block)], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and where each text's windows begin.

    A text with fewer words has one window, all its words; a text without words has none.
    """
    n = np.diff(first)
    count = np.where(n == 0, 0, np.maximum(n - width + 1, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(first[:-1] - begin[:-1], count) + np.arange(begin[-1])
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        out += padded[k : k + len(hashes)] * BYTE_VALUES[k]
    out = out[at]
    short = np.flatnonzero((n > 0) & (n < width))
    whole = n[short].astype(np.uint64)
    for k in range(width - 1):
        whole += np.where(n[short] > k, padded[first[short] + k] * BYTE_VALUES[k], np.uint64(0))
    out[begin[short]] = whole
    return mix(out), begin


def distinct_sorted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text's hashes, ascending, and where each text begins."""
    parts = []
    for i, j in zip(first[:-1], first[1:]):
        own = np.sort(hashes[i:j])
        parts.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else hashes[:0]), begin


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: words between ASCII white space, A-Z in lower case."""
    words = split_words(texts, lower=True)
    return distinct_sorted(*shingles(word_hashes(words), words.first, width))
