"""Hashing the words of whole text columns with NumPy, without a Python object per word.

A word is a maximal run of digits, letters and non-ASCII characters; A-Z count as
a-z. Every word gets a 64-bit hash, equal for equal words in every process.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, all words of all texts in order
    bounds: np.ndarray  # int64, text i has the words bounds[i] to bounds[i + 1]
    prefixes: list[np.ndarray]  # uint64 hash of each word's first bytes, per asked length


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and a random odd number for it."""
    codes = np.arange(256)
    is_word = (codes >= 0x80) | ((codes >= 0x30) & (codes <= 0x39))
    is_word |= ((codes | 0x20) >= 0x61) & ((codes | 0x20) <= 0x7A) & (codes < 0x80)
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    values[~is_word] = 0
    return is_word, values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    forward, back = (
        np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]), dtype=np.uint64)
        for base in (_BASE, inverse)
    )
    return forward, back


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: pa.Array, prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Word hashes of a string array without nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets_at, data_at = texts.buffers()
    if len(texts) == 0 or data_at is None:
        empty = np.zeros(0, np.uint64)
        return Words(empty, np.zeros(len(texts) + 1, np.int64), [empty for _ in prefix_bytes])
    offsets = np.frombuffer(offsets_at, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_at, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_word, values = _tables()
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(first), np.uint64)
    prefixes = [np.empty(len(first), np.uint64) for _ in prefix_bytes]
    word = 0
    while word < len(first):
        # A piece of whole words; a single longer word makes a piece of its own.
        stop = max(word + 1, int(np.searchsorted(last, first[word] + _PIECE, "right")))
        low, high = int(first[word]), int(last[stop - 1])
        forward, back = _powers(max(_PIECE, 1 << (high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * forward[: high - low], out=sums[1:])
        start, end = first[word:stop] - low, last[word:stop] - low
        base = sums[start]
        hashes[word:stop] = mix((sums[end] - base) * back[start])
        for out, length in zip(prefixes, prefix_bytes, strict=True):
            out[word:stop] = mix((sums[np.minimum(start + length, end)] - base) * back[start] + np.uint64(length))
        word = stop
    return Words(hashes, np.searchsorted(first, offsets).astype(np.int64), prefixes)


def text_of_each(bounds: np.ndarray) -> np.ndarray:
    """For every word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def runs_of_words(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words, and their bounds per text.

    A text with fewer words, but not none, has one run: all its words.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    step = np.uint64(0xA24BAED4963EE407)
    rolled = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for shift in range(length):
        rolled = rolled * step + hashes[shift : shift + len(rolled)]
    fits = np.arange(len(rolled)) + length <= np.repeat(bounds[1:], counts)[: len(rolled)]
    short = np.flatnonzero((counts > 0) & (counts < length))
    sizes = np.maximum(counts - length + 1, 0)
    sizes[short] = 1
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], np.uint64)
    is_short = np.zeros(len(out), bool)
    is_short[out_bounds[short]] = True
    out[~is_short] = rolled[fits]
    for text in short:
        run = np.uint64(0)
        for value in hashes[bounds[text] : bounds[text + 1]]:
            run = np.uint64((int(run) * int(step) + int(value)) & _MASK)
        out[out_bounds[text]] = run
    return mix(out), out_bounds
