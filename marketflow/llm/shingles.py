"""Sets of word shingles, hashed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A fixed random number for every byte, with A-Z as a-z; 0 for the space and tab to carriage return.
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BYTES[[0x20, *range(0x09, 0x0E)]] = 0


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def contents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each begins, with the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin, with the end of the last."""
    flat, at = contents(texts)
    if not len(flat):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    value = _BYTES[flat]
    inside = value > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = at[:-1][at[:-1] < len(flat)]
    begins[cuts] = inside[cuts]  # a word never crosses from one text into the next
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(flat)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(flat)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, _FACTOR))
    return mixed(np.add.reduceat(value * powers[place], starts)), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of the ``width``-word shingles of each text.

    Words are parted by the space and by tab to carriage return; A-Z count as a-z.
    A text with fewer words has its whole word sequence as the only shingle; one
    without words has an empty set.
    """
    word, at = word_hashes(texts)
    rolled = word[:max(0, len(word) - width + 1)].copy()
    for k in range(1, width):
        rolled = rolled * _FACTOR + word[k:k + len(rolled)]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        else:
            h = np.full(min(1, b - a), b - a, np.uint64)
            for w in word[a:b]:
                h = h * _FACTOR + w
            out.append(mixed(h))
    return out
