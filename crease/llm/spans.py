"""Places of words in whole Arrow text columns, for any class of word bytes."""

from __future__ import annotations

import numpy as np

from crease.llm.words import mix

# Words up to this many bytes are hashed together, one byte position at a time.
SHORT_WORD = 48
ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes of the given ranges, both ends included."""
    member = np.zeros(256, bool)
    for low, high in ranges:
        member[low : high + 1] = True
    return member


def word_spans(body: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of all maximal stretches of ``member`` bytes, in order.

    ``body`` holds the texts end to end and ``bounds`` their offsets in it; no word goes
    over the end of a text.
    """
    inside = member[body]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(bounds) > 0
    opening, closing = bounds[:-1][filled], bounds[1:][filled] - 1
    first[opening], last[closing] = inside[opening], inside[closing]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(bounds, start, "right") - 1


def word_names(body: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, letter case included."""
    length = end - start
    hashes = length.astype(np.uint64)
    active, position = np.flatnonzero(length <= SHORT_WORD), 0
    while len(active):
        hashes[active] = hashes[active] * ODD + body[start[active] + position]
        position += 1
        active = active[length[active] > position]
    for i in np.flatnonzero(length > SHORT_WORD):
        word = body[start[i] : end[i]]
        padded = np.zeros(-(-len(word) // 8) * 8, np.uint8)
        padded[: len(word)] = word
        symbols = mix(padded.view("<u8") + np.arange(1, len(padded) // 8 + 1, dtype=np.uint64) * ODD)
        hashes[i] += np.add.reduce(symbols)
    return mix(hashes)
