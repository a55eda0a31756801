"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13, after
lower-casing A-Z only.  No UTF-8 sequence contains such a byte, so the work is done
on the column's bytes and covers any alphabet.  Hashes are 64 bits wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Words up to this many bytes are hashed together, one byte position at a time.
SHORT_WORD = 48
# Texts are worked on in runs of about this many bytes; one longer text is a run.
RUN_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a run of texts, in order: hash, index of the text, byte span in the text."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets


def runs(offsets: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the texts into consecutive runs [low, high) of about ``run_bytes`` bytes."""
    low, count = 0, len(offsets) - 1
    while low < count:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + run_bytes, "right")) - 1)
        yield low, min(high, count)
        low = high


def split_words(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> Words:
    """Words of texts [low, high); ``text`` counts from ``low``."""
    base = offsets[low]
    body = _LOWER[data[base : offsets[high]]]
    bounds = offsets[low : high + 1] - base
    inside = np.zeros(len(body) + 1, dtype=bool)
    inside[:-1] = ~_IS_SPACE[body]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    opening = bounds[:-1][np.diff(bounds) > 0]
    first[opening] = inside[opening]
    start = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    closing = bounds[1:][np.diff(bounds) > 0] - 1
    last[closing] = inside[closing]
    end = np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    length = end - start
    hashes = length.astype(np.uint64)
    active = np.flatnonzero(length <= SHORT_WORD)
    position = 0
    while len(active):
        hashes[active] = hashes[active] * _ODD + body[start[active] + position]
        position += 1
        active = active[length[active] > position]
    for i in np.flatnonzero(length > SHORT_WORD):
        digest = hashlib.blake2b(body[start[i] : end[i]], digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return Words(mix(hashes), text, start - bounds[text], end - bounds[text])


def shingles(words: Words, count: int, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the offsets of each text's own.

    A text with fewer words has one shingle, its whole sequence; one without words none.
    """
    per_text = np.bincount(words.text, minlength=count)
    hashes = words.hashes
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k : k + len(total)]
    same = words.text[: len(total)] == words.text[size - 1 :]
    kept = np.maximum(per_text - size + 1, (per_text > 0).astype(per_text.dtype))
    bounds = np.concatenate([[0], np.cumsum(kept)])
    out = np.empty(bounds[-1], np.uint64)
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    whole = np.ones(len(out), dtype=bool)
    whole[bounds[short]] = False
    out[whole] = mix(total[same])
    starts = np.concatenate([[0], np.cumsum(per_text)])
    for i in short:
        value = np.uint64(0)
        for word in hashes[starts[i] : starts[i + 1]]:
            value = np.uint64((int(value) * int(_ODD) + int(word)) & (2**64 - 1))
        out[bounds[i]] = mix(np.array([value + np.uint64(per_text[i])]))[0]
    return out, bounds
