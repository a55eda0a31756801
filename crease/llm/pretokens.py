"""Pre-token splitting and cached encoding for byte-level vocabularies.

A byte-level tokenizer cuts a text into pre-tokens (contractions, words, numbers,
other signs, white space) and encodes each by itself.  Pre-tokens repeat a lot, so
each worker splits whole runs of texts with numpy, encodes only pre-tokens that its
cache doesn't hold, and puts the ids together by lookups.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crease.llm.words import mix, runs, text_bytes

# How the rank files' texts are split before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
RUN_BYTES = 2 << 20
CACHE_ENTRIES = 1 << 20
SHORT = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_QUOTE, _BLANK = ord("'"), ord(" ")


def pattern_classes(points: np.ndarray) -> np.ndarray:
    """Class of each code point by the Unicode tables of the ``regex`` module."""
    import regex

    tests = [(LETTER, regex.compile(r"\p{L}")), (NUMBER, regex.compile(r"\p{N}")), (SPACE, regex.compile(r"\s"))]
    found = [next((k for k, test in tests if test.match(chr(c))), OTHER) for c in points.tolist()]
    return np.array(found, np.uint8)


def library_classes(tokenizer) -> Callable[[np.ndarray], np.ndarray]:
    """Class of each code point as a loaded ``tokenizers`` tokenizer splits it."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def classes(points: np.ndarray) -> np.ndarray:
        found = []
        for sign in map(chr, points.tolist()):
            if len(split(f"a{sign}a")) == 1:
                found.append(LETTER)
            elif len(split(f"1{sign}1")) == 1:
                found.append(NUMBER)
            else:
                found.append(OTHER if len(split(f"!{sign}!")) == 1 else SPACE)
        return np.array(found, np.uint8)

    return classes


class Splitter:
    """Finds where pre-tokens start, with character classes asked for once per code point."""

    def __init__(self, classes: Callable[[np.ndarray], np.ndarray]):
        self.classes = classes
        self.table = np.full(0x110000, UNKNOWN, np.uint8)

    def starts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Start of every pre-token of the texts that ``bounds`` part, as indexes of ``points``."""
        kind = self.table[points]
        if len(new := np.unique(points[kind == UNKNOWN])):
            self.table[new] = self.classes(new)
            kind = self.table[points]
        size = len(points)
        opening = np.zeros(size + 1, bool)
        opening[bounds] = True
        closing = opening[1:]
        before = np.empty(size, np.uint8)
        before[1:] = kind[:-1]
        before[opening[:-1]] = UNKNOWN
        changes = kind != before
        # The last of several white-space characters before other text stands apart.
        after = np.empty(size, np.uint8)
        after[:-1] = kind[1:]
        after[closing] = SPACE
        space = kind == SPACE
        start = changes | (space & (after != SPACE))
        # A blank belongs to what follows it.
        blank = (points == _BLANK) & (after != SPACE)
        start[1:] &= ~blank[:-1]
        for at in np.flatnonzero((points == _QUOTE) & start).tolist():
            length = self._contraction(points, closing, at)
            if length:
                start[at + 1] = False
                if not closing[at + length - 1]:
                    start[at + length] |= not blank[at + length - 1]
        return np.flatnonzero(start)

    @staticmethod
    def _contraction(points: np.ndarray, closing: np.ndarray, at: int) -> int:
        """Length of the contraction at an apostrophe that starts a pre-token, or 0."""
        if closing[at]:
            return 0
        if points[at + 1] in (115, 116, 109, 100):  # s t m d
            return 2
        if closing[at + 1]:
            return 0
        return 3 if (points[at + 1], points[at + 2]) in ((114, 101), (118, 101), (108, 108)) else 0  # re ve ll


class Pieces(NamedTuple):
    """Pre-tokens of a run of texts: distinct hashes, where each first stands, and the run in terms of them."""

    joined: str
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    def strings(self, chosen: np.ndarray) -> list[str]:
        return [self.joined[a:b] for a, b in zip(self.start[chosen].tolist(), self.end[chosen].tolist())]


def hash_spans(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of code points."""
    hashes = lengths.astype(np.uint64)
    active = np.flatnonzero(lengths <= SHORT)
    position = 0
    while len(active):
        hashes[active] = hashes[active] * _ODD + points[starts[active] + position]
        position += 1
        active = active[lengths[active] > position]
    for i in np.flatnonzero(lengths > SHORT).tolist():
        digest = hashlib.blake2b(points[starts[i] : starts[i] + lengths[i]], digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return mix(hashes)


def split_pieces(splitter: Splitter, texts: list[str]) -> Pieces:
    """Split a run of texts into pre-tokens."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
    starts = splitter.starts(points, bounds) if len(points) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(points))[: len(starts)]
    hashes, first, sequence, counts = np.unique(
        hash_spans(points, starts, ends - starts), return_index=True, return_inverse=True, return_counts=True
    )
    return Pieces(joined, hashes, starts[first], ends[first], counts, sequence, np.searchsorted(starts, bounds))


def find_keys(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value among sorted keys, and whether it is there."""
    at = np.searchsorted(keys, wanted)
    known = at < len(keys)
    known[known] = keys[at[known]] == wanted[known]
    return at, known


def cut_specials(texts: list[str], specials: dict[str, int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Parts of the texts between special strings.

    Returns the parts, the text that each belongs to, and the id of the special string
    that follows it, or -1.
    """
    if not any(special in text for special in specials for text in texts):
        return texts, np.arange(len(texts)), np.full(len(texts), -1)
    parts, owners, marks = [], [], []
    pattern = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))))
    for owner, text in enumerate(texts):
        at = 0
        for found in pattern.finditer(text):
            parts.append(text[at : found.start()])
            marks.append(specials[found.group()])
            at = found.end()
        parts.append(text[at:])
        marks.append(-1)
        owners += [owner] * (len(parts) - len(owners))
    return parts, np.array(owners), np.array(marks)


class Encoder:
    """Encodes runs of texts; ``encode_pieces`` gives the ids of pre-tokens.

    Keeps the ids of at most ``cache_entries`` pre-tokens besides those of the run at hand.
    """

    def __init__(
        self,
        classes: Callable[[np.ndarray], np.ndarray],
        encode_pieces: Callable[[list[str]], Sequence[Sequence[int]]],
        specials: dict[str, int] | None = None,
        cache_entries: int = CACHE_ENTRIES,
    ):
        self.splitter = Splitter(classes)
        self.encode_pieces = encode_pieces
        self.specials = specials or {}
        self.cache_entries = cache_entries
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self.encode_pieces(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        slots = np.arange(len(self.bounds) - 1, len(self.bounds) - 1 + len(keys))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, flat])
        merged = np.concatenate([self.keys, keys])
        order = np.argsort(merged, kind="stable")
        self.keys, self.slots = merged[order], np.concatenate([self.slots, slots])[order]

    def _slots(self, pieces: Pieces) -> np.ndarray:
        """Cache slot of each distinct pre-token, after encoding the missing ones."""
        _, known = find_keys(self.keys, pieces.hashes)
        if len(self.keys) + np.count_nonzero(~known) > self.cache_entries:
            self._clear()
            known[:] = False
        if not known.all():
            new = np.flatnonzero(~known)
            self._learn(pieces.hashes[new], pieces.strings(new))
        return self.slots[np.searchsorted(self.keys, pieces.hashes)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, end to end, and the offsets of each text's own."""
        parts, owners, marks = cut_specials(texts, self.specials)
        pieces = split_pieces(self.splitter, parts)
        slots = self._slots(pieces)[pieces.sequence]
        first = self.bounds[slots]
        lengths = self.bounds[slots + 1] - first
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)]
        bounds = ends[pieces.bounds]
        if len(parts) == len(texts):
            return ids, bounds
        marked = marks >= 0
        ids = np.insert(ids, bounds[1:][marked], marks[marked].astype(np.uint32))
        counts = np.bincount(owners, weights=np.diff(bounds) + marked, minlength=len(texts))
        return ids, np.concatenate([[0], np.cumsum(counts.astype(np.int64))])


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[list[str]]:
    """Consecutive runs of a text column as Python strings; a null text is empty."""
    _, offsets = text_bytes(texts)
    for low, high in runs(offsets, run_bytes):
        yield [text or "" for text in texts[low:high].to_pylist()]


def byte_signs() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for those from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


def load_tokenizer(content: str) -> Encoder:
    """An encoder with the splits, ids and special strings of a tokenizer file's content."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    specials = {token.content: id for id, token in tokenizer.get_added_tokens_decoder().items()}
    tokenize, signs = tokenizer.model.tokenize, byte_signs()

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [[t.id for t in tokenize(p.encode().decode("latin-1").translate(signs))] for p in pieces]

    return Encoder(library_classes(tokenizer), encode_pieces, specials)


def read_ranks(content: bytes) -> list[bytes]:
    """Tokens of a rank file's content in the order of their ids."""
    pairs = [line.split() for line in content.splitlines() if line]
    tokens: list[bytes] = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens
