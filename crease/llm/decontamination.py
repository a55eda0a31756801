"""Training documents that hold passages of benchmark items, exact or edited.

Short word n-grams of the items are looked up in every document.  One that is rare in the
corpus, or several of an item in about the same order, are seeds: they show where an item
and a document may run side by side.  A
Smith-Waterman alignment of the words around the seeds then scores how much of the item
the document holds, so that changed, added and missing words only cost points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.pretokens import find_keys
from crease.llm.words import runs, shingles, split_words, text_bytes
from crease.sources.tables import read_table

SEED_WORDS = 3
# An n-gram is rare if at most this share of the documents holds it, or if it is at most so
# many times as frequent as the median of its item's n-grams that occur.  Others are seeds
# only where another n-gram of the item stands near, as in copies that many documents hold.
RARE_SHARE = 1e-4
RARE_FACTOR = 4
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of an item's best possible score that counts as a leak.
LEAK_SCORE = 0.5
# Benchmark text that is sent to the tasks at once; more takes further passes.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22
# Pairs of an n-gram in a document and its place in an item that are sorted at once.
_PAIRS = 1 << 22

LEAK_SCHEMA = "doc_id long, item_id long, score double, first_word int, last_word int"


class Items(NamedTuple):
    """Benchmark items as word hashes, and the items and places of each n-gram."""

    ids: list
    words: list[np.ndarray]
    ngrams: np.ndarray
    places: list[list[tuple[int, int]]]


def read_items(rows: list) -> Items:
    """Items with fewer than ``SEED_WORDS`` words can't be told from other text and are left out."""
    texts = pa.array([row.text for row in rows], pa.string())
    data, offsets = text_bytes(texts)
    found = split_words(data, offsets, 0, len(rows))
    hashes, bounds = shingles(found, len(rows), SEED_WORDS)
    starts = np.searchsorted(found.text, np.arange(len(rows) + 1))
    places = defaultdict(list)
    for k in range(len(rows)):
        if starts[k + 1] - starts[k] >= SEED_WORDS:
            for offset, ngram in enumerate(hashes[bounds[k] : bounds[k + 1]].tolist()):
                places[ngram].append((k, offset))
    ngrams = np.array(sorted(places), np.uint64)
    words = [found.hashes[a:b] for a, b in zip(starts[:-1], starts[1:])]
    return Items([row.item_id for row in rows], words, ngrams, [places[n] for n in ngrams.tolist()])


class NgramFilter:
    """Finds known n-grams among many others: a bit table first, then the sorted list."""

    def __init__(self, ngrams: np.ndarray):
        self.ngrams = ngrams
        self.table = np.zeros(1 << _FILTER_BITS, bool)
        self.table[self._slots(ngrams)] = True

    @staticmethod
    def _slots(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known n-grams and which ones they are."""
        at = np.flatnonzero(self.table[self._slots(ngrams)])
        which, known = find_keys(self.ngrams, ngrams[at])
        return at[known], which[known]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the passage word after it."""
    columns = np.arange(1, len(passage) + 1) * GAP
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        np.maximum(row, 0, out=row)
        # A gap in the item carries a score on to the right, a point less for each word.
        row = np.maximum.accumulate(row - columns) + columns
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at + 1
        above[1:] = row
    return best, end


def slack(length):
    """By how many words added or missing words may shift an item of such a length."""
    return length // 4 + 4


def windows(diagonals: list[int], length: int, first: int, last: int) -> list[tuple[int, int]]:
    """Parts of a document around the diagonals on which an item's seeds lie."""
    around = slack(length)
    found: list[tuple[int, int]] = []
    for start in sorted(diagonals):
        low, high = max(first, start - around), min(last, start + length + around)
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], max(high, found[-1][1]))
        else:
            found.append((low, high))
    return found


class SeedFinder:
    """Diagonals on which documents and items may run side by side."""

    def __init__(self, items: Items, rare: np.ndarray):
        self.rare = rare
        self.counts = np.array([len(p) for p in items.places], np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.item, self.offset = np.array([place for p in items.places for place in p], np.int64).T
        self.slack = slack(np.array([len(w) for w in items.words], np.int64))

    def find(self, texts: np.ndarray, words: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Text, item and diagonals, from the text, word and index of each n-gram found, in order."""
        total = np.concatenate([[0], np.cumsum(self.counts[which])])
        low = 0
        while low < len(which):
            high = max(low + 1, int(np.searchsorted(total, total[low] + _PAIRS, "right")) - 1)
            high = int(np.searchsorted(texts, texts[high - 1], "right"))
            yield from self._find(texts[low:high], words[low:high], which[low:high])
            low = high

    def _find(self, texts: np.ndarray, words: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        counts = self.counts[which]
        hit = np.repeat(np.arange(len(which)), counts)
        place = np.arange(len(hit)) + np.repeat(self.firsts[which] - np.cumsum(counts) + counts, counts)
        item, diagonal = self.item[place], words[hit] - self.offset[place]
        pair = texts[hit] * len(self.slack) + item
        order = np.lexsort((diagonal, pair))
        hit, item, diagonal, pair = hit[order], item[order], diagonal[order], pair[order]
        near = (pair[1:] == pair[:-1]) & (hit[1:] != hit[:-1]) & (np.diff(diagonal) <= self.slack[item[1:]])
        seed = self.rare[which[hit]]
        seed[1:] |= near
        seed[:-1] |= near
        pair, diagonal = pair[seed], diagonal[seed]
        pairs, starts = np.unique(pair, return_index=True)
        for found, own in zip(pairs.tolist(), np.split(diagonal, starts[1:])):
            yield *divmod(found, len(self.slack)), np.unique(own).tolist()


def ngram_spread(documents: DataFrame, items) -> DataFrame:
    """In how many documents each known n-gram (by its index) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = NgramFilter(items.value.ngrams)
        totals = np.zeros(len(known.ngrams), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for low, high in runs(offsets):
                hashes, bounds = shingles(split_words(data, offsets, low, high), high - low, SEED_WORDS)
                at, which = known.find(hashes)
                texts = np.searchsorted(bounds, at, "right") - 1
                pairs = np.unique(texts * len(totals) + which)
                totals += np.bincount(pairs % len(totals), minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["ngram", "n"])

    return documents.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


def rare_ngrams(items: Items, spread: np.ndarray, n_documents: int) -> np.ndarray:
    """Whether each n-gram serves as a seed on its own."""
    rare = spread <= RARE_SHARE * n_documents
    of_item = defaultdict(list)
    for ngram, places in enumerate(items.places):
        for item, _ in places:
            of_item[item].append(ngram)
    for ngrams in of_item.values():
        own = spread[ngrams]
        if own.any():
            rare[np.array(ngrams)[own <= RARE_FACTOR * np.median(own[own > 0])]] = True
    return rare


def align_documents(documents: DataFrame, items, rare: np.ndarray) -> DataFrame:
    """Best alignment of every document with every item that it shares seeds with, if a leak."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = items.value
        known = NgramFilter(bench.ngrams)
        seeds = SeedFinder(bench, rare)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            rows: list[tuple] = []
            for low, high in runs(offsets):
                words = split_words(data, offsets, low, high)
                hashes, bounds = shingles(words, high - low, SEED_WORDS)
                starts = np.searchsorted(words.text, np.arange(high - low + 1))
                at, which = known.find(hashes)
                texts = np.searchsorted(bounds, at, "right") - 1
                for text, item, found in seeds.find(texts, starts[texts] + at - bounds[texts], which):
                    first, last = int(starts[text]), int(starts[text + 1])
                    best = best_leak(bench.words[item], words.hashes, windows(found, len(bench.words[item]), first, last))
                    if best:
                        score, a, b = best
                        rows.append((low + text, bench.ids[item], score, a - first, b - first))
            taken = pa.array([r[0] for r in rows], pa.int64())
            kinds = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(taken), *(pa.array([r[k + 1] for r in rows], kind) for k, kind in enumerate(kinds))],
                names=["doc_id", "item_id", "score", "first_word", "last_word"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, LEAK_SCHEMA)


def best_leak(item: np.ndarray, words: np.ndarray, spans: list[tuple[int, int]]) -> tuple[float, int, int] | None:
    """Score and word span of the passage that holds most of the item, if enough."""
    full = MATCH * len(item)
    best = None
    for low, high in spans:
        passage = words[low:high]
        # No alignment scores more than all words in common.
        if MATCH * np.isin(item, passage).sum() < LEAK_SCORE * full:
            continue
        score, end = align(item, passage)
        if score >= LEAK_SCORE * full and (best is None or score / full > best[0]):
            _, length = align(item[::-1], passage[:end][::-1])
            best = (score / full, low + end - length, low + end)
    return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``score`` (share of the item's best
    score) and the words of the document that the passage covers.  Null and empty texts
    match nothing; repeated rows give repeated results; other columns are ignored.

    The benchmark is sent to the tasks in blocks of bounded size, each with its own pass
    over the documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    n_documents = documents.count() if blocks else 0
    leaks = spark.createDataFrame([], LEAK_SCHEMA)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = read_items(rows)
        if not len(found.ngrams):
            continue
        shared = spark.sparkContext.broadcast(found)
        spread = np.zeros(len(found.ngrams), np.int64)
        for row in ngram_spread(documents, shared).collect():
            spread[row.ngram] = row.n
        leaks = leaks.union(align_documents(documents, shared, rare_ngrams(found, spread, n_documents)))
    return leaks


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold passages of benchmark items, with the items."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
