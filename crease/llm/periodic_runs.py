"""Words that repeat with a fixed period, found in an enhanced suffix array.

The words of a batch of texts become numbers, of which a suffix array with its inverse
and its common prefix lengths is built.  Every boundary between neighbouring suffixes
splits an interval of suffixes that share a prefix.  For the smaller side, the inverse
array tells whether the suffix one prefix length further on, or back, lies on the other
side.  If so, the prefix stands there twice in a row and the repetition ends behind it.
Such squares are rotated to the left as far as they go, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.spans import ODD, byte_class, word_names, word_spans
from crease.llm.words import mix, runs, text_bytes

LEAST_WORDS = 6
LEAST_REPEATS = 4
WORD_BYTES = ~byte_class((32, 32), (9, 13))
# So many steps are compared for all pairs at once; what goes on longer, pair by pair.
COMMON_STEPS = 64

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Runs(NamedTuple):
    """Maximal repetitions: first word, end (excluded) and smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by doubling the compared length of undecided suffixes."""
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    fresh = np.ones(count, bool)
    fresh[1:] = symbols[order[1:]] != symbols[order[:-1]]
    group = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    rank = np.empty(count, np.int64)
    rank[order] = group
    places, length = np.arange(count), 1
    while True:
        # Places in the order whose suffixes are still equal to a neighbour.
        fresh_next = np.append(fresh[1:], True)
        undecided = ~(fresh & fresh_next)
        places, group = places[undecided], group[undecided]
        if not len(places):
            return order, rank
        suffix = order[places]
        later = np.full(len(suffix), -1, np.int64)
        within = suffix + length < count
        later[within] = rank[suffix[within] + length]
        ranked = np.lexsort((later, group))
        suffix, later = suffix[ranked], later[ranked]
        order[places] = suffix
        fresh = np.ones(len(places), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (later[1:] != later[:-1])
        group = places[np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))]
        rank[suffix] = group
        length *= 2


def equal_steps(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` on, going up or down by ``step``."""
    count, found = len(symbols), np.zeros(len(a), np.int64)
    low, high = np.minimum(a, b), np.maximum(a, b)
    room = count - high if step > 0 else low + 1
    active = np.flatnonzero(room > 0)
    for k in range(COMMON_STEPS):
        active = active[symbols[a[active] + k * step] == symbols[b[active] + k * step]]
        found[active] += 1
        active = active[room[active] > k + 1]
        if not len(active):
            return found
    for i in active:
        done, width = COMMON_STEPS, 4 * COMMON_STEPS
        while done < room[i]:
            width = min(2 * width, int(room[i]) - done)
            p, q = (a[i] + done, b[i] + done) if step > 0 else (a[i] - done - width + 1, b[i] - done - width + 1)
            apart = np.flatnonzero((symbols[p : p + width] != symbols[q : q + width])[::step])
            if len(apart):
                done += int(apart[0])
                break
            done += width
        found[i] = done
    return found


def shared_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in the order.

    Where the symbols before the two are equal as well, the length is one less than that
    of the suffix starting there, so only the other suffixes are compared.
    """
    count = len(symbols)
    before = np.full(count, -1, np.int64)
    before[order[1:]] = order[:-1]
    own = np.ones(count, bool)
    places = np.arange(1, count)
    inner = before[1:] > 0
    own[places[inner]] = symbols[places[inner] - 1] != symbols[before[places[inner]] - 1]
    compared = np.flatnonzero(own & (before >= 0))
    lengths = np.zeros(count, np.int64)
    lengths[compared] = equal_steps(symbols, compared, before[compared], 1)
    source = np.maximum.accumulate(np.where(own, np.arange(count), 0))
    return (lengths[source] - (np.arange(count) - source))[order]


def next_below(values: np.ndarray, places: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each of the places the next later one with a smaller (or equal) value, or the end.

    Searches a tree of minima: up and to the right until a node holds such a value, then
    down to its first one.
    """
    leaves = 1 << len(values).bit_length()
    least = np.full(2 * leaves, -1, np.int64)
    least[leaves : leaves + len(values)] = values
    width = leaves
    while width > 1:
        width //= 2
        np.minimum(least[2 * width : 4 * width : 2], least[2 * width + 1 : 4 * width : 2], out=least[width : 2 * width])
    limit = values[places] + or_equal
    node, active = places + leaves + 1, np.arange(len(places))
    while len(active):
        at = node[active]
        below = least[at] < limit[active]
        found = below & (at >= leaves)
        right = at + 1
        node[active] = np.where(below, np.where(found, at, 2 * at), np.where(right % 2 == 0, right // 2, right))
        active = active[~found]
    return node - leaves


def expand(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that start at ``first``, and the range of each."""
    owner = np.repeat(np.arange(len(first)), size)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size), owner


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> Runs:
    """All runs with at least ``least`` symbols and ``repeats`` periods, by start and period."""
    nothing = Runs(*(np.empty(0, np.int64) for _ in range(3)))
    if len(symbols) < least:
        return nothing
    order, rank = suffix_order(symbols)
    shared = shared_prefixes(symbols, order)
    # Boundary k splits [left, right): the suffixes before it and those from it on.
    split = np.flatnonzero(shared > 0)
    depth, last = shared[split], len(shared) - 1
    right = next_below(shared, split, False)
    left = last - next_below(shared[::-1], last - split, True)
    smaller_left = split - left <= right - split
    first = np.where(smaller_left, left, split)
    size = np.where(smaller_left, split - left, right - split)
    other_low, other_high = np.where(smaller_left, split, left), np.where(smaller_left, right, split)
    starts, periods = [], []
    ends = np.cumsum(size)
    low = 0
    while low < len(split):
        # Sides are worked on in portions of about as many suffixes as there are symbols.
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + len(symbols), "right")))
        places, owner = expand(first[low:high], size[low:high])
        owner += low
        suffix, period = order[places], depth[owner]
        for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            valid = (other >= 0) & (other < len(symbols))
            at = rank[other[valid]]
            hit = (at >= other_low[owner[valid]]) & (at < other_high[owner[valid]])
            starts.append(start[valid][hit])
            periods.append(period[valid][hit])
        low = high
    start, period = (np.concatenate(found) if found else np.empty(0, np.int64) for found in (starts, periods))
    return rotate_squares(symbols, start, period, least, repeats)


def rotate_squares(symbols: np.ndarray, start: np.ndarray, period: np.ndarray, least: int, repeats: int) -> Runs:
    """Runs that end with the given squares.

    A long run ends with squares of all multiples of its period.  So the shortest square
    at each end is rotated first, and those that its run explains are left out.
    """
    end, needed = start + 2 * period, np.maximum(least, repeats * period)
    open_squares = np.flatnonzero(end - needed >= 0)
    open_squares = open_squares[np.lexsort((period[open_squares], end[open_squares]))]
    found = []
    while len(open_squares):
        ends = end[open_squares]
        shortest = np.append(True, ends[1:] != ends[:-1])
        chosen = open_squares[shortest]
        first = start[chosen] - equal_steps(symbols, start[chosen] - 1, start[chosen] + period[chosen] - 1, -1)
        long = end[chosen] - first >= needed[chosen]
        found.append(np.stack([first, end[chosen], period[chosen]])[:, long])
        own = np.cumsum(shortest) - 1
        explained = (period[open_squares] % period[chosen][own] == 0) & (start[open_squares] >= first[own])
        open_squares = open_squares[~explained]
    first, last, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    ranked = np.lexsort((period, first))
    return Runs(first[ranked], last[ranked], period[ranked])


def collapse_batch(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    data, offsets = text_bytes(texts)
    for low, high in runs(offsets):
        body = data[offsets[low] : offsets[high]].copy()
        bounds = offsets[low : high + 1] - offsets[low]
        start, end, text = word_spans(body, bounds, WORD_BYTES)
        # Words of different texts get different numbers, so nothing repeats across texts.
        names = mix(word_names(body, start, end) + text.astype(np.uint64) * ODD)
        found = find_runs(np.unique(names, return_inverse=True)[1])
        per_text = np.searchsorted(text, np.arange(high - low + 1))

        change = np.zeros(len(start) + 1, np.int64)
        np.add.at(change, found.start + found.period, 1)
        np.add.at(change, found.end, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        # Kept words and, where another one follows in the text, the byte behind each.
        edges = np.zeros(len(body) + 1, np.int64)
        edges[start[kept]] += 1
        edges[end[kept]] -= 1
        taken = np.cumsum(edges[:-1]) > 0
        followed = end[kept[:-1]][text[kept[1:]] == text[kept[:-1]]]
        taken[followed], body[followed] = True, 32
        collapsed_bounds = np.concatenate([[0], np.cumsum(taken)])[bounds]

        run_text = text[found.start]
        values = [found.start - per_text[run_text], found.end - found.start, found.period]
        structs = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], names=["start", "length", "period"])
        run_bounds = np.searchsorted(run_text, np.arange(high - low + 1)).astype(np.int32)
        collapsed = pa.LargeStringArray.from_buffers(
            high - low, pa.py_buffer(collapsed_bounds.astype(np.int64)), pa.py_buffer(body[taken])
        )
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids.slice(low, high - low),
                pa.array(np.diff(per_text).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(run_bounds), structs),
                collapsed.cast(pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find stretches of words that repeat with one period, and keep one period of each.

    A word is a stretch of characters other than space and control characters 9 to 13,
    letter case included.  A run has at least 6 words and 4 periods, and no word next to
    it goes on with its period.  Returns for every row ``doc_id``, ``n_words``, ``runs``
    (``start`` word, ``length`` and smallest ``period``, by start, then period) and
    ``collapsed``, the text without the words that come after the first period of a run,
    joined by single spaces.

    A null or empty text has no words, no runs and an empty ``collapsed``.  Each row is
    worked on by itself, so null and repeated ids keep all their rows; other columns are
    ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from collapse_batch(batch["doc_id"], batch["text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS_SCHEMA)


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the
    collapsed text.

    Of equally long runs the first is shown, then the one with the shortest period; its
    columns are null where the text has none.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (
        collapse_runs(documents)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("longest.start").alias("start"),
            F.col("longest.length").alias("length"),
            F.col("longest.period").alias("period"),
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
