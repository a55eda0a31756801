"""Long byte strings that stand in the corpus more than once, by sorting suffixes.

A string of the given length is filed under its anchor, the short string in it with the
smallest hash.  Equal strings have equal anchors, and neighbouring ones mostly share
theirs, so a text falls into pieces of strings with one anchor.  Where all pieces of an
anchor are the same, counting them tells whether they repeat.  Only where they differ,
their suffixes are sorted: a multikey quicksort, whose characters are eight bytes, splits
them to a shallow depth, and blind tries tell how far the ones still together agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.words import mix, runs, text_bytes
from crease.sources.tables import read_table

LENGTH = 400
CHARACTER = 8
SHALLOW = 4 * CHARACTER
# Texts are worked on in portions of about this many bytes, of which longer ones take several.
PORTION = 1 << 18
# Differing pieces of one anchor that are sorted in one group, about 10 MB; those of more
# frequent anchors are spread over the cluster and told apart string by string.
GROUP_PIECES = 1 << 14
PLACE = (1 << 31) - 1

PLACES_SCHEMA = "name binary, anchor long, piece long, windows int, starts array<int>"
CONTENTS_SCHEMA = "anchor long, piece long, content binary"
RANGES_SCHEMA = "anchor long, piece long, low int, high int"


def power_below(number: int) -> int:
    return 1 << (number.bit_length() - 1)


def stretch_hashes(body: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """For each width, a power of two, the hashes of all stretches of so many bytes."""
    hashes, width, found = mix(body.astype(np.uint64) + np.uint64(1)), 1, {}
    while True:
        if width in widths:
            found[width] = hashes
        if width == max(widths):
            return [found[w] for w in widths]
        joined = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)
        joined += hashes[width:]
        joined ^= joined >> np.uint64(29)
        hashes, width = joined, 2 * width


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def window_names(halves: np.ndarray, start: np.ndarray, size: np.ndarray | int, half: int) -> np.ndarray:
    """Hashes of stretches with ``half`` to ``4 * half`` bytes, from those of its parts."""
    last = start + size - half
    names = np.zeros(len(start), np.uint64)
    for k in range(3):
        names = mix(names + halves[np.minimum(start + k * half, last)])
    return mix(names + halves[last] + np.uint64(1) * np.asarray(size, np.uint64))


def portions(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First text, its place in the text, bytes and bounds of portions that hold every string."""
    for low, high in runs(offsets, PORTION):
        begin, end = int(offsets[low]), int(offsets[high])
        if high - low > 1 or end - begin <= 2 * PORTION:
            yield low, 0, data[begin:end], offsets[low : high + 1] - begin
            continue
        for first in range(0, end - begin - length + 1, PORTION):
            body = data[begin + first : min(end, begin + first + PORTION + length - 1)]
            yield low, first, body, np.array([0, len(body)])


def split_pieces(body: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first string, number of strings, anchor and name of all pieces."""
    gram, half = max(1, power_below(length) // 8), power_below(length)
    if len(body) < length:
        return tuple(np.empty(0, np.int64) for _ in range(3)) + tuple(np.empty(0, np.uint64) for _ in range(2))
    grams, halves = stretch_hashes(body, (gram, half))
    # The first of equal anchors counts, so the place is the lower part of the key.
    keys = (grams & ~np.uint64(PLACE)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (smallest_within(keys, length - gram + 1) & np.uint64(PLACE)).astype(np.int64)
    windows = np.clip(np.diff(bounds) - length + 1, 0, None)
    text = np.repeat(np.arange(len(windows)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + bounds[text]
    anchor = anchor[start]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(start)))
    text, start = text[first], start[first]
    return text, start - bounds[text], count, grams[anchor[first]], window_names(halves, start, count + length - 1, half)


def piece_places(names: pa.Array, texts: pa.Array, length: int) -> Iterator[pa.RecordBatch]:
    """Every distinct piece of each text, with all places where it starts."""
    data, offsets = text_bytes(texts)
    for low, ahead, body, bounds in portions(data, offsets, length):
        text, start, count, anchor, piece = split_pieces(body, bounds, length)
        order = np.lexsort((start, piece, anchor, text))
        text, start, count, anchor, piece = (column[order] for column in (text, start, count, anchor, piece))
        fresh = np.ones(len(text), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])
        first = np.flatnonzero(fresh)
        starts = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(text)).astype(np.int32)), pa.array((start + ahead).astype(np.int32))
        )
        yield pa.RecordBatch.from_arrays(
            [
                names.take(pa.array(low + text[first])),
                pa.array(anchor[first].view(np.int64)),
                pa.array(piece[first].view(np.int64)),
                pa.array(count[first].astype(np.int32)),
                starts,
            ],
            names=["name", "anchor", "piece", "windows", "starts"],
        )


def agreeing(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (apart.bit_length() + 7) // 8


def blind_trie(suffixes: list[bytes]) -> list[int]:
    """How many bytes each suffix shares with the one most like it.

    Inner nodes are pairs of the depth at which suffixes part and the branches by their
    byte there.  A new suffix goes down by these bytes alone; one comparison with the leaf
    where it ends tells where it branches off.  Ends of suffixes are branches of their own.
    """

    def branch(which: int, depth: int) -> int:
        suffix = suffixes[which]
        return suffix[depth] if depth < len(suffix) else -1 - which

    shared = [0] * len(suffixes)
    root: int | tuple[int, dict] = 0
    for new in range(1, len(suffixes)):
        node = root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(branch(new, depth), next(iter(branches.values())))
        leaf, common = node, agreeing(suffixes[new], suffixes[node])
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < common:
            parent, node = node, node[1][branch(new, node[0])]
        shared[new] = common
        if isinstance(node, tuple) and node[0] == common:
            node[1][branch(new, common)] = new
            continue
        if not isinstance(node, tuple):
            shared[node] = max(shared[node], common)
        fork = (common, {branch(leaf, common): node, branch(new, common): new})
        if parent is None:
            root = fork
        else:
            parent[1][branch(new, parent[0])] = fork
    return shared


def sort_suffixes(groups: np.ndarray, contents: list[bytes], length: int) -> np.ndarray:
    """Which strings of the pieces stand in another place of the same group.

    ``groups`` numbers the group of each piece.  Returns a truth value for the string at
    every byte of all pieces, end to end.
    """
    sizes = np.array([len(c) for c in contents], np.int64)
    ends = np.cumsum(sizes)
    body = np.frombuffer(b"".join(contents), np.uint8)
    piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    places = np.arange(len(piece), dtype=np.int32)
    suffix = np.flatnonzero(ends[piece] - places >= length).astype(np.int32)
    group = groups[piece[suffix]]
    for depth in range(0, min(SHALLOW, length - CHARACTER + 1), CHARACTER):
        character = np.zeros(len(suffix), np.uint64)
        for k in range(depth, depth + CHARACTER):
            character = (character << np.uint64(8)) | body[suffix + k]
        order = np.lexsort((character, group))
        suffix, group, character = suffix[order], group[order], character[order]
        fresh = np.ones(len(suffix), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (character[1:] != character[:-1])
        together = ~(fresh & np.append(fresh[1:], True))
        suffix, group = suffix[together], np.cumsum(fresh, dtype=np.int32)[together]
    # Suffixes with one and the same byte before them all agree one byte less than those
    # starting there.  So tries are only built where the bytes differ.
    opening = suffix == (ends - sizes)[piece[suffix]]
    before = np.where(opening, -1 - suffix, body[suffix - 1].astype(np.int32))
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.empty(0, np.int64)
    bounds = np.append(first, len(group))
    shared = np.zeros(len(piece), np.int32)
    known = np.ones(len(piece), bool)
    if len(first):
        alike = np.minimum.reduceat(before, first) == np.maximum.reduceat(before, first)
        known[suffix[np.repeat(alike, np.diff(bounds))]] = False
        for low, high in zip(bounds[:-1][~alike].tolist(), bounds[1:][~alike].tolist()):
            members = suffix[low:high]
            rests = [contents[p][at:] for p, at in zip(piece[members].tolist(), (members - (ends - sizes)[piece[members]]).tolist())]
            shared[members] = blind_trie(rests)
    source = np.maximum.accumulate(np.where(known, places, 0))
    return shared[source] - (places - source) >= length


def truth_ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def sorted_ranges(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings in the pieces of whole groups, as ranges of their first bytes."""
    sizes = batch["members"].value_lengths().to_numpy()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    members = batch["members"].flatten()
    n_bytes = np.concatenate([[0], np.cumsum(pc.binary_length(members.field("content")).to_numpy())])
    # Groups are sorted together in portions, each group in one of them.
    for low, high in runs(n_bytes[bounds], PORTION):
        own = members.slice(bounds[low], bounds[high] - bounds[low])
        groups = np.repeat(np.arange(low, high), sizes[low:high])
        contents = own.field("content").to_pylist()
        flags = sort_suffixes(groups, contents, length)
        ends = np.cumsum([len(c) for c in contents])
        # The last strings of a piece start before its end, so no range goes on into the next.
        first, last = truth_ranges(flags)
        owner = np.searchsorted(ends, first, "right")
        begin = np.concatenate([[0], ends])[owner].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch["anchor"].take(pa.array(groups[owner])),
                own.field("piece").take(pa.array(owner)),
                pa.array((first - begin).astype(np.int32)),
                pa.array((last - begin).astype(np.int32)),
            ],
            names=["anchor", "piece", "low", "high"],
        )


def single_strings(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Name and place of every string of the pieces."""
    half = power_below(length)
    for k, content in enumerate(batch["content"].to_pylist()):
        (halves,) = stretch_hashes(np.frombuffer(content, np.uint8), (half,))
        start = np.arange(len(content) - length + 1)
        owner = pa.array(np.full(len(start), k))
        names = window_names(halves, start, length, half)
        yield pa.RecordBatch.from_arrays(
            [batch["anchor"].take(owner), batch["piece"].take(owner), pa.array(start.astype(np.int32)), pa.array(names.view(np.int64))],
            names=["anchor", "piece", "low", "string"],
        )


def cut_contents(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Bytes of the wanted pieces of each text."""
    data, offsets = text_bytes(batch["text"])
    wanted = batch["wanted"].flatten()
    text = np.repeat(np.arange(batch.num_rows), batch["wanted"].value_lengths().to_numpy())
    start = offsets[text] + wanted.field("start").to_numpy()
    end = start + wanted.field("windows").to_numpy() + length - 1
    contents = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
    return pa.RecordBatch.from_arrays(
        [wanted.field("anchor"), wanted.field("piece"), pa.array(contents, pa.binary())], names=["anchor", "piece", "content"]
    )


def remove_ranges(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Maximal stretches covered by repeated strings, and what is left of each text."""
    data, offsets = text_bytes(batch["text"])
    spans, kept = [], []
    for begin, end, ranges in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch["ranges"].to_pylist()):
        own, rest, done = [], [], 0
        for low, high in sorted((r["low"], r["high"] + length - 1) for r in ranges or ()):
            if own and low <= own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], high)
            else:
                own.append({"start": low, "end": high})
        for span in own:
            rest.append(data[begin + done : begin + span["start"]].tobytes())
            done = span["end"]
        spans.append(own)
        kept.append(b"".join([*rest, data[begin + done : end].tobytes()]))
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"],
            pa.array(np.diff(offsets)),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary()),
        ],
        names=["doc_id", "n_bytes", "removed", "kept"],
    )


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """For each different text (``name``) the ranges of places where repeated strings start."""

    def each(work, *args):
        """Apply a function to every batch; it returns one batch or several."""

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = work(batch, *args)
                yield from (found,) if isinstance(found, pa.RecordBatch) else found

        return apply

    located = texts.mapInArrow(each(lambda batch: piece_places(batch["name"], batch["text"], length)), PLACES_SCHEMA)
    columns = ["name", "anchor", "piece", "windows", "starts"]
    places = stored(located.groupBy(*columns).agg(F.count("*").alias("copies")), "piece-places")
    pieces = places.groupBy("anchor", "piece").agg(
        F.sum(F.col("copies") * F.size("starts")).alias("n_places"),
        F.max("windows").alias("windows"),
        F.min(F.struct("name", F.element_at("starts", 1).alias("start"))).alias("owner"),
    )
    pieces = stored(pieces, "pieces")
    frequent = pieces.groupBy("anchor").agg(F.count("*").alias("n_pieces")).filter("n_pieces > 1")
    differing = stored(pieces.join(frequent, "anchor"), "differing-pieces")

    wanted = differing.groupBy("owner.name").agg(
        F.collect_list(F.struct("anchor", "piece", "windows", F.col("owner.start").alias("start"))).alias("wanted")
    )
    # Copies of a text give the same pieces, of which one is needed.
    cut = texts.join(wanted, "name").select("text", "wanted").mapInArrow(each(cut_contents, length), CONTENTS_SCHEMA)
    contents = cut.groupBy("anchor", "piece").agg(F.min("content").alias("content"))
    contents = stored(contents.join(frequent, "anchor"), "piece-contents")

    groups = contents.filter(F.col("n_pieces") <= GROUP_PIECES).groupBy("anchor").agg(F.collect_list(F.struct("piece", "content")).alias("members"))
    by_order = groups.mapInArrow(each(sorted_ranges, length), RANGES_SCHEMA)
    strings = contents.filter(F.col("n_pieces") > GROUP_PIECES).select("anchor", "piece", "content")
    strings = stored(strings.mapInArrow(each(single_strings, length), "anchor long, piece long, low int, string long"), "strings")
    repeated = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1")
    by_name = strings.join(repeated, ["anchor", "string"]).select("anchor", "piece", "low", (F.col("low") + 1).alias("high"))
    whole = pieces.filter("n_places > 1").select("anchor", "piece", F.lit(0).alias("low"), F.col("windows").alias("high"))
    found = stored(by_order.union(by_name).union(whole), "repeated-strings")
    placed = places.select("name", "anchor", "piece", F.explode("starts").alias("start")).join(found, ["anchor", "piece"])
    ranges = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return stored(placed.groupBy("name").agg(F.collect_list(ranges).alias("ranges")), "repeated-ranges")


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    "Elsewhere" is any other place of any text, the same one included.  Strings are those
    of the given texts, not of what is left, and none reaches over the end of a text; all
    copies of a string go, the first one included.  Returns for every row ``doc_id``,
    ``n_bytes``, ``removed`` (maximal stretches, ``start`` and ``end`` in bytes, the end
    excluded) and ``kept``, the bytes that remain, which may cut a character in two.

    ``length`` is at least 8.  A null text is empty; shorter texts stay whole.  Null and
    repeated ids keep all their rows, and equal texts lose all they have.  Other columns
    are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.md5(text)).alias("name"))
    ranges = repeated_ranges(rows.select("name", "text").filter(F.octet_length("text") >= length), length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield remove_ranges(batch, length)

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return rows.join(ranges, "name", "left").select("doc_id", "text", "ranges").mapInArrow(remove, schema)


def summarise_removals(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed, in how many stretches, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return remove_repeated_strings(documents).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without their repeated strings of 400 bytes."""
    return summarise_removals(read_table(spark, root, "documents"))
