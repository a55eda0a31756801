"""Documents whose word n-gram sets are similar, by a prefix-tree join.

A document's set holds its distinct runs of five words.  Only n-grams that two different
sets share can add to an overlap, so an index of n-gram hashes first finds those, with
the number of sets that hold each.  In the global order, rare n-grams first, two similar
sets must share one of the first few; sets connected that way form neighbourhoods.  In a
neighbourhood the sets are stored in a prefix tree and compared along its branches: a
branch's overlap with every other set is computed once for all sets below it, and a
branch is left as soon as the n-grams that remain can't reach the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.words import runs, shingles, split_words, text_bytes
from crease.operators.graph import connected_components
from crease.sources.tables import read_table

# Sets link when PERCENT_SHARED * union <= 100 * intersection.
PERCENT_SHARED = 80
# Bytes of text behind one partition of the n-gram index.
INDEX_BYTES = 16 << 20
# The index has at least this many partitions, so that small inputs spread as well.
LEAST_BUCKETS = 64
# Texts hashed together; an index entry numbers them with 16 bits.
RUN_BYTES = 4 << 20
RUN_TEXTS = 1 << 16
# N-grams of the sets that one task compares with those of another block.
BLOCK_NGRAMS = 1 << 18
_HASH_BITS = 48

# From a text column to runs of texts: the name and the sorted set of each.  What has the
# same name counts as one owner.
SetsOf = Callable[[pa.Array], Iterator[tuple[list[int], list[np.ndarray]]]]


def ngram_sets(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct n-gram hashes of each text, a run of texts at a time."""
    data, offsets = text_bytes(texts)
    for low, high in runs(offsets, run_bytes):
        for first in range(low, high, RUN_TEXTS):
            last = min(high, first + RUN_TEXTS)
            hashes, bounds = shingles(split_words(data, offsets, first, last), last - first)
            yield first, [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def set_key(ngrams: np.ndarray) -> int:
    """64-bit name of a set; equal sets have equal names, the empty one 0."""
    if not len(ngrams):
        return 0
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def named_ngram_sets(texts: pa.Array) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """N-gram sets under their own names, so that equal sets are one."""
    for _, sets in ngram_sets(texts):
        yield [set_key(s) for s in sets], sets


def describe_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``set_key`` and ``n_shingles`` of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = [], []
            for _, sets in ngram_sets(batch["text"]):
                keys += [set_key(s) for s in sets]
                sizes += [len(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "set_key", "n_shingles"],
            )

    plain = documents.select(F.col("doc_id").cast("long"), "text")
    return plain.mapInArrow(describe, "doc_id long, set_key long, n_shingles long")


def index_entries(documents: DataFrame, buckets: int, sets_of: SetsOf) -> DataFrame:
    """N-gram hashes by bucket: packed entries of hash and owner, and the owners' set keys."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, sets in sets_of(batch["text"]):
                # Copies within the run are indexed once.
                named = {name: s for name, s in zip(names, sets) if len(s)}
                if not named:
                    continue
                keys = np.array(list(named), np.int64)
                hashes = np.concatenate(list(named.values()))
                owners = np.repeat(np.arange(len(keys)), [len(s) for s in named.values()])
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                entries = ((hashes >> np.uint64(64 - _HASH_BITS)) << np.uint64(64 - _HASH_BITS)) | owners.astype(np.uint64)
                order = np.argsort(bucket, kind="stable")
                entries, owners, bounds = entries[order], owners[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for k in range(buckets):
                    if bounds[k] == bounds[k + 1]:
                        continue
                    part = entries[bounds[k] : bounds[k + 1]]
                    present, local = np.unique(owners[bounds[k] : bounds[k + 1]], return_inverse=True)
                    part = (part >> np.uint64(16) << np.uint64(16)) | local.astype(np.uint64)
                    rows.append((k, np.sort(part).tobytes(), keys[present].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int32()),
                        pa.array([r[1] for r in rows], pa.binary()),
                        pa.array([r[2] for r in rows], pa.binary()),
                    ],
                    names=["bucket", "entries", "owners"],
                )

    return documents.select("text").mapInArrow(pack, "bucket int, entries binary, owners binary")


def find_shared(table: pa.Table, buckets: int) -> pa.Table:
    """Of one bucket: the n-grams that several sets hold, each holder, and how many there are.

    They are packed by the holders' share of the sets, so that the rows don't become more
    and smaller with every partition of the index.
    """
    hashes, owners = [], []
    for entries, keys in zip(table["entries"].to_pylist(), table["owners"].to_pylist()):
        entries = np.frombuffer(entries, np.uint64)
        hashes.append(entries >> np.uint64(16))
        owners.append(np.frombuffer(keys, np.int64)[(entries & np.uint64(0xFFFF)).astype(np.int64)])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    twice = np.zeros(len(hashes), bool)
    twice[1:] = hashes[1:] == hashes[:-1]
    twice[:-1] |= twice[1:].copy()
    hashes, owners = hashes[twice], owners[twice]
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[fresh], owners[fresh]
    _, group, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    holders = counts[group] if len(group) else np.empty(0, np.int64)
    kept = holders >= 2
    bucket = np.uint64(table["bucket"][0].as_py() & 0xFFFF)
    ngrams, owners, holders = (hashes[kept] << np.uint64(16)) | bucket, owners[kept], holders[kept].astype(np.uint32)
    share = owners % buckets
    order = np.argsort(share, kind="stable")
    ngrams, owners, holders = ngrams[order], owners[order], holders[order]
    shares, first = np.unique(share[order], return_index=True)
    spans = list(zip(first.tolist(), np.append(first[1:], len(owners)).tolist()))
    return pa.table(
        {
            "share": pa.array(shares, pa.int64()),
            "owners": pa.array([owners[a:b].tobytes() for a, b in spans], pa.binary()),
            "ngrams": pa.array([ngrams[a:b].tobytes() for a, b in spans], pa.binary()),
            "holders": pa.array([holders[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def unpack_shared(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one share of the sets: their names, the bounds of each one's n-grams, these, and their holders.

    The n-grams of a set are in the global order, rare ones first.
    """
    types = {"owners": np.int64, "ngrams": np.uint64, "holders": np.uint32}
    owners, ngrams, holders = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in types.items())
    order = np.lexsort((ngrams, holders, owners))
    names, first = np.unique(owners[order], return_index=True)
    return names, np.append(first, len(owners)), ngrams[order], holders[order]


def order_ngrams(shared: pa.Table, sets: pa.Table) -> pa.Table:
    """Of one share of the sets: those that can be similar to another, with their shared n-grams.

    A set's n-grams that no other set holds come first in the global order; the rest of the
    prefix is what similar sets must meet in.
    """
    names, bounds, ngrams, _ = unpack_shared(shared)
    sets = sets.sort_by("set_key")
    place = np.searchsorted(sets["set_key"].to_numpy(), names)
    sizes, n_shared = sets["n_shingles"].to_numpy()[place], np.diff(bounds)
    likely = np.flatnonzero(n_shared * 100 >= sizes * PERCENT_SHARED)
    needed = -(-sizes * PERCENT_SHARED // 100)
    found = [ngrams[bounds[k] : bounds[k + 1]] for k in likely]
    prefixes = [values[: len(values) - n + 1].view(np.int64) for values, n in zip(found, needed[likely])]
    return pa.table(
        {
            "set_key": pa.array(names[likely], pa.int64()),
            "n_shingles": pa.array(sizes[likely], pa.int64()),
            "n_rows": pa.array(sets["n_rows"].to_numpy()[place[likely]], pa.int64()),
            "n_shared": pa.array(n_shared[likely], pa.int64()),
            "ngrams": pa.array([values.tobytes() for values in found], pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


class PrefixTree:
    """Ordered sets in a tree whose nodes hold runs of n-grams that several sets share.

    ``nodes`` lists (parent, run of n-grams, sets that end here, longest and smallest set
    below), parents first.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.nodes: list[tuple[int, np.ndarray, list[int], int, int]] = []
        order = sorted(range(len(sets)), key=lambda k: sets[k].tolist())
        stack = [(-1, order, 0)]
        while stack:
            parent, members, depth = stack.pop()
            first, last = sets[members[0]], sets[members[-1]]
            # Sorted members share what the first and the last one share.
            length = min(len(first), len(last))
            differs = np.flatnonzero(first[depth:length] != last[depth:length])
            end = depth + int(differs[0]) if len(differs) else length
            ended = [k for k in members if len(sets[k]) == end]
            rest = [k for k in members if len(sets[k]) > end]
            longest = max(len(sets[k]) for k in members) - end
            node = len(self.nodes)
            self.nodes.append((parent, first[depth:end], ended, longest, int(min(sizes[k] for k in members))))
            low = 0
            for high in range(1, len(rest) + 1):
                if high == len(rest) or sets[rest[high]][end] != sets[rest[low]][end]:
                    stack.append((node, rest[low:high], end))
                    low = high


def similar_sets(
    left: list[np.ndarray], left_sizes: np.ndarray, right: list[np.ndarray], right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all linked pairs between two lists of ordered sets of small integers."""
    tree = PrefixTree(left, left_sizes)
    width = 1 + max(int(s.max()) for s in [*left, *right])
    step = max(1, (64 << 20) // width)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for low in range(0, len(right), step):
        probes = right[low : low + step]
        sizes = right_sizes[low : low + step].astype(np.int64)
        holds = np.zeros((width, len(probes)), np.uint8)
        for k, values in enumerate(probes):
            holds[values, k] = 1
        states: list[tuple[np.ndarray, np.ndarray]] = []
        for parent, run, ended, longest, smallest in tree.nodes:
            active, overlap = states[parent] if parent >= 0 else (np.arange(len(probes)), np.zeros(len(probes), np.int64))
            if len(run) and len(active):
                overlap = overlap + holds[run][:, active].sum(axis=0, dtype=np.int64)
            for k in ended:
                linked = (100 + PERCENT_SHARED) * overlap >= PERCENT_SHARED * (sizes[active] + int(left_sizes[k]))
                others = active[linked] + low
                found.append((np.full(len(others), k), others))
            # What is left below must be able to reach the threshold.
            hopeful = (100 + PERCENT_SHARED) * (overlap + longest) >= PERCENT_SHARED * (sizes[active] + smallest)
            states.append((active[hopeful], overlap[hopeful]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def join_blocks(table: pa.Table) -> pa.Table:
    """Links among the sets of one block, or between two blocks, of a neighbourhood.

    Returns for each linked set its number of linked rows here and one set of its
    component here, not the pairs.
    """
    side = table["side"].to_numpy()
    keys, sizes, rows = (table[c].to_numpy() for c in ("set_key", "n_shingles", "n_rows"))
    flat = [np.frombuffer(v, np.uint64) for v in table["ngrams"].to_pylist()]
    values, local, counts = np.unique(np.concatenate(flat), return_inverse=True, return_counts=True)
    # N-grams that most sets here hold come first, so that branches stay together longest.
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ends = np.cumsum([len(v) for v in flat])
    sets = [np.sort(part) for part in np.split(rank[local], ends[:-1])]
    within = table["first"][0].as_py() == table["second"][0].as_py()
    left = np.arange(len(sets)) if within else np.flatnonzero(side == 0)
    right = left if within else np.flatnonzero(side == 1)
    if not len(left) or not len(right):
        return pa.table({c: pa.array([], pa.int64()) for c in ("set_key", "n_links", "linked_key")})
    a, b = similar_sets([sets[k] for k in left], sizes[left], [sets[k] for k in right], sizes[right])
    a, b = left[a], right[b]
    a, b = a[a != b], b[a != b]
    if not within:
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
    links = np.bincount(a, weights=rows[b], minlength=len(sets)).astype(np.int64)
    # The smallest linked set, again and again, until nothing changes.
    root = np.arange(len(sets))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = np.flatnonzero(links)
    return pa.table({"set_key": keys[linked], "n_links": links[linked], "linked_key": keys[root[linked]]})


def index_buckets(documents: DataFrame) -> int:
    """Partitions of the index: more for more text, so that each fits a task."""
    text_size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(LEAST_BUCKETS, partitions, -(-text_size // INDEX_BYTES))


def entry_names(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The names that an index of so many partitions gives to hashes."""
    return (hashes >> np.uint64(16) << np.uint64(16)) | (hashes % np.uint64(buckets) & np.uint64(0xFFFF))


def shared_ngrams(documents: DataFrame, buckets: int, sets_of: SetsOf = named_ngram_sets) -> DataFrame:
    """The n-grams that several distinct sets hold, with each holder, packed by ``share`` of the sets."""

    def find(table: pa.Table) -> pa.Table:
        return find_shared(table, buckets)

    schema = "share long, owners binary, ngrams binary, holders binary"
    return index_entries(documents, buckets, sets_of).groupBy("bucket").applyInArrow(find, schema)


def neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Add the ``component`` of sets connected by members of their ``prefix``; drop the others."""
    met = candidates.select("set_key", F.explode("prefix").alias("ngram"))
    hubs = met.groupBy("ngram").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    meetings = met.join(stored(hubs.select("ngram", "hub"), "ngram-hubs"), "ngram")
    near = connected_components(meetings.select(F.col("set_key").alias("a"), F.col("hub").alias("b")))
    return candidates.drop("prefix").join(near.withColumnRenamed("node", "set_key"), "set_key")


def link_neighbourhoods(placed: DataFrame) -> DataFrame:
    """Links (``set_key``, ``n_links``, ``linked_key``) among the sets of each ``component``.

    Large neighbourhoods are cut into blocks, and every two blocks are compared by a task.
    """
    blocks = placed.groupBy("component").agg(F.ceil(F.sum("n_shared") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    placed = placed.join(stored(blocks, "neighbourhoods"), "component")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    dealt = placed.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select(
        "component",
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "set_key",
        "n_shingles",
        "n_rows",
        "ngrams",
    )
    compared = dealt.groupBy("component", "first", "second")
    return stored(compared.applyInArrow(join_blocks, "set_key long, n_links long, linked_key long"), "similar-links")


def link_similar(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id``.

    Two rows link when their sets' Jaccard similarity is at least 0.8; ``n_links`` counts
    the rows that a row links with, copies included, and ``component_id`` is the smallest
    ``doc_id`` reachable by links.  A text with fewer than five words has its whole
    sequence as its only n-gram; a text that is null or has no words has none and links
    with nothing.  Null ids count as rows but never name a component, unless no other id
    is there.  Other columns are ignored.
    """
    described = stored(describe_sets(documents), "ngram-sets")
    sets = described.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.count("*").alias("n_rows"))

    buckets = index_buckets(documents)
    shares = sets.withColumn("share", F.pmod("set_key", F.lit(buckets)).cast("long")).groupBy("share")
    candidates = stored(
        shared_ngrams(documents, buckets).groupBy("share").cogroup(shares).applyInArrow(
            order_ngrams,
            "set_key long, n_shingles long, n_rows long, n_shared long, ngrams binary, prefix array<long>",
        ),
        "similar-candidates",
    )

    links = link_neighbourhoods(neighbourhoods(candidates))

    groups = connected_components(links.select(F.col("set_key").alias("a"), F.col("linked_key").alias("b")))
    totals = links.groupBy("set_key").agg(F.sum("n_links").alias("others"))
    known = sets.join(totals, "set_key", "left").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    known = known.filter("n_rows > 1 or others is not null").select(
        "set_key",
        (F.coalesce("others", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
        F.coalesce("component", "set_key").alias("component"),
    )
    rows = described.join(stored(known, "similar-sets"), "set_key", "left")
    grouped = stored(rows, "similar-rows")
    smallest = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return grouped.join(stored(smallest, "similar-groups"), "component", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("least_id", "doc_id").alias("component_id"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Similarity links and components of all documents."""
    return link_similar(read_table(spark, root, "documents"))
