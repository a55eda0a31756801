"""Token files compressed by a grammar of repeated id pairs (Re-Pair), with random access.

Documents are sorted by id, encoded, and gathered in blocks.  In each block, frequent
pairs of neighbouring ids are replaced by new symbols, again and again; the block keeps
the rules and how many ids each symbol expands to, so any range of ids can be decoded
without expanding what comes before.  A file is a Parquet dataset with a row per block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.pretokens import find_keys, text_runs
from crease.llm.token_counts import cached_tokenizer
from crease.session import new_work_dir
from crease.sources.tables import read_table

END_ID = 2
# Ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 20
# Pairs are replaced as long as some are seen this often.
LEAST_COUNT = 24
_TABLE_BITS = 18
_ODD = np.uint64(0x9E3779B97F4A7C15)

BLOCK_SCHEMA = (
    "part int, ahead long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "first_rule long, rules binary, expansions binary, symbols binary, width int"
)


class Grammar(NamedTuple):
    """Symbols of a block; those from ``first_rule`` on stand for the pairs in ``rules``."""

    symbols: np.ndarray
    first_rule: int
    rules: np.ndarray
    expansions: np.ndarray


def frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs seen at least ``least`` times, sorted by value, and their ranks by frequency from 1."""
    slots = ((pairs * _ODD) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    likely = np.bincount(slots, minlength=1 << _TABLE_BITS) >= least
    values, counts = np.unique(pairs[likely[slots]], return_counts=True)
    values, counts = values[counts >= least], counts[counts >= least]
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((values * _ODD, counts))] = np.arange(1, len(values) + 1)
    return values, ranks


def compress(ids: np.ndarray, least: int = LEAST_COUNT) -> Grammar:
    """Replace frequent pairs of ids, and then of the new symbols, by further symbols.

    A round replaces many pairs at once.  Where two overlap, the more frequent one goes
    first, so copies of a passage are always replaced alike.
    """
    symbols = ids.astype(np.uint32)
    first = int(ids.max()) + 1 if len(ids) else 0
    rules, sizes = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    while True:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        chosen, ranks = frequent_pairs(pairs, least)
        if not len(chosen):
            break
        # A small table says which pairs can be among the chosen ones.
        slot = lambda values: ((values * _ODD) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[slot(chosen)] = True
        at = np.flatnonzero(table[slot(pairs)])
        rule, known = find_keys(chosen, pairs[at])
        at, rule = at[known], rule[known]
        rank = np.zeros(len(pairs) + 2, np.int64)
        rank[at + 1] = ranks[rule]
        ahead = (rank[at + 1] >= rank[at]) & (rank[at + 1] >= rank[at + 2])
        at, rule = at[ahead], rule[ahead]
        # Those that still overlap repeat one symbol: every other one is replaced, from the left.
        opening = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.arange(len(at)) - np.repeat(opening, np.diff(np.append(opening, len(at))))
        at, rule = at[run % 2 == 0], rule[run % 2 == 0]
        # Pairs that lost most of their places wait; the most frequent one never does.
        used = np.bincount(rule, minlength=len(chosen)) >= least // 2
        at, rule = at[used[rule]], (np.cumsum(used) - 1)[rule[used[rule]]]
        chosen = chosen[used]
        symbols[at] = first + len(rules) + rule
        symbols = np.delete(symbols, at + 1)
        added = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        sizes = np.concatenate([sizes, lengths_of(added, first, sizes).sum(axis=1)])
        rules = np.concatenate([rules, added])
    return Grammar(symbols, first, rules, sizes)


def lengths_of(symbols: np.ndarray, first: int, expansions: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    sizes = np.ones(symbols.shape, np.int64)
    rules = symbols >= first
    sizes[rules] = expansions[symbols[rules].astype(np.int64) - first]
    return sizes


def spell_out(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for, end to end."""
    while (nested := symbols >= first).any():
        places = np.arange(len(symbols)) + np.cumsum(nested) - nested
        wider = np.empty(len(symbols) + np.count_nonzero(nested), np.uint32)
        wider[places] = symbols
        pairs = rules[symbols[nested].astype(np.int64) - first]
        wider[places[nested]], wider[places[nested] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def decode(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids [start, end) of a block, expanding only the symbols that cover them."""
    symbols, first, rules, expansions = grammar
    sizes = lengths_of(symbols, first, expansions)
    ends = np.cumsum(sizes)
    end = (int(ends[-1]) if len(ends) else 0) if end is None else end
    if end <= start:
        return np.empty(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = start - (int(ends[low - 1]) if low else 0)
    symbols, sizes = symbols[low:high].astype(np.uint32), sizes[low:high]
    # Each symbol is spelled out once and copied to all its places; plain ids follow these.
    nested = np.flatnonzero(symbols >= first)
    rule = symbols[nested].astype(np.int64) - first
    used = np.flatnonzero(np.bincount(rule, minlength=len(rules)))
    spelled = spell_out((used + first).astype(np.uint32), first, rules)
    begin = np.zeros(len(rules), np.int64)
    begin[used] = np.cumsum(expansions[used]) - expansions[used]
    source = np.arange(len(spelled), len(spelled) + len(symbols))
    source[nested] = begin[rule]
    places = np.repeat(source - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.concatenate([spelled, symbols])[places][skipped : skipped + end - start]


def block_row(part: int, ahead: int, doc_ids: list, lengths: list[int], ids: np.ndarray) -> pa.RecordBatch:
    grammar = compress(ids)
    width = 2 if grammar.first_rule + len(grammar.rules) <= 1 << 16 else 4
    values = [
        part, ahead, len(ids), doc_ids, lengths, grammar.first_rule, grammar.rules.tobytes(),
        grammar.expansions.tobytes(), grammar.symbols.astype(f"<u{width}").tobytes(), width,
    ]
    types = [
        pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
        pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32(),
    ]
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode all texts and write their ids, in ascending order of ``doc_id``, below ``path``.

    ``tokenizer`` is the content of a byte-level tokenizer file.  Each document ends with
    ``end_id``, so a null or empty text has that id alone.  Null ids come first; repeated
    ids keep all their rows, ordered by text.  Other columns are ignored.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(tokenizer)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), documents.rdd.getNumPartitions())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, ahead = cached_tokenizer(content.value), TaskContext.get().partitionId(), 0
        doc_ids, lengths, gathered = [], [], []
        for batch in batches:
            done = 0
            for texts in text_runs(batch["text"]):
                ids, bounds = encoder.encode(texts)
                gathered.append(np.insert(ids, bounds[1:], end_id))
                lengths += (np.diff(bounds) + 1).tolist()
                doc_ids += batch["doc_id"].slice(done, len(texts)).to_pylist()
                done += len(texts)
                if sum(map(len, gathered)) >= BLOCK_IDS:
                    yield block_row(part, ahead, doc_ids, lengths, np.concatenate(gathered))
                    ahead += sum(lengths)
                    doc_ids, lengths, gathered = [], [], []
        if doc_ids:
            yield block_row(part, ahead, doc_ids, lengths, np.concatenate(gathered))

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode files from :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian 32-bit integers end to end).
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.expr("sum(n) over (order by part rows between unbounded preceding and 1 preceding)")
    starts = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                ids = decode(Grammar(symbols, row["first_rule"], rules, np.frombuffer(row["expansions"], np.int64)))
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                starts = ends - row["lengths"]
                data = ids.astype("<u4").tobytes()
                spans = zip(starts.tolist(), ends.tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["part_start"] + row["ahead"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in spans], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    # Sent to every task: 16 bytes for each partition of the written files.
    return blocks.join(F.broadcast(starts), "part").mapInArrow(expand, schema)


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files, read them back, and give a checksum of each."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, root, "documents"), tokenizer, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
