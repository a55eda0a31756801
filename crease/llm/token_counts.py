"""Token counts of documents by two lookups on the map side, without shuffling pre-tokens.

The lengths of the corpus' most frequent pre-tokens are broadcast as a small sorted
table.  A pre-token that isn't in it is encoded once per worker and then served from
the worker's cache.  Which pre-tokens are in the table only changes the time taken.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.pretokens import (
    CACHE_ENTRIES,
    Encoder,
    cut_specials,
    find_keys,
    load_tokenizer,
    split_pieces,
    text_runs,
)
from crease.sources.tables import read_table

# Entries of the broadcast table: 12 bytes each, so under 1 MB.
TABLE_ENTRIES = 1 << 16
# Pre-tokens that one partition proposes for the table.
PROPOSED = 1 << 12
TOKEN_LIMIT = 1024

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long"


@lru_cache(maxsize=2)
def cached_tokenizer(content: str) -> Encoder:
    """One encoder per worker process, so that its cache outlives a task."""
    return load_tokenizer(content)


class LengthCache:
    """Number of tokens of pre-tokens: the broadcast table first, then this worker's own."""

    def __init__(self, encoder: Encoder, keys: np.ndarray, lengths: np.ndarray):
        self.encoder, self.frequent, self.frequent_lengths = encoder, keys, lengths
        self.keys, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int32)

    def of(self, pieces) -> np.ndarray:
        found = np.zeros(len(pieces.hashes), np.int64)
        at, known = find_keys(self.frequent, pieces.hashes)
        found[known] = self.frequent_lengths[at[known]]
        rest = np.flatnonzero(~known)
        at, cached = find_keys(self.keys, pieces.hashes[rest])
        found[rest[cached]] = self.lengths[at[cached]]
        missing = rest[~cached]
        if len(missing):
            ids = self.encoder.encode_pieces(pieces.strings(missing))
            found[missing] = np.fromiter(map(len, ids), np.int64, len(ids))
            if len(self.keys) + len(missing) > CACHE_ENTRIES:
                self.keys, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int32)
            keys = np.concatenate([self.keys, pieces.hashes[missing]])
            order = np.argsort(keys, kind="stable")
            self.keys = keys[order]
            self.lengths = np.concatenate([self.lengths, found[missing].astype(np.int32)])[order]
        return found


@lru_cache(maxsize=2)
def cached_lengths(content: str, keys: bytes, lengths: bytes) -> LengthCache:
    """One length cache per worker process."""
    return LengthCache(cached_tokenizer(content), np.frombuffer(keys, np.uint64), np.frombuffer(lengths, np.int32))


def frequent_pretokens(documents: DataFrame, tokenizer: str, entries: int = TABLE_ENTRIES) -> DataFrame:
    """The corpus' most frequent pre-tokens (``piece``, ``n``), counted over all texts.

    Each partition adds up its own counts and proposes its ``PROPOSED`` most frequent
    ones, so what is shuffled is bounded by the number of partitions.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached_tokenizer(content.value)
        counts: dict[str, int] = {}
        for batch in batches:
            for texts in text_runs(batch["text"]):
                parts, _, _ = cut_specials(texts, encoder.specials)
                pieces = split_pieces(encoder.splitter, parts)
                top = np.argsort(-pieces.counts, kind="stable")[:PROPOSED]
                for piece, n in zip(pieces.strings(top), pieces.counts[top].tolist()):
                    counts[piece] = counts.get(piece, 0) + n
            if len(counts) > 8 * PROPOSED:
                counts = dict(sorted(counts.items(), key=lambda item: -item[1])[: 4 * PROPOSED])
        best = sorted(counts.items(), key=lambda item: -item[1])[:PROPOSED]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())],
            names=["piece", "n"],
        )

    proposed = documents.select("text").mapInArrow(propose, "piece string, n long")
    return proposed.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(entries)


def count_tokens(documents: DataFrame, tokenizer: str, entries: int = TABLE_ENTRIES) -> DataFrame:
    """UTF-8 bytes and tokens of every text, as the ``tokenizers`` library gives them.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` is the content of a
    byte-level tokenizer file.  Special strings inside a text count as one token each.
    A null text counts as empty, with 0 tokens; a null or repeated id keeps its rows.
    Other columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    encoder = load_tokenizer(tokenizer)
    pieces = [row.piece for row in frequent_pretokens(documents, tokenizer, entries).collect()]
    hashes, lengths = np.empty(0, np.uint64), np.empty(0, np.int32)
    if pieces:
        # Hashes depend on the code points alone; each piece is a text of its own here.
        split = [split_pieces(encoder.splitter, [piece]) for piece in pieces]
        whole = [k for k, found in enumerate(split) if len(found.hashes) == 1]
        hashes = np.concatenate([split[k].hashes for k in whole])
        lengths = np.array([len(ids) for ids in encoder.encode_pieces([pieces[k] for k in whole])], np.int32)
        order = np.argsort(hashes)
        hashes, lengths = hashes[order], lengths[order]
    shared = context.broadcast((tokenizer, hashes.tobytes(), lengths.tobytes()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = cached_lengths(*shared.value)
        encoder = cache.encoder
        for batch in batches:
            sizes, tokens = [], [np.empty(0)]
            for texts in text_runs(batch["text"]):
                parts, owners, marks = cut_specials(texts, encoder.specials)
                pieces = split_pieces(encoder.splitter, parts)
                ends = np.concatenate([[0], np.cumsum(cache.of(pieces)[pieces.sequence])])[pieces.bounds]
                tokens.append(np.bincount(owners, weights=np.diff(ends) + (marks >= 0), minlength=len(texts)))
                sizes += [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.concatenate(tokens).astype(np.int64))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNT_SCHEMA)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
