"""Importance resampling: draw documents whose words look like those of a target corpus.

Features are single words and pairs of neighbouring words, hashed into buckets.  Many
lines stand in many documents, so texts are cut at their line breaks: the features of
each distinct line are counted once and multiplied by its occurrences, and the pairs that
reach over a line break are added on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.exact_copies import LOWER, UPPER
from crease.llm.spans import byte_class, word_spans
from crease.llm.storage import stored
from crease.llm.words import runs, text_bytes
from crease.sources.tables import read_table

BUCKETS = 10_000
# Lower-case letters, digits and all characters outside ASCII.
WORD_BYTES = byte_class((48, 57), (97, 122), (128, 255))
FULL = np.uint32(0xFFFFFFFF)
# Words up to this many bytes are hashed together, one byte position at a time.
SHORT_WORD = 48


def crc_steps() -> np.ndarray:
    """What a byte does to a CRC-32 register."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = (values >> np.uint32(1)) ^ (values & np.uint32(1)) * np.uint32(0xEDB88320)
    return values


STEPS = crc_steps()


def add_words(checksums: np.ndarray, body: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of what the given checksums stand for, each followed by its word."""
    register, length = checksums ^ FULL, end - start
    active, position = np.flatnonzero(length <= SHORT_WORD), 0
    while len(active):
        before = register[active]
        register[active] = STEPS[(before ^ body[start[active] + position]) & np.uint32(255)] ^ (before >> np.uint32(8))
        position += 1
        active = active[length[active] > position]
    for i in np.flatnonzero(length > SHORT_WORD):
        register[i] = zlib.crc32(body[start[i] : end[i]], int(register[i] ^ FULL)) ^ 0xFFFFFFFF
    return register ^ FULL


def pair_checksums(singles: np.ndarray, body: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> np.ndarray:
    """CRC-32 of the words ``first``, a space, and the word after each."""
    register = singles[first] ^ FULL
    spaced = STEPS[(register ^ np.uint32(32)) & np.uint32(255)] ^ (register >> np.uint32(8))
    return add_words(spaced ^ FULL, body, start[first + 1], end[first + 1])


def line_features(texts: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of lines: first and last line, and of each feature its line and bucket."""
    data, offsets = text_bytes(texts)
    for low, high in runs(offsets):
        body = data[offsets[low] : offsets[high]]
        start, end, line = word_spans(body, offsets[low : high + 1] - offsets[low], WORD_BYTES)
        singles = add_words(np.zeros(len(start), np.uint32), body, start, end)
        first = np.flatnonzero(line[1:] == line[:-1])
        found = np.concatenate([singles, pair_checksums(singles, body, start, end, first)])
        yield low, high, np.concatenate([line, line[first]]), found % np.uint32(buckets)


def crossing_features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each pair of words with a line break between them: its text and bucket."""
    data, offsets = text_bytes(texts)
    for low, high in runs(offsets):
        body = data[offsets[low] : offsets[high]]
        breaks = np.flatnonzero(body == 10)
        if not len(breaks):
            continue
        start, end, text = word_spans(body, offsets[low : high + 1] - offsets[low], WORD_BYTES)
        after = np.searchsorted(start, breaks)
        after = np.unique(after[(after > 0) & (after < len(start))])
        first = after[text[after - 1] == text[after]] - 1
        # Only the words before a break need a checksum of their own.
        singles = np.zeros(len(start), np.uint32)
        singles[first] = add_words(singles[first], body, start[first], end[first])
        yield low + text[first], pair_checksums(singles, body, start, end, first) % np.uint32(buckets)


def lowered_text(documents: DataFrame):
    return F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER).alias("text")


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Lines are counted before their features are, on the side of the readers already, so a
    line that stands everywhere is one row of each task.
    """
    texts = documents.select(lowered_text(documents))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("n"))

    def rows(counts: np.ndarray) -> pa.RecordBatch:
        filled = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            times = batch["n"].to_numpy()
            for low, _, line, bucket in line_features(batch["text"], buckets):
                np.add.at(counts, bucket, times[low + line])
        yield rows(counts)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket in crossing_features(batch["text"], buckets):
                counts += np.bincount(bucket, minlength=buckets)
        yield rows(counts)

    schema = "bucket long, n long"
    both = lines.mapInArrow(within, schema).union(texts.mapInArrow(across, schema))
    totals = np.zeros(buckets, np.int64)
    # One row for each bucket, whatever the size of the corpus.
    for row in both.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the documents."""
    all_documents, all_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    above = (target + 1).astype(float) * float(all_documents + buckets)
    below = (documents + 1).astype(float) * float(all_target + buckets)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features."""
    buckets = len(gains)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            lines = pc.split_pattern(batch["text"], "\n")
            distinct = lines.flatten().dictionary_encode()
            gain, size, words = np.zeros((3, len(distinct.dictionary)), np.int64)
            for low, high, line, bucket in line_features(distinct.dictionary, buckets):
                np.add.at(gain, low + line, gains[bucket])
                size[low:high] = np.bincount(line, minlength=high - low)
            # n words in a line make n - 1 pairs.
            words = (size + 1) // 2
            text, line = pc.list_parent_indices(lines).to_numpy(), distinct.indices.to_numpy()
            totals = np.zeros((3, count), np.int64)
            for total, values in zip(totals, (gain, size, words)):
                np.add.at(total, text, values[line])
            for text, bucket in crossing_features(batch["text"], buckets):
                np.add.at(totals[0], text, gains[bucket])
                totals[1] += np.bincount(text, minlength=count)
            columns = [totals[2], totals[1], totals[0] // np.maximum(totals[1], 1)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), lowered_text(documents))
    return texts.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, without
    replacement, with odds that grow with their likeness to the ``target`` texts.

    Returns for every row ``doc_id``, ``n_features``, ``weight`` (mean log ratio of its
    features, in thousandths), ``score`` (the weight plus Gumbel noise that the seed and
    the id fix) and ``rank``, 1 for the highest score; rows that aren't drawn have none.

    A null or empty text has no features and weight 0.  Ties go to the smaller ``doc_id``,
    null being the smallest; rows that repeat an id each have a rank of their own.  Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(
        weigh(documents, gains).select(
            "doc_id",
            "n_features",
            "weight",
            (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
            (F.col("n_words") >= least_words).alias("eligible"),
        ),
        "scores",
    )
    # Ranks without one task for all: rows are dealt by score, and a part's ranks start
    # behind those of all parts before it.
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_first("doc_id")]
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), scored.rdd.getNumPartitions())
    dealt = stored(scored.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "dealt-scores")
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    everything = Window.orderBy("part")
    before = sizes.select(
        "part",
        (F.sum("n").over(everything) - F.col("n")).alias("ahead"),
        F.expr(f"{percent} * sum(n_eligible) over () div 100").alias("drawn"),
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("ahead")
    # One row for each part.
    ranked = dealt.join(F.broadcast(before), "part").withColumn("place", place)
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("place") <= F.col("drawn")), F.col("place")).alias("rank")
    )


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark's texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
