"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

A text's bytes are the coefficients of a polynomial.  Its chunks are hashed side by
side; two neighbours combine by shifting the left hash by the length of the right one,
so a text of any length costs one pass and little memory.  Texts with equal
fingerprints are then compared chunk by chunk: over a group, the smallest and the
largest text at each chunk position must be the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crease.llm.storage import stored
from crease.llm.words import text_bytes
from crease.sources.tables import read_table

CHUNK = 1 << 16
# Two primes below 2^31 and a base for each: together 62 bits.
FIELDS = ((2147483647, 1103515245), (2147483629, 1597334677))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["fingerprint", "n_bytes"]


def powers(prime: int, base: int, count: int) -> np.ndarray:
    """base^(count-1) ... base^0 modulo prime."""
    found = np.ones(1, np.int64)
    step = base % prime
    while len(found) < count:
        found = np.concatenate([found, found * step % prime])
        step = step * step % prime
    return found[:count][::-1].copy()


def combine(left: int, right: int, right_length: int, prime: int, base: int) -> int:
    """Hash of two neighbouring parts from the hashes of each."""
    return (left * pow(base, right_length, prime) + right) % prime


def polynomial(data: np.ndarray, prime: int, base: int, weights: np.ndarray) -> int:
    """Hash of a text's bytes: whole chunks at once by one matrix product, then combined."""
    chunk = len(weights)
    whole = len(data) // chunk
    value = 0
    for row in data[: whole * chunk].reshape(whole, chunk):
        value = combine(value, int(row @ weights) % prime, chunk, prime, base)
    rest = data[whole * chunk :]
    return combine(value, int(rest @ weights[chunk - len(rest) :]) % prime, len(rest), prime, base)


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def fingerprint_udf(fields=FIELDS, chunk: int = CHUNK):
    """Column function: 62-bit fingerprint of the text after lower-casing A-Z."""
    weights = [powers(prime, base, chunk) for prime, base in fields]

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = np.empty(len(texts), np.int64)
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            body = np.frombuffer(data[a:b].tobytes().lower(), np.uint8)
            high, low = (polynomial(body, *field, w) for field, w in zip(fields, weights))
            found[k] = (high << 31) | low
        return pa.array(found)

    # Spark would repeat a deterministic function in the filters that it derives from joins.
    return fingerprint.asNondeterministic()


@F.arrow_udf(StringType())
def lowered_sha256(texts: pa.Array) -> pa.Array:
    """Hex SHA-256 of the text after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return pa.array([hashlib.sha256(data[a:b].tobytes().lower()).hexdigest() for a, b in spans], pa.string())


def mark_copies(documents: DataFrame, carried: tuple[str, ...] = (), fields=FIELDS, chunk: int = CHUNK) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carried`` columns.

    Texts are equal when identical after lower-casing A-Z; a null text is empty.  Of
    equal texts the row with the largest ``doc_id`` stays, null being the smallest.
    Rows that repeat that id as well are all marked as kept, since nothing tells them apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        *carried,
        fingerprint_udf(fields, chunk)(text).alias("fingerprint"),
        F.octet_length(text).alias("n_bytes"),
    )
    rows = stored(keyed.drop("text"), "fingerprints")
    totals = rows.groupBy(*KEY).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(totals.filter("group_size > 1"), "copy-groups")

    suspects = keyed.select("doc_id", "text", *carried, *KEY).join(groups.select(*KEY), KEY, "left_semi")
    pieces = F.expr(f"transform(sequence(0, char_length(text) div {chunk}), i -> substring(text, i * {chunk} + 1, {chunk}))")
    compared = (
        suspects.select(*KEY, F.posexplode(pieces).alias("position", "piece"))
        .withColumn("piece", lower_ascii(F.col("piece")))
        .groupBy(*KEY, "position")
        .agg(F.min("piece").alias("least"), F.max("piece").alias("most"))
    )
    clashing = stored(compared.filter("least != most").select(*KEY).distinct(), "fingerprint-clashes")

    same = (
        rows.join(groups, KEY, "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
    )
    columns = ["doc_id", "keep_id", "group_size", *carried]
    if not clashing.isEmpty():
        # Different texts share a fingerprint: those few go by their text itself.
        apart = suspects.join(clashing, KEY, "left_semi").withColumn("text", lower_ascii(F.col("text")))
        by_text = apart.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        same = same.join(clashing, KEY, "left_anti").select(*columns).union(apart.join(by_text, "text").select(*columns))
    return same.select(*columns, F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents, with the digest of each normalised text."""
    documents = read_table(spark, root, "documents")
    digested = documents.select("doc_id", "text", lowered_sha256("text").alias("text_sha256"))
    return mark_copies(digested, carried=("text_sha256",))
