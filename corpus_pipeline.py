"""From raw documents to token ids: the stages that every document of a corpus goes through.

Each stage works on what the one before it kept and returns the columns of ``documents``;
the last returns the token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.decontamination import find_leaks
from crease.llm.exact_copies import mark_copies
from crease.llm.language_id import identify_languages
from crease.llm.ngram_join import link_similar
from crease.llm.pretokens import read_ranks
from crease.llm.sentencepiece_bpe import encode_documents
from crease.llm.storage import stored
from crease.sources.tables import read_table


# Column that holds a row's own key while a stage works on it.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own, as ids may be null or repeated.

    The key is a hash of the file that holds the row and of its place there, so it needs
    no further copy of the texts.  Documents that don't come from files are written first.
    """
    key = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW)
    try:
        return docs.select("*", key)
    except AnalysisException:
        return stored(docs, "documents").select("*", key)


def by_row(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """What the operators read: each row's text, with its own key as ``doc_id``."""
    return rows.select(F.col(ROW).alias("doc_id"), "text", *columns)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for those whose key is a ``doc_id`` of ``dropped``."""
    dropped = dropped.select(F.col("doc_id").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select([c for c in rows.columns if c != ROW])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus' languages.

    Null and empty texts stay if their other evidence names a language.  If no document
    states its language, all stay.
    """
    rows = numbered(docs)
    suffix = F.lit(None).cast("string").alias("suffix")
    records = by_row(rows, F.col("lang").alias("declared"), suffix, F.col("source").alias("host"))
    found = identify_languages(records, rows.select("text", F.col("lang").alias("language")))
    return without(rows, found.filter(~F.col("accepted")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id.

    Null and empty texts are equal.  A null id is the smallest; of rows that repeat the
    largest id, one stays.
    """
    rows = numbered(docs)
    marked = mark_copies(by_row(rows, F.col("doc_id").alias("own_id")), carried=("own_id",))
    copies = stored(marked.filter("group_size > 1").select("doc_id", "keep_id", "own_id"), "copies")
    kept = copies.groupBy("keep_id").agg(F.max(F.struct("own_id", "doc_id"))["doc_id"].alias("doc_id"))
    return without(rows, copies.join(kept.select("doc_id"), "doc_id", "left_anti"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id.

    Texts without words are similar to none and stay.  A null id is the largest; of rows
    that repeat the smallest id, one stays.
    """
    rows = numbered(docs)
    own = rows.select(F.col(ROW).alias("doc_id"), F.col("doc_id").alias("own_id"))
    linked = link_similar(by_row(rows)).filter("n_links > 0").select("doc_id", "component_id")
    similar = stored(linked.join(own, "doc_id"), "similar")
    least = F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))["doc_id"]
    kept = similar.groupBy("component_id").agg(least.alias("doc_id"))
    return without(rows, similar.join(kept.select("doc_id"), "doc_id", "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; null and empty texts stay."""
    rows = numbered(docs)
    return without(rows, find_leaks(by_row(rows), read_table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document; null and empty texts have none."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = read_ranks(file.read())
    encoded = encode_documents(docs, tokens)
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
