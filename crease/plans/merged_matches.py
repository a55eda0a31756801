"""Merging matches that were filed under several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.documents import current_documents, with_match_key
from crease.operators.duplicates import duplicate_matches
from crease.operators.graph import connected_components
from crease.plans.warehouse import load_match_trees_into
from crease.session import new_work_dir
from crease.sources.buckets import BucketStore, add_rows
from crease.sources.sinks import read_back, write_table
from crease.sources.tables import read_table


def review_candidates(cur: DataFrame) -> DataFrame:
    """Pairs of possible duplicates with ``confirmed``: both have innings, and these have equal scores.

    Equal scores in every innings are what a reviewer looks for first; a decision made by
    hand can replace this column before the pairs are merged.
    """
    scores = F.transform("innings", lambda i: F.struct(i["innings_no"], i["runs"], i["wickets"]))
    scored = cur.select("match_key", F.when(F.size("innings") > 0, scores).alias("scores"))
    one, two = (scored.select(F.col("match_key").alias(f"match_key_{k}"), F.col("scores").alias(f"scores_{k}")) for k in (1, 2))
    pairs = duplicate_matches(cur).join(one, "match_key_1").join(two, "match_key_2")
    return pairs.select(
        "match_key_1", "match_key_2", "start_date_1", "start_date_2",
        F.coalesce(F.col("scores_1") == F.col("scores_2"), F.lit(False)).alias("confirmed"),
    )


def merged_keys(pairs: DataFrame) -> DataFrame:
    """(match_key, kept_key) of all matches that confirmed pairs connect; the smallest key is kept."""
    links = pairs.where("confirmed").select(F.col("match_key_1").alias("a"), F.col("match_key_2").alias("b"))
    return connected_components(links).select(F.col("node").alias("match_key"), F.col("component").alias("kept_key"))


def under_kept_keys(docs: DataFrame, merged: DataFrame) -> DataFrame:
    """The documents with those of merged matches filed under the kept key."""
    keyed = with_match_key(docs).join(merged, "match_key", "left")
    return keyed.withColumn("source_match_key", F.coalesce("kept_key", "source_match_key")).select(docs.columns)


def kept_keys(store: BucketStore) -> DataFrame:
    """The registered keys of merged matches: ``match_key`` and ``kept_key``."""
    merged = store.read("merged_keys")
    return store.spark.createDataFrame([], "match_key string, kept_key string") if merged is None else merged


def load_merged(spark: SparkSession, docs: DataFrame, warehouse: str) -> None:
    """Load documents into a warehouse that has merged matches: any of their keys leads to the kept match."""
    merged = kept_keys(BucketStore(spark, warehouse))
    retired = merged.where("match_key != kept_key").select("match_key")
    load_match_trees_into(spark, under_kept_keys(docs, merged), warehouse, retired=retired)


def merge_matches(spark: SparkSession, docs: DataFrame, pairs: DataFrame, warehouse: str) -> None:
    """Merge the confirmed ``pairs`` in a warehouse that holds ``docs``.

    The keys of merged matches are registered in ``merged_keys``, which later loads
    follow, and the rows under keys that aren't kept leave every table.  Merging again
    writes nothing.
    """
    add_rows(BucketStore(spark, warehouse), "merged_keys", merged_keys(pairs), ("match_key",))
    load_merged(spark, docs, warehouse)


def merge_duplicate_matches(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicates among the match documents, load the late corrections, and return the merged keys.

    ``doc_id`` is the document that the merged match shows in the end.
    """
    work = new_work_dir(spark, "merged_matches")
    docs = read_table(spark, root, "match_docs")
    load_match_trees_into(spark, docs, f"{work}/warehouse")
    write_table(review_candidates(current_documents(docs)), f"{work}/candidates")
    merge_matches(spark, docs, read_back(spark, f"{work}/candidates"), f"{work}/warehouse")
    load_merged(spark, read_table(spark, root, "late_match_docs"), f"{work}/warehouse")
    store = BucketStore(spark, f"{work}/warehouse")
    shown = store.read("matches").select(F.col("match_key").alias("kept_key"), "doc_id")
    return kept_keys(store).join(shown, "kept_key").select("match_key", "kept_key", "doc_id")
