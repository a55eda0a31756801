"""Reconciliation jobs between the legacy tables, the feed and the match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import reconcile as R
from crease.sources.tables import read_table


def player_mapping_candidates(spark: SparkSession, root: str) -> DataFrame:
    return R.player_mapping_candidates(
        read_table(spark, root, "legacy_players"), read_table(spark, root, "feed_players"), threshold=0.9
    )


def team_mapping_candidates(spark: SparkSession, root: str) -> DataFrame:
    return R.team_mapping_candidates(
        read_table(spark, root, "legacy_teams"), read_table(spark, root, "feed_teams"), threshold=0.9
    )


def unmatched_venues(spark: SparkSession, root: str) -> DataFrame:
    return R.unmatched_venues(read_table(spark, root, "legacy_matches"), read_table(spark, root, "match_docs"))


def missing_matches(spark: SparkSession, root: str) -> DataFrame:
    return R.missing_matches(read_table(spark, root, "legacy_matches"), read_table(spark, root, "match_docs"))


def player_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return R.player_identity_clusters(
        spark, read_table(spark, root, "legacy_players"), read_table(spark, root, "feed_players"), threshold=0.9
    )
