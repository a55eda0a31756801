"""Scans of the input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Jobs select the
columns they need right after the scan, so Catalyst prunes the read schema
(including nested fields of the match documents) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "api_payloads",
    "feed_balls",
    "feed_innings",
    "feed_matches",
    "feed_player_stats",
    "feed_players",
    "feed_teams",
    "fetched_pages",
    "legacy_matches",
    "legacy_players",
    "legacy_teams",
    "match_docs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
