"""Audit jobs: data-quality checks over the match warehouse and the provider feed."""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import duplicates as D
from crease.operators import quality as Q
from crease.operators.documents import current_documents, source_keys
from crease.sources.tables import INPUT_TABLES, read_table

AS_OF = dt.date(2027, 1, 1)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_documents(read_table(spark, root, "match_docs"))


def feed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six feed tables under the short names the checks use."""
    names = {
        "teams": "feed_teams", "players": "feed_players", "matches": "feed_matches",
        "innings": "feed_innings", "balls": "feed_balls", "stats": "feed_player_stats",
    }
    return {k: read_table(spark, root, v) for k, v in names.items()}


def completeness_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.completeness_checks(
        _current(spark, root), read_table(spark, root, "legacy_players"), read_table(spark, root, "legacy_teams")
    )


def date_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.date_checks(_current(spark, root), read_table(spark, root, "legacy_players"), as_of=AS_OF)


def innings_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Q.innings_total_mismatch(_current(spark, root))


def bowling_overs_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Q.bowling_overs_mismatch(_current(spark, root))


def duplicate_source_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_source_keys(source_keys(read_table(spark, root, "match_docs")))


def multiple_aliases(spark: SparkSession, root: str) -> DataFrame:
    return Q.multiple_aliases(read_table(spark, root, "match_docs"), read_table(spark, root, "feed_teams"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(feed_tables(spark, root))


def domain_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.domain_checks(feed_tables(spark, root), as_of=AS_OF)


def referential_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.referential_checks(feed_tables(spark, root))


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_score(feed_tables(spark, root), as_of=AS_OF)


def freshness(spark: SparkSession, root: str) -> DataFrame:
    return Q.freshness(
        read_table(spark, root, "feed_matches"),
        read_table(spark, root, "feed_players"),
        read_table(spark, root, "fetched_pages"),
        as_of=dt.datetime(2027, 1, 1),
    )


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per input table; -1 for a table that is missing or cannot be read."""
    # Each table is counted by itself, as one damaged file would fail a common job.
    counts = []
    for name in sorted(INPUT_TABLES):
        try:
            counts.append((name, read_table(spark, root, name).count()))
        except (PySparkException, Py4JJavaError):
            counts.append((name, -1))
    return spark.createDataFrame(counts, "table_name string, rows long")


def legacy_duplicate_players(spark: SparkSession, root: str) -> DataFrame:
    return Q.legacy_duplicate_players(read_table(spark, root, "legacy_players"))


def duplicate_matches(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_matches(_current(spark, root))


def duplicate_player_names(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_player_names(read_table(spark, root, "legacy_players"), gap_days=30)


def similar_team_names(spark: SparkSession, root: str) -> DataFrame:
    return D.similar_team_names(read_table(spark, root, "feed_teams"))


def similar_venue_names(spark: SparkSession, root: str) -> DataFrame:
    return D.similar_venue_names(read_table(spark, root, "match_docs"))


# DuckDB reference statements (input tables registered as views under their names).

LEGACY_DUPLICATE_PLAYERS_SQL = """
SELECT nullif(trim(regexp_replace(lower(strip_accents(full_name)), '\\s+', ' ', 'g')), '') AS name_key,
       born_date, CAST(count(*) AS BIGINT) AS n
FROM legacy_players GROUP BY 1, 2 HAVING count(*) > 1
"""

DUPLICATE_PLAYER_NAMES_SQL = """
WITH p AS (SELECT legacy_player_id,
                  nullif(trim(regexp_replace(lower(strip_accents(full_name)), '\\s+', ' ', 'g')), '') AS name_key,
                  born_date
           FROM legacy_players WHERE born_date IS NOT NULL)
SELECT a.legacy_player_id AS legacy_player_id_1, b.legacy_player_id AS legacy_player_id_2, a.name_key,
       a.born_date AS born_date_1, b.born_date AS born_date_2
FROM p a JOIN p b ON a.name_key = b.name_key AND a.legacy_player_id < b.legacy_player_id
WHERE abs(datediff('day', a.born_date, b.born_date)) > 30
"""

FRESHNESS_SQL = """
SELECT 'stale_matches' AS metric, CAST(count(*) AS BIGINT) AS value FROM feed_matches
  WHERE updated_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
UNION ALL
SELECT 'stale_players', CAST(count(*) AS BIGINT) FROM feed_players
  WHERE updated_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 90 DAY
UNION ALL
SELECT 'pages_last_day', CAST(count(*) AS BIGINT) FROM fetched_pages
  WHERE fetched_at BETWEEN TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1 DAY AND TIMESTAMP '2027-01-01 00:00:00'
"""
