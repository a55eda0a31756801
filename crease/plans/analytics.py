"""Analytics jobs over the current match documents of a table folder.

Each job reads ``match_docs`` under ``root``, keeps the current document of every
match key and runs one report from :mod:`crease.operators.analytics`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crease.operators import analytics as A
from crease.operators.corrections import match_corrections as corrections
from crease.operators.documents import current_documents
from crease.operators.fixtures import upcoming_matches as upcoming
from crease.session import new_work_dir
from crease.sources.sinks import overwrite_partitions, read_back, write_table
from crease.sources.tables import read_table


def current_docs(spark: SparkSession, root: str) -> DataFrame:
    return current_documents(read_table(spark, root, "match_docs"))


def top_batters(spark: SparkSession, root: str) -> DataFrame:
    return A.top_batters(current_docs(spark, root), n=10)


def top_bowlers(spark: SparkSession, root: str) -> DataFrame:
    return A.top_bowlers(current_docs(spark, root), n=10)


def recent_matches(spark: SparkSession, root: str) -> DataFrame:
    return A.recent_matches(current_docs(spark, root), n=10)


def performance_search(spark: SparkSession, root: str) -> DataFrame:
    """All one-day performances from 2018 to 2025."""
    return A.performance_search(
        current_docs(spark, root), format="odi", since=dt.date(2018, 1, 1), until=dt.date(2025, 12, 31)
    )


def upcoming_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches from July 2024 on, with the form of both sides by then."""
    return upcoming(read_table(spark, root, "feed_matches"), read_table(spark, root, "feed_teams"), dt.date(2024, 7, 1))


def match_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What later documents of a match changed, over the first and the late arrivals."""
    return corrections(read_table(spark, root, "match_docs").unionByName(read_table(spark, root, "late_match_docs")))


def career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Compute career figures and write them as the career statistics table."""
    path = new_work_dir(spark, "career_stats")
    write_table(A.career_stats(current_docs(spark, root)), path)
    return read_back(spark, path)


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Compute season and series totals and write them partitioned by season.

    Only the seasons present in this run's output are replaced, so a rerun over a
    few seasons leaves the others untouched.
    """
    path = new_work_dir(spark, "season_summary")
    summary = A.season_summary(current_docs(spark, root))
    overwrite_partitions(summary, path, ["season"])
    return read_back(spark, path, summary.schema).select(
        "season", "series_level", "series", "player",
        "innings_batted", "runs", "innings_bowled", "wickets", "runs_conceded",
    )


def series_leaders(spark: SparkSession, root: str) -> DataFrame:
    return A.series_leaders(current_docs(spark, root), n=3)


def batting_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return A.batting_leaderboard(current_docs(spark, root), metric="average", min_innings=10, n=10)


def batting_milestones(spark: SparkSession, root: str) -> DataFrame:
    return A.batting_milestones(current_docs(spark, root))


def boundary_patterns(spark: SparkSession, root: str) -> DataFrame:
    return A.boundary_patterns(current_docs(spark, root))


def player_splits(spark: SparkSession, root: str) -> DataFrame:
    return A.player_splits(current_docs(spark, root))


def batting_form(spark: SparkSession, root: str) -> DataFrame:
    return A.batting_form(current_docs(spark, root), last_n=5)


def bowling_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return A.bowling_leaderboard(current_docs(spark, root), metric="economy", min_balls=120, n=10)


def best_bowling(spark: SparkSession, root: str) -> DataFrame:
    return A.best_bowling(current_docs(spark, root))


def bowling_consistency(spark: SparkSession, root: str) -> DataFrame:
    return A.bowling_consistency(current_docs(spark, root))


def phase_analysis(spark: SparkSession, root: str) -> DataFrame:
    return A.phase_analysis(current_docs(spark, root))


def team_records(spark: SparkSession, root: str) -> DataFrame:
    return A.team_records(current_docs(spark, root))


def home_away(spark: SparkSession, root: str) -> DataFrame:
    return A.home_away(current_docs(spark, root))


def series_standings(spark: SparkSession, root: str) -> DataFrame:
    return A.series_standings(current_docs(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return A.head_to_head(current_docs(spark, root))


def toss_impact(spark: SparkSession, root: str) -> DataFrame:
    return A.toss_impact(current_docs(spark, root))


def scoring_extremes(spark: SparkSession, root: str) -> DataFrame:
    return A.scoring_extremes(current_docs(spark, root), n=3)


def close_matches(spark: SparkSession, root: str) -> DataFrame:
    return A.close_matches(current_docs(spark, root), runs=10, wickets=2)


def venue_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.venue_profile(current_docs(spark, root))


def match_momentum(spark: SparkSession, root: str) -> DataFrame:
    return A.match_momentum(current_docs(spark, root))


def run_rate_by_over(spark: SparkSession, root: str) -> DataFrame:
    return A.run_rate_by_over(current_docs(spark, root))


def dismissal_analysis(spark: SparkSession, root: str) -> DataFrame:
    return A.dismissal_analysis(current_docs(spark, root))


def player_impact(spark: SparkSession, root: str) -> DataFrame:
    return A.player_impact(current_docs(spark, root))


def batter_vs_bowler(spark: SparkSession, root: str) -> DataFrame:
    return A.batter_vs_bowler(current_docs(spark, root))


def partnerships(spark: SparkSession, root: str) -> DataFrame:
    return A.partnerships(current_docs(spark, root))


def approx_distinct_players_by_season(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_players_by_season(current_docs(spark, root))


def approx_innings_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_innings_score_quantiles(current_docs(spark, root))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables (registered as views under their names)
# that state the same results; the tests compare the jobs with them.


def _duck_fold(x: str) -> str:
    return f"nullif(trim(regexp_replace(lower(strip_accents({x})), '\\s+', ' ', 'g')), '')"


_CURRENT_SQL = """
docs AS (SELECT *, coalesce(source_match_key, 'raw' || CAST(doc_id AS VARCHAR)) AS match_key FROM match_docs),
cur AS (SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY fetched_at DESC, doc_id DESC) = 1),
inn AS (SELECT match_key, format, unnest(innings) AS i FROM cur)
"""

TOP_BATTERS_SQL = f"""
WITH {_CURRENT_SQL},
cards AS (SELECT unnest(i.batting) AS c FROM inn),
per AS (SELECT {_duck_fold('c.player.name')} AS player, CAST(sum(coalesce(c.runs, 0)) AS BIGINT) AS runs
        FROM cards GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY runs DESC, player ASC NULLS FIRST) AS INTEGER) AS rank, player, runs
FROM per ORDER BY runs DESC, player ASC NULLS FIRST LIMIT 10
"""

TOP_BOWLERS_SQL = f"""
WITH {_CURRENT_SQL},
cards AS (SELECT unnest(i.bowling) AS c FROM inn),
per AS (SELECT {_duck_fold('c.player.name')} AS player, CAST(sum(coalesce(c.wickets, 0)) AS BIGINT) AS wickets
        FROM cards GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY wickets DESC, player ASC NULLS FIRST) AS INTEGER) AS rank, player, wickets
FROM per ORDER BY wickets DESC, player ASC NULLS FIRST LIMIT 10
"""

BATTING_MILESTONES_SQL = f"""
WITH {_CURRENT_SQL},
cards AS (SELECT unnest(i.batting) AS c FROM inn),
per AS (SELECT {_duck_fold('c.player.name')} AS player,
               CAST(count(*) FILTER (WHERE coalesce(c.runs, 0) >= 100) AS BIGINT) AS hundreds,
               CAST(count(*) FILTER (WHERE coalesce(c.runs, 0) BETWEEN 50 AND 99) AS BIGINT) AS fifties
        FROM cards GROUP BY 1)
SELECT player, hundreds, fifties,
       CASE WHEN hundreds + fifties = 0 THEN NULL ELSE hundreds / (hundreds + fifties) END AS conversion_rate
FROM per
"""

BOUNDARY_PATTERNS_SQL = f"""
WITH {_CURRENT_SQL},
d AS (SELECT unnest(i.deliveries) AS d FROM inn),
per AS (SELECT {_duck_fold('d.striker.name')} AS batter,
               CAST(sum(coalesce(d.runs_off_bat, 0)) AS BIGINT) AS runs,
               CAST(count(*) FILTER (WHERE coalesce(d.extras_wide, 0) = 0) AS BIGINT) AS balls,
               CAST(count(*) FILTER (WHERE coalesce(d.runs_off_bat, 0) = 4) AS BIGINT) AS fours,
               CAST(count(*) FILTER (WHERE coalesce(d.runs_off_bat, 0) = 6) AS BIGINT) AS sixes
        FROM d GROUP BY 1)
SELECT batter, runs, balls, fours, sixes,
       CASE WHEN runs = 0 THEN NULL ELSE (4 * fours + 6 * sixes) / runs END AS boundary_share,
       CASE WHEN fours + sixes = 0 THEN NULL ELSE balls / (fours + sixes) END AS balls_per_boundary
FROM per
"""

RUN_RATE_BY_OVER_SQL = f"""
WITH {_CURRENT_SQL},
d AS (SELECT coalesce(lower(trim(format)), 'unknown') AS format, unnest(i.deliveries) AS d FROM inn),
per AS (SELECT format, d.over_no AS over_no,
               CAST(sum(coalesce(d.runs_off_bat, 0) + coalesce(d.extras_bye, 0) + coalesce(d.extras_legbye, 0)
                        + coalesce(d.extras_wide, 0) + coalesce(d.extras_noball, 0)
                        + coalesce(d.extras_penalty, 0)) AS BIGINT) AS runs,
               CAST(count(*) FILTER (WHERE coalesce(d.extras_wide, 0) = 0 AND coalesce(d.extras_noball, 0) = 0)
                    AS BIGINT) AS legal_balls
        FROM d GROUP BY 1, 2)
SELECT format, over_no, runs, legal_balls,
       CASE WHEN legal_balls = 0 THEN NULL ELSE 6 * runs / legal_balls END AS run_rate
FROM per
"""

RECENT_MATCHES_SQL = f"""
WITH {_CURRENT_SQL},
m AS (SELECT match_key, TRY_CAST(start_date AS DATE) AS start_date, teams[1].name AS team_1, teams[2].name AS team_2
      FROM cur WHERE TRY_CAST(start_date AS DATE) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY start_date DESC, match_key) AS INTEGER) AS rank, match_key, start_date,
       team_1, team_2
FROM m ORDER BY start_date DESC, match_key LIMIT 10
"""
