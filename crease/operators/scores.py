"""Scores of the provider feed against those of match documents, innings by innings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import iso_date
from crease.functions.text import fold
from crease.operators.documents import innings, prune_innings
from crease.operators.warehouse import latest_per_key

PAIR = ["match_id", "match_key"]


def same_matches(feed_matches: DataFrame, feed_teams: DataFrame, cur: DataFrame) -> DataFrame:
    """(match_id, match_key) of feed matches and documents with one date and the same two teams.

    Teams compare by folded name in either order; an unknown date or team never matches.
    """

    def two_sides(a: str, b: str) -> list:
        return [F.least(a, b).alias("side_1"), F.greatest(a, b).alias("side_2")]

    names = feed_teams.select("id", fold("name").alias("name")).where("name is not null")
    home = names.select(F.col("id").alias("home_team_id"), F.col("name").alias("home"))
    away = names.select(F.col("id").alias("away_team_id"), F.col("name").alias("away"))
    feed = (
        feed_matches.select(F.col("id").alias("match_id"), "match_date", "home_team_id", "away_team_id")
        .join(home, "home_team_id")
        .join(away, "away_team_id")
        .select("match_id", "match_date", *two_sides("home", "away"))
    )
    side = lambda k: fold(F.try_element_at("teams", F.lit(k)).getField("name"))
    documents = (
        cur.select("match_key", iso_date("start_date").alias("match_date"), side(1).alias("a"), side(2).alias("b"))
        .where("a is not null and b is not null")
        .select("match_key", "match_date", *two_sides("a", "b"))
    )
    return feed.join(documents, ["match_date", "side_1", "side_2"]).select(*PAIR)


def compare_scores(feed_matches: DataFrame, feed_innings: DataFrame, feed_teams: DataFrame, cur: DataFrame) -> DataFrame:
    """Runs and wickets of both sources for every innings of the matches that both know.

    Of repeated innings the feed's latest and the document's last one count.  ``verdict`` is
    ``equal``, ``different``, ``feed_only`` or ``document_only``; a missing score equals
    another missing one.
    """
    pairs = same_matches(feed_matches, feed_teams, cur)
    feed = latest_per_key(
        feed_innings.where("inning_number is not null").select(
            "match_id", F.col("inning_number").alias("innings_no"), F.col("runs_scored").alias("feed_runs"),
            F.col("wickets_lost").alias("feed_wickets"), "created_at", "id",
        ),
        ["match_id", "innings_no"], ["created_at", "id"],
    )
    scores = innings(prune_innings(cur.select("doc_id", "match_key", "innings"), ["innings_no", "runs", "wickets"]))
    documents = latest_per_key(
        scores.where("inn.innings_no is not null").select(
            "match_key", "innings_pos", "inn.innings_no", F.col("inn.runs").alias("document_runs"),
            F.col("inn.wickets").alias("document_wickets"),
        ),
        ["match_key", "innings_no"], ["innings_pos"],
    )
    ours = pairs.join(feed, "match_id").withColumn("in_feed", F.lit(True))
    theirs = pairs.join(documents, "match_key").withColumn("in_document", F.lit(True))
    agree = F.col("feed_runs").eqNullSafe(F.col("document_runs")) & F.col("feed_wickets").eqNullSafe(F.col("document_wickets"))
    verdict = (
        F.when(F.col("in_document").isNull(), "feed_only")
        .when(F.col("in_feed").isNull(), "document_only")
        .when(agree, "equal")
        .otherwise("different")
    )
    return ours.join(theirs, [*PAIR, "innings_no"], "full").select(
        *PAIR, "innings_no", "feed_runs", "document_runs", "feed_wickets", "document_wickets", verdict.alias("verdict")
    )
