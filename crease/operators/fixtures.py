"""Upcoming matches with the form of both sides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORM_MATCHES = 5


def upcoming_matches(matches: DataFrame, teams: DataFrame, as_of: dt.date) -> DataFrame:
    """Matches on or after ``as_of``, with each side's recent wins and their past meetings.

    A match that is stored under several ids counts once, under the smallest.  Form is the
    number of wins among a team's last five matches before ``as_of``.
    """
    known = matches.where(F.col("match_date").isNotNull() & ~F.coalesce(F.col("home_team_id") == F.col("away_team_id"), F.lit(False)))
    played = known.groupBy("home_team_id", "away_team_id", "match_date").agg(
        F.min(F.struct("id", "match_winner_id")).alias("m")
    ).select("m.id", "match_date", "home_team_id", "away_team_id", F.col("m.match_winner_id").alias("winner"))

    sides = played.where(F.col("match_date") < F.lit(as_of)).select(
        "id", "match_date", "winner",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team"), F.col("away_team_id").alias("rival")),
            F.struct(F.col("away_team_id").alias("team"), F.col("home_team_id").alias("rival")),
        )).alias("s"),
    ).select("id", "match_date", "winner", "s.team", "s.rival").where(F.col("team").isNotNull())
    latest = Window.partitionBy("team").orderBy(F.desc("match_date"), F.desc("id"))
    form = sides.withColumn("recency", F.row_number().over(latest)).where(F.col("recency") <= FORM_MATCHES).groupBy("team").agg(
        F.count_if(F.col("winner") == F.col("team")).alias("form")
    )
    meetings = sides.groupBy("team", "rival").agg(
        F.count("*").alias("meetings"),
        F.count_if(F.col("winner") == F.col("team")).alias("home_wins"),
        F.count_if(F.col("winner") == F.col("rival")).alias("away_wins"),
    )
    names = teams.groupBy("id").agg(F.min("name").alias("name"))

    found = played.where(F.col("match_date") >= F.lit(as_of)).join(
        meetings.select(F.col("team").alias("home_team_id"), F.col("rival").alias("away_team_id"), "meetings", "home_wins", "away_wins"),
        ["home_team_id", "away_team_id"], "left",
    )
    for side in ("home", "away"):
        key = f"{side}_team_id"
        found = found.join(names.select(F.col("id").alias(key), F.col("name").alias(f"{side}_team")), key, "left")
        found = found.join(form.select(F.col("team").alias(key), F.col("form").alias(f"{side}_form")), key, "left")
    counts = ("home_form", "away_form", "meetings", "home_wins", "away_wins")
    return found.select(
        "id", "match_date", "home_team", "away_team", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
